"""Query plans: functions from DataFrames to DataFrames, one per question.

They only declare the computation; Catalyst prunes columns, pushes filters to
the Parquet scan and chooses partial (map-side) aggregation before every
shuffle."""
