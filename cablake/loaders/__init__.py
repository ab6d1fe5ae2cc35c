"""Load jobs: CSV and Parquet trip files into the month-partitioned lake or a
JDBC database, the zone lookup into a table, the enriched snapshot, and the
clustered rewrite of the trip table.  Each is one Spark job built from the
sources, plans and sinks; scheduling them is left to the caller."""
