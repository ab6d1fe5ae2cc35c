"""cablake: a PySpark library for loading and analysing yellow-cab trip records.

The library lands monthly trip files (Parquet or gzip CSV) in a month-partitioned
lake or a JDBC database, attaches pickup and drop-off zones, and answers the
questions an analyst asks of the trips: daily drop-offs, revenue by borough,
each day's share of trips, tips above the fare, plus data-quality, loader-log,
graph, forecasting and model jobs.  Everything is expressed with the DataFrame
API so that Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"
