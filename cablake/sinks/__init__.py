"""Writers: the month-partitioned Parquet lake, catalog tables and views,
clustered rewrites, and JDBC tables."""
