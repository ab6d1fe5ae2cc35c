"""Runnable jobs: each function takes a SparkSession and the folder that holds
the input tables (``<name>.parquet`` files) and returns the job's result as a
DataFrame.  Jobs that write (lake loads, JDBC loads, snapshots, streams) write
into a fresh folder of their own and return what they wrote, read back."""
