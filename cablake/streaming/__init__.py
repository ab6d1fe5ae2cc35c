"""Structured Streaming jobs: incremental lake loads, continuously updated
aggregates, stream de-duplication, CSV ingestion with quarantine, and loader
attempt tracking.

Every job reads a folder of arriving Parquet files with a declared schema,
keeps its progress (and any aggregation state) in a checkpoint folder so that
a restart resumes where the last run stopped, and is started with an
``availableNow`` trigger: each run processes what has arrived and stops.  The
same functions run unchanged under a processing-time trigger.
"""

from cablake.streaming.jobs import (
    load_new_months,
    stream_borough_revenue,
    stream_csv_ingest,
    stream_daily_dropoffs,
    stream_dedupe_trips,
    stream_hourly_zone_pickups,
    stream_task_outcomes,
)

__all__ = [
    "load_new_months", "stream_borough_revenue", "stream_csv_ingest", "stream_daily_dropoffs",
    "stream_dedupe_trips", "stream_hourly_zone_pickups", "stream_task_outcomes",
]
