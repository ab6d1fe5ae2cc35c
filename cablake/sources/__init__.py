"""Readers of trip sources: Parquet and CSV files, the zone lookup, raw CSV
lines, named tables and JDBC queries."""

from cablake.sources.trips import read_trips, read_trip_files, scan_sample, with_source_month
from cablake.sources.zones import read_zones, clean_zones

__all__ = ["read_trips", "read_trip_files", "scan_sample", "with_source_month", "read_zones", "clean_zones"]
