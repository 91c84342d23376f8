"""Readers: Parquet tables, daily raw snapshots and folders of workbooks."""
