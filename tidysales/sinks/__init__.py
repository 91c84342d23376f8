"""Writers: dated raw snapshots, curated overwrites and SQL tables."""
