"""End-to-end jobs: day refresh, workbook ingest, backfill and upsert."""
