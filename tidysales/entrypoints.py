"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

The folder holds one Parquet table per name (raw_sales_wide, extract_runs, curated_sales,
legacy_sales_wide, workbook_files, xls_workbooks, state_regions).  Jobs that store tables write them
under a fresh folder of the session's shared checkpoint root, and return what they stored,
read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysales.config import LANDING_COLUMNS, LEGACY_MONTH_COLUMNS, LOWER_IDS, OIL_DATASET
from tidysales.functions import dates
from tidysales.functions.dates import month_lookup
from tidysales.operators import aggregates, columns, known_at, landing, lineage, national, quality, reshape, series
from tidysales.operators.reshape import raw_to_long
from tidysales.plans import folders, history, ingest, refresh
from tidysales.sinks import storage
from tidysales.sinks.storage import run_folder
from tidysales.sources import snapshots
from tidysales.sources import workbooks as wb
from tidysales.sources.snapshots import latest_ingest_date
from tidysales.sources.tables import (
    CURATED_SALES,
    EXTRACT_RUNS,
    LEGACY_SALES_WIDE,
    RAW_SALES_WIDE,
    STATE_REGIONS,
    WORKBOOK_FILES,
    XLS_WORKBOOKS,
    read_table,
)
from tidysales.streaming import jobs as stream_jobs


def oil_derivative_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest oil-derivative snapshot to its curated long table (replaced whole)."""
    raw = read_table(spark, tables_dir, RAW_SALES_WIDE)
    return refresh.oil_derivative_sales(spark, raw, run_folder(spark, "curated-oil"))


def diesel_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest diesel snapshot to its curated long table (replaced whole)."""
    raw = read_table(spark, tables_dir, RAW_SALES_WIDE)
    return refresh.diesel_sales(spark, raw, run_folder(spark, "curated-diesel"))


# ---------------------------------------------------------------- readers


def _raw(spark, d):
    return read_table(spark, d, RAW_SALES_WIDE)


def _runs(spark, d):
    return read_table(spark, d, EXTRACT_RUNS)


def _curated(spark, d):
    return read_table(spark, d, CURATED_SALES)


def _states(spark, d):
    return read_table(spark, d, STATE_REGIONS)


def _legacy(spark, d):
    return read_table(spark, d, LEGACY_SALES_WIDE)


def _files(spark, d):
    return read_table(spark, d, WORKBOOK_FILES)


def _current(spark, d):
    return lineage.current_raw_rows(_raw(spark, d), _runs(spark, d))


def _current_long(spark, d):
    return raw_to_long(_current(spark, d), keep=("dataset", "source_file", "ingest_date"), with_created_at=False)


# ---------------------------------------------------------------- reshaping


def unpivot_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row as twelve (mes, volume) rows with its four identifiers."""
    return reshape.unpivot_months(_raw(spark, tables_dir))


def unpivot_dynamic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy sheets unpivoted over whatever measure columns their schema holds."""
    return reshape.unpivot_dynamic(_legacy(spark, tables_dir), ("source_file", *LOWER_IDS))


def legacy_layout_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long monthly sales from the older sheets (months spelt out, an adjustment column)."""
    legacy = _legacy(spark, tables_dir)
    return reshape.sheet_to_long(
        legacy, ids=("source_file", *LOWER_IDS), months=month_lookup(LEGACY_MONTH_COLUMNS)
    )


def current_long_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each workbook's latest committed landing per dataset, unpivoted by month."""
    return _current_long(spark, tables_dir).drop("ingest_date")


def repivot_long_to_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide yearly rows rebuilt from the published long table."""
    return reshape.long_to_wide(_curated(spark, tables_dir))


# ---------------------------------------------------------------- lineage


def committed_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of the latest successful attempt per workbook, dataset and day."""
    return lineage.committed_raw_rows(_raw(spark, tables_dir), _runs(spark, tables_dir))


def resume_interrupted_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbooks, datasets and days whose last landing attempt failed or stopped."""
    return lineage.resume_interrupted_landings(_runs(spark, tables_dir), _raw(spark, tables_dir))


def extract_run_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged row counts of each run against the raw rows stored under its id."""
    return lineage.extract_run_reconciliation(_runs(spark, tables_dir), _raw(spark, tables_dir))


def late_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that wrote their rows on a later day than their landing day."""
    return lineage.late_landings(_raw(spark, tables_dir))


def extract_run_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing attempts per dataset and day: outcomes and durations."""
    return lineage.extract_run_durations(_runs(spark, tables_dir))


def snapshot_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month cells revised between consecutive committed landings of a workbook."""
    return lineage.snapshot_revisions(_raw(spark, tables_dir), _runs(spark, tables_dir))


def snapshot_row_count_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change of landed rows per dataset."""
    return landing.snapshot_row_count_drift(_raw(spark, tables_dir))


def format_date_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated storage path of every landed snapshot."""
    return landing.snapshot_paths(_raw(spark, tables_dir))


def source_file_volume_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States, products, years and volume of each workbook's current landing."""
    return aggregates.source_file_volume_summary(_current_long(spark, tables_dir))


def curated_vs_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys where the published table and the current committed landings disagree."""
    return aggregates.curated_vs_snapshot_diff(_curated(spark, tables_dir), _current_long(spark, tables_dir))


def clean_monthly_sales_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National monthly fact per state code and normalised product, over current landings."""
    labels = _written_labels(spark, tables_dir)
    return aggregates.clean_monthly_sales_fact(_current(spark, tables_dir), _states(spark, tables_dir), labels)


def _written_labels(spark, d):
    """State and product labels of all landed rows: a scan of two columns."""
    return aggregates.written_labels(_raw(spark, d))


def market_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How concentrated each state's yearly market of a product is among the reporting agents."""
    return national.market_concentration(_current_long(spark, tables_dir), _states(spark, tables_dir), _written_labels(spark, tables_dir))


def unified_sales_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly volume per state and product from the old sheets of the 1990s to the current landings."""
    return national.unified_sales_history(_current_long(spark, tables_dir), _legacy(spark, tables_dir), _states(spark, tables_dir))


def snapshot_validity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sheet row once per period in which it stood."""
    return known_at.snapshot_validity_history(_raw(spark, tables_dir), _runs(spark, tables_dir))


def sales_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National volume of every sales month as known at each month's end."""
    return known_at.sales_vintages(_raw(spark, tables_dir), _runs(spark, tables_dir))


# ---------------------------------------------------------------- quality


def total_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose TOTAL disagrees with the sum of their months."""
    return quality.total_mismatch_report(_raw(spark, tables_dir))


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows unfit for the curated table, with their reasons; fit rows go on to the long table."""
    folder = run_folder(spark, "quarantine")
    stored = history.quarantine_and_publish(spark, _raw(spark, tables_dir), f"{folder}/quarantine", f"{folder}/curated")
    return quality.quarantine_report(stored)


def duplicate_wide_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that occur more than once, with the number of copies."""
    return quality.duplicate_wide_rows(_raw(spark, tables_dir))


def natural_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the published table held by more than one row."""
    return quality.natural_key_conflicts(_curated(spark, tables_dir))


def region_state_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State and region pairs whose state is unknown or region is wrong."""
    return quality.region_state_mismatch(_raw(spark, tables_dir), _states(spark, tables_dir))


def label_normalization_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product and state labels as written, with their normalised key and counts."""
    return quality.label_normalization_catalog(_raw(spark, tables_dir))


def null_cell_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank cells, missing totals and blank rows per dataset and landed day."""
    return quality.null_cell_profile(_raw(spark, tables_dir))


def approx_distinct_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct sheet rows and workbooks per dataset and landed day."""
    return series.approx_distinct_series(_raw(spark, tables_dir))


# ---------------------------------------------------------------- reports on the curated table


def monthly_product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National monthly volume of each product."""
    return aggregates.monthly_product_totals(_curated(spark, tables_dir))


def state_annual_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly volume of each product in each state."""
    return aggregates.state_annual_totals(_curated(spark, tables_dir))


def regional_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly volume per region."""
    return aggregates.regional_monthly_totals(_curated(spark, tables_dir), _states(spark, tables_dir))


def state_code_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long rows with the state code and region added."""
    return aggregates.state_code_enrichment(_curated(spark, tables_dir), _states(spark, tables_dir))


def quarterly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly volume of each product in each state."""
    return aggregates.quarterly_totals(_curated(spark, tables_dir))


def product_share_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each product in a state's monthly volume."""
    return aggregates.product_share_by_state(_curated(spark, tables_dir))


def top_states_per_product_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest states of each product and year, ties kept."""
    return aggregates.top_states_per_product_year(_curated(spark, tables_dir))


def national_share_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state's share of the national yearly volume of a product."""
    return aggregates.national_share_by_state(_curated(spark, tables_dir))


def seasonality_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each calendar month's volume of a product against its average month."""
    return aggregates.seasonality_index(_curated(spark, tables_dir))


def series_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last reported month of every series and the months missing between."""
    return aggregates.series_coverage_gaps(_curated(spark, tables_dir))


def cube_state_product_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly totals at every level of state, product and year."""
    return aggregates.cube_state_product_year(_curated(spark, tables_dir))


def diesel_cross_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diesel in the oil-derivative dataset against the diesel dataset."""
    return aggregates.diesel_cross_check(_curated(spark, tables_dir))


def curated_dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the latest run of each key of the published table."""
    return aggregates.curated_dedup_latest(_curated(spark, tables_dir))


def year_over_year_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly volume of each series against the same month a year earlier."""
    return series.year_over_year_change(_curated(spark, tables_dir))


def rolling_12_month_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing twelve-month volume of every series."""
    return series.rolling_12_month_volume(_curated(spark, tables_dir))


def year_to_date_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative volume since January of every series."""
    return series.year_to_date_cumulative(_curated(spark, tables_dir))


def series_linear_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares monthly trend of every series."""
    return series.series_linear_trend(_curated(spark, tables_dir))


def volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months far from the usual level of their series."""
    return series.volume_anomalies(_curated(spark, tables_dir))


def missing_month_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series with their inner missing months filled on a straight line."""
    return series.missing_month_imputation(_curated(spark, tables_dir))


def monthly_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next twelve months of every series from its trend and calendar-month effect."""
    return series.monthly_volume_forecast(_curated(spark, tables_dir))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors that the forecast would have made over each series' last twelve months."""
    return series.forecast_backtest(_curated(spark, tables_dir))


def seasonal_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States grouped by the shape of their seasonal profile per product."""
    return series.seasonal_profile_clusters(_curated(spark, tables_dir))


def approx_volume_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of volumes per product and year."""
    return series.approx_volume_quantiles(_curated(spark, tables_dir))


# ---------------------------------------------------------------- landing folder


def file_basename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File name of every landed file."""
    return landing.file_names(_files(spark, tables_dir))


def scan_workbook_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbooks of the landing folder with name, size, time and folder day."""
    return landing.workbook_listing(_files(spark, tables_dir))


def workbook_latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivery to use for each workbook name: the most recently modified."""
    return landing.workbook_latest_versions(_files(spark, tables_dir))


# ---------------------------------------------------------------- raw store and snapshots


def scan_daily_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest oil-derivative snapshot's sheet columns (fails when the day is missing)."""
    raw = _raw(spark, tables_dir)
    day = latest_ingest_date(raw, OIL_DATASET)
    return snapshots.scan_daily_snapshot(raw, OIL_DATASET, day)


def split_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows stored per dataset and day, with the rows each partition reads back."""
    return storage.split_datasets(spark, _raw(spark, tables_dir), run_folder(spark, "raw-store"))


def snapshot_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long rows of every landed day of both datasets, stored by dataset and day."""
    return history.snapshot_backfill(spark, _raw(spark, tables_dir), run_folder(spark, "backfill"))


# ---------------------------------------------------------------- workbooks


def _decoded(spark, tables_dir, name):
    folder = run_folder(spark, name)
    return ingest.stage_decoded(spark, wb.xlsx_files(_files(spark, tables_dir)), f"{folder}/decoded"), folder


def workbook_sheet_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheets and pivot caches of every readable workbook."""
    decoded, _ = _decoded(spark, tables_dir, "catalog")
    return wb.sheet_catalog(decoded)


def extract_pivot_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records behind the pivot tables of every workbook; undecodable files are recorded aside."""
    decoded, folder = _decoded(spark, tables_dir, "pivot-cache")
    undecodable = decoded.where(F.col("kind") == "error").select("path", "status", "error")
    undecodable.write.mode("overwrite").parquet(f"{folder}/undecodable")
    return wb.pivot_cache_records(decoded)


def unaccent_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the sheet at position 1, under its header names without accents."""
    decoded, _ = _decoded(spark, tables_dir, "sheets")
    return wb.unaccented_sheet(decoded, 1)


def workbook_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of the landing folder that cannot be landed, with the reason."""
    files = _files(spark, tables_dir)
    decoded, _ = _decoded(spark, tables_dir, "quarantine")
    return wb.workbook_quarantine(files, decoded)


def ingest_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest folder day whose workbooks land rows, decoded and landed as raw rows."""
    files = _files(spark, tables_dir)
    folder = run_folder(spark, "ingest")
    day = ingest.latest_landable_day(spark, files, f"{folder}/days", all_datasets=False)
    return ingest.ingest_workbooks(
        spark, files, day, f"{folder}/raw", f"{folder}/quarantine", f"{folder}/stage"
    )


def fuel_sales_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh of the latest folder day that lands both datasets."""
    files = _files(spark, tables_dir)
    folder = run_folder(spark, "etl")
    day = ingest.latest_landable_day(spark, files, f"{folder}/days", all_datasets=True)
    return ingest.fuel_sales_etl(spark, files, day, folder, table_prefix="fuel_")


def xls_workbook_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide rows of both datasets from all legacy binary workbooks; unreadable files are recorded aside."""
    return ingest.xls_workbook_rows(spark, read_table(spark, tables_dir, XLS_WORKBOOKS), run_folder(spark, "xls"))


def national_sales_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National sales from all delivered workbooks of both formats, published as one SQL table."""
    binary = read_table(spark, tables_dir, XLS_WORKBOOKS)
    return folders.national_sales_release(spark, _files(spark, tables_dir), binary, _states(spark, tables_dir), run_folder(spark, "release"))


# ---------------------------------------------------------------- streams over the landed raw table


def _landed(d):
    return stream_jobs.stored_table(d, RAW_SALES_WIDE)


def streaming_sales_unpivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows streamed into the long table, restartable from the checkpoint."""
    folder = run_folder(spark, "stream-unpivot")
    return stream_jobs.run_sales_unpivot(
        spark, _landed(tables_dir), f"{folder}/long", f"{folder}/checkpoint", pattern="*"
    )


def streaming_landing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of landed rows per dataset and day, on time and late."""
    folder = run_folder(spark, "stream-counts")
    return stream_jobs.run_landing_counts(
        spark, _landed(tables_dir), f"{folder}/counts", f"{folder}/checkpoint", pattern="*"
    )


def streaming_latest_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest landed value of every workbook month cell, kept as rows stream in."""
    folder = run_folder(spark, "stream-cells")
    return stream_jobs.run_latest_volume(
        spark, _landed(tables_dir), f"{folder}/cells", f"{folder}/checkpoint", pattern="*"
    )


def streaming_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed raw rows validated: the quarantined rows with their reasons."""
    folder = run_folder(spark, "stream-quarantine")
    return stream_jobs.run_quarantine(
        spark, _landed(tables_dir), f"{folder}/long", f"{folder}/quarantine", f"{folder}/checkpoint", pattern="*"
    )


# ---------------------------------------------------------------- building blocks over all landed rows


def _sheets(spark, tables_dir):
    """All landed rows as the sheets held them, without the columns that a landing adds."""
    return _raw(spark, tables_dir).drop(*LANDING_COLUMNS)


def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed raw table, with the schema from the Parquet footer."""
    return _raw(spark, tables_dir)


def sink_raw_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw wide rows, TOTAL included, written as Parquet and read back."""
    path = f"{run_folder(spark, 'raw-copy')}/raw"
    storage.overwrite_table(_raw(spark, tables_dir), path)
    return spark.read.parquet(path)


def scan_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the sheet at position 1 of every readable workbook, under its header as written."""
    decoded, _ = _decoded(spark, tables_dir, "sheet-scan")
    return wb.sheet_rows_with_header(decoded, 1)


def drop_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed rows without its annual TOTAL column."""
    return columns.drop_total(_sheets(spark, tables_dir))


def lowercase_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed rows, TOTAL dropped, with lower-case column names."""
    return columns.lowercase_columns(columns.drop_total(_sheets(spark, tables_dir)))


def alias_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed rows, lower-cased, with estado copied to uf and combustivel to product."""
    sheet = columns.lowercase_columns(columns.drop_total(_sheets(spark, tables_dir)))
    return sheet.select("*", *columns.alias_columns({"estado": "uf", "combustivel": "product"}))


def constant_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed rows, lower-cased, with the constant unit column."""
    sheet = columns.lowercase_columns(columns.drop_total(_sheets(spark, tables_dir)))
    return sheet.select("*", columns.constant_unit())


def project_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed rows as the six output columns of the long table."""
    return reshape.sheet_to_long(_sheets(spark, tables_dir))


def load_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed rows as long rows, stamped with one load instant."""
    return reshape.sheet_to_long(_sheets(spark, tables_dir))


def month_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpivoted raw rows with the month number of their month label (NULL for other labels)."""
    return reshape.unpivot_months(_raw(spark, tables_dir)).withColumn("month", dates.month_number(F.col("mes")))


def concat_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpivoted raw rows with their unpadded 'year-month' label (NULL when a part is NULL)."""
    months = month_number(spark, tables_dir)
    return months.withColumn("label", dates.concat_year_month(F.col("ano"), F.col("month")))


def parse_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpivoted raw rows with the first day of the month their label names (NULL if not a date)."""
    labelled = concat_year_month(spark, tables_dir)
    return labelled.withColumn("year_month", dates.parse_year_month(F.col("label")))


def month_over_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly volume of each series against the month before."""
    return series.month_over_month_change(_curated(spark, tables_dir))


def dataset_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest load and latest reported month of each dataset of the published table."""
    return aggregates.dataset_freshness(_curated(spark, tables_dir))
