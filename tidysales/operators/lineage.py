"""Landing lineage: which runs committed, which raw rows are current, what to rerun.

The run log holds one line per landing attempt (some lines repeated).  It is far smaller
than the raw table, so every choice of runs is made on the log first, and only the chosen
run ids, stored so that the planner knows their size, meet the raw rows.  Per-group choices use
aggregations (max_by) that combine map-side, never windows that gather a group in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidysales.config import MONTH_COLUMNS, STATUS_FAILED, STATUS_RUNNING, STATUS_SUCCESS, TOTAL_COLUMN
from tidysales.functions.dates import utc_date
from tidysales.operators.joins import stored_side

TRIPLE = ("dataset", "source_file", "ingest_date")


def distinct_log(runs: DataFrame) -> DataFrame:
    """The run log with repeated lines counted once.

    Lines equal in run_id are whole copies, so a distinct over all columns keeps one line per
    run; unlike keeping the first line per run id, it plans as a hash aggregation.
    """
    return runs.distinct()


def committed_runs(runs: DataFrame) -> DataFrame:
    """Runs with a 'success' line in the log."""
    return distinct_log(runs).where(F.col("status") == STATUS_SUCCESS)


def chosen_committed_runs(runs: DataFrame) -> DataFrame:
    """Per (dataset, source_file, run day): the committed run with the latest start.

    Ties on started_at go to the larger run_id.  Columns: dataset, source_file,
    ingest_date, run_id, started_at.
    """
    return (
        committed_runs(runs)
        .groupBy("dataset", "source_file", F.col("run_date").alias("ingest_date"))
        .agg(F.max_by("run_id", F.struct("started_at", "run_id")).alias("run_id"))
    )


def rows_of_runs(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Raw rows whose (run_id, dataset, source_file, ingest_date) is one of the given runs."""
    return raw.join(runs.select("run_id", *TRIPLE), on=["run_id", *TRIPLE], how="left_semi")


def _stored_runs(runs: DataFrame) -> DataFrame:
    """Chosen runs as a stored join side that also prunes the raw table's days.

    Spark prunes partitions at run time only by a side with a filter, so the side keeps its status and is
    filtered on it once more.
    """
    return stored_side(runs.withColumn("status", F.lit(STATUS_SUCCESS))).where(F.col("status") == STATUS_SUCCESS)


def committed_raw_rows(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Raw rows of the latest successful attempt per workbook, dataset and day, unchanged.

    Rows of failed, running or unlogged runs and of earlier attempts are dropped; repeated
    rows inside a kept run stay repeated.
    """
    return rows_of_runs(raw, _stored_runs(chosen_committed_runs(runs)))


def landed_triples(raw: DataFrame) -> DataFrame:
    """Distinct (dataset, source_file, ingest_date) of the raw rows (combined map-side)."""
    return raw.select(*TRIPLE).distinct()


def current_runs(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Per (dataset, source_file): its latest landed day that has a committed run, and that run."""
    chosen = chosen_committed_runs(runs)
    eligible = landed_triples(raw).join(chosen, on=list(TRIPLE))
    return eligible.groupBy("dataset", "source_file").agg(
        F.max_by(F.struct("ingest_date", "run_id"), "ingest_date").alias("pick")
    ).select("dataset", "source_file", "pick.ingest_date", "pick.run_id")


def current_raw_rows(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Raw rows of each workbook's latest committed landing per dataset."""
    return rows_of_runs(raw, _stored_runs(current_runs(raw, runs)))


def resume_interrupted_landings(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """Work list for a restart: (run_date, dataset, source_file) whose last attempt failed or stopped.

    The last attempt has the highest attempt number, then the later start, then the larger
    run id.  stale_rows tells whether raw rows of the group's unsuccessful runs are stored.
    """
    log = distinct_log(runs)
    group = ["run_date", "dataset", "source_file"]
    last = log.groupBy(*group).agg(
        F.max_by(F.struct("status", "error"), F.struct("attempt", "started_at", "run_id")).alias("last"),
        F.countDistinct("run_id").alias("attempts"),
    )
    todo = last.where(F.col("last.status").isin(STATUS_FAILED, STATUS_RUNNING))
    unfinished = log.where(F.col("status") != STATUS_SUCCESS).select(
        "run_id", "dataset", "source_file", F.col("run_date").alias("ingest_date")
    )
    stale = (
        rows_of_runs(raw.select("run_id", *TRIPLE), stored_side(unfinished))
        .select(*TRIPLE)
        .distinct()
        .withColumnRenamed("ingest_date", "run_date")
        .withColumn("stale_rows", F.lit(True))
    )
    return (
        todo.join(stale, on=group, how="left")
        .select(
            "run_date",
            "dataset",
            "source_file",
            F.col("last.status").alias("last_status"),
            F.when(F.col("last.status") == STATUS_RUNNING, F.lit(None).cast("string"))
            .otherwise(F.col("last.error"))
            .alias("last_error"),
            F.col("attempts").cast("bigint"),
            F.coalesce(F.col("stale_rows"), F.lit(False)).alias("stale_rows"),
        )
    )


def extract_run_reconciliation(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """Rows each run logged against raw rows stored under its run id (one row per run id)."""
    log = distinct_log(runs).select("run_id", "status", "rows_landed")
    found = raw.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_found"))
    joined = log.join(found, on="run_id", how="full_outer")
    rows_found = F.coalesce(F.col("rows_found"), F.lit(0)).cast("bigint")
    return joined.select(
        "run_id",
        "status",
        "rows_landed",
        rows_found.alias("rows_found"),
        F.when(F.col("rows_landed").isNotNull(), F.col("rows_landed") == rows_found).alias("matches"),
    )


def late_landings(raw: DataFrame) -> DataFrame:
    """Runs whose rows were written on a later UTC day than the day they were landed under."""
    per_run = raw.groupBy("run_id", "dataset", "source_file", "ingest_date").agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows")
    )
    days = F.datediff(utc_date(F.col("landed_at")), F.col("ingest_date"))
    return per_run.where(days > 0).select(
        "run_id", "dataset", "source_file", "ingest_date", "landed_at",
        days.cast("int").alias("days_late"), "rows",
    )


def extract_run_durations(runs: DataFrame) -> DataFrame:
    """Per dataset and run day: attempts, how they ended, files, and durations of finished ones."""
    log = distinct_log(runs)
    seconds = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    status = F.col("status")
    return log.groupBy("dataset", "run_date").agg(
        F.countDistinct("run_id").alias("attempts"),
        F.count(F.when(status == STATUS_SUCCESS, 1)).alias("succeeded"),
        F.count(F.when(status == STATUS_FAILED, 1)).alias("failed"),
        F.count(F.when(status == STATUS_RUNNING, 1)).alias("stopped"),
        F.countDistinct("source_file").alias("files"),
        F.avg(seconds).alias("avg_seconds"),
        F.max(seconds).alias("max_seconds"),
    )


IDENTITY = ("COMBUSTIVEL", "ANO", "REGIAO", "ESTADO")


def snapshot_revisions(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Month cells a workbook revised between consecutive committed landings of a dataset.

    A landing is the committed run chosen per (dataset, source_file, day), its exact repeats
    counted once; an identity with two different rows (TOTAL included) in one landing is skipped.  A window
    over (dataset, source_file, identity) ordered by day gives each row its previous
    occurrence (NULL identity parts group together); it is compared only when that
    occurrence is on the workbook's previous landing day, taken from a scan of the landing
    columns alone.  The twelve month pairs are then unpivoted and compared.
    """
    chosen = stored_side(chosen_committed_runs(runs))
    landed = rows_of_runs(raw, chosen).select(*TRIPLE, *IDENTITY, *MONTH_COLUMNS, TOTAL_COLUMN).distinct()
    single = landed.groupBy(*TRIPLE, *IDENTITY).agg(
        F.count(F.lit(1)).alias("n"), F.first(F.struct(*MONTH_COLUMNS)).alias("new")
    ).where(F.col("n") == 1)
    days = rows_of_runs(raw.select("run_id", *TRIPLE), chosen).select(*TRIPLE).distinct()
    prev_day = F.lag("ingest_date").over(Window.partitionBy("dataset", "source_file").orderBy("ingest_date"))
    pairs = days.withColumn("prev_ingest_date", prev_day).where(F.col("prev_ingest_date").isNotNull())
    history = Window.partitionBy("dataset", "source_file", *IDENTITY).orderBy("ingest_date")
    with_prev = single.select(
        *TRIPLE, *IDENTITY, "new",
        F.lag("ingest_date").over(history).alias("seen_before"),
        F.lag("new").over(history).alias("old"),
    )
    both = with_prev.join(stored_side(pairs), on=list(TRIPLE)).where(F.col("seen_before") == F.col("prev_ingest_date"))
    cells = F.array(
        *[
            F.struct(F.lit(i).alias("month"), F.col(f"old.{m}").alias("old_volume"), F.col(f"new.{m}").alias("new_volume"))
            for i, m in enumerate(MONTH_COLUMNS, start=1)
        ]
    )
    exploded = both.select(*TRIPLE, "prev_ingest_date", *IDENTITY, F.inline(cells))
    o, n = F.col("old_volume"), F.col("new_volume")
    change = (
        F.when(o.isNotNull() & n.isNotNull() & (o != n), F.lit("changed"))
        .when(o.isNull() & n.isNotNull(), F.lit("filled"))
        .when(o.isNotNull() & n.isNull(), F.lit("blanked"))
    )
    return exploded.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "dataset", "source_file", "ingest_date", "prev_ingest_date", *IDENTITY,
        F.col("month").cast("int").alias("month"), "old_volume", "new_volume", "change",
    )
