"""Streams over the landing folder: cut into batches, stopped and restarted, they give the batch answer."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tidysales import entrypoints
from tidysales.operators.quality import quarantine_report, quarantine_split
from tidysales.operators.reshape import raw_to_long
from tidysales.sources.tables import RAW_SCHEMA, read_table
from tidysales.streaming import jobs


@pytest.fixture(scope="module")
def raw(spark):
    return read_table(spark, tables("odd"), "raw_sales_wide")


def land_files(raw, folder, days):
    """Write the raw rows of some landing days as one Parquet file per day, oldest first."""
    for day in days:
        raw.where(F.col("ingest_date") == day).coalesce(1).write.mode("overwrite").parquet(f"{folder}/staging/{day}")
        staged = f"{folder}/staging/{day}"
        part = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
        os.replace(os.path.join(staged, part), os.path.join(folder, "landing", f"{day}.parquet"))


def split_days(raw):
    days = sorted(r[0] for r in raw.select("ingest_date").distinct().collect())
    return days[: len(days) // 2], days[len(days) // 2:]


@pytest.fixture()
def landing(raw, scratch):
    os.makedirs(f"{scratch}/landing")
    return scratch


def rows(df, drop=()):
    return sorted((tuple(r) for r in df.drop(*drop).collect()), key=repr)


def test_unpivot_restart_neither_loses_nor_repeats(spark, raw, landing):
    first, second = split_days(raw)
    land_files(raw, landing, first)
    out = f"{landing}/long"
    jobs.run_sales_unpivot(spark, f"{landing}/landing", out, f"{landing}/ckpt", files_per_batch=3)
    land_files(raw, landing, second)
    got = jobs.run_sales_unpivot(spark, f"{landing}/landing", out, f"{landing}/ckpt", files_per_batch=5)
    want = raw_to_long(raw, keep=("dataset", "ingest_date", "source_file"))
    assert rows(got, ["created_at"]) == rows(want, ["created_at"])


def test_landing_counts(spark, raw, landing):
    first, second = split_days(raw)
    land_files(raw, landing, first)
    jobs.run_landing_counts(spark, f"{landing}/landing", f"{landing}/counts", f"{landing}/ckpt", files_per_batch=4)
    land_files(raw, landing, second)
    got = jobs.run_landing_counts(spark, f"{landing}/landing", f"{landing}/counts", f"{landing}/ckpt", files_per_batch=7)
    assert spark.conf.get("spark.sql.session.timeZone") in ("UTC", "Etc/UTC")
    late = F.datediff(F.to_date("landed_at"), F.col("ingest_date")) > 1
    want = raw.groupBy("dataset", "ingest_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(~late, 1)).alias("on_time_rows"),
        F.count(F.when(late, 1)).alias("late_rows"), F.countDistinct("run_id").alias("runs"),
    )
    assert rows(got) == rows(want)


def test_latest_volume_matches_brute_force(spark, raw, landing):
    days = sorted(r[0] for r in raw.select("ingest_date").distinct().collect())
    land_files(raw, landing, days[::2])  # every other day first, the rest later: late arrivals
    jobs.run_latest_volume(spark, f"{landing}/landing", f"{landing}/cells", f"{landing}/ckpt", files_per_batch=5)
    land_files(raw, landing, days[1::2])
    got = jobs.run_latest_volume(spark, f"{landing}/landing", f"{landing}/cells", f"{landing}/ckpt", files_per_batch=3)
    # Brute force: every cell's rows sorted by (landed_at, run_id, volume with NULL lowest), last one kept.
    brute = {}
    for r in jobs.cells(raw).collect():
        key = (r.dataset, r.source_file, r.COMBUSTIVEL, r.ANO, r.REGIAO, r.ESTADO, r.month)
        rank = (r.landed_at, r.run_id, r.volume is not None, r.volume or 0.0)
        if key not in brute or rank > brute[key][0]:
            brute[key] = (rank, (r.volume, r.landed_at, r.ingest_date, r.run_id))
    have = {tuple(r[:7]): tuple(r[7:]) for r in got.collect()}
    assert have == {k: v for k, (_, v) in brute.items()}
    stored = spark.read.parquet(f"{landing}/cells")
    assert stored.count() == stored.select(*jobs.ROW_KEY).distinct().count() == len({k[:-1] for k in brute})


def test_upsert_replayed_after_a_stop(spark, scratch):
    def put(batch_id, *rows):
        changed = spark.createDataFrame(rows, "k string, part int, v int")
        jobs.upsert_batch(changed, batch_id, ("k", "part"), ("part",), f"{scratch}/table", f"{scratch}/work")
        return {tuple(r) for r in spark.read.parquet(f"{scratch}/table").select("k", "part", "v").collect()}

    put(0, ("a", 1, 1), (None, 1, 1), ("b", 2, 1))
    after = put(1, (None, 1, 2), ("c", 3, 2))
    assert after == {("a", 1, 1), (None, 1, 2), ("b", 2, 1), ("c", 3, 2)}
    assert put(1, (None, 1, 2), ("c", 3, 2)) == after
    # A replay does not read the table, which the stopped attempt may have left without some parts.
    spark.createDataFrame([("x", 9, 9)], "k string, part int, v int").selectExpr("*", "0 bucket", "0L batch_id").write.mode(
        "overwrite").partitionBy("bucket").parquet(f"{scratch}/table")
    assert put(1, (None, 1, 2), ("c", 3, 2)) >= {("a", 1, 1), (None, 1, 2), ("c", 3, 2)}


@pytest.mark.parametrize("job, results", [
    (entrypoints.streaming_landing_counts, 6),
    (entrypoints.streaming_latest_volume, 120),  # the three rows without a year are one sheet row
    (entrypoints.streaming_sales_unpivot, 144),
    (entrypoints.streaming_quarantine, 3),
])
def test_table_is_streamed_from_a_file_a_folder_and_partitions(spark, scratch, job, results):
    """The same rows come in whether the raw table is one file, a folder of files, or partitioned by dataset and day."""
    day = dt.date(2022, 3, 1)
    landed = dt.datetime(2022, 3, 1, 5, tzinfo=dt.timezone.utc)
    made = [
        (f"d{i % 2}", day + dt.timedelta(i % 3), i, "a.xls", landed, "GLP", 2000 + i if i % 4 else None, "SUL", "PARANÁ", *[float(i)] * 13)
        for i in range(12)
    ]
    raw = spark.createDataFrame(made, RAW_SCHEMA)
    raw.repartition(3).write.parquet(f"{scratch}/folder/raw_sales_wide.parquet")
    raw.write.partitionBy("dataset", "ingest_date").parquet(f"{scratch}/days/raw_sales_wide.parquet")
    raw.coalesce(1).write.parquet(f"{scratch}/staged")
    os.makedirs(f"{scratch}/file")
    part = next(f for f in os.listdir(f"{scratch}/staged") if f.endswith(".parquet"))
    os.replace(f"{scratch}/staged/{part}", f"{scratch}/file/raw_sales_wide.parquet")
    file, folder, days = (rows(job(spark, f"{scratch}/{kind}"), ["created_at"]) for kind in ("file", "folder", "days"))
    assert len(file) == results
    assert folder == file and days == file


def test_quarantine_stream(spark, raw, landing):
    first, second = split_days(raw)
    land_files(raw, landing, first)
    args = (f"{landing}/landing", f"{landing}/long", f"{landing}/quarantine", f"{landing}/ckpt")
    jobs.run_quarantine(spark, *args, files_per_batch=6)
    land_files(raw, landing, second)
    got = jobs.run_quarantine(spark, *args, files_per_batch=6)
    fit, bad = quarantine_split(raw)
    assert rows(got) == rows(quarantine_report(bad))
    long = jobs.read_long_table(spark, f"{landing}/long")
    assert long.count() == 12 * fit.count()
