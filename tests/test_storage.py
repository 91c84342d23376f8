"""Writes really land and read back: snapshots by day, overwrites, SQL tables, calendar values."""

import datetime as dt
import json
import os
import re
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tests.conftest import ROOT, tables
from tidysales.operators.aggregates import NATURAL_KEY
from tidysales.plans.history import curated_upsert, merge_curated, snapshot_backfill
from tidysales.plans.refresh import curated_long_for_day, refresh_curated
from tidysales.sinks import storage
from tidysales.sources.snapshots import MissingSnapshotError, scan_daily_snapshot
from tidysales.sources.tables import read_table

OIL = "sales_of_oil_derivative_fuels"
DAY1, DAY2 = dt.date(2022, 2, 18), dt.date(2022, 2, 19)


@pytest.fixture(scope="module")
def raw(spark):
    return read_table(spark, tables("sf0.001"), "raw_sales_wide")


def test_snapshot_sequence(spark, raw, scratch):
    rows = raw.where(F.col("dataset") == OIL).drop("ingest_date")
    store = f"{scratch}/raw"
    storage.land_partitions(rows.withColumn("ingest_date", F.lit(DAY1)), store)
    storage.land_partitions(rows.withColumn("ingest_date", F.lit(DAY2)), store)
    later = rows.where(F.col("ANO") >= 2015).withColumn("ingest_date", F.lit(DAY2))
    storage.land_partitions(later, store)
    stored = storage.read_partitioned(spark, store)
    assert stored.where(F.col("ingest_date") == DAY1).count() == rows.count()
    assert stored.where(F.col("ingest_date") == DAY2).count() == later.count()

    curated = f"{scratch}/curated"
    refresh_curated(spark, stored, OIL, curated, DAY2)
    before = spark.read.parquet(curated).count()
    with pytest.raises(MissingSnapshotError):
        refresh_curated(spark, stored, OIL, curated, dt.date(2022, 2, 20))
    assert spark.read.parquet(curated).count() == before == 12 * later.count()
    with pytest.raises(storage.EmptyLandingError):
        storage.land_partitions(later.limit(0), store)


def test_day_scan_prunes_partitions_and_has_no_shuffle(spark, raw, scratch):
    store = f"{scratch}/raw"
    storage.land_partitions(raw, store)
    stored = storage.read_partitioned(spark, store)
    day = raw.agg(F.max("ingest_date")).first()[0]
    plan = curated_long_for_day(stored, OIL, day)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dataset" in plan or "PartitionFilters: [isnotnull(ingest_date" in plan
    assert "Exchange" not in plan and "Python" not in plan
    assert scan_daily_snapshot(stored, OIL, day).columns[:4] == ["COMBUSTIVEL", "ANO", "REGIAO", "ESTADO"]


def test_overwrite_replaces_everything(spark, raw, scratch):
    path = f"{scratch}/t"
    curated = read_table(spark, tables("sf0.001"), "curated_sales")
    storage.overwrite_table(curated.select("year_month", "uf", "product", "unit", "volume", "created_at"), path)
    out = refresh_curated(spark, raw, OIL, path)
    day = raw.where(F.col("dataset") == OIL).agg(F.max("ingest_date")).first()[0]
    assert out.count() == 12 * raw.where((F.col("dataset") == OIL) & (F.col("ingest_date") == day)).count()
    assert out.select("created_at").distinct().count() == 1


def test_sql_table_sees_latest_write(spark, raw, scratch):
    path = f"{scratch}/published"
    curated = read_table(spark, tables("sf0.001"), "curated_sales")
    storage.overwrite_table(curated.select("year_month", "uf", "product", "unit", "volume", "created_at"), path)
    storage.register_sql_table(spark, "test_published", path)
    assert spark.sql("SELECT count(*) FROM test_published").first()[0] == curated.count()
    refresh_curated(spark, raw, "sales_of_diesel", path, table_name="test_published")
    n = spark.sql("SELECT count(*) FROM test_published").first()[0]
    assert n == spark.read.parquet(path).count() != curated.count()
    other = f"{scratch}/published2"
    storage.overwrite_table(curated.limit(5).select("year_month", "uf", "product", "unit", "volume", "created_at"), other)
    storage.register_sql_table(spark, "test_published", other)
    assert spark.sql("SELECT count(*) FROM test_published").first()[0] == 5


def test_calendar_round_trip(spark, scratch):
    values = spark.createDataFrame(
        [("date", dt.date(1500, 1, 1), None), ("date", dt.date(1582, 10, 10), None),
         ("timestamp", None, dt.datetime(1800, 1, 1, 1, 2, 3, 123456, tzinfo=dt.timezone.utc))],
        "kind string, day date, ts timestamp",
    )
    saved = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        out = {(r.kind, r.written, r.read_back) for r in storage.calendar_roundtrip(spark, values, f"{scratch}/c").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)
    assert out == {
        ("date", "1500-01-01", "1500-01-01"),
        ("date", "1582-10-10", "1582-10-10"),
        ("timestamp", "1800-01-01 01:02:03.123456", "1800-01-01 01:02:03.123456"),
    }


def test_split_counts_and_backfill(spark, raw, scratch):
    counts = {(r.dataset, r.ingest_date): r.rows for r in storage.split_datasets(spark, raw, f"{scratch}/s").collect()}
    expected = {(r.dataset, r.ingest_date): r["count"] for r in raw.groupBy("dataset", "ingest_date").count().collect()}
    assert counts == expected
    back = snapshot_backfill(spark, raw, f"{scratch}/b")
    assert back.count() == 12 * raw.count()
    assert back.groupBy("dataset", "ingest_date").agg(F.countDistinct("created_at").alias("n")).where("n > 1").count() == 0


BACKFILL = """
import sys
from pyspark.sql import SparkSession, functions as F
from tidysales.plans.history import snapshot_backfill
from tidysales.config import MONTH_COLUMNS

folder = sys.argv[1]
spark = (
    SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
    .config("spark.eventLog.enabled", "true").config("spark.eventLog.dir", f"file://{folder}/events")
    .config("spark.eventLog.compress", "false").config("spark.eventLog.rolling.enabled", "false").getOrCreate()
)
raw = spark.range(0, 3000, 1, 3).select(
    F.lit("d").alias("dataset"), F.date_add(F.lit("2022-01-01").cast("date"), (F.col("id") % 5).cast("int")).alias("ingest_date"),
    F.lit("p").alias("COMBUSTIVEL"), F.lit(2020).cast("long").alias("ANO"), F.lit("r").alias("REGIAO"), F.lit("s").alias("ESTADO"),
    *[(F.col("id") + i).cast("double").alias(m) for i, m in enumerate(MONTH_COLUMNS)],
)
assert snapshot_backfill(spark, raw, f"{folder}/long").select("volume").toPandas().shape[0] == 36000
spark.stop()
"""


def test_backfill_shuffles_and_sorts_wide_rows_once(tmp_path):
    """Each raw row is shuffled once, and the sort by partition comes before the unpivot, not after it."""
    (tmp_path / "events").mkdir()
    env = os.environ | {"PYTHONPATH": ROOT}
    subprocess.run([sys.executable, "-c", BACKFILL, str(tmp_path)], check=True, env=env, timeout=300)
    events = [json.loads(line) for log in (tmp_path / "events").iterdir() for line in log.read_text().splitlines()]
    tasks = [e["Task Metrics"]["Shuffle Write Metrics"] for e in events if e["Event"] == "SparkListenerTaskEnd"]
    assert sum(t["Shuffle Records Written"] for t in tasks) == 3000
    plans = [e["physicalPlanDescription"] for e in events if e["Event"].endswith("SQLExecutionStart")]
    (write,) = [p for p in plans if "InsertIntoHadoopFsRelationCommand" in p]
    assert re.findall(r"\b(Expand|Sort|Exchange) \(\d+\)", write.split("\n\n")[0]) == ["Expand", "Sort", "Exchange"]


def test_more_partitions_than_open_files(spark, scratch):
    """Rows in mixed order over more days than files may be open: all land, in one file per day."""
    days = storage.OPEN_FILES + 9
    day = F.date_add(F.lit(DAY1), (F.col("id") * 7 % days).cast("int"))
    rows = spark.range(20 * days).select(F.lit("d").alias("dataset"), day.alias("ingest_date"), "id").coalesce(1)
    storage.land_partitions(rows, scratch, rebalance=False)
    stored = storage.read_partitioned(spark, scratch)
    assert sorted(map(tuple, stored.select(*rows.columns).collect())) == sorted(map(tuple, rows.collect()))
    assert len(stored.inputFiles()) == days
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_merge_replaces_keys_as_sets(spark):
    schema = "dataset string, year_month date, uf string, product string, unit string, volume double, created_at timestamp"
    old_t, new_t = dt.datetime(2022, 1, 1), dt.datetime(2022, 2, 1)
    jan = dt.date(2021, 1, 1)
    # Made-up published rows: a repeated key, a NULL state, a NULL month, an untouched key.
    curated = spark.createDataFrame([
        ("d", jan, "A", "p", "m3", 1.0, old_t), ("d", jan, "A", "p", "m3", 2.0, old_t),
        ("d", jan, None, "p", "m3", 3.0, old_t), ("d", None, "A", "p", "m3", 4.0, old_t),
        ("d", dt.date(2021, 2, 1), "A", "p", "m3", 5.0, old_t),
    ], schema)
    new = spark.createDataFrame([
        ("d", jan, "A", "p", "m3", 9.0, new_t), ("d", jan, None, "p", "m3", None, new_t),
        ("d", None, "A", "p", "m3", 8.0, new_t),
    ], schema)
    got = sorted(((r.uf, r.year_month, r.volume) for r in merge_curated(curated, new).collect()), key=repr)
    assert got == sorted([
        ("A", jan, 9.0), (None, jan, None), ("A", None, 8.0), ("A", dt.date(2021, 2, 1), 5.0),
    ], key=repr)
    assert set(NATURAL_KEY) <= set(merge_curated(curated, new).columns)


def test_upsert_rewrites_in_place_and_reruns_the_same(spark, raw, scratch):
    """Run twice from the same published table and raw day: the same rows apart from created_at."""
    published = read_table(spark, tables("sf0.001"), "curated_sales")
    day = raw.agg(F.max("ingest_date")).first()[0]
    results = []
    for attempt in ("a", "b"):
        target = f"{scratch}/{attempt}/curated_sales"
        storage.overwrite_table(published, target)
        merged = curated_upsert(spark, spark.read.parquet(target), raw, day, target)
        results.append(sorted(map(tuple, merged.drop("created_at").collect()), key=repr))
        assert merged.where(F.col("created_at") > F.lit(day)).select("created_at").distinct().count() == 1
    assert results[0] == results[1]


def test_current_rows_prune_days_of_a_landed_store(spark, raw, scratch):
    """On a store partitioned by dataset and day, only days with a chosen run are read."""
    from tidysales.operators.lineage import current_raw_rows

    runs = read_table(spark, tables("sf0.001"), "extract_runs")
    store = f"{scratch}/raw"
    storage.land_partitions(raw, store)
    current = current_raw_rows(storage.read_partitioned(spark, store), runs)
    plan = current._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"dynamicpruning#\d+ \[ingest_date", plan)
    assert current.count() == current_raw_rows(raw, runs).count()


def test_keep_committed_rows_cleans_one_day(spark, raw, scratch):
    from tidysales.operators.lineage import committed_raw_rows
    from tidysales.plans.history import keep_committed_rows
    from tidysales.sources.snapshots import day_rows

    runs = read_table(spark, tables("sf0.001"), "extract_runs")
    store = f"{scratch}/raw"
    storage.land_partitions(raw, store)
    day = raw.agg(F.max("ingest_date")).first()[0]
    after = keep_committed_rows(spark, store, runs, day)
    kept = committed_raw_rows(day_rows(raw, None, day), runs)
    datasets_kept = {r[0] for r in kept.select("dataset").distinct().collect()}
    other_days = raw.where(F.col("ingest_date") != day)
    untouched = raw.where((F.col("ingest_date") == day) & ~F.col("dataset").isin(*datasets_kept))
    want = sorted(map(tuple, other_days.unionByName(untouched).unionByName(kept).collect()), key=repr)
    assert sorted(map(tuple, after.select(*raw.columns).collect()), key=repr) == want


def test_locations_are_compared_whole():
    from tidysales.sinks.storage import _same_location

    assert _same_location("file:/prod/fuel", "/prod/fuel/")
    assert _same_location("file:/prod/fuel", "file:///prod/fuel")
    assert not _same_location("file:/data/prod/fuel", "/prod/fuel")
    assert not _same_location("s3://a/fuel", "s3://b/fuel")
