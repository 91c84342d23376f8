"""Run selection on hand-built rows, checked against a brute-force reading of the rules."""

import datetime as dt

from tests.conftest import tables
from tidysales.operators import lineage
from tidysales.sources.tables import RAW_SCHEMA, read_table

D1, D2 = dt.date(2022, 3, 1), dt.date(2022, 3, 2)
T = dt.datetime(2022, 3, 1, 4, 0)

# Made-up run log: (run_id, run_date, dataset, source_file, attempt, status, error, rows_landed, started_at, finished_at)
LOG = [
    (1, D1, "a", "f.xls", 1, "failed", "boom", None, T, T),
    (2, D1, "a", "f.xls", 2, "success", None, 2, T + dt.timedelta(hours=1), T),
    (2, D1, "a", "f.xls", 2, "success", None, 2, T + dt.timedelta(hours=1), T),  # repeated line
    (3, D1, "a", "f.xls", 3, "success", None, 1, T + dt.timedelta(hours=1), T),  # same start: larger id wins
    (4, D2, "a", "f.xls", 1, "running", None, None, T + dt.timedelta(days=1), None),
    (5, D1, "b", "g.xls", 1, "success", None, 1, T, T),
    (6, D2, "b", "g.xls", 1, "success", None, 1, T + dt.timedelta(days=1), T),
    (8, D2, "b", "h.xls", 1, "success", None, 1, T + dt.timedelta(days=1), T),
]
RUN_SCHEMA = ("run_id bigint, run_date date, dataset string, source_file string, attempt int, status string, "
              "error string, rows_landed bigint, started_at timestamp, finished_at timestamp")


def raw_row(dataset, day, run_id, source_file, ano):
    return (dataset, day, run_id, source_file, T, "P", ano, "R", "E", *([1.0] * 12), 12.0)


RAW = [
    raw_row("a", D1, 1, "f.xls", 2001),  # failed attempt
    raw_row("a", D1, 2, "f.xls", 2002),  # earlier success
    raw_row("a", D1, 3, "f.xls", 2003),  # chosen
    raw_row("a", D1, 3, "f.xls", 2003),  # repeat inside the chosen run stays
    raw_row("a", D2, 4, "f.xls", 2004),  # running: not committed
    raw_row("b", D1, 5, "g.xls", 2005),
    raw_row("b", D2, 6, "g.xls", 2006),  # latest committed day of g.xls
    raw_row("b", D2, 7, "g.xls", 2007),  # unlogged run
    raw_row("b", D1, 8, "h.xls", 2008),  # run 8 is logged for another day
]


def brute_chosen():
    log = {r[0]: r for r in LOG}.values()
    best = {}
    for run_id, day, ds, sf, _, status, *_rest in log:
        if status != "success":
            continue
        started = _rest[2]
        key = (ds, sf, day)
        if key not in best or (started, run_id) > best[key][0]:
            best[key] = ((started, run_id), run_id)
    return {k: v for k, (_, v) in best.items()}


def test_committed_rows(spark):
    raw = spark.createDataFrame(RAW, RAW_SCHEMA)
    runs = spark.createDataFrame(LOG, RUN_SCHEMA)
    chosen = brute_chosen()
    want = sorted(r[6] for r in RAW if chosen.get((r[0], r[3], r[1])) == r[2])
    got = sorted(r.ANO for r in lineage.committed_raw_rows(raw, runs).collect())
    assert got == want == [2003, 2003, 2005, 2006]


def test_current_rows(spark):
    raw = spark.createDataFrame(RAW, RAW_SCHEMA)
    runs = spark.createDataFrame(LOG, RUN_SCHEMA)
    got = sorted(r.ANO for r in lineage.current_raw_rows(raw, runs).collect())
    assert got == [2003, 2003, 2006]


def test_resume_list(spark):
    raw = spark.createDataFrame(RAW, RAW_SCHEMA)
    runs = spark.createDataFrame(LOG, RUN_SCHEMA)
    got = {(r.run_date, r.dataset, r.source_file): (r.last_status, r.last_error, r.attempts, r.stale_rows)
           for r in lineage.resume_interrupted_landings(runs, raw).collect()}
    assert got == {(D2, "a", "f.xls"): ("running", None, 1, True)}


def test_reconciliation_and_late_runs(spark):
    raw = spark.createDataFrame(RAW, RAW_SCHEMA)
    runs = spark.createDataFrame(LOG, RUN_SCHEMA)
    rec = {r.run_id: (r.status, r.rows_landed, r.rows_found, r.matches)
           for r in lineage.extract_run_reconciliation(runs, raw).collect()}
    assert rec[2] == ("success", 2, 1, False)
    assert rec[3] == ("success", 1, 2, False)
    assert rec[7] == (None, None, 1, None)
    assert rec[1] == ("failed", None, 1, None)
    assert len(rec) == 8
    late = {r.run_id: r.days_late for r in lineage.late_landings(raw).collect()}
    assert late == {}


def test_revisions_heed_total_and_conflicting_landings(spark):
    """Day 2 holds one identity twice with other totals, day 3 only conflicts, day 4 follows day 3."""
    from tidysales.config import MONTH_COLUMNS
    from tidysales.operators.lineage import snapshot_revisions

    def row(day, run, state, january, total):
        return ("d", dt.date(2022, 3, day), run, "a.xlsx", "GLP", 2020, "SUL", state, january, *[None] * 11, total)

    schema = "dataset string, ingest_date date, run_id long, source_file string, COMBUSTIVEL string, ANO long, REGIAO string, ESTADO string, "
    raw = spark.createDataFrame([
        row(1, 1, "PARANÁ", 1.0, 1.0), row(1, 1, "ACRE", 5.0, 5.0),
        row(2, 2, "PARANÁ", 2.0, 2.0), row(2, 2, "PARANÁ", 2.0, 9.0), row(2, 2, "ACRE", 6.0, 6.0), row(2, 2, "ACRE", 6.0, 6.0),
        row(3, 3, "ACRE", 7.0, 7.0), row(3, 3, "ACRE", 8.0, 7.0),
        row(4, 4, "ACRE", 9.0, 9.0),
    ], schema + ", ".join(f"{m} double" for m in (*MONTH_COLUMNS, "TOTAL")))
    at = dt.datetime(2022, 3, 1)
    runs = spark.createDataFrame(
        [(i, dt.date(2022, 3, i), "d", "a.xlsx", 1, "success", None, 1, at, at) for i in (1, 2, 3, 4)],
        "run_id long, run_date date, dataset string, source_file string, attempt int, status string, error string, rows_landed long, "
        "started_at timestamp, finished_at timestamp")
    found = [(r.ingest_date.day, r.ESTADO, r.old_volume, r.new_volume) for r in snapshot_revisions(raw, runs).collect()]
    assert found == [(2, "ACRE", 5.0, 6.0)]


def test_small_run_log_meets_raw_rows_without_a_shuffle(spark, capsys):
    raw, runs = (read_table(spark, tables("sf0.001"), name) for name in ("raw_sales_wide", "extract_runs"))
    lineage.committed_raw_rows(raw, runs).explain()
    plan = capsys.readouterr().out
    assert "BroadcastExchange" in plan and "Exchange hashpartitioning" not in plan
