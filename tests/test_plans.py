"""Large reports keep few groups: rows are summed before they are multiplied by months or dates."""

import datetime as dt

from tidysales.operators.aggregates import clean_monthly_sales_fact
from tidysales.operators.known_at import sales_vintages
from tidysales.sources.tables import RAW_SCHEMA

DAY = dt.date(2022, 3, 1)
AT = dt.datetime(2022, 3, 1, 5, tzinfo=dt.timezone.utc)


def raw_rows(spark):
    """Two made-up workbooks; the first writes one product in two ways and leaves December blank."""
    def row(run_id, file, product, volume):
        return ("d", DAY, run_id, file, AT, product, 2020, "SUL", "PARANÁ", *[volume] * 11, None if run_id == 1 else volume, None)

    return spark.createDataFrame([row(1, "a.xls", "GLP", 1.0), row(1, "a.xls", "glp ", 2.0), row(2, "b.xls", "GLP", 4.0)], RAW_SCHEMA)


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_vintages_hold_no_workbook_names_per_month_end(spark):
    runs = spark.createDataFrame(
        [(1, DAY, "d", "a.xls", "success", AT), (2, DAY, "d", "b.xls", "success", AT)],
        "run_id long, run_date date, dataset string, source_file string, status string, started_at timestamp",
    )
    got = sales_vintages(raw_rows(spark), runs)
    assert "source_file" not in plan(got).split("explode(")[0]
    months = {r.year_month.month: (r.product_key, r.as_of, r.volume, r.workbooks, r.previous_volume) for r in got.collect()}
    assert months == {m: ("GLP", dt.date(2022, 3, 31), 7.0 if m < 12 else 4.0, 2 if m < 12 else 1, None) for m in range(1, 13)}


def test_monthly_fact_is_summed_before_it_is_unpivoted(spark):
    states = spark.createDataFrame([("PARANÁ", "PR", "SUL")], "estado string, uf string, regiao string")
    got = clean_monthly_sales_fact(raw_rows(spark), states)
    assert plan(got).index("Expand") < plan(got).index("Aggregate")
    months = {r.year_month.month: (r.uf_code, r.product_key, r.volume, r.files, r.rows) for r in got.collect()}
    assert months == {m: ("PR", "GLP", 7.0 if m < 12 else 4.0, 2, 3) for m in range(1, 13)}
