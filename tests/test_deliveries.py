"""Binary workbooks, folders of many days, and the national release, on files that the tests build."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.test_workbooks import DIESEL, OIL, expected, files_df, landed
from tests.workbook_factory import HEADER, sheet_form
from tests.xls_factory import xls_workbook
from tidysales.plans.folders import landing_folder_refresh, national_sales_release
from tidysales.plans.ingest import xls_workbook_rows
from tidysales.sinks.storage import EmptyLandingError

COVER = ("Capa", [["Relatório"]])


def xls_sheets(oil, diesel):
    return xls_workbook([COVER, ("Derivados", [HEADER, *oil]), ("Diesel", [HEADER, *diesel])])


def test_binary_workbooks_round_trip(spark, scratch):
    many = [[f"produto {i} Ω" if i % 2 else f"óleo {i}", 2001.0, "SUL", "PARANÁ", i / 7, *[None] * 11, float(-i)] for i in range(300)]
    summary = [COVER, ("Derivados", [["resumo"]]), ("Diesel", [["resumo"]])]
    sheets = xls_sheets(OIL, DIESEL)
    files = files_df(spark, [
        ("file:/old/2022/02/01/a.xls", sheets),
        ("file:/old/2022/02/01/b.XLS", xls_workbook(summary, [(HEADER, many), (HEADER, DIESEL)])),
        ("file:/old/2022/02/01/cut.xls", sheets[: len(sheets) // 2]),
        ("file:/old/2022/02/01/page.xls", b"<html>made up</html>"),
        ("file:/old/2022/02/01/summary.xls", xls_workbook(summary)),
        ("file:/old/2022/02/01/empty.xls", b""),
    ])
    rows = xls_workbook_rows(spark, files, scratch)
    of = lambda name: rows.where(F.col("path").endswith(name))
    assert landed(of("a.xls"), "sales_of_oil_derivative_fuels") == expected(OIL)
    assert landed(of("a.xls"), "sales_of_diesel") == expected(DIESEL)
    assert landed(of("b.XLS"), "sales_of_oil_derivative_fuels") == expected(many)
    assert sorted(r.record for r in of("b.XLS").where("dataset = 'sales_of_oil_derivative_fuels'").collect()) == list(range(1, 301))
    assert sorted(r.record for r in of("a.xls").where("dataset = 'sales_of_oil_derivative_fuels'").collect()) == list(range(1, len(OIL) + 1))
    bad = {os.path.basename(r.path): r.reason for r in spark.read.parquet(f"{scratch}/unreadable").collect()}
    assert bad == {"cut.xls": "unreadable", "page.xls": "unreadable", "empty.xls": "unreadable", "summary.xls": "no_data"}
    assert rows.select("path").distinct().count() == 2


def put(folder, day, name, content):
    os.makedirs(f"{folder}/incoming/{day}", exist_ok=True)
    with open(f"{folder}/incoming/{day}/{name}", "wb") as out:
        out.write(content)


def test_landing_folder_day_after_day(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/store"
    put(landing, "2022/10/14", "a.xlsx", sheet_form(OIL, DIESEL))
    put(landing, "2022/10/15", "a.xlsx", sheet_form(OIL[:2], []))
    put(landing, "2022/10/15", "b.XLSX", b"cut short")
    put(landing, "2022/10/16", "notes.txt", b"no workbook")
    run = lambda **only: landing_folder_refresh(spark, landing, root, table_prefix="folder_test_", **only)
    rows = sorted(map(tuple, run().collect()), key=repr)
    assert len(rows) == len(OIL) + len(DIESEL) + 2
    assert sorted(map(tuple, run().collect()), key=repr) == rows
    assert spark.table("folder_test_sales_of_oil_derivative_fuels").count() == 2 * 12  # the latest day
    assert spark.table("folder_test_sales_of_diesel").count() == 12 * len(DIESEL)  # a day earlier
    assert [r.ingest_date for r in spark.read.parquet(f"{root}/unreadable").collect()] == [dt.date(2022, 10, 15)]
    put(landing, "2022/10/14", "a.xlsx", sheet_form(OIL[:1], DIESEL))
    put(landing, "2022/10/15", "a.xlsx", sheet_form(OIL, []))
    after = run(run_date=dt.date(2022, 10, 14))
    assert {r.ingest_date.day: r["count"] for r in after.groupBy("ingest_date").count().collect()} == {14: 1 + len(DIESEL), 15: 2}
    assert spark.table("folder_test_sales_of_oil_derivative_fuels").count() == 2 * 12


def test_release_counts_each_agent_once(spark, scratch):
    states = spark.createDataFrame([("SÃO PAULO", "SP", "SUDESTE"), ("PARANÁ", "PR", "SUL"), ("BAHIA", "BA", "NORDESTE")], "estado string, uf string, regiao string")
    new = files_df(spark, [  # modification times rise in this order
        ("file:/in/2022/10/15/agent.one.xlsx", sheet_form(OIL, [])),
        ("file:/in/2022/10/16/two.xlsx", sheet_form(OIL, DIESEL)),
        ("file:/in/2022/10/17/two.xlsx", b"cut short"),
    ])
    old = files_df(spark, [("file:/old/2022/10/18/x.xls", b"<html>"), ("file:/old/2022/10/18/agent.one.xls", xls_sheets(OIL[:1], DIESEL))])
    old = old.withColumn("modificationTime", F.col("modificationTime") + F.expr("interval 1 hour"))
    release = lambda a, b: national_sales_release(spark, a, b, states, scratch, table_name="release_test")
    published = {(r.dataset, r.uf_code, str(r.year_month)): (r.volume, r.agents) for r in release(new, old).collect()}
    oil, diesel = "sales_of_oil_derivative_fuels", "sales_of_diesel"
    assert published[oil, "SP", "2020-01-01"] == (21.0, 2) and published[oil, "SP", "2020-12-01"] == (60.0, 2)
    assert published[oil, "SP", "2020-03-01"] == (None, 2)
    assert published[oil, "PR", "2021-02-01"] == (-1.5, 1)  # only the older of one agent's deliveries had it
    assert published[diesel, "BA", "2019-05-01"] == (10.0, 2)
    assert len(published) == 36
    with pytest.raises(EmptyLandingError):
        release(new.where("path like '%17%'"), old.where("path like '%x.xls'"))
    assert spark.table("release_test").count() == 36
