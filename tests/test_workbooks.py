"""Workbook decoding checked by exact round trip: rows written into generated workbooks come back."""

import datetime as dt
import pathlib
import unicodedata

import pytest
from pyspark.sql import functions as F

from tests.workbook_factory import HEADER, cache_form, sheet_form, workbook
from tidysales.operators.columns import ColumnCollisionError, unaccent_columns
from tidysales.operators.landing import workbook_listing, workbook_latest_versions
from tidysales.plans import ingest
from tidysales.plans.ingest import fuel_sales_etl, ingest_workbooks
from tidysales.sinks.storage import EmptyLandingError
from tidysales.sources import workbooks as wb
from tidysales.sources.tables import FILES_SCHEMA

# Made-up sheet rows: accents, a decomposed (NFD) label, spaces, a NULL year, blank,
# zero and negative cells, a two-digit year and a repeated row.
NFD_DIESEL = unicodedata.normalize("NFD", "ÓLEO DIESEL (m3)")
OIL = [
    ["GASOLINA C (m3)", 2020.0, "SUDESTE", "SÃO PAULO", 10.5, 20.25, None, None, None, None, None, None, None, None, None, 30.0, 60.75],
    ["GASOLINA C (m3) ", 2021.0, "SUL", "PARANÁ", 0.0, -1.5, None, None, None, None, None, None, None, None, None, None, 999.0],
    [NFD_DIESEL, None, "NORTE", "ACRE", 4.0, None, None, None, None, None, None, None, None, None, None, None, 4.0],
    ["GLP (m3)", 20.0, "NORTE", "PARÁ", None, None, None, None, None, None, None, None, None, None, None, None, None],
    ["GLP (m3)", 20.0, "NORTE", "PARÁ", None, None, None, None, None, None, None, None, None, None, None, None, None],
]
DIESEL = [
    ["ÓLEO DIESEL S-10 (m3)", 2019.0, "NORDESTE", "BAHIA", 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0, 11.0, 12.0, 78.0],
]


def expected(rows):
    out = []
    for r in rows:
        ano = None if r[1] is None else int(r[1])
        out.append((r[0], ano, r[2], r[3], *r[4:]))
    return sorted(out, key=repr)


def files_df(spark, entries):
    rows = [(p, dt.datetime(2022, 10, 15, 4, 0, i), len(c), bytearray(c)) for i, (p, c) in enumerate(entries)]
    return spark.createDataFrame(rows, FILES_SCHEMA)


def landed(df, dataset):
    cols = ["COMBUSTIVEL", "ANO", "REGIAO", "ESTADO", *HEADER[4:]]
    return sorted((tuple(r) for r in df.where(F.col("dataset") == dataset).select(*cols).collect()), key=repr)


@pytest.mark.parametrize("shared, refs", [(False, True), (True, True), (False, False)])
def test_sheet_rows_round_trip(spark, shared, refs):
    files = files_df(spark, [("file:/in/2022/10/15/a.xlsx", sheet_form(OIL, DIESEL, shared_strings=shared, refs=refs))])
    rows = wb.dataset_rows(wb.decode_workbooks(files))
    assert landed(rows, "sales_of_oil_derivative_fuels") == expected(OIL)
    assert landed(rows, "sales_of_diesel") == expected(DIESEL)
    assert {r.source_file for r in rows.collect()} == {"a.xlsx"}


def test_cache_records_round_trip(spark):
    files = files_df(spark, [("file:/in/2022/10/15/b.XLSX", cache_form(OIL, DIESEL))])
    decoded = wb.decode_workbooks(files)
    rows = wb.dataset_rows(decoded)
    assert landed(rows, "sales_of_oil_derivative_fuels") == expected(OIL)
    assert landed(rows, "sales_of_diesel") == expected(DIESEL)
    records = wb.pivot_cache_records(decoded)
    assert sorted(r.record for r in records.where("cache_id = 1").collect()) == list(range(1, len(OIL) + 1))
    # Text is kept exactly, Unicode form included.
    assert NFD_DIESEL in {r.COMBUSTIVEL for r in records.collect()}


def test_catalog_and_quarantine(spark):
    good = sheet_form(OIL, DIESEL)
    empty = workbook([("Capa", [["x"]]), ("Derivados", [["resumo"]]), ("Diesel", [])])
    entries = [
        ("file:/in/2022/10/15/good.xlsx", good),
        ("file:/in/2022/10/15/cut.xlsx", good[: len(good) // 2]),
        ("file:/in/2022/10/15/empty.xlsx", empty),
        ("file:/in/2022/10/15/old.xls", b"\xd0\xcf\x11\xe0 legacy"),
        ("file:/in/2022/10/15/readme.txt", b"notes"),
    ]
    files = files_df(spark, entries)
    decoded = wb.decode_workbooks(wb.xlsx_files(files))
    reasons = {r.file_name: r.reason for r in wb.workbook_quarantine(files, decoded).collect()}
    assert reasons == {
        "cut.xlsx": "unreadable",
        "empty.xlsx": "no_data",
        "old.xls": "unsupported_format",
        "readme.txt": "not_a_workbook",
    }
    catalog = {(r.path.rsplit("/", 1)[-1], r.kind, r.position): (r.name, r.rows) for r in wb.sheet_catalog(decoded).collect()}
    assert catalog[("good.xlsx", "sheet", 1)] == ("Derivados", len(OIL))
    assert catalog[("good.xlsx", "sheet", 2)] == ("Diesel", len(DIESEL))
    assert ("cut.xlsx", "sheet", 0) not in catalog


def test_unaccented_sheet_and_collisions(spark):
    files = files_df(spark, [("file:/in/2022/10/15/a.xlsx", sheet_form(OIL, DIESEL))])
    sheet = wb.unaccented_sheet(wb.decode_workbooks(files), 1)
    assert sheet.columns == ["path", "row_number", "COMBUSTIVEL", "ANO", "REGIAO", "ESTADO", *HEADER[4:]]
    assert sorted(r.row_number for r in sheet.collect()) == list(range(2, 2 + len(OIL)))
    clash = spark.createDataFrame([("a", "b")], "`REGIÃO` string, `Regiao` string")
    with pytest.raises(ColumnCollisionError):
        unaccent_columns(clash)


def test_listing_and_latest_versions(spark):
    files = files_df(spark, [
        ("file:/landing/incoming/2022/10/15/a.xlsx", b"x"),
        ("file:/landing/incoming/2022/10/16/a.xlsx", b"y"),
        ("file:/landing/incoming/2022/10/16/B.XLS", b"z"),
        ("file:/landing/incoming/2022/10/16/notes.csv", b"w"),
    ])
    listing = {r.path: (r.file_name, r.extension, r.folder_date) for r in workbook_listing(files).collect()}
    assert listing["file:/landing/incoming/2022/10/16/B.XLS"] == ("B.XLS", "xls", dt.date(2022, 10, 16))
    assert len(listing) == 3
    latest = {r.file_name: (r.path, r.versions) for r in workbook_latest_versions(files).collect()}
    assert latest["a.xlsx"] == ("file:/landing/incoming/2022/10/16/a.xlsx", 2)


def test_ingest_replaces_only_its_day(spark, scratch):
    day1 = dt.date(2022, 10, 15)
    day2 = dt.date(2022, 10, 16)
    files = files_df(spark, [
        ("file:/landing/incoming/2022/10/15/a.xlsx", sheet_form(OIL, DIESEL)),
        ("file:/landing/incoming/2022/10/16/b.xlsx", cache_form(OIL[:2], DIESEL)),
    ])
    raw, quarantine = f"{scratch}/raw", f"{scratch}/quarantine"
    ingest_workbooks(spark, files, day1, raw, quarantine, f"{scratch}/s1")
    ingest_workbooks(spark, files, day2, raw, quarantine, f"{scratch}/s2")
    revised = files_df(spark, [("file:/landing/incoming/2022/10/15/a.xlsx", sheet_form(OIL[:1], DIESEL))])
    out = ingest_workbooks(spark, revised, day1, raw, quarantine, f"{scratch}/s3")
    assert out.count() == 1 + len(DIESEL)
    stored = spark.read.parquet(raw)
    assert stored.where(F.col("ingest_date") == day2).count() == 2 + len(DIESEL)
    assert stored.where(F.col("ingest_date") == day1).count() == 1 + len(DIESEL)
    nothing = files_df(spark, [("file:/landing/incoming/2022/10/17/c.txt", b"-")])
    with pytest.raises(EmptyLandingError):
        ingest_workbooks(spark, nothing, dt.date(2022, 10, 17), raw, quarantine, f"{scratch}/s4")
    assert spark.read.parquet(raw).count() == 3 + 2 * len(DIESEL)


def test_decoded_schema_matches_reader_fields():
    from tidysales.sources import xlsx

    assert tuple(f.name for f in wb.DECODED_SCHEMA.fields) == xlsx.FIELDS


def test_rerun_publishes_only_what_it_landed(spark, scratch):
    day, place = dt.date(2022, 10, 15), "file:/landing/incoming/2022/10/15"
    broken = (f"{place}/b.xlsx", b"PK not a workbook")  # made up: a truncated file
    files = files_df(spark, [(f"{place}/a.xlsx", sheet_form(OIL, DIESEL)), broken])
    first = fuel_sales_etl(spark, files, day, scratch, dt.datetime(2022, 10, 15, 6), table_prefix="rerun_")
    volumes = {(r.dataset, r.uf, r.year_month): r.volume for r in first.where("volume > 0").collect()}
    assert volumes["sales_of_diesel", "BAHIA", dt.date(2019, 12, 1)] == 12.0
    assert volumes["sales_of_oil_derivative_fuels", "SÃO PAULO", dt.date(2020, 2, 1)] == 20.25
    assert first.count() == 12 * (len(OIL) + len(DIESEL))
    assert [r.path for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == [broken[0]]
    again = files_df(spark, [(f"{place}/a.xlsx", sheet_form(OIL[:2], [])), (f"{place}/b.xlsx", sheet_form(OIL[:1], []))])
    with pytest.raises(EmptyLandingError, match="sales_of_diesel"):
        fuel_sales_etl(spark, again, day, scratch, dt.datetime(2022, 10, 15, 9), table_prefix="rerun_")
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 0
    assert {r.created_at.hour for r in spark.table("rerun_sales_of_diesel").collect()} == {6}
    oil = spark.table("rerun_sales_of_oil_derivative_fuels").collect()
    assert len(oil) == 12 * 3 and {r.created_at.hour for r in oil} == {9}
    spark.sql("DROP TABLE rerun_sales_of_diesel")
    spark.sql("DROP TABLE rerun_sales_of_oil_derivative_fuels")


def test_newest_landable_day_decodes_no_older_day(spark, scratch):
    files = files_df(spark, [
        ("file:/landing/incoming/2022/10/14/a.xlsx", sheet_form(OIL, DIESEL)),
        ("file:/landing/incoming/2022/10/15/a.xlsx", sheet_form(OIL, DIESEL)),
        ("file:/landing/incoming/2022/10/16/a.xlsx", sheet_form(OIL, [])),
    ])
    assert ingest.latest_landable_day(spark, files, f"{scratch}/days") == dt.date(2022, 10, 15)
    assert sorted(p.name for p in pathlib.Path(scratch, "days").iterdir()) == ["2022-10-15", "2022-10-16"]


def test_resumed_landing_replaces_only_the_listed_workbooks(spark, scratch):
    day, place, root = dt.date(2022, 10, 15), "file:/landing/incoming/2022/10/15", f"{scratch}/raw"
    names = ("a.xlsx", "b.xlsx", "c.xlsx")
    before = files_df(spark, [(f"{place}/{n}", sheet_form(OIL[:2], DIESEL)) for n in names])
    ingest_workbooks(spark, before, day, root, f"{scratch}/quarantine")
    # Delivered anew: a.xlsx and c.xlsx have other rows, but only a.xlsx is listed, and for one dataset.
    now = files_df(spark, [
        (f"{place}/a.xlsx", sheet_form(OIL[:1], DIESEL * 4)),
        (f"{place}/b.xlsx", b"PK not a workbook"),  # made up: a truncated file
        (f"{place}/c.xlsx", sheet_form(OIL, DIESEL * 4)),
    ])
    oil = "sales_of_oil_derivative_fuels"
    listed = spark.createDataFrame([(day, oil, "a.xlsx"), (day, oil, "b.xlsx")], "run_date date, dataset string, source_file string")
    assert ingest.resume_landings(spark, listed, now, root).count() == 1
    stored = spark.read.parquet(root).groupBy("dataset", "source_file").count().collect()
    assert {(r[0], r[1]): r[2] for r in stored} == {
        (oil, "a.xlsx"): 1, (oil, "b.xlsx"): 2, (oil, "c.xlsx"): 2, **{("sales_of_diesel", n): 1 for n in names},
    }
