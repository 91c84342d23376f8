"""Column expressions on made-up values, NULLs and odd text included."""

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from tidysales.functions.dates import (
    concat_year_month,
    format_date_prefix,
    month_number,
    parse_year_month,
    utc_date,
    year_month_date,
)
from tidysales.functions.text import (
    file_basename,
    file_extension,
    fold_text,
    folder_date,
    label_key,
    label_key_py,
    strip_accents,
    unaccent_name,
)


def test_month_number_and_dates(spark):
    df = spark.createDataFrame(
        [("jan", 2020), ("dez", 2020), ("Jan", 2020), ("ajuste", 2020), (None, 2020), ("fev", None), ("mar", 20), ("abr", 20000)],
        "mes string, ano bigint",
    )
    out = df.select(
        month_number(F.col("mes")).alias("m"),
        year_month_date(F.col("ano"), month_number(F.col("mes"))).alias("d"),
        parse_year_month(concat_year_month(F.col("ano"), month_number(F.col("mes")))).alias("p"),
    ).collect()
    assert [r.m for r in out] == [1, 12, None, None, None, 2, 3, 4]
    assert [r.d for r in out] == [dt.date(2020, 1, 1), dt.date(2020, 12, 1), None, None, None, None, None, None]
    assert [r.p for r in out] == [r.d for r in out]


def test_prefix_and_utc_day(spark):
    df = spark.createDataFrame([(dt.date(2022, 2, 18),)], "d date")
    assert df.select(format_date_prefix(F.col("d"), "fuel_sales")).first()[0] == "raw/fuel_sales/2022/02/18/"
    saved = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        ts = spark.createDataFrame([(dt.datetime(2022, 2, 19, 1, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
        assert ts.select(utc_date(F.col("t"))).first()[0] == dt.date(2022, 2, 19)
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)


def test_text_folding(spark):
    nfd = unicodedata.normalize("NFD", "São Paulo")
    df = spark.createDataFrame([("  SÃO   PAULO ",), (nfd,), ("Pará\t",), (None,), ("ÓLEO DIESEL (m3)",)], "s string")
    out = df.select(fold_text(F.col("s")).alias("f"), strip_accents(F.col("s")).alias("a"), label_key(F.col("s")).alias("k")).collect()
    assert [r.f for r in out] == ["SAO PAULO", "SAO PAULO", "PARA", None, "OLEO DIESEL (M3)"]
    assert out[1].a == "Sao Paulo"
    assert out[1].k == "SÃO PAULO" == label_key_py(nfd)
    assert out[4].k == "ÓLEO DIESEL (M3)"
    assert unaccent_name("COMBUSTÍVEL") == "COMBUSTIVEL" and unaccent_name("REGIÃO") == "REGIAO"


def test_file_names(spark):
    df = spark.createDataFrame(
        [("file:/landing/incoming/2022/10/15/a b.XLSX",), ("https://host/x/y.xls?raw=1",), ("plain",), ("dir/noext",)],
        "p string",
    )
    out = df.select(file_basename(F.col("p")).alias("n"), file_extension(F.col("p")).alias("e"), folder_date(F.col("p")).alias("d")).collect()
    assert [r.n for r in out] == ["a b.XLSX", "y.xls?raw=1", "plain", "noext"]
    assert [r.e for r in out] == ["xlsx", "xls?raw=1", None, None]
    assert [r.d for r in out] == [dt.date(2022, 10, 15), None, None, None]


def test_both_foldings_cover_all_of_unicode(spark):
    from tidysales.functions.text import strip_accents, unaccent_name

    words = ["\u212b", "São Paulo", "a\u0301", "\uac01", "\uf900", "\U0001d15e", "\u0958", "\u09cb", "Ệ", "plain"]
    rows = spark.createDataFrame([(w,) for w in words], "word string")
    folded = [r[0] for r in rows.select(strip_accents(F.col("word"))).collect()]
    assert folded == [unaccent_name(w) for w in words]
    assert folded[:3] == ["A", "Sao Paulo", "a"]
