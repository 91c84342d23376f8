"""Header tidying and the projections of the curated long table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidysales.config import LONG_COLUMNS, TOTAL_COLUMN, UNIT
from tidysales.functions.text import unaccent_name


class ColumnCollisionError(ValueError):
    """Two column names become equal after renaming."""


def _check_unique(names: Iterable[str], what: str) -> None:
    seen: dict[str, str] = {}
    for name in names:
        key = name.lower()
        if key in seen:
            raise ColumnCollisionError(f"{what}: column names collide: {seen[key]!r} and {name!r}")
        seen[key] = name


def unaccent_columns(df: DataFrame) -> DataFrame:
    """Remove accents from every column name; values are untouched.

    COMBUSTÍVEL becomes COMBUSTIVEL and REGIÃO becomes REGIAO.  Names that would then be
    equal, ignoring case, are an error rather than a silent overwrite.
    """
    renamed = [unaccent_name(c) for c in df.columns]
    _check_unique(renamed, "unaccent_columns")
    mapping = {old: new for old, new in zip(df.columns, renamed) if old != new}
    return df.withColumnsRenamed(mapping) if mapping else df


def drop_total(df: DataFrame, name: str = TOTAL_COLUMN) -> DataFrame:
    """Drop the annual total, in any letter case, so it never becomes a thirteenth month."""
    doomed = [c for c in df.columns if c.lower() == name.lower()]
    return df.drop(*doomed) if doomed else df


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name in one projection; colliding names are an error."""
    lowered = [c.lower() for c in df.columns]
    _check_unique(df.columns, "lowercase_columns")
    return df.toDF(*lowered)


def alias_columns(mapping: dict[str, str]) -> list[Column]:
    """Copies of columns under new names, e.g. {'estado': 'uf', 'combustivel': 'product'}."""
    return [F.col(old).alias(new) for old, new in mapping.items()]


def constant_unit(unit: str = UNIT) -> Column:
    """The constant unit column."""
    return F.lit(unit).alias("unit")


def project_output(df: DataFrame, columns: Iterable[str] = LONG_COLUMNS) -> DataFrame:
    """Keep the output columns of the long table, in order."""
    return df.select(*columns)
