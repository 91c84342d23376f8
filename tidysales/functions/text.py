"""Text expressions: accent folding, label keys, file names and folder dates.

Accent folding runs in the JVM: a translate table maps every precomposed character to its
base letter, and a regular expression drops any combining mark left over from text that
arrives already decomposed.  The table is derived from the Unicode database by rule
(canonical decomposition, marks removed), not written out by hand.

NFC composition has no built-in Spark expression, so `nfc` is an Arrow-batched pandas UDF.
Callers apply it after aggregating, to the few distinct labels, never to every raw row.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def _strip_marks(text: str) -> str:
    bare = "".join(ch for ch in unicodedata.normalize("NFD", text) if not unicodedata.category(ch).startswith("M"))
    return unicodedata.normalize("NFC", bare)  # Korean syllables are put together again


def _accent_table() -> tuple[str, str]:
    """Characters whose canonical decomposition is one base letter plus marks, and that letter."""
    source, target = [], []
    for ch in map(chr, range(0x00C0, sys.maxunicode + 1)):
        parts = unicodedata.decomposition(ch)
        if not parts or parts.startswith("<"):
            continue  # none, or a compatibility decomposition, which is not canonical
        base = _strip_marks(ch)
        if base != ch and len(base) == 1:
            source.append(ch)
            target.append(base)
    return "".join(source), "".join(target)


_ACCENTED, _BASE = _accent_table()
_WS = r"(?U)\s+"


def strip_accents(text: Column) -> Column:
    """Remove accents: canonical decomposition, combining marks dropped; case and spacing kept."""
    return F.regexp_replace(F.translate(text, _ACCENTED, _BASE), r"\p{M}+", "")


def squeeze_spaces(text: Column) -> Column:
    """Trim white space at both ends and collapse inner runs to one space."""
    return F.regexp_replace(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""), _WS, " ")


def fold_text(text: Column) -> Column:
    """Folded name for matching state names: accents removed, spaces squeezed, upper case."""
    return F.upper(squeeze_spaces(strip_accents(text)))


def _nfc_series(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


_NFC_UDF = None


def ship_by_value(module_name: str) -> None:
    """Send a small helper module's functions to Python workers inside the task closure.

    Executors then need no copy of this package on their path; only the helper functions
    a task uses travel with it.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def nfc(text: Column) -> Column:
    """Unicode NFC form of each value (NULL stays NULL), as an Arrow-batched pandas UDF."""
    global _NFC_UDF
    if _NFC_UDF is None:
        ship_by_value(__name__)
        _NFC_UDF = pandas_udf(_nfc_series, "string")
    return _NFC_UDF(text)


def label_key(text: Column) -> Column:
    """Key under which label variants meet: NFC, spaces squeezed, upper case; accents stay."""
    return F.upper(squeeze_spaces(nfc(text)))


def label_key_py(text: str | None) -> str | None:
    """The same key computed in Python, for driver-side constants such as a product filter."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).split()).upper()


def unaccent_name(name: str) -> str:
    """A column name with its accents removed; letter case and everything else stay."""
    return _strip_marks(name)


def file_basename(path: Column) -> Column:
    """Text after the last '/' of a path or URL; the whole text when it has no '/'."""
    return F.substring_index(path, "/", -1)


def file_extension(path: Column) -> Column:
    """Lower-cased text after the last '.' of the file name; NULL when the name has no '.'."""
    name = file_basename(path)
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1)))


def has_workbook_extension(path: Column, extensions=("xls", "xlsx")) -> Column:
    """True when the file name ends in one of the extensions, ignoring letter case."""
    return F.coalesce(file_extension(path).isin(*extensions), F.lit(False))


def folder_date(path: Column) -> Column:
    """Date spelt by the YYYY/MM/DD folders just before the file name; NULL when absent."""
    pattern = r"(\d{4})/(\d{2})/(\d{2})/[^/]*$"
    spelt = F.concat_ws(
        "-",
        F.regexp_extract(path, pattern, 1),
        F.regexp_extract(path, pattern, 2),
        F.regexp_extract(path, pattern, 3),
    )
    return F.when(path.rlike(pattern), F.try_to_date(spelt, "yyyy-MM-dd"))
