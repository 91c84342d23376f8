"""Per-file reader of .xlsx workbooks: sheet cells and pivot-cache records, values only.

Spark has no spreadsheet source, so this small helper runs inside `mapInPandas` tasks, one
workbook at a time, with the standard library alone (zip + streaming XML).  It returns
plain Python rows; every choice about columns, types and datasets is made afterwards by
Spark expressions.

An .xlsx file is a zip package (ECMA-376): xl/workbook.xml lists the sheets in order and
the pivot caches by id; relationship parts map their ids to part names.  Sheet cells hold
numbers, shared-string indexes, inline strings, booleans or formula results.  A pivot
cache definition lists the fields and their shared items; its records part holds one
element per record with a value, or an index into the field's shared items, per field.
"""

from __future__ import annotations

import posixpath
import re
import struct
import xml.etree.ElementTree as ET
import zipfile
from io import BytesIO

_CELL_REF = re.compile(r"([A-Z]+)(\d*)")


class UnreadableWorkbook(ValueError):
    """The bytes do not open as a workbook package."""


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _rels(z: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Relationship id -> part name, for the relationships of a part."""
    folder, name = posixpath.split(part)
    rels_name = posixpath.join(folder, "_rels", name + ".rels")
    if rels_name not in z.namelist():
        return {}
    out = {}
    for el in ET.fromstring(z.read(rels_name)):
        target = el.get("Target", "")
        if target.startswith("/"):
            resolved = target.lstrip("/")
        else:
            resolved = posixpath.normpath(posixpath.join(folder, target))
        out[el.get("Id")] = resolved
    return out


def _text_of(el) -> str:
    """Text of an inline or shared string item: plain or rich-text runs, phonetic runs left out."""
    parts = []

    def walk(node):
        for child in node:
            tag = _local(child.tag)
            if tag == "rPh":
                continue
            if tag == "t":
                parts.append(child.text or "")
            else:
                walk(child)

    walk(el)
    return "".join(parts)


def _rel_id(el) -> str | None:
    """The relationship id attribute of an element, in the transitional or strict namespace."""
    for key, value in el.attrib.items():
        if key.endswith("}id"):
            return value
    return None


class Workbook:
    """An opened .xlsx package: sheet list, pivot-cache list and shared strings."""

    def __init__(self, content: bytes):
        try:
            self.zip = zipfile.ZipFile(BytesIO(content))
            names = set(self.zip.namelist())
            if "xl/workbook.xml" not in names:
                raise UnreadableWorkbook("no xl/workbook.xml part")
            root = ET.fromstring(self.zip.read("xl/workbook.xml"))
        except (zipfile.BadZipFile, ET.ParseError, OSError, EOFError, KeyError) as exc:
            raise UnreadableWorkbook(f"{type(exc).__name__}: {exc}") from exc
        rels = _rels(self.zip, "xl/workbook.xml")
        self.sheets: list[tuple[str, str]] = []  # (name, part) in workbook order
        self.caches: list[tuple[int, str]] = []  # (cache id, definition part)
        for el in root.iter():
            tag = _local(el.tag)
            if tag == "sheet":
                self.sheets.append((el.get("name"), rels.get(_rel_id(el), "")))
            elif tag == "pivotCache":
                self.caches.append((int(el.get("cacheId")), rels.get(_rel_id(el), "")))
        self.shared = self._shared_strings(names, rels)

    def _shared_strings(self, names, rels) -> list[str]:
        part = next((p for p in rels.values() if p.endswith("sharedStrings.xml")), "xl/sharedStrings.xml")
        if part not in names:
            return []
        return [_text_of(si) for si in ET.fromstring(self.zip.read(part)) if _local(si.tag) == "si"]

    def sheet_rows(self, part: str):
        """(row number, {column index: text or number}) for each row element, in order.

        Rows and cells may omit their reference; they then follow the previous one.
        """
        row_number = 0
        with self.zip.open(part) as fh:
            for _, el in ET.iterparse(fh, events=("end",)):
                if _local(el.tag) != "row":
                    continue
                row_number = int(el.get("r")) if el.get("r") else row_number + 1
                cells, column = {}, -1
                for c in el:
                    if _local(c.tag) != "c":
                        continue
                    column = _column_index(c.get("r")) if c.get("r") else column + 1
                    value = self._cell_value(c)
                    if value is not None:
                        cells[column] = value
                yield row_number, cells
                el.clear()

    def _cell_value(self, c):
        kind = c.get("t", "n")
        if kind == "inlineStr":
            inline = next((x for x in c if _local(x.tag) == "is"), None)
            return None if inline is None else _text_of(inline)
        v = next((x for x in c if _local(x.tag) == "v"), None)
        if v is None or v.text is None:
            return None
        if kind == "s":
            return self.shared[int(v.text)]
        if kind in ("str", "d"):
            return v.text
        if kind == "b":
            return "TRUE" if v.text.strip() == "1" else "FALSE"
        if kind == "e":
            return None
        return float(v.text)

    def cache(self, part: str):
        """(field names, iterator of records as lists of text or number) of a pivot cache."""
        root = ET.fromstring(self.zip.read(part))
        fields, items = [], []
        for el in root.iter():
            if _local(el.tag) == "cacheField":
                fields.append(el.get("name"))
                shared = next((x for x in el if _local(x.tag) == "sharedItems"), None)
                items.append([] if shared is None else [_item_value(x) for x in shared])
        records_part = _rels(self.zip, part).get(_rel_id(root), "")

        def records():
            if not records_part:
                return
            with self.zip.open(records_part) as fh:
                for _, el in ET.iterparse(fh, events=("end",)):
                    if _local(el.tag) != "r":
                        continue
                    values = []
                    for i, x in enumerate(el):
                        if _local(x.tag) == "x":
                            idx = int(x.get("v"))
                            values.append(items[i][idx] if i < len(items) and idx < len(items[i]) else None)
                        else:
                            values.append(_item_value(x))
                    yield values
                    el.clear()

        return fields, records()


def _item_value(x):
    tag = _local(x.tag)
    v = x.get("v")
    if tag == "n":
        return None if v is None else float(v)
    if tag in ("s", "d"):
        return v
    if tag == "b":
        return None if v is None else ("TRUE" if v in ("1", "true") else "FALSE")
    return None  # m (missing) and e (error)


def split_value(value):
    """(text, number) of a cell value; exactly one of them is set, or neither."""
    if value is None:
        return None, None
    if isinstance(value, float):
        return None, value
    return value, None


def decode(path: str, content: bytes, expected_header: list[str], datasets: list[tuple[str, int, int]], opened=Workbook):
    """Rows describing one workbook, as tuples in the order of FIELDS.

    One summary row per sheet and per cache (record NULL, rows = its data row count), one
    row per sheet data row or cache record, one 'file' row telling whether any dataset has
    data, or a single 'error' row when the package cannot be read.  `datasets` holds
    (name, sheet position, cache id): a dataset takes the rows of its sheet when that sheet
    starts with the expected header, else the records of its cache.  `opened` reads the package:
    `Workbook`, or a reader of another format with the same sheets and caches.
    """
    try:
        wb = opened(content)
        yield from _decode_open(path, wb, expected_header, datasets)
    except UnreadableWorkbook as exc:
        yield _row(path, "error", status="unreadable", error=str(exc))
    except (zipfile.BadZipFile, ET.ParseError, OSError, EOFError, KeyError, ValueError, IndexError, struct.error) as exc:
        yield _row(path, "error", status="unreadable", error=f"{type(exc).__name__}: {exc}")


FIELDS = ("path", "kind", "position", "name", "record", "rows", "fields", "texts", "numbers",
          "header_ok", "dataset", "status", "error")


def _row(path, kind, position=None, name=None, record=None, rows=None, fields=None, texts=None,
         numbers=None, header_ok=None, dataset=None, status=None, error=None):
    """One output row as a tuple in the order of FIELDS."""
    return (path, kind, position, name, record, rows, fields, texts, numbers, header_ok, dataset, status, error)


def _decode_open(path, wb, expected_header, datasets):
    by_sheet = {pos: name for name, pos, _ in datasets}
    by_cache = {cid: name for name, _, cid in datasets}
    out = []  # rows are buffered per file so that a late parse error yields only the error row
    data_sheets = set()
    for position, (sheet_name, part) in enumerate(wb.sheets):
        rows_iter = wb.sheet_rows(part) if part else iter(())
        header, data = None, []
        for row_number, cells in rows_iter:
            if header is None:
                width = max(cells) + 1 if cells else 0
                header = [cells.get(i) for i in range(width)]
                header = [h if isinstance(h, str) or h is None else _num_text(h) for h in header]
                continue
            if cells:
                data.append((row_number, cells))
        header = header or []
        ok = _trimmed(header) == expected_header
        if ok and data:
            data_sheets.add(position)
        dataset = by_sheet.get(position) if ok else None
        out.append(_row(path, "sheet", position=position, name=sheet_name, rows=len(data), fields=header, header_ok=ok))
        for row_number, cells in data:
            pairs = [split_value(cells.get(i)) for i in range(len(header))]
            out.append(_row(
                path, "sheet", position=position, name=sheet_name, record=row_number, fields=header,
                texts=[t for t, _ in pairs], numbers=[n for _, n in pairs], header_ok=ok, dataset=dataset,
            ))
    cache_ids = set()
    for cache_id, part in wb.caches:
        fields, records = wb.cache(part) if part else ([], iter(()))
        cache_ids.add(cache_id)
        dataset_name = by_cache.get(cache_id)
        sheet_of = next((pos for name, pos, cid in datasets if cid == cache_id), None)
        use = dataset_name if dataset_name is not None and sheet_of not in data_sheets else None
        count = 0
        rows = []
        for values in records:
            count += 1
            pairs = [split_value(values[i] if i < len(values) else None) for i in range(len(fields))]
            rows.append(_row(
                path, "cache", position=cache_id, record=count, fields=fields,
                texts=[t for t, _ in pairs], numbers=[n for _, n in pairs], header_ok=True, dataset=use,
            ))
        out.append(_row(path, "cache", position=cache_id, rows=count, fields=fields, header_ok=True))
        out.extend(rows)
    has_data = bool(data_sheets & set(by_sheet)) or bool(cache_ids & set(by_cache))
    out.append(_row(path, "file", status="ok" if has_data else "no_data"))
    yield from out


def _trimmed(header):
    out = list(header)
    while out and out[-1] is None:
        out.pop()
    return out


def _num_text(value: float) -> str:
    return str(int(value)) if value.is_integer() else repr(value)
