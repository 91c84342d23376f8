"""Build small .xlsx packages for tests: wide sheets, or rows kept only in pivot caches.

Values are made up for the tests.  Cells that are None are omitted, as spreadsheet
programs omit blank cells.
"""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape, quoteattr

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"
WS = REL + "/worksheet"
CACHE_DEF = REL + "/pivotCacheDefinition"
CACHE_REC = REL + "/pivotCacheRecords"
SHARED = REL + "/sharedStrings"

HEADER = ["COMBUSTÍVEL", "ANO", "REGIÃO", "ESTADO", "Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago",
          "Set", "Out", "Nov", "Dez", "TOTAL"]


def _col(i: int) -> str:
    out = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        out = chr(65 + r) + out
    return out


def _sheet_xml(rows, shared: list[str] | None, refs: bool = True) -> str:
    """Sheet XML; without refs, rows and cells carry no r attribute and blanks are empty cells."""
    parts = [f'<worksheet xmlns="{MAIN}"><sheetData>']
    for r, row in enumerate(rows, start=1):
        parts.append(f'<row r="{r}">' if refs else "<row>")
        for c, value in enumerate(row):
            if value is None:
                if not refs:
                    parts.append("<c/>")
                continue
            ref = f"{_col(c)}{r}"
            if isinstance(value, str):
                if shared is not None:
                    if value not in shared:
                        shared.append(value)
                    parts.append(f'<c{_r(ref, refs)} t="s"><v>{shared.index(value)}</v></c>')
                else:
                    parts.append(f'<c{_r(ref, refs)} t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t>'
                                 f'<rPh><t>ignored</t></rPh></is></c>')
            else:
                parts.append(f'<c{_r(ref, refs)}><v>{value!r}</v></c>')
        parts.append("</row>")
    parts.append("</sheetData></worksheet>")
    return "".join(parts)


def _r(ref: str, refs: bool) -> str:
    return f' r="{ref}"' if refs else ""


def _cache_xml(header, records) -> tuple[str, str]:
    """Definition (text fields as shared items) and records (indexes, numbers, missing)."""
    items = []
    for i, _ in enumerate(header):
        texts = []
        for rec in records:
            v = rec[i] if i < len(rec) else None
            if isinstance(v, str) and v not in texts:
                texts.append(v)
        items.append(texts)
    fields = []
    for name, texts in zip(header, items):
        if texts:
            shared = "".join(f"<s v={quoteattr(t)}/>" for t in texts)
            fields.append(f'<cacheField name={quoteattr(name)}><sharedItems count="{len(texts)}">{shared}</sharedItems></cacheField>')
        else:
            fields.append(f'<cacheField name={quoteattr(name)}><sharedItems containsNumber="1"/></cacheField>')
    definition = (
        f'<pivotCacheDefinition xmlns="{MAIN}" xmlns:r="{REL}" r:id="rId1" recordCount="{len(records)}">'
        f'<cacheFields count="{len(header)}">{"".join(fields)}</cacheFields></pivotCacheDefinition>'
    )
    recs = []
    for rec in records:
        cells = []
        for i in range(len(header)):
            v = rec[i] if i < len(rec) else None
            if v is None:
                cells.append("<m/>")
            elif isinstance(v, str):
                cells.append(f'<x v="{items[i].index(v)}"/>')
            else:
                cells.append(f'<n v="{v!r}"/>')
        recs.append("<r>" + "".join(cells) + "</r>")
    records_xml = f'<pivotCacheRecords xmlns="{MAIN}" count="{len(records)}">{"".join(recs)}</pivotCacheRecords>'
    return definition, records_xml


def workbook(sheets: list[tuple[str, list[list]]], caches: dict[int, tuple[list[str], list[list]]] | None = None,
             shared_strings: bool = False, refs: bool = True) -> bytes:
    """An .xlsx package with the sheets in order and pivot caches by id."""
    caches = caches or {}
    shared: list[str] | None = [] if shared_strings else None
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        rels, sheet_el, cache_el = [], [], []
        for n, (name, rows) in enumerate(sheets, start=1):
            z.writestr(f"xl/worksheets/sheet{n}.xml", _sheet_xml(rows, shared, refs))
            rels.append(f'<Relationship Id="rId{n}" Type="{WS}" Target="worksheets/sheet{n}.xml"/>')
            sheet_el.append(f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="rId{n}"/>')
        next_id = len(sheets) + 1
        for cache_id, (header, records) in caches.items():
            definition, records_xml = _cache_xml(header, records)
            z.writestr(f"xl/pivotCache/pivotCacheDefinition{cache_id}.xml", definition)
            z.writestr(f"xl/pivotCache/pivotCacheRecords{cache_id}.xml", records_xml)
            z.writestr(
                f"xl/pivotCache/_rels/pivotCacheDefinition{cache_id}.xml.rels",
                f'<Relationships xmlns="{PKG}"><Relationship Id="rId1" Type="{CACHE_REC}" '
                f'Target="pivotCacheRecords{cache_id}.xml"/></Relationships>',
            )
            rels.append(f'<Relationship Id="rId{next_id}" Type="{CACHE_DEF}" Target="pivotCache/pivotCacheDefinition{cache_id}.xml"/>')
            cache_el.append(f'<pivotCache cacheId="{cache_id}" r:id="rId{next_id}"/>')
            next_id += 1
        if shared is not None:
            items = "".join(f"<si><t>{escape(s)}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}" count="{len(shared)}">{items}</sst>')
            rels.append(f'<Relationship Id="rId{next_id}" Type="{SHARED}" Target="sharedStrings.xml"/>')
        caches_xml = f"<pivotCaches>{''.join(cache_el)}</pivotCaches>" if cache_el else ""
        z.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{"".join(sheet_el)}</sheets>{caches_xml}</workbook>',
        )
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{"".join(rels)}</Relationships>')
        z.writestr("[Content_Types].xml", '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
    return buf.getvalue()


def sheet_form(oil_rows, diesel_rows, shared_strings=False, refs=True) -> bytes:
    """Cover sheet, then the oil-derivative and diesel sheets with the accented header."""
    return workbook(
        [("Capa", [["Vendas de combustíveis"]]), ("Derivados", [HEADER, *oil_rows]), ("Diesel", [HEADER, *diesel_rows])],
        shared_strings=shared_strings,
        refs=refs,
    )


def cache_form(oil_rows, diesel_rows) -> bytes:
    """Sheets holding only a summary; the rows live in pivot caches 1 and 2."""
    summary = [["Tabela dinâmica"], ["Soma de TOTAL", 1.0]]
    return workbook(
        [("Capa", [["Vendas de combustíveis"]]), ("Derivados", summary), ("Diesel", summary)],
        caches={1: (HEADER, oil_rows), 2: (HEADER, diesel_rows)},
    )
