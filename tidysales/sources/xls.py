"""Per-file reader of legacy binary workbooks (.xls): sheet cells and pivot-cache records, values only.

Like `xlsx`, it runs inside the tasks that decode workbooks, one file at a time.  The file is a compound
file: sectors chained by an allocation table, which hold named streams.  The stream `Workbook` is a
run of records (BIFF8), each with a type, a length and a body; the records behind the pivot tables lie in
streams of their own under `_SX_DB_CUR`.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

from tidysales.sources.xlsx import UnreadableWorkbook

MAGIC = bytes.fromhex("D0CF11E0A1B11AE1")
#: Sector numbers from here on end a chain or mark a free sector.
NO_SECTOR = 0xFFFFFFFA
FREE_SECTOR = 0xFFFFFFFF

# Record types.
BOF, EOF, CONTINUE = 0x0809, 0x000A, 0x003C
BOUNDSHEET, SST = 0x0085, 0x00FC
NUMBER, RK, MULRK, LABELSST, LABEL, RSTRING, FORMULA, STRING, BOOLERR = 0x0203, 0x027E, 0x00BD, 0x00FD, 0x0204, 0x00D6, 0x0006, 0x0207, 0x0205
CACHE_FIELD, CACHE_INDEXES = 0x00C7, 0x00C8
CACHE_NUMBER, CACHE_BOOL, CACHE_ERROR, CACHE_INTEGER, CACHE_TEXT, CACHE_DATE, CACHE_NOTHING = range(0x00C9, 0x00D0)
CACHE_VALUES = range(CACHE_NUMBER, CACHE_NOTHING + 1)


def read_streams(content: bytes) -> dict[str, bytes]:
    """The streams of a compound file by their path, such as `_SX_DB_CUR/0001`."""
    if content[:8] != MAGIC:
        raise UnreadableWorkbook("not a compound file")
    big, small = (1 << s for s in struct.unpack_from("<2H", content, 30))
    directory, _, cutoff, small_table, _, more, _ = struct.unpack_from("<7I", content, 48)

    def sector(number: int) -> bytes:
        found = content[(number + 1) * big : (number + 2) * big]
        if len(found) < big:
            raise UnreadableWorkbook(f"truncated: sector {number} is missing")
        return found

    def numbers(data: bytes) -> tuple[int, ...]:
        return struct.unpack(f"<{len(data) // 4}I", data)

    tables = list(struct.unpack_from("<109I", content, 76))
    while more < NO_SECTOR and len(tables) * big < len(content) + 110 * big:
        *further, more = numbers(sector(more))
        tables += further
    chain = [n for t in tables if t < NO_SECTOR for n in numbers(sector(t))]
    used = max((i for i, n in enumerate(chain) if n != FREE_SECTOR), default=0)
    sector(used)

    def chained(start: int, table: list[int] | tuple[int, ...], get) -> bytes:
        parts = []
        while start < NO_SECTOR:
            if len(parts) > len(table):
                raise UnreadableWorkbook("a chain of sectors runs in a circle")
            parts.append(get(start))
            start = table[start]
        return b"".join(parts)

    entries = chained(directory, chain, sector)

    def entry(i: int) -> tuple:
        data = entries[i * 128 : i * 128 + 128]
        name = data[: max(0, struct.unpack_from("<H", data, 64)[0] - 2)].decode("utf-16-le")
        return name, data[66], *struct.unpack_from("<3I", data, 68), *struct.unpack_from("<2I", data, 116)

    root = entry(0)
    small_sectors = chained(root[5], chain, sector)
    small_chain = numbers(chained(small_table, chain, sector))
    streams, waiting, seen = {}, [(root[4], "")], set()
    while waiting:
        i, folder = waiting.pop()
        if i >= NO_SECTOR or i in seen:
            continue
        seen.add(i)
        name, kind, left, right, child, start, size = entry(i)
        waiting += [(left, folder), (right, folder), (child, f"{folder}{name}/")]
        if kind == 2:
            whole = chained(start, chain, sector) if size >= cutoff else chained(start, small_chain, lambda s: small_sectors[s * small : (s + 1) * small])
            if len(whole) < size:
                raise UnreadableWorkbook(f"truncated: stream {name} is short")
            streams[folder + name] = whole[:size]
    return streams


def records(stream: bytes, at: int = 0) -> Iterator[tuple[int, bytes]]:
    """(type, body) of each record from a place in the stream on."""
    while at + 4 <= len(stream):
        kind, size = struct.unpack_from("<2H", stream, at)
        yield kind, stream[at + 4 : at + 4 + size]
        at += 4 + size


def _text(body: bytes, at: int = 0, length_bytes: int = 2) -> str:
    """A string with its length and a byte that says whether characters take one byte or two."""
    n = int.from_bytes(body[at : at + length_bytes], "little")
    start = at + length_bytes + 1
    wide = body[start - 1] & 1
    return body[start : start + (n << wide)].decode("utf-16-le" if wide else "latin-1")


def _shared_strings(parts: list[bytes]) -> list[str]:
    """The workbook's string table; a string may go on in the next record, where its width is stated anew."""
    part, at = 0, 8

    def take(n: int) -> bytes:
        nonlocal part, at
        out = b""
        while len(out) < n:
            if at == len(parts[part]):
                part, at = part + 1, 0
            piece = parts[part][at : at + n - len(out)]
            out, at = out + piece, at + len(piece)
        return out

    strings = []
    for _ in range(struct.unpack_from("<I", parts[0], 4)[0]):
        left, flags = struct.unpack("<HB", take(3))
        runs = struct.unpack("<H", take(2))[0] if flags & 8 else 0
        extra = struct.unpack("<I", take(4))[0] if flags & 4 else 0
        text = ""
        while left:
            if at == len(parts[part]):
                part, at, flags = part + 1, 1, parts[part + 1][0]
            wide = flags & 1
            n = min(left, (len(parts[part]) - at) >> wide)
            text += parts[part][at : at + (n << wide)].decode("utf-16-le" if wide else "latin-1")
            at, left = at + (n << wide), left - n
        take(4 * runs + extra)
        strings.append(text)
    return strings


def _packed_number(rk: int) -> float:
    """A number of 30 bits: a whole number or the upper half of a double, either of them perhaps times 100."""
    value = float((rk - (1 << 32) if rk >> 31 else rk) >> 2) if rk & 2 else struct.unpack("<d", struct.pack("<Q", (rk & ~3) << 32))[0]
    return value / 100 if rk & 1 else value


def _formula_result(body: bytes) -> float | str | None:
    """A formula's stored number or truth value; None for an error or nothing, and for text, which follows."""
    if body[12:14] != b"\xff\xff":
        return struct.unpack_from("<d", body, 6)[0]
    return ("TRUE" if body[8] else "FALSE") if body[6] == 1 else None


class XlsWorkbook:
    """An opened binary workbook, read like an `xlsx.Workbook`."""

    def __init__(self, content: bytes):
        self.streams = read_streams(content)
        self.book = self.streams.get("Workbook")
        if self.book is None:
            raise UnreadableWorkbook("no Workbook stream")
        self.sheets: list[tuple[str, int]] = []  # (name, place of its first record) in workbook order
        table: list[bytes] = []
        last = None
        for kind, body in records(self.book):
            if kind == BOUNDSHEET and body[5] == 0:
                self.sheets.append((_text(body, 6, 1), struct.unpack_from("<I", body)[0]))
            elif kind == SST or kind == CONTINUE and last == SST:
                table.append(body)
                kind = SST
            elif kind == EOF:
                break
            last = kind
        self.shared = _shared_strings(table) if table else []
        caches = [name.rpartition("/")[2] for name in self.streams if name.startswith("_SX_DB_CUR/")]
        self.caches = sorted((int(name, 16), f"_SX_DB_CUR/{name}") for name in caches)

    def sheet_rows(self, start: int) -> Iterator[tuple[int, dict[int, float | str]]]:
        """(row number, {column index: text or number}) for each row with cells, in order."""
        rows: dict[int, dict[int, float | str]] = {}
        depth, waiting = 0, None
        for kind, body in records(self.book, start):
            depth += (kind == BOF) - (kind == EOF)
            if not depth:
                break
            if depth > 1:  # a chart inside the sheet
                continue
            if kind == STRING and waiting:
                rows.setdefault(waiting[0], {})[waiting[1]] = _text(body)
            elif kind in (NUMBER, RK, MULRK, LABELSST, LABEL, RSTRING, FORMULA, BOOLERR):
                row, column = waiting = struct.unpack_from("<2H", body)
                for i, value in enumerate(self._cells(kind, body)):
                    if value is not None:
                        rows.setdefault(row, {})[column + i] = value
        else:
            raise UnreadableWorkbook("truncated: a sheet has no end")
        for row in sorted(rows):
            yield row + 1, rows[row]

    def _cells(self, kind: int, body: bytes) -> list[float | str | None]:
        if kind == NUMBER:
            return [struct.unpack_from("<d", body, 6)[0]]
        if kind == RK:
            return [_packed_number(struct.unpack_from("<I", body, 6)[0])]
        if kind == MULRK:
            return [_packed_number(rk) for _, rk in struct.iter_unpack("<HI", body[4:-2])]
        if kind == LABELSST:
            return [self.shared[struct.unpack_from("<I", body, 6)[0]]]
        if kind == FORMULA:
            return [_formula_result(body)]
        if kind == BOOLERR:
            return [None if body[7] else ("TRUE" if body[6] else "FALSE")]
        return [_text(body, 6)]

    def cache(self, name: str) -> tuple[list[str], Iterator[list[float | str | None]]]:
        """(field names, iterator of records as lists of text or number) of a pivot cache.

        A field with shared items has their values after it and is stored as an index in each record; the
        others have their values there in full.
        """
        fields, shared, wide, at = [], [], [], 0
        stream = self.streams[name]
        for kind, body in records(stream):
            if kind == CACHE_INDEXES:
                break
            if kind == CACHE_FIELD:
                flags = struct.unpack_from("<H", body)[0]
                fields.append(_text(body, 14))
                shared.append([] if flags & 0x0001 else None)
                wide.append(2 if flags & 0x0200 else 1)
            elif kind in CACHE_VALUES and shared and shared[-1] is not None:
                shared[-1].append(_cache_value(kind, body))
            at += 4 + len(body)
        return fields, _cache_records(stream, at, shared, wide)


def _cache_value(kind: int, body: bytes) -> float | str | None:
    if kind == CACHE_NUMBER:
        return struct.unpack("<d", body)[0]
    if kind == CACHE_INTEGER:
        return float(struct.unpack("<h", body)[0])
    if kind == CACHE_TEXT:
        return _text(body)
    if kind == CACHE_BOOL:
        return "TRUE" if body[0] else "FALSE"
    if kind == CACHE_DATE:
        year, month, day, hour, minute, second = struct.unpack("<2H4B", body)
        return f"{year:04}-{month:02}-{day:02}T{hour:02}:{minute:02}:{second:02}"
    return None


def _cache_records(stream: bytes, at: int, shared: list[list | None], wide: list[int]) -> Iterator[list[float | str | None]]:
    own = [i for i, items in enumerate(shared) if items is None]
    values, missing, ended = None, iter(()), False
    for kind, body in records(stream, at):
        if kind == CACHE_INDEXES:
            if values is not None:
                yield values
            values, place = [None] * len(shared), 0
            for i, items in enumerate(shared):
                if items is not None:
                    index = int.from_bytes(body[place : place + wide[i]], "little")
                    place += wide[i]
                    values[i] = items[index] if index < len(items) else None
            missing = iter(own)
        elif kind in CACHE_VALUES:
            values[next(missing)] = _cache_value(kind, body)
        elif kind == EOF:
            ended = True
    if not ended:
        raise UnreadableWorkbook("truncated: a pivot cache has no end")
    if values is not None:
        yield values
