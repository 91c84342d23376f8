"""Builds small binary workbooks (.xls) for tests: sheets, or pivot caches behind two summary sheets."""

from __future__ import annotations

import struct

SECTOR = 512


def record(kind: int, body: bytes = b"") -> bytes:
    return struct.pack("<2H", kind, len(body)) + body


def text(value: str, length: str = "<H") -> bytes:
    wide = any(ord(c) > 255 for c in value)
    return struct.pack(length, len(value)) + bytes([wide]) + value.encode("utf-16-le" if wide else "latin-1")


def compound_file(streams: list[tuple[str, bytes]], folders: dict[str, list[tuple[str, bytes]]]) -> bytes:
    """Streams at the top and in folders; all in large sectors, laid out backwards so that chains matter."""
    padded = lambda data: data.ljust(4096, b"\0")  # shorter streams would belong in small sectors
    listed = [(name, 2, padded(data), 0) for name, data in streams]
    for name, inner in folders.items():
        listed.append((name, 1, b"", len(inner)))
        listed += [(n, 2, padded(d), -1) for n, d in inner]
    sectors: list[bytes] = []
    chain: list[int] = []
    entries = [("Root Entry", 5, -1, 1 if listed else -1, 0xFFFFFFFE, 0)]
    for i, (name, kind, data, inner) in enumerate(listed, start=1):
        start = 0xFFFFFFFE
        for at in reversed(range(0, len(data), SECTOR)):
            sectors.append(data[at : at + SECTOR].ljust(SECTOR, b"\0"))
            chain.append(start)
            start = len(sectors) - 1
        last_inside = inner == -1 and (i == len(listed) or listed[i][3] != -1)
        following = i + 1 + max(0, inner)
        right = -1 if last_inside or following > len(listed) else following
        entries.append((name, kind, right, i + 1 if inner > 0 else -1, start, len(data)))
    directory = b""
    for name, kind, right, child, start, size in entries:
        spelt = name.encode("utf-16-le") + b"\0\0"
        directory += spelt.ljust(64, b"\0") + struct.pack("<HBBiii36xIQ", len(spelt), kind, 1, -1, right, child, start, size)
    first_directory = len(sectors)
    for at in range(0, len(directory), SECTOR):
        sectors.append(directory[at : at + SECTOR].ljust(SECTOR, b"\0"))
        chain.append(len(sectors) if at + SECTOR < len(directory) else 0xFFFFFFFE)
    table = len(sectors)
    n_tables = -(-(len(chain) + 8) // 128)
    chain += [0xFFFFFFFD] * n_tables
    packed = struct.pack(f"<{len(chain)}I", *chain).ljust(n_tables * SECTOR, b"\xff")
    header = bytes.fromhex("D0CF11E0A1B11AE1") + bytes(16) + struct.pack("<5H6x", 62, 3, 0xFFFE, 9, 6)
    header += struct.pack("<9I", 0, n_tables, first_directory, 0, 4096, 0xFFFFFFFE, 0, 0xFFFFFFFE, 0)
    header += struct.pack("<109I", *(table + i if i < n_tables else 0xFFFFFFFF for i in range(109)))
    return header + b"".join(sectors) + packed


def _cells(rows: list[list], strings: list[str]) -> bytes:
    """Numbers in all their forms: in full, packed one by one or in a run, and as the result of a formula."""
    out = b""
    for r, row in enumerate(rows):
        run: list[tuple[int, int]] = []
        for c, value in [*enumerate(row), (len(row), None)]:
            whole = isinstance(value, float) and value.is_integer() and abs(value) < 1 << 28
            if whole and r % 2:
                run.append((c, (int(value) << 2 & 0xFFFFFFFF) | 2))
                continue
            if run:
                first, last = run[0][0], run[-1][0]
                if len(run) == 1:
                    out += record(0x027E, struct.pack("<3HI", r, first, 0, run[0][1]))
                else:
                    out += record(0x00BD, struct.pack("<2H", r, first) + b"".join(struct.pack("<HI", 0, rk) for _, rk in run) + struct.pack("<H", last))
                run = []
            if isinstance(value, str):
                strings.append(value)
                out += record(0x00FD, struct.pack("<3HI", r, c, 0, len(strings) - 1))
            elif value is not None and c == len(row) - 1:
                out += record(0x0006, struct.pack("<3Hd8x", r, c, 0, value))
            elif value is not None and (100 * value).is_integer() and abs(100 * value) < 1 << 28:
                out += record(0x027E, struct.pack("<3HI", r, c, 0, (int(100 * value) << 2 & 0xFFFFFFFF) | 3))
            elif value is not None:
                out += record(0x0203, struct.pack("<3Hd", r, c, 0, value))
            elif c < len(row):
                out += record(0x0201, struct.pack("<3H", r, c, 0))
    return out


def _string_table(strings: list[str]) -> bytes:
    """The table, split in the middle of its last string, which goes on in two-byte characters."""
    *whole, last = strings
    body = struct.pack("<2I", len(strings), len(strings)) + b"".join(map(text, whole))
    half = len(last) // 2
    begun = struct.pack("<HB", len(last), 1) + last[:half].encode("utf-16-le")
    return record(0x00FC, body + begun) + record(0x003C, b"\x01" + last[half:].encode("utf-16-le"))


def xls_cache(header: list[str], rows: list[list]) -> bytes:
    """Text fields have shared items; the numbers stand in the records."""
    out, items = record(0x00C6, struct.pack("<I", len(rows))), []
    for c, name in enumerate(header):
        column = [row[c] for row in rows]
        shared = list(dict.fromkeys(column)) if any(isinstance(v, str) for v in column) else None
        items.append(shared)
        wide = shared is not None and len(shared) > 255
        out += record(0x00C7, struct.pack("<7H", (shared is not None) | wide << 9, 0, 0, 0, 0, 0, len(shared or ())) + text(name)) + record(0x01BB, b"\0\0")
        out += b"".join(record(0x00CF) if v is None else record(0x00CD, text(v)) for v in shared or ())
    for row in rows:
        indexes = b"".join(s.index(v).to_bytes(2 if len(s) > 255 else 1, "little") for v, s in zip(row, items) if s is not None)
        out += record(0x00C8, indexes)
        out += b"".join(record(0x00CF) if v is None else record(0x00C9, struct.pack("<d", v)) for v, s in zip(row, items) if s is None)
    return out + record(0x000A)


def xls_workbook(sheets: list[tuple[str, list[list]]], caches: list[tuple[list[str], list[list]]] = ()) -> bytes:
    strings: list[str] = []
    start = record(0x0809, struct.pack("<2H", 0x0600, 0x0005))
    parts = [record(0x0809, struct.pack("<2H", 0x0600, 0x0010)) + _cells(rows, strings) + record(0x000A) for _, rows in sheets]
    table = _string_table([*strings, "the end"])
    at = len(start) + sum(len(record(0x0085, bytes(6) + text(n, "<B"))) for n, _ in sheets) + len(table) + 4
    listing = b""
    for (name, _), part in zip(sheets, parts):
        listing += record(0x0085, struct.pack("<I2B", at, 0, 0) + text(name, "<B"))
        at += len(part)
    book = start + listing + table + record(0x000A) + b"".join(parts)
    inner = [(f"{i:04X}", xls_cache(header, rows)) for i, (header, rows) in enumerate(caches, start=1)]
    return compound_file([("Workbook", book)], {"_SX_DB_CUR": inner} if inner else {})
