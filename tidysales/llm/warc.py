"""WARC archives of web pages in which a payload is stored once and revisited afterwards.

Only headers (page, digest, length) are grouped by payload digest; payloads stay where they
were read unless the table of repeated digests is too large to send to every task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysales.llm.stored import stored

#: Shorter payloads are always stored: a revisit record would save next to nothing.
LEAST_BYTES = 1000
#: Records in one archive file; a file is read as a whole.
FILE_RECORDS = 5000
_END = "\r\n\r\n"


def resolve_revisits(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html") -> DataFrame:
    """The pages' payloads with digest, length, and for repeated payloads the page that keeps them.

    Of pages with equal payloads of at least LEAST_BYTES bytes the one with the largest id is
    the response, and `refers_to` names it in the others.  A null payload is empty.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    read = pages.withColumn(payload_col, payload).withColumns({"_bytes": F.octet_length(payload).cast("long"), "_digest": F.sha1(F.encode(payload, "UTF-8"))})
    headers = read.where(F.col("_bytes") >= LEAST_BYTES).groupBy("_digest").agg(F.max(id_col).alias("_original"), F.count("*").alias("_copies"))
    originals = stored(headers.where("_copies > 1").select("_digest", "_original"), "repeated-payloads")
    refers = F.when((F.col("_original") != F.col(id_col)) & (F.col("_bytes") >= LEAST_BYTES), F.col("_original"))
    return read.join(originals, "_digest", "left").withColumn("_refers_to", refers).drop("_original")


def _record(id_col: str, url_col: str, payload_col: str) -> Column:
    """One WARC record as text, without the blank lines that end it."""
    revisit = F.col("_refers_to").isNotNull()
    url = F.regexp_replace(F.coalesce(F.col(url_col).cast("string"), F.lit("")), r"[\x00-\x20\x7F]", "%20")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), F.col("_bytes"), F.lit(_END))
    head = [
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("_digest"),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"),
            F.col("_refers_to"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(http) + F.when(revisit, F.lit(0)).otherwise(F.col("_bytes")), F.lit(_END),
    ]
    return F.concat(*head, http, F.when(revisit, "").otherwise(F.col(payload_col)))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write one record per page into WARC files under the folder, which must not exist yet."""
    records = resolve_revisits(pages, id_col, payload_col).select(_record(id_col, url_col, payload_col).alias("value"))
    records.write.option("lineSep", _END).option("maxRecordsPerFile", FILE_RECORDS).text(folder)


def _number(found: re.Match | None) -> int | None:
    return int(found[1]) if found else None


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for cell in batch.column(0):
            data, rows, at = memoryview(cell.as_buffer()), [], 0
            whole = cell.as_py()
            while at < len(whole):
                end = whole.index(b"\r\n\r\n", at) + 4
                head = whole[at:end].decode()
                block = end + _number(re.search(r"\r\nContent-Length: (\d+)", head))
                body = whole.index(b"\r\n\r\n", end) + 4
                kind = re.search(r"\r\nWARC-Type: (\w+)", head)[1]
                digest = re.search(r"\r\nWARC-Payload-Digest: sha1:(\w+)", head)[1]
                if kind == "response" and hashlib.sha1(data[body:block]).hexdigest() != digest:
                    raise ValueError(f"payload differs from its digest {digest}")
                size = _number(re.search(rb"\r\nContent-Length: (\d+)", whole[end:body]))
                refers = _number(re.search(r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>", head))
                rows.append((_number(re.search(r"\r\nWARC-Record-ID: <urn:page:(-?\d+)>", head)), size, digest, kind, refers))
                at = block + 4
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["id", "bytes", "digest", "type", "refers_to"])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all WARC files of a folder; every stored payload is held against its digest."""
    files = spark.read.format("binaryFile").load(folder).select("content")
    records = files.mapInArrow(_parse, "id long, bytes long, digest string, type string, refers_to long")
    return records.select(
        F.col("id").alias("page_id"), F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), "refers_to",
    )
