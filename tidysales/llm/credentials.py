"""Secrets in texts: credentials of known forms, and weak candidates that other parts confirm.

Strong forms are reported wherever they stand.  A weak candidate, a 40-character key or an
endpoint's address, says little alone; it is reported only when a complementary part stands
within a scope of SCOPE characters.  Candidates and parts meet in an interval join: both are
dealt to stretches of one scope's length, of which only the first and last part of each
kind are kept, so a text full of parts costs no pairs.  Everything here is DataFrame
expressions; offsets count characters, ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidysales.llm.stored import stored

SCOPE = 400
#: kind: (pattern, group that is measured, least characters).
STRONG = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Weak kinds, and the strong kinds of which one must stand near.
WEAK = {
    "key": (r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40),
    "endpoint": (r"""https?://[^\s"'<>]+""", 0, 8),
}
COMPLEMENTS = {"key": ["access"], "endpoint": ["assign", "access"]}
#: Cheap tests for whether a text can hold a kind at all.
_HINTS = {
    "assign": r"(?i)(?:passw|secret|token|api_?key)", "access": r"AKIA[A-Z0-9]{16}", "hex": r"[0-9a-f]{24}",
    "key": r"[A-Za-z0-9+/]{40}", "endpoint": r"https?://",
}
_KINDS = [*STRONG, *WEAK]
REDACTED = "[REDACTED]"


def _matches(text: Column, kind: str) -> Column:
    """The (kind, gap, length, measured) structs of all matches; gap: characters since the match before."""
    pattern, group, _ = (STRONG | WEAK)[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    lengths = F.zip_with(found, measured, lambda m, v: F.struct(F.length(m).alias("length"), F.length(v).alias("measured")))
    # one gap more than matches: the text after the last one
    pairs = F.zip_with(lengths, F.split(text, pattern, -1), lambda m, gap: F.struct(
        F.lit(kind).alias("kind"), F.length(gap).alias("gap"), m["length"].alias("length"), m["measured"].alias("measured")))
    one = F.filter(pairs, lambda m: m["length"].isNotNull())
    return F.when(text.rlike(_HINTS[kind]), one)


def _spans(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, kind, begin, end) of every match that is long enough, weak ones included."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = documents.select(F.col(id_col).alias("id"), text.alias("text"))
    lists = [F.coalesce(_matches(F.col("text"), k), F.array().cast("array<struct<kind:string,gap:int,length:int,measured:int>>")) for k in _KINDS]
    found = texts.select("id", F.concat(*lists).alias("found")).where("size(found) > 0")
    least = F.create_map(*[F.lit(x) for k, (_, _, n) in (STRONG | WEAK).items() for x in (k, n)])
    start = F.struct(F.lit("").alias("kind"), F.lit(0).alias("at"), F.array().cast("array<struct<kind:string,begin:int,end:int>>").alias("spans"))

    def step(state: Column, m: Column) -> Column:
        begin = F.when(state["kind"] == m["kind"], state["at"]).otherwise(0) + m["gap"]
        end = begin + m["length"]
        span = F.array(F.struct(m["kind"].alias("kind"), begin.alias("begin"), end.alias("end")))
        kept = F.when(m["measured"] >= F.element_at(least, m["kind"]), F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(m["kind"].alias("kind"), end.alias("at"), kept.alias("spans"))

    return found.select("id", F.explode(F.aggregate("found", start, step)["spans"]).alias("s")).select("id", "s.*")


def _confirmed(spans: DataFrame) -> DataFrame:
    """The weak spans with a complementary part at most SCOPE characters before or after."""
    stretch = F.floor(F.col("begin") / SCOPE)
    parts = spans.where(F.col("kind").isin(*STRONG)).groupBy("id", F.col("kind").alias("part"), stretch.alias("stretch"))
    parts = parts.agg(F.min("begin").alias("first"), F.max("begin").alias("last"))
    wanted = F.create_map(*[x for k, v in COMPLEMENTS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    weak = spans.where(F.col("kind").isin(*WEAK))
    weak = weak.withColumn("part", F.explode(F.element_at(wanted, F.col("kind")))).withColumn("stretch", F.explode(F.array(stretch - 1, stretch, stretch + 1)))
    near = weak.join(parts, ["id", "part", "stretch"])
    near = near.where(F.least(F.abs(F.col("begin") - F.col("first")), F.abs(F.col("begin") - F.col("last"))) <= SCOPE)
    return near.select("id", "kind", "begin", "end").distinct()


def find_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) of the documents with secrets: spans are (begin, rank, kind, end), by begin and kind.

    Matches of one kind do not overlap each other; those of different kinds may.  Null text is
    empty.  Rows with the same id are reported together; other columns are not read.
    """
    found = stored(_spans(documents, id_col, text_col), "secret-parts")
    ranks = F.create_map(*[F.lit(x) for i, k in enumerate(_KINDS) for x in (k, i)])
    spans = found.where(F.col("kind").isin(*STRONG)).unionByName(_confirmed(found))
    rows = F.struct("begin", F.element_at(ranks, F.col("kind")).alias("rank"), "kind", "end")
    return spans.groupBy("id").agg(F.array_sort(F.collect_list(rows)).alias("spans")).withColumnRenamed("id", id_col)


def _written(spans: Column | str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")


def report_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: counts of the strong kinds, a digest of their spans, and all spans as text."""
    spans = documents.select(id_col).join(find_secrets(documents, id_col, text_col), id_col, "left")
    spans = spans.withColumn("spans", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)))
    strong = F.filter("spans", lambda s: s["kind"].isin(*STRONG))
    counts = [(F.size("spans") - F.size(F.array_remove("spans.kind", k))).cast("long").alias(f"n_{k}") for k in STRONG]
    return spans.select(id_col, *counts, F.sha2(F.encode(_written(strong), "UTF-8"), 256).alias("base_sha256"), _written("spans").alias("spans"))


def redact_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with every secret replaced by a placeholder; all columns and other texts stay."""
    spans = stored(find_secrets(documents, id_col, text_col), "secret-spans").withColumnsRenamed({id_col: "_id", "spans": "_spans"})
    text = F.col(text_col)

    def cut(state: Column, s: Column) -> Column:
        gap = F.when(s["begin"] >= state["at"], F.concat(F.substr(text, state["at"] + 1, s["begin"] - state["at"]), F.lit(REDACTED))).otherwise("")
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], gap).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("_spans", start, cut, lambda s: F.concat(s["out"], F.substr(text, s["at"] + 1)))
    joined = documents.join(spans, F.col(id_col) == F.col("_id"), "left")
    return joined.withColumn(text_col, F.when(F.col("_spans").isNotNull(), clean).otherwise(text)).drop("_id", "_spans")
