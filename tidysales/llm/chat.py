"""Chat transcripts from event logs, rendered with a template and a mask of the texts to learn.

A log holds, per conversation and message, events in sequence: `start` opens a message with
its role, `delta` appends text, `edit` replaces the text so far, `regenerate` discards it.
Folding them gives the final messages.  Everything here is DataFrame expressions.

A turn is rendered as `### role: text</turn>`.  Inside roles and texts a backslash breaks up
`###`, `</turn>` and, in roles, the colon, and is itself doubled, so a text can never open
or close a turn and every text can be read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_END = "</turn>"
LEARNED_ROLE = "assistant"


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conversation, first, message, role, text) of (conversation, message, seq, kind, role, text).

    Events of a message are taken by seq, equal ones by kind, role and text.  Null text is
    empty, an event of unknown or null kind changes nothing, and a message without a role has an
    empty one.  Repeated events count each time; other columns are not read.
    """
    steps = F.array_sort(F.collect_list(F.struct("seq", "kind", "role", "text")))
    messages = events.groupBy("conversation", "message").agg(F.min("seq").alias("first"), steps.alias("steps"))
    resets = F.transform("steps", lambda s, i: F.when(s["kind"].isin("start", "edit", "regenerate"), i))
    last = F.coalesce(F.array_max(resets), F.lit(0))
    kept = F.filter(F.slice("steps", last + 1, F.size("steps")), lambda s: s["kind"].isin("start", "edit", "delta"))
    roles = F.filter(F.transform("steps", lambda s: s["role"]), lambda r: r.isNotNull())
    return messages.select(
        "conversation", "first", "message",
        F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"),
        F.array_join(F.transform(kept, lambda s: F.coalesce(s["text"], F.lit(""))), "").alias("text"),
    )


def _escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(F.replace(doubled, F.lit(TURN_END), F.lit("<\\/turn>")), "#(?=##)", r"#\\")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def render(messages: DataFrame) -> DataFrame:
    """(conversation, formatted, loss): the transcript and, for each turn, what to learn of it.

    `loss` holds one (begin, end) per turn, in characters of that turn's own rendering; it is
    empty (begin = end) but for the texts of the assistant.  Turns follow the messages' first
    event; ties go by message, role and text.
    """
    head = F.concat(F.lit("### "), F.replace(_escape(F.col("role")), F.lit(":"), F.lit("\\:")), F.lit(": "))
    turn = messages.withColumn("head", head).withColumn("turn", F.concat("head", _escape(F.col("text"))))
    learned = F.col("role") == LEARNED_ROLE
    span = F.struct(F.length("head").alias("begin"), F.when(learned, F.length("turn")).otherwise(F.length("head")).alias("end"))
    turns = F.array_sort(F.collect_list(F.struct("first", "message", "role", "turn", span.alias("span"))))
    return turn.groupBy("conversation").agg(turns.alias("turns")).select(
        "conversation",
        F.concat(F.array_join("turns.turn", TURN_END), F.lit(TURN_END)).alias("formatted"),
        F.col("turns.span").alias("loss"),
    )


def read_back(rendered: DataFrame) -> DataFrame:
    """(conversation, turns, learned): the (role, text) pairs and learned texts that a transcript holds."""
    pieces = F.split("formatted", TURN_END, -1)
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)
    colon = r"^### ((?:[^:\\]++|\\.)*+): "
    turns = F.transform(pieces, lambda p: F.struct(_unescape(F.regexp_extract(p, colon, 1)).alias("role"), _unescape(F.regexp_replace(p, colon, "")).alias("text")))
    spans = F.zip_with(pieces, "loss", lambda p, s: _unescape(F.substr(p, s["begin"] + 1, s["end"] - s["begin"])))
    return rendered.select("conversation", "formatted", turns.alias("turns"), F.array_join(spans, "").alias("learned"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Render a table of finished turns (conv_id, turn, role, text) and sum up what can be read back.

    Every row is a message of its own, also when it repeats another; rows go by turn, then
    role and text; rows without a turn come first.  Null role and text are empty.
    """
    rows = conversations.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    message = F.struct("turn", "role", "text", "copy")
    nothing = F.lit(None).cast("string")
    start = F.struct(F.lit("start").alias("kind"), F.col("role").alias("role"), nothing.alias("text"), F.lit(0).alias("part"))
    delta = F.struct(F.lit("delta").alias("kind"), nothing.alias("role"), F.col("text").alias("text"), F.lit(1).alias("part"))
    events = rows.select(F.col("conv_id").alias("conversation"), message.alias("message"), F.explode(F.array(start, delta)).alias("event"))
    turn = F.coalesce("message.turn", F.lit(-(1 << 61)))
    events = events.select("conversation", "message", (2 * turn + F.col("event.part")).alias("seq"), "event.kind", "event.role", "event.text")
    back = read_back(render(fold_events(events)))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        F.col("conversation").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.encode(listed, "UTF-8"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.encode("learned", "UTF-8"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
