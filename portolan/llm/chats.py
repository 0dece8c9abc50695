"""Training texts from logs of chat events: fold the events into messages, then render."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "\n</turn>\n"
"""A turn reads ``### role: text``, a line end and ``</turn>`` on its own line."""
_CONTROL = r"(?<!\\)(\\*)(###|</turn>)"
_ESCAPED = r"(?<!\\)\\(\\*)(###|</turn>)"


def escape(text: Column) -> Column:
    """Put a backslash before each control string; backslashes already there stay."""
    return F.regexp_replace(text, _CONTROL, r"\\$1$2")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def fold_events(events: DataFrame) -> DataFrame:
    """The final text of each message.

    ``events`` has ``conv_id``, ``message`` (its place in the conversation), ``seq``,
    ``kind``, ``role`` and ``text``.  A ``delta`` adds text; an ``edit`` replaces what
    the message said so far; ``regenerate`` discards it, and later deltas write it
    anew.  Null texts count as empty, a null conversation id is one conversation, and
    equal ``seq`` are ordered by kind, then text.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    last_reset = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.struct("seq", "kind")))
    folded = events.groupBy("conv_id", "message").agg(
        F.max_by("role", "seq").alias("role"), F.array_sort(F.collect_list(event)).alias("events"), last_reset.alias("reset")
    )
    valid = F.filter(
        "events",
        lambda e: (F.col("reset").isNull() | (F.struct(e["seq"], e["kind"]) >= F.col("reset")))
        & (e["kind"] != "regenerate"),
    )
    return folded.select("conv_id", "message", "role", F.array_join(F.transform(valid, lambda e: e["text"]), "").alias("text"))


def render_chats(messages: DataFrame, trained: str = "assistant") -> DataFrame:
    """One row per conversation: ``segments`` of text, each with whether it counts in the loss.

    Only the texts of role ``trained`` count, not the marks around them.  The training
    text is the segments joined.  Roles are percent-encoded, so they hold no marks.
    """
    role = F.coalesce("role", F.lit(""))
    turn = F.struct("message", role.alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    no = F.lit(False)
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                segment(F.concat(F.lit(OPEN), F.url_encode(t["role"]), F.lit(": ")), no),
                segment(t["text"], t["role"] == trained),
                segment(F.lit(CLOSE), no),
            ),
        )
    )
    gathered = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return gathered.select("conv_id", segments.alias("segments"))


def formatted_text(segments: str = "segments") -> Column:
    """The whole training text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a rendered conversation."""
    parts = F.filter(F.split(formatted, CLOSE), lambda part: part != "")
    return F.transform(
        parts,
        lambda part: F.struct(
            F.url_decode(F.substring_index(F.substring(part, len(OPEN) + 1, 1 << 30), ": ", 1)).alias("role"),
            unescape(F.regexp_replace(part, r"\A### [^:]*: ", "")).alias("text"),
        ),
    )


def chat_digests(events: DataFrame) -> DataFrame:
    """Per conversation: digests of the turns and of the loss text, read back from the rendered form."""
    rendered = render_chats(fold_events(events)).withColumn("formatted", formatted_text())
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    in_loss = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    read = rendered.select(
        "conv_id", turns.alias("turns"), F.array_join(in_loss, "").alias("loss"), F.length("formatted").alias("chars")
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"),
    )
