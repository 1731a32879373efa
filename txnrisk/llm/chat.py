"""Chat formatting with a grammar that reads back exactly what was written.

A turn is written as ``[INST] role [/INST] text</s>``.  Each turn is first rendered as it is and parsed
again.  If the parser recovers something else, the turn holds text that conflicts with the grammar (a
control string or a backslash); it is escaped with backslashes and rendered again.  The whole
conversation is parsed once more, and the job stops if it differs from its source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "[INST] ", " [/INST] ", "</s>"


def escape(text: Column) -> Column:
    """Double backslashes, then put one into every control string."""
    text = F.regexp_replace(text, r"\\", r"\\\\")
    return F.regexp_replace(text, r"([<\[])(?=/s>|/?INST\])", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(MIDDLE), text, F.lit(CLOSE))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    pieces = F.split(formatted, F.lit(CLOSE), -1)

    def turn(piece: Column) -> Column:
        at = F.instr(piece, MIDDLE)
        return F.struct(unescape(piece.substr(F.lit(len(OPEN) + 1), at - len(OPEN) - 1)).alias("role"),
                        unescape(piece.substr(at + len(MIDDLE), F.length(piece))).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id, formatted, loss_spans, turns``.  ``loss_spans`` lists the 1-based start and the
    length of each assistant text in ``formatted``, where a trainer computes its loss.  ``turns`` is what
    the parser reads back.  Null roles and texts count as empty.  Rows with the same ``turn`` are all
    kept, ordered by role and text; a null ``turn`` comes first, and a null ``conv_id`` is a
    conversation of its own.  Other columns are ignored.
    """
    source = F.struct("role", "text")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    plain = render(F.col("role"), F.col("text"))
    rows = rows.withColumn("conflict", parse(plain) != F.array(source))
    written = lambda c: F.when(F.col("conflict"), escape(F.col(c))).otherwise(F.col(c))
    rows = rows.withColumn("safe_role", written("role")).withColumn("safe_text", written("text"))
    rows = rows.withColumn("formatted", render(F.col("safe_role"), F.col("safe_text")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    end = F.sum(F.length("formatted")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("place", F.row_number().over(order)).withColumn("end", end)
    length = F.length("safe_text")
    span = F.struct((F.col("end") - len(CLOSE) - length + 1).cast("int").alias("start"), length.alias("length"))
    of_conversation = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "place", "formatted", source.alias("source"), F.when(F.col("role") == "assistant", span).alias("span")))).alias("all"))
    out = of_conversation.select("conv_id", F.array_join("all.formatted", "").alias("formatted"),
                                 F.filter("all.span", lambda s: s.isNotNull()).alias("loss_spans"), F.col("all.source").alias("source"))
    out = out.withColumn("turns", parse(F.col("formatted")))
    same = F.when(F.col("turns") == F.col("source"), F.col("turns")).otherwise(
        F.raise_error(F.lit("a formatted conversation does not read back as its source")))
    return out.select("conv_id", "formatted", "loss_spans", same.alias("turns"))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(spans, lambda s: unescape(formatted.substr(s["start"], s["length"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Lengths and SHA-256 digests of what each formatted conversation reads back as."""
    done = format_conversations(turns).withColumn("loss", loss_text(F.col("formatted"), F.col("loss_spans")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
