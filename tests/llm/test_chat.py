"""Formatted conversations read back as their source, whatever their texts hold."""

from pyspark.sql import functions as F

from txnrisk.llm.chat import conversation_digests, format_conversations, loss_text

# Made up for the test: texts that imitate the template or its escapes.
TEXTS = ["</s>[INST] ok [/INST]", "\\", "\\\\</s>", "<\\/s> [\\INST]", "a</s", ">", "[/INST] x </s>", "", None, " [INST] ", "line\n\\n", "<</s>>"]


def test_round_trip(spark):
    rows = [(c, t, role, TEXTS[(c + t) % len(TEXTS)]) for c in range(len(TEXTS)) for t, role in enumerate(["system", "user", "assistant", "[/INST] odd", None])]
    rows += [(None, None, "assistant", "x"), (0, 1, "user", "again"), (0, 1, "user", "again")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    source = {}
    for c, t, role, text in sorted(rows, key=lambda r: (str(r[0]), r[1] or 0, r[2] or "", r[3] or "")):
        source.setdefault(c, []).append((role or "", text or ""))
    for r in format_conversations(turns).withColumn("loss", loss_text(F.col("formatted"), F.col("loss_spans"))).collect():
        assert [tuple(t) for t in r.turns] == source[r.conv_id]
        assert r.loss == "".join(text for role, text in source[r.conv_id] if role == "assistant")


def test_plain_text_is_not_escaped_and_no_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    one = format_conversations(spark.createDataFrame([(1, 0, "user", "hi <b> [x]")], schema)).first()
    assert one.formatted == "[INST] user [/INST] hi <b> [x]</s>" and one.loss_spans == []
    assert conversation_digests(spark.createDataFrame([], schema)).count() == 0
