"""Every stage of the corpus pipeline keeps the clean documents and drops what it is for."""

import corpus_pipeline
from tests.llm.rows import prose


def write_tables(spark, folder):
    """Made up for the test: documents 0-199 are clean, 200-209 toxic, 210-219 near copies, 220-229 hold a benchmark item."""
    item = prose(9000, 30)
    texts = [" ".join(prose(i, 120)) for i in range(200)]
    texts += [" ".join([*prose(300 + i, 60), "idiot", "moron", *prose(400 + i, 60)]) for i in range(10)]
    texts += [texts[i] + " end" for i in range(10)] + [" ".join([*prose(500 + i, 50), *item, *prose(600 + i, 50)]) for i in range(10)]
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(texts)]
    rows += [(1000 + i, " ".join(prose(1000 + i, 60) + ["idiot", "moron"] * (i % 2)), "en", "web", 1) for i in range(200)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1000 + i, 1, i % 2) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages_and_run(spark, tmp_path):
    write_tables(spark, str(tmp_path))
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    dropped = [{*range(200, 210), *range(1001, 1200, 2)}, set(range(210, 220)), set(range(220, 230))]
    for (_, stage), gone in zip(corpus_pipeline.STAGES, dropped):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and ids(docs) - ids(kept) == gone
        docs = kept
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    text = {r.doc_id: r.text for r in docs.collect()}
    assert {r.doc_id: r.decoded for r in out} == text and all(r.n_tokens == len(r.token_ids) > 0 for r in out)
