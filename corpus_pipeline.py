"""Clean a document corpus for language-model training and encode it.

Each stage is a function of (spark, docs, folder) that returns the documents it keeps; the last returns
their tokens.  ``run`` writes every stage to the shared checkpoint folder and reads it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.bpe import encode_decode
from txnrisk.llm.decontaminate import find_items
from txnrisk.llm.jobs import TOXIC, read_table, tokenizer_json
from txnrisk.llm.ngram_join import jaccard_components
from txnrisk.llm.tables import filter_ids
from txnrisk.llm.toxicity import fit_toxicity, score_toxicity, training_rows
from txnrisk.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    model = fit_toxicity(training_rows(docs, read_table(spark, folder, "labels")))
    toxic = score_toxicity(docs, model).where(F.col("score") >= TOXIC)
    return filter_ids(docs, toxic, "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    copies = jaccard_components(docs).where("component_id <> doc_id")
    return filter_ids(docs, copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return filter_ids(docs, find_items(docs, read_table(spark, folder, "benchmark")), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    return encode_decode(docs, tokenizer_json())


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates), ("decontamination", drop_contaminated), ("tokens", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of all documents that pass every stage."""
    docs, out = read_table(spark, folder, "documents"), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
