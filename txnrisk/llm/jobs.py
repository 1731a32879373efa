"""The corpus operators as jobs over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.bpe import encode_decode
from txnrisk.llm.decontaminate import find_items
from txnrisk.llm.exact_dedup import exact_duplicates
from txnrisk.llm.html_text import render_pages
from txnrisk.llm.ngram_join import jaccard_components
from txnrisk.llm.toxicity import fit_toxicity, held_out, score_toxicity, training_rows
from txnrisk.llm.url_filter import judge_urls

#: (host, path, verdict): sites to keep and to leave out.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]
#: Documents at or above this score are toxic.
TOXIC = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_json(path: str | None = None) -> str:
    """The content of a tokenizer file, by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    return encode_decode(read_table(spark, folder, "documents"), tokenizer_json(), digests=True)


def render_all_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return render_pages(read_table(spark, folder, "pages"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, and where."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return jaccard_components(read_table(spark, folder, "documents"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that a quarter of the documents is held out from."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(training_rows(docs, read_table(spark, folder, "labels")))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and which document of it stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))
