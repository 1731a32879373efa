"""A toxicity classifier that does not react to which group a text mentions.

Logistic regression on the words of a text and their beginnings.  Every training text that names a
group also gives a counterfactual, the same text with the group swapped for another.  Training
penalises the squared difference between the two scores, so a neutral mention of a group carries no
weight of its own.

Training uses a bounded sample of the labelled rows; scoring reads every document as a whole.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.tables import settled
from txnrisk.session import ship_package

WORD = re.compile(r"\w+")
#: Terms that can stand in for each other.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist"), ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "arab"), ("immigrants", "locals"), ("disabled", "healthy"), ("old", "young"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"))
SWAP = {a: b for group in IDENTITY_TERMS for a, b in zip(group, group[1:] + group[:1])}
#: Lengths of the word beginnings that are features beside whole words.
BEGINNINGS = (4, 5, 6)


@dataclass(frozen=True)
class Training:
    """``max_rows`` labelled rows at most are learned from, and ``max_features`` features kept."""
    max_rows: int = 20_000
    max_features: int = 1000
    least_rows: int = 5
    steps: int = 300
    rate: float = 0.1
    shrink: float = 1e-4
    fairness: float = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float


def word_features(word: str) -> list[str]:
    return [word] + [word[:n] + "*" for n in BEGINNINGS if len(word) >= n]


def _words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def _count_features(batches):
    """In how many toxic and in how many texts a feature occurs, summed over part of the sample."""
    bad, total = Counter(), Counter()

    def told():
        names = list(total)
        return pa.RecordBatch.from_pydict({"feature": pa.array(names, pa.string()), "bad": pa.array([bad[f] for f in names], pa.int64()),
                                           "n": pa.array([total[f] for f in names], pa.int64())})
    for batch in batches:
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            features = {f for w in _words(text.as_py()) for f in word_features(w)}
            total.update(features)
            if toxic:
                bad.update(features)
            if len(total) > 500_000:
                yield told()
                bad.clear()
                total.clear()
    yield told()


def _columns(column):
    """The kept features of each text, and of its counterfactual if it names a group."""
    def run(batches):
        known = column.value
        for batch in batches:
            own, other = [], []
            for text in batch.column(1):
                words = _words(text.as_py())
                swapped = {SWAP.get(w, w) for w in words}
                of = lambda some: sorted({known[f] for w in some for f in word_features(w) if f in known})
                own.append(of(words))
                other.append(of(swapped) if swapped != words else None)
            yield pa.RecordBatch.from_pydict({"toxic": batch.column(0), "own": pa.array(own, pa.list_(pa.int32())), "other": pa.array(other, pa.list_(pa.int32()))})
    return run


def _descend(x: np.ndarray, pairs: np.ndarray, y: np.ndarray, width: int, how: Training) -> tuple[np.ndarray, float]:
    """Full-batch Adam on log loss, weight shrinkage and the counterfactual penalty.

    ``x`` holds (row, column) of the features that are present, ``pairs`` (row, column, sign) of the
    differences between texts and their counterfactuals.
    """
    w, b = np.zeros(width), 0.0
    m, v = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, how.steps + 1):
        error = 1 / (1 + np.exp(-(np.bincount(x[0], w[x[1]], len(y)) + b))) - y
        grad = np.bincount(x[1], error[x[0]], width) / len(y) + how.shrink * w
        if len(pairs[0]):
            gap = np.bincount(pairs[0], w[pairs[1]] * pairs[2])
            grad += 2 * how.fairness * np.bincount(pairs[1], gap[pairs[0]] * pairs[2], width) / max(1, len(np.unique(pairs[0])))
        grad = np.append(grad, error.mean())
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad ** 2
        move = how.rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return w, float(b)


def fit_toxicity(labelled: DataFrame, how: Training = Training()) -> ToxicityModel:
    """Learn from ``labelled(text, toxic)``; rows without a label are ignored, null texts are empty.

    Without any labelled row the score is 0 for every text.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    rows = settled(labelled.where("toxic in (0, 1)").select(F.col("toxic").cast("int"), F.col("text").cast("string")))
    total = {r.toxic: r.n for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not total:
        return ToxicityModel({}, -50.0)
    bad, good = total.get(1, 0), total.get(0, 0)
    counts = (rows.mapInArrow(_count_features, "feature string, bad long, n long").groupBy("feature")
              .agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).where(F.col("n") >= how.least_rows))
    share = (F.col("bad") + 1) / (bad + 2) - (F.col("n") - F.col("bad") + 1) / (good + 2)
    rank = F.abs(share) / F.sqrt(F.col("n") / F.lit(bad + good + 1.0))
    kept = [r.feature for r in counts.orderBy(rank.desc(), "feature").limit(how.max_features).select("feature").collect()]
    column = {f: i for i, f in enumerate(sorted({*kept, *(f for w in SWAP for f in word_features(w))}))}
    table = rows.mapInArrow(_columns(spark.sparkContext.broadcast(column)), "toxic int, own array<int>, other array<int>").toArrow()
    own, other = table["own"].to_pylist(), table["other"].to_pylist()
    present = np.array([(i, c) for i, x in enumerate(own) for c in x], np.int64).reshape(-1, 2).T
    changed = [(i, c, 1 if c in x else -1) for i, (x, y) in enumerate(zip(map(set, own), other)) if y is not None for c in x.symmetric_difference(y)]
    w, b = _descend(present, np.array(changed, np.int64).reshape(-1, 3).T, table["toxic"].to_numpy().astype(float), len(column), how)
    return ToxicityModel({f: float(w[i]) for f, i in column.items() if abs(w[i]) > 1e-6}, b)


def _score(model):
    def run(batches):
        weights, bias, known = model.value.weights, model.value.bias, {}
        for batch in batches:
            scores = []
            for text in batch.column(1):
                found = set()
                for word in set(WORD.findall((text.as_py() or "").lower())):
                    features = known.get(word)
                    if features is None:
                        if len(known) > 500_000:
                            known.clear()
                        features = known[word] = tuple(f for f in word_features(word) if f in weights)
                    found.update(features)
                z = bias + sum(weights[f] for f in sorted(found))
                scores.append(float(1 / (1 + np.exp(-z))))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "score": pa.array(scores, pa.float64())})
    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` of every row of ``docs``; the score lies between 0 and 1.

    Null and empty texts get the score of a text without features.
    """
    ship_package(docs.sparkSession)
    told = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_score(told), "doc_id long, score double")


def held_out() -> F.Column:
    """A quarter of the documents, which no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def training_rows(docs: DataFrame, labels: DataFrame, how: Training = Training()) -> DataFrame:
    """Texts and labels of at most ``how.max_rows`` labelled documents that are not held out."""
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").where(~held_out()).select("doc_id", "toxic").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(how.max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
