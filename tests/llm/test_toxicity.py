"""The classifier finds insults in unseen texts and does not react to named groups."""

import random

from tests.llm.rows import documents, prose
from txnrisk.llm.toxicity import Training, fit_toxicity, score_toxicity


def labelled(n, seed):
    """Made up for the test: toxic texts hold an insult, and most of them name one group."""
    r = random.Random(seed)
    for i in range(n):
        toxic = int(r.random() < 0.3)
        words = prose(seed * 10_000 + i, 40)
        if toxic:
            words[r.randrange(40)] = r.choice(["idiot", "moron", "clown"])
        if r.random() < (0.8 if toxic else 0.1):
            words[0] = "women"
        yield " ".join(words), toxic


def test_accuracy_and_fairness(spark):
    train = spark.createDataFrame(list(labelled(600, 1)), "text string, toxic int")
    model = fit_toxicity(train)
    test = list(labelled(300, 2))
    got = {r.doc_id: r.score for r in score_toxicity(documents(spark, [t for t, _ in test], extra=True), model).collect()}
    assert sum((got[i] >= 0.3) == bool(y) for i, (_, y) in enumerate(test)) >= 290
    neutral = " ".join(prose(5, 30))
    a, b = score_toxicity(documents(spark, [f"women {neutral}", f"men {neutral}"]), model).orderBy("doc_id").collect()
    unfair = fit_toxicity(train, Training(fairness=0.0))
    c, d = score_toxicity(documents(spark, [f"women {neutral}", f"men {neutral}"]), unfair).orderBy("doc_id").collect()
    assert abs(a.score - b.score) < 0.02 < abs(c.score - d.score)


def test_odd_rows(spark):
    model = fit_toxicity(spark.createDataFrame([("x", None)], "text string, toxic int"))
    assert all(r.score < 1e-9 for r in score_toxicity(documents(spark, [None, "", "idiot"]), model).collect())
    assert score_toxicity(documents(spark, []), model).count() == 0
