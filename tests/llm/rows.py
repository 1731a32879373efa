"""Small tables that the tests of the corpus operators build."""

import random

LETTERS = "abcdefghijklmnop"


def prose(seed: int, words: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices(LETTERS, k=r.randint(2, 8))) for _ in range(words)]


def documents(spark, texts, extra: bool = False):
    """Documents numbered from 0; with ``extra``, further columns whose names the operators also use."""
    rows = list(enumerate(texts))
    if not extra:
        return spark.createDataFrame(rows, "doc_id long, text string")
    return spark.createDataFrame([(*r, 1, "x", 0.5) for r in rows], "doc_id long, text string, node int, words string, score double")
