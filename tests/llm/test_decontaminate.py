"""Planted benchmark items are found, and other documents are left alone."""

import random

from tests.llm.rows import documents, prose
from txnrisk.llm.decontaminate import find_items


def test_finds_planted_items(spark):
    items = [" ".join(prose(1000 + i, 12 + 4 * i)) for i in range(10)] + ["too short", None, ""]
    texts = [" ".join(prose(i, 200)) for i in range(10)]
    texts += [f"{' '.join(prose(50 + i, 30 * i))} {items[i].upper()}, {' '.join(prose(90 + i, 40))}" for i in range(10)]
    words = items[9].split()
    texts += [items[3], " ".join(words[:-2]), " ".join(words[:20]), "Too short!", "it is too short", None, "", f"{items[0]} {items[1]} {items[0]}"]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_items(documents(spark, texts, extra=True), table).collect()
    want = {(10 + i, i) for i in range(10)} | {(20, 3), (21, 9), (23, 10), (27, 0), (27, 1)}
    assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want)
    assert all(r.similarity == 1 and r.distance == 0 for r in found if r.doc_id != 21)
    assert find_items(documents(spark, []), table).count() == 0 == find_items(documents(spark, texts), table.limit(0)).count()


def test_near_copies_are_found(spark):
    """Items with replaced last words, down to a similarity of 0.8, against an exact comparison of the copies."""
    r, items, texts, want = random.Random(8), [], [], set()
    for i in range(400):
        n = r.choice([20, 40, 60, 100, 200])
        item = prose(5000 + i, n)
        copy = item[:n - r.randint(0, n // 8)]
        copy += prose(7000 + i, n - len(copy))
        a, b = ({tuple(w[j:j + 5]) for j in range(n - 4)} for w in (item, copy))
        items.append(" ".join(item))
        texts.append(" ".join([*prose(9000 + i, 30), *copy, *prose(11_000 + i, 30)]))
        if len(a & b) >= 0.8 * len(a | b):
            want.add((i, i))
    found = {(r.doc_id, r.item_id) for r in find_items(documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()}
    assert found <= want and len(want) > 300 and len(found) >= 0.99 * len(want)
