"""The fingerprint join against a comparison of all pairs."""

import random
from itertools import combinations

import pytest

from txnrisk.llm.spot_join import similar_pairs, similar_texts
from txnrisk.llm.spotsigs import spot_signatures


def random_sets(seed):
    r, sets = random.Random(seed), []
    for _ in range(80):
        base = set(r.sample(range(400), r.choice([1, 2, 4, 5, 8, 16, 40, 100])))
        sets.append(base)
        for _ in range(r.randint(0, 5)):
            kept = set(r.sample(sorted(base), max(1, len(base) - r.randint(0, len(base) // 3))))
            sets.append(kept | set(r.sample(range(400), r.randint(0, 3))))
    return sorted({tuple(sorted(s)) for s in sets})


@pytest.mark.parametrize("at_least", [0.5, 0.8])
def test_equals_all_pairs(spark, at_least):
    sets = random_sets(3)
    rows = spark.createDataFrame([(i, list(s)) for i, s in enumerate([*sets, ()])], "id bigint, signatures array<int>")
    share = lambda a, b: len({*a} & {*b}) / len({*a} | {*b})
    want = {(i, j): share(a, b) for (i, a), (j, b) in combinations(enumerate(sets), 2) if share(a, b) >= at_least}
    got = similar_pairs(rows, at_least).collect()
    assert len(want) > 30 and len(got) == len(want) and {(min(r.a, r.b), max(r.a, r.b)): r.likeness for r in got} == pytest.approx(want)


def test_groups_of_texts(spark):
    words = random.Random(5).sample([f"w{i}" for i in range(5000)], 900)
    text = " ".join(f"the {w}" if i % 9 == 0 else w for i, w in enumerate(words[:600]))
    rows = [(3, text), (1, text + " more words"), (7, text), (7, text), (2, " ".join(words[600:])), (5, None), (4, ""), (None, text)]
    docs = spot_signatures(spark.createDataFrame(rows, "doc_id bigint, text string"), "text", "found")
    got = sorted(map(tuple, similar_texts(docs, "found").collect()), key=str)
    assert got == sorted([(3, 1), (1, 1), (7, 1), (7, 1), (2, 2), (5, 4), (4, 4), (None, 1)], key=str)
    assert similar_texts(docs.limit(0), "found").collect() == []
