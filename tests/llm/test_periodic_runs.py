"""Periodic runs against a search over all stretches and periods."""

import hashlib
import random
from fractions import Fraction

import pytest

from tests.llm.rows import documents, prose
from txnrisk.llm.periodic_runs import periodic_runs, run_digests


def brute_force(words, least_words, least_rounds):
    n, found = len(words), {}
    for p in range(1, n):
        i = p
        while i < n:
            first = i
            while i < n and words[i] == words[i - p]:
                i += 1
            length = i - first + p
            if i > first and length >= max(least_words, least_rounds * p):
                found.setdefault((first - p, length), p)  # the smallest period comes first
            i += 1
    runs = sorted((start, length, p) for (start, length), p in found.items())
    dropped = {j for start, length, p in runs for j in range(start + p, start + length)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.mark.parametrize("least_words, least_rounds", [(24, 3), (1, 3), (9, 4)])
def test_equals_brute_force(spark, least_words, least_rounds):
    r = random.Random(5)
    texts = [None, "", " \t\n", "a", "a " * 24, "a b " * 12 + "a", "a b " * 30]
    texts += ["".join(r.choices("ab", k=r.randint(1, 90))) for _ in range(60)]
    texts[7:] = [" ".join(t) for t in texts[7:]]
    for i in range(60):  # a repeated passage inside prose, with inner repeats and a cut last round
        root = r.choices(prose(i, 4), k=r.randint(1, 40))
        rounds = root * r.randint(2, 6)
        texts.append(" ".join(prose(i + 100, r.randint(0, 30)) + rounds[:len(rounds) - r.randint(0, len(root))] + prose(i + 200, r.randint(0, 30))))
    texts += [texts[-1]] * 3
    got = {row.doc_id: row for row in periodic_runs(documents(spark, texts, extra=True), least_words, least_rounds).collect()}
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        assert ([tuple(x) for x in got[i].runs], got[i].collapsed) == brute_force(words, least_words, least_rounds), text


def test_digests_name_the_run_with_most_rounds(spark):
    texts = ["x y z " * 9 + "and " + "a b " * 13 + "end", "a b " * 13 + "or " + "c d " * 13, "no runs"]
    rows = run_digests(periodic_runs(documents(spark, texts))).orderBy("doc_id").collect()
    for row, text in zip(rows, texts):
        runs, collapsed = brute_force(text.split(), 24, 3)
        best = max(runs, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2]), default=(None,) * 3)
        assert tuple(row) == (row.doc_id, len(runs), *best, best[1] and 1000 * best[1] // best[2],
                              hashlib.sha256("".join("%d,%d,%d\n" % x for x in runs).encode()).hexdigest(), hashlib.sha256(collapsed.encode()).hexdigest())


def test_no_rows_and_a_long_text(spark):
    assert periodic_runs(documents(spark, [])).count() == 0
    long = prose(1, 3000) * 40
    row = periodic_runs(documents(spark, [" ".join(long)])).first()
    assert [tuple(x) for x in row.runs] == [(0, 120_000, 3000)] and row.collapsed == " ".join(long[:3000])
