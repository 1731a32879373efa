"""Rare features, distances between groups, and round trips on small tables with known answers."""

import random
from itertools import permutations

import pytest

from txnrisk.operators.comparison import feature_distances, unusual_features
from txnrisk.operators.cycles import round_trips

LEDGER = "from_acct string, to_acct string, txn_amt double, txn_date int, currency_type string"


def values(spark, rows):
    return spark.createDataFrame([(str(i), float(x), 1.0) for i, x in enumerate(rows)], "acct string, x double, same double")


def test_rare_values(spark):
    table = values(spark, [0, 0, 1, 7])
    got = {(r.acct, r.feature): (r.direction, r.rarity) for r in unusual_features(table, table.union(table), ["x", "same"]).collect()}
    assert got == {("0", "x"): ("low", 0.5), ("1", "x"): ("low", 0.5), ("2", "x"): ("high", 0.5), ("3", "x"): ("high", 0.75),
                   **{(str(i), "same"): ("high", 0.0) for i in range(4)}}
    assert [r.feature for r in unusual_features(table, table.where("acct = 3"), ["x", "same"], most=1).collect()] == ["x"]


@pytest.mark.parametrize("learned, scored, gap", [
    ([0, 0, 1, 3], [0, 3, 3, 3], 0.5), ([1, 2], [2, 1], 0.0), ([1], [2, 3], 1.0), ([1e-9, 5], [0, 5], 0.0), ([], [1], None), ([], [], None)])
def test_distance_between_groups(spark, learned, scored, gap):
    got = {r.feature: r for r in feature_distances(values(spark, learned), values(spark, scored), ["x", "same"]).collect()}
    assert got["x"].distance == gap and got["same"].distance == (None if gap is None else 0.0)
    assert got["x"].learn_mean == (sum(learned) / len(learned) if learned else None)


def plain_round_trips(rows):
    trips = {}
    for (a, b, x, i, _), (c, d, y, j, _), (e, f, z, k, _) in permutations(rows, 3):
        if b == c and d == e and f == a and len({a, c, e}) == 3 and i <= j <= k <= i + 7:
            trips.setdefault((a, c, e), []).append((i, k - i, min(x, y, z)))
    return {k: (min(t[0] for t in v), min(t[1] for t in v), max(t[2] for t in v)) for k, v in trips.items()}


def found(spark, rows):
    return {tuple(r)[:3]: tuple(r)[3:] for r in round_trips(spark.createDataFrame(rows, LEDGER)).collect()}


def test_money_comes_back(spark):
    rows = [("a", "b", 500.0, 3, "TWD"), ("b", "c", 400.0, 4, "TWD"), ("c", "a", 450.0, 6, "TWD")]
    assert found(spark, rows) == found(spark, rows * 3) == {("a", "b", "c"): (3, 3, 400.0)}
    same_day = found(spark, [(a, b, 1.0, 5, "TWD") for a, b in ("ab", "bc", "ca")])
    assert set(same_day) == {("a", "b", "c"), ("b", "c", "a"), ("c", "a", "b")}
    odd = [("a", "b", None, 3, "TWD"), ("a", "b", 5.0, None, "TWD"), ("a", "a", 5.0, 3, "TWD"), ("a", "b", -5.0, 3, "TWD"), ("a", "b", float("inf"), 3, "TWD")]
    assert found(spark, odd + rows[1:]) == {}


def test_equals_all_triples_on_random_ledgers(spark):
    r = random.Random(4)
    rows = [(*r.sample("abcdef", 2), float(r.randint(1, 99)), r.randint(1, 30), "TWD") for _ in range(110)]
    rows += [("hub", str(i), 5.0, i, "TWD") for i in range(20)] + [(str(i), "a", 6.0, i, "TWD") for i in range(20)] + [("a", "hub", 7.0, 9, "TWD")]
    want = plain_round_trips(rows)
    assert len(want) > 50 and found(spark, rows) == want
