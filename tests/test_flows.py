"""Money that passes through, and PageRank, against plain loops and a dense solution."""

import random
from collections import defaultdict, deque

import numpy as np
import pytest

from tests.conftest import duck, sf_dir
from txnrisk.operators import centrality
from txnrisk.operators.centrality import pagerank
from txnrisk.operators.flows import pass_through
from txnrisk.plans.ledger_jobs import account_pagerank, pass_through_accounts
from txnrisk.plans.ledger_sql import COMPLETE_TRANSFERS_SQL

LEDGER = "from_acct string, to_acct string, txn_amt double, txn_date int, currency_type string"


def plain_matching(rows):
    """Queues of waiting receipts, day by day."""
    received, sent = defaultdict(lambda: defaultdict(int)), defaultdict(lambda: defaultdict(int))
    for a, b, cents, day in rows:
        received[b][day] += cents
        sent[a][day] += cents
    out = {}
    for acct, days in received.items():
        waiting, passed, fast = deque(), 0, 0
        for day in sorted({*days, *sent[acct]}):
            if days[day]:
                waiting.append([day, days[day]])
            left = sent[acct][day]
            while left and waiting:
                used = min(left, waiting[0][1])
                passed, left, waiting[0][1] = passed + used, left - used, waiting[0][1] - used
                fast += used * (day - waiting[0][0] <= 2)
                if not waiting[0][1]:
                    waiting.popleft()
        out[acct] = (sum(days.values()), passed, fast)
    return out


def test_money_on_its_way(spark):
    rows = [("x", "a", 100.0, 1, "TWD"), ("x", "a", 50.0, 5, "TWD"), ("a", "y", 120.0, 5, "TWD"),
            ("a", "a", 9.0, 1, "TWD"), ("x", "a", None, 1, "TWD"), ("x", "a", 0.0, 1, "TWD"), ("x", "a", 7.0, None, "TWD"), ("x", "b", 1.0, 2, "USD")]
    got = {r.acct: tuple(r)[1:] for r in pass_through(spark.createDataFrame(rows, LEDGER)).collect()}
    assert got == {"a": (150.0, 120.0, 20.0, 20 / 150), "y": (120.0, 0.0, 0.0, 0.0), "b": (31.5, 0.0, 0.0, 0.0)}


def test_equals_queues_on_random_ledgers(spark):
    r = random.Random(2)
    rows = [(*r.sample("abcdefgh", 2), r.randint(1, 30_000), r.randint(1, 40)) for _ in range(1500)]
    rows += [(f"{i}{a}", f"{i}{b}", cents, day) for i in range(60) for a, b, cents, day in r.sample(rows, 12)]
    got = pass_through(spark.createDataFrame([(a, b, cents / 100, day, "TWD") for a, b, cents, day in rows], LEDGER)).collect()
    assert {x.acct: (round(100 * x.received_ntd), round(100 * x.passed_ntd), round(100 * x.fast_ntd)) for x in got} == plain_matching(rows)


def dense(accounts, edges):
    at = {a: i for i, a in enumerate(accounts)}
    m = np.zeros((len(at), len(at)))
    for a, b in edges:
        m[at[b], at[a]] += 1
    out = m.sum(0)
    m = np.where(out > 0, m / np.where(out > 0, out, 1), 1 / len(at))
    return dict(zip(accounts, np.linalg.solve(np.eye(len(at)) - 0.85 * m, np.full(len(at), 0.15 / len(at)))))


@pytest.mark.parametrize("accounts, edges", [
    ("ABC", ["AB", "AB", "BA", "CA"]), ("AB", []), ("", []), ("ABCDE", ["AA", "AB", "BC", "CD"]), ("AB", ["AB", "BA"])])
def test_small_networks(spark, accounts, edges):
    got = pagerank(spark.createDataFrame([(a,) for a in accounts], "acct string"), spark.createDataFrame(list(map(tuple, edges)), "from_acct string, to_acct string"))
    assert {r.acct: pytest.approx(r.pagerank, rel=1e-3) for r in got.collect()} == (dense(accounts, edges) if accounts else {})


def test_jobs_over_the_ledger(spark):
    d = sf_dir("sf0.001")
    edges = [r[:2] for r in duck(d).execute(f"SELECT from_acct, to_acct FROM ({COMPLETE_TRANSFERS_SQL})").fetchall()]
    got = {r.acct: r.pagerank for r in account_pagerank(spark, d).collect()}
    want = dense(sorted(got), edges)
    assert sum(got.values()) == pytest.approx(1) and max(abs(got[a] / want[a] - 1) for a in want) < 1e-3
    rows = pass_through_accounts(spark, d).collect()
    assert rows and all(0 <= r.fast_ntd <= r.passed_ntd <= r.received_ntd for r in rows) and {r.label for r in rows} == {0, 1}


def test_ranks_are_passed_on_by_number(spark, monkeypatch):
    """Long account names would make every pass move and store many times as much."""
    seen = []
    monkeypatch.setattr(centrality, "_sums", lambda values, sums=centrality._sums: seen.append(dict(values.dtypes)["acct"]) or sums(values))
    names = [letter * 64 for letter in "ABC"]
    edges = [(names["ABC".index(a)], names["ABC".index(b)]) for a, b in ("AB", "AB", "BA", "CA")]
    got = pagerank(spark.createDataFrame([(a,) for a in names], "acct string"), spark.createDataFrame(edges, "from_acct string, to_acct string"))
    assert {r.acct: pytest.approx(r.pagerank, rel=1e-3) for r in got.collect()} == dense(names, edges)
    assert set(seen) == {"bigint"}
