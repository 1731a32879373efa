"""PageRank of the accounts in the transfer network.

A share of the rank is spread evenly over all accounts, and so is the rank of accounts that send
nothing.  Both only scale the result.  So the iteration solves ``y = 1 + d * (what the senders of an account
pass on)`` and divides by the sum at the end.

Accounts that receive nothing have the value 1 from the start, and accounts that send nothing change no
other value.  Only the accounts between them take part in the iteration.

The passes work on numbers instead of account names, so that what they move and leave on disk stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.session import work_dir


def _passed_on(shares: DataFrame, values: DataFrame) -> DataFrame:
    """``acct, value``: what each sender in ``values`` passes on to each of its receivers."""
    return shares.join(values, shares["src"] == values["acct"]).select(F.col("dst").alias("acct"), (F.col("share") * F.col("value")).alias("value"))


def _sums(values: DataFrame) -> DataFrame:
    return values.groupBy("acct").agg(F.sum("value").alias("value"))


def pagerank(accounts: DataFrame, transfers: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """``acct, pagerank`` of every row of ``accounts``; the values sum to 1.

    Each row of ``transfers(from_acct, to_acct)`` is an edge, repeats and self-transfers included.  Values only
    grow from pass to pass; the iteration ends when none has grown by more than ``pagerank_growth`` of
    itself over ``pagerank_passes`` passes.
    """
    work_dir(accounts.sparkSession)
    damping, passes = cfg.pagerank_damping, cfg.pagerank_passes
    names = accounts.select(F.col("acct").alias("name"), F.monotonically_increasing_id().alias("acct")).checkpoint()
    end = lambda name, number: names.select(F.col("name").alias(name), F.col("acct").alias(number))
    edges = transfers.select("from_acct", "to_acct").join(end("from_acct", "src"), "from_acct").join(end("to_acct", "dst"), "to_acct")
    edges = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    sent = edges.groupBy("src").agg(F.sum("n").alias("out"))
    shares = edges.join(sent, "src").select("src", "dst", (damping * F.col("n") / F.col("out")).alias("share")).checkpoint()

    senders, receivers = shares.select(F.col("src").alias("acct")).distinct(), shares.select(F.col("dst").alias("acct")).distinct()
    first = senders.join(receivers, "acct", "left_anti").withColumn("value", F.lit(1.0))
    core = senders.join(receivers, "acct", "left_semi")
    one = core.withColumn("value", F.lit(1.0))
    fixed = _sums(one.union(_passed_on(shares, first).join(core, "acct", "left_semi"))).checkpoint()
    inner = (shares.join(core.withColumnRenamed("acct", "src"), "src", "left_semi").join(core.withColumnRenamed("acct", "dst"), "dst", "left_semi")
             .repartition("src").persist())

    values, grown = fixed, None
    while grown is None or grown > cfg.pagerank_growth:
        now = values
        for _ in range(passes):
            now = _sums(fixed.union(_passed_on(inner, now)))
        now = now.checkpoint()
        grown = now.join(values.withColumnRenamed("value", "before"), "acct").agg(F.max(1 - F.col("before") / F.col("value"))).first()[0] or 0.0
        values = now
    inner.unpersist()

    ranks = _sums(names.select("acct", F.lit(1.0).alias("value")).union(_passed_on(shares, first.union(values)))).checkpoint()
    total = ranks.agg(F.sum("value")).first()[0]
    return names.join(ranks, "acct").select(F.col("name").alias("acct"), (F.col("value") / F.lit(total or 1.0)).alias("pagerank"))
