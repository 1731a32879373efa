"""The one-hop transfer subgraph around alerted and scored accounts.

Nodes and edges are ordinary DataFrames keyed by account; nothing is collected.  Seeds are joined
as a size-checked broadcast, so selecting neighbours is a map-side filter of the allowed ledger.
The induced edge set is two semi-joins against the node table, broadcast when the node table is
small and otherwise shuffled, with adaptive execution splitting hub accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.functions.scalars import ntd_amount
from txnrisk.operators.ordering import ordered_running_totals


def _maybe_broadcast(df: DataFrame, cfg: RiskConfig) -> DataFrame:
    return F.broadcast(df) if df.count() <= cfg.broadcast_row_limit else df


def graph_seeds(alerts: DataFrame, score_list: DataFrame) -> DataFrame:
    """Every alerted or scored account, with where it appears."""
    a = alerts.select("acct").distinct().withColumn("in_alerts", F.lit(True))
    s = score_list.select("acct").distinct().withColumn("in_score_list", F.lit(True))
    return a.join(s, "acct", "full").select(
        "acct", F.coalesce("in_alerts", F.lit(False)).alias("in_alerts"),
        F.coalesce("in_score_list", F.lit(False)).alias("in_score_list"))


def embedding_targets(universe: DataFrame, score_list: DataFrame) -> DataFrame:
    """Feature accounts and scored accounts; ``in_features`` marks the former."""
    u = universe.select("acct").withColumn("in_features", F.lit(True))
    s = score_list.select("acct").distinct()
    return u.join(s, "acct", "full").select(
        "acct", F.coalesce("in_features", F.lit(False)).alias("in_features"))


def neighbourhood(allowed: DataFrame, seeds: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Seeds plus every non-null counterparty of a seed in the allowed ledger."""
    seed_ids = _maybe_broadcast(seeds.select("acct").distinct(), cfg)
    out_n = allowed.join(seed_ids, allowed["from_acct"] == seed_ids["acct"], "left_semi").select(
        F.col("to_acct").alias("acct"))
    in_n = allowed.join(seed_ids, allowed["to_acct"] == seed_ids["acct"], "left_semi").select(
        F.col("from_acct").alias("acct"))
    nodes = seeds.select("acct").unionByName(out_n).unionByName(in_n).filter(F.col("acct").isNotNull()).distinct()
    marks = seed_ids.withColumn("is_seed", F.lit(True))
    return nodes.join(marks, "acct", "left").select(
        "acct", F.coalesce("is_seed", F.lit(False)).alias("is_seed"))


def induced_subgraph(allowed: DataFrame, nodes: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Allowed transfers with both ends among the nodes; repeats and self-loops kept."""
    ids = _maybe_broadcast(nodes.select("acct"), cfg)
    e = allowed.join(ids, allowed["from_acct"] == ids["acct"], "left_semi")
    e = e.join(ids, e["to_acct"] == ids["acct"], "left_semi")
    return e.select("from_acct", "to_acct", ntd_amount("txn_amt", "currency_type", cfg).alias("txn_amt_ntd"),
                    "channel_type")


def node_index(nodes: DataFrame) -> DataFrame:
    """Dense ids 0..N-1 by account in code-point order."""
    return ordered_running_totals(nodes.select("acct"), [F.col("acct")], index_col="idx")


def index_graph(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    idx = node_index(nodes)
    src = idx.select(F.col("acct").alias("from_acct"), F.col("idx").alias("src_idx"))
    dst = idx.select(F.col("acct").alias("to_acct"), F.col("idx").alias("dst_idx"))
    return edges.join(src, "from_acct").join(dst, "to_acct").select("src_idx", "dst_idx", "from_acct", "to_acct")


def edge_attributes(edges: DataFrame, channel_vocabulary: list[str]) -> DataFrame:
    """``[amount, one-hot channel...]`` per edge over the sorted channel vocabulary."""
    labels = F.array(*map(F.lit, channel_vocabulary)).cast("array<string>")
    onehot = F.transform(labels, lambda v: F.when(F.col("channel_type") == v, 1.0).otherwise(0.0))
    return edges.select("from_acct", "to_acct", F.concat(F.array(F.col("txn_amt_ntd").cast("double")), onehot).alias("edge_attr"))


def node_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Out- and in-degree per node, counting repeated edges and self-loops; 0 when isolated."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("from_acct").alias("acct"), F.lit(True).alias("out")),
        F.struct(F.col("to_acct").alias("acct"), F.lit(False).alias("out")),
    )).alias("e")).select("e.*")
    deg = ends.groupBy("acct").agg(F.count_if(F.col("out")).alias("out_degree"),
                                   F.count_if(~F.col("out")).alias("in_degree"))
    return nodes.select("acct").join(deg, "acct", "left").select(
        "acct", F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"))


def normalised_adjacency(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Graph-convolution coefficients ``(src, dst, coef)`` with one self-loop per node.

    ``d(v) = 1 + edges into v from other nodes`` (repeats count).  Each distinct pair ``u -> v``
    (``u != v``) gets ``count / sqrt(d(u) d(v))``; each node gets ``1 / d(v)`` for itself.  Existing
    self-loops are replaced by that single term.  Messages flow from sender to receiver.
    """
    pairs = (edges.filter(F.col("from_acct") != F.col("to_acct"))
             .groupBy(F.col("from_acct").alias("src"), F.col("to_acct").alias("dst"))
             .agg(F.count(F.lit(1)).alias("cnt")))
    return pair_coefficients(nodes, pairs)


def pair_coefficients(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The coefficients of ``normalised_adjacency`` from counted pairs ``src, dst, cnt`` of different nodes."""
    indeg = pairs.groupBy(F.col("dst").alias("acct")).agg(F.sum("cnt").alias("k"))
    deg = nodes.select("acct").join(indeg, "acct", "left").select(
        "acct", (F.coalesce("k", F.lit(0)) + 1).cast("double").alias("d"))
    ds = deg.select(F.col("acct").alias("src"), F.col("d").alias("d_src"))
    dd = deg.select(F.col("acct").alias("dst"), F.col("d").alias("d_dst"))
    off = pairs.join(ds, "src").join(dd, "dst").select(
        "src", "dst", (F.col("cnt") / F.sqrt(F.col("d_src") * F.col("d_dst"))).alias("coef"))
    diag = deg.select(F.col("acct").alias("src"), F.col("acct").alias("dst"), (1.0 / F.col("d")).alias("coef"))
    return off.unionByName(diag)


def _sql(df: DataFrame, query: str) -> DataFrame:
    """Run ``query`` with ``{t}`` standing for ``df``.

    Wide projections and aggregates are sent as one SQL text instead of one driver call per column
    expression, which matters when a table has dozens of columns and is rebuilt every epoch.
    """
    import uuid

    name = f"_txnrisk_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(name)
    try:
        return df.sparkSession.sql(query.format(t=name))
    finally:
        df.sparkSession.catalog.dropTempView(name)


def _message_sum(adj: DataFrame, state: DataFrame, columns: list[str], key: str, join_on: str, out: str) -> DataFrame:
    # Join the coefficients with the state on one end and sum coef * value per node on the other end.
    h = state.selectExpr(f"{key} AS {join_on}", *columns)
    msg = adj.join(h, join_on).selectExpr(out, *[f"coef * {c} AS {c}" for c in columns])
    return _sql(msg, f"SELECT {out} AS {key}, " + ", ".join(f"sum({c}) AS {c}" for c in columns)
                + f" FROM {{t}} GROUP BY {out}")


def propagate(adj: DataFrame, state: DataFrame, columns: list[str], key: str = "acct") -> DataFrame:
    """``S = Â·H``: every node sums ``coef * h(u)`` over its incoming coefficients.

    A join on the sender and a group-by on the receiver; the sums combine map-side, so a receiver
    with millions of senders is never gathered as raw rows.
    """
    return _message_sum(adj, state, columns, key, "src", "dst")


def batch_norm(state: DataFrame, columns: list[str], eps: float = 1e-5, suffix: str = "") -> DataFrame:
    """Training-mode batch normalisation with unit scale: ``(x - mean) / sqrt(var_pop + eps)``."""
    stats = state.agg(*[F.avg(c).alias(f"_m_{c}") for c in columns],
                      *[F.var_pop(c).alias(f"_v_{c}") for c in columns])
    out = state.crossJoin(F.broadcast(stats))
    return out.select(*[c for c in state.columns if c not in columns],
                      *[((F.col(c) - F.col(f"_m_{c}")) / F.sqrt(F.col(f"_v_{c}") + eps)).alias(c + suffix)
                        for c in columns])


def edge_loss(edges: DataFrame, state: DataFrame, columns: list[str]) -> DataFrame:
    """Mean over edges and dimensions of the squared difference between the two ends."""
    a = state.select(F.col("acct").alias("from_acct"), *[F.col(c).alias(f"_a_{c}") for c in columns])
    b = state.select(F.col("acct").alias("to_acct"), *[F.col(c).alias(f"_b_{c}") for c in columns])
    sq = sum((F.col(f"_a_{c}") - F.col(f"_b_{c}")) ** 2 for c in columns)
    j = edges.select("from_acct", "to_acct").join(a, "from_acct").join(b, "to_acct")
    return j.agg(F.count(F.lit(1)).alias("edges"), F.sum(sq).alias("_sq")).select(
        "edges", F.try_divide(F.col("_sq"), F.col("edges") * len(columns)).cast("double").alias("loss"))
