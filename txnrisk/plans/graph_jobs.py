"""Jobs over the one-hop subgraph around alerted and scored accounts.

Signature ``job(spark, data_dir) -> DataFrame`` as in ``ledger_jobs``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.operators import cutoff as C
from txnrisk.operators import graph as G
from txnrisk.operators import profiles as PR
from txnrisk.session import keep
from txnrisk.sources.tables import Inputs, load_inputs


@dataclass
class Subgraph:
    allowed: DataFrame
    nodes: DataFrame
    edges: DataFrame


def build_subgraph(inputs: Inputs, cfg: RiskConfig = DEFAULT_CONFIG, persist: bool = True) -> Subgraph:
    """Seeds (alerted or scored accounts), their one-hop neighbourhood and its induced edges.

    Nodes and edges are persisted because every graph job reads them several times.
    """
    allowed = C.leakage_cutoff(inputs.transfers, inputs.alerts, cfg)
    if persist:
        allowed = keep(allowed)
    seeds = G.graph_seeds(inputs.alerts, inputs.score_list)
    nodes = G.neighbourhood(allowed, seeds, cfg)
    if persist:
        nodes = keep(nodes)
    edges = G.induced_subgraph(allowed, nodes, cfg)
    if persist:
        edges = keep(edges)
    return Subgraph(allowed, nodes, edges)


def graph_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    return G.graph_seeds(i.alerts, i.score_list)


def embedding_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    i = load_inputs(spark, data_dir)
    universe = C.account_universe(C.leakage_cutoff(i.transfers, i.alerts))
    return G.embedding_targets(universe, i.score_list)


def neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_subgraph(load_inputs(spark, data_dir), persist=False).nodes


def induced_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_subgraph(load_inputs(spark, data_dir)).edges


def index_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    g = build_subgraph(load_inputs(spark, data_dir))
    return G.index_graph(g.nodes, g.edges)


def edge_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    g = build_subgraph(load_inputs(spark, data_dir))
    vocab = PR.collect_vocabulary(g.allowed)
    return G.edge_attributes(g.edges, vocab["channel_type"])


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    g = build_subgraph(load_inputs(spark, data_dir))
    return G.node_degrees(g.nodes, g.edges)


def gcn_propagate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One propagation of the degree vectors through the normalised adjacency."""
    g = build_subgraph(load_inputs(spark, data_dir))
    deg = G.node_degrees(g.nodes, g.edges).select(
        "acct", F.col("out_degree").cast("double").alias("h_out"), F.col("in_degree").cast("double").alias("h_in"))
    adj = G.normalised_adjacency(g.nodes, g.edges)
    return G.propagate(adj, deg, ["h_out", "h_in"])


def batch_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    g = build_subgraph(load_inputs(spark, data_dir))
    deg = G.node_degrees(g.nodes, g.edges).select(
        "acct", F.col("out_degree").cast("double").alias("out_norm"), F.col("in_degree").cast("double").alias("in_norm"))
    return G.batch_norm(deg, ["out_norm", "in_norm"])


def edge_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    g = build_subgraph(load_inputs(spark, data_dir))
    deg = G.node_degrees(g.nodes, g.edges).select(
        "acct", F.col("out_degree").cast("double").alias("x_out"), F.col("in_degree").cast("double").alias("x_in"))
    return G.edge_loss(g.edges, deg, ["x_out", "x_in"])
