"""The per-account feature table.

``feature_table`` builds the whole labelled table with two shuffles on ``acct`` (side profiles and
partner features) plus the pair aggregate; the two ``acct``-keyed aggregates share their hash
partitioning, so joining them adds no exchange.  Alert labels are joined from a size-checked
broadcast of the alert list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.operators import pairs as P
from txnrisk.operators import profiles as PR
from txnrisk.operators.cutoff import complete_transfers, label_accounts

PARTNER_COLUMNS = ("total_partners", "oneway_partners", "oneway_ratio")


def core_feature_names(cfg: RiskConfig = DEFAULT_CONFIG) -> list[str]:
    """The 48 fixed-width feature names in table order (without ``acct`` and ``label``)."""
    names = []
    for side in PR.SIDES:
        for block in PR.BLOCK_ORDER:
            names += [f"{side}_{c}" for c in PR.block_columns(block, cfg)]
            if block == "currency_risk":
                names += [f"{side}_{c}" for c in PARTNER_COLUMNS]
    return names + ["net_amt", "io_ratio"]


def zero_filled(features: DataFrame, columns: list[str]) -> DataFrame:
    """Nulls become zeros, and empty lists in columns of counts; what the columns say about themselves is kept."""
    def fill(field):
        zero = F.array() if isinstance(field.dataType, ArrayType) else F.lit(0)
        return F.coalesce(field.name, zero.cast(field.dataType)).alias(field.name, metadata=field.metadata)
    return features.select(*[fill(f) if f.name in columns else f.name for f in features.schema])


def net_flow_columns(sent: str = "from_amt_sum", received: str = "to_amt_sum") -> dict:
    return {
        "net_amt": F.col(sent) - F.col(received),
        "io_ratio": F.try_divide(F.col(received), F.col(sent) + F.lit(0.001)),
    }


def merged_sides(allowed: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sent and received amount profiles of every account in one zero-filled row."""
    legs = PR.side_legs(allowed, cfg)
    return legs.groupBy("acct").agg(*PR.wide_profile_columns(("amount",), cfg))


def feature_table(allowed: DataFrame, alerts: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG,
                  vocabulary: dict[str, list[str]] | None = None,
                  one_way_mode: str = "literal") -> DataFrame:
    """Labelled feature table: one row per account with an allowed transfer.

    With ``vocabulary`` the per-value category counts are added as the list ``category_counts``.
    """
    legs = PR.side_legs(allowed, cfg)
    profiles = legs.groupBy("acct").agg(*PR.wide_profile_columns(PR.BLOCK_ORDER, cfg, PR.value_codes(allowed)))

    directed = P.directed_pairs(P.pair_table(complete_transfers(allowed), cfg))
    partners = P.wide_partner_features(directed, one_way_mode)
    partner_cols = [f"{s}_{c}" for s in PR.SIDES for c in PARTNER_COLUMNS]

    feat = profiles.join(partners, "acct", "left")
    feat = feat.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(partners.schema[c].dataType))
                             for c in partner_cols})
    feat = feat.withColumns(net_flow_columns())
    feat = label_accounts(feat, alerts, cfg).select("acct", *core_feature_names(cfg), "label")
    if vocabulary is None:
        return feat
    return zero_filled(feat.join(PR.category_lists(legs, vocabulary, cfg), "acct", "left"), ["category_counts"])


def flow_summary(allowed: DataFrame, alerts: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """NTD sent and received per account before any alert, net flow, and alert label."""
    legs = PR.side_legs(allowed, cfg)
    sums = legs.groupBy("acct").agg(
        F.coalesce(F.sum(F.when(F.col("side") == "from", F.col("txn_amt_ntd"))), F.lit(0.0)).alias("sent_ntd"),
        F.coalesce(F.sum(F.when(F.col("side") == "to", F.col("txn_amt_ntd"))), F.lit(0.0)).alias("received_ntd"),
    ).withColumns(net_flow_columns("sent_ntd", "received_ntd"))
    return label_accounts(sums, alerts, cfg)


def keyed_by_account(features: DataFrame) -> DataFrame:
    """Layout for writing: hash-partitioned and sorted by ``acct``, so lookups and joins by account
    read one partition range."""
    return features.repartition("acct").sortWithinPartitions("acct")
