"""Per-account behaviour profiles on the sent ('from') and received ('to') sides.

Each allowed transfer is split into two legs, ``(from_acct, 'from')`` and ``(to_acct, 'to')``, and
all side statistics are conditional aggregates over those legs.  The same aggregate definitions
build two shapes:

* long:  ``groupBy(acct, side)``, one row per account and side;
* wide:  ``groupBy(acct)`` with ``side``-masked aggregates, one row per account with ``from_`` and
  ``to_`` columns.  This is the feature table's layout and costs a single shuffle on ``acct``,
  instead of one group-by and one join per feature block.

All aggregates are algebraic or bounded (``collect_set`` over channel and currency codes), so Spark
combines them map-side and a hub account holding a large share of the ledger never lands in one task
as raw rows.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.config import CATEGORY_COLUMNS, DEFAULT_CONFIG, RiskConfig
from txnrisk.operators.ordering import ordered_running_totals
from txnrisk.functions import scalars as S

SIDES = ("from", "to")


def enrich(transfers: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add the per-transfer derived columns used by the profiles."""
    return transfers.withColumns({
        "txn_amt_ntd": S.ntd_amount("txn_amt", "currency_type", cfg),
        "txn_hour": S.txn_hour("txn_time", cfg),
    }).withColumns({
        "is_safe_hour": S.off_hours_flag("txn_hour", cfg),
        "is_high_risk_curr": S.high_risk_currency_flag("currency_type", cfg),
        "curr_risk_tenths": S.currency_risk_tenths("currency_type", cfg),
        "channel_risk": S.channel_risk_score("channel_type", cfg),
        "is_cross_bank": S.cross_bank_flag("from_acct_type", "to_acct_type"),
        "is_small": S.small_txn_flag("txn_amt_ntd", cfg),
    })


LEG_COLUMNS = (
    "txn_amt_ntd", "txn_hour", "is_safe_hour", "is_high_risk_curr", "curr_risk_tenths",
    "channel_risk", "is_cross_bank", "is_small", "channel_type", "currency_type", *CATEGORY_COLUMNS,
)


def side_legs(allowed: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Two legs per allowed transfer, ``(acct, side)``; a null account skips its leg."""
    e = enrich(allowed, cfg)
    legs = F.explode(F.array(
        F.struct(F.col("from_acct").alias("acct"), F.lit("from").alias("side")),
        F.struct(F.col("to_acct").alias("acct"), F.lit("to").alias("side")),
    )).alias("leg")
    cols = list(dict.fromkeys(LEG_COLUMNS))
    return e.select(legs, *cols).select("leg.acct", "leg.side", *cols).filter(F.col("acct").isNotNull())


Agg = Callable[[Callable[[Column], Column]], Column]


def _round(c: Column, cfg: RiskConfig) -> Column:
    return F.bround(c, cfg.risk_round_places)


BITS_PER_WORD = 63
#: Each row looks its code up in a list, once for every word of bits; beyond two words, sets of values cost less.
MAX_CODED_VALUES = 2 * BITS_PER_WORD


def value_codes(allowed: DataFrame) -> dict[str, list[str]]:
    """Distinct channel and currency codes, for exact distinct counts as bit sets.

    Columns with more than ``MAX_CODED_VALUES`` values are left out and counted with
    ``collect_set`` instead.
    """
    pairs = allowed.select(F.explode(F.array(
        F.struct(F.lit("channel_type").alias("c"), F.col("channel_type").alias("v")),
        F.struct(F.lit("currency_type").alias("c"), F.col("currency_type").alias("v")),
    )).alias("p")).select("p.*").filter(F.col("v").isNotNull()).distinct()
    sizes = {r["c"]: r["n"] for r in pairs.groupBy("c").agg(F.count(F.lit(1)).alias("n")).collect()}
    keep_cols = [c for c, n in sizes.items() if n <= MAX_CODED_VALUES]
    out: dict[str, list[str]] = {c: [] for c in keep_cols}
    if keep_cols:
        for r in pairs.filter(F.col("c").isin(*keep_cols)).collect():
            out[r["c"]].append(r["v"])
    return {c: sorted(v) for c, v in out.items()}


def _distinct_count(column: str, codes: dict[str, list[str]] | None, m) -> Column:
    """Exact number of distinct non-null values of ``column`` among the masked rows.

    With a code list the values become bits of a few 63-bit words combined by ``bit_or`` (a plain
    hash aggregate); otherwise ``size(collect_set)``.
    """
    values = (codes or {}).get(column)
    if values is None:
        return F.size(F.collect_set(m(F.col(column))))
    if not values:
        return F.lit(0).cast("bigint")
    pairs = []
    for i, v in enumerate(values):
        pairs += [F.lit(v), F.lit(i)]
    pos = F.try_element_at(F.create_map(*pairs), F.col(column))
    words = (len(values) + BITS_PER_WORD - 1) // BITS_PER_WORD
    total = None
    for w in range(words):
        bit = F.when((pos / BITS_PER_WORD).cast("int") == w,
                     F.call_function("shiftleft", F.lit(1).cast("long"), (pos % BITS_PER_WORD).cast("int")))
        cnt = F.coalesce(F.bit_count(F.bit_or(m(bit))), F.lit(0))
        total = cnt if total is None else total + cnt
    return total


def _blocks(cfg: RiskConfig, codes: dict[str, list[str]] | None = None) -> dict[str, dict[str, tuple[Agg, str]]]:
    """Named aggregate definitions per feature block.

    Each definition takes ``m``, which masks a column to the rows of one side (identity in the long
    shape), and returns an aggregate column.  The second element is the output type.
    """
    amt = F.col("txn_amt_ntd")
    tenths = F.col("curr_risk_tenths")
    return {
        "amount": {
            "txn_cnt": (lambda m: F.count(m(amt)), "bigint"),
            "amt_sum": (lambda m: F.coalesce(F.sum(m(amt)), F.lit(0.0)), "double"),
            "amt_mean": (lambda m: F.coalesce(F.avg(m(amt)), F.lit(0.0)), "double"),
            "amt_std": (lambda m: F.coalesce(F.stddev_samp(m(amt)), F.lit(0.0)), "double"),
            "hour_mean": (lambda m: F.avg(m(F.col("txn_hour"))), "double"),
        },
        "distinct": {
            "ch_nuniq": (lambda m: _distinct_count("channel_type", codes, m), "bigint"),
            "curr_nuniq": (lambda m: _distinct_count("currency_type", codes, m), "bigint"),
        },
        "currency_risk": {
            "is_high_risk_curr_mean": (lambda m: _round(F.avg(m(F.col("is_high_risk_curr"))), cfg), "double"),
            "is_high_risk_curr_sum": (lambda m: _round(F.sum(m(F.col("is_high_risk_curr"))).cast("double"), cfg), "double"),
            "is_high_risk_curr_nuniq": (
                lambda m: F.max(m(F.col("is_high_risk_curr"))) - F.min(m(F.col("is_high_risk_curr"))) + 1, "bigint"),
            "curr_country_risk_mean": (
                lambda m: _round(F.sum(m(tenths)) / (F.count(m(tenths)) * 10.0), cfg), "double"),
            "curr_country_risk_sum": (lambda m: _round(F.sum(m(tenths)) / 10.0, cfg), "double"),
        },
        "off_hours": {
            "is_safe_hour_ratio": (lambda m: F.avg(m(F.col("is_safe_hour"))), "double"),
            "is_safe_hour_cnt": (lambda m: F.sum(m(F.col("is_safe_hour"))), "bigint"),
        },
        "channel_risk": {
            "channel_risk_mean": (lambda m: F.avg(m(F.col("channel_risk"))), "double"),
            "channel_risk_sum": (lambda m: F.sum(m(F.col("channel_risk"))), "double"),
        },
        "cross_bank": {
            "is_cross_bank_ratio": (lambda m: F.avg(m(F.col("is_cross_bank"))), "double"),
            "is_cross_bank_cnt": (lambda m: F.sum(m(F.col("is_cross_bank"))), "bigint"),
        },
        "small": {
            "small_ratio": (lambda m: F.avg(m(F.col("is_small"))), "double"),
            "small_cnt": (lambda m: F.sum(m(F.col("is_small"))), "bigint"),
        },
    }


BLOCK_ORDER = ("amount", "distinct", "currency_risk", "off_hours", "channel_risk", "cross_bank", "small")


BLOCK_COLUMNS = {
    "amount": ("txn_cnt", "amt_sum", "amt_mean", "amt_std", "hour_mean"),
    "distinct": ("ch_nuniq", "curr_nuniq"),
    "currency_risk": ("is_high_risk_curr_mean", "is_high_risk_curr_sum", "is_high_risk_curr_nuniq",
                      "curr_country_risk_mean", "curr_country_risk_sum"),
    "off_hours": ("is_safe_hour_ratio", "is_safe_hour_cnt"),
    "channel_risk": ("channel_risk_mean", "channel_risk_sum"),
    "cross_bank": ("is_cross_bank_ratio", "is_cross_bank_cnt"),
    "small": ("small_ratio", "small_cnt"),
}


def block_columns(block: str, cfg: RiskConfig = DEFAULT_CONFIG) -> list[str]:
    """Column names of a feature block, in table order."""
    return list(BLOCK_COLUMNS[block])


def _identity(c: Column) -> Column:
    return c


def _side_mask(side: str) -> Callable[[Column], Column]:
    def mask(c: Column) -> Column:
        return F.when(F.col("side") == side, c)
    return mask


def side_profile(legs: DataFrame, blocks: tuple[str, ...], cfg: RiskConfig = DEFAULT_CONFIG,
                 codes: dict[str, list[str]] | None = None) -> DataFrame:
    """Long shape: one row per ``(acct, side)`` with the named blocks' columns."""
    defs = _blocks(cfg, codes)
    aggs = [fn(_identity).cast(t).alias(name) for b in blocks for name, (fn, t) in defs[b].items()]
    return legs.groupBy("acct", "side").agg(*aggs)


def wide_profile_columns(blocks: tuple[str, ...], cfg: RiskConfig = DEFAULT_CONFIG,
                         codes: dict[str, list[str]] | None = None) -> list[Column]:
    """Wide shape aggregates: ``{side}_{name}`` for both sides, zero when the side is absent."""
    defs = _blocks(cfg, codes)
    out = []
    for side in SIDES:
        m = _side_mask(side)
        for b in blocks:
            for name, (fn, t) in defs[b].items():
                out.append(F.coalesce(fn(m).cast(t), F.lit(0).cast(t)).alias(f"{side}_{name}"))
    return out


def category_vocabulary(allowed: DataFrame) -> DataFrame:
    """Sorted distinct non-null values of the four categorical columns, with their 0-based rank.

    All columns are ranked together in sorted ranges; a column's ranks then start at its first one.
    """
    pairs = allowed.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORY_COLUMNS
    ])).alias("p")).select("p.*").filter(F.col("value").isNotNull()).distinct()
    ranked = ordered_running_totals(pairs, [F.col("column_name"), F.col("value")])
    first = ranked.groupBy("column_name").agg(F.min("_row").alias("_first"))
    return ranked.join(F.broadcast(first), "column_name").select(
        "column_name", "value", (F.col("_row") - F.col("_first")).cast("int").alias("position"))


def collect_vocabulary(allowed: DataFrame) -> dict[str, list[str]]:
    """The vocabulary as a driver-side dict: one short text per label that the ledger uses."""
    rows = category_vocabulary(allowed).collect()
    vocab: dict[str, list[str]] = {c: [] for c in CATEGORY_COLUMNS}
    for r in sorted(rows, key=lambda r: (r["column_name"], r["position"])):
        vocab[r["column_name"]].append(r["value"])
    return vocab


def side_category_counts(legs: DataFrame) -> DataFrame:
    """Long shape: transfers per ``(acct, side, column_name, value)`` with a non-null value."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORY_COLUMNS
    ])).alias("p")
    return (
        legs.select("acct", "side", pairs).select("acct", "side", "p.*")
        .filter(F.col("value").isNotNull())
        .groupBy("acct", "side", "column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    )


def category_features(vocab: dict[str, list[str]]) -> list[tuple[str, str, str]]:
    """``(side, column, value)`` of every category count, in the fixed order of the design matrix."""
    return [(side, column, value) for side in SIDES for column in CATEGORY_COLUMNS for value in vocab.get(column, [])]


def category_lists(legs: DataFrame, vocab: dict[str, list[str]], cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """``acct, category_counts``: the counts above zero of each account, as ``position, feature, cnt`` in order.

    The work and the size of the table depend on the labels that an account uses, not on how many there are.  The
    column's metadata names all features, so that the design matrix has the same columns wherever it is built.
    """
    spark, places = legs.sparkSession, category_features(vocab)
    names = [f"{side}_{column}={value}" for side, column, value in places]
    numbered = spark.createDataFrame([(*place, i, name) for i, (place, name) in enumerate(zip(places, names))],
                                     "side string, column_name string, value string, position int, feature string")
    numbered = F.broadcast(numbered) if len(names) <= cfg.broadcast_row_limit else numbered
    entries = F.sort_array(F.collect_list(F.struct("position", "feature", "cnt")))
    counts = side_category_counts(legs).join(numbered, ["side", "column_name", "value"])
    return counts.groupBy("acct").agg(entries.alias("category_counts")).withMetadata("category_counts", {"features": names})
