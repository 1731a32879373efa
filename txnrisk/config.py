"""Fixed parameters of the detection flow, gathered in one frozen config object."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field
from types import MappingProxyType
from typing import Mapping

# Exchange rates to New Taiwan dollars; any other code (and null) converts at 1.0.
FX_RATES_TO_NTD: Mapping[str, float] = MappingProxyType({
    "NTD": 1.0, "TWD": 1.0, "USD": 31.5, "EUR": 34.5, "JPY": 0.215, "CNY": 4.35,
    "HKD": 4.05, "AUD": 20.5, "GBP": 39.5, "CAD": 23.0, "SGD": 23.5, "NZD": 18.8,
    "CHF": 35.0, "THB": 0.88, "ZAR": 1.65, "SEK": 2.95, "MXN": 1.85,
})

# Currencies treated as high risk.
HIGH_RISK_CURRENCIES: tuple[str, ...] = (
    "CNY", "HKD", "THB", "JPY", "ZAR", "MYR", "PHP", "KHR", "MMK",
)

# Country-risk score per currency; any other code (and null) scores 1.0.
CURRENCY_RISK: Mapping[str, float] = MappingProxyType({
    "CNY": 8.5, "HKD": 7.8, "THB": 7.2, "JPY": 6.5, "ZAR": 6.0, "MYR": 7.0, "PHP": 6.8,
    "KHR": 8.2, "MMK": 9.0, "USD": 4.0, "EUR": 2.5, "TWD": 1.0, "NTD": 1.0,
})

# Channel risk per display label (ATM, counter, mobile banking, online banking, unknown);
# any other label (and null) scores 0.5.
CHANNEL_RISK: Mapping[str, float] = MappingProxyType({
    "ATM(1)": 2.0, "櫃台(2)": 0.5, "行動銀行(3)": 1.5, "線上銀行(4)": 1.0, "UNK": 0.5,
})

# The four categorical ledger columns counted per value.
CATEGORY_COLUMNS: tuple[str, ...] = ("is_self_txn", "from_acct_type", "to_acct_type", "channel_type")

# Constants for optional ledger columns that are absent from an input.
OPTIONAL_COLUMN_DEFAULTS: Mapping[str, str] = MappingProxyType({
    "is_self_txn": "UNK", "channel_type": "UNK", "from_acct_type": "00", "to_acct_type": "00",
})

LEDGER_COLUMNS: tuple[str, ...] = (
    "from_acct", "from_acct_type", "to_acct", "to_acct_type", "is_self_txn",
    "txn_amt", "txn_date", "txn_time", "currency_type", "channel_type",
)


@dataclass(frozen=True)
class RiskConfig:
    """All tunable constants of the flow.  Defaults are the production settings of the detection flow."""

    base_date: _dt.date = _dt.date(2025, 1, 1)
    fx_rates: Mapping[str, float] = field(default_factory=lambda: FX_RATES_TO_NTD)
    fx_default: float = 1.0
    high_risk_currencies: tuple[str, ...] = HIGH_RISK_CURRENCIES
    currency_risk: Mapping[str, float] = field(default_factory=lambda: CURRENCY_RISK)
    currency_risk_default: float = 1.0
    channel_risk: Mapping[str, float] = field(default_factory=lambda: CHANNEL_RISK)
    channel_risk_default: float = 0.5
    default_hour: int = 12
    business_hours: tuple[int, int] = (9, 18)
    small_amount_ntd: float = 1000.0
    risk_round_places: int = 4
    # Structuring: small receipts from so many senders within so many days.
    structuring_days: int = 7
    structuring_senders: int = 5
    # Money sent on within so many days of its receipt passes through fast.
    fast_days: int = 2
    # Money that returns to its sender through two other accounts does so within so many days.
    round_trip_days: int = 7
    # PageRank: share of the rank that follows transfers, passes between two checks, and the growth to stop at.
    pagerank_damping: float = 0.85
    pagerank_passes: int = 6
    pagerank_growth: float = 2e-4
    # Graph network.
    gcn_layers: int = 3
    gcn_hidden: int = 64
    gcn_output: int = 64
    gcn_dropout: float = 0.3
    gcn_lr: float = 0.01
    gcn_weight_decay: float = 5e-4
    gcn_epochs: int = 25
    gcn_seed: int = 7
    bn_eps: float = 1e-5
    bn_momentum: float = 0.1
    # Classifier.
    validation_share: float = 0.2
    split_seed: int = 42
    gbt_trees: int = 400
    gbt_depth: int = 6
    gbt_step: float = 0.05
    gbt_subsample: float = 0.8
    gbt_feature_subset: str = "0.8"
    gbt_seed: int = 42
    score_clip: float = 1e-6
    # Backtest: snapshot days for training and testing, and the days ahead in which an alert counts.
    backtest_days: tuple[int, int] = (61, 91)
    backtest_horizon: int = 30
    # Threshold search.
    grid_points: int = 500
    grid_low: float = 0.1
    grid_high: float = 0.9
    band: tuple[int, int] = (165, 170)
    core: tuple[int, int] = (166, 169)
    edge_penalty: float = 0.015
    fallback_threshold: float = 0.3
    # Largest table (in rows) that joins are allowed to broadcast.
    broadcast_row_limit: int = 2_000_000


DEFAULT_CONFIG = RiskConfig()
