"""Per-transfer column expressions.

Every function returns a native Spark ``Column`` so that it runs inside whole-stage codegen; none
of them calls Python per row.  Lookups are literal maps folded into the plan.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RiskConfig

# H:mm, HH:mm, H:mm:ss or HH:mm:ss with optional fraction of seconds, optionally after an
# ISO date and one space or 'T'.  Groups: hour, minute, second.
TIME_PATTERN = r"^(?:[0-9]{4}-[0-9]{2}-[0-9]{2}[ T])?([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(?:\.[0-9]+)?)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(key: Column, table: Mapping[str, float], default: float) -> Column:
    """Exact-text lookup in a literal map; unknown keys and null give ``default``."""
    pairs = []
    for k, v in table.items():
        pairs += [F.lit(k), F.lit(float(v))]
    mapping = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(mapping, key), F.lit(float(default)))


def fx_rate(currency: str | Column, cfg: RiskConfig = DEFAULT_CONFIG) -> Column:
    """Rate to NTD of a currency code; exact match, anything else 1.0."""
    return _lookup(_col(currency), cfg.fx_rates, cfg.fx_default)


def ntd_amount(amount: str | Column, currency: str | Column, cfg: RiskConfig = DEFAULT_CONFIG) -> Column:
    """Amount converted to New Taiwan dollars; null amount stays null."""
    return _col(amount) * fx_rate(currency, cfg)


def txn_hour(time_text: str | Column, cfg: RiskConfig = DEFAULT_CONFIG) -> Column:
    """Hour 0-23 parsed from free-text time of day; ``cfg.default_hour`` when unreadable."""
    t = _col(time_text)
    hour = F.regexp_extract(t, TIME_PATTERN, 1)
    minute = F.regexp_extract(t, TIME_PATTERN, 2)
    second = F.regexp_extract(t, TIME_PATTERN, 3)
    valid = (
        t.rlike(TIME_PATTERN)
        & (hour.try_cast("int") <= 23)
        & (minute.try_cast("int") <= 59)
        & ((second == "") | (second.try_cast("int") <= 59))
    )
    return F.when(valid, hour.try_cast("int")).otherwise(F.lit(cfg.default_hour))


def hour_is_readable(time_text: str | Column) -> Column:
    """True when ``txn_hour`` finds an hour in the text (false for null)."""
    t = _col(time_text)
    hour = F.regexp_extract(t, TIME_PATTERN, 1)
    minute = F.regexp_extract(t, TIME_PATTERN, 2)
    second = F.regexp_extract(t, TIME_PATTERN, 3)
    return F.coalesce(
        t.rlike(TIME_PATTERN)
        & (hour.try_cast("int") <= 23)
        & (minute.try_cast("int") <= 59)
        & ((second == "") | (second.try_cast("int") <= 59)),
        F.lit(False),
    )


def offset_to_date(offset: str | Column, cfg: RiskConfig = DEFAULT_CONFIG) -> Column:
    """Calendar date ``base_date + offset`` days; null offset gives null."""
    return F.date_add(F.lit(cfg.base_date), _col(offset))


def high_risk_currency_flag(currency: str | Column, cfg: RiskConfig = DEFAULT_CONFIG) -> Column:
    """1 when the code is on the high-risk list, else 0 (null gives 0)."""
    return F.when(_col(currency).isin(*cfg.high_risk_currencies), 1).otherwise(0)


def currency_risk_score(currency: str | Column, cfg: RiskConfig = DEFAULT_CONFIG) -> Column:
    """Country-risk score of a currency code."""
    return _lookup(_col(currency), cfg.currency_risk, cfg.currency_risk_default)


def currency_risk_tenths(currency: str | Column, cfg: RiskConfig = DEFAULT_CONFIG) -> Column:
    """Currency risk in integer tenths, so that sums are exact and independent of order."""
    return F.round(currency_risk_score(currency, cfg) * 10).cast("long")


def off_hours_flag(hour: str | Column, cfg: RiskConfig = DEFAULT_CONFIG) -> Column:
    """``is_safe_hour``: 1 outside business hours, 0 inside (the name is kept as delivered)."""
    lo, hi = cfg.business_hours
    return F.when(_col(hour).between(lo, hi), 0).otherwise(1)


def channel_risk_score(channel: str | Column, cfg: RiskConfig = DEFAULT_CONFIG) -> Column:
    """Channel risk by exact display label; anything else 0.5."""
    return _lookup(_col(channel), cfg.channel_risk, cfg.channel_risk_default)


def cross_bank_flag(from_type: str | Column, to_type: str | Column) -> Column:
    """0 only when both bank codes are known and equal; unknown codes count as different."""
    return F.when(_col(from_type) == _col(to_type), 0).otherwise(1)


def small_txn_flag(amount_ntd: str | Column, cfg: RiskConfig = DEFAULT_CONFIG) -> Column:
    """1 when the NTD amount is strictly under the small-amount limit; null gives 0."""
    return F.when(_col(amount_ntd) < cfg.small_amount_ntd, 1).otherwise(0)
