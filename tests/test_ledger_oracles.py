"""Every deterministic ledger job against its reference SQL, at sf0.01 and on the odd tables."""

import pytest

from tests.compare import assert_same, rows_of
from tests.conftest import duck, sf_dir
from txnrisk.plans import ledger_jobs as J
from txnrisk.plans import ledger_sql as Q

CASES = {
    "account_activity_gaps": (J.account_activity_gaps, Q.ACCOUNT_ACTIVITY_GAPS_SQL),
    "convert_currency": (J.convert_currency, Q.CONVERT_CURRENCY_SQL),
    "txn_hour": (J.txn_hour, Q.TXN_HOUR_SQL),
    "offset_to_date": (J.offset_to_date, Q.OFFSET_TO_DATE_SQL),
    "high_risk_currency_flag": (J.high_risk_currency_flag, Q.HIGH_RISK_CURRENCY_FLAG_SQL),
    "currency_risk_score": (J.currency_risk_score, Q.CURRENCY_RISK_SCORE_SQL),
    "off_hours_flag": (J.off_hours_flag, Q.OFF_HOURS_FLAG_SQL),
    "channel_risk_score": (J.channel_risk_score, Q.CHANNEL_RISK_SCORE_SQL),
    "cross_bank_flag": (J.cross_bank_flag, Q.CROSS_BANK_FLAG_SQL),
    "small_txn_flag": (J.small_txn_flag, Q.SMALL_TXN_FLAG_SQL),
    "alert_cutoffs": (J.alert_cutoffs, Q.ALERT_CUTOFFS_SQL),
    "duplicate_alerts": (J.duplicate_alerts, Q.DUPLICATE_ALERTS_SQL),
    "attach_alert_dates": (J.attach_alert_dates, Q.ATTACH_ALERT_DATES_SQL),
    "leakage_cutoff": (J.leakage_cutoff, Q.LEAKAGE_CUTOFF_SQL),
    "leakage_rejects": (J.leakage_rejects, Q.LEAKAGE_REJECTS_SQL),
    "complete_transfers": (J.complete_transfers, Q.COMPLETE_TRANSFERS_SQL),
    "account_universe": (J.account_universe, Q.ACCOUNT_UNIVERSE_SQL),
    "label_accounts": (J.label_accounts, Q.LABEL_ACCOUNTS_SQL),
    "side_amount_stats": (J.side_amount_stats, Q.SIDE_AMOUNT_STATS_SQL),
    "side_distinct_counts": (J.side_distinct_counts, Q.SIDE_DISTINCT_COUNTS_SQL),
    "currency_risk_profile": (J.currency_risk_profile, Q.CURRENCY_RISK_PROFILE_SQL),
    "off_hours_profile": (J.off_hours_profile, Q.OFF_HOURS_PROFILE_SQL),
    "channel_risk_profile": (J.channel_risk_profile, Q.CHANNEL_RISK_PROFILE_SQL),
    "cross_bank_profile": (J.cross_bank_profile, Q.CROSS_BANK_PROFILE_SQL),
    "small_txn_profile": (J.small_txn_profile, Q.SMALL_TXN_PROFILE_SQL),
    "category_vocabulary": (J.category_vocabulary, Q.CATEGORY_VOCABULARY_SQL),
    "side_category_counts": (J.side_category_counts, Q.SIDE_CATEGORY_COUNTS_SQL),
    "merge_sides": (J.merge_sides, Q.MERGE_SIDES_SQL),
    "net_flow": (J.net_flow, Q.NET_FLOW_SQL),
    "account_flow_summary": (J.account_flow_summary, Q.ACCOUNT_FLOW_SUMMARY_SQL),
    "distinct_pairs": (J.distinct_pairs, Q.DISTINCT_PAIRS_SQL),
    "one_way_flag": (J.one_way_flag, Q.ONE_WAY_FLAG_SQL),
    "partner_counts": (J.partner_counts, Q.PARTNER_COUNTS_SQL),
    "one_way_partners": (J.one_way_partners, Q.ONE_WAY_PARTNERS_SQL),
    "reciprocal_pairs": (J.reciprocal_pairs, Q.RECIPROCAL_PAIRS_SQL),
    "top_partner_accounts": (J.top_partner_accounts, Q.TOP_PARTNER_ACCOUNTS_SQL),
    "account_feature_core": (J.account_feature_core, Q.ACCOUNT_FEATURE_CORE_SQL),
    "attach_features": (J.attach_features, Q.ATTACH_FEATURES_SQL),
    "ledger_quality_report": (J.ledger_quality_report, Q.LEDGER_QUALITY_REPORT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    d = sf_dir(folder)
    got = job(spark, d)
    want = duck(d).execute(sql)
    want_cols = [c[0] for c in want.description]
    assert got.columns == want_cols, (got.columns, want_cols)
    assert_same(rows_of(got), want.fetchall(), columns=want_cols)
