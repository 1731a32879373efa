"""Subgraph, threshold, summary and streaming jobs against their reference SQL."""

import pytest

from tests.compare import assert_same, rows_of
from tests.conftest import duck, sf_dir
from txnrisk.plans import graph_jobs as GJ
from txnrisk.plans import graph_sql as Q
from txnrisk.plans import ledger_jobs as LJ
from txnrisk.plans import model_jobs as MJ
from txnrisk.plans import pipeline as PL
from txnrisk.streaming import jobs as SJ

CASES = {
    "flag_reasons": (MJ.flag_reasons, Q.FLAG_REASONS_SQL),
    "scoring_drift": (MJ.scoring_drift, Q.SCORING_DRIFT_SQL),
    "round_trip_money": (LJ.round_trip_money, Q.ROUND_TRIP_MONEY_SQL),
    "flagged_account_dossier": (MJ.flagged_account_dossier, Q.FLAGGED_ACCOUNT_DOSSIER_SQL),
    "graph_seeds": (GJ.graph_seeds, Q.GRAPH_SEEDS_SQL),
    "embedding_targets": (GJ.embedding_targets, Q.EMBEDDING_TARGETS_SQL),
    "neighbourhood": (GJ.neighbourhood, Q.NEIGHBOURHOOD_SQL),
    "induced_subgraph": (GJ.induced_subgraph, Q.INDUCED_SUBGRAPH_SQL),
    "index_graph": (GJ.index_graph, Q.INDEX_GRAPH_SQL),
    "edge_attributes": (GJ.edge_attributes, Q.EDGE_ATTRIBUTES_SQL),
    "node_degrees": (GJ.node_degrees, Q.NODE_DEGREES_SQL),
    "gcn_propagate": (GJ.gcn_propagate, Q.GCN_PROPAGATE_SQL),
    "batch_norm": (GJ.batch_norm, Q.BATCH_NORM_SQL),
    "edge_loss": (GJ.edge_loss, Q.EDGE_LOSS_SQL),
    "pr_curve": (MJ.pr_curve, Q.PR_CURVE_SQL),
    "threshold_sweep": (MJ.threshold_sweep, Q.THRESHOLD_SWEEP_SQL),
    "f1_at_threshold": (MJ.f1_at_threshold, Q.F1_AT_THRESHOLD_SQL),
    "select_threshold": (MJ.select_threshold, Q.SELECT_THRESHOLD_SQL),
    "flag_accounts": (MJ.flag_accounts, Q.FLAG_ACCOUNTS_SQL),
    "scoring_features": (MJ.scoring_features, Q.SCORING_FEATURES_SQL),
    "class_weight": (MJ.class_weight, Q.CLASS_WEIGHT_SQL),
    "run_summary": (PL.run_summary, Q.RUN_SUMMARY_SQL),
    "stream_ingest_transfers": (SJ.stream_ingest_transfers, Q.STREAM_INGEST_TRANSFERS_SQL),
    "stream_leakage_screen": (SJ.stream_leakage_screen, Q.STREAM_LEAKAGE_SCREEN_SQL),
    "stream_account_profiles": (SJ.stream_account_profiles, Q.STREAM_ACCOUNT_PROFILES_SQL),
    "stream_daily_channel_volume": (SJ.stream_daily_channel_volume, Q.STREAM_DAILY_CHANNEL_VOLUME_SQL),
    "stream_alert_cutoffs": (SJ.stream_alert_cutoffs, Q.STREAM_ALERT_CUTOFFS_SQL),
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
