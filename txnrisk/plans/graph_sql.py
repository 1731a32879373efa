"""Reference SQL (DuckDB dialect) for the subgraph, threshold, summary and streaming jobs.

Views: ``transfers``, ``alerts``, ``score_list``.  Tests compare each job with its constant.
"""

from txnrisk.plans.ledger_sql import (
    LEGS_CTE,
    ACCOUNT_FEATURE_CORE_SQL, ALERT_CUTOFFS_SQL, CUTOFFS_CTE, HOUR_SQL, RATE_SQL,
)

GRAPH_SEEDS_SQL = """SELECT acct, bool_or(a) AS in_alerts, bool_or(s) AS in_score_list FROM (
  SELECT acct, true AS a, false AS s FROM alerts UNION ALL SELECT acct, false, true FROM score_list) GROUP BY acct"""

_UNIVERSE = """SELECT from_acct AS acct FROM allowed WHERE from_acct IS NOT NULL
  UNION SELECT to_acct FROM allowed WHERE to_acct IS NOT NULL"""

EMBEDDING_TARGETS_SQL = f"""WITH {CUTOFFS_CTE}, u AS ({_UNIVERSE})
SELECT acct, acct IN (SELECT acct FROM u) AS in_features FROM (SELECT acct FROM u UNION SELECT acct FROM score_list)"""

SUBGRAPH_CTE = f"""{CUTOFFS_CTE},
seeds AS (SELECT acct FROM alerts UNION SELECT acct FROM score_list),
nb AS (SELECT acct FROM seeds
  UNION SELECT to_acct FROM allowed WHERE from_acct IN (SELECT acct FROM seeds)
  UNION SELECT from_acct FROM allowed WHERE to_acct IN (SELECT acct FROM seeds)),
nodes AS (SELECT acct, acct IN (SELECT acct FROM seeds) AS is_seed FROM nb WHERE acct IS NOT NULL),
edges AS (SELECT from_acct, to_acct, txn_amt * ({RATE_SQL}) AS txn_amt_ntd, channel_type FROM allowed
  WHERE from_acct IN (SELECT acct FROM nodes) AND to_acct IN (SELECT acct FROM nodes)),
deg AS (SELECT n.acct, (SELECT count(*) FROM edges e WHERE e.from_acct = n.acct) AS out_degree,
  (SELECT count(*) FROM edges e WHERE e.to_acct = n.acct) AS in_degree FROM nodes n)"""

NEIGHBOURHOOD_SQL = f"WITH {SUBGRAPH_CTE} SELECT acct, is_seed FROM nodes"

INDUCED_SUBGRAPH_SQL = f"WITH {SUBGRAPH_CTE} SELECT * FROM edges"

INDEX_GRAPH_SQL = f"""WITH {SUBGRAPH_CTE}, idx AS (SELECT acct, row_number() OVER (ORDER BY acct) - 1 AS idx FROM nodes)
SELECT a.idx AS src_idx, b.idx AS dst_idx, e.from_acct, e.to_acct FROM edges e
JOIN idx a ON e.from_acct = a.acct JOIN idx b ON e.to_acct = b.acct"""

EDGE_ATTRIBUTES_SQL = f"""WITH {SUBGRAPH_CTE},
vocab AS (SELECT DISTINCT channel_type AS v FROM allowed WHERE channel_type IS NOT NULL)
SELECT from_acct, to_acct, list_concat([txn_amt_ntd],
  (SELECT list(CASE WHEN e.channel_type = v THEN 1.0 ELSE 0.0 END ORDER BY v) FROM vocab)) AS edge_attr FROM edges e"""

NODE_DEGREES_SQL = f"WITH {SUBGRAPH_CTE} SELECT acct, out_degree, in_degree FROM deg"

GCN_PROPAGATE_SQL = f"""WITH {SUBGRAPH_CTE},
d AS (SELECT n.acct, 1 + (SELECT count(*) FROM edges e WHERE e.to_acct = n.acct AND e.from_acct <> e.to_acct) AS d FROM nodes n),
x AS (SELECT deg.acct, out_degree::DOUBLE AS xo, in_degree::DOUBLE AS xi, d.d FROM deg JOIN d USING (acct)),
m AS (SELECT e.to_acct AS acct, sum(u.xo / sqrt(u.d * v.d)) AS mo, sum(u.xi / sqrt(u.d * v.d)) AS mi
  FROM edges e JOIN x u ON e.from_acct = u.acct JOIN x v ON e.to_acct = v.acct
  WHERE e.from_acct <> e.to_acct GROUP BY e.to_acct)
SELECT x.acct, x.xo / x.d + coalesce(m.mo, 0) AS h_out, x.xi / x.d + coalesce(m.mi, 0) AS h_in
FROM x LEFT JOIN m USING (acct)"""

BATCH_NORM_SQL = f"""WITH {SUBGRAPH_CTE},
s AS (SELECT avg(out_degree) AS mo, var_pop(out_degree) AS vo, avg(in_degree) AS mi, var_pop(in_degree) AS vi FROM deg)
SELECT acct, (out_degree - mo) / sqrt(vo + 0.00001) AS out_norm, (in_degree - mi) / sqrt(vi + 0.00001) AS in_norm
FROM deg, s"""

EDGE_LOSS_SQL = f"""WITH {SUBGRAPH_CTE}
SELECT count(*) AS edges, CASE WHEN count(*) = 0 THEN NULL ELSE
  sum((a.out_degree - b.out_degree) ^ 2 + (a.in_degree - b.in_degree) ^ 2) / (2.0 * count(*)) END AS loss
FROM edges e JOIN deg a ON e.from_acct = a.acct JOIN deg b ON e.to_acct = b.acct"""

# ---------------------------------------------------------------- stand-in scores and thresholds

_STANDIN = f"""core AS ({ACCOUNT_FEATURE_CORE_SQL}),
v AS (SELECT label, from_small_ratio AS s FROM core),
g AS (SELECT s, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg FROM v GROUP BY s),
pt AS (SELECT count(*) FILTER (WHERE label = 1) AS p FROM v),
curve AS (SELECT s AS thr,
  CAST(sum(pos) OVER (ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS BIGINT) AS tp,
  CAST(sum(neg) OVER (ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS BIGINT) AS fp, p FROM g, pt),
pr AS (SELECT thr, tp, fp, tp / (tp + fp) AS precision, CASE WHEN p > 0 THEN tp / p ELSE 0.0 END AS recall FROM curve),
pr_f1 AS (SELECT *, 2 * precision * recall / (precision + recall + 1e-10) AS f1 FROM pr),
scores AS (SELECT l.line_no, l.acct, least(greatest(coalesce(c.from_small_ratio, 0.0), 0.000001), 0.999999) AS score
  FROM score_list l LEFT JOIN core c ON l.acct = c.acct),
grid AS (SELECT CAST(i AS INT) AS i, CASE WHEN i = 499 THEN 0.9::DOUBLE
  ELSE 0.1::DOUBLE + i::DOUBLE * ((0.9::DOUBLE - 0.1::DOUBLE) / 499) END AS t FROM range(500) r(i)),
sweep AS (SELECT i, t, (SELECT count(*) FROM scores WHERE score >= t) AS alerts FROM grid),
f1g AS (SELECT i, t, coalesce((SELECT f1 FROM pr_f1 WHERE thr <= t ORDER BY thr DESC LIMIT 1), 0.0) AS f1 FROM grid),
cand AS (SELECT s.i, s.t, s.alerts, f.f1 - CASE WHEN s.alerts BETWEEN 166 AND 169 THEN 0.0 ELSE 0.015 END AS objective
  FROM sweep s JOIN f1g f USING (i) WHERE s.alerts BETWEEN 165 AND 170),
best AS (SELECT i, t AS threshold, alerts, objective, true AS in_band FROM cand WHERE objective > 0
  ORDER BY objective DESC, i LIMIT 1),
chosen AS (SELECT * FROM best UNION ALL
  SELECT NULL, 0.3, (SELECT count(*) FROM scores WHERE score >= 0.3), NULL, false WHERE NOT EXISTS (SELECT 1 FROM best))"""

PR_CURVE_SQL = f"WITH {_STANDIN} SELECT thr, tp, fp, precision, recall, f1 FROM pr_f1"

THRESHOLD_SWEEP_SQL = f"WITH {_STANDIN} SELECT i, t, alerts FROM sweep"

F1_AT_THRESHOLD_SQL = f"WITH {_STANDIN} SELECT i, t, f1 FROM f1g"

SELECT_THRESHOLD_SQL = f"WITH {_STANDIN} SELECT CAST(i AS INT) AS i, threshold, alerts, objective, in_band FROM chosen"

FLAG_ACCOUNTS_SQL = f"""WITH {_STANDIN}
SELECT line_no, acct, score, CAST(score >= (SELECT threshold FROM chosen) AS INT) AS label FROM scores"""

SCORING_FEATURES_SQL = f"""WITH core AS ({ACCOUNT_FEATURE_CORE_SQL})
SELECT l.line_no, l.acct, c.acct IS NOT NULL AS in_features, coalesce(c.from_txn_cnt, 0) AS from_txn_cnt,
  coalesce(c.to_txn_cnt, 0) AS to_txn_cnt, coalesce(c.from_amt_sum, 0) AS from_amt_sum,
  coalesce(c.to_amt_sum, 0) AS to_amt_sum, coalesce(c.from_small_ratio, 0) AS from_small_ratio,
  coalesce(c.net_amt, 0) AS net_amt FROM score_list l LEFT JOIN core c ON l.acct = c.acct"""

CLASS_WEIGHT_SQL = """WITH core_labels AS ({universe}),
n AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 1) AS n1, count(*) FILTER (WHERE label = 0) AS n0 FROM core_labels),
q AS (SELECT *, n - ceil(0.2 * n) AS n_train FROM n),
f AS (SELECT *, floor(n_train * n1 / n) AS t1, floor(n_train * n0 / n) AS t0,
  n_train * n1 / n - floor(n_train * n1 / n) AS r1, n_train * n0 / n - floor(n_train * n0 / n) AS r0 FROM q),
t AS (SELECT CAST(t1 + CASE WHEN n_train - t1 - t0 >= 1 AND r1 >= r0 THEN 1 ELSE 0 END
                       + CASE WHEN n_train - t1 - t0 >= 2 THEN 1 ELSE 0 END AS BIGINT) AS train_pos,
             CAST(t0 + CASE WHEN n_train - t1 - t0 >= 1 AND r1 < r0 THEN 1 ELSE 0 END
                       + CASE WHEN n_train - t1 - t0 >= 2 THEN 1 ELSE 0 END AS BIGINT) AS train_neg FROM f)
SELECT train_pos, train_neg, CASE WHEN train_pos > 0 THEN sqrt(train_neg / (train_pos + 0.00001)) ELSE 1.0 END AS pos_weight
FROM t""".format(universe=f"""WITH {CUTOFFS_CTE}, u AS ({_UNIVERSE})
  SELECT acct, CASE WHEN acct IN (SELECT acct FROM alerts) THEN 1 ELSE 0 END AS label FROM u""")

RUN_SUMMARY_SQL = f"""WITH {SUBGRAPH_CTE}, u AS ({_UNIVERSE})
SELECT * FROM (SELECT
  (SELECT count(*) FROM transfers) AS transfer_rows, (SELECT count(*) FROM alerts) AS alert_rows,
  (SELECT count(*) FROM score_list) AS score_rows, (SELECT count(*) FROM allowed) AS allowed_rows,
  (SELECT count(*) FROM u) AS feature_accounts,
  (SELECT count(*) FROM u WHERE acct IN (SELECT acct FROM alerts)) AS positive_accounts,
  (SELECT count(*) FROM u WHERE acct NOT IN (SELECT acct FROM alerts)) AS negative_accounts,
  (SELECT count(*) FROM nodes) AS subgraph_nodes, (SELECT count(*) FROM edges) AS subgraph_edges,
  (SELECT count(*) FROM score_list WHERE acct NOT IN (SELECT acct FROM u)) AS scoring_rows_without_features)
UNPIVOT (value FOR metric IN (COLUMNS(*)))"""

# ---------------------------------------------------------------- streaming jobs' final results

STREAM_INGEST_TRANSFERS_SQL = f"""SELECT *, txn_amt * ({RATE_SQL}) AS txn_amt_ntd, {HOUR_SQL} AS txn_hour,
  CAST(DATE '2025-01-01' + txn_date AS DATE) AS txn_day FROM transfers"""

STREAM_LEAKAGE_SCREEN_SQL = f"""WITH {CUTOFFS_CTE}
SELECT from_acct, to_acct, txn_date, txn_amt, txn_time, NOT from_blocked AND NOT to_blocked AS allowed FROM screened"""

STREAM_ACCOUNT_PROFILES_SQL = f"""WITH {CUTOFFS_CTE},
e AS (SELECT *, txn_amt * ({RATE_SQL}) AS ntd FROM allowed),
legs AS (SELECT from_acct AS acct, 'from' AS side, ntd, txn_date FROM e WHERE from_acct IS NOT NULL
  UNION ALL SELECT to_acct, 'to', ntd, txn_date FROM e WHERE to_acct IS NOT NULL)
SELECT acct, side, count(*) AS "rows", count(ntd) AS txn_cnt, coalesce(sum(ntd), 0) AS amt_sum, max(txn_date) AS last_day
FROM legs GROUP BY acct, side"""

STREAM_DAILY_CHANNEL_VOLUME_SQL = f"""SELECT txn_date, channel_type, count(*) AS transfers,
  coalesce(sum(txn_amt * ({RATE_SQL})), 0) AS ntd_sum FROM transfers WHERE txn_date IS NOT NULL GROUP BY ALL"""

STREAM_ALERT_CUTOFFS_SQL = ALERT_CUTOFFS_SQL

STREAM_STRUCTURING_ALERTS_SQL = f"""WITH small AS (
  SELECT to_acct AS acct, txn_date, from_acct AS sender, txn_amt * ({RATE_SQL}) AS ntd FROM transfers
  WHERE txn_date IS NOT NULL AND to_acct <> from_acct AND txn_amt * ({RATE_SQL}) < 1000),
days AS (SELECT DISTINCT acct, txn_date FROM small)
SELECT d.acct, d.txn_date, count(DISTINCT s.sender) AS senders, count(*) AS transfers, sum(s.ntd) AS ntd_sum
FROM days d JOIN small s ON s.acct = d.acct AND s.txn_date BETWEEN d.txn_date - 6 AND d.txn_date
GROUP BY ALL HAVING count(DISTINCT s.sender) >= 5"""

FLAGGED_ACCOUNT_DOSSIER_SQL = f"""WITH flags AS ({FLAG_ACCOUNTS_SQL}), flagged AS (SELECT DISTINCT acct FROM flags WHERE label = 1),
traded AS (WITH {LEGS_CTE} SELECT from_acct, to_acct, txn_date, ntd FROM enriched WHERE from_acct <> to_acct),
sides AS (SELECT from_acct AS acct, to_acct AS partner, 1 AS sent, ntd, txn_date FROM traded
  UNION ALL SELECT to_acct, from_acct, 0, ntd, txn_date FROM traded)
SELECT f.acct, s.partner, count(*) FILTER (WHERE sent = 1) AS sent_cnt, count(*) FILTER (WHERE sent = 0) AS received_cnt,
  coalesce(sum(ntd) FILTER (WHERE sent = 1), 0) AS sent_ntd, coalesce(sum(ntd) FILTER (WHERE sent = 0), 0) AS received_ntd,
  min(txn_date) AS first_day, max(txn_date) AS last_day, coalesce(s.partner IN (SELECT acct FROM alerts), false) AS partner_alerted,
  coalesce(s.partner IN (SELECT acct FROM flagged), false) AS partner_flagged
FROM flagged f LEFT JOIN sides s USING (acct) GROUP BY f.acct, s.partner"""

# ---------------------------------------------------------------- comparisons between accounts, and round trips

FLAG_REASONS_SQL = f"""WITH core AS ({ACCOUNT_FEATURE_CORE_SQL}), flags AS ({FLAG_ACCOUNTS_SQL}),
long AS (SELECT acct, feature, value, round_even(value, 6) AS r
  FROM (UNPIVOT (SELECT acct, COLUMNS(* EXCLUDE (acct, label))::DOUBLE FROM core) ON COLUMNS(* EXCLUDE acct) INTO NAME feature VALUE value)),
shares AS (SELECT *, (rank() OVER (PARTITION BY feature ORDER BY r) - 1) / (SELECT count(*) FROM core) AS below,
  (rank() OVER (PARTITION BY feature ORDER BY r DESC) - 1) / (SELECT count(*) FROM core) AS above FROM long)
SELECT acct, CAST(row_number() OVER (PARTITION BY acct ORDER BY greatest(below, above) DESC, feature) AS INT) AS rank, feature, value,
  CASE WHEN below >= above THEN 'high' ELSE 'low' END AS direction, greatest(below, above) AS rarity
FROM shares WHERE acct IN (SELECT acct FROM flags WHERE label = 1) QUALIFY rank <= 5"""

SCORING_DRIFT_SQL = f"""WITH core AS ({ACCOUNT_FEATURE_CORE_SQL}),
learn AS (SELECT feature, value, round_even(value, 6) AS r
  FROM (UNPIVOT (SELECT acct, COLUMNS(* EXCLUDE (acct, label))::DOUBLE FROM core) ON COLUMNS(* EXCLUDE acct) INTO NAME feature VALUE value)),
score AS (SELECT feature, value, round_even(value, 6) AS r
  FROM (UNPIVOT (SELECT acct, coalesce(COLUMNS(* EXCLUDE (acct, label))::DOUBLE, 0) FROM (SELECT DISTINCT acct FROM score_list) LEFT JOIN core USING (acct))
    ON COLUMNS(* EXCLUDE acct) INTO NAME feature VALUE value)),
points AS (SELECT feature, r, sum(l) AS l, sum(s) AS s FROM (
  SELECT feature, r, 1 AS l, 0 AS s FROM learn UNION ALL SELECT feature, r, 0, 1 FROM score) GROUP BY ALL),
shares AS (SELECT feature, sum(l) OVER w / sum(l) OVER (PARTITION BY feature) AS l, sum(s) OVER w / sum(s) OVER (PARTITION BY feature) AS s
  FROM points WINDOW w AS (PARTITION BY feature ORDER BY r))
SELECT feature, (SELECT avg(value) FROM learn x WHERE x.feature = shares.feature) AS learn_mean,
  (SELECT avg(value) FROM score x WHERE x.feature = shares.feature) AS score_mean, max(abs(l - s)) AS distance FROM shares GROUP BY feature"""

ROUND_TRIP_MONEY_SQL = f"""WITH {CUTOFFS_CTE},
t AS (SELECT DISTINCT from_acct AS a, to_acct AS b, txn_date AS day, txn_amt * ({RATE_SQL}) AS ntd FROM allowed
  WHERE from_acct <> to_acct AND txn_date IS NOT NULL AND txn_amt * ({RATE_SQL}) > 0 AND isfinite(txn_amt))
SELECT x.a AS origin, y.a AS via_1, z.a AS via_2, min(x.day) AS first_day, min(z.day - x.day) AS fastest_days, max(least(x.ntd, y.ntd, z.ntd)) AS returned_ntd,
  CAST((x.a IN (SELECT acct FROM alerts))::INT + (y.a IN (SELECT acct FROM alerts))::INT + (z.a IN (SELECT acct FROM alerts))::INT AS INT) AS alerted
FROM t x JOIN t y ON y.a = x.b AND y.day BETWEEN x.day AND x.day + 7 AND y.b <> x.a
JOIN t z ON z.a = y.b AND z.b = x.a AND z.day BETWEEN y.day AND x.day + 7 GROUP BY ALL"""
