"""Reference SQL (DuckDB dialect) for the deterministic ledger jobs.

Each constant states, over views named ``transfers``, ``alerts`` and ``score_list``, what the job of
the same name in ``ledger_jobs`` returns.  The tests run both and compare; the Spark jobs do not use
this SQL.  Risk sums use integer tenths so that both engines round the same values.
"""

from txnrisk.functions.scalars import TIME_PATTERN

RATE_SQL = """CASE currency_type WHEN 'NTD' THEN 1.0 WHEN 'TWD' THEN 1.0 WHEN 'USD' THEN 31.5
  WHEN 'EUR' THEN 34.5 WHEN 'JPY' THEN 0.215 WHEN 'CNY' THEN 4.35 WHEN 'HKD' THEN 4.05
  WHEN 'AUD' THEN 20.5 WHEN 'GBP' THEN 39.5 WHEN 'CAD' THEN 23.0 WHEN 'SGD' THEN 23.5
  WHEN 'NZD' THEN 18.8 WHEN 'CHF' THEN 35.0 WHEN 'THB' THEN 0.88 WHEN 'ZAR' THEN 1.65
  WHEN 'SEK' THEN 2.95 WHEN 'MXN' THEN 1.85 ELSE 1.0 END"""

RISK_TENTHS_SQL = """CASE currency_type WHEN 'CNY' THEN 85 WHEN 'HKD' THEN 78 WHEN 'THB' THEN 72
  WHEN 'JPY' THEN 65 WHEN 'ZAR' THEN 60 WHEN 'MYR' THEN 70 WHEN 'PHP' THEN 68 WHEN 'KHR' THEN 82
  WHEN 'MMK' THEN 90 WHEN 'USD' THEN 40 WHEN 'EUR' THEN 25 WHEN 'TWD' THEN 10 WHEN 'NTD' THEN 10
  ELSE 10 END"""

CHANNEL_RISK_SQL = """CASE channel_type WHEN 'ATM(1)' THEN 2.0 WHEN '行動銀行(3)' THEN 1.5
  WHEN '線上銀行(4)' THEN 1.0 WHEN '櫃台(2)' THEN 0.5 WHEN 'UNK' THEN 0.5 ELSE 0.5 END"""

HIGH_RISK_SQL = "CASE WHEN currency_type IN ('CNY','HKD','THB','JPY','ZAR','MYR','PHP','KHR','MMK') THEN 1 ELSE 0 END"

HOUR_OK_SQL = f"""coalesce(regexp_full_match(txn_time, '{TIME_PATTERN}')
  AND TRY_CAST(regexp_extract(txn_time, '{TIME_PATTERN}', 1) AS INT) <= 23
  AND TRY_CAST(regexp_extract(txn_time, '{TIME_PATTERN}', 2) AS INT) <= 59
  AND (regexp_extract(txn_time, '{TIME_PATTERN}', 3) = ''
       OR TRY_CAST(regexp_extract(txn_time, '{TIME_PATTERN}', 3) AS INT) <= 59), false)"""

HOUR_SQL = f"CASE WHEN {HOUR_OK_SQL} THEN TRY_CAST(regexp_extract(txn_time, '{TIME_PATTERN}', 1) AS INT) ELSE 12 END"

CUTOFFS_CTE = """cut AS (
  SELECT acct, count(*) AS lines, arg_max(event_date, line_no) AS cutoff_offset
  FROM alerts GROUP BY acct),
dated AS (SELECT acct, cutoff_offset FROM cut WHERE cutoff_offset IS NOT NULL),
screened AS (
  SELECT t.*, f.cutoff_offset AS from_cut, g.cutoff_offset AS to_cut,
         (f.cutoff_offset IS NOT NULL AND (t.txn_date IS NULL OR t.txn_date >= f.cutoff_offset)) AS from_blocked,
         (g.cutoff_offset IS NOT NULL AND (t.txn_date IS NULL OR t.txn_date >= g.cutoff_offset)) AS to_blocked
  FROM transfers t LEFT JOIN dated f ON t.from_acct = f.acct LEFT JOIN dated g ON t.to_acct = g.acct),
allowed AS (
  SELECT from_acct, from_acct_type, to_acct, to_acct_type, is_self_txn, txn_amt, txn_date, txn_time,
         currency_type, channel_type FROM screened WHERE NOT from_blocked AND NOT to_blocked)"""

LEGS_CTE = CUTOFFS_CTE + f""",
enriched AS (
  SELECT *, txn_amt * ({RATE_SQL}) AS ntd, {HOUR_SQL} AS hour,
         CASE WHEN ({HOUR_SQL}) BETWEEN 9 AND 18 THEN 0 ELSE 1 END AS safe,
         {HIGH_RISK_SQL} AS hr, {RISK_TENTHS_SQL} AS tenths, {CHANNEL_RISK_SQL} AS ch_risk,
         CASE WHEN from_acct_type = to_acct_type THEN 0 ELSE 1 END AS xbank,
         CASE WHEN txn_amt * ({RATE_SQL}) < 1000 THEN 1 ELSE 0 END AS small
  FROM allowed),
legs AS (
  SELECT from_acct AS acct, 'from' AS side, * FROM enriched WHERE from_acct IS NOT NULL
  UNION ALL
  SELECT to_acct AS acct, 'to' AS side, * FROM enriched WHERE to_acct IS NOT NULL)"""

PAIRS_CTE = LEGS_CTE + """,
complete AS (SELECT * FROM enriched WHERE from_acct IS NOT NULL AND to_acct IS NOT NULL),
dpairs AS (SELECT from_acct, to_acct, count(*) AS transfers FROM complete GROUP BY 1, 2),
flagged AS (
  SELECT p.from_acct, p.to_acct, p.transfers, p.from_acct <> p.to_acct AS lit,
         (p.from_acct <> p.to_acct AND r.from_acct IS NULL) AS dir
  FROM dpairs p LEFT JOIN dpairs r ON p.from_acct = r.to_acct AND p.to_acct = r.from_acct),
plegs AS (
  SELECT from_acct AS acct, 'from' AS side, lit, dir FROM flagged
  UNION ALL SELECT to_acct, 'to', lit, dir FROM flagged)"""

CONVERT_CURRENCY_SQL = f"""SELECT from_acct, to_acct, txn_date, txn_time, txn_amt, currency_type,
  txn_amt * ({RATE_SQL}) AS txn_amt_ntd FROM transfers"""

TXN_HOUR_SQL = f"SELECT txn_time, {HOUR_SQL} AS txn_hour FROM (SELECT DISTINCT txn_time FROM transfers)"

OFFSET_TO_DATE_SQL = """SELECT "offset", CAST(DATE '2025-01-01' + "offset" AS DATE) AS day FROM (
  SELECT txn_date AS "offset" FROM transfers UNION SELECT event_date FROM alerts) WHERE "offset" IS NOT NULL"""

HIGH_RISK_CURRENCY_FLAG_SQL = f"SELECT currency_type, {HIGH_RISK_SQL} AS is_high_risk_curr FROM (SELECT DISTINCT currency_type FROM transfers)"

CURRENCY_RISK_SCORE_SQL = f"SELECT currency_type, ({RISK_TENTHS_SQL}) / 10.0 AS curr_country_risk FROM (SELECT DISTINCT currency_type FROM transfers)"

OFF_HOURS_FLAG_SQL = f"""SELECT txn_time, h AS txn_hour, CASE WHEN h BETWEEN 9 AND 18 THEN 0 ELSE 1 END AS is_safe_hour
  FROM (SELECT txn_time, {HOUR_SQL} AS h FROM (SELECT DISTINCT txn_time FROM transfers))"""

CHANNEL_RISK_SCORE_SQL = f"SELECT channel_type, {CHANNEL_RISK_SQL} AS channel_risk FROM (SELECT DISTINCT channel_type FROM transfers)"

CROSS_BANK_FLAG_SQL = """SELECT from_acct_type, to_acct_type,
  CASE WHEN from_acct_type = to_acct_type THEN 0 ELSE 1 END AS is_cross_bank
  FROM (SELECT DISTINCT from_acct_type, to_acct_type FROM transfers)"""

SMALL_TXN_FLAG_SQL = f"""SELECT txn_amt, currency_type, txn_amt * ({RATE_SQL}) AS txn_amt_ntd,
  CASE WHEN txn_amt * ({RATE_SQL}) < 1000 THEN 1 ELSE 0 END AS is_small
  FROM (SELECT DISTINCT txn_amt, currency_type FROM transfers)"""

ALERT_CUTOFFS_SQL = f"""WITH {CUTOFFS_CTE}
SELECT acct, lines, cutoff_offset, CAST(DATE '2025-01-01' + cutoff_offset AS DATE) AS cutoff_day FROM cut"""

DUPLICATE_ALERTS_SQL = """SELECT acct, count(*) AS lines, arg_min(event_date, line_no) AS first_event_date,
  arg_max(event_date, line_no) AS last_event_date,
  arg_min(event_date, line_no) IS DISTINCT FROM arg_max(event_date, line_no) AS dates_differ
  FROM alerts GROUP BY acct HAVING count(*) >= 2"""

ATTACH_ALERT_DATES_SQL = f"""WITH {CUTOFFS_CTE}
SELECT from_acct, to_acct, txn_date, CAST(DATE '2025-01-01' + from_cut AS DATE) AS from_event,
  CAST(DATE '2025-01-01' + to_cut AS DATE) AS to_event FROM screened"""

LEAKAGE_CUTOFF_SQL = f"WITH {CUTOFFS_CTE} SELECT * FROM allowed"

LEAKAGE_REJECTS_SQL = f"""WITH {CUTOFFS_CTE}
SELECT from_acct, to_acct, txn_date, txn_amt, txn_time, from_blocked, to_blocked FROM screened
WHERE from_blocked OR to_blocked"""

COMPLETE_TRANSFERS_SQL = f"WITH {CUTOFFS_CTE} SELECT * FROM allowed WHERE from_acct IS NOT NULL AND to_acct IS NOT NULL"

_UNIVERSE = """SELECT from_acct AS acct FROM allowed WHERE from_acct IS NOT NULL
UNION SELECT to_acct FROM allowed WHERE to_acct IS NOT NULL"""

ACCOUNT_UNIVERSE_SQL = f"WITH {CUTOFFS_CTE} {_UNIVERSE}"

LABEL_ACCOUNTS_SQL = f"""WITH {CUTOFFS_CTE}, u AS ({_UNIVERSE})
SELECT acct, CASE WHEN acct IN (SELECT acct FROM alerts) THEN 1 ELSE 0 END AS label FROM u"""

SIDE_AMOUNT_STATS_SQL = f"""WITH {LEGS_CTE}
SELECT acct, side, count(ntd) AS txn_cnt, coalesce(sum(ntd), 0) AS amt_sum, coalesce(avg(ntd), 0) AS amt_mean,
  coalesce(stddev_samp(ntd), 0) AS amt_std, avg(hour) AS hour_mean FROM legs GROUP BY acct, side"""

SIDE_DISTINCT_COUNTS_SQL = f"""WITH {LEGS_CTE}
SELECT acct, side, count(DISTINCT channel_type) AS ch_nuniq, count(DISTINCT currency_type) AS curr_nuniq
FROM legs GROUP BY acct, side"""

CURRENCY_RISK_PROFILE_SQL = f"""WITH {LEGS_CTE}
SELECT acct, side, round_even(avg(hr), 4) AS is_high_risk_curr_mean, CAST(sum(hr) AS DOUBLE) AS is_high_risk_curr_sum,
  count(DISTINCT hr) AS is_high_risk_curr_nuniq, round_even(sum(tenths) / (10.0 * count(*)), 4) AS curr_country_risk_mean,
  round_even(sum(tenths) / 10.0, 4) AS curr_country_risk_sum FROM legs GROUP BY acct, side"""

OFF_HOURS_PROFILE_SQL = f"""WITH {LEGS_CTE}
SELECT acct, side, avg(safe) AS is_safe_hour_ratio, CAST(sum(safe) AS BIGINT) AS is_safe_hour_cnt FROM legs GROUP BY acct, side"""

CHANNEL_RISK_PROFILE_SQL = f"""WITH {LEGS_CTE}
SELECT acct, side, avg(ch_risk) AS channel_risk_mean, sum(ch_risk) AS channel_risk_sum FROM legs GROUP BY acct, side"""

CROSS_BANK_PROFILE_SQL = f"""WITH {LEGS_CTE}
SELECT acct, side, avg(xbank) AS is_cross_bank_ratio, CAST(sum(xbank) AS BIGINT) AS is_cross_bank_cnt FROM legs GROUP BY acct, side"""

SMALL_TXN_PROFILE_SQL = f"""WITH {LEGS_CTE}
SELECT acct, side, avg(small) AS small_ratio, CAST(sum(small) AS BIGINT) AS small_cnt FROM legs GROUP BY acct, side"""

CATEGORY_VOCABULARY_SQL = f"""WITH {CUTOFFS_CTE},
v AS (SELECT DISTINCT 'is_self_txn' AS column_name, is_self_txn AS value FROM allowed
  UNION SELECT 'from_acct_type', from_acct_type FROM allowed
  UNION SELECT 'to_acct_type', to_acct_type FROM allowed
  UNION SELECT 'channel_type', channel_type FROM allowed)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INT) AS position
FROM v WHERE value IS NOT NULL"""

SIDE_CATEGORY_COUNTS_SQL = f"""WITH {LEGS_CTE},
c AS (SELECT acct, side, 'is_self_txn' AS column_name, is_self_txn AS value FROM legs
  UNION ALL SELECT acct, side, 'from_acct_type', from_acct_type FROM legs
  UNION ALL SELECT acct, side, 'to_acct_type', to_acct_type FROM legs
  UNION ALL SELECT acct, side, 'channel_type', channel_type FROM legs)
SELECT acct, side, column_name, value, count(*) AS cnt FROM c WHERE value IS NOT NULL GROUP BY ALL"""

_SIDES_CTE = f"""{LEGS_CTE},
s AS (SELECT acct,
  count(ntd) FILTER (WHERE side = 'from') AS from_txn_cnt, coalesce(sum(ntd) FILTER (WHERE side = 'from'), 0) AS from_amt_sum,
  coalesce(avg(ntd) FILTER (WHERE side = 'from'), 0) AS from_amt_mean, coalesce(stddev_samp(ntd) FILTER (WHERE side = 'from'), 0) AS from_amt_std,
  coalesce(avg(hour) FILTER (WHERE side = 'from'), 0) AS from_hour_mean,
  count(ntd) FILTER (WHERE side = 'to') AS to_txn_cnt, coalesce(sum(ntd) FILTER (WHERE side = 'to'), 0) AS to_amt_sum,
  coalesce(avg(ntd) FILTER (WHERE side = 'to'), 0) AS to_amt_mean, coalesce(stddev_samp(ntd) FILTER (WHERE side = 'to'), 0) AS to_amt_std,
  coalesce(avg(hour) FILTER (WHERE side = 'to'), 0) AS to_hour_mean
  FROM legs GROUP BY acct)"""

MERGE_SIDES_SQL = f"WITH {_SIDES_CTE} SELECT * FROM s"

NET_FLOW_SQL = f"""WITH {_SIDES_CTE}
SELECT acct, from_amt_sum - to_amt_sum AS net_amt, to_amt_sum / (from_amt_sum + 0.001) AS io_ratio FROM s"""

ACCOUNT_FLOW_SUMMARY_SQL = f"""WITH {_SIDES_CTE}
SELECT acct, from_amt_sum AS sent_ntd, to_amt_sum AS received_ntd, from_amt_sum - to_amt_sum AS net_amt,
  to_amt_sum / (from_amt_sum + 0.001) AS io_ratio,
  CASE WHEN acct IN (SELECT acct FROM alerts) THEN 1 ELSE 0 END AS label FROM s"""

DISTINCT_PAIRS_SQL = f"""WITH {PAIRS_CTE}
SELECT from_acct, to_acct, transfers, least(from_acct, to_acct) AS acct_lo, greatest(from_acct, to_acct) AS acct_hi FROM dpairs"""

ONE_WAY_FLAG_SQL = f"WITH {PAIRS_CTE} SELECT from_acct, to_acct, lit AS one_way_literal, dir AS one_way_directed FROM flagged"

PARTNER_COUNTS_SQL = f"WITH {PAIRS_CTE} SELECT acct, side, count(*) AS total_partners FROM plegs GROUP BY acct, side"

ONE_WAY_PARTNERS_SQL = f"""WITH {PAIRS_CTE}
SELECT acct, side, count(*) FILTER (WHERE lit) AS oneway_partners,
  (count(*) FILTER (WHERE lit)) / greatest(count(*), 1) AS oneway_ratio,
  count(*) FILTER (WHERE dir) AS oneway_partners_directed,
  (count(*) FILTER (WHERE dir)) / greatest(count(*), 1) AS oneway_ratio_directed
FROM plegs GROUP BY acct, side"""

RECIPROCAL_PAIRS_SQL = f"""WITH {PAIRS_CTE},
d AS (SELECT from_acct, to_acct, count(*) AS n, coalesce(sum(ntd), 0) AS s FROM complete GROUP BY 1, 2)
SELECT a.from_acct AS acct_lo, a.to_acct AS acct_hi, a.n AS lo_to_hi, b.n AS hi_to_lo, a.s AS ntd_lo_to_hi, b.s AS ntd_hi_to_lo
FROM d a JOIN d b ON a.from_acct = b.to_acct AND a.to_acct = b.from_acct WHERE a.from_acct < a.to_acct"""

TOP_PARTNER_ACCOUNTS_SQL = f"""WITH {PAIRS_CTE},
p AS (SELECT acct, count(DISTINCT other) AS partners FROM (
  SELECT from_acct AS acct, to_acct AS other FROM complete UNION ALL SELECT to_acct, from_acct FROM complete)
  WHERE acct <> other GROUP BY acct)
SELECT CAST(row_number() OVER (ORDER BY partners DESC, acct) AS INT) AS rank, acct, partners,
  CASE WHEN acct IN (SELECT acct FROM alerts) THEN 1 ELSE 0 END AS label
FROM p ORDER BY partners DESC, acct LIMIT 100"""

_CORE_SIDE = """{p}_txn_cnt, {p}_amt_sum, {p}_amt_mean, {p}_amt_std, {p}_hour_mean, {p}_ch_nuniq, {p}_curr_nuniq,
  {p}_is_high_risk_curr_mean, {p}_is_high_risk_curr_sum, {p}_is_high_risk_curr_nuniq, {p}_curr_country_risk_mean,
  {p}_curr_country_risk_sum, {p}_total_partners, {p}_oneway_partners, {p}_oneway_ratio, {p}_is_safe_hour_ratio,
  {p}_is_safe_hour_cnt, {p}_channel_risk_mean, {p}_channel_risk_sum, {p}_is_cross_bank_ratio, {p}_is_cross_bank_cnt,
  {p}_small_ratio, {p}_small_cnt"""


def _side_block(p: str) -> str:
    f = f"FILTER (WHERE side = '{p}')"
    return f"""count(ntd) {f} AS {p}_txn_cnt, coalesce(sum(ntd) {f}, 0) AS {p}_amt_sum,
  coalesce(avg(ntd) {f}, 0) AS {p}_amt_mean, coalesce(stddev_samp(ntd) {f}, 0) AS {p}_amt_std,
  coalesce(avg(hour) {f}, 0) AS {p}_hour_mean, count(DISTINCT channel_type) {f} AS {p}_ch_nuniq,
  count(DISTINCT currency_type) {f} AS {p}_curr_nuniq, coalesce(round_even(avg(hr) {f}, 4), 0) AS {p}_is_high_risk_curr_mean,
  CAST(coalesce(sum(hr) {f}, 0) AS DOUBLE) AS {p}_is_high_risk_curr_sum, count(DISTINCT hr) {f} AS {p}_is_high_risk_curr_nuniq,
  coalesce(round_even(sum(tenths) {f} / (10.0 * count(*) {f}), 4), 0) AS {p}_curr_country_risk_mean,
  coalesce(round_even(sum(tenths) {f} / 10.0, 4), 0) AS {p}_curr_country_risk_sum,
  coalesce(avg(safe) {f}, 0) AS {p}_is_safe_hour_ratio, CAST(coalesce(sum(safe) {f}, 0) AS BIGINT) AS {p}_is_safe_hour_cnt,
  coalesce(avg(ch_risk) {f}, 0) AS {p}_channel_risk_mean, coalesce(sum(ch_risk) {f}, 0) AS {p}_channel_risk_sum,
  coalesce(avg(xbank) {f}, 0) AS {p}_is_cross_bank_ratio, CAST(coalesce(sum(xbank) {f}, 0) AS BIGINT) AS {p}_is_cross_bank_cnt,
  coalesce(avg(small) {f}, 0) AS {p}_small_ratio, CAST(coalesce(sum(small) {f}, 0) AS BIGINT) AS {p}_small_cnt"""


def _partner_block(p: str) -> str:
    f = f"FILTER (WHERE side = '{p}')"
    return f"""count(*) {f} AS {p}_total_partners, count(*) FILTER (WHERE side = '{p}' AND lit) AS {p}_oneway_partners,
  (count(*) FILTER (WHERE side = '{p}' AND lit)) / greatest(count(*) {f}, 1) AS {p}_oneway_ratio"""


ACCOUNT_FEATURE_CORE_SQL = f"""WITH {PAIRS_CTE},
s AS (SELECT acct, {_side_block('from')}, {_side_block('to')} FROM legs GROUP BY acct),
q AS (SELECT acct, {_partner_block('from')}, {_partner_block('to')} FROM plegs GROUP BY acct),
j AS (SELECT s.*, coalesce(q.from_total_partners, 0) AS from_total_partners,
  coalesce(q.from_oneway_partners, 0) AS from_oneway_partners, coalesce(q.from_oneway_ratio, 0) AS from_oneway_ratio,
  coalesce(q.to_total_partners, 0) AS to_total_partners, coalesce(q.to_oneway_partners, 0) AS to_oneway_partners,
  coalesce(q.to_oneway_ratio, 0) AS to_oneway_ratio FROM s LEFT JOIN q USING (acct))
SELECT acct, {_CORE_SIDE.format(p='from')}, {_CORE_SIDE.format(p='to')},
  from_amt_sum - to_amt_sum AS net_amt, to_amt_sum / (from_amt_sum + 0.001) AS io_ratio,
  CASE WHEN acct IN (SELECT acct FROM alerts) THEN 1 ELSE 0 END AS label FROM j"""

ATTACH_FEATURES_SQL = f"""WITH core AS ({ACCOUNT_FEATURE_CORE_SQL})
SELECT acct, from_is_safe_hour_cnt, to_is_safe_hour_cnt, from_small_cnt, to_small_cnt, from_total_partners,
  to_total_partners FROM core"""

LEDGER_QUALITY_REPORT_SQL = f"""WITH c AS (SELECT
  count(*) AS "rows", count(*) FILTER (WHERE to_acct IS NULL) AS null_to_acct,
  count(*) FILTER (WHERE txn_amt IS NULL) AS null_amount, count(*) FILTER (WHERE txn_amt = 0) AS zero_amount,
  count(*) FILTER (WHERE txn_date IS NULL) AS null_date, count(*) FILTER (WHERE NOT {HOUR_OK_SQL}) AS unreadable_time,
  count(*) FILTER (WHERE currency_type IS NULL OR currency_type NOT IN
    ('NTD','TWD','USD','EUR','JPY','CNY','HKD','AUD','GBP','CAD','SGD','NZD','CHF','THB','ZAR','SEK','MXN')) AS unrated_currency,
  count(*) FILTER (WHERE channel_type IS NULL OR channel_type NOT IN ('ATM(1)','櫃台(2)','行動銀行(3)','線上銀行(4)','UNK')) AS unlisted_channel,
  count(*) FILTER (WHERE from_acct = to_acct) AS self_transfer,
  count(*) FILTER (WHERE (is_self_txn = 'Y' AND from_acct <> to_acct) OR (is_self_txn = 'N' AND from_acct = to_acct)) AS self_flag_mismatch,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transfers)) AS repeated_rows
  FROM transfers)
UNPIVOT c ON COLUMNS(*) INTO NAME metric VALUE value"""

ACCOUNT_ACTIVITY_GAPS_SQL = f"""WITH {LEGS_CTE},
days AS (SELECT DISTINCT acct, txn_date FROM legs WHERE txn_date IS NOT NULL),
gaps AS (SELECT acct, txn_date, txn_date - lag(txn_date) OVER (PARTITION BY acct ORDER BY txn_date) AS gap FROM days),
active AS (SELECT acct, count(*) AS n, min(txn_date) AS a, max(txn_date) AS b, avg(gap) AS m, max(gap) AS x FROM gaps GROUP BY acct),
amounts AS (SELECT acct, min(ntd) AS low, max(ntd) AS high FROM legs GROUP BY acct)
SELECT acct, coalesce(n, 0) AS active_days, a AS first_day, b AS last_day, coalesce(m, 0) AS mean_gap, coalesce(x, 0) AS max_gap,
  coalesce(low, 0) AS min_ntd, coalesce(high, 0) AS max_ntd FROM amounts LEFT JOIN active USING (acct)"""
