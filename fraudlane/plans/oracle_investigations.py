"""Reference SQL (DuckDB dialect) for the investigation jobs."""

from .oracle_playbooks import (_CURRENT_WITH_COUNTRY, _FEATURES_WITH_COUNTRY, _SUPPRESSION_CTE, _TRAVEL_CTE,
                               _WATCH_CTE)
from .oracle_reports import LABEL_CURRENT_CTE
from .oracle_triage import CURRENT_MERCHANTS_CTE, CURRENT_TRANSACTIONS_CTE, QUEUE_CHAIN, with_ctes

IMPOSSIBLE_TRAVEL_SQL = with_ctes(CURRENT_TRANSACTIONS_CTE, CURRENT_MERCHANTS_CTE, """
present AS (SELECT t.transaction_id, t.customer_id, t.transaction_ts AS ts, upper(trim(m.country)) AS country
  FROM current_txns t JOIN current_merchants m USING (merchant_id)
  WHERE t.card_present AND t.customer_id IS NOT NULL AND t.transaction_ts IS NOT NULL AND m.country IS NOT NULL)""",
                                  select="""
SELECT a.transaction_id, a.customer_id, a.country, b.transaction_id AS other_transaction_id,
  b.country AS other_country, date_diff('microsecond', b.ts, a.ts) / 60000000.0 AS minutes_apart
FROM present a JOIN present b ON a.customer_id = b.customer_id AND a.country <> b.country
  AND b.ts >= a.ts - INTERVAL 2 HOUR AND (b.ts < a.ts OR (b.ts = a.ts AND b.transaction_id < a.transaction_id))
QUALIFY row_number() OVER (PARTITION BY a.transaction_id ORDER BY b.ts DESC, b.transaction_id DESC) = 1""")

BREACH_POINT_CANDIDATES_SQL = with_ctes(CURRENT_TRANSACTIONS_CTE, LABEL_CURRENT_CTE, """
t AS (SELECT * FROM current_txns
  WHERE customer_id IS NOT NULL AND merchant_id IS NOT NULL AND transaction_ts IS NOT NULL),
victims AS (SELECT customer_id, min(transaction_ts) AS onset FROM t
  WHERE transaction_id IN (SELECT transaction_id FROM truth WHERE is_fraud) GROUP BY 1),
overall AS (SELECT (SELECT count(*) FROM victims) / count(DISTINCT customer_id) AS share FROM t)""", select="""
SELECT t.merchant_id, count(DISTINCT t.customer_id) AS customers,
  count(DISTINCT v.customer_id) AS exposed_victims, exposed_victims / customers AS victim_share,
  victim_share / (SELECT share FROM overall) AS lift,
  t.merchant_id IN (SELECT merchant_id FROM compromised_merchants) AS already_listed
FROM t LEFT JOIN victims v ON v.customer_id = t.customer_id AND t.transaction_ts < v.onset
  AND t.transaction_ts >= v.onset - INTERVAL 90 DAY
GROUP BY t.merchant_id HAVING exposed_victims > 0""")

OPEN_FRAUD_CASES_SQL = with_ctes(CURRENT_TRANSACTIONS_CTE, LABEL_CURRENT_CTE, """
frauds AS (SELECT c.customer_id, c.transaction_id, c.transaction_ts AS ts, c.amount_usd, c.authorization_status,
    l.fraud_type, l.labeled_at FROM current_txns c JOIN truth l USING (transaction_id)
  WHERE l.is_fraud AND c.customer_id IS NOT NULL AND c.transaction_ts IS NOT NULL),
gaps AS (SELECT *, coalesce(ts > lag(ts) OVER w + INTERVAL 7 DAY, true) AS opens FROM frauds
  WINDOW w AS (PARTITION BY customer_id ORDER BY ts, transaction_id)),
cases AS (SELECT *, sum(opens::INT) OVER (PARTITION BY customer_id ORDER BY ts, transaction_id) AS case_no FROM gaps),
types AS (SELECT customer_id, case_no, fraud_type FROM cases WHERE fraud_type IS NOT NULL GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY customer_id, case_no ORDER BY count(*) DESC, fraud_type) = 1)""", select="""
SELECT c.customer_id, min(ts) AS first_fraud_txn_ts, max(ts) AS last_fraud_txn_ts,
  min(labeled_at) AT TIME ZONE 'UTC' AS detected_at_ts, any_value(y.fraud_type) AS fraud_type,
  coalesce(sum(amount_usd) FILTER (amount_usd > 0 AND authorization_status IS DISTINCT FROM 'DECLINED'), 0) AS total_loss_usd,
  count(*) AS num_fraudulent_txns
FROM cases c LEFT JOIN types y ON y.customer_id = c.customer_id AND y.case_no = c.case_no
GROUP BY c.customer_id, c.case_no""")

FIRST_PARTY_FRAUD_CANDIDATES_SQL = with_ctes(CURRENT_TRANSACTIONS_CTE, LABEL_CURRENT_CTE, """
disputed AS (SELECT c.* FROM current_txns c JOIN truth l USING (transaction_id)
  WHERE l.is_fraud AND l.label_source = 'CHARGEBACK' AND c.customer_id IS NOT NULL),
uses AS (SELECT customer_id, device_id, min(transaction_ts) AS first_ts FROM card_transactions GROUP BY ALL),
good AS (SELECT * FROM current_txns WHERE authorization_status = 'APPROVED'
  AND transaction_id NOT IN (SELECT transaction_id FROM truth WHERE is_fraud)),
own AS (SELECT d.*, date_diff('microsecond', u.first_ts, d.transaction_ts) // 86400000000 AS device_days
  FROM disputed d JOIN uses u ON u.customer_id = d.customer_id AND u.device_id = d.device_id
  WHERE d.device_id <> 'SYSTEM' AND d.transaction_ts >= u.first_ts + INTERVAL 30 DAY)""", select="""
SELECT o.transaction_id, o.customer_id, o.merchant_id, o.amount_usd, o.device_days,
  count(g.transaction_id) AS prior_charges,
  count(g.transaction_id) FILTER (g.device_id = o.device_id) AS prior_same_device,
  (SELECT count(*) FROM disputed d WHERE d.customer_id = o.customer_id) AS customer_disputes
FROM own o LEFT JOIN good g ON g.customer_id = o.customer_id AND g.merchant_id = o.merchant_id
  AND g.transaction_ts < o.transaction_ts
GROUP BY ALL""")

RULE_BACKTEST_SQL = with_ctes(*QUEUE_CHAIN, _FEATURES_WITH_COUNTRY, _CURRENT_WITH_COUNTRY, _TRAVEL_CTE, _WATCH_CTE,
                              _SUPPRESSION_CTE, LABEL_CURRENT_CTE, """
settings AS (SELECT * FROM (SELECT unnest([3, 5, 8]) AS spend_factor), (SELECT unnest([2, 3, 5]) AS burst_count),
  (SELECT unnest([5, 10, 25]) AS micro_limit)),
replay AS (SELECT c.*, l.is_fraud,
    coalesce(f.amount_usd > c.spend_factor * f.avg_monthly_spend_usd, false) AS extreme,
    q.is_new_device AS dev, q.is_off_hours AS off, q.geo_mismatch_flag AS geo,
    coalesce(q.txn_count_15m >= c.burst_count AND round(q.amount_usd, 0) < c.micro_limit, false) AS testing,
    q.is_crypto_txn AND q.is_round_amount AS crypto,
    coalesce(s.geo_mismatch_flag AND s.established AND s.travel, false) AS traveler
  FROM settings c, queue q JOIN features f USING (transaction_id)
  LEFT JOIN supp s ON s.transaction_id = q.transaction_id LEFT JOIN truth l ON l.transaction_id = q.transaction_id),
outcome AS (SELECT *, CASE WHEN dev AND (off AND extreme OR geo AND extreme OR testing) THEN 'AUTO_BLOCK'
    WHEN crypto THEN 'ESCALATE' WHEN geo AND NOT dev AND NOT off AND traveler THEN 'DISMISS'
    ELSE 'ESCALATE' END AS decision FROM replay)""", select="""
SELECT spend_factor, burst_count, micro_limit, count(*) AS queued,
  count(*) FILTER (decision = 'AUTO_BLOCK') AS auto_block, count(*) FILTER (decision = 'DISMISS') AS dismiss,
  (auto_block + dismiss) / queued AS queue_reduction,
  count(*) FILTER (decision = 'AUTO_BLOCK' AND NOT is_fraud)
    / nullif(count(is_fraud) FILTER (decision = 'AUTO_BLOCK'), 0) AS false_block_rate,
  count(*) FILTER (decision = 'AUTO_BLOCK' AND is_fraud) / nullif(count(*) FILTER (is_fraud), 0) AS fraud_caught,
  coalesce(queue_reduction >= 0.6 AND false_block_rate < 0.02, false) AS meets_goal
FROM outcome GROUP BY ALL""")
