"""Reference SQL (DuckDB dialect) for report, export and quality jobs."""

from .oracle_triage import (CURRENT_CARDHOLDERS_CTE, CURRENT_TRANSACTIONS_CTE, DECISION_CHAIN,
                            QUEUE_CHAIN, with_ctes)

LABEL_CURRENT_CTE = """
truth AS (SELECT transaction_id, is_fraud, fraud_type, label_source, labeled_at, label_count FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY labeled_at DESC NULLS LAST,
    is_fraud DESC NULLS LAST, label_source DESC NULLS LAST, fraud_type DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY transaction_id) AS label_count
  FROM fraud_labels) WHERE rn = 1)"""

LABEL_CURRENT_SQL = with_ctes(LABEL_CURRENT_CTE, select="SELECT * FROM truth")

EVALUATE_DECISIONS_SQL = with_ctes(*DECISION_CHAIN, LABEL_CURRENT_CTE, """
j AS (SELECT d.decision, t.is_fraud FROM decided d LEFT JOIN truth t ON t.transaction_id = d.transaction_id),
agg AS (SELECT decision, count(*) AS decided, count(is_fraud) AS labelled,
  count(*) FILTER (WHERE is_fraud) AS labelled_fraud, count(*) FILTER (WHERE NOT is_fraud) AS labelled_ok
  FROM j GROUP BY decision),
tot AS (SELECT sum(decided) AS q, sum(labelled_fraud) AS f, sum(labelled_ok) AS ok FROM agg)""", select="""
SELECT decision, decided, labelled, labelled_fraud, decided / q AS share_of_queue,
  CASE WHEN labelled = 0 THEN NULL WHEN decision = 'DISMISS' THEN labelled_ok / labelled
       ELSE labelled_fraud / labelled END AS precision_rate,
  CASE WHEN decision = 'DISMISS' THEN CASE WHEN ok = 0 THEN NULL ELSE labelled_ok / ok END
       ELSE CASE WHEN f = 0 THEN NULL ELSE labelled_fraud / f END END AS recall_rate
FROM agg, tot""")

DAILY_TRIAGE_METRICS_SQL = with_ctes(*DECISION_CHAIN, select="""
SELECT CAST(f.transaction_ts AS DATE) AS txn_date, count(*) AS transactions,
  count(d.transaction_id) AS queued,
  count(*) FILTER (WHERE d.decision = 'AUTO_BLOCK') AS auto_block,
  count(*) FILTER (WHERE d.decision = 'ESCALATE') AS escalate,
  count(*) FILTER (WHERE d.decision = 'DISMISS') AS dismiss,
  CASE WHEN count(d.transaction_id) = 0 THEN NULL ELSE
    (count(*) FILTER (WHERE d.decision = 'AUTO_BLOCK') + count(*) FILTER (WHERE d.decision = 'DISMISS'))
    / count(d.transaction_id) END AS queue_reduction
FROM features f LEFT JOIN decided d ON d.transaction_id = f.transaction_id
WHERE f.transaction_ts IS NOT NULL GROUP BY 1""")

MERCHANT_RISK_SUMMARY_SQL = with_ctes(*DECISION_CHAIN, LABEL_CURRENT_CTE, """
vol AS (SELECT t.merchant_id, count(*) AS txn_count, sum(t.amount_usd) AS total_amount,
  count(l.is_fraud) AS labelled, count(*) FILTER (WHERE l.is_fraud) AS labelled_fraud
  FROM current_txns t LEFT JOIN truth l ON l.transaction_id = t.transaction_id GROUP BY t.merchant_id),
qd AS (SELECT q.merchant_id, count(*) AS queued_count,
  count(*) FILTER (WHERE d.decision = 'AUTO_BLOCK') AS blocked_count
  FROM queue q JOIN decided d ON d.transaction_id = q.transaction_id GROUP BY q.merchant_id)""", select="""
SELECT m.merchant_id, v.txn_count, v.total_amount, coalesce(qd.queued_count, 0) AS queued_count,
  coalesce(qd.blocked_count, 0) AS blocked_count, v.labelled, v.labelled_fraud,
  CASE WHEN v.labelled = 0 THEN NULL ELSE v.labelled_fraud / v.labelled END AS fraud_rate,
  m.chargeback_rate_pct
FROM current_merchants m JOIN vol v ON v.merchant_id = m.merchant_id
LEFT JOIN qd ON qd.merchant_id = m.merchant_id""")

CASE_LOSS_SUMMARY_SQL = """
SELECT coalesce(upper(trim(fraud_type)), 'UNKNOWN') AS fraud_type, count(*) AS cases,
  sum(total_loss_usd) AS total_loss,
  CAST(round(CAST(sum(total_loss_usd) AS DECIMAL(38,2)) / count(total_loss_usd), 6) AS DECIMAL(18,6)) AS mean_loss,
  median(date_diff('microsecond', first_fraud_txn_ts, detected_at_ts) / 60000000.0) AS median_delay_minutes,
  count(*) FILTER (WHERE detected_at_ts < first_fraud_txn_ts) AS negative_delay_cases,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM cardholders c WHERE c.customer_id = f.customer_id))
    AS orphan_cases
FROM fraud_cases f GROUP BY 1"""

LATE_ARRIVAL_REPORT_SQL = """
WITH t AS (SELECT *, CAST(loaded_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS loaded_wall FROM card_transactions)
SELECT CAST(loaded_wall AS DATE) AS load_date, count(*) AS row_count,
  count(*) FILTER (WHERE loaded_wall > transaction_ts + INTERVAL 1 HOUR) AS late_rows,
  max(date_diff('microsecond', transaction_ts, loaded_wall) / 3600000000.0) AS max_lateness_hours,
  count(*) FILTER (WHERE transaction_ts IS NULL) AS null_ts_rows,
  count(DISTINCT source_file) AS files
FROM t GROUP BY 1"""

CUSTOMER_SPEND_BASELINE_SQL = with_ctes(CURRENT_TRANSACTIONS_CTE, CURRENT_CARDHOLDERS_CTE, """
agg AS (SELECT customer_id, count(DISTINCT date_trunc('month', transaction_ts)) AS active_months,
  coalesce(sum(amount_usd) FILTER (WHERE authorization_status = 'APPROVED' AND amount_usd > 0), 0) AS spent
  FROM current_txns WHERE transaction_ts IS NOT NULL GROUP BY customer_id),
j AS (SELECT c.customer_id, a.active_months, c.avg_monthly_spend_usd,
  CAST(round(CAST(a.spent AS DECIMAL(38,2)) / a.active_months, 6) AS DECIMAL(18,6)) AS observed_monthly_spend
  FROM current_cardholders c JOIN agg a ON a.customer_id = c.customer_id),
r AS (SELECT *, CASE WHEN avg_monthly_spend_usd IS NULL OR avg_monthly_spend_usd = 0 THEN NULL
  ELSE CAST(observed_monthly_spend AS DOUBLE) / CAST(avg_monthly_spend_usd AS DOUBLE) END AS ratio FROM j)""",
                                        select="""
SELECT customer_id, active_months, observed_monthly_spend, ratio,
  coalesce(ratio > 2 OR ratio < 0.5, false) AS drift FROM r""")

PII_REDACTION_SQL = with_ctes(CURRENT_CARDHOLDERS_CTE, select="""
SELECT customer_id, sha256(lower(trim(full_name))) AS name_token,
  CASE WHEN email IS NULL THEN NULL WHEN position('@' IN email) = 0 THEN '***'
       ELSE left(email, CASE WHEN length(email) - length(split_part(email, '@', -1)) - 1 > 0 THEN 1 ELSE 0 END)
            || '***@' || lower(split_part(email, '@', -1)) END AS email_masked,
  CASE WHEN phone IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(phone) + 1),
       lambda i: CASE WHEN regexp_matches(substr(phone, i, 1), '[0-9]')
                  AND length(regexp_replace(substr(phone, i + 1), '[^0-9]', '', 'g')) >= 4
                 THEN 'X' ELSE substr(phone, i, 1) END), '') END AS phone_masked
FROM current_cardholders""")

MERCHANT_HOURLY_VOLUME_SQL = with_ctes(CURRENT_TRANSACTIONS_CTE, select="""
SELECT merchant_id, date_trunc('hour', transaction_ts) AS hour_start, count(*) AS txn_count,
  sum(amount_usd) AS total_amount, count(*) FILTER (WHERE initial_decision = 'REVIEW') AS review_count,
  count(DISTINCT customer_id) AS distinct_customers
FROM current_txns WHERE merchant_id IS NOT NULL AND transaction_ts IS NOT NULL GROUP BY 1, 2""")

DEVICE_FIRST_SEEN_SQL = """
SELECT customer_id, device_id, min(transaction_ts) AS first_seen_ts, max(transaction_ts) AS last_seen_ts,
  count(DISTINCT transaction_id) AS uses
FROM card_transactions
WHERE customer_id IS NOT NULL AND device_id IS NOT NULL AND transaction_ts IS NOT NULL GROUP BY 1, 2"""

MERCHANT_DEVICE_SPREAD_SQL = f"""
WITH {CURRENT_TRANSACTIONS_CTE},
first_uses AS (
  SELECT t.transaction_id FROM current_txns t WHERE t.device_id <> 'SYSTEM' AND t.transaction_ts =
    (SELECT min(e.transaction_ts) FROM card_transactions e WHERE e.customer_id = t.customer_id AND e.device_id = t.device_id))
SELECT merchant_id, CAST(transaction_ts AS DATE) AS txn_date,
  count(DISTINCT device_id) FILTER (transaction_id IN (FROM first_uses)) AS new_devices,
  count(DISTINCT customer_id) FILTER (transaction_id IN (FROM first_uses)) AS new_device_customers,
  count(*) AS txn_count,
  (count(*) FILTER (transaction_id IN (FROM first_uses)))::DOUBLE / count(*) AS new_device_share
FROM current_txns WHERE merchant_id IS NOT NULL AND transaction_ts IS NOT NULL
GROUP BY 1, 2 HAVING new_devices >= 3"""

_DOCS_CTE = """
docs AS (SELECT transaction_id, customer_id, decision, confidence, pattern_matched,
  CASE WHEN pattern_matched = 'P-003' THEN 'New device, off-hours, and extreme value indicate account takeover'
       WHEN pattern_matched = 'P-002' AND confidence = 93 THEN 'Geo mismatch with high value during off-hours suggests fraud'
       WHEN pattern_matched = 'P-002' THEN 'Geographic anomaly with high value and unknown device'
       WHEN pattern_matched = 'P-001' THEN 'Burst of low-value transactions indicates card testing'
       WHEN pattern_matched = 'P-004' THEN 'Crypto transaction with round amount suggests scam risk'
       WHEN pattern_matched = 'P-005' THEN 'Geographic change aligns with known travel behavior'
       ELSE 'No strong fraud pattern match' END AS justification
  FROM decided),
docs2 AS (SELECT *, ['transaction_history_analyst', 'fraud_pattern_search'] AS tools_used,
  CAST(json_object('confidence', confidence, 'decision', decision, 'justification', justification,
    'pattern_matched', pattern_matched,
    'tools_used', ['transaction_history_analyst', 'fraud_pattern_search']) AS VARCHAR) AS document
  FROM docs)"""

DECISION_DOCUMENTS_SQL = with_ctes(*DECISION_CHAIN, _DOCS_CTE, select="""
SELECT transaction_id, decision, confidence, pattern_matched, justification, tools_used, document FROM docs2""")

DECISION_REPORT_SQL = with_ctes(*DECISION_CHAIN, _DOCS_CTE, select="""
SELECT transaction_id, decision, confidence, pattern_matched, document FROM docs2""")

EXPORT_DECISIONS_CSV_SQL = with_ctes(*DECISION_CHAIN, _DOCS_CTE, select="""
SELECT transaction_id, document AS decision FROM docs2""")

TRIAGE_BATCH_RUN_SQL = with_ctes(*DECISION_CHAIN, select="""
SELECT transaction_id, pattern_matched, decision, confidence,
  decision = 'AUTO_BLOCK' AND confidence >= 90 AS blocked, decision = 'ESCALATE' AS escalated
FROM decided""")

RULE_MATCH_MATRIX_SQL = with_ctes(*DECISION_CHAIN, """
m AS (SELECT q.transaction_id, d.pattern_matched AS first_match,
  is_new_device AND is_off_hours AND is_extreme_value AS p003,
  geo_mismatch_flag AND is_extreme_value AND is_new_device AS p002,
  coalesce(txn_count_15m >= 3 AND round(q.amount_usd, 0) < 10 AND is_new_device, false) AS p001,
  is_crypto_txn AND is_round_amount AS p004, false AS p005
  FROM queue q JOIN decided d ON d.transaction_id = q.transaction_id)""", select="""
SELECT transaction_id, p003, p002, p001, p004, p005,
  CAST(p003::INT + p002::INT + p001::INT + p004::INT + p005::INT AS INTEGER) AS match_count, first_match FROM m""")

REBUILD_TRIAGE_QUEUE_SQL = with_ctes(*QUEUE_CHAIN, select="SELECT * FROM queue")


INTEGRITY_REPORT_SQL = """
SELECT 'card_transactions' AS table_name, 'duplicate_key' AS check_name, transaction_id AS key_value,
  CAST(count(*) AS VARCHAR) AS detail FROM card_transactions GROUP BY transaction_id HAVING count(*) > 1
UNION ALL SELECT 'cardholders', 'duplicate_key', customer_id, CAST(count(*) AS VARCHAR) FROM cardholders
  GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'merchants', 'duplicate_key', merchant_id, CAST(count(*) AS VARCHAR) FROM merchants
  GROUP BY merchant_id HAVING count(*) > 1
UNION ALL SELECT 'fraud_cases', 'duplicate_key', case_id, CAST(count(*) AS VARCHAR) FROM fraud_cases
  GROUP BY case_id HAVING count(*) > 1
UNION ALL SELECT 'card_transactions', 'null_key', transaction_id, 'customer_id' FROM card_transactions
  WHERE customer_id IS NULL
UNION ALL SELECT 'card_transactions', 'null_key', transaction_id, 'merchant_id' FROM card_transactions
  WHERE merchant_id IS NULL
UNION ALL SELECT 'fraud_cases', 'null_key', case_id, 'customer_id' FROM fraud_cases WHERE customer_id IS NULL
UNION ALL SELECT 'card_transactions', 'orphan', transaction_id, customer_id FROM card_transactions t
  WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cardholders c WHERE c.customer_id = t.customer_id)
UNION ALL SELECT 'card_transactions', 'orphan', transaction_id, merchant_id FROM card_transactions t
  WHERE merchant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM merchants m WHERE m.merchant_id = t.merchant_id)
UNION ALL SELECT 'fraud_cases', 'orphan', case_id, customer_id FROM fraud_cases f
  WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cardholders c WHERE c.customer_id = f.customer_id)
UNION ALL SELECT 'card_transactions', 'too_long', transaction_id, 'mcc_code' FROM card_transactions WHERE length(mcc_code) > 4
UNION ALL SELECT 'card_transactions', 'too_long', transaction_id, 'currency' FROM card_transactions WHERE length(currency) > 3
UNION ALL SELECT 'card_transactions', 'too_long', transaction_id, 'ip_country' FROM card_transactions WHERE length(ip_country) > 2
UNION ALL SELECT 'cardholders', 'too_long', customer_id, 'home_country' FROM cardholders WHERE length(home_country) > 2
UNION ALL SELECT 'merchants', 'too_long', merchant_id, 'mcc_code' FROM merchants WHERE length(mcc_code) > 4
UNION ALL SELECT 'merchants', 'too_long', merchant_id, 'country' FROM merchants WHERE length(country) > 2"""

LOAD_HISTORY_SQL = """
SELECT source_file, count(*) AS rows_loaded, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM card_transactions
WHERE loaded_at > (SELECT max(loaded_at) FROM card_transactions) - INTERVAL 1 HOUR
GROUP BY source_file"""

CONTRACT_CTES = """
r AS (SELECT response_id, transaction_id, raw_response AS raw,
                  CASE WHEN raw_response IS NOT NULL AND json_valid(raw_response) THEN raw_response::JSON END AS doc
           FROM agent_responses),
k AS (SELECT *, CASE WHEN doc IS NOT NULL AND json_type(doc) = 'OBJECT' THEN list_sort(json_keys(doc)) END AS keys
      FROM r),
c AS (SELECT *,
  CASE
    WHEN raw IS NULL THEN 'NULL_RESPONSE'
    WHEN keys IS NULL THEN 'NOT_JSON'
    WHEN keys <> ['confidence', 'decision', 'justification', 'pattern_matched', 'tools_used'] THEN 'WRONG_KEYS'
    WHEN json_type(doc, '$.decision') <> 'VARCHAR'
      OR json_extract_string(doc, '$.decision') NOT IN ('AUTO_BLOCK', 'ESCALATE', 'DISMISS') THEN 'BAD_DECISION'
    WHEN json_type(doc, '$.confidence') NOT IN ('UBIGINT', 'BIGINT')
      OR TRY_CAST(json_extract_string(doc, '$.confidence') AS HUGEINT) NOT BETWEEN 0 AND 100 THEN 'BAD_CONFIDENCE'
    WHEN json_type(doc, '$.pattern_matched') <> 'VARCHAR'
      OR json_extract_string(doc, '$.pattern_matched') NOT IN ('P-001', 'P-002', 'P-003', 'P-004', 'P-005', 'NONE')
      THEN 'BAD_PATTERN'
    WHEN json_type(doc, '$.justification') <> 'VARCHAR'
      OR length(json_extract_string(doc, '$.justification')) > 1500 THEN 'LONG_JUSTIFICATION'
    WHEN json_type(doc, '$.tools_used') <> 'ARRAY'
      OR len(list_filter(json_extract(doc, '$.tools_used[*]'), lambda x: json_type(x) <> 'VARCHAR')) > 0
      OR len(list_distinct(json_extract_string(doc, '$.tools_used[*]')))
         <> json_array_length(doc, '$.tools_used') THEN 'BAD_TOOLS'
    WHEN json_extract_string(doc, '$.decision') = 'AUTO_BLOCK'
      AND CAST(json_extract_string(doc, '$.confidence') AS INTEGER) < 90 THEN 'LOW_CONFIDENCE_BLOCK'
  END AS reject_reason
  FROM k),
checked AS (SELECT response_id, transaction_id, reject_reason IS NULL AS is_valid, reject_reason,
  CASE WHEN reject_reason IS NULL THEN json_extract_string(doc, '$.decision') END AS decision,
  CASE WHEN reject_reason IS NULL THEN CAST(json_extract_string(doc, '$.confidence') AS INTEGER) END AS confidence,
  CASE WHEN reject_reason IS NULL THEN json_extract_string(doc, '$.tools_used[*]') END AS tools_used
FROM c)"""

DECISION_CONTRACT_CHECK_SQL = with_ctes(CONTRACT_CTES, select="""
SELECT response_id, transaction_id, is_valid, reject_reason, decision, confidence FROM checked""")

_LATENCY = "date_diff('microsecond', requested_at, responded_at) / 1000000.0"

DECISION_MONITORING_SQL = with_ctes(CONTRACT_CTES, select="""
SELECT 'decision' AS metric, decision AS bucket, CAST(count(*) AS DOUBLE) AS value FROM checked
  WHERE is_valid GROUP BY decision
UNION ALL SELECT 'confidence_band', CASE WHEN confidence >= 90 THEN '90-100'
    ELSE CAST(confidence // 10 * 10 AS VARCHAR) || '-' || CAST(confidence // 10 * 10 + 9 AS VARCHAR) END,
  CAST(count(*) AS DOUBLE) FROM checked WHERE is_valid GROUP BY 2
UNION ALL SELECT 'tool', tool, CAST(count(DISTINCT response_id) AS DOUBLE)
  FROM (SELECT response_id, unnest(tools_used) AS tool FROM checked WHERE is_valid) GROUP BY tool
UNION ALL SELECT 'slowest', CAST(response_id AS VARCHAR), lat FROM (
  SELECT response_id, """ + _LATENCY + """ AS lat FROM agent_responses WHERE responded_at IS NOT NULL
  ORDER BY lat DESC, response_id LIMIT 10)""")

SLA_ALERTS_SQL = with_ctes(*QUEUE_CHAIN, CONTRACT_CTES, """
j AS (SELECT q.transaction_id, epoch_us(t.loaded_at) AS landed,
        (SELECT min(epoch_us(a.requested_at)) FROM agent_responses a WHERE a.transaction_id = q.transaction_id) AS triaged,
        (SELECT max(epoch_us(loaded_at)) FROM card_transactions) AS now
      FROM queue q JOIN current_txns t ON t.transaction_id = q.transaction_id)""", select="""
SELECT 'TRIAGE_LATE' AS alert_type, transaction_id, (triaged - landed) / 1000000.0 AS value FROM j
  WHERE triaged - landed > 90000000
UNION ALL SELECT 'BACKLOG', transaction_id, (now - landed) / 1000000.0 FROM j
  WHERE triaged IS NULL AND now - landed > 300000000
UNION ALL SELECT 'LOW_BLOCK_CONFIDENCE', NULL, m FROM (
  SELECT median(CAST(confidence AS DOUBLE)) AS m FROM checked WHERE is_valid AND decision = 'AUTO_BLOCK')
  WHERE m < 92""")

MODEL_COMPARISON_SQL = with_ctes(*DECISION_CHAIN, CONTRACT_CTES, select="""
SELECT a.model_name, count(*) AS responses,
  count(*) FILTER (WHERE c.is_valid) / count(*) AS valid_share,
  count(*) FILTER (WHERE a.status = 'TIMEOUT') / count(*) AS timeout_share,
  median(""" + _LATENCY.replace("requested_at", "a.requested_at").replace("responded_at", "a.responded_at") + """) AS median_latency_seconds,
  CASE WHEN count(*) FILTER (WHERE c.is_valid AND d.decision IS NOT NULL) = 0 THEN NULL ELSE
    count(*) FILTER (WHERE c.is_valid AND d.decision IS NOT NULL AND c.decision = d.decision)
    / count(*) FILTER (WHERE c.is_valid AND d.decision IS NOT NULL) END AS agreement
FROM agent_responses a JOIN checked c ON c.response_id = a.response_id
LEFT JOIN decided d ON d.transaction_id = a.transaction_id
GROUP BY a.model_name""")

CUSTOMER_DAILY_ACTIVITY_SQL = with_ctes(CURRENT_TRANSACTIONS_CTE, select="""
SELECT customer_id, CAST(transaction_ts AS DATE) AS txn_date, count(*) AS txn_count,
  sum(amount_usd) AS total_amount, max(amount_usd) AS max_amount,
  count(*) FILTER (WHERE authorization_status = 'APPROVED') AS approved,
  count(*) FILTER (WHERE authorization_status = 'DECLINED') AS declined,
  count(*) FILTER (WHERE authorization_status = 'PENDING_REVIEW') AS pending,
  count(*) FILTER (WHERE channel = 'ONLINE') AS online,
  count(*) FILTER (WHERE card_present) AS card_present,
  count(DISTINCT merchant_id) AS distinct_merchants, count(DISTINCT device_id) AS distinct_devices
FROM current_txns WHERE customer_id IS NOT NULL AND transaction_ts IS NOT NULL GROUP BY 1, 2""")
