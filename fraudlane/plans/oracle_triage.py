"""Reference SQL (DuckDB dialect) stating what the triage-flow jobs return.

Each constant is a standalone query over the stored tables registered as views under
their own names.  Tests run it next to the Spark job and compare the rows.  The SQL
states results plainly (correlated subqueries, explicit frames) rather than the way
the Spark plans compute them, so it checks the rewrites independently.
"""

CURRENT_TRANSACTIONS_CTE = """
current_txns AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY
      loaded_at DESC NULLS LAST, source_file DESC NULLS LAST, amount_usd DESC NULLS LAST,
      risk_score DESC NULLS LAST, customer_id DESC NULLS LAST, merchant_id DESC NULLS LAST,
      currency DESC NULLS LAST, transaction_ts DESC NULLS LAST, channel DESC NULLS LAST,
      card_present DESC NULLS LAST, device_id DESC NULLS LAST, ip_address DESC NULLS LAST,
      ip_country DESC NULLS LAST, mcc_code DESC NULLS LAST,
      authorization_status DESC NULLS LAST, initial_decision DESC NULLS LAST) AS rn
    FROM card_transactions) WHERE rn = 1)"""

CURRENT_CARDHOLDERS_CTE = """
current_cardholders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
      loaded_at DESC NULLS LAST, full_name DESC NULLS LAST, email DESC NULLS LAST,
      phone DESC NULLS LAST, date_of_birth DESC NULLS LAST, home_city DESC NULLS LAST,
      home_country DESC NULLS LAST, account_open_date DESC NULLS LAST,
      avg_monthly_spend_usd DESC NULLS LAST, customer_tier DESC NULLS LAST,
      kyc_status DESC NULLS LAST, risk_tier DESC NULLS LAST) AS rn
    FROM cardholders) WHERE rn = 1)"""

CURRENT_MERCHANTS_CTE = """
current_merchants AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY
      loaded_at DESC NULLS LAST, merchant_name DESC NULLS LAST,
      merchant_category DESC NULLS LAST, mcc_code DESC NULLS LAST, city DESC NULLS LAST,
      country DESC NULLS LAST, registered_date DESC NULLS LAST,
      chargeback_rate_pct DESC NULLS LAST, merchant_risk_rating DESC NULLS LAST,
      is_high_risk_category DESC NULLS LAST) AS rn
    FROM merchants) WHERE rn = 1)"""

ENRICHED_CTE = """
enriched AS (
  SELECT t.transaction_id, t.customer_id, t.merchant_id, t.amount_usd, t.currency,
    t.transaction_ts, t.channel, t.card_present, t.device_id, t.ip_address, t.ip_country,
    t.mcc_code, t.authorization_status, t.risk_score, t.initial_decision,
    c.full_name, c.home_country, c.home_city, c.customer_tier, c.avg_monthly_spend_usd,
    c.account_open_date, m.merchant_name, m.merchant_category, m.merchant_risk_rating,
    m.chargeback_rate_pct, m.registered_date AS merchant_registered_date,
    m.is_high_risk_category,
    coalesce(t.ip_country <> c.home_country, false) AS geo_mismatch,
    coalesce((year(t.transaction_ts) - year(m.registered_date)) * 12
             + month(t.transaction_ts) - month(m.registered_date) < 12, false) AS is_new_merchant,
    coalesce(t.amount_usd > 5 * coalesce(c.avg_monthly_spend_usd, 0), false) AS is_high_value_txn
  FROM current_txns t
  JOIN current_cardholders c ON t.customer_id = c.customer_id
  JOIN current_merchants m ON t.merchant_id = m.merchant_id)"""

NEW_DEVICE_EXPR = """
  CASE
    WHEN t.transaction_ts IS NULL OR t.customer_id IS NULL THEN TRUE
    WHEN NOT EXISTS (SELECT 1 FROM card_transactions e WHERE e.customer_id = t.customer_id
                     AND e.transaction_ts < t.transaction_ts) THEN TRUE
    WHEN t.device_id IS NULL THEN FALSE
    WHEN EXISTS (SELECT 1 FROM card_transactions e WHERE e.customer_id = t.customer_id
                 AND e.transaction_ts < t.transaction_ts AND e.device_id IS NULL) THEN FALSE
    ELSE NOT EXISTS (SELECT 1 FROM card_transactions e WHERE e.customer_id = t.customer_id
                     AND e.transaction_ts < t.transaction_ts AND e.device_id = t.device_id)
  END"""

# Rolling mean to 6 places, half away from zero, from exact cents.
FEATURES_CTE = """
features AS (
  SELECT t.*,
    count(*) OVER w10 AS txn_count_15m,
    CASE WHEN count(t.amount_usd) OVER w20 = 0 THEN NULL ELSE
      CAST(round(CAST(sum(t.amount_usd) OVER w20 AS DECIMAL(38,2))
                 / count(t.amount_usd) OVER w20, 6) AS DECIMAL(18,6)) END AS avg_amt_1d,
    t.geo_mismatch AS geo_mismatch_flag,
    """ + NEW_DEVICE_EXPR + """ AS is_new_device,
    coalesce(hour(t.transaction_ts) BETWEEN 2 AND 5, false) AS is_off_hours,
    coalesce(t.mcc_code IN ('6051', '4829'), false) AS is_crypto_txn,
    coalesce(t.amount_usd % 1000 = 0, false) AS is_round_amount,
    coalesce(t.amount_usd > 5 * t.avg_monthly_spend_usd, false) AS is_extreme_value
  FROM enriched t
  WINDOW w10 AS (PARTITION BY t.customer_id ORDER BY t.transaction_ts ASC NULLS LAST,
                 t.transaction_id ROWS BETWEEN 10 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY t.customer_id ORDER BY t.transaction_ts ASC NULLS LAST,
                 t.transaction_id ROWS BETWEEN 20 PRECEDING AND CURRENT ROW))"""

QUEUE_CTE = """
queue AS (
  SELECT transaction_id, customer_id, merchant_id, amount_usd, transaction_ts, risk_score,
    initial_decision, txn_count_15m, avg_amt_1d, geo_mismatch_flag, is_new_device,
    is_off_hours, is_crypto_txn, is_round_amount, is_extreme_value
  FROM features WHERE risk_score >= 70 AND initial_decision = 'REVIEW')"""

DECIDED_CTE = """
decided AS (
  SELECT transaction_id, customer_id, amount_usd, transaction_ts,
    CASE WHEN is_new_device AND is_off_hours AND is_extreme_value THEN 'P-003'
         WHEN geo_mismatch_flag AND is_extreme_value AND is_new_device THEN 'P-002'
         WHEN txn_count_15m >= 3 AND round(amount_usd, 0) < 10 AND is_new_device THEN 'P-001'
         WHEN is_crypto_txn AND is_round_amount THEN 'P-004'
         ELSE 'NONE' END AS pattern_matched,
    CASE WHEN is_new_device AND is_off_hours AND is_extreme_value THEN 'AUTO_BLOCK'
         WHEN geo_mismatch_flag AND is_extreme_value AND is_new_device THEN 'AUTO_BLOCK'
         WHEN txn_count_15m >= 3 AND round(amount_usd, 0) < 10 AND is_new_device THEN 'AUTO_BLOCK'
         ELSE 'ESCALATE' END AS decision,
    CAST(CASE WHEN is_new_device AND is_off_hours AND is_extreme_value THEN 95
         WHEN geo_mismatch_flag AND is_extreme_value AND is_new_device
              THEN CASE WHEN is_off_hours THEN 93 ELSE 90 END
         WHEN txn_count_15m >= 3 AND round(amount_usd, 0) < 10 AND is_new_device THEN 92
         WHEN is_crypto_txn AND is_round_amount THEN 80
         ELSE 60 END AS INTEGER) AS confidence
  FROM queue)"""


def with_ctes(*ctes: str, select: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + select


BASE = (CURRENT_TRANSACTIONS_CTE, CURRENT_CARDHOLDERS_CTE, CURRENT_MERCHANTS_CTE, ENRICHED_CTE)
FEATURE_CHAIN = BASE + (FEATURES_CTE,)
QUEUE_CHAIN = FEATURE_CHAIN + (QUEUE_CTE,)
DECISION_CHAIN = QUEUE_CHAIN + (DECIDED_CTE,)

CURRENT_TRANSACTIONS_SQL = with_ctes(CURRENT_TRANSACTIONS_CTE, select="SELECT * FROM current_txns")
CURRENT_CARDHOLDERS_SQL = with_ctes(CURRENT_CARDHOLDERS_CTE, select="SELECT * FROM current_cardholders")
CURRENT_MERCHANTS_SQL = with_ctes(CURRENT_MERCHANTS_CTE, select="SELECT * FROM current_merchants")
ENRICHED_TRANSACTIONS_SQL = with_ctes(*BASE, select="SELECT * FROM enriched")
NEW_DEVICE_FLAGS_SQL = with_ctes(CURRENT_TRANSACTIONS_CTE, select=(
    "SELECT t.transaction_id, t.customer_id, " + NEW_DEVICE_EXPR + " AS is_new_device "
    "FROM current_txns t"))
TXN_FEATURES_SQL = with_ctes(*FEATURE_CHAIN, select="SELECT * FROM features")
FRAUD_SIGNALS_SQL = with_ctes(*FEATURE_CHAIN, select="""
SELECT transaction_id, txn_count_15m >= 3 AS s_burst, amount_usd < 10 AS s_small_amt,
  geo_mismatch_flag AS s_geo, is_new_device AS s_new_device, is_off_hours AS s_off_hours,
  is_crypto_txn AS s_crypto, is_round_amount AS s_round_amt, is_extreme_value AS s_high_value
FROM features""")
TRIAGE_QUEUE_SQL = with_ctes(*QUEUE_CHAIN, select="SELECT * FROM queue")
REVIEW_INSPECTION_SQL = with_ctes(*FEATURE_CHAIN, select="""
SELECT transaction_id, customer_id, amount_usd, risk_score, geo_mismatch, is_new_merchant,
  is_high_value_txn, txn_count_15m, is_new_device, is_off_hours, is_crypto_txn,
  is_round_amount, is_extreme_value
FROM features WHERE initial_decision = 'REVIEW'""")
LOOKUP_TRANSACTIONS_SQL = "SELECT * FROM card_transactions WHERE transaction_id LIKE 'TXN01%'"
QUEUE_DEPTH_SQL = with_ctes(*QUEUE_CHAIN, select="SELECT count(*) AS queue_depth FROM queue")
QUEUE_BY_TIME_SQL = with_ctes(*QUEUE_CHAIN, select="""
SELECT row_number() OVER (ORDER BY transaction_ts ASC NULLS LAST, transaction_id) AS position, *
FROM queue""")
DECIDE_QUEUE_SQL = with_ctes(*DECISION_CHAIN, select="""
SELECT transaction_id, customer_id, pattern_matched, decision, confidence FROM decided""")
SCORE_BAND_ROUTING_SQL = with_ctes(CURRENT_TRANSACTIONS_CTE, select="""
SELECT transaction_id, risk_score,
  CASE WHEN risk_score < 70 THEN 'APPROVE' WHEN risk_score <= 94 THEN 'REVIEW'
       WHEN risk_score >= 95 THEN 'DECLINE' END AS band,
  coalesce(CASE WHEN risk_score < 70 THEN 'APPROVE' WHEN risk_score <= 94 THEN 'REVIEW'
       WHEN risk_score >= 95 THEN 'DECLINE' END = upper(trim(initial_decision)), false)
    AS matches_initial
FROM current_txns""")
