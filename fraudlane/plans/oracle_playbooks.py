"""Reference SQL (DuckDB dialect) for the playbook-signal and report jobs.

Stated with correlated subqueries and self-joins, the plainest reading of each
definition; the Spark jobs compute the same with windows over one exchange."""

from .oracle_triage import BASE, CURRENT_TRANSACTIONS_CTE, DECISION_CHAIN, FEATURE_CHAIN, QUEUE_CHAIN, with_ctes

VELOCITY_WINDOWS_SQL = with_ctes(CURRENT_TRANSACTIONS_CTE, select="""
SELECT transaction_id, customer_id, transaction_ts,
  count(*) OVER (PARTITION BY customer_id ORDER BY transaction_ts
                 RANGE BETWEEN INTERVAL 15 MINUTE PRECEDING AND CURRENT ROW) AS count_15m,
  count(*) OVER (PARTITION BY customer_id ORDER BY transaction_ts
                 RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS count_1h,
  count(*) OVER (PARTITION BY customer_id ORDER BY transaction_ts
                 RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW) AS count_24h,
  sum(amount_usd) OVER (PARTITION BY customer_id ORDER BY transaction_ts
                 RANGE BETWEEN INTERVAL 15 MINUTE PRECEDING AND CURRENT ROW) AS sum_15m,
  count(*) OVER (PARTITION BY customer_id ORDER BY transaction_ts
                 RANGE BETWEEN INTERVAL 15 MINUTE PRECEDING AND CURRENT ROW) >= 3 AS is_burst
FROM current_txns WHERE customer_id IS NOT NULL AND transaction_ts IS NOT NULL""")

BUST_OUT_DETECTION_SQL = with_ctes(CURRENT_TRANSACTIONS_CTE, select="""
SELECT t.transaction_id, t.customer_id, t.amount_usd, count(*) AS burst_count,
  CAST(round(CAST(sum(b.amount_usd) AS DECIMAL(38,2)) / count(*), 6) AS DECIMAL(18,6)) AS burst_mean,
  min(b.transaction_ts) AS first_test_ts
FROM current_txns t JOIN current_txns b
  ON b.customer_id = t.customer_id AND b.amount_usd > 0 AND b.amount_usd < 10
 AND b.transaction_ts >= t.transaction_ts - INTERVAL 30 MINUTE AND b.transaction_ts < t.transaction_ts
WHERE t.amount_usd IS NOT NULL
GROUP BY t.transaction_id, t.customer_id, t.amount_usd
HAVING count(*) >= 3 AND t.amount_usd > 50 * (sum(b.amount_usd) / count(*))""")

SESSION_CLUSTERS_SQL = with_ctes(CURRENT_TRANSACTIONS_CTE, """
timed AS (SELECT *, CASE WHEN lag(transaction_ts) OVER w IS NULL
                      OR transaction_ts - lag(transaction_ts) OVER w >= INTERVAL 30 MINUTE
                      THEN 1 ELSE 0 END AS starts
          FROM current_txns WHERE customer_id IS NOT NULL AND transaction_ts IS NOT NULL
          WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_ts, transaction_id)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY transaction_ts,
                       transaction_id ROWS UNBOUNDED PRECEDING) AS sid FROM timed)""", select="""
SELECT customer_id, min(transaction_ts) AS session_start, max(transaction_ts) AS session_end,
  count(*) AS txn_count, count(DISTINCT merchant_id) AS distinct_merchants,
  sum(amount_usd) AS total_amount, count(DISTINCT merchant_id) >= 2 AS multi_merchant
FROM numbered GROUP BY customer_id, sid HAVING count(*) >= 2""")

AMOUNT_DEVIATION_SQL = with_ctes(CURRENT_TRANSACTIONS_CTE, """
base AS (SELECT * FROM current_txns WHERE customer_id IS NOT NULL AND transaction_ts IS NOT NULL
         AND amount_usd IS NOT NULL),
stats AS (
  SELECT t.transaction_id, t.amount_usd, count(p.amount_usd) AS n_prior,
    avg(CAST(p.amount_usd AS DOUBLE)) AS mean_prior, stddev_samp(CAST(p.amount_usd AS DOUBLE)) AS sd_prior
  FROM base t LEFT JOIN base p ON p.customer_id = t.customer_id AND p.transaction_ts < t.transaction_ts
  GROUP BY t.transaction_id, t.amount_usd)""", select="""
SELECT transaction_id, n_prior, CASE WHEN n_prior > 0 THEN mean_prior END AS mean_prior,
  CASE WHEN n_prior >= 2 THEN sd_prior END AS sd_prior,
  CASE WHEN n_prior >= 2 AND sd_prior <> 0 THEN (CAST(amount_usd AS DOUBLE) - mean_prior) / sd_prior END AS zscore
FROM stats""")

_FEATURES_WITH_COUNTRY = """
fc AS (SELECT f.*, m.country AS merchant_country FROM features f
       LEFT JOIN current_merchants m ON m.merchant_id = f.merchant_id)"""
_CURRENT_WITH_COUNTRY = """
cc AS (SELECT t.*, m.country AS merchant_country FROM current_txns t
       LEFT JOIN current_merchants m ON m.merchant_id = t.merchant_id)"""

CARD_TESTING_SIGNALS_SQL = with_ctes(*BASE, """
e AS (SELECT en.*, m.country AS merchant_country FROM enriched en
      JOIN current_merchants m ON m.merchant_id = en.merchant_id),
s AS (SELECT transaction_id,
  coalesce(amount_usd > 0 AND amount_usd < 10, false) AS micro_amount,
  coalesce(CAST(abs(amount_usd) * 100 AS BIGINT) % 100 IN (99, 49), false) AS testing_cents,
  coalesce(mcc_code IN ('5815', '5816', '5967'), false) AS testing_mcc,
  coalesce(upper(trim(merchant_country)) <> upper(trim(home_country)), false) AS foreign_merchant,
  coalesce(upper(trim(merchant_country)) IN ('CY', 'MT', 'IM', 'GI'), false) AS clustered_country,
  coalesce(NOT card_present, false) AS card_not_present,
  coalesce(is_new_merchant AND chargeback_rate_pct > 1.00, false) AS young_risky_merchant
  FROM e)""", select="""
SELECT *, CAST(micro_amount::INT + testing_cents::INT + testing_mcc::INT + foreign_merchant::INT
  + clustered_country::INT + card_not_present::INT + young_risky_merchant::INT AS INTEGER) AS signal_count
FROM s""")

GEO_ANOMALY_SIGNALS_SQL = with_ctes(*FEATURE_CHAIN, _FEATURES_WITH_COUNTRY, """
s AS (SELECT t.transaction_id,
  coalesce(upper(trim(t.merchant_country)) <> upper(trim(t.home_country)), false) AS foreign_merchant,
  coalesce(upper(trim(t.ip_country)) <> upper(trim(t.home_country))
           AND upper(trim(t.ip_country)) <> upper(trim(t.merchant_country)), false) AS third_country_ip,
  coalesce(t.mcc_code IN ('5944', '5732', '4829'), false) AS favoured_mcc,
  coalesce(t.is_extreme_value AND NOT EXISTS (
    SELECT 1 FROM current_txns o WHERE o.customer_id = t.customer_id
      AND o.transaction_id <> t.transaction_id
      AND o.transaction_ts BETWEEN t.transaction_ts - INTERVAL 60 MINUTE
                               AND t.transaction_ts + INTERVAL 60 MINUTE), false) AS lone_large,
  NOT EXISTS (SELECT 1 FROM fc p WHERE p.customer_id = t.customer_id
      AND p.transaction_ts < t.transaction_ts
      AND upper(trim(p.merchant_country)) <> upper(trim(p.home_country))) AS no_prior_foreign
  FROM fc t)""", select="""
SELECT *, CAST(foreign_merchant::INT + third_country_ip::INT + favoured_mcc::INT + lone_large::INT
  + no_prior_foreign::INT AS INTEGER) AS signal_count FROM s""")

TAKEOVER_SIGNALS_SQL = with_ctes(*FEATURE_CHAIN, """
s AS (SELECT t.transaction_id, t.is_new_device, t.is_off_hours, t.is_extreme_value,
  NOT EXISTS (SELECT 1 FROM current_txns o WHERE o.customer_id = t.customer_id
              AND o.merchant_id = t.merchant_id AND o.transaction_ts < t.transaction_ts) AS first_at_merchant,
  coalesce(t.mcc_code IN ('5944', '5732', '4829'), false) AS favoured_mcc
  FROM features t)""", select="""
SELECT transaction_id, first_at_merchant, favoured_mcc,
  is_new_device AND is_off_hours AND is_extreme_value AND first_at_merchant AS takeover_marker FROM s""")

_TRAVEL_CTE = """
travel AS (SELECT t.transaction_id,
  EXISTS (SELECT 1 FROM cc e JOIN flight_bookings b ON b.transaction_id = e.transaction_id
    WHERE e.customer_id = t.customer_id AND e.authorization_status = 'APPROVED'
      AND e.transaction_ts < t.transaction_ts AND e.transaction_ts >= t.transaction_ts - INTERVAL 14 DAY
      AND (TRY_CAST(e.mcc_code AS INTEGER) BETWEEN 3000 AND 3299 OR TRY_CAST(e.mcc_code AS INTEGER) = 4511)
      AND upper(trim(b.destination_country)) = upper(trim(t.merchant_country))) AS airline_match,
  EXISTS (SELECT 1 FROM cc e WHERE e.customer_id = t.customer_id AND e.authorization_status = 'APPROVED'
      AND e.transaction_ts < t.transaction_ts AND e.transaction_ts >= t.transaction_ts - INTERVAL 14 DAY
      AND (TRY_CAST(e.mcc_code AS INTEGER) BETWEEN 3501 AND 3999 OR TRY_CAST(e.mcc_code AS INTEGER) = 7011)
      AND upper(trim(e.merchant_country)) = upper(trim(t.merchant_country))) AS hotel_match,
  EXISTS (SELECT 1 FROM cc e WHERE e.customer_id = t.customer_id AND e.authorization_status = 'APPROVED'
      AND e.transaction_ts < t.transaction_ts AND e.transaction_ts >= t.transaction_ts - INTERVAL 72 HOUR
      AND TRY_CAST(e.mcc_code AS INTEGER) = 4121
      AND upper(trim(e.merchant_country)) = upper(trim(t.merchant_country))) AS ride_match
  FROM fc t)"""

TRAVEL_EVIDENCE_SQL = with_ctes(*FEATURE_CHAIN, _FEATURES_WITH_COUNTRY, _CURRENT_WITH_COUNTRY, _TRAVEL_CTE,
                                select="""
SELECT transaction_id, airline_match, hotel_match, ride_match,
  airline_match OR hotel_match OR ride_match AS has_travel_signal FROM travel""")

_EVENTS_CTE = """
ev AS (SELECT DISTINCT * FROM account_events WHERE event_ts IS NOT NULL AND customer_id IS NOT NULL)"""
_PROXIMITY_CTE = """
prox AS (SELECT t.transaction_id,
  EXISTS (SELECT 1 FROM ev e WHERE e.customer_id = t.customer_id
    AND e.event_type IN ('PASSWORD_RESET', 'EMAIL_CHANGE', 'PHONE_CHANGE', 'DEVICE_ENROLLED', 'SIM_SWAP_NOTICE')
    AND e.event_ts BETWEEN t.transaction_ts - INTERVAL 24 HOUR AND t.transaction_ts) AS credential_change_24h,
  EXISTS (SELECT 1 FROM ev e WHERE e.customer_id = t.customer_id AND e.event_type = 'INBOUND_TRANSFER'
    AND e.event_ts BETWEEN t.transaction_ts - INTERVAL 48 HOUR AND t.transaction_ts) AS inbound_funds_48h,
  EXISTS (SELECT 1 FROM ev e WHERE e.customer_id = t.customer_id AND e.event_type = 'DEVICE_ENROLLED'
    AND e.confirmed AND e.device_id = t.device_id
    AND e.event_ts BETWEEN t.transaction_ts - INTERVAL 7 DAY AND t.transaction_ts) AS enrolled_device_7d,
  (SELECT max(e.event_ts) FROM ev e WHERE e.customer_id = t.customer_id
    AND e.event_type IN ('PASSWORD_RESET', 'EMAIL_CHANGE', 'PHONE_CHANGE', 'DEVICE_ENROLLED', 'SIM_SWAP_NOTICE')
    AND e.event_ts BETWEEN t.transaction_ts - INTERVAL 24 HOUR AND t.transaction_ts) AS last_credential_change_ts
  FROM features t)"""

ACCOUNT_EVENT_PROXIMITY_SQL = with_ctes(*FEATURE_CHAIN, _EVENTS_CTE, _PROXIMITY_CTE,
                                        select="SELECT * FROM prox")

CRYPTO_SCAM_SCORE_SQL = with_ctes(*FEATURE_CHAIN, _EVENTS_CTE, _PROXIMITY_CTE, """
crypto AS (SELECT * FROM current_txns WHERE mcc_code IN ('6051', '4829')),
s AS (SELECT t.transaction_id,
  NOT EXISTS (SELECT 1 FROM crypto c WHERE c.customer_id = t.customer_id
              AND c.transaction_ts < t.transaction_ts) AS first_crypto,
  t.is_round_amount AS round_amount,
  coalesce((date_diff('year', ch.date_of_birth, CAST(t.transaction_ts AS DATE))
     - CASE WHEN strftime(CAST(t.transaction_ts AS DATE), '%m%d') < strftime(ch.date_of_birth, '%m%d')
            THEN 1 ELSE 0 END) NOT BETWEEN 25 AND 45, false) AS atypical_age,
  p.inbound_funds_48h AS recent_funding,
  coalesce((SELECT count(DISTINCT CAST(c.transaction_ts AS DATE)) FROM crypto c
            WHERE c.customer_id = t.customer_id AND c.transaction_ts >= t.transaction_ts - INTERVAL 7 DAY
              AND c.transaction_ts < t.transaction_ts
              AND CAST(c.transaction_ts AS DATE) < CAST(t.transaction_ts AS DATE)) >= 2, false) AS repeated_days,
  EXISTS (SELECT 1 FROM crypto c WHERE c.customer_id = t.customer_id AND c.amount_usd = t.amount_usd
          AND c.authorization_status = 'DECLINED' AND c.transaction_ts < t.transaction_ts
          AND c.transaction_ts >= t.transaction_ts - INTERVAL 48 HOUR) AS prior_decline
  FROM features t LEFT JOIN current_cardholders ch ON ch.customer_id = t.customer_id
  JOIN prox p ON p.transaction_id = t.transaction_id
  WHERE t.is_crypto_txn)""", select="""
SELECT transaction_id, first_crypto, round_amount, atypical_age, recent_funding,
  CAST(first_crypto::INT + round_amount::INT + atypical_age::INT + recent_funding::INT AS INTEGER) AS scam_score,
  first_crypto::INT + round_amount::INT + atypical_age::INT + recent_funding::INT >= 3 AS probable_victim,
  repeated_days, prior_decline FROM s""")

SCAM_FLAG_FOLLOWUPS_SQL = with_ctes(*DECISION_CHAIN, """
flags AS (SELECT customer_id, transaction_id AS flag_id, transaction_ts AS flag_ts FROM decided
          WHERE pattern_matched = 'P-004'),
pairs AS (SELECT c.transaction_id, c.customer_id, c.transaction_ts, f.flag_id, f.flag_ts,
  row_number() OVER (PARTITION BY c.transaction_id ORDER BY f.flag_ts DESC, f.flag_id DESC) AS rn
  FROM current_txns c JOIN flags f ON f.customer_id = c.customer_id
   AND c.transaction_ts > f.flag_ts AND c.transaction_ts <= f.flag_ts + INTERVAL 90 DAY
  WHERE c.mcc_code IN ('6051', '4829'))""", select="""
SELECT transaction_id, customer_id, flag_id AS flag_transaction_id,
  CAST(date_diff('day', CAST(flag_ts AS DATE), CAST(transaction_ts AS DATE)) AS INTEGER) AS days_since_flag
FROM pairs WHERE rn = 1""")

_IPV4 = r"'^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$'"


def _ip_long(col: str) -> str:
    parts = [f"TRY_CAST(regexp_extract(trim({col}), {_IPV4}, {i}) AS BIGINT)" for i in range(1, 5)]
    valid = " AND ".join(f"{p} <= 255" for p in parts)
    return (f"CASE WHEN regexp_matches(trim({col}), {_IPV4}) AND {valid} THEN "
            f"{parts[0]} * 16777216 + {parts[1]} * 65536 + {parts[2]} * 256 + {parts[3]} END")


_WATCH_CTE = """
ranges AS (SELECT range_kind, """ + _ip_long("first_ip") + """ AS lo, """ + _ip_long("last_ip") + """ AS hi,
           CAST(listed_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS listed,
           CAST(delisted_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS delisted FROM ip_ranges),
tip AS (SELECT transaction_id, transaction_ts, """ + _ip_long("ip_address") + """ AS ip FROM current_txns),
proxy AS (SELECT t.transaction_id, min(r.range_kind) AS proxy_kind FROM tip t LEFT JOIN ranges r
          ON t.ip BETWEEN r.lo AND r.hi AND r.listed <= t.transaction_ts
         AND (r.delisted IS NULL OR r.delisted > t.transaction_ts)
          GROUP BY t.transaction_id),
comp_use AS (SELECT DISTINCT t.customer_id, t.transaction_ts FROM current_txns t
          JOIN compromised_merchants c ON c.merchant_id = t.merchant_id
           AND c.compromised_from <= t.transaction_ts
           AND (c.compromised_to IS NULL OR c.compromised_to >= t.transaction_ts)),
watch AS (SELECT t.transaction_id, p.proxy_kind IS NOT NULL AS proxy_ip, p.proxy_kind,
  EXISTS (SELECT 1 FROM comp_use u WHERE u.customer_id = t.customer_id
          AND u.transaction_ts BETWEEN t.transaction_ts - INTERVAL 90 DAY AND t.transaction_ts)
    AS compromised_use_90d
  FROM current_txns t JOIN proxy p ON p.transaction_id = t.transaction_id)"""

WATCHLIST_FLAGS_SQL = with_ctes(CURRENT_TRANSACTIONS_CTE, _WATCH_CTE, select="SELECT * FROM watch")

_SUPPRESSION_CTE = """
supp AS (SELECT t.transaction_id, t.risk_score,
  coalesce(upper(trim(t.customer_tier)) IN ('GOLD', 'PLATINUM'), false)
    AND (SELECT count(*) FROM fc p WHERE p.customer_id = t.customer_id
         AND p.transaction_ts < t.transaction_ts AND p.transaction_ts >= t.transaction_ts - INTERVAL 365 DAY
         AND upper(trim(p.merchant_country)) <> upper(trim(p.home_country))) >= 3 AS established,
  tr.airline_match OR tr.hotel_match OR tr.ride_match AS travel,
  coalesce(t.device_id IS NOT NULL AND (SELECT min(o.transaction_ts) FROM current_txns o
      WHERE o.customer_id = t.customer_id AND o.device_id = t.device_id)
      <= t.transaction_ts - INTERVAL 30 DAY, false) AS device_continuity,
  NOT coalesce(w.proxy_ip, false) AS no_proxy,
  t.geo_mismatch_flag
  FROM fc t JOIN travel tr ON tr.transaction_id = t.transaction_id
  JOIN watch w ON w.transaction_id = t.transaction_id)"""

TRAVELER_SUPPRESSION_SQL = with_ctes(*FEATURE_CHAIN, _FEATURES_WITH_COUNTRY, _CURRENT_WITH_COUNTRY,
                                     _TRAVEL_CTE, _WATCH_CTE, _SUPPRESSION_CTE, select="""
SELECT transaction_id, established, travel, device_continuity, no_proxy,
  CAST(established::INT + travel::INT + device_continuity::INT + no_proxy::INT AS INTEGER) AS criteria_met,
  CASE established::INT + travel::INT + device_continuity::INT + no_proxy::INT
       WHEN 4 THEN 'SUPPRESS' WHEN 3 THEN 'REDUCE' ELSE 'NONE' END AS outcome,
  CAST(CASE WHEN established::INT + travel::INT + device_continuity::INT + no_proxy::INT = 3
       THEN CASE WHEN risk_score IS NOT NULL THEN greatest(risk_score - 30, 0) END ELSE risk_score END AS INTEGER) AS adjusted_score
FROM supp WHERE geo_mismatch_flag""")

TRIAGE_WITH_SUPPRESSION_SQL = with_ctes(*QUEUE_CHAIN, _FEATURES_WITH_COUNTRY, _CURRENT_WITH_COUNTRY,
                                        _TRAVEL_CTE, _WATCH_CTE, _SUPPRESSION_CTE, """
qs AS (SELECT q.*, coalesce(s.geo_mismatch_flag AND s.established, false) AS th,
              coalesce(s.geo_mismatch_flag AND s.travel, false) AS rt
       FROM queue q LEFT JOIN supp s ON s.transaction_id = q.transaction_id)""", select="""
SELECT transaction_id, customer_id,
  CASE WHEN is_new_device AND is_off_hours AND is_extreme_value THEN 'P-003'
       WHEN geo_mismatch_flag AND is_extreme_value AND is_new_device THEN 'P-002'
       WHEN txn_count_15m >= 3 AND round(amount_usd, 0) < 10 AND is_new_device THEN 'P-001'
       WHEN is_crypto_txn AND is_round_amount THEN 'P-004'
       WHEN geo_mismatch_flag AND NOT is_new_device AND NOT is_off_hours AND th AND rt THEN 'P-005'
       ELSE 'NONE' END AS pattern_matched,
  CASE WHEN is_new_device AND is_off_hours AND is_extreme_value THEN 'AUTO_BLOCK'
       WHEN geo_mismatch_flag AND is_extreme_value AND is_new_device THEN 'AUTO_BLOCK'
       WHEN txn_count_15m >= 3 AND round(amount_usd, 0) < 10 AND is_new_device THEN 'AUTO_BLOCK'
       WHEN is_crypto_txn AND is_round_amount THEN 'ESCALATE'
       WHEN geo_mismatch_flag AND NOT is_new_device AND NOT is_off_hours AND th AND rt THEN 'DISMISS'
       ELSE 'ESCALATE' END AS decision,
  CAST(CASE WHEN is_new_device AND is_off_hours AND is_extreme_value THEN 95
       WHEN geo_mismatch_flag AND is_extreme_value AND is_new_device THEN CASE WHEN is_off_hours THEN 93 ELSE 90 END
       WHEN txn_count_15m >= 3 AND round(amount_usd, 0) < 10 AND is_new_device THEN 92
       WHEN is_crypto_txn AND is_round_amount THEN 80
       WHEN geo_mismatch_flag AND NOT is_new_device AND NOT is_off_hours AND th AND rt THEN 85
       ELSE 60 END AS INTEGER) AS confidence
FROM qs""")

CUSTOMER_HISTORY_30D_SQL = with_ctes(*QUEUE_CHAIN, select="""
SELECT q.transaction_id, count(h.transaction_id) AS prior_count, sum(h.amount_usd) AS prior_total,
  CAST(round(CAST(sum(h.amount_usd) AS DECIMAL(38,2)) / count(h.amount_usd), 6) AS DECIMAL(18,6)) AS prior_mean,
  max(h.amount_usd) AS prior_max, count(DISTINCT h.merchant_id) AS distinct_merchants,
  count(DISTINCT h.device_id) AS distinct_devices, count(DISTINCT h.ip_country) AS distinct_ip_countries,
  count(*) FILTER (WHERE h.authorization_status = 'DECLINED') AS declined_count
FROM queue q LEFT JOIN current_txns h ON h.customer_id = q.customer_id
  AND h.transaction_ts >= q.transaction_ts - INTERVAL 30 DAY AND h.transaction_ts < q.transaction_ts
GROUP BY q.transaction_id""")

MERCHANT_REVIEW_CANDIDATES_SQL = with_ctes(*QUEUE_CHAIN, select="""
SELECT q.merchant_id, count(*) AS queued_count, coalesce(bool_or(f.is_new_merchant), false) AS is_young,
  true AS never_analysed
FROM queue q JOIN features f ON f.transaction_id = q.transaction_id GROUP BY q.merchant_id""")

SIMILAR_CASES_SQL = with_ctes(*DECISION_CHAIN, """
pairs AS (SELECT d.transaction_id, c.case_id,
  CAST(abs(c.total_loss_usd - d.amount_usd) AS DECIMAL(15,2)) AS loss_gap,
  CAST(trunc(date_diff('microsecond', c.first_fraud_txn_ts, c.detected_at_ts) / 60000000.0) AS BIGINT)
    AS detection_delay_minutes
  FROM decided d JOIN fraud_cases c ON upper(trim(c.fraud_type)) = CASE d.pattern_matched
    WHEN 'P-001' THEN 'CARD_TESTING' WHEN 'P-002' THEN 'GEOGRAPHIC_ANOMALY'
    WHEN 'P-003' THEN 'ACCOUNT_TAKEOVER' WHEN 'P-004' THEN 'CRYPTO_RAMP_FRAUD' END
  WHERE c.total_loss_usd IS NOT NULL AND d.amount_usd IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loss_gap, case_id) AS rank_no
  FROM pairs)""", select="""
SELECT transaction_id, CAST(rank_no AS INTEGER) AS rank_no, case_id, loss_gap, detection_delay_minutes
FROM ranked WHERE rank_no <= 3""")

PLAYBOOK_SEARCH_SQL = """
WITH q(query_id, text) AS (VALUES ('q1', 'micro charges new device'),
  ('q2', 'foreign jewelry single large charge'), ('q3', 'night password reset new device'),
  ('q4', 'round amount exchange inbound funds'), ('q5', 'frequent traveler hotel airline')),
doc_terms AS (SELECT doc_id, unnest(regexp_extract_all(lower(concat_ws(' ', title, body)),
                                                      '[\\p{L}\\p{Nd}]+')) AS term FROM playbooks),
tf AS (SELECT doc_id, term, count(*) AS tf FROM doc_terms GROUP BY doc_id, term),
n AS (SELECT count(DISTINCT doc_id) AS n FROM playbooks),
idf AS (SELECT term, ln((SELECT n FROM n) / count(*)) AS idf FROM tf GROUP BY term),
qt AS (SELECT DISTINCT query_id, unnest(regexp_extract_all(lower(text), '[\\p{L}\\p{Nd}]+')) AS term FROM q),
scores AS (SELECT qt.query_id, tf.doc_id, sum(tf.tf * idf.idf) AS score FROM qt
           JOIN tf ON tf.term = qt.term JOIN idf ON idf.term = qt.term GROUP BY qt.query_id, tf.doc_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS rank_no
           FROM scores WHERE score > 0)
SELECT query_id, CAST(rank_no AS INTEGER) AS rank_no, doc_id, score FROM ranked WHERE rank_no <= 3"""
