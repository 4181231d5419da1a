"""Reference SQL (DuckDB dialect) stating what the jobs in ``jobs.py`` return.

Each constant is a standalone query over views named after the tables
(``customer_snapshots``, ``transaction_history``, ...). They restate the
rules row by row, independently of the Spark plans, and serve as the
expected results in tests. Times are UTC; a report date of 2025-07-01 and a
run time of 2025-07-10 12:00:00 are assumed, as in ``jobs.DELIVERY_RUN``.
"""

from ledgerview.schemas import PROFILE_COLUMNS

REPORT_DATE = "DATE '2025-07-01'"
RUN_TS = "TIMESTAMP '2025-07-10 12:00:00'"
RUN_DATE = "DATE '2025-07-10'"
WINDOW_START = "DATE '2025-04-02'"


def _title(x: str) -> str:
    """Trim spaces, capitalise each space-separated word (first char upper, rest lower)."""
    return (
        f"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"string_split(trim({x}, ' '), ' '), lambda w: upper(substring(w, 1, 1)) || lower(substring(w, 2))), ' ') END"
    )


def _email(x: str) -> str:
    e = f"lower(trim({x}, ' '))"
    return f"CASE WHEN regexp_full_match({e}, '[a-z0-9._%+-]+@[a-z0-9.-]+\\.[a-z]{{2,}}') THEN {e} END"


def _mobile(x: str) -> str:
    d = f"regexp_replace({x}, '[^0-9]', '', 'g')"
    return (
        f"CASE WHEN length({d}) = 11 AND starts_with({d}, '09') THEN '+63' || substring({d}, 2, 10) "
        f"WHEN length({d}) = 12 AND starts_with({d}, '639') THEN '+' || {d} END"
    )


def _phone_missing(x: str) -> str:
    return f"({x} IS NULL OR trim({x}, ' ') = '')"


def _gender(x: str) -> str:
    g = f"upper(trim({x}, ' '))"
    return f"CASE WHEN {g} IN ('M', 'MALE') THEN 'Male' WHEN {g} IN ('F', 'FEMALE') THEN 'Female' ELSE 'Unknown' END"


def _utc(x: str) -> str:
    return f"({x} AT TIME ZONE 'UTC')"


def _latest(table: str, key: str, rest: list[str]) -> str:
    order = ", ".join(["_ingested_at DESC"] + [f'"{c}" DESC NULLS LAST' for c in rest])
    return f"SELECT * FROM {table} WHERE {key} IS NOT NULL QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1"


_CUSTOMERS_LATEST = _latest(
    "customer_snapshots", "customer_id",
    ["first_name", "last_name", "email", "mobile", "gender", "date_of_birth", "signup_date", "snapshot_date"],
)

CURRENT_CUSTOMERS_SQL = f"""
WITH l AS ({_CUSTOMERS_LATEST})
SELECT customer_id,
       {_title('first_name')} AS first_name,
       {_title('last_name')} AS last_name,
       concat_ws(' ', {_title('first_name')}, {_title('last_name')}) AS full_name,
       {_email('email')} AS email,
       {_mobile('mobile')} AS mobile_e164,
       {_gender('gender')} AS gender,
       date_of_birth, signup_date,
       {_utc('_ingested_at')} AS updated_at,
       ({_email('email')}) IS NULL AS is_email_invalid,
       {_phone_missing('mobile')} AS missing_phone_number_flag
FROM l
"""

CURRENT_ENROLLMENTS_SQL = f"""
WITH l AS ({_latest('enrollment_history', 'product_id', ['customer_id', 'product_type', 'enrollment_date', 'limit'])})
SELECT product_id, customer_id, {_title('product_type')} AS product_type, enrollment_date,
       "limit" AS credit_limit, {_utc('_ingested_at')} AS updated_at
FROM l
"""

CURRENT_INTERACTIONS_SQL = f"""
WITH l AS ({_latest('interaction_history', 'interaction_id', ['customer_id', 'interaction_type', 'interaction_date'])})
SELECT interaction_id, customer_id, {_title('interaction_type')} AS interaction_type, interaction_date,
       {_utc('_ingested_at')} AS updated_at, interaction_date > {RUN_DATE} AS is_interaction_in_future
FROM l
"""

CURRENT_TRANSACTIONS_SQL = f"""
WITH l AS ({_latest('transaction_history', 'transaction_id', ['product_id', 'customer_id', 'transaction_amount', 'closing_balance', 'transaction_ts'])})
SELECT transaction_id, product_id, customer_id, transaction_amount, closing_balance,
       {_utc('transaction_ts')} AS transaction_ts,
       CAST({_utc('transaction_ts')} AS DATE) AS transaction_date,
       CASE WHEN transaction_amount >= 0 THEN 'Credit' ELSE 'Debit' END AS transaction_direction,
       abs(transaction_amount) AS transaction_abs_amount,
       {_utc('_ingested_at')} AS updated_at,
       {_utc('transaction_ts')} > {RUN_TS} AS is_transaction_in_future
FROM l
"""

NON_FUTURE_TRANSACTIONS_SQL = f"""
SELECT * FROM ({CURRENT_TRANSACTIONS_SQL}) WHERE NOT is_transaction_in_future
"""

CLEAN_CUSTOMER_NAMES_SQL = f"""
SELECT customer_id, snapshot_date, {_title('first_name')} AS first_name, {_title('last_name')} AS last_name,
       concat_ws(' ', {_title('first_name')}, {_title('last_name')}) AS full_name
FROM customer_snapshots
"""

CLEAN_CUSTOMER_EMAILS_SQL = f"""
SELECT customer_id, snapshot_date, {_email('email')} AS email, ({_email('email')}) IS NULL AS is_email_invalid
FROM customer_snapshots
"""

CLEAN_CUSTOMER_PHONES_SQL = f"""
SELECT customer_id, snapshot_date, {_mobile('mobile')} AS mobile_e164,
       {_phone_missing('mobile')} AS missing_phone_number_flag
FROM customer_snapshots
"""

CLEAN_CUSTOMER_GENDER_SQL = f"""
SELECT customer_id, snapshot_date, {_gender('gender')} AS gender FROM customer_snapshots
"""

PRODUCT_HOLDINGS_SQL = f"""
WITH e AS ({CURRENT_ENROLLMENTS_SQL}), a AS (
  SELECT customer_id,
         CAST(count(*) AS BIGINT) AS total_products,
         CAST(count(*) FILTER (WHERE product_type = 'Savings') AS BIGINT) AS savings_products,
         CAST(count(*) FILTER (WHERE product_type = 'Credit Card') AS BIGINT) AS credit_card_products,
         sum(CASE WHEN product_type = 'Credit Card' THEN credit_limit ELSE 0.0 END) AS total_credit_limit,
         max(CASE WHEN product_type = 'Credit Card' THEN credit_limit END) AS max_credit_limit,
         min(enrollment_date) AS first_enrollment_date,
         max(enrollment_date) AS last_enrollment_date,
         list_sort(coalesce(list(DISTINCT product_type) FILTER (WHERE product_type IS NOT NULL), [])) AS product_types_held
  FROM e WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT *, savings_products > 0 AS has_savings, credit_card_products > 0 AS has_credit_card,
       savings_products > 0 AND credit_card_products > 0 AS is_multi_product
FROM a
"""

_NF_TXN = f"SELECT * FROM ({CURRENT_TRANSACTIONS_SQL}) WHERE NOT is_transaction_in_future AND customer_id IS NOT NULL"
_NF_IX = f"SELECT * FROM ({CURRENT_INTERACTIONS_SQL}) WHERE NOT is_interaction_in_future AND customer_id IS NOT NULL"

_FLOWS = """
         CAST(count(*) AS BIGINT) AS total_transactions,
         CAST(count(*) FILTER (WHERE transaction_direction = 'Credit') AS BIGINT) AS credit_transactions,
         CAST(count(*) FILTER (WHERE transaction_direction = 'Debit') AS BIGINT) AS debit_transactions,
         sum(transaction_abs_amount) AS total_transaction_value,
         sum(CASE WHEN transaction_direction = 'Credit' THEN transaction_amount ELSE 0.0 END) AS total_inflow,
         sum(CASE WHEN transaction_direction = 'Debit' THEN transaction_abs_amount ELSE 0.0 END) AS total_outflow,
         avg(transaction_abs_amount) AS avg_transaction_value,
         max(transaction_abs_amount) AS max_transaction_value"""

_RECENCY = f"""
         min(transaction_date) AS first_transaction_date,
         max(transaction_date) AS last_transaction_date,
         CAST(date_diff('day', max(transaction_date), {REPORT_DATE}) AS INTEGER) AS days_since_last_transaction,
         CAST(count(*) FILTER (WHERE transaction_date >= {WINDOW_START}) AS BIGINT) AS txns_last_90d,
         sum(CASE WHEN transaction_date >= {WINDOW_START} THEN transaction_abs_amount ELSE 0.0 END) AS txn_value_last_90d"""

_BALANCE = """
         avg(closing_balance) AS avg_balance, min(closing_balance) AS min_balance, max(closing_balance) AS max_balance"""

_LATEST_BALANCE = "arg_max_null(closing_balance, (transaction_ts, transaction_id)) AS current_balance"

TRANSACTION_FLOWS_SQL = f"SELECT customer_id, {_FLOWS} FROM ({_NF_TXN}) GROUP BY customer_id"
TRANSACTION_RECENCY_SQL = f"SELECT customer_id, {_RECENCY} FROM ({_NF_TXN}) GROUP BY customer_id"
BALANCE_STATS_SQL = f"SELECT customer_id, {_BALANCE} FROM ({_NF_TXN}) GROUP BY customer_id"
LATEST_BALANCE_SQL = f"SELECT customer_id, {_LATEST_BALANCE} FROM ({_NF_TXN}) GROUP BY customer_id"

INTERACTION_ROLLUP_SQL = f"""
SELECT customer_id,
       CAST(count(*) AS BIGINT) AS total_interactions,
       CAST(count(*) FILTER (WHERE interaction_type = 'Email') AS BIGINT) AS email_interactions,
       CAST(count(*) FILTER (WHERE interaction_type = 'Chat') AS BIGINT) AS chat_interactions,
       CAST(count(*) FILTER (WHERE interaction_type = 'Call') AS BIGINT) AS call_interactions,
       min(interaction_date) AS first_interaction_date,
       max(interaction_date) AS last_interaction_date,
       CAST(date_diff('day', max(interaction_date), {REPORT_DATE}) AS INTEGER) AS days_since_last_interaction,
       CAST(count(*) FILTER (WHERE interaction_date >= {WINDOW_START}) AS BIGINT) AS interactions_last_90d
FROM ({_NF_IX}) GROUP BY customer_id
"""

CUSTOMER_ROLLUP_JOIN_SQL = f"""
WITH c AS ({CURRENT_CUSTOMERS_SQL}), p AS ({PRODUCT_HOLDINGS_SQL}),
t AS (SELECT customer_id, {_FLOWS}, {_RECENCY}, {_LATEST_BALANCE}, {_BALANCE} FROM ({_NF_TXN}) GROUP BY customer_id),
i AS ({INTERACTION_ROLLUP_SQL})
SELECT c.customer_id, c.first_name, c.last_name, c.full_name, c.email, c.mobile_e164 AS mobile, c.gender,
       c.date_of_birth, c.signup_date,
       coalesce(p.total_products, 0) AS total_products,
       coalesce(p.savings_products, 0) AS savings_products,
       coalesce(p.credit_card_products, 0) AS credit_card_products,
       coalesce(p.total_credit_limit, 0.0) AS total_credit_limit,
       coalesce(p.max_credit_limit, 0.0) AS max_credit_limit,
       p.product_types_held,
       coalesce(p.has_savings, false) AS has_savings,
       coalesce(p.has_credit_card, false) AS has_credit_card,
       coalesce(p.is_multi_product, false) AS is_multi_product,
       p.first_enrollment_date, p.last_enrollment_date,
       coalesce(t.total_transactions, 0) AS total_transactions,
       coalesce(t.credit_transactions, 0) AS credit_transactions,
       coalesce(t.debit_transactions, 0) AS debit_transactions,
       coalesce(t.total_transaction_value, 0.0) AS total_transaction_value,
       coalesce(t.total_inflow, 0.0) AS total_inflow,
       coalesce(t.total_outflow, 0.0) AS total_outflow,
       t.avg_transaction_value, t.max_transaction_value, t.first_transaction_date, t.last_transaction_date,
       t.days_since_last_transaction,
       coalesce(t.txns_last_90d, 0) AS txns_last_90d,
       coalesce(t.txn_value_last_90d, 0.0) AS txn_value_last_90d,
       t.current_balance, t.avg_balance, t.min_balance, t.max_balance,
       coalesce(i.total_interactions, 0) AS total_interactions,
       coalesce(i.email_interactions, 0) AS email_interactions,
       coalesce(i.chat_interactions, 0) AS chat_interactions,
       coalesce(i.call_interactions, 0) AS call_interactions,
       i.first_interaction_date, i.last_interaction_date, i.days_since_last_interaction,
       coalesce(i.interactions_last_90d, 0) AS interactions_last_90d,
       c.is_email_invalid, c.missing_phone_number_flag
FROM c LEFT JOIN p USING (customer_id) LEFT JOIN t USING (customer_id) LEFT JOIN i USING (customer_id)
"""

_MONTHS = (
    f"((year({REPORT_DATE}) * 12 + month({REPORT_DATE})) - (year(date_of_birth) * 12 + month(date_of_birth)) "
    f"+ CASE WHEN day({REPORT_DATE}) = day(date_of_birth) OR ({REPORT_DATE} = last_day({REPORT_DATE}) "
    f"AND date_of_birth = last_day(date_of_birth)) THEN 0 "
    f"ELSE (day({REPORT_DATE}) - day(date_of_birth)) / 31.0 END)"
)
_AGE = f"CAST(floor({_MONTHS} / 12) AS INTEGER)"


def _age_band(a: str) -> str:
    return (
        f"CASE WHEN {a} IS NULL THEN 'Unknown' WHEN {a} < 18 THEN 'Under 18' WHEN {a} <= 25 THEN '18-25' "
        f"WHEN {a} <= 35 THEN '26-35' WHEN {a} <= 50 THEN '36-50' WHEN {a} <= 65 THEN '51-65' ELSE '65+' END"
    )


AGE_BANDS_SQL = f"""
WITH c AS ({CURRENT_CUSTOMERS_SQL}), a AS (SELECT customer_id, {_AGE} AS age_years FROM c)
SELECT customer_id, age_years, {_age_band('age_years')} AS age_band FROM a
"""

CUSTOMER_TENURE_SQL = f"""
WITH c AS ({CURRENT_CUSTOMERS_SQL})
SELECT customer_id, {REPORT_DATE} AS report_date,
       CAST(date_diff('day', signup_date, {REPORT_DATE}) AS INTEGER) AS tenure_days,
       CAST(round(CAST(date_diff('day', signup_date, {REPORT_DATE}) AS DECIMAL(18, 6)) / 365.25, 2) AS DECIMAL(6, 2)) AS tenure_years
FROM c
"""

_PROFILE_BASE = f"""
WITH j AS ({CUSTOMER_ROLLUP_JOIN_SQL}),
d AS (
  SELECT *, {REPORT_DATE} AS report_date, {_AGE} AS age_years,
         CAST(date_diff('day', signup_date, {REPORT_DATE}) AS INTEGER) AS tenure_days,
         CAST(round(CAST(date_diff('day', signup_date, {REPORT_DATE}) AS DECIMAL(18, 6)) / 365.25, 2) AS DECIMAL(6, 2)) AS tenure_years,
         least(coalesce(days_since_last_transaction, 99999), coalesce(days_since_last_interaction, 99999)) AS days_since_last_activity,
         greatest(coalesce(last_transaction_date, DATE '1900-01-01'), coalesce(last_interaction_date, DATE '1900-01-01')) AS last_activity_date,
         CASE WHEN total_credit_limit > 0 AND round(total_outflow / total_credit_limit, 4) < 1000000
               AND customer_id NOT IN (SELECT customer_id FROM ({TRANSACTION_FLOWS_SQL}) WHERE total_outflow IS NULL)
              THEN CAST(round(CAST(CAST(total_outflow / total_credit_limit AS VARCHAR) AS DECIMAL(38, 10)), 4) AS DECIMAL(10, 4)) END
           AS credit_utilisation_ratio
  FROM j),
e AS (
  SELECT *, {_age_band('age_years')} AS age_band, days_since_last_activity <= 90 AS is_active_customer,
         CASE WHEN days_since_last_activity <= 90 THEN 'Active' WHEN days_since_last_activity <= 180 THEN 'At Risk'
              WHEN days_since_last_activity <= 365 THEN 'Hibernate' ELSE 'Churned' END AS lifecycle_stage
  FROM d),
base AS (
  SELECT *,
         CASE WHEN NOT is_active_customer THEN lifecycle_stage
              WHEN total_transaction_value >= 100000 THEN 'Private Customer'
              WHEN total_transaction_value >= 50000 THEN 'Priority Customer'
              WHEN has_credit_card THEN 'Mainstream Credit'
              WHEN has_savings THEN 'Mainstream Saver'
              WHEN total_products = 0 THEN 'Prospect'
              ELSE 'Other' END AS customer_segment
  FROM e)
"""

_RFM = """
SELECT customer_id,
       CAST(ntile(5) OVER (ORDER BY is_active_customer, CASE WHEN is_active_customer THEN days_since_last_activity END DESC NULLS FIRST, customer_id) AS INTEGER) AS recency_score,
       CAST(ntile(5) OVER (ORDER BY total_transactions NULLS FIRST, customer_id) AS INTEGER) AS frequency_score,
       CAST(ntile(5) OVER (ORDER BY total_transaction_value NULLS FIRST, customer_id) AS INTEGER) AS monetary_score
FROM base
"""

RFM_SCORES_SQL = _PROFILE_BASE + f"""
, s AS ({_RFM})
SELECT customer_id, recency_score, frequency_score, monetary_score,
       recency_score + frequency_score + monetary_score AS rfm_total_score FROM s
"""

LAST_ACTIVITY_SQL = _PROFILE_BASE + "SELECT customer_id, days_since_last_activity, last_activity_date FROM base"
LIFECYCLE_STAGE_SQL = _PROFILE_BASE + "SELECT customer_id, is_active_customer, lifecycle_stage FROM base"
CREDIT_UTILISATION_SQL = _PROFILE_BASE + "SELECT customer_id, credit_utilisation_ratio FROM base"
CUSTOMER_SEGMENT_SQL = _PROFILE_BASE + "SELECT customer_id, customer_segment FROM base"
LIFECYCLE_STAGE_COUNTS_SQL = _PROFILE_BASE + (
    "SELECT lifecycle_stage, CAST(count(*) AS BIGINT) AS customers FROM base GROUP BY lifecycle_stage"
)

PROFILE_SQL = _PROFILE_BASE + f"""
, s AS ({_RFM}),
profile AS (
  SELECT base.*, s.recency_score, s.frequency_score, s.monetary_score,
         s.recency_score + s.frequency_score + s.monetary_score AS rfm_total_score,
         {RUN_TS} AS _loaded_at
  FROM base JOIN s USING (customer_id))
"""


def _round_half_up(x: str, places: int) -> str:
    """Round a double half up on its shortest decimal form, as Spark's round does."""
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 12)), {places}) AS DOUBLE)"


SEGMENT_OVERVIEW_SQL = PROFILE_SQL + f"""
, agg AS (
  SELECT customer_segment, CAST(count(*) AS BIGINT) AS customers,
         avg(tenure_years) AS t, avg(total_transaction_value) AS v, avg(total_credit_limit) AS l,
         avg(rfm_total_score) AS r,
         CAST(count(*) FILTER (WHERE has_credit_card) AS BIGINT) AS customers_with_cc,
         CAST(count(*) FILTER (WHERE has_savings) AS BIGINT) AS customers_with_savings
  FROM profile GROUP BY customer_segment)
SELECT customer_segment, customers,
       {_round_half_up('100.0 * customers / sum(customers) OVER ()', 2)} AS pct_of_book,
       CAST(round(CAST(t AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_tenure_years,
       {_round_half_up('v', 2)} AS avg_txn_value,
       {_round_half_up('l', 2)} AS avg_credit_limit,
       {_round_half_up('r', 2)} AS avg_rfm,
       customers_with_cc, customers_with_savings
FROM agg
"""

CHANNEL_PREFERENCE_SQL = PROFILE_SQL + f"""
, agg AS (
  SELECT customer_segment, CAST(sum(email_interactions) AS BIGINT) AS email_total,
         CAST(sum(chat_interactions) AS BIGINT) AS chat_total, CAST(sum(call_interactions) AS BIGINT) AS call_total
  FROM profile GROUP BY customer_segment)
SELECT customer_segment, email_total, chat_total, call_total,
       email_total + chat_total + call_total AS total_interactions,
       CASE WHEN email_total + chat_total + call_total > 0 THEN {_round_half_up('100.0 * email_total / (email_total + chat_total + call_total)', 1)} END AS pct_email,
       CASE WHEN email_total + chat_total + call_total > 0 THEN {_round_half_up('100.0 * chat_total / (email_total + chat_total + call_total)', 1)} END AS pct_chat,
       CASE WHEN email_total + chat_total + call_total > 0 THEN {_round_half_up('100.0 * call_total / (email_total + chat_total + call_total)', 1)} END AS pct_call,
       CASE WHEN email_total >= chat_total AND email_total >= call_total THEN 'Email'
            WHEN chat_total >= call_total THEN 'Chat' ELSE 'Call' END AS preferred_channel
FROM agg
"""

AT_RISK_EARLY_WARNING_SQL = PROFILE_SQL + """
SELECT customer_id, full_name, email, mobile, customer_segment, days_since_last_activity, last_activity_date,
       total_transaction_value, total_credit_limit, rfm_total_score
FROM profile WHERE is_active_customer AND days_since_last_activity BETWEEN 60 AND 90
ORDER BY total_transaction_value DESC, customer_id
"""

CROSS_SELL_CANDIDATES_SQL = PROFILE_SQL + """
SELECT customer_id, full_name, email, mobile, age_band, tenure_years, total_transaction_value, avg_balance,
       rfm_total_score, recency_score, frequency_score, monetary_score
FROM profile WHERE is_active_customer AND has_savings AND NOT has_credit_card AND rfm_total_score >= 10
ORDER BY rfm_total_score DESC, total_transaction_value DESC, customer_id
"""

TOP_VALUE_CUSTOMERS_SQL = PROFILE_SQL + """
SELECT customer_id, full_name, email, customer_segment, age_band, tenure_years, total_products,
       total_transaction_value, total_inflow, total_outflow, current_balance, total_credit_limit,
       credit_utilisation_ratio, rfm_total_score, last_activity_date
FROM profile WHERE customer_segment IN ('Private Customer', 'Priority Customer')
ORDER BY total_transaction_value DESC, customer_id LIMIT 500
"""

DATA_QUALITY_SUMMARY_SQL = PROFILE_SQL + f"""
, agg AS (
  SELECT CAST(count(*) AS BIGINT) AS total_customers,
         CAST(count(*) FILTER (WHERE is_email_invalid) AS BIGINT) AS invalid_email_count,
         CAST(count(*) FILTER (WHERE missing_phone_number_flag) AS BIGINT) AS missing_phone_count
  FROM profile)
SELECT total_customers, invalid_email_count, missing_phone_count,
       CASE WHEN total_customers > 0 THEN {_round_half_up('100.0 * invalid_email_count / total_customers', 2)} END AS pct_invalid_email,
       CASE WHEN total_customers > 0 THEN {_round_half_up('100.0 * missing_phone_count / total_customers', 2)} END AS pct_missing_phone
FROM agg
"""

CHECK_RANGE_SQL = PROFILE_SQL + """
SELECT customer_id, 'total_products' AS column_name, CAST(total_products AS DOUBLE) AS value FROM profile WHERE total_products < 0
UNION ALL
SELECT customer_id, 'total_credit_limit', total_credit_limit FROM profile WHERE total_credit_limit < 0
"""

CHECK_EXPRESSIONS_SQL = PROFILE_SQL + """
SELECT customer_id, 'non_negative_flows' AS rule FROM profile WHERE NOT coalesce(total_inflow >= 0 AND total_outflow >= 0, true)
UNION ALL
SELECT customer_id, 'total_covers_90d' FROM profile WHERE NOT coalesce(total_transactions >= txns_last_90d, true)
UNION ALL
SELECT customer_id, 'products_add_up' FROM profile WHERE NOT coalesce(total_products = savings_products + credit_card_products, true)
"""

CHECK_ACTIVE_FLAG_SQL = PROFILE_SQL + """
SELECT customer_id, is_active_customer, days_since_last_activity FROM profile
WHERE is_active_customer AND days_since_last_activity > 90
"""

CHECK_SEGMENT_LIFECYCLE_SQL = PROFILE_SQL + """
SELECT customer_id, customer_segment, lifecycle_stage, is_active_customer FROM profile
WHERE (NOT is_active_customer AND customer_segment IN ('Private Customer', 'Priority Customer', 'Mainstream Credit', 'Mainstream Saver'))
   OR (is_active_customer AND customer_segment IN ('At Risk', 'Hibernate', 'Churned'))
"""

CHECK_ROW_COUNTS_SQL = PROFILE_SQL + f"""
, cc AS (SELECT CAST(count(*) AS BIGINT) AS n FROM ({CURRENT_CUSTOMERS_SQL})),
pc AS (SELECT CAST(count(*) AS BIGINT) AS n FROM profile)
SELECT cc.n AS current_customers_count, pc.n AS profile_count FROM cc, pc WHERE cc.n <> pc.n
"""

CHECK_THRESHOLDS_SQL = f"""
WITH c AS ({CURRENT_CUSTOMERS_SQL}),
n AS (SELECT CAST(count(*) FILTER (WHERE is_email_invalid) AS BIGINT) AS e,
             CAST(count(*) FILTER (WHERE missing_phone_number_flag) AS BIGINT) AS m FROM c)
SELECT 'invalid_email' AS rule, e AS failures, 'warn' AS severity, CASE WHEN e > 0 THEN 'warn' ELSE 'pass' END AS status FROM n
UNION ALL
SELECT 'missing_phone', m, 'warn', CASE WHEN m > 0 THEN 'warn' ELSE 'pass' END FROM n
"""

CHECK_NOT_NULL_SQL = f"""
WITH cc AS ({CURRENT_CUSTOMERS_SQL}), ce AS ({CURRENT_ENROLLMENTS_SQL}),
ci AS ({CURRENT_INTERACTIONS_SQL}), ct AS ({CURRENT_TRANSACTIONS_SQL})
SELECT 'customer_snapshots' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_rows FROM customer_snapshots
UNION ALL SELECT 'enrollment_history', 'product_id', CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) FROM enrollment_history
UNION ALL SELECT 'enrollment_history', 'customer_id', CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) FROM enrollment_history
UNION ALL SELECT 'interaction_history', 'interaction_id', CAST(count(*) FILTER (WHERE interaction_id IS NULL) AS BIGINT) FROM interaction_history
UNION ALL SELECT 'interaction_history', 'customer_id', CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) FROM interaction_history
UNION ALL SELECT 'transaction_history', 'transaction_id', CAST(count(*) FILTER (WHERE transaction_id IS NULL) AS BIGINT) FROM transaction_history
UNION ALL SELECT 'transaction_history', 'product_id', CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) FROM transaction_history
UNION ALL SELECT 'transaction_history', 'customer_id', CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) FROM transaction_history
UNION ALL SELECT 'current_customers', 'customer_id', CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) FROM cc
UNION ALL SELECT 'current_enrollments', 'product_id', CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) FROM ce
UNION ALL SELECT 'current_enrollments', 'customer_id', CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) FROM ce
UNION ALL SELECT 'current_enrollments', 'product_type', CAST(count(*) FILTER (WHERE product_type IS NULL) AS BIGINT) FROM ce
UNION ALL SELECT 'current_interactions', 'interaction_id', CAST(count(*) FILTER (WHERE interaction_id IS NULL) AS BIGINT) FROM ci
UNION ALL SELECT 'current_interactions', 'customer_id', CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) FROM ci
UNION ALL SELECT 'current_transactions', 'transaction_id', CAST(count(*) FILTER (WHERE transaction_id IS NULL) AS BIGINT) FROM ct
UNION ALL SELECT 'current_transactions', 'customer_id', CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) FROM ct
UNION ALL SELECT 'current_transactions', 'product_id', CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) FROM ct
"""

CHECK_UNIQUE_SQL = f"""
WITH cc AS ({CURRENT_CUSTOMERS_SQL}), ce AS ({CURRENT_ENROLLMENTS_SQL}),
ci AS ({CURRENT_INTERACTIONS_SQL}), ct AS ({CURRENT_TRANSACTIONS_SQL})
SELECT 'transaction_history' AS table_name, transaction_id AS key_value, {_utc('_ingested_at')} AS ingested_at, CAST(count(*) AS BIGINT) AS occurrences
FROM transaction_history GROUP BY transaction_id, _ingested_at HAVING count(*) > 1
UNION ALL
SELECT 'interaction_history', interaction_id, {_utc('_ingested_at')}, CAST(count(*) AS BIGINT)
FROM interaction_history GROUP BY interaction_id, _ingested_at HAVING count(*) > 1
UNION ALL SELECT 'current_customers', customer_id, NULL, CAST(count(*) AS BIGINT) FROM cc WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'current_enrollments', product_id, NULL, CAST(count(*) AS BIGINT) FROM ce WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL SELECT 'current_interactions', interaction_id, NULL, CAST(count(*) AS BIGINT) FROM ci WHERE interaction_id IS NOT NULL GROUP BY interaction_id HAVING count(*) > 1
UNION ALL SELECT 'current_transactions', transaction_id, NULL, CAST(count(*) AS BIGINT) FROM ct WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
"""

CHECK_ACCEPTED_VALUES_SQL = f"""
WITH cc AS ({CURRENT_CUSTOMERS_SQL}), ce AS ({CURRENT_ENROLLMENTS_SQL}),
ci AS ({CURRENT_INTERACTIONS_SQL}), ct AS ({CURRENT_TRANSACTIONS_SQL})
SELECT 'current_customers' AS table_name, 'gender' AS column_name, gender AS value, CAST(count(*) AS BIGINT) AS occurrences
FROM cc WHERE gender IS NOT NULL AND gender NOT IN ('Male', 'Female', 'Unknown') GROUP BY gender
UNION ALL SELECT 'current_enrollments', 'product_type', product_type, CAST(count(*) AS BIGINT)
FROM ce WHERE product_type IS NOT NULL AND product_type NOT IN ('Savings', 'Credit Card') GROUP BY product_type
UNION ALL SELECT 'current_interactions', 'interaction_type', interaction_type, CAST(count(*) AS BIGINT)
FROM ci WHERE interaction_type IS NOT NULL AND interaction_type NOT IN ('Email', 'Chat', 'Call') GROUP BY interaction_type
UNION ALL SELECT 'current_transactions', 'transaction_direction', transaction_direction, CAST(count(*) AS BIGINT)
FROM ct WHERE transaction_direction IS NOT NULL AND transaction_direction NOT IN ('Credit', 'Debit') GROUP BY transaction_direction
"""

CHECK_RELATIONSHIPS_SQL = f"""
WITH cc AS ({CURRENT_CUSTOMERS_SQL}), ce AS ({CURRENT_ENROLLMENTS_SQL}),
ci AS ({CURRENT_INTERACTIONS_SQL}), ct AS ({CURRENT_TRANSACTIONS_SQL})
SELECT 'current_enrollments.customer_id' AS relationship, customer_id AS orphan_id, CAST(count(*) AS BIGINT) AS occurrences
FROM ce WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM cc WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL SELECT 'current_interactions.customer_id', customer_id, CAST(count(*) AS BIGINT)
FROM ci WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM cc WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL SELECT 'current_transactions.customer_id', customer_id, CAST(count(*) AS BIGINT)
FROM ct WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM cc WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL SELECT 'current_transactions.product_id', product_id, CAST(count(*) AS BIGINT)
FROM ct WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM ce WHERE product_id IS NOT NULL) GROUP BY product_id
"""

CHECK_ORPHAN_TRANSACTIONS_SQL = f"""
WITH cc AS ({CURRENT_CUSTOMERS_SQL}), ce AS ({CURRENT_ENROLLMENTS_SQL}), ct AS ({CURRENT_TRANSACTIONS_SQL})
SELECT transaction_id, customer_id, product_id FROM ct
WHERE customer_id IS NULL OR product_id IS NULL
   OR customer_id NOT IN (SELECT customer_id FROM cc WHERE customer_id IS NOT NULL)
   OR product_id NOT IN (SELECT product_id FROM ce WHERE product_id IS NOT NULL)
"""


# ----------------------------------------------------------------- extracts and landing
_EXTRACT_TYPES = {
    "customer_extract": [("customer_id", "bigint"), ("first_name", "string"), ("last_name", "string"),
                         ("email", "string"), ("mobile", "string"), ("gender", "string"),
                         ("date_of_birth", "date"), ("signup_date", "date")],
    "enrollment_extract": [("product_id", "bigint"), ("customer_id", "bigint"), ("product_type", "string"),
                           ("enrollment_date", "date"), ("limit", "double")],
    "interaction_extract": [("interaction_id", "bigint"), ("customer_id", "bigint"),
                            ("interaction_type", "string"), ("interaction_date", "date")],
    "transaction_extract": [("product_id", "bigint"), ("customer_id", "bigint"), ("transaction_amount", "double"),
                            ("closing_balance", "double"), ("transaction_date", "timestamp"),
                            ("transaction_id", "bigint")],
}

_EXTRACT_KEYS = {"customer_extract": "customer_id", "enrollment_extract": "product_id",
                 "interaction_extract": "interaction_id", "transaction_extract": "transaction_id"}

_FORMS = {
    "bigint": ("-?[0-9]+", "BIGINT"),
    "double": ("-?[0-9]+(\\.[0-9]+)?([eE][-+]?[0-9]+)?", "DOUBLE"),
    "date": ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE"),
    "timestamp": ("[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?", "TIMESTAMP"),
}


def _typed(col: str, typ: str) -> str:
    c = f'"{col}"'
    if typ == "string":
        return f"CASE WHEN {c} <> '' THEN {c} END"
    pattern, sql_type = _FORMS[typ]
    t = f"trim({c}, ' ')"
    return f"CASE WHEN regexp_full_match({t}, '{pattern}') THEN TRY_CAST({t} AS {sql_type}) END"


def _ok(col: str, typ: str, key: bool) -> str:
    c = f'"{col}"'
    empty = f"({c} IS NULL OR trim({c}, ' ') = '')"
    if typ == "string":
        ok = "true"
    else:
        ok = f"({empty} OR ({_typed(col, typ)}) IS NOT NULL)"
    return f"({ok} AND NOT {empty})" if key else ok


def _parsed(extract: str) -> str:
    cols = _EXTRACT_TYPES[extract]
    key = _EXTRACT_KEYS[extract]
    bad = " ".join(f"WHEN NOT {_ok(c, t, c == key)} THEN '{c}'" for c, t in cols)
    bad_value = " ".join(f"WHEN NOT {_ok(c, t, c == key)} THEN \"{c}\"" for c, t in cols)
    typed = ", ".join(f'{_typed(c, t)} AS "{c}"' for c, t in cols)
    return (
        f"SELECT {typed}, \"{key}\" AS _record_id, CASE {bad} END AS _bad_column, "
        f"CASE {bad_value} END AS _bad_value FROM {extract}"
    )


EXTRACT_VALIDATION_SQL = " UNION ALL ".join(
    f"SELECT '{e}' AS source, _record_id AS record_id, _bad_column AS bad_column, _bad_value AS bad_value "
    f"FROM ({_parsed(e)}) WHERE _bad_column IS NOT NULL"
    for e in _EXTRACT_TYPES
)


def _valid(extract: str) -> str:
    return f"SELECT * FROM ({_parsed(extract)}) WHERE _bad_column IS NULL"


LAND_TRANSACTIONS_SQL = f"""
WITH v AS ({_valid('transaction_extract')}),
m AS (SELECT coalesce(max(transaction_ts AT TIME ZONE 'UTC'), TIMESTAMP '1900-01-01 00:00:00') AS mark FROM transaction_history)
SELECT transaction_id, product_id, customer_id, transaction_amount, closing_balance,
       transaction_date AS transaction_ts, {RUN_TS} AS _ingested_at
FROM v, m WHERE transaction_date >= m.mark
"""

LAND_INTERACTIONS_SQL = f"""
WITH v AS ({_valid('interaction_extract')}),
m AS (SELECT coalesce(max(interaction_date), DATE '1900-01-01') AS mark FROM interaction_history)
SELECT interaction_id, customer_id, interaction_type, interaction_date, {RUN_TS} AS _ingested_at
FROM v, m WHERE interaction_date >= m.mark
"""

LAND_ENROLLMENTS_SQL = f"""
WITH v AS ({_valid('enrollment_extract')}),
m AS (SELECT coalesce(max(enrollment_date), DATE '1900-01-01') AS mark FROM enrollment_history)
SELECT product_id, customer_id, product_type, enrollment_date, "limit", {RUN_TS} AS _ingested_at
FROM v, m WHERE enrollment_date >= m.mark
"""

LAND_CUSTOMER_SNAPSHOT_SQL = f"""
WITH v AS ({_valid('customer_extract')}),
m AS (SELECT max(snapshot_date) AS last FROM customer_snapshots)
SELECT customer_id, first_name, last_name, email, mobile, gender, date_of_birth, signup_date,
       {RUN_DATE} AS snapshot_date, {RUN_TS} AS _ingested_at
FROM v, m WHERE m.last IS NULL OR {RUN_DATE} > m.last
"""

BACKFILL_TRANSACTIONS_SQL = f"""
WITH v AS ({_valid('transaction_extract')})
SELECT transaction_id, product_id, customer_id, transaction_amount, closing_balance,
       transaction_date AS transaction_ts, {RUN_TS} AS _ingested_at
FROM v WHERE transaction_date >= TIMESTAMP '2025-06-28 00:00:00'
"""

MISSED_EXTRACT_ROWS_SQL = f"""
WITH v AS ({_valid('transaction_extract')}),
m AS (SELECT coalesce(max(transaction_ts AT TIME ZONE 'UTC'), TIMESTAMP '1900-01-01 00:00:00') AS mark FROM transaction_history)
SELECT DISTINCT transaction_id, transaction_date AS transaction_ts
FROM v, m
WHERE (transaction_date IS NULL OR transaction_date < m.mark)
  AND NOT EXISTS (SELECT 1 FROM transaction_history h WHERE h.transaction_id = v.transaction_id)
"""

EXTRACT_CORRECTIONS_SQL = f"""
WITH v AS ({_valid('transaction_extract')}), c AS ({CURRENT_TRANSACTIONS_SQL})
SELECT DISTINCT v.transaction_id, c.transaction_amount AS current_amount, v.transaction_amount AS extract_amount
FROM v JOIN c ON v.transaction_id = c.transaction_id
WHERE v.transaction_amount IS DISTINCT FROM c.transaction_amount
"""


# ----------------------------------------------------------------- history analyses
_VALUES = "first_name, last_name, email, mobile, gender, date_of_birth, signup_date"

CUSTOMER_SNAPSHOT_CHANGES_SQL = f"""
WITH rows AS (SELECT DISTINCT snapshot_date, customer_id, {_VALUES} FROM customer_snapshots),
dates AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
          FROM (SELECT DISTINCT snapshot_date FROM customer_snapshots)),
pairs AS (SELECT snapshot_date AS later_date, prev_date AS earlier_date FROM dates WHERE prev_date IS NOT NULL),
later AS (SELECT p.later_date, r.customer_id, r.first_name, r.last_name, r.email, r.mobile, r.gender, r.date_of_birth, r.signup_date
          FROM pairs p JOIN rows r ON r.snapshot_date = p.later_date),
earlier AS (SELECT p.later_date, r.customer_id, r.first_name, r.last_name, r.email, r.mobile, r.gender, r.date_of_birth, r.signup_date
            FROM pairs p JOIN rows r ON r.snapshot_date = p.earlier_date),
lc AS (SELECT DISTINCT later_date, customer_id FROM later),
ec AS (SELECT DISTINCT later_date, customer_id FROM earlier),
diff AS ((SELECT * FROM later EXCEPT SELECT * FROM earlier) UNION (SELECT * FROM earlier EXCEPT SELECT * FROM later)),
dc AS (SELECT DISTINCT later_date, customer_id FROM diff)
SELECT later_date AS snapshot_date, customer_id, 'added' AS change FROM (SELECT * FROM lc EXCEPT SELECT * FROM ec)
UNION ALL
SELECT later_date, customer_id, 'removed' FROM (SELECT * FROM ec EXCEPT SELECT * FROM lc)
UNION ALL
SELECT later_date, customer_id, 'changed' FROM (SELECT * FROM dc INTERSECT SELECT * FROM lc INTERSECT SELECT * FROM ec)
"""

CUSTOMER_VERSIONS_SQL = f"""
WITH dates AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS seq
               FROM (SELECT DISTINCT snapshot_date FROM customer_snapshots)),
seen AS (SELECT DISTINCT customer_id, {_VALUES}, snapshot_date FROM customer_snapshots),
numbered AS (SELECT s.*, d.seq,
                    d.seq - row_number() OVER (PARTITION BY customer_id, {_VALUES} ORDER BY d.seq) AS island
             FROM seen s JOIN dates d USING (snapshot_date)),
runs AS (SELECT customer_id, {_VALUES}, min(snapshot_date) AS valid_from, max(seq) AS last_seq
         FROM numbered GROUP BY customer_id, {_VALUES}, island)
SELECT r.customer_id, r.first_name, r.last_name, r.email, r.mobile, r.gender, r.date_of_birth, r.signup_date,
       r.valid_from, d.snapshot_date AS valid_to, d.snapshot_date IS NULL AS is_current
FROM runs r LEFT JOIN dates d ON d.seq = r.last_seq + 1
"""

LATE_ARRIVALS_SQL = """
WITH h AS (SELECT CAST(transaction_ts AT TIME ZONE 'UTC' AS DATE) AS event_date,
                  CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS ingest_date, _ingested_at
           FROM transaction_history
           WHERE transaction_ts IS NOT NULL AND _ingested_at > (SELECT min(_ingested_at) FROM transaction_history))
SELECT ingest_date, CAST(count(*) AS BIGINT) AS late_rows,
       CAST(max(date_diff('day', event_date, ingest_date)) AS INTEGER) AS max_lateness_days,
       min(event_date) AS earliest_event_date
FROM h WHERE date_diff('day', event_date, ingest_date) >= 2 GROUP BY ingest_date
"""

FUTURE_DATED_EVENTS_SQL = f"""
SELECT 'transaction' AS source, transaction_id AS id, customer_id, transaction_date AS event_date,
       CAST(date_diff('day', {RUN_DATE}, transaction_date) AS INTEGER) AS days_ahead
FROM ({CURRENT_TRANSACTIONS_SQL}) WHERE is_transaction_in_future
UNION ALL
SELECT 'interaction', interaction_id, customer_id, interaction_date,
       CAST(date_diff('day', {RUN_DATE}, interaction_date) AS INTEGER)
FROM ({CURRENT_INTERACTIONS_SQL}) WHERE is_interaction_in_future
"""

PRODUCT_OWNER_MISMATCH_SQL = f"""
WITH t AS ({CURRENT_TRANSACTIONS_SQL}), e AS ({CURRENT_ENROLLMENTS_SQL})
SELECT t.transaction_id, t.customer_id, t.product_id, e.customer_id AS owner_id
FROM t JOIN e ON t.product_id = e.product_id
WHERE e.customer_id IS NOT NULL AND t.customer_id IS NOT NULL AND e.customer_id <> t.customer_id
"""

DAILY_CASH_FLOWS_SQL = f"""
SELECT transaction_date, CAST(count(*) AS BIGINT) AS transactions,
       sum(CASE WHEN transaction_direction = 'Credit' THEN transaction_amount ELSE 0.0 END) AS total_inflow,
       coalesce(sum(CASE WHEN transaction_direction = 'Debit' THEN transaction_abs_amount END), 0.0) AS total_outflow,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers
FROM ({NON_FUTURE_TRANSACTIONS_SQL}) GROUP BY transaction_date
"""

ACTIVE_CUSTOMERS_BY_DAY_EXACT_SQL = f"""
WITH a AS (SELECT transaction_date AS d, customer_id FROM ({_NF_TXN})
           UNION ALL SELECT interaction_date, customer_id FROM ({_NF_IX})),
days AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-07-09', INTERVAL 1 DAY)) AS DATE) AS activity_date)
SELECT days.activity_date, CAST(count(DISTINCT a.customer_id) AS BIGINT) AS active_customers
FROM days LEFT JOIN a ON a.d = days.activity_date GROUP BY days.activity_date
"""


def _as_of(r: str) -> str:
    return f"""
  SELECT c.customer_id,
         (SELECT max(transaction_date) FROM nft WHERE nft.customer_id = c.customer_id AND transaction_date <= {r}) AS lt,
         (SELECT max(interaction_date) FROM nfi WHERE nfi.customer_id = c.customer_id AND interaction_date <= {r}) AS li,
         (SELECT count(*) FROM nft WHERE nft.customer_id = c.customer_id AND transaction_date <= {r}) AS n,
         (SELECT sum(transaction_abs_amount) FROM nft WHERE nft.customer_id = c.customer_id AND transaction_date <= {r}) AS v
  FROM cc c"""


def _as_of_stage(r: str) -> str:
    d = (f"least(coalesce(date_diff('day', lt, {r}), 99999), coalesce(date_diff('day', li, {r}), 99999))")
    return (f"CASE WHEN {d} <= 90 THEN 'Active' WHEN {d} <= 180 THEN 'At Risk' "
            f"WHEN {d} <= 365 THEN 'Hibernate' ELSE 'Churned' END")


MONTHLY_LIFECYCLE_TREND_SQL = f"""
WITH cc AS ({CURRENT_CUSTOMERS_SQL}), nft AS ({_NF_TXN}), nfi AS ({_NF_IX}),
dates AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-07-01', INTERVAL 1 MONTH)) AS DATE) AS r),
last AS (
  SELECT dates.r, c.customer_id,
         (SELECT max(transaction_date) FROM nft WHERE nft.customer_id = c.customer_id AND transaction_date <= dates.r) AS lt,
         (SELECT max(interaction_date) FROM nfi WHERE nfi.customer_id = c.customer_id AND interaction_date <= dates.r) AS li
  FROM cc c, dates)
SELECT r AS report_date, {_as_of_stage('r')} AS lifecycle_stage, CAST(count(*) AS BIGINT) AS customers
FROM last GROUP BY ALL
"""


def _as_of_segment(r: str) -> str:
    d = (f"least(coalesce(date_diff('day', lt, {r}), 99999), coalesce(date_diff('day', li, {r}), 99999))")
    value = "CASE WHEN n = 0 THEN 0.0 ELSE v END"
    return (f"CASE WHEN NOT ({d} <= 90) THEN {_as_of_stage(r)} "
            f"WHEN {value} >= 100000 THEN 'Private Customer' WHEN {value} >= 50000 THEN 'Priority Customer' "
            f"WHEN coalesce(p.has_credit_card, false) THEN 'Mainstream Credit' "
            f"WHEN coalesce(p.has_savings, false) THEN 'Mainstream Saver' "
            f"WHEN coalesce(p.total_products, 0) = 0 THEN 'Prospect' ELSE 'Other' END")


SEGMENT_MIGRATION_SQL = f"""
WITH cc AS ({CURRENT_CUSTOMERS_SQL}), nft AS ({_NF_TXN}), nfi AS ({_NF_IX}), p AS ({PRODUCT_HOLDINGS_SQL}),
a1 AS ({_as_of("DATE '2025-04-01'")}), a2 AS ({_as_of("DATE '2025-07-01'")}),
s1 AS (SELECT a1.customer_id, {_as_of_segment("DATE '2025-04-01'")} AS seg FROM a1 LEFT JOIN p USING (customer_id)),
s2 AS (SELECT a2.customer_id, {_as_of_segment("DATE '2025-07-01'")} AS seg FROM a2 LEFT JOIN p USING (customer_id))
SELECT s1.seg AS from_segment, s2.seg AS to_segment, CAST(count(*) AS BIGINT) AS customers
FROM s1 JOIN s2 USING (customer_id) GROUP BY ALL
"""

SHARED_CONTACT_GROUPS_SQL = f"""
WITH RECURSIVE cc AS ({CURRENT_CUSTOMERS_SQL}),
links AS (SELECT customer_id, 'email:' || email AS contact FROM cc WHERE email IS NOT NULL
          UNION SELECT customer_id, 'mobile:' || mobile_e164 FROM cc WHERE mobile_e164 IS NOT NULL),
edges AS (SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst FROM links a JOIN links b USING (contact)),
reach(src, dst) AS (SELECT src, dst FROM edges UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON e.src = r.dst),
groups AS (SELECT src AS customer_id, min(dst) AS group_id FROM reach GROUP BY src),
sizes AS (SELECT group_id, CAST(count(*) AS BIGINT) AS group_size FROM groups GROUP BY group_id)
SELECT customer_id, group_id, group_size FROM groups JOIN sizes USING (group_id) WHERE group_size >= 2
"""


ENROLLMENT_ATTRIBUTION_SQL = f"""
WITH e AS (SELECT * FROM ({CURRENT_ENROLLMENTS_SQL}) WHERE enrollment_date IS NOT NULL), i AS ({_NF_IX}),
m AS (SELECT e.product_id, i.interaction_id, i.interaction_type,
             CAST(date_diff('day', i.interaction_date, e.enrollment_date) AS INTEGER) AS days_after_contact
      FROM e JOIN i ON i.customer_id = e.customer_id
       AND i.interaction_date BETWEEN e.enrollment_date - INTERVAL 90 DAY AND e.enrollment_date
      QUALIFY row_number() OVER (PARTITION BY e.product_id ORDER BY i.interaction_date DESC, i.interaction_id DESC) = 1)
SELECT e.product_id, e.customer_id, e.product_type, e.enrollment_date, m.interaction_id, m.interaction_type, m.days_after_contact
FROM e LEFT JOIN m USING (product_id)
"""

SIGNUP_COHORT_RETENTION_SQL = f"""
WITH c AS (SELECT customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month
           FROM ({CURRENT_CUSTOMERS_SQL}) WHERE signup_date IS NOT NULL),
a AS (SELECT customer_id, date_trunc('month', transaction_date) AS month FROM ({_NF_TXN})
      UNION SELECT customer_id, date_trunc('month', interaction_date) FROM ({_NF_IX}))
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since_signup,
       (SELECT count(*) FROM c x WHERE x.cohort_month = c.cohort_month) AS cohort_customers,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / (SELECT count(*) FROM c x WHERE x.cohort_month = c.cohort_month) AS retention_rate
FROM c JOIN a USING (customer_id) WHERE month >= cohort_month GROUP BY cohort_month, month
"""

CUSTOMER_VALUE_HISTORY_SQL = f"""
WITH t AS ({_NF_TXN}),
months AS (SELECT customer_id, CAST(unnest(generate_series(date_trunc('month', min(transaction_date)), DATE '2025-07-01', INTERVAL 1 MONTH)) AS DATE) AS month
           FROM t GROUP BY customer_id),
sums AS (SELECT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, sum(transaction_abs_amount) AS v,
                sum(transaction_amount) FILTER (WHERE transaction_direction = 'Credit') AS i,
                sum(transaction_abs_amount) FILTER (WHERE transaction_direction = 'Debit') AS o
         FROM t GROUP BY ALL),
ends AS (SELECT m.customer_id, m.month, arg_max_null(t.closing_balance, (t.transaction_ts, t.transaction_id)) AS closing_balance
         FROM months m JOIN t ON t.customer_id = m.customer_id AND t.transaction_date < m.month + INTERVAL 1 MONTH GROUP BY ALL)
SELECT customer_id, month, coalesce(v, 0.0) AS total_value, coalesce(i, 0.0) AS inflow, coalesce(o, 0.0) AS outflow, closing_balance
FROM ends LEFT JOIN sums USING (customer_id, month)
"""

ACCOUNT_BALANCE_BREAKS_SQL = f"""
WITH t AS (SELECT *, lag(closing_balance) OVER (PARTITION BY product_id ORDER BY transaction_ts, transaction_id) AS previous_balance
           FROM ({NON_FUTURE_TRANSACTIONS_SQL}) WHERE product_id IS NOT NULL)
SELECT transaction_id, product_id, transaction_ts, previous_balance, transaction_amount, closing_balance,
       round(closing_balance - (previous_balance + transaction_amount), 2) AS difference
FROM t WHERE round(closing_balance - (previous_balance + transaction_amount), 2) <> 0
"""

AVERAGE_DAILY_BALANCES_SQL = f"""
WITH t AS (SELECT * FROM ({NON_FUTURE_TRANSACTIONS_SQL}) WHERE product_id IS NOT NULL AND closing_balance IS NOT NULL),
days AS (SELECT product_id, CAST(unnest(generate_series(min(transaction_date), DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS day
         FROM t GROUP BY product_id),
closings AS (SELECT product_id, transaction_date, arg_max(closing_balance, (transaction_ts, transaction_id)) AS balance FROM t GROUP BY ALL)
SELECT days.product_id, CAST(date_trunc('month', day) AS DATE) AS month, CAST(count(*) AS INTEGER) AS days_counted,
       avg(balance) AS average_balance, min(balance) AS lowest_balance
FROM days ASOF JOIN closings ON days.product_id = closings.product_id AND days.day >= closings.transaction_date GROUP BY ALL
"""

LIFECYCLE_HISTORY_SQL = f"""
WITH a AS (SELECT customer_id, transaction_date AS d FROM ({_NF_TXN}) UNION SELECT customer_id, interaction_date FROM ({_NF_IX})),
mine AS (SELECT * FROM a WHERE d <= {REPORT_DATE} AND customer_id IN (SELECT customer_id FROM customer_snapshots)),
days AS (SELECT customer_id, CAST(unnest(generate_series(min(d), {REPORT_DATE}, INTERVAL 1 DAY)) AS DATE) AS day FROM mine GROUP BY customer_id),
staged AS (SELECT days.customer_id, day, CASE WHEN day - d <= 90 THEN 'Active' WHEN day - d <= 180 THEN 'At Risk'
                                              WHEN day - d <= 365 THEN 'Hibernate' ELSE 'Churned' END AS stage
           FROM days ASOF JOIN mine ON days.customer_id = mine.customer_id AND days.day >= mine.d),
changes AS (SELECT * FROM staged QUALIFY stage IS DISTINCT FROM lag(stage) OVER (PARTITION BY customer_id ORDER BY day))
SELECT customer_id, stage AS lifecycle_stage, day AS valid_from,
       lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS valid_to FROM changes
"""


def _landing_runs(table: str, key: str, values: list[str]) -> str:
    version = "struct_pack(" + ", ".join(f'"{c}" := "{c}"' for c in values) + ")"
    order = ", ".join(f'"{c}" DESC NULLS LAST' for c in values)
    return f"""
SELECT '{table}' AS table_name, _ingested_at AS ingested_at, CAST(sum(n) AS BIGINT) AS landed_rows,
       count(*) FILTER (WHERE place = 1) AS new_keys, count(*) FILTER (WHERE place > 1 AND v IS DISTINCT FROM before) AS changed_keys,
       count(*) FILTER (WHERE place > 1 AND v IS NOT DISTINCT FROM before) AS unchanged_keys
FROM (SELECT *, row_number() OVER w AS place, lag(v) OVER w AS before
      FROM (SELECT {key}, _ingested_at, {version} AS v, count(*) OVER (PARTITION BY {key}, _ingested_at) AS n FROM {table}
            QUALIFY row_number() OVER (PARTITION BY {key}, _ingested_at ORDER BY {order}) = 1)
      WINDOW w AS (PARTITION BY {key} ORDER BY _ingested_at))
GROUP BY _ingested_at"""


LANDING_RUN_SUMMARY_SQL = " UNION ALL ".join([
    _landing_runs("customer_snapshots", "customer_id", ["first_name", "last_name", "email", "mobile", "gender", "date_of_birth", "signup_date"]),
    _landing_runs("enrollment_history", "product_id", ["customer_id", "product_type", "enrollment_date", "limit"]),
    _landing_runs("interaction_history", "interaction_id", ["customer_id", "interaction_type", "interaction_date"]),
    _landing_runs("transaction_history", "transaction_id",
                  ["product_id", "customer_id", "transaction_amount", "closing_balance", "transaction_ts"])])

QUALITY_SUITE_HISTORY_SQL = """
WITH l AS (SELECT * FROM suite_results
           QUALIFY row_number() OVER (PARTITION BY run_id, check_name ORDER BY _stored_at DESC, run_ts DESC NULLS LAST,
                                      severity DESC NULLS LAST, failures DESC NULLS LAST, status DESC NULLS LAST) = 1)
SELECT check_name, count(*) AS runs, count(*) FILTER (WHERE status = 'pass') AS pass_runs,
       count(*) FILTER (WHERE status = 'warn') AS warn_runs, count(*) FILTER (WHERE status = 'error') AS error_runs
FROM l GROUP BY check_name
"""


def _figures_known_at(condition: str) -> str:
    """Value and segment on 2025-06-01 from the history rows that meet a condition."""
    def known(sql: str, table: str) -> str:
        return sql.replace(f"FROM {table} WHERE", f"FROM {table} WHERE {condition} AND")
    r = "DATE '2025-06-01'"
    return f"""
SELECT c.customer_id, coalesce(t.v, 0.0) AS value,
       CASE WHEN d > 365 THEN 'Churned' WHEN d > 180 THEN 'Hibernate' WHEN d > 90 THEN 'At Risk'
            WHEN coalesce(t.v, 0.0) >= 100000 THEN 'Private Customer' WHEN coalesce(t.v, 0.0) >= 50000 THEN 'Priority Customer'
            WHEN e.cards > 0 THEN 'Mainstream Credit' WHEN e.savings > 0 THEN 'Mainstream Saver'
            WHEN e.n IS NULL THEN 'Prospect' ELSE 'Other' END AS segment
FROM ({CURRENT_CUSTOMERS_SQL}) c
LEFT JOIN (SELECT customer_id, max(transaction_date) AS lt, sum(transaction_abs_amount) AS v
           FROM ({known(CURRENT_TRANSACTIONS_SQL, 'transaction_history')}) WHERE transaction_date <= {r} GROUP BY 1) t USING (customer_id)
LEFT JOIN (SELECT customer_id, max(interaction_date) AS li
           FROM ({known(CURRENT_INTERACTIONS_SQL, 'interaction_history')}) WHERE interaction_date <= {r} GROUP BY 1) i USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS n, count(*) FILTER (WHERE product_type = 'Credit Card') AS cards,
                  count(*) FILTER (WHERE product_type = 'Savings') AS savings
           FROM ({known(CURRENT_ENROLLMENTS_SQL, 'enrollment_history')})
           WHERE enrollment_date IS NULL OR enrollment_date <= {r} GROUP BY 1) e USING (customer_id),
LATERAL (SELECT coalesce(date_diff('day', greatest(t.lt, i.li), {r}), 99999) AS d)
"""


RESTATED_CUSTOMERS_SQL = f"""
SELECT customer_id, a.value AS reported_value, b.value AS restated_value, a.segment AS reported_segment, b.segment AS restated_segment
FROM ({_figures_known_at("_ingested_at AT TIME ZONE 'UTC' <= TIMESTAMP '2025-06-02 12:00:00'")}) a
JOIN ({_figures_known_at("true")}) b USING (customer_id)
WHERE abs(a.value - b.value) >= 0.005 OR a.segment <> b.segment
"""

STREAM_LAND_INTERACTIONS_SQL = f"""
SELECT interaction_id, customer_id, interaction_type, interaction_date FROM ({_valid('interaction_extract')})
"""


# ----------------------------------------------------------------- streaming results
STREAM_CURRENT_TRANSACTIONS_SQL = CURRENT_TRANSACTIONS_SQL
STREAM_DAILY_FLOWS_SQL = DAILY_CASH_FLOWS_SQL

STREAM_CUSTOMER_ACTIVITY_SQL = f"""
WITH t AS (SELECT customer_id, CAST(transaction_ts AT TIME ZONE 'UTC' AS DATE) AS d FROM transaction_history
           WHERE customer_id IS NOT NULL AND (transaction_ts AT TIME ZONE 'UTC') <= {RUN_TS}),
i AS (SELECT customer_id, interaction_date AS d FROM interaction_history
      WHERE customer_id IS NOT NULL AND interaction_date <= {RUN_DATE}),
tl AS (SELECT customer_id, max(d) AS last_transaction_date FROM t GROUP BY customer_id),
il AS (SELECT customer_id, max(d) AS last_interaction_date FROM i GROUP BY customer_id)
SELECT customer_id, tl.last_transaction_date, il.last_interaction_date
FROM tl FULL OUTER JOIN il USING (customer_id)
"""

# ----------------------------------------------------------------- stored outputs
_HISTORY_AFTER_DAILY_RUN = f"""
lt AS ({LAND_TRANSACTIONS_SQL}), li AS ({LAND_INTERACTIONS_SQL}), le AS ({LAND_ENROLLMENTS_SQL}),
lc AS ({LAND_CUSTOMER_SNAPSHOT_SQL})
"""

FULL_REFRESH_SQL = f"""
SELECT 'current_customers' AS table_name, CAST(count(DISTINCT customer_id) AS BIGINT) AS row_count FROM customer_snapshots
UNION ALL SELECT 'current_enrollments', CAST(count(DISTINCT product_id) AS BIGINT) FROM enrollment_history
UNION ALL SELECT 'current_interactions', CAST(count(DISTINCT interaction_id) AS BIGINT) FROM interaction_history
UNION ALL SELECT 'current_transactions', CAST(count(DISTINCT transaction_id) AS BIGINT) FROM transaction_history
UNION ALL SELECT 'customer_profile', CAST(count(DISTINCT customer_id) AS BIGINT) FROM customer_snapshots
"""

WRITE_PROFILE_PARTITIONED_SQL = PROFILE_SQL + """
SELECT customer_segment, CAST(count(*) AS BIGINT) AS row_count FROM profile GROUP BY customer_segment
"""

CLUSTER_CURRENT_TABLES_SQL = """
SELECT 'current_transactions' AS table_name, CAST(count(DISTINCT transaction_id) AS BIGINT) AS row_count FROM transaction_history
UNION ALL SELECT 'current_interactions', CAST(count(DISTINCT interaction_id) AS BIGINT) FROM interaction_history
"""

INITIAL_BUILD_SQL = f"""
WITH vc AS ({_valid('customer_extract')}), ve AS ({_valid('enrollment_extract')}),
vi AS ({_valid('interaction_extract')}), vt AS ({_valid('transaction_extract')}),
q AS ({EXTRACT_VALIDATION_SQL})
SELECT 'customer_snapshots' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM vc
UNION ALL SELECT 'enrollment_history', CAST(count(*) AS BIGINT) FROM ve
UNION ALL SELECT 'interaction_history', CAST(count(*) AS BIGINT) FROM vi
UNION ALL SELECT 'transaction_history', CAST(count(*) AS BIGINT) FROM vt
UNION ALL SELECT 'current_customers', CAST(count(DISTINCT customer_id) AS BIGINT) FROM vc
UNION ALL SELECT 'current_enrollments', CAST(count(DISTINCT product_id) AS BIGINT) FROM ve
UNION ALL SELECT 'current_interactions', CAST(count(DISTINCT interaction_id) AS BIGINT) FROM vi
UNION ALL SELECT 'current_transactions', CAST(count(DISTINCT transaction_id) AS BIGINT) FROM vt
UNION ALL SELECT 'customer_profile', CAST(count(DISTINCT customer_id) AS BIGINT) FROM vc
UNION ALL SELECT 'quarantine', CAST(count(*) AS BIGINT) FROM q
"""

# The profile with its 63 contract columns in contract order.
CUSTOMER_PROFILE_SQL = PROFILE_SQL + "SELECT " + ", ".join(c for c, _ in PROFILE_COLUMNS) + " FROM profile"
