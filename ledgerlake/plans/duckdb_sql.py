"""DuckDB reference queries for the profile and its measures, used to verify results in tests."""

from ledgerlake.sources.duckdb_sql import EVENTS, RUN_TIME, TRANSACTIONS, USERS


def _ledger_measures(transactions_sql: str, keys: str = "user_id") -> str:
    return f"""
WITH entries AS (SELECT * FROM ({transactions_sql}) WHERE user_id IS NOT NULL),
totals AS (
    SELECT {keys},
           sum(float_amount) FILTER (transaction_type = 'credit') AS amount_of_credits,
           sum(float_amount) FILTER (transaction_type = 'debit') AS amount_of_debits,
           nullif(count(*) FILTER (transaction_type = 'credit'), 0) AS no_of_credits,
           nullif(count(*) FILTER (transaction_type = 'debit'), 0) AS no_of_debits,
           sum(float_amount) AS amount_of_total_transactions, count(*) AS no_of_transactions
    FROM entries GROUP BY {keys}),
months AS (
    SELECT {keys}, sum(float_amount) AS gmv, count(float_amount) AS amounts, count(timestamp) AS dated
    FROM entries GROUP BY {keys}, month(timestamp)),
medians AS (
    SELECT {keys}, quantile_disc(gmv, 0.5) AS calculated_fields_median_gmv_per_month,
           quantile_disc(amounts, 0.5) AS calculated_fields_median_trans_per_month,
           sum(dated)::BIGINT AS calculated_fields_months_transacting
    FROM months GROUP BY {keys})
SELECT * FROM totals JOIN medians USING ({keys})"""


def _filter_two_sided(measures_sql: str) -> str:
    return (
        f"SELECT * FROM ({measures_sql}) WHERE no_of_credits > 0 AND no_of_debits > 0"
    )


def _user_features(users_sql: str) -> str:
    return f"""
SELECT user_id, avg(stars) AS rating, max(last_activity_at) AS user_last_activity,
       ({RUN_TIME}::DATE - max(last_activity_at)::DATE)::INTEGER AS days_since_last_activity,
       ({RUN_TIME}::DATE - min(signup_at)::DATE)::INTEGER AS days_since_signup, {RUN_TIME} AS created_at
FROM ({users_sql}) WHERE user_id IS NOT NULL GROUP BY user_id"""


def _device_profile(events_sql: str) -> str:
    return f"""
SELECT user_id, device_language AS language, city_geoip AS city, app_version, device_model AS phone_model
FROM ({events_sql}) QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq) = 1"""


def profile_where(condition: str) -> str:
    """Build the profile query with all three exports filtered by ``condition``."""
    exports = (TRANSACTIONS, USERS, EVENTS)
    transactions_sql, users_sql, events_sql = (
        f"SELECT * FROM ({query}) WHERE {condition}" for query in exports
    )
    return f"""
SELECT * FROM ({_user_features(users_sql)})
JOIN ({_filter_two_sided(_ledger_measures(transactions_sql))}) USING (user_id)
JOIN ({_device_profile(events_sql)}) USING (user_id)"""


TRANSACTION_FEATURES = _filter_two_sided(_ledger_measures(TRANSACTIONS))
USER_FEATURES = _user_features(USERS)
DEVICE_PROFILE = _device_profile(EVENTS)
USER_PROFILE = profile_where("true")

ALL_MEASURES = f"""
SELECT * FROM ({USER_FEATURES})
FULL JOIN ({_ledger_measures(TRANSACTIONS)}) USING (user_id) FULL JOIN ({DEVICE_PROFILE}) USING (user_id)
WHERE user_id IS NOT NULL"""

_ANALYST_COLUMNS = """
user_id, amount_of_credits, no_of_credits, amount_of_debits, no_of_debits, amount_of_total_transactions,
no_of_transactions, rating, user_last_activity, created_at, days_since_signup, language, city, app_version,
phone_model, calculated_fields_median_gmv_per_month, calculated_fields_median_trans_per_month,
calculated_fields_months_transacting"""

COMPACT_PROFILE = f"SELECT {_ANALYST_COLUMNS} FROM ({USER_PROFILE})"

LENIENT_PROFILE = f"""
SELECT {_ANALYST_COLUMNS}
FROM ({_ledger_measures(TRANSACTIONS)})
LEFT JOIN ({USER_FEATURES}) USING (user_id) LEFT JOIN ({DEVICE_PROFILE}) USING (user_id)
WHERE no_of_credits > 0"""

LEDGER_SUMMARY = f"""
SELECT user_id, amount_of_credits, no_of_credits, amount_of_debits, amount_of_total_transactions,
       no_of_transactions, rating, user_last_activity, created_at
FROM ({TRANSACTION_FEATURES}) JOIN ({USER_FEATURES}) USING (user_id)"""

LEDGER_SUMMARY_PREVIEW = f"SELECT * FROM ({LEDGER_SUMMARY}) ORDER BY user_id LIMIT 20"

AMOUNTS_BY_TYPE = f"""
SELECT user_id, transaction_type, count(*) AS row_count, count(amount) AS amount_count,
       sum(amount)::DOUBLE AS amount_sum, sum(amount)::DOUBLE / count(amount) AS amount_mean,
       min(amount)::DOUBLE AS amount_min, max(amount)::DOUBLE AS amount_max
FROM ({TRANSACTIONS}) GROUP BY ALL"""

CALENDAR_FEATURES = f"""
SELECT user_id, count(*) AS months_transacting, quantile_disc(gmv, 0.5)::DOUBLE AS median_gmv_per_month,
       quantile_disc(amounts, 0.5) AS median_trans_per_month
FROM (SELECT user_id, sum(amount) AS gmv, count(amount) AS amounts FROM ({TRANSACTIONS})
      WHERE user_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY user_id, date_trunc('month', timestamp))
GROUP BY user_id"""

_ROWS_PER_SNAPSHOT = f"""
SELECT moment::DATE AS snapshot_date, t.*
FROM generate_series({RUN_TIME} - INTERVAL 11 MONTH, {RUN_TIME}, INTERVAL 1 MONTH) s(moment)
JOIN ({TRANSACTIONS}) t ON t.timestamp < moment"""

FEATURE_SNAPSHOTS = _filter_two_sided(
    _ledger_measures(_ROWS_PER_SNAPSHOT, "snapshot_date, user_id")
)

STANDARD_MEASURES = f"""
SELECT user_id, count(timestamp) AS dated_rows, count(DISTINCT month(timestamp)) AS months_of_year,
       count(DISTINCT customer_id) AS customers, max(amount)::DOUBLE AS largest_amount,
       (coalesce(sum(amount) FILTER (transaction_type = 'credit'), 0)
        - coalesce(sum(amount) FILTER (transaction_type = 'debit'), 0))::DOUBLE AS net_amount
FROM ({TRANSACTIONS}) WHERE user_id IS NOT NULL GROUP BY user_id"""
