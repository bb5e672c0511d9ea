"""DuckDB reference queries that compute the incremental jobs' expected results from full tables, for use in tests."""

from ledgerlake.plans.duckdb_sql import USER_PROFILE, profile_where
from ledgerlake.sources.duckdb_sql import EVENTS, TRANSACTIONS, USERS

_IS_DELETED = "(operation IS NOT DISTINCT FROM 'DELETE')"
_IN_HISTORY = "coalesce(export_date < DATE '2022-04-01', false)"


def _latest_changes_sql(changes_sql: str) -> str:
    return f"""
SELECT * FROM ({changes_sql}) WHERE document_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY document_id ORDER BY timestamp DESC NULLS LAST, {_IS_DELETED} DESC, data DESC NULLS LAST) = 1"""


DISTINCT_TRANSACTIONS = f"""
SELECT document_id, time_text AS timestamp, operation, data, count(*) AS copies, min(export_date) AS first_export_date
FROM ({TRANSACTIONS}) GROUP BY document_id, time_text, operation, data"""

EXACT_CURRENT_ENTRIES = f"""
SELECT document_id, timestamp AS updated_at, user_id, customer_id, transaction_type, amount, entered_at
FROM ({_latest_changes_sql(TRANSACTIONS)}) WHERE NOT {_IS_DELETED}"""

CURRENT_ENTRIES = (
    f"SELECT * REPLACE (amount::DOUBLE AS amount) FROM ({EXACT_CURRENT_ENTRIES})"
)

CURRENT_ACCOUNTS = f"""
SELECT document_id AS user_id, timestamp AS updated_at, business_name, business_type, referred_by, stars,
       signup_at, last_activity_at
FROM ({_latest_changes_sql(USERS)}) WHERE NOT {_IS_DELETED}"""

ACCOUNT_HISTORY = f"""
WITH moments AS (
    SELECT document_id, timestamp, {_IS_DELETED} AS deleted, business_type, stars FROM ({USERS})
    WHERE document_id IS NOT NULL AND timestamp IS NOT NULL AND ({_IS_DELETED} OR doc IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY document_id, timestamp ORDER BY deleted DESC, data DESC) = 1),
marked AS (
    SELECT *, lead(timestamp) OVER account AS next_time,
           (lag(deleted) OVER account IS DISTINCT FROM false OR lag(stars) OVER account IS DISTINCT FROM stars
            OR lag(business_type) OVER account IS DISTINCT FROM business_type) AS starts
    FROM moments WINDOW account AS (PARTITION BY document_id ORDER BY timestamp)),
numbered AS (
    SELECT *, (count_if(starts) OVER (PARTITION BY document_id ORDER BY timestamp))::BIGINT AS version
    FROM marked WHERE NOT deleted)
SELECT document_id AS user_id, version, business_type, stars, min(timestamp) AS valid_from,
       arg_max_null(next_time, timestamp) AS valid_to
FROM numbered GROUP BY ALL"""

UPSERTED_PROFILE = f"""
SELECT * FROM ({USER_PROFILE}) JOIN (
    SELECT user_id,
           max(CASE WHEN export_date < DATE '2022-03-01' THEN 1 WHEN {_IN_HISTORY} THEN 2 ELSE 3 END) AS last_delivery
    FROM (SELECT user_id, export_date FROM ({TRANSACTIONS}) UNION ALL SELECT user_id, export_date FROM ({USERS})
          UNION ALL SELECT user_id, export_date FROM ({EVENTS}))
    GROUP BY user_id) USING (user_id)"""

PROFILE_CHANGES = f"""
SELECT n.user_id, if(o.user_id IS NULL, 'added', 'changed') AS change,
       o.no_of_transactions AS old_no_of_transactions, n.no_of_transactions AS new_no_of_transactions,
       o.user_last_activity AS old_user_last_activity, n.user_last_activity AS new_user_last_activity,
       o.rating AS old_rating, n.rating AS new_rating
FROM ({USER_PROFILE}) n LEFT JOIN ({profile_where(_IN_HISTORY)}) o ON n.user_id = o.user_id
WHERE o.no_of_transactions IS DISTINCT FROM n.no_of_transactions
   OR o.user_last_activity IS DISTINCT FROM n.user_last_activity
   OR (o.rating IS NULL) <> (n.rating IS NULL) OR abs(o.rating - n.rating) > 1e-9"""

ROWS_BY_MONTH = f"""
SELECT coalesce(strftime(timestamp, '%Y-%m'), 'unknown') AS month, count(*) FILTER ({_IN_HISTORY}) AS rows_before,
       count(*) AS rows_after, NOT bool_and({_IN_HISTORY}) AS touched
FROM ({TRANSACTIONS}) GROUP BY ALL"""

ERASURE_RECEIPTS = f"""
SELECT closed.document_id AS user_id,
       (SELECT count(*) FROM ({TRANSACTIONS}) t WHERE t.user_id = closed.document_id) AS transaction_rows,
       (SELECT count(*) FROM ({USERS}) u WHERE u.document_id = closed.document_id) AS user_rows,
       (SELECT count(*) FROM ({EVENTS}) e WHERE e.user_id = closed.document_id) AS analytics_rows
FROM ({_latest_changes_sql(USERS)}) closed WHERE {_IS_DELETED}"""
