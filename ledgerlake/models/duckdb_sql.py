"""DuckDB reference queries that the tests use to verify the observed columns returned alongside predictions."""

from ledgerlake.plans.duckdb_sql import TRANSACTION_FEATURES
from ledgerlake.sources.duckdb_sql import EVENTS, TRANSACTIONS, USERS

CHURN_OUTCOMES = f"""
SELECT user_id, (DATE '2022-03-01' - max(timestamp::DATE) FILTER (timestamp < '2022-03-01'))::INTEGER AS recency_days,
       count(*) FILTER (timestamp >= '2022-03-01' AND timestamp < '2022-05-01') = 0 AS churned
FROM ({TRANSACTIONS}) WHERE user_id IS NOT NULL GROUP BY user_id HAVING recency_days IS NOT NULL"""

MONTHLY_VALUES = f"""
SELECT user_id, sum(if(amount > 0 AND strftime(timestamp, '%Y-%m') = '2022-03', amount, 0))::DOUBLE AS previous_gmv,
       sum(if(amount > 0 AND strftime(timestamp, '%Y-%m') = '2022-04', amount, 0))::DOUBLE AS actual_gmv
FROM ({TRANSACTIONS}) WHERE user_id IS NOT NULL GROUP BY user_id HAVING min(timestamp) < '2022-04-01'"""

BEHAVIOUR_FEATURES = f"""
SELECT user_id, ln(1 + no_of_transactions) AS log_transactions,
       ln(1 + greatest(amount_of_total_transactions, 0)) AS log_gmv, no_of_credits / no_of_transactions AS credit_share
FROM ({TRANSACTION_FEATURES})"""

ACCOUNT_SIGNALS = f"""
WITH t AS ({TRANSACTIONS}), u AS ({USERS}), e AS ({EVENTS}),
hours AS (SELECT user_id, count(timestamp) AS dated FROM t GROUP BY user_id, date_trunc('hour', timestamp)),
phones AS (
    SELECT user_id, count(DISTINCT user_id) OVER (PARTITION BY device_id) AS users FROM e WHERE device_id IS NOT NULL),
counted AS (
    SELECT id,
           (SELECT count(*) FROM t WHERE user_id = id) AS transactions,
           (SELECT count(*) FROM t WHERE user_id = id AND amount > 0 AND transaction_type IN ('credit', 'debit'))
               AS usual,
           (SELECT count(*) FROM e WHERE user_id = id) AS events
    FROM (SELECT user_id AS id FROM t UNION SELECT user_id FROM u UNION SELECT user_id FROM e) WHERE id IS NOT NULL)
SELECT id AS user_id, transactions,
       (SELECT coalesce(max(dated), 0) FROM hours WHERE hours.user_id = id) AS busiest_hour,
       (SELECT coalesce(max(abs(amount)), 0)::DOUBLE FROM t WHERE t.user_id = id) AS largest_amount,
       100 * (transactions - usual) / (transactions + 10) AS odd_entry_percent,
       transactions / (events + 10) AS entries_per_event,
       (SELECT count(*) FROM u WHERE u.user_id = id) AS account_changes, events,
       (SELECT count(DISTINCT device_id) FROM e WHERE e.user_id = id) AS devices,
       (SELECT count(DISTINCT city_geoip) FROM e WHERE e.user_id = id) AS cities,
       (SELECT coalesce(max(users), 0) FROM phones WHERE phones.user_id = id) AS accounts_on_device
FROM counted"""
