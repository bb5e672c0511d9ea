"""DuckDB reference queries for the exact reports, used as expected results in tests."""

from ledgerlake.incremental.duckdb_sql import (
    ACCOUNT_HISTORY,
    CURRENT_ACCOUNTS,
    EXACT_CURRENT_ENTRIES,
)
from ledgerlake.plans.duckdb_sql import DEVICE_PROFILE, USER_PROFILE
from ledgerlake.sources.duckdb_sql import EVENTS, RUN_TIME, TRANSACTIONS, USERS

_POSTINGS = f"""
SELECT *, if(transaction_type = 'credit', amount, 0) AS credit, if(transaction_type = 'debit', amount, 0) AS debit
FROM ({EXACT_CURRENT_ENTRIES})
WHERE user_id IS NOT NULL AND amount IS NOT NULL AND transaction_type IN ('credit', 'debit')"""

_DATED_TRANSACTIONS = f"""
SELECT *, date_trunc('month', timestamp)::DATE AS month FROM ({TRANSACTIONS})
WHERE user_id IS NOT NULL AND timestamp IS NOT NULL"""

_TIMED_EVENTS = (
    f"SELECT * FROM ({EVENTS}) WHERE user_id IS NOT NULL AND event_time IS NOT NULL"
)

_SIGNUPS = f"""
SELECT user_id, min(signup_at) AS signup, date_trunc('month', min(signup_at))::DATE AS signup_month FROM ({USERS})
WHERE user_id IS NOT NULL AND signup_at IS NOT NULL GROUP BY user_id"""

CUSTOMER_BALANCES = f"""
SELECT user_id, customer_id, count(*) AS entries, sum(credit)::DOUBLE AS credited, sum(debit)::DOUBLE AS debited,
       (sum(credit) - sum(debit))::DOUBLE AS balance, max(entered_at) AS last_entry_at
FROM ({_POSTINGS}) WHERE customer_id IS NOT NULL GROUP BY ALL"""

MONTHLY_STATEMENTS = f"""
WITH postings AS (SELECT *, date_trunc('month', entered_at) AS posted FROM ({_POSTINGS}) WHERE entered_at IS NOT NULL),
calendar AS (
    SELECT user_id, unnest(generate_series(min(posted), max(posted), INTERVAL 1 MONTH))::DATE AS month
    FROM postings GROUP BY user_id)
SELECT user_id, month, sum(if(posted < month, credit - debit, 0))::DOUBLE AS opening_balance,
       sum(if(posted = month, credit, 0))::DOUBLE AS credited, sum(if(posted = month, debit, 0))::DOUBLE AS debited,
       sum(if(posted <= month, credit - debit, 0))::DOUBLE AS closing_balance
FROM calendar JOIN postings USING (user_id) GROUP BY user_id, month"""

RECEIVABLES_AGING = f"""
WITH credits AS (
    SELECT *, {RUN_TIME}::DATE - entered_at::DATE AS age,
           least(credit, sum(credit) OVER (PARTITION BY user_id, customer_id ORDER BY entered_at, document_id)
                         - sum(debit) OVER (PARTITION BY user_id, customer_id)) AS unpaid
    FROM ({_POSTINGS}) WHERE customer_id IS NOT NULL AND amount > 0 AND entered_at < {RUN_TIME})
SELECT user_id, customer_id, sum(unpaid)::DOUBLE AS open_amount, sum(if(age <= 30, unpaid, 0))::DOUBLE AS days_0_30,
       sum(if(age BETWEEN 31 AND 60, unpaid, 0))::DOUBLE AS days_31_60,
       sum(if(age BETWEEN 61 AND 90, unpaid, 0))::DOUBLE AS days_61_90,
       sum(if(age > 90, unpaid, 0))::DOUBLE AS days_over_90, min(entered_at) AS oldest_open_at
FROM credits WHERE unpaid > 0 GROUP BY ALL"""

REPAYMENT_TIMES = f"""
WITH stretches AS (
    SELECT *, sum(amount) OVER (PARTITION BY user_id, customer_id, transaction_type ORDER BY entered_at, document_id)
                  AS upper
    FROM ({_POSTINGS}) WHERE amount > 0 AND entered_at IS NOT NULL),
matches AS (
    SELECT user_id, customer_id, date_diff('second', c.entered_at, d.entered_at) AS waited,
           least(c.upper, d.upper) - greatest(c.upper - c.amount, d.upper - d.amount) AS settled
    FROM stretches c JOIN stretches d USING (user_id, customer_id) WHERE c.credit > 0 AND d.debit > 0)
SELECT user_id, customer_id, sum(settled)::DOUBLE AS repaid,
       sum(settled * waited)::DOUBLE / repaid / 86400 AS mean_days_to_pay
FROM matches WHERE settled > 0 GROUP BY user_id, customer_id"""

DOUBLE_ENTRIES = f"""
SELECT document_id, lag(document_id) OVER alike AS previous_id, user_id, customer_id, e.amount::DOUBLE AS amount,
       date_diff('second', lag(entered_at) OVER alike, entered_at) AS gap_seconds
FROM ({EXACT_CURRENT_ENTRIES}) e
WHERE user_id IS NOT NULL AND customer_id IS NOT NULL AND transaction_type IS NOT NULL AND e.amount IS NOT NULL
  AND entered_at IS NOT NULL
WINDOW alike AS (PARTITION BY user_id, customer_id, transaction_type, e.amount ORDER BY entered_at, document_id)
QUALIFY gap_seconds <= 60"""

AMOUNT_OUTLIERS = f"""
WITH centred AS (
    SELECT document_id, user_id, amount::DECIMAL(28,2) AS value,
           quantile_disc(amount, 0.5) OVER (PARTITION BY user_id) AS middle
    FROM ({EXACT_CURRENT_ENTRIES}) WHERE user_id IS NOT NULL AND amount IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 10),
scaled AS (SELECT *, quantile_disc(abs(value - middle), 0.5) OVER (PARTITION BY user_id) AS usual FROM centred)
SELECT document_id, user_id, value::DOUBLE AS amount, middle::DOUBLE AS median_amount, usual::DOUBLE AS median_deviation
FROM scaled WHERE usual > 0 AND abs(value - middle) > 20 * usual"""

MONTHLY_GMV = f"""
WITH dated AS ({_DATED_TRANSACTIONS}),
active AS (SELECT DISTINCT user_id, month, min(month) OVER (PARTITION BY user_id) AS first_month FROM dated),
people AS (
    SELECT a.month, count(*) AS users, count(*) FILTER (a.month = a.first_month) AS new_users,
           count(b.user_id) AS retained_users, users - new_users - retained_users AS returning_users
    FROM active a LEFT JOIN active b ON a.user_id = b.user_id AND a.month = b.month + INTERVAL 1 MONTH
    GROUP BY a.month),
money AS (SELECT month, count(*) AS transactions, coalesce(sum(amount), 0)::DOUBLE AS gmv FROM dated GROUP BY month)
SELECT m.*, p.* EXCLUDE (month), m.gmv / nullif(earlier.gmv, 0) AS gmv_ratio
FROM money m JOIN people p ON p.month = m.month LEFT JOIN money earlier ON m.month = earlier.month + INTERVAL 1 MONTH"""

GMV_BY_BUSINESS_TYPE = f"""
SELECT month, business_type, count(*) AS transactions, count(DISTINCT t.user_id) AS users,
       coalesce(sum(amount), 0)::DOUBLE AS gmv
FROM ({_DATED_TRANSACTIONS}) t LEFT JOIN ({ACCOUNT_HISTORY}) h
    ON t.user_id = h.user_id AND timestamp >= valid_from AND timestamp < coalesce(valid_to, 'infinity')
GROUP BY month, business_type"""

RFM_SCORES = f"""
SELECT user_id, recency_days, frequency, money::DOUBLE AS monetary,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY money) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM (SELECT user_id, ({RUN_TIME}::DATE - max(timestamp)::DATE)::INTEGER AS recency_days, count(*) AS frequency,
             coalesce(sum(amount), 0) AS money
      FROM ({_DATED_TRANSACTIONS}) WHERE timestamp < {RUN_TIME} GROUP BY user_id)"""

PROFILE_SEGMENTS = f"""
SELECT grouping(city, language, app_version)::INTEGER AS rolled_up, city, language, app_version, count(*) AS users,
       sum(no_of_transactions)::BIGINT AS transactions, sum(amount_of_total_transactions) AS gmv,
       avg(rating) AS mean_rating, count(*) FILTER (days_since_last_activity BETWEEN 0 AND 30) AS recent_users
FROM ({USER_PROFILE}) GROUP BY CUBE (city, language, app_version) HAVING count(*) > 0"""

TOP_USERS_BY_CITY = f"""
SELECT city, (row_number() OVER (PARTITION BY city ORDER BY money DESC, user_id))::INTEGER AS position, user_id,
       money::DOUBLE AS gmv, money::DOUBLE / nullif(sum(money) OVER (PARTITION BY city), 0)::DOUBLE AS city_share
FROM (SELECT user_id, sum(amount) AS money FROM ({TRANSACTIONS}) GROUP BY user_id)
JOIN ({DEVICE_PROFILE}) USING (user_id)
WHERE city IS NOT NULL AND money IS NOT NULL QUALIFY position <= 10"""

COHORT_RETENTION = f"""
SELECT signup_month AS cohort_month, date_diff('month', signup_month, month)::INTEGER AS months_since, cohort_size,
       count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM (SELECT *, count(*) OVER (PARTITION BY signup_month) AS cohort_size FROM ({_SIGNUPS}))
JOIN ({_DATED_TRANSACTIONS}) USING (user_id)
WHERE month >= signup_month GROUP BY signup_month, month, cohort_size"""

ACTIVATION_FUNNEL = f"""
WITH entries AS ({TRANSACTIONS}), events AS ({EVENTS}),
signups AS (SELECT *, signup + INTERVAL 720 HOUR AS deadline FROM ({_SIGNUPS})),
first_step AS (
    SELECT *, (SELECT min(timestamp) FROM entries t WHERE t.user_id = s.user_id AND transaction_type = 'credit'
               AND timestamp >= signup AND timestamp < deadline) AS credit FROM signups s),
second_step AS (
    SELECT *, (SELECT min(event_time) FROM events e WHERE e.user_id = s.user_id AND event_name = 'send_reminder'
               AND event_time >= credit AND event_time < deadline) AS reminder FROM first_step s),
third_step AS (
    SELECT *, (SELECT min(timestamp) FROM entries t WHERE t.user_id = s.user_id AND transaction_type = 'debit'
               AND timestamp >= reminder AND timestamp < deadline) AS payment FROM second_step s)
SELECT signup_month, count(*) AS signed_up, count(credit) AS credited, count(reminder) AS reminded,
       count(payment) AS repaid
FROM third_step GROUP BY signup_month"""

ROLLING_ACTIVE_USERS = f"""
WITH active AS (SELECT DISTINCT user_id, event_time::DATE AS seen FROM ({_TIMED_EVENTS}))
SELECT day, count(DISTINCT user_id) FILTER (seen = day) AS daily_users,
       count(DISTINCT user_id) FILTER (seen >= day - 6) AS weekly_users, count(DISTINCT user_id) AS monthly_users,
       daily_users / monthly_users AS stickiness
FROM (SELECT DISTINCT seen AS day FROM active) JOIN active ON seen BETWEEN day - 29 AND day GROUP BY day"""

APP_SESSIONS = f"""
WITH paused AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, seq) + INTERVAL 30 MINUTE
                  AS after_pause
    FROM ({_TIMED_EVENTS})),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_time, seq) AS session FROM paused)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
       coalesce(sum(n.engagement_ms), 0)::BIGINT AS engagement_ms,
       first(event_name ORDER BY event_time, seq) AS first_event,
       first(n.app_version ORDER BY event_time, seq) AS app_version
FROM numbered n GROUP BY user_id, session"""

VERSION_ADOPTION = f"""
WITH weekly AS (
    SELECT user_id, date_trunc('week', event_time)::DATE AS week_start, app_version
    FROM ({_TIMED_EVENTS}) WHERE app_version IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, week_start ORDER BY event_time DESC, seq DESC) = 1)
SELECT week_start, app_version, count(*) AS users, count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS share,
       count(*) FILTER (earlier <> app_version) AS switched_users
FROM (SELECT *, lag(app_version) OVER (PARTITION BY user_id ORDER BY week_start) AS earlier FROM weekly)
GROUP BY week_start, app_version"""

_IS_LATEST_PER_TIMESTAMP = (
    "row_number() OVER (PARTITION BY user_id, event_time ORDER BY seq DESC) = 1"
)

TRANSACTIONS_WITH_DEVICE = f"""
SELECT document_id, timestamp, t.user_id, event_time AS seen_at, city_geoip AS city, app_version,
       device_model AS phone_model
FROM ({TRANSACTIONS}) t
ASOF LEFT JOIN (SELECT * FROM ({_TIMED_EVENTS}) QUALIFY {_IS_LATEST_PER_TIMESTAMP}) e
    ON t.user_id = e.user_id AND t.timestamp >= e.event_time"""

RATINGS_BY_VERSION = f"""
SELECT app_version, count(*) AS ratings, count(DISTINCT g.user_id) AS users, avg(stars) AS mean_stars,
       count(*) FILTER (stars <= 2) AS low_ratings
FROM (SELECT DISTINCT user_id, rated_at, stars FROM ({USERS})
      WHERE user_id IS NOT NULL AND rated_at IS NOT NULL AND stars BETWEEN 1 AND 5) g
ASOF LEFT JOIN (SELECT * FROM ({_TIMED_EVENTS}) WHERE app_version IS NOT NULL QUALIFY {_IS_LATEST_PER_TIMESTAMP}) e
    ON g.user_id = e.user_id AND g.rated_at >= e.event_time
GROUP BY app_version"""

LINKED_ACCOUNTS = f"""
WITH RECURSIVE phones AS (SELECT DISTINCT user_id, device_id FROM ({EVENTS}) WHERE user_id IS NOT NULL),
links AS (SELECT DISTINCT a.user_id AS here, b.user_id AS there FROM phones a JOIN phones b USING (device_id)),
reach AS (
    SELECT user_id, user_id AS other FROM phones
    UNION
    SELECT user_id, there FROM reach JOIN links ON other = here)
SELECT user_id, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reach GROUP BY user_id"""

REFERRAL_ROOTS = f"""
WITH RECURSIVE accounts AS ({CURRENT_ACCOUNTS}),
trees AS (
    SELECT user_id, user_id AS root_id, 0 AS depth FROM accounts a
    WHERE NOT EXISTS (SELECT 1 FROM accounts parent WHERE parent.user_id = a.referred_by)
    UNION ALL
    SELECT a.user_id, root_id, depth + 1 FROM trees t JOIN accounts a ON a.referred_by = t.user_id)
SELECT user_id, root_id, depth, tree_size, root_id IS NULL AS loops
FROM accounts LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_id) AS tree_size FROM trees) USING (user_id)"""
