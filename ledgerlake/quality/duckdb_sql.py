"""DuckDB reference queries for the profiling and data quality checks, used as expected results in tests."""

from ledgerlake.incremental.duckdb_sql import EXACT_CURRENT_ENTRIES
from ledgerlake.sources.duckdb_sql import (
    CHANGES,
    EVENTS,
    TRANSACTIONS,
    USERS,
    cell,
    document,
    has_unique_keys,
    is_json,
    json_member,
    number,
    starts_with_bracket,
    time,
)


def _cells(table: str) -> str:
    return f"""
SELECT '{table}' AS source, column_name, {cell('content')} AS text
FROM {table} UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(lambda name: name <> 'seq')))"""


def _leaves(changes_sql: str, nested_document_sql: str = "NULL") -> str:
    object_sql = (
        f"if(json_type(n.value) = 'OBJECT', n.value::VARCHAR, {nested_document_sql})"
    )
    return f"""
WITH RECURSIVE nodes AS (
    SELECT row_number() OVER () AS row_id, source, document_id, timestamp, []::VARCHAR[] AS path, 0 AS depth,
           doc::JSON AS value
    FROM ({changes_sql}) WHERE doc IS NOT NULL
    UNION ALL
    SELECT row_id, source, document_id, timestamp, list_append(path, entry.key),
           depth + (json_type(p.value) <> 'OBJECT')::INTEGER, coalesce(entry.value, 'null'::JSON)
    FROM (SELECT *, unnest(map_entries(members::JSON::MAP(VARCHAR, JSON))) AS entry
          FROM (SELECT *, {object_sql} AS members FROM nodes n)) p),
typed AS (
    SELECT *, 'data_' || array_to_string(path, '_') AS name,
           CASE json_type(value) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
                WHEN 'NULL' THEN 'null' WHEN 'DOUBLE' THEN 'double'
                ELSE if(try_cast(value::VARCHAR AS BIGINT) IS NULL, 'double', 'bigint') END AS type
    FROM nodes n WHERE {object_sql} IS NULL)
SELECT *, if(type IN ('bigint', 'double'), 'number', type) AS kind,
       if(type IN ('string', 'boolean'), json_extract_string(value, '$'), NULL) AS text_value,
       if(type IN ('bigint', 'double'), try_cast(value::VARCHAR AS DOUBLE), NULL) AS number_value,
       if(type = 'array', json_array_length(value), NULL)::INTEGER AS array_length
FROM typed"""


JSON_COLUMNS = f"""
WITH all_cells AS ({_cells('raw_transactions')} UNION ALL {_cells('raw_users')} UNION ALL {_cells('raw_analytics')}),
checked AS (
    SELECT *, {starts_with_bracket('text', '{')} AS curly, {starts_with_bracket('text', '[')} AS square,
           {is_json('text')} AND {has_unique_keys('text')} AS valid
    FROM all_cells)
SELECT source, column_name, count(text) AS cells, count(*) FILTER (curly AND valid) AS objects,
       count(*) FILTER (square AND valid) AS arrays, count(*) FILTER ((curly OR square) AND NOT valid) AS broken,
       2 * (objects + arrays) > cells AS is_json
FROM checked GROUP BY source, column_name"""

SCALAR_TYPES = f"""
WITH kinds AS (
    SELECT column_name,
           CASE WHEN text IS NULL THEN 'null' WHEN text IN ('true', 'false') THEN 'boolean'
                WHEN regexp_full_match(text, '-?(0|[1-9][0-9]*)') AND try_cast(text AS BIGINT) IS NOT NULL
                    THEN 'integer'
                WHEN regexp_full_match(text, '-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?') THEN 'float'
                ELSE 'string' END AS kind
    FROM ({_cells('raw_analytics')}))
SELECT column_name, count(*) FILTER (kind = 'null') AS nulls, count(*) FILTER (kind = 'boolean') AS booleans,
       count(*) FILTER (kind = 'integer') AS integers, count(*) FILTER (kind = 'float') AS floats,
       count(*) FILTER (kind = 'string') AS strings,
       CASE WHEN column_name IN ('user_id', 'app_version') OR strings > 0 THEN 'string'
            WHEN booleans > 0 THEN if(integers + floats > 0, 'string', 'boolean')
            WHEN floats > 0 THEN 'double' WHEN integers > 0 THEN 'bigint' ELSE 'string' END AS inferred_type
FROM kinds GROUP BY column_name"""

USER_LEAVES = f"""
SELECT document_id, timestamp, name, kind, text_value, number_value, array_length FROM ({_leaves(USERS)})"""

_EMBEDDED_DOCUMENT = document("json_extract_string(n.value, '$')")

EMBEDDED_LEAVES = f"""
SELECT source, document_id, name, depth, kind, text_value, number_value, array_length
FROM ({_leaves(CHANGES, _EMBEDDED_DOCUMENT)}) WHERE depth > 0"""

FLAT_SCHEMA = f"""
SELECT source, name,
       CASE WHEN count(DISTINCT type) = 1 THEN min(type) WHEN bool_and(kind = 'number') THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(DISTINCT row_id) AS documents
FROM ({_leaves(CHANGES)}) WHERE kind <> 'null' GROUP BY source, name"""

NAME_COLLISIONS = f"""
SELECT * FROM (
    SELECT source,
           array_to_string(list_transform(l.path, lambda k: '/' || replace(replace(k, '~', '~0'), '/', '~1')), '')
               AS path,
           translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS flat_name,
           count(*) AS documents
    FROM ({_leaves(CHANGES)}) l GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY source, flat_name) > 1"""

SCHEMA_DRIFT = f"""
WITH months AS (
    SELECT *, lag(month) OVER (PARTITION BY source ORDER BY month) AS earlier
    FROM (SELECT DISTINCT source, date_trunc('month', timestamp)::DATE AS month FROM ({CHANGES})
          WHERE doc IS NOT NULL AND timestamp IS NOT NULL)),
pairs AS (
    SELECT source, date_trunc('month', timestamp)::DATE AS month, name, kind, count(DISTINCT row_id) AS documents
    FROM ({_leaves(CHANGES)}) WHERE kind <> 'null' GROUP BY ALL),
now AS (SELECT * FROM pairs WHERE month IS NOT NULL),
past AS (
    SELECT m.source, m.month, name, kind, documents
    FROM months m JOIN pairs p ON p.source = m.source AND p.month = m.earlier)
SELECT source, month, name, kind, if(past.documents IS NULL, 'appeared', 'vanished') AS change,
       coalesce(now.documents, past.documents) AS documents
FROM now FULL JOIN past USING (source, month, name, kind) WHERE now.documents IS NULL OR past.documents IS NULL"""

REJECTS = f"""
SELECT source, document_id, time_text AS timestamp, data,
       CASE WHEN NOT {is_json('data')} THEN 'invalid_json' WHEN NOT {starts_with_bracket('data', '{')} THEN 'not_object'
            ELSE 'duplicate_key' END AS reason
FROM ({CHANGES}) WHERE data IS NOT NULL AND doc IS NULL"""

_RULES = [
    ("changes", "no_time", "true", "timestamp IS NULL"),
    ("changes", "no_document", "operation IS DISTINCT FROM 'DELETE'", "doc IS NULL"),
    ("events", "no_time", "true", "event_time IS NULL"),
    ("events", "no_user", "true", "user_id IS NULL"),
    ("entries", "no_user", "doc IS NOT NULL", "coalesce(user_id, '') = ''"),
    (
        "entries",
        "no_amount",
        "doc IS NOT NULL",
        f"{number(json_member('amount'))} IS NULL",
    ),
    (
        "entries",
        "negative_amount",
        "doc IS NOT NULL",
        f"{number(json_member('amount'))} < 0",
    ),
    (
        "entries",
        "other_type",
        "doc IS NOT NULL",
        "coalesce(transaction_type, '') NOT IN ('credit', 'debit')",
    ),
    ("accounts", "no_user", "doc IS NOT NULL", "coalesce(user_id, '') = ''"),
    ("accounts", "stars_range", "doc IS NOT NULL", "stars NOT BETWEEN 1 AND 5"),
    (
        "accounts",
        "activity_before_signup",
        "doc IS NOT NULL",
        "last_activity_at < signup_at",
    ),
]

RULE_FAILURES = f"""
WITH changes AS ({CHANGES}), entries AS ({TRANSACTIONS}), accounts AS ({USERS}),
     events AS (SELECT 'raw_analytics' AS source, * FROM ({EVENTS}))
""" + " UNION ALL ".join(
    f"""SELECT source, '{rule}' AS rule, count(*) FILTER ({applies}) AS checked_rows,
               count(*) FILTER (({applies}) AND ({fails})) AS failed_rows FROM {table} GROUP BY source"""
    for table, rule, applies, fails in _RULES
)

UNREADABLE_VALUES = f"""
SELECT source, field, bad_value, count(*) AS row_count FROM (
    SELECT source, 'timestamp' AS field, time_text AS bad_value FROM ({CHANGES}) WHERE timestamp IS NULL
    UNION ALL
    SELECT 'raw_analytics', 'event_time', {cell('event_time')} FROM raw_analytics WHERE {time('event_time')} IS NULL
    UNION ALL
    SELECT source, 'data_amount', {json_member('amount')} FROM ({TRANSACTIONS}) WHERE {number(json_member('amount'))} IS NULL
    UNION ALL
    SELECT source, 'data_rating_stars', {json_member('rating.stars')} FROM ({USERS}) WHERE stars IS NULL)
WHERE bad_value IS NOT NULL GROUP BY ALL"""

COLUMN_STATS = f"""
SELECT column_name, coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS nulls, count(text) AS distinct_values,
       max(length(text))::INTEGER AS max_length,
       first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL) AS top_value,
       max(n) FILTER (text IS NOT NULL) AS top_rows
FROM (SELECT column_name, text, count(*) AS n FROM ({_cells('raw_analytics')}) GROUP BY ALL) GROUP BY column_name"""

FLOAT_DRIFT = f"""
SELECT user_id, count(*) AS amounts,
       count(*) FILTER (abs(amount - printf('%.12f', float_amount)::DECIMAL(38,12)) > 0.001) AS drifting_amounts,
       sum(amount)::DOUBLE AS exact_total, sum(float_amount) AS float_total
FROM ({TRANSACTIONS}) WHERE user_id IS NOT NULL AND amount IS NOT NULL GROUP BY user_id HAVING drifting_amounts > 0"""

EXPORT_DELAYS = f"""
SELECT source, export_date, count(*) AS row_count, count(*) - count(delay) AS unknown_rows,
       count(*) FILTER (delay > 1) AS late_rows, max(delay)::INTEGER AS max_delay_days
FROM (SELECT *, export_date - timestamp::DATE AS delay FROM ({CHANGES})) GROUP BY source, export_date"""

PROFILE_COVERAGE = f"""
SELECT user_id, bool_or(seen = 'credit') AS has_credit, bool_or(seen = 'debit') AS has_debit,
       bool_or(seen = 'document') AS has_document, bool_or(seen = 'event') AS has_analytics,
       has_credit AND has_debit AND has_document AND has_analytics AS in_profile
FROM (SELECT user_id, if(transaction_type IN ('credit', 'debit'), transaction_type, 'other') AS seen
      FROM ({TRANSACTIONS})
      UNION ALL SELECT user_id, 'document' FROM ({USERS}) UNION ALL SELECT user_id, 'event' FROM ({EVENTS}))
WHERE user_id IS NOT NULL GROUP BY user_id"""

OVERCOUNTED_USERS = f"""
SELECT user_id, count(*) FILTER (logged) AS logged_rows, count(*) FILTER (NOT logged) AS current_entries,
       sum(if(logged, value, 0))::DOUBLE AS logged_amount, sum(if(logged, 0, value))::DOUBLE AS current_amount,
       sum(if(logged, value, -value))::DOUBLE AS surplus_amount
FROM (SELECT user_id, coalesce(amount, 0) AS value, true AS logged FROM ({TRANSACTIONS})
      UNION ALL SELECT user_id, coalesce(amount, 0), false FROM ({EXACT_CURRENT_ENTRIES}))
WHERE user_id IS NOT NULL GROUP BY user_id HAVING logged_rows > current_entries"""

TRANSACTION_COVERAGE = f"""
SELECT CASE WHEN user_id IS NULL THEN 'no_user' WHEN NOT (has_credit AND has_debit) THEN 'one_sided'
            WHEN NOT has_document THEN 'no_document' WHEN NOT has_analytics THEN 'no_analytics'
            ELSE 'profiled' END AS fate,
       count(*) AS row_count, count(DISTINCT user_id) AS users, coalesce(sum(t.amount), 0)::DOUBLE AS amount
FROM ({TRANSACTIONS}) t LEFT JOIN ({PROFILE_COVERAGE}) USING (user_id) GROUP BY fate"""
