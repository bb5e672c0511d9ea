"""DuckDB reference SQL for the parsed exports and the CSV readers.

Each package has a module like this one: a deliberately simple reference implementation of its queries,
which the tests compare with the Spark results. The queries expect the raw tables to be registered as views.
"""

RUN_TIME = "TIMESTAMP '2022-05-01'"


def cell(column_name: str) -> str:
    """Build SQL that reads a column as text, treating ``''`` and ``'null'`` as null."""
    return f"nullif(nullif({column_name}, ''), 'null')"


def json_member(path: str) -> str:
    """Build SQL that extracts the string at a dotted JSON path from the ``doc`` column."""
    return f"json_extract_string(doc, '$.{path}')"


def as_integer(expr: str) -> str:
    """Build SQL that parses a string as an integer."""
    return f"if(regexp_full_match({expr}, ' *-?(0|[1-9][0-9]{{0,9}}) *'), try_cast({expr} AS BIGINT), NULL)"


def number(expr: str, sql_type: str = "DOUBLE") -> str:
    """Build SQL that parses a string as a finite number."""
    value = f"try_cast(trim({expr}) AS {sql_type})"
    matches_format = f"regexp_full_match({expr}, ' *-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)? *')"
    return f"if({matches_format} AND isfinite({value}), {value}, NULL)"


def epoch_to_timestamp(expr: str) -> str:
    """Build SQL that converts integer epoch seconds to a timestamp."""
    return f"make_timestamp({as_integer(expr)} * 1000000)"


def time(expr: str) -> str:
    """Build SQL that parses a string as a UTC timestamp."""
    time_pattern = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?(Z| UTC|[+-][0-9]{2}:[0-5][0-9])?"
    matches_format = f"regexp_full_match({expr}, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T]{time_pattern})? *')"
    local_timestamp = f"try_cast(regexp_replace(trim({expr}), '(Z| UTC|[+-]..:..)$', '') AS TIMESTAMP)"
    offset = f"try_cast(ltrim(regexp_extract(trim({expr}), '[+-]..:..$'), '+') || ':00' AS INTERVAL)"
    return f"if({matches_format} AND trim({expr}) >= '0001', {local_timestamp} - coalesce({offset}, INTERVAL 0 HOUR), {epoch_to_timestamp(expr)})"


def is_json(expr: str) -> str:
    """Build SQL that checks for one standard JSON value; DuckDB alone also accepts NaN and trailing commas."""
    without_strings = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"(json_valid({expr}) AND NOT regexp_matches({without_strings}, '(?i)nan|inf|,\s*[\]}}]'))"


def has_unique_keys(expr: str) -> str:
    """Build SQL that checks that no object in a valid JSON value has duplicate keys."""
    nodes = f"json_tree(if(json_valid({expr}), {expr}, '0'))"
    return (
        f"(SELECT count(*) = count(DISTINCT (node.parent, node.key)) FROM {nodes} node)"
    )


def starts_with_bracket(expr: str, bracket: str) -> str:
    """Build SQL that checks whether a string starts with ``bracket``, ignoring leading JSON whitespace."""
    return rf"regexp_matches({expr}, '^[ \t\r\n]*\{bracket}')"


def document(expr: str) -> str:
    """Build SQL that returns the string if it is a valid JSON object with unique keys, and null otherwise."""
    return f"if({starts_with_bracket(expr, '{')} AND {is_json(expr)} AND {has_unique_keys(expr)}, {expr}, NULL)"


def _changes(table: str) -> str:
    return f"""
SELECT '{table}' AS source, {cell('r.document_id')} AS document_id, {cell('r.timestamp')} AS time_text,
       {time('r.timestamp')} AS timestamp, {cell('r.operation')} AS operation, {cell('r.data')} AS data,
       ({time('r.export_date')})::DATE AS export_date, {document('r.data')} AS doc
FROM {table} r"""


CHANGES = f"{_changes('raw_transactions')} UNION ALL {_changes('raw_users')}"

TRANSACTIONS = f"""
SELECT *, {json_member('user_id')} AS user_id, {json_member('customer_id')} AS customer_id,
       {json_member('transaction_type')} AS transaction_type, {number(json_member('amount'), 'DECIMAL(18,2)')} AS amount,
       {number(json_member('amount'), 'FLOAT')}::DOUBLE AS float_amount, {epoch_to_timestamp(json_member('entered_at._seconds'))} AS entered_at
FROM ({_changes('raw_transactions')})"""

USERS = f"""
SELECT *, {json_member('id')} AS user_id, {json_member('business.name')} AS business_name,
       {json_member('business.type')} AS business_type, {json_member('referred_by')} AS referred_by,
       {number(json_member('rating.stars'))} AS stars, {epoch_to_timestamp(json_member('rating.rated_timestamp._seconds'))} AS rated_at,
       {epoch_to_timestamp(json_member('user_signup_date._seconds'))} AS signup_at,
       {epoch_to_timestamp(json_member('user_last_activity._seconds'))} AS last_activity_at
FROM ({_changes('raw_users')})"""

EVENTS = f"""
SELECT seq, {cell('r.user_id')} AS user_id, {time('r.event_time')} AS event_time, {cell('r.event_name')} AS event_name,
       {cell('r.device_id')} AS device_id, {cell('r.device_language')} AS device_language,
       {cell('r.city_geoip')} AS city_geoip, {cell('r.app_version')} AS app_version,
       {cell('r.device_model')} AS device_model, {as_integer('r.engagement_ms')} AS engagement_ms,
       {number('r.screen_scale')} AS screen_scale,
       CASE r.is_offline WHEN 'true' THEN true WHEN 'false' THEN false END AS is_offline,
       {cell('r.carrier_code')} AS carrier_code, ({time('r.export_date')})::DATE AS export_date
FROM raw_analytics r"""

_FIELD = '("([^"]|"")*"|[^",]*)'

_BODY_LINES = """
SELECT file_name, line_no, line, regexp_replace(first(line) OVER file, '^' || chr(65279), '') AS header
FROM raw_csv_lines
WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
QUALIFY row_number() OVER file > 1"""


def _fields(line: str) -> str:
    unquoted = """nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')"""
    return f"list_transform(regexp_extract_all(',' || {line}, ',{_FIELD}', 1), lambda f: {unquoted})"


def _parsed(records_sql: str, passthrough_columns: str) -> str:
    values = ", ".join(
        f"if(quoted_well, fields[list_position(names, '{name}')], NULL) AS {name}"
        for name in ("document_id", "timestamp", "operation", "data")
    )
    return f"""
SELECT {passthrough_columns},
       CASE WHEN NOT quoted_well THEN 'bad_quotes' WHEN len(fields) < len(names) THEN 'short'
            WHEN len(fields) > len(names) THEN 'long' ELSE 'ok' END AS status,
       {values}
FROM (SELECT *, {_fields('line')} AS fields, {_fields('header')} AS names,
             regexp_full_match(line, '{_FIELD}(,{_FIELD})*') AND regexp_full_match(header, '{_FIELD}(,{_FIELD})*')
                 AS quoted_well
      FROM ({records_sql}))"""


CSV_RECORDS = _parsed(
    f"SELECT * FROM ({_BODY_LINES}) WHERE line <> ''", "file_name, line_no"
)

MULTILINE_CSV_RECORDS = _parsed(
    f"""
WITH counted AS (SELECT *, length(line) - length(replace(line, '"', '')) AS quotes FROM ({_BODY_LINES})),
marked AS (
    SELECT *, (sum(quotes) OVER (PARTITION BY file_name ORDER BY line_no) - quotes) % 2 = 0 AS opens FROM counted),
numbered AS (SELECT *, count_if(opens) OVER (PARTITION BY file_name ORDER BY line_no) AS record FROM marked),
joined AS (
    SELECT file_name, header, min(n.line_no) AS line_no, count(*) AS line_count,
           string_agg(n.line, chr(10) ORDER BY n.line_no) AS line
    FROM numbered n GROUP BY file_name, header, record)
SELECT * FROM joined WHERE line <> ''""",
    "file_name, line_no, line_count",
)

FILE_HEALTH = f"""
SELECT file_name, count(*) FILTER (status = 'ok') AS ok_records, count(*) FILTER (status = 'short') AS short_records,
       count(*) FILTER (status = 'long') AS long_records, count(*) FILTER (status = 'bad_quotes') AS bad_quotes_records,
       sum(if(status = 'bad_quotes', line_count, 0))::BIGINT AS lost_lines,
       min(line_no) FILTER (status <> 'ok') AS first_bad_line
FROM (SELECT DISTINCT file_name FROM raw_csv_lines) LEFT JOIN ({MULTILINE_CSV_RECORDS}) USING (file_name)
GROUP BY file_name"""

SALVAGED_TRANSACTIONS = f"""
SELECT {cell('r.document_id')} AS document_id, {time('r.timestamp')} AS timestamp, {cell('r.operation')} AS operation,
       {json_member('user_id')} AS data_user_id, {json_member('customer_id')} AS data_customer_id,
       {number(json_member('amount'), 'FLOAT')} AS data_amount, {json_member('transaction_type')} AS data_transaction_type,
       {as_integer(json_member('entered_at._seconds'))} AS data_entered_at__seconds, {json_member('note')} AS data_note,
       {json_member('payment.method')} AS data_payment_method,
       {number(json_member('payment.fee.amount'))} AS data_payment_fee_amount, file_name, line_no, status
FROM (SELECT *, {document('data')} AS doc FROM ({MULTILINE_CSV_RECORDS})) r WHERE status <> 'bad_quotes'
"""
