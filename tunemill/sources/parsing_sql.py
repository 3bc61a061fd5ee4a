"""DuckDB common table expressions that parse the raw tables, shared by the SQL modules."""

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
QUOTED_FIELD_PATTERN = r'"(?:[^"]|"")*"'


def trim_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing spaces and control characters."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def parse_integer_sql(expr: str, data_type: str = "INTEGER") -> str:
    """Return SQL that parses a string as an integer, yielding null if invalid."""
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), try_cast({expr} AS {data_type}), NULL)"


def parse_decimal_sql(expr: str, data_type: str = "DOUBLE") -> str:
    """Return SQL that parses a string as a finite number, yielding null if invalid."""
    cast_expr = f"try_cast({expr} AS {data_type})"
    return f"if(regexp_full_match({expr}, '{DECIMAL_PATTERN}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses a string as an ISO date, yielding null if invalid."""
    format_check = (
        rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001'"
    )
    return f"if({format_check}, try_cast({expr} AS DATE), NULL)"


def mean(column: str) -> str:
    """Return SQL for `avg_<column>`, the mean of the column's finite values."""
    return f"avg({column}::DOUBLE) FILTER (isfinite({column})) AS avg_{column}"


def split_words_sql(expr: str) -> str:
    """Return SQL that splits a line into a list of words."""
    return rf"regexp_split_to_array({trim_sql(expr)}, '[\x09-\x0d ]+')"


ARTISTS_SQL = """list_distinct(list_filter(
    list_transform(string_split(artists, ','), lambda a: trim(a, ' ')), lambda a: a <> ''))"""

WORDS_CTE = f"""words AS (
    SELECT book_id, uploaded_at, unnest({split_words_sql("line_text")}) AS word FROM book_lines)"""

TERMS_CTE = r"""pieces AS (
    SELECT book_id, byte_offset, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, regexp_split_to_array(line_text, '[\x00-\x20]') AS parts FROM book_lines)),
terms AS (
    SELECT book_id, byte_offset, place,
        translate(regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
    FROM pieces WHERE term <> '')"""

REPORT_ROWS_CTE = f"""raw_fields AS (
    SELECT *, regexp_extract_all(
        if(len(string_split(line_text, '"')) % 2 = 0, '"', '') || line_text || ',',
        '((?:[^",]|"[^"]*")*),', 1) AS f
    FROM chart_lines),
report_texts AS (
    SELECT file_id, line_no, delivered_at, len(f) AS field_count,
        replace({trim_sql("f[2]")}, '#', '')[2:-2] AS song,
        {trim_sql("f[7]")}[2:-2] AS country_text,
        f[8][2:-2] AS date_text,
        {trim_sql("f[14][2:-2]")} AS value_text
    FROM raw_fields),
report_lines AS (
    SELECT file_id, line_no, delivered_at, song,
        if({trim_sql("country_text")} = '', 'GLOBAL', country_text) AS country,
        {parse_integer_sql("date_text[1:4]")} AS chart_year,
        {parse_integer_sql("date_text[6:7]")} AS chart_month,
        {parse_decimal_sql("value_text", "DECIMAL(28, 6)")} AS danceability,
        CASE WHEN field_count < 14 THEN 'short'
            WHEN {trim_sql("date_text")} = '' THEN 'no_date'
            WHEN value_text = '' THEN 'no_danceability'
            WHEN length(date_text) < 7 OR chart_year + chart_month + danceability IS NULL
                THEN 'bad_number'
            ELSE 'ok' END AS verdict
    FROM report_texts),
report_rows AS (SELECT * FROM report_lines WHERE verdict = 'ok')"""

ENTRIES_CTE = f"""entry_fields AS (
    SELECT *, list_transform(regexp_extract_all(line_text, '{QUOTED_FIELD_PATTERN}'),
        lambda field: replace(field[2:-2], '""', '"')) AS f
    FROM chart_lines WHERE regexp_full_match(line_text, '{QUOTED_FIELD_PATTERN}(,{QUOTED_FIELD_PATTERN}){{24}}')),
entries AS (
    SELECT file_id, line_no, delivered_at, f[1] AS track_id, f[2] AS song, f[3] AS artists,
        try_cast(f[4] AS INTEGER) AS daily_rank,
        if(trim(f[7], ' ') = '', 'GLOBAL', f[7]) AS country,
        {parse_date_sql("f[8]")} AS snapshot_date,
        date_trunc('month', snapshot_date)::DATE AS month_start,
        {parse_decimal_sql("f[14]")} AS danceability
    FROM entry_fields WHERE snapshot_date IS NOT NULL AND regexp_full_match(f[4], '[0-9]{{1,9}}')),
last_entries AS (
    SELECT * FROM entries QUALIFY row_number() OVER (
        PARTITION BY country, snapshot_date, track_id
        ORDER BY delivered_at DESC, file_id DESC, line_no DESC) = 1)"""

SONG_FIELDS_CTE = f"""song_fields AS (
    SELECT file_id, line_no, delivered_at,
        list_transform(regexp_extract_all(line_text || ',', '({QUOTED_FIELD_PATTERN}|[^",]*),', 1),
            lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)) AS f
    FROM song_lines WHERE regexp_full_match(line_text || ',', '(({QUOTED_FIELD_PATTERN}|[^",]*),){{16}}'))"""

PLAYS_CTE = """bodies AS (
    SELECT * EXCLUDE (body), if(try(json_type(body)) = 'OBJECT', body, NULL) AS body
    FROM (SELECT *, try(decode(payload)) AS body FROM play_messages)),
messages AS (
    SELECT * EXCLUDE (body),
        if(json_type(body, '$.id') IN ('BIGINT', 'UBIGINT'),
            try_cast(body ->> '$.id' AS INTEGER), NULL)::BIGINT AS play_id,
        body ->> '$.name' AS listener,
        body ->> '$.song' AS song,
        body ->> '$.time' AS play_time,
        try_cast(split_part(play_time, ' ', 2)[1:2] AS INTEGER) AS play_hour,
        split_part(play_time, ' ', 1) AS play_date,
        CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'no_payload'
            WHEN body IS NULL THEN 'not_object'
            WHEN listener IS NULL OR song IS NULL OR play_time IS NULL THEN 'missing_field'
            WHEN NOT regexp_full_match(play_time, '[^ ]* [0-9]{2}[^ ]*') THEN 'bad_time'
            ELSE 'ok' END AS verdict
    FROM bodies),
delivered_plays AS (SELECT * FROM messages WHERE verdict = 'ok'),
distinct_plays AS (SELECT DISTINCT * FROM delivered_plays),
original_plays AS (
    SELECT * FROM delivered_plays QUALIFY row_number() OVER (
        PARTITION BY payload ORDER BY received_at, partition_id, msg_offset) = 1)"""

JOINED_PLAYS_CTE = f"""{PLAYS_CTE},
joined_plays AS (
    SELECT *, received_at AS written_at FROM delivered_plays JOIN songs ON song = song_name),
winning_plays AS (
    SELECT * FROM joined_plays QUALIFY row_number() OVER (
        PARTITION BY listener, play_time
        ORDER BY received_at DESC, partition_id DESC, msg_offset DESC, song_id DESC) = 1)"""

DATED_PLAYS_CTE = f"""dated_plays AS (
    SELECT *, {parse_date_sql("play_date")} AS play_day,
        date_trunc('month', play_day)::DATE AS month_start,
        date_trunc('week', play_day)::DATE AS week_start
    FROM listening_history WHERE play_day IS NOT NULL)"""
