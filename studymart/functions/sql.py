"""DuckDB SQL that states what the queries in this package return. The tests compare both."""


def explode_list_sql(column: str) -> str:
    """A select-list expression with one row for each trimmed piece of a list column."""
    return f"trim(unnest(string_split(nullif({column}, ''), ';')), ' ')"


IS_MONTH = "regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}')"
IS_DAY = "regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"

PARSED_START = f"""CASE
    WHEN start_date LIKE '0000%' THEN NULL
    WHEN {IS_DAY} OR {IS_MONTH} THEN try_cast(left(start_date || '-01', 10) AS DATE)
END"""

START_SHAPE = f"""CASE
    WHEN coalesce(start_date, '') = '' THEN 'missing'
    WHEN NOT ({IS_DAY} OR {IS_MONTH}) THEN 'other'
    WHEN {PARSED_START} IS NULL THEN 'impossible'
    WHEN {IS_DAY} THEN 'day'
    ELSE 'month'
END"""

_START_TEXTS = "FROM staging_trials SELECT source_row, start_date AS start_text"

REGEX_MATCH = f"{_START_TEXTS}, {IS_MONTH} AS is_month, {IS_DAY} AS is_day"

CONCAT_TEXT = f"{_START_TEXTS}, start_date || if({IS_MONTH}, '-01', '') AS day_text"

PARSE_DATE = f"{_START_TEXTS}, if({IS_DAY}, {PARSED_START}, NULL) AS start_day"

CASE_WHEN = f"{_START_TEXTS}, {START_SHAPE} AS shape"

SPLIT_LIST = """
SELECT source_row, len(list)::INT AS pieces, list[1] AS first_piece, list[-1] AS last_piece
FROM (
    SELECT source_row, if(conditions = '', [], string_split(conditions, ';')) AS list
    FROM staging_trials
)
"""

TRIM_TEXT = """
SELECT DISTINCT piece, trim(piece, ' ') AS condition_name
FROM (SELECT unnest(string_split(nullif(conditions, ''), ';')) AS piece FROM staging_trials)
"""
