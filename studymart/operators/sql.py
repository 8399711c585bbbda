"""DuckDB reference SQL for the queries in this package. Tests check that the results match."""

from studymart.functions.sql import PARSED_START, explode_list_sql

PROJECT_RENAME = f"""
SELECT
    source_row, brief_title, full_title, responsible_party, study_type, primary_purpose,
    phases AS phase, overall_status AS status, {PARSED_START} AS start_date, standard_age,
    organization_full_name AS organization_name, organization_class
FROM staging_trials
"""

FILTER_NOT_NULL = (
    "SELECT source_row, conditions FROM staging_trials WHERE conditions IS NOT NULL"
)

EXPLODE_LIST = " UNION ALL ".join(f"""
    SELECT
        source_row,
        '{column}' AS list_name,
        generate_subscripts(string_split(nullif({column}, ''), ';'), 1)::INT AS piece_no,
        {explode_list_sql(column)} AS piece
    FROM staging_trials
    """ for column in ("conditions", "interventions"))

ASSIGN_IDS = """
SELECT
    source_row, organization_full_name, brief_title,
    row_number() OVER (
        ORDER BY organization_full_name NULLS FIRST, brief_title NULLS FIRST, source_row
    ) AS row_id
FROM staging_trials
"""

JOIN_LOOKUP = """
SELECT source_row, organization_id
FROM staging_trials JOIN organizations ON organization_name = organization_full_name
"""

JOIN_ON_TITLE = """
SELECT trial_id, brief_title, count(*) AS staging_rows, min(source_row) AS first_source_row
FROM trials JOIN staging_trials USING (brief_title)
GROUP BY ALL
"""

JOIN_LATERAL = f"""
SELECT DISTINCT trial_id, {explode_list_sql("interventions")} AS intervention_name
FROM trials JOIN staging_trials USING (brief_title)
"""

JOIN_ON_TOKEN = f"""
SELECT source_row, condition_name, condition_id
FROM (SELECT source_row, {explode_list_sql("conditions")} AS condition_name FROM staging_trials)
JOIN conditions USING (condition_name)
"""

JOIN_DIMENSION = """
SELECT trial_id, organization_id, organization_name, organization_class
FROM trials JOIN organizations USING (organization_id)
"""

JOIN_BRIDGES = """
SELECT
    trial_id,
    count(DISTINCT studied.link) AS conditions,
    count(DISTINCT tested.link) AS interventions,
    count(*) AS combinations
FROM (SELECT *, row_number() OVER () AS link FROM trial_conditions) studied
JOIN (SELECT *, row_number() OVER () AS link FROM trial_interventions) tested USING (trial_id)
JOIN conditions USING (condition_id)
JOIN interventions USING (intervention_id)
GROUP BY ALL
"""

COUNT_ROWS = "SELECT count(*) AS row_count FROM staging_trials"

COUNT_BY = "SELECT status, count(*) AS trials FROM trials GROUP BY ALL"

COUNT_VALUES_BY = (
    "SELECT status, count(start_date) AS dated_trials FROM trials GROUP BY ALL"
)

COUNT_BY_PAIR = "SELECT study_type, phase, count(*) AS trials FROM trials GROUP BY ALL"

DISTINCT_ROWS = """
SELECT DISTINCT organization_full_name AS organization_name, organization_class FROM staging_trials
"""

SORT_DESC = """
SELECT primary_purpose, count(*) AS trials FROM trials GROUP BY ALL ORDER BY 2 DESC, 1 NULLS FIRST
"""

LIMIT_ROWS = "FROM trials ORDER BY trial_id LIMIT 10"

TOP_K = """
SELECT trial_id, count(*) AS links FROM trial_conditions GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10
"""
