"""DuckDB SQL that states what the queries in this package return. The tests compare both."""

from studymart.schemas import MODEL_TABLES, STAGING

CREATE_TABLES = " UNION ALL ".join(f"""
    SELECT
        '{table}' AS table_name,
        string_agg(column_name || ' ' || replace(lower(column_type), 'varchar', 'string'), ', ')
            AS table_columns,
        (SELECT count(*) FROM {table}) AS row_count
    FROM (DESCRIBE {table})
    """ for table in (STAGING, *MODEL_TABLES))

APPEND_ROWS = """
FROM organizations
UNION ALL
SELECT
    (SELECT coalesce(max(organization_id), 0) FROM organizations)
        + row_number() OVER (ORDER BY name NULLS FIRST, class NULLS FIRST),
    name,
    class
FROM (
    SELECT DISTINCT organization_full_name AS name, organization_class AS class FROM staging_trials
)
"""

CREATE_VIEW = """
SELECT condition_name, count(*) AS links
FROM trial_conditions JOIN conditions USING (condition_id) GROUP BY ALL
"""

SCAN_TABLE = "FROM trials"
