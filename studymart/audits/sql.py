"""DuckDB SQL that states what the queries in this package return. The tests compare both."""

from studymart.audits.queries import CHECKED_FOREIGN_KEYS, CHECKED_PRIMARY_KEYS
from studymart.functions.sql import explode_list_sql
from studymart.plans.sql import BUILT_COUNTS, BUILT_MODEL
from studymart.reports.sql import INTERVENTION_LINKS
from studymart.schemas import MODEL_TABLES, RECORD_COLUMNS, STAGING

TABLE_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in (STAGING, *MODEL_TABLES)
)

CHECK_PRIMARY_KEY = " UNION ALL ".join(f"""
    SELECT
        '{table}' AS table_name,
        {key[0]} AS key_1,
        {key[1] if len(key) > 1 else "NULL::BIGINT"} AS key_2,
        count(*) AS row_count,
        if({key[0]} IS NULL OR {key[-1]} IS NULL, 'null_key', 'repeated') AS problem
    FROM {table} GROUP BY {", ".join(key)} HAVING row_count > 1 OR problem = 'null_key'
    """ for table, key in CHECKED_PRIMARY_KEYS.items())

CHECK_FOREIGN_KEY = " UNION ALL ".join(f"""
    SELECT
        '{table}' AS table_name, '{column}' AS column_name,
        {column} AS missing_id, count(*) AS row_count
    FROM {table} ANTI JOIN {parent} USING ({column})
    WHERE {column} IS NOT NULL GROUP BY {column}
    """ for table, column, parent in CHECKED_FOREIGN_KEYS)

STAGING_COLUMN_PROFILE = " UNION ALL ".join(f"""(
    WITH cells AS (SELECT {column} AS cell FROM staging_trials),
    commonest AS (
        SELECT cell, count(*) AS n FROM cells WHERE cell IS NOT NULL
        GROUP BY ALL ORDER BY n DESC, cell LIMIT 1
    )
    SELECT
        '{column}' AS column_name,
        count(*) - count(cell) AS null_rows,
        count(*) FILTER (cell = '') AS empty_rows,
        count(*) FILTER (cell <> trim(cell, ' ')) AS padded_rows,
        count(DISTINCT cell) AS distinct_values,
        max(length(cell))::INT AS max_length,
        (SELECT cell FROM commonest) AS top_value,
        coalesce((SELECT n FROM commonest), 0) AS top_value_rows
    FROM cells
    )""" for column in RECORD_COLUMNS)

REPEATED_STAGING_ROWS = f"""
SELECT
    min(source_row) AS first_source_row, max(source_row) AS last_source_row, count(*) AS copies,
    organization_full_name, brief_title
FROM staging_trials GROUP BY {", ".join(RECORD_COLUMNS)} HAVING copies > 1
"""

ORGANIZATION_LOOKUP_AUDIT = """
SELECT
    organization_full_name AS organization_name,
    count(*) AS staging_rows,
    count(DISTINCT [organization_class]) AS classes,
    if(organization_full_name IS NULL, 0, staging_rows * classes) AS trials,
    trials - staging_rows AS surplus
FROM staging_trials
GROUP BY organization_full_name
HAVING organization_full_name IS NULL OR classes > 1
"""

SHARED_TITLE_AUDIT = f"""
WITH own AS (SELECT DISTINCT source_row, {explode_list_sql("conditions")} AS piece FROM staging_trials)
SELECT
    brief_title,
    count(DISTINCT source_row) AS staging_rows,
    count(DISTINCT organization_full_name) AS organization_count,
    count(DISTINCT piece) AS condition_count,
    staging_rows * condition_count - count(piece) AS borrowed
FROM staging_trials LEFT JOIN own USING (source_row)
WHERE brief_title IS NOT NULL
GROUP BY brief_title HAVING staging_rows > 1
"""

MODEL_SIZE_FORECAST = f"""
WITH source AS (FROM staging_trials), {BUILT_MODEL},
sponsored AS (FROM source WHERE organization_full_name IS NOT NULL)
SELECT table_name, row_count AS rows_by_name, CASE table_name
    WHEN 'trials' THEN (SELECT count(*) FROM sponsored)
    WHEN 'trial_conditions' THEN (
        SELECT count(DISTINCT own) FROM listed_conditions own SEMI JOIN sponsored USING (source_row)
    )
    WHEN 'trial_interventions' THEN (
        SELECT count(DISTINCT own)
        FROM listed_interventions own SEMI JOIN sponsored USING (source_row)
    )
    ELSE row_count
END AS rows_exact
FROM ({BUILT_COUNTS})
"""

INTERVENTION_INFLATION_AUDIT = f"""
SELECT
    intervention_name,
    count(DISTINCT intervention_id) AS linked_ids,
    count(*) AS usage_count,
    count(DISTINCT trial_id) AS trials,
    rank() OVER (ORDER BY count(*) DESC) AS usage_rank,
    rank() OVER (ORDER BY count(DISTINCT trial_id) DESC) AS trial_rank
FROM {INTERVENTION_LINKS} GROUP BY intervention_name
"""

UNUSED_DIMENSION_ROWS = """
SELECT 'organizations' AS table_name, organization_id AS row_id, organization_name AS row_name
    FROM organizations ANTI JOIN trials USING (organization_id)
UNION ALL SELECT 'conditions', condition_id, condition_name
    FROM conditions ANTI JOIN trial_conditions USING (condition_id)
UNION ALL SELECT 'interventions', intervention_id, intervention_name
    FROM interventions ANTI JOIN trial_interventions USING (intervention_id)
"""

CONDITION_NAME_VARIANTS = r"""
WITH uses AS (
    SELECT
        trim(regexp_replace(lower(condition_name), '[ \t\n\r\x{a0}]+', ' ', 'g'), ' ')
            AS folded_name,
        condition_name,
        trial_id,
        count(DISTINCT trial_id) OVER (PARTITION BY condition_name) AS own_trials
    FROM conditions LEFT JOIN trial_conditions USING (condition_id)
)
SELECT
    folded_name,
    count(DISTINCT condition_name) AS spellings,
    count(DISTINCT trial_id) AS trials,
    first(condition_name ORDER BY own_trials DESC, condition_name) AS preferred_name
FROM uses WHERE folded_name <> '' GROUP BY folded_name HAVING spellings > 1
"""

RECONCILE_EXPORT = """
WITH staged AS (
    SELECT
        organization_full_name AS organization_name, brief_title, count(*) AS n,
        list(DISTINCT [overall_status]) AS statuses,
        list_transform(flatten(list(string_split(conditions, ';'))), lambda it: trim(it, ' '))
            AS conditions,
        list_transform(flatten(list(string_split(interventions, ';'))), lambda it: trim(it, ' '))
            AS interventions
    FROM staging_trials GROUP BY 1, 2
),
stored AS (
    SELECT
        organization_name, brief_title, count(*) AS n, list(DISTINCT [status]) AS statuses,
        flatten(list(c.listed)) AS conditions, flatten(list(i.listed)) AS interventions
    FROM trials JOIN organizations USING (organization_id)
    LEFT JOIN (
        SELECT trial_id, list(condition_name) AS listed
        FROM trial_conditions JOIN conditions USING (condition_id) GROUP BY 1
    ) c USING (trial_id)
    LEFT JOIN (
        SELECT trial_id, list(intervention_name) AS listed
        FROM trial_interventions JOIN interventions USING (intervention_id) GROUP BY 1
    ) i USING (trial_id)
    GROUP BY 1, 2
)
SELECT
    organization_name, brief_title,
    coalesce(staged.n, 0) AS staging_rows, coalesce(stored.n, 0) AS stored_trials,
    staging_rows > 0 AND stored_trials > 0
        AND list_sort(staged.statuses) IS DISTINCT FROM list_sort(stored.statuses)
        AS status_changed,
    {},
    CASE
        WHEN stored_trials = 0 THEN 'new'
        WHEN staging_rows = 0 THEN 'absent'
        WHEN status_changed OR conditions_added + conditions_dropped + interventions_added
            + interventions_dropped > 0 THEN 'changed'
        ELSE 'same'
    END AS outcome
FROM staged FULL JOIN stored USING (organization_name, brief_title)
WHERE organization_name IS NOT NULL AND brief_title IS NOT NULL
""".format(
    ", ".join(
        f"""coalesce(len(list_distinct(list_filter(
            {own}.{kind},
            lambda it: it <> '' AND NOT list_contains(coalesce({other}.{kind}, []), it)
        ))), 0) AS {kind}_{change}"""
        for kind in ("conditions", "interventions")
        for change, own, other in (
            ("added", "staged", "stored"),
            ("dropped", "stored", "staged"),
        )
    )
)
