"""DuckDB SQL that states what the queries in this package return. The tests compare both.

Generated ids are stated in the order of their values. The jobs may hand them out in another.
"""

from studymart.functions.sql import PARSED_START, START_SHAPE, explode_list_sql
from studymart.schemas import MODEL_TABLES, RECORD_COLUMNS

CSV_FIELD = '("(?:[^"]|"")*"|[^",]*)'

EXPORT_RECORDS = f"""
body AS (
    SELECT *, length(line_text) - length(replace(line_text, '"', '')) AS quotes FROM export_lines
    QUALIFY line_id > min(line_id) OVER (PARTITION BY file_name)
),
begun AS (
    SELECT
        *, (sum(quotes) OVER (PARTITION BY file_name ORDER BY line_id) - quotes) % 2 = 0 AS begins
    FROM body
),
records AS (
    SELECT
        file_name, record_no, min(line_id) AS first_line, count(*) AS lines,
        string_agg(line_text, chr(10) ORDER BY line_id) AS raw,
        regexp_full_match(raw, '{CSV_FIELD}(,{CSV_FIELD}){{15}}') AS good
    FROM (
        SELECT
            *, count(*) FILTER (begins) OVER (PARTITION BY file_name ORDER BY line_id) AS record_no
        FROM begun
    )
    GROUP BY file_name, record_no
)
"""

VALIDATE_CSV_EXPORT = f"""
WITH {EXPORT_RECORDS}
SELECT
    file_name,
    count(*) FILTER (good) AS good_records,
    count(*) FILTER (NOT good) AS bad_records,
    count(*) FILTER (good AND lines > 1) AS multiline_records,
    min(first_line) FILTER (NOT good) AS first_bad_line_id
FROM (SELECT DISTINCT file_name FROM export_lines) LEFT JOIN records USING (file_name)
GROUP BY file_name
"""

# Expects staging rows as `source`.
_SOURCE_VALUES = f"""
sponsors AS (
    SELECT DISTINCT organization_full_name AS organization_name, organization_class FROM source
),
listed_conditions AS (
    SELECT source_row, brief_title, {explode_list_sql("conditions")} AS condition_name FROM source
),
listed_interventions AS (
    SELECT
        source_row, brief_title,
        {explode_list_sql("interventions")} AS intervention_name, intervention_description AS description
    FROM source
)
"""

# Expects staging rows as `source`, and gives the name-matched model as `built_<table>`.
BUILT_MODEL = f"""
{_SOURCE_VALUES},
built_organizations AS (
    SELECT row_number() OVER (
        ORDER BY organization_name NULLS FIRST, organization_class NULLS FIRST
    ) AS organization_id, *
    FROM sponsors
),
built_conditions AS (
    SELECT row_number() OVER (ORDER BY condition_name) AS condition_id, condition_name
    FROM listed_conditions GROUP BY condition_name
),
built_interventions AS (
    SELECT
        row_number() OVER (ORDER BY intervention_name, description NULLS FIRST) AS intervention_id,
        intervention_name, description
    FROM listed_interventions GROUP BY intervention_name, description
),
built_trials AS (
    SELECT
        row_number() OVER (ORDER BY source_row, organization_id) AS trial_id,
        source_row, brief_title, full_title, responsible_party, study_type, primary_purpose,
        phases AS phase, overall_status AS status, {PARSED_START} AS start_date, standard_age,
        built_organizations.*
    FROM source JOIN built_organizations ON organization_name = organization_full_name
),
built_trial_conditions AS (
    SELECT DISTINCT trial_id, condition_id, t.source_row, organization_class, condition_name
    FROM built_trials t
    JOIN listed_conditions USING (brief_title) JOIN built_conditions USING (condition_name)
),
built_trial_interventions AS (
    SELECT DISTINCT
        trial_id, intervention_id, t.source_row, organization_class,
        intervention_name, i.description
    FROM built_trials t
    JOIN listed_interventions USING (brief_title)
    JOIN built_interventions i USING (intervention_name)
)
"""

BUILT_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM built_{table}"
    for table in MODEL_TABLES
)

_FROM_STAGING = f"WITH source AS (FROM staging_trials), {BUILT_MODEL}"

SNAPSHOT_SAMPLE = "FROM staging_trials ORDER BY source_row LIMIT 1000"

PARSE_PARTIAL_DATE = f"""
SELECT source_row, start_date AS start_text, {PARSED_START} AS start_date, {START_SHAPE} AS shape
FROM staging_trials
"""

BUILD_ORGANIZATIONS = f"{_FROM_STAGING} FROM built_organizations"
BUILD_CONDITIONS = f"{_FROM_STAGING} FROM built_conditions"
BUILD_INTERVENTIONS = f"{_FROM_STAGING} FROM built_interventions"
BUILD_TRIALS = f"{_FROM_STAGING} FROM built_trials"
BUILD_TRIAL_CONDITIONS = f"{_FROM_STAGING} FROM built_trial_conditions"
BUILD_TRIAL_INTERVENTIONS = f"{_FROM_STAGING} FROM built_trial_interventions"

NORMALIZE_SAMPLE = f"""
WITH source AS ({SNAPSHOT_SAMPLE}), {BUILT_MODEL}
{BUILT_COUNTS}
UNION ALL SELECT 'staging_sample', count(*) FROM source
UNION ALL SELECT 'staging_trials', count(*) FROM staging_trials
"""

_LINKED_TRIALS = """
SELECT
    source_row, organization_name, organization_class, brief_title,
    (SELECT count(*) FROM built_trial_conditions WHERE trial_id = t.trial_id) AS condition_links,
    (SELECT count(*) FROM built_trial_interventions WHERE trial_id = t.trial_id)
        AS intervention_links,
    trial_id
FROM built_trials t
"""

NORMALIZE_STAGING = f"{_FROM_STAGING} {_LINKED_TRIALS}"

RESUME_MODEL_BUILD = f"""
{_FROM_STAGING}
SELECT
    organization_name, organization_class,
    count(trial_id) AS trials,
    coalesce(sum(condition_links), 0)::BIGINT AS condition_links,
    coalesce(sum(intervention_links), 0)::BIGINT AS intervention_links
FROM ({_LINKED_TRIALS} UNION ALL BY NAME FROM sponsors)
GROUP BY ALL
"""

NORMALIZE_EXACT_MATCHING = f"""
{_FROM_STAGING}
SELECT
    source_row, organization_full_name AS organization_name, organization_class,
    string_agg(DISTINCT condition_name, ';' ORDER BY condition_name) AS condition_names,
    string_agg(DISTINCT intervention_name, ';' ORDER BY intervention_name) AS intervention_names,
    max(description) AS description,
    row_number() OVER (ORDER BY source_row) AS trial_id
FROM source
LEFT JOIN listed_conditions USING (source_row) LEFT JOIN listed_interventions USING (source_row)
WHERE organization_full_name IS NOT NULL
GROUP BY source_row, organization_full_name, organization_class
"""

APPEND_TRIALS = f"""
SELECT
    (SELECT coalesce(max(trial_id), 0) FROM trials)
        + row_number() OVER (ORDER BY source_row, organization_id) AS trial_id,
    source_row, organization_id, brief_title, phases AS phase, overall_status AS status,
    {PARSED_START} AS start_date
FROM staging_trials JOIN organizations ON organization_name = organization_full_name
"""

_ADDITIONS = f"""
WITH source AS (FROM staging_trials), {_SOURCE_VALUES},
added_organizations AS (
    SELECT (SELECT coalesce(max(organization_id), 0) FROM organizations) + row_number() OVER (
        ORDER BY organization_name NULLS FIRST, organization_class NULLS FIRST
    ) AS organization_id, *
    FROM (FROM sponsors EXCEPT SELECT organization_name, organization_class FROM organizations)
),
added_conditions AS (
    SELECT (SELECT coalesce(max(condition_id), 0) FROM conditions)
        + row_number() OVER (ORDER BY condition_name) AS condition_id, *
    FROM (SELECT condition_name FROM listed_conditions EXCEPT SELECT condition_name FROM conditions)
),
added_interventions AS (
    SELECT (SELECT coalesce(max(intervention_id), 0) FROM interventions) + row_number() OVER (
        ORDER BY intervention_name, description NULLS FIRST
    ) AS intervention_id, *
    FROM (
        SELECT intervention_name, description FROM listed_interventions
        EXCEPT SELECT intervention_name, description FROM interventions
    )
),
added_trials AS (
    SELECT (SELECT coalesce(max(trial_id), 0) FROM trials)
        + row_number() OVER (ORDER BY source_row, organization_id) AS trial_id, brief_title
    FROM source JOIN (FROM organizations UNION ALL FROM added_organizations)
        ON organization_name = organization_full_name
),
all_trials AS (SELECT trial_id, brief_title FROM trials UNION ALL FROM added_trials),
added_trial_conditions AS (
    SELECT trial_id, condition_id
    FROM all_trials JOIN listed_conditions USING (brief_title)
    JOIN (FROM conditions UNION ALL FROM added_conditions) USING (condition_name)
    EXCEPT FROM trial_conditions
),
added_trial_interventions AS (
    SELECT trial_id, intervention_id
    FROM all_trials JOIN listed_interventions USING (brief_title)
    JOIN (FROM interventions UNION ALL FROM added_interventions) USING (intervention_name)
    EXCEPT FROM trial_interventions
)
"""

MERGE_ORGANIZATIONS = f"""
{_ADDITIONS}
SELECT organization_id, organization_id AS stored_id, organization_name, organization_class
FROM organizations
UNION ALL BY NAME FROM added_organizations
"""

MERGE_INTERVENTIONS = f"""
{_ADDITIONS}
SELECT
    *, EXISTS (FROM interventions WHERE intervention_name = added.intervention_name) AS known_name
FROM added_interventions added
"""

INCREMENTAL_MODEL_LOAD = _ADDITIONS + " UNION ALL ".join(f"""
    SELECT
        '{table}' AS table_name,
        (SELECT count(*) FROM {table}) AS rows_before,
        count(*) AS rows_added,
        (SELECT count(*) FROM {table}) + count(*) AS rows_after
    FROM added_{table}
    """ for table in MODEL_TABLES)

APPEND_NEW_KEYS = """
SELECT *, false AS is_new FROM trial_conditions
UNION ALL
SELECT *, true FROM (
    FROM pending_links SEMI JOIN trials USING (trial_id) SEMI JOIN conditions USING (condition_id)
    EXCEPT FROM trial_conditions
)
"""

CONSOLIDATE_CONDITIONS = """
SELECT
    survivor AS condition_id,
    condition_name,
    count(DISTINCT old.condition_id) AS merged_rows,
    count(trial_id) AS links_before,
    count(DISTINCT trial_id) AS links_after
FROM (
    SELECT *, if(
        condition_name IS NULL, condition_id, min(condition_id) OVER (PARTITION BY condition_name)
    ) AS survivor
    FROM conditions
) old
LEFT JOIN trial_conditions USING (condition_id)
GROUP BY survivor, condition_name
"""

LATEST_VERSIONS = """
FROM staging_feed
WHERE organization_full_name IS NOT NULL AND brief_title IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY organization_full_name, brief_title
    ORDER BY submitted_at DESC NULLS LAST, submission_id DESC
) = 1
"""

_ANY_CHANGE = " OR ".join(
    f"old.{it} IS DISTINCT FROM new.{it}" for it in RECORD_COLUMNS
)
_CURRENT_VALUES = ", ".join(
    f"if(submission_id IS NULL, old.{it}, new.{it}) AS {it}" for it in RECORD_COLUMNS
)

UPSERT_STAGING = f"""
SELECT
    coalesce(old.source_row, (SELECT coalesce(max(source_row), 0) FROM staging_trials)
        + row_number() OVER (PARTITION BY old.source_row ORDER BY submission_id)) AS source_row,
    old.source_row AS stored_row,
    submission_id,
    CASE
        WHEN submission_id IS NULL THEN 'kept'
        WHEN old.source_row IS NULL THEN 'inserted'
        WHEN {_ANY_CHANGE} THEN 'updated'
        ELSE 'unchanged'
    END AS change_kind,
    {_CURRENT_VALUES}
FROM staging_trials old
FULL JOIN ({LATEST_VERSIONS}) new USING (organization_full_name, brief_title)
"""

TRIAL_STATUS_HISTORY = """
WITH versions AS (
    SELECT DISTINCT organization_full_name, brief_title, submitted_at, submission_id, overall_status
    FROM staging_feed
    WHERE organization_full_name IS NOT NULL AND brief_title IS NOT NULL
        AND submitted_at IS NOT NULL
),
marked AS (
    SELECT *, lag([overall_status]) OVER (
        PARTITION BY organization_full_name, brief_title ORDER BY submitted_at, submission_id
    ) IS DISTINCT FROM [overall_status] AS changed
    FROM versions
),
numbered AS (
    SELECT *, (count(*) FILTER (changed) OVER (
        PARTITION BY organization_full_name, brief_title ORDER BY submitted_at, submission_id
    ))::INT AS period_no
    FROM marked
)
SELECT
    organization_full_name, brief_title, period_no, overall_status AS status,
    min(submitted_at)::TIMESTAMP AS valid_from,
    (lead(min(submitted_at)) OVER (
        PARTITION BY organization_full_name, brief_title ORDER BY period_no
    ))::TIMESTAMP AS valid_to,
    count(*) AS submissions
FROM numbered GROUP BY organization_full_name, brief_title, period_no, overall_status
"""

REVISE_MODEL = (
    f"""
WITH source AS (SELECT submission_id AS source_row, * FROM ({LATEST_VERSIONS})), {_SOURCE_VALUES},
all_conditions AS (
    SELECT condition_name FROM conditions UNION ALL
    (SELECT condition_name FROM listed_conditions EXCEPT SELECT condition_name FROM conditions)
),
all_interventions AS (
    SELECT intervention_name, description FROM interventions UNION ALL (
        SELECT intervention_name, description FROM listed_interventions
        EXCEPT SELECT intervention_name, description FROM interventions
    )
),
paired AS (
    SELECT
        trial_id AS stored_id, submission_id,
        coalesce(new.brief_title, old.brief_title) AS brief_title,
        if(submission_id IS NULL, status, overall_status) AS status,
        if(submission_id IS NULL, phase, phases) AS phase
    FROM (FROM trials LEFT JOIN organizations USING (organization_id)) old
    FULL JOIN source new
        ON organization_name = organization_full_name AND old.brief_title = new.brief_title
)
SELECT
    coalesce(stored_id, (SELECT coalesce(max(trial_id), 0) FROM trials)
        + row_number() OVER (PARTITION BY stored_id ORDER BY submission_id)) AS trial_id,
    *,
"""
    + ", ".join(f"""
    if(
        submission_id IS NULL,
        (SELECT count(DISTINCT {kind}_id) FROM trial_{kind}s WHERE trial_id = stored_id),
        (SELECT count(*) FROM all_{kind}s WHERE {kind}_name IN
            (SELECT {kind}_name FROM listed_{kind}s WHERE source_row = submission_id))
    ) AS {kind}_links
    """ for kind in ("condition", "intervention"))
    + "FROM paired"
)

ENFORCE_MODEL_KEYS = """
WITH judged_trials AS (
    SELECT trial_id, organization_id IS NULL
        OR organization_id IN (SELECT organization_id FROM organizations) AS holds
    FROM trials
),
stored_trials AS (SELECT trial_id FROM judged_trials WHERE holds),
offers (table_name, key_1, key_2, has_null, holds) AS (
    SELECT 'organizations', organization_id, NULL::BIGINT, organization_id IS NULL, true
    FROM organizations
    UNION ALL SELECT 'conditions', condition_id, NULL, condition_id IS NULL, true FROM conditions
    UNION ALL SELECT 'interventions', intervention_id, NULL, intervention_id IS NULL, true
    FROM interventions
    UNION ALL SELECT 'trials', trial_id, NULL, trial_id IS NULL, holds FROM judged_trials
    UNION ALL SELECT
        'trial_conditions', trial_id, condition_id, trial_id IS NULL OR condition_id IS NULL,
        trial_id IN (FROM stored_trials) AND condition_id IN (SELECT condition_id FROM conditions)
    FROM (FROM trial_conditions UNION ALL FROM pending_links)
    UNION ALL SELECT
        'trial_interventions', trial_id, intervention_id,
        trial_id IS NULL OR intervention_id IS NULL,
        trial_id IN (FROM stored_trials)
            AND intervention_id IN (SELECT intervention_id FROM interventions)
    FROM trial_interventions
)
SELECT
    table_name, key_1, key_2, count(*) AS offered,
    CASE WHEN has_null THEN 'null_key' WHEN bool_or(holds) THEN 'inserted' ELSE 'missing_parent' END
        AS outcome
FROM offers GROUP BY table_name, key_1, key_2, has_null
"""

ATTACH_WAREHOUSE = """
SELECT 'organization_activity' AS object_name, organization_name, count(*) AS total
FROM trials JOIN organizations USING (organization_id) GROUP BY organization_name
""" + "".join(
    f" UNION ALL SELECT '{table}', NULL, count(*) FROM {table}"
    for table in MODEL_TABLES
)
