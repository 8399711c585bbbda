"""DuckDB reference SQL for the queries in this package. Tests compare the two sets of results."""

from studymart.functions.sql import explode_list_sql
from studymart.plans.sql import TRIAL_STATUS_HISTORY

_SPONSORED = "trials JOIN organizations USING (organization_id)"
_ALL_TRIALS = "trials LEFT JOIN organizations USING (organization_id)"
CONDITION_LINKS = "trial_conditions JOIN conditions USING (condition_id)"
INTERVENTION_LINKS = "trial_interventions JOIN interventions USING (intervention_id)"
_LARGEST_FIRST = "ORDER BY 2 DESC, 1 NULLS FIRST"
_TOP_PAIRS = "ORDER BY 3 DESC, 1 NULLS FIRST, 2 NULLS FIRST LIMIT 15"

TRIAL_NAMES = f"""
studied AS (
    SELECT DISTINCT trial_id, condition_name FROM {CONDITION_LINKS} WHERE condition_name <> ''
),
tested AS (
    SELECT DISTINCT trial_id, intervention_name
    FROM {INTERVENTION_LINKS} WHERE intervention_name <> ''
)
"""

PREVIEW_CONDITIONS = "FROM conditions ORDER BY condition_id LIMIT 10"

_TOTAL = "SELECT count(*) AS total_{0} FROM {0}"
TOTAL_TRIALS = _TOTAL.format("trials")
TOTAL_ORGANIZATIONS = _TOTAL.format("organizations")
TOTAL_CONDITIONS = _TOTAL.format("conditions")
TOTAL_INTERVENTIONS = _TOTAL.format("interventions")

OVERVIEW_TOTALS = f"""
SELECT
    ({TOTAL_TRIALS}) AS total_trials,
    ({TOTAL_ORGANIZATIONS}) AS total_organizations,
    ({TOTAL_CONDITIONS}) AS total_conditions,
    ({TOTAL_INTERVENTIONS}) AS total_interventions
"""

ORGANIZATION_ACTIVITY = f"""
SELECT organization_name, count(*) AS trials FROM {_SPONSORED} GROUP BY ALL
"""

TOP_ORGANIZATIONS = f"""
SELECT organization_name, count(*) AS total_trials
FROM {_SPONSORED} GROUP BY ALL {_LARGEST_FIRST} LIMIT 10
"""

TRIALS_BY_ORGANIZATION_CLASS = f"""
SELECT organization_class, count(*) AS trials FROM {_SPONSORED} GROUP BY ALL {_LARGEST_FIRST}
"""

TOP_CONDITIONS = f"""
SELECT condition_name, count(*) AS total_trials
FROM {CONDITION_LINKS} GROUP BY ALL {_LARGEST_FIRST} LIMIT 10
"""

TRIALS_BY_PHASE = (
    f"SELECT phase, count(*) AS trials FROM trials GROUP BY ALL {_LARGEST_FIRST}"
)

TRIALS_BY_STUDY_TYPE = f"""
SELECT study_type, count(*) AS trials FROM trials GROUP BY ALL {_LARGEST_FIRST}
"""

TOP_INTERVENTIONS = f"""
SELECT intervention_name, count(*) AS usage_count
FROM {INTERVENTION_LINKS} GROUP BY ALL {_LARGEST_FIRST} LIMIT 10
"""

TOP_CONDITION_INTERVENTION_PAIRS = f"""
SELECT condition_name, intervention_name, count(*) AS usage
FROM ({CONDITION_LINKS}) JOIN ({INTERVENTION_LINKS}) USING (trial_id)
GROUP BY ALL {_TOP_PAIRS}
"""

PHASES_FOR_TOP_CONDITIONS = f"""
SELECT condition_name, phase, count(*) AS trials
FROM {CONDITION_LINKS}
JOIN trials USING (trial_id)
SEMI JOIN ({TOP_CONDITIONS}) leaders(leader) ON condition_name IS NOT DISTINCT FROM leader
GROUP BY ALL
"""

STUDY_TYPES_FOR_TOP_ORGANIZATIONS = f"""
SELECT organization_name, study_type, count(*) AS trials
FROM {_SPONSORED}
SEMI JOIN ({TOP_ORGANIZATIONS}) leaders(leader) ON organization_name IS NOT DISTINCT FROM leader
GROUP BY ALL
"""

TRIALS_BY_AGE_GROUP = """
WITH admitted AS (
    SELECT DISTINCT trial_id, trim(unnest(string_split(standard_age, ',')), ' ') AS age_group
    FROM trials
)
SELECT age_group, count(*) AS trials, count(*) FILTER (n = 1) AS exclusive_trials
FROM (SELECT *, count(*) OVER (PARTITION BY trial_id) AS n FROM admitted WHERE age_group <> '')
GROUP BY ALL ORDER BY trials DESC, age_group
"""

FILTER_MODEL = """
WITH kept AS (FROM trials WHERE study_type = 'INTERVENTIONAL' AND start_date >= DATE '2015-01-01'),
studied AS (FROM trial_conditions SEMI JOIN kept USING (trial_id)),
tested AS (FROM trial_interventions SEMI JOIN kept USING (trial_id))
SELECT 'trial_conditions' AS table_name, trial_id AS key_1, condition_id AS key_2 FROM studied
UNION ALL SELECT 'trial_interventions', trial_id, intervention_id FROM tested
UNION ALL SELECT 'trials', trial_id, NULL FROM kept
UNION ALL SELECT 'organizations', organization_id, NULL
    FROM organizations SEMI JOIN kept USING (organization_id)
UNION ALL SELECT 'conditions', condition_id, NULL
    FROM conditions SEMI JOIN studied USING (condition_id)
UNION ALL SELECT 'interventions', intervention_id, NULL
    FROM interventions SEMI JOIN tested USING (intervention_id)
"""

DASHBOARD_EXTRACT = f"""
SELECT
    trial_id, brief_title, study_type, phase, status, year(start_date)::INT AS start_year,
    organization_name, organization_class,
    (
        SELECT string_agg(DISTINCT condition_name, ';' ORDER BY condition_name)
        FROM {CONDITION_LINKS} WHERE trial_id = trials.trial_id
    ) AS condition_names,
    (
        SELECT string_agg(DISTINCT intervention_name, ';' ORDER BY intervention_name)
        FROM {INTERVENTION_LINKS} WHERE trial_id = trials.trial_id
    ) AS intervention_names
FROM {_ALL_TRIALS}
"""

DASHBOARD_CUBE = f"""
SELECT
    grouping(organization_class, study_type, phase, start_year)::INT AS rolled_up,
    organization_class, study_type, phase, start_year,
    count(DISTINCT trial_id) AS trials,
    count(DISTINCT organization_id) AS organization_count,
    count(DISTINCT condition_id) AS condition_count
FROM (SELECT *, year(start_date)::INT AS start_year FROM {_ALL_TRIALS})
LEFT JOIN trial_conditions USING (trial_id)
GROUP BY CUBE (organization_class, study_type, phase, start_year)
HAVING count(*) > 0
"""

TRIALS_BY_START_YEAR = """
SELECT year(start_date)::INT AS start_year, count(*) AS trials FROM trials GROUP BY ALL
"""

MONTHLY_START_TREND = """
WITH starts AS (
    SELECT study_type, date_trunc('month', start_date)::DATE AS month, count(*) AS n
    FROM trials WHERE start_date IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT study_type, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS day
    FROM starts GROUP BY study_type
)
SELECT
    calendar.study_type,
    day::DATE AS start_month,
    sum(if(month = day, n, 0))::BIGINT AS trials,
    sum(if(month > day - INTERVAL 12 MONTH, n, 0))::BIGINT AS trailing_12,
    sum(n)::BIGINT AS running_total
FROM calendar JOIN starts ON calendar.study_type IS NOT DISTINCT FROM starts.study_type
    AND month <= day
GROUP BY ALL
"""

_YEARLY = """
yearly AS (
    SELECT condition_name, year(start_date)::INT AS start_year, count(*) AS n
    FROM studied JOIN trials USING (trial_id) WHERE start_date IS NOT NULL GROUP BY ALL
)
"""

CONDITION_TRENDS = f"""
WITH {TRIAL_NAMES}, {_YEARLY}
SELECT
    now.start_year,
    (row_number() OVER (PARTITION BY now.start_year ORDER BY now.n DESC, now.condition_name))::INT
        AS place,
    now.condition_name,
    now.n AS trials,
    coalesce(earlier.n, 0) AS previous_trials,
    now.n / earlier.n AS growth
FROM yearly now LEFT JOIN yearly earlier
    ON earlier.condition_name = now.condition_name AND earlier.start_year = now.start_year - 1
QUALIFY place <= 10
"""

FORECAST_CONDITION_STARTS = f"""
WITH {TRIAL_NAMES}, {_YEARLY},
series AS (
    SELECT condition_name, start_year, coalesce(n, 0) AS n
    FROM (SELECT condition_name, unnest(range(2016, 2026)) AS start_year FROM yearly GROUP BY 1)
    LEFT JOIN yearly USING (condition_name, start_year)
)
SELECT
    condition_name,
    sum(n)::BIGINT AS trials,
    round(regr_slope(n, start_year), 6) AS slope,
    round(regr_intercept(n, start_year - 2026), 6) AS forecast
FROM series GROUP BY ALL HAVING sum(n) >= 10
"""

INTERVENTION_PHASE_PROGRESSION = f"""
WITH {TRIAL_NAMES},
phased AS (
    SELECT trial_id, start_date, trim(unnest(string_split(phase, ',')), ' ') AS part
    FROM trials WHERE start_date IS NOT NULL
)
SELECT
    intervention_name,
    count(DISTINCT trial_id) AS trials,
    min(start_date) FILTER (part = 'PHASE1') AS first_phase1,
    min(start_date) FILTER (part = 'PHASE2') AS first_phase2,
    min(start_date) FILTER (part = 'PHASE3') AS first_phase3,
    min(start_date) FILTER (part = 'PHASE4') AS first_phase4,
    (first_phase3 - first_phase1)::INT AS days_1_to_3
FROM tested JOIN phased USING (trial_id)
WHERE regexp_full_match(part, 'PHASE[1-4]')
GROUP BY intervention_name
"""

STATUS_TRANSITIONS = f"""
SELECT
    status AS from_status, to_status, count(*) AS moves,
    avg(floor(epoch(valid_to)) - floor(epoch(valid_from))) / 86400 AS mean_days
FROM (
    SELECT *, lead(status) OVER (
        PARTITION BY organization_full_name, brief_title ORDER BY period_no
    ) AS to_status
    FROM ({TRIAL_STATUS_HISTORY})
)
WHERE valid_to IS NOT NULL GROUP BY ALL
"""

ORGANIZATION_PORTFOLIO = f"""
WITH {TRIAL_NAMES},
favourite AS (
    SELECT organization_name AS sponsor, condition_name AS top_condition
    FROM {_SPONSORED} JOIN studied USING (trial_id)
    GROUP BY organization_name, condition_name
    QUALIFY row_number() OVER (PARTITION BY sponsor ORDER BY count(*) DESC, condition_name) = 1
)
SELECT
    organization_name,
    count(DISTINCT trial_id) AS trials,
    count(DISTINCT trial_id) FILTER (status = 'RECRUITING') AS recruiting,
    min(start_date) AS first_start,
    max(start_date) AS last_start,
    count(DISTINCT condition_name) AS condition_count,
    count(DISTINCT intervention_name) AS intervention_count,
    top_condition
FROM {_SPONSORED}
LEFT JOIN studied USING (trial_id)
LEFT JOIN tested USING (trial_id)
LEFT JOIN favourite ON sponsor IS NOT DISTINCT FROM organization_name
GROUP BY ALL
"""

SPONSOR_CONCENTRATION = f"""
WITH {TRIAL_NAMES},
shares AS (
    SELECT
        condition_name, organization_name, count(*) AS n,
        count(*) FILTER (organization_class = 'INDUSTRY') AS industry,
        count(*) / sum(count(*)) OVER (PARTITION BY condition_name) AS share
    FROM {_SPONSORED} JOIN studied USING (trial_id)
    WHERE organization_name IS NOT NULL
    GROUP BY condition_name, organization_name
)
SELECT
    condition_name,
    sum(n)::BIGINT AS trials,
    count(*) AS sponsors,
    first(organization_name ORDER BY n DESC, organization_name) AS top_sponsor,
    sum(share * share) AS concentration,
    sum(industry) / sum(n) AS industry_share
FROM shares GROUP BY ALL
"""

EARLY_STOP_RATES = f"""
SELECT
    organization_class, phase,
    count(*) AS trials,
    count(*) FILTER (status IN ('TERMINATED', 'WITHDRAWN')) AS stopped,
    count(*) FILTER (status = 'COMPLETED') AS completed,
    stopped / nullif(stopped + completed, 0) AS stop_rate
FROM {_ALL_TRIALS} GROUP BY organization_class, phase
"""

STAGING_TO_TOP_PAIRS = f"""
WITH sponsors AS (SELECT DISTINCT organization_full_name, organization_class FROM staging_trials),
made AS (SELECT brief_title FROM staging_trials JOIN sponsors USING (organization_full_name)),
studied AS (
    SELECT DISTINCT brief_title, {explode_list_sql("conditions")} AS condition_name FROM staging_trials
),
listed AS (
    SELECT brief_title, intervention_description, {explode_list_sql("interventions")} AS intervention_name
    FROM staging_trials
)
SELECT condition_name, intervention_name, count(*) AS usage
FROM made
JOIN studied USING (brief_title)
JOIN (SELECT DISTINCT brief_title, intervention_name FROM listed) USING (brief_title)
JOIN (SELECT DISTINCT intervention_name, intervention_description FROM listed)
    USING (intervention_name)
GROUP BY ALL {_TOP_PAIRS}
"""

SUBJECT_HEADING_COUNTS = f"""
WITH indexed AS (
    FROM (
        SELECT
            source_row, organization_full_name, {explode_list_sql("medical_subject_headings")} AS heading
        FROM staging_trials
    )
    WHERE heading <> ''
)
SELECT
    heading,
    count(DISTINCT source_row) AS records,
    count(DISTINCT organization_full_name) AS organization_count,
    records / (SELECT count(DISTINCT source_row) FROM indexed) AS record_share
FROM indexed GROUP BY heading
"""

_TOTALS = {
    "total_trials": TOTAL_TRIALS,
    "total_organizations": TOTAL_ORGANIZATIONS,
    "total_conditions": TOTAL_CONDITIONS,
    "total_interventions": TOTAL_INTERVENTIONS,
}
_LABELLED = {
    "by_phase": TRIALS_BY_PHASE,
    "by_study_type": TRIALS_BY_STUDY_TYPE,
    "by_class": TRIALS_BY_ORGANIZATION_CLASS,
    "organization_activity": ORGANIZATION_ACTIVITY,
    "top_organizations": TOP_ORGANIZATIONS,
    "top_conditions": TOP_CONDITIONS,
    "top_interventions": TOP_INTERVENTIONS,
}
_REPORT_LINES = " UNION ALL ".join(
    [
        f"SELECT 'top_pairs', * FROM ({TOP_CONDITION_INTERVENTION_PAIRS})",
        *(
            f"SELECT '{name}', #1, NULL, #2 FROM ({query})"
            for name, query in _LABELLED.items()
        ),
        *(
            f"SELECT '{name}', NULL, NULL, #1 FROM ({query})"
            for name, query in _TOTALS.items()
        ),
    ]
)

REPORT_SUITE = f"FROM ({_REPORT_LINES}) lines(report, label, label_2, total)"
