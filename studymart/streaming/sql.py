"""DuckDB SQL that states what the streams hold once everything has arrived.

The tests compare both. New condition ids are stated in the order of their names.
"""

from studymart.functions.sql import PARSED_START, explode_list_sql
from studymart.plans.sql import LATEST_VERSIONS

STREAM_ORGANIZATION_ACTIVITY = """
SELECT
    organization_full_name AS organization_name,
    count(*) AS staging_rows,
    count(DISTINCT [organization_class]) AS classes,
    staging_rows * classes AS trials
FROM staging_trials WHERE organization_full_name IS NOT NULL GROUP BY organization_full_name
"""

STREAM_DAILY_SUBMISSIONS = """
SELECT
    make_timestamp(epoch_us(submitted_at))::DATE AS submitted_day,
    organization_class,
    count(*) FILTER (NOT is_late) AS on_time,
    count(*) FILTER (is_late) AS late
FROM (
    SELECT DISTINCT *, epoch_us(posted_at) - epoch_us(submitted_at) > 168 * 3600e6 AS is_late
    FROM staging_feed WHERE submitted_at IS NOT NULL
)
GROUP BY ALL
"""

STREAM_CURRENT_STATUS = f"""
SELECT organization_class, overall_status, count(*) AS studies FROM ({LATEST_VERSIONS}) GROUP BY ALL
"""

STREAM_CONDITION_DIMENSION = f"""
SELECT
    (SELECT coalesce(max(condition_id), 0) FROM conditions)
        + row_number() OVER (ORDER BY condition_name) AS condition_id,
    condition_name
FROM (
    SELECT {explode_list_sql("conditions")} AS condition_name FROM staging_feed
    EXCEPT SELECT condition_name FROM conditions
)
"""

STREAM_TITLE_LINKS = f"""
SELECT trial_id, condition_id
FROM (SELECT brief_title, {explode_list_sql("conditions")} AS condition_name FROM staging_feed)
JOIN trials USING (brief_title) JOIN conditions USING (condition_name)
EXCEPT FROM trial_conditions
"""

STREAM_TRIAL_LOOKUP = f"""
SELECT
    submission_id, organization_id, brief_title, phases AS phase, overall_status AS status,
    {PARSED_START} AS start_date
FROM (SELECT DISTINCT * FROM staging_feed)
LEFT JOIN organizations ON organization_name = organization_full_name
"""
