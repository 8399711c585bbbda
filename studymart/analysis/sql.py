"""DuckDB SQL that states what the queries in this package return. The tests compare both."""

from studymart.functions.sql import explode_list_sql
from studymart.reports.sql import CONDITION_LINKS, TRIAL_NAMES

TOP_INTERVENTIONS_PER_CONDITION = f"""
WITH {TRIAL_NAMES}
SELECT
    condition_name,
    (row_number() OVER (PARTITION BY condition_name ORDER BY count(*) DESC, intervention_name))::INT
        AS place,
    intervention_name,
    count(*) AS trials,
    count(*) / max(all_trials) AS trial_share
FROM (SELECT *, count(*) OVER (PARTITION BY condition_name) AS all_trials FROM studied)
JOIN tested USING (trial_id)
GROUP BY condition_name, intervention_name
QUALIFY place <= 3
"""

CONDITION_INTERVENTION_LIFT = f"""
WITH {TRIAL_NAMES},
met AS (FROM studied JOIN tested USING (trial_id))
SELECT
    condition_name, intervention_name, trials, condition_trials, intervention_trials,
    trials * (SELECT count(DISTINCT trial_id) FROM met) / (condition_trials * intervention_trials)
        AS lift
FROM (SELECT condition_name, intervention_name, count(*) AS trials FROM met GROUP BY ALL)
JOIN (SELECT condition_name, count(DISTINCT trial_id) AS condition_trials FROM met GROUP BY 1)
    USING (condition_name)
JOIN (SELECT intervention_name, count(DISTINCT trial_id) AS intervention_trials FROM met GROUP BY 1)
    USING (intervention_name)
WHERE trials >= 5
"""

CONDITION_COOCCURRENCE = f"""
WITH {TRIAL_NAMES},
sized AS (SELECT *, count(*) OVER (PARTITION BY condition_name) AS n FROM studied)
SELECT
    a.condition_name AS condition_a,
    b.condition_name AS condition_b,
    count(*) AS trials,
    count(*) / (max(a.n) + max(b.n) - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.trial_id = b.trial_id AND a.condition_name < b.condition_name
GROUP BY ALL HAVING count(*) >= 2
"""

FREQUENT_INTERVENTION_SETS = f"""
WITH RECURSIVE {TRIAL_NAMES},
common AS (FROM tested QUALIFY count(*) OVER (PARTITION BY intervention_name) >= 5),
sets AS (
    SELECT trial_id, [intervention_name] AS names FROM common
    UNION ALL
    SELECT trial_id, list_append(names, intervention_name)
    FROM sets JOIN common USING (trial_id)
    WHERE intervention_name > names[-1] AND len(names) < 4
)
SELECT
    names[1] AS name_1, names[2] AS name_2, names[3] AS name_3, names[4] AS name_4,
    count(*) AS trials
FROM sets WHERE len(names) > 1 GROUP BY names
HAVING count(*) >= greatest(5, (SELECT count(DISTINCT trial_id) / 2000 FROM tested))
"""

# Expects `nodes(id)` and symmetric `edges(id, neighbour)`; gives each id its lowest reachable id.
_LOWEST_REACHABLE = """
reached(id, lowest) USING KEY (id) AS (
    SELECT id, id FROM nodes
    UNION ALL
    SELECT edges.neighbour, min(reached.lowest)
    FROM reached
    JOIN edges ON edges.id = reached.id
    JOIN recurring.reached known ON known.id = edges.neighbour AND reached.lowest < known.lowest
    GROUP BY edges.neighbour
)
"""

CONDITION_COMPONENTS = f"""
WITH RECURSIVE nodes AS (SELECT condition_id AS id FROM conditions),
links AS (SELECT trial_id, condition_id FROM {CONDITION_LINKS}),
edges AS (
    SELECT DISTINCT a.condition_id AS id, b.condition_id AS neighbour
    FROM links a JOIN links b USING (trial_id)
),
{_LOWEST_REACHABLE}
SELECT
    condition_id, condition_name, lowest AS component_id,
    count(*) OVER (PARTITION BY lowest) AS component_size
FROM conditions JOIN reached ON id = condition_id
"""

# DuckDB's own edit distance counts bytes, so it serves only as a first sieve.
ORGANIZATION_NAME_CLUSTERS = f"""
WITH RECURSIVE nodes AS (
    SELECT
        organization_id AS id,
        nullif(trim(regexp_replace(lower(organization_name), ' +', ' ', 'g'), ' '), '') AS name
    FROM organizations
),
near AS (
    SELECT a.id, b.id AS neighbour, a.name AS x, b.name AS y, unnest(range(length(a.name) + 1)) AS i
    FROM nodes a JOIN nodes b
        ON abs(length(a.name) - length(b.name)) <= 1 AND levenshtein(a.name, b.name) <= 4
),
edges AS MATERIALIZED (
    SELECT DISTINCT id, neighbour FROM near
    WHERE left(x, i) = left(y, i) AND (
        substr(x, i + 2) IN (substr(y, i + 1), substr(y, i + 2))
        OR substr(x, i + 1) = substr(y, i + 2)
    )
),
{_LOWEST_REACHABLE}
SELECT
    organization_id, organization_name, lowest AS cluster_id,
    count(*) OVER (PARTITION BY lowest) AS cluster_size,
    (sum(count(trial_id)) OVER (PARTITION BY lowest))::BIGINT AS cluster_trials
FROM organizations JOIN reached ON id = organization_id LEFT JOIN trials USING (organization_id)
GROUP BY organization_id, organization_name, lowest
"""

APPROX_FREQUENT_PAIRS = f"""
SELECT condition_name, intervention_name, count(*) AS estimate
FROM (SELECT DISTINCT source_row, {explode_list_sql("conditions")} AS condition_name FROM staging_trials)
JOIN (
    SELECT DISTINCT source_row, {explode_list_sql("interventions")} AS intervention_name
    FROM staging_trials
) USING (source_row)
GROUP BY condition_name, intervention_name
QUALIFY count(*) * 1000 >= sum(count(*)) OVER ()
"""
