"""Insert rows while enforcing the model's primary and foreign key constraints.

One input row per primary key is inserted, provided the key is new, no key column is null, and each
foreign key is null or matches a parent row. All other rows go to `refused_<table>`, with their
number of `copies` and a `reason`: null_key, missing_parent, stored_key or surplus_copy.
"""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    exists,
    isnull,
    lit,
    struct,
    when,
)

from studymart.audits import integrity
from studymart.operators.joins import skew_join
from studymart.operators.reshape import union_by_name
from studymart.schemas import (
    DIMENSIONS,
    FOREIGN_KEYS,
    LIST_COLUMN_SPECS,
    PRIMARY_KEYS,
    SCHEMAS,
    ForeignKey,
    conform_to_schema,
)
from studymart.session import run_in_parallel
from studymart.sources.scratch import materialize
from studymart.sources.warehouse import Draft, Warehouse

_INSERT_ORDER = (
    DIMENSIONS,
    ("trials",),
    tuple(spec.bridge for spec in LIST_COLUMN_SPECS),
)


class InsertResult(NamedTuple):
    """Per-key outcomes and constraint check results of an insert.

    `outcomes` has table_name, key_1, key_2, the key's input row count (`offered`) and `outcome`.
    `checks` has check_name, checked_rows, violating_rows and `passed` for each constraint.
    """

    outcomes: DataFrame
    checks: DataFrame


def insert(
    warehouse: Warehouse, offered: Mapping[str, DataFrame], strict: bool = False
) -> InsertResult:
    """Insert rows into model tables and publish them with `insert_checks` as a single release.

    If `strict`, any rejected row raises `IntegrityError` and leaves the model unchanged.
    """
    draft = warehouse.draft()
    result = insert_into_draft(draft, offered, strict)
    draft.replace(insert_checks=result.checks)
    draft.publish()
    return result


def insert_into_draft(
    draft: Draft, offered: Mapping[str, DataFrame], strict: bool
) -> InsertResult:
    """Insert without publishing. Parent tables load first, so rejections cascade to child rows."""
    if not offered or not offered.keys() <= PRIMARY_KEYS.keys():
        raise ValueError(f"offer rows to one or more of {', '.join(PRIMARY_KEYS)}")
    results_by_table = {}
    for level in _INSERT_ORDER:
        tables = [table for table in level if table in offered]
        tasks = [
            partial(_insert_into_table, draft, table, offered[table])
            for table in tables
        ]
        results_by_table.update(zip(tables, run_in_parallel(draft.spark, tasks)))

    checks = materialize(
        union_by_name(_build_check_report(*entry) for entry in results_by_table.items())
    )
    if strict:
        integrity.raise_on_failed_checks(checks)
    return InsertResult(
        union_by_name(
            _build_outcome_report(*entry) for entry in results_by_table.items()
        ),
        checks,
    )


def _insert_into_table(draft: Draft, table: str, offered: DataFrame) -> DataFrame:
    rows = conform_to_schema(offered, SCHEMAS[table])
    key_columns = PRIMARY_KEYS[table]
    key_results = materialize(_validate_rows(draft, table, rows))
    violating_keys = materialize(
        key_results.filter("outcome <> 'inserted' OR offered > 1")
    )

    reason = F.expr("if(outcome = 'inserted', 'surplus_copy', outcome) AS reason")
    is_inserted = (col("outcome") == "inserted") & (col("row") == struct(*rows.columns))
    rejected = (
        skew_join(rows, violating_keys, key_columns, match_nulls=True)
        .groupBy(*rows.columns, reason)
        .agg((count("*") - F.max(is_inserted).cast("int")).alias("copies"))
        .filter("copies > 0")
    )
    inserted = key_results.filter("outcome = 'inserted'").select("row.*")
    draft.append(**{table: inserted, f"refused_{table}": rejected})
    return key_results


def _validate_rows(draft: Draft, table: str, rows: DataFrame) -> DataFrame:
    """Return each input key's preferred `row`, `outcome` and orphan row count per foreign key."""
    key_columns = PRIMARY_KEYS[table]
    flagged = rows
    orphan_conditions = {}
    for _, column, parent in _get_foreign_keys(table):
        flagged = skew_join(
            flagged, _existing_keys(draft, parent), column, "left", probe=rows
        )
        orphan_conditions[f"unknown_{column}"] = (
            col(column).isNotNull() & col(parent).isNull()
        )
    is_orphan = array_contains(array(lit(False), *orphan_conditions.values()), True)
    preferred_row = F.min(
        struct(is_orphan.alias("dangles"), struct(*rows.columns).alias("row"))
    )
    key_summary = flagged.groupBy(*key_columns).agg(
        count("*").alias("offered"),
        preferred_row.alias("best"),
        *(
            count_if(condition).alias(name)
            for name, condition in orphan_conditions.items()
        ),
    )
    outcome = (
        when(exists(array(*key_columns), isnull), "null_key")
        .when(col(table), "stored_key")
        .when(col("best.dangles"), "missing_parent")
        .otherwise("inserted")
    )
    joined = key_summary.join(_existing_keys(draft, table), list(key_columns), "left")
    return joined.select(
        *key_columns,
        "offered",
        *orphan_conditions,
        "best.row",
        outcome.alias("outcome"),
    )


def _existing_keys(draft: Draft, table: str) -> DataFrame:
    """Return a table's current primary keys, with a true flag in a column named after the table."""
    table_exists = table in draft.base or draft.has_written(table)
    rows = (
        draft.read(table)
        if table_exists
        else draft.spark.createDataFrame([], SCHEMAS[table]).limit(0)
    )
    return rows.select(*PRIMARY_KEYS[table], lit(True).alias(table)).distinct()


def _get_foreign_keys(table: str) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.table == table]


def _build_outcome_report(table: str, key_results: DataFrame) -> DataFrame:
    key_1, key_2, *_ = (*PRIMARY_KEYS[table], "bigint(NULL)")
    return key_results.selectExpr(
        f"'{table}' AS table_name",
        f"{key_1} AS key_1",
        f"{key_2} AS key_2",
        "offered",
        "outcome",
    )


def _build_check_report(table: str, key_results: DataFrame) -> DataFrame:
    pk_check_name = integrity.primary_key_name(table, PRIMARY_KEYS[table])
    violation_exprs = {
        pk_check_name: "offered - int(outcome IN ('inserted', 'missing_parent'))"
    }
    violation_exprs |= {
        integrity.foreign_key_name(fk): f"unknown_{fk.column}"
        for fk in _get_foreign_keys(table)
    }
    check_structs = ", ".join(
        f"struct('{name}', zeroifnull(sum(offered)), zeroifnull(sum({expr})))"
        for name, expr in violation_exprs.items()
    )
    return (
        key_results.selectExpr(f"array({check_structs}) AS lines")
        .selectExpr("inline(lines) AS (check_name, checked_rows, violating_rows)")
        .withColumn("passed", col("violating_rows") == 0)
    )
