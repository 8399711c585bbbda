"""Primary and foreign key validation, since Parquet tables don't enforce constraints."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from studymart.model import ReadTable
from studymart.operators.ranking import count_by
from studymart.operators.reshape import (
    fits_one_task,
    repartition_by_size,
    union_by_name,
)
from studymart.schemas import FOREIGN_KEYS, MODEL_TABLES, PRIMARY_KEYS, ForeignKey

log = logging.getLogger(__name__)

PrimaryKeys = Mapping[str, Sequence[str]]

# Key roles: primary key of a checked row or of any other row. Roles >= 0 index the foreign keys.
_OWN, _OTHER = -1, -2


class IntegrityError(RuntimeError):
    """Raised when tables are not published because they violate their key constraints."""


def row_counts(read: ReadTable, tables: Iterable[str]) -> DataFrame:
    """Return one (table_name, row_count) row per table, with a count of 0 for empty tables."""
    return union_by_name(
        read(table).selectExpr(f"'{table}' AS table_name", "count(*) AS row_count")
        for table in tables
    )


def key_values(read: ReadTable, keys: PrimaryKeys) -> DataFrame:
    """Return each row's key as (table_name, key_1, key_2); `key_2` is null for one-column keys."""
    return _keys_with_table_index(read, keys).select(
        _table_name(keys), "key_1", "key_2"
    )


def primary_key_violations(read: ReadTable, keys: PrimaryKeys) -> DataFrame:
    """Find primary keys that are duplicated or contain a null, with `row_count` and `problem`."""
    composite_indexes = [
        index for index, key in enumerate(keys.values()) if len(key) > 1
    ]
    second_part_is_null = (
        col("table_no").isin(composite_indexes) & col("key_2").isNull()
    )
    has_null = col("key_1").isNull() | second_part_is_null
    problem = when(has_null, "null_key").when(col("row_count") > 1, "repeated")
    return (
        _keys_with_table_index(read, keys)
        .groupBy("table_no", "key_1", "key_2")
        .agg(count("*").alias("row_count"))
        .filter(problem.isNotNull())
        .select(
            _table_name(keys), "key_1", "key_2", "row_count", problem.alias("problem")
        )
    )


def foreign_key_violations(read: ReadTable, keys: Sequence[ForeignKey]) -> DataFrame:
    """Find non-null ids with no parent row, as (table_name, column_name, missing_id, row_count).

    Parent and child rows are counted per id in a single aggregation, so hot keys don't cause skew.
    """
    parents = sorted({(key.parent, key.column) for key in keys})

    def tag_ids(df: DataFrame, parent: str, column: str, key_index: int) -> DataFrame:
        parent_index = parents.index((parent, column))
        return df.select(lit(parent_index), column, lit(key_index)).toDF(
            "parent", "id", "key_no"
        )

    parent_ids = [
        tag_ids(read(parent), parent, column, -1) for parent, column in parents
    ]
    child_ids = [
        tag_ids(read(key.table), key.parent, key.column, i)
        for i, key in enumerate(keys)
    ]
    count_structs = ", ".join(
        f"struct('{key.table}', '{key.column}', id, count_if(key_no = {i}))"
        for i, key in enumerate(keys)
    )
    return (
        union_by_name([*parent_ids, *child_ids])
        .groupBy("parent", "id")
        .agg(
            F.min("key_no").alias("lowest_key_no"),
            expr(f"array({count_structs})").alias("uses"),
        )
        .filter("id IS NOT NULL AND lowest_key_no >= 0")
        .selectExpr("inline(uses) AS (table_name, column_name, missing_id, row_count)")
        .filter("row_count > 0")
    )


def primary_key_report(violations: DataFrame, keys: PrimaryKeys) -> DataFrame:
    """Return a pass/fail result for each table's primary key."""
    checks = {
        primary_key_name(table, key): f"table_name = '{table}'"
        for table, key in keys.items()
    }
    return _summarize_violations(violations, checks)


def foreign_key_report(violations: DataFrame, keys: Sequence[ForeignKey]) -> DataFrame:
    """Return a pass/fail result for each foreign key."""
    checks = {
        foreign_key_name(
            key
        ): f"table_name = '{key.table}' AND column_name = '{key.column}'"
        for key in keys
    }
    return _summarize_violations(violations, checks)


def primary_key_name(table: str, key: Sequence[str]) -> str:
    """Return the display name of a primary key in reports."""
    return f"primary key {table}({', '.join(key)})"


def foreign_key_name(key: ForeignKey) -> str:
    """Return the display name of a foreign key in reports."""
    return f"foreign key {key.table}({key.column})"


def key_report(
    checked_tables: Mapping[str, DataFrame],
    read_other_rows: Callable[[str], DataFrame | None],
) -> DataFrame:
    """Validate the rows in `checked_tables` against all their key constraints in one aggregation.

    Returns table_name, check_name, scope, checked_rows, violating_rows and passed.
    `read_other_rows` returns a table's remaining rows, if any. Those rows are used to detect
    duplicates and look up parents but are not validated themselves, as `scope` indicates. Small
    writes semi-join them to the written keys to reduce the shuffle. Large writes skip the
    semi-join because it would cost more than it saves.

    Foreign keys are pre-aggregated before the shuffle because they may be skewed. Primary keys are
    not: nearly all are unique, so each task would just hold every key it reads in memory.
    """
    foreign_keys = [key for key in FOREIGN_KEYS if key.table in checked_tables]
    table_sizes = dict(row_counts(checked_tables.get, checked_tables).collect())
    entries = []
    check_exprs = []
    estimated_rows = sum(table_sizes.values())
    for table_index, (table, key) in enumerate(PRIMARY_KEYS.items()):
        child_tables = [fk.table for fk in foreign_keys if fk.parent == table]
        key_sources = (
            [table, *child_tables] if table in checked_tables else child_tables
        )
        other_rows = read_other_rows(table) if key_sources else None
        if other_rows is not None:
            key_count = sum(table_sizes[name] for name in key_sources)
            if fits_one_task(key_count):
                lookup_keys = union_by_name(
                    checked_tables[name].select(*key) for name in key_sources
                ).distinct()
                relevant_rows = other_rows.join(lookup_keys, list(key), "left_semi")
                estimated_rows += key_count
            else:
                relevant_rows = other_rows.dropna(subset=list(key))
                estimated_rows += other_rows.count()
            entries.append(_key_entries(relevant_rows, table, _OTHER))
        if table in checked_tables:
            references = {
                role: fk for role, fk in enumerate(foreign_keys) if fk.table == table
            }
            entries.append(_key_entries(checked_tables[table], table, _OWN))
            for role, reference in references.items():
                fk_counts = count_by(
                    checked_tables[table], reference.column, name="uses"
                )
                entries.append(
                    _key_entries(fk_counts, reference.parent, role, copies="uses")
                )
            scope = "all rows" if other_rows is None else "written rows only"
            check_exprs += _key_check_aggregates(table_index, references, scope)

    role_filters = {"own": f"role = {_OWN}", "present": "role < 0"}
    role_filters |= {
        f"uses_{role}": f"role = {role}" for role in range(len(foreign_keys))
    }
    count_exprs = [
        f"sum(if({has_role}, copies, 0)) AS {name}"
        for name, has_role in role_filters.items()
    ]
    return (
        repartition_by_size(union_by_name(entries), estimated_rows, "key_1", "key_2")
        .groupBy("table_no", "key_1", "key_2")
        .agg(*map(expr, count_exprs))
        .selectExpr(f"array({', '.join(check_exprs)}) AS lines")
        .selectExpr("inline(lines)")
        .toDF("table_name", "check_name", "scope", "checked_rows", "violating_rows")
        .selectExpr("*", "violating_rows = 0 AS passed")
    )


def raise_on_failed_checks(report: DataFrame) -> None:
    """Log a key report, and raise `IntegrityError` if any check failed."""
    if failed := failed_checks(report):
        raise IntegrityError(f"not published, because of: {'; '.join(failed)}")


def failed_checks(report: DataFrame) -> list[str]:
    """Log each result in a key report and return the names of the failed checks."""
    results = report.collect()
    for result in results:
        if result.passed:
            log.info("%s: pass", result.check_name)
        else:
            log.warning("%s: FAIL, %d rows", result.check_name, result.violating_rows)
    return [result.check_name for result in results if not result.passed]


def _key_entries(df: DataFrame, table: str, role: int, copies: str = "1L") -> DataFrame:
    """Select `table`'s key from each row, tagged with `role`; `key_2` is 0 for one-column keys."""
    key_1, key_2, *_ = (*PRIMARY_KEYS[table], "0L")
    entries = df.selectExpr(
        str(MODEL_TABLES.index(table)), str(role), copies, key_1, key_2
    )
    return entries.toDF("table_no", "role", "copies", "key_1", "key_2")


def _key_check_aggregates(
    table_index: int, references: Mapping[int, ForeignKey], scope: str
) -> list[str]:
    """Build the `key_report` aggregates for one table's primary key and foreign keys (by role)."""
    table = MODEL_TABLES[table_index]
    is_checked = f"table_no = {table_index} AND own > 0"
    violates_pk = f"{is_checked} AND (present > 1 OR key_1 IS NULL OR key_2 IS NULL)"
    checks = {
        primary_key_name(table, PRIMARY_KEYS[table]): f"if({violates_pk}, present, 0)"
    }
    for role, key in references.items():
        checks[foreign_key_name(key)] = (
            f"if(present = 0 AND key_1 IS NOT NULL, uses_{role}, 0)"
        )
    checked_count = f"nvl(sum(if({is_checked}, own, 0)), 0)"
    return [
        f"struct('{table}', '{name}', '{scope}', {checked_count}, nvl(sum({violation_count}), 0))"
        for name, violation_count in checks.items()
    ]


def _keys_with_table_index(read: ReadTable, keys: PrimaryKeys) -> DataFrame:
    """Union all keys, tagged by table index, which is much cheaper to shuffle than the name."""
    return union_by_name(
        read(table).selectExpr(
            f"{table_index} AS table_no",
            f"{key[0]} AS key_1",
            f"{key[1] if len(key) > 1 else 'bigint(NULL)'} AS key_2",
        )
        for table_index, (table, key) in enumerate(keys.items())
    )


def _table_name(keys: PrimaryKeys) -> Column:
    return lit(list(keys))[col("table_no")].alias("table_name")


def _summarize_violations(
    violations: DataFrame, checks: Mapping[str, str]
) -> DataFrame:
    """Return one row per check. `checks` maps each name to a SQL predicate for its violations."""
    check_structs = ", ".join(
        f"struct('{name}', zeroifnull(sum(row_count) FILTER (WHERE {predicate})))"
        for name, predicate in checks.items()
    )
    return (
        violations.selectExpr(f"array({check_structs}) AS lines")
        .selectExpr("inline(lines) AS (check_name, violating_rows)")
        .withColumn("passed", col("violating_rows") == 0)
    )
