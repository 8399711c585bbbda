"""Data quality audits to run on a staged export before normalization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    left,
    length,
    lit,
    size,
    when,
)

from studymart.functions.text import fingerprint, list_items
from studymart.operators.ranking import count_by, top_label, sum_by
from studymart.operators.reshape import explode_list, union_by_name
from studymart.plans import normalize
from studymart.schemas import LIST_COLUMN_SPECS, RECORD_COLUMNS, STUDY_KEY
from studymart.sources.scratch import materialize

PREFIX_LENGTH = 64


def column_profile(staging: DataFrame) -> DataFrame:
    """Profile each text column for missing values, padding, cardinality, max length and mode.

    To avoid shuffling long strings, values are counted by prefix and hash. A second scan counts
    only the full values that share a prefix with the most frequent one.
    """
    value, row_count = col("value"), col("rows")
    cells = staging.unpivot(
        [], list(RECORD_COLUMNS), "column_name", "value"
    ).withColumns(
        {
            "head": left(value, lit(PREFIX_LENGTH)),
            "length": length(value),
            "is_padded": value.startswith(" ") | value.endswith(" "),
        }
    )
    digest = when(col("length") > PREFIX_LENGTH, fingerprint("value")).alias("digest")
    frequencies = count_by(
        cells, "column_name", "head", "length", "is_padded", digest, name="rows"
    )
    column_names = staging.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(RECORD_COLUMNS))).alias("column_name")
    )
    checks = {
        "null_rows": col("head").isNull(),
        "empty_rows": col("length") == 0,
        "padded_rows": col("is_padded"),
    }
    profile = materialize(
        union_by_name([frequencies, column_names])
        .groupBy("column_name")
        .agg(
            *(
                F.sum(when(check, row_count)).alias(metric)
                for metric, check in checks.items()
            ),
            count("head").alias("distinct_values"),
            F.max("length").alias("max_length"),
            top_label("head", "rows").alias("head"),
        )
    )
    candidates = cells.join(broadcast(profile), ["column_name", "head"], "left_semi")
    top_values = (
        count_by(candidates, "column_name", "value", name="rows")
        .groupBy("column_name")
        .agg(
            top_label("value", "rows").alias("top_value"),
            F.max(row_count).alias("top_value_rows"),
        )
    )
    full_profile = profile.drop("head").join(top_values, "column_name", "left")
    return full_profile.fillna(0, [*checks, "top_value_rows"])


def find_duplicate_rows(staging: DataFrame) -> DataFrame:
    """Find groups of rows identical in all 16 text columns, which would load as duplicate trials.

    Rows are grouped by a hash of their full content to avoid shuffling long strings.
    """
    return (
        staging.groupBy(*STUDY_KEY, fingerprint(*RECORD_COLUMNS))
        .agg(
            F.min("source_row").alias("first_source_row"),
            F.max("source_row").alias("last_source_row"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
        .select("first_source_row", "last_source_row", "copies", *STUDY_KEY)
    )


def organization_lookup(staging: DataFrame) -> DataFrame:
    """Find organization names whose rows would fan out or be dropped when joined by name."""
    name = col("organization_name")
    renamed = staging.withColumnRenamed("organization_full_name", "organization_name")
    trial_count = when(name.isNull(), 0).otherwise(col("staging_rows") * col("classes"))
    return (
        count_by(renamed, name, "organization_class", name="rows")
        .groupBy(name)
        .agg(F.sum("rows").alias("staging_rows"), count("*").alias("classes"))
        .filter(name.isNull() | (col("classes") > 1))
        .withColumns(
            {"trials": trial_count, "surplus": trial_count - col("staging_rows")}
        )
    )


def shared_titles(staging: DataFrame) -> DataFrame:
    """Find duplicate titles and count the extra condition links that a join on title creates."""
    titled = staging.filter(col("brief_title").isNotNull())
    shared = (
        titled.groupBy("brief_title")
        .agg(
            count("*").alias("staging_rows"),
            count_distinct("organization_full_name").alias("organization_count"),
            F.sum(size(list_items("conditions"))).alias("own"),
        )
        .filter(col("staging_rows") > 1)
    )
    conditions = explode_list(
        titled, "conditions", "condition_name", "brief_title"
    ).distinct()
    return (
        shared.join(
            count_by(conditions, "brief_title", name="condition_count"),
            "brief_title",
            "left",
        )
        .fillna(0, ["condition_count"])
        .withColumn(
            "borrowed", col("staging_rows") * col("condition_count") - col("own")
        )
        .drop("own")
    )


def model_sizes(staging: DataFrame) -> DataFrame:
    """Compute each model table's exact row count under both match strategies, without building it.

    Matching by name can make the bridge tables far larger than staging. This detects the fan-out
    before a load, at a cost that depends only on the size of staging.
    """

    def compute_sizes(table: str, df: DataFrame, **size_exprs: str) -> DataFrame:
        aggregates = (f"{expr} AS {strategy}" for strategy, expr in size_exprs.items())
        return df.selectExpr(f"'{table}' AS table_name", *aggregates)

    sponsored = staging.filter(col("organization_full_name").isNotNull())
    trials = materialize(normalize.trials_per_title(staging))
    dimensions = {"organizations": normalize.organization_values(staging)}
    size_dfs = [
        compute_sizes("trials", trials, name="sum(trials)"),
        compute_sizes("trials", sponsored, exact="count(*)"),
    ]
    for spec in LIST_COLUMN_SPECS:
        dimensions[spec.dimension] = normalize.listed_values(staging, spec)
        title_links = sum_by(
            normalize.links_per_trial(staging, spec), "brief_title", name="links"
        )
        row_links = sponsored.select(size(list_items(spec.dimension)).alias("links"))
        size_dfs += [
            compute_sizes(
                spec.bridge,
                title_links.join(trials, "brief_title"),
                name="sum(trials * links)",
            ),
            compute_sizes(spec.bridge, row_links, exact="sum(links)"),
        ]
    for table, values in dimensions.items():
        size_dfs.append(
            compute_sizes(table, values.distinct(), name="count(*)", exact="count(*)")
        )
    totals = (F.sum("name").alias("rows_by_name"), F.sum("exact").alias("rows_exact"))
    return union_by_name(size_dfs).groupBy("table_name").agg(*totals).fillna(0)
