"""Bridge table maintenance: insert new links and deduplicate dimension rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, when

from studymart.operators.joins import skew_join
from studymart.operators.keys import unseen_keys
from studymart.operators.ranking import count_by
from studymart.schemas import CONDITIONS, ListColumnSpec
from studymart.sources.scratch import materialize
from studymart.sources.warehouse import Warehouse


def append_links(
    warehouse: Warehouse, incoming_links: DataFrame, spec: ListColumnSpec = CONDITIONS
) -> DataFrame:
    """Insert the incoming pairs that are not yet in the bridge table, and return the pairs added.

    Pairs with a null or unknown id go to `refused_links`, with the reason and their occurrence
    count. The insert is idempotent: replaying a batch adds nothing.
    """
    draft = warehouse.draft()
    foreign_keys = {"trial_id": "trials", spec.id_column: spec.dimension}
    pairs = count_by(incoming_links, *foreign_keys, name="copies")
    rejection_reasons = []
    for column, parent in foreign_keys.items():
        parent_keys = draft.read(parent).select(column, lit(True).alias(parent))
        pairs = skew_join(pairs, parent_keys, column, "left", probe=incoming_links)
        rejection_reasons.append(
            when(col(column).isNull(), f"null {column}").when(
                col(parent).isNull(), f"unknown {column}"
            )
        )
    checked_links = materialize(
        pairs.select(
            *foreign_keys, "copies", concat_ws(", ", *rejection_reasons).alias("reason")
        )
    )

    valid_links = checked_links.filter(col("reason") == "").select(*foreign_keys)
    draft.append(**{spec.bridge: unseen_keys(valid_links, draft.stored(spec.bridge))})
    draft.replace(refused_links=checked_links.filter(col("reason") != ""))
    draft.publish()
    return draft.added(spec.bridge)


def consolidate_dimension(
    warehouse: Warehouse, spec: ListColumnSpec = CONDITIONS
) -> DataFrame:
    """Deduplicate dimension rows that differ only by id, and remap the bridge table's foreign keys.

    The lowest id is kept. Rows with a null name are not merged, and links to unknown ids are left
    unchanged. `<dimension>_id_map` maps every original id to its surviving id. Returns each
    surviving row with `merged_rows`, `links_before` and `links_after`.
    """
    draft = warehouse.draft()
    id_column = spec.id_column
    id_map_table = f"{spec.dimension}_id_map"
    natural_key = [spec.name_column, *spec.details]
    dimension = draft.read(spec.dimension)
    links = draft.read(spec.bridge)

    named_rows = dimension.filter(col(spec.name_column).isNotNull())
    surviving_ids = named_rows.groupBy(*natural_key).agg(
        F.min(id_column).alias("surviving_id")
    )
    target_id = coalesce("surviving_id", id_column)
    mapped = skew_join(dimension, surviving_ids, natural_key, "left", match_nulls=True)
    draft.replace(
        **{id_map_table: mapped.select(id_column, target_id.alias("surviving_id"))}
    )

    id_map = draft.read(id_map_table)
    changed_ids = id_map.filter(col(id_column) != col("surviving_id"))
    remapped_links = skew_join(links, changed_ids, id_column, "left").select(
        "trial_id", target_id.alias(id_column)
    )
    draft.replace(
        **{
            spec.dimension: dimension.join(changed_ids, id_column, "left_anti"),
            spec.bridge: remapped_links.distinct(),
        }
    )
    release = draft.publish()

    counts_before = (
        id_map.join(count_by(links, id_column, name="links"), id_column, "left")
        .groupBy(col("surviving_id").alias(id_column))
        .agg(count("*").alias("merged_rows"), F.sum("links").alias("links_before"))
    )
    counts_after = count_by(release.read(spec.bridge), id_column, name="links_after")
    summary = (
        release.read(spec.dimension)
        .join(counts_before, id_column)
        .join(counts_after, id_column, "left")
    )
    return summary.fillna(0, ["links_before", "links_after"])
