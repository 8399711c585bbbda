"""Prefix filtering: select the shingles on which a set could match across blocks and clusters.

The overlap of two sets is limited to their rarest shared shingle and all more frequent ones (Xiao
et al., 2008). Each shingle therefore bounds the size of a matching set, and most rule out a match.

This requires global shingle frequencies. Near duplicates have almost the same shingles, so each
group of blocks is pre-aggregated and only the partial counts are shuffled. They are summed in
partitions keyed by shingle, and the totals are sent back to the groups.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, pmod, xxhash64

from studymart.llm.arrays import offsets_to_row_indices
from studymart.llm.batches import to_list_array
from studymart.llm.similarity import Similarity
from studymart.session import shuffle_partitions

# Target text size per group. Determines the number of groups and of shingle partitions.
GROUP_BYTES = 4 * 2**20

# Statistics over the sets containing each shingle: name -> (source column, aggregate function).
_SHINGLE_AGGREGATES = {
    "holders": ("one", "sum"),
    "smallest": ("size", "min"),
    "low_label": ("label", "min"),
    "high_label": ("label", "max"),
    "low_block": ("block", "min"),
    "high_block": ("block", "max"),
}
_PARTIAL_STATS_COLUMNS = ["shingle", *_SHINGLE_AGGREGATES, "group"]
_GLOBAL_STATS_COLUMNS = ["shingle", "holders", "smallest"]
_PREFIX_COLUMNS = ["shingle", "doc", "block", "label", "size", "room"]


def prefix_shingles(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the shingles of each set that could be the rarest one shared with a matching set.

    Expects (doc, block, label, text) rows. Each shingle is returned with its set's doc, block,
    label and `size`, plus `room`, the maximum size of such a matching set. Shingles that occur in
    only one cluster or block are excluded.
    """
    text_bytes = sets.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_groups = max(
        shuffle_partitions(sets.sparkSession), math.ceil(text_bytes / GROUP_BYTES)
    )
    groups = sets.withColumn("group", pmod(xxhash64("block"), num_groups)).groupBy(
        "group"
    )

    def compute_partial_stats(group: pa.Table) -> pa.Table:
        source_columns = [source for source, _ in _SHINGLE_AGGREGATES.values()]
        shingles = _explode_shingles(group, similarity).select(
            ["shingle", *source_columns]
        )
        stats = _aggregate_by_shingle(
            shingles.rename_columns(["shingle", *_SHINGLE_AGGREGATES])
        )
        tagged_stats = stats.append_column(
            "group", pa.repeat(group["group"][0], len(stats))
        )
        return _pack_by_destination(
            tagged_stats, stats["shingle"].to_numpy() % num_groups
        )

    def compute_prefixes(group: pa.Table, parcels: pa.Table) -> pa.Table:
        if not len(parcels):
            return pa.schema(dict.fromkeys(_PREFIX_COLUMNS, pa.int64())).empty_table()
        joined = _explode_shingles(group, similarity).join(
            _unpack_rows(parcels), "shingle", join_type="inner"
        )
        return _select_prefixes(joined, similarity.percent)

    partial_stats = groups.applyInArrow(
        compute_partial_stats, _packed_schema(_PARTIAL_STATS_COLUMNS)
    ).groupBy("address")
    global_stats = partial_stats.applyInArrow(
        _merge_partial_stats, _packed_schema(_GLOBAL_STATS_COLUMNS)
    ).groupBy("address")
    return groups.cogroup(global_stats).applyInArrow(
        compute_prefixes, ", ".join(f"{name} long" for name in _PREFIX_COLUMNS)
    )


def _explode_shingles(group: pa.Table, similarity: Similarity) -> pa.Table:
    offsets, shingles = similarity.sets(group["text"].combine_chunks())
    id_columns = {name: group[name] for name in ("doc", "block", "label")}
    sets = pa.table(
        {**id_columns, "size": np.diff(offsets), "one": np.ones(len(group), np.int64)}
    )
    return sets.take(offsets_to_row_indices(offsets)).append_column(
        "shingle", [shingles.view(np.int64)]
    )


def _aggregate_by_shingle(table: pa.Table) -> pa.Table:
    aggregates = [(name, func) for name, (_, func) in _SHINGLE_AGGREGATES.items()]
    aggregated = table.group_by("shingle", use_threads=False).aggregate(aggregates)
    return aggregated.rename_columns(
        {f"{name}_{func}": name for name, func in aggregates}
    )


def _merge_partial_stats(parcels: pa.Table) -> pa.Table:
    partial_stats = _unpack_rows(parcels)
    field = pc.field
    is_mixed = (field("low_label") < field("high_label")) & (
        field("low_block") < field("high_block")
    )
    global_stats = _aggregate_by_shingle(partial_stats).filter(is_mixed)
    joined = partial_stats.select(["shingle", "group"]).join(
        global_stats, "shingle", join_type="inner"
    )
    return _pack_by_destination(
        joined.select(_GLOBAL_STATS_COLUMNS), joined["group"].to_numpy()
    )


def _select_prefixes(shingles: pa.Table, percent: int) -> pa.Table:
    sort_keys = [
        ("doc", "ascending"),
        ("holders", "descending"),
        ("shingle", "ascending"),
    ]
    ordered = shingles.sort_by(sort_keys)
    doc_ids, sizes, min_sizes = (
        ordered[name].to_numpy() for name in ("doc", "size", "smallest")
    )
    max_overlap = 1 + np.arange(len(doc_ids)) - np.searchsorted(doc_ids, doc_ids)
    max_match_size = max_overlap * (100 + percent) // percent - sizes
    is_prefix = (100 * max_overlap >= percent * sizes) & (min_sizes <= max_match_size)
    return (
        ordered.append_column("room", [max_match_size])
        .filter(is_prefix)
        .select(_PREFIX_COLUMNS)
    )


def _pack_by_destination(table: pa.Table, destinations: np.ndarray) -> pa.Table:
    """Return one row per destination, with its input rows packed into a list of structs."""
    order = np.argsort(destinations)
    keys, starts = np.unique(destinations[order], return_index=True)
    columns = [column.to_numpy()[order] for column in table.columns]
    structs = pa.StructArray.from_arrays(columns, table.column_names)
    return pa.table(
        {
            "address": keys,
            "parcel": to_list_array(np.append(starts, len(order)), structs),
        }
    )


def _unpack_rows(parcels: pa.Table) -> pa.Table:
    return pa.Table.from_struct_array(pc.list_flatten(parcels["parcel"]))


def _packed_schema(columns: list[str]) -> str:
    return f"address long, parcel array<struct<{', '.join(f'`{name}`: long' for name in columns)}>>"
