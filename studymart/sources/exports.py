"""Discover CSV export files and read them in parallel as chunks of consecutive lines.

Spark reads a multi-line CSV file in a single task because a split may start inside a quoted field.
This module instead reads files as splittable text and counts quotes in the same pass. `records`
then derives each split's initial quote state from the counts of the preceding splits.

Files are identified by their path relative to the export folder. A file too large to transfer whole
may arrive as a `file_name=<name>/` folder of consecutive, uncompressed parts, split on line
boundaries.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from studymart.operators.ordering import BLOCK
from studymart.sources.files import Folder
from studymart.sources.scratch import materialize

CHUNK_BYTES = 2**18

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_LISTING = "path string, modificationTime timestamp, length long, content binary"
_PARTS_FOLDER = r"\Afile_name=([^/]*)/"
_COMPRESSED = r"\.(?:gz|bz2|zst|zstd|deflate|lz4|snappy)\z"
# Running counts reset at each split. A line is `odd` if the running quote count at its end is odd.
_CHUNK = """split long, lines_before long, odd_before long, quotes_before long,
    first_is_odd boolean, line_count long, odd_count long, quotes long, bytes long,
    lines array<string>, odd array<boolean>, line_ids array<long>"""


def read_chunks(
    spark: SparkSession, folder: str, only: Sequence[str] = ()
) -> DataFrame:
    """Read the export files under `folder` as chunks, limited to the paths in `only` if given."""
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in only]
    text_df = spark.read.options(**_TEXT_OPTIONS).text(escaped_paths or folder)
    origin = struct(
        "_metadata.file_path", "_metadata.file_block_start", "_metadata.file_size"
    )
    chunks_df = _pack_chunks(text_df.select(origin, lit(None).cast("long"), "value"))

    part = substring_index("file_path", "/", -1)
    metadata_columns = {
        "file_name": _file_name(Folder(spark, folder).path),
        BLOCK: struct(
            length(part).alias("width"), part.alias("part"), "file_block_start"
        ),
        "part": part,
        "part_bytes": when(~part.rlike(_COMPRESSED), col("file_size")),
    }
    return materialize(chunks_df.withColumns(metadata_columns).drop("file_path"))


def archived_chunks(export_lines: DataFrame) -> DataFrame:
    """Build chunks from files archived in a (line_id, file_name, line_text) table."""
    sort_keys = ("file_name", "line_id")
    sorted_df = export_lines.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    chunks_df = _pack_chunks(
        sorted_df.select(struct("file_name"), "line_id", "line_text")
    )
    metadata_columns = {
        BLOCK: col("split"),
        "part": lit(""),
        "part_bytes": lit(None).cast("long"),
    }
    return materialize(chunks_df.withColumns(metadata_columns))


def stream_new_files(spark: SparkSession, folder: str, batch_bytes: int) -> DataFrame:
    """Stream the `file_name` and `path` of new files, about `batch_bytes` of data per micro-batch.

    Part files resolve to their parent folder so a multi-part file is never split across batches.
    """
    reader = spark.readStream.options(
        recursiveFileLookup="true", maxBytesPerTrigger=batch_bytes
    )
    files_df = reader.load(folder, "binaryFile", _LISTING).select(
        "path", "_metadata.file_path"
    )
    return files_df.select(
        _file_name(Folder(spark, folder).path).alias("file_name"),
        regexp_replace("path", r"(/file_name=[^/]*)/[^/]*\z", "$1").alias("path"),
    )


def _file_name(folder: str) -> Column:
    def unquote(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    depth = sum(1 for segment in folder.split("/") if segment)
    # The last path segment is never stripped, so `folder` may also point to a single file.
    relative_path = unquote(
        regexp_replace("file_path", rf"\A(?:[^/]++/++){{0,{depth}}}", "")
    )
    return when(
        relative_path.rlike(_PARTS_FOLDER),
        unquote(regexp_extract(relative_path, _PARTS_FOLDER, 1)),
    ).otherwise(relative_path)


def _pack_chunks(lines_df: DataFrame) -> DataFrame:
    """Pack ordered (origin, line ID, text) rows into chunks within each partition.

    This avoids the full shuffle a window would require. A split is the rows from one origin within
    one task. Each chunk is a single row, so its line order is preserved across shuffles.
    """

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            chunk_ids = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // CHUNK_BYTES
            )
            boundaries = (
                np.flatnonzero(np.diff(chunk_ids) | np.diff(batch["origin_hash"])) + 1
            )
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        origin_hash = None
        for chunk in iter_chunks(batches):
            lines = chunk["text"]
            running_quotes = np.cumsum(pc.count_substring(lines, '"').to_numpy())
            if chunk["origin_hash"][0].as_py() != origin_hash:
                origin_hash, split = (
                    chunk["origin_hash"][0].as_py(),
                    chunk["position"][0].as_py(),
                )
                offsets, first_is_odd = (
                    np.zeros(3, np.int64),
                    running_quotes[0] % 2 == 1,
                )
            is_odd = (offsets[2] + running_quotes) % 2 == 1
            counts = [len(lines), is_odd.sum(), running_quotes[-1]]
            num_bytes = pc.sum(pc.binary_length(lines)).as_py() + len(lines)
            stats = [
                pa.array([x])
                for x in (split, *offsets, first_is_odd, *counts, num_bytes)
            ]
            line_arrays = (lines, pa.array(is_odd), chunk["line_id"])
            list_columns = [
                pa.ListArray.from_arrays([0, len(lines)], arr) for arr in line_arrays
            ]
            columns = [chunk["origin"][:1], *stats, *list_columns]
            yield pa.record_batch(columns, names=list(map(str, range(len(columns)))))
            offsets += counts

    df = lines_df.toDF("origin", "line_id", "text").withColumns(
        {"origin_hash": xxhash64("origin"), "position": monotonically_increasing_id()}
    )
    chunks_df = df.mapInArrow(
        pack_partition, f"{df.select('origin').schema.toDDL()}, {_CHUNK}"
    )
    return chunks_df.select("origin.*", *chunks_df.columns[1:])
