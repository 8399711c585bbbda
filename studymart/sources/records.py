"""Assemble the lines of export chunks into CSV records and validate each record.

A record ends at the first line break outside quotes, and a file's first line is its header. Records
are assembled within their chunk. Only fragments that cross a chunk boundary, and one row of counts
per split, are shuffled.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    expr,
    first,
    sort_array,
    struct,
)

from studymart.functions import csv
from studymart.operators.joins import skew_join
from studymart.operators.ordering import BLOCK, across_blocks, sum_of_earlier_blocks
from studymart.operators.reshape import union_by_name
from studymart.schemas import RECORD_COLUMNS
from studymart.sources.scratch import materialize

_FILE = ["file_name"]
_RECORD = ["file_name", "record_no"]


class Records(NamedTuple):
    """Parsed export files. Lines are identified by archive line id, falling back to line number.

    - `files`: file_name, good_records, bad_records, multiline_records, first_bad_line_id, and
      `one_line`, which flags a file with CR-only line endings
    - `good`: file_name, record_no and text of records with valid quoting and field count
    - `bad`: file_name, record_no, first_line, text_line and raw_text. An unclosed quote can span
      most of a file, so a bad record is kept as one row per chunk, its text starting at `text_line`
    """

    files: DataFrame
    good: DataFrame
    bad: DataFrame


def assemble_records(chunks: DataFrame, crlf: bool = True) -> Records:
    """Assemble and validate records. With `crlf`, strip each record's trailing carriage return."""
    fragments = _extract_fragments(
        chunks.join(materialize(_compute_split_state(chunks)), "split", "left"), crlf
    )
    is_complete = expr("closed AND NOT starts_quoted")
    has_fields = csv.has_fields(col("text"), len(RECORD_COLUMNS))
    validated = fragments.withColumn(
        "is_good", is_complete & (col("record_no") > 0) & has_fields
    )

    # Valid single-line records only need counting here, so each chunk's last record_no is enough.
    tracked = materialize(
        validated.filter("is_last OR line_count > 1 OR NOT is_good").withColumn(
            "text", expr("if(is_good, NULL, text)")
        )
    )
    merged = materialize(_merge_fragments(tracked.filter(~is_complete)))
    entries = union_by_name(
        [tracked.filter(is_complete).withColumn("first_line", col("text_line")), merged]
    )

    is_bad = "record_no > 0 AND NOT is_good"
    bad_count = f"count_if({is_bad} AND text_line = first_line)"
    file_stats = entries.groupBy("file_name").agg(
        expr(f"max(record_no) - {bad_count} AS good_records"),
        expr(f"{bad_count} AS bad_records"),
        expr("count_if(is_good AND line_count > 1) AS multiline_records"),
        expr(f"min(first_line) FILTER (WHERE {is_bad}) AS first_bad_line_id"),
        bool_and((col("record_no") == 0) & col("text").rlike(r"\r.")).alias("one_line"),
    )
    good_records = union_by_name(
        df.filter("is_good").select(*_RECORD, "text") for df in (validated, merged)
    )
    bad_records = entries.filter(is_bad).selectExpr(
        *_RECORD, "first_line", "text_line", "text AS raw_text"
    )
    return Records(file_stats, good_records, bad_records)


def _compute_split_state(chunks: DataFrame) -> DataFrame:
    """Compute the starting quote parity and offsets for each split after a file's first.

    A split's records end at the lines whose `odd` equals `phase`. Spark's text reader drops a byte
    order mark at the start of any part; this is detected from the part's size as `lost_mark`.
    """
    splits = chunks.groupBy(
        "split", *_FILE, BLOCK, "part", "part_bytes", "first_is_odd"
    ).agg(
        *(
            F.sum(column).alias(column)
            for column in ("line_count", "odd_count", "quotes", "bytes")
        )
    )
    header_is_odd = first("first_is_odd").over(across_blocks(_FILE))
    part_window = Window.partitionBy(*_FILE, "part")
    unread_bytes = col("part_bytes") - F.sum("bytes").over(part_window)
    split_state = splits.withColumns(
        {
            "phase": (sum_of_earlier_blocks("quotes", _FILE) % 2 == 1) != header_is_odd,
            "lost_mark": (col(BLOCK) == F.min(BLOCK).over(part_window))
            & (unread_bytes > 0),
        }
    )
    record_end_count = expr("if(phase, odd_count, line_count - odd_count)")
    return split_state.select(
        "split",
        "phase",
        "lost_mark",
        sum_of_earlier_blocks("line_count", _FILE).alias("earlier_lines"),
        sum_of_earlier_blocks(record_end_count, _FILE).alias("earlier_records"),
    ).filter("earlier_lines > 0")


def _extract_fragments(chunks: DataFrame, crlf: bool) -> DataFrame:
    """Explode each chunk into one row per record fragment. The header is record 0."""
    with_offsets = chunks.withColumn(
        "phase", coalesce("phase", "first_is_odd")
    ).selectExpr(
        "*",
        "zeroifnull(earlier_lines) + lines_before AS line_offset",
        "if(phase, odd_before, lines_before - odd_before) AS records_before",
        f"if(lost_mark AND lines_before = 0, '{csv.BYTE_ORDER_MARK}', '') AS mark",
        "filter(sequence(1, size(odd)), n -> n = size(odd) OR odd[n - 1] = phase) AS ends",
    )
    start = "if(k = 0, 0, ends[k - 1])"
    fragments = with_offsets.selectExpr(
        "file_name",
        f"""inline(transform(ends, (stop, k) -> struct(
            zeroifnull(earlier_records) + records_before + k AS record_no,
            coalesce(line_ids[{start}], line_offset + {start} + 1) AS text_line,
            stop - {start} AS line_count,
            k = 0 AND line_offset > 0 AND (quotes_before % 2 = 1) <> phase AS starts_quoted,
            odd[stop - 1] = phase AS closed,
            stop = size(odd) AS is_last,
            if(k = 0, mark, '') || array_join(slice(lines, {start} + 1, stop - {start}), '\\n')
                AS text
        )))""",
    )
    if not crlf:
        return fragments
    stripped = (
        "if(closed AND endswith(text, '\\r'), left(text, length(text) - 1), text)"
    )
    return fragments.withColumn("text", expr(stripped))


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Validate cross-chunk records from their fragments and concatenate only the valid ones."""
    balanced = csv.balance_quotes(col("text"), col("starts_quoted"), ~col("closed"))
    is_good = (
        bool_or("closed")
        & bool_and(csv.is_well_quoted(balanced))
        & (F.sum(csv.separator_count(balanced)) == len(RECORD_COLUMNS) - 1)
    )
    record_status = fragments.groupBy(*_RECORD).agg(
        F.min("text_line").alias("first_line"),
        F.sum("line_count").alias("line_count"),
        is_good.alias("is_good"),
    )
    sorted_texts = sort_array(collect_list(struct("own_line", "text")))["text"]
    return (
        skew_join(
            fragments.selectExpr(*_RECORD, "text", "text_line AS own_line"),
            record_status,
            _RECORD,
        )
        .groupBy(
            *record_status.columns,
            expr("if(is_good, first_line, own_line) AS text_line"),
        )
        .agg(array_join(sorted_texts, "\n").alias("text"))
    )
