"""Apply vectorized kernels to a text column in size-bounded chunks of whole texts."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Maps a chunk's texts and any extra input columns to one array per output field.
Kernel = Callable[..., Sequence]

# A chunk holds one text of any length plus up to this many additional bytes.
CHUNK_BYTES = 2**20
# Per-row overhead, so that chunks of empty texts are also bounded.
ROW_BYTES = 256


def apply_text_kernel(
    make_kernel: Callable[[], Kernel],
    schema_ddl: str,
    text: Column | str,
    *extra_cols: Column,
) -> Column:
    """Return a struct column matching `schema_ddl`, computed by a kernel created once per task.

    Null texts are passed to the kernel as empty strings, and invalid UTF-8 is replaced with U+FFFD.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            for chunk in _split_batch(batch):
                results = zip(kernel(*chunk.flatten()), arrow_fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    inputs = [
        column.alias(f"_{n}")
        for n, column in enumerate([sanitize_text(text), *extra_cols])
    ]
    # Mark as nondeterministic so that filtering on a field doesn't make Spark run the UDF twice.
    return arrow_udf(run_kernel, schema).asNondeterministic()(F.struct(*inputs))


def sanitize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return coalesce(make_valid_utf8(text), lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: struct_df[temp_col][field] for field in fields}
    ).drop(temp_col)


def flatten_struct(df: DataFrame) -> DataFrame:
    """Flatten the leading struct column. Other columns take precedence on name collisions."""
    struct_col, *other_cols = df.columns
    fields = [
        name
        for name in df.schema[struct_col].dataType.names
        if name.lower() not in other_cols
    ]
    return df.select(
        *(df[struct_col][name].alias(name) for name in fields), *other_cols
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _split_batch(batch: pa.StructArray) -> Iterator[pa.StructArray]:
    sizes = pc.binary_length(batch.field(0)).to_numpy().astype(np.int64) + ROW_BYTES
    chunk_starts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_BYTES, prepend=-1))
    for start, end in pairwise([*chunk_starts, len(batch)]):
        yield batch.slice(start, end - start)
