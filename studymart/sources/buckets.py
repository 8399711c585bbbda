"""Warehouse table upserts that rewrite only the hash buckets containing incoming keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from studymart.sources.warehouse import Draft

# Aim for about one bucket per gigabyte of table data.
DEFAULT_BUCKETS = 16


class AffectedBuckets:
    """The hash buckets affected by incoming rows, in any table bucketed by the same key.

    A table with a different layout, such as another bucket count, is fully rewritten once.
    """

    def __init__(
        self, draft: Draft, incoming_df: DataFrame, key: Sequence[str], num_buckets: int
    ):
        self._draft = draft
        self._column = f"bucket_of_{num_buckets}"
        self._bucket = pmod(xxhash64(*key), num_buckets)
        affected = {
            bucket
            for (bucket,) in incoming_df.select(self._bucket).distinct().collect()
        }
        self._spared = {
            f"{self._column}={n}" for n in range(num_buckets) if n not in affected
        }

    def stored(self, table: str) -> DataFrame | None:
        """Return the table's existing rows in the affected buckets, or None if there are none."""
        parts = self._parts(table, spared=False)
        if not parts:
            return None
        base = self._draft.base
        return base.warehouse.read_parts(
            table, base.tables[table]._replace(parts=parts)
        )

    def replace(self, table: str, rows: DataFrame) -> None:
        """Overwrite the affected buckets with `rows`, leaving other buckets' files unchanged."""
        bucketed_df = rows.withColumn(self._column, self._bucket).hint(
            "rebalance", self._column
        )
        self._draft.rewrite(
            table, bucketed_df, self._column, self._parts(table, spared=True)
        )

    def _parts(self, table: str, spared: bool) -> list[str]:
        parts = (
            self._draft.base.tables[table].parts if table in self._draft.base else []
        )
        return [
            part
            for part in parts
            if (part.rpartition("/")[2] in self._spared) == spared
        ]
