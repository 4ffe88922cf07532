"""Hash bucketing for streaming tables, so that a micro-batch reads and rewrites only the affected buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, pmod, xxhash64

from largada.sources.store import Transaction

DEFAULT_BUCKETS = 32


class AffectedBuckets:
    """The buckets that contain the keys of a materialized batch. Each bucket of a table is a separate directory.

    More buckets mean less data rewritten per key, but more files. The bucket count may change between runs:
    directories written with a different count are treated as affected, so the next batch rebuckets them.
    """

    def __init__(
        self, change: Transaction, batch_df: DataFrame, key: Sequence[str], buckets: int
    ):
        self._change = change
        self._layout = f"-of-{buckets}"
        self._bucket = concat(
            pmod(xxhash64(*key), lit(buckets)).cast("string"), lit(self._layout)
        )
        self._touched = tuple(
            f"/bucket={bucket}"
            for (bucket,) in batch_df.select(self._bucket).distinct().collect()
        )

    def read(self, name: str) -> DataFrame:
        """Read a table's affected buckets as they were before the batch."""
        return self._change.base.part_of(name, self._is_touched)

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the affected buckets. A bucket skewed by a hot key is written by multiple tasks."""
        bucketed_df = df.withColumn("bucket", self._bucket).hint("rebalance", "bucket")
        self._change.replace_part(name, self._is_touched, bucketed_df, "bucket")

    def _is_touched(self, path: str) -> bool:
        return path.endswith(self._touched) or not path.endswith(self._layout)
