"""Rows that a stream has already seen, stored by period and merged now and then."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from optcost.session import file_system

PERIOD = "period"
_PART = "part"

#: Batches after which their rows are merged.
MERGE_EVERY = 16


class SeenRows:
    """An append-only set of rows under ``root``, read by period.

    Each batch adds a part.  After every ``merge_every`` batches all parts are
    merged into one, so a reader meets a bounded number of files however long
    the stream runs.  A batch that runs again after a stop replaces its own
    part and reads only those before it.  Parts that have been merged are
    deleted if this object wrote them; those of an earlier run stay, unread.
    """

    def __init__(self, spark: SparkSession, root: str, columns: list[T.StructField], merge_every: int = MERGE_EVERY):
        self.spark, self.root, self.merge_every = spark, root.rstrip("/"), merge_every
        self.schema = T.StructType([*columns, T.StructField(_PART, T.StringType()), T.StructField(PERIOD, T.StringType())])
        self.made: list[str] = []

    def _path(self, part: str) -> str:
        return f"{self.root}/{_PART}={part}"

    def _is_complete(self, part: str) -> bool:
        files, at = file_system(self.spark, self._path(part) + "/_SUCCESS")
        return files.exists(at)

    def _parts(self, since: int, batch_id: int) -> list[str]:
        return [p for p in (f"merged-{since}", *(f"batch-{i}" for i in range(since, batch_id))) if self._is_complete(p)]

    def _read(self, parts: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).option("basePath", self.root).parquet(*map(self._path, parts)).drop(_PART)

    def _write(self, rows: DataFrame, part: str) -> None:
        rows.hint("rebalance", F.col(PERIOD)).write.mode("overwrite").partitionBy(PERIOD).parquet(self._path(part))
        self.made.append(part)

    def before(self, batch_id: int) -> DataFrame | None:
        """All rows added by batches before ``batch_id``; None where there are none."""
        since = batch_id - batch_id % self.merge_every
        if since == batch_id > 0 and not self._is_complete(f"merged-{since}"):
            merged, self.made = self.made, []
            earlier = self._parts(since - self.merge_every, since)
            if earlier:
                self._write(self._read(earlier), f"merged-{since}")
            for part in merged:
                files, at = file_system(self.spark, self._path(part))
                files.delete(at, True)
        parts = self._parts(since, batch_id)
        return self._read(parts) if parts else None

    def add(self, batch_id: int, rows: DataFrame) -> None:
        """Add ``rows``, which have their period in column ``period``, as those of ``batch_id``."""
        self._write(rows, f"batch-{batch_id}")
