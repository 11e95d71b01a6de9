"""Keep "one row per key" tables current over append-only feeds with Structured Streaming.

A feed stream delivers new rows, including copies and corrected versions of rows already seen, possibly late. The
kept row per key is the smallest by a fixed order, so it never depends on arrival order. Each micro-batch is merged
in `foreachBatch`:

1. the batch is reduced to its smallest row per key;
2. the current rows of those keys are looked up in the table's log (a semi-join on the batch's keys);
3. where the batch row wins, it is appended to the log, and the replaced row is returned with it so that
   derived tables can retract the old contribution and add the new one.

The log is append-only Parquet partitioned by batch id and write attempt. A batch replayed after a restart writes
a new attempt; readers keep one attempt per batch, so a replay neither loses nor doubles a row, and nothing is ever
deleted. The log itself is the state, so no state store has to hold every key. Every `snapshot_every` batches the
current table is written as a snapshot, and look-ups read the latest snapshot plus the log batches after it, so the
cost of a batch does not grow with the age of the stream.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.ordering import smallest_row_per_key
from vitrine.session import glob_paths

BATCH, ATTEMPT = "batch", "attempt"


class AppendLog:
    """Append-only Parquet log written once per micro-batch, read back with one attempt per batch."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        df.write.parquet(f"{self.path}/{BATCH}={batch_id}/{ATTEMPT}={uuid.uuid4().hex}")

    def rows(self, before_batch: int | None = None) -> DataFrame:
        """Logged rows with their batch id, one attempt per batch, optionally only batches before `before_batch`.

        Only attempts with a `_SUCCESS` file count: one that was stopped while it was written may hold a part of its rows.
        """
        full = T.StructType([*self.schema.fields, T.StructField(BATCH, T.LongType())])
        complete: dict[int, str] = {}
        for marker in glob_paths(self.spark, f"{self.path}/{BATCH}=*/{ATTEMPT}=*/_SUCCESS"):
            folder = marker[: -len("/_SUCCESS")]
            complete.setdefault(int(folder.rsplit("/", 2)[-2].split("=", 1)[1]), folder)
        folders = [f for batch, f in complete.items() if before_batch is None or batch < before_batch]
        if not folders:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).option("basePath", self.path).parquet(*folders).drop(ATTEMPT)


SNAPSHOT_EVERY = 20


class KeyedLog:
    """The history of the kept row per key; the current table is the latest logged row of each key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        key: Sequence[str],
        order: Sequence[str],
        snapshot_every: int = SNAPSHOT_EVERY,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log = AppendLog(spark, f"{self.path}/changes", schema)
        self.schema = schema
        self.key = list(key)
        self.order = list(order)
        self.snapshot_every = snapshot_every

    def _snapshots(self) -> dict[int, str]:
        """Finished snapshots: batch they cover up to (exclusive) -> folder, one attempt per batch."""
        paths = glob_paths(self.spark, f"{self.path}/snapshots/*/*/_SUCCESS")
        found: dict[int, str] = {}
        for p in paths:
            folder = p[: -len("/_SUCCESS")]
            upto = int(folder.rsplit("/", 2)[-2].split("=", 1)[1])
            found.setdefault(upto, folder)
        return found

    def current(self, before_batch: int | None = None) -> DataFrame:
        """One row per key: the latest kept version, from the latest usable snapshot plus later log batches."""
        usable = {u: f for u, f in self._snapshots().items() if before_batch is None or u <= before_batch}
        logged = self.log.rows(before_batch)
        if usable:
            upto = max(usable)
            base = self.spark.read.schema(self.schema).parquet(usable[upto]).withColumn(BATCH, F.lit(upto - 1).cast("long"))
            logged = base.unionByName(logged.where(F.col(BATCH) >= upto))
        latest = smallest_row_per_key(
            logged.withColumn("_newest", -F.col(BATCH)), self.key, ["_newest"] + self.order
        )
        return latest.select(*self.schema.fieldNames())

    def _snapshot(self, batch_id: int) -> None:
        """Store the current table as of the start of `batch_id` (idempotent: a replay writes an equal attempt)."""
        folder = f"{self.path}/snapshots/upto={batch_id}/attempt={uuid.uuid4().hex}"
        self.current(before_batch=batch_id).write.parquet(folder)

    def merge(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Merge one micro-batch; returns (replaced rows, new kept rows), both restricted to changed keys.

        Both results are read back from stored data, so using them twice does not recompute the merge.
        """
        columns = self.schema.fieldNames()
        if batch_id > 0 and batch_id % self.snapshot_every == 0 and batch_id not in self._snapshots():
            self._snapshot(batch_id)
        candidates = smallest_row_per_key(batch.select(*columns), self.key, self.order)
        previous = self.current(before_batch=batch_id).join(candidates.select(*self.key), self.key, "left_semi")
        both = candidates.withColumn("_incoming", F.lit(1)).unionByName(previous.withColumn("_incoming", F.lit(0)))
        winners = smallest_row_per_key(both, self.key, self.order + ["_incoming"])
        changed = winners.where(F.col("_incoming") == 1).select(*columns)
        self.log.append(changed, batch_id)
        kept = self.log.rows().where(F.col(BATCH) == batch_id).select(*columns)
        replaced = previous.join(kept.select(*self.key), self.key, "left_semi")
        return replaced, kept


def watch_feed(
    spark: SparkSession, source_dir: str, name: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """A stream of the rows of feed `name` in `source_dir`: files or folders of files named `<name>.parquet` or
    `<name>-*.parquet`, and whatever arrives there later."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{source_dir}/{{{name}.parquet,{name}-*.parquet}}")


def start_catching_up(
    stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], name: str | None = None
) -> StreamingQuery:
    """Start processing everything that has arrived, batch by batch, stopping when caught up; restarts resume
    from `checkpoint`."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_until_caught_up(
    stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], name: str | None = None
) -> None:
    """Process everything that has arrived, then stop (see `start_catching_up`)."""
    start_catching_up(stream, checkpoint, handle, name).awaitTermination()
