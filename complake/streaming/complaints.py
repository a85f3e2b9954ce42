"""Streaming upsert of landed complaints, with running counts.

A stream of landed complaint rows is processed in micro-batches with
``foreachBatch``: each micro-batch is merged into the complaint store with
the same order-free survivor rule as a full build, so the stored table after
the stream is drained equals the batch-built table whatever the batching.
Progress is committed by the stream's checkpoint after each micro-batch.

Running counts (per day, per state, ...) are kept as per-micro-batch delta
tables: each merged id contributes -1 to the key of its old row and +1 to
the key of its new row.  A delta table is written before the store is
changed and is reused if the same micro-batch runs again after a failure,
so a count is never applied twice.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from complake.functions import utc_date
from complake.plans import incremental
from complake.schemas import COMPLAINT_FEED
from complake.sources.tables import read_optional


@dataclass(frozen=True)
class RunningCount:
    """A count of cleaned complaints per key, maintained from merge changes.

    ``key`` maps the row before or after a merge ('old' or 'new') to the key Column.
    Each micro-batch adds a small delta table under ``deltas/epoch=N``;
    :meth:`compact` folds everything up to an epoch into
    ``snapshots/through=N``, so reading the counts costs one snapshot plus
    the deltas after it instead of every delta since the stream began.
    """

    path: str
    key_name: str
    count_name: str
    key: Callable[[str], Column]

    @property
    def deltas(self) -> str:
        return f"{self.path}/deltas"

    @property
    def snapshots(self) -> str:
        return f"{self.path}/snapshots"

    def record(self, spark: SparkSession, changes: DataFrame, epoch: int) -> None:
        if self._done(spark, "delta", epoch):
            return
        old = changes.where(F.col("old").isNotNull()).select(self.key("old").alias(self.key_name), F.lit(-1).alias("delta"))
        new = changes.select(self.key("new").alias(self.key_name), F.lit(1).alias("delta"))
        deltas = old.unionByName(new).groupBy(self.key_name).agg(F.sum("delta").cast("bigint").alias("delta"))
        # One row per key changed in this micro-batch (days or states): a small table.
        deltas.where(F.col("delta") != 0).coalesce(1).write.mode("overwrite").parquet(f"{self.deltas}/epoch={epoch}")
        self._finish(spark, "delta", epoch)

    def _done(self, spark: SparkSession, step: str, epoch: int) -> bool:
        """Whether a step of a micro-batch was completed, now or before a failure."""
        done = read_optional(spark, f"{self.path}/done", "step string, epoch long")
        return not done.where((F.col("step") == step) & (F.col("epoch") == epoch)).isEmpty()

    def _finish(self, spark: SparkSession, step: str, epoch: int) -> None:
        spark.createDataFrame([(step, epoch)], "step string, epoch long").coalesce(1).write.mode("append").parquet(f"{self.path}/done")

    def compact(self, spark: SparkSession, epoch: int) -> None:
        """Write the counts as of ``epoch`` as a snapshot (once; a rerun keeps the first)."""
        if self._done(spark, "snapshot", epoch):
            return
        self.current(spark, upto=epoch).coalesce(1).write.mode("overwrite").parquet(f"{self.snapshots}/through={epoch}")
        self._finish(spark, "snapshot", epoch)

    def _read_snapshots(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.parquet(self.snapshots)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def current(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The counts as of the last completed micro-batch (or ``upto``); keys with no rows are absent."""
        deltas = spark.read.parquet(self.deltas)
        snapshots = self._read_snapshots(spark)
        if upto is not None:
            deltas = deltas.where(F.col("epoch") <= upto)
            if snapshots is not None:
                snapshots = snapshots.where(F.col("through") <= upto)
        rows = deltas.select(self.key_name, "delta")
        if snapshots is not None:
            through = snapshots.agg(F.max("through")).scalar()
            base = snapshots.where(F.col("through") == through).select(
                self.key_name, F.col(self.count_name).alias("delta")
            )
            later = deltas.where(F.col("epoch") > F.coalesce(through, F.lit(-1)))
            rows = base.unionByName(later.select(self.key_name, "delta"))
        totals = rows.groupBy(self.key_name).agg(F.sum("delta").cast("bigint").alias(self.count_name))
        return totals.where(F.col(self.count_name) > 0)


def daily_count(path: str) -> RunningCount:
    """Cleaned complaints per UTC day of ticket creation."""
    return RunningCount(path, "date", "daily_complaints", lambda row: utc_date(F.col(f"{row}.created_ts")))


def state_count(path: str) -> RunningCount:
    """Cleaned complaints per normalized state."""
    return RunningCount(path, "state", "total_complaints", lambda row: F.col(f"{row}.state"))


def read_landed_stream(spark: SparkSession, path: str, files_per_batch: int = 1, fmt: str = "parquet") -> DataFrame:
    """Landed complaint files under ``path`` as a stream, ``files_per_batch`` files per micro-batch."""
    return (
        spark.readStream.schema(COMPLAINT_FEED)
        .option("maxFilesPerTrigger", files_per_batch)
        .format(fmt)
        .load(path)
    )


def start_silver_upsert(
    spark: SparkSession,
    landed: DataFrame,
    store: incremental.Store,
    checkpoint: str,
    counts: list[RunningCount] = (),
    drain: bool = True,
    compact_every: int = 10,
) -> StreamingQuery:
    """Start merging a stream of landed rows into the complaint store.

    With ``drain`` the query processes everything available and stops
    (``availableNow``); otherwise it keeps running on new files.  Restarting
    with the same ``checkpoint`` resumes after the last committed batch.
    Running counts are compacted every ``compact_every`` micro-batches.
    """
    incremental.init_store(spark, store)

    def merge_batch(batch: DataFrame, epoch: int) -> None:
        def record(changes: DataFrame, cleaned: DataFrame) -> None:
            for count in counts:
                count.record(spark, changes, epoch)
                if (epoch + 1) % compact_every == 0:
                    count.compact(spark, epoch)

        incremental.merge_rows(spark, batch, store, skip_merged_files=False, before_publish=record)

    writer = landed.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if drain else writer.trigger(processingTime="30 seconds")
    return writer.start()
