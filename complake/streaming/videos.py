"""Streaming upsert of landed video hits into the cleaned video table.

Each micro-batch is merged like landed complaints are: of all hits of a video the one with the smallest
normalized query counts, whatever the arrival order.  The stream's checkpoint records progress after
every micro-batch, and one that runs again gives the same table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from complake.plans import incremental
from complake.schemas import VIDEO_HITS


def start_video_upsert(
    spark: SparkSession, landed: DataFrame, store: incremental.Store, checkpoint: str, drain: bool = True
) -> StreamingQuery:
    """Start merging a stream of landed video hits into a store of :data:`incremental.VIDEOS`."""
    incremental.init_store(spark, store)

    def merge(batch: DataFrame, epoch: int) -> None:
        incremental.merge_rows(spark, batch, store, skip_merged_files=False)

    writer = landed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if drain else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_landed_hits(spark: SparkSession, path: str, files_per_batch: int = 1, fmt: str = "parquet") -> DataFrame:
    """Landed video hit files under ``path`` as a stream."""
    return spark.readStream.schema(VIDEO_HITS).option("maxFilesPerTrigger", files_per_batch).format(fmt).load(path)
