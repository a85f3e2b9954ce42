"""Alerts for caller numbers that many different complaints name on one day.

Every micro-batch stores the first landing of the ids it names for each caller and day, at most as many
as raise an alert.  Together with those stored before they tell which alerts are due.  Both tables are
written under the number of the micro-batch and read only earlier ones, so a micro-batch that runs
again after a failure replaces its own tables.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from complake.functions import landing_time, normalized_caller, parse_iso_timestamp, utc_date
from complake.functions.callers import normalized_caller_sql
from complake.functions.landing import landing_time_sql
from complake.functions.marks import split_by_keys
from complake.functions.timestamps import parse_iso_timestamp_sql
from complake.sources.tables import read_optional

LIMIT = 3

_SEEN = "caller string, day date, id string, landed timestamp, epoch long"
_ALERTS = "caller string, day date, raised_at timestamp, epoch long"


def _first_ids(rows: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` ids of each caller and day that landed first, with their ``place`` from 1."""
    firsts = rows.groupBy("caller", "day", "id").agg(F.min("landed").alias("landed"))
    place = F.row_number().over(Window.partitionBy("caller", "day").orderBy("landed", "id"))
    return firsts.withColumn("place", place).where(F.col("place") <= limit)


def raise_alerts(spark: SparkSession, batch: DataFrame, epoch: int, path: str, seen: str, limit: int = LIMIT) -> None:
    """Store the alerts that become due with micro-batch ``epoch``: ``caller, day, raised_at``.

    An alert is due once ``limit`` different complaint ids name a caller on a ticket day.  Micro-batches follow
    the landing times of the records; within one any order will do.  What was seen is never dropped,
    because a record may land months after its day.
    """
    rows = batch.select(
        normalized_caller(F.col("caller_id_number")).alias("caller"),
        utc_date(parse_iso_timestamp(F.col("ticket_created"))).alias("day"), "id",
        landing_time(F.col("batch_file")).alias("landed"),
    ).dropna()
    _first_ids(rows, limit).drop("place").write.mode("overwrite").parquet(f"{seen}/epoch={epoch}")
    stored = spark.read.schema(_SEEN).parquet(seen)
    own, group = stored.where(F.col("epoch") == epoch), F.struct("caller", "day")
    before, _ = split_by_keys(stored.where(F.col("epoch") < epoch), group, own.select(group.alias("group")))
    due = _first_ids(own.unionByName(before), limit).where(F.col("place") == limit)
    raised = read_optional(spark, path, _ALERTS).where(F.col("epoch") < epoch)
    alerts = due.join(raised, ["caller", "day"], "left_anti").select("caller", "day", F.col("landed").alias("raised_at"))
    alerts.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """All alerts raised so far."""
    return read_optional(spark, path, _ALERTS).drop("epoch")


def start_caller_alerts(landed: DataFrame, path: str, checkpoint: str, limit: int = LIMIT) -> StreamingQuery:
    """Add the alerts of everything available to the Parquet table at ``path``, then stop.

    A later start with the same ``checkpoint``, which also holds the ids seen, goes on where this one ended.
    """
    def alert(batch: DataFrame, epoch: int) -> None:
        raise_alerts(batch.sparkSession, batch, epoch, path, f"{checkpoint}/seen", limit)

    return landed.writeStream.foreachBatch(alert).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


# ---------------------------------------------------------------- result SQL (DuckDB)

CALLER_ALERTS_SQL = f"""
WITH r AS (
  SELECT {normalized_caller_sql('caller_id_number')} AS caller, {parse_iso_timestamp_sql('ticket_created')}::DATE AS day,
    id, min({landing_time_sql('batch_file')}) AS landed
  FROM complaint_feed WHERE id IS NOT NULL AND {landing_time_sql('batch_file')} IS NOT NULL GROUP BY ALL
)
SELECT caller, day, landed AS raised_at FROM r WHERE caller IS NOT NULL AND day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY caller, day ORDER BY landed, id) = {LIMIT}
"""
