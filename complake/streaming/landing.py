"""Running counts of landed records per day, with complaints that arrived late.

Every micro-batch stores the arrival times of its own ids and a small table of changes to the
counts.  A complaint moves between counts when a later record changes its times, so
its earlier times are looked up first; ids seen before are found by a semi-join with the batch.
Both tables are written under the number of the micro-batch and read only earlier ones, so
a micro-batch that runs again after a failure replaces its own tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from complake.functions import landing_time, utc_date
from complake.functions.landing import landing_time_sql
from complake.operators.quality import LATE_ARRIVALS_SQL, first_arrivals, is_late
from complake.sources.tables import read_optional

_TIMES = "id string, created_ts timestamp, first_landed_at timestamp, epoch long"
_COUNTS = ["records", "complaints", "late_complaints"]
_CHANGES = "landing_day date, records long, complaints long, late_complaints long, epoch long"


def _complaints_per_day(times: DataFrame, sign: int, days: int) -> DataFrame:
    return times.select(
        utc_date(F.col("first_landed_at")).alias("landing_day"), F.lit(0).alias("records"),
        F.lit(sign).alias("complaints"), (is_late(days).cast("int") * sign).alias("late_complaints"),
    )


def _merged(times: DataFrame) -> DataFrame:
    return times.groupBy("id").agg(
        F.max("created_ts").alias("created_ts"), F.min("first_landed_at").alias("first_landed_at")
    )


def count_landed(spark: SparkSession, batch: DataFrame, epoch: int, path: str, days: int) -> None:
    """Store what micro-batch ``epoch`` adds to the counts under ``path``."""
    first_arrivals(batch).write.mode("overwrite").parquet(f"{path}/times/epoch={epoch}")
    times = spark.read.schema(_TIMES).parquet(f"{path}/times")
    own = times.where(F.col("epoch") == epoch)
    before = _merged(times.where(F.col("epoch") < epoch).join(own.select("id"), "id", "left_semi"))
    after = _merged(own.drop("epoch").unionByName(before))
    records = batch.select(
        utc_date(landing_time(F.col("batch_file"))).alias("landing_day"), F.lit(1).alias("records"),
        F.lit(0).alias("complaints"), F.lit(0).alias("late_complaints"),
    )
    changes = records.unionByName(_complaints_per_day(after, 1, days)).unionByName(_complaints_per_day(before, -1, days))
    per_day = changes.groupBy("landing_day").agg(*(F.sum(c).alias(c) for c in _COUNTS))
    per_day.write.mode("overwrite").parquet(f"{path}/changes/epoch={epoch}")


def late_counts(spark: SparkSession, path: str) -> DataFrame:
    """Records, complaints and late complaints per UTC landing day, as of the last micro-batch."""
    changes = read_optional(spark, f"{path}/changes", _CHANGES)
    return changes.groupBy("landing_day").agg(*(F.sum(c).alias(c) for c in _COUNTS))


def start_late_counts(landed: DataFrame, path: str, checkpoint: str, days: int = 7) -> StreamingQuery:
    """Start counting a stream of landed complaint rows; it stops once everything available is counted."""
    def count(batch: DataFrame, epoch: int) -> None:
        count_landed(batch.sparkSession, batch.persist(), epoch, path, days)
        batch.unpersist()

    return landed.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


# ---------------------------------------------------------------- result SQL (DuckDB)

LATE_COUNTS_SQL = f"""
WITH landed AS (SELECT id, CAST({landing_time_sql('batch_file')} AS DATE) AS day FROM complaint_feed),
late AS ({LATE_ARRIVALS_SQL}),
firsts AS (SELECT id, min(day) AS day FROM landed WHERE id IS NOT NULL GROUP BY id)
SELECT day AS landing_day, count(*) AS records,
  (SELECT count(*) FROM firsts f WHERE f.day IS NOT DISTINCT FROM l.day) AS complaints,
  (SELECT count(*) FROM late WHERE CAST(first_landed_at AS DATE) = l.day) AS late_complaints
FROM landed l GROUP BY day
"""
