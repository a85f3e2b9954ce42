"""Writers for the cleaned, summary and warehouse tables.

Each writer replaces the whole table at its path (static overwrite), so a
partition value that disappeared from the input also disappears on disk.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _overwrite(df: DataFrame):
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def write_table(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned table."""
    _overwrite(df).parquet(path)


def write_single_file(df: DataFrame, path: str, order: list[Column] | None = None) -> None:
    """Replace a small summary table with one file, sorted by ``order``.

    Only for aggregates whose size is bounded by their number of groups.
    """
    one = df.repartition(1)
    if order:
        one = one.sortWithinPartitions(*order)
    _overwrite(one).parquet(path)


def _shuffle_partitions(spark) -> int:
    """The session's shuffle partition count, or the cluster's parallelism when it is not a number."""
    setting = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return int(setting)
    except (TypeError, ValueError):
        return spark.sparkContext.defaultParallelism


def _by_range(df: DataFrame, column: str) -> DataFrame:
    """``df`` in ranges of (column, row hash), one for each task.

    Neighbouring values share a task and so write few files, and a value with many rows is
    cut between tasks at a hash.  Retried tasks place each row the same way.  An explicit number
    of tasks is not merged by adaptive execution, so small tables are written in parallel too.
    """
    row = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.repartitionByRange(_shuffle_partitions(df.sparkSession), F.col(column), row)


def write_by_state(df: DataFrame, path: str, column: str = "state") -> None:
    """Replace a table partitioned by state.

    A rebalance on the partition column groups each state's rows into few
    tasks (few files per folder) while adaptive execution still splits a
    state holding a large share of all rows across several tasks.  It needs
    no extra pass, so it suits inputs that are expensive to compute, such as
    the deduplicated cleaning plan.
    """
    _overwrite(df.hint("rebalance", column)).partitionBy(column).parquet(path)


@contextmanager
def _unsorted(df: DataFrame) -> Iterator[DataFrame]:
    """Partitioned writes of ``df`` keep a file open for each partition instead of sorting the rows.

    A sort of wide rows spills to disk as soon as a task's share outgrows its memory.  A task that meets more
    partitions than this still sorts the rest.
    """
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, "100")
    try:
        yield df
    finally:
        conf.set(name, before)


def write_partitions(df: DataFrame, path: str, column: str) -> None:
    """Replace a partitioned table with rows that already lie together by ``column``."""
    with _unsorted(df):
        _overwrite(df).option("compression", "zstd").partitionBy(column).parquet(path)


def replace_partitions(df: DataFrame, path: str, column: str) -> None:
    """Replace only the partitions that ``df`` has rows for; its rows already lie together by ``column``."""
    with _unsorted(df):
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd").partitionBy(column).parquet(path)


def append_partitions(df: DataFrame, path: str, column: str) -> None:
    """Add rows that already lie together by ``column`` to a partitioned table as new files."""
    with _unsorted(df):
        df.write.mode("append").option("compression", "zstd").partitionBy(column).parquet(path)


def write_by_date_id(df: DataFrame, path: str, column: str = "date_id") -> None:
    """Replace a fact table partitioned by day key."""
    _overwrite(_by_range(df, column)).partitionBy(column).parquet(path)


def replace_days(df: DataFrame, path: str, column: str = "date_id") -> None:
    """Replace only the day folders that ``df`` has rows for.

    Other day folders of the table are left as they are (dynamic overwrite).
    """
    shaped = _by_range(df, column)
    shaped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def append_days(df: DataFrame, path: str, column: str = "date_id") -> None:
    """Add ``df`` to a day-partitioned table as new files."""
    _by_range(df, column).write.mode("append").partitionBy(column).parquet(path)


def write_by_month(df: DataFrame, path: str, key: str, max_files: int) -> None:
    """Replace a table partitioned by year and month with at most ``max_files`` files per month.

    Rows are hash-partitioned on (year, month, bucket) with ``max_files``
    buckets per month taken from a hash of ``key``; every (year, month,
    bucket) lands in exactly one task, so a month gets at most ``max_files``
    files, and a busy month still spreads over ``max_files`` tasks.
    """
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(max_files))
    shaped = df.repartition("year", "month", bucket)
    _overwrite(shaped).partitionBy("year", "month").parquet(path)
