"""Tables that an operation writes between its steps.

A step that later ones read several times, or that closes one pass of a loop,
is written to the session's shared folder and read back.  That cuts the
lineage, so a lost executor costs only the tasks it was running.
"""

from pyspark.sql import DataFrame, SparkSession

from complake.session import run_folder


class Workspace:
    """The folder of one run of one operation."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` under ``name`` and return it as a stored table."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
