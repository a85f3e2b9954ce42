"""Reading landed tables with declared schemas.

Schemas are always declared: inference would cost an extra pass over the
data and would fail analysis when no record carries an optional field.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from complake.functions.marks import split_by_keys
from complake.schemas import GOLD_COMPLAINT_TABLES, TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of a named Parquet table under a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the landed tables (complaint_feed, video_hits, ...) from ``root``."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_optional(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table that may not exist yet; a missing path gives no rows.

    Only a missing path is forgiven; any other read error propagates.
    """
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_bronze_json(
    spark: SparkSession, path: str, schema: T.StructType, layout: str = "lines"
) -> DataFrame:
    """Read landed JSON files with a declared schema.

    ``layout`` is ``"lines"`` for JSON Lines (splittable, what the landing
    jobs write), ``"array"`` for one JSON array per file, or ``"any"`` for a folder that
    may hold both, which costs one more scan of the text.  Reads fail fast:
    a truncated file must not silently turn into a corrupt row.
    """
    names = schema.fieldNames()
    reader = spark.read.option("mode", "FAILFAST").option("pathGlobFilter", "*.json")
    if layout in ("lines", "array"):
        return reader.schema(schema).option("multiLine", layout == "array").json(path).select(*names)
    if layout != "any":
        raise ValueError(f"unknown JSON layout {layout!r}")
    # Files meet their layout by name in a join, so their number matters to no single machine.
    file = F.col("_metadata.file_path").alias("_file")
    lines = reader.text(path).select(F.trim("value").alias("_line"), file)
    arrays = lines.where(F.col("_line").startswith("[")).select("_file").distinct()
    records = F.from_json("_line", schema, {"mode": "FAILFAST"}).alias("_record")
    perhaps, others = split_by_keys(lines.where("_line <> ''"), F.col("_file"), arrays)
    by_line = others.unionByName(perhaps.join(arrays, "_file", "left_anti")).select(records).select(
        *(F.col("_record")[n].alias(n) for n in names))
    # Of a file with one record a line this reads only the first, which the join then leaves out.
    by_array = reader.schema(schema).option("multiLine", True).json(path).select(*names, file).join(arrays, "_file", "left_semi")
    return by_line.unionByName(by_array.select(*names))


def stream_table(spark: SparkSession, tables: str, name: str, files_per_batch: int = 100) -> DataFrame:
    """A landed table as a stream: what is there, then what is added to it, some files in each micro-batch."""
    path = table_path(tables, name)
    # A pattern, because a stream takes no path of a single file otherwise.
    return spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch).parquet(f"{path[:-1]}[{path[-1]}]")


class MissingTableError(RuntimeError):
    """A table a reader needs could not be read."""


def read_gold(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four complaint summary tables written under ``root``, by name.

    Every table must be readable: a missing or unreadable table stops the
    caller with an error naming it, instead of serving partial numbers.
    Each table is small (one row per group), so checking that its files
    open costs a metadata read per file.
    """
    tables = {}
    for name, schema in GOLD_COMPLAINT_TABLES.items():
        path = f"{root.rstrip('/')}/{name}"
        try:
            df = spark.read.schema(schema).parquet(path)
            # Opening the footers proves the files are Parquet with these columns.
            spark.read.parquet(path).select(*schema.fieldNames()).schema
        except AnalysisException as err:
            raise MissingTableError(f"summary table {name} at {path} cannot be read: {err}") from err
        tables[name] = df.select(*schema.fieldNames())
    return tables
