"""Keep one row per key under a total order.

The order covers every column, so the kept row does not depend on the order in which rows
arrive; that is what makes incremental merges exact.  Spark keeps the first row of each key
per task before the shuffle, so a key with a third of all rows reaches its task as a few rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sort_key(col: Column, descending: bool = False, nulls_last: bool = True) -> list[Column]:
    """Struct fields that sort ``col`` ascending/descending with explicit NULL placement."""
    null_flag = col.isNull() if nulls_last else col.isNotNull()
    if not descending:
        return [null_flag, col]
    return [null_flag, _negate(col)]


def _negate(col: Column) -> Column:
    return -col


def first_by_columns(
    df: DataFrame, keys: list[str], leading: list[Column], columns: list[str]
) -> DataFrame:
    """One row per ``keys``: smallest under ``leading``, then ``columns`` ascending, NULL last.

    Struct columns are compared field by field, a NULL struct last.
    """
    order = [c.asc_nulls_last() for c in leading]
    for name in columns:
        dtype = df.schema[name].dataType
        if isinstance(dtype, T.StructType):
            order.append(F.col(name).isNull().asc())
            order += [F.col(name).getField(f).asc_nulls_last() for f in dtype.fieldNames()]
        else:
            order.append(F.col(name).asc_nulls_last())
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", place).where(F.col("_place") == 1).select(*keys, *columns)
