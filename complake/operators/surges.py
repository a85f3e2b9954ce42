"""Likely outages: surges of complaints in neighbouring areas on consecutive days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complake.functions import utc_date
from complake.operators.cleaning import SILVER_COMPLAINTS_SQL

#: Cells of half a degree.
CELLS_PER_DEGREE = 2
LEAST_COMPLAINTS, LEAST_RATIO = 3, 3


def surges(silver: DataFrame) -> DataFrame:
    """``spot`` (day, cell_row, cell_col) and ``n`` where an area has far more complaints than on its usual days."""
    lat, lon = F.col("latitude"), F.col("longitude")
    placed = silver.where(
        F.col("created_ts").isNotNull() & lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0)))
    cell = [F.floor(CELLS_PER_DEGREE * c).cast("int").alias(name) for c, name in ((lat, "cell_row"), (lon, "cell_col"))]
    counts = placed.select(utc_date(F.col("created_ts")).alias("day"), *cell).groupBy("day", "cell_row", "cell_col").agg(
        F.count(F.lit(1)).alias("n"))
    days = counts.agg(F.count_distinct("day")).scalar()
    totals = counts.groupBy("cell_row", "cell_col").agg(F.sum("n").alias("total"))
    high = (F.col("n") >= LEAST_COMPLAINTS) & (F.col("n") * days >= LEAST_RATIO * F.col("total"))
    return counts.join(totals, ["cell_row", "cell_col"]).where(high).select(F.struct("day", "cell_row", "cell_col").alias("spot"), "n")


def neighbours(spots: DataFrame) -> DataFrame:
    """``spot, other`` for every two of ``spots`` that differ by at most one day, row and column."""
    steps = [F.lit(i) for i in (-1, 0, 1)]
    around = spots.select("spot", F.explode(F.array(*steps)).alias("d")).select(
        "*", F.explode(F.array(*steps)).alias("r")).select("*", F.explode(F.array(*steps)).alias("c"))
    other = F.struct(F.date_add("spot.day", F.col("d")).alias("day"), (F.col("spot.cell_row") + F.col("r")).alias("cell_row"),
                     (F.col("spot.cell_col") + F.col("c")).alias("cell_col"))
    return around.select("spot", other.alias("other")).join(spots.select(F.col("spot").alias("other")), "other", "left_semi").select(
        "spot", "other")


def shorten(labels: DataFrame, links: DataFrame) -> DataFrame:
    """One pass towards the smallest spot that each one is connected to.

    ``labels(spot, first)`` takes the smallest label around it, and then that spot's own label, so the
    distance covered doubles in each pass.
    """
    around = links.join(labels.select(F.col("spot").alias("other"), "first"), "other").groupBy("spot").agg(F.min("first").alias("first"))
    return around.join(labels.select(F.col("spot").alias("first"), F.col("first").alias("further")), "first").select(
        "spot", F.least("first", "further").alias("first"))


def events(labelled: DataFrame) -> DataFrame:
    """One row for each event of ``labelled(spot, first, n)``: its span, smallest first cell, cells and complaints."""
    cell: Column = F.struct("spot.cell_row", "spot.cell_col")
    return labelled.groupBy("first").agg(
        F.max("spot.day").alias("last_day"), F.count_distinct(cell).alias("cells"), F.sum("n").alias("complaints")
    ).select(F.col("first.day").alias("first_day"), "first.cell_row", "first.cell_col", "last_day", "cells", "complaints")


# ---------------------------------------------------------------- result SQL (DuckDB)

COMPLAINT_SURGE_AREAS_SQL = f"""
WITH RECURSIVE counts AS (
  SELECT created_ts::DATE AS day, floor({CELLS_PER_DEGREE} * latitude)::INT AS r, floor({CELLS_PER_DEGREE} * longitude)::INT AS c, count(*) AS n
  FROM ({SILVER_COMPLAINTS_SQL})
  WHERE created_ts IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
  GROUP BY ALL
), surges AS (
  SELECT * FROM counts QUALIFY n >= {LEAST_COMPLAINTS}
    AND n * (SELECT count(DISTINCT day) FROM counts) >= {LEAST_RATIO} * sum(n) OVER (PARTITION BY r, c)
), reached AS (
  SELECT day, r, c, n, day AS d0, r AS r0, c AS c0 FROM surges
  UNION
  SELECT s.day, s.r, s.c, s.n, p.d0, p.r0, p.c0 FROM reached p JOIN surges s
    ON abs(s.day - p.day) <= 1 AND abs(s.r - p.r) <= 1 AND abs(s.c - p.c) <= 1
), rooted AS (
  SELECT day, r, c, n, min((d0, r0, c0)) AS root FROM reached GROUP BY ALL
)
SELECT root[1] AS first_day, root[2] AS cell_row, root[3] AS cell_col, max(day) AS last_day, count(DISTINCT (r, c)) AS cells,
  sum(n)::BIGINT AS complaints
FROM rooted GROUP BY root
"""
