"""Daily complaint volume of states: unusual days, and a forecast.

Both work on one row per state and day, so their cost after the first count follows the
calendar and not the number of complaints.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from complake.functions import utc_date
from complake.operators.cleaning import SILVER_COMPLAINTS_SQL

FACTOR = 4
HISTORY_DAYS = 28
FORECAST_DAYS = 28
#: Weeks from which the forecast learns how weekdays differ.
WEEKS = 52


def state_days(silver: DataFrame) -> DataFrame:
    """``state, date, complaints`` for every day on which a state has some."""
    rows = silver.select("state", utc_date(F.col("created_ts")).alias("date"))
    return rows.where("state IS NOT NULL AND date IS NOT NULL").groupBy("state", "date").agg(F.count(F.lit(1)).alias("complaints"))


def _median(values: Column) -> Column:
    """The mean of the two middle ones of HISTORY_DAYS values; NULL for fewer."""
    ordered = F.sort_array(values)
    return (F.get(ordered, F.lit(HISTORY_DAYS // 2 - 1)) + F.get(ordered, F.lit(HISTORY_DAYS // 2))) / F.lit(2.0)


def unusual_days(silver: DataFrame, factor: float = FACTOR) -> DataFrame:
    """Days on which a state's volume was far from the median of the 28 days before.

    Far means more than ``factor`` times the median distance of those days from their median, or
    more than ``factor`` where that distance is below 1.
    """
    counts = state_days(silver)
    last = counts.agg(F.max("date")).scalar()
    calendar = counts.groupBy("state").agg(F.min("date").alias("first")).select(
        "state", F.explode(F.sequence("first", last)).alias("date"))
    series = calendar.join(counts, ["state", "date"], "left").fillna(0, ["complaints"])
    before = Window.partitionBy("state").orderBy("date").rowsBetween(-HISTORY_DAYS, -1)
    judged = series.withColumn("past", F.collect_list("complaints").over(before)).where(F.size("past") == HISTORY_DAYS)
    judged = judged.withColumn("expected", _median(F.col("past")))
    judged = judged.withColumn("spread", _median(F.transform("past", lambda n: F.abs(n - F.col("expected")))))
    far = F.abs(F.col("complaints") - F.col("expected")) > factor * F.greatest("spread", F.lit(1.0))
    return judged.where(far).select("state", "date", "complaints", "expected", "spread")


def complaint_forecast(silver: DataFrame) -> DataFrame:
    """Daily complaints of each state for the last four weeks and the next four.

    The forecast is the mean of the 28 days before, moved by how the weekday differed from the others
    over up to a year.  That difference counts less the more it looks like chance.  The last four weeks are
    forecast from the days before them, so ``actual`` beside ``predicted`` shows how good it is.
    """
    counts = state_days(silver)
    bounds = counts.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    first, last = bounds.select("first").scalar(), bounds.select("last").scalar()
    # Two forecasts for each state: after all days but the last 28, and after all days.
    ends = F.explode(F.array(F.date_sub(last, FORECAST_DAYS), last)).alias("known")
    rows = counts.select("state", "date", "complaints", ends).withColumn("age", F.datediff("known", "date"))
    weeks = F.greatest(F.lit(0), F.least(F.lit(WEEKS), F.floor((F.datediff("known", first) + 1) / 7)))
    rows = rows.withColumn("weeks", weeks)
    learned = (F.col("age") >= 0) & (F.col("age") < 7 * F.col("weeks"))
    n = F.col("complaints").cast("double")

    def total(value: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0.0))

    sums = rows.groupBy("state", "known", "weeks").agg(
        (total(n, F.col("age").between(0, HISTORY_DAYS - 1)) / HISTORY_DAYS).alias("level"),
        total(n * n, learned).alias("squares"),
        F.array(*(total(n, learned & (F.pmod("age", F.lit(7)) == i)) for i in range(7))).alias("by_age"),
    )
    # One mean for each weekday; place i is the weekday i days before the last known day.
    means = F.transform("by_age", lambda s: F.when(F.col("weeks") > 0, s / F.col("weeks")).otherwise(0.0))
    sums = sums.withColumn("means", means)
    sums = sums.withColumn("mean", F.aggregate("means", F.lit(0.0), lambda s, m: s + m) / 7)
    between = F.aggregate("means", F.lit(0.0), lambda s, m: s + (m - F.col("mean")) * (m - F.col("mean"))) / 6
    within = F.col("squares") - F.col("weeks") * F.aggregate("means", F.lit(0.0), lambda s, m: s + m * m)
    chance = F.when(F.col("weeks") > 1, within / (7 * (F.col("weeks") - 1)) / F.col("weeks"))
    sums = sums.withColumn("between", between).withColumn("chance", chance)
    trust = F.when((F.col("between") > 0) & (F.col("chance") < F.col("between")), 1 - F.col("chance") / F.col("between")).otherwise(0.0)
    ahead = sums.withColumn("trust", trust).withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(FORECAST_DAYS))))
    own = F.element_at("means", (F.pmod(-F.col("ahead"), F.lit(7)) + 1).cast("int"))
    found = ahead.select(
        "state", F.date_add("known", F.col("ahead")).alias("date"), (F.col("known") < last).alias("tested"),
        F.greatest(F.lit(0.0), F.col("level") + F.col("trust") * (own - F.col("mean"))).alias("predicted"))
    actual = F.when(F.col("tested"), F.coalesce("complaints", F.lit(0))).alias("actual")
    return found.join(counts, ["state", "date"], "left").select("state", "date", actual, "predicted")


# ---------------------------------------------------------------- result SQL (DuckDB)

UNUSUAL_DAYS_SQL = f"""
WITH counts AS (
  SELECT state, created_ts::DATE AS date, count(*) AS complaints FROM ({SILVER_COMPLAINTS_SQL})
  WHERE state IS NOT NULL AND created_ts IS NOT NULL GROUP BY ALL
), calendar AS (
  SELECT state, unnest(generate_series(min(date), (SELECT max(date) FROM counts), INTERVAL 1 DAY))::DATE AS date
  FROM counts GROUP BY state
), series AS (
  SELECT state, date, coalesce(complaints, 0) AS complaints FROM calendar LEFT JOIN counts USING (state, date)
), past AS (
  SELECT *, list(complaints) OVER (PARTITION BY state ORDER BY date ROWS BETWEEN {HISTORY_DAYS} PRECEDING AND 1 PRECEDING) AS past
  FROM series
), expected AS (
  SELECT *, list_median(past)::DOUBLE AS expected FROM past WHERE len(past) = {HISTORY_DAYS}
), judged AS (
  SELECT *, list_median(list_transform(past, lambda n: abs(n - expected)))::DOUBLE AS spread FROM expected
)
SELECT state, date, complaints, expected, spread FROM judged
WHERE abs(complaints - expected) > {FACTOR} * greatest(spread, 1)
"""
