"""Consecutive events of one entity (a customer's previous order), without hot windows.

A plain ``lag`` over ``Window.partitionBy(customer)`` puts every order of a
customer into one task; a house account with a third of all orders would
then be sorted by a single core.  Here the window work is split by day:

1. Within one (entity, day), events are ordered by the tiebreak column with a
   window partitioned by ``(entity, day)``: a hot customer is spread over as
   many tasks as it has order days.
2. Per (entity, day) a grouped aggregate (map-side partial) keeps the day's
   last event; a window over these day summaries, partitioned by entity, has
   one row per day (at most a few thousand even for the hottest customer)
   and finds the previous day's last event.
3. The first event of each day takes the previous day's last event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_event(events: DataFrame, entity: str, day: str, tiebreak: str) -> DataFrame:
    """Adds ``prev_<tiebreak>`` and ``prev_<day>``: the entity's previous event in (day, tiebreak) order.

    Both are NULL for the entity's first event.  Rows with a NULL entity are
    treated as one entity, as SQL window partitions do.
    """
    within = Window.partitionBy(entity, day).orderBy(tiebreak)
    ranked = events.withColumn("_prev_same_day", F.lag(tiebreak).over(within))
    days = events.groupBy(entity, day).agg(F.max(tiebreak).alias("_last_of_day"))
    by_day = Window.partitionBy(entity).orderBy(day)
    days = days.select(entity, day,
                       F.lag("_last_of_day").over(by_day).alias("_prev_day_last"),
                       F.lag(day).over(by_day).alias("_prev_day"))
    joined = _join_on_nullable(ranked, days, entity, day)
    same_day = F.col("_prev_same_day").isNotNull()
    return (joined
            .withColumn(f"prev_{tiebreak}", F.when(same_day, F.col("_prev_same_day")).otherwise(F.col("_prev_day_last")))
            .withColumn(f"prev_{day}", F.when(same_day, F.col(day)).otherwise(F.col("_prev_day")))
            .drop("_prev_same_day", "_prev_day_last", "_prev_day"))


def _join_on_nullable(left: DataFrame, right: DataFrame, entity: str, day: str) -> DataFrame:
    r = right.withColumnRenamed(entity, "_r_entity").withColumnRenamed(day, "_r_day")
    cond = left[entity].eqNullSafe(r["_r_entity"]) & (left[day] == r["_r_day"])
    return left.join(r, cond, "left").drop("_r_entity", "_r_day")


def sequence_number(events: DataFrame, entity: str, day: str, tiebreak: str, name: str = "seq") -> DataFrame:
    """Adds ``name``: 1, 2, ... per entity in (day, tiebreak) order, without a per-entity window.

    The number is the entity's count of events on earlier days (a running sum
    over one summary row per (entity, day)) plus the position within the day
    (a window per (entity, day)).
    """
    per_day = events.groupBy(entity, day).agg(F.count(F.lit(1)).alias("_n"))
    by_day = Window.partitionBy(entity).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.select(entity, day, F.coalesce(F.sum("_n").over(by_day), F.lit(0)).alias("_before"))
    within = Window.partitionBy(entity, day).orderBy(tiebreak)
    ranked = events.withColumn("_pos", F.row_number().over(within))
    return (_join_on_nullable(ranked, per_day, entity, day)
            .withColumn(name, (F.col("_before") + F.col("_pos")).cast("bigint"))
            .drop("_before", "_pos"))
