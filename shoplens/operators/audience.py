"""User behaviour analyses: profile, traffic, behaviour mix, stage funnels and daily activity.

All functions take cleaned events (see :mod:`shoplens.operators.cleaning`) and return lazy
DataFrames. Funnels count each stage's distinct users independently: a buyer with no view
still counts at the buy stage, so rates can exceed 100 and are never capped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.constants import BEHAVIORS, PV
from shoplens.functions.rates import distinct_with_null, pct
from shoplens.operators.cleaning import CLEAN_EVENTS_CTE


def dataset_profile(events: DataFrame) -> DataFrame:
    """One row: records, distinct users/items/categories (NULL counts once) and date range."""
    return events.agg(
        F.count(F.lit(1)).alias("total_records"),
        distinct_with_null(F.col("user_id")).alias("users"),
        distinct_with_null(F.col("item_id")).alias("items"),
        distinct_with_null(F.col("category_id")).alias("categories"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def traffic_overview(events: DataFrame) -> DataFrame:
    """One row: page views, unique visitors of any behaviour, and views per visitor (0 if none)."""
    totals = events.agg(
        F.count_if(F.col("behavior_type") == F.lit(PV)).alias("total_pv"),
        distinct_with_null(F.col("user_id")).alias("total_uv"),
    )
    depth = F.coalesce(F.try_divide(F.col("total_pv").cast("double"), F.col("total_uv").cast("double")),
                       F.lit(0.0))
    return totals.select("total_pv", "total_uv", depth.alias("avg_depth"))


def behavior_counts(events: DataFrame) -> DataFrame:
    """``(behavior_type, cnt)``: events per behaviour present."""
    return events.groupBy("behavior_type").agg(F.count(F.lit(1)).alias("cnt"))


def behavior_distribution(events: DataFrame) -> DataFrame:
    """``(behavior_type, cnt, pct)`` with pct rounded to 2 places, busiest behaviour first.

    The window total runs over at most one row per behaviour, never over events.
    """
    counts = behavior_counts(events)
    total = F.sum("cnt").over(Window.partitionBy())
    return (counts.select("behavior_type", "cnt", F.round(pct(F.col("cnt"), total), 2).alias("pct"))
            .orderBy(F.col("cnt").desc(), F.col("behavior_type").asc_nulls_last()))


def stage_funnel(events: DataFrame, keys: Sequence[str] = (), stages: Sequence[str] = BEHAVIORS,
                 actor: str = "user_id", count_name: str = "users") -> DataFrame:
    """Independent stage funnel, optionally per group of ``keys``.

    Each stage counts distinct ``actor`` values among that stage's events (NULL counts as one
    value), with no condition on other stages. Plan: distinct (keys, behaviour, actor) rows,
    then one conditional count per stage in a single aggregate, then one row per stage. With
    no keys the result always has one row per stage, zeros included.
    """
    keys = list(keys)
    pairs = events.where(F.col("behavior_type").isin(*stages)).select(*keys, "behavior_type", actor).distinct()
    wide = pairs.groupBy(*keys).agg(*[
        F.count_if(F.col("behavior_type") == F.lit(s)).alias(f"_n{i}") for i, s in enumerate(stages)
    ])
    rows = []
    for i, stage in enumerate(stages):
        users = F.col(f"_n{i}")
        step_rate = F.lit(None).cast("double") if i == 0 else pct(users, F.col(f"_n{i - 1}"))
        rows.append(F.struct(F.lit(i + 1).alias("step"), F.lit(stage).alias("behavior_type"),
                             users.alias(count_name), pct(users, F.col("_n0")).alias("overall_rate"),
                             step_rate.alias("step_rate")))
    return wide.select(*keys, F.inline(F.array(*rows)))


def conversion_funnel(events: DataFrame, stages: Sequence[str] = BEHAVIORS) -> DataFrame:
    """``(step, behavior_type, users, overall_rate, step_rate)``: one row per stage, in order."""
    return stage_funnel(events, (), stages).orderBy("step")


def funnel_by_category(events: DataFrame, stages: Sequence[str] = BEHAVIORS) -> DataFrame:
    """The independent stage funnel within every category (NULL is one category)."""
    return stage_funnel(events, ["category_id"], stages).orderBy(F.col("category_id").asc_nulls_last(), "step")


def funnel_by_day(events: DataFrame, stages: Sequence[str] = BEHAVIORS) -> DataFrame:
    """The independent stage funnel for each local day."""
    return stage_funnel(events, ["date"], stages).orderBy("date", "step")


def funnel_by_hour(events: DataFrame, stages: Sequence[str] = BEHAVIORS) -> DataFrame:
    """The independent stage funnel for each local hour of day, all days together."""
    return stage_funnel(events, ["hour"], stages).orderBy("hour", "step")


def daily_active_users(events: DataFrame) -> DataFrame:
    """``(date, dau, total_actions, active_items)`` per local day, in date order."""
    return (events.groupBy("date").agg(
        F.count_distinct("user_id").alias("dau"),
        F.count(F.lit(1)).alias("total_actions"),
        F.count_distinct("item_id").alias("active_items"),
    ).orderBy("date"))


def hourly_active_users(events: DataFrame) -> DataFrame:
    """``(date, hour, active_users, events)``: distinct known users and events per local hour of each day."""
    return (events.groupBy("date", "hour").agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count(F.lit(1)).alias("events"),
    ).orderBy("date", "hour"))


DATASET_PROFILE_SQL = CLEAN_EVENTS_CTE + """
SELECT count(*) AS total_records,
       count(DISTINCT [user_id])::BIGINT AS users,
       count(DISTINCT [item_id])::BIGINT AS items,
       count(DISTINCT [category_id])::BIGINT AS categories,
       min(date) AS first_date, max(date) AS last_date
FROM events
"""

TRAFFIC_OVERVIEW_SQL = CLEAN_EVENTS_CTE + """
SELECT total_pv, total_uv,
       CASE WHEN total_uv = 0 THEN 0.0 ELSE total_pv::DOUBLE / total_uv END AS avg_depth
FROM (SELECT count(*) FILTER (WHERE behavior_type = 'pv') AS total_pv,
             count(DISTINCT [user_id])::BIGINT AS total_uv FROM events)
"""

BEHAVIOR_DISTRIBUTION_SQL = CLEAN_EVENTS_CTE + """
SELECT behavior_type, cnt,
       round((cnt::DOUBLE / sum(cnt) OVER () * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS pct
FROM (SELECT behavior_type, count(*) AS cnt FROM events GROUP BY behavior_type)
ORDER BY cnt DESC, behavior_type
"""

_STAGES_SQL = "(VALUES (1, 'pv'), (2, 'cart'), (3, 'fav'), (4, 'buy')) AS s(step, behavior_type)"

CONVERSION_FUNNEL_SQL = CLEAN_EVENTS_CTE + f"""
, per_stage AS (
  SELECT s.step::INTEGER AS step, s.behavior_type,
         (SELECT count(DISTINCT [user_id]) FROM events e WHERE e.behavior_type = s.behavior_type)::BIGINT AS users
  FROM {_STAGES_SQL}
)
SELECT step, behavior_type, users,
       users::DOUBLE / nullif(first_value(users) OVER (ORDER BY step), 0) * 100 AS overall_rate,
       users::DOUBLE / nullif(lag(users) OVER (ORDER BY step), 0) * 100 AS step_rate
FROM per_stage ORDER BY step
"""

_KEYED_FUNNEL_SQL = CLEAN_EVENTS_CTE + """
, keys AS (SELECT DISTINCT {key} FROM events),
per_stage AS (
  SELECT k.{key}, s.step::INTEGER AS step, s.behavior_type,
         (SELECT count(DISTINCT [user_id]) FROM events e
          WHERE e.behavior_type = s.behavior_type AND e.{key} IS NOT DISTINCT FROM k.{key})::BIGINT AS users
  FROM keys k, """ + _STAGES_SQL + """
)
SELECT {key}, step, behavior_type, users,
       users::DOUBLE / nullif(first_value(users) OVER (PARTITION BY {key} ORDER BY step), 0) * 100 AS overall_rate,
       users::DOUBLE / nullif(lag(users) OVER (PARTITION BY {key} ORDER BY step), 0) * 100 AS step_rate
FROM per_stage ORDER BY {key} NULLS LAST, step
"""

FUNNEL_BY_CATEGORY_SQL = _KEYED_FUNNEL_SQL.format(key="category_id")
FUNNEL_BY_DAY_SQL = _KEYED_FUNNEL_SQL.format(key="date")
FUNNEL_BY_HOUR_SQL = _KEYED_FUNNEL_SQL.format(key="hour")

DAILY_ACTIVE_USERS_SQL = CLEAN_EVENTS_CTE + """
SELECT date, count(DISTINCT user_id) AS dau, count(*) AS total_actions,
       count(DISTINCT item_id) AS active_items
FROM events GROUP BY date ORDER BY date
"""

HOURLY_ACTIVE_USERS_SQL = CLEAN_EVENTS_CTE + """
SELECT date, hour, count(DISTINCT user_id) AS active_users, count(*) AS events
FROM events GROUP BY date, hour ORDER BY date, hour
"""
