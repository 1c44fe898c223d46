"""Purchase analyses: hourly, daily and weekday patterns, purchase frequency and rankings.

Calendar fields come from the cleaned events (local time). Rates are percentages with the
denominator named in each docstring; a zero denominator gives NULL.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.constants import BUY, PV
from shoplens.functions.rates import pct
from shoplens.operators.cleaning import CLEAN_EVENTS_CTE, label_weekdays, purchases


def _is(behavior: str):
    return F.col("behavior_type") == F.lit(behavior)


def hourly_pattern(events: DataFrame) -> DataFrame:
    """``(hour, total_actions, buy_count, conversion)`` pooled over days; conversion is per action."""
    return (events.groupBy("hour").agg(
        F.count(F.lit(1)).alias("total_actions"),
        F.count_if(_is(BUY)).alias("buy_count"),
    ).withColumn("conversion", pct(F.col("buy_count"), F.col("total_actions"))).orderBy("hour"))


def daily_conversion(events: DataFrame) -> DataFrame:
    """``(date, total, pv, buy, pv_to_buy)``: purchases per hundred page views each day."""
    return (events.groupBy("date").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(_is(PV)).alias("pv"),
        F.count_if(_is(BUY)).alias("buy"),
    ).withColumn("pv_to_buy", pct(F.col("buy"), F.col("pv"))).orderBy("date"))


def weekday_buy_counts(events: DataFrame) -> DataFrame:
    """``(weekday_num, buy_count)``: raw purchase totals per ISO weekday."""
    return purchases(events).groupBy("weekday_num").agg(F.count(F.lit(1)).alias("buy_count"))


def weekday_purchases(events: DataFrame, labels: DataFrame, lang: str = "zh") -> DataFrame:
    """``(day_of_week, buy_count)`` busiest weekday first; raw totals, not per-day averages.

    Labels are joined after aggregation, onto at most seven rows.
    """
    counts = label_weekdays(weekday_buy_counts(events), labels, lang)
    return counts.orderBy(F.col("buy_count").desc(), "weekday_num").select("day_of_week", "buy_count")


def purchase_counts_per_user(events: DataFrame) -> DataFrame:
    """``(user_id, buy_times)``: purchases per buyer; the NULL user is one buyer."""
    return purchases(events).groupBy("user_id").agg(F.count(F.lit(1)).alias("buy_times"))


def purchase_frequency(events: DataFrame) -> DataFrame:
    """``(buy_times, user_count, pct)``: buyers by number of purchases, with share of all buyers.

    The histogram has fewer than sqrt(2N) rows for N purchases, so its window total is cheap.
    """
    hist = purchase_counts_per_user(events).groupBy("buy_times").agg(F.count(F.lit(1)).alias("user_count"))
    total = F.sum("user_count").over(Window.partitionBy())
    return hist.select("buy_times", "user_count", pct(F.col("user_count"), total).alias("pct")).orderBy("buy_times")


def repeat_buyer_split(events: DataFrame) -> DataFrame:
    """One row: buyers, one-time buyers and repeat buyers (two or more purchases of any items)."""
    per_user = purchase_counts_per_user(events)
    agg = per_user.agg(
        F.count(F.lit(1)).alias("total_buyers"),
        F.count_if(F.col("buy_times") == 1).alias("once_buyers"),
        F.count_if(F.col("buy_times") >= 2).alias("repeat_buyers"),
    )
    return agg.select("total_buyers", "once_buyers", pct(F.col("once_buyers"), F.col("total_buyers")).alias("once_pct"),
                      "repeat_buyers", pct(F.col("repeat_buyers"), F.col("total_buyers")).alias("repeat_pct"))


def _top_n_within(df: DataFrame, group: str, key: str, metric: str, n: int, nulls_last: bool = True) -> DataFrame:
    order_key = F.col(key).asc_nulls_last() if nulls_last else F.col(key).asc()
    w = Window.partitionBy(group).orderBy(F.col(metric).desc(), order_key)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(n))


def top_categories_by_hour(events: DataFrame, n: int = 10) -> DataFrame:
    """Within each local hour, the ``n`` categories with most purchases, numbered 1..n."""
    per = purchases(events).groupBy("hour", "category_id").agg(F.count(F.lit(1)).alias("buy_count"))
    return (_top_n_within(per, "hour", "category_id", "buy_count", n)
            .select("hour", "category_id", "buy_count", "rank").orderBy("hour", "rank"))


def daily_top_items(events: DataFrame, n: int = 10) -> DataFrame:
    """For each local day, the ``n`` items with most purchases (NULL items left out)."""
    per = (purchases(events).where(F.col("item_id").isNotNull())
           .groupBy("date", "item_id").agg(F.count(F.lit(1)).alias("buys")))
    return (_top_n_within(per, "date", "item_id", "buys", n)
            .select("date", "rank", "item_id", "buys").orderBy("date", "rank"))


def weekday_hour_heatmap(events: DataFrame) -> DataFrame:
    """Actions, purchases and purchases per action for each (ISO weekday, local hour)."""
    return (events.groupBy("weekday_num", "hour").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_if(_is(BUY)).alias("buys"),
    ).withColumn("conversion", pct(F.col("buys"), F.col("actions"))).orderBy("weekday_num", "hour"))


def category_daily_trend(events: DataFrame) -> DataFrame:
    """Per local day and category: events of each behaviour and distinct users."""
    bt = F.col("behavior_type")
    return (events.groupBy("date", "category_id").agg(
        *[F.count_if(bt == b).alias(b) for b in ("pv", "cart", "fav", "buy")],
        F.count_distinct("user_id").alias("users"),
    ).orderBy("date", F.col("category_id").asc_nulls_last()))


def behavior_rollup(events: DataFrame) -> DataFrame:
    """Events and distinct users rolled up over (date, hour, behaviour), subtotals included.

    Levels 3 to 1 come from one grouping-sets aggregate (a single scan expanded three ways);
    level 0 is a global aggregate, which yields its one row even when there are no events.
    ``level`` is the number of grouping columns a row keeps; the others are NULL.
    """
    measures = [F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")]
    detail = events.groupingSets([["date", "hour", "behavior_type"], ["date", "hour"], ["date"]],
                                 "date", "hour", "behavior_type").agg(*measures, F.grouping_id().alias("_gid"))
    level = (F.lit(3) - F.bit_count(F.col("_gid"))).cast("int")
    detail = detail.select(level.alias("level"), "date", "hour", "behavior_type", "events", "users")
    total = events.agg(*measures).select(
        F.lit(0).alias("level"), F.lit(None).cast("date").alias("date"), F.lit(None).cast("int").alias("hour"),
        F.lit(None).cast("string").alias("behavior_type"), "events", "users")
    return detail.unionByName(total).orderBy("level", "date", "hour", "behavior_type")


# Parts of day named in the report, by local hour; every other hour is 'other'.
DAYPARTS = (("night", 0, 5), ("late_morning", 10, 11), ("evening", 19, 21))


def daypart_conversion(events: DataFrame) -> DataFrame:
    """Actions, purchases and conversion per part of day, with buys per day of data."""
    part = F.lit("other")
    for name, lo, hi in reversed(DAYPARTS):
        part = F.when(F.col("hour").between(lo, hi), F.lit(name)).otherwise(part)
    return (events.groupBy(part.alias("daypart")).agg(
        F.count(F.lit(1)).alias("total_actions"),
        F.count_if(_is(BUY)).alias("buys"),
        F.count_distinct("date").alias("days"),
    ).select("daypart", "total_actions", "buys", pct(F.col("buys"), F.col("total_actions")).alias("conversion"),
             "days", F.try_divide(F.col("buys").cast("double"), F.col("days").cast("double")).alias("buys_per_day"))
            .orderBy("daypart"))


def weekday_purchases_per_day(events: DataFrame, labels: DataFrame, lang: str = "zh") -> DataFrame:
    """Purchases per ISO weekday divided by how many of that weekday the log's date span covers.

    The seven weekday rows come from a literal sequence; the day counts are arithmetic on the
    first and last event dates (one scalar aggregate), not a scan of a calendar.
    """
    span = events.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    weekdays = span.where(F.col("first_date").isNotNull()).select(
        "first_date", "last_date", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday_num"))
    total_days = F.datediff("last_date", "first_date") + 1
    first_wd = F.weekday("first_date") + 1
    offset = F.pmod(F.col("weekday_num") - first_wd, F.lit(7))
    days = F.greatest(F.lit(0), F.floor((total_days - offset + 6) / 7)).cast("long")
    buys = weekday_buy_counts(events)
    rows = (weekdays.select("weekday_num", days.alias("days"))
            .join(F.broadcast(buys), "weekday_num", "left")
            .select("weekday_num", "days", F.coalesce("buy_count", F.lit(0)).alias("buys")))
    rows = label_weekdays(rows, labels, lang)
    return rows.select(F.col("weekday_num").cast("int"), "day_of_week", "days", "buys",
                       F.try_divide(F.col("buys").cast("double"), F.col("days").cast("double")).alias("buys_per_day")
                       ).orderBy("weekday_num")


HOURLY_PATTERN_SQL = CLEAN_EVENTS_CTE + """
SELECT hour, count(*) AS total_actions, count(*) FILTER (WHERE behavior_type = 'buy') AS buy_count,
       (count(*) FILTER (WHERE behavior_type = 'buy'))::DOUBLE / count(*) * 100 AS conversion
FROM events GROUP BY hour ORDER BY hour
"""

DAILY_CONVERSION_SQL = CLEAN_EVENTS_CTE + """
SELECT date, count(*) AS total, count(*) FILTER (WHERE behavior_type = 'pv') AS pv,
       count(*) FILTER (WHERE behavior_type = 'buy') AS buy,
       (count(*) FILTER (WHERE behavior_type = 'buy'))::DOUBLE
         / nullif(count(*) FILTER (WHERE behavior_type = 'pv'), 0) * 100 AS pv_to_buy
FROM events GROUP BY date ORDER BY date
"""

WEEKDAY_PURCHASES_SQL = CLEAN_EVENTS_CTE + """
SELECT l.day_of_week, b.buy_count FROM
  (SELECT weekday_num, count(*) AS buy_count FROM buys GROUP BY weekday_num) b
  LEFT JOIN zh_labels l USING (weekday_num)
ORDER BY b.buy_count DESC, b.weekday_num
"""

PURCHASE_FREQUENCY_SQL = CLEAN_EVENTS_CTE + """
, per_user AS (SELECT user_id, count(*) AS buy_times FROM buys GROUP BY user_id)
SELECT buy_times, count(*) AS user_count, count(*)::DOUBLE / sum(count(*)) OVER () * 100 AS pct
FROM per_user GROUP BY buy_times ORDER BY buy_times
"""

REPEAT_BUYER_SPLIT_SQL = CLEAN_EVENTS_CTE + """
, per_user AS (SELECT user_id, count(*) AS n FROM buys GROUP BY user_id)
SELECT count(*) AS total_buyers, count(*) FILTER (WHERE n = 1) AS once_buyers,
       (count(*) FILTER (WHERE n = 1))::DOUBLE / nullif(count(*), 0) * 100 AS once_pct,
       count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       (count(*) FILTER (WHERE n >= 2))::DOUBLE / nullif(count(*), 0) * 100 AS repeat_pct
FROM per_user
"""

TOP_CATEGORIES_BY_HOUR_SQL = CLEAN_EVENTS_CTE + """
SELECT hour, category_id, buy_count, rank FROM (
  SELECT hour, category_id, count(*) AS buy_count,
         row_number() OVER (PARTITION BY hour ORDER BY count(*) DESC, category_id NULLS LAST)::INTEGER AS rank
  FROM buys GROUP BY hour, category_id
) WHERE rank <= 10 ORDER BY hour, rank
"""

DAILY_TOP_ITEMS_SQL = CLEAN_EVENTS_CTE + """
SELECT date, rank, item_id, buys FROM (
  SELECT date, item_id, count(*) AS buys,
         row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, item_id)::INTEGER AS rank
  FROM buys WHERE item_id IS NOT NULL GROUP BY date, item_id
) WHERE rank <= 10 ORDER BY date, rank
"""

WEEKDAY_HOUR_HEATMAP_SQL = CLEAN_EVENTS_CTE + """
SELECT weekday_num, hour, count(*) AS actions, count(*) FILTER (WHERE behavior_type = 'buy') AS buys,
       (count(*) FILTER (WHERE behavior_type = 'buy'))::DOUBLE / count(*) * 100 AS conversion
FROM events GROUP BY weekday_num, hour ORDER BY weekday_num, hour
"""

CATEGORY_DAILY_TREND_SQL = CLEAN_EVENTS_CTE + """
SELECT date, category_id,
       count(*) FILTER (WHERE behavior_type = 'pv') AS pv,
       count(*) FILTER (WHERE behavior_type = 'cart') AS cart,
       count(*) FILTER (WHERE behavior_type = 'fav') AS fav,
       count(*) FILTER (WHERE behavior_type = 'buy') AS buy,
       count(DISTINCT user_id) AS users
FROM events GROUP BY date, category_id ORDER BY date, category_id NULLS LAST
"""

BEHAVIOR_ROLLUP_SQL = CLEAN_EVENTS_CTE + """
SELECT (3 - (grouping(date) + grouping(hour) + grouping(behavior_type)))::INTEGER AS level,
       date, hour, behavior_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM events GROUP BY ROLLUP (date, hour, behavior_type)
UNION ALL
SELECT 0, NULL, NULL, NULL, 0, 0 WHERE NOT EXISTS (SELECT 1 FROM events)
ORDER BY level, date, hour, behavior_type
"""

DAYPART_CONVERSION_SQL = CLEAN_EVENTS_CTE + """
, parts AS (SELECT *, CASE WHEN hour BETWEEN 0 AND 5 THEN 'night'
                           WHEN hour BETWEEN 10 AND 11 THEN 'late_morning'
                           WHEN hour BETWEEN 19 AND 21 THEN 'evening' ELSE 'other' END AS daypart FROM events)
SELECT daypart, count(*) AS total_actions, count(*) FILTER (WHERE behavior_type = 'buy') AS buys,
       (count(*) FILTER (WHERE behavior_type = 'buy'))::DOUBLE / count(*) * 100 AS conversion,
       count(DISTINCT date) AS days,
       (count(*) FILTER (WHERE behavior_type = 'buy'))::DOUBLE / count(DISTINCT date) AS buys_per_day
FROM parts GROUP BY daypart ORDER BY daypart
"""

WEEKDAY_PURCHASES_PER_DAY_SQL = CLEAN_EVENTS_CTE + """
, span AS (SELECT min(date) AS d0, max(date) AS d1 FROM events),
cal AS (SELECT CAST(isodow(d) AS INTEGER) AS weekday_num, count(*) AS days
        FROM span, generate_series(d0, d1, INTERVAL 1 DAY) AS g(d) WHERE d0 IS NOT NULL GROUP BY 1),
wd AS (SELECT * FROM (VALUES (1), (2), (3), (4), (5), (6), (7)) AS v(weekday_num)
       WHERE EXISTS (SELECT 1 FROM events))
SELECT wd.weekday_num::INTEGER AS weekday_num, l.day_of_week, coalesce(cal.days, 0)::BIGINT AS days,
       (SELECT count(*) FROM buys b WHERE b.weekday_num = wd.weekday_num) AS buys,
       (SELECT count(*) FROM buys b WHERE b.weekday_num = wd.weekday_num)::DOUBLE / nullif(coalesce(cal.days, 0), 0)
         AS buys_per_day
FROM wd LEFT JOIN cal USING (weekday_num) LEFT JOIN zh_labels l USING (weekday_num)
ORDER BY weekday_num
"""
