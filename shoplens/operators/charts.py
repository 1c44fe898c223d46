"""Datasets behind the report's five charts, as thin projections of the analyses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.audience import behavior_counts, daily_active_users
from shoplens.operators.cleaning import CLEAN_EVENTS_CTE, label_weekdays
from shoplens.operators.purchases import daily_conversion, hourly_pattern, weekday_buy_counts


def chart_behavior_share(events: DataFrame) -> DataFrame:
    """Pie chart: ``(behavior_type, cnt)``."""
    return behavior_counts(events).orderBy(F.col("cnt").desc(), "behavior_type")


def chart_daily_active(events: DataFrame) -> DataFrame:
    """Line chart: ``(date, dau)`` in date order."""
    return daily_active_users(events).select("date", "dau")


def chart_hourly_activity(events: DataFrame) -> DataFrame:
    """Hourly chart: ``(hour, total_actions, conversion)`` in hour order."""
    return hourly_pattern(events).select("hour", "total_actions", "conversion")


def chart_weekday_purchases(events: DataFrame, labels: DataFrame, lang: str = "zh") -> DataFrame:
    """Weekday bar chart: ``(weekday_num, day_of_week, buy_count)`` Monday first."""
    return (label_weekdays(weekday_buy_counts(events), labels, lang)
            .select("weekday_num", "day_of_week", "buy_count").orderBy("weekday_num"))


def chart_conversion_trend(events: DataFrame) -> DataFrame:
    """Conversion trend chart: ``(date, pv_to_buy)`` in date order."""
    return daily_conversion(events).select("date", "pv_to_buy")


CHART_BEHAVIOR_SHARE_SQL = CLEAN_EVENTS_CTE + """
SELECT behavior_type, count(*) AS cnt FROM events GROUP BY behavior_type ORDER BY cnt DESC, behavior_type
"""

CHART_DAILY_ACTIVE_SQL = CLEAN_EVENTS_CTE + """
SELECT date, count(DISTINCT user_id) AS dau FROM events GROUP BY date ORDER BY date
"""

CHART_HOURLY_ACTIVITY_SQL = CLEAN_EVENTS_CTE + """
SELECT hour, count(*) AS total_actions,
       (count(*) FILTER (WHERE behavior_type = 'buy'))::DOUBLE / count(*) * 100 AS conversion
FROM events GROUP BY hour ORDER BY hour
"""

CHART_WEEKDAY_PURCHASES_SQL = CLEAN_EVENTS_CTE + """
SELECT b.weekday_num, l.day_of_week, b.buy_count FROM
  (SELECT weekday_num, count(*) AS buy_count FROM buys GROUP BY weekday_num) b
  LEFT JOIN zh_labels l USING (weekday_num)
ORDER BY b.weekday_num
"""

CHART_CONVERSION_TREND_SQL = CLEAN_EVENTS_CTE + """
SELECT date, (count(*) FILTER (WHERE behavior_type = 'buy'))::DOUBLE
               / nullif(count(*) FILTER (WHERE behavior_type = 'pv'), 0) * 100 AS pv_to_buy
FROM events GROUP BY date ORDER BY date
"""
