"""Cleaning of the raw behaviour log into the event table every analysis reads.

Cleaning keeps rows whose timestamp lies inside the log's bounds (both ends inclusive) and
whose behaviour is exactly one of ``pv``, ``cart``, ``fav`` or ``buy`` (case-sensitive, no
trimming). Repeated rows and NULL ids are kept: double logging counts twice everywhere
except in :func:`distinct_events`. Both filters work on raw columns, so they reach the
Parquet scan as pushed filters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.constants import BEHAVIORS, BUY, EVENT_COLUMNS, LOCAL_TZ, LOG_END, LOG_START, REPORT_LANG
from shoplens.functions.time import iso_weekday, local_calendar

CLEAN_COLUMNS = EVENT_COLUMNS + ("datetime", "date", "hour", "weekday_num")
LABELLED_COLUMNS = CLEAN_COLUMNS + ("day_of_week",)

VIEW_NAME = "user_behavior"


def in_bounds(ts: Column, start: int = LOG_START, end: int = LOG_END) -> Column:
    """Inclusive time-bound test; NULL timestamps fail it."""
    return ts.between(F.lit(start), F.lit(end))


def known_behavior(behavior: Column) -> Column:
    """Exact membership in the four behaviour codes; NULL fails it."""
    return behavior.isin(*BEHAVIORS)


def valid_event(df: DataFrame, start: int = LOG_START, end: int = LOG_END) -> Column:
    return in_bounds(df["timestamp"], start, end) & known_behavior(df["behavior_type"])


def clean_events(raw: DataFrame, tz: str = LOCAL_TZ, start: int = LOG_START,
                 end: int = LOG_END, keep: tuple = ()) -> DataFrame:
    """Filter the raw log and add local ``datetime``, ``date``, ``hour`` and ``weekday_num``.

    One output row per kept input row; the five input columns are unchanged. Calendar
    columns are in zone ``tz`` whatever the session zone is. ``keep`` names extra input
    columns carried in front, such as the source file.
    """
    cal = local_calendar(F.col("timestamp"), tz, (start, end))
    return (raw.where(valid_event(raw, start, end))
            .select(*keep, *EVENT_COLUMNS,
                    cal["datetime"].alias("datetime"),
                    cal["date"].alias("date"),
                    cal["hour"].alias("hour"),
                    iso_weekday(cal["date"]).alias("weekday_num")))


def time_range_filter(raw: DataFrame, start: int = LOG_START, end: int = LOG_END) -> DataFrame:
    """Raw rows whose timestamp lies inside [start, end]; NULL timestamps are dropped."""
    return raw.where(in_bounds(F.col("timestamp"), start, end)).select(*EVENT_COLUMNS)


def behavior_filter(raw: DataFrame) -> DataFrame:
    """Raw rows whose behaviour is exactly one of the four codes; NULL is dropped."""
    return raw.where(known_behavior(F.col("behavior_type"))).select(*EVENT_COLUMNS)


def with_local_calendar(rows: DataFrame, parts=("datetime", "date", "hour"), tz: str = LOCAL_TZ,
                        start: int = LOG_START, end: int = LOG_END) -> DataFrame:
    """In-bounds rows with the requested local calendar columns (``datetime``, ``date``, ``hour``)."""
    cal = local_calendar(F.col("timestamp"), tz, (start, end))
    return time_range_filter(rows, start, end).select(*EVENT_COLUMNS, *[cal[p].alias(p) for p in parts])


def weekday_labels_for(labels: DataFrame, lang: str = REPORT_LANG) -> DataFrame:
    """``(weekday_num, day_of_week)`` for one language, at most one row per ISO weekday.

    The label table is tiny and never grows; taking one label per weekday makes the result
    at most seven rows even if the table holds repeated rows.
    """
    return (labels.where((F.col("lang") == F.lit(lang)) & F.col("weekday_num").between(1, 7))
            .groupBy("weekday_num").agg(F.min("label").alias("day_of_week")))


def label_weekdays(df: DataFrame, labels: DataFrame, lang: str = REPORT_LANG) -> DataFrame:
    """Add ``day_of_week`` to rows carrying ``weekday_num``.

    The label side is at most seven rows, so it is broadcast and the join is map-side.
    """
    return df.join(F.broadcast(weekday_labels_for(labels, lang)), "weekday_num", "left")


def clean_labelled_events(raw: DataFrame, labels: DataFrame, tz: str = LOCAL_TZ,
                          lang: str = REPORT_LANG, start: int = LOG_START,
                          end: int = LOG_END, keep: tuple = ()) -> DataFrame:
    """The full cleaned table: five input columns, local calendar columns and weekday label."""
    return (label_weekdays(clean_events(raw, tz, start, end, keep), labels, lang)
            .select(*keep, *LABELLED_COLUMNS))


def register_view(events: DataFrame, name: str = VIEW_NAME) -> DataFrame:
    """Expose cleaned events to SQL (``spark.sql("SELECT ... FROM user_behavior")``)."""
    events.createOrReplaceTempView(name)
    return events


def purchases(events: DataFrame) -> DataFrame:
    """Purchase rows of cleaned events; each row is one sale."""
    return events.where(F.col("behavior_type") == F.lit(BUY))


def distinct_events(raw: DataFrame, start: int = LOG_START, end: int = LOG_END) -> DataFrame:
    """Cleaned events with exact repeated rows collapsed to one (NULL equal to NULL).

    ``dropDuplicates`` groups on all five columns with map-side partial aggregation, so
    double logging collapses before the shuffle.
    """
    return raw.where(valid_event(raw, start, end)).select(*EVENT_COLUMNS).dropDuplicates()


# DuckDB form of the cleaned events, used as the first step of every oracle query.
# Local time is UTC+8, which is Asia/Shanghai's offset over the whole log.
CLEAN_EVENTS_CTE = """
WITH events AS (
  SELECT user_id, item_id, category_id, behavior_type, "timestamp",
         make_timestamp(("timestamp" + 28800) * 1000000) AS datetime,
         CAST(make_timestamp(("timestamp" + 28800) * 1000000) AS DATE) AS date,
         CAST(hour(make_timestamp(("timestamp" + 28800) * 1000000)) AS INTEGER) AS hour,
         CAST(isodow(make_timestamp(("timestamp" + 28800) * 1000000)) AS INTEGER) AS weekday_num
  FROM behavior_log
  WHERE "timestamp" BETWEEN 1509465600 AND 1514764800
    AND behavior_type IN ('pv', 'cart', 'fav', 'buy')
),
buys AS (SELECT * FROM events WHERE behavior_type = 'buy'),
zh_labels AS (
  SELECT weekday_num, min(label) AS day_of_week FROM weekday_labels
  WHERE lang = 'zh' AND weekday_num BETWEEN 1 AND 7 GROUP BY weekday_num
)
"""

CLEAN_EVENTS_SQL = CLEAN_EVENTS_CTE + """
SELECT e.user_id, e.item_id, e.category_id, e.behavior_type, e."timestamp", e.datetime, e.date,
       e.hour, e.weekday_num, l.day_of_week
FROM events e LEFT JOIN zh_labels l USING (weekday_num)
"""

DISTINCT_EVENTS_SQL = CLEAN_EVENTS_CTE + """
SELECT DISTINCT user_id, item_id, category_id, behavior_type, "timestamp" FROM events
"""

TIME_RANGE_FILTER_SQL = """
SELECT user_id, item_id, category_id, behavior_type, "timestamp" FROM behavior_log
WHERE "timestamp" BETWEEN 1509465600 AND 1514764800
"""

BEHAVIOR_FILTER_SQL = """
SELECT user_id, item_id, category_id, behavior_type, "timestamp" FROM behavior_log
WHERE behavior_type IN ('pv', 'cart', 'fav', 'buy')
"""

_IN_BOUNDS_LOCAL = """
WITH r AS (SELECT *, make_timestamp(("timestamp" + 28800) * 1000000) AS lt FROM behavior_log
           WHERE "timestamp" BETWEEN 1509465600 AND 1514764800)
"""

LOCAL_DATETIME_SQL = _IN_BOUNDS_LOCAL + """
SELECT user_id, item_id, category_id, behavior_type, "timestamp", lt AS datetime FROM r
"""

DATE_HOUR_FEATURES_SQL = _IN_BOUNDS_LOCAL + """
SELECT user_id, item_id, category_id, behavior_type, "timestamp", lt AS datetime, CAST(lt AS DATE) AS date,
       CAST(hour(lt) AS INTEGER) AS hour FROM r
"""

WEEKDAY_LABEL_SQL = _IN_BOUNDS_LOCAL + """
, zh AS (SELECT weekday_num, min(label) AS day_of_week FROM weekday_labels
         WHERE lang = 'zh' AND weekday_num BETWEEN 1 AND 7 GROUP BY weekday_num)
SELECT user_id, item_id, category_id, behavior_type, "timestamp", CAST(lt AS DATE) AS date,
       CAST(isodow(lt) AS INTEGER) AS weekday_num, zh.day_of_week
FROM r LEFT JOIN zh ON zh.weekday_num = isodow(lt)
"""
