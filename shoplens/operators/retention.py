"""User lifecycle analyses: activity profiles, cohorts, rolling actives, churn and recall.

Most of these start from distinct (user, local date) rows. A user has at most one such row
per day of the log, so every per-user window below runs over a bounded number of rows no
matter how active (or automated) the user is.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.constants import BUY
from shoplens.functions.rates import pct
from shoplens.operators.cleaning import CLEAN_EVENTS_CTE

_BEHAVIOR_COUNTS = ("pv", "cart", "fav", "buy")


def _known_users(events: DataFrame) -> DataFrame:
    return events.where(F.col("user_id").isNotNull())


def user_days(events: DataFrame) -> DataFrame:
    """Distinct ``(user_id, date)`` activity rows of non-NULL users."""
    return _known_users(events).select("user_id", "date").distinct()


def user_activity_profile(events: DataFrame) -> DataFrame:
    """Per user: events of each behaviour, first/last timestamp, active days, items touched."""
    bt = F.col("behavior_type")
    return (_known_users(events).groupBy("user_id").agg(
        *[F.count_if(bt == b).alias(b) for b in _BEHAVIOR_COUNTS],
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_distinct("date").alias("active_days"),
        F.count_distinct("item_id").alias("items"),
    ))


def _with_first_date(days: DataFrame) -> DataFrame:
    return days.withColumn("first_date", F.min("date").over(Window.partitionBy("user_id")))


def cohort_retention(events: DataFrame) -> DataFrame:
    """Daily cohorts by first active day, with users active on each later day up to the last date.

    Counts come from (user, date) rows labelled with the user's first date. The full grid of
    cohort days, zeros included, is generated from the cohorts (at most one per day of the
    log) and the last date, then left-joined to the counts.
    """
    days = _with_first_date(user_days(events))
    last_date = days.select(F.max("date")).scalar()
    counts = (days.groupBy(F.col("first_date").alias("cohort_date"),
                           F.datediff("date", "first_date").alias("day_n"))
              .agg(F.count(F.lit(1)).alias("users")))
    sizes = counts.where(F.col("day_n") == 0).select("cohort_date", F.col("users").alias("cohort_size"))
    grid = sizes.select("cohort_date", "cohort_size",
                        F.explode(F.sequence(F.lit(0), F.datediff(last_date, F.col("cohort_date")))).alias("day_n"))
    return (grid.join(counts, ["cohort_date", "day_n"], "left")
            .select("cohort_date", F.col("day_n").cast("int"), "cohort_size",
                    F.coalesce("users", F.lit(0)).alias("users"))
            .withColumn("retention", pct(F.col("users"), F.col("cohort_size")))
            .orderBy("cohort_date", "day_n"))


def new_vs_returning_daily(events: DataFrame) -> DataFrame:
    """Per day: active users, first-time users (first date in the whole log) and returning users."""
    days = _with_first_date(user_days(events))
    return (days.groupBy("date").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("date") == F.col("first_date")).alias("new_users"),
    ).withColumn("returning_users", F.col("active_users") - F.col("new_users")).orderBy("date"))


def trailing_active_users(events: DataFrame, window_days: int, name: str) -> DataFrame:
    """``(date, dau, <name>)``: exact distinct users active in the ``window_days`` days ending each date.

    Each (user, day) row covers the target dates from that day until the day before the
    user's next active day, capped at ``window_days - 1`` days later. The covered ranges of
    one user never overlap, so every (user, target date) pair is produced exactly once and a
    plain count is an exact distinct count, with no set kept per date.
    """
    days = user_days(events)
    nxt = F.lead("date").over(Window.partitionBy("user_id").orderBy("date"))
    ranges = days.select("user_id", "date", nxt.alias("next_date"))
    last_cover = F.date_add("date", window_days - 1)
    end = F.when(F.col("next_date").isNull(), last_cover).otherwise(
        F.least(last_cover, F.date_sub("next_date", 1)))
    covered = ranges.select(F.explode(F.sequence(F.col("date"), end)).alias("date"))
    trailing = covered.groupBy("date").agg(F.count(F.lit(1)).alias(name))
    dau = days.groupBy("date").agg(F.count(F.lit(1)).alias("dau"))
    return dau.join(trailing, "date").select("date", "dau", name).orderBy("date")


def rolling_7day_active_users(events: DataFrame) -> DataFrame:
    """``(date, dau, wau)``: daily users and distinct users of the seven days ending that date."""
    return trailing_active_users(events, 7, "wau")


def dau_mau_ratio(events: DataFrame) -> DataFrame:
    """``(date, dau, mau, stickiness)``: daily users over users of the trailing thirty days."""
    return (trailing_active_users(events, 30, "mau")
            .withColumn("stickiness", pct(F.col("dau"), F.col("mau"))).orderBy("date"))


def purchase_intervals(events: DataFrame) -> DataFrame:
    """Histogram of days between a buyer's consecutive distinct purchase dates."""
    buy_days = (_known_users(events).where(F.col("behavior_type") == F.lit(BUY))
                .select("user_id", "date").distinct())
    prev = F.lag("date").over(Window.partitionBy("user_id").orderBy("date"))
    gaps = buy_days.select("user_id", F.datediff("date", prev).alias("interval_days")).where(
        F.col("interval_days").isNotNull())
    return (gaps.groupBy(F.col("interval_days").cast("int").alias("interval_days")).agg(
        F.count(F.lit(1)).alias("intervals"),
        F.count_distinct("user_id").alias("buyers"),
    ).orderBy("interval_days"))


def one_time_buyer_recall(events: DataFrame, as_of=None, min_days: int = 5, max_days: int = 7) -> DataFrame:
    """One-time buyers whose only purchase was ``min_days`` to ``max_days`` days before ``as_of``.

    ``as_of`` defaults to the latest local date of any event of a known user. A buyer with
    two identical purchase rows is not a one-time buyer.
    """
    known = _known_users(events)
    ref = F.lit(as_of).cast("date") if as_of is not None else known.select(F.max("date")).scalar()
    single = (known.where(F.col("behavior_type") == F.lit(BUY)).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("item_id").alias("item_id"), F.min("date").alias("purchase_date"))
              .where(F.col("n") == 1))
    since = F.datediff(ref, F.col("purchase_date"))
    return (single.select("user_id", "item_id", "purchase_date", since.cast("int").alias("days_since"))
            .where(F.col("days_since").between(min_days, max_days)))


def churned_buyers(events: DataFrame, inactive_days: int = 7) -> DataFrame:
    """Buyers with no event of any kind in the final ``inactive_days`` dates of the log."""
    known = _known_users(events)
    last_date = known.select(F.max("date")).scalar()
    is_buy = F.col("behavior_type") == F.lit(BUY)
    per_user = known.groupBy("user_id").agg(
        F.max("date").alias("last_active_date"),
        F.max(F.when(is_buy, F.col("date"))).alias("last_buy_date"),
        F.count_if(is_buy).alias("buys"),
    )
    cutoff = F.date_sub(last_date, inactive_days - 1)
    return per_user.where((F.col("buys") > 0) & (F.col("last_active_date") < cutoff))


def user_category_diversity(events: DataFrame) -> DataFrame:
    """Histogram of users by distinct categories touched, with how many of them bought anything."""
    per_user = _known_users(events).groupBy("user_id").agg(
        F.count_distinct("category_id").alias("categories"),
        F.max(F.col("behavior_type") == F.lit(BUY)).alias("is_buyer"),
    )
    return (per_user.groupBy("categories").agg(
        F.count(F.lit(1)).alias("users"), F.count_if("is_buyer").alias("buyers")).orderBy("categories"))


def time_to_first_purchase(events: DataFrame) -> DataFrame:
    """Per buyer: first event, first purchase, seconds and local calendar days between them.

    Local dates grow with timestamps, so the first event's date is the user's earliest date
    and the first purchase's date the earliest purchase date; no time conversion is needed.
    """
    is_buy = F.col("behavior_type") == F.lit(BUY)
    per_user = _known_users(events).groupBy("user_id").agg(
        F.min("timestamp").alias("first_seen"),
        F.min(F.when(is_buy, F.col("timestamp"))).alias("first_buy"),
        F.min("date").alias("_seen_date"),
        F.min(F.when(is_buy, F.col("date"))).alias("_buy_date"),
    ).where(F.col("first_buy").isNotNull())
    days = F.datediff(F.col("_buy_date"), F.col("_seen_date"))
    return per_user.select("user_id", "first_seen", "first_buy",
                           (F.col("first_buy") - F.col("first_seen")).alias("seconds"),
                           days.cast("int").alias("days"))


_USER_DAYS_SQL = CLEAN_EVENTS_CTE + """
, ud AS (SELECT DISTINCT user_id, date FROM events WHERE user_id IS NOT NULL),
firsts AS (SELECT user_id, min(date) AS first_date FROM ud GROUP BY user_id)
"""

USER_ACTIVITY_PROFILE_SQL = CLEAN_EVENTS_CTE + """
SELECT user_id,
       count(*) FILTER (WHERE behavior_type = 'pv') AS pv,
       count(*) FILTER (WHERE behavior_type = 'cart') AS cart,
       count(*) FILTER (WHERE behavior_type = 'fav') AS fav,
       count(*) FILTER (WHERE behavior_type = 'buy') AS buy,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(DISTINCT date) AS active_days, count(DISTINCT item_id) AS items
FROM events WHERE user_id IS NOT NULL GROUP BY user_id
"""

COHORT_RETENTION_SQL = _USER_DAYS_SQL + """
, sizes AS (SELECT first_date AS cohort_date, count(*) AS cohort_size FROM firsts GROUP BY 1),
grid AS (SELECT cohort_date, cohort_size, g.day_n FROM sizes,
         generate_series(0, ((SELECT max(date) FROM ud) - cohort_date)) AS g(day_n)),
counts AS (SELECT f.first_date AS cohort_date, (ud.date - f.first_date) AS day_n, count(*) AS users
           FROM ud JOIN firsts f USING (user_id) GROUP BY 1, 2)
SELECT g.cohort_date, g.day_n::INTEGER AS day_n, g.cohort_size, coalesce(c.users, 0) AS users,
       coalesce(c.users, 0)::DOUBLE / g.cohort_size * 100 AS retention
FROM grid g LEFT JOIN counts c ON c.cohort_date = g.cohort_date AND c.day_n = g.day_n
ORDER BY 1, 2
"""

NEW_VS_RETURNING_DAILY_SQL = _USER_DAYS_SQL + """
SELECT date, count(*) AS active_users, count(*) FILTER (WHERE date = first_date) AS new_users,
       count(*) - count(*) FILTER (WHERE date = first_date) AS returning_users
FROM ud JOIN firsts USING (user_id) GROUP BY date ORDER BY date
"""

ROLLING_7DAY_ACTIVE_USERS_SQL = _USER_DAYS_SQL + """
, dates AS (SELECT DISTINCT date FROM ud)
SELECT d.date, (SELECT count(*) FROM ud WHERE ud.date = d.date) AS dau,
       (SELECT count(DISTINCT user_id) FROM ud WHERE ud.date BETWEEN d.date - 6 AND d.date) AS wau
FROM dates d ORDER BY d.date
"""

DAU_MAU_RATIO_SQL = _USER_DAYS_SQL + """
, dates AS (SELECT DISTINCT date FROM ud),
m AS (SELECT d.date, (SELECT count(*) FROM ud WHERE ud.date = d.date) AS dau,
             (SELECT count(DISTINCT user_id) FROM ud WHERE ud.date BETWEEN d.date - 29 AND d.date) AS mau
      FROM dates d)
SELECT date, dau, mau, dau::DOUBLE / mau * 100 AS stickiness FROM m ORDER BY date
"""

PURCHASE_INTERVALS_SQL = CLEAN_EVENTS_CTE + """
, bd AS (SELECT DISTINCT user_id, date FROM buys WHERE user_id IS NOT NULL),
gaps AS (SELECT user_id, date - lag(date) OVER (PARTITION BY user_id ORDER BY date) AS interval_days FROM bd)
SELECT interval_days::INTEGER AS interval_days, count(*) AS intervals, count(DISTINCT user_id) AS buyers
FROM gaps WHERE interval_days IS NOT NULL GROUP BY 1 ORDER BY 1
"""

ONE_TIME_BUYER_RECALL_SQL = CLEAN_EVENTS_CTE + """
, single AS (SELECT user_id, min(item_id) AS item_id, min(date) AS purchase_date FROM buys
             WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) = 1),
ref AS (SELECT max(date) AS as_of FROM events WHERE user_id IS NOT NULL)
SELECT user_id, item_id, purchase_date, (as_of - purchase_date)::INTEGER AS days_since
FROM single, ref WHERE as_of - purchase_date BETWEEN 5 AND 7 ORDER BY user_id
"""

CHURNED_BUYERS_SQL = CLEAN_EVENTS_CTE + """
, known AS (SELECT * FROM events WHERE user_id IS NOT NULL),
per AS (SELECT user_id, max(date) AS last_active_date, max(date) FILTER (WHERE behavior_type = 'buy') AS last_buy_date,
               count(*) FILTER (WHERE behavior_type = 'buy') AS buys FROM known GROUP BY user_id)
SELECT * FROM per WHERE buys > 0 AND last_active_date < (SELECT max(date) FROM known) - 6 ORDER BY user_id
"""

USER_CATEGORY_DIVERSITY_SQL = CLEAN_EVENTS_CTE + """
, per AS (SELECT user_id, count(DISTINCT category_id) AS categories, bool_or(behavior_type = 'buy') AS is_buyer
          FROM events WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT categories, count(*) AS users, count(*) FILTER (WHERE is_buyer) AS buyers
FROM per GROUP BY categories ORDER BY categories
"""

TIME_TO_FIRST_PURCHASE_SQL = CLEAN_EVENTS_CTE + """
, per AS (SELECT user_id, min("timestamp") AS first_seen,
                 min("timestamp") FILTER (WHERE behavior_type = 'buy') AS first_buy
          FROM events WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, first_seen, first_buy, first_buy - first_seen AS seconds,
       (CAST(make_timestamp((first_buy + 28800) * 1000000) AS DATE)
        - CAST(make_timestamp((first_seen + 28800) * 1000000) AS DATE))::INTEGER AS days
FROM per WHERE first_buy IS NOT NULL ORDER BY user_id
"""
