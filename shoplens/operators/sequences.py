"""Time-ordered analyses: sessions, ordered item funnels and view-to-purchase latency.

Sessionisation never sorts all of a user's events in one task. Events are first folded into
(user, slot) rows, where a slot is ``gap`` seconds of epoch time. Two events in one slot are
less than ``gap`` apart, so a session boundary can only fall between slots; sessions are
found by a window over a user's slots, and a user has at most (log span / gap) + 1 of them
however many events they log.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.constants import BUY, CART, FAV, PV
from shoplens.functions.rates import pct
from shoplens.operators.cleaning import CLEAN_EVENTS_CTE


def session_slots(events: DataFrame, gap: int = 1800) -> DataFrame:
    """Per (user, slot): first and last timestamp, events, purchases and its session start.

    ``session_start`` is the first timestamp of the session the slot belongs to: a slot starts
    a new session when its first event follows the previous slot's last event by more than
    ``gap`` seconds.
    """
    slot = F.floor(F.col("timestamp") / F.lit(gap)).alias("slot")
    slots = (events.where(F.col("user_id").isNotNull()).groupBy("user_id", slot).agg(
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("behavior_type") == F.lit(BUY)).alias("buys"),
        F.min("date").alias("first_date"),
    ))
    by_user = Window.partitionBy("user_id").orderBy("slot")
    starts = F.lag("last_ts").over(by_user).isNull() | (
        F.col("first_ts") - F.lag("last_ts").over(by_user) > F.lit(gap))
    marked = slots.withColumn("_start", F.when(starts, F.col("first_ts")))
    running = by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return marked.withColumn("session_start", F.last("_start", ignorenulls=True).over(running)).drop("_start")


def user_sessions(events: DataFrame, gap: int = 1800) -> DataFrame:
    """One row per session of a known user: start, end, events, distinct items and purchases.

    Items are counted from distinct (user, slot, item) rows joined to the slot's session, so
    repeated views of one item collapse before the join.
    """
    slots = session_slots(events, gap)
    sessions = slots.groupBy("user_id", "session_start").agg(
        F.max("last_ts").alias("session_end"),
        F.sum("events").alias("events"),
        F.sum("buys").alias("buys"),
    )
    slot = F.floor(F.col("timestamp") / F.lit(gap)).alias("slot")
    slot_items = (events.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
                  .select("user_id", slot, "item_id").distinct())
    items = (slot_items.join(slots.select("user_id", "slot", "session_start"), ["user_id", "slot"])
             .groupBy("user_id", "session_start").agg(F.count_distinct("item_id").alias("items")))
    return (sessions.join(items, ["user_id", "session_start"], "left")
            .select("user_id", "session_start", "session_end", "events",
                    F.coalesce("items", F.lit(0)).alias("items"), "buys"))


def session_conversion(events: DataFrame, gap: int = 1800) -> DataFrame:
    """Per local day of session start: sessions, sessions with a purchase, their share, mean length.

    Sessions come from the same (user, slot) rows as :func:`user_sessions`; a session's day is
    the earliest local date among its slots, i.e. the date of its first event.
    """
    sessions = session_slots(events, gap).groupBy("user_id", "session_start").agg(
        F.min("first_date").alias("date"), F.sum("events").alias("events"), F.sum("buys").alias("buys"))
    return (sessions.groupBy("date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("buys") > 0).alias("converted_sessions"),
        F.avg("events").alias("avg_events"),
    ).select("date", "sessions", "converted_sessions",
             pct(F.col("converted_sessions"), F.col("sessions")).alias("conversion"), "avg_events")
            .orderBy("date"))


def _pairs(events: DataFrame, behavior: str) -> DataFrame:
    return (events.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
                         & (F.col("behavior_type") == F.lit(behavior)))
            .select("user_id", "item_id", "timestamp"))


def first_views(events: DataFrame) -> DataFrame:
    """``(user_id, item_id, first_view)``: earliest view of each viewed (user, item) pair."""
    return _pairs(events, PV).groupBy("user_id", "item_id").agg(F.min("timestamp").alias("first_view"))


def _after_first_view(events: DataFrame, views: DataFrame) -> DataFrame:
    """Per viewed (user, item) pair: earliest cart and earliest purchase at or after the first
    view, and the latest purchase, from one join of cart and purchase rows with first views.

    Repeated (user, item, behaviour, timestamp) rows are collapsed before the join.
    """
    later = (events.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
                          & F.col("behavior_type").isin(CART, BUY))
             .select("user_id", "item_id", "behavior_type", "timestamp").distinct())
    after = F.col("timestamp") >= F.col("first_view")
    is_cart, is_buy = F.col("behavior_type") == F.lit(CART), F.col("behavior_type") == F.lit(BUY)
    return (later.join(views, ["user_id", "item_id"]).groupBy("user_id", "item_id").agg(
        F.min(F.when(is_cart & after, F.col("timestamp"))).alias("first_cart"),
        F.min(F.when(is_buy & after, F.col("timestamp"))).alias("first_buy"),
        F.max(F.when(is_buy, F.col("timestamp"))).alias("last_buy"),
    ))


def ordered_item_funnel(events: DataFrame) -> DataFrame:
    """Funnel on (user, item) pairs in time order: viewed, then carted, then bought.

    A pair reaches cart with a cart at or after its first view, and buy with a purchase at or
    after that first such cart, which holds exactly when its latest purchase is at or after
    that cart. So one join of cart and purchase rows with first views and one aggregate give
    all three counts. Always three rows.
    """
    views = first_views(events)
    steps = _after_first_view(events, views)
    reached_cart = F.col("first_cart").isNotNull()
    counts = views.join(steps, ["user_id", "item_id"], "left").agg(
        F.count(F.lit(1)).alias("n1"),
        F.count_if(reached_cart).alias("n2"),
        F.count_if(reached_cart & (F.col("last_buy") >= F.col("first_cart"))).alias("n3"),
    )
    n1, n2, n3 = F.col("n1"), F.col("n2"), F.col("n3")
    rows = [F.struct(F.lit(s).alias("step"), F.lit(b).alias("behavior_type"), n.alias("pairs"),
                     pct(n, n1).alias("overall_rate"),
                     (pct(n, prev) if prev is not None else F.lit(None).cast("double")).alias("step_rate"))
            for s, b, n, prev in [(1, PV, n1, None), (2, CART, n2, n1), (3, BUY, n3, n2)]]
    return counts.select(F.inline(F.array(*rows)))


def view_to_cart_latency(events: DataFrame) -> DataFrame:
    """Histogram of whole hours from a (user, item) pair's first view to its first cart after it.

    ``(latency_hours, pairs)``: pairs whose first cart at or after the first view came that many
    whole hours later; pairs never carted after a view are left out.
    """
    views = first_views(events)
    steps = _after_first_view(events, views).where(F.col("first_cart").isNotNull())
    hours = F.floor((F.col("first_cart") - F.col("first_view")) / F.lit(3600)).cast("long")
    return (steps.join(views, ["user_id", "item_id"]).groupBy(hours.alias("latency_hours"))
            .agg(F.count(F.lit(1)).alias("pairs")).orderBy("latency_hours"))


def view_to_purchase_latency(events: DataFrame) -> DataFrame:
    """Per (user, item) bought after being viewed: first view, first purchase after it, latency."""
    views = first_views(events)
    steps = _after_first_view(events, views).where(F.col("first_buy").isNotNull())
    return (steps.join(views, ["user_id", "item_id"])
            .select("user_id", "item_id", "first_view", "first_buy",
                    (F.col("first_buy") - F.col("first_view")).alias("latency_seconds")))


def cart_to_buy_latency(events: DataFrame) -> DataFrame:
    """``(hours, pairs)``: whole hours from a (user, item) pair's first cart to its first purchase from then on."""
    known = events.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    is_cart = F.col("behavior_type") == F.lit(CART)
    carts = known.where(is_cart).groupBy("user_id", "item_id").agg(F.min("timestamp").alias("first_cart"))
    buys = known.where(F.col("behavior_type") == F.lit(BUY)).select("user_id", "item_id", "timestamp")
    first = (buys.join(carts, ["user_id", "item_id"]).where(F.col("timestamp") >= F.col("first_cart"))
             .groupBy("user_id", "item_id").agg(F.min(F.col("timestamp") - F.col("first_cart")).alias("_wait")))
    hours = F.floor(F.col("_wait") / F.lit(3600)).cast("long")
    return first.groupBy(hours.alias("hours")).agg(F.count(F.lit(1)).alias("pairs")).orderBy("hours")


def category_switching(events: DataFrame, part_seconds: int = 86400) -> DataFrame:
    """``(from_category, to_category, switches, share)`` over each user's consecutive views.

    Views in the same second are taken by category. ``share`` is the percentage of all steps
    leaving ``from_category``, those that stay in it included.

    A user's views are put in order within parts of ``part_seconds``, so that a crawler's are sorted by many tasks;
    then the last view of each part is linked to the first of the next.
    """
    views = events.where((F.col("behavior_type") == F.lit(PV)) & F.col("user_id").isNotNull()
                         & F.col("category_id").isNotNull())
    views = views.select("user_id", "timestamp", "category_id", F.floor(F.col("timestamp") / part_seconds).alias("part"))
    in_order = Window.partitionBy("user_id", "part").orderBy("timestamp", "category_id")
    steps = views.select(F.lag("category_id").over(in_order).alias("from_category"), F.col("category_id").alias("to_category"))
    view = F.struct("timestamp", "category_id")
    ends = views.groupBy("user_id", "part").agg(F.min(view).alias("first"), F.max(view).alias("last"))
    by_part = Window.partitionBy("user_id").orderBy("part")
    steps = steps.unionByName(ends.select(F.lag("last.category_id").over(by_part).alias("from_category"),
                                          F.col("first.category_id").alias("to_category")))
    counts = steps.where("from_category is not null").groupBy("from_category", "to_category").agg(
        F.count(F.lit(1)).alias("switches"))
    leaving = F.sum("switches").over(Window.partitionBy("from_category"))
    return (counts.withColumn("share", pct(F.col("switches"), leaving)).where("from_category != to_category")
            .select("from_category", "to_category", "switches", "share"))


def purchase_paths(events: DataFrame) -> DataFrame:
    """``(viewed, carted, faved, pairs, pct)``: what came before a (user, item) pair's first purchase.

    Each step counts if it happened no later than that purchase. The first time of every
    behaviour decides, so one aggregate per pair is enough.
    """
    def first(behavior: str) -> Column:
        return F.min(F.when(F.col("behavior_type") == F.lit(behavior), F.col("timestamp")))

    steps = {"viewed": PV, "carted": CART, "faved": FAV}
    known = events.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    bought = known.groupBy("user_id", "item_id").agg(
        first(BUY).alias("_buy"), *[first(b).alias(f"_{b}") for b in steps.values()]).where("_buy is not null")
    before = [F.coalesce(F.col(f"_{b}") <= F.col("_buy"), F.lit(False)).alias(step) for step, b in steps.items()]
    counts = bought.select(*before).groupBy(*steps).agg(F.count(F.lit(1)).alias("pairs"))
    # At most eight rows are left.
    total = F.sum("pairs").over(Window.partitionBy(F.lit(1)))
    return counts.select(*steps, "pairs", pct(F.col("pairs"), total).alias("pct"))


def bought_after_viewing(events: DataFrame, gap: int = 1800, chunk: int = 2048) -> DataFrame:
    """``(viewed_item, bought_item, visits, share)``: other items bought from the view on, in the same visit.

    Visits are the sessions of :func:`user_sessions`. A visit keeps one row per item, with its
    first view and its last purchase, so repeated views never multiply. ``share`` is the
    percentage of the visits viewing ``viewed_item``.

    The items of a large visit, such as a crawler's, are dealt to parts of about ``chunk`` items, and
    each part of its views meets each part of its purchases in a group of its own.
    """
    is_view, is_buy = (F.col("behavior_type") == F.lit(b) for b in (PV, BUY))
    slot = F.floor(F.col("timestamp") / F.lit(gap)).alias("slot")
    slot_items = (events.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & (is_view | is_buy))
                  .groupBy("user_id", slot, "item_id")
                  .agg(F.min(F.when(is_view, F.col("timestamp"))).alias("first_view"),
                       F.max(F.when(is_buy, F.col("timestamp"))).alias("last_buy")))
    items = (slot_items.join(session_slots(events, gap).select("user_id", "slot", "session_start"), ["user_id", "slot"])
             .groupBy("user_id", "session_start", "item_id")
             .agg(F.min("first_view").alias("first_view"), F.max("last_buy").alias("last_buy")))
    visit = ["user_id", "session_start"]
    # Only visits with a purchase have pairs.
    sizes = (items.groupBy(*visit).agg(F.count(F.lit(1)).alias("_n"), F.count("last_buy").alias("_buys")).where("_buys > 0")
             .select(*visit, F.ceil(F.col("_n") / F.lit(chunk)).cast("int").alias("_parts")))
    own, every = F.pmod(F.xxhash64("item_id"), F.col("_parts")), F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    sized = items.join(sizes, visit)
    viewed = sized.where("first_view is not null").select(
        *visit, own.cast("int").alias("_v"), every.alias("_b"), F.col("item_id").alias("viewed_item"), "first_view")
    bought = sized.where("last_buy is not null").select(
        *visit, every.alias("_v"), own.cast("int").alias("_b"), F.col("item_id").alias("bought_item"), "last_buy")
    pairs = (viewed.join(bought, [*visit, "_v", "_b"])
             .where("viewed_item != bought_item and last_buy >= first_view")
             .groupBy("viewed_item", "bought_item").agg(F.count(F.lit(1)).alias("visits")))
    views = items.where("first_view is not null").withColumnRenamed("item_id", "viewed_item")
    viewing = views.groupBy("viewed_item").agg(F.count(F.lit(1)).alias("_viewing"))
    return pairs.join(viewing, "viewed_item").select(
        "viewed_item", "bought_item", "visits", pct(F.col("visits"), F.col("_viewing")).alias("share"))


PURCHASE_PATHS_SQL = CLEAN_EVENTS_CTE + """
, p AS (SELECT * FROM events WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
b AS (SELECT user_id, item_id, min("timestamp") AS first_buy FROM p WHERE behavior_type = 'buy' GROUP BY 1, 2),
s AS (SELECT bool_or(behavior_type = 'pv' AND "timestamp" <= first_buy) AS viewed,
             bool_or(behavior_type = 'cart' AND "timestamp" <= first_buy) AS carted,
             bool_or(behavior_type = 'fav' AND "timestamp" <= first_buy) AS faved
      FROM p JOIN b USING (user_id, item_id) GROUP BY user_id, item_id)
SELECT viewed, carted, faved, count(*) AS pairs, count(*)::DOUBLE / (SELECT count(*) FROM b) * 100 AS pct
FROM s GROUP BY 1, 2, 3
"""

BOUGHT_AFTER_VIEWING_SQL = CLEAN_EVENTS_CTE + """
, k AS (SELECT DISTINCT user_id, item_id, behavior_type, "timestamp" FROM events WHERE user_id IS NOT NULL),
m AS (SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") <= 1800
                     THEN 0 ELSE 1 END AS brk FROM k),
s AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY "timestamp") AS visit FROM m),
v AS (SELECT * FROM s WHERE behavior_type = 'pv' AND item_id IS NOT NULL),
b AS (SELECT * FROM s WHERE behavior_type = 'buy' AND item_id IS NOT NULL),
p AS (SELECT DISTINCT v.user_id, v.visit, v.item_id AS viewed_item, b.item_id AS bought_item
      FROM v JOIN b ON v.user_id = b.user_id AND v.visit = b.visit AND b."timestamp" >= v."timestamp"
                       AND b.item_id <> v.item_id),
n AS (SELECT item_id AS viewed_item, count(DISTINCT (user_id, visit)) AS viewing FROM v GROUP BY 1)
SELECT viewed_item, bought_item, count(*) AS visits, count(*)::DOUBLE / any_value(viewing) * 100 AS share
FROM p JOIN n USING (viewed_item) GROUP BY 1, 2
"""

CART_TO_BUY_LATENCY_SQL = CLEAN_EVENTS_CTE + """
, p AS (SELECT * FROM events WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
c AS (SELECT user_id, item_id, min("timestamp") AS first_cart FROM p WHERE behavior_type = 'cart' GROUP BY 1, 2),
b AS (SELECT user_id, item_id, first_cart, min("timestamp") AS first_buy FROM p JOIN c USING (user_id, item_id)
      WHERE behavior_type = 'buy' AND "timestamp" >= first_cart GROUP BY 1, 2, 3)
SELECT ((first_buy - first_cart) // 3600)::BIGINT AS hours, count(*) AS pairs FROM b GROUP BY 1 ORDER BY 1
"""

CATEGORY_SWITCHING_SQL = CLEAN_EVENTS_CTE + """
, s AS (SELECT lag(category_id) OVER (PARTITION BY user_id ORDER BY "timestamp", category_id) AS from_category,
               category_id AS to_category
        FROM events WHERE behavior_type = 'pv' AND user_id IS NOT NULL AND category_id IS NOT NULL),
n AS (SELECT from_category, to_category, count(*) AS switches FROM s WHERE from_category IS NOT NULL GROUP BY 1, 2)
SELECT * FROM (SELECT *, switches::DOUBLE / sum(switches) OVER (PARTITION BY from_category) * 100 AS share FROM n)
WHERE from_category <> to_category
"""

USER_SESSIONS_SQL = CLEAN_EVENTS_CTE + """
, k AS (SELECT user_id, item_id, behavior_type, "timestamp" FROM events WHERE user_id IS NOT NULL),
d AS (SELECT DISTINCT user_id, "timestamp" FROM k),
m AS (SELECT user_id, "timestamp",
             CASE WHEN "timestamp" - lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") <= 1800
                  THEN 0 ELSE 1 END AS brk FROM d),
s AS (SELECT user_id, "timestamp", sum(brk) OVER (PARTITION BY user_id ORDER BY "timestamp") AS sid FROM m)
SELECT k.user_id, min(k."timestamp") AS session_start, max(k."timestamp") AS session_end, count(*) AS events,
       count(DISTINCT k.item_id) AS items, count(*) FILTER (WHERE k.behavior_type = 'buy') AS buys
FROM k JOIN s USING (user_id, "timestamp") GROUP BY k.user_id, s.sid ORDER BY 1, 2
"""

_PAIR_STEPS_SQL = CLEAN_EVENTS_CTE + """
, p AS (SELECT * FROM events WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
v AS (SELECT user_id, item_id, min("timestamp") AS first_view FROM p WHERE behavior_type = 'pv' GROUP BY 1, 2),
c AS (SELECT p.user_id, p.item_id, min(p."timestamp") AS first_cart FROM p JOIN v USING (user_id, item_id)
      WHERE p.behavior_type = 'cart' AND p."timestamp" >= v.first_view GROUP BY 1, 2),
b AS (SELECT p.user_id, p.item_id, min(p."timestamp") AS first_buy FROM p JOIN c USING (user_id, item_id)
      WHERE p.behavior_type = 'buy' AND p."timestamp" >= c.first_cart GROUP BY 1, 2),
vb AS (SELECT p.user_id, p.item_id, min(p."timestamp") AS first_buy FROM p JOIN v USING (user_id, item_id)
       WHERE p.behavior_type = 'buy' AND p."timestamp" >= v.first_view GROUP BY 1, 2)
"""

ORDERED_ITEM_FUNNEL_SQL = _PAIR_STEPS_SQL + """
, n AS (SELECT (SELECT count(*) FROM v) AS n1, (SELECT count(*) FROM c) AS n2, (SELECT count(*) FROM b) AS n3)
SELECT 1 AS step, 'pv' AS behavior_type, n1 AS pairs, n1::DOUBLE / nullif(n1, 0) * 100 AS overall_rate,
       NULL::DOUBLE AS step_rate FROM n
UNION ALL SELECT 2, 'cart', n2, n2::DOUBLE / nullif(n1, 0) * 100, n2::DOUBLE / nullif(n1, 0) * 100 FROM n
UNION ALL SELECT 3, 'buy', n3, n3::DOUBLE / nullif(n1, 0) * 100, n3::DOUBLE / nullif(n2, 0) * 100 FROM n
ORDER BY step
"""

VIEW_TO_PURCHASE_LATENCY_SQL = _PAIR_STEPS_SQL + """
SELECT user_id, item_id, first_view, first_buy, first_buy - first_view AS latency_seconds
FROM vb JOIN v USING (user_id, item_id) ORDER BY 1, 2
"""

SESSION_CONVERSION_SQL = """
WITH s AS (""" + USER_SESSIONS_SQL + """)
SELECT CAST(make_timestamp((session_start + 28800) * 1000000) AS DATE) AS date, count(*) AS sessions,
       count(*) FILTER (WHERE buys > 0) AS converted_sessions,
       (count(*) FILTER (WHERE buys > 0))::DOUBLE / count(*) * 100 AS conversion, avg(events) AS avg_events
FROM s GROUP BY 1 ORDER BY 1
"""

VIEW_TO_CART_LATENCY_SQL = _PAIR_STEPS_SQL + """
SELECT floor((first_cart - first_view) / 3600)::BIGINT AS latency_hours, count(*) AS pairs
FROM c JOIN v USING (user_id, item_id) GROUP BY 1 ORDER BY 1
"""
