"""Paths of categories that visits browse, and the sequences that many of them share.

A crawler's visit can last for weeks and hold a large share of all views. Views are therefore put
in order within slots of a visit (see :mod:`~shoplens.operators.sequences`), and a long visit stays
in these parts: later joins are on such a visit together with a category, never on the visit alone.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.checkpoints import checkpointed
from shoplens.constants import PV
from shoplens.operators.baskets import DEFAULT_CHUNK, pairs_within_groups

#: Steps up to which the path of a visit is kept in one piece.
LONG_VISIT = 2000
#: Categories by which sequences grow before their places in the visits are written down.
GROWTH = 4


def view_paths(events: DataFrame, gap: int = 1800, long_visit: int = LONG_VISIT) -> DataFrame:
    """``(visit, part, path)``: the categories each visit views in order, without stays in the same one.

    ``visit`` is the user with the start of the session. Visits of more than ``long_visit`` steps have
    a row for each slot, which ``part`` names; for others it is NULL. Visits without views have no row.
    """
    view = F.when((F.col("behavior_type") == F.lit(PV)) & F.col("category_id").isNotNull(), F.struct("timestamp", "category_id"))
    slots = (events.where(F.col("user_id").isNotNull())
             .groupBy("user_id", F.floor(F.col("timestamp") / F.lit(gap)).alias("slot"))
             .agg(F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
                  F.array_sort(F.collect_set(view)).alias("views")))
    by_user = Window.partitionBy("user_id").orderBy("slot")
    before = F.lag("last_ts").over(by_user)
    starts = F.when(before.isNull() | (F.col("first_ts") - before > F.lit(gap)), F.col("first_ts"))
    slots = slots.select("user_id", "slot", F.col("views.category_id").alias("viewed"), starts.alias("start")).withColumn(
        "start", F.last("start", ignorenulls=True).over(by_user))
    in_visit = Window.partitionBy("user_id", "start")
    earlier = in_visit.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumn("entered_from", F.last(F.try_element_at("viewed", F.lit(-1)), ignorenulls=True).over(earlier))
    slots = slots.withColumn("steps", F.expr(
        "filter(viewed, (c, i) -> not c <=> if(i = 0, entered_from, viewed[i - 1]))")).where("size(steps) > 0")
    part = F.when(F.sum(F.size("steps")).over(in_visit) > F.lit(long_visit), F.col("slot"))
    return (slots.select("user_id", "start", part.alias("part"), F.struct("slot", "steps").alias("x"))
            .groupBy("user_id", "start", "part").agg(F.array_sort(F.collect_list("x")).alias("x"))
            .select(F.struct("user_id", "start").alias("visit"), "part", F.flatten("x.steps").alias("path")))


def _rest_after(path: str, category: str) -> Column:
    return F.expr(f"slice({path}, array_position({path}, {category}) + 1, size({path}))")


def _continued(found: DataFrame, ways: DataFrame) -> DataFrame:
    """Sequences of ``found`` with each category of their ``next`` in ``ways`` that the rest of the visit holds."""
    onward = found.join(ways, "categories").select("categories", "rest", F.explode(F.array_intersect("next", "rest")).alias("c"))
    return onward.select(F.concat("categories", F.array("c")).alias("categories"), _rest_after("rest", "c").alias("rest"))


def frequent_view_paths(events: DataFrame, min_support: int | None = None, visits_per_support: int = 1000,
                        chunk: int = DEFAULT_CHUNK, long_visit: int = LONG_VISIT) -> DataFrame:
    """``(categories, support)``: sequences of two or more categories that at least ``min_support`` visits browse in order.

    Other categories may lie between, and a sequence may come back to one. ``min_support`` defaults
    to one in ``visits_per_support`` of the visits with a view, and two at least.

    Sequences grow by one category at a time. One can only be frequent if it is so without its first
    and without its last category, so only such extensions are looked up. Of a sequence's
    occurrences in a visit the one that ends first is kept: whatever follows another follows it too.

    There are many times more occurrences than views. They are found anew in the paths for each
    length and counted where they are found, so that only counts are shuffled. Visits of more than
    ``long_visit`` steps are few; theirs are looked up with joins, which spread one visit over many tasks.
    """
    paths = checkpointed(view_paths(events, long_visit=long_visit))
    whole = paths.where("part is null").select("path")
    steps = checkpointed(paths.where("part is not null").select("visit", "part", F.posexplode("path").alias("i", "category_id"))
                         .select("visit", "category_id", F.struct("part", "i").alias("at")))
    if min_support is None:
        n_visits = whole.count() + steps.select("visit").distinct().count()
        min_support = max(2, math.ceil(n_visits / visits_per_support))

    def enough(counts: DataFrame, more: DataFrame, key: str) -> DataFrame:
        total = counts.groupBy(key).count().unionByName(more.groupBy(key).count()).groupBy(key)
        return checkpointed(total.agg(F.sum("count").alias("support")).where(F.col("support") >= min_support))

    spans = checkpointed(steps.groupBy("visit", "category_id").agg(F.min("at").alias("first"), F.max("at").alias("last")))
    entered = whole.select("path", F.explode(F.array_distinct("path")).alias("category_id"))
    common = enough(entered, spans, "category_id").select("category_id")
    found = entered.join(common, "category_id").select(
        F.array("category_id").alias("categories"), _rest_after("path", "category_id").alias("rest"))
    pairs = found.select("categories", F.explode(F.array_distinct("rest")).alias("category_id")).join(common, "category_id")
    counted = pairs.select(F.concat("categories", F.array("category_id")).alias("categories"))
    spans = spans.join(common, "category_id", "left_semi")

    def follows(a: str, b: str) -> Column:
        pair = F.struct(F.array(f"{a}.category_id", f"{b}.category_id").alias("categories"), F.col(f"{a}.first").alias("after"))
        return F.when(F.col(f"{a}.first") < F.col(f"{b}.last"), pair)

    pairs = pairs_within_groups(spans.select("visit", F.struct("category_id", "first", "last").alias("span")), "visit", "span", chunk)
    in_long = pairs.select("visit", F.inline(F.array_compact(F.array(follows("a", "b"), follows("b", "a"))))).unionByName(
        spans.where("first < last").select("visit", F.array("category_id", "category_id").alias("categories"),
                                           F.col("first").alias("after")))
    levels = []
    while True:
        in_long = checkpointed(in_long)
        frequent = enough(counted, in_long, "categories")
        levels.append(frequent)
        if frequent.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        last = F.element_at("categories", -1)
        start = F.expr("slice(categories, 1, size(categories) - 1)")
        heads = frequent.select("categories", F.expr("slice(categories, 2, size(categories) - 1)").alias("shared"))
        longer = checkpointed(heads.join(frequent.select(start.alias("shared"), last.alias("category_id")), "shared")
                              .groupBy("categories").agg(F.collect_list("category_id").alias("next")))
        found = _continued(found, checkpointed(frequent.groupBy(start.alias("categories")).agg(F.collect_list(last).alias("next"))))
        if len(levels) % GROWTH == 0:
            found = checkpointed(found.where("size(rest) > 0"))
        counted = _continued(found, longer)
        ends = (in_long.join(longer.select("categories"), "categories", "left_semi").withColumn("category_id", last)
                .join(steps, ["visit", "category_id"]).where("at > after")
                .groupBy("visit", "categories").agg(F.min("at").alias("after")))
        in_long = (ends.join(longer.select("categories", F.explode("next").alias("category_id")), "categories")
                   .join(spans.select("visit", "category_id", "last"), ["visit", "category_id"]).where("after < last")
                   .select("visit", F.concat("categories", F.array("category_id")).alias("categories"), "after"))
