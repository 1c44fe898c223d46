"""Frequent view paths equal a plain search through every visit's path."""

import math
import random
from collections import defaultdict
from pathlib import Path

import pytest

from conftest import data_dir, duck
from shoplens.operators.cleaning import CLEAN_EVENTS_CTE
from shoplens.operators.paths import frequent_view_paths
from shoplens.plans import analyses


def visit_paths(events):
    """Paths of (user, timestamp, behaviour, category) rows."""
    by_user, paths = defaultdict(list), []
    for user, *event in events:
        by_user[user].append(event)
    for rows in by_user.values():
        last = None
        for second, behavior, category in sorted(rows, key=lambda r: (r[0], r[2] or 0)):
            if last is None or second - last > 1800:
                paths.append([])
            last = second
            if behavior == "pv" and category is not None and paths[-1][-1:] != [category]:
                paths[-1].append(category)
    return [p for p in paths if p]


def shared_sequences(paths, min_support, head=()):
    """Grow ``head`` by each category that enough of ``paths``, what follows it in each visit, still hold."""
    found, rests = {}, defaultdict(list)
    for path in paths:
        for category in set(path):
            rests[category].append(path[path.index(category) + 1:])
    for category, rest in rests.items():
        if len(rest) >= min_support:
            sequence = (*head, category)
            found |= {sequence: len(rest)} | shared_sequences(rest, min_support, sequence)
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_paths_match_a_plain_search(spark, folder):
    d = data_dir(folder)
    paths = visit_paths(duck(d).sql(CLEAN_EVENTS_CTE + """SELECT user_id, "timestamp", behavior_type, category_id
        FROM events WHERE user_id IS NOT NULL""").fetchall())
    expected = shared_sequences(paths, max(2, math.ceil(len(paths) / 1000)))
    got = {tuple(r.categories): r.support for r in analyses.frequent_view_paths(spark, d).collect()}
    assert got == {s: n for s, n in expected.items() if len(s) > 1}


def test_paths_small(spark):
    # Made-up visits: 1 returns to where it began, 2 is one long visit over many slots, 3 has only a cart in between.
    rows = [(1, 0, "pv", 5), (1, 9, "pv", 5), (1, 10, "pv", 6), (1, 1801, "pv", 5), (2, 0, "pv", 5), (2, 1700, "pv", 5),
            (2, 3400, "pv", 6), (2, 5100, "pv", None), (2, 5100, "cart", 7), (2, 6800, "pv", 5), (2, 6800, "pv", 5),
            (3, 0, "pv", 5), (3, 1, "cart", 6), (3, 2, "pv", 5), (None, 0, "pv", 5), (None, 1, "pv", 6)]
    events = spark.createDataFrame([(u, 1_511_000_000 + t, b, c, None) for u, t, b, c in rows],
                                   "user_id long, timestamp long, behavior_type string, category_id long, date date")
    for chunk in (1, 2048):
        got = {tuple(r.categories): r.support for r in frequent_view_paths(events, min_support=2, chunk=chunk).collect()}
        assert got == {(5, 6): 2, (6, 5): 2, (5, 5): 2, (5, 6, 5): 2}
    assert frequent_view_paths(events.where("false")).count() == 0


def made_up_visits(spark, n, steps, categories):
    """Made-up views: ``n`` users with one visit each of up to ``steps`` random categories."""
    draw = random.Random(7)
    rows = [(user, 1_511_000_000 + 400 * t, "pv", draw.randrange(categories), None)
            for user in range(n) for t in range(draw.randint(1, steps))]
    return rows, spark.createDataFrame(rows, "user_id long, timestamp long, behavior_type string, category_id long, date date")


@pytest.mark.parametrize("long_visit", [0, 12])
def test_long_visits_count_like_others(spark, long_visit):
    rows, events = made_up_visits(spark, 40, 25, 2)
    expected = shared_sequences(visit_paths(r[:4] for r in rows), 18)
    got = {tuple(r.categories): r.support for r in frequent_view_paths(events, 18, long_visit=long_visit).collect()}
    assert got == {s: n for s, n in expected.items() if len(s) > 1} and max(map(len, got)) == 7


def test_sequences_that_few_visits_share_are_not_written(spark):
    def written():
        folder = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
        return sum(f.stat().st_size for f in folder.rglob("*.parquet"))

    _, events = made_up_visits(spark, 2000, 60, 300)
    before = written()
    # Each category is in some 200 visits, each pair in about 10, and there are 15 times more pairs than views.
    assert frequent_view_paths(events, min_support=100).isEmpty()
    assert 0 < written() - before < 1_000_000
