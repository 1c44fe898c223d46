"""Frequent itemsets equal a brute-force enumeration over the same baskets."""

import math
from itertools import combinations

import pytest

from conftest import data_dir, duck
from shoplens.operators.cleaning import CLEAN_EVENTS_CTE
from shoplens.plans import analyses


def brute_force(baskets, min_support):
    found, size = {}, 1
    candidates = {frozenset([i]) for b in baskets for i in b}
    while candidates:
        level = {}
        for c in candidates:
            s = sum(1 for b in baskets if c <= b)
            if s >= min_support:
                level[c] = s
        found.update(level)
        size += 1
        keys = list(level)
        candidates = {a | b for a, b in combinations(keys, 2) if len(a | b) == size}
    return {tuple(sorted(k)): v for k, v in found.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frequent_itemsets_match_brute_force(spark, folder):
    d = data_dir(folder)
    rows = duck(d).sql(CLEAN_EVENTS_CTE + """SELECT user_id, list(DISTINCT item_id) FROM buys
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY 1""").fetchall()
    baskets = [frozenset(items) for _, items in rows]
    min_support = max(2, math.ceil(0.001 * len(baskets)))
    expected = brute_force(baskets, min_support)
    got = {tuple(r["items"]): (r["size"], r["support"]) for r in analyses.frequent_itemsets(spark, d).collect()}
    assert {k: v for k, (_, v) in got.items()} == expected
    assert all(size == len(k) for k, (size, _) in got.items())
