"""Analyses agree with each other where their definitions overlap, and ignore partitioning."""

import pytest

from conftest import data_dir
from shoplens.operators import audience, products, purchases, sequences
from shoplens.plans import analyses


@pytest.fixture(scope="module")
def events(spark):
    return analyses.cleaned(spark, data_dir("sf0.01")).cache()


def test_action_totals_agree(events):
    total = audience.dataset_profile(events).first()["total_records"]
    assert sum(r["cnt"] for r in audience.behavior_distribution(events).collect()) == total
    assert sum(r["total_actions"] for r in audience.daily_active_users(events).collect()) == total
    assert sum(r["total_actions"] for r in purchases.hourly_pattern(events).collect()) == total
    assert sum(r["total"] for r in purchases.daily_conversion(events).collect()) == total
    assert sum(r["actions"] for r in purchases.weekday_hour_heatmap(events).collect()) == total


def test_purchase_totals_agree(events):
    buys = products.long_tail_share(events).first()["total_sales"]
    assert sum(r["buy_count"] for r in purchases.hourly_pattern(events).collect()) == buys
    assert sum(r["buy"] for r in purchases.daily_conversion(events).collect()) == buys
    freq = purchases.purchase_frequency(events).collect()
    assert sum(r["buy_times"] * r["user_count"] for r in freq) == buys
    split = purchases.repeat_buyer_split(events).first()
    assert split["total_buyers"] == sum(r["user_count"] for r in freq)
    funnel = {r["behavior_type"]: r["users"] for r in audience.conversion_funnel(events).collect()}
    assert funnel["buy"] == split["total_buyers"]


def test_cumulative_curve_ends_at_100(events):
    top = max(r["cum_pct"] for r in products.cumulative_sales_curve(events).collect())
    assert abs(top - 100.0) < 1e-9


def test_results_ignore_partitioning(events):
    shuffled = events.repartition(7, "user_id")
    for op in (products.top_products, purchases.top_categories_by_hour, products.long_tail_share,
               audience.conversion_funnel, purchases.purchase_frequency):
        assert op(events).collect() == op(shuffled).collect(), op.__name__


def test_large_visits_are_paired_in_parts(events):
    whole, parts = (sorted(map(tuple, sequences.bought_after_viewing(events, chunk=n).collect())) for n in (1 << 30, 3))
    assert whole and whole == parts
