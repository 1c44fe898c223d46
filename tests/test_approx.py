"""Approximate and sampled analyses stay within their stated error of the exact answers."""

import math

import pytest

from conftest import data_dir, duck
from shoplens.operators.cleaning import CLEAN_EVENTS_CTE
from shoplens.plans import analyses

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_daily_active_users(spark, folder):
    d = data_dir(folder)
    got = {r["date"]: (r["approx_dau"], r["total_actions"]) for r in analyses.approx_daily_active_users(spark, d).collect()}
    exact = duck(d).sql(CLEAN_EVENTS_CTE + "SELECT date, count(DISTINCT user_id), count(*) FROM events GROUP BY 1").fetchall()
    assert set(got) == {r[0] for r in exact}
    for date, dau, n in exact:
        approx_dau, total = got[date]
        assert total == n
        assert abs(approx_dau - dau) <= 0.05 * dau


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_dataset_profile(spark, folder):
    d = data_dir(folder)
    r = analyses.approx_dataset_profile(spark, d).collect()[0]
    e = duck(d).sql(CLEAN_EVENTS_CTE + """SELECT count(*), count(DISTINCT user_id), count(DISTINCT item_id),
        count(DISTINCT category_id), min(date), max(date) FROM events""").fetchall()[0]
    assert r["total_records"] == e[0] and r["first_date"] == e[4] and r["last_date"] == e[5]
    for got, exact in zip((r["users"], r["items"], r["categories"]), e[1:4]):
        assert abs(got - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_item_sales_quantiles(spark, folder):
    d = data_dir(folder)
    rows = analyses.approx_item_sales_quantiles(spark, d).collect()
    sales = sorted(x[0] for x in duck(d).sql(
        CLEAN_EVENTS_CTE + "SELECT count(*) FROM buys WHERE item_id IS NOT NULL GROUP BY item_id").fetchall())
    n = len(sales)
    assert [r["quantile"] for r in rows] == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        positions = [i + 1 for i, v in enumerate(sales) if v == r["sales"]]
        assert any(abs(p - r["quantile"] * n) <= 0.01 * n + 1 for p in positions), r


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_category_penetration(spark, folder):
    d = data_dir(folder)
    got = {r["category_id"]: r for r in analyses.approx_category_penetration(spark, d).collect()}
    con = duck(d)
    total = con.sql(CLEAN_EVENTS_CTE + "SELECT count(DISTINCT user_id) FROM buys").fetchall()[0][0]
    exact = con.sql(CLEAN_EVENTS_CTE + "SELECT category_id, count(DISTINCT user_id), count(*) FROM buys GROUP BY 1").fetchall()
    assert set(got) == {e[0] for e in exact}
    for cat, buyers, n in exact:
        r = got[cat]
        assert r["buy_times"] == n
        assert abs(r["approx_buyers"] - buyers) <= 0.05 * buyers
        ratio = buyers / total * 100
        assert abs(r["penetration"] - ratio) <= 0.10 * ratio


@pytest.mark.parametrize("folder", FOLDERS)
def test_sampled_behavior_share(spark, folder):
    d = data_dir(folder)
    rows = analyses.sampled_behavior_share(spark, d).collect()
    exact = dict(duck(d).sql(CLEAN_EVENTS_CTE + "SELECT behavior_type, count(*) FROM events GROUP BY 1").fetchall())
    n = sum(exact.values())
    assert sum(r["sampled"] for r in rows) > 0
    for r in rows:
        p = exact[r["behavior_type"]] / n
        assert abs(r["est_pct"] - 100 * p) <= 400 * math.sqrt(p * (1 - p) / (0.1 * n)) + 0.01


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitter_items(spark, folder):
    d = data_dir(folder)
    got = {r["item_id"]: r["approx_events"] for r in analyses.heavy_hitter_items(spark, d).collect()}
    counts = dict(duck(d).sql(CLEAN_EVENTS_CTE + "SELECT item_id, count(*) FROM events WHERE item_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    must = {i for i, c in counts.items() if c >= 0.01 * n}
    assert must <= set(got)
    for item, est in got.items():
        assert counts[item] >= 0.009 * n
        assert abs(est - counts[item]) <= 0.001 * n
