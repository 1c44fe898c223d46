"""A hand-checked 24-line delivered file run through parsing, cleaning and the core analyses.

The lines are made up for the test. Rows 1 and 18 sit exactly on the log's bounds, rows 4 and
5 are a double-logged purchase, rows 11 and 12 straddle local midnight, rows 16 and 17 have a
NULL user and an unparsable item, rows 19 and 20 lie one second outside the bounds, and rows
21 to 24 have a wrong case, a NULL behaviour, a NULL timestamp and a stray header.
"""

import datetime as dt

import pytest

from shoplens.operators import audience, cleaning, products, purchases, quality
from shoplens.sources.delivered import parse_event_lines

GOLDEN = """1,101,10,pv,1509465600
1,101,10,pv,1511575200
1,101,10,cart,1511575260
1,101,10,buy,1511575320
1,101,10,buy,1511575320
1,102,10,buy,1511661600
2,101,10,pv,1511575200
2,102,10,fav,1511611200
2,101,10,buy,1511611260
3,103,20,buy,1511575400
3,103,20,pv,1511625599
3,103,20,cart,1511625600
4,104,20,buy,1511748000
4,105,30,buy,1511748060
5,102,10,pv,1511661600
,106,30,pv,1511661660
5,abc,30,pv,1511661720
6,101,10,pv,1514764800
7,101,10,pv,1509465599
7,101,10,buy,1514764801
7,101,10,PV,1511575200
7,101,10,,1511575200
7,101,10,buy,
user_id,item_id,category_id,behavior_type,timestamp"""

# The shop's Chinese weekday labels, Monday first.
ZH_LABELS = ["周一", "周二", "周三", "周四", "周五", "周六", "周日"]


@pytest.fixture(scope="module")
def events(spark):
    lines = spark.createDataFrame([("golden.csv", i + 1, line) for i, line in enumerate(GOLDEN.split("\n"))],
                                  "file_name string, line_no bigint, line string")
    return cleaning.clean_events(parse_event_lines(lines)).cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([("zh", i + 1, lab) for i, lab in enumerate(ZH_LABELS)],
                                 "lang string, weekday_num int, label string")


def tuples(df):
    return [tuple(r) for r in df.collect()]


def rounded(rows, places=4):
    return [tuple(round(v, places) if isinstance(v, float) else v for v in r) for r in rows]


D = dt.date


def test_profile(events):
    assert tuples(audience.dataset_profile(events)) == [(18, 7, 7, 3, D(2017, 11, 1), D(2018, 1, 1))]


def test_traffic_and_distribution(events):
    assert rounded(tuples(audience.traffic_overview(events))) == [(8, 7, 1.1429)]
    assert tuples(audience.behavior_distribution(events)) == [
        ("pv", 8, 44.44), ("buy", 7, 38.89), ("cart", 2, 11.11), ("fav", 1, 5.56)]


def test_funnel(events):
    rows = tuples(audience.conversion_funnel(events))
    assert [(r[1], r[2]) for r in rows] == [("pv", 6), ("cart", 2), ("fav", 1), ("buy", 4)]
    assert rows[3][4] == 400.0 and rows[0][4] is None


def test_daily_active(events):
    assert tuples(audience.daily_active_users(events)) == [
        (D(2017, 11, 1), 1, 1, 1), (D(2017, 11, 25), 3, 9, 3), (D(2017, 11, 26), 3, 5, 3),
        (D(2017, 11, 27), 1, 2, 2), (D(2018, 1, 1), 1, 1, 1)]


def test_products(events):
    assert tuples(products.top_products(events)) == [(101, 3), (102, 1), (103, 1), (104, 1), (105, 1)]
    assert tuples(products.category_penetration(events)) == [(10, 2, 4, 50.0), (20, 2, 2, 50.0), (30, 1, 1, 25.0)]
    assert tuples(products.repurchase_rate(events)) == []
    assert tuples(products.repurchase_rate(events, min_buyers=1)) == [
        (101, 2, 1, 3, 50.0), (102, 1, 0, 1, 0.0), (103, 1, 0, 1, 0.0), (104, 1, 0, 1, 0.0), (105, 1, 0, 1, 0.0)]
    assert rounded(tuples(products.long_tail_share(events))) == [(5, 1, 3, 7, 42.8571)]
    curve = dict((r[0], round(r[2], 4)) for r in tuples(products.cumulative_sales_curve(events)))
    assert curve == {101: 42.8571, 102: 100.0, 103: 100.0, 104: 100.0, 105: 100.0}


def test_purchase_patterns(events, labels):
    assert tuples(purchases.hourly_pattern(events)) == [
        (0, 2, 0, 0.0), (8, 1, 0, 0.0), (10, 12, 6, 50.0), (20, 2, 1, 50.0), (23, 1, 0, 0.0)]
    assert rounded(tuples(purchases.daily_conversion(events))) == [
        (D(2017, 11, 1), 1, 1, 0, 0.0), (D(2017, 11, 25), 9, 3, 4, 133.3333), (D(2017, 11, 26), 5, 3, 1, 33.3333),
        (D(2017, 11, 27), 2, 0, 2, None), (D(2018, 1, 1), 1, 1, 0, 0.0)]
    assert tuples(purchases.weekday_purchases(events, labels)) == [("周六", 4), ("周一", 2), ("周日", 1)]
    assert tuples(purchases.purchase_frequency(events)) == [(1, 2, 50.0), (2, 1, 25.0), (3, 1, 25.0)]
    assert tuples(purchases.repeat_buyer_split(events)) == [(4, 2, 50.0, 2, 50.0)]
    assert tuples(purchases.top_categories_by_hour(events)) == [(10, 10, 3, 1), (10, 20, 2, 2), (10, 30, 1, 3),
                                                               (20, 10, 1, 1)]


def test_empty_input(spark):
    empty = cleaning.clean_events(spark.createDataFrame(
        [], "user_id bigint, item_id bigint, category_id bigint, behavior_type string, timestamp bigint"))
    assert tuples(audience.dataset_profile(empty)) == [(0, 0, 0, 0, None, None)]
    assert tuples(audience.traffic_overview(empty)) == [(0, 0, 0.0)]
    assert [(r[1], r[2], r[3]) for r in tuples(audience.conversion_funnel(empty))] == [
        ("pv", 0, None), ("cart", 0, None), ("fav", 0, None), ("buy", 0, None)]
    assert tuples(products.long_tail_share(empty)) == [(0, 0, 0, 0, None)]
    assert tuples(purchases.repeat_buyer_split(empty)) == [(0, 0, None, 0, None)]
    assert tuples(audience.daily_active_users(empty)) == []


def test_large_logs_are_grouped_in_more_tasks(spark):
    # Made-up log: 1,000 events, of which every tenth is logged twice.
    events = spark.range(1100).selectExpr("id % 1000 as user_id").selectExpr(
        "user_id", "user_id % 90 as item_id", "user_id % 9 as category_id", "if(user_id % 5 = 0, 'buy', 'pv') as behavior_type",
        "1510000000 + user_id as timestamp")
    assert quality.event_tasks(spark, 0) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert quality.event_tasks(spark, 100 * quality.TASK_BYTES) == 100
    for tasks in (None, 50):
        repeated = quality.duplicate_event_rows(events, tasks)
        assert repeated.count() == 100 and repeated.where("copies != 2").isEmpty()
        assert dict(quality.event_quality_summary(events, tasks=tasks).collect())["repeated_row"] == 100
    assert quality.event_copies(events, 50).rdd.getNumPartitions() == 50
