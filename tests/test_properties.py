"""Generated logs with odd rows: operators equal plain-Python statements of their definitions."""

import math
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplens.constants import LOG_END, LOG_START
from shoplens.operators import audience, cleaning, products, purchases, sequences

# Made-up rows: small id ranges so that users, items and timestamps collide often.
ids = st.one_of(st.none(), st.integers(1, 6))
behaviors = st.sampled_from(["pv", "cart", "fav", "buy", "PV", " buy", "click", "", None])
stamps = st.one_of(st.none(), st.integers(LOG_START - 5, LOG_START + 4000), st.integers(LOG_END - 4000, LOG_END + 5))
rows = st.lists(st.tuples(ids, ids, ids, behaviors, stamps), max_size=40)

SCHEMA = "user_id bigint, item_id bigint, category_id bigint, behavior_type string, timestamp bigint"
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def clean(data):
    return [r for r in data if r[4] is not None and LOG_START <= r[4] <= LOG_END and r[3] in ("pv", "cart", "fav", "buy")]


def local_date_number(ts):
    return (ts + 8 * 3600) // 86400


@given(rows)
@SETTINGS
def test_profile_and_funnel(spark, data):
    ev = cleaning.clean_events(spark.createDataFrame(data, SCHEMA))
    kept = clean(data)
    p = audience.dataset_profile(ev).first()
    assert p["total_records"] == len(kept)
    assert p["users"] == len({r[0] for r in kept})
    assert p["items"] == len({r[1] for r in kept})
    days = [local_date_number(r[4]) for r in kept]
    assert (p["first_date"].toordinal() - 719163 if p["first_date"] else None) == (min(days) if days else None)
    funnel = {r["behavior_type"]: r["users"] for r in audience.conversion_funnel(ev).collect()}
    for b in ("pv", "cart", "fav", "buy"):
        assert funnel[b] == len({r[0] for r in kept if r[3] == b})


@given(rows)
@SETTINGS
def test_sales_figures(spark, data):
    ev = cleaning.clean_events(spark.createDataFrame(data, SCHEMA))
    buys = [r for r in clean(data) if r[3] == "buy"]
    sales = sorted(Counter(r[1] for r in buys).values(), reverse=True)
    head = math.floor(len(sales) * 0.2)
    lt = products.long_tail_share(ev).first()
    assert (lt["total_items"], lt["head_items"], lt["head_sales"], lt["total_sales"]) == (
        len(sales), head, sum(sales[:head]), len(buys))
    freq = {r["buy_times"]: r["user_count"] for r in purchases.purchase_frequency(ev).collect()}
    assert freq == dict(Counter(Counter(r[0] for r in buys).values()))
    known = sorted(Counter(r[1] for r in buys if r[1] is not None).values())
    g = products.item_sales_gini(ev).first()
    n, t = len(known), sum(known)
    expected = sum((2 * i - n - 1) * x for i, x in enumerate(known, start=1)) / (n * t) if n else None
    assert g["items"] == n and g["total_sales"] == t
    assert (g["gini"] is None) == (expected is None)
    if expected is not None:
        assert math.isclose(g["gini"], expected, abs_tol=1e-12)


@given(rows)
@SETTINGS
def test_sessions(spark, data):
    ev = cleaning.clean_events(spark.createDataFrame(data, SCHEMA))
    per_user = defaultdict(list)
    for r in clean(data):
        if r[0] is not None:
            per_user[r[0]].append(r)
    expected = set()
    for user, evs in per_user.items():
        evs.sort(key=lambda r: r[4])
        current = [evs[0]]
        for r in evs[1:]:
            if r[4] - current[-1][4] > 1800:
                expected.add(summary(user, current))
                current = []
            current.append(r)
        expected.add(summary(user, current))
    got = {tuple(r) for r in sequences.user_sessions(ev).collect()}
    assert got == expected


def summary(user, evs):
    return (user, evs[0][4], evs[-1][4], len(evs), len({r[1] for r in evs if r[1] is not None}),
            sum(1 for r in evs if r[3] == "buy"))


@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 5)), st.integers(0, 40 * 86400)), max_size=40),
       st.sampled_from([1, 3, 7, 30]))
@SETTINGS
def test_trailing_active_users(spark, data, window):
    from shoplens.operators.retention import trailing_active_users
    raw = [(u, 1, 1, "pv", LOG_START + t) for u, t in data]
    ev = cleaning.clean_events(spark.createDataFrame(raw, SCHEMA))
    got = {r["date"].toordinal() - 719163: (r["dau"], r["w"]) for r in trailing_active_users(ev, window, "w").collect()}
    days = defaultdict(set)
    for u, t in data:
        if u is not None:
            days[local_date_number(LOG_START + t)].add(u)
    expected = {d: (len(us), len(set().union(*(days.get(x, set()) for x in range(d - window + 1, d + 1)))))
                for d, us in days.items()}
    assert got == expected
