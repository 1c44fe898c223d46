"""Behaviour models: stable segments, honest propensity scores and sensible recommendations."""

import datetime
import math

import numpy as np
import pandas as pd
import pytest

from conftest import data_dir, duck
from shoplens.operators.cleaning import CLEAN_EVENTS_CTE
from shoplens.plans import analyses


def auc(labels, scores):
    df = pd.DataFrame({"y": labels, "s": scores})
    df["r"] = df["s"].rank(method="average")
    pos, neg = (df["y"] == 1).sum(), (df["y"] == 0).sum()
    return (df.loc[df["y"] == 1, "r"].sum() - pos * (pos + 1) / 2) / (pos * neg)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_repurchase_propensity_labels_and_auc(spark, folder):
    d = data_dir(folder)
    got = analyses.repurchase_propensity(spark, d).toPandas()
    expected = duck(d).sql(CLEAN_EVENTS_CTE + """, k AS (SELECT * FROM events WHERE user_id IS NOT NULL),
        c AS (SELECT max(date) - 6 AS cutoff FROM k)
        SELECT user_id, max(CASE WHEN behavior_type = 'buy' AND date >= cutoff THEN 1 ELSE 0 END) AS label
        FROM k, c GROUP BY user_id, cutoff
        HAVING count(*) FILTER (WHERE behavior_type = 'buy' AND date < cutoff) > 0""").df()
    merged = got.merge(expected, on="user_id", suffixes=("", "_x"), how="outer")
    assert len(merged) == len(got) == len(expected)
    assert (merged["label"] == merged["label_x"]).all()
    assert got["score"].between(0, 1).all()
    pos = (got["label"] == 1).sum()
    if pos >= 200 and len(got) - pos >= 200:
        assert auc(got["label"], got["score"]) >= 0.6
