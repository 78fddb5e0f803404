"""Exact quantiles, filled gaps, bounded fits and price ranges on rows made up for the tests."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from fareflow.ml.models import bound_training_rows, hash_limit
from fareflow.operators.gaps import fill_from_group
from fareflow.plans.models import error_margins, request_price_ranges, score_requests_batch


def test_gaps_take_the_usual_value(spark):
    rows = [("x", "b", 2.0), ("x", "a", 9.0), ("x", None, 2.0), ("x", "b", None), ("x", "a", None),
            ("y", None, None), (None, None, 1.0), (None, "q", 1.0)]
    df = spark.createDataFrame(rows, "k string, s string, d double")
    filled = fill_from_group(df, "k", ["s", "d"])
    assert sorted(map(str, map(tuple, filled.collect()))) == sorted(map(str, [
        ("x", "b", 2.0, 0), ("x", "a", 9.0, 0), ("x", "a", 2.0, 1), ("x", "b", 2.0, 1), ("x", "a", 2.0, 1),
        ("y", None, None, 0), (None, None, 1.0, 0), (None, "q", 1.0, 0)]))
    assert fill_from_group(filled.drop("filled"), "k", ["s", "d"]).where("filled > 0").count() == 0


def test_rows_to_fit_on_are_bounded(spark):
    df = spark.range(20_000).select(F.col("id").cast("string").alias("row_id"),
                                    F.when(F.col("id") % 4 == 0, "test").otherwise("train").alias("split"))
    kept = dict(bound_training_rows(df, 1000).groupBy("split").count().collect())
    assert kept["test"] == 5000 and 850 < kept["train"] < 1150
    assert bound_training_rows(df, 15_000).count() == 20_000
    assert -2**63 < hash_limit(1000, 10**15) < hash_limit(10**14, 10**15) < 2**63


def test_ranges_hold_the_stated_share(spark, sf0001):
    rows = [([0.0, 0.0, float(c)], 100.0, 100.0 + e) for c in (1, 2) for e in range(-20 * c, 0, c)]
    margins = {r["class"]: r.margin for r in error_margins(
        spark.createDataFrame(rows, "features array<double>, label double, prediction double")).collect()}
    assert margins == {1.0: 19.0, 2.0: 38.0}
    ranges = {r.request_id: r for r in request_price_ranges(spark, sf0001).collect()}
    prices = {r.request_id: r for r in score_requests_batch(spark, sf0001).collect()}
    assert {i: r.predicted_price for i, r in ranges.items()} == {i: r.predicted_price for i, r in prices.items()}
    widths = {}
    for i, r in ranges.items():
        if r.low_price is not None:
            assert r.low_price <= r.predicted_price <= r.high_price
            widths.setdefault(prices[i].features[2], set()).add(round(r.high_price - r.low_price, 6))
    assert widths and all(len(w) == 1 for w in widths.values())
