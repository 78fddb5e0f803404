"""Price periods, prices at a moment, and tables kept by a stream, against brute force on
rows made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from fareflow.operators.periods import value_at, value_periods
from fareflow.streaming.change_table import ChangeTable

START = dt.datetime(2024, 2, 1)


def made_up_points(spark, seed=3):
    rng = random.Random(seed)
    points = {(k, START + dt.timedelta(minutes=rng.randrange(900))): rng.randrange(3) for k in "aab" for _ in range(150)}
    points[("c", START)] = 1
    return points, spark.createDataFrame([(*k, v) for k, v in points.items()], "k string, at timestamp, v int")


def test_periods_match_brute_force(spark):
    points, df = made_up_points(spark)
    expected = []
    for key in "abc":
        rows = sorted((at, v) for (k, at), v in points.items() if k == key)
        starts = [r for i, r in enumerate(rows) if not i or rows[i - 1][1] != r[1]]
        expected += [(key, v, at, end) for (at, v), end in zip(starts, [at for at, _ in starts[1:]] + [None])]
    for span in (60, 3600, 10_000, 10**7):
        got = [tuple(r) for r in value_periods(df, ["k"], "v", span).collect()]
        assert sorted(got, key=lambda r: (r[0], r[2])) == expected
    assert value_periods(df.limit(0), ["k"], "v").count() == 0


def test_value_at_matches_brute_force(spark):
    points, df = made_up_points(spark)
    rng = random.Random(4)
    asked = {(k, START + dt.timedelta(minutes=rng.randrange(-60, 2000))) for k in "abcd" for _ in range(100)}
    expected = set()
    for key, at in asked:
        earlier = [(a, v) for (k, a), v in points.items() if k == key and a <= at]
        if earlier:
            expected.add((key, at, max(earlier)[1]))
    for span in (600, 3600, 10**7):
        got = value_at(spark.createDataFrame(list(asked), "k string, at timestamp"), df, ["k"], "v", span).collect()
        assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_table_stays_near_its_number_of_keys(spark, tmp_path):
    table = ChangeTable(str(tmp_path / "t"), "k bigint, v bigint", lambda df: df.groupBy("k").agg(F.max("v").alias("v")))
    assert table.read(spark).count() == 0
    for batch in range(8):
        rows = spark.range(500).select(F.col("id").alias("k"), (F.col("id") + batch).alias("v"))
        for _ in range(2 if batch == 5 else 1):  # one batch is retried
            table.add(rows, batch)
        snapshot, changes = table._parts(spark)
        assert sum(spark.read.parquet(p).count() for p in snapshot + changes) <= 1500
        got = table.read(spark).agg(F.count("*"), F.min(F.col("v") - F.col("k")), F.max(F.col("v") - F.col("k"))).first()
        assert tuple(got) == (500, batch, batch)
