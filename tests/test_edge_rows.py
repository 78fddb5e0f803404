"""Edge rows built here, for rules that the generated tables rarely exercise."""

import datetime as dt

from fareflow.operators import analytics, profiling
from fareflow.sources import events

T = dt.datetime


def test_landing_events(spark):
    # Storage notifications made up for the test.
    rows = [
        ("e1", T(2024, 2, 1, 10), "ObjectCreated:Put", "b", "landing/flights/dt%3D2024-02-01/part+1.parquet"),
        ("e1", T(2024, 2, 1, 10), "ObjectCreated:Put", "b", "landing/flights/dt%3D2024-02-01/part+1.parquet"),
        ("e2", T(2024, 2, 1, 11), "ObjectCreated:Put", "b", "landing/flights/dt%3D2024-02-01/gone.parquet"),
        ("e3", T(2024, 2, 1, 12), "ObjectRemoved:Delete", "b", "landing/flights/dt%3D2024-02-01/gone.parquet"),
        ("e4", T(2024, 2, 1, 9), "ObjectRemoved:Delete", "b", "landing/flights/dt%3D2024-02-01/back.parquet"),
        ("e5", T(2024, 2, 1, 13), "ObjectCreated:Put", "b", "landing/flights/dt%3D2024-02-01/back.parquet"),
        ("e6", T(2024, 2, 1, 13), "ObjectCreated:Put", "b", "landing/flights/_spark_metadata/4"),
        ("e7", T(2024, 2, 1, 13), "ObjectCreated:Put", "b", "landing/flights/.part-2.parquet.crc"),
        ("e8", T(2024, 2, 1, 13), "ObjectCreated:Put", "b", "landing/flights/_tmp/x.parquet"),
        ("e9", T(2024, 2, 1, 13), "ObjectCreated:Put", "b", "landing/flights/bad%ZZ.parquet"),
    ]
    df = spark.createDataFrame(rows, "event_id string, event_time timestamp, event_name string, bucket string, "
                                     "object_key string")
    out = {r.path: (r.created_at, r.notifications) for r in events.landing_event_files(df).collect()}
    assert out == {
        "landing/flights/dt=2024-02-01/part 1.parquet": (T(2024, 2, 1, 10), 2),
        "landing/flights/dt=2024-02-01/back.parquet": (T(2024, 2, 1, 13), 2),
    }


def _warehouse_rows(spark, rows):
    return spark.createDataFrame(
        rows, "departure_location string, arrival_location string, jrndatetime timestamp_ntz, price int, "
              "flight_route string")


def test_cheapest_fare_ties(spark):
    # Fares made up for the test.
    day = T(2023, 2, 1, 8)
    df = _warehouse_rows(spark, [
        ("Delhi", "Mumbai", day, 5000, None),
        ("Delhi", "Mumbai", day, 5000, "ZZ-2"),
        ("Delhi", "Mumbai", day, 5000, "AB-9"),
        ("Delhi", "Mumbai", day.replace(hour=20), 7000, "AA-1"),
        ("Delhi", "Chennai", day, 3000, None),
        ("Delhi", None, day, 1000, "XX-1"),
    ])
    out = {(r.departure_location, r.arrival_location): r for r in analytics.cheapest_fare_per_route_day(df).collect()}
    dm = out[("Delhi", "Mumbai")]
    assert (dm.min_price, dm.flight_route, dm.cheapest_rows, dm.rows) == (5000, "AB-9", 3, 4)
    dc = out[("Delhi", "Chennai")]
    assert (dc.min_price, dc.flight_route, dc.cheapest_rows, dc.rows) == (3000, None, 1, 1)
    assert len(out) == 2


def test_preview_breaks_ties(spark):
    # Fares made up for the test.
    df = _warehouse_rows(spark, [
        ("A", "B", T(2023, 2, 2), 9000, "B-1"), ("A", "B", None, 9000, "A-1"), ("A", "B", T(2023, 2, 1), 9000, None),
        ("A", "B", T(2023, 2, 1), 9000, "C-1"), ("A", "B", T(2023, 2, 1), 100, "D-1"), ("A", "B", T(2023, 2, 1), 9500, "E")])
    got = [(r.price, r.flight_route) for r in analytics.preview(
        df, [("price", False), ("jrndatetime", True), ("flight_route", True)], 5).collect()]
    assert got == [(9500, "E"), (9000, "C-1"), (9000, None), (9000, "B-1"), (9000, "A-1")]


def test_describe_text_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), ("c",)], "s string")
    r = profiling.describe_text(df, ["s"]).first()
    assert (r["count"], r["unique"], r.top, r.freq) == (5, 3, "a", 2)


def test_box_stats_whiskers(spark):
    prices = [1, 2, 3, 4, 5, 6, 7, 8, 100]
    df = spark.createDataFrame([("g", p) for p in prices], "g string, price int")
    r = analytics.box_stats(df, "g").first()
    assert (r.q1, r.median, r.q3) == (3.0, 5.0, 7.0)
    assert (r.whisker_low, r.whisker_high, r.outliers, r.rows) == (1, 8, 1, 9)


def test_histogram_single_value(spark):
    df = spark.createDataFrame([(5,), (5,)], "price int")
    rows = analytics.histogram(df, "price").collect()
    assert [(r.bin, r.bin_low, r.bin_high, r.rows) for r in rows] == [(1, 4.5, 5.5, 2)]


def test_density_integrates_to_one(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 2, 3, 7, 8, 20]], "price double")
    rows = analytics.kernel_density(df, "price").orderBy("point").collect()
    step = rows[1].x - rows[0].x
    assert abs(sum(r.density for r in rows) * step - 1) < 0.01
    assert len(rows) == 200


def test_category_code_density_matches_single_column_density(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    # Category labels made up for the test.
    df = spark.createDataFrame([(s, c) for s, c in zip(["x", "y", "y", "z", "z", "z", None] * 3, "abcabca" * 3)],
                               "stops string, company string")
    got = {(r.column_name, r.point): (r.x, r.density) for r in analytics.category_code_density(df, ["stops", "company"]).collect()}
    for c in ("stops", "company"):
        counts = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("w"))
        coded = counts.select((F.dense_rank().over(Window.orderBy(c)) - 1).alias("v"), "w")
        for r in analytics.weighted_kernel_density(coded, "v", "w").collect():
            x, d = got[(c, r.point)]
            assert abs(x - r.x) < 1e-9 and abs(d - r.density) < 1e-12
