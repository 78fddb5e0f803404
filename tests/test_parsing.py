"""Edge cases of the raw-field parsers, on small rows built here (odd rows included)."""

import datetime as dt

from pyspark.sql import functions as F

from fareflow.functions import parsing as P
from fareflow.operators import cleaning
from fareflow.schemas import RAW_FIELDS


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    return [r[0] for r in df.select(expr(F.col("c"))).collect()]


def test_parse_price(spark):
    got = one_column(spark, ["6,266", "1,05,000", "950", "n/a", None, "₹ 6,266", "12.7", "", "99999999999"],
                     P.parse_price)
    assert got == [6266, 105000, 950, None, None, None, None, None, None]


def test_newline_parts(spark):
    df = spark.createDataFrame([("Indigo \nFL-101",), ("\tVistara \nVT-1\nECONOMY\nfree text",), (None,)], "c string")
    rows = df.select(P.strip_whitespace(P.newline_part("c", 1)), P.newline_part("c", 2),
                     P.newline_part("c", 3)).collect()
    assert [tuple(r) for r in rows] == [("Indigo", "FL-101", None), ("Vistara", "VT-1", "ECONOMY"),
                                       (None, None, None)]


def test_remove_control_chars(spark):
    assert one_column(spark, ["1-stop\n\tVia Delhi", "non-stop"], P.remove_control_chars) == \
        ["1-stopVia Delhi", "non-stop"]


def test_duration_hours_needs_both_parts(spark):
    got = one_column(spark, ["02h 05m", "2h 5m", "100h 00m", "45m", "03h", "--", None], P.duration_hours)
    assert got == [2.08, 2.08, 100.0, None, None, None, None]


def test_duration_minutes(spark):
    assert one_column(spark, ["26h 05m", "3h", "0h 0m"], P.duration_minutes) == [1565, None, 0]


def test_lenient_hours_of_requests(spark):
    got = one_column(spark, ["3h", "45m", "90", None, "2h 5m", "125m"], lambda c: P.duration_hours_lenient(c, None))
    assert got[:4] == [3.0, 0.75, 0.0, None]
    assert abs(got[4] - (2 + 5 / 60)) < 1e-12 and abs(got[5] - 125 / 60) < 1e-12


def test_warehouse_and_modelling_dates(spark):
    texts = ["16-01-2023", "16/01/2023", "01-16-2023", "2023-01-16", "02-01-2023", "03-02-2023",
             "10-06-2023", "31-02-2023", "soon", "15-01-2023", "19-03-2023", "20-03-2023", "", None]
    wh = one_column(spark, texts, P.reorder_date_parts)
    mo = one_column(spark, texts, P.parse_date_in_window)
    d = dt.date
    assert wh[:4] == [d(2023, 1, 16)] * 4 and mo[:4] == [d(2023, 1, 16)] * 4
    assert (wh[4], mo[4]) == (d(2023, 1, 2), d(2023, 2, 1))
    assert (wh[5], mo[5]) == (d(2023, 2, 3), d(2023, 2, 3))
    assert (wh[6], mo[6]) == (d(2023, 10, 6), None)
    assert wh[7] is None and mo[7] is None and wh[8] is None and mo[8] is None
    assert mo[9:12] == [None, d(2023, 3, 19), None]
    assert wh[12:] == [None, None] and mo[12:] == [None, None]


def test_departure_and_arrival(spark):
    df = spark.createDataFrame([
        (dt.date(2023, 2, 5), "07:00", None, "08:00"),
        (dt.date(2023, 2, 5), None, None, "01:10"),
        (dt.date(2023, 2, 5), "23:30", None, "01:10"),
        (dt.date(2023, 2, 5), "10:00", None, "10:00"),
        (dt.date(2023, 2, 5), "10:00", 60, "15:00"),
        (dt.date(2023, 2, 5), "25:00", None, "xx"),
    ], "d date, dep string, minutes int, arr string")
    dep = P.departure_timestamp(F.col("d"), F.col("dep"), midnight_fallback=True)
    rows = df.select(P.departure_timestamp(F.col("d"), F.col("dep")).alias("strict"), dep.alias("dep"),
                     P.arrival_with_rollover(dep, F.col("minutes"), F.col("arr")).alias("arr")).collect()
    t = dt.datetime
    assert rows[0]["strict"] == t(2023, 2, 5, 7, 0)
    assert rows[1]["strict"] is None and rows[1]["dep"] == t(2023, 2, 5, 0, 0)
    assert rows[2]["arr"] == t(2023, 2, 6, 1, 10)
    assert rows[3]["arr"] == t(2023, 2, 5, 10, 0)
    assert rows[4]["arr"] == t(2023, 2, 5, 11, 0)
    assert rows[5]["strict"] is None and rows[5]["arr"] is None


def test_day_parts_and_hours(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 2, h, m),) for h, m in [(5, 59), (6, 0), (12, 0), (18, 0)]],
                               "ts timestamp_ntz")
    rows = df.select(P.day_part(F.col("ts")), P.day_part(F.col("ts"), P.MODEL_DAY_PARTS),
                     P.hour_label(F.col("ts"))).collect()
    assert [r[0] for r in rows] == ["Night", "Morning", "Afternoon", "Evening"]
    assert [r[1] for r in rows] == ["Early Morning", "Morning", "Mid Day", "Night"]
    assert [r[2] for r in rows] == ["05", "06", "12", "18"]


def test_stops_to_number(spark):
    assert one_column(spark, ["non-stop", "1-stop", "2+-stop", "Missing", "1-stopVia Delhi", None],
                      P.stops_to_number) == [0, 1, 2, None, None, None]


def test_record_id_is_unambiguous(spark):
    df = spark.createDataFrame([("a", "b|c"), ("a|b", "c"), (None, "x"), ("", "x")], "p string, q string")
    ids = [r[0] for r in df.select(P.record_id("p", "q")).collect()]
    assert len(set(ids)) == 4


# Fare records below are made up for the tests.
def raw_row(journey, price="6,266", dep="15:50\nAhmedabad", arr="21:55\nHyderabad", duration="06h 05m",
            stops="1-stop", company="AllianceAir \nFL-189\nECONOMY"):
    return ("15/01/2023", journey, company, dep, arr, duration, stops, price)


def test_warehouse_merges_spellings_modelling_keeps_them(spark):
    raw = spark.createDataFrame([raw_row("16-01-2023"), raw_row("2023-01-16")], ", ".join(f"{c} string" for c in RAW_FIELDS))
    assert cleaning.clean_for_warehouse(raw).count() == 1
    assert cleaning.modelling_rows(raw).count() == 2


def test_warehouse_row(spark):
    raw = spark.createDataFrame([raw_row("01-03-2023"), raw_row("01-03-2023", price="n/a")],
                                ", ".join(f"{c} string" for c in RAW_FIELDS))
    rows = cleaning.clean_for_warehouse(raw).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.duration, r.price, r.company, r.flight_route, r.ticket_class) == (6.08, 6266, "AllianceAir", "FL-189", "ECONOMY")
    assert r.jrndatetime == dt.datetime(2023, 3, 1, 15, 50) and r.arvdatetime == dt.datetime(2023, 3, 1, 21, 55)
    assert r.daystilljourn == 45 and r.date_of_booking == dt.date(2023, 1, 15)


def test_rare_labels_collapse_strictly_below_share(spark):
    labels = ["a"] * 991 + ["rare4"] * 4 + ["five"] * 5
    df = spark.createDataFrame([(x,) for x in labels], "s string")
    out = {r[0]: r[1] for r in cleaning.collapse_rare(df, "s", 0.005, "1-stop").groupBy("s").count().collect()}
    assert out == {"a": 991, "1-stop": 4, "five": 5}


def test_modelling_backfills_duration_from_arrival_clock(spark):
    raw = spark.createDataFrame([raw_row("01-03-2023", dep="23:30\nDelhi", arr="01:10\nMumbai", duration=None)],
                                ", ".join(f"{c} string" for c in RAW_FIELDS))
    r = cleaning.modelling_rows(raw).collect()[0]
    assert r.duration == round(100 / 60, 2) and r.journey_time == "Evening" and r.arrival_time == "Night"


def test_minutes_ignore_daylight_saving(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2023, 3, 12, 1, 30), dt.datetime(2023, 3, 12, 3, 30))],
                                   "a timestamp_ntz, b timestamp_ntz")
        r = df.select(P.minutes_between(F.col("a"), F.col("b")), P.day_part(F.col("b")),
                      P.add_minutes(F.col("a"), F.lit(60))).first()
        assert (r[0], r[1], r[2]) == (120, "Night", dt.datetime(2023, 3, 12, 2, 30))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
