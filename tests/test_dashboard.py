"""The dashboard's tables against brute force and their laws."""

import bisect
import datetime as dt
import json

from fareflow.plans import dashboard
from fareflow.schemas import FEED_SCHEMA
from fareflow.sources.feed import Transport
from fareflow.streaming.latest_fares import current_fares, keep_latest_fares


def test_totals_of_every_filter_setting(spark, sf0001):
    rows = dashboard.fare_dashboard(spark, sf0001).collect()
    assert len({r[:5] for r in rows}) == len(rows)
    everything = [r for r in rows if r[:5] == (None,) * 5]
    assert len(everything) == 1
    assert all(r.flights <= everything[0].flights and r.min_price <= r.avg_price <= r.max_price for r in rows)


def test_drift_matches_brute_force(spark):
    fares, requests = [[1.0, 5.0], [2.0, 5.0], [2.0, 5.0]], [[2.0, 5.0], [9.0, 5.0], [0.0, 5.0], [2.0, 5.0]]
    def side(rows):
        return spark.createDataFrame([(r,) for r in rows], "features array<double>")
    got = {r.slot: r for r in dashboard.feature_drift(side(fares), side(requests), 2).collect()}
    for slot in (0, 1):
        f, q = sorted(r[slot] for r in fares), sorted(r[slot] for r in requests)
        gaps = [abs(bisect.bisect_right(f, v) / len(f) - bisect.bisect_right(q, v) / len(q)) for v in f + q]
        r = got[slot]
        assert (r.fare_rows, r.request_rows, r.outside) == (3, 4, sum(not f[0] <= v <= f[-1] for v in q))
        assert abs(r.distance - max(gaps)) < 1e-12 and abs(r.request_mean - sum(q) / 4) < 1e-12
    empty = dashboard.feature_drift(side(fares), side([]), 2).collect()
    assert [(r.fare_rows, r.request_rows, r.request_mean, r.outside, r.distance) for r in empty] == [(3, 0, None, None, None)] * 2


def test_a_late_message_replaces_no_newer_fare(spark, tmp_path):
    # Fare messages made up for the test.
    def message(offset, minute, price, **other):
        fields = {"Date of Booking": "15-01-2023", "Date of Journey": "16-01-2023", "Airline-Class": "Vistara\nUK-1\nECONOMY",
                  "Departure Time": "10:00\nDelhi", "Arrival Time": "12:00\nMumbai", "Duration": "02h 00m",
                  "Total Stops": "non-stop", "Price": price} | other
        at = dt.datetime(2023, 1, 15, 8, minute)
        row = dict(value=bytearray(json.dumps(fields).encode()), partition=0, offset=offset, timestamp=at)
        return tuple(row.get(f.name) for f in FEED_SCHEMA.fields)

    topic, table, checkpoint = (str(tmp_path / name) for name in ("topic", "table", "checkpoint"))
    batches = [[message(1, 5, "5,000"), message(2, 9, "6,000")],
               [message(3, 7, "4,000"), message(4, 9, "x"), message(5, 9, "1", **{"Date of Journey": None})]]
    for rows in batches:
        spark.createDataFrame(rows, FEED_SCHEMA).write.mode("append").parquet(topic)
        keep_latest_fares(spark, Transport(path=topic), table, checkpoint).awaitTermination()
    [r] = current_fares(spark, table).collect()
    assert (r.flight_route, r.price, r.lowest_price, r.published_at.minute) == ("UK-1", 6000, 4000, 9)
