"""Jobs without an exact SQL statement, checked against brute force or their laws."""

import bisect
import collections

from fareflow.plans import models as jobs
from fareflow.plans import warehouse
from fareflow.plans.warehouse import WAREHOUSE_TABLE_SQL
from fareflow.testing import duckdb_rows


def warehouse_rows(tables):
    return duckdb_rows(WAREHOUSE_TABLE_SQL + "SELECT * FROM flights", tables)


def test_approx_quartiles_within_rank_error(spark, sf001):
    cols, rows = warehouse_rows(sf001)
    ci, pi = cols.index("company"), cols.index("price")
    prices = collections.defaultdict(list)
    for r in rows:
        if r[ci] is not None:
            prices[r[ci]].append(r[pi])
    out = {r.company: r for r in warehouse.approx_price_quantiles(spark, sf001).collect()}
    assert set(out) == set(prices)
    for company, values in prices.items():
        values.sort()
        n = len(values)
        r = out[company]
        assert r.rows == n and r.p25 <= r.p50 <= r.p75
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            lo, hi = bisect.bisect_left(values, got) + 1, bisect.bisect_right(values, got)
            assert lo <= hi, "not one of the prices"
            target = q * n
            assert min(abs(k - target) for k in (lo, hi)) <= 0.01 * n + 1 or lo <= target <= hi


def test_approx_distinct_codes_within_ten_percent(spark, sf001):
    cols, rows = warehouse_rows(sf001)
    ci, fi = cols.index("company"), cols.index("flight_route")
    codes, counts = collections.defaultdict(set), collections.Counter()
    for r in rows:
        if r[ci] is not None:
            counts[r[ci]] += 1
            if r[fi] is not None:
                codes[r[ci]].add(r[fi])
    for r in warehouse.approx_distinct_flight_codes(spark, sf001).collect():
        exact = len(codes[r.company])
        assert r.rows == counts[r.company]
        assert abs(r.flight_codes - exact) <= max(1, 0.1 * exact)


def test_preview_rows_are_the_most_expensive(spark, sf001):
    cols, rows = warehouse_rows(sf001)
    top = sorted((r[cols.index("price")] for r in rows), reverse=True)[:5]
    got = warehouse.preview_rows(spark, sf001).collect()
    assert sorted((r.price for r in got), reverse=True) == top
    as_rows = collections.Counter(tuple(r) for r in rows)
    for r in got:
        assert as_rows[tuple(r)] > 0


def test_compare_models_laws(spark, sf0001):
    out = {r.model: r for r in jobs.compare_models(spark, sf0001).collect()}
    assert set(out) == {"linear", "ridge", "lasso", "decision_tree", "random_forest", "randomized_forest",
                        "gradient_boosting", "deep_boosting"}
    prepared = jobs.prepared_split(spark, sf0001)
    try:
        mean = prepared.label_mean
        base = [abs(r.label - mean) for r in prepared.test.select("label").collect()]
    finally:
        prepared.unpersist()
    base_mae = sum(base) / len(base)
    for r in out.values():
        assert abs(r.rmse ** 2 - r.mse) <= 1e-6 * r.mse
        assert r.mae < base_mae, r.model
        assert r.adj_r2 == round(r.adj_r2, 6)
