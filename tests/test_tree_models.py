"""Boosting with a leaf penalty and extremely randomized trees, against small direct versions."""

import numpy as np
import pyarrow as pa
from fareflow.ml import models as mx
from fareflow.ml import penalized_boosting
from fareflow.ml.grown_forest import GrownForest, GrownForestModel, bootstrap_weights
from fareflow.ml.penalized_boosting import BoostedModel, PenalizedBoosting, best_splits, middle_cuts
from fareflow.ml.random_trees import RandomTrees, deal_rows, dealt_rows, grow, thresholds
from fareflow.plans import models as jobs
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F


def frame(spark, x, y):
    rows = [(f"r{i}", Vectors.dense(v), float(t)) for i, (v, t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, ["row_id", "features", "label"])


def test_leaves_hold_the_penalized_mean_of_a_hand_worked_tree(spark):
    # the mean is 5; residuals are -4, -4, -2 below x = 2.5 and 10 above, so the leaves are -10 / 4 and 10 / 2
    rows = frame(spark, [[0], [1], [2], [3]], [1, 1, 3, 15])
    model = PenalizedBoosting("features", "predicted", rounds=1, rate=1.0, depth=1).fit(rows)
    assert [r.predicted for r in model.transform(rows).orderBy("row_id").collect()] == [2.5, 2.5, 2.5, 10.0]


def test_the_penalty_decides_between_splits():
    # without a penalty the lone row makes the best split, with one the even halves do
    sums, counts = np.array([[4.0, 1.0, -5.0]]), np.array([[1, 9, 10]])
    alone, fair = (best_splits(sums, counts, np.zeros(3, int), p)[0][0] for p in (0, 20))
    assert (alone, fair) == (0, 1)
    assert best_splits(np.zeros((1, 3)), counts, np.zeros(3, int), 1)[0][0] == -1


def boosted(x, y, rounds, rate, depth, penalty):
    """Every threshold of every node tried one by one."""
    fit = np.full(len(y), y.mean())

    def split(rows, left, level):
        g, best = (y - fit)[rows], None
        for f in range(x.shape[1]):
            for cut in np.unique(x[rows, f])[:-1]:
                side = x[rows, f] <= cut
                a, b = g[side], g[~side]
                gain = a.sum() ** 2 / (len(a) + penalty) + b.sum() ** 2 / (len(b) + penalty)
                if best is None or gain > best[0] + 1e-9 * abs(best[0]):
                    best = gain, side
        if level == depth or best is None or best[0] <= g.sum() ** 2 / (len(g) + penalty) + 1e-9:
            left[rows] = g.sum() / (len(g) + penalty) if level else 0
        else:
            split(rows[best[1]], left, level + 1)
            split(rows[~best[1]], left, level + 1)
        return left

    for _ in range(rounds):
        fit = fit + rate * split(np.arange(len(y)), np.zeros(len(y)), 0)
    return fit


def test_boosting_matches_trying_every_threshold(spark):
    rng = np.random.default_rng(5)
    x = np.stack([rng.integers(0, 9, 120), rng.integers(0, 4, 120), rng.normal(size=120)], axis=1)
    y = 3 * x[:, 0] - x[:, 1] ** 2 + rng.normal(size=120)
    rows = frame(spark, x, y)
    model = PenalizedBoosting("features", "predicted", rounds=5, rate=0.3, depth=3, save_every=2).fit(rows)
    got = {r.row_id: r.predicted for r in model.transform(rows).collect()}
    assert np.allclose([got[f"r{i}"] for i in range(120)], boosted(x, y, 5, 0.3, 3, 1.0))


def test_boosting_sums_up_equal_rows_and_is_saved_whole(spark, tmp_path, monkeypatch):
    kept, materialize = [], penalized_boosting.materialize
    monkeypatch.setattr(penalized_boosting, "materialize", lambda df: kept.append(materialize(df)) or kept[-1])
    rng = np.random.default_rng(7)
    x = np.stack([rng.integers(0, 6, 300), rng.integers(0, 3, 300)], axis=1)
    y = 3 * x[:, 0] - x[:, 1] ** 2 + rng.normal(size=300)
    rows = frame(spark, x, y)
    for penalty, middle_bins in ((1.0, None), (0.0, 128)):
        kept.clear()
        model = PenalizedBoosting("features", "predicted", rounds=4, depth=3, penalty=penalty, middle_bins=middle_bins, save_every=3).fit(rows)
        assert kept[0].count() == len(np.unique(x, axis=0))
        got = {r.row_id: r.predicted for r in model.transform(rows).collect()}
        assert np.allclose([got[f"r{i}"] for i in range(300)], boosted(x, y, 4, 0.3, 3, penalty))
        model.write().save(f"{tmp_path}/boosted-{penalty}")
        again = BoostedModel.load(f"{tmp_path}/boosted-{penalty}").transform(rows)
        assert {r.row_id: r.predicted for r in again.collect()} == got


def test_middle_cuts_leave_about_equally_many_rows_in_each_bin():
    values, counts = np.array([0.0, 1, 2, 4, 8, 9]), np.array([3, 1, 2, 2, 3, 1])
    assert middle_cuts(values, counts, 6).tolist() == [0.5, 1.5, 3.0, 6.0, 8.5]
    assert middle_cuts(values, counts, 3).tolist() == [1.5, 6.0]  # bins of 4, 4 and 4 rows


def test_random_trees_are_pure_and_repeatable(spark):
    rng = np.random.default_rng(6)
    x, y = rng.integers(0, 30, (400, 3)).astype(np.float32), rng.integers(0, 50, 400).astype(float)
    means = {tuple(v): y[(x == v).all(axis=1)].mean() for v in x}
    order = rng.permutation(400)
    asked = rng.uniform(0, 30, (50, 3)).astype(np.float32)
    assert np.allclose(grow(x, y, x, [1, 2]), [means[tuple(v)] for v in x])  # a leaf holds equal rows alone
    assert np.array_equal(grow(x, y, asked, [1, 2]), grow(x[order], y[order], asked, [1, 2]))
    assert not np.array_equal(grow(x, y, asked, [1, 2]), grow(x, y, asked, [1, 3]))
    rows = frame(spark, x, y)
    for node_rows in (1000, 60):  # each tree in one task, and split from the top first
        model = RandomTrees("features", "predicted", trees=4, node_rows=node_rows).fit(rows)
        got, again = ({r.row_id: r.predicted for r in model.transform(rows).collect()} for _ in range(2))
        assert got == again
        assert np.allclose([got[f"r{i}"] for i in range(400)], [means[tuple(v)] for v in x])


def test_rows_of_a_node_are_dealt_as_one_record():
    x, at = np.arange(15, dtype=np.float32).reshape(5, 3), np.array([0, 3, 4], np.int32)
    dealt = pa.Table.from_batches([deal_rows(7, 0, 1, at, x, None), deal_rows(7, 0, 2, at[:1], x, None)])
    assert dealt.num_rows == 2
    assert np.array_equal(dealt_rows(dealt), x[[0, 3, 4, 0]])


def test_thresholds_of_some_nodes_are_those_drawn_for_all():
    low, high, among = np.zeros((4, 3), np.float32), np.ones((4, 3), np.float32), np.array([True, False, True, True])
    assert np.array_equal(thresholds([1, 2], low[among], high[among], among), thresholds([1, 2], low, high)[among])


def test_random_trees_with_large_pure_nodes(spark):
    rows = frame(spark, [[i % 2, 0] for i in range(200)], [i % 2 for i in range(200)])
    model = RandomTrees("features", "predicted", trees=3, node_rows=50).fit(rows)
    assert model.transform(rows).where("predicted <> label").count() == 0


def test_queries_name_the_method_and_beat_the_mean(spark, sf0001, monkeypatch):
    monkeypatch.setattr(mx, "PenalizedBoosting", lambda *a, **settings: PenalizedBoosting(*a, **settings | {"rounds": 5}))
    for name, job in (("randomized_forest", jobs.fit_randomized_forest), ("deep_boosting", jobs.fit_deep_boosting)):
        found = job(spark, sf0001)
        assert found.columns == ["row_id", "price", "predicted", "method"]
        rows = jobs.feature_rows(spark, sf0001)
        mean = rows.where("split = 'train'").agg(F.avg("price")).first()[0]
        n, ids, error, base, method = found.agg(F.count("predicted"), F.count_distinct("row_id"), F.avg(F.abs(F.col("price") - F.col("predicted"))),
                                                F.avg(F.abs(F.col("price") - mean)), F.max("method")).first()
        assert n == ids == rows.where("split = 'test'").count() and error < base and method == name


def direct_forest(x, y, weights, asked, levels=30):
    """A tree that tries every threshold between two values of a node, one by one."""
    if levels == 0 or len(set(y)) == 1 or (x == x[0]).all():
        return np.full(len(asked), np.average(y, weights=weights))
    best = None
    for f in range(x.shape[1]):
        for cut in np.unique(x[:, f])[:-1]:
            left = x[:, f] <= cut
            score = sum((weights[s] @ y[s]) ** 2 / weights[s].sum() for s in (left, ~left))
            if best is None or score > best[0]:
                best = score, f, cut, left
    _, f, cut, left = best
    out, goes = np.empty(len(asked)), asked[:, f] <= cut
    for side, asks in ((left, goes), (~left, ~goes)):
        out[asks] = direct_forest(x[side], y[side], weights[side], asked[asks], levels - 1)
    return out


def test_forest_tries_every_threshold_and_is_saved_whole(spark, tmp_path):
    rng = np.random.default_rng(8)
    x = np.stack([rng.integers(0, 300, 500), rng.integers(0, 4, 500), rng.integers(0, 2, 500)], axis=1).astype(float)
    y = np.round(x[:, 0] * 3 - 50 * x[:, 1] * x[:, 2] + rng.normal(0, 20, 500))
    rows = frame(spark, x, y)
    keys = np.array([r[0] for r in rows.select(F.xxhash64("row_id")).collect()])
    drawn = bootstrap_weights(keys, 3, 1)
    assert abs(bootstrap_weights(keys, 100, 1).mean() - 1) < 0.02
    found = []
    for node_rows in (10_000, 60):
        model = GrownForest("features", "predicted", trees=3, node_rows=node_rows).fit(rows)
        found.append({r.row_id: r.predicted for r in model.transform(rows).collect()})
        assert len(model.depths()) == 3 and max(model.depths()) <= 30
    assert found[0] == found[1] and len(found[0]) == 500
    model.write().save(f"{tmp_path}/forest")
    again = GrownForestModel.load(f"{tmp_path}/forest").transform(rows)
    assert {r.row_id: r.predicted for r in again.collect()} == found[0]
    alone = GrownForest("features", "predicted", trees=1).fit(rows).transform(rows)
    one = {r.row_id: r.predicted for r in alone.collect()}
    w = drawn[:, 0]
    assert np.allclose([one[f"r{i}"] for i in np.nonzero(w)[0]], direct_forest(x[w > 0], y[w > 0], w[w > 0], x[w > 0]), atol=1e-5)


def test_a_row_may_stand_for_several_with_equal_features():
    rng = np.random.default_rng(9)
    x, y = rng.integers(0, 5, (300, 2)).astype(np.float32), rng.integers(0, 50, 300).astype(float)
    each, which = np.unique(x, axis=0, return_inverse=True)
    labels = [y[which == i] for i in range(len(each))]
    summed = [np.array([of(part) for part in labels], float) for of in (sum, len, min, max)]
    asked = rng.uniform(0, 5, (40, 2)).astype(np.float32)
    assert np.allclose(grow(each, summed[0], asked, [1, 2], *summed[1:]), grow(x, y, asked, [1, 2]))


def test_many_rows_are_prepared_in_more_parts_than_cores(spark, sf0001, monkeypatch):
    parts = 3 * spark.sparkContext.defaultParallelism
    rows = jobs.feature_rows(spark, sf0001)
    monkeypatch.setattr(mx, "TASK_ROWS", rows.count() // parts)
    prepared = mx.prepare(rows, jobs.vocabulary(spark, sf0001), persist=False)
    assert prepared.train.rdd.getNumPartitions() >= parts
