"""Features, scaling and the fare models: brute-force and held-out checks."""

import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from fareflow.ml import features as fx
from fareflow.ml import models as mx
from fareflow.plans import models as jobs
from fareflow.session import read_table


def vocab(spark, tables):
    return fx.load_vocabulary(read_table(spark, tables, "fare_vocab"))


def test_hand_written_request_vector(spark, sf0001):
    # A made-up request: Delhi to Mumbai, non-stop, economy, SpiceJet, 2h 5m, booked a day ahead, 19:10.
    req = spark.createDataFrame(
        [(1, "2023-01-15", "2023-01-16", "2h 5m", "non-stop", "SpiceJet", "ECONOMY", "19:10", "Delhi", "21:15",
          "Mumbai"),
         (2, "2023-01-15", "2023-01-16", "2h 5m", None, "Other", "Missing", "19:10", "Other", "21:15", None),
         (3, "2023-01-15", "", "2h 5m", "non-stop", "SpiceJet", "ECONOMY", "19:10", "Delhi", "21:15", "Mumbai")],
        "request_id long, Date_of_Booking string, Date_of_Journey string, Duration string, Total_Stops string, "
        "Company string, Ticket_Class string, Departure_Time string, Departure_Location string, "
        "Arrival_Time string, Arrival_Location string")
    rows = fx.encoder(vocab(spark, sf0001)).transform(fx.inputs_from_requests(req)).orderBy("request_id").collect()
    company = [0.0] * 10
    company[7] = 1.0
    assert rows[0].features == [2.08, 1.0, 1.0, 3.0, 7.0, 1.0, *company, 3.0]
    assert rows[1].features == [2.08, 0.0, 0.0, 6.0, 6.0, 1.0, *([0.0] * 10), 3.0]
    assert rows[2].features is None


def test_scaler_uses_training_range_only(spark):
    df = spark.createDataFrame([("a", "train", [0.0] * 16 + [0.0]), ("b", "train", [10.0] * 16 + [0.0]),
                                ("c", "test", [15.0] * 16 + [5.0])], "row_id string, split string, features array<double>")
    lo, hi = fx.minmax_bounds(df.where("split = 'train'"))
    out = {r.row_id: r.scaled for r in fx.scaler(lo, hi).transform(df).collect()}
    assert out["c"][0] == 1.5 and out["a"][0] == 0.0 and out["b"][0] == 1.0
    assert out["c"][16] == 5.0


def _prepared(spark, X, y):
    rows = [(Vectors.dense(x), float(t)) for x, t in zip(X, y)]
    df = spark.createDataFrame(rows, [mx.FEATURES_VECTOR, "label"])
    return mx.PreparedSplit(df, df, [], float(np.mean(y)), float(np.std(y)), len(y))


def test_ridge_matches_closed_form(spark):
    rng = np.random.default_rng(3)
    X = rng.random((300, 4))
    y = X @ np.array([3.0, -2.0, 0.5, 7.0]) + 10 + rng.normal(0, 0.3, 300)
    model = mx.estimator("ridge", len(y), float(np.std(y))).fit(_prepared(spark, X, y).train)
    Xc, yc = X - X.mean(0), y - y.mean()
    w = np.linalg.solve(Xc.T @ Xc + 1.0 * np.eye(4), Xc.T @ yc)
    assert np.allclose(model.coefficients.toArray(), w, atol=1e-4)
    assert abs(model.intercept - (y.mean() - X.mean(0) @ w)) < 1e-4


def test_lasso_matches_coordinate_descent(spark):
    rng = np.random.default_rng(4)
    X = rng.random((300, 4))
    y = X @ np.array([3.0, 0.0, 0.5, 7.0]) + 10 + rng.normal(0, 0.3, 300)
    model = mx.estimator("lasso", len(y), float(np.std(y))).fit(_prepared(spark, X, y).train)
    Xc, yc, n, alpha = X - X.mean(0), y - y.mean(), len(y), 0.1
    w = np.zeros(4)
    for _ in range(5000):
        for j in range(4):
            r = yc - Xc @ w + Xc[:, j] * w[j]
            rho = Xc[:, j] @ r / n
            w[j] = np.sign(rho) * max(abs(rho) - alpha, 0) / (Xc[:, j] @ Xc[:, j] / n)
    assert np.allclose(model.coefficients.toArray(), w, atol=1e-3)


def test_fare_models_beat_the_mean_and_never_return_null(spark, sf0001):
    prepared = jobs.prepared_split(spark, sf0001)
    try:
        mean = prepared.label_mean
        base = prepared.test.agg(F.avg(F.abs(F.col("label") - F.lit(mean)))).first()[0]
        for name in ("linear", "ridge", "lasso", "decision_tree", "gradient_boosting"):
            unit = mx.fit_unit(prepared, name)
            scored = mx.predict_prepared(unit, prepared.test)
            mae, nulls = scored.agg(F.avg(F.abs(F.col("label") - F.col("prediction"))),
                                    F.count_if(F.col("prediction").isNull() | F.isnan("prediction"))).first()
            assert nulls == 0 and mae < base, name
    finally:
        prepared.unpersist()


def test_actual_vs_predicted_band(spark, sf0001):
    rows = jobs.actual_vs_predicted(spark, sf0001).collect()
    n_test = jobs.feature_rows(spark, sf0001).where("split = 'test'").count()
    assert sum(r.rows for r in rows) == n_test
    for r in rows:
        if r.rows >= 2:
            assert r.band_low <= r.mean_predicted <= r.band_high
        else:
            assert r.band_low is None and r.band_high is None


def test_column_encoders_agree_with_the_unit_encoder(spark, sf0001):
    v = vocab(spark, sf0001)
    # Labels made up for the test, including unknown and NULL ones.
    df = spark.createDataFrame([("ECONOMY", "Delhi", "SpiceJet"), ("economy", "Other", "Other"), (None, None, None)],
                               "ticket_class string, city string, company string")
    rows = df.select(fx.position_code("ticket_class", v.labels["ticket_class"]).alias("cls"),
                     fx.position_code("city", v.labels["city"]).alias("city"),
                     *fx.one_hot("company", v.labels["company"])).collect()
    assert (rows[0].cls, rows[0].city) == (1.0, 3.0) and (rows[1].cls, rows[1].city) == (0.0, 6.0)
    assert list(rows[0])[2:] == [1.0 if x == "SpiceJet" else 0.0 for x in v.labels["company"]]
    assert sum(list(rows[1])[2:]) == 0.0
    assert list(rows[2])[2:] == [1.0 if x == "Missing" else 0.0 for x in v.labels["company"]]
