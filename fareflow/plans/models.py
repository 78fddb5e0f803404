"""Jobs that build features, fit, compare, persist and apply the fare models.

The fitted unit of the random forest is saved under the checkpoint folder,
keyed by the tables folder, so the scoring jobs load what the training job
wrote. Training rows come from the modelling table; scoring rows from the
request log; both reach the unit as the same eight model inputs.
"""

from __future__ import annotations

import time
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.ml import features as fx
from fareflow.ml import models as mx
from fareflow.operators import analytics
from fareflow.operators.joins import attach_predictions
from fareflow.operators.quantiles import exact_quantiles
from fareflow.plans.modelling import MODELLING_TABLE_SQL, modelling_table
from fareflow.session import list_folders, new_work_dir, path_exists, read_table, stable_work_dir

FARE_MODEL = "random_forest"
#: Place of the ticket class among the features.
CLASS_SLOT = 2


def vocabulary(spark: SparkSession, tables_dir: str) -> fx.Vocabulary:
    return fx.load_vocabulary(read_table(spark, tables_dir, "fare_vocab"))


def feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modelling rows with lead days, as model inputs plus ``label`` and ``split``."""
    rows = modelling_table(spark, tables_dir, checkpoint=True).where(F.col("daystilljourn").isNotNull())
    rows = fx.inputs_from_modelling(rows).withColumn("label", F.col("price").cast("double"))
    return fx.train_test_split(rows)


def build_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.build_feature_vectors(modelling_table(spark, tables_dir), vocabulary(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    vectors = fx.build_feature_vectors(modelling_table(spark, tables_dir), vocabulary(spark, tables_dir))
    return fx.train_test_split(vectors).select("row_id", "split")


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every slot scaled to the training rows' range, applied to all rows."""
    vectors = fx.build_feature_vectors(modelling_table(spark, tables_dir, checkpoint=True),
                                       vocabulary(spark, tables_dir))
    split = fx.train_test_split(vectors)
    lo, hi = fx.minmax_bounds(split.where(F.col("split") == "train"))
    return fx.scaler(lo, hi).transform(split).select("row_id", "split", "scaled")


def prepared_split(spark: SparkSession, tables_dir: str, max_train_rows: int | None = None) -> mx.PreparedSplit:
    return mx.prepare(feature_rows(spark, tables_dir), vocabulary(spark, tables_dir), max_train_rows=max_train_rows)


def fit_and_predict(spark: SparkSession, tables_dir: str, name: str, max_train_rows: int | None = None) -> DataFrame:
    """Fit one model on the training rows (all, unless bounded); its predictions for all test rows."""
    prepared = prepared_split(spark, tables_dir, max_train_rows)
    try:
        unit = mx.fit_unit(prepared, name)
        out = mx.predict_prepared(unit, prepared.test).select(
            "row_id", F.col("price").cast("int").alias("price"), F.col("prediction"))
        return out.checkpoint(eager=True).withColumnRenamed("prediction", "predicted")
    finally:
        prepared.unpersist()


def fit_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_and_predict(spark, tables_dir, "linear")


def fit_ridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_and_predict(spark, tables_dir, "ridge")


def fit_lasso(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_and_predict(spark, tables_dir, "lasso")


def fit_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_and_predict(spark, tables_dir, "decision_tree")


def fit_random_forest(spark: SparkSession, tables_dir: str, max_train_rows: int | None = None) -> DataFrame:
    return fit_and_predict(spark, tables_dir, "random_forest", max_train_rows)


def fit_randomized_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extremely randomized trees; ``method`` names the algorithm."""
    return fit_and_predict(spark, tables_dir, "randomized_forest").withColumn("method", F.lit("randomized_forest"))


def fit_gradient_boosting(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_and_predict(spark, tables_dir, "gradient_boosting")


def fit_deep_boosting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosting with an L2 penalty on leaf values; ``method`` names the algorithm."""
    return fit_and_predict(spark, tables_dir, "deep_boosting").withColumn("method", F.lit("deep_boosting"))


def compare_models(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = mx.MODEL_NAMES,
                   parallelism: int = 4) -> DataFrame:
    """All models fitted on one persisted split; hold-out errors side by side.
    Only adjusted R² is rounded (6 places), from the unrounded R².

    Up to ``parallelism`` fits run at once from driver threads, as MLlib's own
    model selection does, so small fits use the cores a large one leaves idle.
    """
    from concurrent.futures import ThreadPoolExecutor

    prepared = prepared_split(spark, tables_dir)

    def evaluate(name: str) -> tuple:
        unit = mx.fit_unit(prepared, name)
        m = analytics.regression_metrics(mx.predict_prepared(unit, prepared.test), "label", "prediction",
                                         n_features=fx.N_FEATURES, rounded=False).first()
        adj = None if m["adj_r2"] is None else round(m["adj_r2"], 6)
        return name, m["mae"], adj, m["rmse"], m["mse"], m["r2"]

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            rows = list(pool.map(evaluate, names))
    finally:
        prepared.unpersist()
    return spark.createDataFrame(rows, "model string, mae double, adj_r2 double, rmse double, mse double, r2 double")


TRAINED_MODEL, SERVING_MODEL = "fare-model", "serving-model"


def model_root(spark: SparkSession, tables_dir: str, kind: str = TRAINED_MODEL) -> str:
    """Folder holding the versions of the fare unit trained on ``tables_dir``, or of the one to serve."""
    return stable_work_dir(spark, kind, tables_dir)


def new_model_path(spark: SparkSession, tables_dir: str, kind: str = TRAINED_MODEL) -> str:
    """A new version folder; names sort by training time."""
    return f"{model_root(spark, tables_dir, kind)}/{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def latest_model_path(spark: SparkSession, tables_dir: str, kind: str = TRAINED_MODEL) -> str | None:
    """The newest complete version of the fare unit, if any."""
    root = model_root(spark, tables_dir, kind)
    if not path_exists(spark, root):
        return None
    versions = sorted(p for p in list_folders(spark, root) if path_exists(spark, f"{p}/metadata"))
    return versions[-1] if versions else None


def train_fare_model(spark: SparkSession, tables_dir: str, path: str | None = None,
                     max_train_rows: int | None = None) -> DataFrame:
    """Clean, encode, split, scale, fit the random forest, report hold-out metrics
    and persist the whole unit (vocabularies, scaler, forest) at ``path``.

    ``max_train_rows`` bounds the rows to fit on."""
    metrics, _ = _train(spark, tables_dir, path, max_train_rows)
    return metrics


def _train(spark: SparkSession, tables_dir: str, path: str | None = None, max_train_rows: int | None = None):
    path = path or new_model_path(spark, tables_dir)
    prepared = prepared_split(spark, tables_dir, max_train_rows)
    try:
        unit = mx.fit_unit(prepared, FARE_MODEL)
        unit.write().save(path)
        scored = mx.predict_prepared(unit, prepared.test)
        m = analytics.regression_metrics(scored, "label", "prediction", n_features=fx.N_FEATURES).first()
        n_test = int(m["n"])
        row = (FARE_MODEL, prepared.n_train, n_test, m["mae"], m["mse"], m["rmse"], m["r2"], m["adj_r2"])
    finally:
        prepared.unpersist()
    metrics = spark.createDataFrame(
        [row], "model string, train_rows bigint, test_rows bigint, mae double, mse double, rmse double, "
               "r2 double, adj_r2 double")
    return metrics, unit


def load_fare_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """Load the newest persisted unit once, training and saving one first if absent."""
    path = latest_model_path(spark, tables_dir)
    if path is None:
        path = new_model_path(spark, tables_dir)
        _train(spark, tables_dir, path)
    return PipelineModel.load(path)


def tree_depths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth of every tree of the persisted forest, with their mean."""
    depths = mx.tree_depths(load_fare_model(spark, tables_dir))
    mean = sum(depths) / len(depths) if depths else None
    return spark.createDataFrame([(i, d, mean) for i, d in enumerate(depths)], "tree int, depth int, mean_depth double")


def test_predictions(spark: SparkSession, tables_dir: str, unit: PipelineModel | None = None) -> DataFrame:
    """Test rows with the persisted forest's predictions: row_id, price, predicted."""
    unit = unit or load_fare_model(spark, tables_dir)
    rows = feature_rows(spark, tables_dir).where(F.col("split") == "test")
    return mx.predict(unit, rows).select("row_id", "prediction")


def actual_vs_predicted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean actual and predicted fare per duration on the test rows, with a 95%
    normal band for the mean prediction (NULL when fewer than two rows)."""
    test = feature_rows(spark, tables_dir).where(F.col("split") == "test").select("row_id", "duration", "price")
    joined = attach_predictions(test, test_predictions(spark, tables_dir), "row_id")
    g = joined.groupBy("duration").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("price").alias("mean_price"),
        F.avg("prediction").alias("mean_predicted"), F.stddev_samp("prediction").alias("_sd"))
    half = F.when(F.col("rows") >= 2, F.lit(1.96) * F.col("_sd") / F.sqrt("rows"))
    return g.select("duration", "rows", "mean_price", "mean_predicted",
                    (F.col("mean_predicted") - half).alias("band_low"),
                    (F.col("mean_predicted") + half).alias("band_high"))


def model_reload_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the unit, predict the test rows, save it, load it back, predict again."""
    path = new_work_dir(spark, "fare-model-parity")
    prepared = prepared_split(spark, tables_dir)
    try:
        unit = mx.fit_unit(prepared, FARE_MODEL)
        test = prepared.test.select("row_id", *fx.INPUT_COLUMNS, "label", "split")
        before = mx.predict(unit, test).select("row_id", F.col("prediction").alias("predicted"))
        before = before.checkpoint(eager=True)
        unit.write().save(path)
        reloaded = PipelineModel.load(path)
        after = mx.predict(reloaded, test).select("row_id", F.col("prediction").alias("predicted_reloaded"))
        after = after.checkpoint(eager=True)
    finally:
        prepared.unpersist()
    return before.join(after, "row_id", "inner")


def request_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.inputs_from_requests(read_table(spark, tables_dir, "fare_requests"))


def score_requests_batch(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Price every request with the persisted unit (loaded once) and write the
    predictions to a table; features are the unscaled 17 slots."""
    unit = load_fare_model(spark, tables_dir)
    scored = mx.predict(unit, request_inputs(spark, tables_dir)).select(
        "request_id", "features", F.col("prediction").alias("predicted_price"))
    path = path or new_work_dir(spark, "fare-predictions")
    scored.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def error_margins(scored: DataFrame, share: str = "0.95") -> DataFrame:
    """Per ticket class (its code in the features), the smallest absolute error that at least
    ``share`` of the rows do not exceed."""
    errors = scored.select(F.col("features")[CLASS_SLOT].alias("class"), F.abs(F.col("label") - F.col("prediction")).alias("error"))
    return exact_quantiles(errors, "class", "error", [share], interpolate=False).select(
        "class", F.col("quantiles")[0].alias("margin"))


def request_price_ranges(spark: SparkSession, tables_dir: str, path: str | None = None, share: str = "0.95") -> DataFrame:
    """For every request the predicted price, and a range around it as wide as the persisted
    model's errors on the test rows of the request's class call for. Written to a table (a
    new folder by default)."""
    unit = load_fare_model(spark, tables_dir)
    tested = mx.predict(unit, feature_rows(spark, tables_dir).where(F.col("split") == "test"))
    priced = mx.predict(unit, request_inputs(spark, tables_dir)).select(
        "request_id", F.col("prediction").alias("predicted_price"), F.col("features")[CLASS_SLOT].alias("class"))
    # One row per class of the vocabulary.
    ranges = priced.join(F.broadcast(error_margins(tested, share)), "class", "left")
    path = path or new_work_dir(spark, "price-ranges")
    ranges.select("request_id", "predicted_price", (F.col("predicted_price") - F.col("margin")).alias("low_price"),
                  (F.col("predicted_price") + F.col("margin")).alias("high_price")).write.parquet(path)
    return spark.read.parquet(path)


def _code_sql(field: str, value: str) -> str:
    missing = f"(SELECT code FROM fare_vocab WHERE field = '{field}' AND label = 'Missing')"
    return (f"CAST(coalesce((SELECT code FROM fare_vocab WHERE field = '{field}' AND label = {value}), "
            f"{missing}) AS DOUBLE)")


_DAY_PART_SQL = ("CASE journey_time WHEN 'Night' THEN 'Early Morning' WHEN 'Morning' THEN 'Morning' "
                 "WHEN 'Afternoon' THEN 'Mid Day' WHEN 'Evening' THEN 'Night' END")
_FEATURES_SQL = "[" + ", ".join([
    "CAST(duration AS DOUBLE)",
    _code_sql("total_stops", "m.total_stops"),
    _code_sql("ticket_class", "m.ticket_class"),
    _code_sql("city", "m.departure_location"),
    _code_sql("city", "m.arrival_location"),
    "CAST(daystilljourn AS DOUBLE)",
    *[f"CAST(m.company = (SELECT label FROM fare_vocab WHERE field = 'company' AND code = {i}) AS DOUBLE)"
      for i in range(10)],
    f"CAST((SELECT code FROM fare_vocab WHERE field = 'day_part' AND label = {_DAY_PART_SQL}) AS DOUBLE)",
]) + "]"
_SPLIT_SQL = "CASE WHEN CAST('0x' || substr(md5('1:' || row_id), 1, 8) AS BIGINT) % 100 < 30 THEN 'test' ELSE 'train' END"

BUILD_FEATURE_VECTORS_SQL = MODELLING_TABLE_SQL + (
    f"SELECT row_id, CAST(price AS DOUBLE) AS label, {_FEATURES_SQL} AS features "
    "FROM modelling m WHERE daystilljourn IS NOT NULL")
TRAIN_TEST_SPLIT_SQL = MODELLING_TABLE_SQL + (
    f"SELECT row_id, {_SPLIT_SQL} AS split FROM modelling WHERE daystilljourn IS NOT NULL")
MINMAX_SCALE_SQL = MODELLING_TABLE_SQL + f"""
, _f AS (SELECT row_id, {_SPLIT_SQL} AS split, {_FEATURES_SQL} AS f FROM modelling m WHERE daystilljourn IS NOT NULL),
_b AS (SELECT {', '.join(f'min(f[{i}]) AS lo{i}, max(f[{i}]) AS hi{i}' for i in range(1, 18))} FROM _f WHERE split = 'train')
SELECT row_id, split, [{', '.join(f'(f[{i}] - lo{i}) / CASE WHEN hi{i} = lo{i} THEN 1 ELSE hi{i} - lo{i} END' for i in range(1, 18))}]
  AS scaled
FROM _f, _b
"""
