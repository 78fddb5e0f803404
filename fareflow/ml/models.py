"""The eight fare regressors and the fitted, persistable fare unit.

A fitted unit is one ``PipelineModel``: the SQL encoder (vocabularies inside),
the min-max scaler fitted on training rows only, a vector assembler, the MLlib
regressor and a final renaming stage. It reads the eight model inputs of
:mod:`fareflow.ml.features` and adds ``prediction``; saving it saves all of
that as one folder, and loading it restores the same predictions.

MLlib's single tree grows on binned features (``max_bins`` thresholds per feature)
to a depth of 30 at most. MLlib keeps a whole forest on the driver, too much for fully grown
trees, so the random forest is one of ours (:mod:`fareflow.ml.grown_forest`). Two of the eight
models have no counterpart in MLlib: extremely randomized trees (:mod:`fareflow.ml.random_trees`)
and boosting with an L2 leaf penalty (:mod:`fareflow.ml.penalized_boosting`). Without the penalty
the latter serves for plain boosting too, where MLlib would prepare all rows anew for every tree.
Units with randomized trees can't be saved.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.ml import features as fx
from fareflow.ml.grown_forest import GrownForest, GrownForestModel
from fareflow.ml.penalized_boosting import PenalizedBoosting
from fareflow.ml.random_trees import RandomTrees
from fareflow.session import materialize

MODEL_NAMES = ("linear", "ridge", "lasso", "decision_tree", "random_forest", "randomized_forest",
               "gradient_boosting", "deep_boosting")

FEATURES_VECTOR = "scaled_features"
RAW_PREDICTION = "_raw_prediction"
#: Prepared rows that one task reads at most, about; there are at least as many tasks as cores.
TASK_ROWS = 500_000


@dataclass
class TreeSettings:
    max_depth: int = 30
    max_bins: int = 128
    # For one tree alone: more than the distinct durations, so that every threshold is
    # tried. A forest of 100 trees takes several times as long with so many.
    single_tree_bins: int = 1024
    seed: int = 1
    # Bin statistics gathered per pass; larger means fewer passes but bigger
    # task results arriving at the driver at once.
    max_memory_mb: int = 256


def estimator(name: str, n_train: int, label_std: float, trees: TreeSettings | None = None):
    """An unfitted MLlib estimator for a model name.

    ``n_train`` and ``label_std`` (population standard deviation of the training
    labels) translate the ridge penalty, stated on the sum of squared errors,
    into MLlib's scale: MLlib minimises half the mean squared error on labels
    divided by their standard deviation.
    """
    t = trees or TreeSettings()
    common = dict(featuresCol=FEATURES_VECTOR, labelCol="label", predictionCol=RAW_PREDICTION)
    tree_common = dict(common, maxBins=t.max_bins, seed=t.seed, maxMemoryInMB=t.max_memory_mb,
                       cacheNodeIds=True, minInstancesPerNode=1, minInfoGain=0.0)
    if name == "linear":
        return LinearRegression(regParam=0.0, elasticNetParam=0.0, **common)
    if name == "ridge":
        reg = 1.0 * label_std / max(n_train, 1)
        return LinearRegression(regParam=reg, elasticNetParam=0.0, standardization=False, solver="normal", **common)
    if name == "lasso":
        return LinearRegression(regParam=0.1, elasticNetParam=1.0, standardization=False, maxIter=500,
                                tol=1e-9, **common)
    if name == "decision_tree":
        return DecisionTreeRegressor(maxDepth=t.max_depth, **tree_common | {"maxBins": t.single_tree_bins})
    if name == "random_forest":
        return GrownForest(FEATURES_VECTOR, RAW_PREDICTION, trees=100, max_depth=t.max_depth, seed=t.seed)
    if name == "randomized_forest":
        return RandomTrees(FEATURES_VECTOR, RAW_PREDICTION, trees=100, seed=t.seed)
    if name == "gradient_boosting":
        return PenalizedBoosting(FEATURES_VECTOR, RAW_PREDICTION, rounds=100, rate=0.1, depth=3, penalty=0.0,
                                 middle_bins=t.max_bins)
    if name == "deep_boosting":
        return PenalizedBoosting(FEATURES_VECTOR, RAW_PREDICTION, rounds=100, rate=0.3, depth=6, penalty=1.0)
    raise ValueError(f"unknown model {name!r}")


@dataclass
class PreparedSplit:
    """Encoded and scaled rows of one split, ready for any estimator."""

    train: DataFrame
    test: DataFrame
    stages: list
    label_mean: float
    label_std: float
    n_train: int

    def unpersist(self) -> None:
        self.train.unpersist()
        self.test.unpersist()


def bound_training_rows(rows: DataFrame, most: int, key: str = "row_id") -> DataFrame:
    """All test rows and about ``most`` training rows, picked by a hash of their key, so the
    same ones in every run. All training rows stay if there are no more than that."""
    n_train = rows.where(F.col("split") == "train").count()
    if n_train <= most:
        return rows
    return rows.where((F.col("split") != "train") | (F.xxhash64(F.lit("fit"), key) < hash_limit(most, n_train)))


def hash_limit(most: int, of: int) -> int:
    """The signed 64-bit hash below which ``most`` out of ``of`` rows are expected."""
    return -2**63 + 2**64 * most // of


def prepare(inputs: DataFrame, vocab: fx.Vocabulary, persist: bool = True,
            max_train_rows: int | None = None) -> PreparedSplit:
    """Encode model inputs, fit the scaler on the training rows only, and scale
    both sides. ``inputs`` carries the eight model inputs, ``label`` and ``split``.
    The two sides are persisted so every model fitted on them reads them once.

    ``max_train_rows`` bounds the rows to fit on."""
    if max_train_rows is not None:
        inputs = bound_training_rows(inputs, max_train_rows)
    encode = fx.encoder(vocab)
    # Saved once in the checkpoint folder: every model reads these rows many times, so
    # they are dealt evenly over all cores, in more parts if there are many, and the
    # optimizer then sees plain columns instead of the encoding expression.
    parts = max(inputs.sparkSession.sparkContext.defaultParallelism, -(-inputs.count() // TASK_ROWS))
    encoded = materialize(encode.transform(inputs.repartition(parts, "row_id"))).where(F.col("features").isNotNull())
    train_enc = encoded.where(F.col("split") == "train")
    lo, hi = fx.minmax_bounds(train_enc)
    scale = fx.scaler(lo, hi)
    assemble = VectorAssembler(inputCols=fx.scaled_columns(), outputCol=FEATURES_VECTOR, handleInvalid="keep")
    stages = [encode, scale, assemble]
    # Split first, then scale: filters stay next to the saved rows, away from
    # the wide scaling projection.
    train = assemble.transform(scale.transform(train_enc))
    test = assemble.transform(scale.transform(encoded.where(F.col("split") == "test")))
    if persist:
        train, test = train.persist(), test.persist()
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("m"),
                      F.stddev_pop("label").alias("s")).first()
    return PreparedSplit(train, test, stages, float(stats["m"] or 0.0), float(stats["s"] or 0.0), int(stats["n"]))


def fit_unit(prepared: PreparedSplit, name: str, trees: TreeSettings | None = None) -> PipelineModel:
    """Fit one model on the prepared training rows and return the whole unit."""
    est = estimator(name, prepared.n_train, prepared.label_std, trees)
    model = est.fit(prepared.train)
    finish = SQLTransformer(statement=f"SELECT *, {RAW_PREDICTION} AS prediction FROM __THIS__")
    return PipelineModel(stages=[*prepared.stages, model, finish])


def predict(unit: PipelineModel, inputs: DataFrame) -> DataFrame:
    """Apply a unit: ``features``, ``scaled``, ``prediction`` added; ``prediction``
    is NULL exactly when ``features`` is (missing hours, lead days or day part)."""
    out = unit.transform(inputs)
    return out.withColumn("prediction", F.when(F.col("features").isNotNull(), F.col("prediction")))


def forest_of(unit: PipelineModel):
    """The regressor inside a fitted unit."""
    return unit.stages[-2]


def tree_depths(unit: PipelineModel) -> list[int]:
    """Depth of each tree of a fitted forest (a lone leaf has depth 0)."""
    forest = forest_of(unit)
    return forest.depths() if isinstance(forest, GrownForestModel) else [int(t.depth) for t in forest.trees]


def predict_prepared(unit: PipelineModel, rows: DataFrame) -> DataFrame:
    """Apply only the regressor and the final stage of a unit to rows that ``prepare`` has
    already encoded and scaled."""
    for stage in unit.stages[-2:]:
        rows = stage.transform(rows)
    return rows
