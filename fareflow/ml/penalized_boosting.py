"""Boosted regression trees, with or without an L2 penalty on leaf values.

Feature values are replaced by the number of their bin, and training rows with equal bins
are summed up: a tree can't part them. Every tree is grown level by level. Tasks add up, for
each node, feature and bin, the residuals and the number of their rows; Spark sums that up,
and the driver picks the splits. It receives a table of nodes x bins per level, however many
rows there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.ml.grown_forest import codes, unpack
from fareflow.session import materialize

#: A bin's number takes one byte.
BINS = 256
#: Sums whose state is kept together in one record.
BLOCK_ROWS = 10_000
#: Sums that one task reads at most, about.
TASK_SUMS = 1_000_000

_STATE = "bins binary, n binary, y binary, fit binary"


@dataclass(frozen=True)
class Tree:
    """A full binary tree by places: below place i lie 2i + 1 and 2i + 2. ``feature`` is -1 where a branch ends."""

    feature: np.ndarray
    threshold: np.ndarray
    bin: np.ndarray
    value: np.ndarray

    def places(self, rows: np.ndarray, limits: np.ndarray, levels: int) -> np.ndarray:
        """Where each row (a column of ``rows``) stands after ``levels`` steps, by values and thresholds or by bins
        and their numbers."""
        at, each = np.zeros(rows.shape[1], np.int64), np.arange(rows.shape[1])
        for _ in range(levels):
            feature = self.feature[at]
            step = 2 * at + 1 + (rows[feature, each] > limits[at])
            at = np.where(feature < 0, at, step)
        return at


class BoostedModel(Transformer, MLWritable, MLReadable):
    """A constant plus trees; adds the column ``output`` to rows with the vector ``features``."""

    def __init__(self, start: float, rate: float, depth: int, trees: list[Tree], features: str, output: str):
        super().__init__()
        self.start, self.rate, self.depth, self.trees = start, rate, depth, trees
        self.features, self.output = features, output

    def _transform(self, dataset: DataFrame) -> DataFrame:
        start, rate, depth, trees = self.start, self.rate, self.depth, self.trees

        @F.arrow_udf("double")
        def predict(values: pa.Array) -> pa.Array:
            rows = np.ascontiguousarray(values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1).T)
            return pa.array(start + rate * sum(t.value[t.places(rows, t.threshold, depth)] for t in trees))

        return dataset.withColumn(self.output, predict(vector_to_array(self.features)))

    def write(self) -> MLWriter:
        return _BoostedWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _BoostedReader()


class _BoostedWriter(MLWriter):
    def __init__(self, model: BoostedModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        m = self.model
        DefaultParamsWriter.saveMetadata(m, path, self.sparkSession, {"boosted": {
            "start": m.start, "rate": m.rate, "depth": m.depth, "features": m.features, "output": m.output,
            "trees": [{name: part.tolist() for name, part in asdict(tree).items()} for tree in m.trees]}})


class _BoostedReader(MLReader):
    def load(self, path: str) -> BoostedModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        kept = metadata["boosted"]
        trees = [Tree(**{name: np.array(part) for name, part in tree.items()}) for tree in kept.pop("trees")]
        return BoostedModel(**kept, trees=trees)._resetUid(metadata["uid"])


def middle_cuts(values: np.ndarray, counts: np.ndarray, bins: int) -> np.ndarray:
    """Cuts halfway between neighbouring ``values`` (in order): all, or if these make more than ``bins`` bins, those
    that leave about equally many rows in each."""
    middles = (values[1:] + values[:-1]) / 2
    if len(middles) < bins:
        return middles
    running, chosen = counts.cumsum(), []
    share = wanted = running[-1] / bins
    for place, (before, after) in enumerate(zip(running.tolist(), running[1:].tolist())):
        if abs(before - wanted) < abs(after - wanted):
            chosen.append(place)
            wanted += share
    return middles[chosen]


def best_splits(sums: np.ndarray, counts: np.ndarray, of_feature: np.ndarray, penalty: float) -> tuple[np.ndarray, ...]:
    """For every node (row) the best bin to split after, or -1; and the value of both sides.

    ``sums`` and ``counts`` hold the residuals and rows of each bin, the bins of a feature side by side. A side's
    score is its squared sum over its rows plus the penalty, and a split must raise the score of the whole node.
    Of splits equal up to rounding, the first wins.
    """
    first = np.searchsorted(of_feature, of_feature)
    last = np.searchsorted(of_feature, of_feature, "right") - 1

    def up_to(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        running = np.cumsum(values, axis=1)
        left = running - np.where(first > 0, running[:, first - 1], 0)
        return left, left[:, last]

    (left, total), (n_left, n) = up_to(sums), up_to(counts)
    right, n_right = total - left, n - n_left
    before = total ** 2 / np.maximum(n + penalty, 1e-300)
    gain = left ** 2 / np.maximum(n_left + penalty, 1e-300) + right ** 2 / np.maximum(n_right + penalty, 1e-300) - before
    gain = np.where((n_left > 0) & (n_right > 0), gain, -np.inf)
    most = gain.max(axis=1, keepdims=True)
    best = (gain >= most - 1e-9 * np.abs(most)).argmax(axis=1)
    node = np.arange(len(sums))
    good = most[:, 0] > 1e-9 * (1 + before[node, best])
    return (np.where(good, best, -1), left[node, best] / np.maximum(n_left[node, best] + penalty, 1e-300),
            right[node, best] / np.maximum(n_right[node, best] + penalty, 1e-300))


@dataclass
class PenalizedBoosting:
    """Squared-loss boosting from the mean label, whose leaves hold residual sum / (rows + ``penalty``).

    Features are cut into at most ``BINS`` bins by their quantiles; or, given ``middle_bins``, into that many
    by :func:`middle_cuts`. Sums are kept as blocks of bin numbers, rows, label sums and current predictions,
    cached after every tree and saved every ``save_every`` rounds.
    """

    features: str
    output: str
    label: str = "label"
    rounds: int = 100
    rate: float = 0.3
    depth: int = 6
    penalty: float = 1.0
    middle_bins: int | None = None
    save_every: int = 10

    def fit(self, train: DataFrame) -> BoostedModel:
        y = F.col(self.label).cast("double")
        mean = train.agg(F.avg(y)).first()[0]
        cuts = self._cuts(train)
        width, starts = len(cuts), np.cumsum([0, *(len(c) + 1 for c in cuts)])
        of_feature = np.repeat(np.arange(width), np.diff(starts))
        sums = materialize(train.select(codes(self.features, cuts).alias("codes"), y.alias("y")).groupBy("codes").agg(
            F.count(F.lit(1)).alias("n"), F.sum("y").alias("y")))
        parts = max(train.sparkSession.sparkContext.defaultParallelism, -(-sums.count() // TASK_SUMS))
        state = materialize(sums.repartition(parts).mapInArrow(_blocks(width, mean), _STATE))
        trees, before = [], state
        for number in range(1, self.rounds + 1):
            # The first pass over the new state computes it from the one before.
            trees.append(self._grow(state, cuts, starts, of_feature))
            before.unpersist()
            before, state = state, state.mapInArrow(_refit(trees[-1], self.rate, self.depth, width), _STATE)
            if number < self.rounds:
                state = state.persist() if number % self.save_every else materialize(state)
        before.unpersist()
        return BoostedModel(mean, self.rate, self.depth, trees, self.features, self.output)

    def _cuts(self, train: DataFrame) -> list[np.ndarray]:
        values = train.select(F.posexplode(vector_to_array(self.features)).alias("feature", "value"))
        if self.middle_bins is None:
            shares = [k / BINS for k in range(1, BINS)]
            found = dict(values.groupBy("feature").agg(F.percentile_approx("value", shares, 100 * BINS)).collect())
            return [np.unique(found[f]) for f in range(len(found))]
        bins = self.middle_bins

        def choose(counted: pa.Table) -> pa.Table:
            counted = counted.sort_by("value")
            return pa.table({"feature": counted["feature"][:1],
                             "cuts": [middle_cuts(counted["value"].to_numpy(), counted["n"].to_numpy(), bins)]})

        counted = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
        found = dict(counted.groupBy("feature").applyInArrow(choose, "feature int, cuts array<double>").collect())
        return [np.array(found[f]) for f in range(len(found))]

    def _grow(self, state: DataFrame, cuts: list[np.ndarray], starts: np.ndarray, of_feature: np.ndarray) -> Tree:
        size, bins = 2 ** (self.depth + 1) - 1, int(starts[-1])
        tree = Tree(np.full(size, -1), np.zeros(size), np.zeros(size, np.int64), np.zeros(size))
        for level in range(self.depth):
            found = (state.mapInArrow(_histogram(tree, level, starts), "place long, residual double, n long")
                     .groupBy("place").agg(F.sum("residual").alias("residual"), F.sum("n").alias("n")).toArrow())
            sums, counts = np.zeros(2**level * bins), np.zeros(2**level * bins)
            place = found["place"].to_numpy()
            sums[place], counts[place] = found["residual"].to_numpy(), found["n"].to_numpy()
            best, left, right = best_splits(sums.reshape(-1, bins), counts.reshape(-1, bins), of_feature, self.penalty)
            nodes = np.nonzero(best >= 0)[0]
            if not len(nodes):
                break
            at, chosen = nodes + 2**level - 1, best[nodes]
            tree.feature[at], tree.bin[at] = of_feature[chosen], chosen - starts[of_feature[chosen]]
            tree.threshold[at] = [cuts[f][b] for f, b in zip(tree.feature[at], tree.bin[at])]
            tree.value[2 * at + 1], tree.value[2 * at + 2] = left[nodes], right[nodes]
        return tree


def _blocks(width: int, mean: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                bins, n, y = unpack(part.column(0), width).T.astype(np.uint8), part.column(1).to_numpy(), part.column(2).to_numpy()
                yield pa.RecordBatch.from_pydict({"bins": [bins.tobytes()], "n": [n.tobytes()], "y": [y.tobytes()],
                                                  "fit": [np.full(len(y), mean).tobytes()]})

    return run


def _refit(tree: Tree, rate: float, depth: int, width: int):
    """The state with the predictions of ``tree`` added."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in batch.to_pylist()):
            bins = np.frombuffer(block["bins"], np.uint8).reshape(width, -1)
            fit = np.frombuffer(block["fit"]) + rate * tree.value[tree.places(bins, tree.bin, depth)]
            yield pa.RecordBatch.from_pylist([block | {"fit": fit.tobytes()}])

    return run


def _histogram(tree: Tree, level: int, starts: np.ndarray):
    """Residuals and rows per node of the tree's last level and bin, numbered node x bins + bin."""
    bins_each, width = int(starts[-1]), len(starts) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((2, 2**level * bins_each))
        for block in (b for batch in batches for b in batch.to_pylist()):
            bins, n = np.frombuffer(block["bins"], np.uint8).reshape(width, -1), np.frombuffer(block["n"], np.int64)
            residual = np.frombuffer(block["y"]) - n * np.frombuffer(block["fit"])
            node = tree.places(bins, tree.bin, level) - (2**level - 1)
            if node.min() < 0:  # rows that stand where a branch has ended
                here = node >= 0
                bins, n, residual, node = bins[:, here], n[here], residual[here], node[here]
            first = node * bins_each
            for f in range(width):
                place = first + (bins[f] + starts[f])
                sums += np.bincount(place, residual, len(sums))
                counts += np.bincount(place, n, len(sums))
        seen = np.nonzero(counts)[0]
        yield pa.RecordBatch.from_pydict({"place": seen, "residual": sums[seen], "n": counts[seen].astype(np.int64)})

    return run
