"""Extremely randomized trees: every split tries one random threshold per feature.

Fully grown trees have about a node per training row, too many to keep in one place.
So no tree is kept. The rows to predict go down the trees together with the training
rows: from the top by summed statistics while a node has more rows than a task should
hold, then each node's rows are brought together and its subtree is grown in one go.
Training rows with equal features can't be parted, so they are summed up first; and rows
to predict with equal features are predicted once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.session import materialize

#: Distinct training rows of a node that one task finishes.
NODE_ROWS = 500_000
#: Parts in which rows of a pure node are dealt, however many there are.
PARTS = 1024

_STATISTICS = "node long, feature int, low float, high float, y_low double, y_high double, n long, y double, left_n long, left_y double, size long, left_size long"
#: Rows of a block that come to the same node: their places in the block and their features. Training rows have no
#: block, but per distinct features the number of rows, the sum of their labels, the lowest and the highest.
_DEALT = "node long, part long, block long, at binary, x binary, sums binary"


def thresholds(key: list[int], low: np.ndarray, high: np.ndarray, among: np.ndarray | None = None) -> np.ndarray:
    """A random threshold per node (row) and feature, below the largest value; the same for the same ``key``.
    ``among`` marks the given nodes in the row of nodes to draw for, by default all."""
    among = np.ones(len(low), bool) if among is None else among
    drawn = np.random.default_rng(key).random((len(among), low.shape[1]))[among]
    drawn = (low + drawn * (high - low)).astype(np.float32)
    return np.where(drawn < high, drawn, low)


def best_features(low, high, n, y, left_n, left_y) -> np.ndarray:
    """Per node the feature whose threshold leaves the least squared error; -1 if no feature has two values."""
    right_n, right_y = n - left_n, y - left_y
    score = np.where((low < high) & (left_n > 0) & (right_n > 0),
                     left_y ** 2 / np.maximum(left_n, 1) + right_y ** 2 / np.maximum(right_n, 1), -np.inf)
    return np.where(np.isfinite(score).any(axis=1), score.argmax(axis=1), -1)


def grow(rows: np.ndarray, y: np.ndarray, asked: np.ndarray, key: list[int], times: np.ndarray | None = None,
         y_low: np.ndarray | None = None, y_high: np.ndarray | None = None) -> np.ndarray:
    """Grow a tree over ``rows`` until its leaves are pure; the mean label of the leaf that each ``asked`` row ends in.
    A row may stand for several (``times``) with equal features: ``y`` is then the sum of their labels.

    All nodes of a level are split at once. Nodes are numbered by their place in the tree, so the
    order of the rows doesn't matter.
    """
    x, times = np.ascontiguousarray(rows.T), np.ones(len(y)) if times is None else times
    y_low, y_high = y if y_low is None else y_low, y if y_high is None else y_high
    at, node, asked_node = np.arange(len(rows)), np.zeros(len(rows), np.int64), np.zeros(len(asked), np.int64)
    found, left_over, level = np.zeros(len(asked)), np.arange(len(asked)), 0
    varies = np.ones((1, len(x)), bool)  # features with one value in a node keep it below
    while len(left_over):
        starts = np.nonzero(np.diff(node, prepend=-1))[0]
        n, total = np.add.reduceat(times[at], starts), np.add.reduceat(y[at], starts)
        mixed = np.minimum.reduceat(y_low[at], starts) < np.maximum.reduceat(y_high[at], starts)
        feature, limit = np.full(len(starts), -1), np.zeros(len(starts), np.float32)
        stays = mixed[node]
        at, node = at[stays], node[stays]
        if len(at):
            inner, open_features = (mixed.cumsum() - 1)[node], varies[mixed].T.copy()
            low, high = np.zeros((2, *open_features.shape), np.float32)
            left_n, left_y = np.zeros((2, *open_features.shape))
            n_here, y_here, of_feature = times[at], y[at], {}
            for f in np.nonzero(open_features.any(axis=1))[0]:
                here = np.nonzero(open_features[f][inner])[0]
                value, of = x[f][at[here]], inner[here]
                starts = np.nonzero(np.diff(of, prepend=-1))[0]
                low[f, of[starts]], high[f, of[starts]] = np.minimum.reduceat(value, starts), np.maximum.reduceat(value, starts)
                of_feature[f] = here, value, of
            low, high = low.T, high.T
            limits = thresholds([*key, level], low, high, mixed)
            for f, (here, value, of) in of_feature.items():
                left = np.nonzero(value <= limits[:, f].copy()[of])[0]
                here, of = here[left], of[left]
                left_n[f], left_y[f] = np.bincount(of, n_here[here], len(low)), np.bincount(of, y_here[here], len(low))
            varies[mixed] = low < high
            best = best_features(low, high, n[mixed, None], total[mixed, None], left_n.T, left_y.T)
            feature[mixed], limit[mixed] = best, limits[np.arange(len(best)), best]
        ended = feature[asked_node] < 0
        found[left_over[ended]] = (total / n)[asked_node[ended]]
        left_over, asked_node = left_over[~ended], asked_node[~ended]
        stays = feature[node] >= 0
        at, node = at[stays], node[stays]
        node = 2 * node + (x[feature[node], at] > limit[node])
        asked_node = 2 * asked_node + (asked[left_over, feature[asked_node]] > limit[asked_node])
        order = np.argsort(node, kind="stable")
        at, node = at[order], node[order]
        first = np.diff(node, prepend=-1) > 0
        asked_node, varies = np.searchsorted(node[first], asked_node), varies[node[first] // 2]
        node = first.cumsum() - 1
        level += 1
    return found


@dataclass(frozen=True)
class Top:
    """Splits of the nodes above those that a task finishes: node -> (feature, threshold, first of its two children);
    and the mean label of nodes that are too large for a task but pure."""

    splits: dict[int, tuple[int, float, int]]
    means: dict[int, float]

    def places(self, rows: np.ndarray, tree: int) -> np.ndarray:
        """The node that each row comes to in a tree; the roots are numbered like the trees."""
        at, open_nodes = np.full(len(rows), tree, np.int64), [tree]
        while open_nodes:
            node = open_nodes.pop()
            if node in self.splits:
                feature, limit, child = self.splits[node]
                here = at == node
                at[here] = child + (rows[here, feature] > limit)
                open_nodes += [child, child + 1]
        return at


def _matrix(packed: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.float32).reshape(len(packed), -1)


def _packed(values: pa.Array) -> pa.Array:
    rows = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1).astype(np.float32)
    return pa.array([r.tobytes() for r in rows], pa.binary())


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (b for b in batches if b.num_rows):
        yield pa.RecordBatch.from_pydict({"n": [batch.num_rows], "x": [b"".join(batch.column(0).to_pylist())]})


def deal_rows(node: int, part: int, block: int | None, at: np.ndarray, rows: np.ndarray, sums: bytes | None) -> pa.RecordBatch:
    """One record of ``_DEALT``. Features are stored one after the other, which compresses well."""
    return pa.RecordBatch.from_arrays(
        [pa.array([node]), pa.array([part]), pa.array([block], pa.int64()), pa.array([at.tobytes()]),
         pa.array([rows[at].T.tobytes()]), pa.array([sums], pa.binary())], ["node", "part", "block", "at", "x", "sums"])


def dealt_rows(dealt: pa.Table) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, np.float32).reshape(-1, len(at) // 4).T
                           for x, at in zip(dealt["x"].to_pylist(), dealt["at"].to_pylist())])


class RandomTreesModel(Transformer):
    """Adds to rows the mean prediction of all trees, as the column ``output``."""

    def __init__(self, settings: RandomTrees, train: DataFrame):
        super().__init__()
        self.settings, self.train = settings, train

    def _transform(self, dataset: DataFrame) -> DataFrame:
        p = self.settings
        x = F.arrow_udf(_packed, "binary")(vector_to_array(p.features))
        train = self.train.select(x.alias("x"), F.col(p.label).cast("double").alias("y")).groupBy("x").agg(
            F.count(F.lit(1)).alias("n"), F.sum("y").alias("y"), F.min("y").alias("y_low"), F.max("y").alias("y_high"))
        train = materialize(train)
        dataset = dataset.withColumn("_asked", x)
        asked = dataset.select("_asked").distinct().mapInArrow(_pack, "n long, x binary")
        asked = materialize(asked.select(F.monotonically_increasing_id().alias("block"), "n", "x"))
        top, trees, seed = train.sparkSession.sparkContext.broadcast(p.grow_top(train)), p.trees, p.seed

        def places(rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
            """Every node that some of the rows come to, with the places of these rows."""
            for tree in range(trees):
                node = top.value.places(rows, tree)
                for one in np.unique(node).tolist():
                    yield one, np.nonzero(node == one)[0].astype(np.int32)

        def deal_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (b for b in batches if b.num_rows):
                rows = _matrix(batch.column(0).to_pylist())
                sums = np.stack([batch.column(i).to_numpy().astype(np.float64) for i in range(1, 5)])
                for node, at in places(rows):
                    if node not in top.value.means:
                        yield deal_rows(node, 0, None, at, rows, sums[:, at].tobytes())

        def deal_asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in (b for batch in batches for b in batch.to_pylist()):
                rows = np.frombuffer(block["x"], np.float32).reshape(block["n"], -1)
                for node, at in places(rows):
                    # Rows of a pure node need not meet.
                    yield deal_rows(node, block["block"] % PARTS if node in top.value.means else 0, block["block"], at, rows, None)

        def finish(table: pa.Table) -> pa.Table:
            node, of_known = table["node"][0].as_py(), table["block"].is_null()
            known, wanted = table.filter(of_known), table.filter(pc.invert(of_known))
            mean, ends = top.value.means.get(node), np.cumsum([len(at) // 4 for at in wanted["at"].to_pylist()])
            if not len(ends):
                predicted = []
            elif mean is None:
                n, y, low, high = np.concatenate([np.frombuffer(v).reshape(4, -1) for v in known["sums"].to_pylist()], axis=1)
                predicted = np.split(grow(dealt_rows(known), y, dealt_rows(wanted), [seed, node], n, low, high), ends[:-1])
            else:
                predicted = np.split(np.full(ends[-1], mean), ends[:-1])
            return pa.table({"node": wanted["node"], "block": wanted["block"], "at": wanted["at"],
                             "value": pa.array([v.tobytes() for v in predicted], pa.binary())})

        def add_up(found: pa.Table, asked: pa.Table) -> pa.Table:
            total, packed = np.zeros(asked["n"][0].as_py()), asked["x"][0].as_py()
            for row in found.sort_by("node").to_pylist():  # always in the same order, for the same sum
                total[np.frombuffer(row["at"], np.int32)] += np.frombuffer(row["value"])
            size = len(packed) // len(total)
            return pa.table({"_asked": pa.array([packed[i:i + size] for i in range(0, len(packed), size)], pa.binary()),
                             "_predicted": total / trees})

        # Growing takes long for the size of the rows, so each node gets a part, instead of parts joined up by size.
        values = (train.mapInArrow(deal_known, _DEALT).union(asked.mapInArrow(deal_asked, _DEALT))
                  .repartition(trees + len(top.value.splits), "node", "part").groupBy("node", "part")
                  .applyInArrow(finish, "node long, block long, at binary, value binary"))
        found = materialize(values.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(add_up, "_asked binary, _predicted double"))
        return dataset.join(found, "_asked").drop("_asked").withColumnRenamed("_predicted", p.output)


@dataclass
class RandomTrees:
    """``trees`` fully grown trees over all training rows.

    Rows to predict meet the training rows of their node in one task, so they should be spread over the features
    about like those.
    """

    features: str
    output: str
    label: str = "label"
    trees: int = 100
    seed: int = 1
    node_rows: int = NODE_ROWS

    def fit(self, train: DataFrame) -> RandomTreesModel:
        return RandomTreesModel(self, train)

    def grow_top(self, train: DataFrame) -> Top:
        """Split nodes of more than ``node_rows`` distinct rows, a level of all trees at a time. The driver holds the
        statistics of such nodes alone: about trees x rows / ``node_rows`` of them."""
        top = Top({}, {})
        large = list(range(self.trees)) if train.count() > self.node_rows else []
        next_node = self.trees
        while large:
            ranges = self._statistics(train, top, large, None)
            limits = {node: thresholds([self.seed, node], ranges["low"][i:i + 1], ranges["high"][i:i + 1])[0]
                      for i, node in enumerate(large)}
            found = self._statistics(train, top, large, limits)
            feature = best_features(*(found[c] for c in ("low", "high", "n", "y", "left_n", "left_y")))
            feature[found["y_low"][:, 0] == found["y_high"][:, 0]] = -1
            larger = []
            for i, (node, best) in enumerate(zip(large, feature)):
                if best >= 0:
                    top.splits[node] = int(best), float(limits[node][best]), next_node
                    sizes = found["left_size"][i, best], found["size"][i, best] - found["left_size"][i, best]
                    larger += [next_node + side for side in range(2) if sizes[side] > self.node_rows]
                    next_node += 2
                else:
                    top.means[node] = float(found["y"][i, 0] / found["n"][i, 0])
            large = larger
        return top

    def _statistics(self, train: DataFrame, top: Top, nodes: list[int], limits: dict[int, np.ndarray] | None) -> dict[str, np.ndarray]:
        """Per node and feature: ranges, rows and label sums, and those of the rows up to the threshold."""
        shared, trees, wanted = train.sparkSession.sparkContext.broadcast((top, limits)), self.trees, set(nodes)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            top, limits = shared.value
            for batch in batches:
                rows, sums = _matrix(batch.column(0).to_pylist()), np.stack([batch.column(i).to_numpy() for i in range(1, 5)])
                found = []
                for tree in range(trees):
                    at = top.places(rows, tree)
                    for node in wanted.intersection(np.unique(at).tolist()):
                        x, (n, y, y_low, y_high) = rows[at == node], sums[:, at == node]
                        left = x <= limits[node] if limits else np.zeros(x.shape, bool)
                        found += zip([node] * x.shape[1], range(x.shape[1]), x.min(0).tolist(), x.max(0).tolist(),
                                     [y_low.min()] * x.shape[1], [y_high.max()] * x.shape[1], [int(n.sum())] * x.shape[1],
                                     [y.sum()] * x.shape[1], (left * n[:, None]).sum(0).astype(int).tolist(),
                                     (left * y[:, None]).sum(0).tolist(), [len(x)] * x.shape[1], left.sum(0).tolist())
                if found:
                    names = [part.split()[0] for part in _STATISTICS.split(", ")]
                    types = [pa.int64(), pa.int32(), pa.float32(), pa.float32(), pa.float64(), pa.float64(), pa.int64(), pa.float64(),
                             pa.int64(), pa.float64(), pa.int64(), pa.int64()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

        table = (train.mapInArrow(run, _STATISTICS).groupBy("node", "feature")
                 .agg(*(how(c).alias(c) for c, how in {"low": F.min, "high": F.max, "y_low": F.min, "y_high": F.max, "n": F.sum,
                                                       "y": F.sum, "left_n": F.sum, "left_y": F.sum, "size": F.sum, "left_size": F.sum}.items()))
                 .toArrow().sort_by([("node", "ascending"), ("feature", "ascending")]))
        return {c: table[c].to_numpy().reshape(len(nodes), -1) for c in table.column_names[2:]}
