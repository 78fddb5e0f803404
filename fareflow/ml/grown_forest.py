"""Random forests grown until no leaf can be split, however many rows and nodes there are.

Feature values are replaced by their place among the distinct values of the feature, and
training rows with equal features are summed up: a tree can't part them. Each tree draws its
own bootstrap weights. A tree is split from the top by summed statistics while a node has more
sums than a task should hold; the rest of each node is grown by one task. The finished subtrees
stay a table, which is joined with the rows to predict, so neither the driver nor a task ever
holds the forest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.ml.random_trees import Top
from fareflow.session import materialize

#: Distinct values of a feature that are told apart; of more, evenly spread ones are.
VALUES = 4096
#: Sums of a node that one task finishes.
NODE_ROWS = 500_000
#: Rows to predict that one task takes down a subtree.
ASKED_ROWS = 2_000_000
#: Leaf values are kept as whole multiples of 1 / UNIT, so that their sum doesn't depend on its order.
UNIT = 2.0**20
#: Chance of being drawn at most 0, 1, 2... times when as many rows are drawn as there are.
_DRAWN = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 16)]))

_TREES = "tree long, node long, depth int, feature binary, cut binary, child binary, value binary"


def _record(width: int) -> np.dtype:
    """Training rows with equal features: how many, the sum of their labels, and the label if they have only one."""
    return np.dtype([("x", np.int16, width), ("n", np.int32), ("y", np.float64), ("only", np.float64)])


def bootstrap_weights(keys: np.ndarray, trees: int, seed: int) -> np.ndarray:
    """How often each tree (column) draws each row (by its 64-bit key)."""
    steps = (np.arange(1, trees + 1, dtype=np.uint64) + np.uint64(seed << 20)) * np.uint64(0x9E3779B97F4A7C15)
    z = keys.view(np.uint64)[:, None] + steps
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(_DRAWN, (z >> np.uint64(11)) * 2.0**-53).astype(np.int32)


def _score(left_n, left_y, n, y) -> np.ndarray:
    """Higher the less squared error a split leaves; minus infinity if a side is empty."""
    right_n = n - left_n
    score = left_y**2 / np.maximum(left_n, 1) + (y - left_y) ** 2 / np.maximum(right_n, 1)
    return np.where((left_n > 0) & (right_n > 0), score, -np.inf)


def _best_by_table(n: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Score and place of the best cut per node, from rows and label sums per node and value."""
    n, y = n.cumsum(axis=1), y.cumsum(axis=1)
    score = _score(n, y, n[:, -1:], y[:, -1:])
    best = score.argmax(axis=1)
    return score[np.arange(len(score)), best], best


def _best_by_order(node, code, n, y, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """The same for features with many values, from the rows ordered by node and value."""
    bits = int(len(node)).bit_length()
    key = np.sort((((node << 13) | code) << bits) | np.arange(len(node)))
    row, key = key & ((1 << bits) - 1), key >> bits
    at = key >> 13
    starts = np.searchsorted(at, np.arange(nodes))
    n, y = n[row].cumsum(), y[row].cumsum()
    ends = np.append(starts[1:], len(at)) - 1
    before_n, before_y = np.append(0, n[ends[:-1]]), np.append(0, y[ends[:-1]])
    last = np.nonzero(np.diff(key, append=-1))[0]  # of rows with equal node and value
    of = at[last]
    score = _score(n[last] - before_n[of], y[last] - before_y[of], (n[ends] - before_n)[of], (y[ends] - before_y)[of])
    first = np.searchsorted(of, np.arange(nodes))
    most, best = np.maximum.reduceat(score, first), np.zeros(nodes, np.int64)
    top = np.nonzero(score == most[of])[0][::-1]
    best[of[top]] = key[last[top]] & 8191
    return most, best


def grow(rows: np.ndarray, levels: int) -> dict[str, np.ndarray]:
    """Grow a tree over ``rows`` (see :func:`_record`), all nodes of a level at once, until its leaves have one label
    or equal features, or after ``levels`` splits.

    Per node: the feature to split by (-1 for a leaf), the last value that goes left, the first of its two children
    and the mean label.
    """
    x, n, y, only = np.ascontiguousarray(rows["x"].T).astype(np.int64), rows["n"].astype(np.float64), rows["y"], rows["only"]
    values = x.max(axis=1) + 1
    node, nodes, size, found = np.zeros(len(n), np.int64), 1, 1, []
    while nodes:
        count, total = np.bincount(node, n, nodes), np.bincount(node, y, nodes)
        label = np.empty(nodes)
        label[node] = only
        open_node = np.bincount(node, only != label[node], nodes) > 0 if len(found) < levels else np.zeros(nodes, bool)
        best, feature, cut = np.full(nodes, -np.inf), np.full(nodes, -1), np.zeros(nodes, np.int64)
        for f in range(len(x)) if open_node.any() else ():
            if nodes * values[f] <= 4 * len(node) + 4096:
                at = node * values[f] + x[f]
                score, place = _best_by_table(*(np.bincount(at, w, nodes * values[f]).reshape(nodes, -1) for w in (n, y)))
            else:
                score, place = _best_by_order(node, x[f], n, y, nodes)
            better = score > best
            best[better], feature[better], cut[better] = score[better], f, place[better]
        feature[~open_node] = -1
        splits = feature >= 0
        stays = splits[node]
        x, n, y, only, node = x[:, stays], n[stays], y[stays], only[stays], node[stays]
        code = x[feature[node], np.arange(len(node))]
        right = code > cut[node]
        # Values that no row of the node has are shared out between the two sides.
        following = np.full(nodes, np.iinfo(np.int64).max)
        np.minimum.at(following, node[right], code[right])
        cut = np.where(splits, (cut + following - 1) // 2, 0)
        child = np.where(splits, size + 2 * (splits.cumsum() - 1), 0)
        found.append((feature, cut, child, np.rint(total / count * UNIT)))
        node = child[node] + right - size
        nodes = 2 * int(splits.sum())
        size += nodes
    kinds = {"feature": np.int8, "cut": np.int16, "child": np.int32, "value": np.int64}
    return {"depth": len(found) - 1} | {name: np.concatenate(part).astype(kind) for (name, kind), part in zip(kinds.items(), zip(*found))}


def leaf_values(tree: dict[str, np.ndarray], depth: int, x: np.ndarray) -> np.ndarray:
    """The value of the leaf that each row of ``x`` ends in."""
    at, moving = np.zeros(len(x), np.int64), np.arange(len(x))
    for _ in range(depth):
        here = at[moving]
        feature = tree["feature"][here]
        inner = feature >= 0
        moving, here, feature = moving[inner], here[inner], feature[inner]
        at[moving] = tree["child"][here] + (x[moving, feature] > tree["cut"][here])
    return tree["value"][at]


def codes(features: str, cuts: list[np.ndarray]) -> Column:
    """The feature vector as packed places of its values among the cuts."""
    @F.arrow_udf("binary")
    def encode(values: pa.Array) -> pa.Array:
        rows = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)
        places = np.stack([np.searchsorted(c, rows[:, f]) for f, c in enumerate(cuts)], axis=1).astype(np.int16)
        return pa.array([p.tobytes() for p in places], pa.binary())

    return encode(vector_to_array(features))


def unpack(packed: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.int16).reshape(-1, width)


@dataclass
class GrownForest:
    """``trees`` regression trees, each on a bootstrap sample of the training rows, every split choosing among all
    features by squared error. Rows are told apart by ``id_col``: the same ids and seed give the same forest."""

    features: str
    output: str
    label: str = "label"
    id_col: str = "row_id"
    trees: int = 100
    max_depth: int = 30
    seed: int = 1
    node_rows: int = NODE_ROWS

    def fit(self, train: DataFrame) -> GrownForestModel:
        cuts = self._cuts(train)
        width, trees, seed, max_depth = len(cuts), self.trees, self.seed, self.max_depth
        rows = train.select(codes(self.features, cuts).alias("codes"), F.xxhash64(F.col(self.id_col).cast("string")).alias("key"),
                            F.col(self.label).cast("double").alias("y"))

        def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                x, y = unpack(batch.column(0), width), batch.column(2).to_numpy()[:, None]
                starts = np.nonzero(np.append(True, (x[1:] != x[:-1]).any(axis=1)))[0]
                drawn = bootstrap_weights(batch.column(1).to_numpy(), trees, seed)
                n, total = np.add.reduceat(drawn, starts), np.add.reduceat(drawn * y, starts)
                low = np.minimum.reduceat(np.where(drawn > 0, y, np.inf), starts)
                high = np.maximum.reduceat(np.where(drawn > 0, y, -np.inf), starts)
                sums = np.empty(n.shape, _record(width))
                sums["x"], sums["n"], sums["y"], sums["only"] = x[starts][:, None], n, total, np.where(low == high, low, np.nan)
                parts = [sums[n[:, t] > 0, t] for t in range(trees)]
                yield pa.RecordBatch.from_pydict({"node": np.arange(trees), "n": [len(p) for p in parts],
                                                  "sums": pa.array([p.tobytes() for p in parts], pa.binary())})

        # Equal rows come together, so that most of them meet in one batch. Where they don't, there are two sums.
        drawn = materialize(rows.repartition("codes").sortWithinPartitions("codes").mapInArrow(draw, "node long, n long, sums binary"))
        top, depths = self._grow_top(drawn, cuts)
        shared = train.sparkSession.sparkContext.broadcast((top, depths))

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            top, _ = shared.value
            for tree, sums in _blocks(batches, width):
                node = top.places(sums["x"], tree)
                for one in np.unique(node).tolist():
                    yield pa.RecordBatch.from_pydict({"tree": [tree], "node": [one], "sums": [sums[node == one].tobytes()]})

        def finish(table: pa.Table) -> pa.Table:
            tree, node = table["tree"][0].as_py(), table["node"][0].as_py()
            above = shared.value[1].get(node, 0)
            grown = grow(np.frombuffer(b"".join(table["sums"].to_pylist()), _record(width)), max_depth - above)
            return pa.table({"tree": [tree], "node": [node], "depth": pa.array([above + grown.pop("depth")], pa.int32()),
                             **{name: pa.array([part.tobytes()], pa.binary()) for name, part in grown.items()}})

        # Growing takes long for the size of the sums, so each node gets a part, instead of parts joined up by size.
        dealt = drawn.mapInArrow(deal, "tree long, node long, sums binary").repartition(trees + len(top.splits), "node")
        subtrees = materialize(dealt.groupBy("node").applyInArrow(finish, _TREES))
        return GrownForestModel(subtrees, top, cuts, trees, self.features, self.output)

    def _cuts(self, train: DataFrame) -> list[np.ndarray]:
        """Per feature, the middles between its distinct values."""
        values = train.select(F.posexplode(vector_to_array(self.features)).alias("feature", "value")).distinct()
        shares = [k / VALUES for k in range(VALUES + 1)]
        found = dict(values.groupBy("feature").agg(F.percentile_approx("value", shares, 100 * VALUES)).collect())
        distinct = [np.unique(found[f]) for f in range(len(found))]
        return [(v[1:] + v[:-1]) / 2 for v in distinct]

    def _grow_top(self, drawn: DataFrame, cuts: list[np.ndarray]) -> tuple[Top, dict[int, int]]:
        """Split nodes of more than ``node_rows`` sums, a level of all trees at a time; and the depth of the nodes
        below. The driver gets one row per such node."""
        top, depths, next_node = Top({}, {}), {}, self.trees
        large = [r[0] for r in drawn.groupBy("node").agg(F.sum("n").alias("n")).where(F.col("n") > self.node_rows).collect()]
        while large:
            larger = []
            for r in sorted(self._top_splits(drawn, top, large, cuts)):
                depth = depths.get(r.node, 0) + 1
                top.splits[r.node] = r.feature, r.cut, next_node
                depths[next_node] = depths[next_node + 1] = depth
                larger += [next_node + side for side, n in enumerate((r.left_rows, r.right_rows))
                           if n > self.node_rows and depth < self.max_depth]
                next_node += 2
            large = larger
        return top, depths

    def _top_splits(self, drawn: DataFrame, top: Top, nodes: list[int], cuts: list[np.ndarray]) -> list:
        width, starts = len(cuts), np.cumsum([0, *(len(c) + 1 for c in cuts)])
        shared = drawn.sparkSession.sparkContext.broadcast((top, set(nodes)))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            top, wanted = shared.value
            found: dict[int, np.ndarray] = {}
            for tree, sums in _blocks(batches, width):
                at = top.places(sums["x"], tree)
                for node in wanted.intersection(np.unique(at).tolist()):
                    here = sums[at == node]
                    place = (here["x"] + starts[:-1]).ravel()
                    found[node] = found.get(node, 0) + np.stack([
                        np.bincount(place, w, starts[-1]) for w in (np.repeat(here["n"], width), np.repeat(here["y"], width), None)])
            for node, (n, y, rows) in found.items():
                place = np.nonzero(rows)[0]
                yield pa.RecordBatch.from_pydict({"node": np.full(len(place), node), "place": place, "n": n[place], "y": y[place],
                                                  "rows": rows[place]})

        def choose(table: pa.Table) -> pa.Table:
            n, y, rows = np.zeros((3, starts[-1]))
            place = table["place"].to_numpy()
            n[place], y[place], rows[place] = (table[c].to_numpy() for c in ("n", "y", "rows"))
            parts = [slice(a, b) for a, b in zip(starts, starts[1:])]
            score, cut = (np.concatenate(v) for v in zip(*(_best_by_table(n[None, p], y[None, p]) for p in parts)))
            feature = int(score.argmax())
            left, right = np.split(rows[parts[feature]], [cut[feature] + 1])
            middle = int(cut[feature] + (right > 0).argmax() // 2)  # as in grow()
            left, right = int(left.sum()), int(right.sum())
            return pa.table({"node": table["node"][:1], "feature": pa.array([feature], pa.int32()), "cut": pa.array([middle], pa.int32()),
                             "left_rows": [left], "right_rows": [right]})

        return (drawn.mapInArrow(count, "node long, place long, n double, y double, rows double").groupBy("node", "place")
                .agg(F.sum("n").alias("n"), F.sum("y").alias("y"), F.sum("rows").alias("rows")).groupBy("node")
                .applyInArrow(choose, "node long, feature int, cut int, left_rows long, right_rows long")
                .where("left_rows > 0 AND right_rows > 0").collect())


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for tree, sums in zip(batch.column(0).to_pylist(), batch.column(2)):
            yield tree, np.frombuffer(sums.as_py(), _record(width))


class GrownForestModel(Transformer, MLWritable, MLReadable):
    """Adds to rows the mean prediction of all trees, as the column ``output``.

    The rows are read twice: once for their distinct features, which are predicted, and once to attach the predictions.
    """

    def __init__(self, subtrees: DataFrame, top: Top, cuts: list[np.ndarray], trees: int, features: str, output: str):
        super().__init__()
        self.subtrees, self.top, self.cuts, self.trees = subtrees, top, cuts, trees
        self.features, self.output = features, output

    def depths(self) -> list[int]:
        """Depth of each tree (a lone leaf has depth 0)."""
        return [r.depth for r in self.subtrees.groupBy("tree").agg(F.max("depth").alias("depth")).orderBy("tree").collect()]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        top, trees, width = dataset.sparkSession.sparkContext.broadcast(self.top), self.trees, len(self.cuts)
        coded = dataset.withColumn("_codes", codes(self.features, self.cuts))

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_pydict({"n": [batch.num_rows], "x": [b"".join(batch.column(0).to_pylist())]})

        asked = coded.select("_codes").distinct().mapInArrow(pack, "n long, x binary").where("n > 0")
        asked = materialize(asked.select(F.monotonically_increasing_id().alias("block"), "n", "x"))
        parts = 1 + (asked.agg(F.sum("n")).first()[0] or 0) // ASKED_ROWS

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, packed in ((b, x) for batch in batches for b, x in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())):
                x = np.frombuffer(packed, np.int16).reshape(-1, width)
                for tree in range(trees):
                    node = top.value.places(x, tree)
                    for one in np.unique(node).tolist():
                        at = np.nonzero(node == one)[0].astype(np.int32)
                        yield pa.RecordBatch.from_pydict({"node": [one], "part": [block % parts], "block": [block], "at": [at.tobytes()],
                                                          "x": [x[at].tobytes()]})

        def predict(asked: pa.Table, subtree: pa.Table) -> pa.Table:
            kinds = {"feature": np.int8, "cut": np.int16, "child": np.int32, "value": np.int64}
            asked, values = asked.slice(0, asked.num_rows if subtree.num_rows else 0), []  # a tree that drew no row has no say
            if asked.num_rows:
                tree = {name: np.frombuffer(subtree[name][0].as_py(), kind) for name, kind in kinds.items()}
                depth = subtree["depth"][0].as_py()
                values = [leaf_values(tree, depth, np.frombuffer(x, np.int16).reshape(-1, width)).tobytes() for x in asked["x"].to_pylist()]
            return pa.table({"block": asked["block"], "at": asked["at"], "value": pa.array(values, pa.binary())})

        def add_up(found: pa.Table, asked: pa.Table) -> pa.Table:
            x = np.frombuffer(asked["x"][0].as_py(), np.int16).reshape(-1, width)
            total, trees = np.zeros((2, len(x)), np.int64)
            for at, value in ((np.frombuffer(a, np.int32), v) for a, v in zip(found["at"].to_pylist(), found["value"].to_pylist())):
                total[at] += np.frombuffer(value, np.int64)
                trees[at] += 1
            return pa.table({"_codes": pa.array([row.tobytes() for row in x], pa.binary()), "_predicted": total / (UNIT * trees)})

        spread = self.subtrees.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
        values = (asked.mapInArrow(deal, "node long, part long, block long, at binary, x binary").groupBy("node", "part")
                  .cogroup(spread.groupBy("node", "part")).applyInArrow(predict, "block long, at binary, value binary"))
        found = materialize(values.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(add_up, "_codes binary, _predicted double"))
        return coded.join(found, "_codes").drop("_codes").withColumnRenamed("_predicted", self.output)

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader()


class _ForestWriter(MLWriter):
    def __init__(self, model: GrownForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        m = self.model
        m.subtrees.write.parquet(f"{path}/data")
        DefaultParamsWriter.saveMetadata(m, path, self.sparkSession, {"forest": {
            "splits": [[node, *split] for node, split in m.top.splits.items()], "cuts": [c.tolist() for c in m.cuts],
            "trees": m.trees, "features": m.features, "output": m.output}})


class _ForestReader(MLReader):
    def load(self, path: str) -> GrownForestModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        kept = metadata["forest"]
        top = Top({node: tuple(split) for node, *split in kept["splits"]}, {})
        model = GrownForestModel(self.sparkSession.read.parquet(f"{path}/data"), top, [np.array(c) for c in kept["cuts"]],
                                 kept["trees"], kept["features"], kept["output"])
        return model._resetUid(metadata["uid"])
