"""Rank all documents for each of many items by the terms that they share.

Only the items' terms matter to a ranking, and many documents hold the same ones
equally often: copies, short texts, texts with a common phrase. So each document
is cut down to its bag of item terms, equal bags of documents of equal length
class are scored once, and the best classes are turned back into documents.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.llm.batches import map_texts
from fareflow.session import new_work_dir, table_path

TOP_DOCUMENTS = 10
#: How much a document's length counts, in hundredths.
LENGTH_PERCENT = 90
#: Characters of items that are searched for at once; bounds memory, not the number of items.
BLOCK_CHARS = 1_000_000
#: Scores of classes for items that a task holds at once, and candidates it keeps before it sorts them out.
SCORES_AT_ONCE, CANDIDATES_KEPT = 2_000_000, 1_000_000

#: Terms are digits, letters and all beyond ASCII. Other bytes part them.
_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str) -> list[bytes]:
    """The terms of ``text`` in order, A-Z in lower case."""
    return text.encode().translate(_BYTES).split()


class Items:
    """A block of items as the numbers of their terms."""

    def __init__(self, texts: list[tuple[int | None, str]]):
        terms: dict[int | None, set[bytes]] = defaultdict(set)
        for item, text in texts:
            terms[item].update(terms_of(text))
        self.ids, self.vocabulary = list(terms), {}
        pairs = np.array([(self.vocabulary.setdefault(t, len(self.vocabulary)), i)
                          for i, of in enumerate(terms.values()) for t in sorted(of)], np.int64).reshape(-1, 2)
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        self.items = pairs[:, 1]  # of term t from places starts[t] to starts[t + 1]
        self.starts = np.searchsorted(pairs[:, 0], np.arange(len(self.vocabulary) + 1))

    def bag(self, text: str) -> tuple[int, bytes]:
        """The number of all terms of ``text``; and the items' terms in it with their counts."""
        terms = terms_of(text)
        numbers = [t for t in map(self.vocabulary.get, terms) if t is not None]
        return len(terms), np.stack(np.unique(numbers, return_counts=True)).astype("<i4").T.tobytes()

    def scores(self, bags: list[bytes], m: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The score of every bag (row) for every item (column). All sums are whole numbers
        below 2^53, which doubles hold exactly."""
        rows = np.repeat(np.arange(len(bags)), [len(b) // 8 for b in bags])
        term, tf = np.frombuffer(b"".join(bags), "<i4").astype(np.int64).reshape(-1, 2).T
        part = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[rows]))
        each = self.starts[term + 1] - self.starts[term]
        first = np.repeat(self.starts[term] - (np.cumsum(each) - each), each)
        item = self.items[first + np.arange(len(first))]
        size = len(bags) * len(self.ids)
        return np.bincount(np.repeat(rows, each) * len(self.ids) + item, np.repeat(part, each), size).reshape(
            len(bags), -1).astype(np.int64)


def best(items: np.ndarray, scores: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` highest scores of every item, equal ones by id."""
    order = np.lexsort((ids, -scores, items))
    new = np.diff(items[order], prepend=-1) != 0
    place = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return order[place < top]


def _scorer(items, weights, top: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The function from classes (m, bag, ids of members in order) to their best documents for each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = items.value, max(1, SCORES_AT_ONCE // max(1, len(items.value.ids)))
        kept = [np.empty(0, np.int64)] * 3  # item, score, document
        least, waiting, held = np.ones(len(block.ids), np.int64), [kept], 0

        def settle() -> None:
            nonlocal kept, waiting, held
            kept = [np.concatenate(part) for part in zip(*waiting)]
            chosen = best(*kept, top)
            kept = [part[chosen] for part in kept]
            full, counts = np.unique(kept[0], return_counts=True)
            last = np.cumsum(counts) - 1
            least[full[counts == top]] = kept[1][last[counts == top]]
            waiting, held = [kept], 0

        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                scores = block.scores(part.column(1).to_pylist(), part.column(0).to_numpy(), weights.value)
                members = part.column(2)
                starts, ids = members.offsets.to_numpy().astype(np.int64), members.values.to_numpy()
                of, item = np.nonzero(scores >= least)
                score, first = scores[of, item], ids[starts[of]]
                chosen = best(item, score, first, top)  # no document of a lower class can be among the best
                of, item, score = of[chosen], item[chosen], score[chosen]
                each = starts[of + 1] - starts[of]
                place = np.repeat(starts[of] - (np.cumsum(each) - each), each) + np.arange(each.sum())
                waiting.append([np.repeat(item, each), np.repeat(score, each), ids[place]])
                held += len(place)
                if held >= CANDIDATES_KEPT or at == 0:
                    settle()
        settle()
        yield pa.RecordBatch.from_arrays(
            [pa.array([block.ids[i] for i in kept[0].tolist()], pa.int64()), pa.array(kept[2]), pa.array(kept[1])],
            ["item", "id", "score"])

    return run


def _count_documents(terms: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The function from bags to the number of them that hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(terms, np.int64)
        for batch in batches:
            found += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4")[::2], minlength=terms)
        held = np.nonzero(found)[0]
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], ["term", "df"])

    return run


def rank_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", top: int = TOP_DOCUMENTS,
                   block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``top`` documents with the highest score above 0 for each item: item, rank, id, score.

    With N documents that have a term, L terms in all, n in this document, df documents that hold a term
    and tf times that it stands in this one, a term weighs w = floor(1000 ln((2N + 2) / (2df + 1))), a
    document has m = 100 - b + b n N / L (b: ``LENGTH_PERCENT``), and its score is the sum of
    w (10^9 tf / (1000 tf + 8m)) over the item's terms, each division rounded down. Equal scores go by id.

    Ids are integers. Null texts have no terms; documents without an id count in N, L and df alone. Rows
    that repeat a document's id are documents of their own; those that repeat an item's id add their terms
    to it. Items are searched for in blocks of about ``block_chars`` characters, each sent to all tasks.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "lexical-search")
    send = spark.sparkContext.broadcast
    asked = items.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).where(
        "text IS NOT NULL")
    blocks = max(1, math.ceil((asked.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars))
    texts, found = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), []
    for number in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == number).toArrow()
        block = Items(list(zip(rows["item"].to_pylist(), rows["text"].to_pylist())))
        shared = send(block)
        map_texts(F.col("id"), F.col("text"), texts, "n long, bag binary",
                  lambda shared=shared: shared.value.bag).write.parquet(f"{folder}/bags-{number}")
        bags = spark.read.parquet(f"{folder}/bags-{number}")
        total, length = bags.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
        weights = np.full(len(block.vocabulary), 0, np.int64)
        counts = (bags.select("bag").mapInArrow(_count_documents(len(weights)), "term long, df long")
                  .groupBy("term").agg(F.sum("df").alias("df")))
        for term, df in counts.collect():
            weights[term] = math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1)))
        # Grouping hashes first and compares whole bags only where hashes agree. A class needs its first
        # members alone, which Spark picks before the shuffle, so one that holds most documents stays small.
        classes = (bags.where("id IS NOT NULL AND length(bag) > 0")
                   .withColumn("m", F.expr(f"{100 - LENGTH_PERCENT} + ({LENGTH_PERCENT} * n * {total}L) DIV {length}L"))
                   .withColumn("hash", F.xxhash64("bag", "m")))
        same = ["hash", "m", "bag"]
        classes = (classes.withColumn("place", F.row_number().over(Window.partitionBy(*same).orderBy("id")))
                   .where(F.col("place") <= top).groupBy(*same).agg(F.sort_array(F.collect_list("id")).alias("ids")))
        found.append(classes.select("m", "bag", "ids").mapInArrow(
            _scorer(shared, send(weights), top), "item long, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return (reduce(DataFrame.union, found).withColumn("rank", rank).where(F.col("rank") <= top)
            .select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score"))


def document_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents closest to each benchmark item."""
    return rank_documents(spark.read.parquet(table_path(tables_dir, "documents")),
                          spark.read.parquet(table_path(tables_dir, "benchmark")))
