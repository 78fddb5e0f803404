"""Find benchmark items that leaked into a corpus, by greedy string tiling.

A leaked passage may be cut up and put in another order. So an item counts as
leaked by how much of it a text covers with non-overlapping common runs of words
(tiles), wherever in the text they stand, the longest run first.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.batches import TEXTS_AT_ONCE
from fareflow.session import table_path

#: Words in the shortest common run that counts.
MIN_TILE = 5
#: Share of an item's words that tiles must cover.
MIN_COVERAGE = 0.5
#: Benchmark characters looked up at a time; a larger benchmark takes more passes.
BLOCK_CHARS = 20_000_000

#: Bytes of ASCII punctuation and white space, as spaces; they part words.
_GAPS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    """Lower-case words without ASCII punctuation, as UTF-8."""
    return text.lower().encode().translate(_GAPS).split()


#: Characters of scripts without spaces: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
                       "\uf900-\ufaff\U00020000-\U0003ffff]")
#: Their punctuation, and white space beyond ASCII.
_WIDE_GAPS = re.compile("[\u3000-\u3004\u3008-\u3020\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")


def units_of(text: str) -> list[bytes]:
    """Words, and single characters where a script puts no spaces between words."""
    if not text.isascii() and _UNSPACED.search(text):
        text = _UNSPACED.sub(r" \g<0> ", _WIDE_GAPS.sub(" ", text))
    return words_of(text)


def rolling_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every ``length`` ids in a row."""
    n = max(0, len(ids) - length + 1)
    hashes = np.zeros(n, np.uint64)
    for at in range(length):
        hashes = hashes * np.uint64(0x100000001B3) + ids[at:at + n].astype(np.uint64)
    return hashes


def tiles(in_text: np.ndarray, in_item: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """Greedy tiling from the seeds at ``in_text[k]`` and ``in_item[k]``, common runs of
    ``length`` words: (start in text, start in item, words), the longest first.

    Neighbouring seeds on one diagonal are one run. The longest run that is left is
    marked; a run that overlaps a marked one keeps its free parts if they are long
    enough. Ties go to the run that starts first.
    """
    order = np.lexsort((in_text, in_text - in_item))
    text, item = in_text[order], in_item[order]
    new = np.concatenate([[True], (np.diff(text) != 1) | (np.diff(item) != 1)])
    starts = np.nonzero(new)[0]
    sizes = np.diff(np.concatenate([starts, [len(text)]])) + length - 1
    runs = [(-int(n), int(text[s]), int(item[s])) for s, n in zip(starts, sizes)]
    heapq.heapify(runs)
    found, text_used, item_used = [], set(), set()
    while runs:
        size, at, of = heapq.heappop(runs)
        free = [at + k not in text_used and of + k not in item_used for k in range(-size)]
        if all(free):
            found.append((at, of, -size))
            text_used.update(range(at, at - size))
            item_used.update(range(of, of - size))
            continue
        begin = 0
        for k in range(-size + 1):
            if k == -size or not free[k]:
                if k - begin >= length:
                    heapq.heappush(runs, (begin - k, at + begin, of + begin))
                begin = k + 1
    return found


class Benchmark:
    """Items by word numbers, with the places of every run of ``length`` words."""

    def __init__(self, items: list[tuple[int, str]], length: int):
        self.length, self.vocabulary = length, {}
        self.ids = [i for i, _ in items]
        words = [np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in units_of(text)], np.int64) for _, text in items]
        self.sizes = [len(w) for w in words]
        seeds = [rolling_hashes(w, length) for w in words]
        owner = np.repeat(np.arange(len(items)), [len(s) for s in seeds])
        place = np.concatenate([np.arange(len(s)) for s in seeds] or [np.empty(0, np.int64)])
        hashes = np.concatenate(seeds or [np.empty(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owner, self.place = hashes[order], owner[order], place[order]
        self.short = {}
        for size in range(1, length):
            owners = np.array([k for k, n in enumerate(self.sizes) if n == size], np.int64)
            if len(owners):
                whole = np.concatenate([rolling_hashes(words[k], size) for k in owners])
                order = np.argsort(whole, kind="stable")
                self.short[size] = whole[order], owners[order]

    def leaks(self, text: str, min_coverage: float) -> Iterator[tuple]:
        """(item id, tiles, covered words, item's words) of every item that the text covers enough."""
        number = self.vocabulary.get
        ids = np.fromiter(map(number, units_of(text), repeat(0)), np.int64)
        for size, (whole, owners) in self.short.items():
            runs = np.unique(rolling_hashes(ids, size))
            begins, ends = np.searchsorted(whole, runs, "left"), np.searchsorted(whole, runs, "right")
            for k in np.nonzero(begins < ends)[0]:
                for owner in owners[begins[k]:ends[k]]:
                    yield self.ids[owner], 1, size, size
        seeds = rolling_hashes(ids, self.length)
        first = np.searchsorted(self.hashes, seeds, "left")
        hit = np.nonzero((first < len(self.hashes)) & (self.hashes[np.minimum(first, len(self.hashes) - 1)] == seeds)
                         if len(self.hashes) else np.zeros(len(seeds), bool))[0]
        if not len(hit):
            return
        counts = np.searchsorted(self.hashes, seeds[hit], "right") - first[hit]
        at = np.repeat(hit, counts)
        of = np.repeat(first[hit], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        order = np.argsort(self.owner[of], kind="stable")
        at, of = at[order], of[order]
        owners, begins = np.unique(self.owner[of], return_index=True)
        for owner, a, b in zip(owners, np.split(at, begins[1:]), np.split(self.place[of], begins[1:])):
            found = tiles(a, b, self.length)
            covered = sum(size for _, _, size in found)
            if covered >= min_coverage * self.sizes[owner]:
                yield self.ids[owner], len(found), covered, self.sizes[owner]


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", min_tile: int = MIN_TILE,
               min_coverage: float = MIN_COVERAGE, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per text and benchmark item that leaked into it: tiles, covered words,
    the item's words and their ratio.

    Words are what ASCII punctuation and white space part, compared in lower case; in scripts
    without spaces, such as Chinese, each character counts as a word. An item shorter than
    ``min_tile`` words leaks where all its words stand in a row. Null texts never match. The benchmark is split by item hash into blocks of about ``block_chars``
    characters; each is sent to all tasks in turn and held against all texts, so
    memory stays bounded for a benchmark of any size.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).where(
        "text IS NOT NULL")
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")

    def against(index) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                    part = batch.slice(at, TEXTS_AT_ONCE)
                    rows = [(i, *leak) for i, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist())
                            for leak in index.value.leaks(text, min_coverage)]
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                         ["id", "item", "tiles", "covered", "words"])
        return run

    blocks = max(1, math.ceil(chars / block_chars))
    found = []
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == number).toArrow()
        index = spark.sparkContext.broadcast(
            Benchmark(list(zip(block["item"].to_pylist(), block["text"].to_pylist())), min_tile))
        found.append(texts.mapInArrow(against(index), "id long, item long, tiles long, covered long, words long"))
    return reduce(DataFrame.union, found).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), F.col("tiles").alias("n_tiles"),
        F.col("covered").alias("covered_words"), F.col("words").alias("item_words"),
        (F.col("covered") / F.col("words")).alias("coverage"))


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold most of a benchmark item."""
    return find_leaks(spark.read.parquet(table_path(tables_dir, "documents")),
                      spark.read.parquet(table_path(tables_dir, "benchmark")))
