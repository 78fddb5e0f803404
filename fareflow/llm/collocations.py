"""Phrases whose words keep together, mined with partitioned suffix trees.

A suffix here is a word and up to four that follow it. A tree of all suffixes has
a node for every phrase, and the number of leaves below a node is how often its
phrase occurs. The tree of a corpus fits no machine, so it is cut vertically:

1. The first words of suffixes are counted. A prefix that occurs too seldom for a
   result is dropped, one with too many leaves for a task is made a word longer.
2. The prefixes that are left are dealt to groups of about equal size, and each
   group's subtrees are built on their own. Nodes read their counts off the leaves.
3. Each phrase is cut in two at every place and scored by its weakest cut.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.session import new_work_dir, table_path

#: Most words of a phrase, and so the depth of the trees.
DEPTH = 5
MIN_COUNT = 100
TOP_PHRASES = 2000
#: Leaves that one group of subtrees is planned for, about 150 MB. A prefix with more than half of them is made
#: longer, so that dealing prefixes by hash keeps the groups near this size. Longer prefixes take another pass.
LEAVES_PER_GROUP = 1_000_000
#: Words that a task counts together before it sends them on.
WORDS_AT_ONCE = 1_000_000
#: Bits of the maps that name frequent and heavy prefixes; their size does not grow with the corpus. Two prefixes
#: in one bit cost a needless count or a longer prefix, never a wrong result.
MAP_BITS = 1 << 26
#: Parts in which a language's phrases are ranked before the best of each meet.
RANK_PARTS = 64

_BREAK = b"\xff"  # no byte of UTF-8 text
_BYTES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r\t", b"abcdefghijklmnopqrstuvwxyz" + _BREAK * 10 + b" ")
_COUNTS = "lang string, phrase string, n long"


def _mix(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of prefixes made one word longer."""
    mixed = (prefix ^ word) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(32))


class _Codes(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        return code


@dataclass
class Block:
    """Word codes of some texts in a row, 0 between pieces; ``own`` is false for words that only follow
    others and are counted elsewhere."""

    words: _Codes = field(default_factory=lambda: _Codes({_BREAK: 0}))
    langs: _Codes = field(default_factory=_Codes)
    parts: list[np.ndarray] = field(default_factory=list)
    owned: list[int] = field(default_factory=list)
    lang_of: list[int] = field(default_factory=list)
    size: int = 0

    def add(self, lang: str, words: list[bytes], own: int) -> None:
        self.parts.append(np.fromiter(map(self.words.__getitem__, [*words, _BREAK]), np.int64, len(words) + 1))
        self.owned.append(own)
        self.lang_of.append(self.langs[lang])
        self.size += len(words)

    def close(self) -> None:
        """Join the parts. Codes and hashes reach ``DEPTH`` places beyond the end."""
        sizes = np.array([len(p) for p in self.parts])
        starts = np.cumsum(sizes) - sizes
        self.code = np.concatenate([*self.parts, np.zeros(DEPTH, np.int64)])
        self.lang = np.repeat(self.lang_of, sizes)
        self.own = np.arange(len(self.lang)) - np.repeat(starts, sizes) < np.repeat(self.owned, sizes)
        self.own &= self.code[:len(self.lang)] > 0
        self.hash = np.fromiter(map(xxhash.xxh3_64_intdigest, self.words), np.uint64, len(self.words))[self.code]
        self.lang_hash = np.fromiter(map(xxhash.xxh3_64_intdigest, self.langs), np.uint64, len(self.langs))[self.lang]

    def prefix_buckets(self) -> Iterator[np.ndarray]:
        """At every place, the map bit of the one word there, then of two words, and so on."""
        mixed, n = self.lang_hash, len(self.lang)
        for at in range(DEPTH):
            mixed = _mix(mixed, self.hash[at:at + n])
            yield (mixed & np.uint64(MAP_BITS - 1)).astype(np.int64)


def word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Blocks of about ``WORDS_AT_ONCE`` words of (language, text) rows. A longer text
    goes over several; each then also holds the few words that follow its own."""
    block = Block()
    for batch in batches:
        for lang, text in zip(*batch.columns):
            words = text.as_py().encode().translate(_BYTES).replace(_BREAK, b" \xff ").split()
            for at in range(0, len(words), WORDS_AT_ONCE):
                block.add(lang.as_py(), words[at:at + WORDS_AT_ONCE + DEPTH - 1], WORDS_AT_ONCE)
                if block.size >= WORDS_AT_ONCE:
                    block.close()
                    yield block
                    block = Block()
    if block.size:
        block.close()
        yield block


@dataclass(frozen=True)
class PrefixMaps:
    """Bit maps of what is known of prefixes by their number of words: which occur
    often enough for a result, and which have too many leaves for one group."""

    frequent: dict[int, np.ndarray]
    heavy: dict[int, np.ndarray]


def _has(bits: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    return (bits[buckets >> 3] >> (buckets & 7).astype(np.uint8) & 1).astype(bool)


def suffixes(block: Block, known: PrefixMaps, count_words: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """At every place the words to send on, 0 for none; the bucket of the prefix that
    decides the group, and that prefix's words. With ``count_words``, the prefixes of
    that many words that are still to be counted instead of whole suffixes."""
    buckets = block.prefix_buckets()
    at, n, none = next(buckets), len(block.lang), np.zeros(len(block.lang), np.int32)
    if count_words == 1:
        return block.own.astype(np.int32), at, none
    good = np.concatenate([(block.code[:n] > 0) & _has(known.frequent[1], at), np.zeros(DEPTH, bool)])
    pair, at = good[:n] & good[1:n + 1], next(buckets)
    if count_words == 2:
        return 2 * (pair & block.own).astype(np.int32), at, none
    pair = np.concatenate([pair & _has(known.frequent[2], at), np.zeros(DEPTH, bool)])
    run, more = none + 1, np.ones(n, bool)
    for step in range(DEPTH - 1):
        more &= pair[step:step + n]
        run += more
    run[~block.own] = 0
    split, bucket = none + 2, at
    for words in range(2, DEPTH):
        longer = next(buckets)
        if words in known.heavy:
            deeper = (split == words) & _has(known.heavy[words], at)
            split[deeper] += 1
            bucket = np.where(deeper, longer, bucket)
        at = longer
    if count_words:
        return np.where((run >= count_words) & (split >= count_words), count_words, 0), bucket, none
    return np.where(run > split, run, 0), bucket, split


def tally(block: Block, length: np.ndarray, **more: np.ndarray) -> pa.RecordBatch:
    """The distinct word runs of ``length`` words, with how often each occurs in the block.
    Each has its values of ``more``, which follow from its words."""
    places = np.nonzero(length)[0]
    codes = [np.where(at < length[places], block.code[places + at], 0) for at in range(DEPTH)]
    key = block.lang[places] << 42 | codes[0] << 21 | codes[1], codes[2] << 42 | codes[3] << 21 | codes[4]
    order = np.lexsort(key[::-1]) if length.max(initial=0) > 2 else np.argsort(key[0], kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = np.diff(key[0][order]) != 0
    new[1:] |= np.diff(key[1][order]) != 0
    first = np.nonzero(new)[0]
    counts, chosen = np.diff(np.append(first, len(order))), order[first]
    words = pa.array([None, *list(block.words)[1:]], pa.binary()).cast(pa.string())
    phrases = pc.binary_join_element_wise(
        *(words.take(pa.array(c[chosen])) for c in codes[:length.max(initial=1)]), " ", null_handling="skip")
    langs = pa.array(list(block.langs), pa.string()).take(pa.array(block.lang[places[chosen]]))
    return pa.RecordBatch.from_arrays([langs, phrases, pa.array(counts), *(
        pa.array(values[places[chosen]], pa.int32()) for values in more.values())], ["lang", "phrase", "n", *more])


def _prefix_counts(texts: DataFrame, known: PrefixMaps, words: int) -> DataFrame:
    """How often the prefixes of so many words occur that are still to be counted.
    The first time, the empty phrase comes along with the number of all words."""
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in word_blocks(batches):
            yield tally(block, suffixes(block, shared.value, words)[0])
            if words == 1:
                counts = np.bincount(block.lang[block.own], minlength=len(block.langs))
                yield pa.RecordBatch.from_pydict({"lang": list(block.langs), "phrase": [""] * len(counts), "n": counts})

    return texts.mapInArrow(run, _COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _leaves(texts: DataFrame, known: PrefixMaps, groups: int) -> DataFrame:
    """Distinct suffixes with their counts, the group of their prefix and its number of words."""
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in word_blocks(batches):
            length, bucket, split = suffixes(block, shared.value, None)
            yield tally(block, length, group=bucket % groups, split=split)

    return texts.mapInArrow(run, _COUNTS + ", group int, split int")


def _bit_map(prefixes: DataFrame) -> np.ndarray:
    """One bit for every prefix, by the hash of its language and words: ``MAP_BITS`` bits, whatever their number."""

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for lang, phrase in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = np.array([[xxhash.xxh3_64_intdigest(word)] for word in (lang, *phrase.split(" "))], np.uint64)
                found.append(int(reduce(_mix, hashes)[0]) % MAP_BITS)
            yield pa.RecordBatch.from_pydict({"bucket": pa.array(found, pa.int64())})

    place = F.col("bucket") + 1
    prefixes = prefixes.select("lang", "phrase").mapInArrow(buckets, "bucket long")
    parts = (prefixes.groupBy(F.bitmap_bucket_number(place).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    bits = np.zeros((MAP_BITS // 8 // 4096, 4096), np.uint8)
    for row in parts:
        bits[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def _subtree_reader(min_count: int) -> Callable[[pa.Table], pa.Table]:
    """The function from a group's leaves to the nodes below their prefixes, as lang, phrase and n."""

    def read(leaves: pa.Table) -> pa.Table:
        leaves = leaves.combine_chunks()
        texts, langs = leaves["phrase"].combine_chunks(), leaves["lang"].combine_chunks().dictionary_encode()
        words = pc.split_pattern(texts, " ")
        sizes = np.diff(words.offsets.to_numpy())
        code = np.full((len(texts), DEPTH), -1)
        code[np.arange(DEPTH) < sizes[:, None]] = words.flatten().dictionary_encode().indices.to_numpy()
        keys = [langs.indices.to_numpy(), *code.T]
        order = np.lexsort(keys[::-1])  # leaves in the order of a walk through the tree
        n, split = leaves["n"].to_numpy()[order], leaves["split"].to_numpy()[order]
        new = np.zeros(len(order), bool)
        new[:1] = True
        rows, phrases, counts = [], [], []
        for depth, key in enumerate(keys):
            new[1:] |= np.diff(key[order]) != 0
            starts = np.nonzero(new)[0]
            total = np.add.reduceat(n, starts)
            node = starts[(split[starts] < depth) & (sizes[order[starts]] >= depth) & (total >= min_count)]
            counts.append(total[np.isin(starts, node, assume_unique=True)])
            rows.append(order[node])
            phrases += [" ".join(t.split(" ")[:depth]) for t in texts.take(pa.array(order[node])).to_pylist()]
        return pa.table({"lang": leaves["lang"].take(pa.array(np.concatenate(rows))), "phrase": phrases,
                         "n": np.concatenate(counts)}, pa.schema(
                             [("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())]))

    return read


def count_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                  leaves_per_group: int = LEAVES_PER_GROUP) -> DataFrame:
    """Per language, every phrase of up to five words that occurs ``min_count`` times or more: lang, phrase, n.

    Words are parted by spaces and tabs, A-Z count as a-z, and no phrase reaches over ``. , ; : ! ?`` or
    a line's end. Overlapping occurrences all count. A null text has no words; a null language is ``und``.
    The empty phrase has the number of all words. Every row counts, repeated ones too.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).alias("text")).where("text IS NOT NULL")

    def saved(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    known, counted = PrefixMaps({}, {}), []
    for words in range(1, DEPTH + 1):
        prefixes = saved(_prefix_counts(texts, known, words).where((F.col("n") >= min_count) | (F.col("phrase") == "")),
                         f"prefixes-{words}")
        counted.append(prefixes)
        if words < 3:
            known.frequent[words] = _bit_map(prefixes)
        if words == 2:
            leaves = prefixes.agg(F.sum("n")).first()[0] or 0
            groups = max(math.ceil(leaves / leaves_per_group), spark.sparkContext.defaultParallelism)
        if 1 < words < DEPTH:
            heavy = prefixes.where(F.col("n") > leaves_per_group // 2)
            if heavy.isEmpty():
                break
            known.heavy[words] = _bit_map(heavy)
    nodes = _leaves(texts, known, groups).groupBy("group").applyInArrow(_subtree_reader(min_count), _COUNTS)
    for prefixes in counted:
        nodes = nodes.union(prefixes)
    return saved(nodes, "all")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                 top: int = TOP_PHRASES, leaves_per_group: int = LEAVES_PER_GROUP) -> DataFrame:
    """The ``top`` phrases of two to five words per language whose words most keep together.

    With a, l and r the occurrences of a phrase, of its first words up to a cut and of the rest, and n all
    words of the language, a cut scores 1000 a n / (l r), rounded down. The lowest cut counts, the first of
    equal ones. A phrase that never occurs outside a longer one is left out. Equal scores are ranked by more
    occurrences, then by phrase.
    """
    phrases = count_phrases(docs, text_col, lang_col, min_count, leaves_per_group)
    sized = phrases.withColumn("words", F.size(F.split("phrase", " ")))
    candidates = sized.where("words > 1")
    # a longer phrase as frequent as this one implies one that is a single word longer
    within = candidates.where("words > 2").select("lang", "n", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"))
    cuts = (candidates.join(within, ["lang", "phrase", "n"], "left_anti")
            .select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
            .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("rest", F.expr("substring_index(phrase, ' ', k - words)")))
    scored = (cuts.join(phrases.toDF("lang", "first", "l"), ["lang", "first"])
              .join(phrases.toDF("lang", "rest", "r"), ["lang", "rest"])
              .join(phrases.where("phrase = ''").select("lang", F.col("n").alias("all")), "lang")
              # 38 digits hold these products; DIV rounds down and is exact
              .withColumn("score", F.expr("CAST(1000 * a AS DECIMAL(19, 0)) * CAST(all AS DECIMAL(18, 0))"
                                          " DIV (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))")))
    lowest = (scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r", "all")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", F.col("cut.all").alias("n"), "cut.score")
              .withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))))
    order = F.desc("score"), F.desc("a"), F.asc("phrase")
    best = lowest.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(
        F.col("rank") <= top)
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of every language of the documents."""
    return collocations(spark.read.parquet(table_path(tables_dir, "documents")))
