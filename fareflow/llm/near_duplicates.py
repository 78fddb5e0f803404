"""Near-duplicate documents by b-bit MinHash.

1. Every text becomes a set of word shingles, a MinHash signature of which only
   the low bits are kept, and one bucket per band of full minima.
2. Texts with equal sets are one class; only one of each class goes on.
3. In each bucket the member that shares most with others leads. A leader and all
   it shares a bucket with form a cell; two texts in one bucket are in one cell.
4. Cells are compared in blocks of bounded size, within a task: packed signatures
   give an estimated similarity by counting bits, and pairs near the threshold or
   above are decided on the full sets. Only links between texts not yet connected
   leave the task, so a large group of copies yields about as many links as texts.
5. Cells of several blocks are compared again across blocks, but only for the texts
   that are not connected to the cell's leader by then.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.batches import map_texts
from fareflow.llm.components import connected_components
from fareflow.session import new_work_dir, table_path

SHINGLE_WORDS = 5
MIN_PERCENT = 80
#: 42 bands of 6 minima: two texts of similarity 0.8 share no band once in 300,000 times.
BANDS, BAND_ROWS = 42, 6
HASHES = BANDS * BAND_ROWS
#: Low bits kept of each minimum; two different minima agree in them once in four times.
LOW_BITS = 2
#: Five standard errors of the estimate: pairs estimated this far below the threshold are not compared.
SLACK = 0.16
#: Most texts and most shingles of a cell that one task compares at a time.
BLOCK_TEXTS, BLOCK_SHINGLES = 1024, 1_000_000

_RANDOM = np.random.default_rng(20)
_FACTOR = _RANDOM.integers(0, 2**32, (HASHES, 1), dtype=np.uint32) | np.uint32(1)
_OFFSET = _RANDOM.integers(0, 2**32, (HASHES, 1), dtype=np.uint32)


def shingle_set(text: str, words_each: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles: ``words_each`` words in a row,
    or all words if there are fewer. Case counts only beyond A-Z."""
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(words) - words_each + 1)
    mixed = np.full(n, len(words) if len(words) < words_each else words_each, np.uint64)
    for at in range(min(words_each, len(words))):
        mixed = (mixed ^ hashes[at:at + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of every hash function over the set, a slice of it at a time."""
    low, least = (shingles >> np.uint64(16)).astype(np.uint32), np.full(HASHES, 2**32 - 1, np.uint32)
    for at in range(0, len(low), 1024):
        np.minimum(least, (_FACTOR * low[at:at + 1024] + _OFFSET).min(1), out=least)
    return least


def pack_low_bits(least: np.ndarray) -> np.ndarray:
    """The low bits of every (mixed) minimum: one 256-bit plane for each bit."""
    mixed = (least ^ (least >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    mixed ^= mixed >> np.uint32(13)
    planes = np.zeros((LOW_BITS, 256), np.uint8)
    for bit in range(LOW_BITS):
        planes[bit, :HASHES] = (mixed >> np.uint32(bit)) & np.uint32(1)
    return np.packbits(planes).view(np.int64)


def estimated_similarity(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarity of a packed signature to each row of ``many``, corrected for minima
    that differ and still agree in their low bits."""
    apart = (one ^ many).view(np.uint64).reshape(len(many), LOW_BITS, 4)
    differing = np.bitwise_count(np.bitwise_or.reduce(apart, axis=1)).sum(1)
    chance = 0.5 ** LOW_BITS
    return (1 - differing / HASHES - chance) / (1 - chance)


def _features(words_each: int) -> Callable[[], Callable[[str], tuple]]:
    def features(text: str) -> tuple:
        shingles = shingle_set(text, words_each)
        if not len(shingles):
            return 0, None, None, None
        least = minima(shingles)
        bands = np.hstack([np.arange(BANDS, dtype=np.uint32)[:, None], least.reshape(BANDS, BAND_ROWS)])
        buckets = [xxhash.xxh3_64_intdigest(band.tobytes()) - 2**63 for band in bands]
        return (len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), buckets,
                pack_low_bits(least))

    return lambda: features


def find_links(leader: int, ids: np.ndarray, labels: np.ndarray, signatures: np.ndarray,
               sets: list[np.ndarray], min_percent: int) -> list[tuple[int, int]]:
    """Links between differently labelled texts that join all that the threshold joins.

    The leader is compared with all others, then each text that is still apart from
    the leader. A pair of which both are connected to the leader needs no look.
    """
    sizes = np.array([len(s) for s in sets])
    roots = np.unique(labels, return_inverse=True)[1]
    lead = np.nonzero(ids == leader)[0]
    home = int(lead[0]) if len(lead) else None
    order = [*([] if home is None else [home]), *(i for i in range(len(ids)) if i != home)]
    links = []
    for at in order:
        if home is not None and at != home and roots[at] == roots[home]:
            continue
        # sizes this far apart can't reach the threshold
        close = (roots != roots[at]) & (100 * np.minimum(sizes, sizes[at]) >= min_percent * np.maximum(sizes, sizes[at]))
        others = np.nonzero(close)[0]
        others = others[estimated_similarity(signatures[at], signatures[others]) >= min_percent / 100 - SLACK]
        if not len(others):
            continue
        values = np.concatenate([sets[i] for i in others])
        place = np.minimum(np.searchsorted(sets[at], values), sizes[at] - 1)
        starts = np.concatenate([[0], np.cumsum(sizes[others])[:-1]])
        shared = np.add.reduceat((sets[at][place] == values).astype(np.int64), starts)
        for other in others[100 * shared >= min_percent * (sizes[at] + sizes[others] - shared)]:
            if roots[other] != roots[at]:
                links.append((int(ids[at]), int(ids[other])))
                roots[roots == roots[other]] = roots[at]
    return links


def _links_of(cells: DataFrame, keys: list[str], words_each: int, min_percent: int) -> DataFrame:
    """``find_links`` for every group of ``cells``, a bounded block of texts each."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table["id"].to_numpy()
        links = [] if len(ids) < 2 else find_links(
            table["leader"][0].as_py(), ids, table["label"].to_numpy(),
            np.array(table["signature"].to_pylist(), np.int64),
            [shingle_set(text.as_py(), words_each) for text in table["text"]], min_percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})

    return cells.groupBy(*keys).applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Per text: its number of distinct shingles, the smallest id it is linked to over
    any number of steps, and whether it is that one and stays.

    Two texts are linked when 100 x shared shingles >= ``min_percent`` x all their
    shingles. Ids are integers. Texts without words, null ones included, and rows
    without an id are linked to nothing and stay. Rows that repeat an id with
    another text are texts of their own, each with its own links and component.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "near-duplicates")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.struct(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("version")).alias("key"),
                        F.col(text_col).alias("text"))
    features = saved(map_texts(F.col("key"), F.col("text"), texts, (
        "n_shingles long, digest binary, buckets array<long>, signature array<long>"), _features(shingle_words))
        .select("key.*", "n_shingles", "digest", "buckets", "signature"), "features")
    classes = saved(features.where("n_shingles > 0 AND id IS NOT NULL").groupBy("digest")
                    .agg(F.min(F.struct("id", "version")).alias("key"),
                         F.first(F.struct("n_shingles", "buckets", "signature")).alias("of"))
                    .select("digest", "key.*", "of.*"), "classes")

    # Counts and leaders are saved before they are joined: only a join with a table is split where a key is hot.
    buckets = classes.select("id", F.explode("buckets").alias("bucket"))
    crowded = saved(buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "crowded")
    shared = saved(buckets.join(crowded, "bucket"), "shared")
    known = shared.groupBy("id").agg(F.sum("n").alias("popularity"))
    leaders = saved(shared.join(known, "id").groupBy("bucket")
                    .agg(F.max(F.struct("popularity", -F.col("id"))).alias("top"))
                    .select("bucket", (-F.col("top.col2")).alias("leader")), "leaders")
    members = saved(shared.join(leaders, "bucket").select("leader", "id").distinct()
                    .join(classes.select("id", "version", "n_shingles", "signature"), "id"), "members")
    blocks = saved(members.groupBy("leader").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")), "blocks")
    block = F.when(F.col("id") == F.col("leader"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")))
    cells = saved(members.join(blocks, "leader").join(texts.select("key.*", "text").dropDuplicates(["id", "version"]),
                                                      ["id", "version"])
                  .select("leader", "id", F.col("id").alias("label"), "blocks", "signature", "text",
                          F.explode(block).alias("block")), "cells")

    component = connected_components(_links_of(cells, ["leader", "block"], shingle_words, min_percent))
    large = cells.where("blocks > 1 AND (id <> leader OR block = 0)")
    if not large.isEmpty():
        component = _link_across(large, saved(component, "components"), shingle_words, min_percent, saved)
    of_class = (classes.select("digest", F.col("id").alias("node")).join(component, "node", "left")
                .select("digest", F.coalesce("component", "node").alias("component")))
    return (features.select("id", "n_shingles", "digest").join(of_class, "digest", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def _link_across(large: DataFrame, component: DataFrame, words_each: int, min_percent: int,
                 saved: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Components once the blocks of each large cell are compared with each other.
    Blocks of texts apart from the leader meet every block of the cell."""
    labelled = (large.drop("label").join(component.withColumnRenamed("node", "id"), "id", "left")
                .withColumn("label", F.coalesce("component", "id")).drop("component"))
    home = labelled.where("id = leader").select("leader", F.col("label").alias("home"))
    apart = labelled.join(home, "leader").where("label <> home").drop("home")
    parts = saved(apart.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("parts")), "parts")
    part = F.pmod(F.xxhash64("id", F.lit(1)), "parts").cast("int")
    columns = ["leader", "id", "label", "signature", "text", "block", "part"]
    met = (apart.join(parts, "leader").withColumn("part", part)
           .withColumn("own", F.col("block")).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .where("block <> own").select(columns)
           .union(labelled.join(parts, "leader").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                  .select(columns)))
    more = connected_components(
        _links_of(met, ["leader", "block", "part"], words_each, min_percent)
        .join(component.toDF("a", "a_of"), "a", "left").join(component.toDF("b", "b_of"), "b", "left")
        .select(F.coalesce("a_of", "a").alias("a"), F.coalesce("b_of", "b").alias("b")))
    more = saved(more, "merged")
    alone = more.join(component, "node", "left_anti")
    return component.join(more.toDF("component", "merged"), "component", "left").select(
        "node", F.coalesce("merged", "component").alias("component")).union(alone.select("node", "component"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents, by shingles of two words."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")), shingle_words=2)
