"""Scan texts for credentials, and tell live-looking ones from copied examples.

Fixed patterns find the usual forms. Whether a further high-entropy string is a
credential shows only across the corpus: a value that many owners have is a
published example or a checksum, one that a single owner has is likely live.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.batches import map_texts
from fareflow.session import new_work_dir, table_path

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "owned")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Strings that could be a key of any provider: long, unbroken, and with a digit.
OPAQUE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
MIN_VALUE = 8
MIN_ENTROPY = 3.5
#: A value found with more owners than this is a copied example.
MAX_OWNERS = 1


def entropy(value: str) -> float:
    """Shannon entropy of the characters, in bits each."""
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def looks_random(value: str) -> bool:
    return (any(map(str.isdigit, value)) and any(map(str.isalpha, value)) and entropy(value) >= MIN_ENTROPY)


def find_secrets(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, str, bool]]]:
    """Pattern matches as (start, kind number, end); and every value that could be a
    credential as (start, end, digest, whether a pattern found it)."""
    base, values = [], []
    for m in ASSIGN.finditer(text):
        if len(m[2]) >= MIN_VALUE:
            base.append((m.start(), 0, m.end()))
            values.append((*m.span(2), m[2]))
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        for m in pattern.finditer(text):
            base.append((m.start(), kind, m.end()))
            values.append((*m.span(), m[0]))
    base.sort()
    values.sort()
    found, near = [(s, e, v, True) for s, e, v in values], 0
    for m in OPAQUE.finditer(text):
        while near < len(base) and base[near][2] <= m.start():
            near += 1
        if looks_random(m[0]) and not any(s < m.end() and m.start() < e for s, _, e in base[near:near + 4]):
            found.append((*m.span(), m[0], False))
    return base, [(s, e, hashlib.sha256(v.encode()).hexdigest(), known) for s, e, v, known in found]


def span_text(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan() -> Callable[[str], tuple]:
    def scan(text: str) -> tuple:
        base, values = find_secrets(text)
        kinds = Counter(kind for _, kind, _ in base)
        listed = span_text(base)
        return (kinds[0], kinds[1], kinds[2], hashlib.sha256(listed.encode()).hexdigest(), listed,
                [{"start": s, "end": e, "value": v, "known": k} for s, e, v, k in values])

    return scan


def ownership(values: DataFrame) -> DataFrame:
    """Per value: distinct repositories and distinct owners that have it.

    ``values`` has the columns value, repo and owner. Each step counts what the
    one before made distinct, so a value found in a third of all rows is summed
    in every task before it is shuffled.
    """
    return (values.groupBy("value", "owner", "repo").agg(F.lit(1).alias("one"))
            .groupBy("value", "owner").agg(F.count("*").alias("repos"))
            .groupBy("value").agg(F.sum("repos").alias("n_repos"), F.count("owner").alias("n_owners")))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "doc_id",
                 owner_col: str = "source", max_owners: int = MAX_OWNERS) -> DataFrame:
    """Per text: pattern matches by kind, their digest, and all spans.

    Spans are ``kind:start:end`` in code points, end exclusive. Kind ``owned`` marks
    opaque strings that at most ``max_owners`` owners have. ``n_live`` counts the
    text's distinct values, of any kind, that so few owners have; ``n_copied`` those
    that more have. A value that one owner has in many repositories is live: copying it
    there doesn't make it public. ``live_repos`` tells it from one found once: it is the
    number of repositories that have the text's most widespread live value, 0 without one.
    A null text has no spans; a null owner counts as none. An empty table gives an empty result.
    Ids must be unique; rows whose id repeats share their ``owned`` spans.
    """
    spark = docs.sparkSession
    path, owners = new_work_dir(spark, "secret-scan"), new_work_dir(spark, "secret-owners")
    map_texts(F.struct(F.col(id_col).alias("id"), F.col(repo_col).alias("repo"),
                       F.col(owner_col).alias("owner")).alias("key"), F.col(text_col), docs,
              "n_assign long, n_access long, n_hex long, base_sha256 string, base string,"
              "found array<struct<start: int, end: int, value: string, known: boolean>>", _scan).write.parquet(path)
    scanned = spark.read.parquet(path)
    values = scanned.select("key.*", F.explode("found").alias("found")).select("id", "repo", "owner", "found.*")
    live = F.col("n_owners") <= max_owners
    ownership(values).write.parquet(owners)  # read from a table, its join splits a value that many texts have
    judged = (values.join(spark.read.parquet(owners), "value").groupBy("id")
              .agg(F.collect_set(F.when(live & ~F.col("known"), F.struct("start", "end"))).alias("owned"),
                   F.size(F.collect_set(F.when(live, F.col("value")))).alias("n_live"),
                   F.size(F.collect_set(F.when(~live, F.col("value")))).alias("n_copied"),
                   F.max(F.when(live, F.col("n_repos"))).alias("live_repos")))
    return (scanned.join(judged, F.col("key.id") == judged.id, "left")
            .select(F.col("key.id").alias(id_col), "n_assign", "n_access", "n_hex", "base_sha256",
                    _merge_spans(F.col("base"), F.col("owned")).alias("spans"),
                    *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_copied", "live_repos"))))


def _merge_spans(base, owned):
    """Both kinds of spans as one text, by start; those found by pattern first."""
    first = F.transform(F.filter(F.split(base, ","), lambda s: s != ""), lambda s: F.struct(
        F.split_part(s, F.lit(":"), F.lit(2)).cast("int").alias("start"), F.lit(0).alias("late"), s.alias("span")))
    more = F.transform(F.coalesce(owned, F.array()), lambda s: F.struct(
        s["start"].alias("start"), F.lit(1).alias("late"),
        F.concat_ws(":", F.lit(KINDS[3]), s["start"], s["end"]).alias("span")))
    ranked = F.array_sort(F.concat(first, more), lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"])
                          .otherwise(a["late"] - b["late"]))
    return F.concat_ws(",", F.transform(ranked, lambda s: s["span"]))


def redact(text, spans, mask: str = "[SECRET]"):
    """``text`` with every span of ``spans`` (as ``scan_secrets`` lists them) replaced.
    Spans that overlap one already replaced are part of it."""
    state = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(acc, span):
        start = F.split_part(span, F.lit(":"), F.lit(2)).cast("int")
        end = F.split_part(span, F.lit(":"), F.lit(3)).cast("int")
        fresh = start >= acc["at"]
        gap = F.substring(text, acc["at"] + 1, start - acc["at"])
        return F.struct(F.when(fresh, F.concat(acc["out"], gap, F.lit(mask))).otherwise(acc["out"]).alias("out"),
                        F.greatest(acc["at"], end).alias("at"))

    return F.when(spans == "", text).otherwise(F.aggregate(
        F.split(spans, ","), state, step, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text)))))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document; each source is an owner, each document a repository."""
    return scan_secrets(spark.read.parquet(table_path(tables_dir, "documents")))
