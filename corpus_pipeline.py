"""Prepare a text corpus for training: five stages, each over all that the one before kept.

Every stage takes the documents so far and returns documents with the same columns;
the last returns the token ids. Between stages the documents are written as Parquet.

Ids should be unique. Where one repeats or is null, each text is still judged by itself
for language, leaks and secrets. Among near copies, rows with one id stay or go
together, and rows without an id stay.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.byte_bpe import encode_texts
from fareflow.llm.decontamination import find_leaks
from fareflow.llm.language_id import UNDETERMINED, fit_languages, held_out, identify_languages
from fareflow.llm.near_duplicates import near_duplicates
from fareflow.llm.secret_scan import redact, scan_secrets
from fareflow.session import new_work_dir, table_path

#: A prediction with a lower posterior names no language.
MIN_LANGUAGE_SCORE = 0.5


def document_key() -> Column:
    """Tells documents apart even where ids repeat or are null; equal for equal texts of one id."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text"))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: null texts and those without letters,
    or with odds too even between languages."""
    known = fit_languages(docs.where(~F.coalesce(held_out(), F.lit(True))))
    found = identify_languages(docs.select(document_key().alias("document"), "text"), known, "document")
    sure = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return docs.join(sure, document_key() == sure.document, "left_semi")


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near copies, the one with the smallest id."""
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item."""
    leaks = find_leaks(docs.select(F.xxhash64(document_key()).alias("document"), "text"),
                       spark.read.parquet(table_path(tables_dir, "benchmark")), "document")
    return docs.join(leaks, F.xxhash64(document_key()) == leaks.document, "left_anti")


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts; no document goes."""
    spans = (scan_secrets(docs.select(document_key().alias("secret_key"), "doc_id", "text", "source"), "secret_key")
             .where("spans <> ''").select("secret_key", F.col("spans").alias("secret_spans")).dropDuplicates(["secret_key"]))
    text = redact(F.col("text"), F.coalesce("secret_spans", F.lit("")))
    return (docs.join(spans, document_key() == spans.secret_key, "left").withColumn("text", text)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document by the multilingual byte vocabulary."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("secret redaction", without_secrets),
    ("token encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of the tables in ``sf_dir``."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
