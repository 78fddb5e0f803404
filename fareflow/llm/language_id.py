"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.batches import TEXTS_AT_ONCE, in_sample, map_text_lists
from fareflow.session import table_path

NGRAM_SIZES = (1, 2, 3)
BUCKETS = 1 << 15
#: About this many labelled texts are counted; more no longer changes the model.
TRAINING_TEXTS = 20_000
UNDETERMINED = "und"
HELD_OUT_FOLDS = 5

_HAS_LETTER = regex.compile(r"\p{L}").search
#: ASCII characters as they are compared: letters in lower case, all else a space.
_ASCII = np.array([ord(chr(i).lower()) if chr(i).isalpha() else 32 for i in range(128)], np.uint32)


def ngram_buckets(text: str, sizes: tuple[int, ...] = NGRAM_SIZES, buckets: int = BUCKETS) -> np.ndarray:
    """The bucket of every n-gram of ``text``, with runs of non-letters as one space."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    codes = np.where(codes < 128, _ASCII[np.minimum(codes, 127)], codes)
    blank = codes == 32
    codes = np.concatenate([codes[:1], codes[1:][~(blank[1:] & blank[:-1])]])
    found = []
    for size in sizes:
        n = len(codes) - size + 1
        if n > 0:
            mixed = np.full(n, size, np.uint32)
            for at in range(size):
                mixed = (mixed ^ codes[at:at + n]) * np.uint32(0x9E3779B1)
                mixed ^= mixed >> np.uint32(15)
            found.append(mixed & np.uint32(buckets - 1))
    return np.concatenate(found).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of n-gram buckets (rows) and of languages (columns)."""

    languages: list[str]
    log_likelihood: np.ndarray
    log_prior: np.ndarray

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its posterior; undetermined and 0 without any letter.

        The texts are the rows of one sparse matrix of n-gram counts, multiplied with the log
        probabilities of a language at a time. Of equal odds, the language first in order wins.
        """
        found = [(UNDETERMINED, 0.0)] * len(texts)
        known = [at for at, text in enumerate(texts) if self.languages and _HAS_LETTER(text)]
        if known:
            rows = [np.unique(ngram_buckets(texts[at]), return_counts=True) for at in known]
            buckets, counts = (np.concatenate(part) for part in zip(*rows))
            starts = np.cumsum([0, *(len(b) for b, _ in rows[:-1])])
            logs = self.log_prior + np.stack([np.add.reduceat(counts * of_language[buckets], starts)
                                              for of_language in self.log_likelihood.T], axis=1)
            odds = np.exp(logs - logs.max(axis=1, keepdims=True))
            best, sums = odds.argmax(axis=1), odds.sum(axis=1)
            for at, language, score in zip(known, best, odds.max(axis=1) / sums):
                found[at] = self.languages[language], float(score)
        return found


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  training_texts: int = TRAINING_TEXTS, smoothing: float = 0.5) -> LanguageModel:
    """Count n-grams per language over about ``training_texts`` rows that have text and language.

    Rows are picked by a hash of their id, so a repeated fit sees the same ones.
    Tasks send one count per language and bucket, which Spark adds up; the driver
    receives languages x buckets numbers however many rows were counted.
    """
    usable = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"),
                             F.col(text_col).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    sample = usable.where(in_sample(F.col("id"), training_texts, usable.count())).select("lang", "text")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                for lang, text in zip(*(c.to_pylist() for c in batch.slice(at, TEXTS_AT_ONCE).columns)):
                    total = counts.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                    total[:BUCKETS] += np.bincount(ngram_buckets(text), minlength=BUCKETS)
                    total[BUCKETS] += 1
        for lang, total in counts.items():
            seen = np.nonzero(total)[0]
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(seen), "bucket": seen, "n": total[seen]})

    sums = (sample.mapInArrow(tally, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(sums["lang"].to_pylist()))
    place = {lang: i for i, lang in enumerate(languages)}
    table = np.zeros((BUCKETS + 1, len(languages)))
    table[sums["bucket"].to_numpy(), [place[lang] for lang in sums["lang"].to_pylist()]] = sums["n"].to_numpy()
    counts, texts = table[:BUCKETS] + smoothing, table[BUCKETS]
    return LanguageModel(languages, np.log(counts / counts.sum(0)), np.log(texts / max(1.0, texts.sum())))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Predicted language and its posterior for every text; ``und`` and 0 for a
    null text or one without letters. Each row is judged on its own, repeated ones
    too. The model, a few megabytes whatever the corpus, is broadcast."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_text_lists(F.col(id_col), F.col(text_col), docs, "lang_pred string, score double",
                          lambda: shared.value.predict)


def held_out(id_col: str = "doc_id"):
    """True for the fifth of all ids that no model here learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % HELD_OUT_FOLDS == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn from four fifths of the documents, then predict the language of all."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    found = identify_languages(docs, fit_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
