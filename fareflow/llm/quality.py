"""Quality rules on how well a text compresses.

Repetitive text compresses far better than prose, random or encoded text far
worse. What is normal depends on the length, so each length has its own band of
allowed ratios. The bands hold for the whole text and for fixed chunks of it: a
long text whose middle is filler passes as a whole but not by its chunks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.batches import map_texts
from fareflow.session import table_path

#: (from this many UTF-8 bytes, least ratio, largest ratio) of raw to zstandard size.
#: Shorter texts than the first band are too short for a ratio to mean anything. The least ratios lie
#: between words of random base64 characters (1.2 at 256 bytes, 1.3 at 1023, 1.4 from 4096) and plain
#: English prose (1.2, 1.6 and 2.0 at the least); under 512 bytes the two come close.
RATIO_BANDS = ((256, 1.21, 3.0), (384, 1.24, 3.0), (512, 1.34, 3.0), (1024, 1.47, 4.0), (4096, 1.5, 5.0),
               (16384, 1.5, 6.0), (65536, 1.6, 8.0))
CHUNK_BYTES = 4096
#: A text is rejected when more than this share of its bytes lies in chunks outside their band.
MAX_BAD_SHARE = 0.5
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOLS = "#*$%&|<>"
_WHITE = " \t\n\v\f\r"
_FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    "base_failed boolean, kept boolean, ratio double, bad_chunk_share double")


def repeated_words(words: Sequence[bytes], span: int = 3) -> int:
    """Words that lie in a window of ``span`` words found twice or more, the first one included."""
    windows = list(zip(*(words[i:] for i in range(span))))
    if len(set(windows)) == len(windows):
        return 0
    counts, total, done = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            total += at + span - max(at, done)
            done = at + span
    return total


def in_band(size: int, ratio: float, bands: Sequence[tuple[int, float, float]] = RATIO_BANDS) -> bool:
    """Whether ``ratio`` is allowed for a text of ``size`` bytes."""
    fits = [band for band in bands if band[0] <= size]
    return not fits or fits[-1][1] <= ratio <= fits[-1][2]


def text_rules(bands: Sequence[tuple[int, float, float]], chunk_bytes: int,
               max_bad_share: float) -> Callable[[str], tuple]:
    """The function from a text to its counts and verdicts."""
    squeeze = zstandard.ZstdCompressor(level=3).compress

    def ratio(data: bytes) -> float:
        return len(data) / len(squeeze(data)) if data else 0.0

    def rules(text: str) -> tuple:
        data = text.encode()
        words = data.split()  # bytes split at the six ASCII white-space characters alone
        lines = [line for line in data.split(b"\n") if line.strip()]
        repeats = repeated_words(words)
        failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * len(words)
        whole, bad = ratio(data), 0
        if len(data) <= chunk_bytes:
            bad = 0 if in_band(len(data), whole, bands) else len(data)
        else:
            for at in range(0, len(data), chunk_bytes):
                chunk = data[at:at + chunk_bytes]
                bad += 0 if in_band(len(chunk), ratio(chunk), bands) else len(chunk)
        share = bad / len(data) if data else 0.0
        kept = not failed and in_band(len(data), whole, bands) and share <= max_bad_share
        return (len(words), len(text) - sum(map(text.count, _WHITE)), sum(map(text.count, _SYMBOLS)),
                len(lines) - len(set(lines)), repeats, failed, kept, whole, share)

    return rules


def compression_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      bands: Sequence[tuple[int, float, float]] = RATIO_BANDS,
                      chunk_bytes: int = CHUNK_BYTES, max_bad_share: float = MAX_BAD_SHARE) -> DataFrame:
    """Word, symbol and repeat counts of every text, and whether the rules keep it.

    A null or empty text has no words and fails. Each row is judged on its own:
    repeated rows give repeated results, an empty table an empty one.
    """
    return map_texts(F.col(id_col), F.col(text_col), docs, _FIELDS,
                     lambda: text_rules(bands, chunk_bytes, max_bad_share))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The compression rules over every document."""
    return compression_rules(spark.read.parquet(table_path(tables_dir, "documents")))
