"""Byte-level BPE by prefix tables.

Byte-pair encoding has a local property: a token sequence is the encoding of its
bytes exactly when every two neighbours are the encoding of their joint bytes.
So each prefix of a piece has one valid last token, and it depends on shorter
prefixes alone. Keeping that token per prefix gives the encoding by walking back
from the end, makes appending exact without starting over, and lets an edit stop
as soon as the table agrees with the old one again.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.batches import map_texts
from fareflow.session import table_path

#: How the published byte-level vocabularies cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Entries a task remembers before it starts afresh; bounds memory alone.
PIECES_KEPT = 800_000
PAIRS_KEPT = 1_000_000
#: Above every merge rank.
NEVER = 1 << 40


class Vocabulary:
    """Byte strings with their merge ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.tokens = {i: t for t, i in ranks.items()}
        self.after: dict[bytes, dict[bytes, bool]] = defaultdict(dict)
        self.known_pairs = 0

    def merge(self, data: bytes) -> list[bytes]:
        """``data`` merged by definition: the neighbours of lowest joint rank first, leftmost first."""
        parts, rank_of = [data[i:i + 1] for i in range(len(data))], self.ranks.get
        ranks = [rank_of(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < NEVER:
            at = ranks.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of(parts[at - 1] + parts[at], NEVER)
            if at < len(ranks):
                ranks[at] = rank_of(parts[at] + parts[at + 1], NEVER)
        return parts

    def neighbours(self, left: bytes, right: bytes) -> bool:
        """Whether the two tokens are the encoding of their joint bytes. With nothing
        on the left: whether merging the token's bytes gives the token."""
        if self.known_pairs >= PAIRS_KEPT:
            self.after, self.known_pairs = defaultdict(dict), 0
        self.known_pairs += 1
        ok = self.after[left][right] = self.merge(left + right) == ([left, right] if left else [right])
        return ok

    def extend(self, data: bytes, last: list[bytes], stop: int) -> None:
        """Add to ``last``, the last token of each prefix of ``data``, up to ``stop`` bytes."""
        ranks, after, longest = self.ranks, self.after, self.longest
        follow = [after[token] for token in last]
        for end in range(len(last), stop + 1):
            for start in range(end - 1, max(end - longest, 0) - 1, -1):
                token = data[start:end]
                if token in ranks:
                    ok = follow[start].get(token)
                    if ok or ok is None and self.neighbours(last[start], token):
                        last.append(token)
                        follow.append(after[token])
                        break
            else:
                raise ValueError(f"byte {data[end - 1]} is not in the vocabulary")

    def ids(self, last: list[bytes]) -> list[int]:
        """Token ids by walking back through the last tokens."""
        found, end = [], len(last) - 1
        while end:
            found.append(self.ranks[last[end]])
            end -= len(last[end])
        return found[::-1]

    def encode(self, data: bytes) -> list[int]:
        """Ids of a piece."""
        last = [b""]
        self.extend(data, last, len(data))
        return self.ids(last)


class PrefixTable:
    """The encoding of one piece, kept as the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data = vocabulary, b""
        self.last: list[bytes] = [b""]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what the table holds so far stays valid."""
        self.data += more
        self.vocabulary.extend(self.data, self.last, len(self.data))

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Put ``new`` in place of bytes ``start`` to ``stop``. Prefixes before the
        edit are kept. After it, once as many prefixes in a row as the longest
        token has bytes end in their old token, all later ones do too."""
        old, shift = self.last, len(new) - (stop - start)
        self.data = self.data[:start] + new + self.data[stop:]
        self.last, same = old[:start + 1], 0
        for end in range(start + 1, len(self.data) + 1):
            self.vocabulary.extend(self.data, self.last, end)
            same = same + 1 if end > start + len(new) and self.last[end] == old[end - shift] else 0
            if same >= self.vocabulary.longest:
                self.last += old[end - shift + 1:]
                break

    def ids(self) -> list[int]:
        """The piece's token ids."""
        return self.vocabulary.ids(self.last)


@lru_cache(maxsize=2)
def codec(rank_lines: bytes, pattern: str) -> tuple[Callable[[str], bytes], Callable[[bytes], bytes]]:
    """Two functions: from a text to its ids as little-endian 32-bit integers, and back to bytes."""
    vocabulary = Vocabulary({base64.b64decode(token): int(rank) for token, rank in
                             (line.split() for line in rank_lines.splitlines() if line.strip())})
    cut = regex.compile(pattern).findall
    known: dict[str, bytes] = {}

    def piece_ids(piece: str) -> bytes:
        if (ids := known.get(piece)) is None:
            if len(known) >= PIECES_KEPT:
                known.clear()
            data = piece.encode()
            whole = vocabulary.ranks.get(data)  # a piece that is an entry is that entry, merged or not
            ids = np.array(vocabulary.encode(data) if whole is None else [whole], "<u4").tobytes()
            known[piece] = ids
        return ids

    def encode(text: str) -> bytes:
        return b"".join(map(piece_ids, cut(text)))

    def decode(ids: bytes) -> bytes:
        return b"".join(map(vocabulary.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    return encode, decode


def _codec_of(docs: DataFrame, rank_file: str, pattern: str) -> Callable[[], tuple]:
    with open(rank_file, "rb") as file:
        lines = docs.sparkSession.sparkContext.broadcast(file.read())
    return lambda: codec(lines.value, pattern)


def encode_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The token ids of every text, as an array of integers; a null text has none.

    ``rank_file`` holds one base64 token and its rank per line, a few megabytes
    at most; the driver reads it and sends it to the tasks.
    """
    made = _codec_of(docs, rank_file, pattern)

    def start() -> Callable[[str], tuple]:
        encode, _ = made()
        return lambda text: (np.frombuffer(encode(text), "<u4").astype(np.int32),)

    return map_texts(F.col(id_col), F.col(text_col), docs, "ids array<int>", start)


def round_trip(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
               pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every text and decode the ids again: the number of tokens, and the
    SHA-256 of the ids (little-endian 32-bit integers) and of the decoded bytes.
    A null text counts as empty."""
    made = _codec_of(docs, rank_file, pattern)

    def start() -> Callable[[str], tuple]:
        encode, decode = made()

        def digests(text: str) -> tuple:
            ids = encode(text)
            return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decode(ids)).hexdigest()

        return digests

    return map_texts(F.col(id_col), F.col(text_col), docs,
                     "n_tokens long, ids_sha256 string, decoded_sha256 string", start)


def document_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip of every document through the multilingual byte vocabulary."""
    return round_trip(spark.read.parquet(table_path(tables_dir, "documents")),
                      os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
