"""Token counts of a word-end BPE tokenizer without encoding every word.

Most pieces that a text is cut into are vocabulary entries that encode alone as
one token. Which entries do is proven once per tokenizer, by encoding each; such
pieces then count as one without running a merge, and only the rest is merged.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fareflow.llm.batches import map_texts
from fareflow.session import table_path

TOKEN_LIMIT = 2048
#: Merged pieces a task remembers before it starts afresh; bounds memory alone.
PIECES_KEPT = 500_000


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: printable
    Latin-1 bytes stand for themselves, the others follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def counter(definition: str) -> Callable[[str], int]:
    """The function from a text to its number of tokens, for a tokenizer's JSON text."""
    tokenizer, spec = Tokenizer.from_str(definition), json.loads(definition)
    letters = byte_letters()
    tokenize, normalize = tokenizer.model.tokenize, tokenizer.normalizer.normalize_str
    cut = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
    special = [t["content"] for t in spec["added_tokens"]]
    at_special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)").split

    def merged(piece: str) -> int:
        return len(tokenize("".join(map(letters.__getitem__, piece.encode()))))

    byte_of = {letter: b for b, letter in letters.items()}
    end = spec["model"]["end_of_word_suffix"] or ""
    whole = set()
    for entry in spec["model"]["vocab"]:
        word = entry.removesuffix(end)
        if entry.endswith(end) and word and set(word) <= byte_of.keys():
            piece = bytes(map(byte_of.__getitem__, word)).decode(errors="replace")
            if "�" not in piece and merged(piece) == 1:
                whole.add(piece)
    known: dict[str, int] = {}

    def merges(piece: str) -> int:
        if (n := known.get(piece)) is None:
            if len(known) >= PIECES_KEPT:
                known.clear()
            n = known[piece] = merged(piece)
        return n

    def count(text: str) -> int:
        parts = at_special(text)
        total = len(parts) - 1
        for part in parts:
            pieces = cut(part.lower() if part.isascii() else normalize(part))
            rest = [p for p in pieces if p not in whole]
            total += len(pieces) - len(rest) + sum(map(merges, rest))
        return total

    return count


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 token_limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``token_limit`` tokens.

    ``tokenizer_file`` is a tokenizer in JSON form that lower-cases, cuts by one
    pattern and merges bytes with a word-end mark. No begin or end token is
    counted; a special token's string inside a text is one token, as the library
    has it. A null text counts as empty: 0 tokens. The driver reads the file,
    a few megabytes at most, and sends it to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def start() -> Callable[[str], tuple]:
        count = counter(definition.value)

        def sizes(text: str) -> tuple:
            n = count(text)
            return len(text.encode()), n, n > token_limit

        return sizes

    return map_texts(F.col(id_col), F.col(text_col), docs,
                     "n_bytes long, n_tokens long, over_limit boolean", start)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document by the lower-casing word vocabulary."""
    return count_tokens(spark.read.parquet(table_path(tables_dir, "documents")),
                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
