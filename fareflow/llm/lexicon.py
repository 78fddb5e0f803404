"""Encode and decode with a word-end BPE vocabulary through a lexicon of frequent words.

The words that a corpus uses most are merged once and compiled into a minimal
acyclic transducer: an automaton that shares the ends of words as well as their
beginnings, and whose transitions add up to the number of the word read, which
leads to its token ids. It is a few flat arrays in one file that tasks map into
memory and share. Words that it doesn't hold are merged on the spot, with the
same result.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fareflow.llm.batches import map_text_lists
from fareflow.llm.token_counts import byte_letters
from fareflow.session import new_work_dir, table_path

#: Most words that the lexicon holds; about 3 MB in all. Others are merged as they come.
LEXICON_WORDS = 100_000
#: Distinct words a task counts, or remembers the ids of, before it starts afresh; bounds memory alone.
WORDS_KEPT = 500_000


#: Finds characters beyond Latin letters and usual punctuation. Without one, a text is composed already and
#: lower-cases alike everywhere.
_BEYOND_LATIN = re.compile("[^\x00-\u024f\u2010-\u2027]").search


def compile_words(words: Iterable[tuple[bytes, list[int]]]) -> np.ndarray:
    """The lexicon of distinct (word, ids) as one array of 32-bit integers.

    Words are added in byte order. Once the next word leaves a branch, nothing more
    can be added there, so its states are replaced by equal ones already made. The
    array holds five sizes, then for every transition its state x 256 + byte, the
    state it leads to and the words it passes over; then whether each state ends a
    word, where each word's ids begin, and the ids.
    """
    made: dict[tuple, int] = {}
    arcs: list[list[tuple[int, int]]] = []
    ends: list[bool] = []
    below: list[int] = []
    path: list[tuple[list, bool]] = [([], False)]
    previous, id_starts, ids = b"", [0], []

    def settle(children: list[tuple[int, int]], final: bool) -> int:
        key = (final, *children)
        if (state := made.get(key)) is None:
            state = made[key] = len(arcs)
            arcs.append(children)
            ends.append(final)
            below.append(final + sum(below[to] for _, to in children))
        return state

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            state = settle(*path.pop())
            path[-1][0].append((previous[len(path) - 1], state))

    for word, tokens in sorted(words):
        same = len(os.path.commonprefix((previous, word)))
        close(same)
        path += [([], False) for _ in word[same:]]
        path[-1] = path[-1][0], True
        previous = word
        ids += tokens
        id_starts.append(len(ids))
    close(0)
    start = len(arcs)  # the start is read first, so it never equals another state
    arcs.append(path[0][0])
    ends.append(path[0][1])
    keys, to, passed = [], [], []
    for state, children in enumerate(arcs):
        over = int(ends[state])
        for byte, child in children:
            keys.append(state * 256 + byte)
            to.append(child)
            passed.append(over)
            over += below[child]
    return np.concatenate([np.array(part, np.int32) for part in (
        [start, len(keys), len(arcs), len(id_starts), len(ids)], keys, to, passed, ends, id_starts, ids)])


class Lexicon:
    """Looks words up in the array that ``compile_words`` gives, mapped from a file or not."""

    def __init__(self, data: np.ndarray):
        self.start, arcs, states, words, ids = (int(n) for n in data[:5])
        self.keys, self.to, self.passed, self.ends, self.id_starts, self.ids = np.split(
            data[5:], np.cumsum([arcs, arcs, arcs, states, words]))

    def find(self, words: list[bytes]) -> np.ndarray:
        """The number of every word, -1 for those the lexicon lacks. All are read side by side, a byte at a time."""
        text = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        begins, found = np.cumsum(sizes) - sizes, np.full(len(words), -1)
        left, state, number, at = np.arange(len(words)), np.full(len(words), self.start), np.zeros(len(words), int), 0
        while len(left) and len(self.keys):
            over = sizes[left] == at
            ended = over & (self.ends[state] > 0)
            found[left[ended]] = number[ended]
            left, state, number = left[~over], state[~over], number[~over]
            key = state * 256 + text[begins[left] + at]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[arc] == key
            left, state, number, at = left[hit], self.to[arc[hit]].astype(int), number[hit] + self.passed[arc[hit]], at + 1
        return found

    def ids_of(self, number: int) -> list[int]:
        return self.ids[self.id_starts[number]:self.id_starts[number + 1]].tolist()


class WordTokenizer:
    """How a tokenizer in JSON form cuts a text into words, merges one, and names its tokens.

    It must lower-case, cut by one pattern and merge bytes with a word-end mark.
    """

    def __init__(self, definition: str):
        spec, self.library = json.loads(definition), Tokenizer.from_str(definition)
        self.cut = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.at_special = regex.compile(f"({'|'.join(map(regex.escape, self.special))})" if self.special else "(?!)").split
        self.tokens = {i: t for t, i in spec["model"]["vocab"].items()} | {i: t for t, i in self.special.items()}
        self.normalize, self.tokenize = self.library.normalizer.normalize_str, self.library.model.tokenize
        self.letters = byte_letters()

    def words(self, text: str) -> list[list[str]]:
        """The text's words, a list for each stretch between special tokens, which have lists of their own."""
        return [[part] if at % 2 else self.cut(self.normalize(part) if _BEYOND_LATIN(part) else part.lower())
                for at, part in enumerate(self.at_special(text))]

    def merge(self, word: str) -> list[int]:
        """Token ids of one word, merged from its bytes."""
        return [t.id for t in self.tokenize("".join(map(self.letters.__getitem__, word.encode())))]


@lru_cache(maxsize=2)
def codec(definition: str, lexicon_path: str) -> tuple[Callable[[list[str]], list[list[int]]], Callable[[list[int]], str]]:
    """The functions from some texts to their token ids, and from ids to text."""
    tokenizer, lexicon = WordTokenizer(definition), Lexicon(np.load(lexicon_path, mmap_mode="r"))
    known: dict[str, list[int]] = {}

    def encode(texts: list[str]) -> list[list[int]]:
        cut = [tokenizer.words(text) for text in texts]
        if len(known) >= WORDS_KEPT:
            known.clear()
        new = list(set(chain.from_iterable(words for parts in cut for words in parts[::2])).difference(known))
        for word, number in zip(new, lexicon.find([word.encode() for word in new]).tolist()):
            known[word] = lexicon.ids_of(number) if number >= 0 else tokenizer.merge(word)
        return [[i for at, words in enumerate(parts) for i in (
            [tokenizer.special[words[0]]] if at % 2 else chain.from_iterable(map(known.__getitem__, words)))]
            if len(parts) > 1 else list(chain.from_iterable(map(known.__getitem__, parts[0]))) for parts in cut]

    def decode(ids: list[int]) -> str:
        return " ".join(map(tokenizer.tokens.__getitem__, ids))

    return encode, decode


def frequent_words(docs: DataFrame, definition: str, text_col: str = "text", most: int = LEXICON_WORDS) -> list[str]:
    """The words that all texts use most often, as the tokenizer cuts them, ``most`` of them at most.

    Words are taken by classes of about equal frequency, so the driver learns how many words each class
    has and then receives whole classes only.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "word-counts")
    shared = spark.sparkContext.broadcast(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, counts = WordTokenizer(shared.value), Counter()

        def sent() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(counts.values(), pa.int64())],
                                              ["word", "n"])

        for text in (t for batch in batches for t in batch.column(0)):
            for words in tokenizer.words(text.as_py())[::2]:
                counts.update(words)
            if len(counts) >= WORDS_KEPT:
                yield sent()
                counts.clear()
        yield sent()

    (docs.select(F.col(text_col).alias("text")).where("text IS NOT NULL").mapInArrow(count, "word string, n long")
     .groupBy("word").agg(F.sum("n").alias("n")).where("n > 1").select("word", F.floor(16 * F.log2("n")).alias("class"))
     .write.parquet(path))
    words = spark.read.parquet(path)
    sizes = sorted(words.groupBy("class").count().collect(), reverse=True)
    taken = [row["class"] for row, total in zip(sizes, accumulate(row["count"] for row in sizes)) if total <= most]
    return [row.word for row in words.where(F.col("class") >= min(taken)).collect()] if taken else []


def _codec_of(docs: DataFrame, tokenizer_file: str, text_col: str, lexicon_words: int) -> Callable[[], tuple]:
    """Compile the lexicon of ``docs`` and hand it out as a file; returns what gives a task its codec."""
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    tokenizer = WordTokenizer(definition)
    data = compile_words((word.encode(), tokenizer.merge(word))
                         for word in frequent_words(docs, definition, text_col, lexicon_words))
    folder = new_work_dir(spark, "lexicon")
    name = f"{folder.rsplit('/', 1)[-1]}.npy"
    files, root = pa.fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    with files.open_output_stream(f"{root}/{name}") as sink:
        np.save(sink, data)
    spark.sparkContext.addFile(f"{folder}/{name}")  # Spark gives each executor a local copy, new ones too
    shared = spark.sparkContext.broadcast(definition)
    return lambda: codec(shared.value, SparkFiles.get(name))


def encode_words(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """The token ids of every text, as an array of integers. A null text has none.

    No begin or end token is added; a special token's string inside a text is that token. Each row is
    encoded on its own, repeated ones too. The driver holds ``lexicon_words`` words and the tokenizer's
    file, a few megabytes each.
    """
    made = _codec_of(docs, tokenizer_file, text_col, lexicon_words)

    def start() -> Callable[[list[str]], Iterable[tuple]]:
        encode, _ = made()
        return lambda texts: ((ids,) for ids in encode(texts))

    return map_text_lists(F.col(id_col), F.col(text_col), docs, "ids array<int>", start)


def word_round_trip(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                    lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Encode every text as ``encode_words`` does and decode the ids again: the number of tokens, and the
    SHA-256 of the decimal ids with a space between, and of the decoded text.

    The vocabulary drops white space and case, so the decoded text is the tokens with a space between.
    """
    made = _codec_of(docs, tokenizer_file, text_col, lexicon_words)

    def start() -> Callable[[list[str]], Iterable[tuple]]:
        encode, decode = made()
        return lambda texts: ((len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                               hashlib.sha256(decode(ids).encode()).hexdigest()) for ids in encode(texts))

    return map_text_lists(F.col(id_col), F.col(text_col), docs,
                     "n_tokens long, ids_sha256 string, decoded_sha256 string", start)


def document_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip of every document through the lower-casing word vocabulary."""
    return word_round_trip(spark.read.parquet(table_path(tables_dir, "documents")),
                           os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
