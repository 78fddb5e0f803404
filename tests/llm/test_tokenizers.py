import base64
import random

import numpy as np
import tiktoken
from fareflow.llm.byte_bpe import SPLIT_PATTERN, PrefixTable, Vocabulary, encode_texts, round_trip
from fareflow.llm.token_counts import count_tokens
from tokenizers import Tokenizer

TEXTS = ["", " ", "a\x1cb\x85c\u200bd\u3000f", "ΣΑΣ ΟΔΥΣΣΕΥΣ", "İstanbul Ǆ ẞ ß", "<|endoftext|> x<|startoftext|>y <|END|>",
         "it's 'LL 're''s don't", "漢字かな ９８ ½ ² ⅷ", "é E\u0301 \u0301a", "a" * 3000, "\x00\x01  \t x  \n\n",
         "The quick brown fox; it JUMPS over 13 lazy dogs!"]


def ranks(path):
    return {base64.b64decode(t): int(r) for t, r in map(bytes.split, open(path, "rb"))}


def test_counts_match_the_library(spark, odd, tokenizers):
    path = f"{tokenizers}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, path).collect()}
    assert got == {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}
    assert count_tokens(odd, path).where("n_bytes = 0 AND n_tokens = 0").count() == 2


def test_ids_match_the_library(spark, odd, tokenizers):
    path = f"{tokenizers}/byte_bpe_multi_50k.tiktoken"
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks(path), special_tokens={})
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r.doc_id: r.ids for r in encode_texts(docs, path).collect()}
    assert got == {i: library.encode_ordinary(t) for i, t in enumerate(TEXTS)}
    assert round_trip(odd, path).where("n_tokens = 0").count() == 2


def test_appends_and_edits_equal_a_new_table(tokenizers):
    vocabulary, rng = Vocabulary(ranks(f"{tokenizers}/byte_bpe_multi_50k.tiktoken")), random.Random(3)
    for _ in range(60):
        data = bytes(rng.choices(b"abcdeht ingor", k=400))
        table = PrefixTable(vocabulary, data[:150])
        table.append(data[150:])
        assert table.last == PrefixTable(vocabulary, data).last
        start = rng.randrange(300)
        stop, new = start + rng.randrange(5), bytes(rng.choices(b"theran", k=rng.randrange(6)))
        table.replace(start, stop, new)
        assert table.last == PrefixTable(vocabulary, data[:start] + new + data[stop:]).last
        assert np.array_equal(table.ids(), vocabulary.encode(table.data))
