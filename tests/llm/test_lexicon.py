import hashlib
import random

import numpy as np
from fareflow.llm.lexicon import Lexicon, compile_words, encode_words, word_round_trip
from tokenizers import Tokenizer

# strings that tokenizers trip over, made up for the test
TEXTS = ["", " ", "a\x1cb\x85c​d　f", "ΣΑΣ ΟΔΥΣΣΕΥΣ", "İstanbul Ǆ ẞ ß", "<|endoftext|> x<|startoftext|>y <|END|>",
         "<|endoftext|><|endoftext|>", "it's 'LL 're''s don't", "漢字かな ９８ ½ ² ⅷ", "é É ́a", "a" * 3000,
         "\x00\x01  \t x  \n\n", "The quick brown fox; it JUMPS over 13 lazy dogs!", "🤔🤔 don't"]


def test_words_are_found_by_number_and_ends_are_shared():
    rng = random.Random(1)
    words = {bytes(rng.choices(b"abc\xc3", k=rng.randrange(1, 7))) for _ in range(900)}
    ids = {w: [len(w), i] for i, w in enumerate(sorted(words))}
    lexicon = Lexicon(compile_words(ids.items()))
    asked = [*words, b"", b"zz", b"a" * 50, *(w + b"\xff" for w in words)]
    found = lexicon.find(asked)
    assert [lexicon.ids_of(n) if n >= 0 else None for n in found] == [ids.get(w) for w in asked]
    # the six words share one chain of ten letters for their ends
    joined = Lexicon(compile_words((a + b"ation" * k, [1]) for a in (b"n", b"f", b"st") for k in (1, 2)))
    assert len(joined.ends) == 13
    assert Lexicon(compile_words([])).find([b"a"]).tolist() == [-1]


def test_ids_and_text_match_the_library(spark, odd, sf0001, tokenizers):
    path = f"{tokenizers}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    texts = [*TEXTS, *(r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect())]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    for lexicon_words in (0, 40, 100_000):  # none, some and all words in the lexicon
        assert {r.doc_id: r.ids for r in encode_words(docs, path, lexicon_words=lexicon_words).collect()} == want

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    got = {r.doc_id: tuple(r)[1:] for r in word_round_trip(docs, path).collect()}
    assert got == {i: (len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))
                   for i, ids in want.items()}
    assert word_round_trip(odd, path).where("n_tokens = 0").count() == 3
    assert word_round_trip(odd.limit(0), path).count() == 0
