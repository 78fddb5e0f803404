import math
import random
import re
from collections import Counter

from fareflow.llm import lexical_search
from fareflow.llm.lexical_search import rank_documents


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def by_hand(docs, items, top):
    """Every document scored for every item."""
    bags = [(i, Counter(terms(t))) for i, t in docs]
    lengths = [sum(b.values()) for _, b in bags]
    n_docs, total = sum(n > 0 for n in lengths), sum(lengths)
    df = Counter(t for _, b in bags for t in b)
    asked, found = {}, []
    for item, text in items:
        if text is not None:
            asked.setdefault(item, set()).update(terms(text))
    for item, wanted in asked.items():
        scores = []
        for (doc, bag), n in zip(bags, lengths):
            m = 10 + 90 * n * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in wanted if bag[t])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found, key=str)


def test_ranking_matches_scoring_every_document(spark, monkeypatch):
    rng = random.Random(6)
    words = ["The", "the", "sea", "é", "É", "x1", "漢字", "a_b", "\x7f", "İ", "port", "9", "salt", "rope"]
    docs = [(i, " ".join(rng.choices(words, range(14, 0, -1), k=rng.randrange(12)))) for i in range(500)]
    docs += [(i, "copied port and rope") for i in range(900, 600, -1)] + [(None, "salt"), (5000, None), (5, "rope rope")]
    items = [(1, "the sea, the port"), (2, "salt-rope 漢字"), (3, "unknown"), (4, None), (2, "É"), (None, "x1 9"), (6, "copied")]
    frames = (spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, n int, item_id string"),
              spark.createDataFrame(items, "item_id long, text string"))
    want = by_hand(docs, items, 10)
    assert sorted(r[2] for r in want if r[0] == 6) == list(range(601, 611))
    for chars, at_once in ((1_000_000, 2_000_000), (20, 30)):
        monkeypatch.setattr(lexical_search, "SCORES_AT_ONCE", at_once)
        monkeypatch.setattr(lexical_search, "CANDIDATES_KEPT", at_once)
        assert sorted(map(tuple, rank_documents(*frames, block_chars=chars).collect()), key=str) == want


def test_empty_tables_rank_nothing(spark, odd):
    items = spark.createDataFrame([(1, "word one"), (2, "?")], "item_id long, text string")
    assert {(r.item_id, r.doc_id) for r in rank_documents(odd, items).collect()} == {(1, 3), (1, 4), (1, 7)}
    assert rank_documents(odd.limit(0), items).count() == 0
    assert rank_documents(odd, items.limit(0)).count() == 0
