import random
import re
from collections import Counter

from fareflow.llm import collocations as mined


def by_hand(rows, min_count, top):
    """All phrases counted one by one, and every longer phrase looked through."""
    counts, result = {}, []
    for lang, text in rows:
        f = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            f[()] += len(words)
            f.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        n, found = f.pop(()), []
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        for p, a in often.items():
            if any(a == b and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(5)) for q, b in often.items()):
                continue
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(result)


def test_phrases_match_counting_one_by_one(spark, monkeypatch):
    rng = random.Random(4)
    words = ["the", "The", "of", "on", "a", "sea", "İ", "é", "x\x01", "\x00", "b\x1c", "-"]
    rows = [("en", " ".join(rng.choices(words, range(12, 0, -1), k=rng.randrange(60)))) for _ in range(150)]
    rows += [("de", "so weit das auge reicht, so weit! das auge\tso  weit\x0bdas auge") for _ in range(40)]
    rows += [(None, "a a a a a a"), (None, None), ("und", "a a. a"), ("fr", ""), ("en", " ".join(rng.choices(words, k=900)))]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string")
    for leaves, at_once in ((100_000, 1_000_000), (60, 100)):  # whole trees, then long prefixes and small blocks
        monkeypatch.setattr(mined, "WORDS_AT_ONCE", at_once)
        for least, top in ((3, 2000), (6, 5)):
            got = sorted(map(tuple, mined.collocations(docs, min_count=least, top=top, leaves_per_group=leaves).collect()))
            assert got == by_hand(rows, least, top)


def test_empty_tables_have_no_phrases(spark, odd):
    assert mined.collocations(odd.limit(0)).count() == 0
    # one word 30,000 times: each longer phrase of it occurs once less, so none stands for another
    assert {r.phrase for r in mined.collocations(odd).collect()} == {" ".join(["word"] * k) for k in range(2, 6)}
