import base64
import hashlib
import random

from fareflow.llm.components import connected_components
from fareflow.llm.decontamination import find_leaks
from fareflow.llm.license_scan import PROPRIETARY, TEMPLATES, scan_licenses
from fareflow.llm.main_text import extract_text, fit_trees
from fareflow.llm.near_duplicates import near_duplicates
from fareflow.llm.web_archive import archive_captures, read_archives


def edited(words, rng, share):
    return [rng.choice("abcdefgh") * 9 if rng.random() < share else w for w in words]


def test_copies_match_all_pairs(spark, odd, monkeypatch):
    rng = random.Random(5)
    rows = []
    for _ in range(12):
        base = ["".join(rng.choices("abcdefghijk", k=5)) for _ in range(80)]
        rows += [" ".join(edited(base, rng, rng.choice([0, 0.01, 0.04, 0.08]))) for _ in range(9)]
    rows = list(enumerate(rows))
    sets = [{tuple(t.split()[i:i + 2]) for i in range(len(t.split()) - 1)} for _, t in rows]
    low = list(range(len(rows)))
    for _ in low:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if 100 * len(a & b) >= 80 * len(a | b):
                    low[i] = low[j] = min(low[i], low[j])
        if all(low[low[i]] == low[i] for i in low):
            break
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for texts in (1024, 4):  # in one block each, and across blocks
        monkeypatch.setattr("fareflow.llm.near_duplicates.BLOCK_TEXTS", texts)
        got = {r.doc_id: r.component_id for r in near_duplicates(docs, shingle_words=2).collect()}
        assert got == dict(enumerate(low))
    again = [(1, rows[0][1]), (1, "a b c d e f"), (2, "a b c d e f g"), (3, "x y z")]  # an id with two texts keeps the links of both
    got = near_duplicates(spark.createDataFrame([*again, (0, rows[0][1])], docs.schema), shingle_words=2).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(0, 0), (1, 0), (1, 1), (2, 1), (3, 3)}
    found = near_duplicates(odd).collect()
    assert len(found) == odd.count() and {r.doc_id for r in found if not r.kept} == {4}
    assert near_duplicates(odd.limit(0)).count() == 0


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (302, 301)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {301: 301, 302: 301}


def test_leaks_in_any_order(spark, odd):
    item = [f"w{i}" for i in range(40)]
    moved = item[20:] + ["between"] + item[:20]
    rows = [(1, "so: " + " ".join(moved).upper()), (2, " ".join(item[:12])), (3, " ".join(item[::-1])), (4, None)]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    for chars in (20_000_000, 50):
        got = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench, block_chars=chars).collect()
        assert [(r.doc_id, r.item_id, r.n_tiles, r.covered_words) for r in got] == [(1, 7, 2, 40)]
    assert find_leaks(odd, bench.limit(0)).count() == 0


def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "http://a/ b", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "é" * 3000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    archive_captures(frame, f"file://{tmp_path}/warc").write.parquet(f"{tmp_path}/paths")
    chunks = read_archives(spark.read.parquet(f"{tmp_path}/paths"), chunk_bytes=1000).collect()
    last = {int(r.record_id): r for r in chunks if r.is_last}
    refers = {i: r.refers_to for i, r in last.items()}
    assert refers == {1: "2", 2: None, 3: "4", 4: None, 5: None}
    for i, _, html in pages:
        data = (html or "").encode()
        assert (last[i].payload_bytes, last[i].payload_digest) == (
            len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
    parts = sorted((r.chunk_no, r.data) for r in chunks if r.record_id == "5")
    assert len(parts) == 6 and b"".join(d for _, d in parts).decode() == "é" * 3000


def test_main_text_without_what_surrounds_it(spark, sf001):
    trees = fit_trees(spark.read.parquet(f"{sf001}/pages.parquet"))
    long = "A sentence of the article, with enough words in it to be read. " * 3
    html = (f"<nav><a href=/>Home</a></nav><article><h1>Head &amp; line</h1><p>{long}<br><p>Second   part.<form>Mail</form>"
            f"<div class=comments><p>{long}</p></div></article><footer>&copy; me</footer><scr")
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_text(pages, trees).collect()}
    assert got == {1: f"Head & line\n{long.strip()}\nSecond part.", 2: "", 3: ""}


def test_main_text_of_other_layouts(spark, sf001):
    """Names that say what an element lacks, names in other languages, and pages that name nothing."""
    trees = fit_trees(spark.read.parquet(f"{sf001}/pages.parquet"))
    long = ("A sentence of the article, with enough words in it to be read. " * 3).strip()
    pages = [
        (f"<article class='ad-free story'><h1>Title</h1><p>{long}<p>{long}</article>", f"Title\n{long}\n{long}"),
        (f"<main><h1>Title</h1><p>{long}</p><div class=werbung><p>Kauf jetzt, alles billig.</p></div><p>{long}</p>"
         f"<div id=kommentare><p>{long}</p></div></main>", f"Title\n{long}\n{long}"),
        (f"<div><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></div><div><h1>Title</h1><p>{long}<p>{long}<p>{long}"
         f"<p>The end.</div><div><a href=/x>About us</a></div>", f"Title\n{long}\n{long}\n{long}\nThe end."),
        (f"<div><div><p>{long}<p>Short one.<p>{long}<p>Done then.</div></div>", f"{long}\nShort one.\n{long}\nDone then.")]
    frame = spark.createDataFrame([(i, "u", html) for i, (html, _) in enumerate(pages)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_text(frame, trees).collect()} == {i: t for i, (_, t) in enumerate(pages)}


def test_licenses_come_from_the_nearest_folder(spark):
    rows = [(1, "r/LICENSE", "Released under the MIT License."), (2, "r/a/b/x.py", "code"), (3, "r/a/LICENSE", None),
            (4, "r/c/LICENSE", "Licensed under the Apache License, Version 2.0."), (5, "r/c/d/y.py", ""), (6, None, "z"),
            (7, "q/z.py", "# Licensed under CC BY-NC 4.0\ncode"), (8, "q/w.py", "licence unknown")]
    got = {r.doc_id: (r.license, r.inherited_from) for r in scan_licenses(
        spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert got == {1: ("MIT", None), 2: ("MIT", "r"), 3: ("MIT", "r"), 4: ("Apache-2.0", None), 5: ("Apache-2.0", "r/c"),
                   6: (None, None), 7: ("CC-BY-NC-4.0", None), 8: (None, None)}


def test_reserved_rights_are_stated_and_inherit_nothing(spark):
    bsd = ("Copyright (c) 2020, A. Writer\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or "
           "without\nmodification, are permitted provided that the following conditions are met. Neither the name of the\n"
           "copyright holder nor the names of its contributors may be used to endorse or promote products")
    rows = [(1, "r/LICENSE", "Released under the MIT License."), (2, "r/a.txt", "A page.\nAll rights reserved.\nMore."),
            (3, "r/b.txt", "Copyright 2020 A. Writer. All Rights\n# Reserved"), (4, "r/c.txt", "Some rights reserved."),
            (5, "r/d.txt", bsd), (6, "r/e/LICENSE", "Proprietary and confidential."), (7, "r/e/f.txt", "text")]
    got = {r.doc_id: (r.license, r.inherited_from) for r in scan_licenses(
        spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert got == {1: ("MIT", None), 2: (PROPRIETARY, None), 3: (PROPRIETARY, None), 4: ("MIT", "r"),
                   5: ("BSD-3-Clause", None), 6: (PROPRIETARY, None), 7: (PROPRIETARY, "r/e")}


def test_each_notice_gives_its_own_licence(spark):
    gnu = ("# Copyright (C) 2020 A. Writer\n#\n\n# This {} is free software; you can redistribute it and/or modify\n# it under the terms of "
           "the GNU {} Public License as published by\n# the Free Software Foundation; either version {} of the License, or\n"
           "# (at your option) any later version.\n\ncode")
    cc = "This work is licensed under the Creative Commons {} 4.0 International License."
    notices = [("GPL-2.0", gnu.format("program", "General", "2")), ("GPL-3.0", gnu.format("program", "General", "3")),
               ("LGPL-2.1", gnu.format("library", "Lesser General", "2.1")),
               ("LGPL-3.0", gnu.format("library", "Lesser General", "3")),
               ("AGPL-3.0", gnu.format("program", "Affero General", "3")),
               ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
               ("GPL-2.0", "Licensed under the GNU General Public License v2"),
               ("CC-BY-4.0", cc.format("Attribution")), ("CC-BY-SA-4.0", cc.format("Attribution-ShareAlike")),
               ("CC-BY-NC-4.0", cc.format("Attribution-NonCommercial")),
               ("CC-BY-NC-SA-4.0", cc.format("Attribution-NonCommercial-ShareAlike")), *TEMPLATES]
    rows = [(i, f"{i}.txt", text) for i, (_, text) in enumerate(notices)]
    got = {r.doc_id: r.stated_license for r in scan_licenses(
        spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert [got[i] for i in range(len(notices))] == [name for name, _ in notices]


def test_notices_within_longer_lines(spark):
    around = "Home, news and letters from the harbour, " * 12
    bsd = next(text for name, text in reversed(TEMPLATES) if name == "BSD-3-Clause" and "binary form" in text)
    rows = [(1, "a", "Home | About | Contact | Licensed under CC BY 4.0 | Terms of use | Privacy and cookies | Site map | Help"),
            (2, "b", f"{around} {TEMPLATES[1][1]} {around}"), (3, "c", f"{around} {bsd.replace('copyright holder', 'University')} {around}"),
            (4, "d", f"{around} is licensed under the GNU Lesser General Public License v2.1 {around}"),
            (5, "e", f"{around} a licence of the harbour, released under the new act {around}")]
    got = {r.doc_id: r.stated_license for r in scan_licenses(
        spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert got == {1: "CC-BY-4.0", 2: "MIT", 3: "BSD-3-Clause", 4: "LGPL-2.1", 5: None}


def test_leaks_of_short_items_and_of_scripts_without_spaces(spark):
    rows = [(1, "They asked: who wrote Hamlet? Nobody knew."), (2, "Hamlet, who wrote"), (3, "前文。北京是中华人民共和国的首都，人口很多。后文"),
            (4, "เขาถามว่าเมืองหลวงของประเทศไทยคืออะไร"), (5, "北京")]
    items = [(1, "Who wrote Hamlet"), (2, "北京是中华人民共和国的首都"), (3, "เมืองหลวงของประเทศไทย"), (4, "who wrote hamlet?"), (5, "?!")]
    got = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                     spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in got) == [(1, 1, 1), (1, 4, 1), (3, 2, 1), (4, 3, 1)]
