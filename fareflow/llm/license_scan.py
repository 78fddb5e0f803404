"""Detect licences by TF-IDF similarity to templates, and pass them down the folders.

A file states its licence in a header or is a licence file itself. A file that
states none is covered by the nearest folder above it that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.llm.batches import TEXTS_AT_ONCE, map_texts
from fareflow.llm.decontamination import words_of
from fareflow.session import materialize

#: GNU licences: SPDX id, name and version. Their notices differ in nothing else.
_GNU = (("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
        ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"))
_GNU_NOTICES = (
    "Licensed under the GNU {} Public License, version {}",
    "This work is licensed under the GNU {} Public License, version {}",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
    "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
    "version {} as published by the Free Software Foundation",
)
#: Creative Commons licences: the part of the SPDX id, and the name. All of version 4.0.
_CC = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
       ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
       ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
_CC_NOTICES = (
    "Licensed under CC {0} 4.0",
    "This work is licensed under CC {0} 4.0",
    "This work is licensed under a Creative Commons {1} 4.0 International License",
    "This work is licensed under the Creative Commons {1} 4.0 International License. To view a copy of this license, visit "
    "http://creativecommons.org/licenses/{2}/4.0/ or send a letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA",
)
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution. ")
#: How files state common licences: SPDX id, then a notice or the telling part of the text. Each
#: version has the same wordings as its siblings, so that only name and version decide between them.
TEMPLATES = (
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    *((spdx, notice.format(name, version)) for spdx, name, version in _GNU for notice in _GNU_NOTICES),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met. Neither the name of the copyright holder nor the "
                     "names of its contributors may be used to endorse or promote products"),
    ("BSD-3-Clause", _BSD + "3. Neither the name of the copyright holder nor the names of its contributors may be used to "
                            "endorse or promote products derived from this software without specific prior written permission"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-2-Clause", _BSD),
    *((f"CC-{part}-4.0", notice.format(part, name, part.lower())) for part, name in _CC for notice in _CC_NOTICES),
)
#: What a text states that grants nothing. These words often stand above a licence as well, so they
#: count only where no licence is stated; similar ones, such as "some rights reserved", mean the opposite.
PROPRIETARY = "LicenseRef-Proprietary"
_RESERVED = re.compile(r"\ball\W+rights\W+(are\W+)?reserved\b|\bproprietary\W+and\W+confidential\b|"
                       r"\bconfidential\W+and\W+proprietary\b").search
#: Least cosine similarity at which a passage states a template's licence.
MIN_SIMILARITY = 0.7
#: Words that name a licence. Where a template has one, a text that lacks it states another licence.
_NAMES = frozenset(b"mit apache gnu general library lesser affero mozilla bsd cc commons".split())
#: Only passages with one of these words can state a licence.
_CUE = re.compile(r"licen[sc]|permission is|permitted|redistribut|copyright").search


def word_list(text: str) -> list[bytes]:
    """Words in order; ``v2`` reads as ``version 2``."""
    return words_of(re.sub(r"\b[vV](?=\d)", "version ", text))


def terms(text: str) -> Counter[bytes]:
    return Counter(word_list(text))


def passages(text: str) -> Iterator[str]:
    """Each line with a cue word, and each longer paragraph around one."""
    for paragraph in re.split(r"\n[^\S\n]*\n", text) if _CUE(text.lower()) else ():
        lines = [line for line in paragraph.split("\n") if _CUE(line.lower())]
        yield from lines
        if lines and "\n" in paragraph.strip():
            yield paragraph


def term_weights(files: DataFrame, text_col: str) -> dict[bytes, float]:
    """Inverse document frequency, over all files, of every word in the templates.

    Tasks send one count per template word, so shuffle and result have a fixed size.
    """
    words = sorted(set().union(*(terms(text) for _, text in TEMPLATES)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, known = Counter(), set(words)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                for text in batch.column(0).slice(at, TEXTS_AT_ONCE).to_pylist():
                    seen[b""] += 1
                    seen.update(known.intersection(words_of(text or "")))
        yield pa.RecordBatch.from_pydict({"word": list(seen), "n": list(seen.values())})

    found = {bytes(r.word): r.n for r in files.select(text_col).mapInArrow(count, "word binary, n long")
             .groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return {w: math.log((1 + found.get(b"", 0)) / (1 + found.get(w, 0))) + 1 for w in words}


def sums(values: list[float], size: int) -> np.ndarray:
    """Sum of every ``size`` values in a row."""
    total = np.cumsum([0.0, *values])
    return total[size:] - total[:-size]


def squared_norms(words: list[bytes], squares: list[float], size: int) -> np.ndarray:
    """Squared length of the vector of every ``size`` words in a row."""
    counts, norm, norms = Counter(), 0.0, []
    for at, word in enumerate(words):
        norm += squares[at] * (2 * counts[word] + 1)
        counts[word] += 1
        if at >= size:
            counts[words[at - size]] -= 1
            norm -= squares[at - size] * (2 * counts[words[at - size]] + 1)
        if at >= size - 1:
            norms.append(norm)
    return np.array(norms)


def matcher(weights: dict[bytes, float], min_similarity: float) -> Callable[[str], tuple]:
    """The function from a text to its closest licence and the similarity.

    Lines and paragraphs are compared as a whole. If none of them states a licence, a notice may
    share its line with other text, so every run of words as long as a template is compared with it.
    """
    unseen = max(weights.values())

    def vector(text: str) -> tuple[dict[bytes, float], float]:
        found = {w: n * weights.get(w, unseen) for w, n in terms(text).items()}
        return found, math.sqrt(sum(v * v for v in found.values()))

    templates = [(name, *vector(text), terms(text).total(), _NAMES.intersection(terms(text))) for name, text in TEMPLATES]
    by_length = sorted(templates, key=lambda t: -t[3])

    def match(text: str) -> tuple:
        best = (0.0, None)
        for passage in passages(text):
            found, norm = vector(passage)
            for name, template, size, _, names in templates:
                if names <= found.keys():
                    score = sum(v * found.get(w, 0.0) for w, v in template.items()) / (size * norm or 1.0)
                    if score > best[0]:
                        best = score, name
        lower = text.lower()
        if best[0] < min_similarity and _CUE(lower):
            best = max(best, in_running_text(text), key=lambda b: b[0])
        if best[0] >= min_similarity:
            return best[1], best[0]
        if ("reserved" in lower or "proprietary" in lower) and _RESERVED(lower):
            return PROPRIETARY, 1.0
        return None, best[0]

    def in_running_text(text: str) -> tuple:
        """The closest licence over all runs of words, of those that are close enough. A run must hold
        the template's version too, as licences are also mentioned in passing."""
        words, best, longest = word_list(text), (0.0, None), 0
        known, norms = set(words), {}
        idf = [weights.get(w, unseen) for w in words]
        squares = [v * v for v in idf]
        for name, template, size, length, names in by_length:
            needed = names.union(filter(bytes.isdigit, template)) if names else names
            if length >= len(words) or not needed <= known:
                continue
            dots = sums([template.get(w, 0.0) * v for w, v in zip(words, idf)], length)
            for word in needed:
                dots = np.where(sums([w == word for w in words], length) > 0, dots, 0.0)
            # a repeated word only lengthens a vector, so the similarity is no higher than this
            if (dots / (size * np.sqrt(sums(squares, length)))).max() < min_similarity:
                continue
            if length not in norms:
                norms[length] = np.sqrt(squared_norms(words, squares, length))
            score = float((dots / (size * norms[length])).max())
            # a much shorter notice may be a part of the longer one
            if score >= min_similarity and score > best[0] + (0.05 if length < 0.9 * longest else 0):
                best, longest = (score, name), length
        return best

    return match


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licenses(files: DataFrame, id_col: str = "doc_id", path_col: str = "path", text_col: str = "text",
                  license_name: str = r"(?i)^(un)?licen[sc]e|^copying", min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Per file: the licence it states, its similarity, the licence that holds, and the
    folder that gives it if the file states none.

    Files named like ``license_name`` cover their folder and all below; of several in
    one folder the first by name counts. Folders are reduced to distinct ones before
    they meet the folders above them, so a folder with a third of all files is one row
    there. A text that reserves all rights and states no licence is ``PROPRIETARY`` and
    inherits none. A null text states nothing; a null path has no folder above.
    """
    weights = term_weights(files, text_col)
    rows = files.select(F.struct(F.col(id_col).alias("id"), F.col(path_col).alias("path")).alias("key"),
                        F.col(text_col).alias("text"))
    stated = materialize(map_texts(F.col("key"), F.col("text"), rows, "stated string, similarity double",
                        lambda: matcher(weights, min_similarity))
              .select("key.*", "stated", "similarity").withColumn("folder", _folder(F.col("path"))))
    given = (stated.where("stated IS NOT NULL").where(F.regexp_extract("path", r"[^/]*$", 0).rlike(license_name))
             .groupBy("folder").agg(F.min(F.struct("path", "stated")).alias("first"))
             .select(F.col("folder").alias("above"), F.col("first.stated").alias("license")))
    parts = F.split("folder", "/")
    folders = stated.select("folder").where("folder IS NOT NULL").distinct().select("folder", F.explode(
        F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("above"))
    nearest = (folders.join(given, "above").groupBy("folder")
               .agg(F.max(F.struct(F.length("above"), "above", "license")).alias("near"))
               .select("folder", "near.above", F.col("near.license").alias("inherited")))
    return stated.join(nearest, "folder", "left").select(
        F.col("id").alias(id_col), F.col("path").alias(path_col), F.col("stated").alias("stated_license"), "similarity",
        F.coalesce("stated", "inherited").alias("license"),
        F.when(F.col("stated").isNull(), F.col("above")).alias("inherited_from"))
