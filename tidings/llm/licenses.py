"""License notices in text, by patience alignment with known notices.

Words that occur once in a passage and once in a notice are anchors.  The
longest run of anchors in the same order in both is kept, and the gaps between
them are aligned in the same way.  The share of the notice's words matched so
is its coverage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.frames import documents

PUNCTUATION = """.,;:!?"'()[]{}*#%&$|<>"""


@dataclass(frozen=True)
class Notice:
    """Words that name or quote a license.

    ``telling`` are those that tell it from similar licenses.  They have to
    stand in the text one after the other, however well the rest matches.
    """

    license: str
    text: str
    telling: str


#: SPDX identifiers with the names in use in "licensed under ...".
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0", "Eclipse Public License v. 2.0", "Eclipse Public License 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
}
GNU_NAMES = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License", "AGPL": "GNU Affero General Public License"}
GNU_VERSIONS = {"GPL": ["2.0", "3.0"], "LGPL": ["2.1", "3.0"], "AGPL": ["3.0"]}
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
                    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: Public notices, as their stewards ask for them to be given, and the clauses that similar texts do not share.
LONG_NOTICES = [
    Notice("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
           "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
           "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
           "Software is furnished to do so, subject to the following conditions:", "permission is hereby granted"),
    Notice("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
           "provided that the above copyright notice and this permission notice appear in all copies.", "with or without fee"),
    Notice("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on "
           "an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.", "or agreed to in writing"),
    Notice("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
           "distributed with this file, You can obtain one at", "mozilla public license v 2.0"),
    Notice("BSD-2-Clause", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
           "disclaimer in the documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED",
           "with the distribution this software"),
    Notice("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
           "derived from this software without specific prior written permission.", "endorse or promote products"),
]
#: Every notice has one of these.
HINT = r"(?i)licen[cs]e|permission|redistribut|under (the )?(mit|mpl|a?l?gpl|cc|creative)"
#: Least share of a notice's words; a short one has to match word for word.
COVERAGE, SHORT = 0.85, 20
FOUND = "array<struct<license:string,coverage:double,start_word:bigint,end_word:bigint>>"


def known_notices() -> list[Notice]:
    """The long notices and, for every license, the short references made from its names."""
    names = {license: list(own) for license, own in NAMES.items()}
    notices = list(LONG_NOTICES)
    for short, name in GNU_NAMES.items():
        for number in GNU_VERSIONS[short]:
            license, version = f"{short}-{number}", number.removesuffix(".0")
            names[license] = [f"{name}{x} {v}" for x in ("", " version", " v", " as published by the Free Software Foundation, version")
                              for v in {version, number}] + [f"{name} v{version}", f"{short} v{version}", f"{short}v{version}", license]
            telling = f"{name} as published by the Free Software Foundation; either version {version} of the License"
            notices.append(Notice(
                license, f"you can redistribute it and/or modify it under the terms of the {telling}, or (at your option) any later version.", telling))
    for code, name in CREATIVE_COMMONS.items():
        for version, scope in (("4.0", "International"), ("3.0", "Unported")):
            names[f"CC-{code}-{version}"] = [f"CC {code} {version}", f"CC-{code}-{version}", f"Creative Commons {name} {version}"]
    for license, own in names.items():
        references = [f"under {article}{name}" for name in own for article in ("", "the ", "a ", "an ")]
        tags = [f"SPDX-License-Identifier: {license}{suffix}" for suffix in ("", "-only", "-or-later")]
        notices += [Notice(license, text, text) for text in references + tags]
    return notices


def _words(text: str) -> list[str]:
    return [w for w in (w.strip(PUNCTUATION) for w in text.lower().split()) if w]


def _common(a: list[str], b: list[str]) -> int:
    """Number of leading words that are equal."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def align(text: list[str], notice: list[str], from_end: bool = False) -> list[tuple[int, int]]:
    """Matched positions (in text, in notice), both ascending; ``from_end`` prefers the last places of repeated words."""
    tail = _common(text[::-1], notice[::-1]) if from_end else 0
    head = _common(text[: len(text) - tail], notice[: len(notice) - tail])
    tail = tail or _common(text[head:][::-1], notice[head:][::-1])
    ends = [(i, i) for i in range(head)], [(len(text) - i, len(notice) - i) for i in range(tail, 0, -1)]
    a, b = text[head : len(text) - tail], notice[head : len(notice) - tail]
    once = [{w for w, n in Counter(side).items() if n == 1} for side in (a, b)]
    place = {w: i for i, w in enumerate(b) if w in once[1]}
    pairs = [(i, place[w]) for i, w in enumerate(a) if w in once[0] and w in place]
    # Longest increasing subsequence: the top card of each pile, and each card's neighbour on the pile before.
    tops, cards, before = [], [], []
    for n, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        before.append(cards[pile - 1] if pile else -1)
        tops[pile : pile + 1], cards[pile : pile + 1] = [j], [n]
    anchors, n = [], cards[-1] if cards else -1
    while n >= 0:
        anchors.append(pairs[n])
        n = before[n]
    matched, i, j = [], 0, 0
    if anchors:
        for x, y in [*anchors[::-1], (len(a), len(b))]:
            matched += [(i + p, j + q) for p, q in align(a[i:x], b[j:y], from_end=i == 0)] if i < x and j < y else []
            matched += [(x, y)] if x < len(a) else []
            i, j = x + 1, y + 1
    return ends[0] + [(head + p, head + q) for p, q in matched] + ends[1]


def _follow(pairs: list[tuple[int, int]], notice: list[str], telling: list[str]) -> bool:
    """Whether the telling words of a notice are matched, one right after the other in the text."""
    place = {j: i for i, j in pairs}
    at = next(k for k in range(len(notice)) if notice[k : k + len(telling)] == telling)
    found = [place.get(at + k) for k in range(len(telling))]
    return None not in found and found[-1] - found[0] == len(telling) - 1


def find_notices(text: str, notices: list[tuple[str, list[str], list[str]]]) -> list[dict]:
    """Best match of each license in one text, if its coverage suffices; positions count words, the end is exclusive.

    ``notices`` are licenses with the words of a notice and its telling words.
    """
    words = _words(text)
    vocabulary = set(words)
    best: dict[str, dict] = {}
    for name, notice, telling in notices:
        if not vocabulary.issuperset(telling):
            continue
        size, known = len(notice), set(notice)
        held = np.concatenate([[0], np.cumsum([w in known for w in words])])
        starts = np.arange(0, max(1, len(words) - size // 2), max(1, size // 2))
        ends = np.minimum(len(words), starts + 2 * size)  # a notice lies whole in one of these passages
        for start, end in np.stack([starts, ends], 1)[held[ends] - held[starts] >= COVERAGE * size].tolist():
            matched = align(words[start:end], notice)
            coverage = len(matched) / size
            if coverage < (COVERAGE if size > SHORT else 1.0) or coverage <= best.get(name, {"coverage": 0.0})["coverage"]:
                continue
            if matched[-1][0] - matched[0][0] < 1.5 * size and _follow(matched, notice, telling):
                best[name] = {"license": name, "coverage": coverage, "start_word": start + matched[0][0], "end_word": start + matched[-1][0] + 1}
    return sorted(best.values(), key=lambda m: m["license"])


def license_notices(text: Column) -> Column:
    """Array of the licenses found in each text, whatever its length; empty for a null text.

    Texts are read one by one, so repeated rows get equal results.
    """
    notices = [(n.license, _words(n.text), _words(n.telling)) for n in known_notices()]

    def scan(texts: pa.Array) -> pa.Array:
        hinted = pc.fill_null(pc.match_substring_regex(texts, HINT), False).to_pylist()
        return pa.array([find_notices(texts[i].as_py(), notices) if hint else [] for i, hint in enumerate(hinted)], pa.list_(pa.struct(
            [("license", pa.string()), ("coverage", pa.float64()), ("start_word", pa.int64()), ("end_word", pa.int64())])))

    return F.arrow_udf(scan, FOUND)(text)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document with the licenses it names or quotes."""
    return documents(spark, tables_dir).select("doc_id", license_notices(F.col("text")).alias("found")).select(
        "doc_id", F.size("found").alias("n_licenses"), F.array_join("found.license", ",").alias("licenses"),
        F.array_max("found.coverage").alias("coverage"))
