"""License notices in texts, by winnowed fingerprints and banded alignment.

Templates of notices are cut into overlapping word triples; of every few neighbouring triples
the one with the lowest hash is a fingerprint. An inverted index leads from fingerprints to templates.
Where a text holds a fingerprint, its words are aligned with the template's within a band
around the diagonal that the fingerprint sets, which tolerates changed, missing and extra words.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidelake.llm.arrow_text import hash_strings, mix, split_words, text_slices

_GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by
the Free Software Foundation, either version {} of the License, or (at your option) any later version."""

#: Notices by license, as their publishers word them: full texts of short licenses, standard headers of long ones, and common one-line notices.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"),
        to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
        FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
        LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
        IN THE SOFTWARE."""),
    "ISC": (
        "SPDX-License-Identifier: ISC", "Licensed under the ISC License.",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above
        copyright notice and this permission notice appear in all copies."""),
    "BSD": (
        "SPDX-License-Identifier: BSD-3-Clause", "SPDX-License-Identifier: BSD-2-Clause", "Licensed under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
        Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
        Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
        and/or other materials provided with the distribution."""),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a
        copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    "MPL-2.0": (
        "SPDX-License-Identifier: MPL-2.0", "Licensed under the Mozilla Public License",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can
        obtain one at http://mozilla.org/MPL/2.0/."""),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU General Public License",
        "SPDX-License-Identifier: GPL-3.0", "SPDX-License-Identifier: GPL-2.0", _GPL.format("", "3")),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License", "SPDX-License-Identifier: LGPL-3.0", "SPDX-License-Identifier: LGPL-2.1", _GPL.format("Lesser ", "2.1")),
    "AGPL": ("Licensed under the GNU Affero General Public License", "SPDX-License-Identifier: AGPL-3.0", _GPL.format("Affero ", "3")),
    **{f"CC {kind}": (
        f"Licensed under CC {kind} 4.0.", f"SPDX-License-Identifier: CC-{kind}-4.0", f"https://creativecommons.org/licenses/{kind}/4.0/",
        f"This work is licensed under a Creative Commons {name} 4.0 International License")
       for kind, name in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
                          "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()},
}
TRIPLE, WINDOW = 3, 2
#: Words by which a text may run ahead of or behind a template, and one more for so many words of the template.
BAND, LONGER = 4, 16
#: Notices are reported from this share of matched template words.
LEAST_COVERAGE = 0.75
#: In templates of up to this many words, single words tell licenses apart: all names and numbers must be there.
SHORT = 15

_WORD = re.compile(r"[^\x20\x09-\x0D/:-]+")
_JOINTS = "[/:-]"
_EDGES = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words with a letter or digit, their places among all words of their text, and each text's number of them.

    Case and the signs around a word don't matter. Slashes, colons and hyphens part words, so identifiers and addresses are several.
    """
    words, counts = split_words(pc.replace_substring_regex(pc.fill_null(texts, ""), _JOINTS, " "))
    coded = words.dictionary_encode()
    bare = pc.replace_substring_regex(pc.utf8_lower(coded.dictionary), _EDGES, "")
    codes = coded.indices.to_numpy(zero_copy_only=False)
    full = pc.greater(pc.binary_length(bare), 0).to_numpy(zero_copy_only=False)[codes]
    owner = np.repeat(np.arange(len(counts)), counts)
    places = np.arange(len(codes)) - np.repeat(np.cumsum(counts) - counts, counts)
    return hash_strings(bare)[codes[full]], places[full], np.bincount(owner[full], minlength=len(counts))


def _triples(words: np.ndarray) -> np.ndarray:
    n = max(len(words) - TRIPLE + 1, 0)
    return mix(sum((mix(words[k : k + n] + np.uint64(k)) for k in range(TRIPLE)), np.zeros(n, np.uint64)))


class TemplateIndex:
    """Fingerprints of templates with the places where they stand."""

    def __init__(self, templates: dict[str, Iterable[str]]):
        self.names, texts = zip(*((name, text) for name, found in templates.items() for text in found), strict=True)
        short = [self._names(text) if len(_WORD.findall(text)) <= SHORT else "" for text in texts]
        hashes, _, counts = _word_hashes(pa.array([*texts, *short], pa.string()))
        parts = np.split(hashes, np.cumsum(counts)[:-1])
        self.words, self.needed = parts[: len(texts)], parts[len(texts) :]
        self.places: dict[int, list[tuple[int, int]]] = {}
        for number, words in enumerate(self.words):
            triples = _triples(words)
            lowest = {k + int(triples[k : k + WINDOW].argmin()) for k in range(max(len(triples) - WINDOW + 1, min(len(triples), 1)))}
            for k in lowest:
                self.places.setdefault(int(triples[k]), []).append((number, k))
        self.fingerprints = np.sort(np.array(list(self.places), np.uint64))

    @staticmethod
    def _names(text: str) -> str:
        """Names and numbers in a template, by their capitals and digits; the first word may have its capital from the sentence."""
        words = _WORD.findall(text)[1:]
        # The parts of an address have no capitals.
        return " ".join(w for w in words if "://" in text or w != w.lower() or re.search("[0-9]", w))

    def find(self, words: np.ndarray, triples: np.ndarray, hits: Iterable[int]) -> list[tuple[str, int, int, float]]:
        """``(license, first word, end word, coverage)`` of the notices around the triples in ``hits``.

        Of notices that overlap, the one that matches most words stays, then the one with the highest coverage.
        """
        tried, found = set(), []
        for hit in hits:
            for number, place in self.places[int(triples[hit])]:
                template, start = self.words[number], hit - place
                if (number, start) in tried:
                    continue
                tried.add((number, start))
                band = BAND + len(template) // LONGER
                first = max(start - band, 0)
                span = align(template, words[first : start + len(template) + band], start - first, band)
                if span and span[2] >= LEAST_COVERAGE and np.isin(self.needed[number], words[first + span[0] : first + span[1]]).all():
                    found.append((-round(span[2] * len(template)), -span[2], first + span[0], first + span[1], number))
        kept: list[tuple[int, int, str, float]] = []
        for _, coverage, first, end, number in sorted(found):
            if all(end <= a or first >= b for a, b, *_ in kept):
                kept.append((first, end, self.names[number], -coverage))
        return [(name, first, end, coverage) for first, end, name, coverage in sorted(kept)]


def align(template: np.ndarray, words: np.ndarray, diagonal: int, band: int = BAND) -> tuple[int, int, float] | None:
    """Match the words of ``template`` in order with ``words``, as many as a band around ``diagonal`` allows.

    Returns the first and the end word of the matched span, and the share of template words matched.
    """
    best: dict[int, tuple[int, int, int]] = {}  # by place in ``words``: matches, first, end
    for row, word in enumerate(template):
        low, high = max(row + diagonal - band, 0), min(row + diagonal + band + 1, len(words))
        new, carried = {}, (0, -1, -1)
        for place in range(low, high):
            before = best.get(place - 1, (0, -1, -1))
            options = [best.get(place, (0, -1, -1)), carried]
            if words[place] == word:
                options.append((before[0] + 1, before[1] if before[0] else place, place + 1))
            carried = new[place] = max(options, key=lambda x: (x[0], x[1]))
        best = new
    if not best:
        return None
    matches, first, end = max(best.values())
    return (first, end, matches / len(template)) if matches else None


_NOTICES = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("coverage", pa.float64())]))


def _scan(batches: Iterable[pa.RecordBatch], templates: dict[str, Iterable[str]]) -> Iterator[pa.RecordBatch]:
    index = TemplateIndex(templates)
    for batch in text_slices(batches):
        words, numbers, counts = _word_hashes(batch.column("text"))
        triples, ends = _triples(words), np.cumsum(counts)
        hits = np.flatnonzero(np.isin(triples, index.fingerprints))
        owner = np.searchsorted(ends, hits, side="right")
        notices: list[list[dict]] = [[] for _ in counts]
        for row in np.unique(owner).tolist():
            start, end = int(ends[row] - counts[row]), int(ends[row])
            mine = hits[(owner == row) & (hits + TRIPLE <= end)] - start
            spans = index.find(words[start:end], triples[start:end], mine.tolist())
            number = numbers[start:end]
            places = [m.span() for m in _WORD.finditer(batch.column("text")[row].as_py())] if spans else []
            notices[row] = [{"license": name, "start": places[number[a]][0], "end": places[number[b - 1]][1], "coverage": c} for name, a, b, c in spans]
        yield pa.record_batch([*batch.columns, pa.array(notices, _NOTICES)], [*batch.schema.names, "licenses"])


def with_licenses(docs: DataFrame, templates: dict[str, Iterable[str]] = TEMPLATES) -> DataFrame:
    """``docs`` with the column ``licenses``: the notices in ``text``.

    Each has the name of its license, its span in code points with the end exclusive, and the share
    of the template's words that it matches. A null or empty text has none. A column named
    ``licenses`` is replaced; every other column stays. Repeated rows have the same notices, and an empty table gives an empty one.
    """
    docs = docs.drop("licenses")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    kind = "array<struct<license:string,start:bigint,end:bigint,coverage:double>>"
    return docs.mapInArrow(functools.partial(_scan, templates=templates), f"{schema}, licenses {kind}")
