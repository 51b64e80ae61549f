"""License notices in documents, found by patience alignment with known wordings.

Words that occur once in a stretch of text and once in a template anchor the two to each other. The
longest run of anchors in the same order is kept, and the gaps between them are aligned the same way.
Coverage is the share of words that have found a partner, in the template or in the stretch between the
first and the last of them, whichever is longer. So a notice is recognised with a few words changed, added
or left out, and wrapped in any way. But words that tell licenses apart, such as version numbers, must all
have a partner, and none may be added.

Only stretches around a template's key words are aligned. These are its longest words, one more than
may be missing, so every notice with enough coverage contains one. Each key word has a stretch of its
own, no longer than a notice that has the word there can be, so that notices may follow each other.

Defined results: null and empty texts hold no notice; all of a long text is searched; rows that repeat
an id are judged each by its own text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The wordings of common notices, by SPDX id.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "Apache-1.1": ["Licensed under the Apache License, Version 1.1."],
    "CC-BY-3.0": ["Licensed under CC BY 3.0.", "This work is licensed under a Creative Commons Attribution 3.0 Unported License."],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
}
LEAST_COVERAGE = 0.85
#: Besides all words with a digit.
TELLING = {"lesser", "library", "affero", "nc", "noncommercial", "sa", "sharealike", "nd", "noderivatives", "noderivs"}

_WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, rising in both lists."""
    out: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            out.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            out.append((a_end, b_end))
        once = [{w for w, n in Counter(part).items() if n == 1} for part in (text[a:a_end], template[b:b_end])]
        places = {w: i for i, w in enumerate(template[b:b_end], b)}
        anchors = _longest_rising([(i, places[w]) for i, w in enumerate(text[a:a_end], a) if w in once[0] and w in once[1]])
        if anchors:
            out += anchors
            ends = [(a - 1, b - 1), *anchors, (a_end, b_end)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(ends[:-1], ends[1:], strict=True)]
    return sorted(out)


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence that rises in the second item too, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for i, (_, value) in enumerate(pairs):
        pile = bisect_left(tops, value)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile:] = [value, *tops[pile + 1 :]]
        piles[pile:] = [i, *piles[pile + 1 :]]
    out, at = [], piles[-1] if piles else -1
    while at >= 0:
        out.append(pairs[at])
        at = before[at]
    return out[::-1]


def _templates() -> list[tuple[str, list[str], set[str]]]:
    out = []
    for license_id, wordings in NOTICES.items():
        for words in ([w.lower() for w in _WORD.findall(wording)] for wording in wordings):
            keys, missing = set(), int(len(words) * (1 - LEAST_COVERAGE))
            for word in sorted(set(words), key=lambda w: (-len(w), w)):
                if sum(w in keys for w in words) <= missing:
                    keys.add(word)
            out.append((license_id, words, keys))
    return out


def notices(text: str) -> list[tuple[str, float, int]]:
    """(license, coverage, position of the first character) of the best match of each license in a text."""
    return _find(text, _templates())


def _find(text: str, templates: list[tuple[str, list[str], set[str]]]) -> list[tuple[str, float, int]]:
    every = set().union(*(keys for _, _, keys in templates))
    found = [m for m in _WORD.finditer(text)]
    words = [m[0].lower() for m in found]
    hits = [i for i, w in enumerate(words) if w in every]
    best: dict[str, tuple[float, int]] = {}
    for license_id, template, keys in templates if hits else ():
        # So many words without a partner may stand in a notice.
        spare = int(len(template) * (1 / LEAST_COVERAGE - 1))
        places = {key: [k for k, w in enumerate(template) if w == key] for key in keys}
        for start in sorted({i - k for i in hits for k in places.get(words[i], ())}):
            begin = max(0, start - spare)
            share, first = _coverage(words[begin : start + len(template) + spare], template)
            if share >= LEAST_COVERAGE and share > best.get(license_id, (0, 0))[0]:
                best[license_id] = (share, found[begin + first].start())
    return [(license_id, *where) for license_id, where in best.items()]


def _telling(words: list[str]) -> list[str]:
    return [word for word in words if word in TELLING or any(map(str.isdigit, word))]


def _coverage(words: list[str], template: list[str]) -> tuple[float, int]:
    """The best coverage in a stretch, and the first word that has a partner then.

    A template's word may have found its partner in what follows or precedes the notice. So while the
    pairs span more than the template, the outermost one with the wider gap is cut off and the rest aligned again.
    """
    best, begin, end = (0.0, 0), 0, len(words)
    while pairs := align(words[begin:end], template):
        first, last = pairs[0][0], pairs[-1][0]
        # Words put in between count like words left out, as "BY-NC" isn't "BY".
        share = len(pairs) / max(len(template), last - first + 1)
        paired = [template[k] for _, k in pairs]
        same = _telling(words[begin + first : begin + last + 1]) == _telling(paired) == _telling(template)
        if same and share > best[0]:
            best = share, begin + first
        if last - first < len(template):
            break
        if pairs[1][0] - first > last - pairs[-2][0]:
            begin += first + 1
        else:
            end = begin + last
    return best


def _holds_any(text: str, keys: list[str]) -> bool:
    return any(key in text for key in keys)


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    templates = _templates()
    keys = sorted(set().union(*(keys for _, _, keys in templates)))
    for batch in batches:
        rows = [
            (i, *match)
            for i, text in enumerate(batch["text"].to_pylist())
            if text and _holds_any(text.lower(), keys)
            for match in _find(text, templates)
        ]
        if rows:
            row, *columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(row)), *map(pa.array, columns)], ["id", "license", "coverage", "at_character"]
            )


def find_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and license whose notice it holds."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = texts.mapInArrow(_scan, f"id {dict(docs.dtypes)[id_col]}, license string, coverage double, at_character long")
    return found.withColumnRenamed("id", id_col)
