"""Licence notices: passages, lines and whole texts compared with templates by their word pairs.

Two texts are as alike as the Dice coefficient of their bags of neighbouring words says. It cannot
reach the threshold unless the bags' sizes are close, so a line is only compared with templates of
such a size. Notices that share a line with other words, or run over several, are found by windows
of each template's size. Windows start and end at word pairs of the template, which most prose lacks.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from importlib.resources import files
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

#: Licence texts by SPDX identifier.
TEXTS = {x.name.removesuffix(".txt"): x.read_text("utf-8") for x in files(__package__).joinpath("license_texts").iterdir()}
#: But for its name and two passages, this is the GPL's text; without it, one would be taken for the other.
TEXTS["AGPL-3.0-only"] = re.sub(r"(?i)(GNU)(\s+General\s+Public)", r"\1 Affero\2", TEXTS["GPL-3.0-only"])

_GRANT = "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} License"
_GNU = (
    ("GPL-2.0", "program", "General Public", "2"),
    ("GPL-3.0", "program", "General Public", "3"),
    ("LGPL-2.1", "library", "Lesser General Public", "2.1"),
    ("LGPL-3.0", "library", "Lesser General Public", "3"),
    ("AGPL-3.0", "program", "Affero General Public", "3"),
)
_CREATIVE_COMMONS = ("", "-ShareAlike", "-NonCommercial", "-NoDerivatives", "-NonCommercial-ShareAlike", "-NonCommercial-NoDerivatives")
_SHORT = {"ShareAlike": "SA", "NonCommercial": "NC", "NoDerivatives": "ND"}


def _headers() -> Iterator[tuple[str, str]]:
    """Headers of files that differ in names and versions only."""
    for name, work, kind, version in _GNU:
        grant, by = _GRANT.format(work, kind), "as published by the Free Software Foundation"
        yield f"{name}-or-later", f"{grant} {by}, either version {version} of the License, or (at your option) any later version."
        yield f"{name}-only", f"{grant} {by}, version {version} of the License."
        yield f"{name}-only", f"{grant} version {version} {by}."
        yield f"{name}-or-later", f"SPDX-License-Identifier: {name}-or-later"
    for terms in _CREATIVE_COMMONS:
        short = "-".join(["CC-BY", *(_SHORT[x] for x in terms.split("-")[1:])])
        for version, scope in (("3.0", "Unported"), ("4.0", "International")):
            work = f"This work is licensed under a Creative Commons Attribution{terms} {version} {scope} License."
            yield f"{short}-{version}", work
            yield f"{short}-{version}", f"SPDX-License-Identifier: {short}-{version}"
    for name in TEXTS:
        yield name, f"SPDX-License-Identifier: {name}"


#: Usual notices, file headers and whole licences by SPDX identifier, as works carry them.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "This file is licensed to you under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This software is distributed under the terms of the MIT license."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    *_headers(),
    *TEXTS.items(),
)
THRESHOLD = 0.8

_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


def words(text: str) -> list[str]:
    """Words of the normalised text: lower case, without marks between words."""
    return _WORD.findall(text.lower())


def dice(a: Counter, b: Counter) -> float:
    """Dice coefficient of two bags of word pairs."""
    return 2 * (a & b).total() / (a.total() + b.total())


class Templates:
    """Templates by the number of their word pairs, and by the pairs themselves."""

    def __init__(self, notices=NOTICES, threshold: float = THRESHOLD) -> None:
        self._threshold = threshold
        bags = [(name, Counter(pairwise(words(text)))) for name, text in notices]
        self._bags = bags = [(name, bag, bag.total()) for name, bag in bags if bag]
        self._reach = reach = (2 - threshold) / threshold
        largest = max((size for *_, size in bags), default=0)
        #: By a text's number of pairs, the templates that can reach the threshold.
        self._near = {
            n: near
            for n in range(1, int(largest * reach + 1e-9) + 1)
            if (near := [x for x in bags if max(n, x[2]) <= reach * min(n, x[2]) + 1e-9])
        }
        #: So many pairs of each template a window must hold at least.
        self._least = [size / reach - 1e-9 for *_, size in bags]
        self._holders = defaultdict(list)
        for place, (_, bag, _) in enumerate(bags):
            for pair in bag:
                self._holders[pair].append(place)

    def _closest(self, found: list[str]) -> tuple[float, str, int] | None:
        near = self._near.get(len(found) - 1)
        if not near:
            return None
        own = Counter(pairwise(found))
        alike = ((dice(own, bag), name, size) for name, bag, size in near)
        return max((x for x in alike if x[0] >= self._threshold), default=None)

    def match(self, found: list[str]) -> tuple[float, str] | None:
        """Dice coefficient and name of the template most like the words, if it reaches the threshold."""
        closest = self._closest(found)
        return closest and closest[:2]

    def _windows(self, pairs: list[tuple[str, str]], hits: list[int]) -> Iterator[tuple[int, int, float, str, int]]:
        """``(first pair, end, dice, name, template's size)`` of each window that reaches the threshold."""
        held = defaultdict(list)
        for at in hits:
            for place in self._holders[pairs[at]]:
                held[place].append(at)
        for place, found in held.items():
            if len(found) < self._least[place]:
                continue
            name, bag, size = self._bags[place]
            inside, shared, end = Counter(), 0, 0
            for start in found:
                while end < len(found) and found[end] < start + size:
                    pair = pairs[found[end]]
                    inside[pair] += 1
                    shared += inside[pair] <= bag[pair]
                    end += 1
                last = found[end - 1] + 1
                score = 2 * shared / (last - start + size)
                if score >= self._threshold:
                    yield start, last, score, name, size
                pair = pairs[start]
                shared -= inside[pair] <= bag[pair]
                inside[pair] -= 1

    def find(self, text: str) -> list[tuple[str, int, float]]:
        """``(name, line, dice)`` of each notice, by the line it starts on; one that takes up all lines is on line 0.

        Of notices that overlap, the one whose shared pairs outnumber the others most is kept.
        """
        lines = [words(x) for x in text.split("\n")]
        every = [x for line in lines for x in line]
        pairs = list(pairwise(every))
        hits = [i for i, pair in enumerate(pairs) if pair in self._holders]
        if not hits:
            return []
        starts = [0, *accumulate(map(len, lines))]
        spans = [(0, 0, every)] if len(lines) > 1 else []
        spans += [(i, start, line) for i, (start, line) in enumerate(zip(starts, lines), 1)]
        found = []
        for line, start, own in spans:
            end = start + len(own) - 1
            known = bisect_left(hits, end) - bisect_left(hits, start)
            # With fewer known pairs no template can reach the threshold.
            if known > 0 and known >= (end - start) / self._reach - 1e-9 and (m := self._closest(own)):
                found.append((start, end, *m, line))
        found += [(*x, bisect_right(starts, x[0])) for x in self._windows(pairs, hits)]
        # Shared pairs less those that only one side has; among equals the whole text or line comes first.
        found.sort(key=lambda x: (x[1] - x[0] + x[4]) * (1.5 * x[2] - 1), reverse=True)
        kept: list[tuple[int, int, float, str, int, int]] = []
        for x in found:
            at = bisect_left(kept, x[:2])
            if (at == 0 or kept[at - 1][1] <= x[0]) and (at == len(kept) or x[1] <= kept[at][0]):
                kept.insert(at, x)
        return [(name, line, score) for *_, score, name, _, line in kept]


def scan_licenses(docs: DataFrame, notices=NOTICES, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, license, dice, n_notices, notices`` for every row of ``docs (doc_id, text)``.

    ``license`` is the most alike template's (ties: the last by name), null where no passage
    reaches ``threshold``; ``notices`` lists all as ``name:line``. A null text has none. Other
    columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(Templates(notices, threshold))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                found = sent.value.find(text or "")
                best = max(((score, name) for name, _, score in found), default=(None, None))
                rows.append((best[1], best[0], len(found), ",".join(f"{name}:{line}" for name, line, _ in found)))
            kinds = (pa.string(), pa.float64(), pa.int64(), pa.string())
            columns = list(zip(*rows)) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "license", "dice", "n_notices", "notices"],
            )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, license string, dice double, n_notices long, notices string"
    )
