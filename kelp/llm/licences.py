"""Licence notices in texts, by similarity of word pairs.

Texts are lowered and reduced to words. Where words that follow each other
also do so in some template, a passage begins; it runs on while such pairs
come within a few words. Within a passage each template is compared with the
word ranges that may hold it, by the Dice coefficient, twice the shared pairs
over all pairs of both. Words that tell licences and versions apart must be the
same in both. Of ranges that overlap, the one with most shared pairs beyond
those not shared is the notice.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from kelp.llm.texts import map_texts, read_table

_GNU = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published "
    "by the Free Software Foundation; either version {} of the License, or (at your option) any later version.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published "
    "by the Free Software Foundation, version {} of the License.",
    "under the terms of the GNU {} version {} as published by the Free Software Foundation",
)

#: Headers and texts by which works name their licence, under each licence's identifier.
TEXTS = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ),
    "BSD-2-Clause": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
    ),
    "BSD-3-Clause": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "GPL-2.0": tuple(x.format("General Public License", 2) for x in _GNU),
    "GPL-3.0": tuple(x.format("General Public License", 3) for x in _GNU),
    "LGPL-3.0": tuple(x.format("Lesser General Public License", 3) for x in _GNU),
    "AGPL-3.0": tuple(x.format("Affero General Public License", 3) for x in _GNU),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    "CC0-1.0": (
        "To the extent possible under law, the author has waived all copyright to this work. CC0 1.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ),
}

#: Licences whose texts begin alike, from the shared opening to the clause that only the last one has.
CLAUSES = ("BSD", "BSD-2-Clause", "BSD-3-Clause")
#: Characters from one clause to the next within one licence text.
CLAUSE_GAP = 600


def _creative_commons(short: str, long: str) -> tuple[str, ...]:
    names = (f"Creative Commons {long} 4.0", f"Creative Commons {long} 4.0 International", f"Creative Commons {long} 4.0 International License")
    return (f"CC {short} 4.0", f"CC-{short} 4.0 license", f"Creative Commons {short} 4.0", *names)


def _gnu(short: str, long: str, version: int | str) -> tuple[str, ...]:
    full = f"GNU {long} General Public License"
    ends = (f"version {version}", f"v{version}", f"v{version}.0", f"version {version}.0", f"{version}", f"{version}.0")
    return tuple(f"{name} {end}" for name in (full, f"GNU {short}", short) for end in ends)


#: Names of each licence, as they stand in the usual wordings.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0", "Apache-2.0"),
    "MIT": ("MIT License", "MIT licence", "MIT"),
    "BSD": (),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "BSD-2-Clause", "BSD 2-Clause \"Simplified\" License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "BSD-3-Clause", "BSD 3-Clause \"New\" or \"Revised\" License"),
    "GPL-2.0": _gnu("GPL", "", 2),
    "GPL-3.0": _gnu("GPL", "", 3),
    "LGPL-3.0": _gnu("LGPL", "Lesser", 3),
    "AGPL-3.0": _gnu("AGPL", "Affero", 3),
    "LGPL-2.1": _gnu("LGPL", "Lesser", "2.1"),
    "ISC": ("ISC License", "ISC"),
    "Unlicense": ("The Unlicense", "Unlicense"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0", "BSL-1.0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License, version 2.0", "Eclipse Public License v2.0", "EPL-2.0"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero 1.0", "Creative Commons CC0 1.0 Universal"),
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
}

WORDINGS = ("Licensed under {}", "Licensed under the {}", "Released under the {}", "This work is licensed under {}",
            "This work is licensed under the {}", "This work is licensed under a {}", "Distributed under the {}",
            "This software is {} licensed", "SPDX-License-Identifier: {}")

#: Every notice that texts are compared with, under each licence's identifier.
NOTICES = {licence: (*TEXTS.get(licence, ()), *(w.format(n) for n in names for w in WORDINGS)) for licence, names in NAMES.items()}

#: Words that tell licences and versions apart; numbers do too.
TELLING = re.compile(
    r"v?\d+|mit|apache|bsd|isc|unlicense|boost|bsl|eclipse|epl|mozilla|mpl|l?gpl|agpl|lesser|affero|cc0|zero|by|nc|sa|nd|attribution|noncommercial|sharealike|noderivatives"
)

WORD = re.compile(r"[^\W_]+")

#: Words between two shared pairs of one passage.
GAP = 3


class Templates:
    """Templates with their word pairs, and where each pair occurs."""

    def __init__(self, notices: Mapping[str, tuple[str, ...]], least: float):
        self.templates, self.owners, seen = [], {}, set()
        for licence, texts in notices.items():
            for text in texts:
                words = tuple(WORD.findall(text.lower()))
                if (licence, words) in seen:
                    continue
                seen.add((licence, words))
                pairs = Counter(zip(words, words[1:]))
                for pair, count in pairs.items():
                    self.owners.setdefault(pair, []).append((len(self.templates), count))
                self.templates.append((len(words) - 1, licence, pairs, self._telling(words)))
        self.pairs = frozenset(self.owners)
        self.least = least
        # Many texts carry the same notices.
        self._closest = lru_cache(maxsize=4096)(self._ranges)

    @staticmethod
    def _telling(words) -> frozenset[str]:
        """The words that tell licences apart; "by" does so only in a licence's short name."""
        after = zip(words, ("", *words))
        return frozenset(w for w, before in after if TELLING.fullmatch(w) and (w != "by" or before in ("cc", "commons")))

    def _ranges(self, words: tuple[str, ...]) -> list[tuple[int, float, int, int, str]]:
        """Gain, similarity, first word, end and licence of the best range from each place that fits a template."""
        pairs = list(zip(words, words[1:]))
        shared: Counter[int] = Counter()
        for pair, count in Counter(pairs).items():
            for number, own in self.owners.get(pair, ()):
                shared[number] += min(count, own)
        found = []
        for number, most in shared.items():
            size, licence, own, telling = self.templates[number]
            # A range has at least as many pairs as it shares.
            if 2 * most < self.least * (size + most):
                continue
            longest = int(size * (2 - self.least) / self.least)
            for start in range(len(pairs)):
                if pairs[start] not in own:
                    continue
                left, hits, best = dict(own), 0, None
                for end in range(start, min(len(pairs), start + longest)):
                    if left.get(pairs[end], 0):
                        left[pairs[end]] -= 1
                        hits += 1
                        both = end - start + 1 + size
                        gain = 3 * hits - both
                        if 2 * hits >= self.least * both and (best is None or gain > best[0]):
                            if self._telling(words[start : end + 2]) == telling:
                                best = (gain, 2 * hits / both, start, end + 2, licence)
                if best:
                    found.append(best)
        return found

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """Licence, similarity, start and end (code points, end exclusive) of each notice, in text order."""
        lowered = text.lower()
        words = WORD.findall(lowered)
        shared = [i for i, pair in enumerate(zip(words, words[1:])) if pair in self.pairs]
        if not shared:
            return []
        # Lower-casing may change a text's length, so places come from the text itself where it does.
        places = [m.span() for m in WORD.finditer(lowered if len(lowered) == len(text) else text)]
        if len(places) != len(words):
            words = [text[a:b].lower() for a, b in places]
            shared = [i for i, pair in enumerate(zip(words, words[1:])) if pair in self.pairs]
        out, at = [], 0
        while at < len(shared):
            last = at
            while last + 1 < len(shared) and shared[last + 1] - shared[last] <= GAP:
                last += 1
            out += self._passage(words, places, shared[at : last + 1])
            at = last + 1
        return self._whole(out)

    @staticmethod
    def _whole(notices):
        """The notices, with the clauses of one licence text joined; the last clause names the licence."""
        out = []
        for notice in notices:
            licence, similarity, start, end = notice
            if out and licence in CLAUSES and out[-1][0] in CLAUSES[: CLAUSES.index(licence)] and start - out[-1][3] <= CLAUSE_GAP:
                _, before, start, _ = out.pop()
                notice = licence, min(before, similarity), start, end
            out.append(notice)
        return out

    def _passage(self, words, places, shared):
        """The notices among the words of these pairs, in order."""
        first, end = shared[0], shared[-1] + 2
        taken, notices = bytearray(end - first), []
        for _, similarity, a, b, licence in sorted(self._closest(tuple(words[first:end])), key=lambda r: (-r[0], -r[1], r[2], r[4])):
            if not any(taken[a:b]):
                taken[a:b] = b"\1" * (b - a)
                notices.append((licence, similarity, places[first + a][0], places[first + b - 1][1]))
        return sorted(notices, key=lambda n: n[2])


def find_notices(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    notices: Mapping[str, tuple[str, ...]] = NOTICES,
    least: float = 0.8,
) -> DataFrame:
    """``id_col`` and ``notices``, the licence notices of each whole text in order.

    Each has ``licence``, ``similarity`` (at least ``least``), ``start`` and
    ``end``. A text without notices, null and empty ones included, has an
    empty list. Repeated rows are scanned each.
    """

    def start():
        templates = Templates(notices, least)
        names = ("licence", "similarity", "start", "end")
        return lambda texts: [[[dict(zip(names, n)) for n in templates.scan(text)] for text in texts]]

    kind = "notices array<struct<licence:string,similarity:double,start:int,end:int>>"
    return map_texts(documents, id_col, text_col, kind, start)


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences named in each document, with the notices that name them."""
    found = find_notices(read_table(spark, source_dir, "documents"))
    return found.selectExpr("doc_id", "array_distinct(notices.licence) as licences", "notices")
