"""Licence texts and notices in documents, found by their likeness to templates.

Text and templates are reduced to lower-case words. A passage is compared with a template
by the Dice coefficient of their word bigrams: twice the shared ones over all. Passages
begin and end anywhere, inside a line or some lines apart. Only texts that hold one of a
template's telling bigrams, without which no passage is like it, are searched for it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgrid.llm.staging import body

LIKENESS = 0.8
WORD = re.compile(r"\w+(?:\.[1-9]\d*)*")  # 2.1 is one word, and 2.0 begins with the word 2
REQUIRED = re.compile(r"\{(.*?)\}")

# the disclaimer that follows is the same in all BSD licences
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution.")
NO_ENDORSEMENT = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or promote products} "
    "derived from this software without specific prior written permission.")
# SPDX identifiers that files name in a line of their own
IDENTIFIERS = (
    "0BSD AGPL-3.0-only AGPL-3.0-or-later Apache-2.0 BSD-2-Clause BSD-3-Clause BSD-4-Clause BSL-1.0 CC-BY-4.0 CC-BY-NC-4.0 "
    "CC-BY-SA-4.0 CC0-1.0 EPL-2.0 GPL-2.0 GPL-2.0-only GPL-2.0-or-later GPL-3.0 GPL-3.0-only GPL-3.0-or-later ISC LGPL-2.1 "
    "LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0 LGPL-3.0-only LGPL-3.0-or-later MIT MIT-0 MPL-2.0 Unlicense Zlib").split()
# public licence notices, by SPDX identifier; several wordings of one licence are several entries.
# Phrases in braces name the licence: a passage without them is of another one.
TEMPLATES = [
    ("MIT", "Released under the {MIT License}."),
    ("MIT", "Licensed under the {MIT License}."),
    ("MIT", "This project is licensed under the terms of the {MIT license}."),
    ("MIT", "{MIT License Copyright} (c)"),
    ("MIT", "{The MIT License (MIT)}"),
    ("MIT", "License: {MIT License}"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
            "notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", "Licensed under the {Apache License, Version 2}.0."),
    ("Apache-2.0", "Licensed under the {Apache License, Version 2}.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the {GNU General Public License, version 3}."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the {GNU General "
                "Public License version 2} as published by the Free Software Foundation."),
    ("GPL-2.0", "This work is licensed under the {GNU General Public License, version 2}."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2}.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a {BSD-style license} that can be found in the LICENSE file."),
    ("BSD-2-Clause", BSD_CONDITIONS),
    ("BSD-3-Clause", BSD_CONDITIONS + NO_ENDORSEMENT),
    ("BSD-4-Clause", BSD_CONDITIONS + " All {advertising materials} mentioning features or use of this software must display the "
                     "following acknowledgement: This product includes software developed by the copyright holder." + NO_ENDORSEMENT),
    ("BSL-1.0", "Distributed under the {Boost Software License, Version 1}.0."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, "
                "execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties "
                "to whom the Software is furnished to do so"),
    ("Unlicense", "This is free and unencumbered software released into the {public domain}. Anyone is free to copy, modify, publish, "
                  "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
                  "purpose, commercial or non-commercial, and by any means."),
    ("CC-BY-4.0", "Licensed under {CC BY 4.0}."),
    ("CC-BY-SA-4.0", "Licensed under {CC BY-SA 4.0}."),
    ("CC-BY-NC-4.0", "Licensed under {CC BY-NC 4.0}."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    *((name, f"This work is licensed under a {{Creative Commons {terms} 4.0}} International License.")
      for name, terms in [
          ("CC-BY-4.0", "Attribution"), ("CC-BY-SA-4.0", "Attribution-ShareAlike"), ("CC-BY-ND-4.0", "Attribution-NoDerivatives"),
          ("CC-BY-NC-4.0", "Attribution-NonCommercial"), ("CC-BY-NC-SA-4.0", "Attribution-NonCommercial-ShareAlike"),
          ("CC-BY-NC-ND-4.0", "Attribution-NonCommercial-NoDerivatives")]),
    *((name, f"SPDX-License-{{Identifier: {name}}}") for name in IDENTIFIERS),
    *((f"GPL-{version}.0", "This program is free software; you can redistribute it and/or modify it under the terms of the {GNU General "
                           f"Public License}} as published by the Free Software Foundation; {{version {version} of the License}}.")
      for version in (2, 3)),
    *((name, f"This program is free software: you can redistribute it and/or modify it under the terms of the {{GNU {licence}}} as "
             f"published by the Free Software Foundation, either {{version {version}}} of the License, or (at your option) "
             "{any later version}.")
      for name, licence, version in [
          ("GPL-2.0-or-later", "General Public License", "2"), ("GPL-3.0-or-later", "General Public License", "3"),
          ("LGPL-2.0-or-later", "Library General Public License", "2"), ("LGPL-2.1-or-later", "Lesser General Public License", "2.1"),
          ("LGPL-3.0-or-later", "Lesser General Public License", "3"), ("AGPL-3.0-or-later", "Affero General Public License", "3")]),
]


def bigrams(words: list[str]) -> Counter:
    return Counter(zip(words, words[1:]))


class Template:
    """The bigrams of a notice, those that name the licence, and some of which every passage like it has at least one."""

    def __init__(self, name: str, text: str, likeness: float):
        text = text.lower()
        self.name, self.pairs = name, bigrams(WORD.findall(text))
        self.size = self.pairs.total()
        self.required = {pair for phrase in REQUIRED.findall(text) for pair in bigrams(WORD.findall(phrase))}
        # a passage holds at least its shared bigrams, which bounds their number and its length
        self.fewest = self.size * likeness / (2 - likeness)
        self.longest = self.size * (2 - likeness) / likeness
        rarest = sorted(self.required or self.pairs, key=lambda pair: (-len(pair[0]) - len(pair[1]), pair))
        self.telling = set(rarest[:1])
        if not self.required:
            for pair in rarest:
                if self.size - sum(self.pairs[p] for p in self.telling) < self.fewest:
                    break
                self.telling.add(pair)


class LicenceMatcher:
    """Finds the passages of a text that are like a template."""

    def __init__(self, templates: list[tuple[str, str]], likeness: float):
        self.likeness = likeness
        self.templates = [Template(name, text, likeness) for name, text in templates]
        self.telling = {pair for template in self.templates for pair in template.telling}

    def passages(self, template: Template, pairs: list[tuple[str, str]]) -> Iterator[tuple[int, int, int, str, float]]:
        """(-lead, first, end, name, likeness) of the best passage from each shared bigram on; lead is shared less unshared ones."""
        shared_at = [i for i, pair in enumerate(pairs) if pair in template.pairs]
        done = 0
        for n, first in enumerate(shared_at):
            last = bisect_left(shared_at, first + template.longest)
            if first < done or last - n < template.fewest:
                continue
            seen: Counter = Counter()
            shared, best = 0, None
            for at in shared_at[n:last]:
                seen[pairs[at]] += 1
                if seen[pairs[at]] > template.pairs[pairs[at]]:
                    continue
                shared += 1
                both = at + 1 - first + template.size
                lead = 3 * shared - both
                if 2 * shared >= self.likeness * both and (not best or -lead < best[0]) and template.required <= seen.keys():
                    best = (-lead, first, at + 1, template.name, 2 * shared / both)
            if best:
                yield best
                if best[4] == 1:
                    done = best[2]

    def scan(self, text: str) -> list[dict]:
        """Licences of a text with their line numbers. Of passages that overlap, the one with the largest lead counts."""
        text = text.lower()
        words = WORD.findall(text)
        if self.telling.isdisjoint(zip(words, words[1:])):
            return []
        pairs = list(zip(words, words[1:]))
        present = self.telling.intersection(pairs)
        near = sorted(p for t in self.templates if not present.isdisjoint(t.telling) for p in self.passages(t, pairs))
        if not near:
            return []
        starts = [word.start() for word in WORD.finditer(text)]
        taken = bytearray(len(words))
        found = []
        for _, first, end, name, likeness in near:
            if not any(taken[first:end + 1]):
                taken[first:end + 1] = b"\1" * (end + 1 - first)
                line = text.count("\n", 0, starts[first]) + 1
                lines = text.count("\n", starts[first], starts[end]) + 1
                found.append({"license": name, "likeness": likeness, "line": line, "lines": lines})
        return sorted(found, key=lambda f: f["line"])


def licences_in(templates: list[tuple[str, str]] = TEMPLATES, likeness: float = LIKENESS) -> Column:
    """The licences found in the text column, as an array of structs."""
    @F.pandas_udf("array<struct<license: string, likeness: double, line: int, lines: int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = LicenceMatcher(templates, likeness)
        for texts in batches:
            yield texts.map(matcher.scan)
    return scan(body())


def scan_licences(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, likeness: float = LIKENESS) -> DataFrame:
    """(doc_id, license, likeness, line, lines) for each licence passage of each document.

    A notice repeated in a document gives a row per occurrence. Documents without a
    licence, null and empty texts and empty tables give none; repeated rows give repeated results.
    Of several identifiers in one SPDX line the first is found.
    """
    return docs.select("doc_id", F.inline(licences_in(templates, likeness)))
