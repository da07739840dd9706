"""Licences named or quoted in texts, recognised sentence by sentence.

A text is reduced to its words, and known licence sentences are looked up in
them, wherever lines break.  The identifiers found, in their order in the text,
are then matched against rules: the sequences of sentences that make up a
licence.
"""

from __future__ import annotations

import bisect
import functools
import itertools
import operator
import re

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Licences by SPDX identifier, with the names that people call them by.
NAMES = {
    "MIT": ("MIT License", "MIT", "Expat License"),
    "ISC": ("ISC License",),
    "0BSD": ("Zero-Clause BSD License", "BSD Zero Clause License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License"),
    "BSD-3-Clause": (
        "BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License",
    ),
    "BSD-4-Clause": ("BSD 4-Clause License", "4-Clause BSD License", "Original BSD License"),
    "Apache-2.0": (
        "Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache License v2", "Apache 2.0 License",
        "Apache 2 License", "Apache 2.0", "Apache-2.0 License", "Apache Software License 2.0",
        "Apache Software License, Version 2.0",
    ),
    "MPL-1.1": ("Mozilla Public License 1.1", "Mozilla Public License, Version 1.1"),
    "MPL-2.0": (
        "Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0",
        "MPLv2",
    ),
    "EPL-1.0": ("Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License, Version 1.0"),
    "EPL-2.0": (
        "Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0",
        "Eclipse Public License v. 2.0",
    ),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0", "Boost Software License"),
    "Zlib": ("zlib License", "zlib/libpng License"),
    "Unlicense": ("Unlicense",),
    "WTFPL": ("Do What The Fuck You Want To Public License", "WTFPL"),
    "Artistic-2.0": ("Artistic License 2.0", "Artistic License, Version 2.0"),
    "OFL-1.1": ("SIL Open Font License, Version 1.1", "SIL Open Font License 1.1", "Open Font License 1.1"),
    "CC0-1.0": (
        "CC0 1.0", "CC0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal", "Creative Commons CC0 1.0 Universal",
    ),
}

# GNU licences come in versions, each alone or with all later ones.
GNU = {
    "GPL": ("GNU General Public License", "GNU GPL", "GPL"),
    "LGPL": ("GNU Lesser General Public License", "GNU LGPL", "LGPL"),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL"),
}
GNU_VERSIONS = {"GPL": ("2.0", "3.0"), "LGPL": ("2.1", "3.0"), "AGPL": ("3.0",)}
for family, names in GNU.items():
    for version in GNU_VERSIONS[family]:
        short = version.removesuffix(".0")
        numbered = [f"{name}{link}{v}" for name in names for link in (" ", " v", ", version ", "v") for v in {short, version}]
        NAMES[f"{family}-{version}-only"] = tuple(n + only for n in numbered for only in ("", " only"))
        NAMES[f"{family}-{version}-or-later"] = tuple(
            n + later for n in numbered for later in ("+", " or later", " or any later version", " or (at your option) any later version")
        )

# Creative Commons licences combine conditions, each with a long and a short name.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for (short, long), (version, kind) in itertools.product(CREATIVE_COMMONS.items(), (("4.0", "International"), ("3.0", "Unported"))):
    NAMES[f"CC-{short}-{version}"] = tuple(
        f"{name} {version}{more}{end}"
        for name in (f"CC {short}", f"Creative Commons {long}", f"Creative Commons {short}")
        for more in ("", f" {kind}")
        for end in ("", " License")
    )

# How a text says which licence it is under; a name follows.
STATED = [
    f"{how} under {terms}{article}"
    for how in ("licensed", "released", "distributed", "available", "published", "provided", "shared")
    for terms in ("", "the terms of ", "the terms and conditions of ")
    for article in ("", "the ", "a ", "an ")
]

# Other licence sentences and their identifiers.  {name} stands for words that
# differ from text to text: a holder, an organisation, a work.
SENTENCES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
    " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
    " Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
    " conditions": "mit-grant",
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions"
    " of the Software": "mit-notice",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
    " granted, provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby"
    " granted, provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
    " granted. THE SOFTWARE IS PROVIDED": "0bsd-grant",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    " the following conditions are met": "bsd-grant",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the"
    " following disclaimer": "bsd-source",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the"
    " following disclaimer in the documentation and/or other materials provided with the distribution": "bsd-binary",
    "All advertising materials mentioning features or use of this software must display the following"
    " acknowledgement": "bsd-advertising",
    "Neither the name of {name} may be used to endorse or promote products derived from this software without"
    " specific prior written permission": "bsd-names",
    "Neither the names of {name} may be used to endorse or promote products derived from this software without"
    " specific prior written permission": "bsd-names",
    "The name of {name} may not be used to endorse or promote products derived from this software without specific"
    " prior written permission": "bsd-names",
    "The names of {name} may not be used to endorse or promote products derived from this software without specific"
    " prior written permission": "bsd-names",
    "Apache License Version 2.0, January 2004": "apache-2-title",
    "licenses this file to you under the Apache License, Version 2.0": "apache-2-file",
    "You may not use this file except in compliance with the License": "apache-2-comply",
    "You may obtain a copy of the License at": "license-copy-at",
    "GNU General Public License Version 2, June 1991": "gpl-2-title",
    "GNU General Public License Version 3, 29 June 2007": "gpl-3-title",
    "GNU Lesser General Public License Version 2.1, February 1999": "lgpl-2.1-title",
    "GNU Lesser General Public License Version 3, 29 June 2007": "lgpl-3-title",
    "GNU Affero General Public License Version 3, 19 November 2007": "agpl-3-title",
    "Mozilla Public License Version 1.1": "mpl-1-title",
    "Mozilla Public License Version 2.0": "mpl-2-title",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2-header",
    "Creative Commons Legal Code CC0 1.0 Universal": "cc0-title",
    "To the extent possible under law, {name} has waived all copyright and related or neighboring rights to":
        "cc0-waiver",
    "You should have received a copy of the CC0 Public Domain Dedication along with this software": "cc0-copy",
    "This is free and unencumbered software released into the public domain": "unlicense-grant",
    "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to"
    " alter it and redistribute it freely, subject to the following restrictions": "zlib-grant",
    "Boost Software License - Version 1.0 - August 17th, 2003": "boost-title",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0":
        "epl-2-header",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0":
        "epl-1-header",
}

# The notice of a GNU licence; a product's name often stands before it.
for family, version in ((f, v) for f in GNU for v in GNU_VERSIONS[f]):
    redistribute = f"You can redistribute it and/or modify it under the terms of the {GNU[family][0]}"
    number = version.removesuffix(".0")
    publisher = " as published by the Free Software Foundation"
    SENTENCES |= {
        f"{redistribute}{publisher}, either version {number} of the License, or (at your option) any later version":
            f"{family}-{version}-or-later",
        f"{redistribute}{publisher}, version {number} of the License": f"{family}-{version}-only",
        f"{redistribute}{publisher}, version {number}": f"{family}-{version}-only",
        f"{redistribute} version {number}{publisher}": f"{family}-{version}-only",
        f"{redistribute}, version {number},{publisher}": f"{family}-{version}-only",
    }

SENTENCES |= {f"SPDX-License-Identifier: {license_id}": license_id for license_id in NAMES}
SENTENCES |= {f"SPDX-License-Identifier: {f}-{v}": f"{f}-{v}-only" for f in GNU for v in GNU_VERSIONS[f]}
SENTENCES |= {f"SPDX-License-Identifier: {f}-{v}+": f"{f}-{v}-or-later" for f in GNU for v in GNU_VERSIONS[f]}

# Licences and the sentences that state them.  At each place the first rule
# that fits is taken, so longer rules stand before their own beginnings.  A
# full licence often ends with the notice to put on one's own files.
RULES = (
    ("MIT", ("mit-grant", "mit-notice")),
    ("ISC", ("isc-grant",)),
    ("0BSD", ("0bsd-grant",)),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-2-title", "Apache-2.0", "apache-2-comply", "license-copy-at")),
    ("Apache-2.0", ("apache-2-title",)),
    ("Apache-2.0", ("apache-2-file", "apache-2-comply", "license-copy-at")),
    ("Apache-2.0", ("apache-2-file",)),
    ("Apache-2.0", ("Apache-2.0", "apache-2-comply", "license-copy-at")),
    ("GPL-2.0-only", ("gpl-2-title", "GPL-2.0-or-later")),
    ("GPL-2.0-only", ("gpl-2-title",)),
    ("GPL-3.0-only", ("gpl-3-title", "GPL-3.0-or-later")),
    ("GPL-3.0-only", ("gpl-3-title",)),
    ("LGPL-2.1-only", ("lgpl-2.1-title", "LGPL-2.1-or-later")),
    ("LGPL-2.1-only", ("lgpl-2.1-title",)),
    ("LGPL-3.0-only", ("lgpl-3-title",)),
    ("AGPL-3.0-only", ("agpl-3-title", "AGPL-3.0-or-later")),
    ("AGPL-3.0-only", ("agpl-3-title",)),
    ("MPL-1.1", ("mpl-1-title", "mpl-1-title", "apache-2-comply", "license-copy-at")),
    ("MPL-1.1", ("mpl-1-title",)),
    ("MPL-2.0", ("mpl-2-title", "mpl-2-header", "license-copy-at")),
    ("MPL-2.0", ("mpl-2-title", "mpl-2-header")),
    ("MPL-2.0", ("mpl-2-title",)),
    ("MPL-2.0", ("mpl-2-header", "license-copy-at")),
    ("MPL-2.0", ("mpl-2-header",)),
    ("CC0-1.0", ("cc0-title", "CC0-1.0")),
    ("CC0-1.0", ("cc0-title",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("CC0-1.0", ("cc0-copy",)),
    ("Unlicense", ("unlicense-grant",)),
    ("Zlib", ("zlib-grant",)),
    ("BSL-1.0", ("boost-title",)),
    ("EPL-2.0", ("epl-2-header",)),
    ("EPL-1.0", ("epl-1-header",)),
    *((license_id, (license_id,)) for license_id in NAMES),
)

# Every known sentence has one of these in it; other texts are not searched.
CUES = (
    "licen", "permi", "redistribut", "cc0", "waived all", "unencumbered", "advertising materials", "creative commons",
    *(f"{how} under" for how in ("released", "distributed", "available", "published", "provided", "shared")),
)

WORD = re.compile(r"[a-z0-9]+\+?")
CLOSING = re.compile(r"[^\w\s]*")

Found = tuple[str, int, int]


def words_of(text: str) -> tuple[str, ...]:
    return tuple(WORD.findall(text.lower().replace("licence", "license")))


@functools.cache
def _phrases() -> ahocorasick.Automaton:
    """Finds the words of all known sentences in one pass over a text.

    Sentences that name a licence, or have a name in them, are found in two
    parts.  Each phrase comes with its length and its uses: which sentence it
    belongs to, and whether it is the whole of it or one of the parts."""
    uses: dict[str, set] = {}

    def add(text: str, *use: str) -> None:
        uses.setdefault(" ".join(words_of(text)), set()).add(use)

    for stated in STATED:
        add(stated, "stated", "", "")
    for license_id, names in NAMES.items():
        for name in names:
            add(name, "license", license_id, "")
    for sentence, identifier in SENTENCES.items():
        before, name, after = sentence.partition("{name}")
        add(before, "before" if name else "whole", identifier, after)
        if name:
            add(after, "after", identifier, after)
    found = ahocorasick.Automaton()
    for phrase, used in uses.items():
        found.add_word(f" {phrase} ", (len(phrase), sorted(used)))
    found.make_automaton()
    return found


def known_sentences(text: str) -> list[Found]:
    """Identifiers of the licence sentences of a text, with their places.

    Of sentences that begin at the same word the longest counts, and sentences
    do not overlap.  A name may have any number of words: the sentence begins
    at the last place before its end where it can.
    """
    lowered = text.lower()
    if len(lowered) != len(text):  # a few letters get longer, which would shift places
        lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    words = [(m.start(), m.end(), m.group().replace("licence", "license")) for m in WORD.finditer(lowered)]
    starts = [0, *itertools.accumulate(len(word) + 1 for _, _, word in words)]
    begun: dict[tuple[str, str], int] = {}  # where sentences with a name last began
    stated: dict[int, int] = {}  # where a licence may follow, and the sentence's start
    spans = []
    for end, (length, uses) in _phrases().iter(f" {' '.join(word for _, _, word in words)} "):
        start = end - length - 1
        for part, identifier, after in uses:
            if part == "stated":
                stated[end] = start
            elif part == "before":
                begun[identifier, after] = start
            elif part == "whole":
                spans.append((start, -end, identifier))
            elif part == "license" and start in stated:
                spans.append((stated[start], -end, identifier))
            elif part == "after" and (identifier, after) in begun:
                spans.append((begun.pop((identifier, after)), -end, identifier))
    found, free = [], 0
    for start, end, identifier in sorted(spans):
        if start >= free:
            free = -end
            first, last = bisect.bisect_left(starts, start), bisect.bisect_left(starts, free) - 1
            stop = words[last][1]
            found.append((identifier, words[first][0], CLOSING.match(text, stop).end()))
    return found


def stated_licenses(sentences: list[Found]) -> list[Found]:
    """Licences whose rule fits the sentences found, with their places."""
    names = tuple(name for name, _, _ in sentences)
    found, at = [], 0
    while at < len(names):
        for license_id, rule in RULES:
            if names[at : at + len(rule)] == rule:
                found.append((license_id, sentences[at][1], sentences[at + len(rule) - 1][2]))
                at += len(rule) - 1
                break
        at += 1
    return found


def with_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with one more column ``licenses``: an array of ``license`` (its
    SPDX identifier), ``start`` and ``end`` (places in characters, the end not
    included), in the order of the text.

    Licence sentences that fit no rule state nothing.  NULL and empty texts
    have an empty array, repeated rows get equal ones, and other columns are
    kept unless one is named ``licenses``, which is replaced.
    """

    @F.pandas_udf("array<struct<license:string,start:long,end:long>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([
            [{"license": name, "start": a, "end": b} for name, a, b in stated_licenses(known_sentences(text or ""))]
            for text in texts
        ], dtype="object")

    text, lower = F.col(text_col), F.lower(F.col(text_col))
    cued = functools.reduce(operator.or_, map(lower.contains, CUES))
    return docs.withColumn("licenses", scan(F.when(cued, text)))
