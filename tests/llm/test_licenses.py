"""Licence sentences and the licences they state."""

import pathlib

import pytest

from reelhouse.llm.licenses import CUES, RULES, SENTENCES, known_sentences, stated_licenses, with_licenses


def sentence(name):
    return next(text for text, known in SENTENCES.items() if known == name)


def licenses(spark, texts):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, licenses string")
    rows = {r["doc_id"]: r["licenses"] for r in with_licenses(docs).collect()}
    return [[(s["license"], (texts[i] or "")[s["start"] : s["end"]]) for s in rows[i]] for i in range(len(texts))]


def test_every_rule_finds_its_own_text(spark):
    texts = [". ".join(sentence(name) for name in rule) + "." for _, rule in RULES]
    found = licenses(spark, ["Intro words.\n" + text + "\nMore words." for text in texts])
    assert found == [[(license_id, text)] for (license_id, _), text in zip(RULES, texts)]


def test_sentences_may_be_wrapped_and_follow_unfinished_lines(spark):
    grant = sentence("bsd-grant").replace(" provided", "\n  provided") + ":\n"
    clauses = f"1. {sentence('bsd-source')}.\n2. {sentence('bsd-binary')}."
    texts = [
        "a | table | row |\nReleased under the MIT Licence.",
        grant + clauses.replace("1. ", "").replace("2. ", ""),
        "LICENSED under\nthe Apache License,\nVersion 2.0. And é😀 released under the mit license!",
        "Released under the MIT License. Licensed under CC BY-NC 4.0.",
    ]
    assert [[name for name, _ in found] for found in licenses(spark, texts)] == [
        ["MIT"], ["BSD-2-Clause"], ["Apache-2.0", "MIT"], ["MIT", "CC-BY-NC-4.0"],
    ]


def test_names_in_sentences_and_further_licenses(spark):
    bsd = ". ".join(sentence(name) for name in ("bsd-grant", "bsd-source", "bsd-binary")) + ".\n"
    use = " be used to endorse or promote products\nderived from this software without specific prior written permission."
    gnu = " is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {} General Public\nLicense as published by the Free Software Foundation; either\nversion {} of the License, or (at your option) any later version."
    texts = [
        bsd + "* Neither the name of Google Inc. nor the names of its\ncontributors may" + use,
        bsd + "3. The name of the author may not" + use,
        bsd + "3. " + sentence("bsd-advertising") + ":\nThis product includes software.\n4. Neither the name of the University may" + use,
        "This library" + gnu.format("Lesser", "2.1"),
        "Reelhouse" + gnu.format("Affero", "3"),
        "To the extent possible under law, Jane Doe has waived all copyright and related or neighboring rights to A Film. More.",
        "This is free and unencumbered software released into the public domain.",
    ]
    assert [[name for name, _ in found] for found in licenses(spark, texts)] == [
        ["BSD-3-Clause"], ["BSD-3-Clause"], ["BSD-4-Clause"],
        ["LGPL-2.1-or-later"], ["AGPL-3.0-or-later"], ["CC0-1.0"], ["Unlicense"],
    ]


# Notices as they stand in real projects.
NOTICES = {
    """Licensed to the Apache Software Foundation (ASF) under one or more
 * contributor license agreements.  See the NOTICE file distributed with
 * this work for additional information regarding copyright ownership.
 * The ASF licenses this file to You under the Apache License, Version 2.0
 * (the "License"); you may not use this file except in compliance with
 * the License.  You may obtain a copy of the License at""": ["Apache-2.0"],
    """                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/""": ["Apache-2.0"],
    "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007": ["GPL-3.0-only"],
    """This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License version 2 as
 * published by the Free Software Foundation.""": ["GPL-2.0-only"],
    """This program is free software; you can redistribute it and/or modify it
under the terms of the GNU General Public License as published by the Free
Software Foundation; version 2 of the License.""": ["GPL-2.0-only"],
    "// SPDX-License-Identifier: MIT": ["MIT"],
    "# SPDX-License-Identifier: GPL-2.0+": ["GPL-2.0-or-later"],
    "This software is licensed under the MIT license.": ["MIT"],
    "This project is licensed under the Apache License 2.0.": ["Apache-2.0"],
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY-4.0"],
    "Except where otherwise noted, content on this site is licensed under the Creative Commons"
    " Attribution-ShareAlike 3.0 Unported License.": ["CC-BY-SA-3.0"],
    "The data are released under CC0 1.0.": ["CC0-1.0"],
    "Distributed under the terms of the GNU GPL v3 or later": ["GPL-3.0-or-later"],
}


def test_notices_of_real_projects(spark):
    found = licenses(spark, list(NOTICES))
    assert {text: [name for name, _ in ids] for text, ids in zip(NOTICES, found)} == NOTICES


def test_a_holder_may_have_a_name_of_any_length(spark):
    bsd = ". ".join(sentence(name) for name in ("bsd-grant", "bsd-source", "bsd-binary")) + ".\n"
    end = " may be used to endorse or promote products derived from this software without specific prior written permission."
    texts = [bsd + "Neither the name of " + "Society of Friends, Inc. " * n + "nor its contributors" + end for n in (1, 10, 5000)]
    assert [[name for name, _ in ids] for ids in licenses(spark, texts)] == [["BSD-3-Clause"]] * 3


@pytest.mark.parametrize(
    ("file", "license_id"),
    [("Apache-2.0", "Apache-2.0"), ("BSD", "BSD-3-Clause"), ("CC0-1.0", "CC0-1.0"), ("GPL-2", "GPL-2.0-only"),
     ("GPL-3", "GPL-3.0-only"), ("LGPL-2.1", "LGPL-2.1-only"), ("LGPL-3", "LGPL-3.0-only"), ("MPL-2.0", "MPL-2.0")],
)
def test_full_license_texts_of_the_system(file, license_id):
    path = pathlib.Path("/usr/share/common-licenses", file)
    if not path.exists():
        pytest.skip("this system keeps no licence texts")
    assert [name for name, _, _ in stated_licenses(known_sentences(path.read_text("utf-8")))] == [license_id]


def test_other_texts_state_nothing(spark):
    texts = [None, "", "The driver's license expired.", sentence("mit-notice") + ".", "permission " * 50_000, "\n.\n"]
    assert licenses(spark, texts) == [[]] * len(texts)
    assert with_licenses(spark.createDataFrame([], "text string")).count() == 0


def test_every_known_sentence_has_a_cue():
    assert all(any(cue in text.lower() for cue in CUES) for text in SENTENCES)
