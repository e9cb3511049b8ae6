"""URL verdicts and licence scans on small rows made up for the tests."""

import numpy as np

from tallyframe.llm import licenses, urls
from tallyframe.llm.licenses import scan_licences
from tallyframe.llm.urls import host_reputation, judge_urls, page_outcomes


def test_rules_hosts_and_paths(spark):
    cases = {
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"), "http://": ("", "", None, "allow"),
        "http://A.Example.COM/en/1?x#y": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "x://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "x://m.www.example.com/en/://b": ("m.www.example.com", "/en/://b", "www.example.com/en/", "allow"),
        "x://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"), "x://example.com?/en/": ("example.com", "", None, "allow"),
        "x://a.net/es/": ("a.net", "/es/", "net/es/", "block"), "x://a.net/ES/": ("a.net", "/ES/", None, "allow"), "x://com/a\nb": ("com", "/a\nb", "com/", "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id int, url string")
    labels = spark.createDataFrame([], "doc_id int, quality int, toxic int")
    got = {r["page_id"]: tuple(r)[1:5] for r in judge_urls(pages, page_outcomes(pages, labels)).collect()}
    assert got == dict(enumerate(cases.values()))
    assert judge_urls(pages.filter("false"), page_outcomes(pages.filter("false"), labels)).count() == 0


def test_hosts_with_many_bad_pages_are_blocked_and_small_ones_follow_their_domain(spark):
    rows = []
    for i in range(30):
        rows += [(f"h{i}.fine.org", int(j < 2)) for j in range(20)]
    rows += [("bad.fine.org", 1)] * 40 + [("new.fine.org", 1), ("unseen.fine.org", None)]
    got = {r["host"]: r for r in host_reputation(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert len(got) == 33
    assert got["bad.fine.org"]["certainty"] > 0.99 > 0.95 > got["new.fine.org"]["certainty"]
    assert got["h0.fine.org"]["mean"] < 0.2
    assert got["unseen.fine.org"]["mean"] < got["new.fine.org"]["mean"]


def test_outcomes_use_the_document_named_in_the_path(spark):
    pages = spark.createDataFrame([(1, "x://a.org/en/7"), (2, "x://a.org/en/8.html"), (3, "x://a.org/en/99999999999999999999"), (4, None)], "page_id int, url string")
    labels = spark.createDataFrame([(7, 1, 1), (8, 1, 0), (9, None, None)], "doc_id int, quality int, toxic int")
    assert sorted((r["host"], str(r["bad"])) for r in page_outcomes(pages, labels).collect()) == [("", "None"), ("a.org", "0"), ("a.org", "1"), ("a.org", "None")]


def test_licences(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation\nfiles (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    keep = "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
    texts = {
        None: [], "": [], "A licence is a paper.": [], "Title\nReleased under the MIT License.": ["MIT"], "RELEASED under the  MIT license\nmore words": ["MIT"],
        f"{grant}\n\n{keep}": ["MIT"], f"{keep} {grant}": [],
        "x. Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0.": ["Apache-2.0", "CC-BY-NC-4.0"],
    }
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, known string")
    got = {r["doc_id"]: r["licences"] for r in scan_licences(table).collect()}
    assert got == dict(enumerate(texts.values()))
    assert scan_licences(table.filter("false")).count() == 0


def test_usual_licence_files_and_headers(spark):
    mit = """MIT License

Copyright (c) 2020 A. Writer
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    no_endorsement = "3. Neither the name of A. Writer nor the names of its\n   contributors may be used to endorse or promote products derived from\n   this software without specific prior written permission.\n"
    header = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""
    cases = [
        (mit, ["MIT"]), (bsd, ["BSD-2-Clause"]), (bsd + no_endorsement, ["BSD-3-Clause"]), (header.format("", 3), ["GPL-3.0"]), (header.format("", 2), ["GPL-2.0"]),
        (header.format("Lesser ", "2.1"), ["LGPL-2.1"]), (header.format("Affero ", 3), ["AGPL-3.0"]),
        ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n", ["GPL-2.0"]),
        ("                                 Apache License\n                           Version 2.0, January 2004\n", ["Apache-2.0"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy", ["MPL-2.0"]),
        ("This is free and unencumbered software released into the public domain.", ["Unlicense"]), ("Text. Licensed under CC BY-SA 4.0.", ["CC-BY-SA-4.0"]),
        ("This work is licensed under CC0 1.0 Universal", ["CC0-1.0"]), ("It is not licensed under the MIT License.", []), ("Licensed under the MIT License or another.", []),
        ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.", ["ISC"]),
    ]
    table = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id int, text string")
    assert {r["doc_id"]: r["licences"] for r in scan_licences(table).collect()} == {i: want for i, (_, want) in enumerate(cases)}


def test_notices_in_odd_forms(spark):
    texts = {
        "Released\nunder MIT.": ["MIT"], "Distributed -- under\n# the ISC License": ["ISC"], "// SPDX-License-Identifier: MIT\ncode": ["MIT"],
        "# spdx-license-identifier: GPL-3.0-or-later": ["GPL-3.0"], "You can redistribute it under the terms of the MIT license.": ["MIT"],
        "SPDX-License-Identifier: other": [],
    }
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r["doc_id"]: r["licences"] for r in scan_licences(table).collect()} == dict(enumerate(texts.values()))


def test_every_known_sentence_passes_the_first_filter(spark):
    sentences = [s for forms in [*licenses.SENTENCES.values()] for s in forms]
    sentences += [f"{opening}\n* {name}" for names in licenses.NAMES.values() for name in names for opening in licenses.OPENINGS]
    table = spark.createDataFrame([(i, s.replace(" ", " \n", 1)) for i, s in enumerate(sentences)], "doc_id int, text string")
    assert licenses.licence_sentences(table).count() == len(sentences)


def test_good_host_among_bad_ones_under_a_two_part_suffix_is_allowed(spark):
    outcomes = spark.createDataFrame([(f"spam{i}.co.uk", 1) for i in range(40) for _ in range(30)] + [("www.bbc.co.uk", 0)], "host string, bad int")
    pages = spark.createDataFrame([(1, "http://www.bbc.co.uk/a"), (2, "http://spam3.co.uk/a"), (3, "http://new.spam3.co.uk/")], "page_id int, url string")
    assert {r["page_id"]: r["verdict"] for r in judge_urls(pages, outcomes).collect()} == {1: "allow", 2: "block", 3: "allow"}


def test_beta_probability_equals_numeric_integral():
    x = (np.arange(2_000_000) + 0.5) / 2_000_000
    for a, b in [(1, 1), (2.5, 7), (40, 3), (0.9, 12), (300, 800)]:
        log = (a - 1) * np.log(x) + (b - 1) * np.log1p(-x)
        density = np.exp(log - log.max())
        for limit in (0.1, 0.3, 0.8):
            assert abs(urls.beta_above(limit, np.array([a]), np.array([b]))[0] - density[x > limit].sum() / density.sum()) < 1e-4
