"""Recognise licence texts and notices in documents by sentences that are known from published licences.

Texts are normalised to their words, so that line breaks, comment marks and quotes do not matter. A document's
known sentences, in order, form a sequence that the licence rules are matched against.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.tables import table_path

# Notices are one of these openings and a name, and stand alone in their sentence or line.
OPENINGS = ("Released under", "Licensed under", "Distributed under", *(f"This {x} is {y} under" for x in ("project", "work", "software", "program", "file") for y in ("licensed", "released", "distributed")))
NAMES = {
    "mit-notice": ("the MIT License", "the MIT Licence", "MIT"),
    "apache-notice": ("the Apache License, Version 2.0", "the Apache License, Version 2.0 (the \"License\")", "the Apache License 2.0", "Apache 2.0"),
    "bsd2-notice": ("the BSD 2-Clause License", "the 2-Clause BSD License"),
    "bsd3-notice": ("the BSD 3-Clause License", "the 3-Clause BSD License"),
    "isc-notice": ("the ISC License",),
    "mpl2-notice": ("the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "MPL 2.0"),
    **{
        f"{key}{number.removesuffix('.0').replace('.', '')}-notice": tuple(f"the GNU {name} {x}" for x in (f"version {number.removesuffix('.0')}", f"version {number}", f"v{number.removesuffix('.0')}", f"v{number}")) + (f"{key.upper()}v{number.removesuffix('.0')}", f"{key.upper()}-{number}", f"the {key.upper()}-{number} License")
        for key, name, numbers in (("gpl", "General Public License", ("2.0", "3.0")), ("lgpl", "Lesser General Public License", ("2.1", "3.0")), ("agpl", "Affero General Public License", ("3.0",)))
        for number in numbers
    },
    "cc-by-notice": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "cc-by-nc-notice": ("CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "cc-by-sa-notice": ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "cc0-notice": ("CC0 1.0", "CC0 1.0 Universal"),
}
# Identifiers that source files state after "SPDX-License-Identifier:".
IDENTIFIERS = {
    "mit-notice": ("MIT",), "apache-notice": ("Apache-2.0",), "bsd2-notice": ("BSD-2-Clause",), "bsd3-notice": ("BSD-3-Clause",), "isc-notice": ("ISC",), "mpl2-notice": ("MPL-2.0",),
    **{f"{key}{number.removesuffix('.0').replace('.', '')}-notice": tuple(f"{key.upper()}-{number}{x}" for x in ("", "-only", "-or-later", "+")) for key, number in (("gpl", "2.0"), ("gpl", "3.0"), ("lgpl", "2.1"), ("lgpl", "3.0"), ("agpl", "3.0"))},
    "unlicense": ("Unlicense",), "cc0-notice": ("CC0-1.0",), "cc-by-notice": ("CC-BY-4.0",), "cc-by-sa-notice": ("CC-BY-SA-4.0",), "cc-by-nc-notice": ("CC-BY-NC-4.0",),
}
_GNU = "General Public License as published by the Free Software Foundation"
# Sentences of the licence texts and of the headers they recommend, found anywhere.
SENTENCES = {
    "grant": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",),
    "keep-notice": ("The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",),
    "redistribution": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",),
    "binary-form": ("Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",),
    "no-endorsement": ("may be used to endorse or promote products derived from this software without specific prior written permission",),
    "isc-grant": tuple(f"Permission to use, copy, modify, {x} distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies" for x in ("and/or", "and")),
    "apache-compliance": ("you may not use this file except in compliance with the License",),
    "apache-title": ("Apache License Version 2.0, January 2004",),
    "gpl2-title": ("GNU General Public License Version 2, June 1991",),
    "gpl3-title": ("GNU General Public License Version 3, 29 June 2007",),
    "lgpl21-title": ("GNU Lesser General Public License Version 2.1, February 1999",),
    "lgpl3-title": ("GNU Lesser General Public License Version 3, 29 June 2007",),
    "agpl3-title": ("GNU Affero General Public License Version 3, 19 November 2007",),
    "gpl2-header": tuple(f"GNU {_GNU}; {x}version 2" for x in ("", "either ")),
    "gpl3-header": tuple(f"GNU {_GNU}, {x}version 3" for x in ("", "either ")),
    "lgpl21-header": tuple(f"GNU Lesser {_GNU}; {x}version 2.1" for x in ("", "either ")),
    "lgpl3-header": tuple(f"GNU Lesser {_GNU}, {x}version 3" for x in ("", "either ")),
    "agpl3-header": tuple(f"GNU Affero {_GNU}, {x}version 3" for x in ("", "either ")),
    "mpl2-header": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "unlicense": ("This is free and unencumbered software released into the public domain",),
    "cc-by-sa-title": ("Creative Commons Attribution-ShareAlike 4.0 International Public License",),
    "cc-by-nc-title": ("Creative Commons Attribution-NonCommercial 4.0 International Public License",),
    "cc-by-title": ("Creative Commons Attribution 4.0 International Public License",),
    "cc0-title": ("Creative Commons Legal Code CC0 1.0 Universal",),
}
# (licence, kind, sentences in order). Other known sentences may stand between them.
RULES = (
    ("MIT", "permissive", ("mit-notice",)),
    ("MIT", "permissive", ("grant", "keep-notice")),
    ("BSD-3-Clause", "permissive", ("redistribution", "no-endorsement")),
    ("BSD-3-Clause", "permissive", ("bsd3-notice",)),
    ("BSD-2-Clause", "permissive", ("redistribution", "binary-form(?!,,no-endorsement)")),
    ("BSD-2-Clause", "permissive", ("bsd2-notice",)),
    ("ISC", "permissive", ("isc-(?:notice|grant)",)),
    ("Apache-2.0", "permissive", ("apache-(?:notice|title)",)),
    *((name, "copyleft", (f"{key}-(?:notice|title|header)",)) for name, key in (("GPL-2.0", "gpl2"), ("GPL-3.0", "gpl3"), ("LGPL-2.1", "lgpl21"), ("LGPL-3.0", "lgpl3"), ("AGPL-3.0", "agpl3"), ("MPL-2.0", "mpl2"))),
    ("Unlicense", "permissive", ("unlicense",)),
    ("CC0-1.0", "permissive", ("cc0-(?:notice|title)",)),
    ("CC-BY-4.0", "permissive", ("cc-by-(?:notice|title)",)),
    ("CC-BY-SA-4.0", "copyleft", ("cc-by-sa-(?:notice|title)",)),
    ("CC-BY-NC-4.0", "noncommercial", ("cc-by-nc-(?:notice|title)",)),
)
# Each known sentence holds one of these; texts without any are not searched.
_HINT = "(?i)" + "licen[sc]e|permission|redistribution|public domain|(?:released|distributed|terms of|licensed) (?:under|the)|may be used to endorse|legal code".replace(" ", "[^a-zA-Z0-9]+")


def _words(sentence: str) -> str:
    return " ".join(re.findall("[a-z0-9]+", sentence.lower()))


def _any_of(forms: list[str]) -> str:
    """A pattern for any of the forms, the longest first, whatever stands between their words."""
    return "(?:" + "|".join(form.replace(" ", "[ |/]++") for form in sorted(forms, key=len, reverse=True)) + ")"


def licence_sentences(documents: DataFrame) -> DataFrame:
    """(doc_id, known): the identifiers of each document's known licence sentences in text order."""
    notices = {_words(f"{opening} {name}"): key for key, names in NAMES.items() for name in names for opening in OPENINGS}
    passages = {_words(form): key for key, forms in SENTENCES.items() for form in forms}
    passages |= {_words(f"under the terms of {name}"): key for key, names in NAMES.items() for name in names if name.startswith("the ")}
    passages |= {_words(f"SPDX-License-Identifier: {name}"): key for key, names in IDENTIFIERS.items() for name in names}
    # "|" ends a sentence and "/" a line; everything else between words is a blank.
    text = F.regexp_replace(F.translate(F.lower("text"), "|/\n", "  /"), r"[.!?:;](?=[\s/]|$)", "|")
    text = F.regexp_replace(text, "[^a-z0-9|/]+", " ")
    names = {_words(name) for forms in NAMES.values() for name in forms}
    notice = f"(?<=^ ?|[|/] ?){_any_of([_words(x) for x in OPENINGS])}[ |/]++{_any_of(list(names))}(?= ?(?:[|/]|$))"
    pattern = rf"\b(?:{notice}|{_any_of(list(passages))})\b"
    table = F.create_map(*(F.lit(x) for pair in (notices | passages).items() for x in pair))
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda x: F.element_at(table, F.regexp_replace(x, "[ |/]+", " ")))
    rows = documents.filter(F.col("text").rlike(_HINT)).select("doc_id", found.alias("known")).filter(F.size("known") > 0)
    return rows.groupBy("doc_id").agg(F.flatten(F.array_sort(F.collect_list("known"))).alias("known"))


def scan_licences(documents: DataFrame) -> DataFrame:
    """(doc_id, licences, kinds, known) per document: licences and their kinds by rule, and the known sentences in order.

    Null and empty texts, and texts without a known sentence, have none. Rows that share a doc_id are read as one document.
    Other columns are ignored.
    """
    known = licence_sentences(documents).withColumn("sequence", F.concat(F.lit(","), F.array_join("known", ",,"), F.lit(",")))
    names = [F.when(F.col("sequence").rlike(".*".join(f",{s}," for s in order)), F.struct(F.lit(name).alias("name"), F.lit(kind).alias("kind"))) for name, kind, order in RULES]
    known = known.select(F.col("doc_id").alias("id"), "known", F.array_distinct(F.array_compact(F.array(*names))).alias("found"))
    everyone = documents.select("doc_id").distinct()
    joined = everyone.join(known, everyone["doc_id"].eqNullSafe(known["id"]), "left")
    none = F.array().cast("array<string>")
    return joined.select("doc_id", F.coalesce("found.name", none).alias("licences"), F.coalesce(F.array_distinct("found.kind"), none).alias("kinds"), F.coalesce("known", none).alias("known"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document's text names or contains."""
    return scan_licences(spark.read.parquet(table_path(data_dir, "documents")))
