"""Recognise software and content licences in texts by their sentences.

A text is read as words alone: in lower case, without punctuation, line breaks
and comment marks, so that a notice reads the same however it is wrapped. One
pass turns the known sentences into a short sequence of identifiers, on which
the licence rules are matched. Works row by row in Spark SQL expressions,
without a shuffle.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.sources.tables import read_table

CC_KINDS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
CC = [(kind, name, version) for kind, name in CC_KINDS.items() for version in ("3.0", "4.0")]
#: Licence, name in its notices, version.
GNU = [("GPL-2.0", "GNU General Public License", "2"), ("GPL-3.0", "GNU General Public License", "3"),
       ("LGPL-2.0", "GNU Library General Public License", "2"), ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
       ("LGPL-3.0", "GNU Lesser General Public License", "3"), ("AGPL-3.0", "GNU Affero General Public License", "3")]
FSF = "as published by the Free Software Foundation"

#: Known licence sentences, or the parts of them that tell a licence, by identifier.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "mit-notice": "Released under the MIT License",
    "mit-notice-2": "Licensed under the MIT License",
    "mit-title": "The MIT License (MIT)",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 'associated documentation files (the "Software"), to deal in the Software without restriction, including '
                 "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
                 "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
                 "following conditions",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial "
                     "portions of the Software",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                 "that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                  "following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
                  "the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "may be used to endorse or promote products derived from this software without specific prior written "
                 "permission",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                 "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "mpl-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "cc0-title": "CC0 1.0 Universal",
    "cc0-waiver": "has waived all copyright and related or neighboring rights to",
    **{f"{k}-notice": f"licensed under the {name}, version {v}" for k, name, v in GNU},
    **{f"{k}-notice-later": f"licensed under the {name}, version {v} or later" for k, name, v in GNU},
    **{f"{k}-terms": f"under the terms of the {name} {FSF}, version {v}" for k, name, v in GNU},
    **{f"{k}-terms-2": f"under the terms of the {name} version {v} {FSF}" for k, name, v in GNU},
    **{f"{k}-terms-3": f"under the terms of version {v} of the {name} {FSF}" for k, name, v in GNU},
    **{f"{k}-terms-later": f"under the terms of the {name} {FSF}, either version {v} of the License, or (at your option) any later version"
       for k, name, v in GNU},
    **{f"CC-{k}-{v}": f"Licensed under CC {k} {v}" for k, _, v in CC},
    **{f"CC-{k}-{v}-name": f"Creative Commons {name} {v}" for k, name, v in CC},
}

#: Licence rules: the known sentences that must follow one another in a text.
RULES = [
    ("Apache-2.0", ["apache-notice"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-notice-2"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("ISC", ["isc-grant"]),
    ("MPL-2.0", ["mpl-header"]),
    ("Unlicense", ["unlicense"]),
    ("CC0-1.0", ["cc0-title"]),
    ("CC0-1.0", ["cc0-waiver"]),
    *((k, [f"{k}-{form}"]) for k, _, _ in GNU for form in ("notice", "terms", "terms-2", "terms-3")),
    *((f"{k}-or-later", [f"{k}-{form}-later"]) for k, _, _ in GNU for form in ("notice", "terms")),
    *((f"CC-{k}-{v}", [f"CC-{k}-{v}{form}"]) for k, _, v in CC for form in ("", "-name")),
]

#: Words before a sentence that turn it round.
NEGATIONS = ["not", "never", "isn t", "not be", "no longer"]
#: A line that names licences by their identifiers.
TAG = r"spdx-license-identifier:[ \t]*([a-z0-9.+() -]+)"


def _normal(text: str) -> str:
    return re.sub(r"[^a-z0-9]+", " ", text.lower()).strip()


def _any_of(known: list[str]) -> str:
    """A pattern for the longest of the known sentences that begins at a space; sentences with the same first word share it."""
    firsts = []
    for first, group in groupby(sorted(known), key=lambda k: k.split()[0]):
        rests = sorted((k[len(first):] for k in group), key=len, reverse=True)
        firsts.append(f"{first}(?:{'|'.join(rests)})")
    return f"{''.join(f'(?<! {n})' for n in NEGATIONS)} (?:{'|'.join(firsts)})(?= )"


def find_licences(docs: DataFrame, sentences: dict[str, str] | None = None,
                  rules: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """doc_id and ``licences``, the sorted names of the licences found in the text.

    Every row of ``docs`` gives a row; a null or empty text has no licences,
    and no other column is read. Unknown text between the sentences of a rule
    doesn't break it, another known sentence does. A rule that begins a longer
    one of another licence counts only where the text doesn't go on like the
    longer one. A sentence after "not" or the like doesn't count. Lines with an
    SPDX identifier count for each licence of the rules that they name.
    """
    sentences, rules = sentences or SENTENCES, rules or RULES
    used = sorted({s for _, rule in rules for s in rule})
    codes = {_normal(sentences[s]): s for s in used}
    code_of = F.create_map(*[F.lit(x) for pair in codes.items() for x in pair])
    runs = [(name, "".join(f"{codes[_normal(sentences[s])]} " for s in rule)) for name, rule in rules]
    hits = []
    for name, run in runs:
        longer = [re.escape(other[len(run):]) for licence, other in runs if licence != name and other.startswith(run)]
        hits.append(F.when(F.col("codes").rlike(f" {re.escape(run)}" + "".join(f"(?!{rest})" for rest in longer)), F.lit(name)))
    names = {form: name for name, _ in rules for form in (name.lower(), f"{name.lower()}-only")}
    names |= {f"{name.lower()}+": f"{name}-or-later" for name, _ in rules if f"{name.lower()}-or-later" in names}
    name_of = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    tags = F.regexp_extract_all("text", F.lit(TAG), F.lit(1))
    named = F.transform(F.split(F.array_join(tags, " "), "[() ]+"), lambda t: F.try_element_at(name_of, t))
    # Every sentence has a longest word; a text with none of these words matches no rule and isn't read further.
    marks = sorted({max(known.split(), key=len) for known in codes} | {"spdx-license-identifier"})
    lower = F.lower("text")
    text = F.when(reduce(or_, (lower.contains(w) for w in marks)), lower).otherwise("")
    words = F.concat(F.lit(" "), F.regexp_replace("text", "[^a-z0-9]+", " "), F.lit(" "))
    known = F.transform(F.regexp_extract_all(words, F.lit(_any_of(list(codes))), F.lit(0)), lambda m: F.element_at(code_of, F.trim(m)))
    read = docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.when(F.col("text") != "", F.concat(F.lit(" "), F.array_join(known, " "), F.lit(" "))).alias("codes"),
        F.when(F.contains("text", F.lit("spdx-license-identifier")), named).otherwise(F.array().cast("array<string>")).alias("named"))
    found = F.array_sort(F.array_distinct(F.array_compact(F.concat(F.array(*hits), "named"))))
    return read.select("doc_id", found.alias("licences"))


def licence_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every row of ``documents``."""
    return find_licences(read_table(spark, folder, "documents"))
