"""The text operators against brute force and hand-worked cases, odd rows included."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeload.llm import embeddings
from lakeload.llm.components import connected_components
from lakeload.llm.decontamination import QUOTE, match_benchmark
from lakeload.llm.embeddings import near_duplicate_vectors, neighbours
from lakeload.llm.language import UNKNOWN, identify_languages, language_profiles
from lakeload.llm.lattice import ROW_WORDS, Lattice, score_texts, text_blocks, vocabulary
from lakeload.llm.licences import find_licences
from lakeload.llm.mixing import copies_by_source, mix_documents
from lakeload.llm.pages import extract_main_text, main_text
from lakeload.llm.simhash import covering_masks, fingerprint, near_duplicates, one_of_each
from lakeload.llm.small_world import SmallWorld
from lakeload.llm.tokens import TokenCounter, count_tokens
from lakeload.llm.toxicity import Scorer, ToxicityModel, score_toxicity

SCHEMA = "doc_id bigint, text string, source string, lang string, score double"  # score clashes with results


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def words():
    rng = random.Random(3)
    return ["".join(rng.choice("abdeghilmnoprstu") for _ in range(rng.randint(2, 8))) for _ in range(400)]


@pytest.fixture(scope="module")
def odd(spark, words):
    """Texts made up for the tests: nulls, empty and repeated rows, copies, one long text."""
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choices(words, k=n))
    copy = text(60)
    rows = [(i, text(50), "ab"[i % 2], "en", 0.0) for i in range(20)]
    rows += [(30, copy, "a", "en", 0.0), (31, copy.upper(), None, "en", 0.0), (31, copy.upper(), None, "en", 0.0)]
    rows += [(40, None, None, None, None), (41, "", "b", None, None), (42, " \t\n", "b", "en", None), (43, text(20_000), "a", "en", 0.0), (None, "no id", "a", None, None)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_equal_the_library(spark, odd, empty, model_file):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    for r in count_tokens(odd, model_file).join(odd, "doc_id").collect():
        assert r.n_tokens == len(library.encode(r.text or "")) and r.n_bytes == len((r.text or "").encode())
    assert count_tokens(empty, model_file).count() == 0


@pytest.mark.parametrize("alphabet", ["ab ", "abc", " ", "é▁x \n", "日本語a", "<s>/ "])
def test_spliced_chunks_equal_one_encoding(model_file, alphabet):
    with open(model_file, "rb") as f:
        counter = TokenCounter(f.read(), chunk=40, overlap=4)
    rng = random.Random(alphabet)
    for n in (1, 39, 41, 90, 700):
        text = "".join(rng.choices(alphabet, k=n))
        assert counter.count([text]) == [len(counter.model.encode(text))], text


def test_spaces_at_both_ends(model_file):
    with open(model_file, "rb") as f:
        counter = TokenCounter(f.read())
    rng = random.Random(13)
    texts = [" " * rng.randint(0, 3) + "".join(rng.choices("abC é. \n", k=rng.randint(0, 12))) + " " * rng.randint(0, 3) for _ in range(2000)]
    assert counter.count(texts) == list(map(len, counter.model.encode(texts)))


def test_every_near_pair_shares_a_table():
    masks, rng = covering_masks(4), random.Random(5)
    assert len(masks) == 31
    for _ in range(3000):
        differing = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(m & differing == 0 for m in masks)


def test_simhash_groups(spark, odd, empty):
    import xxhash

    ours = fingerprint("Aa b c d e")
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"aa b c d", b"b c d e")]
    assert ours == sum(1 << i for i in range(64) if sum(h >> i & 1 for h in hashes) * 2 > 2)
    rows = {r.doc_id: r for r in near_duplicates(odd).collect()}
    assert rows[31].component_id == 30 and rows[42].component_id == 40 and rows[41].fingerprint == "0" * 16
    kept = [r.doc_id for r in one_of_each(odd).collect()]
    assert 31 not in kept and kept.count(30) == 1 and None in kept and 41 not in kept
    assert near_duplicates(empty).count() == 0


def test_components_of_a_long_chain(spark):
    ids = list(range(60))
    random.Random(6).shuffle(ids)
    links = spark.createDataFrame([*zip(ids, ids[1:]), (100, 101), (7, 7), (None, 3)], "a int, b int")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(60), 0), 100: 100, 101: 100}


def test_benchmark_passages_with_edits(spark, odd, empty, words):
    item = " ".join(words[:60])
    edited = item.replace(" ", ",  ", 20).upper()[:200] + "x" + item[200 + 20:]
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (4, "short")], "item_id bigint, text string")
    planted = spark.createDataFrame([(90, f"start here {edited} and end", None, None, None)], SCHEMA)
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in match_benchmark(odd.union(planted), benchmark).collect()}
    assert found.pop(90) == [1] and not any(found.values())
    assert match_benchmark(odd, benchmark.limit(0)).where("size(leaks) > 0").count() == 0
    assert match_benchmark(empty, benchmark).count() == 0


def test_mix_keeps_to_targets(spark, odd, empty):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.expr("repeat('w ', cast(id % 50 as int) + 1)").alias("text"),
        F.expr("element_at(array('a', 'b', 'c', null), cast(if(id < 2000, 1, id % 4 + 1) as int))").alias("source"))
    rows = copies_by_source(docs).collect()
    for source in ("a", "b", "c", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= 0.01 * own[0].target
        assert all(r.copies <= 3 and r.target <= 3 * r.source_size for r in own)
    assert abs(sum({r.source: r.target for r in rows}.values()) - sum(r["size"] for r in rows)) < 1e-3
    drawn = copies_by_source(odd).agg(F.sum("copies")).first()[0]
    assert mix_documents(odd).count() == drawn and mix_documents(odd).columns == [*odd.columns, "copy"]
    assert mix_documents(empty).count() == 0


def test_licences(spark):
    texts = ["Some text.\nReleased under the MIT License.", "no stop before\nLicensed under CC BY-NC 4.0.", "A licence of my own.", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r.licences for r in find_licences(docs).orderBy("doc_id").collect()] == [["MIT"], ["CC-BY-NC-4.0"], [], [], []]


def test_languages(spark, odd, empty):
    texts = {"en": "the house is in the north of the town and they think that this is the way", "de": "das Haus ist nicht im Norden der Stadt und sie denken dass dies der Weg ist"}
    docs = spark.createDataFrame([(i, t, None, k, None) for i, (k, t) in enumerate(texts.items())], SCHEMA)
    profiles = language_profiles(docs)
    ask = spark.createDataFrame([(1, "they think this is the town"), (2, "sie denken dies ist die Stadt"), (3, "123 !"), (4, None)], "doc_id int, text string")
    assert [r.lang_pred for r in identify_languages(ask, profiles).orderBy("doc_id").collect()] == ["en", "de", UNKNOWN, UNKNOWN]
    assert {r.lang_pred for r in identify_languages(odd, language_profiles(empty)).collect()} == {UNKNOWN}


def test_toxicity(spark, odd, words):
    # made-up insults among made-up words
    rng = random.Random(8)
    texts = [" ".join([*rng.choices(words, k=60), *(["zorkface", "blimphead"] * (i % 4 == 0))]) for i in range(800)]
    model = ToxicityModel(texts, [int(i % 4 == 0) for i in range(800)])
    ask = spark.createDataFrame([(1, texts[1]), (2, " ".join(words[:50]) + " zorkface blimphead"), (3, ""), (4, None)], "doc_id int, text string")
    scores = [r.toxicity for r in score_toxicity(ask, model).orderBy("doc_id").collect()]
    assert scores[1] > 0.5 > max(scores[0], scores[2]) and scores[2] == scores[3]
    assert score_toxicity(odd, ToxicityModel([], [])).where("toxicity < 0.5").count() == odd.count()


def test_blocks_of_texts_have_small_rows(spark):
    texts = [" ".join(f"w{i % (50 * k)}" for i in range(300)) for k in range(1, 5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = text_blocks(docs, F.lit(True), F.lit(0), 1).collect()
    words = [(r.first + i, bytes(w).decode(), n[0]) for r in rows if r.words for i, (w, n) in enumerate(zip(r.words, r.seen, strict=True))]
    assert max(len(r.words) for r in rows if r.words) == ROW_WORDS and len(words) == 201
    by_number = {i: w for i, w, _ in words}
    for r in (r for r in rows if r.steps):
        assert {by_number[i]: n for i, n in zip(np.cumsum(r.steps), r.times, strict=True)} == Counter(texts[r.doc_id].split()) | {" ": 1}
    assert sum(n for _, _, n in words) == 4 * 301


def test_blocks_split_texts_at_ascii_blanks_only(spark):
    # made-up text with blanks at its ends and control characters that are no blanks
    docs = spark.createDataFrame([(1, " \x0b\tAb ab\x0c\x1cÄ\x85 ab\n"), (2, None), (3, " ")], "doc_id long, text string").coalesce(1)
    rows = text_blocks(docs, F.col("doc_id") != 2, F.lit(1), 2).collect()
    seen = {bytes(w).decode(): n for r in rows if r.words for w, n in zip(r.words, r.seen, strict=True)}
    assert seen == {"ab": [0, 3], "\x1cÄ\x85": [0, 1], " ": [0, 2]}
    assert {r.doc_id: sum(r.times) for r in rows if r.steps} == {1: 5, 2: 1, 3: 1}


def test_lattice_sums_all_segmentations(spark, odd, empty, model_file):
    pieces = {b" ": 1.0, b" a": 2.0, b"a": 1.0, b"b": 1.0, b"ab": 3.0}
    lattice = Lattice(list(pieces), np.array(list(pieces.values())))
    ways = 1 / 8 * (1 / 8 * 1 / 8 + 3 / 8) + 2 / 8 * 1 / 8  # " "a b, " "ab, " a"b
    assert np.isclose(np.exp(lattice.run([b"ab"])[0][0]), ways)
    rows = {r.doc_id: r for r in score_texts(odd, F.col("doc_id") != 43, model_file, "lang").collect()}
    assert rows[40].n_tokens == 1 and rows[43].n_tokens == 20_001 and all(r.score < 0 for r in rows.values())
    assert rows[40].score == rows[41].score and b" a" in vocabulary(model_file)
    assert score_texts(empty, F.lit(True), model_file).count() == 0


def test_lattices_with_other_weights_share_their_pieces():
    pieces = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"aba"]
    words = [b"a", b"abab", b"b", b"ba" * 5, b"abaab"]
    first = Lattice(pieces, np.ones(7))
    second = first.weighted(np.arange(1.0, 8.0))
    assert second.keys is first.keys

    def cuts(text):
        return [[]] if not text else [[i, *rest] for i, p in enumerate(pieces) if text.startswith(p) for rest in cuts(text[len(p):])]

    for lattice, weights in ((first, np.ones(7) / 7), (second, np.arange(1.0, 8.0) / 28)):
        ways = [[(np.prod(weights[cut]), np.bincount(cut, minlength=7)) for cut in cuts(b" " + w)] for w in words]
        totals = [sum(p for p, _ in way) for way in ways]
        logp, uses = lattice.run(words, count=True)
        assert np.allclose(np.exp(logp), totals, atol=0) and np.allclose(lattice.run(words)[0], logp)
        assert np.allclose(uses, sum(p * n / total for way, total in zip(ways, totals, strict=True) for p, n in way))


def test_main_text():
    page = ("<title>t</title><body class='has-sidebar'><nav><ul><li><a href=x>menu</a></ul></nav><div class='cookie-notice'>We use cookies</div>"
            "<article><h1>Head</h1><p>One &amp; <b>two</b><br>three, a sentence that is long enough to count as text.<p>Short."
            "<div id=comments><p>First! A long comment by a reader of this page, as long as a paragraph.</div></article><footer>End</footer>")
    assert main_text(page) == "Head\n\nOne & two three, a sentence that is long enough to count as text.\n\nShort."
    assert [main_text(x) for x in (None, "", "<p", "<![x")][:2] == ["", ""]


def test_vector_groups_equal_brute_force(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(30, 16))
    x = np.vstack([rng.normal(size=(300, 16)), np.repeat(centres, 10, 0) + 0.1 * rng.normal(size=(300, 16))]).astype(np.float32)
    x[5] = x[4]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [1.0])]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    assert sum(found[i].n_links for i in range(600)) >= 0.95 * links.sum() and all(found[i].n_links <= links[i] for i in range(600))
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 905)) and found[5].component_id == found[4].component_id


def test_vector_groups_join_tight_subgroups(spark):
    # two subgroups, each much larger than what a search looks at, with weaker links from one to the other
    rng = np.random.default_rng(10)
    centres = np.zeros((2, 32))
    centres[0, 0], centres[1, :2] = 1, (0.94, np.sqrt(1 - 0.94 ** 2))
    x = np.repeat(centres, 300, 0) + 0.012 * rng.normal(size=(600, 32))
    found = {r.vec_id: r for r in near_duplicate_vectors(
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    assert links.min() > 300 and [found[i].n_links for i in range(600)] == links.tolist()
    assert {r.component_id for r in found.values()} == {0} and sum(r.kept for r in found.values()) == 1


def test_vector_search_takes_bounded_memory(monkeypatch):
    x = np.random.default_rng(11).normal(size=(200, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    built, asked = SmallWorld(x.astype(np.float32)), []
    links, ends = built.packed_links()
    graph = SmallWorld.from_packed_links(built.vectors, links, np.diff(ends), np.sort(built.top))
    assert len(graph.layers) == len(built.layers) and all(map(np.array_equal, graph.layers, built.layers))
    monkeypatch.setattr(embeddings, "SEARCHED", 1 << 11)
    monkeypatch.setattr(embeddings, "AUDIT_RECALL", 2)  # never reached, so that the beam grows to the whole shard
    search = graph.search
    monkeypatch.setattr(graph, "search", lambda queries, beam: asked.append((len(queries), beam)) or search(queries, beam))
    found = {i: set(places.tolist()) for i, places in neighbours(graph, x, x, 0.6)}
    near = x @ x.T >= 0.6
    assert max(n * beam for n, beam in asked) <= 1 << 11 and asked[-1][1] == 200
    assert sum(map(len, found.values())) >= 0.95 * near.sum() and all(near[i, list(places)].all() for i, places in found.items())


GNU_NOTICE = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {} as published by\n"
              "the Free Software Foundation{} either version {} of the License, or\n(at your option) any later version.\n")
BSD_NOTICE = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n"
              "1. Redistributions of source code must retain the above copyright notice, this\n   list of conditions and the following disclaimer.\n\n"
              "2. Redistributions in binary form must reproduce the above copyright notice,\n   this list of conditions and the following disclaimer in the documentation\n"
              "   and/or other materials provided with the distribution.\n")
NOTICES = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.\n'
                  "You may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0\n\nUnless required by applicable law",
    "GPL-2.0-or-later": GNU_NOTICE.format("General Public License", ";", "2"),
    "GPL-3.0-or-later": GNU_NOTICE.format("General Public License", ",", "3"),
    "LGPL-2.1-or-later": GNU_NOTICE.format("Lesser General Public License", ";", "2.1"),
    "AGPL-3.0-or-later": GNU_NOTICE.format("Affero General Public License", ",", "3"),
    "GPL-2.0": "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License version 2 as\npublished by the Free Software Foundation.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at",
    "BSD-2-Clause": BSD_NOTICE,
    "BSD-3-Clause": BSD_NOTICE + "\n3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products derived from\n"
                                 "   this software without specific prior written permission.\n",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0\nInternational License.",
    "CC-BY-NC-SA-3.0": "This work is licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def test_official_licence_notices(spark):
    rows = [(name, mark + notice.replace("\n", "\n" + mark)) for name, notice in NOTICES.items() for mark in ("", "# ", " * ", "// ")]
    found = find_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(found) == len(rows) and [(r.doc_id, r.licences) for r in found if r.licences != [r.doc_id]] == []


def test_licence_sequences(spark):
    bsd3 = NOTICES["BSD-3-Clause"]
    texts = {
        f"{BSD_NOTICE}\n{bsd3}": ["BSD-2-Clause", "BSD-3-Clause"],
        f"{bsd3}\n{BSD_NOTICE}": ["BSD-2-Clause", "BSD-3-Clause"],
        f"{BSD_NOTICE}\n" * 3000: ["BSD-2-Clause"],
        "This is not released under the MIT License.": [],
        "Not for sale. Released under the MIT License.": ["MIT"],
        "// SPDX-License-Identifier: (Apache-2.0 OR MIT)\nint x;": ["Apache-2.0", "MIT"],
        "# SPDX-License-Identifier: GPL-2.0+\n# SPDX-License-Identifier: GPL-3.0-only": ["GPL-2.0-or-later", "GPL-3.0"],
        "SPDX-License-Identifier: Unheard-Of-1.0": [],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r.licences for r in find_licences(docs).orderBy("doc_id").collect()] == list(texts.values())


LONG = "A paragraph of the article that is long enough to outweigh everything else on the page. " * 12


def test_main_text_around_a_wrapped_body():
    parts = ["Title", "A short introduction.", LONG.strip(), "A closing section."]
    page = "<nav><a href=x>Home</a></nav><{0}><h1>{1}</h1><div class=intro><p>{2}</div><div class=content><p>{3}</div><section><p>{4}</section></{0}><footer>End</footer>"
    for name in ("article", "main", "div"):
        assert main_text(page.format(name, *parts)) == "\n\n".join(parts)


def test_main_text_keeps_lists_of_links():
    links = "<ul><li><a href=a>First source</a><li><a href=b>Second source</a></ul>"
    body = f"<p>{LONG}</p><h2>Sources</h2>{links}"
    kept = "\n\n".join([LONG.strip(), "Sources", "First source", "Second source"])
    assert main_text(f"{links}<article>{body}</article>{links}") == kept
    assert main_text(f"<article>{body}<div class=related>{links}</div></article>") == kept
    assert main_text(f"{links}{body}<p>End.</p>{links}") == kept + "\n\nEnd."


def test_main_text_judges_names_by_their_content():
    text = LONG.strip()
    assert main_text(f"<article><header class=entry-header><h1>Title</h1></header><p>{text}</p></article>") == f"Title\n\n{text}"
    assert main_text(f"<article><p>{text}</p><div class=search-engines><p>{text}</div></article>") == f"{text}\n\n{text}"
    assert main_text(f"<article><p>{text}</p><div class=entry-share><a>Post</a> <a>Send</a></div></article>") == text
    assert main_text(f"<article><p>{text}</p><div class=adSlot><p>{text}</div><section id=comments><p>{text}</section></article>") == text


def test_pages_of_odd_rows(spark):
    schema = "page_id bigint, url string, html string, text string, n_chars int"  # the last two clash with results
    page = f"<article><p>{LONG}</p></article>"
    rows = [(1, "u", page, "x", 1), (1, "u", page, "x", 1), (1, None, "<article><p>Other</p></article>", None, None), (None, None, None, None, None),
            (2, "v", "", None, 0), (3, "w", "<article><ul><li><a>One</a><li><a>Two</a></ul></article>", None, 0)]
    found = extract_main_text(spark.createDataFrame(rows, schema))
    assert sorted((r.page_id or 0, r.text, r.n_chars) for r in found.collect()) == sorted(
        [(1, LONG.strip(), len(LONG.strip()))] * 2 + [(1, "Other", 5), (0, "", 0), (2, "", 0), (3, "One\n\nTwo", 8)])
    assert extract_main_text(spark.createDataFrame([], schema)).count() == 0


def test_main_text_of_a_page_in_one_form():
    page = f"<body><form id=form1><div class=menu><a>Home</a></div><h1>Title</h1><p>{LONG}</p><form><p>Your name</p></form></form>"
    assert main_text(page).startswith(f"Title\n\n{LONG.strip()}")
    assert main_text(f"<body><h1>Title</h1><p>{LONG}</p><form><p>Your name</p><input></form>") == f"Title\n\n{LONG.strip()}"


def test_main_text_without_an_article_element():
    bar = "<div class=x1><a>Home</a> | <a>News</a> | <a>Sport</a></div>"
    loose = "<div class=x2><div><a>Home</a></div><div><a>News</a></div></div>"
    text = f"<div class=x3><h1>Title</h1><p>By <a>Ann Example</a></p><p>{LONG}</p><p>Short.</p></div>"
    kept = f"Title\n\nBy Ann Example\n\n{LONG.strip()}\n\nShort."
    for menu in (bar, loose):
        assert main_text(f"<div>Example News</div>{menu}{text}{menu}<div>All rights reserved</div>") == kept
        assert main_text(f"<h1>Title</h1>{menu}<div><p>{LONG}</p></div>") == f"Title\n\n{LONG.strip()}"


def test_short_quotes_and_short_items_leak(spark, words):
    rng = random.Random(12)
    item = " ".join(rng.choices(words, k=70))
    benchmark = spark.createDataFrame([(1, item), (2, "Zwölf Boxer?"), (3, "x=7")], "item_id bigint, text string")
    chars = len(item)
    rows = [(s, f"Before, {item[s:s + QUOTE + 2].upper()}: after") for s in range(0, chars - QUOTE - 2, 7)]
    rows += [(1000, "zwölf  boxer"), (1001, "die zwölf boxer!"), (1002, "zwölf boxers"), (1003, "szwölf boxer"), (1004, "zwölf"), (1005, "boxer"), (1006, "so X = 7, then")]
    found = {r.doc_id: [(x.item_id, x.edits) for x in r.leaks] for r in match_benchmark(spark.createDataFrame(rows, "doc_id int, text string"), benchmark).collect()}
    assert [found.pop(i) for i in range(1000, 1007)] == [[(2, 0)], [(2, 0)], [], [], [], [], [(3, 0)]]
    assert len(found) > 40 and all(x == [(1, 0)] for x in found.values())


def test_text_common_to_many_items_leaks_none(spark, words):
    # a made-up instruction that begins nearly all items
    rng = random.Random(12)
    instruction = "Read the following question with care, then choose the one answer that fits it best. Question:"
    own = {i: " ".join(rng.choices(words, k=4 if i % 2 else 30)) for i in range(1000)}
    benchmark = spark.createDataFrame([*((i, f"{instruction} {t}") for i, t in own.items()), (1000, own[2] + " " + own[4]), (1001, f"{instruction} {own[6]}")],
                                      "item_id bigint, text string")
    rows = [(i, f"{rng.choice(words)} {instruction} {own[i] if i < 40 else rng.choice(words)}, as they say") for i in range(200)]
    found = {r.doc_id: {x.item_id for x in r.leaks} for r in match_benchmark(spark.createDataFrame(rows, "doc_id bigint, text string"), benchmark).collect()}
    also = {2: {1000}, 4: {1000}, 6: {1001}}
    assert found == {i: {i} | also.get(i, set()) if i < 40 else set() for i in range(200)}


def test_toxicity_of_a_rare_language(words):
    # made-up insults: one language has few texts and insults of its own
    rng = random.Random(11)
    rare = ["".join(rng.choices("ñóíúxyz", k=6)) for _ in range(200)]
    texts, labels = [], []
    for i in range(3000):
        toxic, own = i % 5 == 0, i % 100 < 6
        insults = ["ñuxópíz", "xíñúzóy"] if own else ["zorkface", "blimphead"]
        texts.append(" ".join(rng.choices(rare if own else words, k=40) + insults * toxic))
        labels.append(int(toxic))
    scorer = Scorer(ToxicityModel(texts[:2000], labels[:2000]))
    held = [(scorer.score(t) > 0.5, y) for i, (t, y) in enumerate(zip(texts, labels, strict=True)) if i >= 2000 and i % 100 < 6]
    assert sum(p for p, y in held if y) >= 0.9 * sum(y for _, y in held)
    assert sum(p for p, y in held if not y) <= 0.1 * sum(not y for _, y in held)
