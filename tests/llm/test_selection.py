"""Personal data, likeness draws and prefix trees against brute force, odd rows included."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeload.llm import simhash
from lakeload.llm.personal_data import find_personal_data, personal_data
from lakeload.llm.prefixes import prefix_tree, subtree_totals
from lakeload.llm.resampling import cutoff, draw_like_target, rank_highest

DOCS = "doc_id bigint, text string, score double, spans string, rank int"  # the last three clash with results
FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def right(kind, text):
    digits = re.sub("[^0-9]", "", text)
    doubled = "".join(str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits)))
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in text.split(".")),
            "card": 16 <= len(digits) <= 19 and sum(map(int, doubled)) % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]


@pytest.mark.parametrize("alphabet", ["a.@-", "12. ", "+1 (5).-", "4 -", "a1@.+ -é"])
def test_plain_forms_equal_their_patterns(alphabet):
    rng = random.Random(alphabet)
    for _ in range(1500):
        text = "".join(rng.choices(alphabet, k=rng.randint(0, 60)))
        want = [(k, *m.span()) for k, form in FORMS.items() for m in re.finditer(form, text) if right(k, m[0])]
        assert [x[:3] for x in personal_data(text) if x[0] in FORMS] == want, text


def test_checksums_and_context_decide():
    # made-up numbers with right and wrong checksums
    found = lambda text: [(k, text[a:b]) for k, a, b, _ in personal_data(text)]
    assert found("to DE89 3704 0044 0532 0130 00 AND more") == [("iban", "DE89 3704 0044 0532 0130 00")]
    assert found("to GB82WEST12345698765432.") == [("iban", "GB82WEST12345698765432")]
    assert found("to DE88 3704 0044 0532 0130 00") == []
    assert found("call me: 030 1234567 today") == [("local_phone", "030 1234567")] and found("about 030 1234567 of them") == []
    assert found("my SSN is 123-45-6789") == [("social_security", "123-45-6789")] and found("part 123-45-6789") == []
    score = lambda text: personal_data(text)[0][3]
    assert score("server 10.0.0.1") > score("at 10.0.0.1") > score("version 10.0.0.1")


@pytest.mark.parametrize("text", ["1" * 300_000, "1." * 150_000, "a" * 300_000, "@" * 300_000, "a@" * 150_000, "+1 " * 100_000, "DE12" * 75_000, "tel 0301234567 " * 5_000],
                         ids=["digits", "parts", "letters", "ats", "locals", "plus", "accounts", "phones"])
def test_long_texts_take_time_in_proportion(text):
    personal_data(text)


def test_personal_data_of_odd_rows(spark):
    rows = [(1, "é a@b.example", 0.0, "", 1), (1, "é a@b.example", 0.0, "", 1), (2, None, None, None, None), (3, "", None, None, None), (None, "+49 30 123456", None, None, None)]
    found = find_personal_data(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted([(r.doc_id or 0, [(s.kind, s.start, s.end) for s in r.spans]) for r in found]) == [
        (0, [("phone", 0, 13)]), (1, [("email", 2, 13)]), (1, [("email", 2, 13)]), (2, []), (3, [])]
    assert find_personal_data(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_brute_force(spark, monkeypatch, longest):
    monkeypatch.setattr("lakeload.llm.resampling.STRETCH", 50)
    rng = random.Random(longest)
    text = lambda words, n: "".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "-", "@"]) for _ in range(n))
    rows = [(i, text(["Ab", "c1", "über", "ÉB", "日本"] if i % 3 else ["zed", "yak"], rng.randint(0, 60)), None, None, None) for i in range(400)]
    rows += [rows[3], rows[3], (900, None, None, None, None), (901, "", None, None, None), (None, text(["zed"], 40), None, None, None)]
    target = ["Zed, yak yak", None, "", "zed c1"]
    width = 97

    def buckets(t):
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        return [zlib.crc32(" ".join(words[i:i + n]).encode()) % width for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    s, t = (Counter(b for x in texts for b in buckets(x)) for texts in ([r[1] for r in rows], target))
    gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + width) / ((s[b] + 1) * (t.total() + width)))) for b in range(width)]
    want = []
    for doc_id, words, *_ in rows:
        found = buckets(words)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"5:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        want.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None])
    able = sorted((r for r in want if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    for i, r in enumerate(able[:30 * len(able) // 100]):
        r[4] = i + 1
    got = draw_like_target(spark.createDataFrame(rows, DOCS), spark.createDataFrame([(x,) for x in target], "text string"), 30, longest=longest, width=width, seed=5)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want), key=repr)


def test_draw_from_nothing(spark):
    none = spark.createDataFrame([], DOCS)
    some = spark.createDataFrame([(1, "word " * 30, None, None, None)], DOCS)
    assert draw_like_target(none, some, 10).count() == 0
    assert [r["rank"] for r in draw_like_target(some, none, 100).collect()] == [1]


def test_cutoff_among_ties(spark):
    scores = [0] * 500 + [7] * 300 + list(range(10, 200))
    table = spark.createDataFrame([(i, s) for i, s in enumerate(scores)], "doc_id int, score bigint").cache()
    order = sorted(scores, reverse=True)
    assert [cutoff(table, len(scores), k) for k in (1, 100, 190, 191, 490, 491, 990)] == [order[k - 1] for k in (1, 100, 190, 191, 490, 491, 990)]
    ranked = {r.doc_id: r["rank"] for r in rank_highest(table, F.lit(True), 30).collect()}
    assert [i for i, r in ranked.items() if r and i < 800] and sorted(r for r in ranked.values() if r) == list(range(1, 298))
    assert max(i for i, r in ranked.items() if r and i < 800) == 500 + 297 - 190 - 1


def brute_tree(turns, others=()):
    talks = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [x[2:] for x in sorted(v)] for c, v in talks.items()} | {c: [] for c in others if c not in talks}
    members = defaultdict(list)
    for c, said in talks.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
    children = Counter(n[:-1] for n in members if n)
    leaves, saved = Counter(), Counter()
    for n, m in members.items():
        for d in range(len(n) + 1):
            leaves[n[:d]] += n not in children
            saved[n[:d]] += (len(m) - 1) * len(n[-1][1].encode()) if n else 0
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), children[n], leaves[n], saved[n]) for n, m in members.items())


def tree_rows(nodes):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes) for r in nodes.collect())


TURNS = "conv_id bigint, turn bigint, role string, text string"


@pytest.mark.parametrize("task_turns", [6, 1 << 14])
def test_prefix_tree_equals_brute_force(spark, task_turns):
    # made-up chats: branches of all depths, one long talk, copies, repeated and null turns
    rng = random.Random(task_turns)
    rows = [(c, t, "user", rng.choice("aaab")) for c in range(40) for t in range(rng.randint(1, 9))]
    rows += [(100, t, "user", "long") for t in range(60)] + [(101, t, "user", "long") for t in range(45)]
    rows += [(c, t, "bot", "copy é") for c in range(200, 215) for t in range(3)]
    rows += [(300, None, None, None), (300, None, "user", "a"), (300, 1, "user", "a"), (300, 1, "user", "a"), (None, 1, "user", "a")]
    others = spark.createDataFrame([(300,), (7000,), (None,)], "conv_id bigint")
    nodes, ends = prefix_tree(spark.createDataFrame(rows, TURNS), others, task_turns)
    assert tree_rows(nodes) == brute_tree(rows, [7000])
    assert sorted(r.conv_id for r in ends.collect()) == sorted({r[0] for r in rows if r[0] is not None} | {7000})


def test_prefix_tree_without_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert tree_rows(prefix_tree(none)[0]) == []
    assert tree_rows(prefix_tree(none, spark.createDataFrame([(4,), (2,)], "conv_id bigint"))[0]) == [(2, 0, -1, 2, 0, 1, 0)]


def test_subtree_totals():
    rng = random.Random(1)
    for shape in (lambda i: i - 1, lambda i: 0 if i else -1, lambda i: rng.randint(-1, i - 1), lambda i: rng.randint(max(-1, i - 3), i - 1)):
        parents = [shape(i) for i in range(300)]
        values = np.array([[rng.randint(0, 9), 1] for _ in parents])
        want = values.copy()
        for i in range(299, 0, -1):
            if parents[i] >= 0:
                want[parents[i]] += want[i]
        assert (subtree_totals(parents, values) == want).all()


@pytest.mark.parametrize("bits", [64, 1 << 29])
def test_rows_without_dropped_ids(spark, monkeypatch, bits):
    monkeypatch.setattr(simhash, "FILTER_BITS", bits)
    docs = spark.range(3000).selectExpr("id AS doc_id", "'x' AS text").union(spark.createDataFrame([(None, "y"), (5, "z")], "doc_id bigint, text string"))
    kept = [r.doc_id for r in simhash.without(docs, spark.range(0, 3000, 7).toDF("doc_id")).collect()]
    assert sorted(kept, key=str) == sorted([*(i for i in range(3000) if i % 7), 5, None], key=str)
    assert simhash.without(docs, spark.range(0).toDF("doc_id")).count() == 3002
