"""Log-probabilities of whole texts, from word counts and a lattice of subwords.

A word's spelling is scored by its lattice: every way to cut it into pieces of an
existing vocabulary counts, and a forward recursion in log space sums them up.
The vocabulary's scores are fitted to the training words by expectation
maximisation, starting from those that it comes with. A word's probability is its
discounted share of the training tokens, plus the mass that the discounts free
times its spelling's probability. So common words cost what their counts say, and
new words what their pieces say; the sum over all words is one.

Training texts may come in groups, such as languages. Each group has counts and
piece scores of its own, and a text's probability is the sum of what the groups
give it, by their share of the texts. The group of a scored text is never used.

Counts grow with the corpus and never leave the executors. Texts are taken in
blocks, each holding its distinct words once; blocks and word scores meet in joins.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.common import fold, slices, stored
from lakeload.sources.tables import read_table

#: Stands for the end of a text among the words; no word is a blank.
END = b" "
BLOCK_BYTES = 8 << 20
#: Words in a row of a block.
ROW_WORDS = 64
BATCH_WORDS = 10_000
#: Groups with counts of their own; the texts of all smaller ones form the last.
GROUPS = 8
#: Share of the mass for words new to a group that goes to words of other groups.
FOREIGN = 0.1
ROUNDS = 3
BASE = np.random.default_rng(11).integers(1 << 62, size=1, dtype=np.uint64)[0] * np.uint64(2) + np.uint64(1)


def vocabulary(model_file: str) -> dict[bytes, float]:
    """The pieces of a SentencePiece model as UTF-8, with a blank for a word's start, and their first weights.

    A model that scores pieces by rank gives weights that fall with the rank;
    one that scores them by log-probability gives those.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    weights: dict[bytes, float] = {}
    for i in range(model.get_piece_size()):
        if model.is_unknown(i) or model.is_control(i):
            continue
        piece, score = model.id_to_piece(i), model.get_score(i)
        text = bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
        if b" " not in text[1:]:
            weights[text] = weights.get(text, 0.0) + (float(np.exp(score)) if -30 < score < 0 and not model.is_byte(i) else 1.0 / (2.0 - min(score, 0.0)))
    for c in range(256):
        weights.setdefault(bytes([c]), 1e-6)
    return weights


def beginnings(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all beginnings of all words, the shortest beginnings first.

    Those of one length form a row, which lists the words from the longest to the
    shortest; so a word has the same place in each row. Returns the hashes, where
    each row starts, how many words it has, and the words' places in ``words``.
    """
    size = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(-size, kind="stable")
    size = size[order]
    first = np.cumsum(size) - size
    chars = np.frombuffer(b"".join([words[i] for i in order]), np.uint8)
    held = np.searchsorted(-size, -np.arange(size[0] + 1), side="right")
    start = np.cumsum(held) - held
    hashes = np.zeros(held.sum(), np.uint64)
    for t in range(1, len(held)):
        n = held[t]
        hashes[start[t]:start[t] + n] = (hashes[start[t - 1]:start[t - 1] + n] + chars[first[:n] + (t - 1)] + np.uint64(1)) * BASE
    return hashes, start, held, order


class Lattice:
    """Scores words by all their segmentations into weighted pieces."""

    def __init__(self, pieces: list[bytes], weights: np.ndarray):
        self.sizes = sorted({len(p) for p in pieces})
        hashes, start, _, order = beginnings(pieces)
        keys = np.empty(len(pieces), np.uint64)
        keys[order] = hashes[start[[len(pieces[i]) for i in order]] + np.arange(len(pieces))]
        self.order = np.argsort(keys)
        self.keys = np.append(keys[self.order], np.uint64((1 << 64) - 1))
        # keys with the same upper bits follow each other
        shared = np.bincount((keys >> np.uint64(44)).astype(np.int64), minlength=1 << 20)
        self.maybe, self.first, self.most = shared > 0, (np.cumsum(shared) - shared).astype(np.int32), shared.max()
        self.logp = np.log(weights / weights.sum())

    def weighted(self, weights: np.ndarray) -> Lattice:
        """The same pieces with other weights."""
        other = copy(self)
        other.logp = np.log(weights / weights.sum())
        return other

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and which pieces they are."""
        upper = (hashes >> np.uint64(44)).astype(np.int64)
        likely = np.flatnonzero(self.maybe[upper])
        hashes, at = hashes[likely], self.first[upper[likely]]
        for _ in range(self.most - 1):
            at += self.keys[at] < hashes
        real = self.keys[at] == hashes
        return likely[real], self.order[at[real]]

    def run(self, words: list[bytes], count: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Natural log-probability of each word, and the expected uses of each piece if ``count``."""
        hashes, start, held, order = beginnings([b" " + w for w in words])
        sizes = [s for s in self.sizes if s < len(held)]
        share = np.full((len(sizes), len(hashes)), -np.inf)  # of the ways to a beginning, by the size of the last piece
        found = []
        for own, size in zip(share, sizes, strict=True):
            ends = np.arange(start[size], len(hashes))
            before = ends - np.repeat(start[size:] - start[:-size], held[size:])
            at, piece = self._find(hashes[ends] - hashes[before] * BASE ** np.uint64(size))
            own[ends[at]] = self.logp[piece]
            found.append((ends[at], piece))
        ahead = np.zeros(len(hashes))  # all ways to a beginning
        rows = [slice(a, a + n) for a, n in zip(start.tolist(), held.tolist(), strict=True)]
        for t, row in enumerate(rows[1:], 1):
            ways = share[:bisect_right(sizes, t), row]
            for way, size in zip(ways, sizes, strict=False):
                way += ahead[rows[t - size]][:len(way)]
            best = ways.max(axis=0)
            ways -= best
            np.exp(ways, out=ways)
            total = ways.sum(axis=0)
            ways /= total
            ahead[row] = best + np.log(total)
        whole = start[[len(words[i]) + 1 for i in order]] + np.arange(len(words))
        out = np.empty(len(words))
        out[order] = ahead[whole]
        if not count:
            return out, np.zeros(0)
        through = np.zeros(len(hashes))  # share of a word's ways that pass a beginning
        through[whole] = 1
        for t in range(len(rows) - 1, 0, -1):
            ways = share[:bisect_right(sizes, t), rows[t]]
            ways *= through[rows[t]]
            for way, size in zip(ways, sizes, strict=False):
                through[rows[t - size]][:len(way)] += way
        uses = np.zeros(len(self.logp))
        for own, (ends, piece) in zip(share, found, strict=True):
            uses += np.bincount(piece, own[ends], len(uses))
        return out, uses


def word_batches(words: list[bytes]) -> Iterator[list[bytes]]:
    """Words in batches of similar length and bounded size."""
    words = sorted(words, key=len)
    start = held = 0
    for i, w in enumerate(words):
        if i > start and (i - start >= BATCH_WORDS or held + len(w) > 40 * BATCH_WORDS):
            yield words[start:i]
            start, held = i, 0
        held += len(w)
    if words[start:]:
        yield words[start:]


def text_blocks(docs: DataFrame, train: Column, group: Column, groups: int) -> DataFrame:
    """The texts of ``docs`` in blocks: distinct words with their training counts by group, and each text's words by number.

    A block has a row for every ``ROW_WORDS`` of its words, whose numbers go on
    from ``first``, and a row for each text. So no row is large, and readers and
    writers that hold many rows at once need little memory. The numbers ascend
    within a text and are kept as ``steps`` from one to the next, which compress well.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"block bigint, first int, words array<binary>, seen array<array<bigint>>, doc_id {kind}, train boolean, "
              "steps array<int>, times array<int>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for part in slices(batches, limit=BLOCK_BYTES):
            split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(part["text"], "")))
            # blanks at the ends of a text leave empty words
            real = pc.not_equal(split.flatten(), "")
            coded = split.flatten().filter(real).dictionary_encode()
            words = pa.concat_arrays([pa.array([END]), coded.dictionary.cast(pa.binary())])
            doc = np.r_[np.arange(len(split)), split.value_parent_indices().filter(real).to_numpy()]
            number = np.r_[np.zeros(len(split), np.int64), coded.indices.to_numpy() + np.int64(1)]
            pairs, times = np.unique(doc * len(words) + number, return_counts=True)
            doc, number = np.divmod(pairs, len(words))
            steps = np.where(number > 0, np.diff(number, prepend=0), 0).astype(np.int32)  # each text begins with its end, number 0
            own, at = (part[c].to_numpy(zero_copy_only=False)[doc] for c in ("train", "group"))
            counts = np.bincount(number * groups + at, times * own, len(words) * groups).astype(np.int64)
            first = np.arange(0, len(words), ROW_WORDS, dtype=np.int32)
            rows = lambda ends, values: pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), values)
            ends, texts = np.minimum(first + ROW_WORDS, len(words)), np.cumsum(np.bincount(doc, minlength=len(split)))
            own = {
                "first": pa.array(first), "words": rows(ends, words),
                "seen": rows(ends, pa.ListArray.from_arrays(np.arange(len(words) + 1, dtype=np.int32) * groups, counts))}
            of_texts = {
                "doc_id": part["doc_id"], "train": part["train"], "steps": rows(texts, steps),
                "times": rows(texts, times.astype(np.int32))}
            for n, here, absent in ((len(first), own, of_texts), (len(split), of_texts, own)):
                columns = {"block": pa.array(np.full(n, block)), **here, **{name: pa.nulls(n, c.type) for name, c in absent.items()}}
                yield pa.RecordBatch.from_pydict({name: columns[name] for name in ("block", *own, *of_texts)})
            block += 1

    return docs.select("doc_id", "text", train.alias("train"), group.alias("group")).mapInArrow(run, schema)


@dataclass
class GroupModel:
    """What a word's probability in a group needs beside its own count and spelling."""

    texts: int
    tokens: int
    types: int
    ends: int
    discount: float
    weights: np.ndarray


def fit_pieces(words: DataFrame, weights: dict[bytes, float], groups: int, rounds: int = ROUNDS) -> np.ndarray:
    """Fit each group's piece weights to its distinct words (each counts once) by expectation maximisation."""
    pieces, values = list(weights), np.tile(list(weights.values()), (groups, 1))

    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], values=values) -> Iterator[pa.RecordBatch]:
            first, uses = Lattice(pieces, values[0]), np.zeros(values.shape)
            lattices = [first, *map(first.weighted, values[1:])]
            for batch in batches:
                own, seen = np.array(batch["word"].to_pylist(), object), counts_of(batch)
                for k, lattice in enumerate(lattices):
                    for part in word_batches(own[(seen[:, k] > 0) & (own != END)].tolist()):
                        uses[k] += lattice.run(part, count=True)[1]
            k, used = np.nonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(used), pa.array(uses[k, used])], ["k", "piece", "uses"])

        # a piece that a group doesn't use keeps a little of its weight among all
        found = np.zeros(values.shape)
        for r in words.mapInArrow(expect, "k bigint, piece bigint, uses double").groupBy("k", "piece").agg(F.sum("uses").alias("uses")).collect():
            found[r.k, r.piece] += r.uses
        values = found + 1e-3 + found.sum(0) / max(1.0, found.sum())
    return values


def counts_of(batch: pa.RecordBatch) -> np.ndarray:
    """The training counts of a batch's words, a column for each group."""
    return batch["seen"].flatten().to_numpy().reshape(batch.num_rows, -1)


def score_words(words: DataFrame, pieces: list[bytes], models: list[GroupModel]) -> DataFrame:
    """word, known (its training count) and ``logp``, its log10 probability in each group."""
    tokens = max(1, sum(m.tokens for m in models))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = Lattice(pieces, models[0].weights)
        lattices = [first, *(first.weighted(m.weights) for m in models[1:])]
        for batch in batches:
            own, seen = np.array(batch["word"].to_pylist(), object), counts_of(batch)
            known, logp = seen.sum(1), np.empty(seen.shape, np.float32)
            for k, (model, lattice) in enumerate(zip(models, lattices, strict=True)):
                end = (model.ends + 1) / (model.tokens + 2)
                free = model.discount * model.types / model.tokens if model.tokens else 1.0
                # a word that only other groups have is left to their share
                spell = ((seen[:, k] > 0) | (known == 0)) & (own != END)
                spelt = {END: np.log(end)}
                for part in word_batches(own[spell].tolist()):
                    spelt.update(zip(part, lattice.run(part)[0] + np.log1p(-end), strict=True))
                with np.errstate(divide="ignore"):
                    counted = np.maximum(seen[:, k] - model.discount, 0) / max(1, model.tokens) + free * FOREIGN * known / tokens
                    new = np.array([spelt.get(w, -np.inf) for w in own]) + np.log(free * (1 - FOREIGN))
                    logp[:, k] = np.logaddexp(np.log(counted), new) / np.log(10)
            yield pa.RecordBatch.from_arrays([
                batch["word"], pa.array(known), pa.ListArray.from_arrays(np.arange(len(own) + 1, dtype=np.int32) * len(models), logp.ravel())],
                ["word", "known", "logp"])

    return words.mapInArrow(run, "word binary, known bigint, logp array<float>")


def score_texts(docs: DataFrame, train: Column, model_file: str, group: str | None = None) -> DataFrame:
    """The log10 probability of every whole text, learnt from the rows for which ``train`` holds.

    ``group`` names a column that groups the training texts (null is a group of
    its own). Returns doc_id, train, n_tokens (words and one end), n_known
    (tokens seen in training), train_tokens, base_score (add-one word
    frequencies) and score. A null text is an empty one, which only ends.
    Repeated rows each count and give a row. Without training rows, spelling
    alone decides. Other columns are not read.
    """
    train = F.coalesce(train, F.lit(False))
    name = F.coalesce(F.col(group).cast("string"), F.lit("")) if group else F.lit("")
    largest = docs.where(train).groupBy(name.alias("name")).count().orderBy(F.desc("count"), "name").limit(GROUPS).collect()
    n = max(1, len(largest))
    names = F.array(*(F.lit(r.name) for r in largest[:n - 1])).cast("array<string>")
    place = F.array_position(names, name)
    blocks = stored(text_blocks(docs, train, F.when(place > 0, place - 1).otherwise(n - 1).cast("int"), n), "text-blocks")
    pairs = blocks.where("words IS NOT NULL").select("block", "first", F.posexplode(F.arrays_zip("words", "seen")).alias("place", "of")).select(
        "block", (F.col("first") + F.col("place")).alias("slot"), "of.words", "of.seen")
    words = stored(pairs.groupBy(F.col("words").alias("word")).agg(F.array(*(F.sum(F.col("seen")[k]) for k in range(n))).alias("seen")), "words")
    at = [F.col("seen")[k] for k in range(n)]
    known = sum(at[1:], at[0])
    facts = words.agg(
        F.count_if(known > 0).alias("types"),
        *(F.struct(F.sum(c).alias("tokens"), F.count_if(c > 0).alias("types"), F.count_if(c == 1).alias("once"), F.count_if(c == 2).alias("twice"),
                   F.sum(F.when(F.col("word") == F.lit(END), c)).alias("ends")).alias(f"g{k}") for k, c in enumerate(at))).first()
    weights = vocabulary(model_file)
    values = fit_pieces(words, weights, n)
    models = []
    for k in range(n):
        t = facts[f"g{k}"]
        discount = t.once / (t.once + 2 * t.twice) if t.once and t.twice else 0.5
        models.append(GroupModel(t.ends or 0, t.tokens or 0, t.types, t.ends or 0, discount, values[k]))
    scored = stored(score_words(words, list(weights), models), "word-scores")
    found = pairs.join(scored, F.col("words") == F.col("word")).select(F.col("block").alias("of"), "slot", "known", "logp")
    tokens, types = sum(m.tokens for m in models), facts.types
    shares = np.array([m.texts + 1 / n for m in models]) / (sum(m.texts for m in models) + 1)

    def add_up(scores: pa.Table, block: pa.Table) -> pa.Table:
        order = np.argsort(scores["slot"].to_numpy())
        known = scores["known"].to_numpy()[order]
        logp = scores["logp"].combine_chunks().flatten().to_numpy().reshape(len(order), n)[order]
        steps, times = (block[c].combine_chunks() for c in ("steps", "times"))
        sizes, times = steps.value_lengths().to_numpy(), times.flatten().to_numpy()
        doc = np.repeat(np.arange(len(sizes)), sizes)
        sums = np.cumsum(steps.flatten().to_numpy(), dtype=np.int64)
        slots = sums - np.r_[0, sums[np.cumsum(sizes)[:-1] - 1]][doc]  # the numbers begin anew in each text
        total = lambda x: np.bincount(doc, times * x, len(sizes))
        whole = lambda x: pa.array(np.rint(total(x)).astype(np.int64))
        base = np.log10((known[slots] + 1) / (tokens + types + 1))
        by_group = np.array([total(logp[slots, k]) for k in range(n)]) + np.log10(shares)[:, None]
        score = np.logaddexp.reduce(by_group * np.log(10), axis=0) / np.log(10)
        return pa.table({
            "doc_id": block["doc_id"], "train": block["train"], "n_tokens": whole(np.ones(len(slots))), "n_known": whole(known[slots] > 0),
            "train_tokens": pa.array(np.full(len(sizes), tokens)), "base_score": total(base), "score": score})

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = blocks.where("steps IS NOT NULL").select("block", "doc_id", "train", "steps", "times")
    return found.groupBy("of").cogroup(texts.groupBy("block")).applyInArrow(
        add_up, f"doc_id {kind}, train boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def lattice_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every row of ``documents``, learnt from six sevenths of them by language, with the pieces in ``$TOKENIZER_DIR``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scored = score_texts(read_table(spark, folder, "documents"), fold(F.col("doc_id"), 7) != 2, model, "lang")
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
