"""Find benchmark passages in documents, exact or edited, by shared q-grams.

By the q-gram lemma, a passage of m characters that is reproduced with at most
k edits shares at least m - q + 1 - kq of its q-grams with the copy, and k edits
move it over at most k diagonals (document position less passage position).
Shared q-grams are therefore counted in diagonal bands of width 2k that overlap
by half. What reaches the bound in a band is verified by a banded alignment.
Shorter verbatim quotes are found by hashes of every run of ``QUOTE`` characters
of an item, and short items by their beginnings at the starts of words.

Text that many items share, such as a standard instruction, tells none of them.
It is found once for the whole benchmark and left out of the items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from lakeload.llm.common import slices, stored
from lakeload.sources.tables import read_table

Q = 8  # the bytes of one integer
#: ASCII letters and digits count in lower case, all other ASCII as white space.
FOLDED = np.array([ord(chr(c).lower()) if c > 127 or chr(c).isalnum() else 32 for c in range(128)] + list(range(128, 256)), np.uint8)
#: Benchmark text that is sent to the tasks at once; a larger benchmark is matched block by block.
BLOCK_BYTES = 8 << 20
#: Items of fewer characters count only as exact copies between word boundaries: edited, they can't be told from chance.
LEAST = 32
#: A verbatim quote of so many characters counts wherever it begins in an item; a multiple of Q.
QUOTE = 64
#: ``QUOTE`` characters that stand in more than so many different items are common text.
COMMON = 10
#: Document text searched at once, in characters, and q-grams shared with passages that are counted at once.
STRETCH = 1 << 18
SHARED = 1 << 22
MIX = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(QUOTE // Q)], np.uint64)


def folded(text: bytes) -> np.ndarray:
    """Lower-case letters and digits with single spaces between, as bytes; bytes of other scripts stay."""
    chars = FOLDED[np.frombuffer(text, np.uint8)]
    keep = chars != 32
    keep[1:] |= chars[:-1] != 32
    return chars[keep]


def qgrams(chars: np.ndarray) -> np.ndarray:
    """The q-gram that begins at each position, as an integer."""
    out = np.empty(max(0, len(chars) - Q + 1), np.uint64)
    for i in range(min(Q, len(out))):
        out[i::Q] = chars[i:i + (len(chars) - i) // Q * Q].view("<u8")
    return out


def quote_hashes(grams: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash of the ``QUOTE`` characters from each position of ``at`` on, made of their q-grams."""
    out = np.zeros(len(at), np.uint64)
    for i, factor in enumerate(MIX):
        gram = grams[at + i * Q]
        out += (gram ^ gram >> np.uint64(29)) * factor
    return out


def edits(passage: np.ndarray, region: np.ndarray, first: int, width: int) -> int:
    """Edit distance of the passage to its best match in ``region``, starting on the ``width`` diagonals from ``first``."""
    steps, far = np.arange(width), len(passage)
    padded = np.concatenate([np.zeros(max(0, -first), np.uint8), region[max(0, first):], np.zeros(width + far, np.uint8)])
    cost = np.zeros(width, np.int64)
    for i, char in enumerate(passage):
        best = cost + (padded[i:i + width] != char)
        best[:-1] = np.minimum(best[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(best - steps) + steps
    return int(cost.min())


def own_parts(chars: np.ndarray, common: np.ndarray) -> list[tuple[bytes, bool]]:
    """The parts of an item outside common text, which begins at the positions ``common``, and whether only an exact copy of each counts.

    A part under ``LEAST`` characters takes in the characters before it. An item
    without a part of its own counts as a whole.
    """
    change = np.bincount(common, minlength=len(chars) + 1) - np.bincount(common + QUOTE, minlength=len(chars) + 1)
    own = np.cumsum(change[:-1]) == 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype(np.int8))).reshape(-1, 2)
    gaps = np.concatenate([[-1], np.flatnonzero(chars == 32), [len(chars)]])
    out = []
    for start, end in edges[edges[:, 1] - edges[:, 0] >= Q]:
        exact = end - start < LEAST
        if exact:  # whole words
            end = gaps[np.searchsorted(gaps, end)]
            start = gaps[np.searchsorted(gaps, max(0, end - LEAST), side="right") - 1] + 1
        out.append((chars[start:end].tobytes(), bool(exact)))
    return out or [(chars.tobytes(), True)]


class PassageIndex:
    """Passages of benchmark items and their q-grams.

    An item is cut into passages of ``length`` characters that overlap by half,
    so that a document which quotes a part of a long item is found too, edited
    or not. Verbatim quotes need only ``QUOTE`` characters, anywhere in the item.
    Each of ``items`` is a part of an item: the ids that have it, its text, and
    whether only an exact copy counts.
    """

    def __init__(self, items: list[tuple[tuple, bytes, bool]], length: int = 160, rate: float = 0.1):
        self.length, self.items, self.passages = length, [], []
        self.short: dict[int, dict[int, list[tuple[int, bytes]]]] = {}  # by size and value of the beginning
        hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        self.names = [ids for ids, _, _ in items]
        for number, (_, text, exact) in enumerate(items):
            chars = folded(text)
            core = chars.tobytes().strip(b" ")
            if exact:
                if core:
                    size = min(Q, len(core))
                    self.short.setdefault(size, {}).setdefault(int.from_bytes(core[:size], "little"), []).append((number, core))
                continue
            if len(chars) >= QUOTE:
                hashes.append(quote_hashes(qgrams(chars), np.arange(len(chars) - QUOTE + 1)))
                owners.append(np.full(len(hashes[-1]), number))
            starts = {*range(0, max(1, len(chars) - length + 1), length // 2), max(0, len(chars) - length)}
            for s in sorted(starts):
                self.items.append(number)
                self.passages.append(chars[s:s + length])
        every = np.concatenate(hashes)
        order = np.argsort(every, kind="stable")
        self.quotes, self.quoted = every[order], np.concatenate(owners)[order]
        grams = [qgrams(p) for p in self.passages]
        sizes = np.array([len(p) for p in self.passages], np.int64)
        self.budget = np.maximum(1, (sizes * rate).astype(np.int64))
        self.bound = np.maximum(1, sizes - Q + 1 - self.budget * Q)
        every = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(every, kind="stable")
        self.owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])[order]
        self.grams, self.starts = np.unique(every[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(every))
        self.ranked = np.repeat(np.arange(len(self.grams)), self.ends - self.starts) * len(grams) + self.owner  # ascending
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self._slot(self.grams)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)

    def _short_items(self, chars: np.ndarray, ends: np.ndarray, found: list[dict[int, int]]) -> None:
        """Add the short items that stand in the texts between word boundaries."""
        gap = (chars == 32) | (chars == 0)
        starts = np.flatnonzero(~gap & np.append(True, gap[:-1]))
        grams = qgrams(np.append(chars, np.zeros(Q, np.uint8)))[starts]
        whole = chars.tobytes()
        for size, known in self.short.items():
            begin = grams & np.uint64((1 << 8 * size) - 1)
            for i in np.flatnonzero(np.isin(begin, np.array(list(known), np.uint64))):
                at = int(starts[i])
                for item, core in known[int(begin[i])]:
                    if whole.startswith(core, at) and gap[at + len(core)]:
                        found[int(np.searchsorted(ends, at, side="right"))][item] = 0

    def _quotes(self, grams: np.ndarray, at: np.ndarray, ends: np.ndarray, found: list[dict[int, int]]) -> None:
        """Add the items of which the texts hold a verbatim quote; ``at`` are the positions of known q-grams."""
        known = np.zeros(len(grams) + QUOTE, bool)
        known[at] = True
        at = at[known[at + QUOTE // 2] & known[at + QUOTE - Q]]
        hashes = quote_hashes(grams, at)
        first, last = (np.searchsorted(self.quotes, hashes, side) for side in ("left", "right"))
        hit = np.flatnonzero(last > first)
        docs = np.searchsorted(ends, at[hit], side="right")
        counts = (last - first)[hit]
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first[hit], counts)
        for d, number in np.unique(np.stack([np.repeat(docs, counts), self.quoted[place]]), axis=1).T:
            found[d][number] = 0

    def _bands(self, at: np.ndarray, known: np.ndarray) -> Iterator[np.ndarray]:
        """Bands in which a passage and the texts share enough q-grams: the passage << 33, plus the band's number and 1.

        ``at`` are the positions of known q-grams, ``known`` their numbers. The
        texts are taken in stretches that overlap by more than any match, and
        the passages in groups, so that memory stays bounded however many
        passages share a q-gram.
        """
        for begin in range(0, int(at[-1]) + 1 if len(at) else 0, STRETCH):
            part = slice(*np.searchsorted(at, (begin, begin + STRETCH + 2 * self.length)))
            total = int((self.ends - self.starts)[known[part]].sum())
            edges = np.unique(np.linspace(0, len(self.passages), 2 + total // SHARED).astype(np.int64))
            for low, high in zip(edges, edges[1:]) if total else ():
                yield self._shared(at[part], known[part], low, high)

    def _shared(self, at: np.ndarray, known: np.ndarray, low: int, high: int) -> np.ndarray:
        """The bands of ``_bands`` for the passages from ``low`` to below ``high``."""
        first, last = (np.searchsorted(self.ranked, known * len(self.passages) + edge) for edge in (low, high))
        counts = last - first
        # one row for each place in a passage that shares the q-gram
        row = np.repeat(np.arange(len(at)), counts)
        post = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + first[row]
        passage, diagonal = self.owner[post], at[row] - self.place[post]
        band = diagonal // self.budget[passage]
        bands = np.concatenate([(passage << 33) + band + 1, (passage << 33) + band])  # from band and from band - 1, two wide
        # a q-gram of the passage counts once in a band, however often the text has it there
        once = np.sort(bands * self.length + np.tile(self.place[post], 2))
        once = once[np.diff(once, prepend=-1) != 0] // self.length
        start = np.flatnonzero(np.diff(once, prepend=-1) != 0)
        bands, shared = once[start], np.diff(start, append=len(once))
        return bands[shared >= self.bound[bands >> 33]]

    def search(self, texts: list[bytes]) -> list[dict]:
        """For each text the ids of the items it holds, with the least edits of any passage."""
        out: list[dict] = [{} for _ in texts]
        for leaks, found in zip(out, self._search(texts)):
            for number, n in found.items():
                leaks.update((item, min(n, leaks.get(item, n))) for item in self.names[number])
        return out

    def _search(self, texts: list[bytes]) -> list[dict[int, int]]:
        """For each text the numbers of the parts it holds."""
        found: list[dict[int, int]] = [{} for _ in texts]
        if not self.passages and not self.short:
            return found
        parts = [folded(t) for t in texts]
        ends = np.cumsum([len(p) + 1 for p in parts])
        chars = np.concatenate([x for p in parts for x in (p, np.zeros(1, np.uint8))])  # a zero ends each text
        if self.short:
            self._short_items(chars, ends, found)
        if not self.passages:
            return found
        grams = qgrams(chars)
        at = np.flatnonzero(self.maybe[self._slot(grams)])
        known = np.searchsorted(self.grams, grams[at])
        known[known == len(self.grams)] = 0
        real = self.grams[known] == grams[at]
        at, known = at[real], known[real]
        self._quotes(grams, at, ends, found)
        for band in (b for bands in self._bands(at, known) for b in bands):
            p, low = int(band >> 33), int(band & ((1 << 33) - 1)) - 1
            k, size = int(self.budget[p]), len(self.passages[p])
            start = low * k
            doc = int(np.searchsorted(ends, max(0, start + 2 * k), side="right"))
            for d in {min(doc, len(texts) - 1), min(int(np.searchsorted(ends, max(0, start), side="right")), len(texts) - 1)}:
                begin = int(ends[d]) - len(parts[d]) - 1
                if found[d].get(self.items[p], k + 1) == 0:
                    continue
                region = parts[d][max(0, start - k - begin):max(0, start + size + 4 * k - begin)]
                n = 0 if self.passages[p].tobytes() in region.tobytes() else edits(self.passages[p], region, min(0, start - k - begin), 4 * k + 1)
                if n <= k:
                    found[d][self.items[p]] = min(n, found[d].get(self.items[p], n))
        return found


def merged(old: list[dict], found: dict) -> dict:
    """The edits of all leaks by item, the least where two blocks found parts of one item."""
    known = {leak["item_id"]: leak["edits"] for leak in old}
    return known | {item: min(n, known.get(item, n)) for item, n in found.items()}


def benchmark_parts(benchmark: DataFrame) -> DataFrame:
    """The benchmark's different texts without the text that more than ``COMMON`` of them share: ids, part, exact."""
    texts = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").groupBy("text").agg(
        F.sort_array(F.collect_set("item_id")).alias("ids")).withColumn("key", F.xxhash64("text"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for key, text in zip(batch["key"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                chars = folded(text)
                at = np.arange(max(0, len(chars) - QUOTE + 1))
                hashes = quote_hashes(qgrams(chars), at).view(np.int64)
                new = np.zeros(len(at), bool)
                new[np.unique(hashes, return_index=True)[1]] = True
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), key)), pa.array(hashes), pa.array(at), pa.array(new)], ["key", "hash", "at", "new"])

    every = texts.select("key", "text").mapInArrow(windows, "key bigint, hash bigint, at bigint, new boolean")
    common = every.groupBy("hash").agg(F.count_if("new").alias("texts")).where(F.col("texts") > COMMON)
    marks = every.join(common, "hash").groupBy("key").agg(F.collect_list("at").alias("common"))
    kind = texts.schema["ids"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            parts = [own_parts(folded(t), np.array(c or [], np.int64)) for t, c in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["common"].to_pylist())]
            owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
            flat = [x for p in parts for x in p]
            yield pa.RecordBatch.from_arrays([batch["ids"].take(pa.array(owner)), pa.array([t for t, _ in flat], pa.binary()), pa.array([e for _, e in flat], pa.bool_())], ["ids", "part", "exact"])

    return texts.join(marks, "key", "left").select("ids", "text", "common").mapInArrow(cut, f"ids {kind}, part binary, exact boolean")


def match_benchmark(docs: DataFrame, benchmark: DataFrame, length: int = 160, rate: float = 0.1) -> DataFrame:
    """Add ``leaks`` to ``docs``: the benchmark items (item_id, edits) of which the text holds a passage.

    A passage of ``length`` characters, or a whole shorter item, counts with at
    most ``rate`` of its characters edited; a verbatim quote counts from 64
    characters on. Case, punctuation and spacing don't matter. Items under 32
    characters count where they stand unchanged between word boundaries. Null
    and empty texts and items match nothing, nor do items without an item_id. Repeated
    items count once. Text that more than 10 different items share counts for none
    of them, unless an item has no other text: then a whole exact copy counts. All rows and columns of ``docs`` are kept, but for an
    older column ``leaks``. The benchmark is sent to the tasks in blocks of
    bounded size.
    """
    docs = docs.drop("leaks")
    parts = stored(benchmark_parts(benchmark), "benchmark-parts")
    size = parts.agg(F.sum(F.octet_length("part"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    kind = benchmark.schema["item_id"].dataType.simpleString()
    leaks = _parse_datatype_string(f"array<struct<item_id:{kind},edits:int>>")
    schema = StructType([*docs.schema, StructField("leaks", leaks)])
    out = docs.withColumn("leaks", F.array().cast(leaks))
    for block in range(blocks):
        own = parts.where(F.pmod(F.xxhash64("part"), F.lit(blocks)) == block)
        texts = sorted((tuple(r.ids), bytes(r.part), r.exact) for r in own.collect())

        def match(batches: Iterator[pa.RecordBatch], texts=texts) -> Iterator[pa.RecordBatch]:
            index = PassageIndex(texts, length, rate)
            for part in slices(batches):
                found = index.search([t or b"" for t in part["text"].cast(pa.binary()).to_pylist()])
                old = part["leaks"].to_pylist()
                new = [[{"item_id": i, "edits": n} for i, n in sorted(merged(o, f).items())] for o, f in zip(old, found, strict=True)]
                yield part.set_column(part.schema.get_field_index("leaks"), part.schema.field("leaks"), pa.array(new, part["leaks"].type))

        out = out.mapInArrow(match, schema)
    return out


def benchmark_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a row of ``documents`` and an item of ``benchmark`` that it holds a passage of."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return match_benchmark(docs, read_table(spark, folder, "benchmark")).select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", "leak.item_id", "leak.edits")
