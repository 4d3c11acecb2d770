"""Near-duplicate documents by SimHash, found with covering bit masks.

A fingerprint has one bit per bit of the shingles' hashes, by majority. For
a radius r, every bit position is given a non-zero vector of r + 1 bits. Each
non-zero vector v makes one table, keyed by the bits whose vectors have an odd
product with v. At most r differing positions span too little to meet every v,
so some v is orthogonal to all of them: any two fingerprints within the radius
share their key in at least one of the 2^(r+1) - 1 tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.common import slices, stored
from lakeload.llm.components import connected_components
from lakeload.sources.tables import read_table

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SEED = 42
#: Distinct fingerprints that one key of a table may gather; beyond it the key takes in more bits.
KEY_ROWS = 1 << 16
#: Bits of the largest filter of dropped ids that tasks get, 64 MB.
FILTER_BITS = 1 << 29


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of the text's word shingles, repeats included.

    Words are divided by ASCII white space, A-Z count as a-z. A text of fewer
    words has one shingle, its whole sequence; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    parts = [b" ".join(words)] if len(words) <= shingle else list(map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)))
    n = len(parts)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), "<u8", n)
    # Blocks of 255 rows can be summed up in single bytes.
    blocks = (hashes[i:i + 255].view(np.uint8).reshape(-1, 8) for i in range(0, n, 255))
    ones = sum(np.unpackbits(b, axis=1, bitorder="little").sum(0, dtype=np.uint8).astype(np.int64) for b in blocks)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id and ``bits``, the fingerprint as a signed 64-bit integer, of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = np.array([fingerprint(t, shingle) for t in part["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, bits bigint")


def covering_masks(radius: int, deal: int = 0) -> list[int]:
    """The bit masks of the tables, as signed integers; ``deal`` picks another assignment of the vectors."""
    count = (1 << (radius + 1)) - 1
    vectors = np.random.default_rng(deal).permutation(np.arange(64) % count + 1)
    odd = lambda v: [(int(x) & v).bit_count() % 2 for x in vectors]
    masks = (sum(1 << i for i, on in enumerate(odd(v)) if on) for v in range(1, count + 1))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _spanning_links(bits: np.ndarray, ids: np.ndarray, radius: int) -> tuple[list, list]:
    """Links that join what the pairs within ``radius`` of one key join, at most one per member."""
    left, right = [], []
    rest = np.argsort(ids)
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(bits[rest] ^ bits[at]) <= radius
            found, rest = rest[near], rest[~near]
            left += [ids[at]] * len(found)
            right += ids[found].tolist()
            reached += found.tolist()
    return left, right


def _links_of_sorted(radius: int):
    """Links inside each run of equal ``slot`` of sorted rows (slot, id, bits); a run may span batches."""
    def links(slot: np.ndarray, ids: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, slot[1:] != slot[:-1]])
        sizes = np.diff(np.r_[starts, len(slot)])
        two = starts[sizes == 2]
        two = two[np.bitwise_count(bits[two] ^ bits[two + 1]) <= radius]
        left, right = ids[two].tolist(), ids[two + 1].tolist()
        for i, n in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
            a, b = _spanning_links(bits[i:i + n], ids[i:i + n], radius)
            left += a
            right += b
        return pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)]
        for batch in batches:
            new = batch["slot"].to_numpy(), batch["id"].to_numpy(), batch["bits"].to_numpy().view(np.uint64)
            held = [np.concatenate(x) for x in zip(held, new, strict=True)]
            last = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if last:
                yield links(*(h[:last] for h in held))
                held = [h[last:] for h in held]
        if len(held[0]):
            yield links(*held)

    return run


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect what is within ``radius`` bits, for distinct fingerprints (id, bits).

    Keys that gather more than ``KEY_ROWS`` fingerprints are split by a further
    set of masks over the bits that they leave open. Each split halves those
    bits, so no key stays large, and no pair is lost.
    """
    rows = prints.withColumn("mask", F.lit(0).cast("bigint"))
    out, deal = None, 0
    while True:
        masks = F.array(*map(F.lit, covering_masks(radius, deal)))
        rows = rows.withColumn("more", F.explode(masks)).withColumn("mask", F.col("mask").bitwiseOR(F.col("more"))).select(
            "id", "bits", "mask", F.xxhash64("mask", F.col("bits").bitwiseAND(F.col("mask"))).alias("slot"))
        full = stored(rows.groupBy("slot").count().where(F.col("count") > KEY_ROWS).select("slot"), "full-keys")
        split = not full.isEmpty()
        here = rows.join(full, "slot", "left_anti") if split else rows
        found = here.select("slot", "id", "bits").repartition("slot").sortWithinPartitions("slot").mapInArrow(
            _links_of_sorted(radius), "a bigint, b bigint")
        out = found if out is None else out.union(found)
        if not split:
            return out
        rows, deal = stored(rows.join(full, "slot", "left_semi").select("id", "bits", "mask"), "full-key-rows"), deal + 1


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """doc_id, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    Fingerprints link at ``radius`` or fewer differing bits; the component is
    the smallest doc_id that links lead to. Texts without words (null, empty)
    have fingerprint zero and link like others. Rows without a doc_id take
    part but name no component. Repeated rows each give a row. Columns other
    than doc_id and text are not read.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct.where("id IS NOT NULL"), radius))
    named = distinct.join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("bits").alias("of"), F.coalesce("component", "id").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return prints.join(named, F.col("bits") == F.col("of")).select("doc_id", digits.alias("fingerprint"), "component_id")


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is among the distinct ids of ``gone``.

    A bitmap of the ids' hashes goes to every task. Most rows miss it and stay
    where they are; only the others are shuffled to compare their ids. With so
    many ids that the bitmap reaches its limit, more rows take the second way.
    """
    size = min(FILTER_BITS, 16 * gone.count())
    if not size:
        return docs
    spot = lambda c: F.pmod(F.xxhash64(c), F.lit(size))
    word, at = (lambda c: F.shiftright(spot(c), 15)), (lambda c: spot(c) % (1 << 15))
    bits = gone.groupBy(word("doc_id").alias("filter_word")).agg(F.bitmap_construct_agg(at("doc_id")).alias("filter_bits"))
    byte = F.conv(F.hex(F.substring("filter_bits", F.shiftright(at("doc_id"), 3).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    hit = F.coalesce(F.call_function("shiftright", byte, (at("doc_id") % 8).cast("int")) % 2 == 1, F.lit(False))
    tested = docs.join(F.broadcast(bits), word(docs["doc_id"]) == F.col("filter_word"), "left").withColumn("filter_hit", hit)
    missed, compared = (tested.where(x).select(docs.columns) for x in (~F.col("filter_hit"), F.col("filter_hit")))
    return missed.unionByName(compared.join(gone, "doc_id", "left_anti").select(docs.columns))


def one_of_each(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the smallest doc_id stays.

    Of rows that repeat a doc_id one stays. Rows without a doc_id all stay.
    """
    groups = stored(near_duplicates(docs, shingle, radius).select("doc_id", "component_id"), "near-duplicates")
    gone = groups.where("doc_id <> component_id").select("doc_id").distinct()
    repeated = stored(groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    kept = without(docs, stored(gone, "dropped-ids"))
    if repeated.isEmpty():
        return kept.select(docs.columns)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(once.select(docs.columns))


def simhash_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``documents``."""
    return near_duplicates(read_table(spark, folder, "documents"))
