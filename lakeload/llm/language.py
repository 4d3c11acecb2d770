"""Tell the language of a text by rank-order profiles of character n-grams.

The n-grams (1 to 3 letters, words padded by a blank) of each language are
counted over all its training texts and ranked. A text's own ranking is then
compared with each profile: an n-gram costs the distance between its two
ranks, or the profile's full length if the language doesn't rank it. The
language with the smallest sum wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lakeload.llm.common import fold, slices
from lakeload.sources.tables import read_table

UNKNOWN = "und"
PROFILE_GRAMS = 400
PIECE_CHARS = 1 << 19
SINGLE = np.uint64(1 << 63)


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text, as integers, and their counts.

    A run of anything but letters counts as one blank. The text is taken in
    pieces that overlap by the blank or letters that an n-gram needs, so that
    memory stays bounded for a text of any length.
    """
    keys, counts = [], []
    tail = np.zeros(1, np.uint64)
    for start in range(0, len(text), PIECE_CHARS):
        piece = text[start:start + PIECE_CHARS].lower()
        points = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        points = np.where(_letters()[points], points, 0).astype(np.uint64)
        last = start + PIECE_CHARS >= len(text)
        points = np.concatenate([tail, points, np.zeros(int(last), np.uint64)])
        keep = points != 0
        keep[0] = True
        keep[1:] |= points[:-1] != 0
        points = points[keep]
        new = points[len(tail):]
        a, b, c = points[:-2], points[1:-1], points[2:]
        pairs = (points[:-1] << np.uint64(42)) | points[1:]
        fresh = max(0, len(tail) - 1)
        grams = np.concatenate([
            new[new != 0] | SINGLE,
            pairs[fresh:],
            ((a << np.uint64(42)) | (b << np.uint64(21)) | c)[max(0, len(tail) - 2):][(b != 0)[max(0, len(tail) - 2):]],
        ])
        tail = points[-2:]
        k, n = np.unique(grams, return_counts=True)
        keys.append(k)
        counts.append(n)
    return merged(keys, counts)


def merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Add up counts of equal keys."""
    if len(keys) == 1:
        return keys[0], counts[0]
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    k, at = np.unique(np.concatenate(keys), return_inverse=True)
    return k, np.bincount(at, np.concatenate(counts), len(k)).astype(np.int64)


def language_profiles(docs: DataFrame, size: int = PROFILE_GRAMS) -> dict[str, np.ndarray]:
    """The ``size`` most frequent n-grams of each non-null ``lang`` of ``docs``, most frequent first.

    Every text counts in whole. Tasks add up their own counts first; what
    reaches the driver is ``size`` numbers a language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts: dict[str, list[str]] = {}
            for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist(), strict=True):
                texts.setdefault(lang, []).append(text)
            for lang, own in texts.items():
                k, n = gram_counts("\n".join(own))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(k)), pa.array(k.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    grams = labelled.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = grams.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for r in top.orderBy("lang", "rank").collect():
        profiles.setdefault(r.lang, []).append(r.gram)
    return {lang: np.array(g, np.int64).view(np.uint64) for lang, g in profiles.items()}


class Profiles:
    """Compares texts with language profiles."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int = PROFILE_GRAMS):
        self.size = size
        self.langs = sorted(profiles)
        self.grams = np.unique(np.concatenate([np.zeros(0, np.uint64), *profiles.values()]))
        self.ranks = np.full((len(self.langs), len(self.grams) + 1), -1, np.int64)
        for row, lang in zip(self.ranks, self.langs, strict=True):
            row[np.searchsorted(self.grams, profiles[lang])] = np.arange(len(profiles[lang]))

    def guess(self, text: str | None) -> tuple[str, float]:
        """(language, score): 1 for a perfect match with its profile, 0 for no n-gram in common."""
        keys, counts = gram_counts(text or "")
        if not self.langs or not (keys >= SINGLE).any():
            return UNKNOWN, 0.0
        top = np.lexsort((keys.view(np.int64), -counts))[:self.size] if len(keys) <= self.size else self._top(keys, counts)
        own = keys[top]
        at = np.searchsorted(self.grams, own)
        at[at == len(self.grams)] = 0
        ranks = np.where(self.grams[at] == own, self.ranks[:, at], -1)
        away = np.where(ranks >= 0, np.abs(ranks - np.arange(len(own))), self.size).sum(1)
        best = int(away.argmin())
        return self.langs[best], 1.0 - float(away[best]) / (self.size * len(own))

    def _top(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        least = np.partition(counts, len(counts) - self.size)[len(counts) - self.size]
        near = np.flatnonzero(counts >= least)
        return near[np.lexsort((keys[near].view(np.int64), -counts[near]))][:self.size]


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``, from its column ``text`` alone.

    ``und`` with score 0 stands for a null text, one without letters, or no
    profiles at all. On a tie the first language by name wins. All columns
    are kept, but for older ones of these two names.
    """
    docs = docs.drop("lang_pred", "score")

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Profiles(profiles)
        for part in slices(batches):
            found = [known.guess(t) for t in part["text"].to_pylist()]
            yield part.append_column("lang_pred", pa.array([x for x, _ in found], pa.string())).append_column(
                "score", pa.array([x for _, x in found], pa.float64()))

    schema = StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.mapInArrow(guess, schema)


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every row of ``documents``, learnt from three quarters of them."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", fold(F.col("doc_id"), 4) == 2)
    profiles = language_profiles(docs.where("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), profiles).select("doc_id", "held_out", "lang_pred", "score")
