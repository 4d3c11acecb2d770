"""Draw the documents that look most like a target text collection.

Words (or runs of words) are hashed into buckets. A bucket gains weight by how
much more often the target has it than the documents do; a document's weight is
the mean gain of its features. Adding a Gumbel noise to each weight and taking
the highest scores draws without replacement, in proportion to the weights.

The highest scores are found without sorting all of them: quantile sketches
give a narrow bracket around the cutoff, exact counts outside it show whether it
holds the cutoff, and only the bracket is put in order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.llm.common import slices, stored
from lakeload.sources.tables import read_table

#: Bytes as features see them: A-Z as a-z; digits, a-z and all of non-ASCII letters stay; the rest divides words.
SEEN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Bytes of a text whose words are held at once.
STRETCH = 1 << 20
#: Share of the rows by which a quantile of the sketch may be off.
SLACK = 0.001


def feature_buckets(text: bytes | None, longest: int, width: int) -> Iterator[np.ndarray]:
    """Buckets of all runs of 1 to ``longest`` words of a text, a stretch of it at a time."""
    seen, at, before = (text or b"").translate(SEEN), 0, []
    while at < len(seen):
        end = seen.find(b" ", at + STRETCH)
        end = len(seen) if end < 0 else end
        words = before + seen[at:end].split()
        for n in range(1, longest + 1):
            new = words[max(0, len(before) - n + 1):]
            runs = new if n == 1 else list(map(b" ".join, zip(*(new[i:] for i in range(n)), strict=False)))
            yield np.fromiter(map(zlib.crc32, runs), np.int64, len(runs)) % width
        before, at = words[len(words) - longest + 1:] if longest > 1 else [], end


def _texts(part: pa.RecordBatch) -> list[bytes | None]:
    return part["text"].cast(pa.binary()).to_pylist()


def bucket_counts(texts: DataFrame, longest: int, width: int) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket; each task sums up its own first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(width, np.int64)
        for part in slices(batches):
            for text in _texts(part):
                for found in feature_buckets(text, longest, width):
                    counts += np.bincount(found, minlength=width)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    summed = texts.select("text").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(width, np.int64)
    for bucket, n in summed.collect():  # one row per bucket at most
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of its share of the target over its share of the source, rounded down.

    Each bucket counts as seen once more, so that none has a share of zero.
    """
    width, s_all, t_all = len(source), float(source.sum()), float(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1.0) * (s_all + width) / ((s + 1.0) * (t_all + width))))
        for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """doc_id, ``n_features`` and ``weight``, the mean gain of a document's features (0 without any), rounded down."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sizes, weights = [], []
            for text in _texts(part):
                n = total = 0
                for found in feature_buckets(text, longest, len(gains)):
                    n, total = n + len(found), total + int(gains[found].sum())
                sizes.append(n)
                weights.append(total // n if n else 0)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())], ["doc_id", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_features bigint, weight bigint")


def with_noise(weighed: DataFrame, seed: int) -> DataFrame:
    """Adds ``score``: the weight plus a Gumbel noise that follows from the seed and the doc_id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(drawn))))


def cutoff(scores: DataFrame, rows: int, take: int) -> int:
    """The ``take``-th highest ``score`` of a table of ``rows`` rows.

    The bracket comes from a quantile sketch. Exact counts above and inside it
    decide whether it holds the cutoff; otherwise it is widened, at last to all
    rows. Only the bracket's scores are sorted, each with its count.
    """
    score, share, slack = F.col("score"), 1 - take / rows, SLACK
    while True:
        ends = F.array(F.lit(max(0.0, share - 2 * slack)), F.lit(min(1.0, share + 2 * slack)))
        low, high = scores.agg(F.percentile_approx("score", ends, F.lit(int(1 / SLACK)))).first()[0]
        above, inside = scores.agg(F.count_if(score > high), F.count_if(score.between(low, high))).first()
        if above < take <= above + inside:
            break
        slack *= 8
    counts = scores.where(score.between(low, high)).groupBy("score").count()
    upto = F.sum("count").over(Window.orderBy(F.desc("score")))
    return counts.withColumn("upto", upto + above).where(F.col("upto") >= take).agg(F.max("score")).first()[0]


def rank_highest(scored: DataFrame, can_win, percent: int) -> DataFrame:
    """Adds ``rank``: 1, 2, 3, ... for the highest scores among ``percent`` of the rows that ``can_win``, else null.

    Ties go to the smaller doc_id, null last. A row's rank is the number of
    rows with a higher score plus its place among those of its own score, so
    that no task has to order more than the rows of one score.
    """
    rows = scored.where(can_win).count()
    take = rows * percent // 100
    none = F.lit(None).cast("bigint")
    if not take:
        return scored.withColumn("rank", none)
    wins = F.coalesce(can_win, F.lit(False)) & (F.col("score") >= cutoff(scored.where(can_win), rows, take))
    top = scored.where(wins)
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = top.groupBy("score").count().select("score", F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("ahead"))
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last()))
    ranked = top.join(ahead, "score").withColumn("rank", F.col("ahead") + place)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= take, F.col("rank"))).select(*scored.columns, "rank")
    return ranked.unionByName(scored.where(~wins).withColumn("rank", none))


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int, shortest: int = 20, longest: int = 1,
                     width: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with ``shortest`` features or more, by their likeness to ``target``.

    ``docs`` has doc_id and text, ``target`` has text; other columns are not
    read. Returns doc_id, n_features, weight, score and rank (null if not
    drawn) for every row. Features are runs of 1 to ``longest`` words, in
    ``width`` buckets. Null and empty texts have no features and weight 0.
    Repeated rows each count and may each be drawn. An empty target makes all
    buckets gain alike but for their own frequency.
    """
    gains = bucket_gains(bucket_counts(docs, longest, width), bucket_counts(target, longest, width))
    scored = stored(with_noise(weigh(docs, gains, longest), seed), "scores")
    return rank_highest(scored, F.col("n_features") >= shortest, percent)


def target_draw_job(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of ``documents`` by likeness to the texts of ``benchmark``; every document with its score and rank."""
    docs, target = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return draw_like_target(docs, target, percent=10)
