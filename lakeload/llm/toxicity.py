"""Score texts for toxicity by what compresses them better: toxic or ordinary text.

Two zstandard dictionaries are trained, one on the words typical of texts
labelled toxic, one on the words of the others. Each word of a text is a
window; it is compressed with both dictionaries, and its gain is the bytes that
the toxic one saves. How many windows reach each of a few gains, for the length
of the text, is turned into a probability by a logistic curve fitted on labelled
texts that the dictionaries have not seen.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lakeload.llm.common import fold, slices
from lakeload.sources.tables import read_table

WORD = re.compile(rb"[a-z\x80-\xff]+")
#: A window is repeated, as zstandard stores inputs of a few bytes as they are.
REPEATS = 16
LEVEL = 12
TOXIC_BYTES, ORDINARY_BYTES = 32 << 10, 32 << 10
#: Bytes gained over which windows are counted.
GAINS = (2, 3, 4, 5)
#: Labelled texts that a model is fitted on, at most, of each class.
SAMPLE = {1: 2000, 0: 4000}
#: A word is typical if it is far more seldom in other texts, and that surely: from this log-likelihood ratio on.
SURE = 12.5
CACHED_WINDOWS = 500_000


def windows(text: str | None) -> list[bytes]:
    """The words of a text in lower case, each between blanks; none for a null text."""
    return [b" %b " % w for w in WORD.findall((text or "").lower().encode("utf-8", "surrogatepass"))]


def _dictionary(words: list[bytes], size: int) -> zstandard.ZstdCompressionDict:
    parts = [b"".join(words[i::64]) for i in range(64)] * 2
    try:
        return zstandard.train_dictionary(size, parts)
    except zstandard.ZstdError:  # too little text to train on: it is the dictionary itself
        return zstandard.ZstdCompressionDict(b"".join(words)[-size:] or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


class ToxicityModel:
    """Dictionaries and curve, as plain bytes and numbers that can be sent to tasks."""

    def __init__(self, texts: list[str], toxic: list[int], rate: float | None = None):
        """``rate`` is the share of toxic texts to expect, if the sample has another one."""
        order = sorted(range(len(texts)), key=lambda i: (hash_of(texts[i]), texts[i]))
        texts, toxic = [texts[i] for i in order], np.array([toxic[i] for i in order], bool)
        # near copies mostly share their least words by hash: they come to the same side, and one of them is counted
        least = [tuple(sorted(map(zlib.crc32, set(windows(t))))[:4]) for t in texts]
        seen = np.array([sum(x[:1]) % 2 == 0 for x in least], bool)
        first: dict[tuple[int, ...], int] = {}
        for i, x in enumerate(least):
            first.setdefault(x, i)
        once = [i for i in first.values() if seen[i]]
        counts = {True: Counter(), False: Counter()}
        for i in once:
            counts[bool(toxic[i])].update(set(windows(texts[i])))
        bad, good = counts[True], counts[False]
        sizes = int(np.sum(toxic[once])), int(np.sum(~toxic[once]))
        share = (sizes[0] + 1) / (sizes[1] + 1)
        sure = {w: surplus(n, good[w], *sizes) for w, n in bad.items() if (n + 0.5) / (good[w] + 0.5) >= 5 * share}
        typical = {w: x for w, x in sure.items() if x >= SURE}
        ordinary = [w for w, n in good.items() if n >= 3 and w not in typical]
        # the surer a word is, the more often it is trained on, so that many rare words don't push it out
        words = [w for w in sorted(typical or bad, key=lambda w: (bad[w], w)) for _ in range(min(64, int(typical.get(w, SURE) / SURE)))]
        self.bad = _dictionary(words, TOXIC_BYTES).as_bytes()
        self.good = _dictionary(sorted(ordinary or good, key=lambda w: (good[w], w)), ORDINARY_BYTES).as_bytes()
        self.curve = np.zeros(len(GAINS) + 2)
        self.curve[0] = -20.0  # nothing is toxic until both classes have been seen
        if toxic[~seen].any() and not toxic[~seen].all():
            scorer = Scorer(self)
            self.curve = _logistic(np.array([scorer.features(t) for t, x in zip(texts, seen, strict=True) if not x]), toxic[~seen])
            if rate and rate < 1:
                own = toxic[~seen].mean()
                self.curve[0] += np.log(rate / (1 - rate)) - np.log(own / (1 - own))


def surplus(bad: int, good: int, toxic: int, ordinary: int) -> float:
    """How surely a word prefers toxic texts, as a log-likelihood ratio; 0 if it doesn't.

    It stands in ``bad`` of ``toxic`` texts and in ``good`` of ``ordinary`` ones.
    """
    expected = (bad + good) * toxic / (toxic + ordinary)
    if bad <= expected:
        return 0.0
    rest = good * math.log(good / (bad + good - expected)) if good else 0.0
    return 2 * (bad * math.log(bad / expected) + rest)


def hash_of(text: str) -> int:
    """A fixed order that has nothing to do with a text's subject."""
    return zlib.crc32(text.encode("utf-8", "surrogatepass"))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Coefficients of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
    return w


class Scorer:
    """Scores texts with a model; keeps the gains of the windows that it has met."""

    def __init__(self, model: ToxicityModel):
        options = zstandard.ZstdCompressionParameters.from_level(LEVEL, write_content_size=False, write_dict_id=False)
        self.bad, self.good = (
            zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d), compression_params=options)
            for d in (model.bad, model.good))
        self.curve, self.known = model.curve, {}

    def _learn(self, new: list[bytes]) -> None:
        if len(self.known) + len(new) > CACHED_WINDOWS:
            self.known.clear()
        for i in range(0, len(new), 4096):
            part = new[i:i + 4096]
            repeated = [w * REPEATS for w in part]
            sizes = [map(len, c.multi_compress_to_buffer(repeated, threads=1)) for c in (self.good, self.bad)]
            self.known.update(zip(part, (g - b for g, b in zip(*sizes, strict=True)), strict=True))

    def features(self, text: str | None) -> np.ndarray:
        """1, the logarithm of the number of windows, and those of the windows over each gain."""
        found = windows(text)
        new = set(found).difference(self.known)
        if new:
            self._learn(sorted(new if len(self.known) + len(new) <= CACHED_WINDOWS else set(found)))
        gains = np.fromiter(map(self.known.__getitem__, found), np.int64, len(found))
        return np.log1p([np.e - 1, len(found), *(np.count_nonzero(gains >= g) for g in GAINS)])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.curve, -30, 30))))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on up to ``SAMPLE`` texts of each class, drawn by a hash of their doc_id; equal texts count once.

    ``labels`` has doc_id and toxic (0 or 1; null labels and ids are left out,
    and a document labelled both ways is toxic).
    """
    own = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = [own.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for c, n in SAMPLE.items()]
    rate = own.agg(F.avg("toxic")).first()[0]
    rows = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
    sample = {r.text: int(r.toxic) for r in rows.select("text", "toxic").collect()}
    return ToxicityModel(list(sample), list(sample.values()), rate)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to ``docs``, from the whole of its column ``text`` alone.

    A null text scores like an empty one. Keeps all rows and columns, but for
    an older ``toxicity``.
    """
    docs = docs.drop("toxicity")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for part in slices(batches):
            yield part.append_column("toxicity", pa.array([scorer.score(t) for t in part["text"].to_pylist()], pa.float64()))

    return docs.mapInArrow(run, StructType([*docs.schema, StructField("toxicity", DoubleType())]))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learnt from ``labels`` outside the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(fold(F.col("doc_id"), 5) != 0)
    scored = score_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, labels))
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
