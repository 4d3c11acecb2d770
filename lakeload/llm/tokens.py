"""Exact token counts of whole texts with a SentencePiece BPE model.

A BPE token is always a piece of the vocabulary, and so is every merge on the
way to it. Two neighbouring characters that stand together in no piece are
therefore never merged: the text may be cut between them and both sides
encoded on their own. Such a cut is *stable*.

* A space after another character is stable in most models, so ordinary texts
  are cut there, and each distinct stretch of a task is encoded once.
* A huge document is encoded in overlapping chunks with offsets. Neighbouring
  chunks are spliced at a stable cut inside their overlap where both have a
  token boundary; the overlap is widened until there is one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.common import slices
from lakeload.sources.tables import read_table

SPACE = "▁"  # how the vocabulary writes a space
CACHED_STRETCHES = 400_000


class TokenCounter:
    """Counts tokens as the library's ``encode`` gives them, without special tokens."""

    def __init__(self, model: bytes, chunk: int = 1 << 16, overlap: int = 1 << 9):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        pieces = [self.model.id_to_piece(i).replace(SPACE, " ") for i in range(self.model.get_piece_size())]
        self.joined = {p[i:i + 2] for p in pieces for i in range(len(p) - 1)}
        self.cut_at_spaces = not any(p[1] == " " != p[0] for p in self.joined)
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """Token counts of ``texts``; an empty text has none."""
        texts = [t.replace(SPACE, " ") for t in texts]
        short = [t if len(t) <= self.chunk else "" for t in texts]
        counts = self._count_short(short) if self.cut_at_spaces else [len(x) for x in self.model.encode(short, num_threads=1)]
        return [n if len(t) <= self.chunk else self.count_long(t) for t, n in zip(texts, counts, strict=True)]

    def _count_short(self, texts: list[str]) -> list[int]:
        # The encoder puts a space before what it is given, so each stretch is
        # encoded without the one that it starts with.
        split = [self._stretches(t) for t in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > CACHED_STRETCHES:
            self.known = {}
            new = set().union(*split)
        new = list(new)
        self.known.update(zip(new, map(len, self.model.encode(new, num_threads=1)), strict=True))
        self.known[""] = 1  # a last space on its own
        return [sum(map(self.known.__getitem__, s)) for s in split]

    @staticmethod
    def _stretches(text: str) -> list[str]:
        """The text cut before each run of spaces, each part without its first space."""
        if not text:
            return []
        parts = text.split(" ")
        if "" not in parts:
            return parts
        out, spaces = [], 0
        for p in parts[:-1]:
            if p:
                out.append(" " * spaces + p)
                spaces = 0
            else:
                spaces += 1
        return [*out, " " * spaces + parts[-1]]

    def _stable(self, text: str, start: int, end: int) -> Iterator[int]:
        """The stable cuts of ``text`` from ``start`` up to ``end``."""
        return (i for i in range(max(start, 1), end) if text[i - 1:i + 1] not in self.joined)

    def _boundaries(self, text: str, start: int, end: int) -> list[int]:
        """Byte offsets, from ``start``, at which the tokens of ``text[start:end]`` begin."""
        return [p.begin for p in self.model.encode(text[start:end], return_type="proto").pieces]

    def count_long(self, text: str) -> int:
        """Count the tokens of one long text, chunk by chunk.

        Each chunk reaches over the start of the next by the overlap. The
        splice is the first stable cut in it that begins a token in both. If
        there is none, the chunk is encoded again with twice the overlap, at
        last up to the end of the text.
        """
        total, start, skip, end, overlap = 0, 0, 0, self.chunk, self.overlap
        while True:
            stop = min(end + overlap, len(text))
            begins = self._boundaries(text, start, stop)
            if stop == len(text):
                return total + sum(b >= skip for b in begins)
            following = set(self._boundaries(text, end, stop))
            ours, offset = set(begins), len(text[start:end].encode())
            for cut in self._stable(text, end + 1, stop):
                ahead = len(text[end:cut].encode())
                if ahead in following and offset + ahead in ours:
                    total += sum(skip <= b < offset + ahead for b in begins)
                    start, skip, end, overlap = end, ahead, end + self.chunk, self.overlap
                    break
            else:
                overlap *= 2


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Tokens of every whole text: doc_id, n_bytes, n_tokens, over_limit (more than ``limit``).

    A null text counts as empty (0 bytes, 0 tokens). Repeated rows each give a
    row; other columns of ``docs`` are not read. ``model_file`` is read where
    the job starts and sent to the tasks.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(model)
        for part in slices(batches, limit=1 << 20):
            texts = [t or "" for t in part["text"].to_pylist()]
            n = pa.array(counter.count(texts), pa.int64())
            size = pc.fill_null(pc.binary_length(part["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([part["doc_id"], size, n], ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of ``documents`` with the 32k-piece model in ``$TOKENIZER_DIR``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, folder, "documents"), model)
