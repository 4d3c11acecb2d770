"""Mix the documents of many sources to target weights by systematic sampling.

Every document of a source is expected ``target / source size`` times in the
mix. These expected copies are summed up along the source, one random offset
is added, and a document is emitted once for each whole number that its share
of the sum crosses. All of it is joins, windows and sums of Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.llm.common import stored
from lakeload.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Rows of one stretch of a source that a single task may have to put in order.
STRETCH_ROWS = 1_000_000


def row_mark() -> Column:
    """Tells rows apart; equal only where id, source and text are."""
    return F.xxhash64("doc_id", "source", "text")


def source_targets(sources: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Share all words among sources (source, weight, source_size) by weight: adds ``target``.

    No target exceeds ``max_repeats`` times its source; the excess goes to the
    others by weight. In order of size per weight, the full sources come
    first, and what they leave is shared by the rest at one rate. This sorts
    one row per source, never documents.
    """
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rated = (
        sources.withColumn("cap", (F.col("source_size") * max_repeats).cast("double"))
        .withColumn("words", F.sum("source_size").over(everything))
        .withColumn("left", F.col("words") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("share", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn("rate", F.col("left") / F.col("share"))
        # the first source that isn't full has the largest share still open
        .withColumn("level", F.max(F.when(F.col("rate") * F.col("weight") <= F.col("cap"), F.struct("share", "rate"))).over(everything))
    )
    target = F.least(F.col("cap"), F.coalesce(F.col("level.rate"), F.lit(0.0)) * F.col("weight"))
    return rated.select("source", "source_size", target.alias("target"))


def source_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, by code point and null last, the ``weights`` in turn: adds ``weight``."""
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))


def copies_by_source(docs: DataFrame, seed: int = 7, max_repeats: int = 3) -> DataFrame:
    """How often each document enters the mix.

    ``docs`` has doc_id, text and source; any other column is ignored. Returns
    doc_id, source, size (words; 0 for a null text), source_size, target and
    copies, one row for each input row. Documents without words may be copied
    but add nothing. The same rows and ``seed`` give the same mix.

    A source is walked from its shortest to its longest document, so that every
    stretch of it carries its share of words. Its longest documents, which hold
    half of its words, are drawn first: one of them can move the total, so the
    rate of the others makes up for what they took too much or too little. To order a source of any size,
    its rows are dealt to stretches by size class and salt; counts per stretch
    give each one its starting rank, and only ranks inside a stretch need sorting.
    """
    sized = stored(
        docs.select(
            "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            row_mark().alias("mark"),
        ), "mix-sizes")
    salts = 8 + sized.count() // STRETCH_ROWS
    dealt = sized.withColumn("stretch", F.floor(F.log2(F.col("size") + 1) * 8) * salts + F.pmod("mark", F.lit(salts)))
    stretches = dealt.groupBy("source", "stretch").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    sources = source_weights(stretches.groupBy("source").agg(F.sum("words").alias("source_size")))
    targets = source_targets(sources, max_repeats).withColumn(
        "offset", F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / (1 << 30))
    longer = Window.partitionBy("of").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = Window.partitionBy("of", "long").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    plan = stored(
        stretches.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
            F.col("s.source").alias("of"), F.col("s.stretch").alias("at"), "n", "words", "source_size", "target", "offset")
        .withColumn("long", F.coalesce(F.sum("words").over(longer), F.lit(0)) * 2 < F.col("source_size"))
        .withColumn("start", F.coalesce(F.sum("n").over(ahead), F.lit(0)))
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)), "mix-plan")
    first = _drawn(dealt, plan.where("long"))
    taken = first.groupBy(F.col("source").alias("taker")).agg(F.sum(F.col("copies") * F.col("size")).alias("taken"))
    others = plan.where("NOT long").withColumn("left", F.sum("words").over(Window.partitionBy("of"))).join(
        taken, F.col("of").eqNullSafe(F.col("taker")), "left")
    missing = (F.col("target") - F.coalesce("taken", F.lit(0))) / F.col("left")
    fitted = F.when(F.col("left") > 0, F.greatest(F.lit(0.0), F.least(F.lit(float(max_repeats)), missing))).otherwise(F.col("rate"))
    return first.unionByName(_drawn(dealt, others.withColumn("rate", fitted)))


def _drawn(dealt: DataFrame, plan: DataFrame) -> DataFrame:
    """The copies of the rows in the plan's stretches: one for each whole number that the sum of the rates crosses."""
    inside = Window.partitionBy("source", "stretch").orderBy("size", "mark", "doc_id")
    ranked = dealt.withColumn("rank", F.row_number().over(inside)).join(
        plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("stretch") == F.col("at")))
    upto = F.floor((F.col("start") + F.col("rank")) * F.col("rate") + F.col("offset"))
    before = F.floor((F.col("start") + F.col("rank") - 1) * F.col("rate") + F.col("offset"))
    return ranked.select("doc_id", "source", "size", "source_size", "target", (upto - before).alias("copies"), "mark")


def mix_documents(docs: DataFrame, seed: int = 7, max_repeats: int = 3) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it was drawn, with its number as ``copy`` (from 1).

    Keeps all columns of ``docs``. Rows that repeat exactly share the copies
    drawn for them as evenly as possible. Counting repeats and joining the
    copies use the same single key, so that texts are shuffled once.
    """
    drawn = copies_by_source(docs, seed, max_repeats).groupBy("mark").agg(
        F.sum("copies").alias("drawn"), F.count("*").alias("rows"))
    nth = F.row_number().over(Window.partitionBy("mix_mark").orderBy("doc_id"))
    marked = docs.withColumn("mix_mark", row_mark()).withColumn("mix_nth", nth)
    share = F.expr("mix_nth * drawn div rows - (mix_nth - 1) * drawn div rows")
    return (
        marked.alias("d").join(drawn.where("drawn > 0").alias("p"), F.col("mix_mark") == F.col("mark"))
        .withColumn("mix_copies", share).where("mix_copies > 0")
        .select("d.*", F.explode(F.sequence(F.lit(1), F.col("mix_copies").cast("int"))).alias("copy"))
        .drop("mix_mark", "mix_nth")
    )


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every row of ``documents``, with its source's size and target."""
    plan = copies_by_source(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
