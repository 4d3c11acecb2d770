"""Turn raw documents into a training mix, stage by stage.

Every stage takes (spark, docs, folder of tables) and returns the documents that
it keeps. ``run`` writes each stage's result to the shared work folder and reads
it back for the next, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeload.llm.common import stored
from lakeload.llm.decontamination import match_benchmark
from lakeload.llm.language import UNKNOWN, identify_languages, language_profiles
from lakeload.llm.mixing import mix_documents
from lakeload.llm.simhash import one_of_each
from lakeload.llm.toxicity import fit_toxicity, score_toxicity
from lakeload.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no known language: those without text or letters."""
    found = identify_languages(docs, language_profiles(docs))
    return found.where(found["lang_pred"] != UNKNOWN).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, as learnt from ``labels``."""
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, model).where("toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each(docs, shingle=4, radius=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of an item of ``benchmark``."""
    return match_benchmark(docs, read_table(spark, folder, "benchmark")).where("size(leaks) = 0").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words come near their target weights; adds ``copy``."""
    return mix_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
