"""Finding credentials stored where they should not be.

Three kinds of finding, never showing the secret itself:

- ``stored_password``: a feed's settings hold a database password in clear;
- ``known_password``: one of those passwords stands in an exported line, in
  another setting or in an audit field, not as a part of a longer word;
- ``password_pattern``: text of the form ``password=...`` (also pwd, secret,
  token, api key) or ``//user:password@host`` in the same places.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.sources.tables import SETTINGS_TABLE, read_table

PATTERN = r"(?i)(password|passwd|pwd|secret|token|api[_-]?key)\s*[=:]\s*[^\s;,]+|://[^/\s:@]+:[^/\s@]+@"


def any_of(words: set[str]) -> str:
    """A pattern for any of the words. Equal beginnings are written once, so its time hardly grows with their number."""
    rests: dict[str, set[str]] = {}
    for word in filter(None, words):
        rests.setdefault(word[0], set()).add(word[1:])
    body = "|".join((c if c.isalnum() else f"\\{c}") + any_of(rest) for c, rest in sorted(rests.items()))
    if "" in words:
        return f"(?:{body})?" if body else ""
    return f"(?:{body})" if len(rests) > 1 else body


def _columns(df: DataFrame, location: str, skip: tuple[str, ...] = ()) -> DataFrame:
    """(location, field, text) of every text column but ``skip``."""
    names = [f.name for f in df.schema if isinstance(f.dataType, T.StringType) and f.name not in (location, *skip)]
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("text")) for c in names])
    return df.select(F.col(location).alias("location"), F.inline(fields)) if names else _entries(df, location, None)


def _entries(df: DataFrame, location: str, column: str | None) -> DataFrame:
    """(location, field, text) of every entry of a list of names and values; no rows without such a column."""
    if column not in df.columns:
        return df.sparkSession.createDataFrame([], "location string, field string, text string")
    return df.select(F.col(location).alias("location"), F.explode(column).alias("e")).select(
        "location", F.concat(F.lit(f"{column}."), F.col("e.name")).alias("field"), F.col("e.value").alias("text"))


def secret_scan(settings: DataFrame, lines: DataFrame, audit: DataFrame) -> DataFrame:
    """(source, location, field, kind, n_hits): where credentials are stored, and in how many texts there.

    Every text is searched for all passwords at once, in one pass. Only the
    different passwords of the settings are collected for this, at most one
    for each feed.
    """
    known = {r[0] for r in settings.where(F.length("db_password") > 0).select("db_password").distinct().collect()}
    anywhere = f"(?<![\\p{{L}}\\p{{N}}]){any_of(known)}(?![\\p{{L}}\\p{{N}}])"
    stored = settings.where(F.col("db_password").isNotNull()).select(
        F.lit("feed_settings").alias("source"), F.col("feed").alias("location"),
        F.lit("db_password").alias("field"), F.lit("stored_password").alias("kind"),
        F.lit(1).cast("bigint").alias("n_hits"))
    texts = {
        "feed_settings": _columns(settings, "feed", ("db_password",)),
        "feed_settings.metadata": _entries(settings, "feed", "metadata"),
        "lake_lines": lines.select(F.col("file_path").alias("location"), F.lit("line").alias("field"), F.col("value").alias("text")),
        "load_audit": _columns(audit, "filename").unionByName(_entries(audit, "filename", "extra")),
    }
    every = reduce(DataFrame.unionByName, [df.withColumn("source", F.lit(source)) for source, df in texts.items()])
    kinds = [F.when(F.col("text").rlike(PATTERN), F.lit("password_pattern"))]
    if known:
        kinds.append(F.when(F.col("text").rlike(anywhere), F.lit("known_password")))
    hits = every.select("source", "location", "field", F.explode(F.array_compact(F.array(*kinds))).alias("kind"))
    return stored.unionByName(hits.groupBy("source", "location", "field", "kind").agg(F.count("*").alias("n_hits")))


def secret_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return secret_scan(read_table(spark, tables_dir, SETTINGS_TABLE), read_table(spark, tables_dir, "lake_lines"),
                       read_table(spark, tables_dir, "load_audit"))
