"""Audit rows in the tables that the feeds' settings name."""

from __future__ import annotations

import uuid
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.operators.audit import AuditLog
from lakeload.operators.export import hadoop_path
from lakeload.operators.tables import BatchTable

#: Where rows go whose feed or settings aren't known.
UNASSIGNED = "unassigned"
ROUTE = ["audit_dataset", "audit_table"]


class AuditTables:
    """One table per destination, ``{path}/tables/{dataset}/{table}``, each with all audit fields and the feed."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path = spark, path.rstrip("/")
        rest = [f for f in schema.fields if f.name != "feed"]
        self.schema = T.StructType([T.StructField("feed", T.StringType()), *rest])
        self.unassigned = BatchTable(spark, f"{self.path}/{UNASSIGNED}", self.schema)

    def table(self, dataset: str, table: str) -> BatchTable:
        return BatchTable(self.spark, f"{self.path}/tables/{quote(dataset, safe='')}/{quote(table, safe='')}", self.schema)

    def names(self) -> list[tuple[str, str]]:
        """(dataset, table) of every destination that has rows."""
        p, fs = hadoop_path(self.spark, f"{self.path}/tables/*/*")
        paths = [s.getPath() for s in fs.globStatus(p) or []]
        return sorted((unquote(p.getParent().getName()), unquote(p.getName())) for p in paths)

    def read(self) -> DataFrame:
        """The rows of all destinations, with their names; one row per feed and file."""
        parts = [self.table(*n).read().select(F.lit(n[0]).alias(ROUTE[0]), F.lit(n[1]).alias(ROUTE[1]), "*") for n in self.names()]
        if not parts:
            return self.spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in ROUTE] + self.schema.fields))
        return latest_inserts(reduce(DataFrame.unionByName, parts), [*ROUTE, "feed", "filename"])

    def deliver(self, rows: DataFrame, feeds: DataFrame, settings: DataFrame) -> None:
        """Adds audit rows to their feeds' tables.

        ``feeds`` (feed, filename) tells which feed wrote a file. Rows of files
        without a feed, or of feeds without settings, go to ``unassigned``. A
        row that a table has already is not added again; a later insert for the
        same file takes its place for readers. All rows are written once, dealt
        out by destination, and each destination's part becomes a batch of its
        table.
        """
        routes = settings.select(F.trim("feed").alias("feed"), *ROUTE).collect()  # one row per feed
        places = sorted({(r[1], r[2]) for r in routes})
        to = self.spark.createDataFrame([(r["feed"], places.index((r[1], r[2]))) for r in routes], "feed string, place int").dropDuplicates(["feed"])
        owners = feeds.select(F.trim("feed").alias("feed"), "filename").distinct().join(F.broadcast(to), "feed")
        routed = rows.drop("feed").join(owners, "filename", "left")
        found = _unseen(latest_inserts(routed.where("place IS NOT NULL"), ["feed", "filename"]), self.read())
        staging = f"{self.path}/staging/{uuid.uuid4().hex}"
        found.select(*self.schema.fieldNames(), "place").write.partitionBy("place").parquet(staging)
        for i, place in enumerate(places):
            self.table(*place).adopt(f"{staging}/place={i}")
        apart = latest_inserts(routed.where("place IS NULL"), ["filename", "end_date", "load_date_time"])
        self.unassigned.append(_unseen(apart, self.unassigned.read()))


def latest_inserts(rows: DataFrame, key: list[str]) -> DataFrame:
    """One row per key: the latest ``end_date`` (nulls last), then the latest ``load_date_time``."""
    order = F.struct(F.col("end_date").isNotNull(), "end_date", F.col("load_date_time").isNotNull(), "load_date_time")
    return rows.groupBy(*(F.col(k).alias(f"of_{k}") for k in key)).agg(F.max_by(F.struct(*rows.columns), order).alias("r")).select("r.*")


def _unseen(rows: DataFrame, table: DataFrame) -> DataFrame:
    """The rows whose feed, file and times no row of ``table`` has."""
    insert = F.to_json(F.struct("feed", "filename", "end_date", "load_date_time")).alias("insert")
    return rows.withColumn("insert", insert).join(table.select(insert).distinct(), "insert", "left_anti").drop("insert")


class RoutedAuditLog(AuditLog):
    """An audit log that also puts each new row into its feed's own table."""

    def __init__(self, spark: SparkSession, path: str, settings: DataFrame):
        super().__init__(spark, path)
        self.settings, self.tables = settings, AuditTables(spark, f"{path}-by-feed", self.table.schema)

    def append(self, rows: DataFrame) -> int:
        added = super().append(rows)
        self.tables.deliver(rows, rows.select("feed", "filename"), self.settings)
        return added
