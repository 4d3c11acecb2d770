"""Table catalogs: from a feed's table name to the DataFrame of its source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def resolve_column(df: DataFrame, name: str) -> str:
    """The column of ``df`` whose name equals ``name`` ignoring case."""
    for c in df.columns:
        if c.lower() == name.strip().lower():
            return c
    raise KeyError(f"no column {name!r} in {df.columns}")


class SourceCatalog:
    """Source rows of every feed table.

    ``tables`` maps upper-case table names to their own DataFrames. Every
    other table is read from ``shared``, a table of many same-shaped interface
    tables told apart by ``shared_column`` (compared ignoring case). The
    spellings that occur are looked up once, so that a feed's filter compares
    the column itself and reaches the scan. At scale the shared table should be
    stored partitioned by that column; the filter then prunes whole folders.
    """

    def __init__(self, tables: dict[str, DataFrame], shared: DataFrame | None = None,
                 shared_column: str = "source_table"):
        self.tables = {k.upper(): v for k, v in tables.items()}
        self.shared = shared
        self.shared_column = shared_column

        self._sources = {k: (v, None) for k, v in self.tables.items()}
        self._shared = (shared, shared_column)
        self._spellings: dict[str, list[str]] | None = None

    def source_of(self, table_name: str):
        """(DataFrame holding the table, column naming the table or None when it is its own)."""
        name = table_name.strip().upper()
        if name in self._sources:
            return self._sources[name]
        if self.shared is None:
            raise KeyError(f"no source table {table_name!r}")
        return self._shared

    def refresh(self) -> None:
        """Forgets the spellings, for tables that have appeared since."""
        self._spellings = None

    def only(self, table_names: list[str]) -> DataFrame:
        """The shared source's rows of the given tables."""
        if self._spellings is None:
            self._spellings = {}
            for (name,) in self.shared.select(self.shared_column).distinct().collect():  # one row per table
                self._spellings.setdefault((name or "").upper(), []).append(name)
        names = sorted({s for t in table_names for s in self._spellings.get(t.strip().upper(), [])})
        column = F.col(self.shared_column)
        return self.shared.where(column.isin(*names) if names else F.lit(False))

    def rows(self, table_name: str) -> DataFrame:
        base, col = self.source_of(table_name)
        return base if col is None else self.only([table_name])


# The project's own tables: settings, the shared interface table and the
# dedicated source tables that feeds name directly.
SETTINGS_TABLE = "feed_settings"
MESSAGES_TABLE = "plant_messages"
DEDICATED_SOURCES = {"GRADE_MASTER": "grade_master", "DISPATCH_NOTES": "dispatch_notes"}


def plant_catalog(spark: SparkSession, folder: str) -> SourceCatalog:
    """Catalog over a folder holding the interface table and the dedicated sources."""
    tables = {k: read_table(spark, folder, v) for k, v in DEDICATED_SOURCES.items()}
    return SourceCatalog(tables, read_table(spark, folder, MESSAGES_TABLE))
