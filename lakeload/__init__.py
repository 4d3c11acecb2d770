"""Snapshot and incremental table ingestion into a data lake, on Spark.

A *feed* is one configured source table. Each run of a feed extracts rows
(the whole table, the rows beyond a saved row offset, the rows above a saved
key, or the rows of a date window), writes them as text lines to a dated,
numbered path, writes a schema sidecar, appends an audit row and advances the
feed's saved state. Reports over the state, the audit log and the lake tell
which feeds are behind and whether the lake is sound.

Subpackages:

- ``functions``: column expressions (line rendering, path parsing, zones).
- ``sources``: table catalogs, JDBC scans, lake read-back.
- ``operators``: extraction, export, audit, state and the feed loader.
- ``plans``: reports over settings, audit, lake files and source quality.
- ``streaming``: Structured Streaming ingestion and running counts.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
