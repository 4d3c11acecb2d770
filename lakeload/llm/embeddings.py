"""Near-duplicate embeddings: small-world graphs per shard, verified cosines, components.

Distinct vectors are dealt to shards by hash, and each shard gets a graph. Every
vector is searched in every shard. A search is audited against brute force on
some of its queries, and its beam is widened until it finds nearly all that they
should. A vector with more neighbours than the beam holds is compared with the
whole shard. The verified links are united to components; inside each of them
the links of every vector are then counted exactly, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.common import stored
from lakeload.llm.components import connected_components
from lakeload.llm.small_world import SmallWorld
from lakeload.sources.tables import read_table

#: Vectors of a shard and of a query block, at most about. Each meets all of the other kind, so larger ones move less data.
SHARD_ROWS, QUERY_ROWS = 50_000, 50_000
LEAST_SHARDS, LEAST_PARTS = 4, 6
#: Queries searched at once, times the beam, at most.
SEARCHED = 1 << 20
AUDITED, AUDIT_RECALL = 200, 0.98
BLOCK_ROWS = 4096


def unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column of equally long vectors as rows of length one, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    # scaling by the largest part first keeps the squares of huge and tiny values in range
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def batches(count: int, beam: int) -> Iterator[slice]:
    """Cuts ``count`` queries into batches that take bounded memory, however wide the beam is."""
    step = max(1, min(1024, SEARCHED // beam))
    for start in range(0, count, step):
        yield slice(start, start + step)


def audited_beam(graph: SmallWorld, queries: np.ndarray, least: float, beam: int = 16) -> int:
    """A beam with which a search finds what brute force finds for evenly chosen queries.

    Queries whose whole beam is over ``least`` have more neighbours than it
    holds; they don't count here, as the caller compares them with all vectors.
    The last beam is as wide as the shard.
    """
    chosen = queries[np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(int))]
    true = np.count_nonzero(chosen @ graph.vectors.T >= least, axis=1)
    while True:
        beam = min(beam, len(graph.vectors))
        wanted = got = 0
        for batch in batches(len(chosen), beam):
            found = graph.search(chosen[batch], beam)[1]
            open_ended = found[:, -1] >= least
            wanted += true[batch][~open_ended].sum()
            got += np.count_nonzero(found[~open_ended] >= least)
        if got >= AUDIT_RECALL * wanted or beam == len(graph.vectors):
            return beam
        beam *= 2


def neighbours(graph: SmallWorld, exact: np.ndarray, asked: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each query's number and the places of the vectors in ``exact`` with a cosine of ``least`` or more, if any."""
    queries = asked.astype(np.float32)
    beam = audited_beam(graph, queries, least)
    for batch in batches(len(queries), beam):
        found, sims = graph.search(queries[batch], beam)
        near = sims >= least - 1e-5  # single precision; decided in double below
        full = near[:, -1]
        for i in np.flatnonzero(near[:, 0] & ~full):
            places = found[i, near[i]]
            yield batch.start + i, places[exact[places] @ asked[batch.start + i] >= least]
        rest = batch.start + np.flatnonzero(full)
        for part in np.split(rest, range(256, len(rest), 256)):
            for i, row in zip(part, asked[part] @ exact.T >= least, strict=True):
                yield i, np.flatnonzero(row)


def spanning_links(hits: Iterator[tuple[int, np.ndarray]], own: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between ``own`` and ``ids`` that connect all that ``hits`` connect, at most about one for each of both."""
    group = np.arange(len(ids))
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i, places in hits:
        places = places[np.argsort(ids[places] != own[i], kind="stable")]  # the vector itself stands for its group
        groups, first = np.unique(group[places], return_index=True)
        if len(groups) > 1:
            merged = np.zeros(len(ids), bool)
            merged[groups] = True
            group[merged[group]] = groups[0]
        others = ids[places[first]]
        others = others[others != own[i]]
        a.append(np.full(len(others), own[i]))
        b.append(others)
    return np.concatenate(a), np.concatenate(b)


def near_vector_links(vectors: DataFrame, least: float) -> DataFrame:
    """Links (a, b) between distinct vectors (id, embedding) of one length with a cosine of ``least`` or more.

    Not all pairs, but enough to connect whatever they connect.
    """
    count = vectors.count()
    shards, parts = max(LEAST_SHARDS, -(-count // SHARD_ROWS)), max(LEAST_PARTS, -(-count // QUERY_ROWS))
    placed = vectors.withColumn("dim", F.size("embedding")).withColumn("mark", F.xxhash64("id"))
    # both sides of a cogroup must have keys of one type: their hashes differ otherwise
    shard = F.pmod("mark", F.lit(shards)).cast("int").alias("shard")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        graph = SmallWorld(unit(rows["embedding"]).astype(np.float32))
        links, ends = graph.packed_links()
        top = np.zeros(len(rows), bool)
        top[graph.top] = True
        return rows.append_column("place", pa.array(np.arange(len(rows), dtype=np.int32))).append_column(
            "links", pa.ListArray.from_arrays(pa.array(ends), pa.array(links))).append_column("top", pa.array(top))

    # one row per vector: a whole graph in a row would be copied and held as one piece by every step between
    kind = vectors.schema["embedding"].dataType.simpleString()
    graphs = stored(placed.select("dim", shard, "id", "embedding").groupBy("dim", "shard").applyInArrow(
        build, f"dim int, shard int, id bigint, embedding {kind}, place int, links array<int>, top boolean"), "graphs")

    def search(queries: pa.Table, index: pa.Table) -> pa.Table:
        if not len(queries) or not len(index):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        index = index.sort_by("place")
        ids, exact, links = index["id"].to_numpy(), unit(index["embedding"]), index["links"].combine_chunks()
        graph = SmallWorld.from_packed_links(
            exact.astype(np.float32), links.flatten().to_numpy(), links.value_lengths().to_numpy(), np.flatnonzero(index["top"].to_numpy()))
        own, asked = queries["id"].to_numpy(), unit(queries["embedding"])
        a, b = spanning_links(neighbours(graph, exact, asked, least), own, ids)
        return pa.table({"a": a, "b": b})

    asked = placed.select("dim", F.pmod(F.shiftright("mark", 20), F.lit(parts)).cast("int").alias("part"), "id", "embedding").withColumn("shard", each(shards))
    return asked.groupBy("dim", "shard", "part").cogroup(
        graphs.withColumn("part", each(parts)).groupBy("dim", "shard", "part")).applyInArrow(search, "a bigint, b bigint")


def links_inside(members: DataFrame, least: float) -> DataFrame:
    """For vectors (id, copies, embedding, component), how many others of the component each one links to, copies counted.

    A component is cut into blocks, and a task compares one block with another,
    so that memory is bounded and a large component spreads over many tasks.
    Small components share tasks.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")).withColumnRenamed("component", "of")
    bundles = max(1, members.count() // BLOCK_ROWS)
    dealt = members.join(sizes, F.col("component") == F.col("of")).withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1))).withColumn(
        "bundle", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(bundles))).otherwise(-1 - F.col("component")))
    columns = ["id", "copies", "embedding", "component"]
    left = dealt.select("bundle", F.col("own").alias("i"), F.col("other").alias("j"), *columns)
    right = dealt.select(F.col("bundle").alias("bundle_"), F.col("other").alias("i_"), F.col("own").alias("j_"), *(F.col(c).alias(f"{c}_") for c in columns))

    def count(own: pa.Table, others: pa.Table) -> pa.Table:
        ids, links = [], []
        own, others = own.sort_by("component"), others.sort_by("component_")
        a, b = own["component"].to_numpy(), others["component_"].to_numpy()
        for c in np.unique(a):
            mine = own.slice(lo := int(np.searchsorted(a, c)), int(np.searchsorted(a, c, "right")) - lo)
            theirs = others.slice(lo := int(np.searchsorted(b, c)), int(np.searchsorted(b, c, "right")) - lo)
            if len(theirs):
                against, names, copies = unit(theirs["embedding_"]), theirs["id_"].to_numpy(), theirs["copies_"].to_numpy()
                for start in range(0, len(mine), 512):
                    some = mine.slice(start, 512)
                    near = unit(some["embedding"]) @ against.T >= least
                    near &= some["id"].to_numpy()[:, None] != names
                    ids.append(some["id"].to_numpy())
                    links.append(near @ copies)
        empty = [np.zeros(0, np.int64)]
        return pa.table({"id": np.concatenate(ids or empty), "links": np.concatenate(links or empty)})

    return left.groupBy("bundle", "i", "j").cogroup(right.groupBy("bundle_", "i_", "j_")).applyInArrow(
        count, "id bigint, links bigint").groupBy("id").agg(F.sum("links").alias("links"))


def near_duplicate_vectors(table: DataFrame, least: float = 0.9) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of ``table`` (vec_id, embedding).

    Vectors link at a cosine of ``least`` or more. One that is null, empty or
    zero, or holds null or non-finite parts, links with nothing, nor do vectors
    of different length or rows without a vec_id. Equal vectors are searched once
    and count as links of one another. Other columns are not read.
    """
    sound = (F.size("embedding") > 0) & F.col("vec_id").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = stored(table.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.when(sound, F.col("embedding")).alias("embedding")), "vectors")
    vectors = stored(rows.where("embedding IS NOT NULL").groupBy("embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    groups = stored(connected_components(near_vector_links(vectors.select("id", "embedding"), least)), "vector-groups")
    members = stored(vectors.join(groups, F.col("id") == F.col("node")).select("id", "copies", "embedding", "component"), "vector-members")
    counted = members.select("id", "component").join(links_inside(members, least).withColumnRenamed("id", "counted"), F.col("id") == F.col("counted"), "left")
    facts = vectors.select("embedding", F.col("id").alias("own"), "copies").join(counted, F.col("own") == F.col("id"), "left").select(
        F.col("embedding").alias("of"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "own").alias("component"))
    found = rows.join(facts, F.col("embedding") == F.col("of"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every row of ``embeddings``."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
