"""Approximate nearest neighbours by cosine, with cross-polytope hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from batchlens.llm.tables import written
from batchlens.session import scratch_path

ROTATIONS = 3  # sign flips and Hadamard transforms that together act like a random rotation
PAIRS = 1 << 20  # candidate pairs held at a time
SCORED = 1 << 16  # of those, pairs whose components are multiplied at a time
PROBED_AXES = 32  # nearest axes of either rotation that a query's probes are combined from
FIRST_PROBES = 16  # buckets probed in each table to learn how near a query's neighbours lie
MOST_PROBES = 512  # a query that needs more is compared with every row
COSINES = np.linspace(0, 1, 41)  # at which the probes needed are measured


class CrossPolytopeHash:
    """``tables`` independent hashes of two rotations each; a bucket is their pair of nearest signed axes."""

    def __init__(self, dimensions: int, tables: int, seed: int = 7):
        self.dimensions = dimensions
        self.width = 1 << max(0, dimensions - 1).bit_length()
        self.tables = tables
        self.buckets = (2 * self.width) ** 2
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], (2 * tables, ROTATIONS, self.width))

    def along_axes(self, vectors: np.ndarray, rotation: int) -> np.ndarray:
        """Lengths of ``vectors`` along every signed axis after one of the pseudo-rotations."""
        turned = np.zeros((self.width, len(vectors)))  # one column a vector, so each step runs along memory
        turned[: vectors.shape[1]] = vectors.T
        for signs in self.signs[rotation]:
            turned *= signs[:, None]
            half = 1
            while half < self.width:  # fast Walsh-Hadamard transform
                pairs = turned.reshape(-1, 2, half, len(vectors))
                difference = pairs[:, 0] - pairs[:, 1]
                pairs[:, 0] += pairs[:, 1]
                pairs[:, 1] = difference
                half *= 2
            turned /= np.sqrt(self.width)
        return np.concatenate([turned, -turned]).T

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table: (vector, table)."""
        found = np.empty((len(vectors), self.tables), np.int64)
        for start in range(0, len(vectors), 512):
            part = vectors[start : start + 512]
            axes = np.stack([self.along_axes(part, r).argmax(axis=1) for r in range(2 * self.tables)], axis=1)
            found[start : start + 512] = axes[:, 0::2] * 2 * self.width + axes[:, 1::2]
        return found

    def probe(self, vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
        """The ``probes`` buckets of a table that near vectors most likely fall in, likeliest first: (vector, probe)."""
        axes, losses = [], []
        for rotation in (2 * table, 2 * table + 1):
            along = self.along_axes(vectors, rotation)
            nearest = np.argsort(-along, axis=1, kind="stable")[:, :PROBED_AXES]
            along = np.take_along_axis(along, nearest, axis=1)
            axes.append(nearest)
            losses.append((along[:, :1] - along) ** 2)
        loss = (losses[0][:, :, None] + losses[1][:, None, :]).reshape(len(vectors), -1)
        bucket = (axes[0][:, :, None] * 2 * self.width + axes[1][:, None, :]).reshape(len(vectors), -1)
        return np.take_along_axis(bucket, np.argsort(loss, axis=1, kind="stable")[:, :probes], axis=1)

    def probes_by_cosine(self, recall: float = 0.95, pairs: int = 400) -> np.ndarray:
        """For each of ``COSINES``, the probes that meet this share of the vectors that near to a query.

        Under random rotations the chance depends on the cosine alone, not on the indexed
        vectors, so it is measured on random pairs. Infinite beyond ``MOST_PROBES``.
        """
        one, other = np.random.default_rng(0).normal(size=(2, pairs, self.dimensions))
        one /= np.sqrt((one * one).sum(axis=1, keepdims=True))
        other -= (one * other).sum(axis=1, keepdims=True) * one
        other /= np.maximum(np.sqrt((other * other).sum(axis=1, keepdims=True)), 1e-9)
        needed = np.full((len(COSINES), pairs), np.inf)
        for table in range(self.tables):
            probed = self.probe(one, table, PROBED_AXES**2)
            along = [(self.along_axes(one, r), self.along_axes(other, r)) for r in (2 * table, 2 * table + 1)]
            for level, cosine in enumerate(COSINES):
                first, second = ((cosine * a + np.sqrt(1 - cosine**2) * b).argmax(axis=1) for a, b in along)
                met = probed == (first * 2 * self.width + second)[:, None]
                needed[level] = np.minimum(needed[level], np.where(met.any(axis=1), met.argmax(axis=1) + 1, np.inf))
        needed = np.quantile(needed, recall, axis=1, method="higher")
        return np.where(needed > MOST_PROBES, np.inf, needed)


class ProbeTable:
    """Queries by the buckets they probe in each hash table; ``probes`` is one number or one per query."""

    def __init__(self, hashing: CrossPolytopeHash, queries: np.ndarray, probes: int | np.ndarray):
        self.starts, self.queries = [], []
        probes = np.broadcast_to(probes, len(queries))
        for table in range(hashing.tables):
            parts = [hashing.probe(queries[i : i + 256], table, probes.max()) for i in range(0, len(queries), 256)]
            buckets = np.concatenate(parts)
            query, probe = np.nonzero(np.arange(buckets.shape[1]) < probes[:, None])
            buckets = buckets[query, probe]
            order = np.argsort(buckets, kind="stable")
            self.starts.append(np.searchsorted(buckets[order], np.arange(hashing.buckets + 1)))
            self.queries.append(query[order].astype(np.int32))

    def counts(self, buckets: np.ndarray) -> np.ndarray:
        """How many entries each row with these ``buckets`` (row, table) meets."""
        return sum(starts[b + 1] - starts[b] for starts, b in zip(self.starts, buckets.T))

    def pairs(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (query, row) pairs that share a bucket in any table, by query."""
        met = []
        for starts, queries, b in zip(self.starts, self.queries, buckets.T):
            sizes = starts[b + 1] - starts[b]
            row = np.repeat(np.arange(len(b)), sizes)
            place = np.arange(len(row)) + np.repeat(starts[b] - np.cumsum(sizes) + sizes, sizes)
            met.append(queries[place].astype(np.int64) * len(b) + row)
        return np.divmod(np.unique(np.concatenate(met)), len(buckets))


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)


def _usable(vector: Column, dimensions: int) -> Column:
    """Of the right length, all components finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) == dimensions) & finite & F.exists(vector, lambda x: x != 0)


def index_vectors(
    vectors: DataFrame, id_column: str, vector_column: str, tables: int
) -> tuple[DataFrame, CrossPolytopeHash | None]:
    """A written table with every usable vector (``id``, ``vector``) and its bucket in each hash table."""
    given = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    given = given.where(F.col("id").isNotNull())
    # Vectors of another length than most cannot be compared and take no part.
    dimensions = given.where(F.size("vector") > 0).agg(F.mode(F.size("vector"), True)).first()[0]
    if dimensions is None:
        return given.where(F.lit(False)), None
    hashing = CrossPolytopeHash(dimensions, tables)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes = hashing.assign(_matrix(batch.column(1), dimensions)).astype("<u4")
                packed = pa.array([row.tobytes() for row in codes], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns, packed], names=["id", "vector", "buckets"])

    usable = given.where(_usable(F.col("vector"), dimensions))
    schema = f"id {dict(given.dtypes)['id']}, vector array<double>, buckets binary"
    return written(usable.mapInArrow(assign, schema), "vector-index"), hashing


def _search(
    index: DataFrame, queries: pa.Table, hashing: CrossPolytopeHash, probes: int | np.ndarray | None, k: int
) -> DataFrame:
    """The ``k`` best candidates of each query within each task: (``query_id``, ``id``, ``score``).

    Without ``probes``, every row is a candidate.
    """
    dimensions = len(queries["vector"][0])
    wanted = _matrix(queries["vector"].combine_chunks(), dimensions)
    table = None if probes is None else ProbeTable(hashing, wanted, probes)
    shared = index.sparkSession.sparkContext.broadcast((wanted, queries["id"].to_numpy(), table))

    def best(ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Positions of the k highest scores, ties to smaller ids."""
        if len(scores) > k:
            enough = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
            return enough[np.lexsort((ids[enough], -scores[enough]))][:k]
        return np.lexsort((ids, -scores))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, query_ids, table = shared.value
        lengths = np.sqrt((wanted * wanted).sum(axis=1))
        found = [(np.empty(0, np.int64), np.empty(0))] * len(wanted)
        for batch in batches:
            ids, rows = batch.column(0).to_numpy(), _matrix(batch.column(1), dimensions)
            norms = np.sqrt((rows * rows).sum(axis=1))
            buckets = np.frombuffer(b"".join(batch.column(2).to_pylist()), "<u4").reshape(len(ids), -1).astype(np.int64)
            sizes = table.counts(buckets) if table else np.full(len(ids), len(wanted))
            share = np.cumsum(sizes) // PAIRS
            for part in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(share)) + 1):
                if table:
                    query, row = table.pairs(buckets[part])
                else:
                    query, row = np.divmod(np.arange(len(wanted) * len(part)), max(1, len(part)))
                row = part[row]
                other = ids[row] != query_ids[query]
                query, row = query[other], row[other]
                scores = np.empty(len(row))
                for at in range(0, len(row), SCORED):
                    q, r = query[at : at + SCORED], row[at : at + SCORED]
                    # Summed row by row, so that equal vectors get equal scores.
                    scores[at : at + SCORED] = (rows[r] * wanted[q]).sum(axis=1) / (norms[r] * lengths[q])
                ends = np.searchsorted(query, np.arange(len(wanted) + 1))
                for q in np.flatnonzero(np.diff(ends)):
                    near, score = ids[row[ends[q] : ends[q + 1]]], scores[ends[q] : ends[q + 1]]
                    top = best(near, score)
                    merged = np.concatenate([found[q][0], near[top]]), np.concatenate([found[q][1], score[top]])
                    top = best(*merged)
                    found[q] = merged[0][top], merged[1][top]
        owner = np.repeat(query_ids, [len(i) for i, _ in found])
        ids, scores = (np.concatenate(x) for x in zip(*found))
        yield pa.RecordBatch.from_arrays(
            [pa.array(owner, pa.int64()), pa.array(ids, pa.int64()), pa.array(scores)], names=["query_id", "id", "score"]
        )

    slim = index.select(F.col("id").cast("long"), "vector", "buckets")
    return slim.mapInArrow(search, "query_id long, id long, score double")


def probes_for(cosines: np.ndarray, by_cosine: np.ndarray) -> np.ndarray:
    """Buckets to probe in each table for vectors that near; infinite where every row must be compared."""
    level = np.searchsorted(COSINES, cosines, side="right") - 1
    return np.where(level < 0, np.inf, by_cosine[level])


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    k: int = 5,
    tables: int = 20,
    probes: int | None = None,
    queries_at_a_time: int = 2048,
) -> DataFrame:
    """The ``k`` nearest other rows found for each query row: ``query_id``, ``rank``, ``id``, ``score``.

    Candidates share one of the ``probes`` best buckets of a query in any of ``tables``
    tables; they are ranked by exact cosine in double precision, ties to smaller ids. By
    default each query gets the probes that its own neighbours need: a few probes find
    ``k`` rows, and the cosine of the last tells how many more would meet any nearer ones
    (``probes_by_cosine``). A query whose neighbours lie too far away for that, or with
    fewer than ``k`` candidates, is compared with all rows. NULL or zero vectors,
    ones with a NULL or non-finite component or an unusual length, and rows without an id
    take no part. Ids are integers. Vectors never leave their partition: blocks of at most
    about ``queries_at_a_time`` queries are broadcast to them, and each task returns its
    ``k`` best, so neither hot buckets nor copies of one vector gather anywhere.
    """
    spark = vectors.sparkSession
    result = "query_id long, id long, score double"
    marked = vectors.where(is_query).select(F.col(id_column).alias("id")).distinct()
    index, hashing = index_vectors(vectors, id_column, vector_column, tables)
    path = scratch_path(spark, "neighbours")
    spark.createDataFrame([], result).write.parquet(path)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    if hashing:
        queries = index.join(marked, "id", "left_semi").select(F.col("id").cast("long"), "vector").distinct()
        blocks = -(-queries.count() // queries_at_a_time)
        by_cosine = np.full(len(COSINES), probes) if probes else hashing.probes_by_cosine()
        start = probes or FIRST_PROBES
        for block in range(blocks):
            chosen = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
            if not chosen.num_rows:
                continue
            first = written(_search(index, chosen, hashing, start, k), "neighbour-block")
            last = first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k).toArrow()
            cosine_of = dict(zip(last["query_id"].to_pylist(), last["score"].to_pylist()))
            cosines = np.array([cosine_of.get(i, -np.inf) for i in chosen["id"].to_pylist()])
            needed = probes_for(cosines, by_cosine)
            settled, everywhere = chosen.filter(pa.array(needed <= start)), chosen.filter(pa.array(np.isinf(needed)))
            more = (needed > start) & np.isfinite(needed)
            ids = spark.createDataFrame(settled.select(["id"]).rename_columns(["query_id"]))
            first.join(F.broadcast(ids), "query_id", "left_semi").write.mode("append").parquet(path)
            if more.any():
                nearer = _search(index, chosen.filter(pa.array(more)), hashing, needed[more].astype(int), k)
                nearer.write.mode("append").parquet(path)
            if everywhere.num_rows:
                _search(index, everywhere, hashing, None, k).write.mode("append").parquet(path)
    found = spark.read.schema(result).parquet(path).withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")
