"""Hard negatives for contrastive training, found exactly with a multiway hyperplane tree.

A node of the tree has a few split points and gives every vector to the nearest one. For each
split point and each sibling subtree it keeps the smallest and largest distance between them.
A search for scores within a window is a search for vectors in an annulus around the anchor:
from the anchor's distance to a split point follows how far from that point such vectors can
lie, and siblings whose stored range does not meet this are left out. What remains is compared
vector by vector, so nothing is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from batchlens.llm.tables import written
from batchlens.session import scratch_path

SCALE = 256  # components are multiplied by this and rounded down, so that scores are whole numbers
MOST_COMPONENT = 1 << 14  # of the scaled components: keeps scores exact in doubles for up to 2 ** 15 dimensions
SPLIT_POINTS = 8
LEAF_SAMPLE = 24
CELLS = 1 << 19  # scores held at a time
ROWS_AT_A_TIME = 1024
SLACK = 1e-6  # relative rounding error allowed for in distances


@dataclass
class HyperplaneTree:
    """Split points of every node, what lies below each (a node, or a leaf as -1 - leaf) and the ranges.

    Vectors are lifted onto a sphere of radius ``reach`` by one more component, which turns a
    score (an inner product) into a distance. ``ranges[node][i, j]`` are the least and largest
    distance from split point i to the vectors below j.
    """

    reach: float
    points: list[np.ndarray] = field(default_factory=list)
    below: list[list[int]] = field(default_factory=list)
    ranges: list[np.ndarray] = field(default_factory=list)
    leaves: int = 0

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        height = np.sqrt(np.maximum(self.reach**2 - (vectors * vectors).sum(axis=1), 0))
        return np.column_stack([vectors, height])

    def grow(self, sample: np.ndarray, rng: np.random.Generator) -> int:
        """Build the subtree over a lifted sample and return its number."""
        chosen = _far_apart(sample, rng) if len(sample) > LEAF_SAMPLE else sample[:0]
        if len(chosen) < 2:
            self.leaves += 1
            return -self.leaves
        node = len(self.points)
        self.points.append(chosen)
        self.below.append([])
        self.ranges.append(np.tile([np.inf, -np.inf], (len(chosen), len(chosen), 1)))
        nearest = _distances(sample, chosen).argmin(axis=1)
        self.below[node] = [self.grow(sample[nearest == j], rng) for j in range(len(chosen))]
        return node

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector; widens the ranges on the way to it."""
        leaf = np.zeros(len(vectors), np.int64)
        lifted = self.lifted(vectors)
        waiting = [(0, np.arange(len(vectors)))] if self.points else []
        while waiting:
            node, at = waiting.pop()
            distances = _distances(lifted[at], self.points[node])
            nearest = distances.argmin(axis=1)
            for j in np.unique(nearest):
                mine = nearest == j
                ranges = self.ranges[node][:, j]
                ranges[:, 0] = np.minimum(ranges[:, 0], distances[mine].min(axis=0))
                ranges[:, 1] = np.maximum(ranges[:, 1], distances[mine].max(axis=0))
                if (child := self.below[node][j]) < 0:
                    leaf[at[mine]] = -1 - child
                else:
                    waiting.append((child, at[mine]))
        return leaf

    def paths(self) -> dict[int, list[tuple[int, int]]]:
        """The (node, split point) steps that lead to each leaf."""
        found, waiting = {}, [(0, [])] if self.points else []
        while waiting:
            node, path = waiting.pop()
            for j, child in enumerate(self.below[node]):
                if child < 0:
                    found[-1 - child] = [*path, (node, j)]
                else:
                    waiting.append((child, [*path, (node, j)]))
        return found


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def _far_apart(sample: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Up to SPLIT_POINTS different members, each as far as possible from those before it."""
    pool = sample[rng.permutation(len(sample))[: 32 * SPLIT_POINTS]]
    chosen = [0]
    gap = _distances(pool, pool[:1])[:, 0]
    while len(chosen) < SPLIT_POINTS and gap.max() > 1e-3 * (1 + np.abs(pool).max()):
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, _distances(pool, pool[chosen[-1:]])[:, 0])
    return pool[chosen]


@dataclass(frozen=True)
class Search:
    """A block of anchors and the windows of scores wanted for each: ``low`` to ``high``, both included.

    Each window gets its ``k`` best vectors, of the anchor's own label or of all others.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray  # (anchor, window)
    high: np.ndarray
    same_label: bool
    k: int


class _Reachable:
    """Which anchors of a search can find something in a leaf."""

    def __init__(self, tree: HyperplaneTree, search: Search):
        self.tree, self.paths = tree, tree.paths()
        self.anchors = np.column_stack([search.vectors, np.zeros(len(search.vectors))])
        squares = (search.vectors**2).sum(axis=1) + tree.reach**2
        low, high = search.low.min(axis=1), search.high.max(axis=1)
        self.empty = (search.low > search.high).all(axis=1)
        self.slack = SLACK * np.sqrt(squares)
        self.inner = np.sqrt(np.maximum(squares - 2 * high, 0)) - self.slack
        self.outer = np.sqrt(np.maximum(squares - 2 * low, 0)) + self.slack
        self.steps: dict[tuple[int, int], np.ndarray] = {}

    def step(self, node: int, j: int) -> np.ndarray:
        """Anchors whose annulus can meet the vectors below split point j of a node."""
        if (node, j) not in self.steps:
            away = _distances(self.anchors, self.tree.points[node])
            least, most = self.tree.ranges[node][:, j].T
            nearest = np.maximum(away - self.outer[:, None], self.inner[:, None] - away)
            slack = self.slack[:, None]
            self.steps[node, j] = ((nearest <= most + slack) & (away + self.outer[:, None] >= least - slack)).all(axis=1)
        return self.steps[node, j]

    def anchors_for(self, leaf: int) -> np.ndarray:
        alive = ~self.empty
        for node, j in self.paths.get(leaf, []):
            alive = alive & self.step(node, j)
        return np.flatnonzero(alive)


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)


class _Best:
    """The ``k`` best rows so far for every window of every anchor: highest scores, ties to smaller ids."""

    def __init__(self, search: Search):
        self.search = search
        shape = (*search.low.shape, search.k)
        self.scores, self.ids = np.full(shape, -np.inf), np.zeros(shape, np.int64)

    def offer(self, at: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Consider rows, sorted by id, for the anchors ``at``."""
        step = max(1, min(ROWS_AT_A_TIME, CELLS // max(1, len(at))))
        for start in range(0, len(ids) if len(at) else 0, step):
            part = slice(start, start + step)
            self._compare(at, ids[part], labels[part], vectors[part])

    def _compare(self, at: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        search, rows = self.search, len(ids)
        scores = search.vectors[at] @ vectors.T
        fits = ((search.labels[at][:, None] == labels) == search.same_label) & (search.ids[at][:, None] != ids)
        scores[~fits] = np.nan
        keys = scores * rows - np.arange(rows)  # whole scores first, then the order of ids
        take = min(search.k, rows)
        for window in range(search.low.shape[1]):
            least = np.maximum(search.low[at, window], self.scores[at, window, -1])
            inside = (scores >= least[:, None]) & (scores <= search.high[at, window][:, None])
            better = np.flatnonzero(inside.any(axis=1))
            if not len(better):
                continue
            ranked = np.where(inside[better], keys[better], -np.inf)
            top = np.argpartition(ranked, rows - take, axis=1)[:, rows - take :]
            new = np.where(np.isfinite(np.take_along_axis(ranked, top, axis=1)), scores[better[:, None], top], -np.inf)
            mine = at[better]
            merged = np.concatenate([self.scores[mine, window], new], axis=1)
            merged_ids = np.concatenate([self.ids[mine, window], ids[top]], axis=1)
            order = np.lexsort((merged_ids, -merged), axis=1)[:, : search.k]
            self.scores[mine, window] = np.take_along_axis(merged, order, axis=1)
            self.ids[mine, window] = np.take_along_axis(merged_ids, order, axis=1)

    def rows(self) -> pa.RecordBatch:
        anchor, slot, place = np.nonzero(np.isfinite(self.scores))
        found = self.scores[anchor, slot, place].astype(np.int64)
        columns = (self.search.ids[anchor], slot, self.ids[anchor, slot, place], found)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "slot", "id", "score"])


def _find(index: DataFrame, tree: HyperplaneTree, search: Search) -> DataFrame:
    """The best rows of every window (``slot``): ``anchor``, ``slot``, ``rank``, ``id``, ``score``."""
    shared = index.sparkSession.sparkContext.broadcast((tree, search))
    dimensions = search.vectors.shape[1]

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, search = shared.value
        reachable, best = _Reachable(tree, search), _Best(search)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, labels, leaves = (batch[c].to_numpy() for c in ("id", "label", "leaf"))
            vectors = _matrix(batch["vector"], dimensions)
            edges = [0, *(np.flatnonzero(np.diff(leaves)) + 1).tolist(), len(leaves)]
            for start, end in zip(edges, edges[1:]):
                at = reachable.anchors_for(int(leaves[start]))
                best.offer(at, ids[start:end], labels[start:end], vectors[start:end])
        yield best.rows()

    found = index.mapInArrow(look, "anchor long, slot long, id long, score long")
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= search.k)


def index_vectors(
    vectors: DataFrame, id_column: str, vector_column: str, label: Column, sample_rows: int
) -> tuple[DataFrame, HyperplaneTree | None, pa.Table | None]:
    """A written table of every usable vector with its leaf, sorted by leaf; the tree; and a sample.

    Split points come from the sample, about ``sample_rows`` vectors drawn by a hash of their
    ids; the ranges come from all vectors.
    """
    scaled = F.transform(F.col(vector_column), lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    sound = F.forall(vector_column, lambda x: F.coalesce(F.abs(x.cast("double")) * SCALE < MOST_COMPONENT, F.lit(False)))
    known = F.col(id_column).isNotNull() & label.isNotNull() & (F.size(vector_column) > 0) & F.coalesce(sound, F.lit(False))
    usable = vectors.where(known).select(
        F.col(id_column).cast("long").alias("id"), label.cast("long").alias("label"), scaled.alias("vector")
    )
    square = F.aggregate("vector", F.lit(0.0), lambda done, x: done + x * x)
    seen = usable.agg(F.mode(F.size("vector"), True), F.max(square), F.count("*")).first()
    dimensions, reach, rows = seen
    if not rows:
        return usable, None, None
    usable = usable.where(F.size("vector") == dimensions)
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * sample_rows / rows
    drawn = usable.where(draw).toArrow().sort_by("id")
    tree = HyperplaneTree(reach=float(np.sqrt(reach)))
    tree.grow(tree.lifted(_matrix(drawn["vector"].combine_chunks(), dimensions)), np.random.default_rng(7))
    shared = usable.sparkSession.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = shared.value.place(_matrix(batch["vector"], dimensions))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=[*batch.schema.names, "leaf"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = HyperplaneTree(tree.reach, tree.points, tree.below, [np.tile([np.inf, -np.inf], (*r.shape[:2], 1)) for r in tree.ranges])
        for batch in batches:
            if batch.num_rows:
                own.place(_matrix(batch["vector"], dimensions))
        for node, ranges in enumerate(own.ranges):
            i, j = np.nonzero(np.isfinite(ranges[:, :, 0]))
            columns = (np.full(len(i), node), i, j, ranges[i, j, 0], ranges[i, j, 1])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["node", "i", "j", "least", "most"])

    placed = usable.mapInArrow(place, "id long, label long, vector array<double>, leaf long")
    # By leaf and id, so that a leaf full of copies spreads over several tasks.
    index = written(placed.repartitionByRange("leaf", "id").sortWithinPartitions("leaf", "id"), "vector-leaves")
    ranges = index.mapInArrow(measure, "node long, i long, j long, least double, most double")
    for r in ranges.groupBy("node", "i", "j").agg(F.min("least").alias("least"), F.max("most").alias("most")).collect():
        tree.ranges[r["node"]][r["i"], r["j"]] = r["least"], r["most"]
    return index, tree, drawn


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    label: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    sample_rows: int = 8192,
    anchors_at_a_time: int = 4096,
) -> DataFrame:
    """The closest vectors of other labels that are clearly less close than a positive.

    Vectors are scaled to whole numbers and compared by their inner product. An anchor's
    ``positives`` are the highest-scoring others of its label. For each of them, the result
    has up to ``negatives`` rows of other labels whose score is within ``percent`` of the
    positive's, highest first, ties to smaller ids: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a NULL id, label, vector or component, a component that is not finite or above
    64, or a length other than most vectors have take no part. Ids are distinct integers; rows
    that repeat an id count as several vectors, and never as negatives of that id.

    Anchors are handled in blocks of about ``anchors_at_a_time``, which are broadcast; each
    task returns its best rows for every anchor, so no group of vectors gathers anywhere.
    """
    spark = vectors.sparkSession
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    path = scratch_path(spark, "hard-negatives")
    spark.createDataFrame([], result).write.parquet(path)
    index, tree, sample = index_vectors(vectors, id_column, vector_column, label, sample_rows)
    if tree:
        marked = vectors.where(is_anchor).select(F.col(id_column).cast("long").alias("id")).distinct()
        anchors = written(index.join(marked, "id", "left_semi").select("id", "label", "vector"), "anchors")
        blocks = -(-anchors.count() // anchors_at_a_time)
        for block in range(blocks):
            chosen = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).dropDuplicates(["id"]).toArrow()
            if chosen.num_rows:
                _mine_block(index, tree, sample, chosen, positives, negatives, percent).write.mode("append").parquet(path)
    return spark.read.schema(result).parquet(path)


def _mine_block(
    index: DataFrame,
    tree: HyperplaneTree,
    sample: pa.Table,
    chosen: pa.Table,
    positives: int,
    negatives: int,
    percent: tuple[int, int],
) -> DataFrame:
    ids, labels = chosen["id"].to_numpy(), chosen["label"].to_numpy()
    dimensions = len(chosen["vector"][0])
    vectors = _matrix(chosen["vector"].combine_chunks(), dimensions)
    anywhere = np.full((len(ids), 1), np.inf)
    # The positives score at least as high as the best ones in the sample.
    sure = _Best(Search(ids, labels, vectors, -anywhere, anywhere, True, positives))
    sampled = _matrix(sample["vector"].combine_chunks(), dimensions)
    sure.offer(np.arange(len(ids)), sample["id"].to_numpy(), sample["label"].to_numpy(), sampled)
    near = _find(index, tree, Search(ids, labels, vectors, sure.scores[:, :, -1], anywhere, True, positives)).toArrow()
    # At most `positives` rows for each anchor of the block: their scores set the windows.
    low, high = np.full((len(ids), positives), np.inf), np.full((len(ids), positives), -np.inf)
    order = np.argsort(ids)
    at = order[np.searchsorted(ids, near["anchor"].to_numpy(), sorter=order)]
    slot, score = near["rank"].to_numpy() - 1, near["score"].to_numpy()
    low[at, slot], high[at, slot] = -(-percent[0] * score // 100), percent[1] * score // 100
    found = _find(index, tree, Search(ids, labels, vectors, low, high, False, negatives))
    pairs = index.sparkSession.createDataFrame(near.select(["anchor", "rank", "id", "score"]))
    pairs = pairs.select(
        "anchor", (F.col("rank") - 1).cast("long").alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return found.join(F.broadcast(pairs), ["anchor", "slot"]).select(
        F.col("anchor").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
