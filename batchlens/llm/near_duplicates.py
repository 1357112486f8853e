"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Documents whose 64-bit fingerprints differ in few bits are linked, and linked documents
form groups. Fingerprints are searched in shards: two fingerprints within the radius agree
outside some set of bit blocks, so every fingerprint goes to one shard per choice of
ignored blocks, and each link is found in a shard both ends share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.llm.components import connected_components
from batchlens.llm.tables import written
from batchlens.llm.text_batches import map_texts

BITS = 64
ALL_BITS = (1 << BITS) - 1  # makes the XOR of signed integers unsigned, so that bit 63 counts as one bit
HASH_SEED = 42
SHINGLES_AT_A_TIME = 1 << 16


def simhash(text: str, shingle_words: int) -> int:
    """The SimHash of ``text`` as a signed 64-bit integer.

    A-Z are lower-cased and words are runs without ASCII white space. Each shingle of
    ``shingle_words`` words, repeats included, is hashed with XXH64; a bit is set if more
    than half of the hashes have it. A text with fewer words is one shingle; one without
    words gives 0.
    """
    words = text.encode().lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    ones = np.zeros(BITS, np.int64)
    total = len(words) - width + 1
    for part in batched(shingles, SHINGLES_AT_A_TIME):
        digests = b"".join([xxhash.xxh64_digest(s, HASH_SEED) for s in part])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, keep: list[str], text_column: str, shingle_words: int) -> DataFrame:
    """The ``keep`` columns of every row and its ``fingerprint`` (long)."""

    def setup() -> Callable[[list[str]], list[pa.Array]]:
        return lambda texts: [pa.array([simhash(t, shingle_words) for t in texts], pa.int64())]

    return map_texts(docs, text_column, keep, setup, "fingerprint long")


class BKTree:
    """Signed 64-bit integers by Hamming distance: a node's children are keyed by their distance to it."""

    def __init__(self, value: int):
        self.root = (value, {})

    def add(self, value: int) -> None:
        node = self.root
        while distance := ((node[0] ^ value) & ALL_BITS).bit_count():
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (value, {})
                return
            node = child

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Members at most ``radius`` bits away. By the triangle inequality they lie below
        edges whose key differs from the node's own distance by no more than the radius."""
        stack = [self.root]
        while stack:
            member, children = stack.pop()
            distance = ((member ^ value) & ALL_BITS).bit_count()
            if distance <= radius:
                yield member
            for edge in range(max(1, distance - radius), distance + radius + 1):
                if edge in children:
                    stack.append(children[edge])


def _shard_links(members: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is within the radius in one shard, at most one per member."""
    parent = {m: m for m in members}

    def root(m: int) -> int:
        while parent[m] != m:
            parent[m] = m = parent[parent[m]]
        return m

    tree = BKTree(members[0])
    for member in members[1:]:
        for near in tree.within(member, radius):
            parent[root(near)] = root(member)
        tree.add(member)
    for member in members:
        if (top := root(member)) != member:
            yield member, top


def _shards(fingerprint: Column, radius: int, free_blocks: int) -> Column:
    """One (blocks, kept bits) key for each choice of ``radius`` ignored blocks."""
    edges = np.linspace(0, BITS, free_blocks + 1).round().astype(int)
    blocks = [((1 << int(hi - lo)) - 1) << int(lo) for lo, hi in zip(edges, edges[1:])]
    keys = []
    for number, ignored in enumerate(combinations(blocks, radius)):
        mask = int(np.array(~np.uint64(sum(ignored))).view(np.int64))
        keys.append(F.struct(F.lit(number).alias("blocks"), fingerprint.bitwiseAND(F.lit(mask)).alias("bits")))
    return F.array(*keys)


def fingerprint_links(distinct: DataFrame, radius: int, blocks: int = 7) -> DataFrame:
    """Links among distinct fingerprints within ``radius`` bits, enough to connect each group.

    ``distinct`` has one column ``fingerprint``. Members of a shard agree in all but
    ``radius`` of ``blocks`` blocks, so a shard holds at most 2 ** (free bits) members, a
    million with the defaults, however large the corpus or a group of copies is.
    """
    keyed = distinct.select("fingerprint", F.explode(_shards(F.col("fingerprint"), radius, blocks)).alias("shard"))
    shards = keyed.select("shard.*", "fingerprint").repartition("blocks", "bits").sortWithinPartitions("blocks", "bits")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emit(rows: np.ndarray) -> pa.RecordBatch:
            change = (np.diff(rows[:, 0]) != 0) | (np.diff(rows[:, 1]) != 0)
            starts = np.concatenate([[0], np.flatnonzero(change) + 1, [len(rows)]])
            shared = np.flatnonzero(np.diff(starts) > 1)
            pairs = [p for i in shared for p in _shard_links(rows[starts[i] : starts[i + 1], 2].tolist(), radius)]
            a, b = zip(*pairs) if pairs else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        held = np.empty((0, 3), np.int64)  # the last shard seen may go on in the next batch
        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            held = np.concatenate([held, rows])
            if not len(held):
                continue
            last = (held[:, :2] == held[-1, :2]).all(axis=1)
            start = int(np.argmax(last))
            if start:
                yield emit(held[:start])
                held = held[start:]
        if len(held):
            yield emit(held)

    return shards.mapInArrow(link, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """The id, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Rows are linked when their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest id reachable over links, the row's own included.
    NULL and empty texts have fingerprint 0 and are linked like any other. Repeated rows
    give repeated results, and a row without an id takes the group of its fingerprint.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    prints = written(fingerprints(texts, ["id"], "text", shingle_words), "simhash")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    links = fingerprint_links(distinct.select("fingerprint"), max_distance)
    groups = connected_components(links)
    rooted = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
