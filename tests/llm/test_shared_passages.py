"""Benchmark passages, shared conversation openings and hard negatives, against plain renderings.

All texts, conversations and vectors here are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchlens.llm import conversation_trie, decontamination, hard_negatives
from tests.llm import plain

ITEM = "Which river runs through the old town, and who built the third bridge across it in 1852?"
OTHER = "Name the metal that melts in a warm hand. It is not mercury: gallium melts at 30 degrees."
BENCHMARK = [(1, ITEM), (2, OTHER), (10, "gallium"), (3, ""), (4, None), (None, "né à Liège"), (5, "?!"), (2, OTHER)]
DOCS = [
    (0, None),
    (1, ""),
    (2, "Nothing of it here."),
    (3, f"Before. {ITEM.upper()} After."),
    (4, " ".join(ITEM.split()[3:13])),
    (5, " ".join(ITEM.split()[3:12])),
    (6, f"{OTHER}\n{OTHER}\n{ITEM}"),
    (7, "It was gallium-based; Né à LIÈGE, né À liège"),
    (8, "the river " * 20000 + ITEM),
    (None, OTHER[:60]),
]


def contamination(spark, docs, benchmark):
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumns({c: F.lit(1) for c in ("hits", "items")})
    found = decontamination.find_contamination(
        docs, spark.createDataFrame(benchmark, "item_id long, text string"), ["doc_id"]
    )
    return {r["doc_id"]: (r["n_words"], r["hits"], r["items"], r["longest"]) for r in found.collect()}


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_passages_are_found_like_a_plain_search_does(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    named = [("" if item is None else item, text) for item, text in BENCHMARK]
    assert contamination(spark, DOCS, BENCHMARK) == plain.passages(DOCS, named, 10)


def test_random_passages_with_few_different_words(spark):
    rng = np.random.default_rng(3)

    def text(words):
        return " ".join(rng.choice(["a", "b", "c"], words))

    docs, benchmark = [(i, text(60)) for i in range(60)], [(i, text(n)) for i, n in enumerate([4, 9, 10, 11, 25])]
    assert contamination(spark, docs, benchmark) == plain.passages(docs, benchmark, 10)


def test_contaminated_documents_go_and_an_empty_benchmark_removes_none(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").withColumn("items", F.lit("x"))
    benchmark = spark.createDataFrame(BENCHMARK, "item_id long, text string")
    kept = decontamination.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {0, 1, 2, 5}
    assert decontamination.remove_contaminated(docs, benchmark.limit(0)).count() == len(DOCS)
    assert decontamination.find_contamination(docs.limit(0), benchmark, ["doc_id"]).count() == 0


def trie(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = turns.withColumns({c: F.lit(1) for c in ("depth", "node", "digest", "start")})
    conversation = F.col("conv_id")
    nodes = conversation_trie.prefix_trie(turns, conversation - conversation % 10, conversation % 4, most_turns=3)
    return sorted(map(tuple, nodes.collect()), key=str)


def plain_trie(rows):
    return sorted(plain.prefix_trie(rows, lambda c: c - c % 10, lambda c: c % 4), key=str)


def test_trie_equals_one_over_rebuilt_conversations(spark):
    rng = np.random.default_rng(5)
    rows = [
        (int(c), int(turn), str(rng.choice(["user", "assistant"])), str(rng.choice(["yes", "no", "für 😀"])))
        for c in rng.choice(60, 45, replace=False)
        for turn in range(rng.integers(1, 7))
    ]
    rows += [(70, None, None, None), (70, 1, "user", ""), (70, 1, "user", ""), (71, 5, "user", "x"), (93, 0, "user", "y")]
    assert trie(spark, rows) == plain_trie(rows)


def test_long_and_repeated_conversations(spark):
    # One conversation reaches over all partitions; 1,500 others are equal, so their ids take two runs.
    long = [(4, turn, "user", f"turn {turn % 7}") for turn in range(300)]
    copies = [(100 + 4 * c, turn, "user", "hello") for c in range(1500) for turn in range(2)]
    got = trie(spark, long + copies)
    assert len(got) == 1 + 300 + 2
    assert got == plain_trie(long + copies)


def test_no_conversation_has_no_trie(spark):
    assert trie(spark, []) == []


def mined(spark, rows, anchors, **options):
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumn("id", F.lit("x"))
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id").isin(*anchors), F.col("label"), **options)
    return sorted(map(tuple, found.collect()))


def clustered(rows, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 8))
    at = rng.integers(0, 12, rows)
    vectors = centres[at] + rng.normal(size=(rows, 8)) * 0.05
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return [(i, int(a % 5), [float(np.float32(x)) for x in v]) for i, (a, v) in enumerate(zip(at, vectors))]


def test_hard_negatives_equal_a_comparison_of_all_vectors(spark):
    rows = clustered(400)
    rows += [(1000 + i, i % 3, rows[0][2]) for i in range(60)]  # ties
    rows += [(2000, None, rows[1][2]), (2001, 1, None), (2002, 1, []), (2003, 1, [None] * 8), (2004, 1, [float("nan")] * 8)]
    rows += [(2005, 1, [float("inf")] + [0.0] * 7), (2006, 1, [0.0] * 8), (2007, 2, [-x for x in rows[3][2]])]
    anchors = {*range(0, 400, 25), 1000, 2000, 2003, 2006, 2007}
    want = sorted(plain.hard_negatives(rows, anchors, 5, 3))
    assert mined(spark, rows, anchors) == want
    assert mined(spark, rows, anchors, anchors_at_a_time=4, sample_rows=50) == want


def test_no_usable_vector_gives_no_negatives(spark):
    assert mined(spark, [], {1}) == []
    assert mined(spark, [(1, 1, None), (2, None, [1.0])], {1}) == []


def test_the_tree_leaves_out_most_of_clustered_vectors():
    rows = clustered(4000)
    vectors = np.floor(256 * np.array([v for _, _, v in rows]))
    tree = hard_negatives.HyperplaneTree(float(np.sqrt((vectors**2).sum(axis=1).max())))
    tree.grow(tree.lifted(vectors[:1000]), np.random.default_rng(0))
    sizes = np.bincount(tree.place(vectors), minlength=tree.leaves)
    scores = vectors[:20] @ vectors.T
    fifth = np.sort(scores, axis=1)[:, -6:-5]
    ids = labels = np.arange(20)
    search = hard_negatives.Search(ids, labels, vectors[:20], fifth, np.full((20, 1), np.inf), True, 5)
    reachable = hard_negatives._Reachable(tree, search)
    assert sum(len(reachable.anchors_for(leaf)) * size for leaf, size in enumerate(sizes)) < 0.2 * 20 * 4000
