"""The lookup join gives the same rows whether it broadcasts or salts."""

from __future__ import annotations

from batchlens.operators.joins import lookup_join


def test_salted_and_broadcast_lookup_joins_agree(spark):
    # Made-up facts: one hot key holding most rows, a key without a match and a NULL key.
    facts = spark.createDataFrame(
        [("hot", i) for i in range(300)] + [("cold", 1), ("none", 2), (None, 3)], "k string, n int"
    )
    lookup = spark.createDataFrame([("hot", "H"), ("cold", "C")], "key string, attr string")

    def cond(f, s):
        return f["k"] == s["key"]

    broadcast = lookup_join(facts, lookup, cond, "left")
    salted = lookup_join(facts, lookup, cond, "left", max_broadcast_rows=0, salts=7)
    assert salted.columns == broadcast.columns
    rows = sorted(map(tuple, salted.collect()), key=str)
    assert rows == sorted(map(tuple, broadcast.collect()), key=str)
    assert len(rows) == 303


def test_salted_copies_are_never_broadcast(spark, capsys):
    facts = spark.range(100).selectExpr("id % 5 AS k")
    lookup = spark.range(5).selectExpr("id AS key", "'x' AS attr")
    joined = lookup_join(facts, lookup, lambda f, s: f["k"] == s["key"], "left", max_broadcast_rows=0)
    joined.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert joined.where("attr = 'x'").count() == 100
