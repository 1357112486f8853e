"""Change feeds between two snapshots, replaying them, and versioned (type 2) history.

Snapshots are compared with grouped aggregations and a keyed full outer join; NULL
attributes compare equal. All of it is partitioned by key, so no step needs a whole
snapshot in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from batchlens.operators.profiling import q

CHANGE_TYPE = "change_type"
# Largest number of copies of one row expanded by a single generator call.
COPY_CHUNK = 10_000


def multiset_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Unkeyed difference of two snapshots compared as multisets of whole rows.

    Each copy in ``new`` beyond its count in ``old`` is an ``insert``; each copy in
    ``old`` beyond its count in ``new`` a ``delete``. Applying the result to ``old``
    gives ``new``. One shuffle on all columns, with a map-side combine.
    """
    cols = list(new.columns)
    tagged = old.select(*[q(c) for c in cols], F.lit(-1).alias("__d")).unionByName(
        new.select(*[q(c) for c in cols], F.lit(1).alias("__d"))
    )
    return weighted_changes(tagged, F.col("__d"), cols)


def weighted_changes(frame: DataFrame, weight: Column, columns: Sequence[str]) -> DataFrame:
    """Changes from rows carrying a net weight (copies in new minus copies in old).

    Rows with weight 0 are dropped before the shuffle, so when the new snapshot only
    adds files to the old one, only the added lines move.
    """
    cols = list(columns)
    weighted = frame.select(*[q(c) for c in cols], weight.alias("__d")).where(F.col("__d") != 0)
    net = weighted.groupBy(*[q(c) for c in cols]).agg(F.sum("__d").alias("__n")).where(F.col("__n") != 0)
    # A row with many copies is expanded in chunks of at most COPY_CHUNK copies, and the
    # chunks are spread over tasks before expansion, so no task emits a hot row's copies alone.
    chunks = net.select(
        *[q(c) for c in cols],
        F.col("__n"),
        F.explode(F.sequence(F.lit(0), F.floor((F.abs(F.col("__n")) - 1) / COPY_CHUNK).cast("int"))).alias("__chunk"),
    )
    chunks = chunks.withColumn(
        "__size", F.least(F.lit(COPY_CHUNK), F.abs(F.col("__n")) - F.col("__chunk") * COPY_CHUNK).cast("int")
    )
    spread_chunks = chunks.repartition(F.col("__chunk"), *[q(c) for c in cols])
    return spread_chunks.select(
        F.when(F.col("__n") > 0, F.lit("insert")).otherwise(F.lit("delete")).alias(CHANGE_TYPE),
        *[q(c) for c in cols],
        F.explode(F.array_repeat(F.lit(1), F.col("__size"))).alias("__copy"),
    ).drop("__copy")


def _same(left: Sequence[Column], right: Sequence[Column]) -> Column:
    cond = F.lit(True)
    for a, b in zip(left, right):
        cond = cond & a.eqNullSafe(b)
    return cond


def keyed_changes(old: DataFrame, new: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Row-level changes between two snapshots keyed by ``key`` (one row per key per side).

    Only in ``new``: ``insert`` with new values; only in ``old``: ``delete`` with old
    values; in both with any attribute different (NULL equal to NULL): an
    ``update_preimage`` (old values) and an ``update_postimage`` (new values).
    """
    o = old.select(q(key).alias("__k"), *[q(a).alias(f"__o_{i}") for i, a in enumerate(attributes)], F.lit(1).alias("__in_o"))
    n = new.select(q(key).alias("__k"), *[q(a).alias(f"__n_{i}") for i, a in enumerate(attributes)], F.lit(1).alias("__in_n"))
    joined = o.join(n, "__k", "full")
    olds = [F.col(f"__o_{i}") for i in range(len(attributes))]
    news = [F.col(f"__n_{i}") for i in range(len(attributes))]
    in_o = F.col("__in_o").isNotNull()
    in_n = F.col("__in_n").isNotNull()
    changed = in_o & in_n & ~_same(olds, news)

    def image(kind: str, values: Sequence[Column]) -> Column:
        return F.struct(F.lit(kind).alias(CHANGE_TYPE), *[v.alias(a) for v, a in zip(values, attributes)])

    images = (
        F.when(in_n & ~in_o, F.array(image("insert", news)))
        .when(in_o & ~in_n, F.array(image("delete", olds)))
        .when(changed, F.array(image("update_preimage", olds), image("update_postimage", news)))
    )
    return joined.select(F.col("__k").alias(key), F.explode(images).alias("__img")).select(
        key, f"__img.{CHANGE_TYPE}", *[F.col(f"__img.{a}").alias(a) for a in attributes]
    )


def apply_keyed_changes(old: DataFrame, changes: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Replay a keyed change feed on ``old``: deletes remove, post-images replace, inserts add."""
    kinds = F.col(CHANGE_TYPE)
    touched = changes.where(kinds.isin("delete", "update_postimage", "insert")).select(key).distinct()
    kept = old.select(key, *attributes).join(touched, key, "left_anti")
    added = changes.where(kinds.isin("update_postimage", "insert")).select(key, *attributes)
    return kept.unionByName(added)


def scd2_versions(
    snapshots: DataFrame,
    key: str,
    date: str,
    attributes: Sequence[str],
    dates: Sequence | None = None,
) -> DataFrame:
    """Versioned history from dated snapshots (exact repeated rows counted once).

    A version starts at the first snapshot holding the key and at each later snapshot
    whose attributes differ from the key's previous snapshot, or that follows a
    snapshot missing the key. ``valid_to`` is the snapshot date where the next version
    starts or where the key is first missing, NULL while it is current. The window is
    per key and ordered by date, so a task holds one key's snapshots at a time.
    """
    rows = snapshots.select(key, date, *attributes).dropDuplicates()
    all_dates = (
        list(dates)
        if dates is not None
        else sorted(r[0] for r in snapshots.select(date).distinct().collect())
    )
    index = F.create_map(*[x for i, d in enumerate(all_dates) for x in (F.lit(d), F.lit(i))])
    following = F.array(*[F.lit(d) for d in all_dates[1:]], F.lit(None).cast(snapshots.schema[date].dataType))
    by_key = Window.partitionBy(key).orderBy(date)
    attrs = [q(a) for a in attributes]
    prev_attrs = [F.lag(q(a)).over(by_key) for a in attributes]
    staged = rows.select(
        key,
        date,
        *attributes,
        F.element_at(index, q(date)).alias("__i"),
        F.lag(F.element_at(index, q(date))).over(by_key).alias("__prev_i"),
        F.when(F.lag(F.lit(1)).over(by_key).isNull(), F.lit(True))
        .otherwise(~_same(attrs, prev_attrs))
        .alias("__differs"),
    )
    starts = staged.withColumn(
        "__start", (F.col("__prev_i").isNull()) | (F.col("__prev_i") != F.col("__i") - 1) | F.col("__differs")
    ).withColumn("__version", F.sum(F.col("__start").cast("int")).over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
    versions = starts.groupBy(key, "__version").agg(
        F.min(date).alias("valid_from"),
        F.max("__i").alias("__last_i"),
        *[F.first(a, ignorenulls=False).alias(a) for a in attributes],
    )
    valid_to = F.element_at(following, F.col("__last_i") + 1)
    return versions.select(
        key,
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        *attributes,
    )


def merge_snapshot(
    dimension: DataFrame,
    snapshot: DataFrame,
    snapshot_date,
    key: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Merge one dated snapshot into a versioned dimension
    (``key, valid_from, valid_to, is_current, *attributes``).

    Current versions whose attributes changed, or whose key is missing from the
    snapshot, are closed at ``snapshot_date``; changed and new keys get a version
    starting there. A snapshot not newer than the latest date in the dimension, be it a
    start or an end, is already merged, so the dimension comes back unchanged and reruns are no-ops.
    One keyed full outer join between the current versions and the snapshot.
    """
    day = F.lit(snapshot_date).cast("date")
    latest = dimension.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
    if latest is not None and latest >= snapshot_date:
        return dimension
    snap = snapshot.select(key, *attributes).dropDuplicates()
    closed = dimension.where(~F.col("is_current"))
    current = dimension.where(F.col("is_current")).select(
        key, "valid_from", *[F.col(a).alias(f"__c_{a}") for a in attributes]
    )
    new = snap.select(F.col(key).alias("__nk"), *[F.col(a).alias(f"__n_{a}") for a in attributes])
    joined = current.join(new, current[key] == new["__nk"], "full")
    in_cur = F.col("valid_from").isNotNull()
    in_new = F.col("__nk").isNotNull()
    same = _same([F.col(f"__c_{a}") for a in attributes], [F.col(f"__n_{a}") for a in attributes])
    kept = joined.where(in_cur & in_new & same).select(
        key, "valid_from", F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"),
        *[F.col(f"__c_{a}").alias(a) for a in attributes],
    )
    ended = joined.where(in_cur & ~(in_new & same)).select(
        key, "valid_from", day.alias("valid_to"), F.lit(False).alias("is_current"),
        *[F.col(f"__c_{a}").alias(a) for a in attributes],
    )
    started = joined.where(in_new & ~(in_cur & same)).select(
        F.col("__nk").alias(key), day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"), *[F.col(f"__n_{a}").alias(a) for a in attributes],
    )
    columns = [key, "valid_from", "valid_to", "is_current", *attributes]
    return closed.select(*columns).unionByName(kept).unionByName(ended).unionByName(started)
