"""A prefix trie over conversations that start with turns of another one, without rebuilding a text.

Every turn is content-addressed by the SHA-256 digest of its role and text. Half of the digest
gives the turn a value in a monoid of hash products, where the fingerprint of two sequences one
after the other follows from the fingerprints of both. Running products of the stored
conversations are therefore all it takes to fingerprint a rebuilt one: each of its prefixes is
the other conversation's head times a part of its own turns. Equal fingerprints at one depth
form a node of the trie. The other half of the digests stays as a reference to the stored
turns and verifies that all members of a node hold the same ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.llm.tables import written
from batchlens.session import materialize

MODULUS = (1 << 127) - 1
BASE = 0x5851F42D4C957F2D14057B7EF767814F
INVERSE = pow(BASE, -1, MODULUS)
TIE_CHARS = 64
RUN_BITS = 10  # member ids are joined in runs of up to 1,024 before they are hashed


def _number(code: bytes | None) -> int:
    return int.from_bytes(code or b"", "big")


def _bytes(value: int) -> bytes:
    return value.to_bytes(16, "big")


def _batch(rows: list[tuple], fields: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, fields.values())], names=list(fields))


class Turns(NamedTuple):
    """A run of turns of one conversation: how many, their hash product and their code points."""

    conv_id: int | None = None
    count: int = 0
    product: int = 0
    chars: int = 0

    def then(self, later: Turns) -> Turns:
        """Both runs as one; a run of another conversation starts afresh."""
        if later.conv_id != self.conv_id:
            return later
        product = (self.product * pow(BASE, later.count, MODULUS) + later.product) % MODULUS
        return Turns(self.conv_id, self.count + later.count, product, self.chars + later.chars)


def _running(batch: pa.RecordBatch, done: Turns) -> Iterator[Turns]:
    """The state after each turn of a batch that follows ``done``."""
    conv_id, count, product, chars = done
    for conversation, digest, length in zip(*(c.to_pylist() for c in batch.columns)):
        if conversation != conv_id:
            conv_id, count, product, chars = conversation, 0, 0, 0
        count, chars = count + 1, chars + length
        product = (product * BASE + _number(digest[:16])) % MODULUS
        yield Turns(conv_id, count, product, chars)


def ordered_turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """``conv_id``, digest and length of every turn, sorted over all partitions.

    NULL turns come first; turns with the same number go by role and the start of the text. A
    long conversation may reach over several partitions.
    """
    said_by, said = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    slim = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("conv_id"),
        F.col(turn).alias("turn"),
        said_by.alias("role"),
        F.left(said, F.lit(TIE_CHARS)).alias("start"),
        F.unhex(F.sha2(F.concat(F.length(said_by).cast("string"), F.lit(":"), said_by, said), 256)).alias("digest"),
        F.length(said).cast("long").alias("chars"),
    )
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "start", "digest"]
    placed = written(slim, "turns").repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(placed.select("conv_id", "digest", "chars"))


def running_products(ordered: DataFrame) -> DataFrame:
    """Every turn with its ``position`` and the product and length (``through``) up to it.

    The driver gets one row per partition, the run of turns it ends with, and composes from
    them the state in which a conversation enters the next partition.
    """

    def last_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = Turns()
        for batch in batches:
            for state in _running(batch, state):
                pass
        fields = {"part": pa.int64(), "conv_id": pa.int64(), "count": pa.int64(), "product": pa.binary(), "chars": pa.int64()}
        if state.count:
            part = TaskContext.get().partitionId()
            yield _batch([(part, state.conv_id, state.count, _bytes(state.product), state.chars)], fields)

    ends = ordered.mapInArrow(last_run, "part long, conv_id long, count long, product binary, chars long").collect()
    starts, state = {}, Turns()
    for part, conv_id, count, product, chars in sorted(ends):
        starts[part] = state
        state = state.then(Turns(conv_id, count, _number(product), chars))
    shared = ordered.sparkSession.sparkContext.broadcast(starts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = shared.value.get(TaskContext.get().partitionId(), Turns())
        fields = {"position": pa.int64(), "product": pa.binary(), "through": pa.int64()}
        for batch in batches:
            states = list(_running(batch, state))
            state = states[-1] if states else state
            made = _batch([(s.count, _bytes(s.product), s.chars) for s in states], fields)
            yield pa.RecordBatch.from_arrays(batch.columns + made.columns, names=batch.schema.names + made.schema.names)

    fields = "conv_id long, digest binary, chars long, position long, product binary, through long"
    return written(ordered.mapInArrow(run, fields), "turn-products")


def _rebuilding(products: DataFrame, base: Column, head_turns: Column, most_turns: int) -> DataFrame:
    """One row per conversation: the ``head`` it takes from its base and what follows from that.

    ``length`` and ``total`` are the turns and code points of the rebuilt conversation;
    ``head_product`` replaces ``own_product`` in the running products of the turns it keeps.
    """
    turn = F.struct("position", "digest", "chars", "product", "through")
    openings = written(
        products.groupBy("conv_id").agg(
            F.array_sort(F.collect_list(F.when(F.col("position") <= most_turns, turn))).alias("first"),
            F.max("position").alias("own_turns"),
            F.max("through").alias("own_chars"),
        ),
        "conversation-openings",
    )
    bases = openings.select(F.col("conv_id").alias("base"), F.col("first").alias("base_first"))
    joined = openings.withColumns({"base": base, "wanted": head_turns.cast("int")}).join(bases, "base", "left")
    none = F.array().cast(openings.schema["first"].dataType)
    joined = joined.withColumn("head", F.slice(F.coalesce("base_first", none), F.lit(1), F.col("wanted")))
    taken = F.get("head", F.size("head") - 1)
    left_out = F.get("first", F.least(F.col("wanted"), F.size("first")) - 1)
    more = F.coalesce(taken["through"], F.lit(0)) - F.coalesce(left_out["through"], F.lit(0))
    return joined.select(
        "conv_id",
        "wanted",
        "head",
        (F.size("head") + F.greatest(F.col("own_turns") - F.col("wanted"), F.lit(0))).alias("length"),
        (F.col("own_chars") + more).alias("total"),
        more.alias("more_chars"),
        taken["product"].alias("head_product"),
        left_out["product"].alias("own_product"),
    )


def rebuilt_prefixes(products: DataFrame, base: Column, head_turns: Column, most_turns: int) -> DataFrame:
    """A row for every prefix of every rebuilt conversation, the empty one (depth 0) included.

    ``node`` is its fingerprint and ``parent`` that of the prefix without the last turn, which
    ``ref_1`` and ``ref_2`` refer to; ``before`` counts the code points ahead of that turn.
    """
    plans = written(_rebuilding(products, base, head_turns, most_turns), "conversation-plans")
    fixed = ["conv_id", "length", "total"]
    nothing = F.lit(None).cast("binary")
    empty = plans.select(
        *fixed, F.lit(0).alias("depth"), nothing.alias("digest"), F.lit(0).alias("before"), nothing.alias("product"),
        nothing.alias("head_product"), nothing.alias("own_product"), F.lit(0).alias("steps"),
    )
    taken = plans.select(*fixed, F.explode("head").alias("turn")).select(
        *fixed, F.col("turn.position").alias("depth"), "turn.digest",
        (F.col("turn.through") - F.col("turn.chars")).alias("before"), "turn.product",
        nothing.alias("head_product"), nothing.alias("own_product"), F.lit(0).alias("steps"),
    )
    kept = products.join(plans, "conv_id").where(F.col("position") > F.col("wanted"))
    steps = F.col("position") - F.col("wanted")
    own = kept.select(
        *fixed, (F.size("head") + steps).alias("depth"), "digest",
        (F.col("through") - F.col("chars") + F.col("more_chars")).alias("before"), "product",
        "head_product", "own_product", steps.alias("steps"),
    )

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = {"node": pa.binary(), "parent": pa.binary(), "ref_1": pa.int64(), "ref_2": pa.int64()}
        for batch in batches:
            made = []
            inputs = ("digest", "product", "head_product", "own_product", "steps")
            for digest, product, head, own, steps in zip(*(batch.column(c).to_pylist() for c in inputs)):
                if digest is None:
                    made.append((_bytes(0), None, 0, 0))
                    continue
                node = _number(product)
                if steps:
                    node = (node + (_number(head) - _number(own)) * pow(BASE, steps, MODULUS)) % MODULUS
                parent = (node - _number(digest[:16])) * INVERSE % MODULUS
                refs = (int.from_bytes(half, "big", signed=True) for half in (digest[16:24], digest[24:]))
                made.append((_bytes(node), _bytes(parent), *refs))
            kept = [batch.column(c) for c in (*fixed, "depth", "before")]
            new = _batch(made, fields)
            yield pa.RecordBatch.from_arrays(kept + new.columns, names=[*fixed, "depth", "before", *fields])

    schema = (
        "conv_id long, length long, total long, depth long, before long, "
        "node binary, parent binary, ref_1 long, ref_2 long"
    )
    rows = empty.unionByName(taken).unionByName(own)
    rows = rows.withColumns({c: F.col(c).cast("long") for c in ("length", "total", "depth", "before", "steps")})
    return written(rows.mapInArrow(combine, schema), "conversation-prefixes")


def _hashed_ends(prefixes: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, in order and comma-joined.

    Ids are joined in short runs by many tasks; one pass over the runs then feeds each node's
    hash piece by piece, so a node where very many conversations end takes no memory.
    """
    runs = (
        prefixes.where(F.col("depth") == F.col("length"))
        .groupBy("depth", "node", F.shiftright("conv_id", RUN_BITS).alias("run"))
        .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    )
    ordered = runs.repartition("depth", "node").sortWithinPartitions("depth", "node", "run")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = {"depth": pa.int64(), "node": pa.binary(), "ends_sha256": pa.string()}
        at, state = None, None
        for batch in batches:
            done = []
            for depth, node, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if at == (depth, node):
                    state.update(b",")
                else:
                    if at:
                        done.append((*at, state.hexdigest()))
                    at, state = (depth, node), hashlib.sha256()
                state.update(ids.encode())
            yield _batch(done, fields)
        if at:
            yield _batch([(*at, state.hexdigest())], fields)

    return ordered.mapInArrow(digest, "depth long, node binary, ends_sha256 string")


def prefix_trie(
    turns: DataFrame,
    base: Column,
    head_turns: Column,
    most_turns: int,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """The trie of all conversations, each rebuilt with the opening of another one.

    Conversation ``conv_id`` starts with the first ``head_turns`` turns (0 to ``most_turns``)
    of conversation ``base``, as far as there are any, and goes on with its own turns after as
    many; both columns are expressions over ``conv_id``. Returns one row per distinct sequence
    of opening turns: ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (code points that a shared
    prefix saves in the subtree) and ``ends_sha256``.

    NULL roles and texts count as empty, NULL turns come first, repeated turns count each time,
    rows without a conversation are ignored, and an empty table has no nodes.

    Sums over a subtree need no walk through it. They are sums over the members of its top,
    once each node is credited to its smallest member; and a conversation that is the smallest
    member of a prefix is so of all longer ones, which one number per conversation tells.
    """
    products = running_products(ordered_turns(turns, conversation, turn, role, text))
    prefixes = rebuilt_prefixes(products, base, head_turns, most_turns)
    one_turn = (F.min("ref_1") == F.max("ref_1")) & (F.min("ref_2") == F.max("ref_2"))
    leading = (
        prefixes.groupBy("depth", "node")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.min("before").alias("before"),
            (F.max("length") == F.col("depth")).alias("childless"),
            F.when(~one_turn, F.raise_error(F.lit("different turns share a fingerprint"))).alias("clash"),
        )
        .where(F.col("clash").isNull())
        .groupBy("conv_id")
        .agg(
            F.min("depth").alias("leads_from"),
            F.min("before").alias("before_lead"),
            F.max(F.col("childless").cast("int")).alias("leaf"),
        )
    )
    rest = F.col("total") - F.col("before")
    led = F.coalesce(F.col("total") - F.greatest("before", "before_lead"), F.lit(0))
    child = (F.col("length") > F.col("depth")) & (F.col("leads_from") <= F.col("depth") + 1)
    nodes = written(
        prefixes.join(leading, "conv_id", "left")
        .groupBy("depth", "node", "parent")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.count_if(child).alias("n_children"),
            F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"),
            F.sum(rest - F.when(F.col("leads_from").isNull(), 0).otherwise(led)).alias("saved_tokens"),
        ),
        "trie-nodes",
    )
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")
    )
    ends = written(_hashed_ends(prefixes), "trie-ends")
    return (
        nodes.join(parents, ["depth", "parent"], "left")
        .join(ends, ["depth", "node"], "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
