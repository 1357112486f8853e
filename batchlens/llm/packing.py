"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import json
import re
from bisect import bisect_right
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import normalizers, pre_tokenizers

from batchlens.llm.chunk_table import ChunkTable
from batchlens.llm.text_batches import map_texts
from batchlens.llm.token_counts import load_tokenizer
from batchlens.session import sized_broadcast

ID_BYTES = 4
ROWS_PER_RANKING = 50_000
TOKENS_PER_RANKING = 8 << 20  # 32 MB of ids
# Characters up to U+00FF, lower-cased: what the tokenizer's rules make of them.
LETTERS = "a-zªµºß-öø-ÿ"
NUMBERS = "0-9²³¹¼½¾"
SPACES = r"\t-\r \x85\xa0"
# A contraction's ending, a word, a single digit, or a run of signs: no token reaches across these.
PRE_TOKEN = re.compile(rf"'(?:s|t|re|ve|m|ll|d)|[{LETTERS}]+|[{NUMBERS}]|[^{SPACES}{LETTERS}{NUMBERS}]+")
WORD_TABLE_BYTES = 60 << 20
WORDS_TOGETHER = 200
PLAN = "length int, first long, last long, copies long, sequence long, place int"


def pre_token_encoder(definition: str) -> Callable[[list[str]], list[bytes]]:
    """A function from normalised pre-tokens to their ids, many of them in one call.

    Joined by spaces they go through the tokenizer's vocabulary alone; each one's ids end
    with a token that carries the vocabulary's end-of-word mark.
    """
    tokenizer = load_tokenizer(definition)
    tokenizer.normalizer = normalizers.Sequence([])
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(" ", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    mark = tokenizer.model.end_of_word_suffix
    ends_word = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    ends_word[[i for token, i in tokenizer.get_vocab().items() if token.endswith(mark)]] = True

    def encode(words: list[str]) -> list[bytes]:
        joined = [" ".join(words[i : i + WORDS_TOGETHER]) for i in range(0, len(words), WORDS_TOGETHER)]
        encoded: list[bytes] = []
        for line in tokenizer.encode_batch_fast(joined, add_special_tokens=False):
            ids = np.array(line.ids, dtype="<u4")
            ends = ((np.flatnonzero(ends_word[ids]) + 1) * ID_BYTES).tolist()
            packed = ids.tobytes()
            encoded += [packed[a:b] for a, b in zip([0, *ends], ends)]
        return encoded

    return encode


def word_encoder(definition: str) -> Callable[[list[str]], pa.Array]:
    """A function from texts to their token ids (binary, four little-endian bytes each).

    For tokenizers that lower-case, drop white space and part words, digits and signs: no
    token reaches across those. Arrow cuts the texts at spaces and finds the distinct words;
    Python parts only these and looks their parts up. A word with a character beyond U+00FF
    or a special token's name stays whole, for the whole tokenizer to encode.
    """
    encode_plain = pre_token_encoder(definition)
    whole_tokenizer = cache(lambda: load_tokenizer(definition))  # few tasks meet a word that needs it
    added = [t["content"] for t in json.loads(definition)["added_tokens"]]
    unusual = re.compile("|".join(["[^\x00-\xff]", *map(re.escape, added)])).search
    letters_are_usual = not any(name.isalpha() for name in added)

    def encode_parts(parts: list[str]) -> list[bytes]:
        encoded = {}
        if whole := [p for p in parts if unusual(p)]:
            found = whole_tokenizer().encode_batch_fast(whole, add_special_tokens=False)
            encoded = {part: np.array(e.ids, "<u4").tobytes() for part, e in zip(whole, found)}
        plain = [p for p in parts if p not in encoded]
        encoded.update(zip(plain, encode_plain(plain)))
        return [encoded[p] for p in parts]

    table = ChunkTable(encode_parts, WORD_TABLE_BYTES)

    def encode_words(words: list[str]) -> list[bytes]:
        parts: list[str] = []
        ends = []
        for word in words:
            # Most words are letters alone, so one part.
            if letters_are_usual and word.isalpha() and (word.isascii() or not unusual(word)):
                parts.append(word.lower())
            else:
                parts += [word] if unusual(word) else PRE_TOKEN.findall(word.lower())
            ends.append(len(parts))
        ids = table.look_up(parts)
        return [ids[a] if b == a + 1 else b"".join(ids[a:b]) for a, b in zip([0, *ends], ends)]

    def encode_texts(texts: list[str]) -> pa.Array:
        lines = pc.replace_substring(pa.array(texts, pa.string()), "\n", " ")
        words = pc.split_pattern(lines, " ")
        distinct = words.values.dictionary_encode()
        ids = pa.array(encode_words(distinct.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.binary())
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids.take(distinct.indices)), b"")

    return encode_texts


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    keep: list[str],
    text_column: str = "text",
    capacity: int = 4096,
    end_id: int = 1,
) -> DataFrame:
    """Token ids of every row, cut into pieces of at most ``capacity``: ``piece``, ``start``, ``length``, ``ids``.

    ``ids`` is binary, four little-endian bytes a token. ``end_id`` follows each document,
    so a NULL or empty text gives one piece with that id alone.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(ID_BYTES, "little")

    def setup() -> Callable[[list[str]], list[pa.Array]]:
        encode = word_encoder(shared.value)
        return lambda texts: [pc.binary_join_element_wise(encode(texts), end, b"")]

    encoded = map_texts(docs, text_column, keep, setup, "ids binary")
    tokens = (F.octet_length("ids") / ID_BYTES).cast("long")
    last_piece = F.floor((tokens - 1) / capacity).cast("int")
    start = F.col("piece").cast("long") * capacity
    return (
        encoded.select("*", tokens.alias("tokens"), F.explode(F.sequence(F.lit(0), last_piece)).alias("piece"))
        .select(*keep, "piece", start.alias("start"), F.least(F.lit(capacity), F.col("tokens") - start).alias("length"), "ids")
        .withColumn("ids", F.substring("ids", (F.col("start") * ID_BYTES + 1).cast("int"), (F.col("length") * ID_BYTES).cast("int")))
    )


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit packing of ``counts`` pieces of each length, planned without the pieces.

    A sequence starts with the longest length left and takes, again and again, the longest
    that still fits. The same mix then serves for as many sequences as its lengths last, so
    the plan's size depends on the number of lengths, not of pieces. Each entry
    (length, first, last, copies, sequence, place) gives the pieces ranked ``first`` to
    ``last`` (exclusive) of a length their places: ``copies`` in each sequence from
    ``sequence`` on, the first of them at ``place``.
    """
    left = {length: n for length, n in counts.items() if n}
    lengths = sorted(left)
    ranked = dict.fromkeys(lengths, 0)
    plan, sequence = [], 0
    while lengths:
        mix, room, at = [], capacity, len(lengths)
        while at := bisect_right(lengths, room, 0, at):
            length = lengths[at - 1]
            copies = min(left[length], room // length)
            mix.append((length, copies, capacity - room))
            room -= length * copies
            at -= 1
        times = min(left[length] // copies for length, copies, _ in mix)
        for length, copies, place in mix:
            first = ranked[length]
            ranked[length] += times * copies
            left[length] -= times * copies
            plan.append((length, first, ranked[length], copies, sequence, place))
        lengths = [n for n in lengths if left[n]] if any(not left[n] for n, _, _ in mix) else lengths
        sequence += times
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """All rows and columns of ``pieces`` with ``sequence_id`` and ``offset``.

    ``pieces`` needs a column ``length`` from 1 to ``capacity`` and is read three times, so
    pass a written table. The driver gets one count per length and plans on those. Pieces
    are then ranked within their length and join the plan on that rank. Frequent lengths are
    ranked in shares of about ``ROWS_PER_RANKING`` rows, fewer of long ones, so a task sorts
    about ``TOKENS_PER_RANKING`` tokens at most.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.createDataFrame(plan_sequences(counts, capacity), PLAN)
    shares = spark.createDataFrame(
        [(k, 1 + max(n // ROWS_PER_RANKING, n * k // TOKENS_PER_RANKING)) for k, n in counts.items()],
        "length int, shares long",
    )

    columns = pieces.columns
    packed = pieces.select(F.struct("*").alias("row"), F.col("length").cast("int").alias("length"))
    dealt = packed.join(F.broadcast(shares), "length").withColumn(
        "share", F.pmod(F.xxhash64("row"), F.col("shares"))
    )
    sizes = dealt.groupBy("length", "share").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1))
    bases = sizes.select("length", "share", F.coalesce(before, F.lit(0)).alias("base"))
    number = F.row_number().over(Window.partitionBy("length", "share").orderBy("row"))
    ranked = dealt.withColumn("number", number).join(sized_broadcast(bases), ["length", "share"])
    ranked = ranked.select("row", "length", (F.col("base") + F.col("number") - 1).alias("rank"))

    slot = F.broadcast(plan)
    fits = (ranked["length"] == slot["length"]) & (ranked["rank"] >= slot["first"]) & (ranked["rank"] < slot["last"])
    turn = F.col("rank") - F.col("first")
    sequence = F.col("sequence") + F.floor(turn / F.col("copies"))
    offset = F.col("place") + turn % F.col("copies") * slot["length"]
    return ranked.join(slot, fits).select(
        *(F.col("row").getField(c).alias(c) for c in columns),
        sequence.cast("long").alias("sequence_id"),
        offset.cast("long").alias("offset"),
    )
