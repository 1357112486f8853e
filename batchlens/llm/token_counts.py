"""Token counts with a cache that is keyed by content and tokenizer digests."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from batchlens.llm.chunk_table import INNER_SPACE, ChunkTable
from batchlens.llm.tables import written
from batchlens.llm.text_batches import map_texts

CACHE = "content string, tokenizer string, n_tokens long"


def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, without truncation, padding or threads of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_level_counter(definition: str) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of whole texts with a byte-level tokenizer.

    Its tokens never reach across the point before a single space between two words, so a
    text's count is the sum over its chunks, and each distinct chunk is encoded once.
    """
    tokenizer = load_tokenizer(definition)

    def encode(chunks: list[str]) -> list[int]:
        return [len(e.ids) for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    table = ChunkTable(encode)

    def count(texts: list[str]) -> list[int]:
        chunks: list[str] = []
        ends = []
        for text in texts:
            first, *rest = INNER_SPACE.split(text)
            chunks.append(first)
            chunks += [f" {r}" for r in rest]
            ends.append(len(chunks))
        sizes = table.look_up(chunks)
        return [sum(sizes[a:b]) for a, b in zip([0, *ends], ends)]

    return count


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Token counts of every row: the id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Begin, end and other added tokens are not counted; strings of special tokens inside a
    text are what the tokenizer makes of them. A NULL text counts as empty. Content is
    looked up in the cache table at ``cache_path`` (created when missing) by its digest and
    that of the tokenizer file; only distinct texts that it lacks are encoded, and their
    counts are appended. Every input row gives one result, repeated rows included.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    version = hashlib.sha256(definition.encode()).hexdigest()
    shared = spark.sparkContext.broadcast(definition)
    spark.createDataFrame([], CACHE).write.mode("ignore").parquet(cache_path)

    def known() -> DataFrame:
        """One count per content: two runs at once may both have appended it."""
        stored = spark.read.schema(CACHE).parquet(cache_path).where(F.col("tokenizer") == version)
        return stored.groupBy("content").agg(F.first("n_tokens").alias("n_tokens"))

    text = F.coalesce(F.col(text_column), F.lit(""))
    content = F.sha2(text, 256).alias("content")
    distinct = docs.select(content, text.alias("text")).groupBy("content").agg(F.first("text").alias("text"))
    misses = distinct.join(known(), "content", "left_anti")

    def setup() -> Callable[[list[str]], list[pa.Array]]:
        count = byte_level_counter(shared.value)
        return lambda texts: [pa.array(count(texts), pa.int64())]

    counted = map_texts(misses, "text", ["content"], setup, "n_tokens long")
    counted.select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache_path)
    rows = docs.select(F.col(id_column), content, F.octet_length(text).cast("long").alias("n_bytes"))
    # From a written table the join reads plain shuffles, which Spark can split at a frequent text.
    return rows.join(written(known(), "token-counts"), "content").select(id_column, "n_bytes", "n_tokens")
