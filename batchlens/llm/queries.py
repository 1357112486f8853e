"""The text operators as named queries over the tables of a folder.

Each takes ``(spark, tables_dir)``, applies one operator to a whole table and returns its
result, with digests in place of long values. Tokenizer files are read from the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm import conversation_trie, decontamination, hard_negatives, language_id, line_dedup
from batchlens.llm import near_duplicates, nearest, packing, quality, secrets
from batchlens.llm import sentence_pieces, token_counts, url_filters
from batchlens.llm.tables import written
from batchlens.session import scratch_path

TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 4096
BASE_SECRETS = ("assign", "access", "hex")
SITE_RULES = (
    url_filters.site_rule("org/", "allow"),
    url_filters.site_rule("example.org/es/", "block"),
    url_filters.site_rule("example.org/en/1", "block"),
    url_filters.site_rule("com/fr/", "allow"),
    url_filters.site_rule("com/de/", "block"),
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, against a ledger of its own: counts by kind and all spans."""
    found = secrets.scan_versions(table(spark, tables_dir, "documents"), scratch_path(spark, "secret-ledger"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long")

    base = F.filter("findings", lambda x: x["kind"].isin(*BASE_SECRETS))
    return found.select(
        "doc_id",
        *(of_kind(kind).alias(f"n_{kind}") for kind in BASE_SECRETS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding site rule and verdict of every page."""
    return url_filters.judge_urls(table(spark, tables_dir, "pages"), SITE_RULES + url_filters.DEFAULT_RULES)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that has not seen the held-out third."""
    docs = table(spark, tables_dir, "documents")
    known = language_id.in_training_part(F.col("doc_id"))
    model = language_id.train_language_model(docs.where(known))
    found = language_id.identify_languages(docs, model, ["doc_id"])
    return found.select("doc_id", (~known).alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, against a cache of its own, and which exceed the limit."""
    counts = token_counts.count_tokens(
        table(spark, tables_dir, "documents"),
        tokenizer_file("byte_bpe_50k.json"),
        scratch_path(spark, "token-count-cache"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def boilerplate_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    cleaned = line_dedup.remove_spread_lines(table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_removed")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document, by rules and a classifier trained on the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    model = quality.train_quality_model(docs, table(spark, tables_dir, "labels"))
    return quality.judge_quality(docs, model).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "probability",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document goes in training sequences."""
    pieces = packing.token_pieces(
        table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), ["doc_id"], capacity=SEQUENCE_TOKENS
    )
    slim = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(written(slim, "token-pieces"), SEQUENCE_TOKENS)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth id."""
    return nearest.nearest_neighbours(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    coded = sentence_pieces.encode_pieces(
        table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), ["doc_id"]
    )
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in passages of which benchmark items."""
    found = decontamination.find_contamination(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), ["doc_id"]
    )
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        "longest",
    )


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prefix trie of all conversations, each opening with turns of the first one of its hundred."""
    conversation = F.col("conv_id")
    taken_over = F.crc32(conversation.cast("string").cast("binary")) % 6
    turns = table(spark, tables_dir, "conversations")
    return conversation_trie.prefix_trie(turns, conversation - conversation % 100, taken_over, most_turns=5)


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for the positives of every fiftieth vector; every seventh has the next label."""
    vector, label = F.col("vec_id"), F.col("label")
    moved = F.when(vector % 7 == 0, (label + 1) % 10).otherwise(label)
    return hard_negatives.mine_hard_negatives(table(spark, tables_dir, "embeddings"), vector % 50 == 0, moved)
