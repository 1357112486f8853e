"""From raw documents to packed training sequences.

Documents whose language cannot be told go; boilerplate lines go from the texts of the
rest; one document of each near-duplicate group stays; credentials are cut out of its text;
and the tokens of what is left are packed into sequences. ``run`` applies all stages; each
can also be used alone, on any table with the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm import language_id, line_dedup, near_duplicates, packing, secrets
from batchlens.llm.tables import written
from batchlens.session import scratch_path

MIN_LANGUAGE_SCORE = 0.5


def _packed(docs: DataFrame, *beside: str) -> DataFrame:
    """``text`` and the columns ``beside`` it, with all columns but the text in ``__doc``.

    Whatever else a table holds then clashes with no name that an operator adds.
    """
    others = F.struct(*(F.col(c) for c in docs.columns if c != "text"))
    return docs.select(*beside, "text", others.alias("__doc"))


def _unpacked(rows: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The columns packed in ``__doc``, with ``text`` and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*(new.get(c, F.col("__doc").getField(c)).alias(c) for c in columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognised; those without a letter, NULL texts included, go.

    Where no document names its language, there is nothing to learn from and all with letters stay.
    """
    model = language_id.train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify_languages(_packed(docs), model, ["text", "__doc"])
    known = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return _unpacked(found.where(known), docs.columns, F.col("text"))


def cut_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, without the lines that many sources share."""
    cut = line_dedup.remove_spread_lines(_packed(docs, "doc_id", "source"))
    return _unpacked(cut, docs.columns, F.col("text"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Rows that repeat an id are one document and stay together, as do rows without an id.
    """
    groups = near_duplicates.near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    copies = groups.where(F.col("component_id") != F.col("doc_id")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, with the name of its kind in place of each credential."""
    found = secrets.scan_versions(_packed(docs), scratch_path(spark, "secret-ledger"), ("text", "__doc"))
    return _unpacked(found, docs.columns, secrets.redact(F.col("text"), F.col("findings")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document in pieces, and their places in sequences of 4,096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = written(packing.token_pieces(docs, tokenizer, ["doc_id"]), "token-pieces")
    return packing.pack_pieces(pieces)


STAGES = [
    ("language", keep_known_languages),
    ("boilerplate", cut_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", cut_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order on the table ``documents``, each written before the next reads it."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
