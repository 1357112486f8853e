"""SentencePiece encoding and decoding with a table of distinct words."""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from batchlens.llm.chunk_table import ChunkTable
from batchlens.llm.text_batches import map_texts

MARK = "▁"  # stands for a space inside pieces


@functools.lru_cache(maxsize=2)
def load_model(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def keeps_words_apart(processor: SentencePieceProcessor) -> bool:
    """Whether each word can be encoded alone: no piece goes on past a space, and all spaces count."""
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    probe = " a  b "
    kept = "".join(processor.encode(probe, out_type=str)) == MARK + probe.replace(" ", MARK)
    return kept and not any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces)


def piece_coder(model: bytes) -> Callable[[list[str]], list[tuple[bytes, str]]]:
    """A function from texts to their ids (native four-byte integers) and the text decoded from them."""
    processor = load_model(model)
    lone_mark = processor.piece_to_id(MARK)

    def code(words: list[str]) -> list[tuple[bytes, str]]:
        ids = processor.encode(words, num_threads=1)
        return [(array("i", i).tobytes(), d) for i, d in zip(ids, processor.decode(ids, num_threads=1))]

    def code_marked(words: list[str]) -> list[tuple[bytes, str]]:
        """Words with the mark that the encoder puts in front; an empty one is the mark alone."""
        made = code(words)
        return [m if w else (array("i", [lone_mark]).tobytes(), "") for w, m in zip(words, made)]

    if not keeps_words_apart(processor):
        return code
    table = ChunkTable(code_marked)

    def code_texts(texts: list[str]) -> list[tuple[bytes, str]]:
        words: list[str] = []
        ends = []
        for text in texts:
            words += marked_words(text)
            ends.append(len(words))
        made = table.look_up(words)
        joined = []
        for text, start, end in zip(texts, [0, *ends], ends):
            if MARK in text:  # reads as a space and may join one: encode such a text whole
                joined += code([text])
            else:
                part = made[start:end]
                joined.append((b"".join([ids for ids, _ in part]), " ".join([decoded for _, decoded in part])))
        return joined

    return code_texts


def marked_words(text: str) -> list[str]:
    """Cut a text before each run of spaces. One space of each run is implied; further ones lead the word."""
    if not text or MARK in text:
        return []
    words = text.split(" ")
    if "" not in words:
        return words
    merged, extra = [], 0
    for word in words:
        if word:
            merged.append(" " * extra + word)
            extra = 0
        else:
            extra += 1
    if extra:
        merged.append(" " * (extra - 1))
    return merged


def encode_pieces(
    docs: DataFrame, model_path: str, keep: list[str], text_column: str = "text", end_id: bool = True
) -> DataFrame:
    """The ``keep`` columns of every row, ``ids`` (array of int) and ``decoded`` (their text).

    Ids are what the library gives for the whole text, without sampling, followed by the
    model's end id if ``end_id``. When pieces cannot cross a space, each distinct marked
    word is segmented once and its ids are put in place by position. A NULL text counts as
    empty.
    """
    with open(model_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def setup() -> Callable[[list[str]], list[pa.Array]]:
        code = piece_coder(shared.value)
        end = array("i", [load_model(shared.value).eos_id()] if end_id else []).tobytes()

        def encode(texts: list[str]) -> list[pa.Array]:
            made = code(texts)
            packed = [ids + end for ids, _ in made]
            offsets = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
            values = pa.array(np.frombuffer(b"".join(packed), np.int32))
            return [pa.ListArray.from_arrays(offsets, values), pa.array([d for _, d in made], pa.string())]

        return encode

    return map_texts(docs, text_column, keep, setup, "ids array<int>, decoded string")
