"""Finding benchmark passages in training text with suffix arrays over the training words.

The documents are searched in shards of bounded size. A shard holds its words as numbers, and
a suffix array sorts every place where a benchmark passage could start. Each suffix of each
benchmark item is looked up by binary search, one word further at a time, which gives all its
places; from there the longest verbatim matches follow. A word that no item has ends every match, so only
runs of benchmark words as long as the shortest passage enter the array.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchlens.llm.text_batches import release_memory, slices

# ASCII letters and digits and everything beyond ASCII make words; A-Z count as a-z.
_KEPT = {ord(c): ord(c.lower()) for c in string.ascii_letters + string.digits}
WORD_BYTES = bytes(b if b > 127 else _KEPT.get(b, 32) for b in range(256))
BLOCK_BYTES = 16 << 20  # benchmark text that is broadcast at once
PLACES_AT_A_TIME = 1 << 20


def words(text: str) -> list[bytes]:
    """The words of ``text``, lower-cased in A-Z only."""
    return text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


@dataclass(frozen=True)
class Passages:
    """All words of the benchmark as numbers from 1, each item followed by a 0, and its suffixes.

    ``items`` numbers the item of each suffix; ``needed`` is how many words of it must match:
    a whole window, or the whole item if that is shorter. Suffixes shorter than that are left out.
    """

    vocabulary: dict[bytes, int]
    text: np.ndarray
    starts: np.ndarray
    needed: np.ndarray
    items: np.ndarray
    longest: int

    @classmethod
    def of(cls, texts: list[str], window: int) -> Passages:
        vocabulary: dict[bytes, int] = {}
        text, starts, needed, items, longest = [], [], [], [], 1
        for item, content in enumerate(texts):
            said = words(content)
            least = min(window, len(said))
            count = len(said) - least + 1 if said else 0
            starts += range(len(text), len(text) + count)
            needed += [least] * count
            items += [item] * count
            text += [vocabulary.setdefault(w, len(vocabulary) + 1) for w in said] + [0]
            longest = max(longest, len(said))
        numbers = (np.array(x, np.int64) for x in (text, starts, needed, items))
        return cls(vocabulary, *numbers, longest)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text``, ordered by at least their first ``depth`` numbers.

    The rank of a suffix by twice as many numbers follows from its rank and that of the suffix
    that many places later.
    """
    rank, width = text, 1
    while width < depth and len(text):
        later = np.zeros_like(rank)
        later[:-width] = rank[width:] + 1
        distinct, rank = np.unique(rank * (len(text) + int(rank.max()) + 2) + later, return_inverse=True)
        width *= 2
        if len(distinct) == len(text):
            break
    return np.argsort(rank, kind="stable")


def _first_at_least(keys: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each range ``low`` to ``high`` of ``at``, sorted by ``keys`` there, the first place not below ``wanted``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        below = open_ & (keys[at[np.minimum(middle, len(at) - 1)]] < wanted)
        low = np.where(below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


def verbatim_matches(text: np.ndarray, passages: Passages) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Suffixes of the benchmark that occur in ``text``, with their places and lengths there.

    Every place where all needed words of a suffix stand comes once, with the length of the
    whole verbatim match, in parts of about ``PLACES_AT_A_TIME``.
    """
    depth = int(passages.needed.max())
    order = suffix_array(text, depth)
    padded = np.concatenate([text, np.zeros(depth + passages.longest, np.int64)])
    first, last = np.zeros_like(passages.starts), np.zeros_like(passages.starts)
    open_ = np.arange(len(passages.starts))
    low, high = first, np.full(len(open_), len(order))
    for step in range(depth):
        wanted = passages.text[passages.starts[open_] + step]
        low = _first_at_least(padded[step:], low, high, wanted, order)
        high = _first_at_least(padded[step:], low, high, wanted + 1, order)
        whole = passages.needed[open_] == step + 1
        first[open_[whole]], last[open_[whole]] = low[whole], high[whole]
        alive = (low < high) & ~whole
        open_, low, high = open_[alive], low[alive], high[alive]
    counts = last - first
    found = np.flatnonzero(counts)
    for part in np.split(found, np.flatnonzero(np.diff(np.cumsum(counts[found]) // PLACES_AT_A_TIME)) + 1):
        if not len(part):
            continue
        suffix = np.repeat(part, counts[part])
        before = np.cumsum(counts[part]) - counts[part]
        place = order[np.arange(len(suffix)) + np.repeat(first[part] - before, counts[part])]
        length = passages.needed[suffix]
        longer = np.arange(len(suffix))
        while len(longer):
            following = passages.text[passages.starts[suffix[longer]] + length[longer]]
            longer = longer[(following > 0) & (following == padded[place[longer] + length[longer]])]
            length[longer] += 1
        yield suffix, place, length


def _known_runs(numbers: np.ndarray, least: int) -> np.ndarray:
    """Places of words that stand in a run of at least ``least`` benchmark words."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], numbers > 0, [0]])))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= least
    marks = np.zeros(len(numbers) + 1, np.int64)
    marks[starts[long]] += 1
    marks[ends[long]] -= 1
    return np.flatnonzero(np.cumsum(marks[:-1]))


def find_passages(texts: list[str], passages: Passages) -> list[tuple[int, np.ndarray, np.ndarray, int]]:
    """For each text: its number of words, the places of hit words, the items found, the longest match."""
    said = [words(t) for t in texts]
    # A 0 after each text keeps matches within it.
    numbers = np.array([passages.vocabulary.get(w, 0) for text in said for w in (*text, b"")], np.int64)
    ends = np.cumsum([len(s) + 1 for s in said])
    hits = np.zeros(len(numbers) + 1, np.int64)
    longest = np.zeros(len(texts), np.int64)
    items = np.empty((0, 2), np.int64)  # (text, item)
    held = _known_runs(numbers, int(passages.needed.min())) if len(passages.needed) else np.empty(0, np.int64)
    if len(held):
        # Runs are put together with a 0 between them.
        gaps = np.flatnonzero(np.diff(held) > 1) + 1
        origin = np.insert(held, gaps, -1)
        for suffix, place, length in verbatim_matches(np.insert(numbers[held], gaps, 0), passages):
            at = origin[place]
            hits += np.bincount(at, minlength=len(hits)) - np.bincount(at + passages.needed[suffix], minlength=len(hits))
            text = np.searchsorted(ends, at, side="right")
            np.maximum.at(longest, text, length)
            items = np.unique(np.concatenate([items, np.column_stack([text, passages.items[suffix]])]), axis=0)
    hit = np.cumsum(hits) > 0
    starts = np.concatenate([[0], ends[:-1]])
    of_text = np.searchsorted(items[:, 0], np.arange(len(texts) + 1))
    return [
        (len(s), np.flatnonzero(hit[start : start + len(s)]), items[of_text[i] : of_text[i + 1], 1], int(longest[i]))
        for i, (s, start) in enumerate(zip(said, starts))
    ]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: list[str],
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = 10,
) -> DataFrame:
    """The ``keep`` columns of every row of ``docs`` and what it shares with the benchmark.

    ``n_words`` counts its words, ``hits`` lists the word positions that lie in an occurrence of
    ``window`` consecutive words of an item (or of a whole shorter one), ``items`` the ids of
    those items as strings, sorted, and ``longest`` the words of its longest verbatim match with
    one of them. NULL and empty texts have no words, items without words occur nowhere, and
    items without an id count as one with an empty name.

    The benchmark is broadcast in blocks of about 16 MB of text. Each further block is one more
    pass over the texts within the same tasks.
    """
    spark = docs.sparkSession
    given = benchmark.where(F.col(item_text_column).isNotNull()).select(
        F.coalesce(F.col(item_column).cast("string"), F.lit("")).alias("item"), F.col(item_text_column).alias("text")
    )
    size = given.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = docs.select(*keep, F.col(text_column).alias("__text")).withColumns(
        {
            "n_words": F.lit(0).cast("long"),
            "hits": F.array().cast("array<int>"),
            "items": F.array().cast("array<string>"),
            "longest": F.lit(0).cast("long"),
        }
    )
    for block in range(blocks):
        part = given.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        passages = Passages.of(part["text"].to_pylist(), window)
        found = _search_block(found, spark.sparkContext.broadcast((passages, part["item"].to_pylist())))
    return found.drop("__text")


def _search_block(found: DataFrame, shared) -> DataFrame:
    """Add what one block of the benchmark shares with each text to what earlier blocks do."""
    schema: StructType = found.schema
    kept = len(schema) - 5

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages, names = shared.value
        for batch in batches:
            for part in slices(batch, kept):
                results = find_passages(pc.fill_null(part.column(kept), "").to_pylist(), passages)
                earlier = zip(*(part.column(c).to_pylist() for c in ("hits", "items", "longest")))
                counts, hits, items, longest = [], [], [], []
                for (count, places, numbers, match), (hits_before, items_before, longest_before) in zip(results, earlier):
                    counts.append(count)
                    hits.append(np.union1d(hits_before, places).astype(np.int32) if len(hits_before) else places)
                    items.append(sorted({*items_before, *(names[i] for i in numbers)}))
                    longest.append(max(match, longest_before))
                made = [
                    pa.array(counts, pa.int64()),
                    pa.array(hits, pa.list_(pa.int32())),
                    pa.array(items, pa.list_(pa.string())),
                    pa.array(longest, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(part.columns[: kept + 1] + made, names=schema.names)
        release_memory()

    return found.mapInArrow(search, schema)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", window: int = 10) -> DataFrame:
    """The rows of ``docs`` that share no passage with the benchmark, with all their columns."""
    row = F.struct(*(F.col(c) for c in docs.columns)).alias("row")
    found = find_contamination(docs.select(row, F.col(text_column).alias("text")), benchmark, ["row"], window=window)
    return found.where(F.size("hits") == 0).select("row.*")
