"""A table of distinct text chunks and what a tokenizer makes of each."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Any

# A space between two characters that are not white space. Byte-level tokenizers attach
# such a space to what follows, so no token reaches across the point before it.
INNER_SPACE = re.compile(r" (?=\S)(?<=\S )")


class ChunkTable:
    """Maps each distinct chunk to its encoding, made on first sight.

    Words repeat, so most chunks of a text are already in the table and only new ones go
    to the tokenizer. The table lives in one task; it starts afresh when the
    estimated memory of its entries passes ``max_bytes``.
    """

    ENTRY_BYTES = 250  # dictionary slot, string header and a short encoding

    def __init__(self, encode_all: Callable[[list[str]], list[Any]], max_bytes: int = 80 << 20):
        self.encode_all = encode_all
        self.max_bytes = max_bytes
        self.encoded: dict[str, Any] = {}
        self.used = 0

    def look_up(self, chunks: list[str]) -> list[Any]:
        """The encoding of each chunk, in order."""
        if self.used > self.max_bytes:
            self.encoded.clear()
            self.used = 0
        missing = list(set(chunks).difference(self.encoded))
        if missing:
            self.encoded.update(zip(missing, self.encode_all(missing)))
            self.used += sum(map(len, missing)) * 4 + len(missing) * self.ENTRY_BYTES
        return list(map(self.encoded.__getitem__, chunks))
