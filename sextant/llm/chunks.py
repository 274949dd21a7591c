"""Encode whole texts through a bounded table of their distinct space-separated chunks."""

from __future__ import annotations

import re
from collections.abc import Callable

#: A space beside other white space: there the split pattern may put both into one stretch.
JOINED_SPACE = re.compile(r"\s | \s")


class ChunkEncoder(dict):
    """Maps text to token ids, as little-endian unsigned 32-bit integers.

    The split pattern always starts a new stretch at a space between two visible
    characters, so what lies between such spaces can be encoded on its own, once
    for each distinct chunk. At `most` chunks the table starts anew.
    """

    def __init__(self, encode: Callable[[str], list[int]], most: int = 250_000):
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        ids = b"".join(i.to_bytes(4, "little") for i in self.encode(chunk))
        if len(chunk) <= 64:
            self[chunk] = ids
        return ids

    def text_ids(self, text: str) -> bytes:
        if JOINED_SPACE.search(text):
            return b"".join(i.to_bytes(4, "little") for i in self.encode(text))
        first, *rest = text.split(" ")
        return self[first] + b"".join([self[" " + chunk] for chunk in rest])
