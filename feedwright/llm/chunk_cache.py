"""Encoding texts through a cache of their space-delimited chunks.

A chunk is a run of white space with the word after it.  Subword vocabularies
whose tokens never span the start of a chunk encode each chunk on its own, and
most chunks of a collection repeat, so a worker encodes each of them once.
"""

from __future__ import annotations

import re
from collections.abc import Callable

# Spaces and line feeds and the word after them.
SPACED = re.compile(r"[ \n]*[^ \n]+|[ \n]+")


class ChunkCache:
    """Encodes texts to little-endian id bytes.

    `encode` turns a list of chunks into the id bytes of each; `chunks` matches
    one chunk after the other.

    Between calls the cache holds at most `limit` characters, which bounds its memory.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], chunks: re.Pattern[str], limit: int = 2_500_000):
        self.encode = encode
        self.chunks = chunks
        self.limit = limit
        self.held = 0
        self.known: dict[str, bytes] = {}

    def texts(self, texts: list[str | None]) -> list[bytes]:
        """Id bytes of each text; null and empty texts have none."""
        if self.held > self.limit:
            self.known, self.held = {}, 0
        split = [self.split(t) if t else [] for t in texts]
        found = [list(map(self.known.get, chunks)) for chunks in split]
        gaps = [i for i, ids in enumerate(found) if None in ids]
        new = list({c for i in gaps for c, ids in zip(split[i], found[i]) if ids is None})
        self.known.update(zip(new, self.encode(new)))
        self.held += sum(map(len, new))
        for i in gaps:
            found[i] = [self.known[c] if ids is None else ids for c, ids in zip(split[i], found[i])]
        return [b"".join(ids) for ids in found]

    def split(self, text: str) -> list[str]:
        """Chunks of a text."""
        if text[-1] in " \n" or any(x in text for x in ("  ", " \n", "\n ", "\n\n", "\x00")):
            return self.chunks.findall(text)
        # Only single spaces and line feeds part the words.
        chunks = text.replace(" ", "\x00 ").replace("\n", "\x00\n").split("\x00")
        return chunks if chunks[0] else chunks[1:]
