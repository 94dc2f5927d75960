"""SentencePiece encoding by a table of last tokens, and decoding.

Merging pairs by rank gives every prefix of a text one encoding, so every
prefix has one last token.  Two tokens may stand side by side exactly when
merging their joined characters gives the two back.  The last token of a
prefix is therefore the one that ends there and is compatible with the last
token of the prefix before it.  An automaton of all pieces lists the tokens
that end at each character; following the table backwards recovers the ids.
The cost grows with the text's length, without a queue of merges.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.chunk_cache import SPACED, ChunkCache
from feedwright.llm.rows import packed, slices, unpacked

SPACE = "▁"


class PieceEncoder:
    """Encodes text with the vocabulary of a merge-type SentencePiece model."""

    def __init__(self, model: bytes):
        self.library = vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        # When a piece is merged: pairs with a smaller number merge first.
        self.turn: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.pieces = ahocorasick.Automaton()
        for i in range(vocabulary.get_piece_size()):
            if vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i):
                continue
            piece = vocabulary.id_to_piece(i)
            self.turn[piece] = -vocabulary.get_score(i)
            self.ids[piece] = i
            self.pieces.add_word(piece, (len(piece), i))
        self.pieces.make_automaton()
        if any(re.search("[^ ] |\n", p.replace(SPACE, " ")) for p in self.ids):
            raise ValueError("the model has pieces that span words; it cannot be encoded word by word")
        self.names = {i: piece for piece, i in self.ids.items()}
        self.bytes = [vocabulary.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.compatible: dict[int, bool] = {}
        self.edges = lru_cache(maxsize=None)(self._edges)
        self.cache = ChunkCache(lambda chunks: [self._packed(c.replace(" ", SPACE)) for c in chunks], SPACED)

    def _edges(self, piece: int) -> tuple[list[tuple[float, str]], list[tuple[float, str]]]:
        """How the first and the last part of a piece grow while it is merged from characters.

        Each list has (turn of the merge, part), from the single character to
        the whole piece.
        """
        parts = list(self.names[piece])
        first, last = [(-1.0, parts[0])], [(-1.0, parts[-1])]
        while len(parts) > 1:
            pairs = [(self.turn[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.turn]
            turn, i = min(pairs)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            if i == 0:
                first.append((turn, parts[0]))
            if i == len(parts) - 1:
                last.append((turn, parts[-1]))
        return first, last

    def _side_by_side(self, left: int, right: int) -> bool:
        """Whether merging the characters of two pieces never merges across their border."""
        before, after = self.edges(left)[1], self.edges(right)[0]
        i = j = 0
        never = float("inf")
        while True:
            across = self.turn.get(before[i][1] + after[j][1], never)
            next_left = before[i + 1][0] if i + 1 < len(before) else never
            next_right = after[j + 1][0] if j + 1 < len(after) else never
            # Of equal turns the leftmost pair merges first.
            if across < next_left and across <= next_right and across != never:
                return False
            if next_left == next_right == never:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def tokens(self, text: str) -> list[int]:
        """Piece ids of a text with escaped spaces; -1 stands for a character outside the vocabulary."""
        last, start = [-1] * (len(text) + 1), list(range(-1, len(text)))
        compatible = self.compatible
        for end, (length, piece) in self.pieces.iter(text):
            end += 1
            if last[end] >= 0:
                continue
            begin = end - length
            before = last[begin]
            if before >= 0:
                pair = before << 32 | piece
                fits = compatible.get(pair)
                if fits is None:
                    if len(compatible) > 500_000:
                        compatible.clear()
                    fits = compatible[pair] = self._side_by_side(before, piece)
                if not fits:
                    continue
            last[end], start[end] = piece, begin
        out, i = [], len(text)
        while i:
            out.append(last[i])
            i = start[i]
        return out[::-1]

    def _packed(self, chunk: str) -> bytes:
        ids = self.tokens(chunk)
        if -1 in ids:
            ids = self._with_bytes(chunk, ids)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _with_bytes(self, chunk: str, ids: list[int]) -> list[int]:
        """Characters outside the vocabulary become one id for each of their bytes."""
        out, at = [], 0
        for i in ids:
            if i < 0:
                out.extend(self.bytes[b] for b in chunk[at].encode("utf-8", "surrogatepass"))
                at += 1
            else:
                out.append(i)
                at += len(self.names[i])
        return out

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers, with begin and end ids."""
        begin, end = (struct.pack("<I", i) for i in (self.library.bos_id(), self.library.eos_id()))
        escaped = [(" " + t) if t else "" for t in texts]
        return [begin + ids + end for ids in self.cache.texts(escaped)]

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


def encode_documents(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """Replace the text by its ids and the text they decode to.

    Adds `ids` (little-endian unsigned 32-bit integers, with begin and end ids)
    and `decoded`; the other columns stay, but for any of these names.  Ids equal the library's own
    encoding without sampling.  Null and empty texts have only the begin and
    end ids and decode to an empty text.
    """
    keep = [c for c in docs.columns if c not in (text_col, "ids", "decoded")]
    rows = docs.select(packed(keep).alias("row"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared.value)
        for batch in batches:
            for part in slices(batch):
                ids = encoder.encode(part["text"].to_pylist())
                decoded = [encoder.decode(np.frombuffer(x, "<u4").tolist()) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [part["row"], pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                    ["row", "ids", "decoded"],
                )

    out = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, ids binary, decoded string")
    return out.select(*unpacked(keep), "ids", "decoded")


@lru_cache(maxsize=1)
def shared_encoder(model: bytes) -> PieceEncoder:
    """One encoder for each Python worker, kept with its cache from task to task."""
    return PieceEncoder(model)
