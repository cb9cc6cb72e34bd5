"""Encoding with a table of word pieces: byte-pair merges by rank, bytes for what has no piece.

A text is taken with U+2581 before it and for each space. From single
characters on, the two neighbours whose joined piece has the smallest id are
joined, the leftmost first, until no two neighbours form a piece. What is left
gives its piece's id or, without a piece, one id for each UTF-8 byte.

No piece goes on after a space, so a text falls into stretches (spaces, then other
characters) that are encoded apart, and most stretches of a text have been seen.
"""

from __future__ import annotations

import re
from heapq import heapify, heappop, heappush

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusloom.functions.batches import arrow_function
from corpusloom.session import ship_package

SPACE = "▁"
BOS_ID, EOS_ID, BYTE_OFFSET = 1, 2, 3

_STRETCHES = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

# Stretches remembered by a worker, beyond which the memory starts anew, and the longest of them in characters.
REMEMBERED = 100_000
REMEMBERED_LENGTH = 64


class PieceVocabulary:
    """Ids of pieces, and texts encoded with them."""

    def __init__(self, pieces: dict[str, int]):
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            raise ValueError("a piece goes on after a space")
        self.pieces = pieces
        self.known: dict[str, list[int]] = {}
        self.names: dict[int, bytes] = {}

    def _merge(self, stretch: str) -> list[int]:
        parts: list[str | None] = list(stretch)
        after = [*range(1, len(parts)), -1]
        before = [-1, *range(len(parts) - 1)]

        def pair(left: int) -> tuple[int, int, str] | None:
            joined = parts[left] + parts[after[left]] if after[left] >= 0 else None
            return (self.pieces[joined], left, joined) if joined in self.pieces else None

        waiting = [p for i in range(len(parts)) if (p := pair(i))]
        heapify(waiting)
        while waiting:
            _, left, joined = heappop(waiting)
            right = after[left] if parts[left] is not None else -1
            if right < 0 or parts[left] + parts[right] != joined:
                continue  # one of the two has been joined with another since
            parts[left], parts[right], after[left] = joined, None, after[right]
            if after[left] >= 0:
                before[after[left]] = left
            for at in (before[left], left):
                if at >= 0 and (p := pair(at)):
                    heappush(waiting, p)
        ids: list[int] = []
        for part in filter(None, parts):
            ids += [self.pieces[part]] if part in self.pieces else [b + BYTE_OFFSET for b in part.encode()]
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a text, without special tokens."""
        if not text:
            return []
        ids: list[int] = []
        for stretch in _STRETCHES.findall(SPACE + text.replace(" ", SPACE)):
            found = self.known.get(stretch)
            if found is None:
                found = self._merge(stretch)
                if len(stretch) <= REMEMBERED_LENGTH:
                    if len(self.known) >= REMEMBERED:
                        self.known.clear()
                    self.known[stretch] = found
            ids += found
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of ids: neighbouring byte ids are read together, special tokens give nothing.

        U+2581 becomes a space, and the space that encoding puts before a text is taken off.
        """
        if not self.names:
            self.names = {i: p.encode() for p, i in self.pieces.items()}
            self.names |= {b + BYTE_OFFSET: bytes([b]) for b in range(256)}
        text = b"".join([self.names.get(i, b"") for i in ids]).decode("utf-8", "replace")
        return text.replace(SPACE, " ").removeprefix(" ")


def piece_text(ids: str | Column, piece_vocab: DataFrame) -> Column:
    """The text of an id column; see :meth:`PieceVocabulary.decode`."""
    import pyarrow as pa

    ship_package(piece_vocab.sparkSession)
    pieces = {r["piece"]: int(r["piece_id"]) for r in piece_vocab.select("piece", "piece_id").collect()}
    held: list[PieceVocabulary] = []

    def decode(lists: pa.Array) -> pa.Array:
        if not held:
            held.append(PieceVocabulary(pieces))
        return pa.array([None if ids is None else held[0].decode(ids) for ids in lists.to_pylist()], pa.string())

    return arrow_function(decode, "string")(F.col(ids) if isinstance(ids, str) else ids)


def piece_ids(text: str | Column, piece_vocab: DataFrame) -> Column:
    """Ids of a text column: BOS, the text's ids and, for non-empty text, EOS.

    ``piece_vocab`` is a vocabulary (``piece, piece_id``), so it is small on any corpus.
    """
    import pyarrow as pa

    ship_package(piece_vocab.sparkSession)
    pieces = {r["piece"]: int(r["piece_id"]) for r in piece_vocab.select("piece", "piece_id").collect()}
    held: list[PieceVocabulary] = []

    def encode(texts: pa.Array) -> pa.Array:
        if not held:
            held.append(PieceVocabulary(pieces))
        ids = [None if t is None else [BOS_ID, *held[0].encode(t), EOS_ID] if t else [BOS_ID] for t in texts.to_pylist()]
        return pa.array(ids, pa.list_(pa.int32()))

    return arrow_function(encode, "array<int>")(F.col(text) if isinstance(text, str) else text)
