"""Token ids of whole texts, encoded with the ``tokenizers`` library inside Spark tasks.

A byte-level BPE first cuts a text into pieces (words with the space before
them, numbers, punctuation) and then encodes each piece by itself. So a piece
that has been seen before need not be encoded again: its ids are looked up. Most
texts are only split at spaces, and whole words are looked up: a few megabytes of
text at a time, so that a word is looked up once however often it is in them.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from corpusloom.session import ship_package

# Characters for which the cut below equals the library's own: white space whose kind is the same in
# every Unicode version, Latin letters and common punctuation. Texts with others are encoded whole.
_KNOWN = re.compile("[\\t\\n\\r -~\\xa1-\\xac\\xae-\\u024f\\u2010-\\u2027]*")
_LETTER, _NUMBER = "A-Za-z\\xaa\\xb5\\xba\\xc0-\\xd6\\xd8-\\xf6\\xf8-\\u024f", "0-9\\xb2\\xb3\\xb9\\xbc-\\xbe"

# The pieces of a byte-level BPE, with letters and numbers spelled out for the known characters.
_PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^\\s{_LETTER}{_NUMBER}]+"
                     "|\\s+(?!\\S)|\\s+")

# Words that a worker remembers, and as many again from before: those asked for since then stay.
REMEMBERED = 500_000

# Characters of the texts whose words are looked up together.
TOGETHER = 1 << 21

# White space with a space in it can be cut in two ways, depending on what follows. Texts with such places
# are cut into pieces at once; in all others, a word with the space before it is always cut alike.
_SPACES = ("  ", " \n", " \t", " \r")


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in the vocabulary: itself if it can be printed, else one from 256 on."""
    printed = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printed]
    return {b: 256 + n for n, b in enumerate(others)}


class _Memory(dict):
    """Ids by string, found by ``encode`` when they are first asked for, with room for so many."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode, self.before = encode, {}

    def __missing__(self, key: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.before = dict(self)
            self.clear()
        ids = self.before.get(key)
        if ids is None:
            ids = self.encode(key)
        self[key] = ids
        return ids


class PieceEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers, from a byte-level BPE file.

    They are the ids that the library gives by default, so the string of an added
    token inside a text is that token. Texts with such strings are encoded whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or r"(?!)")
        self.tokenize, self.letters = self.tokenizer.model.tokenize, _byte_letters()
        self.space = chr(self.letters[32])
        self.pieces = _Memory(self._piece)
        self.words = _Memory(self._word)

    def _piece(self, piece: str) -> bytes:
        # of the printed ASCII characters, only the space has a letter of its own
        plain = piece.isascii() and piece.isprintable()
        letters = piece.replace(" ", self.space) if plain else piece.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.tokenize(letters)]).tobytes()

    def _word(self, word: str) -> bytes:
        """What stands between two spaces, together with the space before it."""
        if word.isascii() and word.isalpha():
            return array("I", [t.id for t in self.tokenize(self.space + word)]).tobytes()
        pieces = _PIECES.findall(" " + word)
        if len(pieces) == 1:
            return self._piece(pieces[0])
        return b"".join([self.words[p[1:]] if p[0] == " " and len(p) > 1 else self.pieces[p] for p in pieces])

    def _start(self, text: str) -> tuple[bytes, str | None]:
        """Ids of the text up to its first space, and the words after that; of the whole text where words don't do."""
        if not _KNOWN.fullmatch(text) or self.added.search(text):
            ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            return np.array(ids, dtype="<u4").tobytes(), None
        if text.endswith(" ") or any(s in text for s in _SPACES):
            return b"".join(map(self.pieces.__getitem__, _PIECES.findall(text))), None
        first, space, words = text.partition(" ")
        return b"".join(map(self.pieces.__getitem__, _PIECES.findall(first))), words if space else None

    def _together(self, texts: list[str]) -> Iterator[bytes]:
        starts, rests = zip(*map(self._start, texts))
        words = pc.split_pattern(pa.array(rests, pa.large_string()), " ")
        coded = words.flatten().dictionary_encode()
        known = [self.words[w] for w in coded.dictionary.to_numpy(zero_copy_only=False).tolist()]
        # the ids of all different words in one array, from which those of each word are taken
        sizes = np.array([len(ids) // 4 for ids in known], dtype=np.int64)
        at = coded.indices.to_numpy()
        lengths = sizes[at]
        ends = np.cumsum(lengths)
        shift = (np.cumsum(sizes) - sizes)[at] - (ends - lengths)
        ids = np.frombuffer(b"".join(known), dtype="<u4")[np.arange(lengths.sum()) + np.repeat(shift, lengths)]
        n_words = np.cumsum(pc.list_value_length(words).fill_null(0).to_numpy())
        borders = np.concatenate([[0], ends])[np.concatenate([[0], n_words])].tolist()
        for start, begin, end in zip(starts, borders, borders[1:]):
            yield start + ids[begin:end].tobytes()

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text, one after another; none for null and empty texts."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(text or "")
            size += len(waiting[-1])
            if size >= TOGETHER:
                yield from self._together(waiting)
                waiting, size = [], 0
        if waiting:
            yield from self._together(waiting)


_LOADED: dict[str, PieceEncoder] = {}


def encoder(file_name: str) -> PieceEncoder:
    """This worker's encoder for a vocabulary file sent by :func:`send_vocabulary`."""
    if file_name not in _LOADED:
        _LOADED[file_name] = PieceEncoder(SparkFiles.get(file_name))
    return _LOADED[file_name]


def send_vocabulary(spark: SparkSession, path: str) -> str:
    """Send a vocabulary file to all executors, once; returns the name :func:`encoder` takes."""
    ship_package(spark)
    name = os.path.basename(path)
    if not any(os.path.basename(f) == name for f in spark.sparkContext.listFiles):
        spark.sparkContext.addFile(path)
    return name
