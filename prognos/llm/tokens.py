"""Token ids of whole texts with a given vocabulary file of the ``tokenizers`` library.

The tokenizers this is used with split at white space, so a text's ids are the ids of its
white-space separated pieces in turn.  A worker therefore keeps the ids of pieces
it has seen; words recur far more often than texts.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Pieces remembered per worker (about 200 bytes each) before it starts afresh.
CACHE_PIECES = 1_000_000
_MARKS = b".,;:!?|"


def _byte_letters() -> dict[int, str]:
    """Printable stand-ins for bytes in byte-level vocabularies: printable Latin-1 bytes stand for themselves."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Encoder(dict):
    """Maps a piece of text (UTF-8 without white space, ASCII capitals lowered) to its ids as little-endian uint32."""

    def __init__(self, definition: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.letters = _byte_letters()

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) >= CACHE_PIECES:
            self.clear()
        stem = piece.rstrip(_MARKS)
        if stem and len(stem) < len(piece) and stem.isalpha():
            ids = self[stem] + self[piece[len(stem):]]
        else:
            ids = self._ids(piece)
        self[piece] = ids
        return ids

    def _ids(self, piece: bytes) -> bytes:
        text = piece.decode()
        # A plain lower-case word is one unit for the model, which skips the normaliser and splitter.
        if text.isalpha() and (text.isascii() or (text == text.lower() and unicodedata.is_normalized("NFC", text))):
            found = [t.id for t in self.tokenizer.model.tokenize(piece.decode("latin-1").translate(self.letters))]
        else:
            found = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(found, dtype="<u4").tobytes()

    def encode(self, text: bytes) -> bytes:
        """Ids of a whole text, the same as the library gives for it."""
        if b"<|" in text:                          # may name a special token, which is case-sensitive
            return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, dtype="<u4").tobytes()
        return b"".join(map(self.__getitem__, text.lower().split()))


@lru_cache(maxsize=2)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def share(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file's content for the tasks; only the driver needs the file."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encoder(shared: Broadcast) -> Encoder:
    """The worker's encoder, kept between tasks."""
    return _encoder(shared.value)
