"""Words of whole texts as NumPy arrays: boundaries and 64-bit hashes, for many texts at once.

Everything here works on the raw UTF-8 bytes of an Arrow column, so a batch of
documents is handled by a few array operations and no per-word Python code.
Arithmetic on hashes wraps modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in chunks of about this many bytes (a longer text is a chunk of its own).
CHUNK_BYTES = 2 << 20

BYTE_BASE = 0x9E3779B97F4A7C15
GRAM_BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def _table(word_bytes) -> np.ndarray:
    t = np.zeros(256, dtype=bool)
    t[list(word_bytes)] = True
    return t


#: Words are runs of anything but ASCII white space.
SPACED = _table(b for b in range(256) if b != 0x20 and not 0x09 <= b <= 0x0D)
#: Words are runs of ASCII digits, ASCII letters and all non-ASCII characters.
ALNUM = _table(b for b in range(256) if b >= 0x80 or chr(b).isalnum())
#: Maps ASCII capitals to small letters and leaves every other byte alone.
LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)


@dataclass
class Words:
    """Words of a run of texts. Word i spans data[start[i]:end[i]]; text t owns words first[t]:first[t+1]."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_end(self) -> np.ndarray:
        """For each word, the index after the last word of its text."""
        return np.repeat(self.first[1:], self.counts)


def as_bytes(column: pa.Array) -> pa.LargeBinaryArray:
    """A text column as binary, NULL as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_binary()), b"")


def chunks(texts: pa.LargeBinaryArray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``size`` bytes; each range has at least one row."""
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield at, min(to, len(texts))
        at = to


def split_words(texts: pa.LargeBinaryArray, word_bytes: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Finds the words of every text of the (sliced) column."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, dtype=np.uint8)
    data = data[offsets[0]: offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = word_bytes[data]
    after_gap = np.ones(len(data) + 1, dtype=bool)
    after_gap[1:] = ~inside[:-1]
    after_gap[offsets] = True                      # a text's first byte never continues a word
    start = np.flatnonzero(inside & after_gap)
    before_gap = np.ones(len(data) + 1, dtype=bool)
    before_gap[:-1] = ~inside[1:]
    before_gap[offsets[1:][offsets[1:] > 0] - 1] = True
    end = np.flatnonzero(inside & before_gap) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection that spreads every input bit over the whole hash (64-bit finaliser)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, BYTE_BASE, dtype=np.uint64)
    down = np.full(n, pow(BYTE_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def byte_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial sums of the bytes, and the factors that make a span's sum position-free."""
    size = 1 << max(12, int(len(data)).bit_length())
    up, down = _powers(size)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=total[1:])
    return total, down


def word_hashes(words: Words) -> np.ndarray:
    """One 64-bit hash per word, the same for equal words anywhere."""
    total, down = byte_sums(words.data)
    spans = (total[words.end] - total[words.start]) * down[words.start]
    return mix(spans + (words.end - words.start).astype(np.uint64))


def gram_hashes(hashes: np.ndarray, n: int, base: int = GRAM_BASES[0]) -> np.ndarray:
    """Hash of the ``n`` consecutive words from each position on (shorter by ``n - 1``); ignores text borders."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    out, done = None, 0
    power, size = hashes, 1                        # hashes of `size` words, doubled step by step
    while True:
        if n & size:
            if out is None:
                out = power
            else:
                m = len(hashes) - done - size + 1
                out = out[:m] * np.uint64(pow(base, size, 1 << 64)) + power[done: done + m]
            done += size
        if done == n:
            return mix(out)
        m = len(power) - size
        power = power[:m] * np.uint64(pow(base, size, 1 << 64)) + power[size: size + m]
        size *= 2


def sliding(values: np.ndarray, n: int, pick=np.minimum) -> np.ndarray:
    """``pick`` over each run of ``n`` consecutive values (shorter by ``n - 1``)."""
    if len(values) < n:
        return values[:0]
    out, size = values, 1
    while size * 2 <= n:
        out = pick(out[:-size], out[size:])
        size *= 2
    rest = n - size
    return pick(out[: len(out) - rest], out[rest:]) if rest else out
