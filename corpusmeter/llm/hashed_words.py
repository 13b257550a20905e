"""Words of whole texts as 64-bit hashes, computed with numpy over Arrow buffers.

A word is a run of bytes between ASCII white space.  The hash of a word is a
polynomial over a random value per byte, taken from running sums, so a batch
of texts costs a few array operations whatever its number of words.  A-Z count
as a-z.  The text is worked through in pieces of bounded size, so memory stays
near the size of the text itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SEPARATORS = b" \t\n\r\x0b\x0c"
PIECE_BYTES = 1 << 16
BASE = 0x5851F42D4C957F2D


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(32)
    return x


def _byte_values() -> np.ndarray:
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += np.uint64(32)
    return mix(folded + np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, dtype=np.uint64)
    out[1:] = base
    return np.multiply.accumulate(out)


def powers_and_inverses(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base of all hashes, and their inverses modulo 2**64."""
    return _powers(BASE, n), _powers(pow(BASE, -1, 1 << 64), n)


def fold_latin(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with the capitals of Latin-1 (two bytes, the first 0xC3) in lower case."""
    capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    if len(capital):
        data = data.copy()
        data[capital] += 0x20
    return data


#: Thai, Lao, Burmese, Khmer, Japanese and Chinese characters, for a regular expression; and their UTF-8 by first byte: range of the second, length
UNSPACED = "\u0e00-\u0eff\u1000-\u107f\u1780-\u17ff\u3040-\u9fff\uf900-\ufaff\U00020000-\U00032fff"
UNSPACED_BYTES = [(0xE0, 0xB8, 0xBB, 3), (0xE1, 0x80, 0x81, 3), (0xE1, 0x9E, 0x9F, 3), (0xE3, 0x81, 0xBF, 3),
                  *((lead, 0x80, 0xBF, 3) for lead in range(0xE4, 0xEA)), (0xEF, 0xA4, 0xAB, 3), (0xF0, 0xA0, 0xB2, 4)]


def set_apart(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with a space on both sides of each character of a script written without spaces."""
    lengths = np.zeros((256, 256), dtype=np.int64)
    for lead, low, high, length in UNSPACED_BYTES:
        lengths[lead, low : high + 1] = length
    at = np.flatnonzero(lengths.any(axis=1)[data[:-1]])
    length = lengths[data[at], data[at + 1]]
    at, length = at[length > 0], length[length > 0]
    if not len(at):
        return data, offsets
    gaps = np.unique(np.concatenate([at, at + length]))
    return np.insert(data, gaps, 32), offsets + np.searchsorted(gaps, offsets, side="right")


class WordHasher:
    """Hashes words; with ``letters_only`` ASCII punctuation is ignored and
    Latin-1 capitals are folded too, so ``Élan,`` and ``élan`` are the same word.
    With ``characters`` each character of a script without spaces is a word.
    Words end at any of the ASCII ``separators``."""

    def __init__(self, letters_only: bool = False, characters: bool = False, separators: bytes = SEPARATORS):
        self.characters = characters
        self.values = _byte_values()
        self.separator = np.zeros(256, dtype=bool)
        self.separator[list(separators)] = True
        kept = np.ones(256, dtype=bool)
        if letters_only:
            for b in range(128):
                kept[b] = self.separator[b] or chr(b).isalnum()
        self.kept = None if kept.all() else kept
        self.powers, self.inverse = powers_and_inverses(PIECE_BYTES + 1)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words of the texts ``data[offsets[i]:offsets[i + 1]]``,
        and for each text the position of its first word (one more at the end)."""
        if self.characters:
            data, offsets = set_apart(data, offsets)
        if self.kept is not None:
            data = fold_latin(data)
            kept = self.kept[data]
            before = np.zeros(len(data) + 1, dtype=np.int64)
            np.cumsum(kept, out=before[1:])
            data, offsets = data[kept], before[offsets]
        n = len(data)
        first = np.zeros(n + 1, dtype=bool)
        first[offsets] = True
        hashes, starts_at = [], []
        at = 0
        while at < n:
            end = min(n, at + PIECE_BYTES)
            while end < n:  # end a piece between words; a longer word makes a longer piece
                gaps = np.flatnonzero(self.separator[data[at:end]])
                if len(gaps):
                    end = at + int(gaps[-1]) + 1
                    break
                end = min(n, 2 * end - at)
            if end - at >= len(self.powers):
                self.powers, self.inverse = powers_and_inverses(end - at + 1)
            piece = data[at:end]
            word = ~self.separator[piece]
            edge = first[at : end + 1]
            opens, closes = word.copy(), word.copy()
            opens[1:] &= ~word[:-1] | edge[1:-1]
            closes[:-1] &= ~word[1:] | edge[1:-1]
            opens, closes = np.flatnonzero(opens), np.flatnonzero(closes)
            sums = np.zeros(len(piece) + 1, dtype=np.uint64)
            np.cumsum(self.values[piece] * self.powers[: len(piece)], out=sums[1:])
            hashes.append(mix((sums[closes + 1] - sums[opens]) * self.inverse[opens]))
            starts_at.append(opens + at)
            at = end
        if not hashes:
            return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
        return np.concatenate(hashes), np.searchsorted(np.concatenate(starts_at), offsets)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offsets; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, size: int):
    """Runs of rows ``(first, last + 1)`` holding about ``size`` units, one row at least."""
    at, n = 0, len(offsets) - 1
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield at, min(end, n)
        at = min(end, n)


def shingles(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words within each text, and where each
    text's first one lies.  A shorter text with any word has one, of all its words."""
    counts = np.diff(starts)
    n = len(words)
    if n == 0:
        return words, np.zeros(len(starts), dtype=np.int64)
    row = np.repeat(np.arange(len(counts)), counts)
    ends = starts[1:][row]
    value = np.zeros(n, dtype=np.uint64)
    at = np.arange(n)
    for k in range(size):
        part = np.zeros(n, dtype=np.uint64)
        part[: max(n - k, 0)] = words[k:]
        part[at + k >= ends] = 0
        value = value * np.uint64(0x9E3779B97F4A7C15) + part
    keep = (at + size <= ends) | (at == starts[:-1][row])
    made = np.maximum(counts - size + 1, np.minimum(counts, 1))
    return mix(value[keep]), np.concatenate([[0], np.cumsum(made)])
