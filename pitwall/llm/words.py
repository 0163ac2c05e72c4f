"""Words of Arrow string columns as 64-bit hashes, a batch at a time, without Python strings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; temporary arrays take about 40 times as much.
BLOCK = 1 << 17
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
MIX = np.uint64(0xBF58476D1CE4E5B9)

#: Text worked on at a time; its words' arrays take about 20 times as much.
SLICE_BYTES = 4 << 20

#: Byte table that keeps every byte but turns ASCII white space into separators (0).
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[[9, 10, 11, 12, 13, 32]] = 0
#: The same with A-Z lower-cased.
LOWERED = np.where((PLAIN >= 65) & (PLAIN <= 90), PLAIN + 32, PLAIN).astype(np.uint8)
#: A-Z lower-cased and ASCII punctuation dropped to separators.
FOLDED = np.array([0 if b < 128 and not chr(b).isalnum() else ord(chr(b).lower()) if b < 128 else b
                   for b in range(256)], dtype=np.uint8)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * MIX
    return h ^ (h >> np.uint64(29))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[:1] = 1
    return np.multiply.accumulate(out)


def row_slices(texts: pa.Array) -> list[tuple[int, int]]:
    """(first row, rows) of parts with about SLICE_BYTES of text each; a longer text stands alone."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    borders = np.flatnonzero(np.diff(ends // SLICE_BYTES, prepend=0))
    firsts = np.unique(np.concatenate([[0], borders])) if len(texts) else np.zeros(0, int)
    return list(zip(firsts.tolist(), np.diff(np.append(firsts, len(texts))).tolist()))


def sliced(batches, column: str):
    """Cut record batches into parts with about SLICE_BYTES of text in `column`."""
    for batch in batches:
        for first, rows in row_slices(batch.column(column)):
            yield batch.slice(first, rows)


@dataclass
class Words:
    """Words of all rows in order; row i has those from first[i] to first[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray

    def text(self, words: np.ndarray) -> bytes:
        """The given words, joined by one space."""
        data = memoryview(self.data)
        return b" ".join([data[a:b] for a, b in zip(self.starts[words].tolist(), self.ends[words].tolist())])

    def cut(self, words: np.ndarray) -> bytes:
        """The given words with the white space between them; where others are left out, a line break wins."""
        if len(words) == 0:
            return b""
        data, gaps = memoryview(self.data), np.flatnonzero(np.diff(words) != 1)
        first, last = words[np.append(0, gaps + 1)], words[np.append(gaps, len(words) - 1)]
        parts = [bytes(data[self.starts[first[0]]: self.ends[last[0]]])]
        for end, start, stop in zip(last, first[1:], last[1:]):
            after, before = (bytes(data[self.ends[w]: self.starts[w + 1]]) for w in (end, start - 1))
            parts += [after if b"\n" in after and b"\n" not in before else before, bytes(data[self.starts[start]: self.ends[stop]])]
        return b"".join(parts)


def split_words(texts: pa.Array, table: np.ndarray = PLAIN) -> Words:
    """Split every text (NULL: empty) at the bytes that `table` maps to 0 and hash the words."""
    texts = (texts if pa.types.is_large_string(texts.type) else texts.cast(pa.large_string())).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0]: offsets[-1]] if raw and len(texts) else PLAIN[:0]
    borders = offsets - offsets[0] if len(texts) else np.zeros(1, np.int64)
    mapped = table[data]
    inside = np.concatenate([[False], mapped != 0, [False]])
    # A word starts where a separator or another row's end is before it.
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[borders] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    hashes = np.empty(len(starts), dtype=np.uint64)
    up = down = powers(BASE, 0)
    at = 0
    while at < len(starts):
        # Whole words only: at least one, however long.
        upto = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK)))
        begin, end = starts[at], ends[upto - 1]
        if len(up) < end - begin:
            up, down = powers(BASE, end - begin), powers(INVERSE, end - begin)
        sums = np.zeros(end - begin + 1, dtype=np.uint64)
        np.cumsum((mapped[begin:end] + MIX) * up[: end - begin], out=sums[1:])
        a, b = starts[at:upto] - begin, ends[at:upto] - begin
        # Scaled back to its start, a word has one sum wherever it stands.
        hashes[at:upto] = mixed((sums[b] - sums[a]) * down[a])
        at = upto
    return Words(hashes, starts, ends, np.searchsorted(starts, borders), data)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of `width` consecutive words."""
    n = max(0, len(words) - width + 1)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        total = total * BASE + words[i: i + n]
    return mixed(total)
