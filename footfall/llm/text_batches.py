"""Texts of Arrow batches as byte arrays, and their words as 64-bit hashes, without a loop over texts.

A word is a run of letters a-z, digits and characters above ASCII, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 2 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Texts:
    """Some rows of a batch: `data[offsets[i]:offsets[i + 1]]` are the UTF-8 bytes of text i; null counts as empty."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The batches cut into runs of whole rows with about `max_bytes` of text; a longer text stands alone."""
    for batch in batches:
        at = 0
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        while at < len(texts):
            offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
            own = offsets[at:end + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[own[0]:own[-1]]
            yield Texts(batch.slice(at, end - at), data, own - own[0])
            at = end


def with_column(rows: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """The rows with a column replaced or added."""
    at = rows.schema.get_field_index(name)
    return rows.set_column(at, name, values) if at >= 0 else rows.append_column(name, values)


def extended_schema(df: DataFrame, **new: str) -> T.StructType:
    """The schema of `df` with columns replaced or added, by name and type."""
    types = {name: T.DataType.fromDDL(kind) for name, kind in new.items()}
    fields = [T.StructField(f.name, types.pop(f.name, f.dataType)) for f in df.schema]
    return T.StructType(fields + [T.StructField(name, kind) for name, kind in types.items()])


def _seeded(n: int, seed: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(seed)).integers(1, 2**64 - 1, n, np.uint64)


def _byte_values() -> np.ndarray:
    """A random value per word byte, the same for both cases of a letter; 0 for other bytes."""
    values = _seeded(256, 20)
    word = np.zeros(256, bool)
    word[0x30:0x3A] = word[0x61:0x7B] = word[0x80:] = True
    values[~word] = 0
    values[0x41:0x5B] = values[0x61:0x7B]
    return values


VALUES = _byte_values()
IS_WORD = VALUES > 0
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        inverse = np.uint64(pow(int(BASE), -1, 2**64))
        size = max(n, SLICE_BYTES)
        for k, base in enumerate((BASE, inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """All words of some texts in order; text i has those from `first[i]` to before `first[i + 1]`."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def words_of(texts: Texts) -> Words:
    data, n = texts.data, len(texts.data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(texts) + 1, np.int64))
    inside = IS_WORD[data]
    breaks = texts.offsets[(texts.offsets > 0) & (texts.offsets < n)]
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    begin[breaks] |= inside[breaks]
    end[:-1] &= ~inside[1:]
    end[breaks - 1] |= inside[breaks - 1]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    up, down = powers(n)
    sums = np.empty(n + 1, np.uint64)
    sums[0] = 0
    np.cumsum(VALUES[data] * up, out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, texts.offsets))


def word_hashes(words: list[str]) -> np.ndarray:
    """The hash of each given word, as `words_of` makes it."""
    data = [w.encode() for w in words]
    offsets = np.cumsum([0, *map(len, data)])
    found = words_of(Texts(pa.RecordBatch.from_pylist([]), np.frombuffer(b"".join(data), np.uint8), offsets))
    if len(found.hashes) != len(words):
        raise ValueError("each entry must be one word")
    return found.hashes


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of `size` words, and where each text's runs begin.

    A text of fewer words, but at least one, has one run of all its words.
    """
    count = np.diff(words.first)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    text = np.repeat(np.arange(len(count)), runs)
    at = words.first[text] + np.arange(first[-1]) - first[text]
    length = np.minimum(count[text], size)
    out = length.astype(np.uint64)
    for k in range(size):
        out = out * BASE + np.where(k < length, padded[at + k], np.uint64(0))
    return mixed(out), first
