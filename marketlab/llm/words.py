"""Words of many documents in one flat layout, for vectorised text work in tasks.

A task receives documents in Arrow batches.  ``document_groups`` cuts a batch
into groups of a few megabytes, and ``Words`` finds every word of a group and a
64-bit hash of each, with no Python object per word.  Work that needs the words
themselves (such as tokenizing) then runs once per distinct word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

GROUP_BYTES = 2 << 20
HASH_BLOCK = 1 << 18

# ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes have equal hashes.

    Each eight bytes are mixed with their place in the span and then added up, so a
    span of any length needs memory for a block of it only.
    """
    eights = np.ndarray(len(data) + 1, "<u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,))

    def mixed(at: np.ndarray, left: np.ndarray, place: np.ndarray) -> np.ndarray:
        unused = np.uint64(8) * (8 - np.minimum(left, 8)).astype(np.uint64)
        return mix((eights[at] << unused) ^ mix(place.astype(np.uint64) + np.uint64(1)))

    sizes = ends - starts
    out = sizes.astype(np.uint64)
    some = np.flatnonzero(sizes > 0)
    out[some] += mixed(starts[some], sizes[some], np.zeros(1, np.int64))
    long = np.flatnonzero(sizes > 8)
    more = (sizes[long] - 1) // 8                       # eights after the first
    stops = np.cumsum(more)
    for begin in range(0, int(stops[-1]) if len(long) else 0, HASH_BLOCK):
        k = np.arange(begin, min(begin + HASH_BLOCK, int(stops[-1])))
        owner = np.searchsorted(stops, k, "right")
        place = k - (stops - more)[owner] + 1
        span = long[owner]
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        out[span[first]] += np.add.reduceat(mixed(starts[span] + 8 * place, sizes[span] - 8 * place, place), first)
    return mix(out)


class Words:
    """The words of several documents.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of document
    ``i`` are those numbered ``first[i]`` to ``first[i + 1] - 1``.
    """

    def __init__(self, texts: list[bytes], joins: np.ndarray | None = None):
        """Find the runs of bytes other than ASCII white space.

        With ``joins``, a table of byte pairs, a document is cut between each two
        bytes whose pair is false there, and its words make up its whole text.
        """
        joined = b"".join(texts)
        self.data = np.frombuffer(joined, np.uint8)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.offsets = np.concatenate(([0], np.cumsum(lengths)))
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        if joins is None:
            inside = ~IS_SPACE[self.data]
            before = np.concatenate(([False], inside))      # byte i - 1 is in a word
            after = np.concatenate((inside, [False]))       # byte i is in a word
            self.starts = np.flatnonzero(after & (edge | ~before))
            self.ends = np.flatnonzero(before & (edge | ~after))
        else:
            edge[1:-1] |= ~joins[self.data[:-1], self.data[1:]]
            cuts = np.flatnonzero(edge)
            self.starts, self.ends = cuts[:-1], cuts[1:]
        self.first = np.searchsorted(self.starts, self.offsets)
        self._joined = joined

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def document_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def distinct(self) -> tuple[np.ndarray, list[bytes]]:
        """The number of each word's distinct form, and the distinct forms.

        For words that make up the whole text, found with ``joins``.
        """
        offsets = np.append(self.starts, len(self.data)).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_binary(), len(self.starts),
                                      [None, pa.py_buffer(offsets), pa.py_buffer(self._joined)])
        encoded = words.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary.to_pylist()


def gather(parts: list[bytes], codes: np.ndarray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``parts[c]`` for each code, and the end of each within the result."""
    flat = np.frombuffer(b"".join(parts), dtype)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts)) // np.dtype(dtype).itemsize
    offsets = np.cumsum(lengths) - lengths
    sizes = lengths[codes]
    ends = np.cumsum(sizes)
    shift = np.repeat(offsets[codes] - (ends - sizes), sizes)
    return flat[shift + np.arange(len(shift))], ends


class Memo:
    """Remembers a function's results for recent words, in bounded memory.

    When ``limit`` results are held they become the older half, and the previous
    older half is dropped; a result in use moves back to the younger half.
    """

    def __init__(self, compute: Callable[[list[bytes]], list], limit: int = 150_000):
        self.compute, self.limit = compute, limit
        self.young: dict[bytes, object] = {}
        self.old: dict[bytes, object] = {}

    def __call__(self, words: list[bytes]) -> list:
        young, old = self.young, self.old
        found = [young.get(w) for w in words]
        rest = [i for i, v in enumerate(found) if v is None]
        unknown = []
        for i in rest:
            found[i] = old.get(words[i])
            if found[i] is None:
                unknown.append(i)
        for i, v in zip(unknown, self.compute([words[i] for i in unknown]), strict=True):
            found[i] = v
        if len(young) + len(rest) > self.limit:
            self.old, self.young = young, {}
        self.young.update((words[i], found[i]) for i in rest if len(words[i]) <= 64)
        return found


def limit_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send at most ``rows`` rows to Python at once, for the rest of the session.

    Spark's own limit is 10,000 rows, which can be gigabytes of long documents.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def document_groups(texts: pa.Array, limit: int = GROUP_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of documents of about ``limit`` bytes, each with the row it starts at.

    A null text counts as an empty one.
    """
    group: list[bytes] = []
    start = size = 0
    for i, text in enumerate(texts.cast(pa.large_binary())):
        value = text.as_py() or b""
        if group and size + len(value) > limit:
            yield start, group
            group, start, size = [], i, 0
        group.append(value)
        size += len(value)
    if group:
        yield start, group
