"""How the tokens of two tokenizers correspond, with counts over all documents.

Both tokenizers cut a text into bytes.  Where tokens of both end at the same byte, a group
ends, and every token of one side in a group is linked with every token of the other.  A
pair of linked ids counts once for each document that holds it.

The pairs of all documents don't fit in memory, so they are counted outside of it:

1. Tasks collect the pairs of some documents, sort them, and cut them by the id of the
   first tokenizer into compressed runs, one for each partition of the ids.
2. Each partition's runs are merged through a heap in order of that id.  When all pairs of
   an id have passed, their counts and the highest one are final, and every run gets back
   a list of what its own pairs came to.
3. These lists meet the runs' documents again, which add them up.

A run holds each pair once with the number of its documents, so a pair or id that most
documents share is no longer than others in the merge.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from heapq import heapify, heappop, heapreplace
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlab.llm.words import Memo, Words, document_groups, gather, limit_batches
from marketlab.session import new_output_dir

MARK = "▁"
# A pair of ids as one number: the first tokenizer's id, then the other's.
SHIFT = np.uint64(24)
LOW = np.uint64((1 << 24) - 1)
# Links that a task collects before it writes runs, and the most documents of a run: with
# the number of its document behind it, a pair still is one number.
RUN_LINKS = 4_000_000
PLACE = np.uint64(22)

# Any white space but ASCII's.
OTHER_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")

STORED = ("run long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
          "part int, pairs binary, documents binary")
SUMS = "run long, place int, n_best long, count_sum long"


def _byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary writes for each byte.

    Printable bytes of Latin-1 stand for themselves, the others for letters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _joins(strict: bool) -> np.ndarray:
    """Which bytes stay together when a text is cut into parts.

    Neither tokenizer joins a word to the space after it, so a space begins a new part
    unless white space stands before it.  With ``strict``, bytes that can end white space
    of more than one byte count as such.
    """
    joins = np.ones((256, 256), bool)
    joins[33:127, ord(" ")] = False
    joins[128:192, ord(" ")] = strict
    return joins


class Table(NamedTuple):
    """Byte strings by id, end to end."""
    data: np.ndarray
    begins: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, strings: list[bytes]) -> Table:
        sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        return cls(np.frombuffer(b"".join(strings), np.uint8), np.cumsum(sizes) - sizes, sizes)

    def join(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strings of ``ids`` end to end, and where each one ends."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.data[np.repeat(self.begins[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ids) else 0)], ends


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids, and how many there are up to the end of each list."""
    return np.fromiter(chain.from_iterable(ids), np.int64), np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))


def _slices(data: np.ndarray, ends: np.ndarray) -> list[bytes]:
    whole, bounds = data.tobytes(), (ends * data.itemsize).tolist()
    return [whole[a:b] for a, b in zip([0, *bounds], bounds, strict=False)]


class Aligner:
    """Groups, links and their text for parts of documents, worked out once per part."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.first = Tokenizer.from_str(byte_level)
        self.first.encode_special_tokens = True
        letters, vocabulary = _byte_letters(), self.first.get_vocab(False)
        first = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            first[i] = bytes(letters[c] for c in token if c in letters)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        second = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(MARK, " ").encode()
                  for i in range(self.second.get_piece_size()) for p in [self.second.id_to_piece(i)]]
        if len(first) > 1 << 18 or len(second) > 1 << 24:
            raise ValueError("the vocabularies are too large for pairs of 42 bits")
        self.first_bytes, self.second_bytes = Table.of(first), Table.of(second)
        self.numerals = Table.of([b"%d," % i for i in range(max(len(first), len(second)))])
        self.lone_mark = self.second.piece_to_id(MARK)
        self.memo = Memo(self._align)
        self.plain, self.strict = _joins(False), _joins(True)

    def _align(self, parts: list[bytes]) -> list[tuple[bytes, bytes, bytes]]:
        """For each part its links, its numbers of tokens and groups, and its groups as text."""
        if not parts:
            return []
        texts = [p.decode() for p in parts]
        a, a_stops = _flat([e.ids for e in self.first.encode_batch_fast(texts, add_special_tokens=False)])
        # The second tokenizer puts the space before a text itself, but leaves an empty one alone.
        b, b_stops = _flat([ids or [self.lone_mark] for ids in self.second.encode([t[1:] for t in texts], num_threads=1)])
        (a_bytes, a_ends), (b_bytes, b_ends) = self.first_bytes.join(a), self.second_bytes.join(b)
        whole = b"".join(parts)
        if a_bytes.tobytes() != whole or b_bytes.tobytes() != whole:
            same = [x == y == z for x, y, z in zip(_slices(a_bytes, a_ends[a_stops - 1]), _slices(b_bytes, b_ends[b_stops - 1]),
                                                   parts, strict=True)]
            others = iter(self._align([p for p, ok in zip(parts, same, strict=True) if ok]))
            lost = b"", np.array([0, 0, 0, 1], np.int64).tobytes(), b""
            return [next(others) if ok else lost for ok in same]

        # As tokens of both end with each part, all parts can be treated as one text.
        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)
        partners = np.bincount(b_group)
        first_partner = np.cumsum(partners) - partners
        times = partners[a_group]
        links = np.cumsum(times)
        partner = np.repeat(first_partner[a_group] - links + times, times) + np.arange(links[-1])
        pairs = np.repeat(a, times).astype(np.uint64) << SHIFT | b[partner].astype(np.uint64)

        side = np.concatenate((2 * a_group, 2 * b_group + 1))
        order = np.argsort(side, kind="stable")
        side = side[order]
        text, stops = self.numerals.join(np.concatenate((a, b))[order])
        last = np.flatnonzero(np.diff(side, append=-1))
        text[stops[last] - 1] = np.where(side[last] % 2, ord(";"), ord("|"))

        groups = a_group[a_stops - 1] + 1
        numbers = np.zeros((len(parts), 4), np.int64)
        for k, total in enumerate((a_stops, b_stops, groups)):
            numbers[:, k] = np.diff(total, prepend=0)
        return list(zip(_slices(pairs, links[a_stops - 1]), [n.tobytes() for n in numbers],
                        _slices(text, stops[a_stops + b_stops - 1]), strict=True))

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
        """Links of all texts and the text of each, and each text's four numbers and digest.

        The numbers are tokens of both sides, groups, and links.  Texts that a tokenizer
        doesn't give back byte for byte have none.
        """
        strict = any(OTHER_SPACE.search(t.decode()) for t in texts if not t.isascii())
        words = Words([b" " + t if t else b"" for t in texts], self.strict if strict else self.plain)
        codes, forms = words.distinct()
        links, numbers, groups = zip(*self.memo(forms), strict=True) if forms else ((), (), ())
        table = np.frombuffer(b"".join(numbers), np.int64).reshape(-1, 4)
        total = np.concatenate((np.zeros((1, 4), np.int64), np.cumsum(table[codes], axis=0)))[words.first]
        found = np.diff(total, axis=0)
        same = found[:, 3] == 0
        flat, ends = gather(list(links), codes, np.uint64)
        sizes = np.diff(np.concatenate(([0], ends))[words.first])
        owner = np.repeat(np.arange(len(texts)), sizes)
        if not same.all():
            kept = same[owner]
            flat, owner = flat[kept], owner[kept]
        found[:, 3] = sizes
        found[~same] = 0
        said, stops = gather(list(groups), codes, np.uint8)
        bounds = np.concatenate(([0], stops))[words.first].tolist()
        digests = [hashlib.sha256(said[a:b - 1]).hexdigest() if b > a and ok else ""
                   for a, b, ok in zip(bounds[:-1], bounds[1:], same.tolist(), strict=True)]
        return flat, owner, found, digests


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of numbers, compressed one after the other."""
    codec, out = pa.Codec("zstd", compression_level=1), []
    for column in columns:
        packed = codec.compress(column.tobytes(), asbytes=True)
        out += [np.array([len(packed), column.nbytes], np.int64).tobytes(), packed]
    return b"".join(out)


def _unpack(data: bytes, *kinds: str) -> Iterator[np.ndarray]:
    at = 0
    for kind in kinds:
        packed, size = np.frombuffer(data, np.int64, 2, at).tolist()
        at += 16 + packed
        yield np.frombuffer(pa.decompress(data[at - packed:at], size, "zstd", asbytes=True) if size else b"", kind)


def _runs(run: int, links: np.ndarray, places: np.ndarray, parts: int) -> pa.RecordBatch:
    """The sorted pairs of some documents, cut into one run for each partition.

    ``pairs`` has each different pair, as its distance from the one before, and the number
    of its documents; ``documents`` has these numbers, the documents, and their links.
    """
    both = np.sort(links << PLACE | places.astype(np.uint64))
    new = np.flatnonzero(np.concatenate(([True], both[1:] != both[:-1])))
    times = np.diff(np.append(new, len(both))).astype(np.uint32)
    links, places = both[new] >> PLACE, (both[new] & ((np.uint64(1) << PLACE) - np.uint64(1))).astype(np.uint32)
    begins = np.flatnonzero(np.concatenate(([True], links[1:] != links[:-1])))
    holders = np.diff(np.append(begins, len(links))).astype(np.uint32)
    pairs = links[begins]
    owner = (pairs >> SHIFT).astype(np.int64) % parts
    of_record = np.repeat(owner, holders)
    rows = []
    by_part, record_part = np.argsort(owner, kind="stable"), np.argsort(of_record, kind="stable")
    cuts, record_cuts = (np.searchsorted(x, np.arange(parts + 1)) for x in (owner[by_part], of_record[record_part]))
    for part in np.unique(owner).tolist():
        mine, records = by_part[cuts[part]:cuts[part + 1]], record_part[record_cuts[part]:record_cuts[part + 1]]
        rows.append((part, _pack(np.diff(pairs[mine], prepend=np.uint64(0)), holders[mine]),
                     _pack(holders[mine], places[records], times[records])))
    part, first, second = zip(*rows, strict=True)
    return _stored(len(rows), run=pa.array([run] * len(rows), pa.int64()), part=pa.array(part, pa.int32()),
                   pairs=pa.array(first, pa.binary()), documents=pa.array(second, pa.binary()))


def _stored(rows: int, **columns: pa.Array) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in STORED.split(", ")]
    return pa.RecordBatch.from_arrays([columns[n] if n in columns else pa.nulls(rows, types[t]) for n, t in fields],
                                      [n for n, _ in fields])


def _align_batches(batches: Iterator[pa.RecordBatch], byte_level: str, pieces: bytes, parts: int,
                   run_links: int) -> Iterator[pa.RecordBatch]:
    """A row for each document, and after every few million links their runs."""
    align = _aligner(byte_level, pieces)
    run, place, held, size = TaskContext.get().partitionId() << 32, 0, [], 0
    for batch in batches:
        for start, group in document_groups(batch.column(1)):
            links, owner, numbers, digests = align(group)
            n = len(group)
            places = np.arange(place, place + n, dtype=np.int32)
            yield _stored(n, run=pa.array([run] * n, pa.int64()), place=pa.array(places),
                          doc_id=batch.column(0).slice(start, n), groups_sha256=pa.array(digests, pa.string()),
                          **{name: pa.array(numbers[:, k]) for k, name in enumerate(("n_a", "n_b", "n_groups", "n_links"))})
            held.append((links, places[owner]))
            place, size = place + n, size + len(links)
            if size >= run_links or place >> 21:
                if size:
                    yield _runs(run, *map(np.concatenate, zip(*held, strict=True)), parts)
                run, place, held, size = run + 1, 0, [], 0
    if size:
        yield _runs(run, *map(np.concatenate, zip(*held, strict=True)), parts)


def _merge(runs: list[bytes]) -> list[np.ndarray]:
    """For each run, the count of each of its pairs times two, plus one if none of its first id's is higher."""
    pairs, holders, begins = [], [], []
    for data in runs:
        steps, counts = _unpack(data, "<u8", "<u4")
        pairs.append(np.cumsum(steps))
        holders.append(counts)
        begins.append(np.flatnonzero(np.diff(pairs[-1] >> SHIFT, prepend=LOW)).tolist() + [len(steps)])
    results = [np.zeros(len(p), np.uint64) for p in pairs]
    heap = [(int(p[0] >> SHIFT), k, 0) for k, p in enumerate(pairs)]
    heapify(heap)
    while heap:
        side, slices = heap[0][0], []
        while heap and heap[0][0] == side:
            _, k, at = heap[0]
            begin, end = begins[k][at], begins[k][at + 1]
            slices.append((k, begin, end))
            if end < len(pairs[k]):
                heapreplace(heap, (int(pairs[k][end] >> SHIFT), k, at + 1))
            else:
                heappop(heap)
        if len(slices) == 1:
            k, begin, end = slices[0]
            counts = holders[k][begin:end].astype(np.uint64)
            results[k][begin:end] = counts * 2 + (counts == counts.max())
            continue
        forms, where = np.unique(np.concatenate([pairs[k][a:b] for k, a, b in slices]), return_inverse=True)
        counts = np.bincount(where, np.concatenate([holders[k][a:b] for k, a, b in slices]), len(forms)).astype(np.uint64)
        values, at = (counts * 2 + (counts == counts.max()))[where], 0
        for k, begin, end in slices:
            results[k][begin:end] = values[at:at + end - begin]
            at += end - begin
    return results


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, rows in groupby(_rows(batches), key=lambda row: row[0]):
        _, numbers, runs = zip(*rows, strict=True)
        for number, counts in zip(numbers, _merge(runs), strict=True):
            yield pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), pa.array([part], pa.int32()), pa.array([_pack(counts)], pa.binary()),
                 pa.array([None], pa.binary())], ["run", "part", "counts", "documents"])


def _sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of the links of each document of a run."""
    for run, rows in groupby(_rows(batches), key=lambda row: row[0]):
        best = total = np.zeros(0, np.int64)
        for _, pair in groupby(rows, key=lambda row: row[1]):
            (*_, counts, _), (*_, documents) = sorted(pair, key=lambda row: row[2] is None)
            values, = _unpack(counts, "<u8")
            holders, places, times = _unpack(documents, "<u4", "<u4", "<u4")
            values, times = np.repeat(values, holders).astype(np.int64), times.astype(np.int64)
            size = max(len(best), int(places.max()) + 1)
            best, total = (np.pad(x, (0, size - len(x))) for x in (best, total))
            np.add.at(best, places, times * (values & 1))
            np.add.at(total, places, times * (values >> 1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(best), run, np.int64)), pa.array(np.arange(len(best), dtype=np.int32)),
             pa.array(best), pa.array(total)], ["run", "place", "n_best", "count_sum"])


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, id_column: str = "doc_id",
                 text_column: str = "text", run_links: int = RUN_LINKS) -> DataFrame:
    """How each document's tokens correspond, and how usual its pairs are in all documents.

    The first tokenizer is a byte-level one of the ``tokenizers`` library and gets the text
    with a space before it; the second is a SentencePiece model, which puts one there
    itself.  Per document: tokens of both (``n_a``, ``n_b``), ``n_groups``, ``n_links``,
    links whose count is the highest of their first id, ties included (``n_best``), the sum
    of the links' counts (``count_sum``), and the digest of the groups as ids.

    One row per input row, which counts as a document of its own, repeated and null ids
    included.  ``run_links`` is how many links a task holds at least before it writes them as
    runs.  Texts that are null, empty or not given back by both tokenizers have no
    tokens and an empty digest.  Other input columns are not read.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    with open(byte_level_file, encoding="utf-8") as f:
        byte_level = json.dumps(json.load(f))
    with open(piece_file, "rb") as f:
        pieces = f.read()
    work = new_output_dir(spark, "token-alignment")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")) \
        .mapInArrow(partial(_align_batches, byte_level=byte_level, pieces=pieces, parts=parts,
                            run_links=run_links), STORED) \
        .write.parquet(f"{work}/aligned")
    stored = spark.read.parquet(f"{work}/aligned")
    runs = stored.where("part is not null")
    counts = runs.select("part", "run", "pairs").repartition(parts, "part").sortWithinPartitions("part", "run") \
        .mapInArrow(_merge_batches, "run long, part int, counts binary, documents binary")
    sums = counts.union(runs.select("run", "part", F.lit(None).cast("binary"), "documents")) \
        .repartition(parts, "run").sortWithinPartitions("run", "part").mapInArrow(_sum_batches, SUMS)
    return stored.where("part is null").join(sums, ["run", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")),
        "groups_sha256")
