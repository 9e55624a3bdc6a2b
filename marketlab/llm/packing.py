"""Packing of tokenized documents into as few fixed-length sequences as possible.

Documents are cut only where they exceed the sequence length.  The pieces are
packed in rounds: each task packs its own share best-fit, largest first; full and
nearly full sequences are done, and the others go on as items of the next round,
where fewer tasks pack them together.  A task never gets more than a set number of
items.  Two sequences can only become one if one of them is at most half full, and a
task leaves at most one of these.  So where no fewer tasks could hold all open
sequences, only the half-empty ones go on, with as many of the roomiest others.  The
rounds end when no two sequences fit together.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlab.llm.words import IS_SPACE, Memo, Words, document_groups, gather, limit_batches
from marketlab.session import new_output_dir

# The pre-tokenizer for which words can be cut at ASCII character classes.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

PIECE_FIELDS = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _class_joins() -> np.ndarray:
    """Byte pairs that can stand within one word of ``WORD_PATTERN``.

    ASCII letters, digits and other characters part; an apostrophe stays with what
    follows, and so does a non-ASCII character with what stands beside it, other
    than white space.
    """
    kind = np.array([1 if chr(i).isalpha() else 2 if chr(i).isdigit() else 3 for i in range(128)])
    joins = np.ones((256, 256), bool)
    joins[:128, :128] = (kind[:, None] == kind[None, :]) & (kind[None, :] != 2)
    joins[ord("'"), :128] = True
    joins[IS_SPACE, :] = joins[:, IS_SPACE] = False
    return joins


class IdEncoder:
    """Ids of texts by the ``tokenizers`` library, called once per distinct word."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        self.special = [t["content"].encode() for t in spec["added_tokens"]]
        self.by_word = WORD_PATTERN in json.dumps(spec["pre_tokenizer"]).encode().decode("unicode_escape") \
            and '"Lowercase"' in json.dumps(spec["normalizer"])
        self.joins = _class_joins()
        self.memo = Memo(self._encode_words)

    def _encode_text(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4")

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode many words in one call, as a text with spaces between them."""
        found = []
        for at in range(0, len(words), 500):
            batch = [w.decode().strip(" \t\n\v\f\r") for w in words[at:at + 500]]
            begins = np.cumsum([0, *(len(w) + 1 for w in batch)])
            encoded = self.tokenizer.encode(" ".join(batch), add_special_tokens=False)
            ids = np.array(encoded.ids, "<u4")
            places = np.array(encoded.offsets, np.int64).reshape(-1, 2)[:, 0]
            bounds = np.searchsorted(places, begins).tolist()
            found += [ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return found

    def __call__(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """The ids of each text, without special tokens at its ends."""
        if not self.by_word:
            yield from map(self._encode_text, texts)
            return
        whole = {i for i, t in enumerate(texts) if any(s in t for s in self.special)}
        words = Words([b"" if i in whole else t.lower() for i, t in enumerate(texts)], self.joins)
        codes, forms = words.distinct()
        ids, ends = gather(self.memo(forms), codes, "<u4")
        bounds = np.concatenate(([0], ends))[words.first]
        for i, text in enumerate(texts):
            yield self._encode_text(text) if i in whole else ids[bounds[i]:bounds[i + 1]]


@lru_cache(maxsize=2)
def _encoder(definition: str) -> IdEncoder:
    return IdEncoder(definition)


def _piece_batches(batches: Iterator[pa.RecordBatch], definition: str, length: int,
                   end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(definition)
    end = np.array([end_id], "<u4")
    for batch in batches:
        ids = batch.column(0).to_pylist()
        rows: list[tuple] = []
        for start, group in document_groups(batch.column(1)):
            for i, tokens in enumerate(encoder(group), start):
                tokens = np.concatenate((tokens, end))
                rows += [(ids[i], at // length, at, len(part := tokens[at:at + length]),
                          zlib.crc32(part)) for at in range(0, len(tokens), length)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
            ["doc_id", "piece", "start", "length", "ids_crc32"])


def document_pieces(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 0,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's tokens and ``end_id``, cut into pieces of at most ``length``.

    ``start`` is the number of the document's ids before the piece, and ``ids_crc32``
    the checksum of its ids as little-endian 32-bit integers.  A null or empty text
    has one piece with only ``end_id``.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    limit_batches(docs.sparkSession)
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column)) \
        .mapInArrow(partial(_piece_batches, definition=definition, length=length, end_id=end_id),
                    PIECE_FIELDS)


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item: largest items first, each into the fullest bin it fits."""
    space: list[list[int]] = [[] for _ in range(capacity + 1)]   # bins by free space
    open_spaces = 0                                              # bit s: a bin has s free
    out, bins = [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fitting = open_spaces >> sizes[i]
        if fitting:
            free = sizes[i] + (fitting & -fitting).bit_length() - 1
            b = space[free].pop()
            if not space[free]:
                open_spaces ^= 1 << free
        else:
            free, b, bins = capacity, bins, bins + 1
        out[i] = b
        left = free - sizes[i]
        if not space[left]:
            open_spaces |= 1 << left
        space[left].append(b)
    return out


def _pack_batches(batches: Iterator[pa.RecordBatch], capacity: int,
                  slack: int) -> Iterator[pa.RecordBatch]:
    """Pack a task's items; an item and a packed sequence both hold a list of pieces."""
    table = [b for b in batches if len(b)]
    if not table:
        return
    table = pa.Table.from_batches(table)
    fills = table.column("fill").to_numpy()
    bins = np.array(best_fit(fills.tolist(), capacity))
    order = np.argsort(bins, kind="stable")
    members = table.column("pieces").combine_chunks().take(pa.array(order))
    sizes = np.diff(members.offsets.to_numpy())
    firsts = np.searchsorted(bins[order], np.arange(bins.max() + 1))
    offsets = np.concatenate(([0], np.cumsum(sizes)))[np.append(firsts, len(bins))]
    filled = np.bincount(bins, fills).astype(np.int64)
    pieces = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), members.flatten())
    numbers = (TaskContext.get().partitionId() << 33) + np.arange(len(filled))
    yield pa.RecordBatch.from_arrays(
        [pa.array(numbers), pa.array(filled), pa.array(filled >= capacity - slack), pieces],
        ["number", "fill", "done", "pieces"])


def _roomiest(packed: DataFrame, fills: dict[int, int], n: int) -> Column:
    """Whether a sequence is one of the ``n`` with the most free tokens.

    ``fills`` has the number of sequences of each fill.
    """
    before = 0
    for fill in sorted(fills):
        if before + fills[fill] >= n:
            break
        before += fills[fill]
    last = packed.where(F.col("fill") == fill).select("number").orderBy("number") \
        .limit(n - before).agg(F.max("number")).first()[0]
    return (F.col("fill") < fill) | ((F.col("fill") == fill) & (F.col("number") <= last))


def pack(pieces: DataFrame, length: int = 2048, slack: int = 0,
         items_per_task: int = 100_000, fan_in: int = 8) -> DataFrame:
    """Assign pieces to sequences of ``length`` tokens: ``sequence_id`` and ``offset``.

    Offsets in a sequence start at 0 and have no gaps.  A sequence with at most
    ``slack`` free tokens takes no more pieces.  ``pieces`` has the columns of
    ``document_pieces``, with lengths from 1 to ``length``; repeated rows are packed
    as often as they occur.  The rounds are written below the checkpoint folder.
    """
    spark = pieces.sparkSession
    folder = new_output_dir(spark, "packing")
    fields = [c.split()[0] for c in PIECE_FIELDS.split(", ")]
    schema = f"number long, fill long, done boolean, pieces array<struct<{PIECE_FIELDS.replace(' ', ': ')
                                                             .replace(',:', ',')}>>"
    step = partial(_pack_batches, capacity=length, slack=slack)
    items = pieces.select(F.col("length").alias("fill"), F.lit(False).alias("done"),
                          F.array(F.struct(*fields)).alias("pieces"))
    finished: list[DataFrame] = []
    tasks, level = None, 0
    while True:
        items.mapInArrow(step, schema).write.parquet(f"{folder}/{level}")
        packed = spark.read.schema(schema).parquet(f"{folder}/{level}")
        still_open = packed.where("not done")
        # One count for each fill, so at most ``length`` rows.
        fills = {r["fill"]: r["n"] for r in still_open.groupBy("fill").agg(F.count("*").alias("n")).collect()}
        half_empty = sum(n for fill, n in fills.items() if 2 * fill <= length)
        if tasks == 1 or half_empty == 0:
            finished.append(packed)
            break
        finished.append(packed.where("done"))
        left = sum(fills.values())
        if tasks is not None and left > items_per_task * (tasks - 1):
            left = min(left, 2 * half_empty)
            goes_on = _roomiest(still_open, fills, left)
            finished.append(still_open.where(~goes_on))
            still_open = still_open.where(goes_on)
        tasks = max(1, -(-left // items_per_task), (tasks or packed.rdd.getNumPartitions()) // fan_in)
        level += 1
        items = still_open.repartition(tasks, F.xxhash64("pieces"))
    sequences = finished[0]
    for more in finished[1:]:
        sequences = sequences.union(more)
    member = F.col("member")
    before_it = F.aggregate(F.slice("pieces", F.lit(1), F.col("at")), F.lit(0).cast("long"),
                            lambda total, p: total + p["length"])
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "pieces") \
        .select("sequence_id", "pieces", F.posexplode("pieces").alias("at", "member")) \
        .select(*[member[f].alias(f) for f in fields], "sequence_id", before_it.alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 0,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize and pack: one row per piece, see ``document_pieces`` and ``pack``.

    Other input columns are not read.  An empty table gives no rows.
    """
    return pack(document_pieces(docs, tokenizer_file, length, end_id, id_column, text_column), length)
