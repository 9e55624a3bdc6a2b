"""Token sequences on disk in the order in which training reads them.

Documents become sequences of equal length.  A keyed permutation gives every
sequence a slot in the training order, without sorting by random numbers: a Feistel
network permutes the numbers of an even count of bits, and a result beyond the last
slot is permuted again until it falls inside.  Each shard file holds a range of slots
as records of one size, so that a reader finds any slot by multiplication, reads
sequentially and resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlab.llm.piece_codec import encode_texts, library_words
from marketlab.llm.words import limit_batches, mix
from marketlab.session import new_output_dir

ROUNDS = 6
# Level at which sequences are compressed until they are in their shard.
COMPRESSION = 6
# Largest token id that a record holds; a model with larger ones is refused.
ID_LIMIT = (1 << 16) - 1
# Records end in a line feed, because Spark's text writer puts one after each.
RECORD_END = b"\n"

SEQUENCE_FIELDS = "part int, at long, n_tokens int, doc_ids array<long>, tokens binary"


def _feistel(x: np.ndarray, half: int, key: int, backwards: bool) -> np.ndarray:
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    left, right = x >> shift, x & mask
    if backwards:
        left, right = right, left
    for r in reversed(range(ROUNDS)) if backwards else range(ROUNDS):
        round_key = np.uint64((key * 0x9E3779B97F4A7C15 + r * 0xD1B54A32D192ED03) % (1 << 64))
        left, right = right, left ^ (mix(right + round_key) & mask)
    if backwards:
        left, right = right, left
    return left << shift | right


def permute(numbers: np.ndarray, size: int, key: int, backwards: bool = False) -> np.ndarray:
    """Each number's place in a permutation of 0 to ``size - 1``, or with ``backwards``
    the number at each place."""
    half = max(1, -(-(size - 1).bit_length() // 2))
    out = _feistel(np.asarray(numbers).astype(np.uint64), half, key, backwards)
    while (outside := np.flatnonzero(out >= size)).size:
        out[outside] = _feistel(out[outside], half, key, backwards)
    return out.astype(np.int64)


def _sequence_batches(batches: Iterator[pa.RecordBatch], model: bytes,
                      length: int) -> Iterator[pa.RecordBatch]:
    """Join a task's documents and cut them into sequences; the last one is padded."""
    codec = pa.Codec("zstd", compression_level=COMPRESSION)
    part, count = TaskContext.get().partitionId(), 0
    rows: list[tuple] = []
    held: list[np.ndarray] = []
    owners: list[int | None] = []
    size = 0

    def add(tokens: np.ndarray) -> None:
        nonlocal count
        if tokens.max(initial=0) > ID_LIMIT:
            raise ValueError(f"token id {tokens.max()} does not fit into 16 bits")
        padded = np.zeros(length, "<u2")
        padded[:len(tokens)] = tokens
        rows.append((part, count, len(tokens), list(dict.fromkeys(owners)),
                     codec.compress(padded.tobytes(), asbytes=True)))
        count += 1

    def flush() -> pa.RecordBatch:
        types = (pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary())
        batch = pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
            ["part", "at", "n_tokens", "doc_ids", "tokens"])
        rows.clear()
        return batch

    for batch in batches:
        encoded = encode_texts(batch.column(1), model, library_words(model))
        for doc_id, ids in zip(batch.column(0).to_pylist(), encoded, strict=True):
            at = 0
            while at < len(ids):
                taken = ids[at:at + length - size]
                held.append(taken)
                owners.append(doc_id)
                at, size = at + len(taken), size + len(taken)
                if size == length:
                    add(np.concatenate(held))
                    held, owners, size = [], [], 0
                    if len(rows) >= 1000:
                        yield flush()
    if held:
        add(np.concatenate(held))
    if rows:
        yield flush()


def _slot_batches(batches: Iterator[pa.RecordBatch], starts: dict[int, int], total: int,
                  key: int) -> Iterator[pa.RecordBatch]:
    first = np.zeros(max(starts, default=0) + 1, np.int64)
    first[list(starts)] = list(starts.values())
    for batch in batches:
        numbers = first[batch.column("part").to_numpy()] + batch.column("at").to_numpy()
        yield pa.RecordBatch.from_arrays(
            [pa.array(permute(numbers, total, key)), *batch.columns[2:]],
            ["slot", *batch.schema.names[2:]])


def _unpack(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            tokens = [pa.decompress(x, size, "zstd", asbytes=True)
                      for x in batch.column(0).slice(at, 500).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.binary())], ["tokens"])


class TrainingSet(NamedTuple):
    """Where the shards are, and one row for each sequence in them."""
    folder: str
    index: DataFrame
    record_bytes: int


def write_training_order(docs: DataFrame, model_file: str, key: int = 1, length: int = 2048,
                         shard_sequences: int = 8192, folder: str | None = None,
                         id_column: str = "doc_id", text_column: str = "text") -> TrainingSet:
    """Tokenize ``docs`` and write them as shards in a keyed random order.

    Every document has its begin and end ids; a null or empty text has only those.
    Sequences of ``length`` ids run on from one document to the next, and each task
    pads its last one with id 0.  Ids are little-endian 16-bit integers, and a record
    is a sequence and a line feed.  File ``part-<n>`` holds slots ``n *
    shard_sequences`` onwards.  ``folder`` must not exist yet; without it the shards
    go to a new folder below the checkpoint folder.

    ``index`` has for each sequence its ``slot``, ``shard``, ``byte_offset`` in the
    shard, ``n_tokens`` without padding, and ``doc_ids``.  An empty table has no shards.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    with open(model_file, "rb") as f:
        model = f.read()
    work = new_output_dir(spark, "training-order")
    folder = folder or f"{work}/shards"
    docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column)) \
        .mapInArrow(partial(_sequence_batches, model=model, length=length), SEQUENCE_FIELDS) \
        .write.option("compression", "none").parquet(f"{work}/sequences")
    sequences = spark.read.parquet(f"{work}/sequences")
    # One row for each task that cut sequences.
    counts = sequences.groupBy("part").count().orderBy("part").collect()
    starts, total = {}, 0
    for row in counts:
        starts[row["part"]] = total
        total += row["count"]

    def placed(*columns: str) -> DataFrame:
        fields = {"n_tokens": "int", "doc_ids": "array<long>", "tokens": "binary"}
        return sequences.select("part", "at", *columns).mapInArrow(
            partial(_slot_batches, starts=starts, total=total, key=key),
            ", ".join(["slot long", *(f"{c} {fields[c]}" for c in columns)]))

    record = 2 * length + len(RECORD_END)
    shard = F.expr(f"slot div {shard_sequences}")
    if total:
        placed("tokens").repartitionById(-(-total // shard_sequences), shard.cast("int")) \
            .sortWithinPartitions("slot").select("tokens") \
            .mapInArrow(partial(_unpack, size=2 * length), "tokens binary") \
            .select(F.col("tokens").cast("string")) \
            .write.option("lineSep", RECORD_END.decode()).text(folder)
    index = placed("n_tokens", "doc_ids").select(
        "slot", shard.alias("shard"), (F.col("slot") % shard_sequences * record).alias("byte_offset"),
        "n_tokens", "doc_ids")
    return TrainingSet(folder, index, record)


def read_records(data: bytes, length: int) -> np.ndarray:
    """The sequences in some whole records of a shard, one per row."""
    record = np.dtype([("ids", "<u2", length), ("end", "S1")])
    return np.frombuffer(data, record)["ids"]
