"""Near-duplicate documents by an LSH forest over MinHash signatures.

Texts with equal shingle sets are one class from the start, and only one member of each
goes on.  Every class has a place in several sorted orders, each by other hash functions
of its signature, so that similar sets tend to stand next to each other.  Candidates are
neighbours that share the first hashes of an order; a link is confirmed on the full
shingle sets.

Where many similar sets stand together, near neighbours are not all there is.  A second
search goes through these regions and compares all sets that the first links have not yet
connected, whatever their distance.  It first finds the sets that look like one they are
not connected with, and then sends only these through the orders again, together with
their shingles.  So links are confirmed where they are found, and only those that connect
something leave a task: fewer than it has rows, however many sets of a group are almost
similar enough.

A region is the sets that share the first hashes of an order.  A small one goes to one
task as a whole.  A large one is dealt into blocks, and each pair of blocks has a cell of
its own, so any two sets of a region meet in exactly one cell, however many tasks there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlab.llm.shingles import shingle_sets, signatures
from marketlab.llm.words import document_groups, limit_batches, mix
from marketlab.operators.components import connected_components
from marketlab.session import new_output_dir

# Hashes that the sets of a region share, and those that an order sorts by.
SHARED, PREFIX = 3, 6
# Regions of more sets than this are dealt into blocks, which grow with the region.
WHOLE = 512


class Search(NamedTuple):
    """How candidates are found.

    ``orders`` is how often the sets are sorted, and ``furthest`` how far apart two are
    compared; with None a region is compared as a whole.  Similarity is estimated from
    ``hashes`` hashes, and a candidate has an estimate of ``least`` or more.  Two times
    out of three an estimate is within 0.06 of a similarity of 0.75 with 64 hashes, and
    within 0.04 with 128.
    """
    orders: int
    furthest: int | None
    hashes: int
    least: float


NEAR = Search(orders=21, furthest=3, hashes=64, least=0.55)
# As many orders as before, so that every region found crowded is gone through.
CROWDED = Search(orders=NEAR.orders, furthest=None, hashes=128, least=0.60)
# Hashes that orders use in full; of the others the last four bits are enough.
WHOLE_HASHES = SHARED * (NEAR.orders - 1) + PREFIX
# Ids up to this number are sent to every task; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def _pack(signatures: np.ndarray) -> list[bytes]:
    low = signatures[:, WHOLE_HASHES:].astype(np.uint8) & 15
    rows = np.concatenate((np.ascontiguousarray(signatures[:, :WHOLE_HASHES]).view(np.uint8), low[:, ::2] | low[:, 1::2] << 4), axis=1)
    return [r.tobytes() for r in rows]


def _unpack(rows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes that are known in full, and the last four bits of all."""
    table = np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1)
    whole = np.ascontiguousarray(table[:, :4 * WHOLE_HASHES]).view(np.uint32)
    rest = table[:, 4 * WHOLE_HASHES:]
    return whole, np.concatenate((whole.astype(np.uint8) & 15, rest & 15, rest >> 4), axis=1)


def _signature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, group in document_groups(batch.column(1)):
            found, first = shingle_sets(group)
            sizes = np.diff(first)
            digests = np.zeros((2, len(group)), np.uint64)
            full = np.flatnonzero(sizes)
            for k in range(2) if len(full) else ():
                digests[k, full] = np.add.reduceat(mix(found + np.uint64(k)), first[full])
            rows = signatures(found, first)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, len(group)), pa.array(sizes.astype(np.int64)),
                 pa.array(digests[0].view(np.int64)), pa.array(digests[1].view(np.int64)),
                 pa.array(_pack(rows), pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"])


def _regions(signatures: np.ndarray, orders: int) -> np.ndarray:
    """The region of each set in every order."""
    regions = np.tile(np.arange(orders, dtype=np.uint64), (len(signatures), 1))
    for k in range(SHARED):
        regions = mix(regions + signatures[:, SHARED * np.arange(orders) + k])
    return regions


def _order_batches(batches: Iterator[pa.RecordBatch], search: Search) -> Iterator[pa.RecordBatch]:
    """One row for each set and order, with its region and the hashes to sort by as big-endian bytes.

    ``short`` has the last four bits of each hash, which are enough for an estimate.  A
    column ``regions`` is filled with the regions of all orders.
    """
    for batch in batches:
        n = len(batch)
        if not n:
            continue
        table, low = _unpack(batch.column("signature").to_pylist())
        low = low[:, :search.hashes]
        short = pa.array([r.tobytes() for r in low[:, ::2] | low[:, 1::2] << 4], pa.binary())
        others = [c for c in batch.schema.names if c != "signature"]
        regions = _regions(table, search.orders)
        if "regions" in others:
            known = [r.tobytes() for r in regions.astype(np.uint32)]
            batch = batch.set_column(batch.schema.names.index("regions"), "regions", pa.array(known, pa.binary()))
        for order in range(search.orders):
            columns = [SHARED * order + k for k in range(PREFIX)]
            region = regions[:, order]
            # The sets of a region share the first hashes, so only the others sort them.
            keys = [r.tobytes() for r in table[:, columns[SHARED:]].astype(">u4")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, order, np.int32)), pa.array(region.view(np.int64)), pa.array(keys, pa.binary()),
                 short, *(batch.column(c) for c in others)], ["order", "region", "key", "short", *others])


def _look_alikes(batches: Iterator[pa.RecordBatch], search: Search, percent: int
                 ) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of a cell that look similar and are not yet connected.

    Yields a table, the component of each of its rows, and the two row numbers of each
    pair.  A caller can connect components by changing them.  Sets whose sizes alone
    rule out a link are not paired, nor are rows of one block where two blocks meet.  A
    pair of a row with itself says that its cell reaches further than ``search.furthest``.
    """
    held: pa.Table | None = None
    component = np.empty(0, np.int64)
    done = 0                                            # rows of ``held`` that were compared
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]).combine_chunks() if held is not None else rows
        n = len(rows)
        if not n:
            continue
        component = np.concatenate((component, batch.column("component").to_numpy()))
        cell, side, size = (rows.column(c).to_numpy() for c in ("cell", "side", "n_shingles"))
        short = np.frombuffer(b"".join(rows.column("short").to_pylist()), np.uint8).reshape(n, -1)
        short = np.concatenate((short & 15, short >> 4), axis=1)
        for distance in range(1, n):
            right = np.arange(max(distance, done), n)
            right = right[cell[right] == cell[right - distance]]
            if not len(right):
                break
            if search.furthest is not None and distance > search.furthest:
                both = np.union1d(right, right - distance)
                yield rows, component, both, both
                break
            left = right - distance
            possible = (component[right] != component[left]) & ((side[right] != side[left]) | (side[right] < 0)) & (
                100 * np.minimum(size[right], size[left]) >= percent * np.maximum(size[right], size[left]))
            left, right = left[possible], right[possible]
            # One in 16 different hashes ends in the same four bits.
            alike = (short[right] == short[left]).mean(axis=1) * 16 - 1 >= 15 * search.least
            if alike.any():
                yield rows, component, left[alike], right[alike]
        # Keep what later rows can still be compared with.
        start = n - int(np.argmin(np.append(cell[::-1] == cell[-1], False)))
        if search.furthest is not None:
            start = max(start, n - search.furthest - 1)
        held, component, done = rows.slice(start), component[start:], n - start


def _pair_batches(batches: Iterator[pa.RecordBatch], search: Search, percent: int) -> Iterator[pa.RecordBatch]:
    for rows, _, left, right in _look_alikes(batches, search, percent):
        ids = rows.column("id").to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(ids[left], ids[right])),
                                          pa.array(np.maximum(ids[left], ids[right]))], ["a", "b"])


def _open_batches(batches: Iterator[pa.RecordBatch], search: Search, percent: int) -> Iterator[pa.RecordBatch]:
    """Each set of a task that looks like one it is not connected with."""
    found: set[int] = set()
    for rows, _, left, right in _look_alikes(batches, search, percent):
        found.update(rows.column("id").to_numpy()[np.union1d(left, right)].tolist())
    yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64())], ["id"])


def _link_batches(batches: Iterator[pa.RecordBatch], search: Search, percent: int) -> Iterator[pa.RecordBatch]:
    """Links on full sets that connect two components of a task's rows.

    Two sets that share the regions of several orders are compared in the first of them.
    """
    for rows, component, left, right in _look_alikes(batches, search, percent):
        ids, sets, order = rows.column("id"), rows.column("shingles"), rows.column("order").to_numpy()
        regions = rows.column("regions")
        x, y = (np.frombuffer(b"".join(regions.take(pa.array(k)).to_pylist()), np.uint32).reshape(len(k), search.orders)
                for k in (left, right))
        first = (x == y).argmax(axis=1) == order[left]
        left, right = left[first], right[first]
        links = []
        for i, j in zip(left.tolist(), right.tolist(), strict=True):
            if component[i] != component[j] and _linked(sets[i].as_buffer(), sets[j].as_buffer(), percent):
                component[component == component[j]] = component[i]
                links.append((ids[i].as_py(), ids[j].as_py()))
        if links:
            a, b = zip(*links, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _placed(sets: DataFrame, search: Search) -> DataFrame:
    others = "".join(f", {name} {kind}" for name, kind in sets.drop("signature").dtypes)
    return sets.mapInArrow(partial(_order_batches, search=search),
                           f"order int, region long, key binary, short binary{others}")


def _dealt(sets: DataFrame, search: Search) -> DataFrame:
    """The sets in all orders, each with its ``cell``, and with their block as ``side`` where two blocks meet, else -1.

    Where only near neighbours are compared, each block is a cell and no two of them meet.
    A block has hundreds of rows, so all of these find their cell crowded.
    """
    spark, placed = sets.sparkSession, _placed(sets, search)
    folder = new_output_dir(spark, "near-duplicates")
    _placed(sets.select("signature"), search).groupBy("region").count().where(F.col("count") > WHOLE) \
        .select("region", F.ceil(F.sqrt(F.col("count") / WHOLE)).cast("int").alias("blocks")).write.parquet(folder)
    large = spark.read.parquet(folder)
    if large.count() <= BROADCAST_IDS:
        large = F.broadcast(large)
    rows = placed.join(large, "region", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))) \
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    other = F.col("block") if search.furthest is not None else F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return rows.withColumn("other", other).select(
        F.xxhash64("region", F.least("block", "other"), F.greatest("block", "other")).alias("cell"),
        F.when(F.col("block") == F.col("other"), -1).otherwise(F.col("block")).alias("side"),
        *(c for c in placed.columns if c != "region"))


def _searched(sets: DataFrame, search: Search, percent: int, task: Callable, schema: str) -> DataFrame:
    """What ``task`` finds in the orders of ``id``, ``component``, ``n_shingles``, ``signature``."""
    parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _dealt(sets, search).repartition(parts, "cell").sortWithinPartitions("cell", "key", "id") \
        .mapInArrow(partial(task, search=search, percent=percent), schema).distinct()


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, group in document_groups(batch.column(1)):
            found, first = shingle_sets(group)
            sets = [found[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, len(group)), pa.array(sets, pa.binary())], ["id", "shingles"])


def _linked(left: bytes | pa.Buffer, right: bytes | pa.Buffer, percent: int) -> bool:
    x, y = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def _confirm_batches(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = [_linked(x, y, percent) for x, y in zip(
            batch.column("left").to_pylist(), batch.column("right").to_pylist(), strict=True)]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    return pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b") \
        .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a") \
        .select("a", "b", "left", "right") \
        .mapInArrow(partial(_confirm_batches, percent=percent), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 75, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Groups of documents that are linked by similar sets of five-word shingles.

    Two documents are linked if their common shingles are at least ``percent`` of all
    that either has (75 or more).  ``component_id`` is the smallest id that a document
    reaches over links, and ``kept`` marks the document with that id.  Texts without
    words are linked with nothing.  One row per input row: rows with one id are kept or
    dropped together, and a row without an id is kept unless it equals a row with one.
    ``n_shingles`` is the size of the set.  Other input columns are not read.
    """
    if percent < 75:
        raise ValueError("candidates are complete for a similarity of 75 percent or more")
    spark = docs.sparkSession
    limit_batches(spark)
    folder = new_output_dir(spark, "near-duplicates")
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    texts.mapInArrow(_signature_batches, "doc_id long, n_shingles long, set_a long, set_b long, "
                                         "signature binary").write.parquet(f"{folder}/documents")
    signed = spark.read.parquet(f"{folder}/documents")
    same_set = ["n_shingles", "set_a", "set_b"]
    signed.where("n_shingles > 0 and doc_id is not null").groupBy(same_set) \
        .agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")) \
        .write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    _searched(classes.select("id", F.col("id").alias("component"), "n_shingles", "signature"), NEAR, percent,
              _pair_batches, "a long, b long").write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")
    wanted = first.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    texts.withColumnRenamed("doc_id", "id").join(wanted, "id", "left_semi").select("id", "text") \
        .mapInArrow(_set_batches, "id long, shingles binary").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    _confirmed(first.where("a != b"), sets, percent).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    found = connected_components(links)

    crowded = first.where("a = b").select(F.col("a").alias("id"))
    if not crowded.isEmpty():
        regions = classes.join(crowded, "id").join(found.withColumnRenamed("node", "id"), "id", "left") \
            .select("id", F.coalesce("component", "id").alias("component"), "n_shingles", "signature")
        _searched(regions, CROWDED, percent, _open_batches, "id long").write.parquet(f"{folder}/open")
        unsettled = regions.join(spark.read.parquet(f"{folder}/open"), "id").join(sets, "id")
        more = _searched(unsettled.withColumn("regions", F.lit(b"")), CROWDED, percent, _link_batches, "a long, b long")
        found = connected_components(more.union(found.select("node", "component")))

    groups = classes.select(*same_set, "id").join(found.withColumnRenamed("node", "id"), "id", "left") \
        .select(*same_set, F.coalesce("component", "id").alias("component_id"))
    joined = signed.drop("signature").join(groups, same_set, "left")
    component = F.coalesce("component_id", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))


def _limited_join(docs: DataFrame, ids: DataFrame, id_column: str, how: str) -> DataFrame:
    """Join with a list of ids: sent to every task if it is short, else by a shuffle."""
    ids = ids.select(F.col("doc_id").alias(id_column))
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, id_column, how)


def one_of_each_group(docs: DataFrame, percent: int = 75, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, with all their columns.

    Of rows that share an id one stays.  Rows without an id all stay.
    """
    folder = new_output_dir(docs.sparkSession, "near-duplicates")
    near_duplicates(docs, percent, id_column, text_column).where("doc_id is not null") \
        .groupBy("doc_id").agg(F.first("kept").alias("kept"), F.count("*").alias("rows")) \
        .where("not kept or rows > 1").write.parquet(folder)
    marked = docs.sparkSession.read.parquet(folder)
    columns = docs.columns
    single = _limited_join(docs, marked, id_column, "left_anti").select(columns)
    repeated = marked.where("kept")
    if repeated.isEmpty():
        return single
    return single.union(_limited_join(docs, repeated, id_column, "left_semi").select(columns)
                        .dropDuplicates([id_column]))
