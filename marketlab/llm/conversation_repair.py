"""Cheapest repairs of conversations whose turns are damaged.

A repaired conversation may begin with a system turn; after that, user and assistant take
turns and the assistant has the last word.  Every turn is kept, given another role or
deleted, and turns without text can be inserted.  Each edit has a cost.

Repairs are derivations: an item says which turns have been read and who speaks next, and
an edit turns one item into another.  An agenda hands out items by cost, turns read and
edits so far.  No edit lowers these, so the first derivation of an item is its lightest,
and the search ends as soon as the goal is reached.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, partial
from heapq import heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlab.llm.words import limit_batches

SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
# What an edit costs; a truncated turn that stays costs extra.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# What has been said so far, and what each next role makes of it.
START, OPENED, ASKED, ANSWERED = range(4)
AFTER = {(START, "s"): OPENED, (START, "u"): ASKED, (OPENED, "u"): ASKED,
         (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
COMPLETE = (START, ANSWERED)
# Turns that are searched at once.
BLOCK = 512

REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")
TURNS = "conv_id long, place long, role string, text string"


def _edits(code: str) -> list[tuple[str, int, str]]:
    """Role that stays, cost and initial of each edit of a turn.

    The code is the initial of the turn's role, in upper case if the turn is truncated,
    or ``x`` if it has to go.
    """
    if code == "x":
        return [("", DELETE, "D")]
    extra = TRUNCATED if code.isupper() else 0
    return [(code.lower(), extra, "K"), ("u", REROLE + extra, "R"), ("a", REROLE + extra, "R"), ("", DELETE, "D")]


EDITS = {code: _edits(code) for code in "suaoSUAOx"}
INSERTS = [("u", INSERT, "I"), ("a", INSERT, "I")]


@lru_cache(maxsize=50_000)
def lightest_repairs(codes: str, entry: int, last: bool) -> dict[int, tuple[int, str]]:
    """Cost and edits of the lightest repair of some turns, for each state it can end in.

    ``last`` asks for the one lightest repair that completes the conversation.  Of equally
    cheap repairs the one whose edits come first in the alphabet counts.
    """
    agenda = [(0, 0, "", entry)]
    final: set[tuple[int, int]] = set()
    found: dict[int, tuple[int, str]] = {}
    while agenda:
        cost, read, edits, state = heappop(agenda)
        if (read, state) in final:
            continue
        final.add((read, state))
        if read == len(codes):
            if not last or state in COMPLETE:
                found[state] = cost, edits
            if last and found:
                break
        for role, price, initial in INSERTS + (EDITS[codes[read]] if read < len(codes) else []):
            after = AFTER.get((state, role)) if role else state
            item = read + (initial != "I"), after
            if after is not None and item not in final:
                heappush(agenda, (cost + price, item[0], edits + initial, after))
    return found


class Turn(NamedTuple):
    role: str
    text: str


def apply_edits(turns: list[Turn], edits: str, state: int) -> list[Turn]:
    """The repaired turns; edited and inserted ones get the role whose turn it is."""
    out, rest = [], iter(turns)
    for edit in edits:
        turn = next(rest) if edit != "I" else Turn("", "")
        if edit == "D":
            continue
        if edit != "K":
            turn = Turn("assistant" if state == ASKED else "user", turn.text)
        out.append(turn)
        state = AFTER[state, turn.role[:1]]
    return out


class Conversation:
    """Reads the turns of one conversation in order and repairs them in blocks.

    A block's repair depends on what follows, so for each state the lightest one is kept.
    Once all of these agree on an earlier block, its turns are handed out and forgotten.
    What stays in memory is a digest of each different turn and a letter for each edit.
    """

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.blank = self.duplicate = self.truncated = self.illegal = self.different = 0
        self.first = self.newest = self.initial = None
        self.seen: set[bytes] = set()
        self.turns: list[Turn] = []
        self.codes: list[str] = []
        self.blocks: dict[int, list[Turn]] = {}
        self.count = self.cost = 0
        # Cost, and each undecided block's number, state before it, and edits.
        self.paths: dict[int, tuple[int, tuple]] = {START: (0, ())}
        self.edits: list[str] = []

    def add(self, number: int | None, role: str, text: str) -> list[Turn]:
        """Read a turn; returns repaired turns that are now certain."""
        done = self._search(last=False) if len(self.turns) == BLOCK else []
        if number is not None and number != self.newest:
            self.first = number if self.first is None else self.first
            self.newest, self.different = number, self.different + 1
        initial = role[:1]
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        code = initial if initial in ("s", "u", "a") else "o"
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        ending = text.rstrip(SPACE)[-1:]
        if not ending:
            self.blank, code = self.blank + 1, "x"
        elif digest in self.seen:
            self.duplicate, code = self.duplicate + 1, "x"
        elif ending not in SENTENCE_ENDS:
            self.truncated, code = self.truncated + 1, code.upper()
        self.seen.add(digest)
        self.turns.append(Turn(role, text))
        self.codes.append(code)
        return done

    def finish(self) -> list[Turn]:
        return self._search(last=True)

    def _search(self, last: bool) -> list[Turn]:
        codes = "".join(self.codes)
        best: dict[int, tuple] = {}
        for entry, (cost, path) in self.paths.items():
            for state, (more, edits) in lightest_repairs(codes, entry, last).items():
                longer = (*path, (self.count, entry, edits))
                key = cost + more, "".join(e for _, _, e in longer)
                goal = ANSWERED if last else state
                if goal not in best or key < best[goal][0]:
                    best[goal] = key, longer
        self.blocks[self.count] = self.turns
        self.count, self.turns, self.codes = self.count + 1, [], []
        self.paths = {state: (key[0], path) for state, (key, path) in best.items()}
        paths = [path for _, path in self.paths.values()]
        agreed = 0
        while agreed < len(paths[0]) and all(p[agreed] == paths[0][agreed] for p in paths):
            agreed += 1
        certain: list[Turn] = []
        for block, entry, edits in paths[0][:agreed]:
            certain += apply_edits(self.blocks.pop(block), edits, entry)
            self.edits.append(edits)
        self.paths = {state: (cost, path[agreed:]) for state, (cost, path) in self.paths.items()}
        self.cost = self.paths[ANSWERED][0] if last else 0
        return certain

    def report(self, digest: str) -> tuple:
        gaps = self.newest - self.first + 1 - self.different if self.different else 0
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, self.cost,
                "".join(self.edits), digest)


def _repair_batches(batches: Iterator[pa.RecordBatch], schema: pa.Schema, reports: bool) -> Iterator[pa.RecordBatch]:
    """Reports on, or repaired turns of, conversations whose turns arrive in order."""
    rows: list[tuple] = []
    current: Conversation | None = None
    place, digest = 0, hashlib.sha256()

    def put(turns: list[Turn]) -> None:
        nonlocal place
        for role, text in turns:
            if reports:
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            else:
                rows.append((current.conv_id, place, role, text))
            place += 1

    def close() -> None:
        put(current.finish())
        if reports:
            rows.append(current.report(digest.hexdigest()))

    def flush() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)
        rows.clear()
        return batch

    for batch in batches:
        for conv_id, is_turn, turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    close()
                current, place, digest = Conversation(conv_id), 0, hashlib.sha256()
            if is_turn:
                put(current.add(turn, role, text))
        if rows:
            yield flush()
    if current is not None:
        close()
        if rows:
            yield flush()


def _repaired(turns: DataFrame, ids: DataFrame | None, fields: str, reports: bool) -> DataFrame:
    spark = turns.sparkSession
    limit_batches(spark)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(True).alias("is_turn"),
                        F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    if ids is not None:
        rows = rows.union(ids.select(F.col("conv_id").cast("long")).distinct().select(
            "conv_id", F.lit(False), F.lit(None).cast("long"), F.lit(""), F.lit("")))
    types = {"long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(n, types[t]) for n, t in (f.split() for f in fields.split(", "))])
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text") \
        .mapInArrow(partial(_repair_batches, schema=schema, reports=reports), fields)


def repair_reports(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read.
    Turns are taken in order of ``turn``, null first, and ties in order of role and text.
    A null role or text counts as one space, and turns without a ``conv_id`` are one
    conversation.  The first fault of a turn counts: ``blank`` without text, ``duplicate``
    if an earlier turn has its role and text, ``truncated`` without an end of sentence.
    Blank and duplicate turns are always deleted.

    ``gaps`` are missing turn numbers and ``illegal`` neighbours whose roles can't follow
    each other.  ``audit`` has the initial of each edit (keep, rerole, delete, insert) and
    ``repaired_sha256`` the digest of the repaired turns as lines ``role:text``.
    Conversations in ``ids`` that have no turns get zeros and no edits.  An empty table
    gives no rows.  Long texts and conversations are read once, in blocks.
    """
    return _repaired(turns, ids, REPORT, reports=True)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` from 0, ``role``, ``text``.

    The repair is the one that :func:`repair_reports` describes.
    """
    return _repaired(turns, None, TURNS, reports=False)
