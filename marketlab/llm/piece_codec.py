"""Exact encoding of text into piece ids by backtracking, and decoding.

Merging by rank has a local test: a sequence of pieces is the encoding of its text
exactly if every two neighbours, merged anew from their characters, come out as the
same two pieces.  So the encoder walks through a word with the longest piece at each
position (all matches come from one Aho-Corasick pass), keeps it if it is compatible
with the piece before it, and otherwise tries shorter ones or steps back.  Positions
that led nowhere are marked in a bit field and are never tried again.
"""

from __future__ import annotations

import codecs
import hashlib
from collections.abc import Iterator
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marketlab.llm.piece_model import MARK, PieceModel, as_little_endian, as_marked, marked_word
from marketlab.llm.words import Memo, Words, document_groups, gather, limit_batches


def merge_symbols(symbols: list[str], ranks: dict[str, int]) -> list[str]:
    """Merge the leftmost pair of lowest rank until no pair has a piece (short inputs)."""
    symbols = list(symbols)
    while True:
        pairs = [(ranks[p], i) for i in range(len(symbols) - 1)
                 if (p := symbols[i] + symbols[i + 1]) in ranks]
        if not pairs:
            return symbols
        i = min(pairs)[1]
        symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]


class PieceEncoder:
    """Encodes words with one model; remembers which neighbours are compatible."""

    def __init__(self, model: bytes):
        self.model = PieceModel(model)
        self.ranks = self.model.ranks
        self.automaton = ahocorasick.Automaton()
        for piece in self.ranks:
            # Runs of marks share one rank and are merged from the left, see encode_word.
            # A piece that merging never builds from its own characters cannot occur.
            if (len(piece) == 1 or piece.strip(MARK)) and merge_symbols(piece, self.ranks) == [piece]:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.compatible: dict[tuple[str, str], bool] = {}

    def fits(self, left: str, right: str) -> bool:
        """Whether merging the characters of both gives these two pieces again."""
        key = (left, right)
        known = self.compatible.get(key)
        if known is None:
            known = merge_symbols(left + right, self.ranks) == [left, right]
            if len(self.compatible) >= 200_000:
                self.compatible.clear()
            self.compatible[key] = known
        return known

    def _backtrack(self, word: str) -> list[str]:
        n = len(word)
        matches: list[list[str]] = [[] for _ in range(n)]
        for end, piece in self.automaton.iter(word):
            matches[end - len(piece) + 1].append(piece)      # shortest first
        failed = bytearray(n // 8 + 1)
        path: list[str] = []
        choice: list[int] = []                               # index of each piece in its matches
        at, k = 0, None
        while at < n:
            options = matches[at]
            if not options:                                  # a character without a piece
                options = matches[at] = [word[at]]
            k = len(options) - 1 if k is None else k
            while k >= 0:
                piece = options[k]
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1 and (not path or self.fits(path[-1], piece)):
                    break
                k -= 1
            if k >= 0:
                path.append(piece)
                choice.append(k)
                at, k = end, None
            else:
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(path.pop())
                k = choice.pop() - 1
        return path

    def encode_word(self, word: str) -> list[int]:
        """Ids of a word with the marks in front of it."""
        marks = len(word) - len(word.lstrip(MARK))
        pieces = self._backtrack(word[max(marks - 1, 0):])
        if marks > 1:
            spare = marks - 1
            if pieces[0] == MARK:                            # the last mark joins the others
                pieces, spare = pieces[1:], marks
            pieces = self._mark_run(spare) + pieces
        ids, known, single = [], self.model.ids, self.model.byte_ids
        for p in pieces:
            i = known.get(p)
            ids.extend([single[b] for b in p.encode()] if i is None else [i])
        return ids

    def _mark_run(self, length: int) -> list[str]:
        """Pieces of a run of marks: these merge with equal rank, the leftmost pair first."""
        sizes: list[int] = []
        while length:
            size, length = 1, length - 1
            while True:
                if sizes and MARK * (sizes[-1] + size) in self.ranks:
                    size += sizes.pop()
                elif length and MARK * (size + 1) in self.ranks:
                    size, length = size + 1, length - 1
                else:
                    break
            sizes.append(size)
        return [MARK * size for size in sizes]


def _each_byte_replaced(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("marketlab.replace-each-byte", _each_byte_replaced)


def token_bytes(model: PieceModel) -> list[bytes]:
    """What each id stands for; begin, end and other control ids for nothing."""
    out = [b""] * len(model.pieces)
    for piece, i in model.ids.items():
        out[i] = piece.replace(MARK, " ").encode()
    for value, i in model.byte_ids.items():
        out[i] = bytes([value])
    return out


def decode_ids(ids: list[int], table: list[bytes]) -> str:
    """The text of ids, without the space that encoding put in front."""
    return b"".join([table[i] for i in ids]).removeprefix(b" ") \
        .decode(errors="marketlab.replace-each-byte")


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> tuple[PieceEncoder, list[bytes], Memo]:
    encoder = PieceEncoder(model)
    return encoder, token_bytes(encoder.model), Memo(
        lambda words: [as_little_endian(encoder.encode_word(marked_word(w))) for w in words],
        limit=120_000)


@lru_cache(maxsize=2)
def library_words(model: bytes) -> Memo:
    """Ids of distinct words by the SentencePiece library, for when only its speed matters.

    The library puts a space before what it encodes, so words that do not begin with
    just one are encoded by backtracking.
    """
    library, encoder = SentencePieceProcessor(model_proto=model), _encoder(model)[0]

    def encode(words: list[bytes]) -> list[bytes]:
        plain = [len(w) > 1 and w[:1] == b" " != w[1:2] for w in words]
        known = iter(library.encode([w[1:].decode() for w, p in zip(words, plain, strict=True) if p], num_threads=1))
        return [as_little_endian(next(known) if p else encoder.encode_word(marked_word(w)))
                for w, p in zip(words, plain, strict=True)]

    return Memo(encode, limit=120_000)


def encode_texts(texts: pa.Array, model: bytes, memo: Memo | None = None) -> Iterator[np.ndarray]:
    """The ids of each text, with the begin and end ids; ``memo`` encodes words."""
    encoder, _, own = _encoder(model)
    memo = memo or own
    begin, end = [encoder.model.begin], [encoder.model.end]
    for _, group in document_groups(texts):
        words = Words([as_marked(t) for t in group], encoder.model.joins)
        codes, forms = words.distinct()
        ids, ends = gather(memo(forms), codes, "<u4")
        bounds = np.concatenate(([0], ends))[words.first]
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.concatenate((begin, ids[a:b], end)).astype("<u4")


def _encode_batches(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            ids = [x.tobytes() for x in encode_texts(part.column(1), model)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())],
                                             ["doc_id", "ids"])


def _decode_batches(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    table = _encoder(model)[1]
    for batch in batches:
        texts = [None if x is None else decode_ids(np.frombuffer(x, "<u4").tolist(), table)
                 for x in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())],
                                         ["doc_id", "text"])


def _digest_batches(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    table = _encoder(model)[1]
    for batch in batches:
        counts, ids_digests, text_digests = [], [], []
        for ids in encode_texts(batch.column(1), model):
            counts.append(len(ids))
            ids_digests.append(hashlib.sha256(ids.tobytes()).hexdigest())
            text = decode_ids(ids.tolist(), table)
            text_digests.append(hashlib.sha256(text.encode()).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()),
             pa.array(text_digests, pa.string())],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def _model_bytes(model_file: str) -> bytes:
    with open(model_file, "rb") as f:
        return f.read()


def _documents(docs: DataFrame, id_column: str, value_column: str) -> DataFrame:
    limit_batches(docs.sparkSession)
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(value_column))


def encode_documents(docs: DataFrame, model_file: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``: begin id, piece ids and end id as little-endian 32-bit integers.

    One row per input row; a null or empty text has only the begin and end ids.
    Other input columns are not read.
    """
    return _documents(docs, id_column, text_column).mapInArrow(
        partial(_encode_batches, model=_model_bytes(model_file)), "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, model_file: str, id_column: str = "doc_id",
                     ids_column: str = "ids") -> DataFrame:
    """``doc_id`` and ``text`` of encoded documents; null ids give a null text.

    Bytes that are not valid UTF-8 become U+FFFD, one for each byte.
    """
    return _documents(encoded, id_column, ids_column).mapInArrow(
        partial(_decode_batches, model=_model_bytes(model_file)), "doc_id long, text string")


def codec_digests(docs: DataFrame, model_file: str, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Encode and decode every text: ``n_tokens`` and SHA-256 digests of ids and decoded text.

    Lets two encoders be compared over a corpus without storing its tokens.  Rows,
    nulls and other columns are treated as in ``encode_documents``.
    """
    return _documents(docs, id_column, text_column).mapInArrow(
        partial(_digest_batches, model=_model_bytes(model_file)),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
