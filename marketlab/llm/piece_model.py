"""A byte-pair piece vocabulary, as SentencePiece stores it, and how it splits text.

The model file is a protocol buffer.  Spaces become the mark U+2581, one mark is
put before the text, and characters without a piece fall back to one piece per
UTF-8 byte.  Two neighbouring characters that stand together in no piece are never
merged, so the text between such places is encoded on its own.
"""

from __future__ import annotations

import numpy as np
import sentencepiece

MARK = "▁"
_MARK_BYTES = MARK.encode()


class PieceModel:
    """Pieces, their merge order and the byte pieces of one model file."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        self.pieces = [sp.id_to_piece(i) for i in range(size)]
        self.begin, self.end = sp.bos_id(), sp.eos_id()
        plain = [i for i in range(size)
                 if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        # Pieces with equal scores merge from left to right, so they share a rank.
        ranks = {s: r for r, s in enumerate(sorted({-sp.get_score(i) for i in plain}))}
        self.ranks = {self.pieces[i]: ranks[-sp.get_score(i)] for i in plain}
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in range(size) if sp.is_byte(i)}
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no piece for every byte")
        if any(MARK in p.lstrip(MARK) for p in self.ids):
            raise ValueError("the model has pieces that span words")
        # Which bytes can stand next to each other within a piece or a character.
        self.joins = np.zeros((256, 256), bool)
        self.joins[:, 0x80:0xC0] = True
        for piece in self.ids:
            data = np.frombuffer(piece.replace(MARK, " ").encode(), np.uint8)
            self.joins[data[:-1], data[1:]] = True


def as_marked(text: bytes) -> bytes:
    """The text as it is cut into words: a space in front, marks written as spaces."""
    return b" " + text.replace(_MARK_BYTES, b" ") if text else b""


def marked_word(word: bytes) -> str:
    return word.decode().replace(" ", MARK)


def as_little_endian(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()
