"""SentencePiece BPE models: exact encoding by backtracking, and decoding.

Encoding walks a text from left to right. At each position an Aho-Corasick
automaton gives the longest piece; it is taken if it is compatible with the piece
before it (see :mod:`martforge.llm.merging`), else the next shorter piece is
tried. If none fits, the position is marked as failed, and the piece before it is
given up for a shorter one. Failed positions are never entered again, so the work
grows with the text's length only. Pieces are handled by number, and each knows the
next shorter one that it starts with, so that no part of a text is cut out to be tried.

Pieces hold the space mark only in front, and Latin letters only among themselves,
so a text is cut into runs that are encoded one by one; runs seen before are looked
up in a bounded memory.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from martforge.llm.merging import Merger

MARK = "▁"  # stands for a space inside pieces
WORDS_KEPT = 200_000  # words remembered per process; beyond it, those not met again among as many new ones are forgotten
PAIRS_KEPT = 400_000  # remembered checks of neighbouring pieces per process; the memory is cleared beyond it
NUMBER_BITS = 22  # enough for every piece and every Unicode character
WORD_LENGTH = 64  # characters of the longest word remembered: in scripts without spaces a word is a whole sentence
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6  # piece types of the model format
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_LATIN_RUNS = re.compile(f"{MARK}*[{LATIN}]+|{MARK}*[^{LATIN}{MARK}]+|{MARK}+")
_SPACED_RUNS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
_ONE_KIND = re.compile(f"{MARK}*(?:[{LATIN}]*|[^{LATIN}]*)")


class PieceModel:
    """A SentencePiece model file of type BPE with byte fallback and no normalisation rules."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        kinds = {p.type for p in spec.pieces}
        rules = spec.normalizer_spec
        if spec.trainer_spec.model_type != 2 or not kinds <= {NORMAL, UNKNOWN, CONTROL, BYTE} or BYTE not in kinds:
            raise ValueError("only BPE models with byte fallback and without user-defined pieces are supported")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models without text normalisation are supported")
        self.prefix = MARK if rules.add_dummy_prefix else ""
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == NORMAL}
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == BYTE}
        self.end_id = spec.trainer_spec.eos_id
        if any(MARK in p.lstrip(MARK) for p in self.ids):
            raise ValueError("pieces that reach over a space are not supported")
        self.runs = (_LATIN_RUNS if all(map(_ONE_KIND.fullmatch, self.ids)) else _SPACED_RUNS).findall
        scores = {p.piece: -p.score for p in spec.pieces if p.type == NORMAL}
        self.merger = Merger(lambda a, b: scores.get(a + b))
        # pieces by number: their id, or a number after all ids for characters that the model lacks
        self.pieces = [p.piece for p in spec.pieces]
        self.size = len(self.pieces)
        self.sizes = [len(p) for p in self.pieces]
        self.shorter = [-1] * len(self.pieces)
        self.characters = {p: i for p, i in self.ids.items() if len(p) == 1}
        self.automaton = ahocorasick.Automaton()
        usable = {piece: i for piece, i in self.ids.items() if len(piece) > 1 and self.merger.whole(piece)}
        for piece, i in usable.items():
            self.automaton.add_word(piece, i)
            starts = (usable.get(piece[:end]) for end in range(len(piece) - 1, 1, -1))
            self.shorter[i] = next((s for s in starts if s is not None), None) or self._character(piece[0])
        self.automaton.make_automaton()
        self._followers: dict[int, int] = {}
        self._words: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._decoded: list[bytes | None] = [
            b"" if p.type == CONTROL
            else None if p.type == BYTE
            else spec.trainer_spec.unk_surface.encode() if p.type == UNKNOWN
            else p.piece.replace(MARK, " ").encode()
            for p in spec.pieces
        ]
        self._bytes = {i: b for b, i in self.byte_ids.items()}

    def _character(self, char: str) -> int:
        """Number of a single character."""
        found = self.characters.get(char)
        if found is None:
            found = self.characters[char] = len(self.pieces)
            self.pieces.append(char)
            self.sizes.append(1)
            self.shorter.append(-1)
        return found

    def _fitting(self, pair: int) -> int:
        """Of a piece and the shorter ones that it starts with, the longest that may follow another piece;
        -1 if none may. ``pair`` holds the numbers of the piece before and of the longest one."""
        before, piece = pair >> NUMBER_BITS, pair & (1 << NUMBER_BITS) - 1
        while piece >= 0 and not self.merger.check(self.pieces[before], self.pieces[piece]):
            piece = self.shorter[piece]
        if len(self._followers) >= PAIRS_KEPT:
            self._followers.clear()
        self._followers[pair] = piece
        return piece

    def split(self, text: str) -> list[int]:
        """Numbers of the pieces (and of characters unknown to the model) of ``text``, by backtracking."""
        sizes, shorter, known = self.sizes, self.shorter, self._followers.get
        longest: dict[int, int] = {}
        for last, piece in self.automaton.iter(text):
            longest[last + 1 - sizes[piece]] = piece
        failed: set[int] = set()
        taken: list[int] = []
        at, end, size, before = 0, 0, len(text), -1
        while end < size:
            at = end
            piece = longest[at] if at in longest else self._character(text[at])
            while True:
                if before >= 0 and piece >= 0:
                    pair = before << NUMBER_BITS | piece
                    piece = known(pair)
                    if piece is None:
                        piece = self._fitting(pair)
                if piece >= 0:
                    end = at + sizes[piece]
                    if end not in failed:
                        break
                else:
                    if not taken:
                        raise AssertionError("no encoding found")
                    failed.add(at)
                    piece = taken.pop()
                    at -= sizes[piece]
                    before = taken[-1] if taken else -1
                piece = shorter[piece]
            taken.append(piece)
            before = piece
        return taken

    def _word(self, word: str) -> bytes:
        found = self._words.get(word)
        if found is None:
            found = self._older.get(word)
            if found is None:
                ids = self.split(word)
                if max(ids) >= self.size:
                    ids = [i for p in ids for i in ((p,) if p < self.size else map(self.byte_ids.get, self.pieces[p].encode()))]
                found = array("i", ids).tobytes()
            if len(word) <= WORD_LENGTH:
                if len(self._words) >= WORDS_KEPT:
                    self._older, self._words = self._words, {}
                self._words[word] = found
        return found

    def encode(self, text: str, end: bool = False) -> np.ndarray:
        """Ids of a whole text; ``end`` adds the end id."""
        ids = b""
        if text:
            marked = (self.prefix + text).replace(" ", MARK)
            words, get = self.runs(marked), self._words.get
            ids = b"".join([get(w) or self._word(w) for w in words])
        out = np.frombuffer(ids, np.int32)
        return np.append(out, np.int32(self.end_id)) if end else out

    def decode(self, ids) -> str:
        """Text of ids. Bytes that are no valid UTF-8 become U+FFFD, one for each byte."""
        ids = ids.tolist() if isinstance(ids, np.ndarray) else ids
        table, out, raw = self._decoded, [], bytearray()
        for i in ids:
            part = table[i]
            if part is None:
                raw.append(self._bytes[i])
                continue
            if raw:
                out.append(_valid(bytes(raw)))
                raw.clear()
            out.append(part)
        if raw:
            out.append(_valid(bytes(raw)))
        if out and self.prefix and table[ids[0]] and out[0][:1] == b" ":
            out[0] = out[0][1:]
        return b"".join(out).decode()


def _valid(raw: bytes) -> bytes:
    try:
        raw.decode()
        return raw
    except UnicodeDecodeError:
        pass
    out, at = [], 0
    while at < len(raw):
        for size in (1, 2, 3, 4):
            try:
                out.append(raw[at : at + size].decode().encode())
                at += size
                break
            except UnicodeDecodeError:
                continue
        else:
            out.append("�".encode())
            at += 1
    return b"".join(out)


@lru_cache(maxsize=2)
def load_model(model: bytes) -> PieceModel:
    return PieceModel(model)


def encode_pieces(text: Column, model: bytes) -> Column:
    """array<int> of piece ids with the end id; a null text counts as empty."""

    @F.pandas_udf("array<int>")
    def encoded(texts: pd.Series) -> pd.Series:
        encode = load_model(model).encode
        return pd.Series([encode(t or "", end=True) for t in texts], dtype=object)

    return encoded(text)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """Text of an array of piece ids; null ids give null."""

    @F.pandas_udf("string")
    def decoded(rows: pd.Series) -> pd.Series:
        decode = load_model(model).decode
        return pd.Series([None if r is None else decode(r) for r in rows], dtype=object)

    return decoded(ids)


def round_trip_pieces(text: Column, model: bytes) -> Column:
    """struct<ids array<int>, decoded string>: :func:`encode_pieces` and the text decoded from its ids, in one pass."""

    @F.pandas_udf("ids array<int>, decoded string")
    def both(texts: pd.Series) -> pd.DataFrame:
        pieces = load_model(model)
        ids = [pieces.encode(t or "", end=True) for t in texts]
        return pd.DataFrame({"ids": ids, "decoded": [pieces.decode(i) for i in ids]})

    return both(text)
