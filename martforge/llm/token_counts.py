"""Token counts by finite-state transducers compiled from a byte-level BPE tokenizer.

Two deterministic machines count tokens without producing them.

* The splitter reads characters by kind (letter, digit, space, ...) and marks where
  the tokenizer cuts a text before merging. It has few states, so a text is dealt
  into chunks of equal length, each chunk is turned into a map from every state to
  the state it ends in, and a parallel prefix scan composes the maps. That gives
  each chunk its true starting state, and all chunks are then marked at once.
* The counter reads the bytes between two marks. Each transition carries the number
  of tokens by which the count changes. Its states are compiled when first needed:
  a state holds the end of the input that may still become part of a token, with
  the last token and the relative count at each place in it.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from martforge.llm.merging import Merger

CHUNK = 128  # characters per chunk of the splitter
STATES_KEPT, RUNS_KEPT = 300_000, 400_000  # compiled states and remembered runs per process; cleared beyond
RUN_BYTES = 128  # longest run remembered: in scripts without spaces a run is a whole sentence
SLICE = 1 << 20  # characters handled at once

# kinds of characters; the letters after an apostrophe that make 's 't 'm 'd 're 've 'll have their own
SPACE, BLANK, DIGIT, SIGN, QUOTE, LETTER, STMD, R, V, L, E, END = range(12)
# states: what the run in progress is
(FRESH, WORD, NUMBER, SIGNS, ONE_SPACE, ONE_BLANK, SPACES, BLANKS, QUOTED, QUOTE_R, QUOTE_V, QUOTE_L) = range(12)
CUT_HERE, CUT_BEFORE = 1, 2  # marks: a run starts at this character; one starts at the character before it


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """(next state, marks) by state and kind."""
    begin = {SPACE: ONE_SPACE, BLANK: ONE_BLANK, DIGIT: NUMBER, SIGN: SIGNS, QUOTE: QUOTED, END: FRESH}
    letters = (LETTER, STMD, R, V, L, E)
    begin |= dict.fromkeys(letters, WORD)
    after_space = begin | {QUOTE: SIGNS}
    move = {(state, kind): (begin[kind], CUT_HERE) for state in range(12) for kind in range(12)}
    for kind in letters:
        move[WORD, kind] = (WORD, 0)
    move[NUMBER, DIGIT] = (NUMBER, 0)
    for state in (SIGNS, QUOTED):
        move[state, SIGN] = move[state, QUOTE] = (SIGNS, 0)
    for state in (ONE_SPACE, ONE_BLANK, SPACES, BLANKS):
        move[state, SPACE], move[state, BLANK] = (SPACES, 0), (BLANKS, 0)
    for kind in (*letters, DIGIT, SIGN, QUOTE):
        move[ONE_SPACE, kind] = (after_space[kind], 0)  # one space joins what follows it
        move[SPACES, kind] = (after_space[kind], CUT_BEFORE)  # so does the last of several
        move[BLANKS, kind] = (begin[kind], CUT_BEFORE | CUT_HERE)
    move[QUOTED, STMD] = (FRESH, 0)
    for kind, state in ((R, QUOTE_R), (V, QUOTE_V), (L, QUOTE_L)):
        move[QUOTED, kind] = (state, 0)
        for follows in range(12):  # not a short form after all: the letter starts a word of its own
            state_after, mark = move[WORD, follows]
            move[state, follows] = (state_after, mark | CUT_BEFORE)
        move[state, L if kind == L else E] = (FRESH, 0)
    table = np.array([[move[s, k] for k in range(12)] for s in range(12)], np.uint8)
    return np.ascontiguousarray(table[..., 0]), np.ascontiguousarray(table[..., 1])


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Kind of every Unicode character."""
    by_class = {"L": LETTER, "N": DIGIT}
    kinds = np.array([by_class.get(unicodedata.category(chr(c))[0], SIGN) for c in range(0x110000)], np.uint8)
    blanks = [*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    kinds[blanks] = BLANK
    for chars, kind in ((" ", SPACE), ("'", QUOTE), ("stmd", STMD), ("r", R), ("v", V), ("l", L), ("e", E)):
        kinds[[ord(c) for c in chars]] = kind
    return kinds


def run_starts(kinds: np.ndarray) -> np.ndarray:
    """Positions where the tokenizer starts a new run, for characters given by kind."""
    step, marks = _splitter()
    n = len(kinds)
    chunks = np.full((-(-n // CHUNK), CHUNK), END, np.uint8)
    chunks.reshape(-1)[:n] = kinds
    columns = np.ascontiguousarray(chunks.T)
    flat = step.reshape(-1)
    ends = np.broadcast_to(np.arange(12, dtype=np.uint8), (len(chunks), 12))  # map of each chunk: state to end state
    for column in columns:
        ends = flat[ends * np.uint8(12) + column[:, None]]
    reach = 1
    while reach < len(ends):  # prefix scan: each round composes maps over twice the distance
        ends = np.concatenate([ends[:reach], np.take_along_axis(ends[reach:], ends[:-reach], axis=1)])
        reach *= 2
    state = np.concatenate([[FRESH], ends[:-1, FRESH]]).astype(np.uint8)
    found = np.empty_like(columns)
    for i, column in enumerate(columns):
        at = state * np.uint8(12) + column
        found[i], state = marks.reshape(-1)[at], flat[at]
    found = found.T.reshape(-1)[:n]
    here = found & CUT_HERE
    here[:-1] |= found[1:] >> 1
    return np.flatnonzero(here)


class TokenCounter:
    """Counts the tokens of whole texts for a byte-level BPE definition file."""

    def __init__(self, definition: bytes):
        parts = json.loads(definition)
        splitter, model = parts.get("pre_tokenizer") or {}, parts["model"]
        if (
            model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or not splitter.get("use_regex", True)
            or splitter.get("add_prefix_space") or parts.get("normalizer") or model.get("ignore_merges")
        ):
            raise ValueError("only byte-level BPE tokenizers without a normalizer are supported")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"]):
            raise ValueError("added tokens that take in what surrounds them are not supported")
        self.added = [t["content"] for t in parts["added_tokens"]]
        # printable characters stand for themselves, the other bytes for the characters from 256 on
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printable]
        to_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {tuple(bytes(to_byte[c] for c in part) for part in pair): i for i, pair in enumerate(pairs)}
        self.merger = Merger(lambda a, b: self.ranks.get((a, b)))
        self.tokens = {a + b for a, b in self.ranks}
        self.openings = {t[:i] for t in self.tokens for i in range(len(t))}
        self._runs: dict[bytes, int] = {}
        self._reset()

    def _reset(self) -> None:
        self.states = [(b"", ((None, 0),))]  # open end of the input; (last token, count less the present one) in it
        self.numbers = {self.states[0]: 0}
        self.moves: list[dict[int, tuple[int, int]]] = [{}]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """Adds the transition of ``state`` on ``byte``: (next state, tokens by which the count changes)."""
        open_end, places = self.states[state]
        grown = open_end + bytes([byte])
        for at, (last, count) in enumerate(places):
            token = grown[at:]
            if (len(token) == 1 or token in self.tokens and self.merger.whole(token)) and (
                last is None or self.merger.compatible(last, token)
            ):
                break
        change = count + 1
        keep = next(i for i in range(len(grown) + 1) if grown[i:] in self.openings)
        places = (*((last, count - change) for last, count in places[keep:]), (token, 0))
        found = (grown[keep:], places)
        if found not in self.numbers:
            self.numbers[found] = len(self.states)
            self.states.append(found)
            self.moves.append({})
        self.moves[state][byte] = move = (self.numbers[found], change)
        return move

    def count_run(self, run: bytes) -> int:
        """Tokens of a run that the splitter doesn't cut."""
        total, state, moves = 0, 0, self.moves
        for byte in run:
            state, change = moves[state].get(byte) or self._compile(state, byte)
            total += change
        return total

    def _learn(self, run: bytes) -> int:
        if len(self.states) > STATES_KEPT:
            self._reset()
        found = self.count_run(run)
        if len(run) <= RUN_BYTES:
            if len(self._runs) >= RUNS_KEPT:
                self._runs.clear()
            self._runs[run] = found
        return found

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text, added tokens inside a text counting one each."""
        totals = np.zeros(len(texts), np.int64)
        parts, owners, held = [], [], 0
        for i, text in enumerate(texts):
            pieces = [text]
            for token in self.added:
                if token in text:
                    pieces = [p for piece in pieces for p in piece.split(token)]
            totals[i] += len(pieces) - 1
            for piece in filter(None, pieces):
                parts.append(piece)
                owners.append(i)
                held += len(piece)
                if held > SLICE:
                    self._add(parts, owners, totals)
                    parts, owners, held = [], [], 0
        self._add(parts, owners, totals)
        return totals

    def _add(self, parts: list[str], owners: list[int], totals: np.ndarray) -> None:
        if not parts:
            return
        joined = "\n".join(parts) + "\n"
        chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = _kinds()[chars]
        ends = np.cumsum([len(p) + 1 for p in parts]) - 1  # each part is followed by a character of kind END
        kinds[ends] = END
        starts = run_starts(kinds)
        sizes = 1 + (chars > 0x7F).astype(np.int64) + (chars > 0x7FF) + (chars > 0xFFFF)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        data, cuts = joined.encode("utf-8", "surrogatepass"), offsets[np.append(starts, len(chars))].tolist()
        get, learn = self._runs.get, self._learn
        counts = np.array([get(r := data[a:b]) or learn(r) for a, b in zip(cuts, cuts[1:], strict=False)], np.int64)
        counts[np.searchsorted(starts, ends)] = 0
        first = np.searchsorted(starts, np.concatenate([[0], ends[:-1] + 1]))
        np.add.at(totals, owners, np.add.reduceat(counts, first))


@lru_cache(maxsize=2)
def load_counter(definition: bytes) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(text: Column, definition: bytes) -> Column:
    """Number of tokens (long) of a text; a null text counts as empty."""

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series(load_counter(definition).count([t or "" for t in texts]))

    return counted(text)
