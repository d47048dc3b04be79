"""Byte-level BPE ids of whole texts, as the tokenizers library gives them.

The library splits a text into letters, digits, signs and white space before it
merges anything, so a text can be cut at such places without changing its ids.
Runs between the cuts repeat a great deal: the library encodes each new run once,
and a bounded memory serves the repeats.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

RUNS_KEPT = 1_000_000  # remembered runs per process; the memory is cleared beyond it
RUN_LENGTH = 32  # characters of the longest run remembered: longer ones seldom repeat, and would fill the memory
# White space is what Unicode calls so: unlike Python's \s, it leaves out U+001C to U+001F.
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
# Cuts lie only between letters or digits, signs, and white space; an apostrophe stays with what follows it.
_RUNS = re.compile(
    rf" ?'?[^\W_]+(?:'[^\W_]+)*| ?(?:[^\w\s]+|[_\x1c-\x1f]+)+|{_SPACE}+(?!{_OTHER})|{_SPACE}+"
).findall


class ByteTokenizer:
    def __init__(self, definition: bytes):
        self.library = Tokenizer.from_str(definition.decode())
        self.library.no_truncation()
        self.library.no_padding()
        parts = json.loads(definition)
        splitter = parts.get("pre_tokenizer") or {}
        self.cuts = (
            splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space")
            and not parts.get("normalizer")
            and not parts["model"].get("dropout")
        )
        self.added = [token["content"] for token in parts.get("added_tokens", [])]
        self.code = "H" if self.library.get_vocab_size() <= 1 << 16 else "I"
        self.dtype = np.dtype(self.code).newbyteorder("<")
        self.runs = _Runs(self._encode)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian integers of ``dtype``."""
        if self.cuts and not any(token in text for token in self.added):
            return b"".join(map(self.runs.__getitem__, _RUNS(text)))
        return self._encode(text)

    def _encode(self, text: str) -> bytes:
        return array(self.code, self.library.encode(text, add_special_tokens=False).ids).tobytes()


class _Runs(dict):
    """Ids by run; a run that is not remembered is encoded."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, run: str) -> bytes:
        if len(run) > RUN_LENGTH:
            return self.encode(run)
        if len(self) >= RUNS_KEPT:
            self.clear()
        found = self[run] = self.encode(run)
        return found


@lru_cache(maxsize=2)
def load_tokenizer(definition: bytes) -> ByteTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
    return ByteTokenizer(definition)
