"""Merge-type (BPE) tokenisation rules shared by the encoder and the token counter.

A text's encoding is the result of repeatedly merging the adjacent pair of best
rank, leftmost first. Two facts follow and carry both users of this module: a
token can only appear in an encoding if merging its own symbols rebuilds it, and
a token sequence is the encoding exactly if each two neighbours come back
unchanged when their joined symbols are merged again.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from math import inf

PAIRS_KEPT = 100_000  # remembered neighbour checks per process; the memory is cleared beyond it


class Merger:
    """Tokens are strings or byte strings; ``rank(left, right)`` is the merge order, None if they never merge."""

    def __init__(self, rank: Callable[[Hashable, Hashable], float | None]):
        self.rank = rank
        self._pairs: dict[tuple, bool] = {}
        self._built: dict[Hashable, tuple] = {}

    def merge(self, text) -> list:
        """Tokens of ``text`` by plain repeated merging (quadratic: for short texts)."""
        return self._merge(text)[0]

    def _merge(self, text) -> tuple[list, tuple]:
        """Tokens of ``text``, and the pair that was merged last."""
        parts = [text[i : i + 1] for i in range(len(text))]
        ranks = [self.rank(a, b) for a, b in zip(parts, parts[1:], strict=False)]
        last: tuple = ()
        while True:
            best = min((r for r in ranks if r is not None), default=None)
            if best is None:
                return parts, last
            i = ranks.index(best)
            last = (parts[i], parts[i + 1])
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = self.rank(parts[i - 1], parts[i])
            if i < len(ranks):
                ranks[i] = self.rank(parts[i], parts[i + 1])

    def _history(self, token) -> tuple[bool, bool, list, list]:
        """How merging builds a token: whether it does at all, whether ranks only rise on the way,
        and the parts that touch its left and its right end, each with the rank that ends it."""
        found = self._built.get(token)
        if found is None:
            parts, last = self._merge(token)
            if parts != [token]:
                found = (False, False, [], [])
            elif not last:
                found = (True, True, [(token, inf)], [(token, inf)])
            else:
                rank, (left, right) = self.rank(*last), last
                (_, rises_l, lefts, _), (_, rises_r, _, rights) = self._history(left), self._history(right)
                inner = [self.rank(*x) for x in (self._merge(left)[1], self._merge(right)[1]) if x]
                found = (
                    True,
                    rises_l and rises_r and all(r < rank for r in inner),
                    [(token, inf), (left, rank), *lefts[1:]],
                    [(token, inf), (right, rank), *rights[1:]],
                )
            self._built[token] = found
        return found

    def whole(self, token) -> bool:
        """Whether merging the token's own symbols gives the token back."""
        return self._history(token)[0]

    def compatible(self, left, right) -> bool:
        """:meth:`check`, with a memory of pairs seen before."""
        found = self._pairs.get((left, right))
        if found is None:
            found = self.check(left, right)
            if len(self._pairs) >= PAIRS_KEPT:
                self._pairs.clear()
            self._pairs[left, right] = found
        return found

    def check(self, left, right) -> bool:
        """Whether merging the joined symbols of ``left`` and ``right`` gives both back.

        Only merges at the seam can prevent it. Where ranks rise from part to whole, the parts
        that meet at the seam are known without merging anew; otherwise both are merged again.
        """
        (_, rises_l, _, ends), (_, rises_r, starts, _) = self._history(left), self._history(right)
        if rises_l and rises_r:
            return self._seam_holds(ends, starts)
        return self.merge(left + right) == [left, right]

    def _seam_holds(self, ends: list, starts: list) -> bool:
        """Follows the parts at the seam as they grow: at no time may the two that meet merge first."""
        i, j = len(ends) - 1, len(starts) - 1
        while True:
            (a, a_ends), (b, b_ends) = ends[i], starts[j]
            rank = self.rank(a, b)
            if rank is not None and rank < a_ends and rank <= b_ends:
                return False
            if not i and not j:
                return True
            if a_ends <= b_ends:
                i -= 1
            else:
                j -= 1
