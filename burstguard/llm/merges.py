"""Which neighbouring tokens a byte-pair merge order leaves unmerged.

A merge-based tokenizer joins the neighbouring pair with the lowest rank first,
the leftmost of equal ones, until no pair can be joined.  Its result has a local
property: a token sequence is the encoding of its text exactly when each pair of
neighbours is *compatible*, that is, when the merges that built the two tokens
never offered a better merge across the border between them.

The encoders of this package build on that test: the last token of each prefix
is the only matching token that is compatible with the last token before it.
"""

from __future__ import annotations

NEVER = 1 << 60


class MergeOrder:
    """Merge ranks of a vocabulary and the compatibility of token pairs.

    ``parts[t]`` holds the two tokens that token ``t`` was joined from (None for
    single symbols), ``rank[t]`` the rank of that merge (-1 for single symbols),
    and ``join(a, b)`` returns the rank at which ``a`` and ``b`` merge, or None.
    """

    PAIRS_KEPT = 400_000  # memo size; it is emptied when full, results stay the same

    def __init__(self, parts, rank, join):
        self.parts, self.rank, self.join = parts, rank, join
        self._spines: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        self.pairs: dict[int, bool] = {}  # by left token * 2**20 + right token

    def _spine(self, token: int, side: int) -> list[tuple[int, int, int]]:
        """The tokens that at some time stood at the token's border, with their life spans.

        ``side`` 1 follows the right border, 0 the left one.  Each entry is
        (token, rank at which it came to be, rank at which it was absorbed).
        """
        found = self._spines.get((token, side))
        if found is None:
            found, absorbed, at = [], NEVER, token
            while True:
                born = self.rank[at]
                found.append((at, born, absorbed))
                if self.parts[at] is None:
                    break
                absorbed, at = born, self.parts[at][side]
            self._spines[token, side] = found
        return found

    def compatible(self, left: int, right: int) -> bool:
        """True when ``left`` followed by ``right`` stays two tokens."""
        pair = left << 20 | right
        known = self.pairs.get(pair)
        if known is None:
            known = not self._crossed(left, right)
            if len(self.pairs) >= self.PAIRS_KEPT:
                self.pairs.clear()
            self.pairs[pair] = known
        return known

    def _crossed(self, left: int, right: int) -> bool:
        """Did a merge across the border come before the merges that avoid it?"""
        for a, a_born, a_gone in self._spine(left, 1):
            for b, b_born, b_gone in self._spine(right, 0):
                if a_born < b_gone and b_born <= a_gone:
                    at = self.join(a, b)
                    # of equal ranks the leftmost merge wins: the one inside
                    # ``left`` before the crossing one, that before one in ``right``
                    if at is not None and at < a_gone and at <= b_gone:
                        return True
        return False


def last_tokens(matches, order: MergeOrder, length: int) -> tuple[list[int], list[int]]:
    """For each prefix of a word, the last token of the prefix's encoding and its length.

    ``matches`` yields (end position, (token, token length)) by rising end position.
    Entry n of the two lists belongs to the prefix of n symbols.  Where no token
    ends, the symbol stands alone: token -1, length 1.
    """
    tokens, sizes = [-1] * (length + 1), [1] * (length + 1)
    known, compatible, done = order.pairs, order.compatible, -1
    for end, match in matches:
        if end == done:
            continue
        token, size = match
        before = tokens[end + 1 - size]
        if before >= 0:
            fits = known.get(before << 20 | token)
            if fits is None:
                fits = compatible(before, token)
            if not fits:
                continue
        done = end
        tokens[end + 1], sizes[end + 1] = token, size
    return tokens, sizes


class RecentWords:
    """A bounded memo of results by word that keeps the words in use.

    When the newer half is full, the older half is dropped; words looked up since
    then have moved to the newer half.  Results don't depend on what it holds.
    """

    def __init__(self, make, half: int = 150_000, longest: int = 64):
        self.make, self.half, self.longest = make, half, longest
        self.new: dict = {}
        self.old: dict = {}

    def __getitem__(self, word: str):
        found = self.new.get(word)
        if found is None:
            found = self.old.get(word)
            if found is None:
                found = self.make(word)
                if len(word) > self.longest:
                    return found
            if len(self.new) >= self.half:
                self.old, self.new = self.new, {}
            self.new[word] = found
        return found

    def of(self, words: list[str]) -> list:
        """The results of many words."""
        get = self.new.get
        out = [get(word) for word in words]
        if None in out:
            out = [self[word] if found is None else found for word, found in zip(words, out)]
        return out
