"""Run-length index of a repetitive text, held in numpy arrays.

The text is a set of pieces, each ended by symbol 0. The index keeps the runs
of its Burrows-Wheeler transform and the text position of both ends of every
run, which is enough to stream matching statistics: for each position of a
pattern, the longest match that starts there and a place where it occurs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

END = 0
STARTS = 128  # strings of a run that are streamed together, as each symbol of the longest takes a step
# Numbers that need one more byte than those before.
BYTES = np.uint64(1) << np.arange(8, 64, 8, dtype=np.uint64)


def join_pieces(pieces: list[bytes]) -> np.ndarray:
    """Pieces as symbols 1 to 255, each followed by ``END``.

    UTF-8 never uses byte 255, so shifting every byte up by one loses nothing.
    """
    joined = np.frombuffer(b"\xff".join([*pieces, b""]), np.uint8)
    return joined + np.uint8(1)


def _ends_after(text: np.ndarray) -> np.ndarray:
    """For each position, how many symbols stand before the piece's end."""
    ends = np.flatnonzero(text == END)
    sizes = np.diff(ends, prepend=-1)
    return (np.repeat(ends, sizes) - np.arange(len(text))).astype(np.int32)


def eight_symbols(text: np.ndarray) -> np.ndarray:
    """The eight symbols from each position on, as one comparable number."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.empty(len(text), np.uint64)
    for shift in range(8):
        size = len(words[shift::8])
        words[shift::8] = padded[shift : shift + 8 * size].view(">u8")
    return words


def suffix_order(text: np.ndarray, left: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order; equal ones by position."""
    cut = left < 8
    keys = words.copy()
    keys[cut] &= ~(np.uint64(2**64 - 1) >> (8 * left[cut]).astype(np.uint64))
    order = np.argsort(keys)
    keys = keys[order]
    fresh = np.concatenate([[True], keys[1:] != keys[:-1]])
    slots = np.arange(len(text))
    rank = np.empty(len(text), np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, slots, 0))
    open_slots = slots[~(fresh & np.append(fresh[1:], True))]
    depth = 8
    while len(open_slots):
        at = order[open_slots]
        beyond = np.where(left[at] < depth, at, rank[np.minimum(at + depth, len(text) - 1)])
        pairs = (rank[at] << 32) | beyond
        again = np.argsort(pairs)
        at, pairs = at[again], pairs[again]
        order[open_slots] = at
        fresh = np.concatenate([[True], pairs[1:] != pairs[:-1]])
        rank[at] = np.maximum.accumulate(np.where(fresh, open_slots, 0))
        open_slots = open_slots[~(fresh & np.append(fresh[1:], True))]
        depth *= 2
    return order


@dataclass
class RunIndex:
    """Runs of the transform, in order and again sorted by symbol."""

    text: np.ndarray
    words: np.ndarray  # the eight symbols from each position on
    starts: np.ndarray  # first rank of each run
    symbols: np.ndarray
    first_at: np.ndarray  # text position of the suffix at a run's first rank
    last_at: np.ndarray  # and at its last rank
    by_symbol: np.ndarray  # runs sorted by (symbol, order)
    place: np.ndarray  # where each run stands in by_symbol
    target: np.ndarray  # rank that a run's first symbol leads to, by place
    run_of: np.ndarray  # the run that holds each rank

    @classmethod
    def build(cls, text: np.ndarray, order: np.ndarray) -> RunIndex:
        before = text[order - 1]
        heads = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
        tails = np.append(heads[1:], len(text)) - 1
        symbols = before[heads].astype(np.int64)
        by_symbol = np.argsort(symbols, kind="stable")
        place = np.empty(len(heads), np.int64)
        place[by_symbol] = np.arange(len(heads))
        sizes = tails - heads + 1
        run_of = np.repeat(np.arange(len(heads), dtype=np.int32), sizes)
        sizes = sizes[by_symbol]
        return cls(
            text, eight_symbols(text), heads, symbols, order[heads], order[tails],
            by_symbol, place, np.cumsum(sizes) - sizes, run_of,
        )

    def _common(self, at, words, start, limit):
        """Length of the match between text at ``at`` and patterns, given as words, at ``start``."""
        size = np.zeros(len(at), np.int64)
        going = np.flatnonzero(limit > 0)
        while len(going):
            differ = self.words[at[going] + size[going]] ^ words[start[going] + size[going]]
            size[going] += np.where(differ == 0, 8, 7 - np.searchsorted(BYTES, differ, side="right"))
            going = going[(differ == 0) & (size[going] < limit[going])]
        return np.minimum(size, limit)

    def matching_statistics(self, patterns: np.ndarray, most: int = 1 << 40) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each pattern position: match length, its place in the text, its rank.

        ``patterns`` are pieces joined as the index's own text is. They are read
        from their ends, all at once. While the next symbol continues the match,
        the transform's mapping leads on; otherwise the match moves to the nearer
        run of that symbol, whose sampled end tells how much of it survives.
        Lengths over ``most`` count as ``most``.
        """
        ends = np.flatnonzero(patterns == END)
        sizes = np.diff(ends, prepend=-1) - 1
        by_size = np.argsort(-sizes, kind="stable")
        ends, sizes = ends[by_size], sizes[by_size]
        length = np.zeros(len(patterns), np.int64)
        where = np.zeros(len(patterns), np.int64)
        ranks = np.zeros(len(patterns), np.int64)
        words = eight_symbols(patterns)
        tails = np.flatnonzero(self.text == END)  # any piece's end will do to start from
        rank = by_size % len(tails)
        at = tails[rank]
        size = np.zeros(len(ends), np.int64)
        sorted_keys = self.symbols[self.by_symbol] * len(self.starts) + self.by_symbol
        active = len(ends)
        for step in range(1, int(sizes[0]) + 1 if len(sizes) else 1):
            active = np.searchsorted(-sizes[:active], -step, side="right")
            here = ends[:active] - step
            symbol = patterns[here].astype(np.int64)
            r, p, n = rank[:active], at[:active], size[:active]
            run = self.run_of[r]
            place, inside = self.place[run], r - self.starts[run]
            other = np.flatnonzero(self.symbols[run] != symbol)
            if len(other):
                below = np.searchsorted(sorted_keys, symbol[other] * len(self.starts) + run[other])
                up, down = below - 1, np.minimum(below, len(sorted_keys) - 1)
                has_up = (up >= 0) & (self.symbols[self.by_symbol[up]] == symbol[other])
                has_down = (below < len(sorted_keys)) & (
                    self.symbols[self.by_symbol[down]] == symbol[other]
                )
                up_at, down_at = self.last_at[self.by_symbol[up]], self.first_at[self.by_symbol[down]]
                after = here[other] + 1
                up_n = self._common(up_at, words, after, np.where(has_up, n[other], 0))
                down_n = self._common(down_at, words, after, np.where(has_down, n[other], 0))
                take_up = has_up & (~has_down | (up_n >= down_n))
                found = has_up | has_down
                chosen = np.where(take_up, up, down)
                runs = self.by_symbol[chosen]
                last = np.append(self.starts[1:], len(self.text))[runs] - 1 - self.starts[runs]
                place[other] = chosen
                inside[other] = np.where(take_up, last, 0)
                p[other] = np.where(take_up, up_at, down_at)
                n[other] = np.where(found, np.where(take_up, up_n, down_n), -1)
            rank[:active] = self.target[place] + inside
            at[:active] = p - 1
            size[:active] = np.minimum(n + 1, most)
            lost = np.flatnonzero(size[:active] == 0)
            rank[lost], at[lost] = 0, self.first_at[0]
            length[here], where[here], ranks[here] = size[:active], at[:active], rank[:active]
        return length, where, ranks


def repeated_starts(
    pieces: list[bytes], owners: np.ndarray, keys: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Where a piece has a ``size``-byte string that a piece of a smaller owner also has.

    Equal strings must stand in pieces of equal keys. Returns the joined text and a flag for
    each of its positions. The owners of a key are halved again and again: each time the
    earlier half's text is indexed and the later half's streamed through it. Strings matched
    in full are settled and leave, so an index never holds a string that an even earlier
    half has, and one index serves the halves of all keys.
    """
    text = join_pieces(pieces)
    data = text.tobytes()
    found = np.zeros(len(text), bool)
    order = np.lexsort((owners, keys))
    new_key = np.diff(keys[order].astype(np.int64), prepend=-1) != 0
    new_owner = new_key | (np.diff(owners[order], prepend=-1) != 0)
    number = np.cumsum(new_owner)
    group, rank = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    group[order] = np.cumsum(new_key)
    rank[order] = number - np.maximum.accumulate(np.where(new_key, number, 0))

    # Runs of strings not settled yet: their piece, first start and number of starts.
    sizes = np.array([len(p) for p in pieces], np.int64)
    piece = np.flatnonzero(sizes >= size)
    start, count = (np.cumsum(sizes + 1) - sizes - 1)[piece], sizes[piece] - size + 1

    def joined(runs: np.ndarray) -> np.ndarray:
        ends = start[runs] + count[runs] + size - 1
        parts = [data[a:b] for a, b in zip(start[runs].tolist(), ends.tolist(), strict=True)]
        return np.frombuffer(b"\0".join([*parts, b""]), np.uint8)

    for bit in reversed(range(int(rank.max(initial=0)).bit_length())):
        later = (rank[piece] >> bit & 1).astype(bool)
        _, node = np.unique(group[piece] << 32 | rank[piece] >> bit + 1, return_inverse=True)
        both = (np.bincount(node, later) > 0) & (np.bincount(node, ~later) > 0)
        asked = np.flatnonzero(both[node] & later)
        if not len(asked):
            continue
        known = joined(np.flatnonzero(both[node] & ~later))
        shares = -(-count[asked] // STARTS)
        others = np.ones(len(piece), bool)
        others[asked] = False
        skipped = (np.arange(shares.sum()) - np.repeat(np.cumsum(shares) - shares, shares)) * STARTS
        asked = np.repeat(asked, shares)
        piece = np.concatenate([piece[others], piece[asked]])
        start, count = (
            np.concatenate([start[others], start[asked] + skipped]),
            np.concatenate([count[others], np.minimum(count[asked] - skipped, STARTS)]),
        )
        asked = np.arange(others.sum(), len(piece))
        index = RunIndex.build(known, suffix_order(known, _ends_after(known), eight_symbols(known)))
        length, _, _ = index.matching_statistics(joined(asked), size)
        spread = count[asked] + size  # symbols of each run, its end included
        inside = np.arange(len(length)) - np.repeat(np.cumsum(spread) - spread, spread)
        place = np.repeat(start[asked], spread) + inside
        found[place[length >= size]] = True
        left = np.flatnonzero((length < size) & (inside < np.repeat(count[asked], spread)))
        place, of = place[left], np.repeat(piece[asked], spread)[left]
        heads = np.flatnonzero(np.diff(place, prepend=-2) != 1)
        piece = np.concatenate([piece[: asked[0]], of[heads]])
        start = np.concatenate([start[: asked[0]], place[heads]])
        count = np.concatenate([count[: asked[0]], np.diff(np.append(heads, len(place)))])
    return text, found
