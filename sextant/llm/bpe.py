"""Byte-level BPE as a lazily determinised finite-state transducer, and streaming decoding.

Two facts make BPE a finite-state job. Every byte string has one encoding, and a
list of tokens is that encoding if each two neighbours are stable side by side.
So after any bytes read, few tokenisations can still win: one for each place where
an unfinished token may have begun. The transducer's state is that set; what all of
them agree on is certain and can be emitted, the rest waits for a few bytes more.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

#: Splits text into the stretches that are encoded separately, as published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


BYTES = [bytes((b,)) for b in range(256)]


class Merges(NamedTuple):
    """A vocabulary compiled for merging: each token's bytes and the two tokens it is merged from (itself twice if none)."""
    tokens: dict[int, bytes]
    parts: dict[int, tuple[int, int]]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one token per line, base64 of its bytes and its rank, which is its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def compile_merges(ranks: dict[bytes, int]) -> Merges:
    """Find each token's last merge by merging its bytes, lowest rank first, until two parts are left."""
    parts = {}
    for token, rank in ranks.items():
        split = [token[i:i + 1] for i in range(len(token))]
        while len(split) > 2:
            low, at = min((ranks.get(split[i] + split[i + 1], rank), i) for i in range(len(split) - 1))
            if low >= rank:
                break
            split[at:at + 2] = [split[at] + split[at + 1]]
        parts[rank] = (ranks[split[0]], ranks[split[1]]) if len(split) == 2 else (rank, rank)
    return Merges({rank: token for token, rank in ranks.items()}, parts)


class Transducer:
    """Encodes byte strings token by token; states and transitions are made when first needed.

    At most `most_states` states are kept. When there are more, all are dropped and
    made anew as needed, so memory is bounded for any input.
    """

    def __init__(self, merges: Merges, most_states: int = 200_000):
        self.tokens, self.parts, self.most_states = merges.tokens, merges.parts, most_states
        self.ids = {token: rank for rank, token in merges.tokens.items()}
        self.joined = {pair: rank for rank, pair in merges.parts.items() if pair != (rank, rank)}
        self.openings = {token[:n] for token in self.ids for n in range(1, len(token))}
        self.whole = {token: t for token, t in self.ids.items() if merges.parts[t] != (t, t) or len(token) == 1}
        self.stable: dict[tuple[int, int], bool] = {}
        self.reset()

    def reset(self) -> None:
        # A state: (bytes of an unfinished token, token finished before it) per place where a token may have begun.
        start = ((b"", -1),)
        self.states, self.numbers, self.last, self.steps = [start], {start: 0}, [-1], [{}]

    def side_by_side(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border of two tokens. Looks back through their merges, latest first."""
        key, before = (left, right), len(self.tokens) * 2
        if key not in self.stable:
            if len(self.stable) > self.most_states:
                self.stable.clear()
            parts, joined = self.parts, self.joined
            while True:
                if joined.get((left, right), before) < before:
                    self.stable[key] = False
                    break
                splits = [t for t in (left, right) if parts[t][0] != t]
                if not splits:
                    self.stable[key] = True
                    break
                # At equal ranks the left token was merged first, so the right one is undone first.
                if parts[right][0] != right and (right >= left or parts[left][0] == left):
                    before, right = right + 1, parts[right][0]
                else:
                    before, left = left, parts[left][1]
        return self.stable[key]

    def step(self, state: int, byte: int) -> int:
        """The state after one more byte. Its last token ends the one encoding of all bytes read."""
        ways, finished, added = [], -1, BYTES[byte]
        for opened, last in self.states[state]:
            opened += added
            if finished < 0 and (token := self.whole.get(opened, -1)) >= 0 and (last < 0 or self.side_by_side(last, token)):
                finished = token
            if opened in self.openings:
                ways.append((opened, last))
        ways.append((b"", finished))
        after = tuple(ways)
        number = self.numbers.get(after)
        if number is None:
            number = self.numbers[after] = len(self.states)
            self.states.append(after)
            self.last.append(finished)
            self.steps.append({})
        self.steps[state][byte] = number
        return number

    def emit(self, trail: list[int], ends: set[int]) -> tuple[list[int], int]:
        """Tokens up to the last border that the encodings ending at all of `ends` share, and that border."""
        tokens = self.tokens
        while len(ends) > 1:
            last = max(ends)
            ends = ends - {last} | {last - len(tokens[trail[last]])}
        border = at = ends.pop()
        out = []
        while at > 0:
            out.append(trail[at])
            at -= len(tokens[trail[at]])
        return out[::-1], border

    def encode(self, piece: bytes, lookahead: int = 4096) -> list[int]:
        """Tokens of one stretch of text. A stretch that is a token itself is that token.

        trail holds the token that ends at each byte. Once it is `lookahead` bytes
        long, what all places where a token may have begun agree on is emitted.
        """
        if piece in self.ids:
            return [self.ids[piece]]
        if len(self.states) > self.most_states:
            self.reset()
        state, out, trail, steps, last = 0, [], [-1], self.steps, self.last
        for byte in piece:
            known = steps[state].get(byte)
            state = self.step(state, byte) if known is None else known
            trail.append(last[state])
            if len(trail) > lookahead:
                certain, border = self.emit(trail, {len(trail) - 1 - len(opened) for opened, _ in self.states[state]})
                out += certain
                trail = trail[border:]
        return out + self.emit(trail, {len(trail) - 1})[0]


def decode_stream(ids: Iterable[int], tokens: dict[int, bytes], block: int = 4096) -> Iterator[str]:
    """Decode ids block by block. A character whose bytes lie in two blocks comes whole with the later one."""
    decoder, ids = codecs.getincrementaldecoder("utf-8")(), iter(ids)
    while part := list(islice(ids, block)):
        yield decoder.decode(b"".join(map(tokens.__getitem__, part)))
    yield decoder.decode(b"", final=True)
