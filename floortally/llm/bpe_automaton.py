"""Compile a list of BPE merges into a deterministic finite automaton (DFA) over tokens.

The automaton accepts exactly the token sequences that BPE can produce, so each word matches a unique
path, and that path is its encoding (Berglund, Martens and van der Merwe, "Constructing a BPE
Tokenization DFA", 2024). Construction starts from a single state with a self-loop for each symbol.
Each merge ``left + right`` then makes two changes:

* wherever ``left`` and then ``right`` can be read, an arc for the merged token leads to the same state;
* ``left`` now leads to a copy of its old target that has no arc for ``right``.

All arcs with the same label share a target state, so the transition table stores one target per token
and the forbidden labels of each state. Tokens are numbered so that each merge forbids one range of labels.
"""

from array import array
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from floortally.llm.batches import lengths_to_offsets

START_STATE = 0
NONE = -1
# At or below this many active words, the overhead of vectorized operations outweighs the benefit.
_SMALL_BATCH_WORDS = 16

# The ids of the left, the right and the merged token.
Merge = tuple[int, int, int]


@dataclass(frozen=True)
class Spellings:
    """A trie for finding the tokens that start at a given position in a word."""

    edges: np.ndarray
    token_at: np.ndarray
    length: np.ndarray
    next_shorter: np.ndarray

    @classmethod
    def of(
        cls, token_symbols: dict[int, tuple[int, ...]], n_tokens: int
    ) -> "Spellings":
        """Build the trie from each token's symbols. ``edges[i]`` is the (parent, symbol) edge into node ``i + 1``."""
        tokens = {symbols: token for token, symbols in token_symbols.items()}
        prefixes = {
            symbols[:end] for symbols in tokens for end in range(len(symbols) + 1)
        }
        nodes = {
            symbols: node
            for node, symbols in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        edges = [
            nodes[symbols[:-1]] * n_tokens + symbols[-1] for symbols in nodes if symbols
        ]
        length = np.zeros(n_tokens, np.int32)
        next_shorter = np.full(n_tokens, NONE, np.int32)
        for token, symbols in token_symbols.items():
            proper_prefixes = (symbols[:end] for end in range(len(symbols) - 1, 0, -1))
            length[token] = len(symbols)
            next_shorter[token] = next(
                (tokens[prefix] for prefix in proper_prefixes if prefix in tokens), NONE
            )
        token_at = np.array([tokens.get(symbols, NONE) for symbols in nodes], np.int32)
        return cls(np.array(edges, np.int64), token_at, length, next_shorter)

    def longest(self, symbols: np.ndarray, is_word_end: np.ndarray) -> np.ndarray:
        """Return the longest token that starts at each position without crossing a word boundary."""
        matches = np.full(len(symbols), NONE, np.int32)
        starts = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        depth = 0
        while len(starts):
            edge_keys = nodes * len(self.length) + symbols[starts + depth]
            nodes = np.searchsorted(self.edges, edge_keys, "right")
            has_edge = self.edges[nodes - 1] == edge_keys
            is_token = has_edge & (self.token_at[nodes] != NONE)
            matches[starts[is_token]] = self.token_at[nodes[is_token]]
            is_active = has_edge & ~is_word_end[starts + depth]
            starts = starts[is_active]
            nodes = nodes[is_active]
            depth = depth + 1
        return matches


@dataclass(frozen=True)
class TokenAutomaton:
    """The compiled DFA tables. Their size depends only on the vocabulary."""

    target: np.ndarray
    label_number: np.ndarray
    gaps: np.ndarray
    spellings: Spellings

    @classmethod
    def compile(
        cls, symbols: Sequence[int], merges: Sequence[Merge], n_tokens: int
    ) -> "TokenAutomaton":
        """Build the DFA by applying merges in order. A merge may only use symbols and previously merged tokens."""
        # The label numbers after a token's own are reserved for the tokens that extend it to the right.
        subtree_size = [1] * n_tokens
        for left, _, merged in reversed(merges):
            subtree_size[left] += subtree_size[merged]
        bounds = lengths_to_offsets(
            [subtree_size[symbol] for symbol in symbols]
        ).tolist()
        ranges = dict(zip(symbols, zip(bounds, bounds[1:])))

        # Each state is represented by the sorted bounds of its forbidden label ranges.
        start_state = array("i")
        target = dict.fromkeys(symbols, start_state)
        token_symbols = {symbol: (symbol,) for symbol in symbols}
        for left, right, merged in merges:
            if left not in ranges or right not in ranges or merged in ranges:
                raise ValueError(
                    "Each merge must join two earlier tokens into a new one."
                )
            forbidden_range = ranges[right]
            start, end = ranges[left]
            ranges[left], ranges[merged] = (start, end - subtree_size[merged]), (
                end - subtree_size[merged],
                end,
            )
            if left not in target or right not in target:
                continue
            left_state = target[left]
            pos = bisect_right(left_state, forbidden_range[0])
            if pos % 2 == 0:
                target[merged], token_symbols[merged] = (
                    target[right],
                    token_symbols[left] + token_symbols[right],
                )
                target[left] = (
                    left_state[:pos] + array("i", forbidden_range) + left_state[pos:]
                )

        states = {id(state): state for state in (start_state, *target.values())}
        state_numbers = {key: number for number, key in enumerate(states)}
        targets = np.full(n_tokens, NONE, np.int32)
        label_number = np.zeros(n_tokens, np.int32)
        for token, state in target.items():
            targets[token], label_number[token] = (
                state_numbers[id(state)],
                ranges[token][0],
            )
        dtype = np.min_scalar_type(len(states) * n_tokens)
        gaps = np.concatenate(
            [
                np.array(state, dtype) + row * n_tokens
                for row, state in enumerate(states.values())
            ]
        )
        return cls(targets, label_number, gaps, Spellings.of(token_symbols, n_tokens))

    def step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, token) pair, or ``NONE`` if there is no transition."""
        keys = (
            states.astype(np.int64) * len(self.target) + self.label_number[tokens]
        ).astype(self.gaps.dtype)
        return np.where(
            np.searchsorted(self.gaps, keys, "right") % 2 == 0,
            self.target[tokens],
            NONE,
        )

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word ``symbols[offsets[i]:offsets[i + 1]]`` and return the token ids and their word offsets.

        The search is vectorized across words. It tries the longest token first and backtracks at dead ends.
        At most one path reaches any position in a word, so the cost is linear in the word's length.
        """
        is_word_end = np.zeros(len(symbols), bool)
        is_word_end[offsets[offsets > 0] - 1] = True
        candidates = self.spellings.longest(symbols, is_word_end)
        states = np.full(len(symbols), NONE, np.int32)
        backpointers = np.zeros(len(symbols), np.int64)
        positions = offsets[:-1][np.diff(offsets) > 0]
        states[positions] = START_STATE
        while len(positions) > _SMALL_BATCH_WORDS:
            is_dead_end = candidates[positions] == NONE
            backtrack_positions = backpointers[positions[is_dead_end]]
            positions = positions[~is_dead_end]
            next_states = self.step(states[positions], candidates[positions])
            retry_positions = np.concatenate(
                [backtrack_positions, positions[next_states == NONE]]
            )
            token_ends = positions + self.spellings.length[candidates[positions]] - 1
            can_advance = (next_states != NONE) & ~is_word_end[token_ends]
            next_positions = token_ends[can_advance] + 1
            states[next_positions], backpointers[next_positions] = (
                next_states[can_advance],
                positions[can_advance],
            )
            candidates[retry_positions] = self.spellings.next_shorter[
                candidates[retry_positions]
            ]
            positions = np.concatenate([retry_positions, next_positions])
        for pos in positions.tolist():
            self._walk_on(
                pos, *map(memoryview, (candidates, states, backpointers, is_word_end))
            )
        token_starts = np.flatnonzero((states != NONE) & (candidates != NONE))
        return candidates[token_starts], np.searchsorted(token_starts, offsets)

    def _walk_on(
        self,
        pos: int,
        candidates: memoryview,
        states: memoryview,
        backpointers: memoryview,
        is_word_end: memoryview,
    ) -> None:
        """Finish encoding one word in a scalar loop, avoiding an array operation per step on very long words."""
        tables = (
            self.target,
            self.label_number,
            self.gaps,
            self.spellings.length,
            self.spellings.next_shorter,
        )
        target, label_number, gaps, length, next_shorter = map(memoryview, tables)
        while True:
            token = candidates[pos]
            if token == NONE:
                pos = backpointers[pos]
            elif (
                bisect_right(gaps, states[pos] * len(target) + label_number[token]) % 2
                == 0
            ):
                next_pos = pos + length[token]
                if is_word_end[next_pos - 1]:
                    return
                states[next_pos], backpointers[next_pos], pos = (
                    target[token],
                    pos,
                    next_pos,
                )
                continue
            candidates[pos] = next_shorter[candidates[pos]]
