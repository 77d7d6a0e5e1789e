"""Batched byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is a word's encoding if and only if every adjacent pair is *compatible*: encoding
their concatenated bytes yields the same two tokens (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). The encoder proposes tokens by greedy longest match, checks all adjacent
pairs, and falls back to step-by-step merging only for words with an incompatible pair.

Words are passed as concatenated bytes plus their boundary offsets, ``bounds``. An encoding is an
array aligned with those bytes, with each token's ID at its start offset and ``NO_TOKEN`` elsewhere.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from loadlens.llm.texts import positions_within_groups
from loadlens.llm.vocabulary import UnsupportedTokenizerError

NO_TOKEN = -1

_NO_MERGE_RANK = 1 << 30
# Each vectorized step advances a word by one token or merge, which is inefficient for longer words.
_LONG_WORD_BYTES = 128


class MergeTable:
    """BPE lookup tables built from a vocabulary's token ``ids`` and rank-ordered merge ``pairs``."""

    def __init__(
        self, ids: Mapping[bytes, int], pairs: Sequence[tuple[bytes, bytes]]
    ) -> None:
        if not all(bytes([byte]) in ids for byte in range(256)):
            raise UnsupportedTokenizerError(
                "the vocabulary must have a token for every byte"
            )
        merge_rules = [
            (ids[first], ids[second], ids[first + second]) for first, second in pairs
        ]
        left, right, self._made = np.array(merge_rules, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(pairs))
        self._pairs = pd.Index(left << 32 | right)
        self._rank_of_pair = dict(zip(self._pairs.tolist(), ranks.tolist()))
        self._of_byte = np.array([ids[bytes([byte])] for byte in range(256)])

        self._rank, self._left, self._right, self._length = np.full(
            (4, max(ids.values()) + 1), -1
        )
        self._rank[self._made], self._left[self._made], self._right[self._made] = (
            ranks,
            left,
            right,
        )
        self._length[list(ids.values())] = list(map(len, ids))
        parts_precede_merge = np.maximum(self._rank[left], self._rank[right]) < ranks
        if not (parts_precede_merge & (self._rank[self._made] == ranks)).all():
            raise UnsupportedTokenizerError(
                "each token must come from one merge, after its parts"
            )
        self._build_trie(ids)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the exact BPE encoding of the words."""
        tokens = self.propose(data, bounds)
        starts = np.flatnonzero(tokens != NO_TOKEN)
        word_idx = np.searchsorted(bounds, starts, "right") - 1
        pair_idx = np.flatnonzero(word_idx[1:] == word_idx[:-1])
        is_compatible = self.compatible(
            tokens[starts[pair_idx]], tokens[starts[pair_idx + 1]]
        )
        failed_words = pd.unique(word_idx[pair_idx[~is_compatible]])
        self.merge(data, bounds[failed_words], bounds[failed_words + 1], tokens)
        return tokens

    def propose(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Tokenize words left to right by greedy longest match, splitting long ones into chunks."""
        split_offsets = np.arange(0, len(data), _LONG_WORD_BYTES)
        next_bound_idx = np.searchsorted(bounds, split_offsets)
        in_long_word = (
            split_offsets - bounds[next_bound_idx - 1] >= _LONG_WORD_BYTES
        ) & (split_offsets < bounds[next_bound_idx])
        chunk_bounds = np.insert(
            bounds, next_bound_idx[in_long_word], split_offsets[in_long_word]
        )

        tokens = np.full(len(data), NO_TOKEN)
        start = chunk_bounds[:-1]
        stop = chunk_bounds[1:]
        while len(start):
            tokens[start] = self._longest_match(data, start, stop)
            start = start + self._length[tokens[start]]
            start, stop = start[start < stop], stop[start < stop]
        return tokens

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the token pairs whose shared boundary no merge would cross.

        The tokens' merges are undone in reverse order. At each step, the two parts at the boundary
        must not have a merge with higher priority than the one just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        rank_limit = np.full(len(left), _NO_MERGE_RANK)
        while len(pair_idx):
            crosses_boundary = self._ranks(left, right) < rank_limit
            is_compatible[pair_idx[crosses_boundary]] = False
            left_rank = self._rank[left]
            right_rank = self._rank[right]
            left_is_later = left_rank > right_rank
            active = ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            # When ranks tie, the leftmost merge is applied first.
            rank_limit = np.where(left_is_later, left_rank, right_rank + 1)[active]
            left = np.where(left_is_later, self._right[left], left)[active]
            right = np.where(left_is_later, right, self._left[right])[active]
            pair_idx = pair_idx[active]
        return is_compatible

    def merge(
        self, data: np.ndarray, start: np.ndarray, stop: np.ndarray, tokens: np.ndarray
    ) -> None:
        """Encode the given words into ``tokens`` in place, applying merges in rank order."""
        is_long = stop - start > _LONG_WORD_BYTES
        for word_start, word_end in zip(
            start[is_long].tolist(), stop[is_long].tolist()
        ):
            tokens[word_start:word_end] = self._merge_long_word(
                self._of_byte[data[word_start:word_end]].tolist()
            )

        sizes = (stop - start)[~is_long]
        offsets = np.repeat(start[~is_long], sizes) + positions_within_groups(sizes)
        tokens[offsets] = self._of_byte[data[offsets]]
        while len(sizes):
            ends, parts = np.cumsum(sizes), tokens[offsets]
            ranks = self._ranks(parts, np.roll(parts, -1))
            ranks[ends - 1] = _NO_MERGE_RANK
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(offsets)), ends - sizes
            )
            has_merge = best_merges >> 32 < _NO_MERGE_RANK
            merge_idx = best_merges[has_merge] & 0xFFFFFFFF
            tokens[offsets[merge_idx]], tokens[offsets[merge_idx + 1]] = (
                self._made[ranks[merge_idx]],
                NO_TOKEN,
            )
            active = np.repeat(has_merge, sizes)
            active[merge_idx + 1] = False
            offsets = offsets[active]
            sizes = sizes[has_merge] - 1

    def _merge_long_word(self, parts: list[int]) -> list[int]:
        """Apply merges to one word in O(n log n), using a heap of pairs and a linked list of parts."""
        size = len(parts)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        def get_pair_rank(pos: int) -> int | None:
            has_pair = pos >= 0 and parts[pos] != NO_TOKEN and next_pos[pos] < size
            return (
                self._rank_of_pair.get(parts[pos] << 32 | parts[next_pos[pos]])
                if has_pair
                else None
            )

        heap = sorted(
            (rank, pos)
            for pos in range(size)
            if (rank := get_pair_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank == get_pair_rank(pos):
                parts[pos], parts[next_pos[pos]] = int(self._made[rank]), NO_TOKEN
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for affected_pos in (prev_pos[pos], pos):
                    if (rank := get_pair_rank(affected_pos)) is not None:
                        heapq.heappush(heap, (rank, affected_pos))
        return parts

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)

    def _build_trie(self, ids: Mapping[bytes, int]) -> None:
        """Build a trie of the tokens that encode to themselves; no others appear in an encoding."""
        data = np.frombuffer(b"".join(ids), np.uint8)
        bounds = np.cumsum([0, *map(len, ids)])
        encoded = np.full(len(data), NO_TOKEN)
        self.merge(data, bounds[:-1], bounds[1:], encoded)
        first_ids = zip(ids, encoded[bounds[:-1]].tolist())
        reachable_tokens = {
            token: first_id for token, first_id in first_ids if first_id == ids[token]
        }
        prefixes = sorted(
            {token[: i + 1] for token in reachable_tokens for i in range(len(token))}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate([b"", *prefixes])}
        self._edges = pd.Index(
            [node_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes]
        )
        self._of_node = np.array(
            [reachable_tokens.get(prefix, NO_TOKEN) for prefix in node_ids]
        )

    def _longest_match(
        self, data: np.ndarray, offsets: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        longest = np.empty_like(offsets)
        word_idx = np.arange(len(offsets))
        node = np.zeros_like(offsets)
        while len(word_idx):
            node = self._edges.get_indexer(node << 8 | data[offsets]) + 1
            token = self._of_node[node]
            longest[word_idx[token != NO_TOKEN]] = token[token != NO_TOKEN]
            active = (node > 0) & (offsets + 1 < stop)
            word_idx = word_idx[active]
            node = node[active]
            offsets = offsets[active] + 1
            stop = stop[active]
        return longest
