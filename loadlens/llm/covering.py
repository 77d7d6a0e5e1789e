"""Anchor points for finding 64-bit fingerprints within a given Hamming distance.

The anchors are the codewords of a Hamming code, a perfect covering code of radius 1. A bit string's
*home anchor* is the one within that radius. Replicating a string to every anchor within the radius
plus a threshold co-locates it with every string within the threshold, at that string's home anchor
(Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce", 2014).

On all 64 bits with threshold 3, the replication factor would be 10,000. However, two fingerprints
within distance d differ by at most one bit in at least one of d // 2 + 1 blocks, so each block is
covered independently with threshold 1. For d = 3, this gives two blocks, each with 2^26 anchors and
a replication factor of at most 16.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add, xor

from pyspark.sql import Column
from pyspark.sql.functions import array, bit_count, expr, get, shiftright

COVERING_RADIUS = 1
MAX_DISTANCE = 17


@dataclass(frozen=True)
class AnchorCover:
    """Block layout and anchor points for a given ``max_distance``."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance <= MAX_DISTANCE:
            raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")

    @property
    def n_blocks(self) -> int:
        """The number of blocks needed to guarantee that one has at most one differing bit."""
        return self.max_distance // 2 + 1

    @property
    def block_bits(self) -> int:
        """The length of the longest Hamming code that fits in a block."""
        return 2 ** ((64 // self.n_blocks + 1).bit_length() - 1) - 1

    def blocks(self, fingerprint: Column) -> Column:
        """Split the fingerprint into an array of blocks."""
        shifts = (block_idx * self.block_bits for block_idx in range(self.n_blocks))
        mask = 2**self.block_bits - 1
        return array(
            *(shiftright(fingerprint, shift).bitwiseAND(mask) for shift in shifts)
        )

    def flips_to_anchors(self, block: Column) -> Column:
        """Return the XOR masks that map a block to each anchor in range, home anchor first.

        Bit positions are 1-based. A string's syndrome is the XOR of the positions of its set bits,
        and the anchors are the strings with syndrome 0.
        """
        positions = range(1, self.block_bits + 1)
        masks_by_syndrome: list[list[str]] = [[] for _ in range(self.block_bits + 1)]
        for distance in range(COVERING_RADIUS + min(1, self.max_distance) + 1):
            for flipped in combinations(positions, distance):
                masks_by_syndrome[reduce(xor, flipped, 0)].append(
                    f"{_to_bitmask(flipped)}L"
                )
        lookup_sql = ", ".join(
            f"array({', '.join(masks)})" for masks in masks_by_syndrome
        )

        syndrome_bits = (1 << shift for shift in range(self.block_bits.bit_length()))
        parities = (
            bit_count(
                block.bitwiseAND(_to_bitmask([pos for pos in positions if pos & bit]))
            )
            % 2
            * bit
            for bit in syndrome_bits
        )
        return get(expr(f"array({lookup_sql})"), reduce(add, parities))


def _to_bitmask(positions: list[int] | tuple[int, ...]) -> int:
    return sum(1 << (pos - 1) for pos in positions)
