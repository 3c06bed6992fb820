"""Bit-sliced Hamming distances between 64-bit values, computed for 64 candidates at a time.

Candidates are transposed into bit planes: one word holds the same bit of a block of 64 values. A
query's distances to a whole block are stored in a few counter words, one per binary digit, and
updated by bitwise adders.
"""

from collections.abc import Iterator

import numpy as np

from waferline.llm.tasks import concat_ranges

BITS = LANES = 64
PLANES_PER_CHECK = 8
QUERY_BATCH_SIZE = 2048
LANE_PREFIX_MASKS = np.array(
    [(1 << n_lanes) - 1 for n_lanes in range(LANES + 1)], np.uint64
)


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant first."""
    octets = values.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)
    return np.unpackbits(octets, axis=1, bitorder="little")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose values so `planes[bit, block]` holds that bit of the 64 values from `64 * block`."""
    padded = np.pad(values, (0, -len(values) % LANES))
    packed = np.packbits(unpack_bits(padded).T, axis=1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def find_hamming_pairs(
    values: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs i < j < ends[i] with a Hamming distance of at most `radius`."""
    planes = bit_planes(values)
    query_indices = np.flatnonzero(ends > np.arange(len(values)) + 1)
    for start in range(0, len(query_indices), QUERY_BATCH_SIZE):
        queries = query_indices[start : start + QUERY_BATCH_SIZE]
        first_block = (queries + 1) // LANES
        last_block = (ends[queries] - 1) // LANES
        blocks, range_indices = concat_ranges(first_block, last_block - first_block + 1)
        queries = queries[range_indices]
        lanes = _lane_mask_before(ends[queries], blocks) & ~_lane_mask_before(
            queries + 1, blocks
        )
        matches, lanes = find_lanes_within_radius(
            planes, values[queries], blocks, lanes, radius
        )
        match_index, lane = np.nonzero(unpack_bits(lanes))
        yield queries[matches[match_index]], blocks[matches[match_index]] * LANES + lane


def _lane_mask_before(positions: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    return LANE_PREFIX_MASKS[np.clip(positions - blocks * LANES, 0, LANES)]


def find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the given lanes of its block.

    Return the indices of comparisons with a match, and masks of their lanes within the radius.
    Counters are initialised to overflow at `radius + 1`. An overflow deactivates its lane, and a
    block is pruned once it has no active lanes.
    """
    n_digits = max(1, radius.bit_length())
    initial_count = (1 << n_digits) - 1 - radius
    counters = np.array(
        [lanes * np.uint64(initial_count >> digit & 1) for digit in range(n_digits)]
    )
    indices = np.arange(len(queries))

    def get_mismatches(bit: int) -> np.ndarray:
        return planes[bit][blocks] ^ -(queries >> np.uint64(bit) & np.uint64(1))

    for first_bit in range(0, BITS, PLANES_PER_CHECK):
        for bit in range(first_bit, first_bit + PLANES_PER_CHECK, 2):
            counters[0], carry = _carry_save(
                counters[0], get_mismatches(bit), get_mismatches(bit + 1)
            )
            for digit in range(1, n_digits):
                counters[digit], carry = (
                    counters[digit] ^ carry,
                    counters[digit] & carry,
                )
            lanes = lanes & ~carry
        active = np.flatnonzero(lanes)
        indices, queries, blocks, lanes = (
            indices[active],
            queries[active],
            blocks[active],
            lanes[active],
        )
        counters = counters[:, active]
    return indices, lanes


def _carry_save(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bits in every lane and return the sum and carry bits."""
    partial_sum = a ^ b
    return partial_sum ^ c, (a & b) | (partial_sum & c)
