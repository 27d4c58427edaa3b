"""Bit-sliced Hamming distance search: each word operation compares one fingerprint with a block of 64 others."""

from collections.abc import Iterator

import numpy as np

from tabwright.llm.batches import split_ranges_by_size, lengths_to_offsets

BITS = 64
LANES = 64
COMPARISONS_PER_STEP = 2**16
_ALL_LANES_MASK = np.uint64(2**LANES - 1)


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit word into a row of 64 zeros and ones, least significant bit first."""
    return np.unpackbits(
        np.ascontiguousarray(words).view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes: lane j of ``planes[b, w]`` is bit b of fingerprint ``64 * w + j``."""
    bits = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs i < j < ``ends[i]`` with a Hamming distance of at most ``radius``."""
    fingerprints = fingerprints.view(np.uint64)
    planes = to_bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    n_blocks = np.where(starts < ends, (ends - 1) // LANES - starts // LANES + 1, 0)
    for lo, hi in split_ranges_by_size(n_blocks, COMPARISONS_PER_STEP):
        probe = np.repeat(np.arange(lo, hi), n_blocks[lo:hi])
        block = (
            starts[probe] // LANES
            + np.arange(len(probe))
            - lengths_to_offsets(n_blocks[lo:hi])[probe - lo]
        )
        lane_masks = _lane_mask_from(starts[probe] - block * LANES) & ~_lane_mask_from(
            ends[probe] - block * LANES
        )
        match_indices, lane_masks = _within_radius(
            planes, fingerprints[probe], block, lane_masks, radius
        )
        row, lane = np.nonzero(unpack_bits(lane_masks))
        yield probe[match_indices[row]], block[match_indices[row]] * LANES + lane


def _lane_mask_from(start: np.ndarray) -> np.ndarray:
    return np.where(
        start < LANES,
        _ALL_LANES_MASK << np.clip(start, 0, LANES - 1).astype(np.uint64),
        np.uint64(0),
    )


def _within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the selected lanes of its block. Return the indices and lane masks of the matches.

    Each lane has a bit-sliced counter, initialized to overflow at ``radius + 1`` differences. A carry-save adder
    accumulates two difference planes at a time into the counter's lowest bit. A block is pruned once all its lanes
    have overflowed, which for unrelated fingerprints happens after about a third of the planes.
    """
    counter_width = max(1, radius.bit_length())
    bias = 2**counter_width - 1 - radius
    counter = [
        np.full(len(probes), _ALL_LANES_MASK if bias >> i & 1 else 0, np.uint64)
        for i in range(counter_width)
    ]
    indices = np.arange(len(probes))
    for bit in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[plane][blocks] ^ (_ALL_LANES_MASK * ((probes >> plane) & 1))
            for plane in (bit, bit + 1)
        )
        partial_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (partial_sum & counter[0])
        counter[0] ^= partial_sum
        for i in range(1, counter_width):
            counter[i], carry = counter[i] ^ carry, counter[i] & carry
        lane_masks = lane_masks & ~carry
        if not lane_masks.all():
            active = np.flatnonzero(lane_masks)
            indices, probes, blocks, lane_masks, *counter = (
                x[active] for x in (indices, probes, blocks, lane_masks, *counter)
            )
        if not len(indices):
            break
    return indices, lane_masks
