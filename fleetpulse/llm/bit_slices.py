"""Bit-sliced Hamming distance search over 64-bit fingerprints, 64 at a time.

Fingerprints are transposed into bit planes: each word holds the same bit of 64 fingerprints, one per
lane. A probe is compared with a block plane by plane, accumulating the 64 distances in a bit-sliced
counter of a few words. A block is pruned as soon as all its lanes exceed the radius.
"""

from collections.abc import Iterator

import numpy as np

from fleetpulse.llm.buckets import ranges

NUM_LANES = 64

# Number of (probe, block) comparisons per batch, sized to fit in the CPU cache.
BLOCKS_PER_BATCH = 1 << 13


def to_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, NUM_LANES)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: each lane of `planes[bit, block]` holds that bit of fingerprint `64 * block + lane`."""
    bits = to_bits(np.pad(fingerprints, (0, -len(fingerprints) % NUM_LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.int64
    )


def _lane_mask_from(lane: np.ndarray) -> np.ndarray:
    return np.where(lane < NUM_LANES, np.int64(-1) << lane.clip(0, NUM_LANES - 1), 0)


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum and carry bits of a + b + c in every lane."""
    partial_sum = a ^ b
    return partial_sum ^ c, (a & b) | (partial_sum & c)


def _add_four_planes(counter: list[np.ndarray], planes: list[np.ndarray]) -> np.ndarray:
    """Add four bit planes to a bit-sliced counter in place and return the mask of lanes that overflow."""
    counter[0], carry_a = _carry_save_add(counter[0], planes[0], planes[1])
    counter[0], carry_b = _carry_save_add(counter[0], planes[2], planes[3])
    counter[1], carry = _carry_save_add(counter[1], carry_a, carry_b)
    for digit in range(2, len(counter)):
        counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
    return carry


def find_hamming_pairs(
    fingerprints: np.ndarray, start: np.ndarray, stop: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs (i, j), with `start[i]` <= j < `stop[i]`, of fingerprints within Hamming distance `radius`."""
    planes = to_bit_planes(fingerprints)
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    num_digits = max(2, radius.bit_length())
    bias = 2**num_digits - 1 - radius

    start_block = start // NUM_LANES
    stop_block = np.where(start < stop, (stop - 1) // NUM_LANES + 1, start_block)
    for probe, block in ranges(start_block, stop_block, BLOCKS_PER_BATCH):
        in_radius = _lane_mask_from(
            start[probe] - NUM_LANES * block
        ) & ~_lane_mask_from(stop[probe] - NUM_LANES * block)
        counter = [
            np.full(len(probe), -(bias >> digit & 1), np.int64)
            for digit in range(num_digits)
        ]
        for low_bit in range(0, NUM_LANES, 4):
            probe_fingerprints = fingerprints[probe]
            diff_planes = [
                planes[bit][block] ^ -(probe_fingerprints >> bit & 1)
                for bit in range(low_bit, low_bit + 4)
            ]
            in_radius &= ~_add_four_planes(counter, diff_planes)
            if not in_radius.all():
                active_idx = in_radius.nonzero()
                probe, block, in_radius, *counter = (
                    words[active_idx] for words in (probe, block, in_radius, *counter)
                )
        match_idx, lane = to_bits(in_radius).nonzero()
        yield probe[match_idx], NUM_LANES * block[match_idx] + lane
