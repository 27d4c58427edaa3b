"""A counting quotient filter over 64-bit fingerprints (Pandey, Bender, Johnson and Patro, 2017)."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tabwright.llm.batches import compress_arrays, decompress_arrays

MAX_LOAD_FACTOR = 0.9
MIN_QUOTIENT_BITS = 3


@dataclass(frozen=True)
class QuotientFilter:
    """A multiset of fingerprints, each split into its high bits (the quotient) and low bits (the remainder).

    A quotient's remainders are stored sorted in a contiguous run of slots, starting at or after its home slot.
    ``occupied`` marks the quotients that have a run and ``run_ends`` marks the last slot of each run, so the n-th run
    belongs to the n-th occupied quotient. An empty slot has a count of zero. Fingerprints are stored losslessly.
    """

    occupied: np.ndarray
    run_ends: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> "QuotientFilter":
        """Build a filter that counts the given unsigned fingerprints."""
        return cls._from_sorted(*np.unique(fingerprints, return_counts=True))

    @classmethod
    def merge(cls, filters: Iterable["QuotientFilter"]) -> "QuotientFilter":
        """Merge one or more filters of any size, summing counts. Entries are presorted, so the sort is just a merge."""
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        order = np.argsort(fingerprints, kind="stable")
        distinct, group_starts = np.unique(fingerprints[order], return_index=True)
        return cls._from_sorted(distinct, np.add.reduceat(counts[order], group_starts))

    @classmethod
    def from_bytes(cls, serialized: bytes) -> "QuotientFilter":
        return cls(*decompress_arrays(serialized, bool, bool, np.uint64, np.int64))

    def to_bytes(self) -> bytes:
        return compress_arrays(
            self.occupied, self.run_ends, self.remainders, self.counts
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        slots = np.flatnonzero(self.counts)
        run_indices = np.cumsum(self.run_ends)[slots] - self.run_ends[slots]
        quotients = np.flatnonzero(self.occupied).astype(np.uint64)[run_indices]
        remainder_bits = 65 - len(self.occupied).bit_length()
        return (quotients << remainder_bits) | self.remainders[slots], self.counts[
            slots
        ]

    @classmethod
    def _from_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray
    ) -> "QuotientFilter":
        quotient_bits = max(
            MIN_QUOTIENT_BITS, int(len(fingerprints) / MAX_LOAD_FACTOR).bit_length()
        )
        remainder_bits = 64 - quotient_bits
        quotients = (fingerprints >> remainder_bits).astype(np.int64)
        rank = np.arange(len(fingerprints))
        slots = rank + np.maximum.accumulate(quotients - rank)

        size = max(2**quotient_bits, slots.max(initial=0) + 1)
        qf = cls(
            np.zeros(2**quotient_bits, bool),
            *(np.zeros(size, dtype) for dtype in (bool, np.uint64, np.int64))
        )
        qf.occupied[quotients] = True
        qf.run_ends[slots] = np.diff(quotients, append=-1) != 0
        qf.remainders[slots] = fingerprints & (2**remainder_bits - 1)
        qf.counts[slots] = counts
        return qf
