"""An immutable, mergeable counting quotient filter (Pandey et al., 2017) built from sorted fingerprints."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Schema for storing a filter as a DataFrame row.
FILTER_COLUMNS = "remainder_bits long, occupied binary, run_ends binary, remainders binary, counted binary, counters binary"


def _pack_bits(bits: np.ndarray) -> bytes:
    return np.packbits(bits).tobytes()


def _set_bit_positions(packed: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8)))


class QuotientFilter(NamedTuple):
    """A multiset of fingerprints below 2^63.

    A fingerprint's quotient (its high bits) is stored only as a set bit in ``occupied``. Remainders with the same
    quotient form a sorted run, and the n-th set bit in ``run_ends`` marks the end of the n-th occupied quotient's run.
    There are no later inserts, so runs are contiguous. Only slots flagged in ``counted`` (count > 1) store a counter.
    """

    remainder_bits: int
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    counted: bytes
    counters: bytes

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> "QuotientFilter":
        """Build a filter from distinct, ascending ``bits``-bit fingerprints, with about one quotient for each."""
        remainder_bits = max(1, bits - len(fingerprints).bit_length())
        quotients = fingerprints >> remainder_bits
        occupied = np.zeros(1 << (bits - remainder_bits), bool)
        occupied[quotients] = True
        remainders = (fingerprints & ((1 << remainder_bits) - 1)).astype("<i8")
        return cls(
            remainder_bits,
            _pack_bits(occupied),
            _pack_bits(np.diff(quotients, append=-1) != 0),
            remainders.view(np.uint8)
            .reshape(-1, 8)[:, : (remainder_bits + 7) // 8]
            .tobytes(),
            _pack_bits(counts > 1),
            counts[counts > 1].astype("<i8").tobytes(),
        )

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact fingerprints and counts stored in the filter, in ascending fingerprint order."""
        remainder_bytes = np.frombuffer(self.remainders, np.uint8).reshape(
            -1, (self.remainder_bits + 7) // 8
        )
        remainders = np.zeros((len(remainder_bytes), 8), np.uint8)
        remainders[:, : remainder_bytes.shape[1]] = remainder_bytes
        quotients = np.repeat(
            _set_bit_positions(self.occupied),
            np.diff(_set_bit_positions(self.run_ends), prepend=-1),
        )
        counts = np.ones(len(remainder_bytes), np.int64)
        counts[_set_bit_positions(self.counted)] = np.frombuffer(self.counters, "<i8")
        return quotients << self.remainder_bits | remainders.view("<i8").ravel(), counts

    @classmethod
    def merge(cls, filters: Iterable["QuotientFilter"], bits: int) -> "QuotientFilter":
        """Merge one or more filters of any size, summing counts. Growing only moves bits from remainder to quotient."""
        fingerprints, counts = map(np.concatenate, zip(*(qf.items() for qf in filters)))
        # Each input is already sorted, so the stable sort only has to merge the runs.
        order = np.argsort(fingerprints, kind="stable")
        group_starts = np.flatnonzero(np.diff(fingerprints[order], prepend=-1))
        return cls.of(
            fingerprints[order[group_starts]],
            np.add.reduceat(counts[order], group_starts),
            bits,
        )
