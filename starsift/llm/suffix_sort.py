"""Sparse suffix sorting of a byte string using polynomial hashes.

Precomputed prefix hashes allow any two substrings to be compared in constant time (Karp and Rabin,
1987). Binary search finds the longest common prefix (LCP) of two suffixes, and the next byte
determines their order. A merge sort vectorizes these comparisons across each level. The result is
verified against the actual bytes, and the sort is retried with a new base after a hash collision.
"""

from dataclasses import dataclass

import numpy as np

from starsift.llm.texts import concat_ranges

# A prime small enough that the difference of two products of residues fits in 64 bits.
_MODULUS = 2**31 - 1


@dataclass(frozen=True)
class SuffixArray:
    """Suffix indices in sorted ``order``, with each one's LCP with its predecessor in ``shared``."""

    order: np.ndarray
    shared: np.ndarray

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return labels that group suffixes by bucket and first ``prefix_length`` bytes."""
        labels = np.empty_like(self.order)
        labels[self.order] = np.cumsum(self.shared < prefix_length)
        return labels


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    buckets: np.ndarray,
    modulus: int = _MODULUS,
) -> SuffixArray:
    """Sort the suffixes ``data[start:end]`` within each bucket; a bucket's first LCP is -1."""
    bucket_order = np.argsort(buckets, kind="stable")
    bucket_positions = concat_ranges(0, np.bincount(buckets))
    non_first_indices = np.flatnonzero(bucket_positions)
    rng = np.random.default_rng(0)
    while True:
        comparator = _HashedSuffixComparator(
            data, starts, ends, int(rng.integers(2, modulus)), modulus
        )
        order = _merge_sort(comparator, bucket_order.copy(), bucket_positions)
        previous = order[non_first_indices - 1]
        current = order[non_first_indices]
        lcp = np.full(len(order), -1)
        lcp[non_first_indices] = comparator.common_length(previous, current)
        if comparator.verify(previous, current, lcp[non_first_indices]):
            return SuffixArray(order, lcp)


class _HashedSuffixComparator:
    """Vectorized comparison of suffix pairs, with each suffix identified by its index."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        base: int,
        modulus: int,
    ):
        self._data = data
        self._starts = starts
        self._lengths = ends - starts
        self._modulus = modulus
        # Reuse one array for the powers of the base, then the terms, and finally their prefix sums.
        terms = np.ones(len(data) + 1, np.int64)
        n_filled = 1
        while len(next_powers := terms[n_filled : 2 * n_filled]):
            np.multiply(
                terms[: len(next_powers)], pow(base, n_filled, modulus), out=next_powers
            )
            next_powers %= modulus
            n_filled *= 2
        self._scales = terms[starts]
        terms[1:] *= data
        terms %= modulus
        self._prefixes = np.remainder(np.cumsum(terms, out=terms), modulus, out=terms)

    def common_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Find each pair's LCP length by binary search. A collision can only overestimate it."""
        max_lengths = np.minimum(self._lengths[left], self._lengths[right])
        a, b = self._starts[left], self._starts[right]
        prefix_hash_a = self._prefixes[a]
        prefix_hash_b = self._prefixes[b]
        scale_a = self._scales[left]
        scale_b = self._scales[right]
        lengths = np.zeros(len(left), np.int64)
        for bit in reversed(range(int(max_lengths.max(initial=0)).bit_length())):
            candidate_lengths = np.minimum(lengths + (1 << bit), max_lengths)
            hash_a = (self._prefixes[a + candidate_lengths] - prefix_hash_a) * scale_b
            hash_b = (self._prefixes[b + candidate_lengths] - prefix_hash_b) * scale_a
            lengths = np.where(
                (hash_a - hash_b) % self._modulus == 0, candidate_lengths, lengths
            )
        return lengths

    def in_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each left suffix is lexicographically less than or equal to the right."""
        lcp = self.common_length(left, right)
        return self._byte(left, lcp) <= self._byte(right, lcp)

    def verify(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the actual bytes that all pairs share ``lcp`` bytes and are in order."""
        a, b = self._starts[left], self._starts[right]
        for offset in range(lcp.max(initial=0)):
            in_prefix = lcp > offset
            if (
                self._data[a[in_prefix] + offset] != self._data[b[in_prefix] + offset]
            ).any():
                return False
        return bool((self._byte(left, lcp) <= self._byte(right, lcp)).all())

    def _byte(self, suffixes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte at the given offset in each suffix, or -1 if it is past the end."""
        byte_values = self._data.take(
            self._starts[suffixes] + offsets, mode="clip"
        ).astype(np.int16)
        return np.where(offsets < self._lengths[suffixes], byte_values, -1)


def _merge_sort(
    comparator: _HashedSuffixComparator, order: np.ndarray, bucket_positions: np.ndarray
) -> np.ndarray:
    """Merge sort each bucket bottom-up; ``bucket_positions`` are 0-based indices within buckets."""
    width = 1
    while width <= bucket_positions.max(initial=0):
        right_indices = np.flatnonzero(bucket_positions & width)
        run_starts = right_indices - bucket_positions[right_indices] % width
        right_suffixes = order[right_indices]
        # Binary search the left run for the insertion point of each element of the right run.
        low, high = run_starts - width, run_starts.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_after = comparator.in_order(order[middle], right_suffixes[active])
            low[active[is_after]] = middle[is_after] + 1
            high[active[~is_after]] = middle[~is_after]
        # The running maximum keeps the targets distinct even if a hash collision corrupts a search.
        targets = np.maximum.accumulate(low) + right_indices - run_starts
        is_free = np.ones(len(order), bool)
        is_free[targets] = False
        order[is_free] = np.delete(order, right_indices)
        order[targets] = right_suffixes
        width *= 2
    return order
