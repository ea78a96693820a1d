"""MinHash signatures and Bayesian pruning of candidate pairs (Satuluri and Parthasarathy, "BayesLSH", 2012)."""

import math
from dataclasses import dataclass, field

import numpy as np

from reelbridge.llm.arrays import ngram_hashes, find_runs
from reelbridge.llm.words import Words

# Each LSH band packs four 16-bit MinHash values into a single 64-bit integer.
BAND_VALUES = 4

_VALUES_PER_STEP = 32
_SHINGLES_PER_BATCH = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false-negative tolerance for MinHash LSH.

    A pair exactly at the `threshold` shares no band with probability at most `tolerance`. A candidate is pruned
    once the posterior probability that it meets the threshold falls below `tolerance`.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-7
    _multipliers: np.ndarray = field(init=False, repr=False, compare=False)
    _required: dict[int, int] = field(init=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        if not (
            self.shingle_words > 0
            and 0.3 <= self.threshold <= 1
            and 0 < self.tolerance < 1
        ):
            raise ValueError(
                "needs shingle_words > 0, a threshold from 0.3 to 1 and a tolerance between 0 and 1"
            )
        n_hashes = self.bands * BAND_VALUES
        step_ends = [*range(_VALUES_PER_STEP, n_hashes, _VALUES_PER_STEP), n_hashes]
        multipliers = (
            np.random.default_rng(0).integers(
                1 << 32, size=(n_hashes, 1), dtype=np.uint32
            )
            | 1
        )
        object.__setattr__(self, "_multipliers", multipliers)
        object.__setattr__(
            self,
            "_required",
            {n_compared: self._least_matches(n_compared) for n_compared in step_ends},
        )

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to meet the false-negative tolerance."""
        miss_probability = max(1 - self.threshold**BAND_VALUES, self.tolerance)
        return math.ceil(math.log(self.tolerance) / math.log(miss_probability))

    def shingles(self, words: Words) -> np.ndarray:
        """Return a text's distinct shingle hashes. A text shorter than the shingle size yields one shingle."""
        hashes = np.sort(
            ngram_hashes(words.hashes, min(self.shingle_words, len(words.hashes)))
        )
        return hashes[find_runs(hashes)[0]]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a non-empty shingle set, as one 64-bit integer per band."""
        seeds = (shingles >> np.uint64(32)).astype(np.uint32) | 1
        batches = (
            seeds[start : start + _SHINGLES_PER_BATCH]
            for start in range(0, len(seeds), _SHINGLES_PER_BATCH)
        )
        min_hashes = np.minimum.reduce(
            [(self._multipliers * batch).min(axis=1) for batch in batches]
        )
        # Minima are biased toward zero, so rehash them before taking the top 16 bits as a fingerprint.
        return (min_hashes * self._multipliers[:, 0] >> 16).astype("<u2").view("<i8")

    def posterior(self, n_matches: int, n_compared: int) -> float:
        """Return P(similarity >= threshold) under a uniform prior: a beta tail, computed as a binomial sum."""
        return float(self._posteriors(n_compared)[n_matches])

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare signatures incrementally, prune pairs with too few matches, and return the remaining pairs."""
        min_hashes = signatures.view("<u2")
        match_counts = np.zeros(len(left), np.int64)
        start = 0
        for end, min_matches in self._required.items():
            chunk = min_hashes[:, start:end]
            match_counts += np.count_nonzero(chunk[left] == chunk[right], axis=1)
            keep_mask = match_counts >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            match_counts = match_counts[keep_mask]
            start = end
        return left, right

    def _least_matches(self, n_compared: int) -> int:
        return min(
            n_compared, int(self._posteriors(n_compared).searchsorted(self.tolerance))
        )

    def _posteriors(self, n_compared: int) -> np.ndarray:
        if self.threshold == 1:
            return np.zeros(n_compared + 1)
        n, k = n_compared + 1, np.arange(n_compared + 1)
        log_binomials = np.append(0, np.log((n - k[:-1]) / k[1:]).cumsum())
        return np.exp(
            log_binomials
            + k * math.log(self.threshold)
            + (n - k) * math.log1p(-self.threshold)
        ).cumsum()
