"""Configuration for near-duplicate detection and the recall guarantees derived from it."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from tillworth.settings import define_setting

# Tolerance below the similarity threshold for floating-point error caused by summation order.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A signature has ``bands * band_rows`` registers. ``miss_chance`` is the maximum false negative rate of each of the
    two pre-verification filters for pairs exactly at the threshold; the rate drops steeply above the threshold.

    The last two fields affect only performance. ``tile_bytes`` limits how much text is compared at once. Buckets with
    up to ``crowd_probes`` unresolved texts are screened pairwise, which at that size is cheaper than counting shingles.
    """

    threshold: float = define_setting(
        0.8, "probability Jaccard similarity from which texts are near duplicates"
    )
    shingle_words: int = define_setting(5, "words in a shingle")
    bands: int = define_setting(32, "bands of a signature")
    band_rows: int = define_setting(4, "registers in a band")
    miss_chance: float = define_setting(
        2e-5, "share of the pairs right at the threshold that a filter may lose"
    )
    tile_bytes: int = 1 << 20
    crowd_probes: int = 2048

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows, self.tile_bytes) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and every size 1 or more."
            )
        miss_rate = (1 - self.threshold**self.band_rows) ** self.bands
        if miss_rate > self.miss_chance:
            raise ValueError(
                f"These bands miss {miss_rate:.2g} of the pairs at the threshold; take more bands or fewer band_rows."
            )

    @property
    def registers(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_rows

    @property
    def shared_bands(self) -> int:
        """The minimum number of bands that near duplicates share with probability at least ``1 - miss_chance``."""
        return max(self._surely(self.bands, self.threshold**self.band_rows), 1)

    @cached_property
    def shared_registers(self) -> int:
        """The minimum number of registers that near duplicates share with probability at least ``1 - miss_chance``."""
        return self._surely(self.registers, self.threshold)

    def _surely(self, trials: int, probability: float) -> int:
        binomial_pmf = (
            math.comb(trials, n) * probability**n * (1 - probability) ** (trials - n)
            for n in range(trials)
        )
        return sum(tail <= self.miss_chance for tail in accumulate(binomial_pmf))


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()
