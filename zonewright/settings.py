"""Hyperparameters of the zone model."""

import math
from dataclasses import dataclass


@dataclass(frozen=True)
class ZoneSettings:
    """Parameters for DBSCAN clustering and k-NN classification of noise points.

    Attributes:
        eps: Clustering radius, in standard deviations of a dataset's coordinates.
        min_samples: Minimum number of areas within `eps`, including the area itself, for it to be a core point.
        k: Number of nearest clustered areas that vote on the zone of an unclustered area.
    """

    eps: float = 0.18
    min_samples: int = 6
    k: int = 7

    def __post_init__(self) -> None:
        if not 0 < self.eps < math.inf:
            raise ValueError(f"eps must be a positive number, not {self.eps}")
        if self.min_samples < 1 or self.k < 1:
            raise ValueError(
                f"min_samples and k must be at least 1, not {self.min_samples} and {self.k}"
            )


DEFAULT_SETTINGS = ZoneSettings()

# Allowed range for user-supplied settings.
MIN_SETTINGS = ZoneSettings(eps=0.05, min_samples=2, k=3)
MAX_SETTINGS = ZoneSettings(eps=0.40, min_samples=15, k=15)

# Radius for searches across city boundaries, in millionths of a degree.
GEO_RADIUS_MICRODEGREES = 2500
