"""SQL expression builders for deterministic random numbers.

Each value is a hash of a seed and a row key. Unlike `rand`, it does not depend on row order or
partitioning, so a retried task produces the same values.
"""

from zonewright.functions.expressions import literal


def random_bits(seed: int, salt: str, *key: str) -> str:
    """Generate a random 64-bit integer. Different salts give independent values."""
    return f"xxhash64({seed}L, {literal(salt)}, {', '.join(key)})"


def uniform(seed: int, salt: str, *key: str) -> str:
    """Sample uniformly from the open interval (0, 1)."""
    return (
        f"((shiftrightunsigned({random_bits(seed, salt, *key)}, 12) + 0.5D) / {2**52}D)"
    )


def standard_normal(seed: int, salt: str, *key: str) -> str:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius_sample = uniform(seed, f"{salt} length", *key)
    angle_sample = uniform(seed, f"{salt} angle", *key)
    return f"(sqrt(-2 * ln({radius_sample})) * cos(2 * pi() * {angle_sample}))"
