"""Column expressions for ratios, exactly rounded percentages and seeded hashing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def percentage(
    count: Column, total: Column, decimals: int = 2, half_even: bool = False
) -> Column:
    """Return 100 * count / total rounded to `decimals` places, or null if `total` is 0.

    Rounding uses integer arithmetic, so floating-point error cannot affect ties.
    The rounding mode is half-up, or half-even if `half_even` is set.
    """
    scaled = count.cast("decimal(20,0)") * 10 ** (decimals + 2)
    remainder = F.try_mod(scaled, total)
    quotient = F.try_divide(scaled - remainder, total).cast("bigint")
    tie_breaker = quotient % 2 if half_even else F.lit(1)
    return (quotient + (2 * remainder + tie_breaker > total).cast("int")) / 10**decimals


def percent_text(fraction: Column) -> Column:
    """Format a fraction between 0 and 1 as a percentage string such as '73.5%'."""
    return F.format_string("%.1f%%", fraction * 100)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return numerator / denominator, or 0 if either is null or the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def seeded_hash(key: Column, seed: int = SEED) -> Column:
    """Return a uniformly distributed 64-bit hash of the key and seed.

    Unlike `rand`, the result is stable across task retries and repartitioning.
    Distinct integer keys never collide.
    """
    return F.xxhash64(F.lit(seed).cast("bigint"), key)
