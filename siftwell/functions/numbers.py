"""SQL expressions for exact rates, exact outlier tests and deterministic random numbers."""

from dataclasses import dataclass
from fractions import Fraction

from siftwell.functions.sql import literal


def basis_points(numerator: str, denominator: str) -> str:
    """Compute a ratio in basis points, rounded half up with integer arithmetic, or 0 if the denominator is 0."""
    return f"if({denominator} = 0, 0, (20000 * {numerator} + {denominator}) DIV (2 * {denominator}))"


def square(count: str) -> str:
    """Square a count as a decimal to avoid overflow and loss of precision."""
    return f"(CAST({count} AS DECIMAL(19, 0)) * {count})"


def amount_bucket(amount: str) -> str:
    """Compute an amount's bucket index. Each bucket holds at most 10,000 distinct amounts at cent precision."""
    return f"floor(CAST({amount} AS DOUBLE) / 100)"


def deterministic_random(row_key: str, seed: int, salt: str) -> str:
    """Hash the row key to a number in [0, 1) that is independent of row order, partitioning and task retries."""
    return f"(shiftrightunsigned(xxhash64({seed}L, {literal(salt)}, {row_key}), 11) / {2**53}D)"


@dataclass(frozen=True)
class Moments:
    """The length, sum and sum of squares of a series of counts.

    Outlier tests compare integers, so rounding errors never flag a count that is exactly at the threshold.
    """

    length: str
    total: str
    squares: str

    @property
    def _scaled_variance(self) -> str:
        return f"({self.length} * {self.squares} - {square(self.total)})"

    def _scaled_offset(self, count: str) -> str:
        return f"({self.length} * {count} - {self.total})"

    @property
    def mean(self) -> str:
        return f"({self.total} / {self.length})"

    @property
    def deviation(self) -> str:
        """The population standard deviation."""
        return f"(sqrt({self._scaled_variance}) / {self.length})"

    def z_score(self, count: str) -> str:
        """Compute the count's z-score, or null if the series has zero variance."""
        return (
            f"try_divide({self._scaled_offset(count)}, sqrt({self._scaled_variance}))"
        )

    def is_outlier(self, count: str, z_threshold: float) -> str:
        """Check whether the count is strictly more than ``z_threshold`` standard deviations from the mean."""
        threshold_sq = Fraction(str(z_threshold)) ** 2
        offset_sq = square(self._scaled_offset(count))
        return f"({threshold_sq.denominator} * {offset_sq} > {threshold_sq.numerator} * {self._scaled_variance})"
