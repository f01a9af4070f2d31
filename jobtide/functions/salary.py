"""Salary calculations on the ``min_salary`` and ``max_salary`` columns.

The bounds are 32-bit floats and are summed in single precision. Stored postings depend on this
rounding: 9,999,999 and 10,000,000 average to exactly 10,000,000, which determines the tier.

*Average salary* treats a missing bound as 0 and is defined for every posting. *Pay* is defined only
when both bounds are present, finite and positive, and is used by the market reports.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide.schemas import SALARY_FIELDS

# Stored tier labels in ascending order, followed by the label for an unknown salary.
ENTRY = "Entry"
MID_LEVEL = "Mid-level"
SENIOR = "Senior"
UNDEFINED = "Undefined"


@dataclass(frozen=True)
class SalaryTiers:
    """Minimum average salary for each tier above entry level."""

    mid_level: float = 10_000_000
    senior: float = 25_000_000

    def __post_init__(self) -> None:
        if self.mid_level > self.senior:
            raise ValueError("the mid-level tier must not start above the senior tier")


DEFAULT_TIERS = SalaryTiers()


def is_finite(number: Column) -> Column:
    """Check whether a number is finite. False for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def stated_bound(name: str) -> Column:
    """Cast a salary bound to a 32-bit float; return null if it is null, NaN or non-numeric."""
    bound = F.col(name).try_cast("float")
    return F.when(~F.isnan(bound), bound)


def filled_bound(name: str) -> Column:
    """Cast a salary bound to a 32-bit float, filling missing values with 0."""
    return F.coalesce(stated_bound(name), F.lit(0).cast("float"))


def average_salary() -> Column:
    """Return the midpoint of the zero-filled bounds; if one is missing, this is half the other."""
    return _midpoint(*map(filled_bound, SALARY_FIELDS))


def salary_midpoint() -> Column:
    """Return the midpoint of the bounds, falling back to whichever is present, or null."""
    low, high = map(stated_bound, SALARY_FIELDS)
    return F.coalesce(_midpoint(low, high), low, high)


def has_valid_salary() -> Column:
    """Check whether both bounds are finite and positive."""
    low, high = map(F.col, SALARY_FIELDS)
    return (low > 0) & (high > 0) & is_finite(low) & is_finite(high)


def pay() -> Column:
    """Return the midpoint of the bounds if the posting has a valid salary, otherwise null."""
    return F.when(has_valid_salary(), _midpoint(*map(F.col, SALARY_FIELDS)))


def finite_pay() -> Column:
    """Return ``pay`` for model fitting, using double precision where the 32-bit sum overflows."""
    double_midpoint = _midpoint(*(F.col(name).cast("double") for name in SALARY_FIELDS))
    return F.when(~is_finite(pay()), double_midpoint).otherwise(pay())


def salary_tier(avg_salary: Column, tiers: SalaryTiers = DEFAULT_TIERS) -> Column:
    """Map an average salary to its tier label. NaN maps to the highest tier."""
    return (
        F.when(avg_salary >= tiers.senior, SENIOR)
        .when(avg_salary >= tiers.mid_level, MID_LEVEL)
        .when(avg_salary.isNotNull(), ENTRY)
        .otherwise(UNDEFINED)
    )


def _midpoint(low: Column, high: Column) -> Column:
    return (low + high).cast("double") / 2
