"""The cleaning rule, locations and the business vocabulary of the KPIs.

Every match is exact and case-sensitive: 'Unknown', 'unknown ' or 'male' are
different values from the ones below and are never normalised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event names counted by the funnel.
CLICK = "Click"
IMPRESSION = "Impression"
CONVERSION = "Downstream Conversion"

# Gender values counted by the male/female ratio.
MALE = "Male"
FEMALE = "Female"

# The five income bands, lowest first.
INCOME_25K_BELOW = "25k and below"
INCOME_25K_50K = "25k - 50k"
INCOME_50K_75K = "50k - 75k"
INCOME_75K_99K = "75k - 99k"
INCOME_100K_ABOVE = "100k+"
INCOME_BANDS = [INCOME_25K_BELOW, INCOME_25K_50K, INCOME_50K_75K,
                INCOME_75K_99K, INCOME_100K_ABOVE]

# Values that send an event to quarantine, per tested column.
GENDER_UNKNOWN = "unknown"
REGION_UNDEFINED = "undefined"
INCOME_UNKNOWN = "unknown"

# Reject reasons in the order they are reported.
REJECT_REASONS = [
    ("gender_unknown", "gender", GENDER_UNKNOWN),
    ("region_undefined", "region", REGION_UNDEFINED),
    ("income_unknown", "income", INCOME_UNKNOWN),
]

# Location separators: accepted rows use ' - ', rejected rows '-'.
SILVER_LOCATION_SEPARATOR = " - "
REJECT_LOCATION_SEPARATOR = "-"

SILVER_ROUTE = "silver_events"
REJECT_ROUTE = "silver_rejects"


def reason_flags() -> list[tuple[str, Column]]:
    """(reason, flag) pairs; a flag is FALSE (never NULL) for NULL input."""
    return [(name, F.coalesce(F.col(column) == value, F.lit(False)))
            for name, column, value in REJECT_REASONS]


def is_rejected() -> Column:
    """TRUE when any test fails; NULL values fail no test, so never NULL."""
    flags = [flag for _, flag in reason_flags()]
    return flags[0] | flags[1] | flags[2]


def reject_reasons() -> Column:
    """Array of failing tests in rule order, empty when the row is clean."""
    return F.filter(
        F.array(*[F.when(flag, F.lit(name)) for name, flag in reason_flags()]),
        lambda x: x.isNotNull())


def route() -> Column:
    return F.when(is_rejected(), F.lit(REJECT_ROUTE)).otherwise(
        F.lit(SILVER_ROUTE))


def location(region: Column, country: Column, rejected: Column) -> Column:
    """region, separator, country; NULL when either part is NULL."""
    return F.when(
        rejected,
        F.concat(region, F.lit(REJECT_LOCATION_SEPARATOR), country),
    ).otherwise(F.concat(region, F.lit(SILVER_LOCATION_SEPARATOR), country))


def count_where(condition: Column) -> Column:
    """Rows where condition is TRUE, as a bigint (0 when none)."""
    return F.count(F.when(condition, F.lit(1)))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double"),
                        F.nullif(denominator, F.lit(0)).cast("double"))
