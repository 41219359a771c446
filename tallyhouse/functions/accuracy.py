"""The accuracy score: how well book stock and physical stock agree, from 0 to 100."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    rint,
    signum,
    try_divide,
    when,
)

EXACT_MATCH_SCORE = 100.0
MAX_MISMATCH_SCORE = 99.9


def zero_if_null(quantity: Column | str) -> Column:
    """Return the quantity, or 0 if it is null."""
    return coalesce(quantity, lit(0))


def round_to_tenth(percent: Column) -> Column:
    """Round the exact binary value of a percentage to one decimal place, ties to even.

    ``round`` and ``bround`` detect ties from the decimal representation, and floating-point error in ``percent * 10``
    can produce a false tie. Multiplying by 8 and by 2 is exact, so the two products determine which side of the
    midpoint the exact value lies on.
    """
    midpoint = floor(percent * 10) + 0.5
    direction = signum((percent * 8 - midpoint) + percent * 2)
    return rint(midpoint + direction * 0.25) / 10


def accuracy(book_qty: Column, physical_qty: Column) -> Column:
    """Return the smaller quantity as a percentage of the larger. Only exact matches score 100; negative stock scores 0."""
    min_qty = least(book_qty, physical_qty)
    max_qty = greatest(book_qty, physical_qty)
    return (
        when((book_qty == physical_qty) & (book_qty >= 0), EXACT_MATCH_SCORE)
        .when(
            min_qty > 0,
            least(round_to_tenth(min_qty / max_qty * 100), lit(MAX_MISMATCH_SCORE)),
        )
        .otherwise(0.0)
    )


def export_physical_qty() -> Column:
    """Physical stock as exports count it: nothing at all if warehouse or waiting stock is unknown."""
    return zero_if_null(col("wms_qty") + col("waiting_qty"))


def analysis_physical_qty() -> Column:
    """Return physical stock for analyses: warehouse plus waiting stock, each coalesced to 0."""
    return zero_if_null("wms_qty") + zero_if_null("waiting_qty")


def export_accuracy() -> Column:
    """Score a row's book stock against ``export_physical_qty``."""
    return accuracy(zero_if_null("cms_qty"), export_physical_qty())


def analysis_accuracy() -> Column:
    """Score a row's book stock against ``analysis_physical_qty``."""
    return accuracy(zero_if_null("cms_qty"), analysis_physical_qty())


def gap() -> Column:
    """Return physical minus book stock: negative for a shortage, positive for a surplus."""
    return analysis_physical_qty() - col("cms_qty")


def to_tenths(score: Column) -> Column:
    """Convert a score to whole tenths. These sum exactly, so means do not depend on row order."""
    return rint(score * 10)


def mean_score(tenths_total: Column, row_count: Column) -> Column:
    """Compute the mean score from a sum of ``to_tenths`` values, or null if there are no rows."""
    return try_divide(tenths_total, row_count * 10)
