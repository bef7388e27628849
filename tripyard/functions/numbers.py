"""Column expressions for amounts, numeric codes and ratios."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField

from tripyard.functions.casts import strict_cast
from tripyard.schemas import INTEGER, NUMBER, TEXT


def exact_sum(column_name: str) -> Column:
    """Sum doubles as decimals so that the total does not depend on row order.

    An amount of 1e18 or more overflows the decimal type and fails the job.
    """
    return F.sum(
        F.expr(strict_cast(StructField(column_name, NUMBER), DecimalType(28, 10)))
    )


def round_to_cents(total: Column) -> Column:
    """Round an exact total half up to two decimals and return it as a double."""
    return F.round(total, 2).cast(NUMBER)


def parse_integer(text: Column) -> Column:
    """Parse an integer from a string such as `7` or `7.0`. The caller must validate the input."""
    return F.substring_index(text, ".", 1).try_cast(INTEGER)


def plain_text(number: Column) -> Column:
    """Format a double without scientific notation or trailing zeros: `0`, `7`, `0.5`, `-12.25`."""
    # Adding zero normalizes -0.0 to 0.0.
    normalized = number + 0.0
    magnitude = F.abs(number)
    uses_exponent = (magnitude >= 1e7) | ((magnitude > 0) & (magnitude < 1e-3))
    fixed_point = F.when(
        uses_exponent, number.try_cast("decimal(38,22)").try_cast(TEXT)
    )
    text = F.coalesce(fixed_point, normalized.cast(TEXT))
    return F.rtrim(F.rtrim(text, F.lit("0")), F.lit("."))


def code_label(code: Column, labels: Mapping[int, str]) -> Column:
    """Look up a code's label in a small static mapping. Return null for unknown codes."""
    return F.coalesce(
        *(F.when(code == value, label) for value, label in labels.items())
    )


def fraction_where(condition: Column) -> Column:
    """Aggregate to the fraction of rows matching `condition`, or null if there are no rows."""
    return F.try_divide(F.count_if(condition), F.count("*"))


def percentage_where(condition: Column) -> Column:
    """Aggregate to the percentage of rows matching `condition`, rounded half up to two decimals."""
    scaled_count = F.count_if(condition).cast("decimal(19,0)") * 100
    return round_to_cents(F.try_divide(scaled_count, F.count("*")))
