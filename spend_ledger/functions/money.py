"""Exact arithmetic on monetary amounts.

Amounts are stored as doubles with a whole number of micros (millionths of a unit). With floating-point
addition, a charge and its refund may not cancel and results depend on partitioning. Amounts are therefore
summed and compared as decimals, and only cast back to doubles on output.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.types import DecimalType

MONEY = DecimalType(26, 6)


def integer_parts(amount: str) -> tuple[str, str]:
    """Return SQL expressions that split an amount into whole units and remaining micros, both as integers."""
    units = f"CAST({amount} AS BIGINT)"
    # Doubles lose micro precision in the billions, so extract the fraction of large amounts via a decimal cast.
    decimal_micros = f"CAST((CAST({amount} AS {MONEY.simpleString()}) - {units}) * 1000000 AS BIGINT)"
    return (
        units,
        f"IF(abs({amount}) < 1e9, CAST(rint(({amount} - {units}) * 1e6) AS BIGINT), {decimal_micros})",
    )


def exact_sum(amount: str = "cost", where: str | None = None) -> Column:
    """Return an aggregate for the exact sum of `amount` over rows matching `where`, or null if all are null.

    Whole units and micros are summed as separate integers and combined once per group. The result equals
    a decimal sum and is nearly as fast to compute as a floating-point sum.
    """
    units, micros = integer_parts(amount)
    filter_sql = f"FILTER (WHERE {where})" if where else ""
    return expr(
        f"CAST(sum({units}) {filter_sql} + sum({micros}) {filter_sql} * 0.000001 AS {MONEY.simpleString()})"
    )


def net_sum(amount: str = "cost", where: str | None = None) -> Column:
    """Return the `exact_sum` aggregate, defaulting to 0 when there are no values to sum."""
    return or_zero(exact_sum(amount, where))


def or_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0))


def to_cents(amount: Column | str) -> Column:
    """Round a decimal amount to two places (half away from zero) and cast it to double."""
    return F.round(amount, 2).cast("double")


def is_surge(base: Column, latest: Column, ratio: Decimal) -> Column:
    """Check whether `base` is positive and `latest` is strictly greater than `base * ratio`, without rounding."""
    # Upstream sums may have widened the decimal type. Cast it back so the product does not lose precision.
    return (base > 0) & (latest > base.cast(MONEY) * lit(ratio))


def growth_pct(base: Column, latest: Column) -> Column:
    """Return the percent increase from a positive decimal `base` to a larger `latest`, rounded half up to one place.

    The remainder is subtracted before the decimal division to avoid double rounding.
    """
    numerator = (latest - base) * 2000 + base
    denominator = base * 2
    pct_tenths = (numerator - numerator % denominator) / denominator
    return pct_tenths.cast("double") / 10


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, the type used to store and report amounts."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: expr(f"CAST({name} AS DOUBLE)") for name in decimal_cols}
    )
