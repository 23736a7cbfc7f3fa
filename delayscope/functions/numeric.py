"""Rounding, rates and detection-quality ratios as Spark column expressions.

Report values round half away from zero on their decimal value, the way a
SQL ``ROUND(numeric, n)`` does, never on the binary double (which would turn
1.005 into 1.00) and never half-to-even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` decimals, halves away from zero.

    The double is first fixed to nine decimals, which absorbs the last-bit
    noise of summation order, then rounded in decimal arithmetic.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c.cast("decimal(28,9)"), digits).cast("double")


def percent_rate(part: Column, whole: Column, digits: int = 1) -> Column:
    """``100 * part / whole`` rounded half up on the exact rational value.

    Both counts are cast to ``decimal(20,0)`` so the decimal quotient keeps
    18 fractional digits, far more than any near-tie of counts below 10^16
    needs. A zero ``whole`` gives null.
    """
    num = (part.cast("decimal(20,0)") * F.lit(100).cast("decimal(20,0)")).cast("decimal(20,0)")
    den = whole.cast("decimal(20,0)")
    return F.when(whole > 0, F.round(num / den, digits).cast("double"))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / greatest(den, 1)`` as a double: 0 when nothing was counted."""
    return num.cast("double") / F.greatest(den, F.lit(1)).cast("double")


def count_true(cond: Column) -> Column:
    """Rows for which ``cond`` is true (null counts as false); never null."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def confusion_aggs(predicted: Column, actual: Column) -> list[Column]:
    """tp, fp and fn counts; a null verdict or label counts in none."""
    return [
        count_true(predicted & actual).alias("tp"),
        count_true(predicted & ~actual).alias("fp"),
        count_true(~predicted & actual).alias("fn"),
    ]


def precision_recall() -> list[Column]:
    """Precision and recall from tp, fp and fn columns; 0 on a zero denominator."""
    return [
        safe_ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        safe_ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
    ]
