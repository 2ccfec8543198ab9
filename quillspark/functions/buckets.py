"""Order-preserving buckets of numbers, computed from the value alone.

`order_bucket(x)` never decreases as `x` grows, so sorting by (bucket, value) equals sorting by
value, and running totals can be taken per bucket and offset by the totals of lower buckets. The
bucket is the value's binary exponent and the top bits of its mantissa, so every power-of-two
range is cut into `2**sub_bits` equal slices: a column with very many distinct values spreads over
many buckets without a sketch, a join or a pass over the data to find the cut points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mantissa bits kept: each power-of-two range is cut into 4096 slices.
SUB_BITS = 12
# Added to the exponent so that every finite non-zero double gets a positive magnitude key.
EXPONENT_SHIFT = 1100
# Keys of NaN (ordered after +infinity by Spark) and of the infinities.
NAN_KEY = 2**62
INF_KEY = 2**62 - 1


def order_bucket(value: Column, sub_bits: int = SUB_BITS) -> Column:
    """A bigint bucket key, non-decreasing in `value` (Spark's ordering: NaN last); NULL for NULL.

    The exponent from `log2` is corrected against exact powers of two, so rounding in the
    logarithm never breaks the order.
    """
    slices = 2**sub_bits
    x = value.cast("double")
    a = F.abs(x)
    guess = F.floor(F.log2(a))
    exponent = (
        F.when(F.pow(F.lit(2.0), guess) > a, guess - 1)
        .when(F.pow(F.lit(2.0), guess + 1) <= a, guess + 1)
        .otherwise(guess)
    )
    mantissa = F.floor((a / F.pow(F.lit(2.0), exponent) - 1.0) * slices)
    magnitude = ((exponent + EXPONENT_SHIFT) * slices + mantissa + 1).cast("bigint")
    return (
        F.when(x.isNull(), F.lit(None).cast("bigint"))
        .when(F.isnan(x), F.lit(NAN_KEY))
        .when(x == float("inf"), F.lit(INF_KEY))
        .when(x == float("-inf"), F.lit(-INF_KEY))
        .when(x == 0, F.lit(0).cast("bigint"))
        .when(x > 0, magnitude)
        .otherwise(-magnitude)
    )
