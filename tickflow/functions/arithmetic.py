"""Integer arithmetic helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_31 = 2**31
_TWO_32 = 2**32


def wrap_int32(total: Column) -> Column:
    """Narrow a 64-bit integer to the signed 32-bit value congruent to it modulo 2^32.

    This is what adding in 32-bit two's-complement arithmetic gives, so a
    64-bit sum wrapped once equals the running 32-bit sum. A plain cast to
    int would raise an overflow error under ANSI mode instead.
    """
    return (F.pmod(total + F.lit(_TWO_31), F.lit(_TWO_32)) - F.lit(_TWO_31)).cast("int")
