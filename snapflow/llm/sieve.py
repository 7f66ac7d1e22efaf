"""Fixed-size broadcast bitmap filter that drops most non-matching rows before a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CELL_BITS = 20
# Above this many keys, the bitmap saturates and most rows pass the filter.
USEFUL_KEYS = 64 << _CELL_BITS


def bitmap_prefilter(
    df: DataFrame, keys_df: DataFrame, *keys: str, how: str = "left_semi"
) -> DataFrame:
    """Return the rows whose keys may be in `keys_df`, or all other rows with `left_anti`.

    Each key in `keys_df` sets one of 2**26 bits, which are broadcast as at most 2**20 integer pairs
    regardless of the key count. There are no false negatives, but the false positive rate equals
    the fraction of bits set, so an exact join must follow.
    """
    key_hash = F.xxhash64(*keys)
    cell = F.shiftrightunsigned(key_hash, 64 - _CELL_BITS)
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(cell.alias("_cell")).agg(F.bit_or(bit).alias("_bits"))
    is_set = (cell == F.col("_cell")) & (bit.bitwiseAND(F.col("_bits")) != 0)
    return df.join(F.broadcast(bitmap), is_set, how)
