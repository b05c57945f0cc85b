"""Keeping rows that cannot have a match out of a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words of 64 bits: at most some 10 MB are broadcast, whatever the number of keys.
WORDS = 1 << 18


def sift(rows: DataFrame, hashed: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose 64-bit hash may be in `keys` (its only column) and those for which it is not.

    The keys' hashes set bits of a table of fixed size, so some rows of the first part match no key; the more keys,
    the more such rows. `keys` is read twice and should be stored.
    """
    keys = keys.toDF("key_hash")

    def word(value: Column) -> Column:
        return F.shiftrightunsigned(value, 6).bitwiseAND(WORDS - 1)

    def bit(value: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int"))

    bits = keys.groupBy(word(F.col("key_hash")).alias("sieve_word")).agg(F.bit_or(bit(F.col("key_hash"))).alias("sieve_bits"))
    marked = rows.withColumn("sieve_hash", hashed).join(F.broadcast(bits), word(F.col("sieve_hash")) == F.col("sieve_word"), "left")
    may = F.coalesce(F.col("sieve_bits").bitwiseAND(bit(F.col("sieve_hash"))) != 0, F.lit(False))
    return marked.filter(may).select(*rows.columns), marked.filter(~may).select(*rows.columns)
