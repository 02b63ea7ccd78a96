"""Tell rows by key without moving them: a small bitmap of the keys goes to the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 20  # 64-bit words of the bitmap, at most
KEYS_A_WORD = 4


def sift(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """`rows` in two parts: those whose `key` is surely not among `keys`, and those whose key may be.

    Up to some four million keys, about one in sixteen other rows is in the second part; beyond, the bitmap fills up and
    more are. So only the second part has to meet the keys in a join. `keys` is read twice and should be a stored table.
    """
    words = min(WORDS, max(1, keys.count() // KEYS_A_WORD))
    place = F.xxhash64(key)
    word, bit = F.pmod(place, F.lit(words)), F.shiftrightunsigned(place, 58).cast("int")
    marks = keys.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    marked, marks = (F.col("_word") == word) & (F.getbit("_bits", bit) == 1), F.broadcast(marks)
    return rows.join(marks, marked, "left_anti"), rows.join(marks, marked, "left_semi")
