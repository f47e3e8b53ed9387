"""Bloom filter that prunes a large table before a shuffle join with a batch's keys.

When there are too many keys to broadcast, Spark shuffles the whole table to find the few matching
rows. A Bloom filter has a bounded size, so it can be broadcast for any number of keys. It has no
false negatives, and the subsequent join removes its false positives.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shopmart.runtime.scratch import materialize

# Spark automatically broadcasts key sets this small.
SMALL_KEY_SET_THRESHOLD = 5_000
# 16 bits per key gives a false positive rate of about 1%, which rises once the 32 MB cap is hit.
KEYS_PER_WORD = 4
WORDS_PER_PAGE = 1024
MOST_PAGES = 4096


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter on an integer column, stored as a small table with one page of words per row."""

    column: str
    pages: DataFrame
    word_count: int

    @classmethod
    def of(cls, keys: DataFrame, count: int) -> BloomFilter | None:
        """Build a filter sized for about `count` keys.

        Returns None if the keys are not integers or broadcast joins are disabled.
        """
        spark, (key_field,) = keys.sparkSession, keys.schema
        broadcast_disabled = spark.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        if broadcast_disabled or not isinstance(key_field.dataType, IntegralType):
            return None
        page_count = min(
            math.ceil((count + 1) / KEYS_PER_WORD / WORDS_PER_PAGE), MOST_PAGES
        )
        word_count = page_count * WORDS_PER_PAGE
        word_indices = spark.range(word_count, numPartitions=1 + page_count // 256)
        pages = (
            word_indices.select(
                F.col("id").alias("word"), F.lit(0).cast("bigint").alias("bits")
            )
            .union(keys.select(*_word_and_bits(key_field.name, word_count)))
            .groupBy("word")
            .agg(F.bit_or("bits").alias("bits"))
            .groupBy(_page_index(F.col("word")).alias("_page"))
            .agg(
                F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias(
                    "_words"
                )
            )
        )
        return cls(key_field.name, materialize(pages), word_count)

    @classmethod
    def of_many(cls, keys: DataFrame) -> BloomFilter | None:
        """Build a filter for `keys`, or return None if there are too few to need one."""
        count = keys.count()
        return cls.of(keys, count) if count > SMALL_KEY_SET_THRESHOLD else None

    def flagged(self, rows: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean `flag_column` that is false only if the row's key is definitely absent."""
        return self._probed(rows, "left").select(
            *rows.columns, F.isnotnull("_page").alias(flag_column)
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus some false positives.

        Filtering the output of `flagged` would not work: Spark pushes a later semi-join below an
        outer join.
        """
        return self._probed(rows, "left_semi")

    def ruled_out(self, rows: DataFrame) -> DataFrame:
        """Return the rows rejected by the filter, which cannot match any key."""
        return self._probed(rows, "left_anti")

    def _probed(self, rows: DataFrame, how: str) -> DataFrame:
        word_index, mask = _word_and_bits(self.column, self.word_count)
        might_contain = (
            F.get("_words", (word_index % WORDS_PER_PAGE).cast("int")).bitwiseAND(mask)
            == mask
        )
        return rows.join(
            F.broadcast(self.pages),
            [_page_index(word_index) == F.col("_page"), might_contain],
            how,
        )


def _word_and_bits(column: str, word_count: int) -> tuple[Column, Column]:
    """Hash a key to a word index and a mask of the three bits it sets in that word."""
    key_hash = F.xxhash64(F.col(column).cast("bigint"))
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            shifted_hash.bitwiseAND(63).cast("int"),
        )
        for shifted_hash in (F.shiftright(key_hash, shift) for shift in (0, 6, 12))
    )
    return F.shiftrightunsigned(key_hash, 18) % word_count, first_bit.bitwiseOR(
        second_bit
    ).bitwiseOR(third_bit)


def _page_index(word_index: Column) -> Column:
    return F.floor(word_index / WORDS_PER_PAGE)
