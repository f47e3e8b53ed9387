"""Bitmap indexes for numbering and filtering rows by integer id without shuffling the rows.

A sort or join would shuffle every column of every row. Here only the ids are shuffled, as bits: 64
ids per word and 64 words per page. Empty words and pages are omitted, so large gaps take no space.
Each row looks up its bit in the broadcast pages; its row number is the running count of set bits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shopmart.operators.sequences import SlicedWindow, running_sum
from shopmart.runtime.scratch import materialize, materialize_with_metrics

# Enough for about 700 million dense ids.
MOST_BYTES = 128 * 2**20
# A job may use several sets at once, so each has a lower size limit.
MOST_BYTES_PER_SET = 32 * 2**20
BYTES_PER_WORD, BYTES_PER_PAGE = 10, 120
# Above this, building the bitmap would shuffle about as much data as sorting the rows.
MAX_BYTES_PER_ID = 4


@dataclass(frozen=True)
class IdBitmap:
    """A size-limited bitmap of a column's values, stored as one page of words per row."""

    column: str
    pages: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> IdBitmap | None:
        """Build a bitmap of `column`, or return None if the caller must fall back to sorting.

        Returns None if ids are null, duplicated, non-integer, too sparse or too numerous, or if
        broadcast joins are disabled. Scans `rows` twice, so materialize expensive inputs first.
        """
        row_count = _count_if_broadcastable(rows, column, MOST_BYTES)
        if not row_count:
            return None
        pages, metrics = materialize_with_metrics(
            _build_pages(rows, column), ids=F.sum("_ids")
        )
        if metrics["ids"] != row_count:
            return None
        window = SlicedWindow.of(pages, ["_page"], row_count=metrics["count"])
        return cls(
            column,
            materialize(window.scan(_ids_so_far=running_sum(F.col("_ids"))).rows),
        )

    def numbered(self, rows: DataFrame, name: str, after: int = 0) -> DataFrame:
        """Number the indexed rows consecutively in id order, starting at `after + 1`."""
        id_ = F.col(self.column).cast("bigint")
        word_index = _group_index(id_)
        word_offset = _bit_rank(F.col("_used_words"), word_index) - 1
        rank_in_page = F.get("_ids_before_word", word_offset) + _bit_rank(
            F.get("_words", word_offset), id_
        )
        row_number = F.col("_ids_so_far") - F.col("_ids") + rank_in_page + after
        joined = rows.join(
            F.broadcast(self.pages), _group_index(word_index) == F.col("_page"), "left"
        )
        return joined.select(*rows.drop(name).columns, row_number.alias(name))


@dataclass(frozen=True)
class IdSet:
    """An exact set of `size` distinct ids. Unlike a Bloom filter, it needs no follow-up join."""

    column: str
    pages: DataFrame
    size: int

    @classmethod
    def of(cls, keys: DataFrame) -> IdSet | None:
        """Build a set from `keys`, which may contain duplicates or nulls. Scans `keys` twice.

        Returns None if keys are non-integer, too sparse or too numerous, or broadcasts are disabled.
        """
        (column,) = keys.columns
        if not _count_if_broadcastable(keys, column, MOST_BYTES_PER_SET):
            return None
        pages, metrics = materialize_with_metrics(
            _build_pages(keys, column), ids=F.sum("_ids")
        )
        return cls(
            column, pages.select("_page", "_used_words", "_words"), metrics["ids"] or 0
        )

    def members(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose id is in the set."""
        return self._probed(rows, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose id is null or not in the set."""
        return self._probed(rows, "left_anti")

    def _probed(self, rows: DataFrame, how: str) -> DataFrame:
        id_ = F.col(self.column).cast("bigint")
        word_index = _group_index(id_)
        used_words = F.col("_used_words")
        bits = F.get("_words", _bit_rank(used_words, word_index) - 1)
        join_conditions = [
            _group_index(word_index) == F.col("_page"),
            _is_set(used_words, word_index),
            _is_set(bits, id_),
        ]
        return rows.join(F.broadcast(self.pages), join_conditions, how)


def _count_if_broadcastable(rows: DataFrame, column: str, max_bytes: int) -> int | None:
    """Return the row count if the id bitmap can be broadcast and is worth building, else None."""
    threshold = rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    if threshold.startswith("-") or not isinstance(
        rows.schema[column].dataType, IntegralType
    ):
        return None
    id_ = F.col(column).cast("bigint")
    group_indices = (_group_index(id_), _group_index(_group_index(id_)))
    row_count, word_count, page_count = rows.agg(
        F.count("*"), *map(F.approx_count_distinct, group_indices)
    ).first()
    estimated_bytes = word_count * BYTES_PER_WORD + page_count * BYTES_PER_PAGE
    return (
        row_count
        if estimated_bytes <= min(max_bytes, row_count * MAX_BYTES_PER_ID)
        else None
    )


def _build_pages(rows: DataFrame, column: str) -> DataFrame:
    """Build each page's used-word mask, words, per-word rank offsets and distinct id count."""
    id_ = F.col(column).cast("bigint")
    word_index = F.col("word")
    id_count = F.bit_count("bits")
    running_window = (
        Window.partitionBy("_page")
        .orderBy(word_index)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sorted_words = F.sort_array(F.collect_list(F.struct(word_index, "bits", "before")))
    return (
        rows.where(id_.isNotNull())
        .groupBy(_group_index(id_).alias("word"))
        .agg(F.bit_or(_bit_mask(id_)).alias("bits"))
        .withColumn("_page", _group_index(word_index))
        .withColumn(
            "before", (F.sum(id_count).over(running_window) - id_count).cast("smallint")
        )
        .groupBy("_page")
        .agg(
            F.bit_or(_bit_mask(word_index)).alias("_used_words"),
            sorted_words["bits"].alias("_words"),
            sorted_words["before"].alias("_ids_before_word"),
            F.sum(id_count).alias("_ids"),
        )
    )


def _group_index(place: Column) -> Column:
    """Map an id to its word index, or a word index to its page index."""
    return F.shiftright(place, 6)


def _bit_mask(place: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), place.bitwiseAND(63).cast("int")
    )


def _is_set(bits: Column, place: Column) -> Column:
    return bits.bitwiseAND(_bit_mask(place)) != 0


def _bit_rank(bits: Column, place: Column) -> Column:
    """Count the set bits in `bits` up to and including position `place` modulo 64."""
    return F.bit_count(
        F.call_function("shiftleft", bits, 63 - place.bitwiseAND(63).cast("int"))
    )
