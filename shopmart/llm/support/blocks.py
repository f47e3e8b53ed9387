"""Distributed lookups in corpus-wide tables too large to broadcast, such as all n-gram counts.

The corpus is split into blocks of a few megabytes, one row each. A block sends one request per
distinct key. Spark hash-partitions the requests into shards, each shard computes its responses from
all the requests it received, and Spark shuffles those back. A hot key therefore costs one request
per block instead of one per occurrence, and the number of shards scales with the corpus.

Requests are shuffled as packed arrays, which are much smaller than one row per token. They can be
sent in several waves to limit executor disk usage. Every step is materialized to shared storage, so
losing an executor only requires recomputing its part of the current step.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopmart.llm.support.arrays import factorize_rows
from shopmart.llm.support.texts import TextBuffer, iter_slices
from shopmart.operators.joins import union_all
from shopmart.operators.sequences import (
    array_literal,
    compute_quantile_bounds,
    slice_number,
)
from shopmart.runtime.filesystem import OwnedFolder
from shopmart.runtime.scratch import (
    releasing_shuffles,
    new_scratch_path,
    write_with_metrics,
)

BLOCK_BYTES = 4 * 2**20
REQUESTS_PER_SHARD = 1_500_000

_PARTITION_BITS = 40
_BLOCKS_PER_TASK = 3
_RESPONSE_COLUMNS = "block long, shard int, answers binary, tally long"
_LARGE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 * 2**20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}

Block = dict[str, Any]
# Maps the routing hashes of all of a block's requests to their responses.
ByRoute = Callable[[np.ndarray], np.ndarray]


def pack(values: np.ndarray) -> bytes:
    """Compress a flat array, splitting it into byte planes so that small values compress well."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(b"".join(plane.tobytes() for plane in planes), 1)


def unpack(packed: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return (
        np.column_stack(np.split(planes, np.dtype(dtype).itemsize))
        .view(dtype)
        .reshape(-1)
    )


@dataclass(frozen=True)
class Lookup:
    """The request schema and callbacks that define a distributed lookup.

    Requests that must be co-located share a routing hash, and
    `assign_hash_partitions(hash, waves)` determines their wave.
    `ask(block, wave)` returns the hash followed by the `fields` of each request in that wave.
    `answer(blocks, *fields)` returns a bigint for each request in a shard, plus a counter that is
    summed across all shards.
    """

    fields: Mapping[str, np.dtype]
    ask: Callable[[Block, int], tuple[np.ndarray, ...]]
    answer: Callable[..., tuple[np.ndarray, int]]
    waves: int = 1


def build_count_lookup(
    get_occurrences: Callable[[Block], tuple[np.ndarray, np.ndarray]], waves: int
) -> Lookup:
    """Build a lookup that sums weights per hashed key and counts odd keys with a positive sum.

    Sums cover the whole corpus. Each block requests its distinct keys in order of first occurrence.
    """

    def build_requests(block: Block, wave: int) -> tuple[np.ndarray, ...]:
        keys, weights = get_occurrences(block)
        wave_indices = np.flatnonzero(assign_hash_partitions(keys, waves) == wave)
        first_indices, codes = factorize_rows(keys[wave_indices])
        distinct_keys = keys[wave_indices[first_indices]]
        return distinct_keys, distinct_keys, np.bincount(codes, weights[wave_indices])

    def handle_requests(
        _, keys: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, int]:
        first_indices, codes = factorize_rows(keys)
        sums = np.bincount(codes, weights).astype(np.int64)
        return sums[codes], int((keys[first_indices[sums > 0]] & 1).sum())

    return Lookup(
        {"key": np.dtype(np.uint64), "weight": np.dtype(np.uint32)},
        build_requests,
        handle_requests,
        waves,
    )


def assign_hash_partitions(hashes: np.ndarray, count: int) -> np.ndarray:
    """Assign each routing hash to one of `count` equal-width hash ranges."""
    return ((hashes & 0xFFFFFFFF) * np.uint64(count) >> 32).astype(
        np.min_scalar_type(count)
    )


def _route_to_shards(
    hashes: np.ndarray, shard_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort a block's requests by shard, and the sorted shard ids."""
    shards = assign_hash_partitions(hashes, shard_count)
    order = np.argsort(shards, kind="stable")
    return order, shards[order].astype(np.int32)


def _to_binary_rows(
    values: np.ndarray, dtype: np.dtype, offsets: np.ndarray
) -> pa.Array:
    flat = np.ascontiguousarray(values, dtype.base).reshape(-1).view(np.uint8)
    return TextBuffer(flat, offsets * dtype.itemsize).to_arrow()


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for row in range(len(batch)):
            yield from batch.slice(row, 1).to_pylist()


def _make_request_builder(lookup: Lookup, wave: int, shard_count: int) -> Callable:
    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            hashes, *values = lookup.ask(block, wave)
            order, shards = _route_to_shards(hashes, shard_count)
            offsets = np.flatnonzero(np.diff(shards, prepend=-1, append=-2))
            fields = {
                name: _to_binary_rows(column.take(order, axis=0), dtype, offsets)
                for (name, dtype), column in zip(
                    lookup.fields.items(), values, strict=True
                )
            }
            block_ids = np.full(len(offsets) - 1, block["block"])
            yield pa.record_batch(
                {"block": block_ids, "shard": shards[offsets[:-1]], **fields}
            )

    return build_requests


def _make_request_handler(lookup: Lookup) -> Callable:
    def handle_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (request_batches := list(batches)):
            return
        requests = pa.concat_batches(request_batches)
        request_batches.clear()
        columns = [
            (TextBuffer.of(requests[name]), dtype)
            for name, dtype in lookup.fields.items()
        ]
        offsets = columns[0][0].offsets // columns[0][1].itemsize
        responses, shard_total = lookup.answer(
            np.repeat(requests["block"].to_numpy(), np.diff(offsets)),
            *(np.frombuffer(column.data, dtype) for column, dtype in columns),
        )
        yield pa.record_batch(
            {
                "block": requests["block"],
                "shard": requests["shard"],
                "answers": _to_binary_rows(responses, np.dtype(np.int64), offsets),
                "tally": np.pad([shard_total], (0, len(requests) - 1)),
            }
        )

    return handle_requests


@dataclass(frozen=True)
class StagedTable:
    """A table of large rows staged in shared storage, with its `count` and other metrics."""

    rows: DataFrame
    totals: dict
    folder: OwnedFolder

    @classmethod
    def of(cls, df: DataFrame, **metrics: Column) -> StagedTable:
        spark = df.sparkSession
        folder = OwnedFolder(spark, new_scratch_path(spark, "blocks"), "table")
        with releasing_shuffles(spark):
            totals = write_with_metrics(
                df,
                folder.path,
                lambda writer: writer.mode("append").options(**_LARGE_ROW_OPTIONS),
                **metrics,
            )
        staged_df = spark.read.schema(df.schema).parquet(folder.path)
        return cls(
            staged_df, {name: total or 0 for name, total in totals.items()}, folder
        )


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def split_into_blocks(
    docs: DataFrame,
    build_block: Callable[[pa.RecordBatch], Block],
    ddl: str,
    block_bytes: int,
) -> DataFrame:
    """Group consecutive whole documents into blocks of about `block_bytes` of `text`.

    Each block is one row with the columns in `ddl`, plus a `block` id that increases in partition
    and row order. Ids are spaced so that each block has a range with one value for each byte.
    """
    ddl = f"block long, {ddl}"
    schema = arrow_schema(ddl)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_id = TaskContext.get().partitionId() << _PARTITION_BITS
        for batch in batches:
            for row_slice in iter_slices(batch["text"], block_bytes):
                block = {"block": block_id, **build_block(batch[row_slice])}
                yield pa.RecordBatch.from_pylist([block], schema)
                block_id += batch["text"][row_slice].nbytes

    return docs.mapInArrow(split_batches, ddl)


@dataclass(frozen=True)
class LookupResponses:
    """The staged shard responses to the lookup requests of a set of blocks."""

    blocks: StagedTable
    waves: list[StagedTable]
    shard_count: int

    @classmethod
    def to(
        cls, lookup: Lookup, blocks: StagedTable, shard_size: int
    ) -> LookupResponses:
        """Run a lookup, deriving the shard count from the blocks' total requests (`questions`)."""
        shards_per_wave = max(
            math.ceil(blocks.totals["questions"] / shard_size / lookup.waves), 1
        )
        fields = ", ".join(f"{name} binary" for name in lookup.fields)

        def run_wave(wave: int) -> StagedTable:
            build_requests = _make_request_builder(
                lookup, wave, shards_per_wave * lookup.waves
            )
            requests = blocks.rows.mapInArrow(
                build_requests, f"block long, shard int, {fields}"
            )
            shards = requests.repartitionById(
                shards_per_wave, F.col("shard") % shards_per_wave
            )
            responses = shards.mapInArrow(
                _make_request_handler(lookup), _RESPONSE_COLUMNS
            )
            return StagedTable.of(responses, tally=F.sum("tally"))

        waves = [run_wave(wave) for wave in range(lookup.waves)]
        return cls(blocks, waves, shards_per_wave * lookup.waves)

    @property
    def tally(self) -> int:
        return sum(wave.totals["tally"] for wave in self.waves)

    def deliver(
        self, func: Callable[[Block, ByRoute], pa.Table], ddl: str
    ) -> DataFrame:
        """Cogroup each block with all its responses and return the rows produced by `func`."""
        shard_count = self.shard_count

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            packed = TextBuffer.of(
                responses.sort_by("shard")["answers"].combine_chunks()
            )

            def get_responses(hashes: np.ndarray) -> np.ndarray:
                values = np.empty(len(hashes), np.int64)
                values[_route_to_shards(hashes, shard_count)[0]] = packed.data.view(
                    np.int64
                )
                return values

            return func(*block.to_pylist(), get_responses)

        # Partition by range: with so few, large rows, hash partitioning would skew the tasks.
        num_tasks = math.ceil(self.blocks.totals["count"] / _BLOCKS_PER_TASK)
        bounds = compute_quantile_bounds(self.blocks.rows, "block", num_tasks)
        task_id = slice_number(
            F.col("block") - 1, array_literal(bounds, "bigint"), len(bounds)
        )
        grouped_blocks, grouped_responses = (
            df.withColumn("task", task_id)
            .repartitionById(len(bounds) + 1, "task")
            .groupBy("task", "block")
            for df in (self.blocks.rows, union_all(wave.rows for wave in self.waves))
        )
        return grouped_blocks.cogroup(grouped_responses).applyInArrow(
            process_block, ddl
        )

    def remove(self) -> None:
        for wave in self.waves:
            wave.folder.remove()
