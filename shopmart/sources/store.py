"""A directory of partitioned Parquet tables with atomic commits.

Each table is range-partitioned on one column; fact tables are partitioned by month. A write puts
the affected partitions in a new directory and leaves all others untouched:

    <root>/<table>/<write>/from_key=<start of the range>/part-*.parquet
    <root>/_published/<n>.json

Overwriting in place would delete data before writing its replacement. Instead, changes become
visible only when a small state file listing the current directories is renamed into place. A store
supports one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.conditions import any_of, in_range
from shopmart.operators.joins import (
    semi_join,
    anti_join,
    lookup_by_keys,
    union_all,
    filter_by_key_ranges,
)
from shopmart.operators.sieve import BloomFilter
from shopmart.runtime import filesystem
from shopmart.runtime.filesystem import OwnedFolder
from shopmart.runtime.scratch import packed, new_scratch_path, materialize
from shopmart.runtime.session import run_concurrently
from shopmart.schema.table import RangePartitioning, Table, to_ddl
from shopmart.sources.partitions import (
    FOLDER_PREFIX,
    RowFinalizer,
    Partition,
    is_small_row_count,
    are_fragmented,
    compute_initial_range_starts,
    find_oversized_partitions,
    range_start,
    compute_range_starts,
    target_rows_per_partition,
    write_partitioned,
)

# Paths written by this process and not yet removed, by parent directory. Cleanup is limited to these.
_owned_writes: dict[str, dict[OwnedFolder, set[int]]] = defaultdict(dict)
_owned_state_files: dict[str, list[filesystem.AtomicFile]] = defaultdict(list)


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: column types, partitions, id high-water marks and view namespace."""

    types: dict[str, str]
    arrangement: RangePartitioning
    partitions: list[Partition] = field(default_factory=list)
    highest_ids: dict[str, int] = field(default_factory=dict)
    namespace: str | None = None

    @classmethod
    def parsed(cls, entry: dict) -> StoredTable:
        partitioning = RangePartitioning(**entry.pop("arrangement"))
        partitions = [Partition(**partition) for partition in entry.pop("partitions")]
        return cls(arrangement=partitioning, partitions=partitions, **entry)

    @property
    def starts(self) -> list[int]:
        return [partition.start for partition in self.partitions]


class _TableReader:
    """Read operations shared by stores and transactions."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, StoredTable]):
        self.spark = spark
        self.root = root
        self.tables = tables

    def __contains__(self, table: Table) -> bool:
        return table.name in self.tables

    def read(self, table: Table) -> DataFrame:
        """Return the table's current snapshot, or an empty DataFrame if it does not exist yet.

        The DataFrame stays readable after the next change to the table, but not after a second.
        """
        return self._scan(table, self._stored(table).partitions)

    def around(
        self, table: Table, keys: DataFrame, bloom_filter: BloomFilter | None = None
    ) -> DataFrame:
        """Return a superset of the rows matching single-column `keys`, using data skipping.

        Pass a `bloom_filter` containing at least these keys to avoid building a new one.
        """
        return self._around(table, keys, self.sieve_for(table, keys, bloom_filter))

    def sieve_for(
        self, table: Table, keys: DataFrame, prebuilt: BloomFilter | None = None
    ) -> BloomFilter | None:
        """Return `prebuilt` or a new Bloom filter of `keys`, if the table is large enough to benefit."""
        row_count = self.row_count(table)
        if is_small_row_count(row_count):
            return None
        if prebuilt:
            return prebuilt
        key_count = keys.count()
        return BloomFilter.of(keys, key_count) if key_count < row_count else None

    def between(self, table: Table, low: int | None, high: int | None) -> DataFrame:
        """Return rows whose partition column is within the bounds, pruning other partitions."""
        metadata = self._stored(table)
        first = 0 if low is None else max(bisect_right(metadata.starts, low) - 1, 0)
        stop = None if high is None else bisect_right(metadata.starts, high)
        rows = self._scan(table, metadata.partitions[first:stop])
        return rows.where(in_range(F.col(metadata.arrangement.column), low, high))

    def columns_of(self, table: Table) -> list[str]:
        return list(self._stored(table).types)

    def is_empty(self, table: Table) -> bool:
        return not self._stored(table).partitions

    def row_count(self, table: Table) -> int:
        return sum(partition.rows for partition in self._stored(table).partitions)

    def highest_id(self, table: Table, column: str | None = None) -> int | None:
        """Return the high-water mark of a unique id column, including deleted rows."""
        return self._stored(table).highest_ids.get(column or table.id)

    def _stored(self, table: Table) -> StoredTable:
        return self.tables.get(table.name) or StoredTable(
            table.types, table.arrangement
        )

    def _scan(self, table: Table, partitions: Iterable[Partition]) -> DataFrame:
        types = self._stored(table).types
        table_dir = f"{self.root}/{table.name}"
        paths = [
            f"{table_dir}/{path}"
            for partition in partitions
            for path in partition.paths
        ]
        if not paths:
            return self.spark.sql(_build_empty_query(types))
        return self.spark.read.schema(to_ddl(types)).parquet(*paths)

    def _scan_in_small_tasks(
        self, table: Table, partitions: list[Partition]
    ) -> DataFrame:
        """Scan roughly one partition per task to limit the memory each task needs for sorting."""
        cores = self.spark.sparkContext.defaultParallelism
        groups = (
            partitions[offset : offset + cores]
            for offset in range(0, len(partitions), cores)
        )
        return union_all(self._scan(table, group) for group in groups)

    def _around(
        self, table: Table, keys: DataFrame, bloom_filter: BloomFilter | None
    ) -> DataFrame:
        if keys.columns == [self._stored(table).arrangement.column] or self.is_empty(
            table
        ):
            rows = self._scan(table, self._partitions_of(table, keys))
        else:
            rows = filter_by_key_ranges(self.read(table), keys)
        return bloom_filter.candidates(rows) if bloom_filter else rows

    def _partitions_of(self, table: Table, rows: DataFrame) -> list[Partition]:
        """Return the partitions that `rows` map to."""
        metadata = self._stored(table)
        if len(metadata.partitions) < 2:
            return metadata.partitions
        starts = rows.select(
            range_start(metadata.arrangement, metadata.starts)
        ).distinct()
        matched_starts = {start for (start,) in starts.collect()}
        return [
            partition
            for partition in metadata.partitions
            if partition.start in matched_starts
        ]


class Store(_TableReader):
    """A snapshot of the tables under `root` at open time, plus this instance's own commits.

    Without a root, creates a temporary store that lasts until the application ends.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        root = str(root).rstrip("/") if root else new_scratch_path(spark, "store")
        super().__init__(spark, root, {})
        self.version = self._latest_version()
        if self.version:
            state = json.loads(
                filesystem.read_text(spark, self._state_file(self.version))
            )
            self.tables = {
                name: StoredTable.parsed(entry) for name, entry in state.items()
            }

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes atomically on exit; commit nothing if it raises.

        Raises FileExistsError if another writer has changed the store since it was opened.
        """
        previous = self.tables
        txn = Transaction(self.spark, self.root, dict(self.tables))
        yield txn
        if txn.tables == previous:
            return
        self._publish(txn.tables)
        for name, metadata in self.tables.items():
            if metadata != previous.get(name):
                self._renew_view(name)
                self._retire(
                    name,
                    [*metadata.partitions, *previous.get(name, metadata).partitions],
                )

    def _state_file(self, version: int) -> str:
        return f"{self.root}/_published/{version}.json"

    def _latest_version(self) -> int:
        names = filesystem.list_names(self.spark, f"{self.root}/_published")
        return max(
            (int(name[:-5]) for name in names if name.endswith(".json")), default=0
        )

    def _publish(self, tables: dict[str, StoredTable]) -> None:
        if self._latest_version() != self.version:
            raise FileExistsError(f"another writer has changed {self.root}")
        state_json = json.dumps(
            {name: asdict(metadata) for name, metadata in tables.items()}
        )
        state_files = _owned_state_files[self.root]
        state_files.append(
            filesystem.AtomicFile(
                self.spark, self._state_file(self.version + 1), state_json
            )
        )
        self.version, self.tables = self.version + 1, tables
        while len(state_files) > 2:
            state_files.pop(0).remove()

    def _renew_view(self, name: str) -> None:
        metadata = self.tables[name]
        if metadata.namespace:
            paths = ",".join(
                path for partition in metadata.partitions for path in partition.paths
            )
            query = f"SELECT * FROM parquet.`{self.root}/{name}/{{{paths}}}`"
            location = f"{self.root}/_namespace"
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS `{metadata.namespace}` LOCATION {location!r}"
            )
            view_ddl = f"CREATE OR REPLACE VIEW `{metadata.namespace}`.`{name}`"
            self.spark.sql(
                f"{view_ddl} AS {query if paths else _build_empty_query(metadata.types)}"
            )

    def _retire(self, name: str, retained: Iterable[Partition]) -> None:
        """Delete table data written by this process that no `retained` partition references."""
        referenced = {
            (write, partition.start)
            for partition in retained
            for write in partition.writes
        }
        owned = _owned_writes[f"{self.root}/{name}"]
        for write_dir, starts in list(owned.items()):
            obsolete = {
                start for start in starts if (write_dir.name, start) not in referenced
            }
            starts -= obsolete
            if starts:
                write_dir.remove_children(
                    f"{FOLDER_PREFIX}{start}" for start in obsolete
                )
            else:
                write_dir.remove()
                del owned[write_dir]


class Transaction(_TableReader):
    """Uncommitted changes. Reads its own writes and may write different tables concurrently."""

    def create(self, *tables: Table) -> None:
        """Create the tables if they do not exist, and add any missing optional columns."""
        for table in tables:
            metadata = self._stored(table)
            for column in table.fields:
                stored_type = metadata.types.get(
                    column.name, None if column.required else column.type
                )
                if stored_type != column.type:
                    raise TypeError(
                        f"{table.name} is not stored with {column.name} {column.type}"
                    )
            self._update(table, types={**metadata.types, **table.types})

    def expose(self, namespace: str, *tables: Table) -> None:
        """Maintain a view `<namespace>.<table>` of each table's current rows in Spark's catalog."""
        for table in tables:
            self._update(table, namespace=namespace)

    def append(
        self,
        table: Table,
        rows: DataFrame,
        row_count: int | None = None,
        complete: RowFinalizer | None = None,
    ) -> int:
        """Append rows and return the number written.

        Given a `row_count`, even an estimate, a large load scans one column to compute partition
        boundaries. Without one, it is written twice. `complete` adds the remaining columns after
        the rows have been shuffled to their partitions.
        """
        return self._put(table, rows, (), row_count, complete=complete)

    def append_all(self, rows: Mapping[Table, DataFrame]) -> dict[Table, int]:
        """Append to several tables concurrently and return the number of rows written to each."""
        steps = [
            partial(self.append, table, new_rows) for table, new_rows in rows.items()
        ]
        return dict(zip(rows, run_concurrently(self.spark, steps), strict=True))

    def replace(
        self, table: Table, rows: DataFrame, row_count: int | None = None
    ) -> int:
        """Overwrite the table and return the number of rows written. See `append` for `row_count`."""
        return self._put(table, rows, self._stored(table).partitions, row_count)

    def copy(self, table: Table, rows: DataFrame) -> int:
        """Overwrite the table with rows read directly from files, which are cheap to count.

        A large input is shuffled only if the table's partition ranges are scattered across its files.
        """
        count = rows.count()
        existing = self._stored(table).partitions
        return self._put(
            table, rows, existing, count, from_files=not is_small_row_count(count)
        )

    def merge(
        self,
        table: Table,
        keys: DataFrame,
        rows: DataFrame | None = None,
        row_count: int | None = None,
        bloom_filter: BloomFilter | None = None,
    ) -> None:
        """Delete the rows matching `keys`, a single column of distinct values, and insert `rows`.

        In a large table, nearly all other rows in the affected partitions are copied without a
        shuffle. See `append` for `row_count` and `around` for `bloom_filter`.
        """
        self.create(table)
        metadata = self._stored(table)
        matches = keys
        bloom_filter = self.sieve_for(table, keys, bloom_filter)
        if (
            keys.columns != [metadata.arrangement.column]
            and len(metadata.partitions) > 1
        ):
            matches = semi_join(self._around(table, keys, bloom_filter), keys)
        affected = self._partitions_of(table, matches)
        existing = self._scan(table, affected)
        passthrough = None
        if (
            bloom_filter
            and affected
            and not are_fragmented(affected, len(existing.inputFiles()))
        ):
            existing = bloom_filter.candidates(existing)
            passthrough = bloom_filter.ruled_out(
                self._scan_in_small_tasks(table, affected)
            )
        merged = anti_join(existing, keys)
        if rows is not None:
            merged = merged.unionByName(rows, allowMissingColumns=True)
        extra_starts = self._starts_beyond(table, rows, row_count) if row_count else []
        self._put(table, merged, affected, staying=passthrough, further=extra_starts)

    def rewrite(
        self,
        table: Table,
        condition: Column,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply a row-wise `transform`, which must change only rows where `condition` is true."""
        affected = self._partitions_of(table, self.read(table).where(condition))
        self._put(table, transform(self._scan(table, affected)), affected)

    def differing(
        self, table: Table, rows: DataFrame, on: str, columns: list[str]
    ) -> DataFrame:
        """Return at least those `rows` that are new or differ from the stored rows in `columns`.

        If `columns` is a small subset of a large table's columns, only that subset is compared,
        so the other columns of unchanged rows are never shuffled.
        """
        compare_columns = [on, *columns]
        if is_small_row_count(self.row_count(table)) or 2 * len(compare_columns) > len(
            table.columns
        ):
            return rows
        existing = self.around(table, rows.select(on))
        existing = existing.select(
            *(F.col(name).alias(f"_held_{name}") for name in compare_columns)
        )
        joined = rows.select(*compare_columns).join(
            existing, F.col(on) == F.col(f"_held_{on}"), "left"
        )
        is_changed = any_of(
            ~F.col(name).eqNullSafe(F.col(f"_held_{name}")) for name in compare_columns
        )
        changed_keys = materialize(joined.where(is_changed).select(on), packed)
        return materialize(
            lookup_by_keys(rows, changed_keys).union(rows.where(F.col(on).isNull())),
            packed,
        )

    def reserve_ids(self, table: Table, ids: dict[str, int | None]) -> None:
        """Advance the high-water marks so that ids up to these values are never reassigned."""
        highest_ids = dict(self._stored(table).highest_ids)
        for name, value in ids.items():
            if value is not None:
                highest_ids[name] = max(value, highest_ids.get(name, value))
        self._update(table, highest_ids=highest_ids)

    def clear(self, table: Table) -> None:
        """Truncate a table, preserving its schema and id high-water marks."""
        self._update(table, partitions=[])

    def drop(self, table: Table) -> None:
        """Remove a table from the store's metadata."""
        self.tables.pop(table.name, None)

    def _update(self, table: Table, **changes) -> None:
        self.tables[table.name] = replace(self._stored(table), **changes)

    def _put(
        self,
        table: Table,
        rows: DataFrame,
        to_replace: Collection[Partition],
        row_count: int | None = None,
        staying: DataFrame | None = None,
        from_files: bool = False,
        complete: RowFinalizer | None = None,
        further: Collection[int] = (),
    ) -> int:
        """Replace the given partitions with `rows`, then repartition any that are oversized."""
        self.create(table)
        input_columns = (complete(rows) if complete else rows).columns
        missing = [name for name in table.columns if name not in input_columns]
        if missing:
            raise TypeError(f"rows for {table.name} lack {', '.join(missing)}")
        metadata, starts = self._stored(table), None
        if row_count and len(to_replace) == len(metadata.partitions):
            self.clear(table)
            starts = compute_initial_range_starts(rows, metadata.arrangement, row_count)
            to_replace = ()
        elif row_count:
            further = self._starts_beyond(table, rows, row_count)
        count = self._write(
            table, rows, to_replace, starts, staying, further, from_files, complete
        )

        metadata = self._stored(table)
        if oversized := find_oversized_partitions(metadata.partitions):
            existing = self._scan(table, oversized)
            total = sum(partition.rows for partition in oversized)
            starts = compute_range_starts(
                existing,
                metadata.arrangement,
                total,
                target_rows_per_partition(metadata.partitions),
            )
            self._write(table, existing, oversized, starts)
        return count

    def _starts_beyond(
        self, table: Table, rows: DataFrame, row_count: int
    ) -> list[int]:
        """Return new range starts for a large append, above all stored keys so no existing row moves."""
        metadata = self._stored(table)
        starts = compute_initial_range_starts(rows, metadata.arrangement, row_count)
        if not starts:
            return []
        last_partition = self._scan(table, metadata.partitions[-1:])
        (max_key,) = last_partition.agg(F.max(metadata.arrangement.column)).first()
        return [start for start in starts if max_key is None or start > max_key]

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        to_replace: Collection[Partition],
        new_starts: list[int] | None = None,
        staying: DataFrame | None = None,
        extra_starts: Collection[int] = (),
        from_files: bool = False,
        complete: RowFinalizer | None = None,
    ) -> int:
        metadata = self._stored(table)
        table_dir = f"{self.root}/{table.name}"
        id_columns = [
            name for name in table.unique_columns if table[name].type == "bigint"
        ]
        write_dir = OwnedFolder(self.spark, table_dir, "write")
        starts = [*metadata.starts, *(new_starts or []), *extra_starts]
        written_starts = _owned_writes[table_dir][write_dir] = set()
        counts, highest_ids = write_partitioned(
            rows,
            write_dir.path,
            metadata.types,
            metadata.arrangement,
            starts,
            id_columns,
            staying,
            from_files,
            complete,
        )
        written_starts.update(counts)

        partitions = {partition.start: partition for partition in metadata.partitions}
        partitions |= {old.start: replace(old, writes=[], rows=0) for old in to_replace}
        for start, count in counts.items():
            updated = partitions.get(start, Partition(start, [])).adding(
                write_dir.name, count
            )
            partitions[start] = (
                updated if new_starts is None else replace(updated, rows_when_cut=count)
            )
        non_empty = [
            partitions[start] for start in sorted(partitions) if partitions[start].rows
        ]
        self._update(table, partitions=non_empty)
        self.reserve_ids(table, highest_ids)
        return sum(counts.values())


def _build_empty_query(types: Mapping[str, str]) -> str:
    null_columns = ", ".join(
        f"CAST(NULL AS {type_}) AS `{name}`" for name, type_ in types.items()
    )
    return f"SELECT {null_columns} WHERE false"
