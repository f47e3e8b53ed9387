"""Clustered copies of a table that use data skipping in place of an index."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_clustered(
    rows: DataFrame, path: str, cluster_by: Sequence[str], folder_levels: int = 0
) -> DataFrame:
    """Write rows to a new folder, sorted by `cluster_by`, and return a DataFrame over the files.

    Each file holds one range, so filters on a leading column skip files using Parquet statistics.
    End `cluster_by` with a unique column so that a hot key spreads over several files and tasks.
    The first `folder_levels` columns become partition columns, which suits low-cardinality ones.
    """
    clustered = rows.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    clustered.write.partitionBy(*cluster_by[:folder_levels]).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
