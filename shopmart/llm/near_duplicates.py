"""Group near-duplicate documents using min-max hashing (Ji et al., 2013).

Each permutation of a document's word shingles gives two signature values, its minimum and its
maximum. Documents that match on a band of the signature share an LSH bucket, and are linked only
after verification on their full shingle sets. No step enumerates all pairs in a bucket:

1. Exact duplicates are reduced to one representative document.
2. Each document is compared with the bucket heads (smallest ids) it shares the most buckets with.
   This connects a dense cluster of any size in linear time.
3. If a bucket still spans several components, the documents outside the largest are compared with
   all others, in tiles of bounded size. Each tile emits only the edges needed for connectivity.
   If there are many such documents, such as pages from one template, their shingles are counted
   first, and an exact bound prunes those with too much unique text to reach the threshold.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmart.llm.support.arrays import (
    factorize_rows,
    mix64,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    row_hashes,
)
from shopmart.llm.support.components import connected_components
from shopmart.llm.support.frames import (
    IDENTITY_COLUMNS,
    build_identity_columns,
    temp_column_name,
)
from shopmart.llm.support.texts import sliced_udf, hash_words
from shopmart.operators.joins import distinct_keys, semi_join, join_aggregate, anti_join
from shopmart.runtime.scratch import (
    releasing_shuffles,
    materialize,
    materialize_with_metrics,
)

SHINGLE_WORDS = 5
THRESHOLD = 0.8
PERMUTATIONS = 256
# Maximum probability that two documents exactly at the threshold share no bucket.
FALSE_NEGATIVE_RATE = 1e-5

# Target shingle count per side of a tile; each document adds its shingles plus a fixed overhead.
TILE_SHINGLES = 400_000
_SHINGLES_PER_DOCUMENT = 800
# Counting a text's shingles costs about as much as shuffling it to this many tiles.
_MIN_TILES_FOR_COUNT = 4
_ROUNDING_TOLERANCE = 1e-6
_INITIAL_HEAD_CANDIDATES = 3
_SHINGLE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria, and the signatures used to find candidate pairs."""

    shingle_words: int = SHINGLE_WORDS
    threshold: float = THRESHOLD
    permutations: int = PERMUTATIONS

    def __post_init__(self):
        if (
            min(self.shingle_words, self.permutations) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def band_rows(self) -> int:
        """The largest band size within FALSE_NEGATIVE_RATE. Defaults give 64 bands of 8 rows."""
        signature_size = 2 * self.permutations
        miss_rates = {
            r: (1 - self.threshold**r) ** (signature_size // r)
            for r in range(1, signature_size + 1)
        }
        valid_sizes = (
            rows for rows, rate in miss_rates.items() if rate <= FALSE_NEGATIVE_RATE
        )
        return max(valid_sizes, default=1)

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened 64-bit hashes of each text's distinct shingles, and their counts."""
        word_hashes, word_counts = hash_words(texts)
        offsets = sizes_to_offsets(word_counts + self.shingle_words)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], word_counts)] = word_hashes
        sizes = np.maximum(word_counts - self.shingle_words + 1, word_counts > 0)
        starts = concat_ranges(offsets[:-1], sizes)
        text_ids = sizes_to_run_ids(sizes)
        hashes = row_hashes(*(padded[starts + i] for i in range(self.shingle_words)))
        first_indices, _ = factorize_rows(hashes, text_ids)
        return hashes[first_indices], np.bincount(
            text_ids[first_indices], minlength=len(texts)
        )

    def shingle_sets(self, texts: pa.Array) -> pa.Array:
        shingles, sizes = self.shingles(texts)
        offsets = pa.array(sizes_to_offsets(sizes), pa.int32())
        return pa.ListArray.from_arrays(offsets, shingles.view(np.int64))

    def signatures(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return one signature column per text that has shingles: all minima, then all maxima.

        This ordering puts a permutation's two values in different bands.
        """
        hashes = shingles.astype(np.uint32)
        starts = sizes_to_offsets(sizes[sizes > 0])[:-1]
        factors, shifts = (
            mix64(np.arange(2 * self.permutations)).astype(np.uint32).reshape(2, -1)
        )
        extrema = np.empty((2, self.permutations, len(starts)), np.uint32)
        for i, (factor, shift) in enumerate(zip(factors | 1, shifts, strict=True)):
            permuted = hashes * factor
            permuted += shift
            extrema[0, i] = np.minimum.reduceat(permuted, starts)
            extrema[1, i] = np.maximum.reduceat(permuted, starts)
        return np.concatenate(extrema)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return `n_shingles` and the LSH `buckets` for each text."""
        shingles, sizes = self.shingles(texts)
        signatures = self.signatures(shingles, sizes).astype(np.uint64)
        band_size = self.band_rows
        n_bands = len(signatures) // band_size
        band_values = (
            signatures[row : n_bands * band_size : band_size]
            for row in range(band_size)
        )
        buckets = (
            row_hashes(*band_values, np.arange(n_bands)[:, None])
            .T.ravel()
            .view(np.int64)
        )
        offsets = pa.array(sizes_to_offsets((sizes > 0) * n_bands), pa.int32())
        columns = [sizes, pa.ListArray.from_arrays(offsets, buckets)]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "buckets"])

    def are_linked(self, texts: pa.Array, probes: np.ndarray) -> np.ndarray:
        """Return a probe-by-text mask of where exact Jaccard similarity meets the threshold."""
        shingles, sizes = self.shingles(texts)
        _, shingle_ids = factorize_rows(shingles)
        is_shared = np.bincount(shingle_ids) > 1
        shared_indices = np.flatnonzero(is_shared[shingle_ids])
        rows = sizes_to_run_ids(sizes)[shared_indices]
        batch_ids, columns = np.divmod(
            np.cumsum(is_shared)[shingle_ids[shared_indices]] - 1, _SHINGLE_BATCH_SIZE
        )
        intersection = np.zeros((len(probes), len(texts)), np.int64)
        for batch_id in range(batch_ids.max(initial=-1) + 1):
            batch_indices = np.flatnonzero(batch_ids == batch_id)
            incidence = np.zeros(
                (len(texts), columns[batch_indices].max() + 1), np.float32
            )
            incidence[rows[batch_indices], columns[batch_indices]] = 1
            intersection += (incidence[probes] @ incidence.T).astype(np.int64)
        # A probe's intersection with itself also includes its unshared shingles.
        intersection[np.arange(len(probes)), probes] = sizes[probes]
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        union = sizes[probes, None] + sizes - intersection
        return (intersection > 0) & (
            intersection * threshold.denominator >= union * threshold.numerator
        )

    def spanning_links(self, tile: pa.Table) -> pa.Table:
        """Link each component to the smallest component id reachable within the tile."""
        probes = np.flatnonzero(tile["is_probe"].to_numpy())
        adjacency = self.are_linked(tile["text"].combine_chunks(), probes)
        components = tile["component"].to_numpy()
        sentinel = np.iinfo(np.int64).max
        labels, previous_labels = components, None
        while not np.array_equal(labels, previous_labels):
            probe_labels = np.where(adjacency, labels, sentinel).min(
                axis=1, keepdims=True
            )
            propagated = np.where(adjacency, probe_labels, sentinel).min(
                axis=0, initial=sentinel
            )
            labels, previous_labels = np.minimum(labels, propagated), labels
        changed = labels < components
        return pa.table({"doc_id": components[changed], "component": labels[changed]})


def _find_shared_buckets(unique_sketches: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, with each bucket's smallest id as `head`."""
    weight = (F.col("n_shingles") + _SHINGLES_PER_DOCUMENT).alias("weight")
    members = unique_sketches.select(
        "doc_id", weight, F.explode("buckets").alias("bucket")
    )
    heads = members.groupBy("bucket").agg(
        F.min("doc_id").alias("head"), F.count("*").alias("size")
    )
    return join_aggregate(members, heads.where("size > 1").drop("size"), "bucket")


def _group_by_bucket_head(buckets: DataFrame) -> DataFrame:
    """Group documents under the heads they share the most buckets with. Heads are the probes."""
    shared_counts = (
        buckets.where("doc_id != head").groupBy("doc_id", "weight", "head").count()
    )
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("count"), "head")
    )
    doc_and_head = F.stack(F.lit(2), "doc_id", "weight", "head", F.lit(1).cast("long"))
    return (
        shared_counts.withColumn("place", rank)
        .where(F.col("place") <= _INITIAL_HEAD_CANDIDATES)
        .select(F.col("head").alias("group"), doc_and_head.alias("doc_id", "weight"))
        .distinct()
        .withColumns(
            {"component": F.col("doc_id"), "is_probe": F.expr("doc_id = group")}
        )
    )


def _group_by_largest_component(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Group multi-component buckets by their largest component. Members outside it are probes."""
    labelled = buckets.join(components, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    largest_component = F.min(F.struct(-F.col("count"), "component"))["component"]
    unresolved = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(largest_component.alias("group"), F.count("*").alias("components"))
        .where("components > 1")
    )
    members = join_aggregate(labelled, unresolved, "bucket").drop(
        "bucket", "head", "components"
    )
    return members.distinct().withColumn("is_probe", F.expr("component != group"))


def _compute_shingle_overlap(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the fraction of each document's shingles found in other components, omitting zeros."""
    shingle_udf = sliced_udf(similarity.shingle_sets, "array<long>")
    shingle_sets = materialize(
        texts.select(
            *build_identity_columns(), "component", shingle_udf("text").alias("set")
        )
    )
    shingles = shingle_sets.select("*", F.size("set").alias("size")).select(
        *IDENTITY_COLUMNS, "component", "size", F.explode("set").alias("shingle")
    )
    is_common = (F.min("component") < F.max("component")).alias("is_common")
    common_shingles = shingles.groupBy("shingle").agg(is_common).where("is_common")
    overlap_counts = (
        join_aggregate(shingles, common_shingles, "shingle")
        .groupBy(*IDENTITY_COLUMNS, "size")
        .count()
    )
    return overlap_counts.groupBy("doc_id").agg(
        F.max(F.col("count") / F.col("size")).alias("overlap")
    )


def _prune_candidates(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int,
) -> DataFrame:
    """In groups with many probes, prune comparisons that cannot produce a new link.

    At threshold t, two linked texts share at least a fraction t of each set, and 2t / (1 + t) of
    the smaller (Xiao et al., 2008). Members below the first bound are dropped. Those that meet the
    second replace the current probes if there are fewer of them.
    """
    is_probe = F.col("is_probe")
    overlap = F.col("overlap") + _ROUNDING_TOLERANCE
    probe_loads = (
        members.where(is_probe).groupBy("group").agg(F.sum("weight").alias("load"))
    )
    skewed_groups, metrics = materialize_with_metrics(
        probe_loads.where(F.col("load") > _MIN_TILES_FOR_COUNT * tile_shingles).select(
            "group"
        )
    )
    if not metrics["count"]:
        return members

    skewed_members = semi_join(members, skewed_groups)
    threshold = similarity.threshold
    member_texts = texts.join(
        skewed_members.select("doc_id", "component").distinct(), "doc_id"
    )
    overlaps = _compute_shingle_overlap(member_texts, similarity).where(
        overlap >= threshold
    )
    candidates = materialize(join_aggregate(skewed_members, overlaps, "doc_id"))
    meets_probe_bound = overlap >= 2 * threshold / (1 + threshold)
    has_fewer_probes = (F.count_if(meets_probe_bound) < F.count_if(is_probe)).alias(
        "are_fewer"
    )
    remaining = join_aggregate(
        candidates, candidates.groupBy("group").agg(has_fewer_probes), "group"
    ).withColumn(
        "is_probe", F.when(F.col("are_fewer"), meets_probe_bound).otherwise(is_probe)
    )
    return materialize(
        anti_join(members, skewed_groups).union(remaining.select(*members.columns))
    )


def _confirmed_links(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int,
) -> DataFrame:
    """Compare the probes of each group with all its members and return the verified links.

    Probes and non-probes are hash-partitioned into separate chunks. A tile is a pair of chunks, at
    least one of which holds probes. A group with only probes gets one empty non-probe chunk.
    """
    is_probe = F.col("is_probe")
    chunk_counts = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(is_probe, F.col("weight"))) / tile_shingles).alias(
            "probes"
        ),
        F.ceil(F.sum(F.when(~is_probe, F.col("weight"))) / tile_shingles).alias(
            "others"
        ),
    )
    n_probe_chunks = F.col("probes")
    n_other_chunks = F.coalesce("others", F.lit(1))
    doc_hash = F.xxhash64("doc_id")
    chunk = F.when(is_probe, F.pmod(doc_hash, n_probe_chunks)).otherwise(
        n_probe_chunks + F.pmod(doc_hash, n_other_chunks)
    )
    paired_chunks = F.sequence(
        F.lit(0),
        F.when(is_probe, n_probe_chunks + n_other_chunks).otherwise(n_probe_chunks) - 1,
    )
    return (
        join_aggregate(members, chunk_counts, "group")
        .join(texts, "doc_id")
        .withColumn("partner", F.explode(F.array_remove(paired_chunks, chunk)))
        .withColumns(
            {"low": F.least(chunk, "partner"), "high": F.greatest(chunk, "partner")}
        )
        .select("group", "low", "high", "component", "is_probe", "text")
        .groupBy("group", "low", "high")
        .applyInArrow(
            lambda tile: similarity.spanning_links(tile), "doc_id long, component long"
        )
    )


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (smallest reachable id) and `kept` per row.

    Texts are split on ASCII whitespace with A-Z lower-cased. A text shorter than the shingle size
    forms a single shingle. Documents are linked if the Jaccard similarity of their shingle sets is
    greater than or equal to the threshold.

    Null and blank texts have no shingles and no links. Rows that share an id are one document with
    the links of all their texts. A row with a null id has no links, a null component, and is kept.
    Other columns are ignored, and empty input returns no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketch_udf = sliced_udf(
        similarity.sketch, "struct<n_shingles: long, buckets: array<long>>"
    )
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    with releasing_shuffles(docs.sparkSession):
        sketched = docs.select("doc_id", digest, sketch_udf("text").alias("sketch"))
        sketches = materialize(sketched.select("doc_id", "digest", "sketch.*"))
        valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
        canonical_ids = valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("component")
        )
        labelled = join_aggregate(valid_sketches, canonical_ids, "digest")
        exact_duplicates = labelled.where("doc_id > component").select(
            "doc_id", "component"
        )

        buckets = materialize(
            _find_shared_buckets(labelled.where("doc_id <= component"))
        )
        texts = materialize(
            semi_join(docs, distinct_keys(buckets.select("doc_id"))).distinct()
        )
        head_groups = materialize(_group_by_bucket_head(buckets))
        initial_components = connected_components(
            _confirmed_links(head_groups, texts, similarity, tile_shingles)
        )
        unresolved = materialize(
            _group_by_largest_component(buckets, initial_components)
        )
        candidates = _prune_candidates(unresolved, texts, similarity, tile_shingles)
        remaining_links = _confirmed_links(candidates, texts, similarity, tile_shingles)
        components = connected_components(
            initial_components.union(remaining_links).union(exact_duplicates)
        )

    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.col("component").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `group_near_duplicates` marks as kept, with all their columns."""
    join_key = temp_column_name()
    duplicate_ids = (
        group_near_duplicates(docs, similarity)
        .where("NOT kept")
        .select("doc_id")
        .toDF(join_key)
    )
    return docs.join(
        distinct_keys(duplicate_ids), F.col("doc_id") == F.col(join_key), "left_anti"
    )
