"""Cluster near-duplicate documents with min-max hash LSH, verifying each edge on the full sets.

Each permutation of the shingle hashes gives a document two signature values, its minimum and its
maximum. Each matches between two documents with probability equal to their Jaccard similarity (Ji
et al., "Min-Max Hash for Jaccard Similarity", 2013). Documents that match on a band of values share
a bucket. Buckets are never collected, capped or expanded into all pairs:

1. Documents with identical shingle sets form an equivalence class, represented by its smallest id.
2. Each member of a bucket is compared with the bucket's most central member.
3. Buckets whose members are now all in one component need no more comparisons. Members of the rest
   go through an exact prefix filter, which pairs only documents from different components.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersift.llm.components import (
    connected_components,
    with_components,
    join_skewed_aggregate,
)
from ordersift.llm.documents import map_slices, deduplicate_by_id, select_texts
from ordersift.llm.hashing import (
    combine_hashes,
    sizes_to_offsets,
    compute_rolling_hashes,
    split_words,
    mark_group_starts,
)
from ordersift.operators.joins import join_lookup
from ordersift.workspace import checkpoint_eagerly


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity_percent: int = 75,
    shingle_words: int = 5,
    n_permutations: int = 64,
    band_size: int = 4,
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and a `kept` flag.

    Text is split on ASCII whitespace and A-Z is lowercased. Two documents are connected if the
    Jaccard similarity of their sets of 64-bit shingle hashes is at least `similarity_percent`. Each
    connected component is identified by its smallest id, and that document is kept. With the
    defaults (32 bands of 4 values), the probability of sharing no bucket is 5 in a million for a
    pair at exactly 75% similarity, and 6 in 100 billion for a pair at 85%.

    A text shorter than a shingle is treated as a single shingle. Null or empty text has no shingles
    and matches nothing. Long texts are never truncated. Null and duplicate ids are handled by
    `deduplicate_by_id`, and empty input returns no rows.
    """
    if not 0 < similarity_percent <= 100 or n_permutations % band_size:
        raise ValueError(
            "Similarity is a percentage, and the permutations fill whole bands"
        )
    texts = select_texts(deduplicate_by_id(docs))

    def compute_signatures(batch: pa.RecordBatch) -> Sequence:
        shingle_sets = build_shingle_sets(batch["text"], shingle_words)
        digests = [
            xxhash.xxh3_128_digest(hashes) if len(hashes) else None
            for hashes in shingle_sets
        ]
        buckets = _compute_band_keys(
            compute_min_max_signatures(shingle_sets, n_permutations), band_size
        )
        return (
            batch["doc_id"],
            [len(hashes) for hashes in shingle_sets],
            digests,
            list(buckets),
        )

    def compute_shingles(batch: pa.RecordBatch) -> Sequence:
        shingle_sets = build_shingle_sets(batch["text"], shingle_words)
        return batch["doc_id"], [hashes.view(np.int64) for hashes in shingle_sets]

    signatures = checkpoint_eagerly(
        map_slices(
            texts,
            compute_signatures,
            "doc_id long, n_shingles long, digest binary, buckets array<long>",
        )
    )
    non_empty_docs = signatures.filter("n_shingles > 0")
    classes = checkpoint_eagerly(
        non_empty_docs.groupBy("digest").agg(
            F.min("doc_id").alias("class_id"), F.any_value("buckets").alias("buckets")
        )
    )
    members = checkpoint_eagerly(_find_shared_buckets(classes))
    centrality = checkpoint_eagerly(
        members.groupBy("doc_id").agg(F.sum("size").alias("centrality"))
    )
    candidate_docs = join_lookup(
        texts, centrality.select("doc_id"), ["doc_id"], "left_semi"
    )
    shingle_sets = checkpoint_eagerly(
        map_slices(
            candidate_docs, compute_shingles, "doc_id long, shingles array<long>"
        )
    )

    centre_edges = _verify_pairs(
        _pair_with_bucket_centres(members, centrality), shingle_sets, similarity_percent
    )
    initial_components = connected_components(centre_edges)
    unresolved_sets = shingle_sets.join(
        _find_mixed_bucket_members(members, initial_components), "doc_id"
    )
    prefix_edges = _verify_pairs(
        _find_prefix_filter_pairs(unresolved_sets, similarity_percent),
        shingle_sets,
        similarity_percent,
    )
    merged_components = connected_components(
        prefix_edges.select("component_id", "other_component_id")
    )

    empty_docs = signatures.filter("n_shingles = 0").withColumn(
        "class_id", F.col("doc_id")
    )
    groups = non_empty_docs.join(classes.drop("buckets"), "digest").unionByName(
        empty_docs
    )
    groups = with_components(groups, initial_components, "class_id", "first_id")
    groups = with_components(groups, merged_components, "first_id", "component_id")
    is_representative = F.col("doc_id") == F.col("component_id")
    return groups.select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text, sorted ascending."""
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = compute_rolling_hashes(hashes, shingle_words)
    shingle_sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start >= shingle_words:
            sorted_shingles = np.sort(shingles[start : stop - shingle_words + 1])
            shingle_sets.append(sorted_shingles[mark_group_starts(sorted_shingles)])
        else:
            shingle_sets.append(
                compute_rolling_hashes(hashes[start:stop], max(1, stop - start))[:1]
            )
    return shingle_sets


def compute_min_max_signatures(
    shingle_sets: Sequence[np.ndarray], n_permutations: int
) -> np.ndarray:
    """Return one signature row per set: the minimum under each permutation, then the maximums."""
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    is_non_empty = sizes > 0
    values = np.concatenate(shingle_sets).astype(np.uint32)
    starts = sizes_to_offsets(sizes)[:-1][is_non_empty]
    permutation_ids = np.arange(1, n_permutations + 1, dtype=np.uint64)
    signatures = np.zeros((2, n_permutations, len(shingle_sets)), np.uint64)
    for i, seed in enumerate(combine_hashes(permutation_ids, permutation_ids).tolist()):
        # An odd multiplier makes this a permutation of the 32-bit integers.
        permuted = values * np.uint32(seed >> 32 | 1) + np.uint32(seed & 0xFFFFFFFF)
        signatures[0, i, is_non_empty] = np.minimum.reduceat(permuted, starts)
        signatures[1, i, is_non_empty] = np.maximum.reduceat(permuted, starts)
    return signatures.reshape(2 * n_permutations, len(shingle_sets)).T


def _compute_band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each band with its index. No band contains both the min and max of one permutation."""
    keys = np.arange(signatures.shape[1] // band_size, dtype=np.uint64)
    for offset in range(band_size):
        keys = combine_hashes(keys, signatures[:, offset::band_size])
    return np.ascontiguousarray(keys).view(np.int64)


def _find_shared_buckets(classes: DataFrame) -> DataFrame:
    """Return `bucket`, `doc_id` and bucket `size` for buckets with at least two classes."""
    members = classes.select("class_id", F.explode("buckets")).toDF("doc_id", "bucket")
    bucket_sizes = (
        members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return join_skewed_aggregate(members, bucket_sizes, "bucket")


def _pair_with_bucket_centres(members: DataFrame, centrality: DataFrame) -> DataFrame:
    """Pair each member with its bucket's centre, the member with the most collisions overall.

    Among edited copies the centre is the original, and among documents that share a passage it is
    the one with the least other content, so it is the most likely to match the rest.
    """
    most_central = F.max(F.struct("centrality", "doc_id"))["doc_id"].alias("other_id")
    centres = members.join(centrality, "doc_id").groupBy("bucket").agg(most_central)
    pairs = join_skewed_aggregate(members, centres, "bucket").filter(
        "doc_id != other_id"
    )
    return pairs.select("doc_id", "other_id").distinct()


def _find_mixed_bucket_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return `doc_id` and `component_id` for buckets with uncompared cross-component pairs."""
    labelled = with_components(
        members.filter("size > 2"), components, "doc_id", "component_id"
    )
    labelled = checkpoint_eagerly(labelled)
    is_mixed = (F.min("component_id") != F.max("component_id")).alias("is_mixed")
    mixed_buckets = labelled.groupBy("bucket").agg(is_mixed).filter("is_mixed")
    return (
        join_skewed_aggregate(labelled, mixed_buckets, "bucket")
        .select("doc_id", "component_id")
        .distinct()
    )


def _find_prefix_filter_pairs(
    shingle_sets: DataFrame, similarity_percent: int
) -> DataFrame:
    """Return cross-component candidate pairs, including every pair that meets the threshold.

    With shingles ordered rarest first, two sets can overlap only from their rarest common shingle
    onward. At each shingle, this gives an upper bound, `largest_partner`, on a matching set's size.
    """
    tokens = checkpoint_eagerly(shingle_sets).select(
        "doc_id",
        "component_id",
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles = tokens.groupBy("shingle").count().filter("count > 1")
    by_frequency_desc = Window.partitionBy("doc_id").orderBy(F.desc("count"), "shingle")
    max_overlap = F.row_number().over(by_frequency_desc).cast("long")
    max_match_size = F.floor(
        max_overlap * (100 + similarity_percent) / similarity_percent
    ) - F.col("size")
    prefixes = checkpoint_eagerly(
        join_skewed_aggregate(tokens, shared_shingles, "shingle")
        .withColumns({"n_from_here": max_overlap, "largest_partner": max_match_size})
        .filter(100 * F.col("n_from_here") >= similarity_percent * F.col("size"))
        .select(*tokens.columns, "largest_partner")
    )

    component_stats = prefixes.groupBy("shingle", "component_id").agg(
        F.count("*").alias("count"),
        F.min("size").alias("least"),
        F.max("largest_partner").alias("most"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.count("*").alias("n_components"),
        F.max(F.struct("count", "component_id"))["component_id"].alias(
            "main_component"
        ),
        F.min("least").alias("least"),
        F.max("most").alias("most"),
    )
    candidates = join_skewed_aggregate(
        prefixes, shingle_stats.filter("n_components > 1"), "shingle"
    )
    candidates = checkpoint_eagerly(
        candidates.filter("largest_partner >= least AND size <= most")
    )
    # Every cross-component pair has a side outside the shingle's largest component, so exclude that
    # component from the left side to avoid joining it with itself.
    left = candidates.filter("component_id != main_component").select(*prefixes.columns)
    right = candidates.select(
        "shingle",
        "main_component",
        F.col("doc_id").alias("other_id"),
        F.col("component_id").alias("other_component_id"),
        F.col("size").alias("other_size"),
        F.col("largest_partner").alias("others_largest_partner"),
    )
    return (
        left.join(right, "shingle")
        .filter(
            "other_component_id = main_component OR other_component_id < component_id"
        )
        .filter("other_size <= largest_partner AND size <= others_largest_partner")
        .select("doc_id", "other_id", "component_id", "other_component_id")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity_percent: int
) -> DataFrame:
    """Keep the (`doc_id`, `other_id`) pairs whose exact Jaccard similarity meets the threshold."""
    joined = pairs.join(
        shingle_sets.toDF("other_id", "other_shingles"), "other_id"
    ).join(shingle_sets, "doc_id")
    intersection_size = F.size(F.array_intersect("shingles", "other_shingles")).cast(
        "long"
    )
    total_size = F.size("shingles").cast("long") + F.size("other_shingles")
    return joined.filter(
        (100 + similarity_percent) * intersection_size
        >= similarity_percent * total_size
    ).select(*pairs.columns)
