"""Exact Jaccard similarity self-join on word shingles using prefix filtering (Xiao et al. 2008).

Text is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
produces a single shingle of all its words. Shingles are compared by their 64-bit hashes.

When every set is sorted by ascending shingle frequency, similar sets must share a shingle within a
short prefix. Sets are joined on prefix shingles, and at the first common shingle three filters give
lower bounds on their symmetric difference:

* length: the difference in set size;
* position: the number of preceding shingles plus the difference in suffix length;
* suffix: suffix shingles are hashed into 128 bins, and each bin whose count parity differs between
  the two suffixes implies at least one differing shingle.

Each remaining candidate pair is verified once by set intersection. Identical sets are deduplicated
into equivalence classes before the join.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerolake.functions.sql import alias_exprs
from aerolake.llm.arrays import (
    sizes_to_offsets,
    get_segment_ids,
    get_segment_positions,
    iter_slices,
)
from aerolake.llm.components import (
    candidate_pairs,
    cluster_bucket_members,
    join_pair_attributes,
)
from aerolake.llm.frames import aggregate_for_skew_join
from aerolake.llm.shingles import BLOCK_BYTES, build_ordered_shingle_sets
from aerolake.sources.scratch import Workspace, materialize

_SHINGLES_PER_SLICE = 1 << 19
_POSTING_SCHEMA = (
    "bucket long, node long, size long, position long, odd_low long, odd_high long"
)


class SimilarityJoin(NamedTuple):
    """All similar pairs in a corpus, with identical sets grouped into classes instead of paired.

    Attributes:
        members: ``doc_id``, ``n_shingles`` and ``class_id`` (the smallest id with the same set).
        pairs: Class pairs ``a`` < ``b`` with their ``intersection``, ``union`` and ``jaccard``.
    """

    members: DataFrame
    pairs: DataFrame


def similarity_join(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> SimilarityJoin:
    """Find all pairs of distinct shingle sets with a Jaccard similarity of at least ``threshold``.

    The number of pairs is quadratic in the size of a near-duplicate cluster. See
    :func:`near_duplicate_groups`, which avoids enumerating them and documents the edge cases.
    """
    min_similarity = _to_fraction(threshold)
    with Workspace(docs.sparkSession, "jaccard") as workspace:
        members, classes, postings = _build_prefix_index(
            docs, min_similarity, width, block_bytes, workspace
        )
        candidates = workspace.store(
            candidate_pairs(postings, _candidate_filter_sql(min_similarity))
        )
        pairs = _verify(classes, min_similarity, candidates)
        return SimilarityJoin(
            materialize(members, "classes"), materialize(pairs, "similar-pairs")
        )


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Every row is returned. Null or blank text has no shingles and matches nothing. Rows that share
    an id are treated as one document with the union of their matches. A row with a null id matches
    nothing and gets a null ``component_id``. Other columns are ignored.

    Args:
        threshold: Minimum Jaccard similarity for a match, compared using exact arithmetic.
        width: Number of words per shingle.
        block_bytes: Bytes of text that a task shingles at a time. Does not affect the result.

    Returns:
        ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the component).
    """
    min_similarity = _to_fraction(threshold)
    with Workspace(docs.sparkSession, "jaccard") as workspace:
        members, classes, postings = _build_prefix_index(
            docs, min_similarity, width, block_bytes, workspace
        )
        components = cluster_bucket_members(
            postings,
            _candidate_filter_sql(min_similarity),
            partial(_verify, classes, min_similarity),
            workspace,
        )
        clustered = members.join(
            components.toDF("class_id", "component"), "class_id", "left"
        )
        component_expr = "coalesce(component, class_id) AS component_id"
        return materialize(
            clustered.selectExpr("doc_id", "n_shingles", component_expr),
            "near-duplicates",
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the lowest-id document per :func:`near_duplicate_groups` cluster, with all columns."""
    duplicates = near_duplicate_groups(docs, threshold, width).filter(
        "doc_id != component_id"
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _build_prefix_index(
    docs: DataFrame, least: Fraction, width: int, block_bytes: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return class memberships, each class's shingle set and postings for shared prefix shingles."""
    shingle_sets = workspace.store(
        build_ordered_shingle_sets(docs, width, least, block_bytes)
    )
    eligible = shingle_sets.filter("digest IS NOT NULL AND doc_id IS NOT NULL")
    agg_exprs = alias_exprs(
        node="min(doc_id)", size="first(n_shingles)", shared="first(shared)"
    )
    classes = workspace.store(eligible.groupBy("digest").agg(*agg_exprs))

    columns = ["doc_id", "n_shingles"]
    singletons = shingle_sets.filter("digest IS NULL OR doc_id IS NULL").select(
        *columns, "doc_id"
    )
    with_class = eligible.join(classes.select("digest", "node"), "digest")
    members = with_class.selectExpr(*columns, "node AS class_id").union(singletons)

    classes = classes.drop("digest")
    prefixes = workspace.store(
        classes.mapInArrow(partial(_generate_prefix_postings, least), _POSTING_SCHEMA)
    )
    shared_buckets = aggregate_for_skew_join(prefixes, "bucket", n="count(*)").filter(
        "n > 1"
    )
    # The set with the lowest position / size is the bucket's hub, as the rest are likely variants.
    entry_expr = "struct(position / size AS own, node, size, position, odd_low, odd_high) AS entry"
    postings = prefixes.join(shared_buckets, "bucket", "left_semi").selectExpr(
        "bucket", "node", entry_expr
    )
    return members, classes, workspace.store(postings)


def _generate_prefix_postings(
    least: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one posting per potentially shared prefix shingle, with its suffix parity bitmap."""
    for batch in batches:
        for row_slice in iter_slices(batch["shared"], _SHINGLES_PER_SLICE):
            nodes = batch["node"][row_slice].to_numpy()
            sizes = batch["size"][row_slice].to_numpy()
            hashes = batch["shared"][row_slice].flatten().to_numpy()
            n_shared = batch["shared"][row_slice].value_lengths().to_numpy()
            min_overlap = -(-sizes * least.numerator // least.denominator)
            prefix_lengths = n_shared - min_overlap + 1
            row_ids = get_segment_ids(prefix_lengths)
            positions = get_segment_positions(prefix_lengths)
            offsets = sizes_to_offsets(n_shared)
            shingle_idx = offsets[row_ids] + positions
            last_idx = offsets[row_ids + 1] - 1

            columns = {
                "bucket": hashes[shingle_idx],
                "node": nodes[row_ids],
                "size": sizes[row_ids],
                "position": (sizes - n_shared)[row_ids] + positions,
            }
            for name, in_half in (
                ("odd_low", ~hashes >> 6 & 1),
                ("odd_high", hashes >> 6 & 1),
            ):
                parities = np.bitwise_xor.accumulate(in_half << (hashes & 63))
                columns[name] = parities[last_idx] ^ parities[shingle_idx]
            yield pa.record_batch(columns)


def _candidate_filter_sql(least: Fraction) -> str:
    """Build a SQL predicate that every matching pair satisfies at its first common shingle."""
    numerator, denominator = least.as_integer_ratio()

    def build_difference_filter(suffix_diff: str) -> str:
        total_diff = f"(a.position + b.position + {suffix_diff})"
        return f"{total_diff} * {denominator + numerator} <= (a.size + b.size) * {denominator - numerator}"

    length_filter = f"least(a.size, b.size) * {denominator} >= greatest(a.size, b.size) * {numerator}"
    position_filter = build_difference_filter(
        "abs(a.size - a.position - b.size + b.position)"
    )
    suffix_filter = build_difference_filter(
        "bit_count(a.odd_low ^ b.odd_low) + bit_count(a.odd_high ^ b.odd_high)"
    )
    return f"{length_filter} AND {position_filter} AND {suffix_filter}"


def _verify(classes: DataFrame, least: Fraction, pairs: DataFrame) -> DataFrame:
    numerator, denominator = least.as_integer_ratio()
    # The explode blocks predicate pushdown, which would compute the intersection a second time.
    overlap_expr = "explode(array(bigint(size(array_intersect(a_shared, b_shared))))) AS intersection"
    return (
        join_pair_attributes(pairs, classes)
        .selectExpr("a", "b", "a_size + b_size AS sizes", overlap_expr)
        .selectExpr("a", "b", "intersection", "sizes - intersection AS `union`")
        .filter(f"intersection * {denominator} >= `union` * {numerator}")
        .selectExpr("*", "intersection / `union` AS jaccard")
    )
