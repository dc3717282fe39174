"""Corpus-wide exact and fuzzy line deduplication in pure Spark SQL.

Each line is normalised to lowercase words (runs of Unicode word characters). Two lines match if
their word-level edit distance is small enough. Matches form connected components, and only the
first occurrence in each component is kept.

Candidate generation has no false negatives. Word shingles prune most lines and act as blocking keys
for the rest. Buckets with many lines or long lines are re-blocked on their lines' rarest words.
"""

import math
from fractions import Fraction
from functools import partial
from itertools import batched, combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    sequence,
    split,
    transform,
    when,
)

from aerolake.functions.sql import alias_exprs
from aerolake.llm.components import cluster_bucket_members, join_pair_attributes
from aerolake.llm.frames import temp_column_name, aggregate_for_skew_join
from aerolake.llm.line_screening import (
    WORD_CLASSES,
    encode_words,
    find_candidate_lines,
    word_codes_sql,
)
from aerolake.llm.rare_words import (
    ENTRY,
    max_edits_sql,
    bucket_by_rare_words,
    word_overlap_filter_sql,
)
from aerolake.operators.stacking import union_by_name
from aerolake.session import settings
from aerolake.sources.scratch import Workspace, materialize

SIMHASH_BITS = 64

TABLES_PER_PASS = 10
"""Pigeonhole tables shuffled per pass. Bounds disk usage regardless of the total table count."""

MAX_SMALL_BUCKET_SIZE = 8
"""Maximum size of a shingle bucket whose lines are paired directly."""

LONG_LINE_THRESHOLD = 200
"""Word count above which a line's word-class bitmap saturates and is no longer selective."""

_KEYS_PER_LINE = 8
_LANE_BITS = 16
_WORDS_PER_PIECE = 4096
_DOCUMENT_KEY = "struct(doc_id, xxhash64(text) AS text_hash)"
_OCCURRENCE_COLUMNS = ["doc_id", "text_hash", "line_no", "node", "n_words"]
_LINE_POSITION = "struct(struct(doc_id, text_hash) AS document, line_no) AS place"

# AQE uses a shuffled hash join if all partitions of one side fit this limit, otherwise sort-merge.
_SHUFFLED_HASH_JOIN_CONF = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"
}

# Intermediate tables hold hashes, for which dictionary encoding is slow and saves little space.
_NO_DICTIONARY_ENCODING = {"parquet.enable.dictionary": "false"}


def drop_repeated_lines(
    docs: DataFrame,
    similarity: float = 0.8,
    max_bits: int | None = None,
    count_as: str = "n_lines_removed",
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add the number removed as column ``count_as``.

    Lines are split on ``\\n``. The earliest occurrence in the document with the smallest ``doc_id``
    (nulls first) is kept. Lines without words are always kept, and kept lines are not modified.
    Every row is returned: null text stays null, and text with all its lines removed becomes empty.
    Rows with the same id and text are treated as one document and get the same result.
    Lines are identified by a 64-bit hash of their words.

    Args:
        similarity: Minimum value of 1 - (word edits / words in the longer line) for a match.
        max_bits: If set, only compare lines whose SimHash fingerprints are within this Hamming
            distance. This misses many similar lines, especially short ones.
    """
    if not (0 < similarity <= 1 and 0 <= (max_bits or 0) < SIMHASH_BITS // 4):
        raise ValueError(
            f"similarity must be in (0, 1] and max_bits in [0, {SIMHASH_BITS // 4})"
        )
    spark = docs.sparkSession
    min_similarity = Fraction(str(similarity))
    with (
        settings(spark, _SHUFFLED_HASH_JOIN_CONF | _NO_DICTIONARY_ENCODING),
        Workspace(spark, "line-dedup") as workspace,
    ):
        if max_bits is None:
            occurrences, lines, components = _cluster_by_words(
                docs, min_similarity, workspace
            )
        else:
            occurrences, lines, components = _cluster_by_fingerprints(
                docs, min_similarity, max_bits, workspace
            )
        duplicates = materialize(
            _find_duplicate_occurrences(occurrences, lines, components, workspace),
            "repeats",
        )
    return _remove_lines(docs, duplicates, count_as)


def fingerprint_lines(docs: DataFrame) -> DataFrame:
    """Return ``place``, ``node`` (line hash), ``n_words`` and ``simhash`` for each line with words.

    Each distinct word adds a positive or negative weight to every bit, with longer words weighted
    higher. Each sum packs the totals for four bits into 16-bit lanes, which is wide enough because
    the weights mostly cancel out.
    """
    weight_expr = "bigint(least(2 + octet_length(word), 8))"
    weighted_hashes = (
        _tokenize_lines(_explode_lines(docs))
        .selectExpr(*_OCCURRENCE_COLUMNS, "explode(array_distinct(words)) AS word")
        .selectExpr(
            *_OCCURRENCE_COLUMNS, "xxhash64(word) AS bits", f"{weight_expr} AS weight"
        )
    )
    lane_mask = f"{sum(1 << start for start in range(0, SIMHASH_BITS, _LANE_BITS))}L"
    high_bit = _LANE_BITS - 1

    def majority_bits_sql(bit: int) -> str:
        lane_totals = f"2 * sum((bits >> {bit} & {lane_mask}) * weight) - sum(weight) * {lane_mask}"
        return f"((({lane_totals} + {(1 << high_bit) - 1} * {lane_mask}) >> {high_bit} & {lane_mask}) << {bit})"

    # Disable ANSI mode because the sums intentionally wrap around on overflow.
    with settings(docs.sparkSession, {"spark.sql.ansi.enabled": "false"}):
        agg_exprs = alias_exprs(
            simhash=" | ".join(map(majority_bits_sql, range(_LANE_BITS)))
        )
        fingerprints = weighted_hashes.groupBy(*_OCCURRENCE_COLUMNS).agg(*agg_exprs)
    return fingerprints.selectExpr(_LINE_POSITION, "node", "n_words", "simhash")


def pigeonhole_masks(n_lines: int, max_bits: int) -> list[int]:
    """Return bit masks such that fingerprints within ``max_bits`` are equal under at least one.

    When split into ``max_bits + r`` blocks, such fingerprints match on at least ``r`` blocks
    (Manku et al. 2007). ``r`` is the smallest value that makes bucket collisions between unrelated
    lines rare. It does not affect which lines match.
    """
    key_bits = min(math.log2(max(n_lines, 1) * _KEYS_PER_LINE), 0.75 * SIMHASH_BITS)
    n_key_blocks = max(math.ceil(max_bits * key_bits / (SIMHASH_BITS - key_bits)), 1)
    n_blocks = max_bits + n_key_blocks
    boundaries = (SIMHASH_BITS * block // n_blocks for block in range(n_blocks + 1))
    block_masks = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
    return [sum(key_blocks) for key_blocks in combinations(block_masks, n_key_blocks)]


def _explode_lines(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("doc_id", "xxhash64(text) AS text_hash", "text").selectExpr(
        "doc_id", "text_hash", r"posexplode(split(text, '\n')) AS (line_no, line)"
    )


def _tokenize_lines(lines: DataFrame) -> DataFrame:
    """Add ``words``, their hash ``node`` and count ``n_words``, dropping lines without words."""
    # Listing the most common letters first avoids most Unicode property lookups.
    words_expr = r"regexp_extract_all(lower(line), r'(?U)[[a-z]\w]+', 0)"
    # The explode blocks predicate pushdown, which would tokenize the line a second time.
    tokenized = lines.selectExpr("*", f"explode(array({words_expr})) AS words").filter(
        "size(words) > 0"
    )
    return tokenized.selectExpr(
        "*", "xxhash64(words) AS node", "size(words) AS n_words"
    )


def _cluster_by_words(
    docs: DataFrame, similarity: Fraction, workspace: Workspace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cluster similar lines, using shingles and rare words as blocking keys.

    Tokenization is the most expensive step, so each distinct line is tokenized only once.

    Returns:
        The ``node`` at each ``place``, the ``copies`` count of each node that occurs more than
        once, and the ``component`` assignments of matched nodes.
    """
    distinct_lines = (
        _explode_lines(docs)
        .select("line")
        .distinct()
        .selectExpr("*", "xxhash64(line) AS line_hash")
    )
    encoded = workspace.store(
        encode_words(_tokenize_lines(distinct_lines).drop("line"), similarity)
    )
    positions = _explode_lines(docs).selectExpr(
        _LINE_POSITION, "xxhash64(line) AS line_hash"
    )
    occurrences = workspace.store(
        positions.join(encoded, "line_hash").select("place", "node")
    )
    line_counts = occurrences.groupBy("node").agg(*alias_exprs(copies="count(*)"))
    lines = workspace.store(line_counts.filter("copies > 1"))

    candidates = find_candidate_lines(
        encoded.filter(_allows_edits(similarity)), similarity, workspace
    )
    candidate_nodes = (
        candidates.select("node")
        .distinct()
        .join(lines, "node", "left")
        .fillna({"copies": 1})
    )
    encoded_candidates = workspace.store(
        _encode_for_levenshtein(encoded.join(candidate_nodes, "node"), similarity)
    )
    workspace.release(encoded)
    members = _build_bucket_members(
        candidates, encoded_candidates, similarity, workspace
    )
    verify = partial(_verify, encoded_candidates.select("node", "spelling"), similarity)
    return (
        occurrences,
        lines,
        cluster_bucket_members(
            members, word_overlap_filter_sql(similarity), verify, workspace
        ),
    )


def _build_bucket_members(
    candidates: DataFrame,
    encoded: DataFrame,
    similarity: Fraction,
    workspace: Workspace,
) -> DataFrame:
    """Keep small buckets of short lines, and rebucket the lines of all others by rare words."""
    is_small = (
        f"count(*) <= {MAX_SMALL_BUCKET_SIZE} AND max(n_words) <= {LONG_LINE_THRESHOLD}"
    )
    flagged = workspace.store(
        candidates.join(
            aggregate_for_skew_join(candidates, "bucket", is_plain=is_small), "bucket"
        )
    )
    masks = f"array({', '.join(WORD_CLASSES)})"
    entry_fields = alias_exprs(
        oddity="0L", own="0L", masks=masks, previous="bigint(NULL)"
    )
    small_buckets = (
        flagged.filter("is_plain").join(encoded, "node").select("*", *entry_fields)
    )
    large_buckets = flagged.filter("NOT is_plain")
    lines_to_rebucket = workspace.store(
        encoded.drop("spelling").join(large_buckets, "node", "left_semi")
    )
    small_bucket_members = workspace.store(
        small_buckets.selectExpr("bucket", "node", ENTRY)
    )
    rebucketed = bucket_by_rare_words(lines_to_rebucket, similarity, workspace)
    for table in (candidates, flagged, lines_to_rebucket):
        workspace.release(table)
    return small_bucket_members.union(rebucketed)


def _cluster_by_fingerprints(
    docs: DataFrame, similarity: Fraction, max_bits: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Like :func:`_cluster_by_words`, but only compare lines with SimHashes within ``max_bits``."""
    occurrences = workspace.store(fingerprint_lines(docs))
    agg_exprs = alias_exprs(
        n_words="min(n_words)", simhash="min(simhash)", copies="count(*)"
    )
    lines = workspace.store(
        occurrences.groupBy("node").agg(*agg_exprs, *alias_exprs(first="min(place)"))
    )
    eligible = lines.filter(_allows_edits(similarity))
    bucketed = _build_fingerprint_buckets(eligible, max_bits, workspace).join(
        eligible, "simhash"
    )
    # The most frequent line is the bucket's hub, as the rest are likely variants of it.
    entry_expr = "struct(-copies AS rarity, node, n_words, simhash) AS entry"
    members = workspace.store(bucketed.selectExpr("bucket", "node", entry_expr))

    texts = _get_first_occurrence_texts(docs, lines.join(members, "node", "left_semi"))
    encoded = _encode_for_levenshtein(
        encode_words(_tokenize_lines(texts), similarity), similarity
    )
    verify = partial(
        _verify, workspace.store(encoded.select("node", "spelling")), similarity
    )
    max_edits = max_edits_sql("greatest(a.n_words, b.n_words)", similarity)
    hamming_filter = f"bit_count(a.simhash ^ b.simhash) <= {max_bits}"
    candidate_filter = f"abs(a.n_words - b.n_words) <= {max_edits} AND {hamming_filter}"
    return (
        occurrences,
        lines,
        cluster_bucket_members(members, candidate_filter, verify, workspace),
    )


def _build_fingerprint_buckets(
    lines: DataFrame, max_bits: int, workspace: Workspace
) -> DataFrame:
    """Map each ``simhash`` to every ``bucket`` where another line has an equal or similar one."""
    fingerprints, metrics = workspace.store_measured(
        lines.groupBy("simhash").count(), rows="count(*)"
    )
    masks = pigeonhole_masks(metrics["rows"], max_bits)
    near_matches = (
        _find_similar_fingerprints(fingerprints, batch, max_bits)
        for batch in batched(masks, TABLES_PER_PASS)
    )
    exact_matches = fingerprints.filter("count > 1").selectExpr(
        "simhash", "simhash AS bucket"
    )
    return union_by_name([*map(workspace.store, near_matches), exact_matches])


def _find_similar_fingerprints(
    fingerprints: DataFrame, masks: tuple[int, ...], max_bits: int
) -> DataFrame:
    """Map each distinct ``simhash`` to every ``bucket`` that holds another within ``max_bits``.

    The semi-join avoids emitting pairs and stops at the first match. It prunes nearly all lines.
    """
    signed_masks = (mask - (mask >> SIMHASH_BITS - 1 << SIMHASH_BITS) for mask in masks)
    bucket_keys = ", ".join(f"simhash & {mask}L" for mask in signed_masks)
    postings = fingerprints.selectExpr(
        "simhash", f"explode(array({bucket_keys})) AS bucket"
    )
    join_condition = f"a.bucket = b.bucket AND bit_count(a.simhash ^ b.simhash) BETWEEN 1 AND {max_bits}"
    return postings.alias("a").join(
        postings.alias("b"), expr(join_condition), "left_semi"
    )


def _get_first_occurrence_texts(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Look up the ``line`` text at each line's ``first`` position, with its ``copies`` count."""
    lines_by_doc = lines.groupBy(*alias_exprs(document="first.document")).agg(
        *alias_exprs(wanted="collect_list(struct(copies, first.line_no))")
    )
    return (
        docs.selectExpr(f"{_DOCUMENT_KEY} AS document", "text")
        .join(lines_by_doc, "document")
        .selectExpr(r"split(text, '\n') AS lines", "wanted")
        .selectExpr("lines", "inline(wanted)")
        .selectExpr("copies", "lines[line_no] AS line")
    )


def _encode_for_levenshtein(encoded: DataFrame, similarity: Fraction) -> DataFrame:
    """Return one row per ``node`` with its ``copies``, word codes (``words``) and ``spelling``.

    ``spelling`` has one character per word, so ``levenshtein`` gives the word-level edit distance.
    Each word is hashed to one of the roughly one million supplementary Unicode code points.
    """
    lines = encoded.selectExpr(
        "node", "copies", f"{word_codes_sql(similarity)} AS words"
    ).distinct()
    hex_expr = "array_join(transform(words, word -> lpad(hex(65536 + (word & 1048575)), 8, '0')), '')"
    return lines.selectExpr("*", f"decode(unhex({hex_expr}), 'UTF-32') AS spelling")


def _verify(spellings: DataFrame, similarity: Fraction, pairs: DataFrame) -> DataFrame:
    """Keep the candidate pairs that are within the allowed edit distance.

    Most candidates are nearly identical, so a cheap upper bound is checked first. It sums the
    banded Levenshtein distances of aligned chunks, which takes linear time even on very long lines.
    """
    max_length = "greatest(length(a_spelling), length(b_spelling))"
    max_edits = max_edits_sql(max_length, similarity)
    band = f"int(least({max_edits}, {_WORDS_PER_PIECE // 4}) div 4)"
    chunks = ", ".join(
        f"substring({side}_spelling, start, {_WORDS_PER_PIECE})" for side in "ab"
    )
    chunk_starts = f"sequence(1, {max_length}, {_WORDS_PER_PIECE})"
    chunk_edits = f"transform({chunk_starts}, start -> levenshtein({chunks}, {band}))"
    upper_bound = f"aggregate({chunk_edits}, 0L, (total, n) -> total + if(n < 0, {_WORDS_PER_PIECE}, n))"
    exact_distance = f"levenshtein(a_spelling, b_spelling, int({max_edits}))"
    return join_pair_attributes(pairs, spellings).filter(
        f"{upper_bound} <= {max_edits} OR {exact_distance} >= 0"
    )


def _find_duplicate_occurrences(
    occurrences: DataFrame,
    lines: DataFrame,
    components: DataFrame,
    workspace: Workspace,
) -> DataFrame:
    """Return each ``document`` that has duplicate lines, with the ``line_nos`` to remove."""
    matched_nodes = components.union(
        components.selectExpr("component AS node", "component").distinct()
    )
    duplicate_nodes = (
        lines.filter("copies > 1")
        .join(matched_nodes, "node", "full")
        .selectExpr("node", "coalesce(component, node) AS component")
    )
    positions = workspace.store(
        occurrences.join(duplicate_nodes, "node").select("component", "place")
    )
    first_positions = aggregate_for_skew_join(
        positions, "component", keeper="min(place)"
    )
    duplicate_positions = (
        positions.join(first_positions, "component")
        .filter("place != keeper")
        .select("place.*")
    )
    # Group by flat columns, which sort faster than a struct.
    grouped_by_doc = duplicate_positions.groupBy(
        "document.doc_id", "document.text_hash"
    )
    duplicates = grouped_by_doc.agg(*alias_exprs(line_nos="collect_set(line_no)"))
    return duplicates.selectExpr("struct(doc_id, text_hash) AS document", "line_nos")


def _remove_lines(docs: DataFrame, duplicates: DataFrame, count_as: str) -> DataFrame:
    doc_key_col = temp_column_name()
    line_nos_col = temp_column_name()
    keyed = docs.withColumn(doc_key_col, expr(_DOCUMENT_KEY))
    joined = keyed.join(duplicates.toDF(doc_key_col, line_nos_col), doc_key_col, "left")

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), array_size(lines) - 1), line_nos_col
        )
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    # Binding the split to a lambda argument evaluates it once, regardless of optimiser inlining.
    deduplicated_text = transform(array(split("text", "\n")), rebuild_text)[0]
    output_columns = {
        "text": when(isnull(line_nos_col), col("text")).otherwise(deduplicated_text),
        count_as: coalesce(array_size(line_nos_col), lit(0)).cast("long"),
    }
    return joined.withColumns(output_columns).drop(doc_key_col, line_nos_col)


def _allows_edits(similarity: Fraction) -> str:
    return f"{max_edits_sql('n_words + 1', similarity)} > 0"
