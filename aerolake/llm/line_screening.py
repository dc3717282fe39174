"""Prune lines that cannot have a near duplicate, without generating pairs.

An edit only changes the few word shingles that span it, so under a global shingle ordering,
matching lines must share some prefix shingles (prefix filtering, Xiao et al. 2008). Once their
frequencies are known, the same argument lets each line drop its most frequent prefix shingles.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from aerolake.functions.sql import alias_exprs
from aerolake.llm.components import drop_redundant_buckets
from aerolake.llm.rare_words import MIN_MASKS, max_edits_sql
from aerolake.operators.stacking import union_by_name
from aerolake.sources.scratch import Workspace

PREFIX_PASSES = 4
"""Number of sequential passes used to shuffle the prefix shingles, to reduce peak disk usage."""

HUGE_BUCKET = 16_384
"""Buckets above this size skip the quadratic match search, and all their lines stay candidates."""

WORD_CLASSES = [f"classes_{index}" for index in range(MIN_MASKS)]
"""Bitmap columns with one bit per word class (hash bin), set if the line has a word in it."""

_WIDEST_SHINGLE = 3
_EXTRA_OVERLAP_MIN_WORDS = 100


def encode_words(lines: DataFrame, similarity: Fraction) -> DataFrame:
    """Replace ``words`` (of length ``n_words``) with integer ``codes`` and a prefix cutoff ``cut``.

    A code packs the word's length in the high bits and its hash in the low bits. The array is
    zero-padded at both ends to complete the shingles. A shingle's rank is the sum of its codes, and
    the prefix contains the shingles with a rank of at least ``cut``. Any fixed ordering finds all
    matches; shingles of long words come first because they are rare.

    An edit changes at most ``width`` shingles. A longer matching line is allowed more edits, but
    adds more shingles than those edits change as long as ``width * (1 - similarity) < 1``.
    """
    width = _get_shingle_width(similarity)
    other_columns = lines.drop("words").columns
    code_expr = "(least(octet_length(word), 10) << 25) | (hash(word) >>> 9)"
    padding = f"array_repeat(0, {width - 1})"
    encoded = lines.selectExpr(
        *other_columns,
        f"concat({padding}, transform(words, word -> {code_expr}), {padding}) AS codes",
    )
    # Spark sorts an array faster when its elements are non-nullable.
    rank = f"coalesce({' + '.join(_shingle_exprs(width))}, 0)"
    ranks = (
        f"transform(slice(codes, 1, n_words + {width - 1}), (code, start) -> {rank})"
    )
    max_changed = max_edits_sql(f"n_words * {width}L", similarity)
    prefix_length = f"least(int({max_changed}) + {_prefix_overlap_sql('n_words', similarity)}, n_words + {width - 1})"
    return encoded.selectExpr(
        "*", f"element_at(sort_array({ranks}), -{prefix_length}) AS cut"
    )


def word_codes_sql(similarity: Fraction) -> str:
    """Return SQL that strips the padding from the ``codes`` produced by :func:`encode_words`."""
    return f"slice(codes, {_get_shingle_width(similarity)}, n_words)"


def find_candidate_lines(
    encoded: DataFrame, similarity: Fraction, workspace: Workspace
) -> DataFrame:
    """Return ``bucket``, ``node``, ``n_words`` and word-class bitmaps for lines that may match.

    Any two matching lines share a bucket, which represents one or more of their prefix shingles.
    """
    passes = (
        _prefix_shingles(encoded, similarity, index) for index in range(PREFIX_PASSES)
    )
    parts = [workspace.store(_filter_shared_postings(postings)) for postings in passes]
    rarest_postings = workspace.store(
        _select_smallest_buckets(
            union_by_name(parts), _classify_words(encoded, similarity), similarity
        )
    )
    for part in parts:
        workspace.release(part)
    matched_postings = workspace.store(
        _with_a_partner(rarest_postings, similarity).drop("size")
    )
    members = workspace.store(drop_redundant_buckets(matched_postings))
    for table in (rarest_postings, matched_postings):
        workspace.release(table)
    return members


def _classify_words(encoded: DataFrame, similarity: Fraction) -> DataFrame:
    words = encoded.selectExpr(
        "node", "n_words", f"explode({word_codes_sql(similarity)}) AS code"
    )
    bitmap_index = f"(code >> 6) % {len(WORD_CLASSES)}"
    bitmap_exprs = {
        name: f"bit_or(shiftleft(bigint({bitmap_index} = {index}), code & 63))"
        for index, name in enumerate(WORD_CLASSES)
    }
    return words.groupBy("node").agg(
        *alias_exprs(n_words="max(n_words)", **bitmap_exprs)
    )


def _prefix_shingles(encoded: DataFrame, similarity: Fraction, part: int) -> DataFrame:
    """Return the prefix shingles for pass ``part``, partitioned by first word for a cheap filter."""
    shingle_exprs = _shingle_exprs(_get_shingle_width(similarity))
    return (
        encoded.selectExpr("*", "posexplode(codes) AS (start, code)")
        .filter(
            f"code % {PREFIX_PASSES} = {part} AND coalesce({' + '.join(shingle_exprs)}, -1) >= cut"
        )
        .selectExpr(f"xxhash64({', '.join(shingle_exprs)}) AS shingle", "node")
    )


def _filter_shared_postings(postings: DataFrame) -> DataFrame:
    """Keep postings whose shingle occurs in multiple lines, adding a ``bucket`` and its ``size``.

    The bucket key is derived from the member lines, so all shingles shared by the same near
    duplicates collapse into one bucket. A key collision only adds extra candidates.
    """
    window = "OVER (PARTITION BY shingle)"
    repeated = postings.selectExpr("*", f"count(*) {window} AS size").filter("size > 1")
    node_stats = alias_exprs(
        low=f"min(node) {window}",
        high=f"max(node) {window}",
        mix=f"bit_xor(node) {window}",
    )
    shared = repeated.select("*", *node_stats).filter("low != high")
    return shared.selectExpr("xxhash64(low, high, mix, size) AS bucket", "node", "size")


def _select_smallest_buckets(
    postings: DataFrame, line_features: DataFrame, similarity: Fraction
) -> DataFrame:
    """Keep one posting per line in each bucket that could be the smallest it shares with a match.

    Matching lines have a minimum prefix overlap, so at least that many of the line's shingles must
    fall in this bucket and the larger ones combined.
    """
    counts = postings.repartition("node").groupBy("node", "bucket", "size").count()
    window = "PARTITION BY node ORDER BY size DESC, bucket ROWS UNBOUNDED PRECEDING"
    running_totals = counts.selectExpr("*", f"sum(count) OVER ({window}) AS total")
    min_overlap = _prefix_overlap_sql(
        f"n_words - {max_edits_sql('n_words', similarity)}", similarity
    )
    return (
        running_totals.join(line_features, "node")
        .filter(f"total >= {min_overlap}")
        .drop("count", "total")
    )


def _with_a_partner(postings: DataFrame, similarity: Fraction) -> DataFrame:
    """Keep postings whose bucket contains another line with a similar length and word classes.

    Each word class present in only one of the two lines requires an edit. The semi-join avoids
    emitting pairs and stops at the first match.
    """
    # Selecting the same columns in the same order lets both join sides reuse one shuffle exchange.
    postings = postings.select("bucket", "node", "size", "n_words", *WORD_CLASSES)
    max_edits = max_edits_sql("greatest(a.n_words, b.n_words)", similarity)
    missing_counts = (
        " + ".join(
            f"bit_count({left}.{name} & ~{right}.{name})" for name in WORD_CLASSES
        )
        for left, right in ("ab", "ba")
    )
    edit_filters = (
        f"{edits} <= {max_edits}"
        for edits in ("abs(a.n_words - b.n_words)", *missing_counts)
    )
    candidate_filter = (
        f"least(a.size, b.size) > {HUGE_BUCKET} OR {' AND '.join(edit_filters)}"
    )
    join_condition = (
        f"a.bucket = b.bucket AND a.node != b.node AND ({candidate_filter})"
    )
    return postings.alias("a").join(
        postings.alias("b"), expr(join_condition), "left_semi"
    )


def _prefix_overlap_sql(word_count: str, similarity: Fraction) -> str:
    """Return SQL for the required overlap: the prefix length minus the shingles a match can lack.

    Two matching lines share at least the smaller of their required overlaps. Long lines require
    more because they share a few shingles by chance.
    """
    slack = 1 - _get_shingle_width(similarity) * (1 - similarity)
    weighted_length = (
        f"{word_count} + greatest({word_count} - {_EXTRA_OVERLAP_MIN_WORDS}, 0)"
    )
    return f"(1 + int(({weighted_length}) * {float(slack) / 6}D))"


def _get_shingle_width(similarity: Fraction) -> int:
    return max(n for n in range(1, _WIDEST_SHINGLE + 1) if n * (1 - similarity) < 1)


def _shingle_exprs(width: int) -> list[str]:
    return ["code", *(f"get(codes, start + {n})" for n in range(1, width))]
