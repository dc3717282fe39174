"""Prefix-filter blocking and candidate pruning for lines within a small word edit distance.

Each line is represented as a set of (word, occurrence number) tokens. An edit removes at most one
token, so with tokens sorted rarest first, matching lines must share a token in their prefixes.
Common words and passages sort last, so they do not put many lines in the same bucket.
"""

from fractions import Fraction

from pyspark.sql import DataFrame

from aerolake.functions.sql import alias_exprs
from aerolake.llm.components import drop_redundant_buckets
from aerolake.llm.frames import aggregate_for_skew_join
from aerolake.sources.scratch import Workspace

MIN_MASKS = 4
"""Minimum number of 64-bit masks that a line's tokens are hashed into. Longer lines use more."""

ENTRY = (
    "struct(-copies AS rarity, oddity, node, n_words, own, masks, previous) AS entry"
)
"""Makes the most frequent, most typical line a bucket's hub, as the others are likely variants."""

_MAX_MASKS = 128
_WORDS_PER_MASK = 16
_TOKEN_BITS = 40
_FREQUENCY = f"(token >> {_TOKEN_BITS})"


def max_edits_sql(word_count: str, similarity: Fraction) -> str:
    """Return SQL for the maximum edit distance of a match, given the longer line's word count."""
    max_edit_ratio = 1 - similarity
    return f"(({word_count}) * {max_edit_ratio.numerator}L div {max_edit_ratio.denominator})"


def bucket_by_rare_words(
    lines: DataFrame, similarity: Fraction, workspace: Workspace
) -> DataFrame:
    """Build the input to ``cluster_bucket_members`` so that any two matching lines share a bucket.

    Args:
        lines: ``node``, its number of ``copies`` and its integer-encoded ``words``.
    """
    tokens = _sort_tokens_by_frequency(lines, workspace)
    postings = drop_redundant_buckets(_build_prefix_buckets(tokens, similarity))
    previous_bucket = "lag(bucket) OVER (PARTITION BY node ORDER BY bucket) AS previous"
    with_previous = postings.selectExpr("bucket", "node", previous_bucket)
    with_signatures = with_previous.join(
        _compute_token_signatures(tokens).join(lines, "node"), "node"
    )
    members = workspace.store(with_signatures.selectExpr("bucket", "node", ENTRY))
    workspace.release(tokens)
    return members


def word_overlap_filter_sql(similarity: Fraction) -> str:
    """Return a SQL filter that matching entries ``a`` and ``b`` pass in their first shared bucket.

    The longer line needs an edit for each token unique to it, and for each of its mask bits that
    the shorter line lacks. Its mask count is a multiple of the shorter line's. The first few masks
    are checked separately because that is cheaper and rules out most pairs.
    """

    def within_edit_limit_sql(longer: str, shorter: str) -> str:
        max_edits = max_edits_sql(f"{longer}.n_words", similarity)
        first_mask_diffs = (
            f"bit_count({longer}.masks[{n}] & ~{shorter}.masks[{n}])"
            for n in range(MIN_MASKS)
        )
        count_missing_bits = f"(mask, n) -> bit_count(mask & ~{shorter}.masks[n % size({shorter}.masks)])"
        lower_bounds = (
            f"{longer}.n_words - {shorter}.n_words + {shorter}.own",
            f"{longer}.own + {' + '.join(first_mask_diffs)}",
            f"aggregate(transform({longer}.masks, {count_missing_bits}), {longer}.own, (total, n) -> total + n)",
        )
        return " AND ".join(f"{bound} <= {max_edits}" for bound in lower_bounds)

    is_candidate = f"if(a.n_words >= b.n_words, {within_edit_limit_sql('a', 'b')}, {within_edit_limit_sql('b', 'a')})"
    return f"(a.previous = b.previous) IS NOT TRUE AND {is_candidate}"


def _sort_tokens_by_frequency(lines: DataFrame, workspace: Workspace) -> DataFrame:
    """Materialize each ``node`` with ``n_words`` and its ``tokens`` sorted by ascending frequency.

    A token packs its frequency across lines into the high bits and its hash into the low bits.
    Hash collisions merge tokens, which can only make lines appear more similar.
    """
    tokens = workspace.store(
        lines.repartition("node")
        .selectExpr("node", "explode(words) AS word")
        .groupBy("node", "word")
        .count()
        .selectExpr("node", "word", "explode(sequence(1, count)) AS repetition")
        .selectExpr(
            "node", f"xxhash64(word, repetition) >>> {64 - _TOKEN_BITS} AS token"
        )
    )
    frequency = f"least(count(*), {(1 << 63 - _TOKEN_BITS) - 1})"
    sorted_tokens = workspace.store(
        tokens.join(
            aggregate_for_skew_join(tokens, "token", frequency=frequency), "token"
        )
        .selectExpr("node", f"(frequency << {_TOKEN_BITS}) | token AS token")
        .repartition("node")
        .groupBy("node")
        .agg(
            *alias_exprs(
                n_words="int(count(*))", tokens="sort_array(collect_list(token))"
            )
        )
    )
    workspace.release(tokens)
    return sorted_tokens


def _build_prefix_buckets(tokens: DataFrame, similarity: Fraction) -> DataFrame:
    """Assign each ``node`` to a ``bucket`` per shared token among its ``max_edits + 1`` rarest.

    A longer matching line allows more edits, but the length difference more than uses them up.
    """
    prefix = f"slice(tokens, 1, int({max_edits_sql('n_words', similarity)}) + 1)"
    prefix_tokens = tokens.selectExpr(
        "node", f"explode(array_distinct({prefix})) AS token"
    )
    return prefix_tokens.filter(f"{_FREQUENCY} > 1").selectExpr(
        "token AS bucket", "node"
    )


def _compute_token_signatures(tokens: DataFrame) -> DataFrame:
    """Compute each line's token signature.

    ``own`` counts the tokens unique to the line, ``masks`` holds bitmasks of its shared tokens,
    and ``oddity`` is its scaled mean inverse token frequency.
    """
    required_masks = f"shiftleft(1, int(ceil(log2(ceil(n_words / {_WORDS_PER_MASK})))))"
    n_masks = f"least(greatest({required_masks}, {MIN_MASKS}), {_MAX_MASKS})"
    token_bits = (
        tokens.selectExpr("*", f"64 * {n_masks} AS n_classes")
        .selectExpr("node", "n_words", "n_classes", "explode(tokens) AS token")
        .selectExpr(
            "*", "int(token % n_classes) AS class", f"{_FREQUENCY} AS frequency"
        )
    )
    partial_signatures = token_bits.groupBy(
        "node", "n_words", *alias_exprs(part="class >> 6")
    ).agg(
        *alias_exprs(
            mask="bit_or(if(frequency > 1, shiftleft(1L, class % 64), 0L))",
            own="count_if(frequency = 1)",
            oddity="sum(1000000 div frequency)",
        )
    )
    signatures = partial_signatures.groupBy("node", "n_words").agg(
        *alias_exprs(
            own="sum(own)",
            oddity="sum(oddity) div n_words",
            parts="map_from_entries(collect_list(struct(part, mask)))",
        )
    )
    masks = f"transform(sequence(0, {n_masks} - 1), part -> coalesce(parts[part], 0L)) AS masks"
    return signatures.selectExpr("node", "n_words", "own", "oddity", masks)
