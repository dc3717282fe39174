"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Documents are first aggregated into *cells*, one per combination of levels. Iterative proportional
fitting (Deming and Stephan 1940) then scales the cells' sampling rates one margin at a time until
all targets are met. Everything runs in Spark SQL, and the documents themselves are never grouped.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    lower,
    struct,
    transform,
    when,
)

from aerolake.functions.sql import double_literal, alias_exprs, quoted
from aerolake.llm.frames import temp_column_name, uniform_draw
from aerolake.operators.joins import is_broadcastable, lookup_join
from aerolake.sources.scratch import Workspace, materialize

WORD_COUNT_SQL = r"bigint(regexp_count(coalesce(text, ''), r'[^\x20\x09-\x0D]+'))"
"""SQL for a document's word count, the default estimate of its token count."""

_SWEEPS_PER_JOB = 3
_MIN_IMPROVEMENT = 0.05
_PROBABILITY = "least(rate, 1)"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TemperatureTarget:
    """Target shares proportional to ``current_share ** exponent``: 1 is unchanged, 0 is uniform."""

    exponent: float


type Target = Mapping[str | None, float] | TemperatureTarget


def topic_by_keywords(keywords: Mapping[str, Sequence[str]], otherwise: str) -> Column:
    """Return the first topic with a lowercase keyword in ``text``, for corpora without topics."""

    def match_topic(text: Column) -> Column:
        matches = (
            when(reduce(or_, map(text.contains, keywords[topic])), topic)
            for topic in keywords
        )
        return coalesce(*matches, lit(otherwise))

    # Binding the text as a lambda argument lowercases it once instead of once per keyword.
    return transform(array(lower("text")), match_topic)[0]


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    sample_fraction: float,
    tokens: str = WORD_COUNT_SQL,
    seed: int = 0,
    rate_as: str = "probability",
) -> DataFrame:
    """Sample documents using :func:`calibrate_sampling_rates` and add the rate as ``rate_as``.

    The random draw depends only on ``doc_id`` and the seed, so sampling is deterministic and
    without replacement. Rows with the same id, including null, share a draw. Null and empty texts
    have no tokens and are sampled at the rate of their cell.
    """
    rates = calibrate_sampling_rates(docs, targets, sample_fraction, tokens)
    key_cols = {name: temp_column_name() for name in targets}
    row_col = temp_column_name()
    packed = docs.select(
        struct("*").alias(row_col),
        *(_level_column(n).alias(k) for n, k in key_cols.items()),
    )
    lookup = rates.toDF(*key_cols.values(), "tokens", "probability").drop("tokens")
    join_keys = {key: key for key in key_cols.values()}
    with_rates = lookup_join(packed, lookup, join_keys, "inner", match_nulls=True)
    sampled = with_rates.filter(
        uniform_draw(col(row_col)["doc_id"], lit(seed)) < col("probability")
    )
    doc_cols = (
        col(row_col)[n].alias(n) for n in docs.columns if n.lower() != rate_as.lower()
    )
    return sampled.select(*doc_cols, col("probability").alias(rate_as))


def calibrate_sampling_rates(
    docs: DataFrame,
    targets: Mapping[str, Target],
    sample_fraction: float,
    tokens: str = WORD_COUNT_SQL,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Return each cell's levels, ``tokens`` and sampling ``probability``.

    Null is treated as a regular level. A level with fewer tokens than its target is fully sampled,
    and the shortfall is spread proportionally over the margin's other levels. Cells with no tokens
    or with a level that has no weight are excluded. If the margins conflict, the last one is
    satisfied and the maximum relative error is logged as a warning.

    Args:
        targets: for each column, a weight per level or a :class:`TemperatureTarget`.
        sample_fraction: the fraction of all tokens to sample.
        tokens: SQL for a document's token count, such as a column of exact counts.
        tolerance: the relative error within which a target is considered met.
    """
    if not (targets and 0 < sample_fraction <= 1):
        raise ValueError(
            "give at least one target, and a keep_share above 0 and at most 1"
        )
    levels = [f"level_{margin}" for margin in range(len(targets))]
    grouped = docs.groupBy(
        *(_level_column(name).alias(level) for name, level in zip(targets, levels))
    )
    with Workspace(docs.sparkSession, "mixing") as workspace:
        cell_totals = grouped.agg(*alias_exprs(tokens=f"double(sum({tokens}))")).filter(
            "tokens > 0"
        )
        cells, metrics = workspace.store_measured(
            cell_totals, tokens="coalesce(sum(tokens), 0)"
        )
        weighted = workspace.store(
            _with_weights(cells, dict(zip(levels, targets.values())))
        )
        with_targets = _with_token_targets(
            weighted, levels, sample_fraction * metrics["tokens"]
        )
        raked = _rake(with_targets, levels, tolerance, workspace)
        probability = (
            f"if(rate >= {double_literal(1 - tolerance)}, 1, rate) AS probability"
        )
        rates = raked.selectExpr(*levels, "tokens", probability)
        return materialize(rates, "sampling-rates").toDF(
            *targets, "tokens", "probability"
        )


def _level_column(column: str) -> Column:
    return col(quoted(column))


def _with_weights(cells: DataFrame, targets: Mapping[str, Target]) -> DataFrame:
    """Add ``<level>_weight`` and ``<level>_supply`` (available tokens) for each margin."""
    for level, target in targets.items():
        if not isinstance(target, TemperatureTarget):
            weight = when(lit(False), 0.0)
            for name, value in target.items():
                weight = weight.when(col(level).eqNullSafe(name), float(value))
            cells = cells.withColumn(f"{level}_weight", weight).filter(
                f"{level}_weight > 0"
            )
    for level, target in targets.items():
        cells = cells.selectExpr(
            "*", f"sum(tokens) OVER (PARTITION BY {level}) AS {level}_supply"
        )
        if isinstance(target, TemperatureTarget):
            cells = cells.withColumn(
                f"{level}_weight", F.pow(f"{level}_supply", target.exponent)
            )
    return cells


def _with_token_targets(
    cells: DataFrame, levels: list[str], budget: float
) -> DataFrame:
    """Add each margin's token target as ``<level>_goal``, and the initial ``rate``.

    A target is the level's weight times its margin's scale, capped at its available tokens. The
    scale is increased until the targets sum to the budget or all levels are fully sampled.
    """
    scales = dict.fromkeys(levels, 0.0)

    def is_saturated_sql(level: str) -> str:
        return f"{level}_weight * {double_literal(scales[level])} >= {level}_supply * (1 - 1e-9)"

    def next_scale_sql(level: str) -> str:
        saturated_tokens = f"sum(if({is_saturated_sql(level)}, tokens, 0))"
        remaining_weight = f"sum(if({is_saturated_sql(level)}, 0, {level}_weight * tokens / {level}_supply))"
        return f"coalesce(try_divide({double_literal(budget)} - {saturated_tokens}, {remaining_weight}), 0)"

    while True:
        candidates = zip(
            levels, cells.selectExpr(*map(next_scale_sql, levels)).first(), strict=True
        )
        updates = {
            level: scale
            for level, scale in candidates
            if scale > scales[level] * (1 + 1e-9)
        }
        if not updates:
            break
        scales |= updates
    target_exprs = {
        f"{level}_goal": f"least({level}_weight * {double_literal(scale)}, {level}_supply)"
        for level, scale in scales.items()
    }
    return cells.select(*levels, "tokens", *alias_exprs(**target_exprs, rate="1D"))


def _rake(
    cells: DataFrame, levels: list[str], tolerance: float, workspace: Workspace
) -> DataFrame:
    """Run iterative proportional fitting until it converges or the maximum error plateaus."""
    cells, error = workspace.store(cells), math.inf
    error_cols = ", ".join(f"{level}_miss" for level in levels)
    while True:
        # Coalesce a small table to one partition to avoid a shuffle per margin.
        partitioned = cells.coalesce(1) if is_broadcastable(cells) else cells
        scaled = reduce(_scale_to_margin, levels * _SWEEPS_PER_JOB, partitioned)
        cells, metrics = workspace.store_measured(
            scaled, miss=f"coalesce(max(greatest(0, {error_cols})), 0)"
        )
        previous_error, error = error, metrics["miss"]
        if error <= tolerance:
            return cells
        if error > (1 - _MIN_IMPROVEMENT) * previous_error:
            _log.warning(
                "the targets can't all be met; one is off by %.2f%%", 100 * error
            )
            return cells


def _scale_to_margin(cells: DataFrame, level: str) -> DataFrame:
    """Scale each level's rates to meet its target, given that cells saturate at 100%.

    Assuming the cells with the k highest rates are saturated gives a scale factor for the rest. An
    incorrect k overestimates the token count, so the largest candidate factor is the correct one.
    """
    level_window = f"OVER (PARTITION BY {level})"
    running_window = f"OVER (PARTITION BY {level} ORDER BY rate)"
    saturated_tokens = f"sum(tokens) {level_window} - sum(tokens) {running_window}"
    exprs = {
        f"{level}_miss": f"abs(sum(tokens * {_PROBABILITY}) {level_window} / {level}_goal - 1)",
        "factor": f"try_divide({level}_goal - ({saturated_tokens}), sum(tokens * rate) {running_window})",
    }
    factors = cells.withColumns({name: expr(sql) for name, sql in exprs.items()})
    return factors.withColumn(
        "rate", expr(f"rate * coalesce(max(factor) {level_window}, 1)")
    )
