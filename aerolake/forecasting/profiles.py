"""Time series features needed before model fitting: seasonality, trend and differencing order.

A series has one value per month, so it is collected into an array and uses array functions.
"""

from pyspark.sql import DataFrame

from aerolake.functions.sql import inline_rows, alias_exprs

SEASONAL_ADJUSTMENT_THRESHOLD = 0.5
"""The seasonal strength above which a series is seasonally adjusted."""

SEASONAL_DIFFERENCING_THRESHOLD = 0.64
"""The seasonal strength above which seasonal differencing applies (Wang, Smith, Hyndman 2006)."""

KPSS_CRITICAL = 0.463
"""The 5% critical value of the KPSS test for level stationarity."""

VARIANCE_EPSILON = 1e-20
"""A variance of scaled values below this threshold is treated as floating-point noise."""


def profile_series(history_df: DataFrame, season: int) -> DataFrame:
    """Return one profile row per gap-free series, normalised by its mean absolute value ``scale``.

    Columns:
        n, y: the series length and the scaled values.
        is_positive: whether all values are positive, as multiplicative models require.
        effects, factors: the additive and multiplicative seasonal indices, starting at the
            seasonal position of the first value.
        is_seasonal: whether the seasonality is strong enough to adjust for.
        intercept, slope: the least-squares fit of the adjusted values on time 1 to n.
        seasonal_differences, differences: the differencing orders needed for stationarity.
        step_deviation: the root mean square of the month-over-month changes.
    """
    ordered_values = "sort_array(collect_list(struct(ds, y))).y"
    scale = "coalesce(nullif(avg(abs(y)), 0), 1)"
    agg_exprs = alias_exprs(
        n="count(*)", counts=ordered_values, scale=scale, is_positive="min(y) > 0"
    )
    series_df = _add_columns_via_generator(
        history_df.groupBy("unique_id").agg(*agg_exprs),
        y=_array_transform("counts", "x / scale"),
    )
    series_df = _add_seasonal_effects(series_df, season)
    adjusted = f"if(is_positive, x / factors[i % {season}], x - effects[i % {season}])"
    series_df = _add_columns_via_generator(
        series_df,
        adjusted=f"if(is_seasonal, {_array_transform('y', adjusted)}, y)",
        z=f"if(seasonal_differences = 1, {_array_diff('y', season)}, y)",
    )
    series_df = _add_columns_via_generator(
        series_df, dz=_array_diff("z", 1), slope=_slope("adjusted")
    )
    series_df = _add_columns_via_generator(
        series_df, z_mean=_array_mean("z"), dz_mean=_array_mean("dz")
    )
    series_df = _add_columns_via_generator(
        series_df,
        z_walk=_cumulative_deviations("z", "z_mean"),
        dz_walk=_cumulative_deviations("dz", "dz_mean"),
    )
    derived_columns = alias_exprs(
        intercept=f"{_array_mean('adjusted')} - slope * (n + 1) / 2",
        differences=f"if({_is_nonstationary('z_walk')}, if({_is_nonstationary('dz_walk')}, 2, 1), 0)",
        step_deviation=f"if(n > 1, sqrt({_sum_of_squares(_array_diff('y', 1))} / (n - 1)), 1)",
    )
    passthrough_columns = "unique_id n y scale is_positive effects factors is_seasonal seasonal_differences slope"
    return series_df.select(*passthrough_columns.split(), *derived_columns)


def _add_seasonal_effects(series_df: DataFrame, season: int) -> DataFrame:
    """Estimate seasonal effects by regressing each series on a linear trend and seasonal dummies.

    Unlike a centred moving average, this also uses the first and last six months, which are a third
    of a three-year series. Seasonal strength is the fraction of the detrended variance that the
    effects explain, adjusted for degrees of freedom.
    """
    season_positions = f"sequence(0, least(n, {season}) - 1)"
    season_subscript = f"[i % {season}]"
    subseries = f"filter(y, (value, place) -> place % {season} = slot)"
    series_df = _add_columns_via_generator(
        series_df,
        slot_places=f"transform({season_positions}, slot -> (slot + n - 1 - (n - 1 - slot) % {season}) / 2)",
        slot_means=f"transform({season_positions}, slot -> {_array_mean(subseries)})",
        mean=_array_mean("y"),
        line_slope=_slope("y"),
    )
    centred_time = f"(i - slot_places{season_subscript})"
    centred_value = f"(x - slot_means{season_subscript})"
    sum_xy, sum_xx = (
        _array_sum(_array_transform("y", f"{centred_time} * {term}"))
        for term in (centred_value, centred_time)
    )
    series_df = _add_columns_via_generator(
        series_df, drift=f"coalesce(try_divide({sum_xy}, {sum_xx}), 0)"
    )
    series_df = _add_columns_via_generator(
        series_df,
        levels="zip_with(slot_means, slot_places, (level, place) -> level - drift * place)",
        about_line=_sum_of_squares(
            _array_transform("y", "x - mean - line_slope * (i - (n - 1) / 2)")
        ),
        about_season=_sum_of_squares(
            _array_transform("y", f"{centred_value} - drift * {centred_time}")
        ),
    )
    unexplained_fraction = (
        f"(about_season / (n - {season} - 1)) / (about_line / (n - 2))"
    )
    strength = f"if(n >= {2 * season} AND about_line > {VARIANCE_EPSILON} * n, 1 - {unexplained_fraction}, 0)"
    effect = f"coalesce(get(levels, slot) - {_array_mean('levels')}, 0)"
    series_df = _add_columns_via_generator(
        series_df, effects=f"transform(sequence(0, {season - 1}), slot -> {effect})"
    )
    return _add_columns_via_generator(
        series_df,
        factors=_array_transform("effects", "greatest(1 + x, 0.05D)"),
        is_seasonal=f"{strength} > {SEASONAL_ADJUSTMENT_THRESHOLD}",
        seasonal_differences=f"int({strength} > {SEASONAL_DIFFERENCING_THRESHOLD})",
    )


def _is_nonstationary(cumulative_sums: str) -> str:
    """Build SQL for whether KPSS rejects level stationarity, given the cumulative deviations.

    The long-run variance under a Bartlett window is the mean square of the moving sums of that
    width, which are computed as differences of the cumulative sums.
    """
    window_size = f"(1 + int(3 * sqrt(size({cumulative_sums})) / 13))"
    padding = f"array_repeat(0D, {window_size})"
    moving_sums = f"zip_with({cumulative_sums} || {padding}, {padding} || {cumulative_sums}, (upto, before) -> upto - before)"
    scaled_long_run_variance = f"{_sum_of_squares(moving_sums)} / {window_size}"
    threshold = f"{KPSS_CRITICAL} * size({cumulative_sums}) * greatest({scaled_long_run_variance}, {VARIANCE_EPSILON})"
    return f"{_sum_of_squares(cumulative_sums)} > {threshold}"


def _sum_of_squares(values: str) -> str:
    return f"aggregate({values}, 0D, (total, x) -> total + x * x)"


def _array_sum(values: str) -> str:
    return f"aggregate({values}, 0D, (total, x) -> total + x)"


def _array_mean(values: str) -> str:
    return f"try_divide({_array_sum(values)}, size({values}))"


def _array_transform(values: str, expression: str) -> str:
    """Build SQL that applies ``expression`` to each element ``x`` with zero-based index ``i``."""
    return f"transform({values}, (x, i) -> {expression})"


def _array_diff(values: str, lag: int) -> str:
    return _array_transform(
        f"slice({values}, {lag + 1}, size({values}))", f"x - {values}[i]"
    )


def _slope(values: str) -> str:
    """Build SQL for the least-squares slope of ``n`` values over time; null when ``n`` is 1."""
    sum_xy = _array_sum(
        _array_transform(values, f"(x - {values}[0]) * (i - (n - 1) / 2)")
    )
    return f"try_divide({sum_xy}, n * (n * n - 1) / 12)"


def _cumulative_deviations(values: str, mean: str) -> str:
    """Build SQL for the cumulative sums of the deviations from the mean."""
    merge_expr = (
        f"array_append(sums, coalesce(try_element_at(sums, -1), 0) + (x - {mean}))"
    )
    return (
        f"aggregate({values}, array_repeat(double(NULL), 0), (sums, x) -> {merge_expr})"
    )


def _add_columns_via_generator(df: DataFrame, **expressions: str) -> DataFrame:
    """Add columns through a generator so downstream lambdas don't recompute them per element."""
    return df.selectExpr("*", inline_rows([expressions]))
