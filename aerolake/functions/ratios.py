"""Ratio expressions that return null instead of failing on division by zero."""


def ratio(part: str, whole: str) -> str:
    """Build SQL for ``part / whole`` as a double."""
    return f"try_divide(double({part}), {whole})"


def percent(part: str, whole: str) -> str:
    """Build SQL for ``part`` as an unrounded percentage of ``whole``."""
    return f"try_divide(100 * double({part}), {whole})"


def rounded_ratio(total: str, count: str) -> str:
    """Build SQL for ``total / count`` rounded to two decimal places, with ties away from zero.

    ``count`` must be a positive integer. Rounding uses decimals, since 1.005 as a double is just
    below the tie and would round down. Only totals that overflow the decimal use floating point.
    """
    decimal_total = f"try_cast(abs({total}) AS decimal(24, 8))"
    hundredths = f"(200 * {decimal_total} + ({count})) div nullif(2 * ({count}), 0)"
    signed_ratio = f"if(({total}) < 0, -1, 1) * ({hundredths}) / 100"
    return f"coalesce({signed_ratio}, round({ratio(total, count)}, 2))"


def rounded_percent(part: str, whole: str) -> str:
    """Build SQL for ``part`` as a percentage of ``whole``, to two decimals, ties away from zero."""
    return rounded_ratio(f"100 * ({part})", whole)
