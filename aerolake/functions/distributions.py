"""Probability distributions for regression inference."""

import math
from collections.abc import Sequence

from aerolake.functions.sql import double_literal

# Wichura's rational approximations of the normal quantile (algorithm AS 241, 1988), accurate to
# about sixteen digits. Each holds numerator and denominator coefficients, highest power first.
_CENTRAL_COEFFICIENTS = (
    (
        2.5090809287301226727e3,
        3.3430575583588128105e4,
        6.7265770927008700853e4,
        4.5921953931549871457e4,
        1.3731693765509461125e4,
        1.9715909503065514427e3,
        1.3314166789178437745e2,
        3.3871328727963666080,
    ),
    (
        5.2264952788528545610e3,
        2.8729085735721942674e4,
        3.9307895800092710610e4,
        2.1213794301586595867e4,
        5.3941960214247511077e3,
        6.8718700749205790830e2,
        4.2313330701600911252e1,
        1.0,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        7.7454501427834140764e-4,
        2.2723844989269184583e-2,
        2.4178072517745061177e-1,
        1.2704582524523683826,
        3.6478483247632046050,
        5.7694972214606914055,
        4.6303378461565452959,
        1.4234371107496835773,
    ),
    (
        1.0507500716444168432e-9,
        5.4759380849953449460e-4,
        1.5198666563616457197e-2,
        1.4810397642748007459e-1,
        6.8976733498510000455e-1,
        1.6763848301838038494,
        2.0531916266377588219,
        1.0,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        2.0103343992922881327e-7,
        2.7115555687434875782e-5,
        1.2426609473880784386e-3,
        2.6532189526576123093e-2,
        2.9656057182850489123e-1,
        1.7848265399172913358,
        5.4637849111641143699,
        6.6579046435011037772,
    ),
    (
        2.0442631033899397856e-15,
        1.4215117583164458887e-7,
        1.8463183175100546818e-5,
        7.8686913114561325910e-4,
        1.4875361290850614853e-2,
        1.3692988092273580531e-1,
        5.9983220655588793769e-1,
        1.0,
    ),
)


def normal_quantile(probability: str) -> str:
    """Build SQL for the standard normal quantile of a probability strictly between 0 and 1."""
    offset = f"({probability} - 0.5D)"
    tail_distance = f"sqrt(-ln(least({probability}, 1 - {probability})))"
    central_approx = _rational_function_sql(
        _CENTRAL_COEFFICIENTS, f"(0.180625D - {offset} * {offset})"
    )
    tail_approx = _rational_function_sql(
        _TAIL_COEFFICIENTS, f"({tail_distance} - 1.6D)"
    )
    far_tail_approx = _rational_function_sql(
        _FAR_TAIL_COEFFICIENTS, f"({tail_distance} - 5)"
    )
    return (
        f"CASE WHEN abs({offset}) <= 0.425D THEN {offset} * {central_approx} "
        f"WHEN {tail_distance} <= 5 THEN sign({offset}) * {tail_approx} "
        f"ELSE sign({offset}) * {far_tail_approx} END"
    )


def _rational_function_sql(polynomials: Sequence[Sequence[float]], x: str) -> str:
    def build_horner_expr(coefficients: Sequence[float]) -> str:
        expr = double_literal(coefficients[0])
        for coefficient in coefficients[1:]:
            expr = f"({expr} * {x} + {double_literal(coefficient)})"
        return expr

    return " / ".join(map(build_horner_expr, polynomials))


def f_upper_tail(statistic: float, df_numerator: float, df_denominator: float) -> float:
    """Return the probability that an F-distributed variable exceeds ``statistic``."""
    if statistic <= 0:
        return 1.0
    odds = df_numerator * statistic / df_denominator
    a, b = df_numerator / 2, df_denominator / 2
    prefactor = math.exp(
        -a * math.log1p(1 / odds) - b * math.log1p(odds) - _log_beta(a, b)
    )
    x = odds / (1 + odds)
    # With billions of rows, 1 - x loses most of x's precision, so use the complement as long as
    # the tail probability is large enough to avoid catastrophic cancellation.
    if x < (a + 1) / (a + b + 2) or (x < 1e-4 and prefactor > 1e-6):
        return 1 - prefactor * _beta_continued_fraction(a, b, x) / a
    return prefactor * _beta_continued_fraction(b, a, 1 / (1 + odds)) / b


def t_two_sided(statistic: float, df: float) -> float:
    """Return the two-sided Student-t p-value for ``statistic``."""
    return f_upper_tail(statistic * statistic, 1, df)


def t_critical(confidence: float, df: float) -> float:
    """Return the critical value for a two-sided Student-t confidence interval."""
    low, high = 0.0, 2.0
    while t_two_sided(high, df) > 1 - confidence:
        low, high = high, 2 * high
    while low < (middle := (low + high) / 2) < high:
        low, high = (
            (middle, high)
            if t_two_sided(middle, df) > 1 - confidence
            else (low, middle)
        )
    return high


def _log_beta(a: float, b: float) -> float:
    small, large = sorted((a, b))
    if large < 1e4:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    # Use Stirling's series for the difference of two large, nearly equal log-gamma values.
    total = small + large
    log_gamma_diff = (large - 0.5) * math.log1p(small / large) + small * (
        math.log(total) - 1
    )
    return math.lgamma(small) - log_gamma_diff + small / (12 * large * total)


def _beta_continued_fraction(a: float, b: float, x: float, depth: int = 200) -> float:
    """Evaluate the continued fraction of the incomplete beta function by backward recurrence."""
    denominator = 1.0
    for m in range(depth, 0, -1):
        denominator = (
            1 + m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)) / denominator
        )
        denominator = (
            1
            - (a + m - 1)
            * (a + b + m - 1)
            * x
            / ((a + 2 * m - 2) * (a + 2 * m - 1))
            / denominator
        )
    return 1 / denominator
