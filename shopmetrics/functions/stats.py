"""Rates and the two-proportion z-test as Spark column expressions.

Everything stays inside Spark's generated code: no Python runs per row.
Division never throws: a zero or NULL divisor gives NULL.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hart's rational approximation of the normal tail (West, "Better
# approximations to cumulative normal functions", 2005), highest power first.
_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
# Beyond this |z| the polynomial gives way to a continued fraction.
_POLYNOMIAL_LIMIT = 7.07106781186547
# Beyond this |z| the tail is below the smallest double.
_TAIL_LIMIT = 37.0
_SQRT_2PI = 2.506628274631


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """True division as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def relative_lift(treatment_rate: Column | str, control_rate: Column | str) -> Column:
    """(treatment - control) / control; NULL when the control rate is 0 or NULL."""
    t, c = _col(treatment_rate), _col(control_rate)
    return F.try_divide(t - c, c)


def _horner(x: Column, coefficients: tuple[float, ...]) -> Column:
    acc = F.lit(coefficients[0])
    for coefficient in coefficients[1:]:
        acc = acc * x + F.lit(coefficient)
    return acc


def normal_upper_tail(x: Column | str) -> Column:
    """P(Z > x) for x >= 0, accurate to about 1e-15 absolute."""
    x = _col(x)
    gauss = F.exp(-x * x / 2)
    near = gauss * _horner(x, _TAIL_NUMERATOR) / _horner(x, _TAIL_DENOMINATOR)
    fraction = x + F.lit(0.65)
    for k in (4, 3, 2, 1):
        fraction = x + F.lit(float(k)) / fraction
    far = gauss / fraction / F.lit(_SQRT_2PI)
    return (
        F.when(x > _TAIL_LIMIT, F.lit(0.0))
        .when(x < _POLYNOMIAL_LIMIT, near)
        .otherwise(far)
    )


def two_sided_p_value(z: Column | str) -> Column:
    """erfc(|z| / sqrt 2): the two-sided normal tail probability of z."""
    z = _col(z)
    return F.when(z.isNotNull(), F.lit(2.0) * normal_upper_tail(F.abs(z)))


def pooled_z(
    control_orders: Column | str,
    control_sessions: Column | str,
    treatment_orders: Column | str,
    treatment_sessions: Column | str,
) -> Column:
    """Pooled two-proportion z statistic, treatment minus control.

    r = (x_t + x_c) / (n_t + n_c);
    z = (x_t/n_t - x_c/n_c) / sqrt(r (1 - r) (1/n_t + 1/n_c)).
    NULL unless 0 < r < 1, and NULL on any zero or NULL count of trials.
    No continuity correction.
    """
    xc, nc = _col(control_orders).cast("double"), _col(control_sessions).cast("double")
    xt, nt = _col(treatment_orders).cast("double"), _col(treatment_sessions).cast("double")
    pooled = F.try_divide(xt + xc, nt + nc)
    spread = pooled * (F.lit(1.0) - pooled) * (F.try_divide(F.lit(1.0), nt) + F.try_divide(F.lit(1.0), nc))
    z = F.try_divide(F.try_divide(xt, nt) - F.try_divide(xc, nc), F.sqrt(spread))
    return F.when((pooled > 0) & (pooled < 1), z)


def is_significant(p_value: Column | str, alpha: float = 0.05) -> Column:
    """True when p is strictly below alpha; false when p is NULL."""
    return F.coalesce(_col(p_value) < F.lit(alpha), F.lit(False))


def log_factorial(n: Column | str) -> Column:
    """ln(n!) for n >= 0 by Stirling's series, accurate to about 1e-13.

    The series is taken at n + 9, and the surplus factors are divided out.
    """
    n = _col(n).cast("double")
    z = n + 9
    series = (z - 0.5) * F.log(z) - z + math.log(2 * math.pi) / 2
    series += 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - 1 / (1680 * z**7) + 1 / (1188 * z**9)
    surplus = F.lit(1.0)
    for k in range(1, 9):
        surplus = surplus * (n + k)
    return series - F.log(surplus)
