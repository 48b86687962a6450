"""Tail probabilities and power constants for the experiment tests.

Spark SQL has no ``erf`` or incomplete beta function, so the two tail
probabilities run as Arrow-batched pandas UDFs.  They are applied after the
data has been reduced to one row per group, so Python sees a handful of rows.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_EPS = 1e-15
_TINY = 1e-300


def _beta_fraction(x: float, a: float, b: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    f = _TINY
    c = f
    d = 0.0
    for j in range(1, 10000):
        if j == 1:
            num = 1.0
        else:
            m = (j - 1) // 2
            if (j - 1) % 2 == 1:
                num = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
            else:
                num = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        d = 1.0 + num * d
        d = _TINY if abs(d) < _TINY else d
        c = 1.0 + num / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        step = c * d
        f *= step
        if abs(step - 1.0) < _EPS:
            break
    return f


def regularized_beta(x: float, a: float, b: float) -> float:
    """I_x(a, b) for 0 <= x <= 1 and a, b > 0."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = a * math.log(x) + b * math.log1p(-x) - (math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_fraction(x, a, b) / a
    return 1.0 - math.exp(log_front) * _beta_fraction(1.0 - x, b, a) / b


def student_t_two_sided(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return regularized_beta(df / (df + t * t), df / 2.0, 0.5)


def normal_two_sided(z: float) -> float:
    """P(|Z| >= |z|) for the standard normal."""
    if z is None or math.isnan(z):
        return float("nan")
    return math.erfc(abs(z) / math.sqrt(2.0))


def normal_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def normal_quantile(p: float) -> float:
    """Inverse of ``normal_cdf`` by bisection; accurate to double precision."""
    lo, hi = -40.0, 40.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if normal_cdf(mid) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0


def power_constant(alpha: float = 0.05, power: float = 0.8) -> float:
    """The ``d`` solving ``Phi(d - z) + Phi(-d - z) = power`` with ``z = Phi^-1(1 - alpha/2)``.

    Group sizes are ``(d / h)^2 (1 + 1/ratio)`` for Cohen's effect size ``h``.
    The defaults give 2.801581787013578.
    """
    z = normal_quantile(1.0 - alpha / 2.0)
    lo, hi = 0.0, 40.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if normal_cdf(mid - z) + normal_cdf(-mid - z) < power:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0


@F.pandas_udf(DoubleType())
def _t_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([student_t_two_sided(float(a), float(b)) for a, b in zip(t, df)], dtype="float64")


@F.pandas_udf(DoubleType())
def _z_p_udf(z: pd.Series) -> pd.Series:
    return pd.Series([normal_two_sided(float(a)) for a in z], dtype="float64")


def t_test_p_value(t: Column, df: Column) -> Column:
    """Two-sided Student t p-value; NULL when either input is NULL or NaN."""
    ok = t.isNotNull() & df.isNotNull() & ~F.isnan(t) & ~F.isnan(df)
    return F.when(ok, _t_p_udf(t, df))


def z_test_p_value(z: Column) -> Column:
    """Two-sided standard normal p-value; NULL when the input is NULL or NaN."""
    return F.when(z.isNotNull() & ~F.isnan(z), _z_p_udf(z))
