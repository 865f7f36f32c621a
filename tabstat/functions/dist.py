"""Distribution functions as Spark columns.

The normal CDF and quantile are plain JVM expressions so they can run per row
inside whole-stage code generation (Kolmogorov-Smirnov, Anderson-Darling and
Shapiro-Wilk evaluate them on every order statistic). Student t, chi-square
and F tails need continued fractions; they are Arrow batch functions applied
to aggregated rows only.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from tabstat.functions import special

# Rational Chebyshev approximation of erf/erfc, W. J. Cody (1969); the
# coefficient sets of the public SPECFUN routine CALERF, in its order.
_ERF_A = [3.16112374387056560e00, 1.13864154015062781e02, 3.77485237685302021e02,
          3.20937758913846947e03, 1.85777706184603153e-1]
_ERF_B = [2.36012909523441209e01, 2.44024637934444173e02, 1.28261652607737228e03,
          2.84423683343917062e03]
_ERF_C = [5.64188496988670089e-1, 8.88314979438837594e00, 6.61191906371416295e01,
          2.98635138197400131e02, 8.81952221241769090e02, 1.71204761263407058e03,
          2.05107837782607147e03, 1.23033935479799725e03, 2.15311535474403846e-8]
_ERF_D = [1.57449261107098347e01, 1.17693950891312499e02, 5.37181101862009858e02,
          1.62138957456669019e03, 3.29079923573345963e03, 4.36261909014324716e03,
          3.43936767414372164e03, 1.23033935480374942e03]
_ERF_P = [3.05326634961232344e-1, 3.60344899949804439e-1, 1.25781726111229246e-1,
          1.60837851487422766e-2, 6.58749161529837803e-4, 1.63153871373020978e-2]
_ERF_Q = [2.56852019228982242e00, 1.87295284992346725e00, 5.27905102951428412e-1,
          6.05183413124413191e-2, 2.33520497626869185e-3]
_SQRPI = 5.6418958354775628695e-1

# Normal quantile starting values, P. J. Acklam's rational approximation.
_Q_A = [-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
        1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00]
_Q_B = [-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
        6.680131188771972e01, -1.328068155288572e01]
_Q_C = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
        -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00]
_Q_D = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00,
        3.754408661907416e00]


def _lit(v) -> Column:
    return F.lit(float(v))



def with_erfc(df, x: str, out: str):
    """Adds ``out`` = erfc(``x``), Cody's three ranges, as staged projections.

    Each stage names its inputs, so the generated code stays small and every
    intermediate is evaluated once per row.
    """
    y, s, e = f"__{out}_y", f"__{out}_s", f"__{out}_e"
    df = df.withColumn(y, F.abs(F.col(x)))
    yc = F.col(y)
    df = df.withColumn(s, F.when(yc <= 0.46875, yc * yc).when(yc <= 4.0, yc).otherwise(F.lit(1.0) / (yc * yc)))
    sc = F.col(s)
    # exp(-y^2) split as exp(-y16^2) * exp(-(y - y16)(y + y16)) to keep precision.
    y16 = F.floor(yc * 16.0) / 16.0
    df = df.withColumn(e, F.exp(-y16 * y16) * F.exp(-(yc - y16) * (yc + y16)))
    ec = F.col(e)
    small_num = (((_lit(_ERF_A[4]) * sc + _lit(_ERF_A[0])) * sc + _lit(_ERF_A[1])) * sc + _lit(_ERF_A[2])) * sc + _lit(_ERF_A[3])
    small_den = (((sc + _lit(_ERF_B[0])) * sc + _lit(_ERF_B[1])) * sc + _lit(_ERF_B[2])) * sc + _lit(_ERF_B[3])
    small = F.lit(1.0) - yc * small_num / small_den
    mid_num = _lit(_ERF_C[8]) * sc
    mid_den = sc
    for i in range(7):
        mid_num = (mid_num + _lit(_ERF_C[i])) * sc
        mid_den = (mid_den + _lit(_ERF_D[i])) * sc
    mid = ec * (mid_num + _lit(_ERF_C[7])) / (mid_den + _lit(_ERF_D[7]))
    big_num = _lit(_ERF_P[5]) * sc
    big_den = sc
    for i in range(4):
        big_num = (big_num + _lit(_ERF_P[i])) * sc
        big_den = (big_den + _lit(_ERF_Q[i])) * sc
    big = ec * (_lit(_SQRPI) - sc * (big_num + _lit(_ERF_P[4])) / (big_den + _lit(_ERF_Q[4]))) / yc
    pos = F.when(yc <= 0.46875, small).when(yc <= 4.0, mid).when(yc < 26.6, big).otherwise(F.lit(0.0))
    df = df.withColumn(out, pos)
    xc = F.col(x)
    df = df.withColumn(
        out,
        F.when(xc.isNull() | F.isnan(xc), F.lit(None).cast("double"))
        .when(xc >= 0, F.col(out))
        .otherwise(F.lit(2.0) - F.col(out)),
    )
    return df.drop(y, s, e)


def with_norm_sf(df, z: str, out: str):
    """Adds ``out`` = 1 - Phi(z), accurate far into the upper tail."""
    tmp = f"__{out}_arg"
    df = df.withColumn(tmp, F.col(z) / math.sqrt(2.0))
    df = with_erfc(df, tmp, out)
    return df.withColumn(out, F.col(out) * 0.5).drop(tmp)


def with_norm_cdf(df, z: str, out: str):
    """Adds ``out`` = Phi(z), accurate far into the lower tail."""
    tmp = f"__{out}_arg"
    df = df.withColumn(tmp, -F.col(z) / math.sqrt(2.0))
    df = with_erfc(df, tmp, out)
    return df.withColumn(out, F.col(out) * 0.5).drop(tmp)


def norm_pdf(x: Column) -> Column:
    return F.exp(-0.5 * x * x) / math.sqrt(2.0 * math.pi)


def _poly(coefs, x: Column) -> Column:
    acc = _lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * x + _lit(c)
    return acc


def _ppf_start(p: Column) -> Column:
    plow = 0.02425
    q_low = F.sqrt(-2.0 * F.log(p))
    low = _poly(_Q_C, q_low) / (_poly(_Q_D, q_low) * q_low + 1.0)
    q_c = p - 0.5
    r = q_c * q_c
    central = _poly(_Q_A, r) * q_c / (_poly(_Q_B, r) * r + 1.0)
    q_high = F.sqrt(-2.0 * F.log(1.0 - p))
    high = -_poly(_Q_C, q_high) / (_poly(_Q_D, q_high) * q_high + 1.0)
    return F.when(p < plow, low).when(p <= 1 - plow, central).otherwise(high)


def with_norm_ppf(df, p: str, out: str):
    """Adds ``out`` = normal quantile of column ``p``.

    Acklam's approximation refined by one Halley step on Cody's erfc.
    """
    x0, lo, hi = f"__{out}_x0", f"__{out}_lo", f"__{out}_hi"
    pc = F.col(p)
    df = df.withColumn(x0, _ppf_start(pc))
    df = with_norm_cdf(df, x0, lo)
    df = with_norm_sf(df, x0, hi)
    xc = F.col(x0)
    e = F.when(xc < 0, F.col(lo) - pc).otherwise((F.lit(1.0) - pc) - F.col(hi))
    u = e * math.sqrt(2.0 * math.pi) * F.exp(xc * xc / 2.0)
    tmp_u = f"__{out}_u"
    df = df.withColumn(tmp_u, u)
    uc = F.col(tmp_u)
    x1 = xc - uc / (F.lit(1.0) + xc * uc / 2.0)
    val = (
        F.when(pc.isNull() | (pc < 0) | (pc > 1), F.lit(None).cast("double"))
        .when(pc == 0, F.lit(float("-inf")))
        .when(pc == 1, F.lit(float("inf")))
        .otherwise(x1)
    )
    return df.withColumn(out, val).drop(x0, lo, hi, tmp_u)


def _pd_float(s: pd.Series):
    return pd.to_numeric(s, errors="coerce").astype("float64").to_numpy()


@pandas_udf(DoubleType())
def _norm_sf_udf(z: pd.Series) -> pd.Series:
    return pd.Series(special.norm_sf(_pd_float(z)))


@pandas_udf(DoubleType())
def _t_two_sided_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series(special.t_sf_two_sided(_pd_float(t), _pd_float(df)))


@pandas_udf(DoubleType())
def _t_upper_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series(special.t_sf(_pd_float(t), _pd_float(df)))


@pandas_udf(DoubleType())
def _chi2_sf_udf(x: pd.Series, k: pd.Series) -> pd.Series:
    return pd.Series(special.chi2_sf(_pd_float(x), _pd_float(k)))


@pandas_udf(DoubleType())
def _f_sf_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return pd.Series(special.f_sf(_pd_float(f), _pd_float(d1), _pd_float(d2)))


@pandas_udf(DoubleType())
def _ks_sf_udf(d: pd.Series, n: pd.Series) -> pd.Series:
    dv, nv = _pd_float(d), _pd_float(n)
    out = [float("nan") if (pd.isna(a) or pd.isna(b)) else special.ks_sf_exact(a, int(b)) for a, b in zip(dv, nv)]
    return pd.Series(out, dtype="float64")


@pandas_udf(DoubleType())
def _lilliefors_udf(d: pd.Series, n: pd.Series) -> pd.Series:
    dv, nv = _pd_float(d), _pd_float(n)
    out = [float("nan") if (pd.isna(a) or pd.isna(b)) else special.lilliefors_p(a, int(b)) for a, b in zip(dv, nv)]
    return pd.Series(out, dtype="float64")


@pandas_udf(DoubleType())
def _log_beta_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    av, bv = _pd_float(a), _pd_float(b)
    out = [float("nan") if (pd.isna(x) or pd.isna(y) or x <= 0 or y <= 0) else special.log_beta(x, y)
           for x, y in zip(av, bv)]
    return pd.Series(out, dtype="float64")


def _nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def norm_sf(z: Column) -> Column:
    """1 - Phi(z) for aggregated rows (one row per test)."""
    return _nan_to_null(_norm_sf_udf(z.cast("double")))


def norm_cdf(z: Column) -> Column:
    return norm_sf(-z)


def norm_two_sided(z: Column) -> Column:
    """P(|Z| >= |z|) for aggregated rows."""
    return norm_sf(F.abs(z)) * 2.0


def t_two_sided(t: Column, df: Column) -> Column:
    return _nan_to_null(_t_two_sided_udf(t.cast("double"), df.cast("double")))


def t_upper(t: Column, df: Column) -> Column:
    return _nan_to_null(_t_upper_udf(t.cast("double"), df.cast("double")))


def chi2_sf(x: Column, k: Column) -> Column:
    return _nan_to_null(_chi2_sf_udf(x.cast("double"), k.cast("double")))


def f_sf(f: Column, d1: Column, d2: Column) -> Column:
    return _nan_to_null(_f_sf_udf(f.cast("double"), d1.cast("double"), d2.cast("double")))


def ks_sf(d: Column, n: Column) -> Column:
    return _nan_to_null(_ks_sf_udf(d.cast("double"), n.cast("double")))


def lilliefors_p(d: Column, n: Column) -> Column:
    return _nan_to_null(_lilliefors_udf(d.cast("double"), n.cast("double")))


def log_beta(a: Column, b: Column) -> Column:
    return _nan_to_null(_log_beta_udf(a.cast("double"), b.cast("double")))


Z975 = special.norm_ppf(0.975)
Z80 = special.norm_ppf(0.8)


@pandas_udf(DoubleType())
def _shapiro_p_udf(w: pd.Series, n: pd.Series) -> pd.Series:
    wv, nv = _pd_float(w), _pd_float(n)
    out = [float("nan") if (pd.isna(a) or pd.isna(b)) else special.shapiro_p(a, int(b)) for a, b in zip(wv, nv)]
    return pd.Series(out, dtype="float64")


@pandas_udf(DoubleType())
def _anderson_p_udf(a2: pd.Series, n: pd.Series) -> pd.Series:
    av, nv = _pd_float(a2), _pd_float(n)
    out = [float("nan") if (pd.isna(a) or pd.isna(b)) else special.anderson_p(a, int(b)) for a, b in zip(av, nv)]
    return pd.Series(out, dtype="float64")


def shapiro_p(w: Column, n: Column) -> Column:
    return _nan_to_null(_shapiro_p_udf(w.cast("double"), n.cast("double")))


def anderson_p(a2: Column, n: Column) -> Column:
    return _nan_to_null(_anderson_p_udf(a2.cast("double"), n.cast("double")))
