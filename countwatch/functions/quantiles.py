"""Discrete prediction quantiles of Poisson and NB2 (negative binomial, variance
``mu + alpha*mu^2``) as Spark column expressions.

A quantile is the smallest integer ``k >= 0`` whose CDF reaches ``q``.  The Poisson CDF is walked
with ``aggregate`` over a range of ``k`` that covers the distribution: it starts ten
standard deviations below the mean (mass below that is under 1e-20) and ends twelve above
it, so a row costs O(sd) steps instead of O(mu).  The log mass is carried through the
fold with the ratio ``p(k+1)/p(k)``; the start uses Stirling's series, which is accurate to
1e-12 at the arguments used (a start above 0 is only taken from k = 20 on).
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_LN_2PI = 0.5 * math.log(2.0 * math.pi)


def _lit(x):
    return F.lit(float(x))


def stirling_lgamma(x: Column) -> Column:
    """ln Gamma(x) for x >= 20 by Stirling's series (error below 1e-13)."""
    return ((x - 0.5) * F.log(x) - x + _lit(HALF_LN_2PI) + _lit(1.0 / 12.0) / x
            - _lit(1.0 / 360.0) / F.pow(x, 3) + _lit(1.0 / 1260.0) / F.pow(x, 5))


def _fold(lo: Column, hi: Column, logp_lo: Column, step, q_low: float, q_high: float) -> Column:
    """Walk k = lo..hi; returns struct(q_low, q_high)."""
    init = F.struct(logp_lo.alias("lp"), _lit(0.0).alias("cdf"),
                    F.lit(None).cast("long").alias("ql"), F.lit(None).cast("long").alias("qh"))

    def merge(acc, k):
        cdf = acc["cdf"] + F.exp(acc["lp"])
        return F.struct(
            (acc["lp"] + step(k)).alias("lp"),
            cdf.alias("cdf"),
            F.when(acc["ql"].isNull() & (cdf >= q_low), k.cast("long")).otherwise(acc["ql"]).alias("ql"),
            F.when(acc["qh"].isNull() & (cdf >= q_high), k.cast("long")).otherwise(acc["qh"]).alias("qh"),
        )

    walked = F.aggregate(F.sequence(lo, hi), init, merge)
    return F.struct(walked["ql"].alias("q_low"), walked["qh"].alias("q_high"))


def _start(mu: Column, sd: Column) -> Column:
    raw = F.floor(mu - 10.0 * sd - 10.0).cast("long")
    return F.when(raw >= 20, raw).otherwise(F.lit(0).cast("long"))


def _end(mu: Column, sd: Column) -> Column:
    return F.ceil(mu + 12.0 * sd + 30.0).cast("long")


def poisson_quantiles(mu: Column, level: float = 0.99) -> Column:
    """struct(q_low, q_high): Poisson quantiles at ``(1 -/+ level)/2``.  mu <= 0 gives 0, 0."""
    q_low, q_high = (1.0 - level) / 2.0, 1.0 - (1.0 - level) / 2.0
    m = F.when(mu > 0, mu)
    sd = F.sqrt(m)
    lo, hi = _start(m, sd), _end(m, sd)
    logp_lo = F.when(lo == 0, -m).otherwise(lo * F.log(m) - m - stirling_lgamma(lo + 1.0))
    lnmu = F.log(m)
    folded = _fold(lo, hi, logp_lo, lambda k: lnmu - F.log(k + 1.0), q_low, q_high)
    zero = F.struct(F.lit(0).cast("long").alias("q_low"), F.lit(0).cast("long").alias("q_high"))
    return F.when(mu.isNull(), F.lit(None)).when(mu <= 0, zero).otherwise(folded)


def nb2_quantiles(mu: Column, alpha: Column, level: float = 0.99, min_alpha: float = 1e-12) -> Column:
    """struct(q_low, q_high): NB2 quantiles with mean mu and dispersion alpha (>= min_alpha).

    mu <= 0 gives 0, 0.  Found in NumPy by bisection, as ranges of wide distributions are too long to walk."""

    @F.pandas_udf("q_low bigint, q_high bigint")
    def find(mu: pd.Series, alpha: pd.Series) -> pd.DataFrame:
        from countwatch.functions.negbin import nb2_quantiles

        low, high = nb2_quantiles(mu.fillna(0.0).to_numpy(), alpha.fillna(0.0).to_numpy(), level, min_alpha)
        return pd.DataFrame({"q_low": low, "q_high": high})

    return F.when(mu.isNotNull(), find(mu, alpha))
