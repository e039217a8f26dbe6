"""Property tests: laws that hold for any input, checked on generated batches."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from countwatch.functions.quantiles import nb2_quantiles, poisson_quantiles
from countwatch.functions.scoring import vote_count
from countwatch.functions.weeks import week_start

TIMES = st.datetimes(min_value=dt.datetime(1970, 1, 1), max_value=dt.datetime(2099, 12, 31))


@settings(max_examples=10, deadline=None)
@given(st.lists(TIMES, min_size=1, max_size=200))
def test_week_start_is_the_tuesday_within_the_last_seven_days(spark, times):
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    for t, w in zip(times, [r[0] for r in df.select(week_start("ts")).collect()]):
        assert w.weekday() == 1  # Tuesday
        assert 0 <= (t.date() - w).days < 7


@settings(max_examples=8, deadline=None)
@given(st.lists(st.floats(min_value=1e-6, max_value=5e4, allow_nan=False), min_size=1, max_size=60))
def test_poisson_quantiles_bracket_the_mean(spark, mus):
    df = spark.createDataFrame([(m,) for m in mus], "mu double")
    for m, r in zip(mus, df.select(poisson_quantiles(F.col("mu")).alias("q")).collect()):
        assert r.q.q_low <= math.floor(m) <= r.q.q_high


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.floats(min_value=1e-3, max_value=2e3), st.floats(min_value=1e-12, max_value=5.0)),
                min_size=1, max_size=40))
def test_nb2_bands_widen_with_dispersion(spark, cases):
    rows = [(m, a, a * 2.0) for m, a in cases]
    df = spark.createDataFrame(rows, "mu double, a double, a2 double")
    got = df.select(nb2_quantiles(F.col("mu"), F.col("a")).alias("q1"),
                    nb2_quantiles(F.col("mu"), F.col("a2")).alias("q2")).collect()
    for r in got:
        assert r.q1.q_low <= r.q1.q_high and r.q2.q_low <= r.q2.q_high
        assert r.q2.q_high >= r.q1.q_high  # more dispersion never narrows the upper quantile


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(st.one_of(st.none(), st.booleans()), min_size=6, max_size=6), min_size=1, max_size=50),
       st.integers(min_value=1, max_value=6))
def test_votes_count_true_flags_and_thresholds_are_monotone(spark, flags, thresh):
    names = ["a", "b", "c", "d", "e", "f"]
    df = spark.createDataFrame(flags, ", ".join(f"{n} boolean" for n in names))
    got = df.select(vote_count(names).alias("v")).collect()
    for row, r in zip(flags, got):
        assert r.v == sum(1 for x in row if x)
        assert (r.v >= thresh + 1) <= (r.v >= thresh)
