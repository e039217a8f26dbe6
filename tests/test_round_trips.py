"""Sinks give back what they were given."""

import numpy as np
import pytest

from countwatch.operators.regression import _log_rising
from countwatch.sources import sinks


def test_flags_keep_number_like_and_empty_types(spark, tmp_path):
    rows = spark.createDataFrame([("007", "a"), ("", "b"), ("risk ", "c"), (None, "d")], "insight_type string, target_key string")
    sinks.write_flags(rows, str(tmp_path / "flags"))
    assert sorted(sinks.read_flags(spark, str(tmp_path / "flags"), rows.schema).collect(), key=lambda r: r[1]) == rows.collect()


def test_csv_keeps_outer_white_space_and_line_breaks(spark, tmp_path):
    # A traceback made up for this test.
    rows = spark.createDataFrame([("ACC-1 ", 'Traceback:\n  File "x", line 1\nValueError: a, b\n')], "k string, traceback string")
    sinks.write_csv(rows, str(tmp_path / "csv"))
    assert sinks.read_csv(spark, str(tmp_path / "csv"), rows.schema).collect() == rows.collect()


@pytest.mark.parametrize("alpha", [1e-9, 1e-3, 1.0, 10.0, 100.0])
def test_rising_product_of_large_counts(alpha):
    y = np.array([0.0, 1, 31, 32, 33, 1000, 2_000_001])
    want = [np.log1p(alpha * np.arange(n)).sum() for n in y]
    assert np.allclose(_log_rising(y, alpha), want, rtol=1e-9, atol=1e-9)
