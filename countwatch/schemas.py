"""Explicit schemas for every table the library reads or writes.

Reading with a fixed schema keeps numeric-looking keys as strings and makes every job's
output shape independent of the data.
"""

from pyspark.sql import types as T

S, L, D, B, DT, TS = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.DateType(), T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


INSIGHT_EVENTS = _struct(
    ("event_id", L), ("insight_type", S), ("target_type", S), ("target_key", S),
    ("insight_date_time", TS), ("ingested_at", TS), ("source", S), ("detail", S),
)

WEEKLY_COUNTS = _struct(
    ("insight_type", S), ("target_key", S), ("week_start", DT), ("count", L), ("loaded_at", TS),
)

ANOMALY_LABELS = _struct(
    ("insight_type", S), ("target_key", S), ("week_start", DT), ("label_source", S), ("labelled_at", TS),
)

# The 26 per-week result columns of a detection run, in their published order.
FLAG_FIELDS = [
    ("insight_type", S), ("target_key", S), ("week_start", DT), ("count", L),
    ("mu_nb2", D), ("pi_low_nb2", D), ("pi_high_nb2", D), ("is_anom_nb2", B),
    ("mu_pois", D), ("pi_low_pois", D), ("pi_high_pois", D), ("is_anom_pois", B),
    ("stl_resid", D), ("is_anom_stl", B),
    ("prophet_yhat", D), ("prophet_yhat_lower", D), ("prophet_yhat_upper", D),
    ("is_anom_prophet", B), ("is_anom_iforest", B),
    ("z_roll", D), ("is_anom_roll", B),
    ("consensus_count", L), ("nb2_norm_dist", D), ("pois_norm_dist", D), ("sum_norm_dist", D),
    ("ensemble_is_anom", B),
]
FLAG_COLUMNS = [name for name, _ in FLAG_FIELDS]
FLAGS = _struct(*FLAG_FIELDS)

# Stored result rows as read back from result files: week_start is text, plus the file name.
FLAG_RESULTS = _struct(*[(n, S if n == "week_start" else t) for n, t in FLAG_FIELDS], ("source_file", S))

RUN_DIAGNOSTICS = T.StructType([
    T.StructField("insight_type", S), T.StructField("target_key", S),
    T.StructField("aic_nb2", D), T.StructField("aic_pois", D),
    T.StructField("change_points", T.ArrayType(T.IntegerType())),
    T.StructField("prophet_available", B), T.StructField("mean_consensus", D),
    T.StructField("max_consensus", L), T.StructField("error", S), T.StructField("traceback", S),
])

WATCH_LIST = _struct(("insight_type", S), ("target_key", S), ("added_at", TS), ("note", S))

TARGET_KINDS = _struct(("prefix", S), ("target_type", S), ("description", S))

TABLES = {
    "insight_events": INSIGHT_EVENTS,
    "weekly_counts": WEEKLY_COUNTS,
    "anomaly_labels": ANOMALY_LABELS,
    "flag_results": FLAG_RESULTS,
    "run_diagnostics": RUN_DIAGNOSTICS,
    "watch_list": WATCH_LIST,
    "target_kinds": TARGET_KINDS,
}
