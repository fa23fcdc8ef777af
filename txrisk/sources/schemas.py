"""Explicit schemas of the tables the jobs read.

Reading with a declared schema keeps types stable across files and avoids a
schema-inference pass over the data.
"""

from pyspark.sql import types as T

_S, _L, _D, _I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()
_TS = T.TimestampNTZType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PURCHASES = _schema(
    ("purchase_id", _L), ("user_id", _L), ("signup_time", _TS), ("purchase_time", _TS),
    ("purchase_value", _D), ("device_id", _S), ("source", _S), ("browser", _S), ("sex", _S),
    ("age", _D), ("ip_address", _D), ("class", _I),
)

FEED_TEXT_FIELDS = [
    "user_id", "signup_time", "purchase_time", "purchase_value", "device_id", "source",
    "browser", "sex", "age", "ip_address", "class",
]

PURCHASE_FEED = _schema(
    ("feed_file", _S), ("line_no", _L), ("received_at", _TS), *[(c, _S) for c in FEED_TEXT_FIELDS]
)

IP_RANGES = _schema(("lower_bound_ip_address", _D), ("upper_bound_ip_address", _D), ("country", _S))

CARD_PAYMENTS = _schema(
    ("payment_id", _L), ("elapsed_s", _D), *[(f"v{i}", _D) for i in range(1, 29)], ("amount", _D), ("class", _I)
)

_PARAMS = T.MapType(_S, _S, True)

MODEL_RUNS = _schema(
    ("run_id", _S), ("model_name", _S), ("profile_name", _S), ("dataset", _S),
    ("started_at", _TS), ("ended_at", _TS), ("status", _S), ("params", _PARAMS),
)

MODEL_SCORES = _schema(("run_id", _S), ("model_name", _S), ("purchase_id", _L), ("y_true", _I), ("y_proba", _D))

MODEL_REGISTRY = _schema(
    ("registered_name", _S), ("version", _L), ("run_id", _S), ("stage", _S), ("changed_at", _TS)
)

TUNING_SCORES = _schema(
    ("search_id", _L), ("model_name", _S), ("search_type", _S), ("scoring", _S), ("candidate", _I),
    ("params", _PARAMS), ("fold", _I), ("train_score", _D), ("test_score", _D), ("fit_seconds", _D),
)

TREE_NODES = _schema(
    ("model_name", _S), ("tree_id", _I), ("node_id", _I), ("feature", _S), ("split_value", _D),
    ("left_child", _I), ("right_child", _I), ("leaf_value", _D), ("cover", _D), ("tree_weight", _D),
)

BY_NAME = {
    "purchases": PURCHASES,
    "purchase_feed": PURCHASE_FEED,
    "ip_ranges": IP_RANGES,
    "card_payments": CARD_PAYMENTS,
    "model_runs": MODEL_RUNS,
    "model_scores": MODEL_SCORES,
    "model_registry": MODEL_REGISTRY,
    "tuning_scores": TUNING_SCORES,
    "tree_nodes": TREE_NODES,
}
