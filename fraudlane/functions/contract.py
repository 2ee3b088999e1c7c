"""The five-field decision contract of the triage assistant, checked per response.

Checking needs a strict JSON reader (exactly one object, integers told apart from
fractions, duplicate keys seen), which Spark's lenient JSON functions do not give, so
the check is a small vectorised pandas UDF: Arrow moves each batch of raw texts to
Python, and only the verdict columns come back.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Keys, allowed values and limits of a decision document.
CONTRACT_KEYS = ("decision", "confidence", "pattern_matched", "justification", "tools_used")
DECISIONS = ("AUTO_BLOCK", "ESCALATE", "DISMISS")
PATTERNS = ("P-001", "P-002", "P-003", "P-004", "P-005", "NONE")
MAX_JUSTIFICATION = 1500
MIN_BLOCK_CONFIDENCE = 90
# Reject reasons, in the order the checks run.
REJECT_REASONS = ("NULL_RESPONSE", "NOT_JSON", "WRONG_KEYS", "BAD_DECISION", "BAD_CONFIDENCE",
                  "BAD_PATTERN", "LONG_JUSTIFICATION", "BAD_TOOLS", "LOW_CONFIDENCE_BLOCK")

# Ship this module's code with the UDF, so Python workers need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VERDICT_TYPE = T.StructType([
    T.StructField("reject_reason", T.StringType()),
    T.StructField("decision", T.StringType()),
    T.StructField("confidence", T.IntegerType()),
    T.StructField("tools", T.ArrayType(T.StringType())),
])


class _Duplicate(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Duplicate()
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def check_response(raw):
    """(reject_reason, decision, confidence, tools) for one raw response text."""
    if raw is None:
        return ("NULL_RESPONSE", None, None, None)
    try:
        doc = json.loads(raw.strip(), object_pairs_hook=_pairs, parse_constant=_reject_constant)
    except _Duplicate:
        return ("WRONG_KEYS", None, None, None)
    except (ValueError, RecursionError):
        return ("NOT_JSON", None, None, None)
    if not isinstance(doc, dict):
        return ("NOT_JSON", None, None, None)
    if set(doc) != set(CONTRACT_KEYS):
        return ("WRONG_KEYS", None, None, None)
    decision, conf = doc["decision"], doc["confidence"]
    if not isinstance(decision, str) or decision not in DECISIONS:
        return ("BAD_DECISION", None, None, None)
    if isinstance(conf, bool) or not isinstance(conf, int) or not 0 <= conf <= 100:
        return ("BAD_CONFIDENCE", None, None, None)
    pattern = doc["pattern_matched"]
    if not isinstance(pattern, str) or pattern not in PATTERNS:
        return ("BAD_PATTERN", None, None, None)
    just = doc["justification"]
    if not isinstance(just, str) or len(just) > MAX_JUSTIFICATION:
        return ("LONG_JUSTIFICATION", None, None, None)
    tools = doc["tools_used"]
    if (not isinstance(tools, list) or not all(isinstance(t, str) for t in tools)
            or len(set(tools)) != len(tools)):
        return ("BAD_TOOLS", None, None, None)
    if decision == "AUTO_BLOCK" and conf < MIN_BLOCK_CONFIDENCE:
        return ("LOW_CONFIDENCE_BLOCK", None, None, None)
    return (None, decision, int(conf), list(tools))


@F.pandas_udf(VERDICT_TYPE)
def _check_batch(raw: pd.Series) -> pd.DataFrame:
    rows = [check_response(None if v is None or (isinstance(v, float) and pd.isna(v)) else v)
            for v in raw]
    return pd.DataFrame(rows, columns=["reject_reason", "decision", "confidence", "tools"]).astype(
        {"confidence": "Int32"})


def contract_verdict(raw: Column) -> Column:
    """Struct ``reject_reason, decision, confidence, tools`` for a raw response column."""
    return _check_batch(raw)
