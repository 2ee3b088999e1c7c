"""The ordered fraud-rule ladder.

Each rule maps one queue row to a pattern, decision, confidence and justification; the
first matching rule wins and an unknown condition does not match.  The ladder is a
single ``CASE`` projection, so deciding is a narrow, codegen'd map over the queue.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.flags import count_true, flag

# Names of the two assistant tools every decision document lists.
TOOLS_USED = ("transaction_history_analyst", "fraud_pattern_search")

# Fixed justification sentence per outcome.
JUSTIFICATIONS = {
    "P-003": "New device, off-hours, and extreme value indicate account takeover",
    "P-002-93": "Geo mismatch with high value during off-hours suggests fraud",
    "P-002-90": "Geographic anomaly with high value and unknown device",
    "P-001": "Burst of low-value transactions indicates card testing",
    "P-004": "Crypto transaction with round amount suggests scam risk",
    "P-005": "Geographic change aligns with known travel behavior",
    "NONE": "No strong fraud pattern match",
}
FALLBACK = ("NONE", "ESCALATE", 60)
# Card testing: a burst of at least this many rows of a whole-dollar amount below this.
BURST_MIN_ROWS = 3
SMALL_AMOUNT_LIMIT = 10


@dataclass(frozen=True)
class Rule:
    pattern: str
    condition: Callable[[dict], Column]
    decision: str
    confidence: Callable[[dict], Column]
    justification: Callable[[dict], Column]


def _c(name):
    return F.col(name)


def default_rules(burst_rows=BURST_MIN_ROWS, small_amount=SMALL_AMOUNT_LIMIT) -> list[Rule]:
    """The shipped ladder in its order of precedence.  The thresholds of card testing can be
    numbers or columns."""
    return [
        Rule("P-003",
             lambda p: _c("is_new_device") & _c("is_off_hours") & _c("is_extreme_value"),
             "AUTO_BLOCK", lambda p: F.lit(95), lambda p: F.lit(JUSTIFICATIONS["P-003"])),
        Rule("P-002",
             lambda p: _c("geo_mismatch_flag") & _c("is_extreme_value") & _c("is_new_device"),
             "AUTO_BLOCK",
             lambda p: F.when(_c("is_off_hours"), 93).otherwise(90),
             lambda p: F.when(_c("is_off_hours"), JUSTIFICATIONS["P-002-93"])
                        .otherwise(JUSTIFICATIONS["P-002-90"])),
        Rule("P-001",
             lambda p: ((_c("txn_count_15m") >= burst_rows)
                        & (F.round(_c("amount_usd"), 0) < small_amount)
                        & _c("is_new_device")),
             "AUTO_BLOCK", lambda p: F.lit(92), lambda p: F.lit(JUSTIFICATIONS["P-001"])),
        Rule("P-004",
             lambda p: _c("is_crypto_txn") & _c("is_round_amount"),
             "ESCALATE", lambda p: F.lit(80), lambda p: F.lit(JUSTIFICATIONS["P-004"])),
        Rule("P-005",
             lambda p: (_c("geo_mismatch_flag") & ~_c("is_new_device") & ~_c("is_off_hours")
                        & p["has_travel_history"] & p["recent_travel"]),
             "DISMISS", lambda p: F.lit(85), lambda p: F.lit(JUSTIFICATIONS["P-005"])),
    ]


def _as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(bool(value))


def rule_conditions(has_travel_history=False, recent_travel=False,
                    rules: list[Rule] | None = None) -> list[tuple[str, Column]]:
    params = {"has_travel_history": _as_col(has_travel_history),
              "recent_travel": _as_col(recent_travel)}
    return [(r.pattern, flag(r.condition(params))) for r in (rules or default_rules())]


def verdict_columns(has_travel_history=False, recent_travel=False,
                    rules: list[Rule] | None = None) -> dict[str, Column]:
    """pattern_matched, decision, confidence and justification as ladder columns."""
    rules = rules or default_rules()
    params = {"has_travel_history": _as_col(has_travel_history),
              "recent_travel": _as_col(recent_travel)}
    pattern = decision = confidence = justification = None
    for r in rules:
        cond = flag(r.condition(params))
        if pattern is None:
            pattern = F.when(cond, r.pattern)
            decision = F.when(cond, r.decision)
            confidence = F.when(cond, r.confidence(params))
            justification = F.when(cond, r.justification(params))
        else:
            pattern = pattern.when(cond, r.pattern)
            decision = decision.when(cond, r.decision)
            confidence = confidence.when(cond, r.confidence(params))
            justification = justification.when(cond, r.justification(params))
    fb_pattern, fb_decision, fb_conf = FALLBACK
    return {
        "pattern_matched": pattern.otherwise(fb_pattern),
        "decision": decision.otherwise(fb_decision),
        "confidence": confidence.otherwise(fb_conf).cast("int"),
        "justification": justification.otherwise(JUSTIFICATIONS["NONE"]),
    }


def decide(queue: DataFrame, has_travel_history=False, recent_travel=False,
           rules: list[Rule] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """``transaction_id, customer_id, pattern_matched, decision, confidence`` per row."""
    v = verdict_columns(has_travel_history, recent_travel, rules)
    return queue.select("transaction_id", "customer_id",
                        v["pattern_matched"].alias("pattern_matched"),
                        v["decision"].alias("decision"),
                        v["confidence"].alias("confidence"), *keep)


def decide_with_justification(queue: DataFrame, has_travel_history=False,
                              recent_travel=False, keep: tuple[str, ...] = ()) -> DataFrame:
    v = verdict_columns(has_travel_history, recent_travel)
    return queue.select("transaction_id", "customer_id",
                        *[v[k].alias(k) for k in ("pattern_matched", "decision",
                                                  "confidence", "justification")], *keep)


def rule_match_matrix(queue: DataFrame) -> DataFrame:
    """Each rule's own condition, how many hold, and the ladder's choice."""
    conds = rule_conditions()
    v = verdict_columns()
    names = {"P-003": "p003", "P-002": "p002", "P-001": "p001", "P-004": "p004", "P-005": "p005"}
    cols = [c.alias(names[p]) for p, c in conds]
    return queue.select("transaction_id", *cols,
                        count_true(*[c for _, c in conds]).alias("match_count"),
                        v["pattern_matched"].alias("first_match"))


def decision_documents(decided: DataFrame) -> DataFrame:
    """The five-field JSON document per decision, keys in alphabetical order."""
    tools = F.array(*[F.lit(t) for t in TOOLS_USED])
    doc = F.to_json(F.struct(
        F.col("confidence").alias("confidence"), F.col("decision").alias("decision"),
        F.col("justification").alias("justification"),
        F.col("pattern_matched").alias("pattern_matched"), tools.alias("tools_used")))
    return decided.select("transaction_id", "decision", "confidence", "pattern_matched",
                          "justification", tools.alias("tools_used"), doc.alias("document"))
