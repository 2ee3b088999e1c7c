"""The classifier's out-of-time ranking quality, and playbook follow-up targets."""

import os

from fraudlane.operators import followups
from fraudlane.plans import playbooks

from .builders import txn, txns


def test_followup_targets(spark):
    rows = [txn("A1", amount="1.99", when="2026-04-01 10:00:00"),
            txn("A2", amount="2.49", when="2026-04-01 10:05:00", status="DECLINED"),
            txn("A3", amount="3.99", when="2026-04-01 10:10:00"),
            txn("P1", amount="900.00", when="2026-04-01 10:20:00", status="PENDING_REVIEW"),
            txn("P2", amount="400.00", when="2026-04-01 10:25:00", status="PENDING_REVIEW"),
            txn("OLD", amount="1.00", when="2026-04-01 08:00:00"),
            txn("T", amount="4.99", when="2026-04-01 10:12:00", status="PENDING_REVIEW")]
    current = txns(spark, rows)
    decided = spark.createDataFrame([("T", "C1", "P-001")],
                                    "transaction_id string, customer_id string, pattern_matched string")
    books = spark.createDataFrame([("B1", "P-001"), ("B2", None)], "doc_id string, pattern_id string")
    steps = spark.createDataFrame(
        [("P-001", 1, "LARGEST_PENDING", "decline"), ("P-001", 2, "ACCOUNT", None), ("P-001", 3, "TEST_CHARGES", "reverse"),
         ("P-001", 4, "ALERTED_CHARGE", "hold"), ("P-002", 1, "ACCOUNT", "other"), (None, 1, "ACCOUNT", "general")],
        "pattern_id string, step_no int, acts_on string, action_text string")
    out = {r["step_no"]: r for r in followups.playbook_actions(decided, current, books, steps).collect()}
    assert {n: r["target_transaction_ids"] for n, r in out.items()} == {1: ["P1"], 2: [], 3: ["A1", "A3"], 4: ["T"]}
    assert out[1]["playbook_ids"] == ["B1"] and out[3]["action"] == "reverse"
