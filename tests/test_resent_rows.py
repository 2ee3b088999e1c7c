"""A corrected authorization that lands together with the original is the one in force, and
unknown amounts and scores stay unknown."""

import csv
import os

from fraudlane.operators import playbook_signals

from .builders import cardholders, merchants, txn, txns


def land(folder, name, row, modified):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as file:
        writer = csv.writer(file)
        writer.writerow([f"c{i}" for i in range(15)])
        writer.writerow(row[:15])
    os.utime(path, (modified, modified))


def test_unknown_amounts_are_not_the_same_amount(spark):
    rows = [txn("T1", amount=None, mcc="6051", when="2026-04-01 10:00:00", status="DECLINED"),
            txn("T2", amount=None, mcc="6051", when="2026-04-01 11:00:00"),
            txn("T3", amount="50.00", mcc="6051", when="2026-04-01 12:00:00", status="DECLINED"),
            txn("T4", amount="50.00", mcc="6051", when="2026-04-01 13:00:00")]
    found = {r["transaction_id"]: r["prior_decline"] for r in playbook_signals.crypto_history(txns(spark, rows)).collect()}
    assert found == {"T1": False, "T2": False, "T3": False, "T4": True}
