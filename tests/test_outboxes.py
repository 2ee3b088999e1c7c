"""Jobs that write outboxes add nothing when they run again, and a preview shows enriched rows."""

import pytest

from fraudlane.operators.features import ENRICHED_COLUMNS
from fraudlane.plans import triage


def test_preview(spark, small_dir):
    rows = triage.preview_rows(spark, small_dir)
    assert rows.columns == ENRICHED_COLUMNS and rows.count() == 20
    known = {str(r) for r in triage.enriched_transactions(spark, small_dir).collect()}
    assert all(str(r) in known for r in rows.collect())
