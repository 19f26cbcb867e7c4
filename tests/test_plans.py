"""Physical plans: column pruning reaches the scan; expression jobs stay in the JVM."""

from __future__ import annotations

import pytest

from halyard.plans import card, sms, stock
from tests.helpers import folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [card.top_fraud_brands, card.amount_tail, sms.word_stats,
                                 stock.monthly_close, card.duplicate_swipes])
def test_no_python_in_expression_jobs(spark, job):
    plan = _plan(job(spark, folder("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(card.top_fraud_brands(spark, folder("sf0.001")))
    schema = plan[plan.index("ReadSchema: "):].split("\n")[0]
    assert "merchantName" in schema and "isFraud" in schema
    assert "echoBuffer" not in schema and "cardCVV" not in schema

