"""Plan checks: no Python UDFs, no Cartesian products, filters reach the scan."""

import os

import pytest

from botica.plans import reports, sales


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [reports.order_invoice, sales.running_customer_debt, sales.frequently_bought_together,
     sales.monthly_purchases],
)
def test_no_python_or_cartesian(spark, data_root, job):
    text = plan_text(job(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_single_order_invoice_pushes_the_filter_to_the_scans(spark, data_root):
    df = reports.order_invoice(spark, os.path.join(data_root, "sf0.001"), order_id=1)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_id), EqualTo(order_id,1)]" in text


def test_one_order_invoice_equals_the_full_invoice_filtered(spark, data_root):
    from tests.oracle import rows_of_spark

    folder = os.path.join(data_root, "odd")
    full = reports.order_invoice(spark, folder)
    some = [r.order_id for r in full.select("order_id").distinct().limit(5).collect()]
    for order_id in some:
        one = reports.order_invoice(spark, folder, order_id=order_id)
        assert rows_of_spark(one) == rows_of_spark(full.where(full.order_id == order_id))
