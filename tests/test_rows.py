from botica.functions.rows import single_version_rows
from botica.operators.pricing import order_line_sums
from tests.builders import table
from tests.test_plans import plan_text


def before_any_exchange(df) -> str:
    """The part of the plan that runs on the input as it is read."""
    return plan_text(df).rsplit("Exchange", 1)[1]


def test_rows_are_dealt_out_by_key_before_they_are_compared(spark):
    lines = table(spark, "order_lines", [(1, 1, 1, None, None, 1, None)])
    assert "Aggregate" not in before_any_exchange(single_version_rows(lines, "line_id"))
    assert "Aggregate" not in before_any_exchange(order_line_sums(lines))
