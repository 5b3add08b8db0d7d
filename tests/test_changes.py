import datetime as dt
import re
from decimal import Decimal as D

from pyspark.sql import Row
from botica.operators.quality import validation_summary, violating_rows
from botica import schemas
from tests.builders import d, table


def test_every_text_column_is_checked_for_length(spark):
    tables = {name: table(spark, name, []) for name in schemas.TABLES}
    tables["product_families"] = table(spark, "product_families", [(1, 1, 1, "A" * 51)])
    found = {(r.table_name, r.rule, r.column_name) for r in validation_summary(violating_rows(tables)).collect()}
    assert ("product_families", "length", "status") in found


def order(order_id, customer_id=1, status="DEBE"):
    return Row(order_id=order_id, customer_id=customer_id, total=D(0), order_date=d("2020-01-01"), status=status)


def order_feed(spark, changes):
    """A made-up change feed of (op, order before, order after), numbered from 1."""
    at = dt.datetime(2022, 1, 1)
    return table(
        spark,
        "change_feed",
        [(i + 1, schemas.TABLE_ORDERS, op, old, new, None, None, "ana", at) for i, (op, old, new) in enumerate(changes)],
    )


def line_feed(spark, changes):
    """A made-up change feed of (op, line before, line after), numbered from 1."""
    at = dt.datetime(2022, 1, 1)
    return table(
        spark,
        "change_feed",
        [(i + 1, schemas.TABLE_LINES, op, None, None, old, new, "ana", at) for i, (op, old, new) in enumerate(changes)],
    )


def line(line_id, quantity=1):
    return Row(line_id=line_id, order_id=1, product_id=1, unit_price=None, tax_rate=None, quantity=quantity, total=None)
