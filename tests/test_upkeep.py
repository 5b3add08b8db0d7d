"""Loading, deleting, merging and dispensing over small hand-built tables."""

import datetime as dt
from decimal import Decimal as D

from botica.operators import customer_changes, deletes, history, loading, stock
from tests.builders import d, table


def test_lines_of_a_rejected_order_are_rejected(spark):
    customers = table(spark, "customers", [(1, "7", "a", None, None, None, "NORMAL")])
    products = table(spark, "products", [(1, "p", 5, None, D(1), None)])
    orders = table(
        spark,
        "order_headers",
        [(1, 1, None, None, "DEBE"), (1, 1, None, None, "DEBE"), (2, 9, None, None, "DEBE"), (3, 1, None, None, "debe")],
    )
    judged = loading.judge_rows("order_headers", orders, {"customers": customers})
    assert {(r.order_id, r.outcome) for r in judged.collect()} == {(1, "loaded"), (2, "foreign_key"), (3, "domain")}
    lines = table(
        spark,
        "order_lines",
        [(1, 1, 1, None, None, 1, None), (2, 3, 1, None, None, 1, None), (4, 1, 1, None, None, 1, None),
         (4, 1, 1, None, None, 2, None), (5, None, None, None, None, 1, None)],
    )
    loaded = {"order_headers": judged.where("outcome = 'loaded'"), "products": products}
    found = sorted((r.line_id, r.outcome) for r in loading.judge_rows("order_lines", lines, loaded).collect())
    assert found == [(1, "loaded"), (2, "foreign_key"), (4, "primary_key"), (4, "primary_key"), (5, "loaded")]


def test_stock_is_served_in_order_until_it_runs_out(spark):
    products = table(spark, "products", [(1, "p", 5, None, D(1), None), (2, "q", -3, None, D(1), None)])
    lines = spark.createDataFrame(
        [(10, 1, 1, 3), (11, 2, 1, 4), (12, 3, 1, None), (13, 4, 1, 1), (14, 5, 2, 2), (15, 6, None, 2), (16, 7, 1, -1)],
        "line_id long, seq long, product_id long, quantity int",
    )
    served = stock.dispense(lines, products)
    assert {r.line_id: (r.units_served, r.units_short, r.stock_left) for r in served.collect()} == {
        10: (3, 0, 2), 11: (2, 2, 0), 12: (0, 0, 0), 13: (0, 1, 0), 14: (0, 2, 0), 15: (0, 2, 0), 16: (0, 0, 0),
    }
    assert {r.product_id: r.stock for r in stock.reduced_stock(products, served).collect()} == {1: 0, 2: -3}


def test_requested_deletes_are_refused_while_children_remain(spark):
    tables = {name: table(spark, name, []) for name in
              ["diseases", "families", "labs", "products", "customers", "product_families", "product_labs",
               "order_headers", "order_lines"]}
    tables["banks"] = table(spark, "banks", [(1, "a"), (2, "b"), (2, "c")])
    tables["bank_accounts"] = table(spark, "bank_accounts", [("x", None, 1, None, None)])
    requests = spark.createDataFrame([("banks", i) for i in (1, 2, 2, 3)], "table_name string, row_id long")
    found = deletes.judge_deletes(tables, requests)
    assert sorted(tuple(r)[1:] for r in found.collect()) == [(1, "refused", 1, 0), (2, "deleted", 0, 2), (3, "missing", 0, 0)]
    assert [r.bank_id for r in deletes.without_deleted("banks", tables["banks"], found).collect()] == [1]


def test_duplicates_move_to_the_lowest_customer(spark):
    # Made-up national ids.
    ids = [(1, "0012"), (2, "12"), (3, " 1 2"), (4, None), (5, "00"), (6, "0")]
    customers = table(spark, "customers", [(i, n, None, None, None, None, None) for i, n in ids])
    removed = customer_changes.duplicates_to_remove(customers)
    assert {tuple(r) for r in removed.collect()} == {(2, 1), (3, 1)}
    accounts = table(spark, "bank_accounts", [("x", 3, 1, None, None), ("y", None, 1, None, None)])
    moved = customer_changes.with_kept_customer(accounts, removed)
    assert {(r.account_id, r.customer_id) for r in moved.collect()} == {("x", 1), ("y", None)}


def _order(status, total=1):
    return (1, 1, D(total), d("2022-01-01"), status)


def test_payments_and_breaks_in_the_history(spark):
    at = dt.datetime(2022, 1, 5, 12)
    rows = [
        (1, "UPDATE", _order("DEBE"), _order("PAGADO")),
        (2, "UPDATE", _order("PAGADO"), _order("DEBE")),
        (3, "UPDATE", _order("DEBE"), _order("PAGADO")),
        (4, "UPDATE", _order("PAGADO", 9), _order("PAGADO", 2)),
        (5, "INSERT", None, _order("PAGADO")),
    ]
    feed = lambda n: table(
        spark, "change_feed", [(s, "pedido", op, b, a, None, None, "etl", at) for s, op, b, a in rows[:n]]
    )
    assert history.order_payment_dates(feed(2)).count() == 0
    assert [r.days_to_pay for r in history.order_payment_dates(feed(5)).collect()] == [4]
    stored = table(spark, "order_headers", [_order("DEBE"), _order("PAGADO")])
    breaks = history.chain_breaks(feed(5), stored, "pedido")
    assert {(r.seq, r.problem) for r in breaks.collect()} == {(4, "differs"), (5, "already_exists")}
    unknown = history.chain_breaks(feed(1), stored.limit(0), "pedido")
    assert [r.problem for r in unknown.collect()] == ["unknown_row"]
