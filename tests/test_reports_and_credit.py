import datetime as dt
import random
from decimal import Decimal as D

from botica.operators import  pricing, reports
from tests.builders import seed_catalog, seed_orders, table


def seed_customers(spark, surname_of_1="Pérez"):
    # made-up customers for the tests
    return table(
        spark,
        "customers",
        [
            (i, f"{i:010d}", "Ana" if i == 1 else f"Cliente{i}", surname_of_1 if i == 1 else "Gómez", None, None,
             "NORMAL")
            for i in range(1, 11)
        ],
    )


def test_seed_reports(spark):
    products, links, families = seed_catalog(spark)
    orders, lines = seed_orders(spark)
    customers = seed_customers(spark)
    priced = pricing.price_order_lines(lines, pricing.product_rates(products, links, families))
    invoice = reports.order_invoice(orders, priced, customers, products, order_id=1).collect()
    assert sorted((r.product_name, r.quantity, r.total) for r in invoice) == [
        ("medicamento 1", 2, D("6000")), ("medicamento 2", 3, D("6000")), ("medicamento 3", 1, D("1080")),
    ]
    eq = {r.product_id: r.has_equivalent for r in reports.has_equivalent(products, links).collect()}
    assert all(eq[i] == "SI TIENE" for i in range(1, 7)) and all(eq[i] == "NO TIENE" for i in range(7, 11))
    (top,) = reports.top_customer(customers, orders).collect()
    assert (top.customer_id, top.order_count) == (5, 3)
    (least,) = reports.least_ordered_product(lines, products).collect()
    assert (least.product_id, least.quantity) == (3, 1)
    assert sorted(r.customer_id for r in reports.customers_without_orders(customers, orders).collect()) == [7, 8, 9, 10]


def test_names_with_missing_surname(spark):
    products, links, families = seed_catalog(spark)
    orders, lines = seed_orders(spark)
    customers = seed_customers(spark, surname_of_1=None)
    priced = pricing.price_order_lines(lines, pricing.product_rates(products, links, families))
    invoice = reports.order_invoice(orders, priced, customers, products, order_id=1).collect()
    assert {r.customer_name for r in invoice} == {"Ana "}
    extra = table(spark, "customers", [(11, None, "Sola", None, None, None, None)])
    rows = reports.customers_without_orders(customers.unionByName(extra), orders).collect()
    assert {r.customer_id: r.customer_name for r in rows}[11] is None


def test_ties_and_null_sums(spark):
    customers = seed_customers(spark)
    orders = table(spark, "order_headers", [(1, 3, None, None, None), (2, 2, None, None, None), (3, None, None, None, None)])
    (top,) = reports.top_customer(customers, orders).collect()
    assert top.customer_id == 2
    products, _, _ = seed_catalog(spark)
    lines = table(spark, "order_lines", [(1, 1, 4, None, None, None, None), (2, 1, 5, None, None, 9, None)])
    (least,) = reports.least_ordered_product(lines, products).collect()
    assert least.product_id == 5


def test_product_alone_in_its_family_with_two_diseases(spark):
    products, _, _ = seed_catalog(spark)
    links = table(spark, "product_families", [(1, 1, 1, None), (1, 2, 1, None)])
    eq = {r.product_id: r.has_equivalent for r in reports.has_equivalent(products, links).collect()}
    assert eq[1] == "NO TIENE"


def components_by_union_find(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_family = {}
    for family, product in links:
        by_family.setdefault(family, []).append(product)
    for members in by_family.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            parent[max(a, b)] = min(a, b)
    groups = {}
    for product in {p for _, p in links}:
        groups.setdefault(find(product), []).append(product)
    return {p: (min(g), len(g)) for g in groups.values() for p in g}


def test_customers_without_orders_as_coded_keeps_orphan_orders(spark):
    customers = seed_customers(spark)
    orders = table(spark, "order_headers", [(1, 1, None, None, None), (2, None, None, None, None), (3, None, None, None, None)])
    plain = reports.customers_without_orders(customers, orders).collect()
    coded = reports.customers_without_orders(customers, orders, as_coded=True).collect()
    assert len(plain) == 9 and len(coded) == 11
    assert sum(1 for r in coded if r.customer_id is None and r.customer_name is None) == 2
