"""Small hand-built tables for unit tests, with the declared schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from botica import schemas


def table(spark, name, rows):
    return spark.createDataFrame(rows, schemas.TABLES[name])


def d(text):
    return dt.date.fromisoformat(text)


def seed_catalog(spark, stock=None):
    """A small catalog: ten products, seven families, one link each."""
    prices = [3000, 2000, 1000, 3000, 1000, 4000, 2000, 4000, 2000, 1000]
    fams = [1, 1, 2, 2, 3, 3, 4, 5, 6, 7]
    diseases = [1, 2, 3, 4, 5, 2, 3, 1, 2, 6]
    stock = stock or {}
    products = table(
        spark,
        "products",
        [
            (i + 1, f"medicamento {i + 1}", stock.get(i + 1, 500), D("0.08"), D(p), D(0))
            for i, p in enumerate(prices)
        ],
    )
    rates = {1: "0", 2: "0.08", 3: "0", 4: "0", 5: "0.07", 6: "0.19", 7: "0.19", 8: "0.19", 9: "0.19", 10: "0.19"}
    families = table(spark, "families", [(f, f"familia {f}", D(r)) for f, r in rates.items()])
    links = table(
        spark, "product_families", [(fams[i], diseases[i], i + 1, "ACTIVO") for i in range(10)]
    )
    return products, links, families


def seed_orders(spark):
    """Twelve orders with total 0 and status DEBE, and four lines with junk supplied prices."""
    customers = [1, 2, 3, 5, 5, 6, 1, 2, 3, 4, 5, 4]
    orders = table(
        spark,
        "order_headers",
        [(i + 1, c, D(0), d(f"2019-{min(i + 2, 11):02d}-03"), "DEBE") for i, c in enumerate(customers)],
    )
    lines = table(
        spark,
        "order_lines",
        [
            (1, 1, 1, D(0), D(3), 2, D(0)),
            (2, 1, 2, D(0), D(2), 3, D(0)),
            (3, 1, 3, D(0), D(3), 1, D(0)),
            (4, 2, 1, D(0), D(1), 2, D(0)),
        ],
    )
    return orders, lines
