from decimal import Decimal as D

from botica.functions.rows import single_version_rows
from botica.operators import pricing
from tests.builders import d, seed_catalog, seed_orders, table
from tests.test_plans import plan_text


def test_seed_lines_are_priced_with_family_rate(spark):
    products, links, families = seed_catalog(spark)
    _, lines = seed_orders(spark)
    rates = pricing.product_rates(products, links, families)
    got = {r.line_id: (r.unit_price, r.tax_rate, r.total) for r in pricing.price_order_lines(lines, rates).collect()}
    assert got[1] == (D("3000"), D("0"), D("6000"))
    assert got[2] == (D("2000"), D("0"), D("6000"))
    assert got[3] == (D("1000"), D("0.08"), D("1080"))
    assert got[4] == (D("3000"), D("0"), D("6000"))


def test_seed_order_totals(spark):
    products, links, families = seed_catalog(spark)
    orders, lines = seed_orders(spark)
    rates = pricing.product_rates(products, links, families)
    totals = {r.order_id: r.total for r in pricing.order_totals(orders, pricing.price_order_lines(lines, rates)).collect()}
    assert totals[1] == D("13080") and totals[2] == D("6000")
    assert all(totals[i] == 0 for i in range(3, 13))


def test_price_is_exact_in_decimals(spark):
    products = table(spark, "products", [(1, "x", 5, None, D("0.10"), None)])
    families = table(spark, "families", [(9, "f", D("0.19"))])
    links = table(spark, "product_families", [(9, 1, 1, None)])
    lines = table(spark, "order_lines", [(1, 1, 1, None, None, 3, None)])
    rates = pricing.product_rates(products, links, families)
    assert pricing.price_order_lines(lines, rates).first().total == D("0.357")


def test_lowest_existing_family_sets_the_rate(spark):
    products = table(spark, "products", [(1, "x", 5, None, D("100"), None)])
    families = table(spark, "families", [(2, "a", D("0.08")), (6, "b", D("0.19"))])
    # family 1 does not exist, so the lowest existing family (2) prices the product
    links = table(spark, "product_families", [(6, 1, 1, None), (2, 3, 1, None), (1, 1, 1, None), (2, 3, 1, None)])
    lines = table(spark, "order_lines", [(1, 1, 1, None, None, 1, None)])
    priced = pricing.price_order_lines(lines, pricing.product_rates(products, links, families)).collect()
    assert len(priced) == 1 and priced[0].tax_rate == D("0.08") and priced[0].total == D("108")


def test_unlinked_product_keeps_the_line_with_nulls(spark):
    products, links, families = seed_catalog(spark)
    extra = table(spark, "products", [(99, "suelto", 5, None, D("10"), None)])
    lines = table(spark, "order_lines", [(7, 1, 99, D("5"), D("3"), 2, D("1")), (8, 1, None, None, None, 1, None)])
    rates = pricing.product_rates(products.unionByName(extra), links, families)
    priced = pricing.price_order_lines(lines, rates).collect()
    assert len(priced) == 2
    assert all(r.unit_price is None and r.tax_rate is None and r.total is None for r in priced)


def test_orders_without_lines_keep_supplied_total_and_null_lines_give_null(spark):
    products, links, families = seed_catalog(spark)
    orders = table(spark, "order_headers", [(1, 1, D(50), d("2020-01-01"), "DEBE"), (2, 1, D(50), d("2020-01-01"), "DEBE")])
    lines = table(spark, "order_lines", [(1, 2, 99, None, None, 1, None)])
    rates = pricing.product_rates(products, links, families)
    totals = {r.order_id: r.total for r in pricing.order_totals(orders, pricing.price_order_lines(lines, rates)).collect()}
    assert totals == {1: D(50), 2: None}


def test_refresh_touches_only_new_line_orders(spark):
    products, links, families = seed_catalog(spark)
    orders, lines = seed_orders(spark)
    rates = pricing.product_rates(products, links, families)
    stale = orders.withColumn("total", orders.total + 7)
    new = table(spark, "order_lines", [(5, 2, 2, None, None, 1, None)])
    snapshot, changes = pricing.refresh_order_totals(stale, lines, new, rates)
    totals = {r.order_id: r.total for r in snapshot.collect()}
    assert totals[2] == D("8000")
    assert totals[1] == D("7") and totals[3] == D("7")
    (change,) = changes.collect()
    assert change.order_before.total == D("7") and change.order_after.total == D("8000")


def test_refresh_over_any_split_equals_full_totals(spark):
    products, links, families = seed_catalog(spark)
    orders, lines = seed_orders(spark)
    rates = pricing.product_rates(products, links, families)
    full = {r.order_id: r.total for r in pricing.order_totals(orders, pricing.price_order_lines(lines, rates)).collect()}
    first = lines.where("line_id <= 2")
    rest = lines.where("line_id > 2")
    step1, _ = pricing.refresh_order_totals(orders, first.limit(0), first, rates)
    step2, _ = pricing.refresh_order_totals(step1, first, rest, rates)
    assert {r.order_id: r.total for r in step2.collect()} == full


def test_single_version_rows_drops_conflicting_keys(spark):
    rows = [
        (1, 10, 1, None, None, 2, None),
        (1, 10, 1, None, None, 2, None),
        (2, 10, 1, None, None, 2, None),
        (2, 10, 1, None, None, 3, None),
        (3, None, None, None, None, None, None),
        (3, None, None, None, None, None, None),
    ]
    got = single_version_rows(table(spark, "order_lines", rows), "line_id").collect()
    assert sorted(r.line_id for r in got) == [1, 3]


def test_running_sums_split_across_partitions_match_a_window(spark):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from botica.functions.running import running_sums

    rng = random.Random(5)
    # one very large key, many small ones, and null values
    rows = [(1 if i % 3 else rng.randint(2, 50), i, None if rng.random() < 0.1 else rng.randint(-5, 20)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, o long, v long").repartition(7)
    got = {(r.k, r.o): (r.running, r.previous, r.rows_before) for r in running_sums(df, "k", ["o"], "v").collect()}
    w = Window.partitionBy("k").orderBy("o")
    want_df = df.select(
        "k", "o",
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("a"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("b"),
        (F.row_number().over(w) - 1).alias("c"),
    )
    want = {(r.k, r.o): (r.a, r.b, r.c) for r in want_df.collect()}
    assert got == want


def test_lines_are_not_sorted_to_meet_their_price(spark):
    lines = table(spark, "order_lines", [(1, 1, 1, None, None, 1, None)])
    rates = spark.createDataFrame([(1, D(2), D(0))], "product_id bigint, price decimal(12,2), tax_rate decimal(5,4)")
    plan = plan_text(pricing.price_order_lines(lines, rates))
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
