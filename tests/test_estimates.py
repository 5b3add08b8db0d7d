"""Estimates checked against exact brute-force answers and held-out accuracy."""

import datetime as dt
import os
import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from botica.operators import approx, forecast, pricing
from botica.plans import estimates
from botica.sources.tables import Tables
from tests.builders import table


def test_distinct_buyers_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = {r.product_id: r.buyers_estimate for r in estimates.approx_distinct_buyers_per_product(spark, folder).collect()}
    t = Tables(spark, folder)
    exact = (
        t.valid_lines.join(t.valid_orders.where("customer_id IS NOT NULL"), "order_id")
        .join(t.products.select("product_id"), "product_id", "left_semi")
        .groupBy("product_id")
        .agg(F.countDistinct("customer_id").alias("n"))
    )
    want = {r.product_id: r.n for r in exact.collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_quantiles_within_one_percent_of_rank(spark):
    rng = random.Random(3)
    totals = [D(rng.randint(0, 10**6)) / 100 for _ in range(5000)]
    df = spark.createDataFrame([(i, D(v)) for i, v in enumerate(totals)], "order_id bigint, total decimal(24,6)")
    ordered = sorted(totals)
    n = len(ordered)

    def exact(p):
        import math

        return float(ordered[max(math.ceil(p * n), 1) - 1])

    for row in approx.approx_order_total_quantiles(df).collect():
        assert exact(max(row.quantile - 0.01, 0)) <= row.total_estimate <= exact(min(row.quantile + 0.01, 1))


def test_top_products_shares(spark):
    rows = [(i, 1, 1 if i < 300 else (2 if i < 305 else 3 + i), None, None, 1, None) for i in range(1000)]
    lines = table(spark, "order_lines", rows)
    got = {r.product_id: r.share_estimate for r in approx.approx_top_products(lines).collect()}
    assert got == {1: 0.3}


def test_risk_model_separates_held_out_customers(spark):
    rng = random.Random(11)
    customers, orders = [], []
    oid = 0
    for c in range(1, 401):
        arrears = c % 4 == 0
        # made-up standings and histories: customers in arrears leave most orders unpaid
        standing = "EN MORA" if arrears else rng.choice(["NORMAL", "BUEN COMPORTAMIENTO", "normal "])
        customers.append((c, str(c), "N", "A", None, None, standing))
        for _ in range(rng.randint(2, 8)):
            oid += 1
            unpaid = rng.random() < (0.85 if arrears else 0.2)
            orders.append((oid, c, D(rng.randint(1, 500)), dt.date(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 900)),
                           "DEBE" if unpaid else "PAGADO"))
    cust = table(spark, "customers", customers)
    lines = table(spark, "order_lines", [])
    order_totals = pricing.order_totals(table(spark, "order_headers", orders), lines, with_line_stats=True)
    feats = forecast.customer_features(cust, order_totals)
    train = feats.where(F.col("customer_id") % 5 != 0)
    test = feats.where(F.col("customer_id") % 5 == 0)
    scaler, model = forecast.fit_risk_model(train)
    scored = forecast.score_risk(test, scaler, model).collect()
    correct = sum((r.arrears_probability >= 0.5) == (r.label == 1) for r in scored)
    assert correct / len(scored) >= 0.85


def test_forecast_follows_a_linear_trend(spark):
    months = [dt.date(2023, m, 1) for m in range(1, 13)]
    rows = [(7, m, float(10 + 3 * i)) for i, m in enumerate(months)] + [(8, months[-1], 5.0)]
    monthly = spark.createDataFrame(rows, "product_id bigint, month date, units double")
    stored = table(spark, "products", [(p, "m", 1, None, None, None) for p in (7, 8)])
    got = {r.product_id: r for r in forecast.product_demand_forecast(monthly, stored).collect()}
    assert got[7].forecast_month == dt.date(2024, 1, 1)
    assert abs(got[7].forecast_units - 46.0) < 1e-9
    assert got[8].forecast_units >= 0 and got[8].last_month_units == 5.0


def test_forecast_uses_the_whole_history_and_every_stored_product(spark):
    monthly = spark.createDataFrame(
        [(1, dt.date(2022, 1, 1), 24.0), (2, dt.date(2023, 12, 1), 6.0), (99, dt.date(2023, 12, 1), 5.0)],
        "product_id bigint, month date, units double",
    )
    stored = table(spark, "products", [(p, "m", 1, None, None, None) for p in (1, 2, 3)])
    got = {r.product_id: r for r in forecast.product_demand_forecast(monthly, stored).collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1].mean_monthly_units == 1.0 and got[1].trend_per_month < 0
    assert got[2].last_month_units == 6.0 and got[2].forecast_units > 0
    assert (got[3].forecast_units, got[3].mean_monthly_units) == (0.0, 0.0)


def test_reorder_list_matches_brute_force(spark):
    forecasts = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), 10.2), (2, dt.date(2024, 1, 1), 3.0), (3, dt.date(2024, 1, 1), 0.5)],
        "product_id bigint, forecast_month date, forecast_units double",
    )
    products = table(
        spark, "products",
        [(1, "a", 4, None, None, None), (2, "b", 3, None, None, None), (3, "c", None, None, None, None)],
    )
    got = {r.product_id: r.shortfall for r in forecast.stock_reorder_list(forecasts, products).collect()}
    assert got == {1: 7, 3: 1}
