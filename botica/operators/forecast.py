"""Learned estimates: arrears risk per customer and next month's demand per product.

Both are fitted on Spark: features and monthly series are built with
DataFrame aggregates, the risk model is Spark ML logistic regression and the
demand trend is a least-squares line per product computed from sums.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botica import schemas
from botica.functions.time import month_start

RISK_FEATURES = [
    "order_count", "unpaid_orders", "paid_orders", "unpaid_share", "spent", "unpaid_amount",
    "avg_order_total", "line_count", "units", "days_since_last_order", "active_days",
]


def normalized_standing(standing) -> F.Column:
    """Standing with case and repeated spaces ignored, for use as a training label."""
    return F.upper(F.regexp_replace(F.trim(standing), r"\s+", " "))


def customer_features(customers: DataFrame, order_totals: DataFrame) -> DataFrame:
    """Ordering and payment history per customer, one row per stored customer.

    ``order_totals`` carries each order's ``line_count`` and ``units``
    (:func:`botica.operators.pricing.order_totals` with line stats).
    """
    last_date = order_totals.agg(F.max("order_date").alias("d")).first()["d"]
    unpaid = F.col("status") == schemas.STATUS_UNPAID
    total = F.coalesce(F.col("total"), F.lit(0)).cast("double")
    hist = (
        order_totals.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).cast("double").alias("order_count"),
            F.count(F.when(unpaid, 1)).cast("double").alias("unpaid_orders"),
            F.count(F.when(F.col("status") == schemas.STATUS_PAID, 1)).cast("double").alias("paid_orders"),
            F.sum(total).alias("spent"),
            F.sum(F.when(unpaid, total).otherwise(0.0)).alias("unpaid_amount"),
            F.coalesce(F.sum("line_count"), F.lit(0)).cast("double").alias("line_count"),
            F.coalesce(F.sum("units"), F.lit(0)).cast("double").alias("units"),
            F.max("order_date").alias("_last"),
            F.countDistinct("order_date").cast("double").alias("active_days"),
        )
    )
    days_since = (
        F.datediff(F.lit(last_date), F.col("_last")).cast("double") if last_date is not None else F.lit(None)
    )
    feats = customers.select("customer_id", "standing").join(hist, "customer_id", "left").select(
        "customer_id",
        "standing",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in [
            "order_count", "unpaid_orders", "paid_orders", "spent", "unpaid_amount", "line_count", "units",
            "active_days",
        ]],
        F.coalesce(days_since, F.lit(3650.0)).alias("days_since_last_order"),
    )
    return feats.withColumn(
        "unpaid_share", F.when(F.col("order_count") > 0, F.col("unpaid_orders") / F.col("order_count")).otherwise(0.0)
    ).withColumn(
        "avg_order_total", F.when(F.col("order_count") > 0, F.col("spent") / F.col("order_count")).otherwise(0.0)
    )


def standing_label(standing) -> F.Column:
    """1 for arrears, 0 for good or normal standing, null when the standing is unreadable."""
    s = normalized_standing(standing)
    return F.when(s == schemas.STANDING_ARREARS, F.lit(1.0)).when(
        s.isin(schemas.STANDING_GOOD, schemas.STANDING_NORMAL), F.lit(0.0)
    )


def fit_risk_model(features: DataFrame, reg: float = 0.01, seed: int = 7):
    """Fit a logistic regression of arrears on the history features of labelled customers."""
    labelled = features.withColumn("label", standing_label(F.col("standing"))).where(F.col("label").isNotNull())
    assembled = VectorAssembler(inputCols=RISK_FEATURES, outputCol="raw").transform(labelled)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100)
    model = lr.fit(scaler.transform(assembled))
    return scaler, model


def score_risk(features: DataFrame, scaler, model) -> DataFrame:
    """Arrears probability per customer from a fitted model."""
    assembled = VectorAssembler(inputCols=RISK_FEATURES, outputCol="raw").transform(features)
    scored = model.transform(scaler.transform(assembled))
    return scored.select(
        "customer_id",
        "standing",
        standing_label(F.col("standing")).cast("int").alias("label"),
        vector_to_array("probability")[1].alias("arrears_probability"),
        (F.col("prediction") == 1.0).alias("predicted_arrears"),
    )


def standing_risk_model(features: DataFrame) -> DataFrame:
    """Every customer's estimated chance of being in arrears, trained on stored standings.

    ``features`` comes from :func:`customer_features`; store it first (it is
    read once to fit and once to score).
    """
    scaler, model = fit_risk_model(features)
    return score_risk(features, scaler, model)


def monthly_units(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Units ordered per product and month."""
    dated = orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date")
    return (
        lines.where(F.col("product_id").isNotNull())
        .join(dated, "order_id")
        .groupBy("product_id", month_start(F.col("order_date")).alias("month"))
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units"))
    )


def product_demand_forecast(monthly: DataFrame, products: DataFrame) -> DataFrame:
    """Next month's units for every stored product, from a least-squares trend over its whole history.

    The history runs from the first to the last month in which anything was
    ordered. Months without orders count as zero, so a product that was never
    ordered is forecast at zero; products that aren't stored get no row. The
    fit uses closed-form sums, so each product costs one aggregate row;
    forecasts below zero are clipped to zero. ``monthly`` is read twice: store it first.
    """
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    months = 1 if last is None else (last.year - first.year) * 12 + last.month - first.month + 1
    n, sum_t = float(months), float(sum(range(months)))
    spread = n * sum(t * t for t in range(months)) - sum_t * sum_t
    t = F.months_between(F.col("month"), F.lit(first)).cast("int")
    fit = monthly.groupBy("product_id").agg(
        F.sum("units").alias("sy"),
        F.sum(t * F.col("units")).alias("sty"),
        F.sum(F.when(F.col("month") == F.lit(last), F.col("units")).otherwise(0.0)).alias("last_units"),
    )
    slope = (n * F.col("sty") - sum_t * F.col("sy")) / spread if spread else F.lit(0.0)
    intercept = (F.col("sy") - slope * sum_t) / n
    return (
        products.select("product_id")
        .join(fit, "product_id", "left")
        .fillna(0.0, ["sy", "sty", "last_units"])
        .select(
            "product_id",
            F.add_months(F.lit(last), 1).alias("forecast_month"),
            F.greatest(intercept + slope * n, F.lit(0.0)).alias("forecast_units"),
            F.col("last_units").alias("last_month_units"),
            (F.col("sy") / n).alias("mean_monthly_units"),
            slope.alias("trend_per_month"),
        )
    )


def stock_reorder_list(forecasts: DataFrame, products: DataFrame) -> DataFrame:
    """Products whose stock does not cover next month's forecast, with the units to buy.

    A missing stock counts as none in store; the shortfall is rounded up to
    whole units.
    """
    stock = F.coalesce(F.col("stock"), F.lit(0)).cast("double")
    return (
        forecasts.join(products.select("product_id", "name", "stock"), "product_id")
        .where(F.col("forecast_units") > stock)
        .select(
            "product_id",
            "name",
            "stock",
            "forecast_month",
            "forecast_units",
            F.ceil(F.col("forecast_units") - stock).cast("bigint").alias("shortfall"),
        )
    )
