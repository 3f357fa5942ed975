"""Model-based reports: customer segments, demand forecast, repayment risk and sales anomalies.

These answer open questions ("who are my customers", "what will sell",
"who may not repay", "which days look wrong") with Spark-native methods:
grouped statistics, Spark ML's KMeans and LogisticRegression, and window-free
joins on week offsets.  Every feature is computed per shop and standardised
per shop, so one model serves all shops while each shop is judged against
its own normal.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.keys import global_key
from shoplake.functions.values import MONEY_TYPE, day, money, norm_lower, qty
from shoplake.operators.credit import ledger_entries, udhari_outstanding
from shoplake.operators.sales import is_sale, latest_sales
from shoplake.operators.snapshots import DATE, TENANT, latest_dates, latest_distinct, same_snapshots


def _zscore(df: DataFrame, cols: list[str], by: str = "tenant") -> DataFrame:
    """Add ``<c>_z``: value standardised within its shop (0 when the shop has no spread)."""
    stats = df.groupBy(by).agg(*[F.avg(c).alias(f"{c}__m") for c in cols],
                               *[F.stddev_pop(c).alias(f"{c}__s") for c in cols])
    out = df.join(stats, by)
    for c in cols:
        s = F.col(f"{c}__s")
        out = out.withColumn(f"{c}_z", F.when(s > 0, (F.col(c) - F.col(f"{c}__m")) / s).otherwise(F.lit(0.0)))
    return out.drop(*[f"{c}__m" for c in cols], *[f"{c}__s" for c in cols])


# --- customer segments ----------------------------------------------------------------------------------

SEGMENT_FEATURES = ["recency_days", "n_bills", "spend", "credit_share"]


def customer_features(bills: DataFrame, udhari: DataFrame) -> DataFrame:
    """Recency, frequency, spend, share of credit sales and outstanding credit per known customer."""
    s = latest_sales(bills).where(F.col("customer_id").isNotNull()).withColumn("d", day("bill_date"))
    as_of = s.groupBy(TENANT).agg(F.max(DATE).alias("as_of"))
    amt = F.coalesce(money("total"), F.lit(0).cast(MONEY_TYPE))
    credit = norm_lower("payment_mode") == "udhari"
    f = s.groupBy(TENANT, "customer_id").agg(
        F.max("d").alias("last_bill"), F.countDistinct("bill_id").alias("n_bills"),
        F.sum(amt).cast("double").alias("spend"),
        F.sum(F.when(credit, amt).otherwise(F.lit(0))).cast("double").alias("credit_spend"))
    f = f.join(as_of, TENANT).select(
        F.col(TENANT).alias("tenant"), "customer_id",
        F.coalesce(F.date_diff("as_of", "last_bill"), F.lit(3650)).cast("double").alias("recency_days"),
        F.col("n_bills").cast("double").alias("n_bills"), "spend",
        F.when(F.col("spend") > 0, F.col("credit_spend") / F.col("spend")).otherwise(F.lit(0.0)).alias("credit_share"))
    o = udhari_outstanding(udhari).select("tenant", "customer_id", F.col("outstanding").cast("double").alias("outstanding"))
    return f.join(o, ["tenant", "customer_id"], "left").withColumn("outstanding", F.coalesce("outstanding", F.lit(0.0)))


def customer_segments(bills: DataFrame, udhari: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """KMeans segments of customers on per-shop standardised recency, frequency, spend and credit use.

    Clusters are named from their centres: the one furthest from a recent
    purchase is ``lapsing``; of the rest, the one leaning most on credit is
    ``credit_reliant``, the highest-spending ``high_value``, others ``regular``.
    """
    feats = _zscore(customer_features(bills, udhari), SEGMENT_FEATURES)
    zcols = [f"{c}_z" for c in SEGMENT_FEATURES]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=zcols, outputCol="features"),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ]).fit(feats)
    scored = model.transform(feats)
    centres = model.stages[-1].clusterCenters()
    names = _segment_names([list(map(float, c)) for c in centres])
    label = F.create_map(*[x for i, n in names.items() for x in (F.lit(i), F.lit(n))])
    return scored.select(
        "tenant", "customer_id", global_key("tenant", "customer_id").alias("global_customer_id"),
        F.col("recency_days").cast("int").alias("recency_days"), F.col("n_bills").cast("bigint").alias("n_bills"),
        F.col("spend").cast(MONEY_TYPE).alias("spend"), "credit_share",
        F.col("outstanding").cast(MONEY_TYPE).alias("outstanding"),
        F.col("segment").cast("int").alias("segment"), label[F.col("segment")].alias("segment_name"))


def _segment_names(centres: list[list[float]]) -> dict[int, str]:
    """Names for cluster centres given as [recency_z, n_bills_z, spend_z, credit_share_z]."""
    left = set(range(len(centres)))
    names: dict[int, str] = {}
    for name, idx in (("lapsing", 0), ("credit_reliant", 3), ("high_value", 2)):
        if not left:
            break
        pick = max(left, key=lambda i: centres[i][idx])
        names[pick] = name
        left.discard(pick)
    for i in left:
        names[i] = "regular"
    return names


# --- demand forecast ------------------------------------------------------------------------------------

def weekly_units(items: DataFrame, bills: DataFrame) -> DataFrame:
    """Units sold per shop, product and week (Monday) in each shop's newest backup."""
    it = latest_distinct(items).where(F.col("product_id").isNotNull())
    b = same_snapshots(bills, latest_dates(items)).where(is_sale() & F.col("bill_id").isNotNull()).groupBy(
        TENANT, DATE, "bill_id").agg(
        F.min(day("bill_date")).alias("d"))
    j = it.join(b, [TENANT, DATE, "bill_id"]).where(F.col("d").isNotNull())
    return j.groupBy(F.col(TENANT).alias("tenant"), "product_id",
                     F.date_trunc("week", F.col("d")).cast("date").alias("week")).agg(
        F.sum(F.coalesce(qty("quantity"), F.lit(0.0))).alias("units"))


def product_demand_forecast(items: DataFrame, bills: DataFrame, horizon: int = 8, recent_weeks: int = 13,
                            smoothing: float = 5.0) -> DataFrame:
    """Weekly units for the next ``horizon`` weeks: recent level times last year's seasonal factor.

    level  = mean weekly units over the last ``recent_weeks`` weeks (weeks without sales count as 0);
    factor = (units in the same week a year earlier, +-1 week, per week + s) / (mean weekly units in the
             year before the last week + s), or 1 without a year of history.
    """
    w = weekly_units(items, bills)
    last = w.groupBy("tenant").agg(F.max("week").alias("last_week"), F.min("week").alias("first_week"))
    wl = w.join(last, "tenant")
    recent = wl.where(F.col("week") > F.date_sub("last_week", 7 * recent_weeks)).groupBy("tenant", "product_id").agg(
        (F.sum("units") / recent_weeks).alias("level"))
    year = wl.where(F.col("week") > F.date_sub("last_week", 364)).groupBy("tenant", "product_id").agg(
        (F.sum("units") / 52.0).alias("base"))
    products = w.select("tenant", "product_id").distinct().join(last, "tenant")
    grid = products.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn(
        "week_start", F.date_add("last_week", F.col("horizon") * 7))
    # Units in the weeks a year before each target week (one week either side).
    past = grid.select("tenant", "product_id", "week_start", F.explode(F.array(
        *[F.date_sub("week_start", 364 + d) for d in (-7, 0, 7)])).alias("week"))
    seasonal = past.join(w, ["tenant", "product_id", "week"]).groupBy("tenant", "product_id", "week_start").agg(
        (F.sum("units") / 3.0).alias("same_week_last_year"))
    f = (grid.join(recent, ["tenant", "product_id"], "left").join(year, ["tenant", "product_id"], "left")
         .join(seasonal, ["tenant", "product_id", "week_start"], "left"))
    has_year = F.date_diff("last_week", "first_week") >= 364
    factor = F.when(has_year, (F.coalesce("same_week_last_year", F.lit(0.0)) + smoothing)
                    / (F.coalesce("base", F.lit(0.0)) + smoothing)).otherwise(F.lit(1.0))
    f = f.withColumn("level", F.coalesce("level", F.lit(0.0))).withColumn("seasonal_factor", factor)
    return f.select("tenant", "product_id", "week_start", F.col("horizon").cast("int").alias("horizon"),
                    (F.col("level") * F.col("seasonal_factor")).alias("forecast_units"), "level", "seasonal_factor")


# --- repayment risk -------------------------------------------------------------------------------------

RISK_FEATURES = ["paid_ratio", "n_credits", "n_payments", "days_since_payment", "credit_use", "limit_use"]


def ledger_features(udhari: DataFrame, customers: DataFrame, bills: DataFrame, overdue_days: int = 90) -> DataFrame:
    """Per credit customer: ledger behaviour features and whether a bill is over ``overdue_days`` past due."""
    e = ledger_entries(udhari).where(F.col("customer_id").isNotNull()).withColumn("rd", day("record_date"))
    per_bill = e.where(F.col("bill_id").isNotNull()).groupBy(TENANT, DATE, "customer_id", "bill_id").agg(
        F.sum(F.col("sign") * F.col("amt")).alias("open"),
        F.min(F.when(F.col("sign") == 1, day("due_date"))).alias("due"))
    late = per_bill.where((F.col("open") > 0) & (F.date_diff(DATE, "due") > overdue_days)).groupBy(
        TENANT, "customer_id").agg(F.lit(1.0).alias("label"))
    f = e.groupBy(TENANT, DATE, "customer_id").agg(
        F.sum(F.when(F.col("sign") == 1, F.col("amt"))).cast("double").alias("credits"),
        F.sum(F.when(F.col("sign") == -1, F.col("amt"))).cast("double").alias("payments"),
        F.count(F.when(F.col("sign") == 1, 1)).cast("double").alias("n_credits"),
        F.count(F.when(F.col("sign") == -1, 1)).cast("double").alias("n_payments"),
        F.max(F.when(F.col("sign") == -1, F.col("rd"))).alias("last_payment"))
    lim = same_snapshots(customers, latest_dates(udhari)).where(F.col("customer_id").isNotNull()).groupBy(
        TENANT, DATE, "customer_id").agg(
        F.max(money("credit_limit")).cast("double").alias("credit_limit"))
    sales = latest_sales(bills).where(F.col("customer_id").isNotNull()).groupBy(TENANT, "customer_id").agg(
        F.avg((norm_lower("payment_mode") == "udhari").cast("double")).alias("credit_use"))
    f = f.join(lim, [TENANT, DATE, "customer_id"], "left").join(sales, [TENANT, "customer_id"], "left")
    credits = F.coalesce("credits", F.lit(0.0))
    payments = F.coalesce("payments", F.lit(0.0))
    out = f.select(
        F.col(TENANT).alias("tenant"), "customer_id",
        (credits - payments).alias("outstanding"),
        F.when(credits > 0, payments / credits).otherwise(F.lit(1.0)).alias("paid_ratio"),
        "n_credits", "n_payments",
        F.coalesce(F.date_diff(DATE, "last_payment"), F.lit(3650)).cast("double").alias("days_since_payment"),
        F.coalesce("credit_use", F.lit(0.0)).alias("credit_use"),
        F.when(F.col("credit_limit") > 0, (credits - payments) / F.col("credit_limit")).otherwise(F.lit(0.0))
        .alias("limit_use"),
    )
    return out.join(late.withColumnRenamed(TENANT, "tenant"), ["tenant", "customer_id"], "left").withColumn(
        "label", F.coalesce("label", F.lit(0.0)))


def risk_features(udhari: DataFrame, customers: DataFrame, bills: DataFrame) -> DataFrame:
    """Ledger features standardised per shop, with the overdue label."""
    return _zscore(ledger_features(udhari, customers, bills), RISK_FEATURES)


def fit_risk_model(features: DataFrame):
    """Logistic regression of the overdue label on the standardised ledger features."""
    zcols = [f"{c}_z" for c in RISK_FEATURES]
    pipe = Pipeline(stages=[VectorAssembler(inputCols=zcols, outputCol="features"),
                            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01)])
    return pipe.fit(features)


def repayment_risk_scores(udhari: DataFrame, customers: DataFrame, bills: DataFrame) -> DataFrame:
    """Probability that a customer's credit goes more than 90 days past due, from a logistic model.

    The model learns, over all shops' newest ledgers, how paying behaviour
    (share repaid, payment count and recency, reliance on credit, use of the
    credit limit), standardised per shop, relates to having a long-overdue
    bill; every credit customer is then scored.
    """
    feats = risk_features(udhari, customers, bills)
    if feats.select("label").distinct().count() < 2:
        scored = feats.withColumn("risk_score", F.col("label"))
    else:
        scored = fit_risk_model(feats).transform(feats).withColumn("risk_score", vector_to_array("probability")[1])
    band = F.when(F.col("risk_score") >= 0.66, "high").when(F.col("risk_score") >= 0.33, "medium").otherwise("low")
    return scored.where(F.col("n_credits") > 0).select(
        "tenant", "customer_id", F.col("outstanding").cast(MONEY_TYPE).alias("outstanding"),
        "paid_ratio", "days_since_payment", "risk_score", band.alias("risk_band"),
        (F.col("label") == 1.0).alias("currently_overdue"))


# --- sales anomalies ------------------------------------------------------------------------------------

def _robust_z(x: Column, med: Column, mad: Column, mean_dev: Column) -> Column:
    """Distance from the median in units of a usual deviation.

    Where more than half of the days are alike, as with credit in most shops, the median deviation is 0 and the mean
    deviation stands in; both factors make the unit a standard deviation for normal data.
    """
    return (F.when(mad > 0, F.lit(0.6745) * (x - med) / mad)
            .when(mean_dev > 0, F.lit(0.7979) * (x - med) / mean_dev).otherwise(F.lit(0.0)))


def sales_anomaly_flags(bills: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Days whose sales or credit given are far from the shop's usual day (robust z-score over median/MAD)."""
    s = latest_sales(bills).withColumn("d", day("bill_date")).where(F.col("d").isNotNull())
    amt = F.coalesce(money("total"), F.lit(0).cast(MONEY_TYPE))
    unpaid = F.greatest(amt - F.coalesce(money("paid_amount"), F.lit(0).cast(MONEY_TYPE)), F.lit(0).cast(MONEY_TYPE))
    daily = s.groupBy(F.col(TENANT).alias("tenant"), F.col("d").alias("bill_day")).agg(
        F.countDistinct("bill_id").alias("n_bills"), F.sum(amt).cast("double").alias("revenue"),
        F.sum(F.when(norm_lower("payment_mode") == "udhari", unpaid).otherwise(F.lit(0))).cast("double")
        .alias("credit_given"))
    med = daily.groupBy("tenant").agg(
        F.percentile_approx("revenue", 0.5, 10000).alias("rev_med"),
        F.percentile_approx("credit_given", 0.5, 10000).alias("cr_med"))
    d = daily.join(med, "tenant").withColumns({
        "rev_dev": F.abs(F.col("revenue") - F.col("rev_med")), "cr_dev": F.abs(F.col("credit_given") - F.col("cr_med"))})
    mad = d.groupBy("tenant").agg(F.percentile_approx("rev_dev", 0.5, 10000).alias("rev_mad"),
                                  F.percentile_approx("cr_dev", 0.5, 10000).alias("cr_mad"),
                                  F.avg("rev_dev").alias("rev_avg"), F.avg("cr_dev").alias("cr_avg"))
    z = d.join(mad, "tenant").withColumns({
        "revenue_z": _robust_z(F.col("revenue"), F.col("rev_med"), F.col("rev_mad"), F.col("rev_avg")),
        "credit_z": _robust_z(F.col("credit_given"), F.col("cr_med"), F.col("cr_mad"), F.col("cr_avg"))})
    reason = F.concat_ws(",", F.when(F.col("revenue_z") > threshold, "sales_high"),
                         F.when(F.col("revenue_z") < -threshold, "sales_low"),
                         F.when(F.col("credit_z") > threshold, "credit_high"))
    return z.withColumn("reason", reason).where(F.col("reason") != "").select(
        "tenant", "bill_day", "n_bills", F.col("revenue").cast(MONEY_TYPE).alias("revenue"),
        F.col("credit_given").cast(MONEY_TYPE).alias("credit_given"), "revenue_z", "credit_z", "reason")
