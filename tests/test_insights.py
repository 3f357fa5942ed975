"""Model-based reports on small made-up shops with a known signal planted in them."""

import datetime as dt

from shoplake.operators import insights

SNAP = dt.date(2025, 6, 30)
BILLS = "bill_id string, customer_id string, bill_date string, total string, paid_amount string, payment_mode string, " \
        "status string, mobile_number string, entry_date date"


def test_spike_day_is_flagged(spark):
    rows = []
    for i in range(40):
        d = dt.date(2025, 5, 1) + dt.timedelta(days=i)
        amount = "100000.00" if i == 20 else f"{1000 + (i % 5) * 10}.00"
        rows.append((str(i), "1", d.isoformat(), amount, amount, "cash", "paid", "5550000001", SNAP))
    flags = insights.sales_anomaly_flags(spark.createDataFrame(rows, BILLS)).collect()
    assert [(f.bill_day, f.reason) for f in flags] == [(dt.date(2025, 5, 21), "sales_high")]


def test_flat_demand_forecasts_flat(spark):
    bills, items = [], []
    start = dt.date(2024, 1, 1)  # a Monday
    for w in range(60):
        d = start + dt.timedelta(weeks=w)
        bills.append((str(w), "1", d.isoformat(), "10.00", "10.00", "cash", "paid", "5550000001", SNAP))
        items.append((str(w), "p1", "1", "10", "5550000001", SNAP))
    f = insights.product_demand_forecast(
        spark.createDataFrame(items, "bill_id string, product_id string, line_no string, quantity string, "
                                     "mobile_number string, entry_date date"),
        spark.createDataFrame(bills, BILLS)).orderBy("horizon").collect()
    assert [r.horizon for r in f] == list(range(1, 9))
    assert all(abs(r.forecast_units - 10.0) < 1e-9 for r in f)
    assert f[0].week_start == start + dt.timedelta(weeks=60)


def test_overdue_customers_score_higher(spark):
    led, cust, bills = [], [], []
    for c in range(40):
        late = c % 2 == 0
        cust.append((str(c), "5000", "5550000001", SNAP))
        for b in range(3):
            bid = f"{c}-{b}"
            due = (SNAP - dt.timedelta(days=200 if late else 10)).isoformat()
            led.append((f"{bid}c", str(c), bid, "credit", "1000", (SNAP - dt.timedelta(days=220)).isoformat(), due,
                        "5550000001", SNAP))
            if not late or b == 0:
                led.append((f"{bid}p", str(c), bid, "payment", "1000", (SNAP - dt.timedelta(days=5)).isoformat(), None,
                            "5550000001", SNAP))
            bills.append((bid, str(c), SNAP.isoformat(), "1000", "0", "udhari", "unpaid", "5550000001", SNAP))
    u = spark.createDataFrame(led, "record_id string, customer_id string, bill_id string, entry_type string, "
                                   "amount string, record_date string, due_date string, mobile_number string, "
                                   "entry_date date")
    c = spark.createDataFrame(cust, "customer_id string, credit_limit string, mobile_number string, entry_date date")
    scores = insights.repayment_risk_scores(u, c, spark.createDataFrame(bills, BILLS)).collect()
    late = [r.risk_score for r in scores if int(r.customer_id) % 2 == 0]
    ok = [r.risk_score for r in scores if int(r.customer_id) % 2 == 1]
    assert len(scores) == 40 and min(late) > max(ok)


def test_every_customer_gets_one_named_segment(spark, data_dir):
    d = str(data_dir / "sf0.01")
    b = spark.read.parquet(f"{d}/silver_bills.parquet")
    u = spark.read.parquet(f"{d}/silver_udhari_records.parquet")
    seg = insights.customer_segments(b, u)
    rows = seg.collect()
    assert len(rows) == len({(r.tenant, r.customer_id) for r in rows}) > 0
    assert {r.segment_name for r in rows} <= {"lapsing", "credit_reliant", "high_value", "regular"}


def test_risk_model_ranks_held_out_customers(spark, data_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    d = str(data_dir / "sf0.01")
    feats = insights.risk_features(*(spark.read.parquet(f"{d}/{t}.parquet")
                                     for t in ("silver_udhari_records", "silver_customers", "silver_bills")))
    train, held_out = feats.randomSplit([0.5, 0.5], seed=7)
    model = insights.fit_risk_model(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(held_out))
    assert auc > 0.65


def test_forecast_beats_predicting_nothing_on_held_out_weeks(spark, data_dir):
    from pyspark.sql import functions as F

    from shoplake.functions.values import day

    d = str(data_dir / "sf0.01")
    items, bills = (spark.read.parquet(f"{d}/{t}.parquet") for t in ("silver_bill_items", "silver_bills"))
    weekly = insights.weekly_units(items, bills)
    cut = weekly.groupBy("tenant").agg(F.date_sub(F.max("week"), 7 * 8).alias("cut"))
    history = bills.join(cut.withColumnRenamed("tenant", "mobile_number"), "mobile_number").where(
        day("bill_date") <= F.col("cut")).drop("cut")
    f = insights.product_demand_forecast(items, history)
    actual = weekly.join(cut, "tenant").where(F.col("week") > F.col("cut")).select(
        "tenant", "product_id", F.col("week").alias("week_start"), "units")
    r = f.join(actual, ["tenant", "product_id", "week_start"], "left").fillna(0.0, ["units"]).agg(
        F.avg(F.abs(F.col("forecast_units") - F.col("units"))).alias("mae"), F.avg("units").alias("zero_mae")).first()
    assert r.mae < r.zero_mae
