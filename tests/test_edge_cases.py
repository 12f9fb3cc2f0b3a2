"""Edge cases of every rule, on small rows built here (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from strata.functions import anomaly_signature, register_functions, revenue_tier
from strata.operators import governance as gov
from strata.operators.budget import first_crossings, running_total
from strata.plans import fleet, governance, sales

D = dt.datetime


def _lines(spark, docs):
    return spark.createDataFrame([("f.json", i + 1, d) for i, d in enumerate(docs)],
                                 "file_path string, line_no long, line string")


def test_weeks_and_hot_days(spark):
    rows = [("e1", 7, 50, 230.0, D(2024, 1, 7, 1)), ("e2", 7, 50, 231.0, D(2024, 1, 7, 2)),
            ("e3", 7, 50, 232.0, D(2024, 1, 7, 3)), ("e4", 7, 50, 100.0, D(2024, 1, 8)),
            ("e5", 7, 50, 100.0, D(2025, 1, 1))]
    df = spark.createDataFrame(rows, "event_id string, truck_id long, speed_mph long, engine_temp double, "
                                     "event_timestamp timestamp_ntz")
    weekly = {r.report_week: r.days_overheating for r in fleet.weekly_counts(fleet.daily_stats(df)).collect()}
    assert weekly == {dt.date(2024, 1, 1): 1, dt.date(2024, 1, 8): 0, dt.date(2024, 12, 30): 0}


def test_at_risk_needs_six_days_and_receipts(spark):
    weekly = spark.createDataFrame([(7, dt.date(2024, 1, 1), 0, 5), (8, dt.date(2024, 1, 1), 0, 6),
                                    (9, dt.date(2024, 1, 1), 0, 7), (9, dt.date(2024, 1, 8), 0, 7),
                                    (None, dt.date(2024, 1, 1), 0, 7)],
                                   "truck_id long, report_week date, days_over_speed_limit long, days_overheating long")
    at_risk = fleet.at_risk_weeks(weekly)
    assert sorted((r.truck_id or 0) for r in at_risk.collect()) == [0, 8, 9, 9]
    assert fleet.recall_receipt(at_risk).collect()[0].message == \
        "SCORING COMPLETE. Trucks flagged for immediate recall: [8, 9, 9, None]"
    assert fleet.recall_receipt(at_risk.where("false")).collect()[0].message == fleet.RECALL_NONE_MESSAGE


def test_revenue_threshold_tiers_and_report(spark):
    values = [None, "-1", "999.99", "1000", "5000", "5000.01", "10000.00", "10000.01"]
    df = spark.createDataFrame([(i, dt.date(2024, 1, 1), None if v is None else Decimal(v))
                                for i, v in enumerate(values)],
                               "store_id long, sales_date date, daily_revenue decimal(38,2)")
    tiers = [r.t for r in df.orderBy("store_id").select(revenue_tier(F.col("daily_revenue")).alias("t")).collect()]
    assert tiers == ["UNKNOWN", "LOW", "LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "HIGH"]
    assert [r.store_id for r in sales.high_revenue_days(df).collect()] == [7]
    assert sales.performance_receipt(df).collect()[0].message == \
        "Execution success. Top Store ID: 7 with Revenue: 10000.01"
    assert sales.performance_receipt(df.where("false")).collect()[0].message == sales.REPORT_NONE_MESSAGE
    register_functions(spark)
    df.createOrReplaceTempView("tier_cases")
    sql_tiers = [r.t for r in spark.sql("SELECT classify_revenue(daily_revenue) AS t FROM tier_cases "
                                        "ORDER BY store_id").collect()]
    assert sql_tiers == tiers


def test_signatures(spark):
    # Log lines made up for the test.
    texts = ["System failure ERR-404:Overheating detected in engine.", None, "", "ERR-42:x", "ERR-1234:x",
             "err-404:x", "ERR-500: no token", "ERR-500:", "ERR-101:low_oil, then ERR-102:stall",
             "ERR-٤٠٤:hot\tstop", "ERR-777:a\x1cb", "ERR-1234:x ERR-123:y", "ERR-300:straße"]
    expected = ["OVERHEATING", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN", "", "",
                "LOW_OIL,", "HOT", "A", "Y", "STRASSE"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.s for r in df.orderBy("i").select(anomaly_signature(F.col("t")).alias("s")).collect()]
    assert got == expected
    register_functions(spark)
    df.createOrReplaceTempView("log_cases")
    assert [r.s for r in spark.sql("SELECT anomaly_signature(t) AS s FROM log_cases ORDER BY i").collect()] == expected


def test_role_matrix(spark):
    # Directory rows (names, salaries, SSNs) made up for the test.
    directory = spark.createDataFrame(
        [(1, "A", "x", "$1", "900-00-0001", "SALES", "a@x"), (1, "A", "x", "$1", "900-00-0001", "SALES", "a@x"),
         (2, "B", "y", "$2", None, "OPS", None), (3, "C", "z", "$3", "900-00-0003", None, "c@x")],
        governance.DIRECTORY_COLUMNS)
    mapping = spark.createDataFrame([("ANALYST", "SALES"), ("ANALYST", "SALES"), ("analyst", "OPS"), (None, "OPS")],
                                    "role_name string, department_access string")
    tagged = governance.tagged_directory(directory)
    for role, n_rows, email_clear, tags_clear in [("ACCOUNTADMIN", 4, True, True), ("HR_PAYROLL", 4, False, True),
                                                  ("HR_ADMIN", 0, True, False), ("ANALYST", 2, False, False),
                                                  ("NOBODY", 0, False, False), (None, 0, False, False)]:
        got = gov.governed_directory_read(tagged, mapping, role).collect()
        assert len(got) == n_rows, role
        for r in got:
            assert (r.email != gov.EMAIL_MASK) == email_clear, role
            assert (r.salary != gov.TAG_MASK and r.ssn != gov.TAG_MASK) == tags_clear, role
    hashed = gov.mask_hash(directory, "ANALYST", "s").collect()
    assert hashed[2].ssn is None and len(hashed[0].ssn) == 64 and hashed[0].ssn == hashed[1].ssn
    assert gov.mask_hash(directory, "HR_ROLE", "s").collect()[0].ssn == "900-00-0001"


def test_store_policy_roles(spark):
    daily = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 1)), (None, dt.date(2024, 1, 1))],
                                  "store_id long, sales_date date")
    managers = spark.createDataFrame([(1, "MGR"), (1, "MGR"), (2, " MGR"), (None, "MGR")],
                                     "store_id long, manager_role_name string")
    assert gov.store_row_policy(daily, managers, "SYSADMIN").count() == 3
    assert [r.store_id for r in gov.store_row_policy(daily, managers, "MGR").collect()] == [1]
    assert gov.store_row_policy(daily, managers, None).count() == 0


def test_budget_crossings(spark):
    usage = spark.createDataFrame(
        [(1, "WH", D(2024, 1, 1, 0), Decimal("100")), (2, "WH", D(2024, 1, 1, 1), Decimal("12.5")),
         (3, "WH", D(2024, 1, 2, 0), Decimal("40")), (4, "WH", D(2024, 2, 1, 0), Decimal("10"))],
        "usage_id long, warehouse_name string, start_time timestamp_ntz, credits_used decimal(18,6)")
    running = running_total(usage, ["warehouse_name"], "start_time", "usage_id", "credits_used")
    hits = {(r.threshold_pct, r.usage_id) for r in
            first_crossings(running, ["warehouse_name"], 150, "start_time", "usage_id").collect()}
    assert hits == {(75, 2), (90, 3), (100, 3)}


def test_quota_share_rounds_exact_half_cents_away_from_zero(spark):
    from strata.operators.budget import pct_of_quota

    df = spark.createDataFrame([(Decimal(v),) for v in ["0.007500", "-0.007500", "0.007499", "112.500000"]],
                               "c decimal(38,6)")
    got = [r.p for r in df.select(pct_of_quota(F.col("c"), 150).alias("p")).collect()]
    assert got == [Decimal("0.01"), Decimal("-0.01"), Decimal("0.00"), Decimal("75.00")]
