"""Billing payloads, deal validation order and service terms on rows built here."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from ledgerline.functions.billing import parse_billing
from ledgerline.operators import deals as D


def _parse(spark, payloads):
    df = spark.createDataFrame(list(enumerate(payloads)), "id bigint, data string")
    return {r["id"]: r for r in D.parsed_billing(df).collect()}


def test_payload_rules(spark):
    # Made-up billing payloads, including a truncated one and one without features.
    got = _parse(spark, [
        '{"day_sum": 10.5, "features": {"premium": 30}}',
        '{"count": null, "reputation_sum": 7, "features": {"reputation": 14}}',
        '{"count": 4, "day_sum": 1, "reputation_sum": 2, "features": {"premium": 60, "reputation": 90}}',
        '{"count": 2, "day_sum": 5',
        '{"count": 3, "day_sum": 5}',
        '[1, 2]',
    ])
    assert (got[0]["valid"], got[0]["orgs"], float(got[0]["day_sum"]), got[0]["premium_days"], got[0]["reputation_days"]) == (True, 1, 10.5, 30, 0)
    assert got[1]["orgs"] == 0 and float(got[1]["reputation_sum"]) == 7.0 and float(got[1]["day_sum"]) == 0.0
    assert got[2]["orgs"] == 4 and got[2]["has_features"] is True
    assert got[3]["valid"] is False and got[3]["orgs"] is None
    assert got[4]["valid"] is True and got[4]["has_features"] is False and got[4]["premium_days"] == 0
    assert got[5]["valid"] is False


def test_validation_order_and_terms(spark):
    deals = spark.createDataFrame(
        [("d1", "won", "o", [1]), ("d2", "Won", "o", [2]), ("d3", "won", "o", []), ("d4", "won ", "o", None), ("d5", "won", "o", None)],
        "_id string, status string, owner string, transaction_ids array<bigint>",
    )
    requests = spark.createDataFrame(
        [(1, "d1", [9], "2026-12-05", dt.datetime(2026, 12, 1, 0, 0)), (2, "d2", [9], None, dt.datetime(2026, 12, 1)),
         (3, "d3", [9], "", dt.datetime(2026, 12, 1)), (4, "d4", [9], "  ", dt.datetime(2026, 12, 1)),
         (5, "d5", [9], "2026-13-01", dt.datetime(2026, 12, 1)), (6, "nope", [9], None, dt.datetime(2026, 12, 1))],
        "request_id bigint, crm_deal_id string, managers array<bigint>, start_date string, ts timestamp_ntz",
    )
    reasons = {r["crm_deal_id"]: r["reject_reason"] for r in D.validate_deals(requests, deals).collect()}
    assert reasons == {"d1": None, "d2": "deal_not_won", "d3": "no_transaction_ids", "d4": "deal_not_won",
                       "d5": "no_transaction_ids", "nope": "deal_not_found"}
    starts = {r["request_id"]: (r["start_date"], r["bad_start_date"]) for r in D.start_dates(requests).collect()}
    assert starts[1] == (dt.date(2026, 12, 5), False)
    assert starts[4] == (dt.date(2026, 12, 1), False)
    assert starts[5] == (None, True)
    totals = spark.createDataFrame(
        [("d1", 1, 2, decimal.Decimal("100.00"), decimal.Decimal("100.00"), 10, 45, 0)],
        "crm_deal_id string, n_transactions bigint, orgs bigint, day_sum decimal(18,2), reputation_sum decimal(18,2), "
        "premium_days bigint, reputation_days bigint, bad_transactions bigint",
    )
    term = D.deal_terms(D.start_dates(requests), D.validate_deals(requests, deals), totals).collect()
    # Equal revenues go to reputation: 45 days, above the 30-day floor.
    assert [(r["request_id"], r["service_days"], r["term_raised"], r["end_date"]) for r in term] == [(1, 45, False, dt.date(2027, 1, 19))]


def test_tenure_boundary(spark):
    log = spark.createDataFrame(
        [(1, "user", dt.datetime(2026, 7, 1, 12)), (1, "session", dt.datetime(2020, 1, 1)), (2, "user_data", dt.datetime(2026, 7, 2)),
         (3, "User", dt.datetime(2026, 12, 1))],
        "object_id bigint, object_type string, ts timestamp_ntz",
    )
    got = {r["manager_id"]: (r["days_since_first"], r["is_novice"]) for r in D.manager_tenure(log, "2026-12-31").collect()}
    assert got == {1: (183, False), 2: (182, True)}


def test_renewal_load_counts_organizations_once(spark):
    plan = spark.createDataFrame(
        [(1, 10, dt.datetime(2026, 12, 3), dt.datetime(2027, 3, 1), "продление1", "premium_norm"),
         (1, 10, dt.datetime(2026, 12, 9), dt.datetime(2027, 3, 5), "продление2", "reputation"),
         (1, 11, dt.datetime(2026, 12, 9), dt.datetime(2027, 1, 5), "продление1", "reputation "),
         (None, 12, dt.datetime(2026, 12, 9), dt.datetime(2027, 1, 5), "продление1", "reputation")],
        "pm_id bigint, org_id bigint, ts_from timestamp_ntz, ts_to timestamp_ntz, type string, product string",
    )
    got = {(r["month"].month, r["start_month_orgs"], r["end_month_orgs"]) for r in D.renewal_load(plan).collect()}
    assert got == {(12, 1, 0), (3, 0, 1)}
    assert D.eligible_renewals(plan).count() == 3


def test_start_text_rules(spark):
    # Made-up start texts: white space only, padded, single-digit day, impossible date.
    requests = spark.createDataFrame(
        [(1, "d", [1], "\t \n", dt.datetime(2026, 12, 3, 5)), (2, "d", [1], " 2026-12-05", dt.datetime(2026, 12, 3)),
         (3, "d", [1], "2026-12-5", dt.datetime(2026, 12, 3)), (4, "d", [1], "2026-02-30", dt.datetime(2026, 12, 3))],
        "request_id bigint, crm_deal_id string, managers array<bigint>, start_date string, ts timestamp_ntz",
    )
    got = {r["request_id"]: (r["start_date"], r["bad_start_date"]) for r in D.start_dates(requests).collect()}
    assert got == {1: (dt.date(2026, 12, 3), False), 2: (None, True), 3: (None, True), 4: (None, True)}


def test_only_one_json_object_is_a_payload(spark):
    texts = ['{"count": 2}', '{"count": 2} {"count": 3}', '{"count": 2} x', '{"count": 2}] x', "{'count': 2}", "[1]", '{"features": "{}"}', '{"features": {}}']
    parsed = parse_billing(F.col("data"))
    rows = spark.createDataFrame([(t,) for t in texts], "data string").select(*(c.alias(n) for n, c in parsed.items())).collect()
    assert [r["valid"] for r in rows] == [True, False, False, False, False, False, True, True]
    assert [r["has_features"] for r in rows[-2:]] == [False, True]
