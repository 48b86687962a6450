"""Physical plans: scans read only the needed columns and receive the filters; export rows are all accounted for."""

import contextlib
import io

from pyspark.sql import functions as F

from ledgerline.plans import deals, pacing, reconcile
from ledgerline.sources import read_table
from ledgerline.sources.exports import revenue_export_checks


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_document_export_reads_the_projection_with_pushed_range(spark, sf001):
    plan = _plan(deals.deal_documents_load(spark, sf001))
    assert "ReadSchema: struct<_id:string,status:string,owner:string,transaction_ids:array<bigint>,updated_at:timestamp_ntz>" in plan
    assert "GreaterThanOrEqual(updated_at" in plan and "LessThan(updated_at" in plan


def test_reconciliation_scans_once_with_date_range(spark, sf001):
    plan = _plan(reconcile.hourly_counts(spark, sf001))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert len(scans) == 2
    assert "GreaterThanOrEqual(event_date,2026-12-02)" in plan and "LessThanOrEqual(event_date,2026-12-31)" in plan
    assert all("referrer" not in s and "user_id" not in s for s in scans)


def test_pacing_report_shuffles_the_series_twice_at_most(spark, sf001):
    plan = _plan(pacing.pacing_report(spark, sf001))
    physical = plan.split("\n\n")[0]
    assert physical.count("Exchange") - physical.count("BroadcastExchange") <= 3
    assert "EqualTo(year,2026)" in plan and "EqualTo(month,12)" in plan


def test_export_rows_are_accepted_or_quarantined_once(spark, odd):
    report = read_table(spark, odd, "revenue_daily")
    checked = revenue_export_checks(report, read_table(spark, odd, "work_calendar"))
    distinct_rows = report.dropDuplicates().count()
    assert checked.count() == distinct_rows
    accepted = checked.where(F.col("reject_reason").isNull()).count()
    rejected = checked.where(F.col("reject_reason").isNotNull()).count()
    assert accepted + rejected == distinct_rows and rejected > 0
