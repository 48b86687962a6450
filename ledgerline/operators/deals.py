"""Deal assignment inputs: validation, billing totals, service terms, renewal loads and tenure.

The assignment service sees one deal per call; here every request of a day
is prepared in one job.  Per-request work stays in array and JSON
expressions, and the only joins are on deal, transaction and manager keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.billing import main_service_days, parse_billing, service_end
from ledgerline.functions.calendar import parse_iso_date

# Renewal types and products that count toward a manager's monthly load, compared exactly.
RENEWAL_TYPES = ("продление1", "продление2")
RENEWAL_PRODUCTS = ("premium_norm", "premium_lite", "reputation")
# Account log rows that describe a manager, and the tenure below which a manager is a novice.
MANAGER_LOG_TYPES = ("user", "user_data")
NOVICE_DAYS = 183
MONEY = "decimal(18,2)"


def validate_deals(requests: DataFrame, deals: DataFrame) -> DataFrame:
    """Per requested deal: its status and the first failed check, or NULL when it passes.

    Checks, in order: the deal exists; its status is exactly 'won'; it lists transactions.
    """
    asked = requests.select("crm_deal_id").distinct()
    known = deals.select(F.col("_id").alias("crm_deal_id"), "status", "transaction_ids", F.lit(True).alias("_found"))
    joined = asked.join(known, "crm_deal_id", "left")
    reason = (
        F.when(F.col("_found").isNull(), F.lit("deal_not_found"))
        .when(F.col("status").isNull() | (F.col("status") != "won"), F.lit("deal_not_won"))
        .when(F.coalesce(F.size("transaction_ids"), F.lit(-1)) <= 0, F.lit("no_transaction_ids"))
    )
    return joined.select("crm_deal_id", "status", reason.alias("reject_reason"))


def deal_transactions(deals: DataFrame, transactions: DataFrame) -> DataFrame:
    """Each deal's billing transactions; a repeated id counts once and unknown ids drop out."""
    listed = deals.select(
        F.col("_id").alias("crm_deal_id"), F.explode(F.array_distinct("transaction_ids")).alias("transaction_id")
    ).where(F.col("transaction_id").isNotNull())
    billing = transactions.select(F.col("id").alias("transaction_id"), "data")
    return listed.join(billing, "transaction_id", "inner").select("crm_deal_id", "transaction_id", "data")


def parsed_billing(transactions: DataFrame, id_column: str = "id") -> DataFrame:
    """One row per transaction with its parsed payload figures."""
    figures = parse_billing(F.col("data"))
    return transactions.select(id_column, *[v.alias(k) for k, v in figures.items()])


def deal_totals(deal_tx: DataFrame) -> DataFrame:
    """Per deal, sums over its distinct transactions; invalid payloads add 0 and count as bad."""
    figures = parse_billing(F.col("data"))
    parsed = deal_tx.select("crm_deal_id", "transaction_id", *[v.alias(k) for k, v in figures.items()])
    zero = F.lit(0)
    bad = ~F.col("valid") | ~F.coalesce(F.col("has_features"), F.lit(False))
    return parsed.groupBy("crm_deal_id").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.coalesce(F.sum("orgs"), zero).cast("bigint").alias("orgs"),
        F.coalesce(F.sum("day_sum"), zero).cast(MONEY).alias("day_sum"),
        F.coalesce(F.sum("reputation_sum"), zero).cast(MONEY).alias("reputation_sum"),
        F.coalesce(F.sum("premium_days"), zero).cast("bigint").alias("premium_days"),
        F.coalesce(F.sum("reputation_days"), zero).cast("bigint").alias("reputation_days"),
        F.count_if(bad).alias("bad_transactions"),
    )


def start_dates(requests: DataFrame) -> DataFrame:
    """Per request, the service start: its start_date text, or the call's own day when the text is blank."""
    blank = F.col("start_date").isNull() | (F.regexp_replace(F.col("start_date"), r"\s", "") == "")
    parsed = parse_iso_date(F.col("start_date"))
    rows = requests.dropDuplicates(["request_id"])
    return rows.select(
        "request_id",
        "crm_deal_id",
        "managers",
        "ts",
        F.when(blank, F.to_date("ts")).otherwise(parsed).alias("start_date"),
        (~blank & parsed.isNull()).alias("bad_start_date"),
    )


def deal_terms(starts: DataFrame, validation: DataFrame, totals: DataFrame) -> DataFrame:
    """Per valid request: organizations, the main service's term with its 30-day floor, and the end date."""
    ok = validation.where(F.col("reject_reason").isNull()).select("crm_deal_id")
    rows = starts.where(F.col("start_date").isNotNull()).join(ok, "crm_deal_id", "left_semi").join(totals, "crm_deal_id", "left")
    rows = rows.where(F.coalesce(F.col("bad_transactions"), F.lit(0)) == 0)
    zero_money = F.lit(0).cast(MONEY)
    days = main_service_days(
        F.coalesce(F.col("day_sum"), zero_money),
        F.coalesce(F.col("reputation_sum"), zero_money),
        F.coalesce(F.col("premium_days"), F.lit(0)),
        F.coalesce(F.col("reputation_days"), F.lit(0)),
    )
    term = service_end(F.col("start_date"), days)
    return rows.select(
        "request_id",
        "crm_deal_id",
        "start_date",
        F.coalesce(F.col("orgs"), F.lit(0)).cast("bigint").alias("orgs_in_deal"),
        term["service_days"].alias("service_days"),
        term["term_raised"].alias("term_raised"),
        term["end_date"].alias("end_date"),
    )


def eligible_renewals(renewals: DataFrame, types: Sequence[str] = RENEWAL_TYPES, products: Sequence[str] = RENEWAL_PRODUCTS) -> DataFrame:
    """Renewals of the counted types and products; text is compared exactly."""
    return renewals.where(F.col("type").isin(*types) & F.col("product").isin(*products))


def _renewal_marks(renewals: DataFrame) -> DataFrame:
    """(manager, month, organization, starts, ends) for each eligible renewal with a manager."""
    rows = eligible_renewals(renewals).where(F.col("pm_id").isNotNull())
    marks = F.array(
        F.struct(F.trunc(F.col("ts_from").cast("date"), "month").alias("month"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(F.trunc(F.col("ts_to").cast("date"), "month").alias("month"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
    )
    return rows.select("pm_id", "org_id", F.inline(marks))


def renewal_load(renewals: DataFrame) -> DataFrame:
    """Per manager and month, distinct organizations whose renewal starts, and ends, in it.

    Organizations are made distinct first, keyed by (manager, month,
    organization), so a manager holding a large share of the plan is spread
    over many tasks; the final count per (manager, month) is a partial sum.
    """
    distinct = _renewal_marks(renewals).groupBy("pm_id", "month", "org_id").agg(
        F.max("starts").alias("starts"), F.max("ends").alias("ends")
    )
    return distinct.groupBy("pm_id", "month").agg(
        F.sum("starts").cast("bigint").alias("start_month_orgs"), F.sum("ends").cast("bigint").alias("end_month_orgs")
    )


def renewal_load_approx(renewals: DataFrame, rsd: float = 0.01) -> DataFrame:
    """The monthly renewal load with HyperLogLog++ distinct counts: one aggregate, mergeable sketches."""
    marks = _renewal_marks(renewals)
    return marks.groupBy("pm_id", "month").agg(
        F.approx_count_distinct(F.when(F.col("starts") == 1, F.col("org_id")), rsd).cast("double").alias("approx_start_month_orgs"),
        F.approx_count_distinct(F.when(F.col("ends") == 1, F.col("org_id")), rsd).cast("double").alias("approx_end_month_orgs"),
    )


def manager_tenure(admin_log: DataFrame, as_of: str, novice_days: int = NOVICE_DAYS) -> DataFrame:
    """Days since each manager's first account log row, and whether the manager is still a novice."""
    rows = admin_log.where(F.col("object_type").isin(*MANAGER_LOG_TYPES))
    first = rows.groupBy(F.col("object_id").alias("manager_id")).agg(F.min("ts").alias("first_ts"))
    days = F.datediff(F.lit(as_of).cast("date"), F.to_date("first_ts"))
    return first.select("manager_id", "first_ts", days.alias("days_since_first"), (days < novice_days).alias("is_novice"))


def manager_lists(requests: DataFrame) -> DataFrame:
    """One row per element of each request's manager list; an empty or missing list gives one NULL row."""
    return requests.select("request_id", "crm_deal_id", F.explode_outer("managers").alias("manager_id"))
