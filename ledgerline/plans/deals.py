"""Deal assignment jobs: per-request inputs of the manager choice, for every request at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import assignment as A
from ledgerline.operators import deals as D
from ledgerline.operators import workload as W
from ledgerline.session import checkpoint_root, prepare, run_dir
from ledgerline.sources import read_table

DEFAULT_AS_OF = "2026-12-31"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, name)


def deal_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per requested deal: its status and the first failed check."""
    return D.validate_deals(_t(spark, root, "deal_requests"), _t(spark, root, "crm_deals"))


def deal_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Each deal's billing transactions, each id once."""
    return D.deal_transactions(_t(spark, root, "crm_deals"), _t(spark, root, "billing_transactions"))


def parse_billing(spark: SparkSession, root: str) -> DataFrame:
    """Each billing payload parsed into organizations, revenues and service days."""
    return D.parsed_billing(_t(spark, root, "billing_transactions"))


def deal_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per deal, sums over its distinct transactions and the number of bad ones."""
    return D.deal_totals(deal_transactions(spark, root))


def start_date_or_default(spark: SparkSession, root: str) -> DataFrame:
    """Per request, the service start date and whether its text was not a date."""
    return D.start_dates(_t(spark, root, "deal_requests")).select("request_id", "start_date", "bad_start_date")


def deal_terms(spark: SparkSession, root: str) -> DataFrame:
    """Per valid request: organizations in the deal, service term and end date."""
    requests = _t(spark, root, "deal_requests")
    validation = D.validate_deals(requests, _t(spark, root, "crm_deals"))
    return D.deal_terms(D.start_dates(requests), validation, deal_totals(spark, root))


def eligible_renewals(spark: SparkSession, root: str) -> DataFrame:
    """Planned renewals that count toward a manager's monthly load."""
    return D.eligible_renewals(_t(spark, root, "renewal_plan"))


def renewal_load(spark: SparkSession, root: str) -> DataFrame:
    """Per manager and month, distinct organizations starting and ending a renewal."""
    return D.renewal_load(_t(spark, root, "renewal_plan"))


def renewal_load_approx(spark: SparkSession, root: str) -> DataFrame:
    """The monthly renewal load with approximate distinct counts."""
    return D.renewal_load_approx(_t(spark, root, "renewal_plan"))


def manager_tenure(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Days since each manager's first account log row, and the novice flag."""
    return D.manager_tenure(_t(spark, root, "admin_log"), as_of)


def manager_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Per manager and day, the organizations assigned against each load limit, and how often each rule was skipped."""
    return W.daily_load(_t(spark, root, "assignment_log"), _t(spark, root, "manager_orgs_history"), renewal_load(spark, root))


def manager_shortlist(spark: SparkSession, root: str) -> DataFrame:
    """Per valid request, the managers that the load rules leave, given the assignments logged before it that day."""
    calls = D.start_dates(_t(spark, root, "deal_requests")).select("request_id", "managers", "ts")
    requests = deal_terms(spark, root).join(calls, "request_id")
    history, log = _t(spark, root, "manager_orgs_history"), _t(spark, root, "assignment_log")
    return W.shortlist(requests, log, history, renewal_load(spark, root), _first_log(_t(spark, root, "admin_log")))


def assignment_audit(spark: SparkSession, root: str) -> DataFrame:
    """Logged assignments that broke a load rule without naming it as skipped, with the manager's loads after each."""
    log, history = _t(spark, root, "assignment_log"), _t(spark, root, "manager_orgs_history")
    return W.unlisted_breaches(log, history, renewal_load(spark, root), _first_log(_t(spark, root, "admin_log")))


def explode_list(spark: SparkSession, root: str) -> DataFrame:
    """One row per manager of each request; an empty list gives one row without a manager."""
    return D.manager_lists(_t(spark, root, "deal_requests"))


DOCUMENT_SCHEMA = "_id string, status string, owner string, transaction_ids array<bigint>, updated_at timestamp_ntz"


def read_deal_documents(
    spark: SparkSession,
    path: str,
    updated_from: str = "2026-12-01",
    updated_to: str = "2027-01-01",
    ids: Sequence[str] | None = None,
) -> DataFrame:
    """Deal documents from an export, with a fixed schema and projection.

    Selected by a half-open range on ``updated_at`` and optionally by id; both
    filters reach the Parquet scan.  Fields are returned unchanged.
    """
    docs = spark.read.schema(DOCUMENT_SCHEMA).parquet(path)
    keep = (F.col("updated_at") >= F.lit(updated_from).cast("timestamp_ntz")) & (
        F.col("updated_at") < F.lit(updated_to).cast("timestamp_ntz")
    )
    if ids is not None:
        keep = keep & F.col("_id").isin(list(ids))
    return docs.where(keep).select("_id", "status", "owner", "transaction_ids")


def deal_documents_load(spark: SparkSession, root: str) -> DataFrame:
    """The deals updated in December 2026, read from the deal export."""
    prepare(spark)
    return read_deal_documents(spark, f"{root.rstrip('/')}/crm_deals.parquet")


ASSIGNMENT_SEED = "ledgerline"


def _first_log(admin_log: DataFrame) -> DataFrame:
    rows = admin_log.where(F.col("object_type").isin(*D.MANAGER_LOG_TYPES))
    return rows.groupBy(F.col("object_id").alias("manager_id")).agg(F.min("ts").alias("first_ts"))


def prepare_requests(spark: SparkSession, requests: DataFrame, root: str, rules: A.Rules, seed: str):
    """Requests with their validation outcome, deal size and term; and their candidates with static loads."""
    deals_df = _t(spark, root, "crm_deals")
    starts = D.start_dates(requests)
    validation = D.validate_deals(requests, deals_df).select("crm_deal_id", "reject_reason")
    totals = D.deal_totals(D.deal_transactions(deals_df, _t(spark, root, "billing_transactions")))
    base = starts.join(validation, "crm_deal_id", "left").join(totals, "crm_deal_id", "left")
    zero_money = F.lit(0).cast(D.MONEY)
    days = D.main_service_days(
        F.coalesce(F.col("day_sum"), zero_money),
        F.coalesce(F.col("reputation_sum"), zero_money),
        F.coalesce(F.col("premium_days"), F.lit(0)),
        F.coalesce(F.col("reputation_days"), F.lit(0)),
    )
    term = D.service_end(F.col("start_date"), days)
    reason = F.coalesce(
        F.col("reject_reason"),
        F.when(F.col("start_date").isNull(), F.lit("bad_start_date")),
        F.when(F.coalesce(F.col("bad_transactions"), F.lit(0)) > 0, F.lit("bad_transactions")),
    )
    outcome = base.select(
        "request_id",
        "crm_deal_id",
        "managers",
        "ts",
        F.to_date("ts").alias("day"),
        F.unix_micros(F.col("ts").cast("timestamp")).alias("ts_us"),
        "start_date",
        F.coalesce(F.col("orgs"), F.lit(0)).cast("bigint").alias("orgs_in_deal"),
        term["end_date"].alias("end_date"),
        reason.alias("reject_reason"),
    )
    candidates = A.candidate_rows(
        outcome.where(F.col("reject_reason").isNull()),
        _t(spark, root, "manager_portfolio"),
        D.renewal_load(_t(spark, root, "renewal_plan")),
        _first_log(_t(spark, root, "admin_log")),
        rules,
        seed,
    )
    return outcome, candidates


STANDING_COLUMNS = ["request_id", "crm_deal_id", "ts", "manager_id", "orgs_in_deal", "unapplied_filters", "day"]
OUTCOME_COLUMNS = [
    "request_id", "crm_deal_id", "ts", "day", "manager_id", "orgs_in_deal", "end_date", "unapplied_filters", "reject_reason", "superseded"
]


def fold_day_requests(outcome: DataFrame, candidates: DataFrame, rules: A.Rules) -> DataFrame:
    """Fold the valid requests of each day in call order; one row per request of ``outcome``: manager or reject reason."""
    valid = outcome.where(F.col("reject_reason").isNull())
    # Candidates feed the pool rounds and the fold; checkpoint them so each round reads them instead of
    # recomputing validation, billing totals and loads.
    checkpoint_root(outcome.sparkSession)
    candidates = candidates.checkpoint()
    packed = candidates.groupBy("request_id").agg(
        F.collect_list(F.struct("manager_id", "start_m", "end_m", "total", "novice", "pick_key")).alias("candidates")
    )
    rows = valid.join(packed, "request_id").select("request_id", "crm_deal_id", "day", "ts_us", "orgs_in_deal", "candidates")
    pools = A.manager_pools(candidates.select("request_id", "manager_id", "day"), rows.select("request_id", "crm_deal_id", "day"))
    chosen = A.fold_assignments(rows.join(pools, ["day", "request_id"]), rules)
    out = outcome.join(chosen.select("request_id", "manager_id", "unapplied_filters", "superseded"), "request_id", "left")
    reason = F.coalesce(F.col("reject_reason"), F.when(F.col("manager_id").isNull(), F.lit("no_candidates")))
    return out.withColumns({
        "reject_reason": reason,
        "orgs_in_deal": F.when(reason.isNull(), F.col("orgs_in_deal")),
        "end_date": F.when(reason.isNull(), F.col("end_date")),
        "superseded": F.coalesce(F.col("superseded"), F.lit(False)),
    }).select(*OUTCOME_COLUMNS)


def assign_deals(spark: SparkSession, root: str, seed: str = ASSIGNMENT_SEED, rules: A.Rules | None = None) -> DataFrame:
    """Per request, in call order within its day: the chosen manager, the deal's size and term, and skipped rules.

    A request that fails validation, has an invalid billing payload or
    start date, or has no candidate with a row of holdings gets a
    ``reject_reason`` and leaves the day's loads unchanged.  A later request
    for the same deal on the same day replaces the earlier assignment, which
    is then marked ``superseded``.  The pick among equal candidates is a
    seeded hash, so reruns agree.  The day's log (the assignments left
    standing) is written to a new folder below the checkpoint root.
    """
    prepare(spark)
    rules = rules or A.Rules()
    outcome, candidates = prepare_requests(spark, _t(spark, root, "deal_requests"), root, rules, seed)
    result = fold_day_requests(outcome, candidates, rules)
    log = f"{run_dir(spark, 'assignment')}/log"
    write_assignment_log(result, log)
    return spark.read.parquet(f"{log}.requests")


def write_assignment_log(result: DataFrame, path: str) -> None:
    """Record the run: every request's outcome, and the assignments left standing per day.

    The standing log is partitioned by day and written with dynamic
    partition overwrite, so reprocessing a day replaces that day's entries
    and earlier days stay as they are.
    """
    result.write.mode("errorifexists").parquet(f"{path}.requests")
    replace_days(standing_assignments(result.sparkSession.read.parquet(f"{path}.requests")), path, "day")


def standing_assignments(outcomes: DataFrame) -> DataFrame:
    """The assignments that no later request of the day replaced."""
    return outcomes.where(F.col("manager_id").isNotNull() & ~F.col("superseded")).select(*STANDING_COLUMNS)


def replace_days(rows: DataFrame, path: str, *partitions: str) -> None:
    """Write rows to a partitioned table, replacing the partitions that they belong to and no others."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)
