"""Explicit schemas of the business tables and a reader that applies them.

Reading with a declared schema skips inference, fails fast on a type change,
and lets the Parquet scan prune to the columns a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "work_calendar": "cal_date date, year int, month int, work_day_num int, work_day_flag int",
    "revenue_daily": (
        "day string, segment_id bigint, year int, month int, new_work_day_num int, "
        "days_before_month_end int, days_in_data int, total decimal(18,2), cum_total decimal(18,2), "
        "reputation decimal(18,2), cum_reputation decimal(18,2)"
    ),
    "month_budget": (
        "segment_id bigint, year int, month int, total_budget decimal(18,2), reputation_budget decimal(18,2)"
    ),
    "crm_deals": (
        "_id string, status string, owner string, transaction_ids array<bigint>, "
        "created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "billing_transactions": "id bigint, data string, created_at timestamp_ntz",
    "deal_requests": (
        "request_id bigint, crm_deal_id string, managers array<bigint>, start_date string, ts timestamp_ntz"
    ),
    "manager_portfolio": "account_id bigint, orgs bigint",
    "renewal_plan": (
        "pm_id bigint, org_id bigint, ts_from timestamp_ntz, ts_to timestamp_ntz, type string, product string"
    ),
    "admin_log": "log_id bigint, object_id bigint, object_type string, ts timestamp_ntz, action string",
    "stat_events": (
        "event_id bigint, event_time timestamp_ntz, event_date date, object_type string, object_id bigint, "
        "ev_source_id bigint, event_type string, user_id bigint, exp_id bigint, exp_arm string, "
        "value double, referrer string, ingested_at timestamp_ntz"
    ),
    "view_rows": (
        "view_name string, event_time timestamp_ntz, event_date date, prof_id bigint, "
        "event_type string, value double"
    ),
    "view_registry": (
        "name string, materialized boolean, own_partitioning boolean, predicate string, "
        "columns array<struct<name:string,expr:string>>, alert_only boolean"
    ),
    "manager_orgs_history": "account_id bigint, valid_from date, orgs bigint",
    "assignment_log": (
        "entry_id bigint, crm_deal_id string, ts timestamp_ntz, manager_id bigint, orgs_in_deal bigint, "
        "start_date date, end_date date, unapplied_filters array<string>"
    ),
    "view_mismatch_log": (
        "run_id bigint, run_ts timestamp_ntz, view_name string, event_date date, hour timestamp_ntz, "
        "source_count bigint, view_count bigint"
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``name`` from a folder of Parquet tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
