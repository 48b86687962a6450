"""Capacity-aware assignment of won deals to account managers.

Each request names candidate managers.  A manager passes a rule when a
load limit still holds after adding the deal's organizations; rules are
applied in order and a rule that would leave nobody is skipped and recorded.
Because no rule depends on the other candidates, the survivors are exactly
the candidates with the lexicographically greatest vector of pass flags,
and the skipped rules are the false entries of that vector.

Today's load changes with every pick, so requests of one day are folded in
call order.  Spark computes all static loads, splits each day into pools of
requests that share no manager with other pools, and one task folds each
(day, pool) over compact per-request candidate arrays.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components


@dataclass(frozen=True)
class Rules:
    """Load limits (inclusive) and the tenure below which a manager counts as a novice."""

    start_month: int = 20
    end_month: int = 15
    total: int = 140
    today: int = 3
    novice_days: int = 183

    @property
    def labels(self) -> list[str]:
        """Labels recorded when a rule is skipped, in rule order."""
        return [
            f"start_month_orgs_less_than_{self.start_month}",
            f"end_month_orgs_less_than_{self.end_month}",
            f"total_orgs_less_than_{self.total}",
            f"today_orgs_less_than_{self.today}",
            "novice",
        ]

    def flags(self, start_m: int, end_m: int, total: int, today: int, novice: bool, k: int) -> tuple[bool, ...]:
        return (
            start_m + today + k <= self.start_month,
            end_m + today + k <= self.end_month,
            total + today + k <= self.total,
            today + k <= self.today,
            bool(novice),
        )


CANDIDATE = "struct<manager_id:bigint,start_m:bigint,end_m:bigint,total:bigint,novice:boolean,pick_key:string>"
FOLD_SCHEMA = (
    "request_id bigint, crm_deal_id string, day date, ts_us bigint, manager_id bigint, orgs_in_deal bigint, "
    "unapplied_filters array<string>, superseded boolean"
)


def candidate_rows(
    requests: DataFrame,
    holdings: DataFrame,
    renewal_load: DataFrame,
    first_log: DataFrame,
    rules: Rules,
    seed: str,
) -> DataFrame:
    """One row per (request, distinct candidate with a row of holdings) with its static loads.

    ``requests`` carries request_id, crm_deal_id, managers, day, start_date
    and end_date; ``renewal_load`` is keyed by (pm_id, month) and
    ``first_log`` by manager_id.  Every side is keyed by manager, so a manager
    named in many requests is a skewed join key that adaptive execution
    splits (or broadcasts, when its side is small at run time).
    """
    edges = requests.select(
        "request_id", "crm_deal_id", "day", "start_date", "end_date",
        F.explode(F.array_distinct("managers")).alias("manager_id"),
    ).where(F.col("manager_id").isNotNull())
    held = holdings.select(F.col("account_id").alias("manager_id"), F.coalesce(F.col("orgs"), F.lit(0)).alias("total"))
    starts = renewal_load.select(F.col("pm_id").alias("manager_id"), F.col("month").alias("_sm"), F.col("start_month_orgs").alias("start_m"))
    ends = renewal_load.select(F.col("pm_id").alias("manager_id"), F.col("month").alias("_em"), F.col("end_month_orgs").alias("end_m"))
    rows = (
        edges.join(held, "manager_id", "inner")
        .withColumn("_sm", F.trunc("start_date", "month"))
        .withColumn("_em", F.trunc("end_date", "month"))
        .join(starts, ["manager_id", "_sm"], "left")
        .join(ends, ["manager_id", "_em"], "left")
        .join(first_log, "manager_id", "left")
    )
    novice = F.coalesce(F.datediff(F.col("day"), F.to_date("first_ts")) < rules.novice_days, F.lit(False))
    return rows.select(
        "request_id",
        "day",
        "manager_id",
        F.coalesce(F.col("start_m"), F.lit(0)).cast("bigint").alias("start_m"),
        F.coalesce(F.col("end_m"), F.lit(0)).cast("bigint").alias("end_m"),
        F.col("total").cast("bigint").alias("total"),
        novice.alias("novice"),
        F.md5(F.concat_ws(":", F.lit(seed), F.col("crm_deal_id"), F.col("manager_id").cast("string"))).alias("pick_key"),
    )


def manager_pools(edges: DataFrame, deals: DataFrame) -> DataFrame:
    """Per (day, request), a pool id: requests of a day linked by shared managers, or by their deal, get the same id.

    ``edges`` holds (day, request_id, manager_id) and ``deals`` (day, request_id, crm_deal_id).  The id is the smallest
    manager that the request's managers are linked with on that day, through any chain of requests.
    """
    first = edges.groupBy("day", "request_id").agg(F.min("manager_id").alias("first"))
    node, low = F.struct("day", "manager_id"), F.struct("day", F.col("first").alias("manager_id"))
    shared = edges.join(first, ["day", "request_id"]).select(node.alias("a"), low.alias("b"))
    # A later call for a deal takes back what an earlier one gave, even to a manager whom it does not name.
    of_deal = first.join(deals, ["day", "request_id"]).groupBy("day", "crm_deal_id").agg(F.collect_set("first").alias("firsts"), F.min("first").alias("first"))
    repeats = of_deal.where(F.size("firsts") > 1).select("day", F.explode("firsts").alias("manager_id"), "first").select(node.alias("a"), low.alias("b"))
    linked = connected_components(shared.unionByName(repeats), "a", "b")
    pools = first.withColumn("node", low).join(linked, "node", "left")
    return pools.select("day", "request_id", F.coalesce("component.manager_id", "first").alias("pool")).checkpoint()


def fold_requests(rules: Rules):
    """The ordered fold of one (day, pool): returns a pandas function for ``applyInPandas``."""
    labels = rules.labels

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["ts_us", "request_id"], kind="mergesort")
        today: dict[int, int] = defaultdict(int)
        held: dict[str, tuple[int, int, int]] = {}
        out: list[dict] = []
        for r in pdf.itertuples(index=False):
            k = int(r.orgs_in_deal)
            previous = held.pop(r.crm_deal_id, None)
            if previous is not None:
                manager, orgs, index = previous
                today[manager] -= orgs
                out[index]["superseded"] = True
            best, chosen = None, []
            for c in r.candidates:
                flags = rules.flags(int(c["start_m"]), int(c["end_m"]), int(c["total"]), today[int(c["manager_id"])], c["novice"], k)
                if best is None or flags > best:
                    best, chosen = flags, [c]
                elif flags == best:
                    chosen.append(c)
            pick = min(chosen, key=lambda c: c["pick_key"])
            manager = int(pick["manager_id"])
            today[manager] += k
            held[r.crm_deal_id] = (manager, k, len(out))
            out.append({
                "request_id": r.request_id,
                "crm_deal_id": r.crm_deal_id,
                "day": r.day,
                "ts_us": r.ts_us,
                "manager_id": manager,
                "orgs_in_deal": k,
                "unapplied_filters": [label for label, ok in zip(labels, best) if not ok],
                "superseded": False,
            })
        return pd.DataFrame(out, columns=[f.split(" ")[0] for f in FOLD_SCHEMA.split(", ")])

    return fold


def fold_assignments(prepared: DataFrame, rules: Rules) -> DataFrame:
    """Fold every (day, pool) of ``prepared`` (one row per request with its candidate array) in call order."""
    return prepared.groupBy("day", "pool").applyInPandas(fold_requests(rules), FOLD_SCHEMA)

