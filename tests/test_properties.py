"""Properties: results ignore input order and partitioning; the rule ranking equals sequential filtering."""

import hashlib
import tempfile
from collections import defaultdict

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators.assignment import Rules, fold_requests
from ledgerline.plans import deals, experiments, pacing, reconcile
from ledgerline.sources import SCHEMAS
from support import assert_same_rows

TABLES = list(SCHEMAS)


@pytest.fixture(scope="module")
def shuffled(spark, sf0001):
    """The same tables with rows in a random order, split into a different number of files."""
    root = tempfile.mkdtemp(prefix="run-")
    for name in TABLES:
        df = spark.read.parquet(f"{sf0001}/{name}.parquet")
        df.orderBy(F.rand(7)).repartition(5).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize(
    "job",
    [pacing.pacing_report, pacing.trim_unsettled, pacing.best_year, reconcile.problem_days, reconcile.hourly_counts,
     experiments.group_summary, experiments.ttest_paired, deals.deal_terms, deals.renewal_load, deals.assign_deals],
    ids=lambda f: f.__name__,
)
def test_results_ignore_row_order_and_partitioning(spark, sf0001, shuffled, job):
    expected = job(spark, sf0001).toPandas()
    assert_same_rows(job(spark, shuffled), expected)


def _sequential(candidates, today, k, rules):
    """Filter the candidates rule by rule, skipping a rule that would leave nobody."""
    field, skipped = list(candidates), []
    tests = [
        lambda c: c["start_m"] + today[c["manager_id"]] + k <= rules.start_month,
        lambda c: c["end_m"] + today[c["manager_id"]] + k <= rules.end_month,
        lambda c: c["total"] + today[c["manager_id"]] + k <= rules.total,
        lambda c: today[c["manager_id"]] + k <= rules.today,
        lambda c: c["novice"],
    ]
    for label, ok in zip(rules.labels, tests):
        kept = [c for c in field if ok(c)]
        if kept:
            field = kept
        else:
            skipped.append(label)
    return min(field, key=lambda c: c["pick_key"])["manager_id"], skipped


candidate = st.fixed_dictionaries({
    "manager_id": st.integers(1, 6),
    "start_m": st.integers(0, 22),
    "end_m": st.integers(0, 17),
    "total": st.integers(0, 142),
    "novice": st.booleans(),
})
request = st.tuples(st.lists(candidate, min_size=1, max_size=6, unique_by=lambda c: c["manager_id"]),
                    st.integers(0, 4), st.sampled_from(["d1", "d2", "d3"]))


@settings(max_examples=200, deadline=None)
@given(st.lists(request, min_size=1, max_size=12))
def test_rule_ranking_equals_sequential_filtering(requests):
    rules = Rules()
    rows = []
    for i, (cands, k, deal) in enumerate(requests):
        with_keys = [dict(c, pick_key=hashlib.md5(f"s:{deal}:{c['manager_id']}".encode()).hexdigest()) for c in cands]
        rows.append({"request_id": i, "crm_deal_id": deal, "day": None, "ts_us": i, "orgs_in_deal": k,
                     "candidates": with_keys, "fixed_manager": None, "fixed_filters": []})
    got = fold_requests(rules)(pd.DataFrame(rows))
    today, held = defaultdict(int), {}
    for row, out in zip(rows, got.itertuples(index=False)):
        if row["crm_deal_id"] in held:
            m, o = held.pop(row["crm_deal_id"])
            today[m] -= o
        manager, skipped = _sequential(row["candidates"], today, row["orgs_in_deal"], rules)
        assert (out.manager_id, list(out.unapplied_filters)) == (manager, skipped)
        today[manager] += row["orgs_in_deal"]
        held[row["crm_deal_id"]] = (manager, row["orgs_in_deal"])
