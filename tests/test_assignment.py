"""Deal assignment on tables built here, checked against a plain sequential cascade of the rules."""

import datetime as dt
import hashlib
import json
import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerline.operators.assignment import Rules, manager_pools
from ledgerline.plans import deals as jobs
from ledgerline.plans.deals import OUTCOME_COLUMNS
from ledgerline.streaming.assignment import _process_batch, assignment_outcomes, continue_assignments, run_assignment_stream

SEED = "test-seed"
TEAM_A = [1, 2, 3]
TEAM_B = [4, 5, 6]


def _write(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")


def _tables(spark):
    root = tempfile.mkdtemp(prefix="run-")
    # Made-up deals, payloads and managers for the test.
    orgs = {"d1": 1, "d2": 2, "d3": 1, "d4": 3, "d5": 1, "d6": 2}
    deals, tx = [], []
    for i, (deal, k) in enumerate(orgs.items()):
        deals.append((deal, "won", "owner", [100 + i], dt.datetime(2026, 11, 1), dt.datetime(2026, 12, 1)))
        tx.append((100 + i, json.dumps({"count": k, "day_sum": 10.0, "features": {"premium": 90}}), dt.datetime(2026, 11, 1)))
    deals.append(("lost", "lost", "owner", [200], dt.datetime(2026, 11, 1), dt.datetime(2026, 12, 1)))
    _write(spark, root, "crm_deals", deals, "_id string, status string, owner string, transaction_ids array<bigint>, created_at timestamp_ntz, updated_at timestamp_ntz")
    _write(spark, root, "billing_transactions", tx, "id bigint, data string, created_at timestamp_ntz")
    holdings = [(1, 130), (2, 10), (3, 0), (4, 137), (5, None), (6, 1)]
    _write(spark, root, "manager_portfolio", holdings, "account_id bigint, orgs bigint")
    # Manager 2 already starts 18 renewals in December; manager 4 ends 14 in the deals' end month (March).
    plan = [(2, 1000 + i, dt.datetime(2026, 12, 2), dt.datetime(2027, 6, 1), "продление1", "premium_norm") for i in range(18)]
    plan += [(4, 2000 + i, dt.datetime(2026, 10, 2), dt.datetime(2027, 3, 1), "продление2", "reputation") for i in range(14)]
    _write(spark, root, "renewal_plan", plan, "pm_id bigint, org_id bigint, ts_from timestamp_ntz, ts_to timestamp_ntz, type string, product string")
    log = [(1, 3, "user", dt.datetime(2026, 11, 1), "login"), (2, 1, "user_data", dt.datetime(2020, 1, 1), "edit"),
           (3, 6, "user", dt.datetime(2026, 6, 1, 8), "login")]
    _write(spark, root, "admin_log", log, "log_id bigint, object_id bigint, object_type string, ts timestamp_ntz, action string")
    day1, day2, day3 = dt.datetime(2026, 12, 1), dt.datetime(2026, 12, 2), dt.datetime(2026, 12, 3)
    requests = [
        (1, "d1", TEAM_A, None, day1.replace(hour=9)),
        (2, "d2", TEAM_A + [99], "2026-12-01", day1.replace(hour=10)),
        (3, "d1", TEAM_A + [2], "", day1.replace(hour=11)),
        (4, "d3", TEAM_B, None, day1),
        (5, "d4", TEAM_B, None, day1.replace(hour=12)),
        (6, "d5", TEAM_B, None, day1.replace(hour=13)),
        (7, "d6", TEAM_A, None, day2),
        (8, "d2", TEAM_A, None, day2.replace(hour=1)),
        (9, "lost", TEAM_A, None, day2.replace(hour=2)),
        (10, "d5", [99], None, day2.replace(hour=3)),
        (11, "d4", TEAM_B, None, day2.replace(hour=4)),
        (11, "d4", TEAM_B, None, day2.replace(hour=4)),
        # Single candidates that cannot pass the start-month, end-month and same-day limits.
        (12, "d4", [2], None, day3.replace(hour=9)),
        (13, "d6", [4], None, day3.replace(hour=10)),
        (14, "d3", [2], None, day3.replace(hour=11)),
    ]
    _write(spark, root, "deal_requests", requests, "request_id bigint, crm_deal_id string, managers array<bigint>, start_date string, ts timestamp_ntz")
    return root, orgs, dict(holdings), log, requests


def _brute_force(orgs, holdings, log, requests, rules):
    """The cascade as the service runs it: one request at a time, rules filtered in order."""
    first_log = {}
    for _, manager, kind, ts, _ in log:
        if kind in ("user", "user_data"):
            first_log[manager] = min(first_log.get(manager, ts), ts)
    start_m = defaultdict(int, {2: 18})
    end_m = defaultdict(int, {4: 14})
    out = {}
    seen = set()
    state = {}
    for rid, deal, managers, _, ts in sorted(requests, key=lambda r: (r[4], r[0])):
        if rid in seen:
            continue
        seen.add(rid)
        if deal not in orgs:
            continue
        day = ts.date()
        today, held = state.setdefault(day, (defaultdict(int), {}))
        k = orgs[deal]
        field = [m for m in dict.fromkeys(managers) if m in holdings]
        if not field:
            continue
        if deal in held:
            m, o = held.pop(deal)
            today[m] -= o
        skipped = []
        checks = [
            (rules.labels[0], lambda m: start_m[m] + today[m] + k <= rules.start_month),
            (rules.labels[1], lambda m: end_m[m] + today[m] + k <= rules.end_month),
            (rules.labels[2], lambda m: (holdings[m] or 0) + today[m] + k <= rules.total),
            (rules.labels[3], lambda m: today[m] + k <= rules.today),
            (rules.labels[4], lambda m: m in first_log and (day - first_log[m].date()).days < rules.novice_days),
        ]
        for label, ok in checks:
            kept = [m for m in field if ok(m)]
            if kept:
                field = kept
            else:
                skipped.append(label)
        pick = min(field, key=lambda m: hashlib.md5(f"{SEED}:{deal}:{m}".encode()).hexdigest())
        today[pick] += k
        held[deal] = (pick, k)
        out[rid] = (pick, skipped)
    return out


def test_assignment_matches_sequential_cascade(spark):
    root, orgs, holdings, log, requests = _tables(spark)
    rules = Rules()
    got = {r["request_id"]: r for r in jobs.assign_deals(spark, root, seed=SEED).collect()}
    assert len(got) == 14
    expected = _brute_force(orgs, holdings, log, requests, rules)
    assigned = {rid: (r["manager_id"], list(r["unapplied_filters"])) for rid, r in got.items() if r["manager_id"] is not None}
    assert assigned == expected
    assert got[9]["reject_reason"] == "deal_not_won"
    assert got[10]["reject_reason"] == "no_candidates"
    # The repeat of d1 on day 1 replaces the first pick; the d2 call of day 2 is a new day.
    assert got[1]["superseded"] and not got[3]["superseded"] and not got[8]["superseded"]
    # Every rule is skipped somewhere in this small day.
    skipped = {label for r in got.values() if r["unapplied_filters"] for label in r["unapplied_filters"]}
    assert {"start_month_orgs_less_than_20", "end_month_orgs_less_than_15", "today_orgs_less_than_3", "novice"} <= skipped


def test_stream_matches_batch_when_requests_arrive_in_order(spark):
    root, *_ = _tables(spark)
    batch = {r["request_id"]: r for r in jobs.assign_deals(spark, root, seed=SEED).collect()}
    work = tempfile.mkdtemp(prefix="run-")
    requests = spark.read.parquet(f"{root}/deal_requests.parquet")
    cuts = [dt.datetime(2026, 12, 1, 10, 30), dt.datetime(2026, 12, 2, 2, 30), dt.datetime(2027, 1, 1)]
    lower = dt.datetime(2000, 1, 1)
    source, log, checkpoint = f"{work}/requests", f"{work}/log", f"{work}/checkpoint"
    for i, upper in enumerate(cuts):
        part = requests.where((F.col("ts") >= F.lit(lower)) & (F.col("ts") < F.lit(upper)))
        part.coalesce(1).write.mode("append").parquet(source)
        lower = upper
        if i != 1:
            # The stream stops after the first file and restarts for the rest.
            run_assignment_stream(spark, source, root, log, checkpoint, SEED, max_files_per_trigger=1)
    streamed = {r["request_id"]: r for r in assignment_outcomes(spark, log).collect()}
    assert streamed.keys() == batch.keys()
    for rid, r in batch.items():
        s = streamed[rid]
        assert (s["manager_id"], s["reject_reason"], s["superseded"]) == (r["manager_id"], r["reject_reason"], r["superseded"]), rid
        assert list(s["unapplied_filters"] or []) == list(r["unapplied_filters"] or []), rid


def test_two_halves_of_a_day_equal_the_whole_and_a_batch_can_be_repeated(spark):
    root, *_ = _tables(spark)
    columns = ["request_id", "manager_id", "reject_reason", "superseded", "unapplied_filters"]
    whole = jobs.assign_deals(spark, root, seed=SEED).select(columns).collect()
    log = tempfile.mkdtemp(prefix="run-") + "/log"
    requests = spark.read.parquet(f"{root}/deal_requests.parquet")
    noon = F.col("ts") < F.lit(dt.datetime(2026, 12, 1, 10, 30))
    continue_assignments(spark, requests.where(noon), root, log, SEED)
    halves = continue_assignments(spark, requests.where(~noon), root, log, SEED).select(columns)
    assert sorted(halves.collect(), key=lambda r: r[0]) == sorted(whole, key=lambda r: r[0])
    # The second batch replaces a deal of the first; repeating it starts from the same state.
    assert any(r["superseded"] for r in whole)
    _process_batch(spark, root, log, SEED, Rules())(requests.where(~noon), 1)
    assert sorted(assignment_outcomes(spark, log).select(columns).collect(), key=lambda r: r[0]) == sorted(whole, key=lambda r: r[0])


def test_any_order_and_split_of_calls_equals_the_batch(spark):
    root, *_ = _tables(spark)
    rows = lambda frame: sorted(map(str, frame.select(OUTCOME_COLUMNS).collect()))
    whole = rows(jobs.assign_deals(spark, root, seed=SEED))
    requests = spark.read.parquet(f"{root}/deal_requests.parquet")
    for seed, batches in ((1, 3), (2, 5)):
        log = tempfile.mkdtemp(prefix="run-") + "/log"
        shuffled = requests.withColumn("batch", F.pmod(F.xxhash64("request_id", F.lit(seed)), F.lit(batches)))
        for batch in range(batches):
            continue_assignments(spark, shuffled.where(F.col("batch") == batch).drop("batch"), root, log, SEED)
        assert rows(assignment_outcomes(spark, log)) == whole


def test_a_batch_reads_and_writes_only_its_days(spark):
    root, *_ = _tables(spark)
    log = tempfile.mkdtemp(prefix="run-") + "/log"
    requests = spark.read.parquet(f"{root}/deal_requests.parquet")
    late = F.col("request_id") == 6
    continue_assignments(spark, requests.where(~late), root, log, SEED)
    files = set(assignment_outcomes(spark, log).inputFiles())
    continue_assignments(spark, requests.where(late), root, log, SEED)
    kept = files & set(assignment_outcomes(spark, log).inputFiles())
    assert {f.split("day=")[1][:10] for f in kept} == {"2026-12-02", "2026-12-03"}


def test_calls_for_one_deal_share_a_pool(spark):
    day = dt.date(2026, 12, 1)
    edges = spark.createDataFrame([(day, 1, 5), (day, 2, 7), (day, 2, 8), (day, 3, 8), (day, 4, 9)], "day date, request_id bigint, manager_id bigint")
    deals = spark.createDataFrame([(day, 1, "a"), (day, 2, "a"), (day, 3, "b"), (day, 4, "c")], "day date, request_id bigint, crm_deal_id string")
    assert {r["request_id"]: r["pool"] for r in manager_pools(edges, deals).collect()} == {1: 5, 2: 5, 3: 5, 4: 9}
