"""Cases that only large inputs have: many codes and matches, and mixes of very many words."""

import contextlib
import io
import re

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import mixing, near_copies, near_vectors, personal_data


def test_near_vectors_outside_the_sample(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "SAMPLE", 1000)
    monkeypatch.setattr(near_vectors, "CELL_VECTORS", 0.1)  # 240 codes for each half
    rng = np.random.default_rng(8)
    base = rng.normal(size=(3000, 32))
    base /= np.linalg.norm(base, axis=1)[:, None]
    noise = rng.normal(size=base.shape)
    noise -= (noise * base).sum(1)[:, None] * base
    near = 0.951 * base + (1 - 0.951**2) ** 0.5 * noise / np.linalg.norm(noise, axis=1)[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, near]))] + [(7000, [1.0, 2.0, 3.0]), (7001, [2.0, 4.0, 6.0]), (7002, [3.0, 1.0, 0.0])]
    found = {r["vec_id"]: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert np.mean([found[i + 3000]["component_id"] == i for i in range(3000)]) >= 0.98
    assert [found[i]["component_id"] for i in (7000, 7001, 7002)] == [7000, 7000, 7002]


def test_blocks_of_very_large_mixes():
    targets = [6e13, 3e13, 1e13]
    block_size, quotas, shards = mixing.plan_blocks(targets, 1 << 12, 1 << 20)
    assert quotas.sum() <= 10**9 and (abs(quotas * float(block_size) - targets) <= block_size).all()
    assert mixing.plan_blocks([5000.0], 1 << 12, 1 << 20) == (1 << 12, 2, 1)
    found = mixing.split_blocks(np.array([0, 1, 2]), np.array([5, 5, 5]), quotas, shards, 1)
    assert (found >= 0).all() and (found < shards).all()


def test_mix_draws_once_in_one_kind_of_python_worker(spark):
    rows = spark.range(40).selectExpr("id as doc_id", "if(id % 4 = 0, null, string(id % 4)) as source", "id as n")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        mixing.write_order(mixing.mix(rows, "n")).explain()
    assert out.getvalue().count("ArrowEvalPython") == 1
    assert "ExistingRDD" not in out.getvalue()


def test_many_places_in_one_text(spark):
    # Addresses made up for the test.
    text = "é " + " and ".join(f"{i % 250}.1.2.{i % 99}, user{i}@example.org" for i in range(1000))
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text), (2, "none")], "doc_id long, text string")).orderBy("doc_id")
    spans = [(s["kind"], s["start"], s["end"]) for s in found.first()["spans"]]
    expected = [("email", *m.span()) for m in re.finditer(r"user[0-9]+@example\.org", text)] + [("ip", *m.span()) for m in re.finditer(r"[0-9]+\.1\.2\.[0-9]+", text)]
    assert spans == expected
    masked = found.select(personal_data.mask(F.lit(text), F.col("spans"))).first()[0]
    assert masked == "é " + " and ".join(["[IP], [EMAIL]"] * 1000)


def test_groups_of_common_and_rare_shingles(spark, monkeypatch):
    """The pairs found do not depend on which shingles are compared pair by pair."""
    rng = np.random.default_rng(9)
    words = [f"w{i}" for i in range(3000)]
    texts = []
    for family in range(12):
        base = rng.choice(words, 120).tolist()
        for _ in range(10):
            text = list(base)
            for place in rng.integers(0, 120, rng.integers(0, 5)):
                text[place] = "x" + str(rng.integers(10**6))
            texts.append(" ".join(text[: rng.integers(100, 121)]))
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(sets)))
    for _ in range(6):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = min(group[i], group[j])
    assert len(set(group)) > 12
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for paired in (0, 5, 64):
        monkeypatch.setattr(near_copies, "PAIRED", paired)
        found = {r["doc_id"]: r["component_id"] for r in near_copies.near_copies(documents).collect()}
        assert [found[i] for i in range(len(texts))] == group
