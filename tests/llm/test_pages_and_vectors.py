"""Web archives as a round trip, and linked vectors against brute force."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import near_vectors, web_archive


def test_archive_round_trip(spark, tmp_path):
    page = "<p>made up for the test</p>" * 10
    rows = [(3, "http://b.example.com/x?q=1 2%41", page), (1, None, page), (-7, "http://b.example.com/x", None), (5, "no host", "é"), (6, "http://b.example.com/x", page + "!"), (9, "no host", "é")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = f"file://{tmp_path}/archive"
    web_archive.write_archive(pages, folder)
    keys = pages.select(web_archive.capture_key(F.col("url")).alias("key"))
    found = {r["page_id"]: r for r in web_archive.read_records(web_archive.find_captures(spark, folder, keys), folder).collect()}
    for i, url, html in rows:
        body = (html or "").encode()
        assert (found[i]["url"], found[i]["payload_bytes"], found[i]["payload_digest"]) == (url, len(body), hashlib.sha256(body).hexdigest())
        assert found[i]["refers_to"] == (1 if i == 3 else None)
        assert bytes(found[i]["payload"]) == (b"" if i == 3 else body)
    one = web_archive.find_captures(spark, folder, spark.createDataFrame([("com,example,b)/x",), ("absent",)], "key string"))
    assert sorted(r["page_id"] for r in one.collect()) == [-7, 6]


def test_linked_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(300, 16))
    vectors = np.concatenate([base, base[:40] + 0.1 * rng.normal(size=(40, 16)), np.repeat(base[:1], 30, 0)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [])]
    found = {r["vec_id"]: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95) & ~np.eye(len(unit), dtype=bool)
    got = np.array([found[i]["n_links"] for i in range(len(unit))])
    assert (got <= links.sum(1)).all() and got.sum() >= 0.9 * links.sum()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(900, 905))
    assert {found[i]["component_id"] for i in range(340, 370)} == {0}
