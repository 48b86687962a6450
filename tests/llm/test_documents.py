"""Document operators against plain Python on small tables; all texts are made up for the tests."""

import collections
import hashlib
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from ledgerline.llm import license_scan, mixing, near_copies, packing, personal_data, quality_model, quality_rules, repeated_passages
from ledgerline.llm.jobs import word_count

WORDS = [f"{a}{b}" for a in ("ra", "Mo", "ti", "lé", "su") for b in ("n", "ka", "dor", "x,", "be.")]


def make_text(seed: int, words: int) -> str:
    picks = np.random.default_rng(seed).integers(0, len(WORDS), (words, 2))
    return " ".join(WORDS[a] + WORDS[b] for a, b in picks)


BASE = make_text(1, 200)
TEXTS = [
    BASE, BASE, BASE.upper(), BASE + " one more end", BASE.replace("ra", "RA"), make_text(2, 200), make_text(3, 5000), None, "", " \n\t ", "two words",
    "Two  WORDS", "a b c d e", "é漢😀", "x" * 5000, "the same line\n" * 40, BASE[300:900] + make_text(4, 100), "ab" * 600,
]


@pytest.fixture(scope="module")
def documents(spark):
    """Odd texts, with columns whose names operators use themselves."""
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "k", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row string, size int")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_quality_measures(documents):
    found = by_id(quality_rules.judge(quality_rules.measures(documents)))
    for i, text in enumerate(TEXTS):
        words, seen = words_of(text), collections.defaultdict(list)
        for k in range(len(words) - 7):
            seen[tuple(words[k : k + 8])].append(k)
        repeated = {k + j for starts in seen.values() if len(starts) > 1 for k in starts for j in range(8)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        expected = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(found[i][c] for c in ("n_words", "word_chars", "n_dup_lines", "n_repeat_words")) == expected
        assert found[i]["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_filter_keeps_columns_and_prose(spark):
    prose = "the house of the man and the dog is on a hill with many trees that grow in rows by old walls near water"
    rows = [(1, prose, "x"), (2, "too short", "x"), (3, " ".join(f"word{i}###" for i in range(30)), "x")]
    kept = quality_rules.filter_documents(spark.createDataFrame(rows, "doc_id long, text string, row string"))
    assert [tuple(r) for r in kept.collect()] == rows[:1]


def test_stop_words_count_only_in_listed_languages(spark):
    russian = "дом стоит на холме и рядом растут старые деревья а за ними течёт река где летом купаются дети из соседней деревни"
    nouns = "house hill tree wall water river child village summer garden window table chair bread stone bridge road field horse cloud rain"
    rows = [(1, russian, "ru"), (2, nouns, "en"), (3, nouns, "en-GB"), (4, nouns, None)]
    kept = quality_rules.filter_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [tuple(r) for r in kept.collect()] == rows[:1]


def test_near_copies(documents):
    sets = {}
    for i, text in enumerate(TEXTS):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words_of(text)]
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    group[i] = min(group[i], group[j])
    found = by_id(near_copies.near_copies(documents))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("stretches", [2, 3000])
def test_repeated_passages(documents, monkeypatch, stretches):
    monkeypatch.setattr(repeated_passages, "SHARD_STRETCHES", stretches)
    raw = {i: (t or "").encode() for i, t in enumerate(TEXTS)}
    count = collections.Counter(r[k : k + 400] for r in raw.values() for k in range(len(r) - 399))
    found = by_id(repeated_passages.remove_repeats(documents))
    for i, r in raw.items():
        gone = np.zeros(len(r) + 1, bool)
        for k in range(len(r) - 399):
            if count[r[k : k + 400]] > 1:
                gone[k : k + 400] = True
        kept = bytes(b for b, g in zip(r, gone, strict=False) if not g)
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        assert tuple(found[i])[1:] == (len(r), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())


def test_passages_are_compared_to_the_byte():
    """Texts with zero bytes, of the shortest length, and equal in one byte less than a passage."""
    texts = [b"\0" * 900, b"\0" * 400, b"ab" * 300, b"a" * 401, b"b" + b"\0" * 399 + b"c" * 500, BASE.encode()[:399] + b"!" * 9, BASE.encode()[:407]]
    place, owner, group = repeated_passages.repeats(texts)
    passages = [texts[o][p : p + 400] for o, p in zip(owner, place, strict=True)]
    assert sorted(zip(owner, place, strict=True)) == [(o, p) for o, t in enumerate(texts) for p in range(len(t) - 399)]
    assert len(set(zip(passages, group, strict=True))) == len(set(passages)) == len(set(group))


def test_repeated_passages_in_many_documents(spark, monkeypatch):
    """Frequent stretches take another way through the joins; what is removed stays the same."""
    shared = make_text(5, 120)
    texts = [make_text(100 + i, 30 + i % 7) + shared + (make_text(200 + i, 40) if i % 3 else "") for i in range(60)] + [shared] * 20 + [make_text(6, 150)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    usual = by_id(repeated_passages.remove_repeats(rows))
    monkeypatch.setattr(repeated_passages, "FREQUENT", 5)
    assert by_id(repeated_passages.remove_repeats(rows)) == usual
    size = len(shared.encode())
    assert all(usual[i]["n_removed"] >= size for i in range(80)) and usual[80]["n_removed"] == 0


def test_personal_data(spark):
    texts = ["write to a.b@c.de, or x@y@z.org", "1.2.3.4.5.6.7.8 and 999.1.1.1", "+1 (22) 333-4444 +1-2", "4111 1111 1111 1111", "é😀 a@b.co", "5" * 3000, None,
             "password=hunter2secret"] + [f"password={i:018x}a1" for i in range(9)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(personal_data.find_personal_data(rows))
    spans = {i: [(s["kind"], (texts[i] or "")[s["start"] : s["end"]]) for s in r["spans"]] for i, r in found.items()}
    assert spans[0] == [("email", "a.b@c.de"), ("email", "y@z.org")]
    assert spans[1] == [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert spans[2] == [("phone", "+1 (22) 333-4444")]
    assert spans[3] == [("card", "4111 1111 1111 1111")]
    assert spans[4] == [("email", "a@b.co")] and spans[5] == spans[6] == []
    assert spans[7] == [("identifier", "hunter2secret")]
    masked = rows.join(personal_data.find_personal_data(rows), "doc_id").select("doc_id", personal_data.mask(F.col("text"), F.col("spans")).alias("text"))
    assert by_id(masked)[0]["text"] == "write to [EMAIL], or x@[EMAIL]"


def identifiers(spark, texts):
    """For each text the identifiers found in it."""
    found = by_id(personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    return [[texts[i][s["start"] : s["end"]] for s in found[i]["spans"] if s["kind"] == "identifier"] for i in range(len(texts))]


def test_labelled_values_are_whole(spark):
    # All secrets are made up for the test.
    long = ["0123456789abcdef" * 8, "eyJhbGciOi.eyJzdWIi-" + "Zx9_" * 40 + ".c2ln", "Ab3/" * 5 + "Zx"]
    known = [f"password={i:018x}a1" for i in range(20)]
    texts = [*(f"password={x}" for x in long), long[2].join(("password=", "= follows")), "ERROR: password=hunter2secret", "ERROR: db2_password=hunter2secret"]
    assert identifiers(spark, texts + known)[: len(texts)] == [*([x] for x in long), [long[2]], ["hunter2secret"], ["hunter2secret"]]


def test_secrets_need_no_label(spark):
    # All secrets are made up for the test.
    key, digits, card = "AKIA" + "Z9" * 8, "0123456789abcdef" * 3, "4111111111111111" + "ab" * 12
    texts = [f"we use {key}, then {digits}.", f"digest: {digits}", f"é {card} end", f"x{key} {'12' * 9} {'ab' * 9}"]
    assert identifiers(spark, texts) == [[key, digits], [digits], [card], []]
    rows = spark.createDataFrame([(texts[2],)], "text string").select(F.array(*(
        F.struct(F.lit(kind).alias("kind"), F.lit(2).alias("start"), F.lit(end).alias("end")) for kind, end in (("card", 18), ("identifier", 42))
    )).alias("spans"), "text")
    assert rows.select(personal_data.mask(F.col("text"), F.col("spans"))).first()[0] == "é [CARD] end"


def test_labels_do_not_raise_themselves(spark):
    # All secrets and addresses are made up for the test.
    plain = [f"{a}{b}word" for a in "abcdef" for b in "xyz"]
    mixed = [f"{label}{x}" for label in ("contact: ", "by: ") for x in [*plain, *(f"user{i}@example.org" for i in range(8))]]
    known = [f"password={x}" for x in [f"{i:018x}a1" for i in range(20)] + ["hunter2secret", "letmein99", "opensesame"]]
    learnt = ["pin: hunter2secret", "pin: letmein99", "pin: opensesame", "pin: 0123456789abcdef", "pin: trustno1"]
    found = identifiers(spark, mixed + learnt + known)
    assert not any(found[: len(mixed)])
    assert found[len(mixed) : len(mixed) + len(learnt)] == [[x.removeprefix("pin: ")] for x in learnt]


def test_licences(documents, spark):
    rows = spark.createDataFrame([(100, "Released UNDER the MIT-license; under the mit license", None, "k", 1), (101, "under the mit", None, "k", 1)], documents.schema)
    found = by_id(license_scan.scan(documents.unionByName(rows)))
    assert (found[100]["n_base"], found[100]["first_word"], found[100]["last_word"], found[100]["labels"]) == (2, 1, 5, "mit")
    assert all(r["n_base"] == 0 and r["labels"] == "" and r["score"] == 0 for i, r in found.items() if i != 100)


def test_gpl_headers_and_titles(spark):
    header = """
     * This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General
     * Public License as published by the Free Software Foundation, {}version {} of the License, or (at your option)
     * any later version."""
    texts = {
        header.format("", "either ", 3): "gpl-3", header.format("", "either ", 2): "gpl-2", header.format("", "", 2): "gpl-2", header.format("Lesser ", "either ", 3): "",
        "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.": "gpl-2",
        "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n": "gpl-3", "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n": "gpl-2",
        "Licensed under the GNU General Public License version 3.": "gpl-3", "the GNU General Public License": "",
    }
    found = by_id(license_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i]["labels"] for i in range(len(texts))] == list(texts.values())


def test_mix_meets_targets(documents):
    sized = documents.withColumn("n", word_count())
    rows = mixing.mix(sized, "n").collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(sized, "n").collect()))
    taken = collections.defaultdict(int)
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"] and r["taken"] == sum(d["words"] for d in r["draws"])
        taken[r["row"]["source"], round(r["target"])] += r["taken"]
    assert all(abs(target - words) <= 1 for (_, target), words in taken.items())  # halves round up


def test_blocks_split_exactly():
    quotas = np.array([50, 7, 0, 400])
    source = np.repeat(np.arange(4), quotas)
    block = np.concatenate([np.arange(q) for q in quotas])
    shards = mixing.split_blocks(source, block, quotas, 5, 1)
    assert set(np.bincount(shards)) <= {91, 92} and shards.max() == 4


def test_packing_is_complete(documents, tmp_path):
    tokenizer = Tokenizer(models.BPE({"a": 0, "b": 1, "c</w>": 2, "a</w>": 3, "b</w>": 4, "<|end|>": 5}, [], end_of_word_suffix="</w>"))
    tokenizer.normalizer, tokenizer.pre_tokenizer = normalizers.Lowercase(), pre_tokenizers.WhitespaceSplit()
    tokenizer.add_special_tokens(["<|end|>"])
    tokenizer.save(str(tmp_path / "t.json"))
    rows = packing.pack(documents, str(tmp_path / "t.json"), size=64).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(TEXTS):
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert r["start"] == at and r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]])
            at += r["length"]
        assert at == len(ids)
    for held in sequences.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_documents_are_cut_only_without_room():
    lengths = np.array([1700] * 30 + [190] * 300 + [330] * 40 + [150] * 60)
    held = packing.assign(lengths, 2048, 1 / 2048)
    place = {i: s for s, pieces in enumerate(held) for i, _, n in pieces if n == lengths[i]}
    room = np.full(len(held), 2048)
    for i in np.argsort(-lengths, kind="stable").tolist():
        if i in place:
            room[place[i]] -= lengths[i]
        else:
            assert room.max() < lengths[i]
    assert sum(n for pieces in held for *_, n in pieces) == lengths.sum()


def test_quality_model_on_held_out_rows(spark):
    rows = [(i, make_text(i, 60) if i % 3 else " ".join(f"{w}$$$" for w in make_text(i, 60).split()), int(i % 3 > 0)) for i in range(300)]
    labelled = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, text string, label int")
    weights = quality_model.train(labelled.select("doc_id", "text"), labelled.filter(~quality_model.held_out()).select("doc_id", "label"), "label")
    scores = by_id(quality_model.score(labelled, weights))
    held = {r[0] for r in labelled.filter(quality_model.held_out()).select("doc_id").collect()}
    assert np.mean([(scores[i]["score"] > 0.5) == label for i, _, label in rows if i in held]) > 0.95
    assert 0 <= scores[900]["score"] <= 1


def test_empty_tables(documents):
    none = documents.limit(0)
    for found in (quality_rules.measures(none), near_copies.near_copies(none), repeated_passages.remove_repeats(none), personal_data.find_personal_data(none),
                  license_scan.scan(none), mixing.mix(none.withColumn("n", word_count()), "n"), quality_model.score(none, quality_model.train(none, none.withColumn("label", F.lit(1)), "label"))):
        assert found.count() == 0
