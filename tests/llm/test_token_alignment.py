"""Alignment of two tokenizers against a plain comparison of all token pairs."""

import collections
import hashlib

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from ledgerline.llm import token_alignment
from ledgerline.llm.packing import STAND_INS

#: Texts made up for the test.
TEXTS = [
    "The quick brown fox", "", None, " leading and trailing ", "two  spaces   here", "line\nbreaks\n\n and\ttabs", "naïve Straße 漢字 😀", "<|endoftext|> and </s> are text",
    "a▁b", "unbelievably incomprehensible antidisestablishmentarianism", "The quick brown fox", "x" * 3000, "1234567890 3.14159", "the the the", " ", "\x00 zero",
]


def expected(text, first, second):
    """Tokens, groups as text, and linked pairs with their numbers, by comparing every pair of byte ranges."""
    shown = {chr(c): b for b, c in STAND_INS.items()}
    raw = f" {text}".encode()
    a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
    b = second.encode(text) if text else []
    bytes_a = [bytes(shown[c] for c in first.id_to_token(i)) for i in a]
    bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
    if not text or b"".join(bytes_a) != raw or b"".join(bytes_b) != raw:
        return 0, 0, 0, "", collections.Counter()
    ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]).tolist(), np.cumsum([len(x) for x in bytes_b]).tolist()
    groups, start = [], 0
    for end in sorted(set(ends_a) & set(ends_b)):
        groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if start < e <= end) for ids, ends in ((a, ends_a), (b, ends_b))))
        start = end
    links = collections.Counter(
        (i, j) for i, x, e in zip(a, bytes_a, ends_a) for j, y, f in zip(b, bytes_b, ends_b) if max(e - len(x), f - len(y)) < min(e, f)
    )
    return len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest(), links


def test_alignment(spark):
    byte_level, pieces = token_alignment.default_files()
    first, second = Tokenizer.from_file(byte_level), sentencepiece.SentencePieceProcessor(model_file=pieces)
    first.encode_special_tokens = True
    rows = [expected(text, first, second) for text in TEXTS]
    counts = collections.Counter(pair for *_, links in rows for pair in links)
    best = collections.defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    documents = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, row string, pairs int")
    found = {r["doc_id"]: r for r in token_alignment.align(documents, byte_level, pieces).collect()}
    assert found[8]["n_a"] == 0 and found[7]["n_a"] > 8
    for i, (n_a, n_b, n_groups, digest, links) in enumerate(rows):
        n_best = sum(n for pair, n in links.items() if counts[pair] == best[pair[0]])
        assert tuple(found[i]) == (i, n_a, n_b, n_groups, links.total(), n_best, sum(n * counts[pair] for pair, n in links.items()), digest)


def test_shuffled_counts_and_repeated_rows(spark, monkeypatch):
    documents = spark.createDataFrame([(1, "made up text"), (1, "made up text"), (2, "made up")], "doc_id long, text string")
    known = sorted(map(tuple, token_alignment.align(documents, *token_alignment.default_files()).collect()))
    assert len(known) == 3 and known[0] == known[1]
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", 0)
    assert sorted(map(tuple, token_alignment.align(documents, *token_alignment.default_files()).collect())) == known
    assert token_alignment.align(documents.limit(0), *token_alignment.default_files()).count() == 0


def test_words_are_encoded_as_in_their_text(monkeypatch):
    byte_level, pieces = token_alignment.default_files()
    with open(byte_level, encoding="utf-8") as file, open(pieces, "rb") as model:
        both = token_alignment.Tokenizers(file.read(), model.read())
    monkeypatch.setattr(token_alignment, "KNOWN_WORDS", 5)
    for text in filter(None, TEXTS):
        assert both.encode([text]) == [tuple(ids.tobytes() for ids in both.ids(text))]
