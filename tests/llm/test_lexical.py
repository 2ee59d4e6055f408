"""Ranked word search against a plain scorer.  All texts are made up for the tests."""

from __future__ import annotations

import collections
import math
import random
import re

from orderlake.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _terms(text: str | None) -> list[str]:
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def ranked(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    terms = [(d, collections.Counter(_terms(t))) for d, t in docs]
    n_docs = sum(1 for _, c in terms if c)
    total = sum(c.total() for _, c in terms)
    df = collections.Counter(t for _, c in terms for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in terms:
            m = 25 + (75 * c.total() * n_docs) // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in _terms(text) if t in c)
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_matches_a_plain_scorer(spark):
    draw = random.Random(5)
    words = ["".join(draw.choice("abÀß漢9E") for _ in range(draw.randint(1, 5))) for _ in range(200)]
    docs = [(i, draw.choice([" ", "\n", ", ", "\x00"]).join(draw.choices(words[: draw.choice([5, 60, 200])], k=draw.choice([0, 1, 9, 9, 40, 300]))))
            for i in range(700)]
    docs += [(700 + i, docs[i % 3 + 10][1]) for i in range(300)] + [(1000, None), (1001, "-- !"), (1002, "aB " * 60_000), (1003, "x" * 200_000)]
    items = [(i, " ".join(draw.choices(words, k=draw.choice([1, 3, 30])))) for i in range(40)] + [(40, None), (41, "?"), (42, "zzz"), (43, docs[1][1] * 3)]
    rows = spark.createDataFrame(docs, "doc_id long, text string").repartition(7)
    found = lexical.search(rows.selectExpr("*", "'x' as score", "1 as rank"), spark.createDataFrame(items, "item_id long, text string"), k=5)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(ranked(docs, items, 5))


def test_blocks_of_queries_give_the_same_matches(spark, monkeypatch):
    docs = [(i, f"red fox {i % 7} jumps {'high ' * (i % 5)}") for i in range(60)]
    items = [(i, f"fox {i} high") for i in range(9)]
    monkeypatch.setattr(lexical, "BLOCK_TERMS", 8)
    found = lexical.search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(ranked(docs, items, 10))


def test_empty_tables_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(3, "a b"), (3, "a b"), (None, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (1, "b"), (None, "a")], "item_id long, text string")
    assert lexical.search(docs.limit(0), items).count() == 0
    assert lexical.search(docs, items.limit(0)).count() == 0
    rows = sorted((r.item_id, r.rank, str(r.doc_id)) for r in lexical.search(docs.unionAll(spark.createDataFrame([(9, "c d")] * 9, docs.schema)), items).collect())
    assert rows == sorted([(1, 1, "3"), (1, 2, "3"), (1, 3, "None")] * 2)
