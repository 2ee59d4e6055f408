"""Token alignment against a plain version that follows the definition.  All texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderlake.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
LEFT, RIGHT = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
ODD = [None, "", " ", "\n", "a", "two  spaces\t\ttabs", "▁ stands for a space", "<|endoftext|> <s> </s> <unk>", "漢字かな交じり文 🦊🦊 é é",
       "\x00\x1c\x1f end", "I'll we've 'tis 12345 6.5e-3", " leading", "trailing ", " 　wide", "﻿mark", "x" * 3000, "ab " * 5000, "¼ﬁⅣ"]


def plain(texts: list[str | None]) -> list[tuple]:
    """Figures of each text from sets of end offsets and all links spelled out."""
    left, right = Tokenizer.from_file(LEFT), sentencepiece.SentencePieceProcessor(model_file=RIGHT)
    left.encode_special_tokens = True
    letters = {chr(b): b for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in letters.values())}
    docs = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a, b = left.encode(" " + (text or ""), add_special_tokens=False).ids, right.encode(text or "")
        bytes_a = [bytes(letters[c] for c in left.id_to_token(i)) for i in a]
        names = [right.id_to_piece(i) for i in b]
        bytes_b = [bytes.fromhex(n[3:5]) if right.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            docs.append([])
            continue
        ends_a, ends_b = np.cumsum([len(t) for t in bytes_a]).tolist(), np.cumsum([len(t) for t in bytes_b]).tolist()
        groups, low = [], 0
        for cut in sorted(set(ends_a) & set(ends_b)):
            groups.append(([i for i, e in zip(a, ends_a) if low < e <= cut], [i for i, e in zip(b, ends_b) if low < e <= cut]))
            low = cut
        docs.append(groups)
    links = [[(x, y) for p, q in groups for x in p for y in q] for groups in docs]
    count = collections.Counter(pair for found in links for pair in set(found))
    most = collections.defaultdict(int)
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    out = []
    for groups, found in zip(docs, links):
        text = ";".join(",".join(map(str, p)) + "|" + ",".join(map(str, q)) for p, q in groups)
        out.append((sum(len(p) for p, _ in groups), sum(len(q) for _, q in groups), len(groups), len(found),
                    sum(count[pair] == most[pair[0]] for pair in found), sum(count[pair] for pair in found),
                    hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    return out


def test_links_follow_the_definition(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 20_000)
    draw = random.Random(2)
    words = ["the", "und", "quelque", "niño", "Straße", "x1", "42", "...", "naïveté", "über", "漢", "🦊"]
    texts = ODD + [draw.choice([" ", "\n", "", "  "]).join(draw.choices(words, k=draw.choice([1, 8, 90]))) for _ in range(150)]
    texts += texts[20:60]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = alignment.link_tokens(rows.selectExpr("*", "'x' as pair", "1 as block"), LEFT, RIGHT).collect()
    assert [tuple(r)[1:] for r in sorted(found)] == plain(texts)


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, None)], "doc_id long, text string")
    assert alignment.link_tokens(docs.limit(0), LEFT, RIGHT).count() == 0
    assert sorted((str(r.doc_id), r.count_sum) for r in alignment.link_tokens(docs, LEFT, RIGHT).collect()) == [("1", 0), ("1", 4), ("None", 4)]


def test_counts_are_not_gathered_into_lists(spark, capsys):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    alignment.link_tokens(docs, LEFT, RIGHT).explain()
    assert "collect_list" not in capsys.readouterr().out


def test_links_in_parts_are_the_same(monkeypatch):
    part = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3], "text": ["the naïveté of 漢字 🦊", None, "x" * 300]})
    sides = alignment.byte_level(LEFT), alignment.pieces(RIGHT)
    whole = alignment.align(part, *sides)
    monkeypatch.setattr(alignment, "LINKS_AT_ONCE", 3)
    parts = alignment.align(part, *sides)
    assert all(np.array_equal(whole[c], parts[c]) for c in ("pair", "held", "first", "place", "times"))


@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(0, 60)), st.sets(st.integers(0, 60)), st.integers(0, 70))
def test_shared_values(a, b, guess):
    x, y = sorted((np.array(sorted(s), np.int64) for s in (a, b)), key=len)
    here, there = alignment.shared(x, y, np.full(len(x), guess))
    assert x[here].tolist() == y[there].tolist() == sorted(a & b)
