"""The training-data operators against brute force, exact round trips and held-out rows.

All texts, pages and vectors are made up for the tests.
"""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlake.llm import fingerprints, jaccard, languages, mixing, packing, quality, queries, repeats, search, url_rules, warc
from orderlake.llm.storage import stored
from orderlake.session import new_workspace

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SHAPE = "doc_id long, text string, source string, lang string, n_words string"


def _texts() -> list[str | None]:
    draw = random.Random(3)
    vocabulary = ["".join(draw.choice("abcdeéñ") for _ in range(draw.randint(1, 6))) for _ in range(300)]
    texts = [" ".join(draw.choice(vocabulary) for _ in range(draw.randint(1, 120))) for _ in range(60)]
    passage = " ".join(draw.choice(vocabulary) for _ in range(30))
    near = texts[0].split()
    for k in range(12):  # near copies of one text, each with other words changed
        copy = list(near) * 2
        copy[draw.randrange(len(copy))] = f"x{k}"
        texts.append(" ".join(copy).upper() if k % 3 == 0 else " ".join(copy))
    texts += [f"{passage}\n{t}" for t in texts[1:20]] + texts[5:9]
    # Tokenizer marks and control characters inside texts, made up for the test.
    texts += ["end<|endoftext|>Next <|startoftext|> <|endoftext|>", "abc\x1c def\x1f\nghi", "no<|endoftext|>"]
    return [*texts, None, "", " \n\t ", "one", "one two three", "word " * 3000, f"{passage} {passage}", "\U0001F600 a\u00a0b"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, None if k % 7 == 0 else f"s{k % 3}", "aa", "clash") for k, t in enumerate(_texts())]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SHAPE).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SHAPE)


def test_repeats_equal_brute_force(docs, empty):
    seen, want = set(), {}
    for k, text in enumerate(_texts()):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            run = tuple(words[i: i + 20])
            if run in seen:
                gone[i: i + 20] = [True] * 20
            seen.add(run)
        want[k] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeats.remove_repeats(docs).collect()}
    assert got == want
    assert repeats.remove_repeats(empty).count() == 0


def test_similar_groups_equal_brute_force(docs, empty, monkeypatch):
    sets = {}
    for k, text in enumerate(_texts()):
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[k] = {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    for most in (jaccard.BLOCK_DOCS, 2):  # with 2, documents with the same first one are split into blocks
        monkeypatch.setattr(jaccard, "BLOCK_DOCS", most)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(docs).collect()}
        assert got == {k: (len(s), group[k]) for k, s in sets.items()}
    assert jaccard.similar_groups(empty).count() == 0


def test_chained_documents_are_compared_with_few_others(spark, monkeypatch):
    """Each text shares half of its words with the next, so shared n-grams connect all, but none are similar."""
    draw = random.Random(5)
    passages = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(40)) for _ in range(201)]
    texts = spark.createDataFrame([(k, f"{a} {b}") for k, (a, b) in enumerate(zip(passages, passages[1:]))], "doc_id long, text string")
    compared, links = [], jaccard._links

    def counted(pairs, sets, percent):
        compared.append(pairs.groupBy("_first").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0])
        return links(pairs, sets, percent)

    monkeypatch.setattr(jaccard, "_links", counted)
    assert jaccard.similar_groups(texts).where("component_id = doc_id").count() == 200
    assert max(compared) <= 4


def test_fingerprints_of_edits(docs, empty):
    texts = [t or "" for t in _texts()]
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        edited = text[: len(text) - len(text) // 2] + texts[(k + 1) % len(texts)][: len(text) // 2]
        assert rows[k].n_chars == len(text) and rows[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[k].near_edited <= 1 and 0 <= rows[k].near_next <= 1
        assert (rows[k].fingerprint == rows[k].edited_fingerprint) or text != edited
    assert fingerprints.compare_with_edits(empty).count() == 0


def test_likeness_follows_from_stored_fingerprints(spark):
    draw = random.Random(8)
    words = ["".join(draw.choice("abcdefgh") for _ in range(6)) for _ in range(4000)]
    texts = [" ".join(draw.choices(words, k=draw.choice([0, 3, 30, 300, 5000]))) for _ in range(60)]
    texts[20:25] = [texts[19] + " end"] * 5  # versions with few differences
    rows = sorted(fingerprints.compare_with_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())
    own, edited = (fingerprints.read([r[c] for r in rows]) for c in ("fingerprint", "edited_fingerprint"))
    after = fingerprints.read([r.fingerprint for r in rows[1:] + rows[:1]])
    assert np.allclose(fingerprints.alike(own, edited), [r.near_edited for r in rows])
    assert np.allclose(fingerprints.alike(own, after), [r.near_next for r in rows])
    changed = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, texts[1:] + texts[:1])]
    for others, found in ((changed, "near_edited"), (texts[1:] + texts[:1], "near_next")):
        for text, other, row in zip(texts, others, rows):
            a, b = (set(fingerprints.digests(pa.array([t]))[0].tolist()) for t in (text, other))
            want = 2 * len(a & b) / (len(a) + len(b)) if a or b else 1.0
            assert abs(row[found] - want) < (1e-9 if len(a ^ b) < 6 else 0.15)


def test_peeling_recovers_the_differing_digests():
    a = fingerprints.digests(pa.array(["p one\np two\np three\nsame", "x"]))
    b = fingerprints.digests(pa.array(["p one\np 2\np three\nsame\nnew", "x"]))
    row, key, sign, solved = fingerprints.peel(fingerprints.subtract(fingerprints.tables(*a), fingerprints.tables(*b)))
    left, right = set(a[0][: a[1][1]]), set(b[0][: b[1][1]])
    assert solved.all() and set(row) == {0}
    assert set(key[sign == 1]) == left - right and set(key[sign == -1]) == right - left


def test_half_kept_texts_are_more_alike_than_unrelated_ones():
    draw = random.Random(6)

    def words(n: int, distinct: int) -> str:
        some = ["".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(distinct)]
        return " ".join(draw.choice(some) for _ in range(n))

    shapes = [(12, 12)] * 30 + [(40, 40)] * 10 + [(2000, 3)] * 10  # the last: one line of few distinct words
    texts, others = [words(*s) for s in shapes], [words(*s) for s in shapes]
    halves = [t[: len(t) - len(t) // 2] + o[: len(t) // 2] for t, o in zip(texts, others, strict=True)]
    own, half, other = (fingerprints.digests(pa.array(x)) for x in (texts, halves, others))
    assert fingerprints.likeness(own, half).min() > fingerprints.likeness(own, other).max() + 0.1


def test_mix_meets_its_targets(docs, empty):
    placed = mixing.streams(docs, mixing.word_count(F.col("text")))
    plan = stored(mixing.targets(mixing.cyclic_weights(mixing.source_sizes(placed))), "plan")
    rows = mixing.words_taken(placed, plan, block_words=16).collect()
    assert len(rows) == docs.count() and all(r.taken <= 3 * r["size"] for r in rows)
    taken = collections.Counter()
    for r in rows:
        taken[r.source, r.target] += r.taken
    assert all(abs(n - target) <= 0.5 for (_, target), n in taken.items())
    assert abs(sum(t for _, t in taken) - sum(r["size"] for r in rows)) < 1e-6
    assert sorted(map(str, rows)) == sorted(map(str, mixing.words_taken(placed, plan, block_words=16).collect()))
    nothing = mixing.streams(empty, mixing.word_count(F.col("text")))
    plan = mixing.targets(mixing.cyclic_weights(mixing.source_sizes(nothing)))
    assert mixing.words_taken(nothing, plan).count() == 0


def test_packed_ids_come_back_whole(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path, window=256).collect()
    documents, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        documents[p.doc_id].append((p.start, ids))
        sequences[p.sequence_id].append((p.offset, p.length))
    for k, text in enumerate(_texts()):
        ids = [i for _, part in sorted(documents[k]) for i in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0
    assert packing.pack(empty, path).count() == 0


def test_archives_round_trip(spark):
    pages = [(1, "http://a.example/1", "<p>é</p>"), (2, None, None), (3, "http://a.example/\r\n3", "<p>é</p>"),
             (4, "x", ""), (9, "http://a.example/9", "<p>é</p>"), (5, "y", "z\r\n\r\n" * 1000)]
    folder = new_workspace(spark, "warc-test")
    index = stored(warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder), "index")
    got = {r.page_id: r for r in warc.read_records(index, folder).collect()}
    for page, _, html in pages:
        body = (html or "").encode()
        target = {1: 9, 3: 9, 2: 4}.get(page)
        r = got[page]
        assert (r.payload_bytes, r.refers_to, r.record_type) == (len(body), target, "revisit" if target else "response")
        assert r.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert r.payload == (None if target else body)
    assert [r.page_id for r in warc.read_records(index.where("page_id = 5"), folder).collect()] == [5]


def test_url_rules(spark):
    rules = [url_rules.site_rule("block", "net", "/"), url_rules.site_rule("allow", "example.net", "/en/"),
             url_rules.host_word_rule("block", "casino")]
    want = {"http://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
            "http://example.net/de": ("example.net", "/de", "net/", "block"),
            "http://notnet/": ("notnet", "/", None, "allow"), "http://x.net": ("x.net", "", None, "allow"),
            "http://my-casino.org/": ("my-casino.org", "/", None, "block"), "net/": ("", "", None, "allow"),
            None: ("", "", None, "allow"), "": ("", "", None, "allow"), "x\n://h.net/a\nb": ("h.net", "/a\nb", "net/", "block")}
    pages = spark.createDataFrame([(u, "old") for u in want] * 2, "url string, verdict string")
    rows = url_rules.judge(pages, rules).collect()
    assert len(rows) == 2 * len(want)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == want


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(5)
    v = draw.normal(size=(400, 8)).round(1)
    v[50:90] = v[50]  # ties
    rows = [(k, x.tolist()) for k, x in enumerate(v)] + [(900, None), (901, [1.0, None] * 4), (902, [float("nan")] * 8), (903, [9.0, 9.0]), (7, v[7].tolist())]
    vectors = search.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    whole = np.floor(1024 * np.vstack([v, [9.0, 9.0] + [0.0] * 6]).astype(np.float32).astype(np.float64)).astype(np.int64)
    ids = [*range(400), 903]
    want = set()
    for q in range(0, 400, 10):
        score = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(401), -score)) if i != q][:10]
        want |= {(q, n + 1, ids[i], int(score[i])) for n, i in enumerate(order)}
    assert {tuple(r) for r in search.search(vectors, vectors.where("vec_id % 10 = 0")).collect()} == want
    assert search.search(vectors.limit(0), vectors).count() == 0


def test_languages_of_held_out_and_mixed_texts(spark):
    draw = random.Random(2)
    letters = {"aa": "abcde", "bb": "vwxyz"}

    def text(lang: str, n: int = 40) -> str:
        return " ".join("".join(draw.choice(letters[lang]) for _ in range(5)) for _ in range(n))

    model = languages.learn(spark.createDataFrame([(x, text(x)) for x in ("aa", "bb") * 30] + [(None, "q"), ("aa", None)], "lang string, text string"))
    odd = [("aa", text("aa")), ("bb", text("bb")), ("aa", text("aa", 60) + " " + text("bb", 20)), ("und", None), ("und", ""), ("und", "12 !?")]
    rows = languages.identify(spark.createDataFrame(odd, "want string, text string"), model).collect()
    assert all(r.lang_pred == r.want for r in rows)
    assert 0.7 < next(r.lang_score for r in rows if r.text and len(r.text.split()) == 80) < 0.8


def test_grades_of_held_out_texts(spark):
    draw = random.Random(4)

    def text(grade: int) -> str:
        words = [f"w{draw.randrange(50)}" for _ in range(30)]
        return " ".join([*words, "vile"] if grade == 0 else [w + "###" for w in words] if grade == 1 else words)

    rows = [(k, text(k % 3), k % 3) for k in range(900)]
    labelled = spark.createDataFrame(rows[:600], "doc_id long, text string, grade int")
    held = spark.createDataFrame(rows[600:] + [(-1, None, 0), (-2, "", 0)], "doc_id long, text string, grade int")
    got = quality.grade(held, quality.learn(labelled, labelled, levels=3)).join(held, "doc_id").collect()
    assert all(r.tail[0] >= r.tail[1] and abs(sum(r.tail) - r.expected_grade) < 1e-9 for r in got)
    assert np.mean([sum(t > 0.5 for t in r.tail) == r.grade for r in got]) > 0.9


def test_no_labels_keep_nothing(spark, tmp_path):
    spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(7, 1, 0), (None, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = queries.document_grades(spark, str(tmp_path)).collect()
    assert [(r.doc_id, r.expected_grade, r.keep) for r in sorted(rows)] == [(1, None, False), (2, None, False)]
