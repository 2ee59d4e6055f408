"""Align the tokens of two tokenizers over the same bytes, and count aligned id pairs over all documents.

Every token covers a range of the text's bytes.  Offsets where tokens of both sides end cut a text into
groups, and every token of one side is linked with every token of the other in its group.  The shared
offsets come from a galloping intersection of the two ascending lists of token ends.

The corpus-wide count of an id pair is the number of documents that link it.  Documents are handled in
blocks of a few megabytes: a block states each of its pairs once, and asks once for each pair's count.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.storage import stored
from orderlake.llm.words import slices

# How byte-level vocabularies cut a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LINKS_AT_ONCE = 1 << 21
BLOCK_BYTES = 2 << 20  # text per block; a longer text is a block of its own

BLOCK = ("doc_id array<long>, n_a array<int>, n_b array<int>, n_groups array<int>, n_links array<long>, groups_sha256 array<string>, "
         "pair array<long>, held array<int>, first array<int>, place array<int>, times array<int>")


class Side(NamedTuple):
    """A tokenizer: its encoder and the bytes of each token."""

    encode: Callable[[list[str]], list[list[int]]]
    tokens: list[bytes]
    size: np.ndarray  # bytes per token


@lru_cache(maxsize=1)
def byte_level(path: str) -> Side:
    """A byte-level BPE vocabulary file whose ids follow the order of its merges."""
    import tiktoken

    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        data = json.load(file)
    special = {t["content"] for t in data["added_tokens"]}
    ranks = {bytes(byte[c] for c in t): i for t, i in data["model"]["vocab"].items() if t not in special}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Side(lambda texts: [encoding.encode_ordinary(" " + t) for t in texts], tokens, np.array([len(t) for t in tokens]))


@lru_cache(maxsize=1)
def pieces(path: str) -> Side:
    """A sentencepiece model that puts a space before the text itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    tokens = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        tokens.append(bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())
    return Side(lambda texts: model.encode(texts, num_threads=1), tokens, np.array([len(t) for t in tokens]))


def shared(short: np.ndarray, long: np.ndarray, near: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the common values of two ascending lists without repeats, the first one not longer.

    Every value of the shorter list gallops through the longer one from the position in ``near``, in steps
    that double until they pass it, and then halves the range; all values take each step together.
    """
    if not len(short):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    most = len(long) - 1
    low = np.zeros(len(short), np.int64) if near is None else np.clip(near, 0, most)
    high = low.copy()
    going, step = np.arange(len(short)), 1
    while len(going):  # until long[low] <= value <= long[high], or an end of the list is reached
        down = going[(long[low[going]] > short[going]) & (low[going] > 0)]
        up = going[(long[high[going]] < short[going]) & (high[going] < most)]
        high[down], low[up] = low[down], high[up]
        low[down] = np.maximum(low[down] - step, 0)
        high[up] = np.minimum(high[up] + step, most)
        going, step = np.concatenate([down, up]), step * 2
    going = np.flatnonzero(low < high)
    while len(going):
        middle = (low[going] + high[going]) // 2
        below = long[middle] < short[going]
        low[going[below]] = middle[below] + 1
        high[going[~below]] = middle[~below]
        going = going[low[going] < high[going]]
    found = long[low] == short
    return np.flatnonzero(found), low[found]


def _cuts(ends_a: np.ndarray, rows_a: np.ndarray, ends_b: np.ndarray, rows_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of both sides that end together; the search starts at the proportional place in the same text."""
    if len(ends_a) <= len(ends_b):
        return shared(ends_a, ends_b, np.interp(np.arange(len(ends_a)), rows_a, rows_b).astype(np.int64))
    there, here = shared(ends_b, ends_a, np.interp(np.arange(len(ends_b)), rows_b, rows_a).astype(np.int64))
    return here, there


def _encode(side: Side, texts: list[str]) -> list[np.ndarray]:
    """Ids of each text; none where the tokens' bytes are not a space and the text."""
    out = []
    for text, ids in zip(texts, side.encode(texts)):
        same = b"".join(map(side.tokens.__getitem__, ids)) == b" " + text.encode()
        out.append(np.array(ids if same else [], np.int64))
    return out


def _group_texts(ids_a: np.ndarray, last_a: np.ndarray, place_a: np.ndarray, ids_b: np.ndarray, last_b: np.ndarray,
                 place_b: np.ndarray) -> np.ndarray:
    """Each token's id with the sign that follows it, in the order of groups, first side first."""
    out = np.empty(len(ids_a) + len(ids_b), dtype=object)
    for ids, last, place, end in ((ids_a, last_a, place_a, "|"), (ids_b, last_b, place_b, ";")):
        if len(ids):
            known, back = np.unique(ids * 2 + last, return_inverse=True)
            out[place] = np.array([f"{i >> 1}{end if i & 1 else ','}" for i in known.tolist()], dtype=object)[back]
    return out


def _links(a: np.ndarray, group_a: np.ndarray, b: np.ndarray, first_b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All links as (place of the first token, id of it, id of the second), a bounded number at a time."""
    size = np.diff(first_b)[group_a]
    until = np.cumsum(size)
    i = 0
    while i < len(a):
        done = until[i] - size[i]
        j = max(i + 1, int(np.searchsorted(until, done + LINKS_AT_ONCE, side="right")))
        at = np.repeat(np.arange(i, j), size[i:j])
        other = np.arange(len(at)) - (until[at] - size[at] - done) + first_b[group_a[at]]
        yield at, a[at], b[other]
        i = j


def align(part: pa.RecordBatch, left: Side, right: Side) -> dict:
    """One block: per-document figures, its distinct id pairs, and which pairs each document links how often."""
    texts = part.column("text").fill_null("").to_pylist()
    of_a, of_b = _encode(left, texts), _encode(right, texts)
    for i, (x, y) in enumerate(zip(of_a, of_b)):
        if not (texts[i] and len(x) and len(y)):
            of_a[i] = of_b[i] = x[:0]
    rows_a, rows_b = (np.cumsum([0] + [len(x) for x in side]) for side in (of_a, of_b))
    a, b = np.concatenate(of_a), np.concatenate(of_b)
    # Both sides cover the same bytes, so ends of the block's texts, laid end to end, ascend on both.
    cut_a, cut_b = _cuts(np.cumsum(left.size[a]), rows_a, np.cumsum(right.size[b]), rows_b)
    first_a, first_b = np.append(0, cut_a + 1), np.append(0, cut_b + 1)  # where each group starts
    size_a, size_b = np.diff(first_a), np.diff(first_b)
    group_a, group_b = np.repeat(np.arange(len(cut_a)), size_a), np.repeat(np.arange(len(cut_b)), size_b)
    doc_groups = np.searchsorted(first_a[:-1], rows_a)
    links = np.append(0, np.cumsum(size_a * size_b))[doc_groups]
    last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    last_a[cut_a] = last_b[cut_b] = 1
    text = _group_texts(a, last_a, np.arange(len(a)) + first_b[group_a], b, last_b, np.arange(len(b)) + first_a[group_b + 1])
    text_rows = (rows_a + rows_b).tolist()
    shas = ["" if i == j else hashlib.sha256("".join(text[i:j].tolist())[:-1].encode()).hexdigest()
            for i, j in zip(text_rows[:-1], text_rows[1:])]
    # The distinct pairs of each document with their number, as one whole number each.
    doc_of_a, span = np.repeat(np.arange(part.num_rows), np.diff(rows_a)), len(left.size) * len(right.size)
    found = [np.unique(doc_of_a[at] * span + x * len(right.size) + y, return_counts=True) for at, x, y in _links(a, group_a, b, first_b)]
    key, where = np.unique(np.concatenate([np.zeros(0, np.int64)] + [f[0] for f in found]), return_inverse=True)
    times = np.bincount(where, np.concatenate([np.zeros(0, np.int64)] + [f[1] for f in found]), len(key))
    pair, place = np.unique(key % span, return_inverse=True)
    pair = pair // len(right.size) << 32 | pair % len(right.size)
    return {"doc_id": part.column("doc_id"), "n_a": np.diff(rows_a), "n_b": np.diff(rows_b), "n_groups": np.diff(doc_groups),
            "n_links": np.diff(links), "groups_sha256": shas, "pair": pair, "held": np.bincount(place, minlength=len(pair)),
            "first": np.searchsorted(key // span, np.arange(part.num_rows + 1)), "place": place, "times": times}


def _one_row(values: dict, schema: pa.Schema) -> pa.RecordBatch:
    """A row whose columns are lists holding the given values."""
    columns = []
    for field in schema:
        flat = values[field.name]
        flat = flat.cast(field.type.value_type) if isinstance(flat, pa.Array) else pa.array(flat).cast(field.type.value_type, safe=False)
        columns.append(pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), flat))
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def blocks(docs: DataFrame, left_path: str, right_path: str) -> DataFrame:
    """The documents' alignments, one row per block of documents."""
    names = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    schema = pa.schema([(name, pa.list_(names[kind[6:-1]])) for name, kind in (c.split() for c in BLOCK.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = byte_level(left_path), pieces(right_path)
        for batch in batches:
            for part in slices(batch, most=BLOCK_BYTES):
                yield _one_row(align(part, left, right), schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, BLOCK)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """pair, the number of documents that link it, and whether that is the highest of its first id."""
    counts = (aligned.select(F.explode(F.arrays_zip("pair", "held")).alias("p")).select("p.*")
              .groupBy("pair").agg(F.sum("held").alias("count")))
    counts = stored(counts.withColumn("a", F.shiftright("pair", 32)), "pair-counts")
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    return counts.join(most, "a").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def _totals(block: pa.Table, counts: pa.Table) -> pa.Table:
    """Per document of a block: the links of best pairs and the sum of counts over its links."""
    row = {name: block.column(name)[0].values for name in block.column_names if name != "block"}
    count, best = np.zeros(len(row["pair"]), np.int64), np.zeros(len(row["pair"]), np.int64)
    at = np.searchsorted(row["pair"].to_numpy(), counts.column("pair").to_numpy())
    count[at], best[at] = counts.column("count").to_numpy(), counts.column("best").to_numpy()
    times, place = row["times"].to_numpy().astype(np.int64), row["place"].to_numpy()
    first = row["first"].to_numpy()
    sums = [np.append(0, np.cumsum(times * values[place]))[first] for values in (best, count)]
    return pa.table(
        [row[c].cast(pa.int64()) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")] + [pa.array(np.diff(s)) for s in sums] + [row["groups_sha256"]],
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def link_tokens(docs: DataFrame, left_path: str, right_path: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary (a) and a sentencepiece model (b) align in every document.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links whose pair is linked in as many documents as
    any pair of its first id), count_sum (those numbers added over all links) and groups_sha256, the digest
    of all groups written like ``a1,a2|b1;a3|b2,b3``.  Null and empty texts, and texts that the tokens do
    not give back byte by byte, have zeros and ''.  Every input row gives one row, repeated ids too; other
    columns are ignored.
    """
    aligned = stored(blocks(docs, left_path, right_path).withColumn("block", F.monotonically_increasing_id()), "token-blocks")
    asked = aligned.select("block", F.explode("pair").alias("pair"))
    answers = asked.join(pair_counts(aligned), "pair").select(F.col("block").alias("to"), "pair", "count", "best")
    # A block's answers reach it as rows, so Spark can sort them on disk: as one list they would be held in memory.
    return (aligned.drop("held").groupBy("block").cogroup(answers.groupBy("to"))
            .applyInArrow(_totals, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"))
