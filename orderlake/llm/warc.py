"""Write pages as WARC archives with an index, and read chosen records by byte range.

Archives are gzip files with one member per record.  The index names each record's archive,
offset and length, so a reader fetches only the ranges it needs; neighbouring ranges are read
together.  Equal payloads are stored once: the others become revisit records.

Files are opened with ``pyarrow.fs``, so the folder may be local to a shared mount or in an
object store that it knows.  A task writes under a new name each time it runs, and only
finished tasks reach the index, so lost and repeated tasks do no harm.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARCHIVE_BYTES = 256 << 20  # an archive is closed at this size
RANGE_BYTES = 8 << 20  # ranges are read together up to this size
GAP_BYTES = 64 << 10  # and over gaps up to this

INDEX = ("page_id long, url string, archive string, offset long, length long, "
         "payload_digest string, record_type string, refers_to long")
RECORD = ("page_id long, url string, record_type string, refers_to long, payload binary, "
          "payload_bytes long, payload_digest string")


def _filesystem(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    clean = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url or "")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {clean}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) below ``folder`` and return the index, not yet run.

    Store the result before using it: every run of it writes the archives again.  Of the pages
    with an equal payload of at least ``revisit_bytes`` bytes, the one with the largest page_id
    is the response and the others revisit it; rows that share that id are all responses.  A
    null html is an empty payload, and a null page_id counts as smaller than any other.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        html.alias("html"), F.sha1(html).alias("_sha1"))
    owners = (pages.select("page_id", F.sha1(html).alias("_sha1"), F.octet_length(html).alias("_bytes"))
              .where(F.col("_bytes") >= revisit_bytes)
              .groupBy("_sha1").agg(F.max(F.col("page_id").cast("long")).alias("_owner"), F.count(F.lit(1)).alias("_n"))
              .where("_n > 1").drop("_n"))
    rows = rows.join(owners.hint("shuffle_hash"), "_sha1", "left").select(
        "page_id", "url", "html", "_sha1",
        F.when(~F.col("page_id").eqNullSafe(F.col("_owner")), F.col("_owner")).alias("refers_to"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, path = _filesystem(folder)
        filesystem.create_dir(path, recursive=True)
        name, out, at = "", None, 0
        try:
            for frame in frames:
                index = []
                for row in frame.itertuples(index=False):
                    if out is None or at >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = filesystem.open_output_stream(f"{path}/{name}", compression=None)
                    page, target = (None if pd.isna(x) else int(x) for x in (row.page_id, row.refers_to))
                    digest = base64.b32encode(bytes.fromhex(row._3)).decode()
                    member = gzip.compress(_record(page, row.url, row.html.encode(), digest, target, date), 5, mtime=0)
                    out.write(member)
                    index.append((page, row.url, name, at, len(member), digest,
                                  "response" if target is None else "revisit", target))
                    at += len(member)
                if index:
                    done = pd.DataFrame(index, columns=[c.split()[0] for c in INDEX.split(", ")])
                    yield done.astype({"page_id": "Int64", "refers_to": "Int64"})
        finally:
            if out is not None:
                out.close()

    return rows.mapInPandas(run, INDEX)


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.decode().rpartition("Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    ids = [fields.get(k, "").removeprefix("<urn:page:").removesuffix(">") for k in ("WARC-Record-ID", "WARC-Refers-To")]
    page, target = (int(x) if x else None for x in ids)
    if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of page {page} does not match its digest")
    return (page, fields["WARC-Target-URI"], fields["WARC-Type"], target,
            payload if target is None else None, size, digest)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names (all or a selection), checked against their digests.

    A revisit record has the size and digest of its full payload, but a null payload.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, path = _filesystem(folder)
        columns = [c.split()[0] for c in RECORD.split(", ")]
        for frame in frames:
            for name, part in frame.groupby("archive", sort=False):
                with filesystem.open_input_file(f"{path}/{name}") as archive:
                    offset, length = part["offset"].to_numpy(), part["length"].to_numpy()
                    i = 0
                    while i < len(part):
                        j = i + 1
                        while (j < len(part) and offset[j] - offset[j - 1] - length[j - 1] <= GAP_BYTES
                               and offset[j] + length[j] - offset[i] <= RANGE_BYTES):
                            j += 1
                        data = archive.read_at(int(offset[j - 1] + length[j - 1] - offset[i]), int(offset[i]))
                        rows = [_parse(gzip.decompress(data[a: a + n]))
                                for a, n in zip(offset[i:j] - offset[i], length[i:j], strict=True)]
                        yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})
                        i = j

    part = F.expr(f"offset div {8 * RANGE_BYTES}")
    parts = 1 + (index.agg(F.sum("length")).first()[0] or 0) // (2 * RANGE_BYTES)  # tasks follow what is read, not the index
    return (index.select("archive", "offset", "length").repartition(parts, "archive", part)
            .sortWithinPartitions("archive", "offset").mapInPandas(run, RECORD))
