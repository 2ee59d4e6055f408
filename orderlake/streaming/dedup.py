"""Streaming first-version de-duplication in arrival order, on the JVM only.

Spark's ``dropDuplicates`` keeps whichever row of a key it meets first inside a
micro-batch, which is not necessarily the first to arrive.  Here every micro-batch
is reduced to its earliest row per key (combined on the map side before the shuffle,
so a key with very many rows costs little), and keys that earlier micro-batches
have stored are left out, whatever order files land in.  The stored table is thus
the memory of all keys: it never expires, and executors hold none of it.

Micro-batch ``n`` writes its first versions to ``<path>/batch_id=n`` and replaces
them if it is replayed, so the table is exactly-once.  Readers (batch or stream)
see the columns plus a ``batch_id`` partition column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.arrival import first_by_arrival
from orderlake.streaming.io import BATCH, stored_table


class FirstVersions:
    """Writes the first version of every key of a stream, once, to ``path``."""

    def __init__(self, source: DataFrame, key: str, columns: Sequence[str], path: str,
                 checkpoint: str, name: str):
        self.source, self.key, self.columns = source, key, list(columns)
        self.path, self.checkpoint, self.name = path.rstrip("/"), checkpoint, name

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        new = first_by_arrival(batch, self.key, self.columns)
        known = stored_table(batch.sparkSession, self.path, T.StructType([batch.schema[self.key], BATCH]))
        if known is not None:
            new = new.join(known.where(F.col("batch_id") < batch_id).select(self.key), self.key, "left_anti")
        new.select(*self.columns).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def start(self) -> StreamingQuery:
        return (self.source.writeStream.queryName(self.name).option("checkpointLocation", self.checkpoint)
                .foreachBatch(self._write).trigger(availableNow=True).start())


def first_versions(source: DataFrame, key: str, columns: Sequence[str], path: str,
                   checkpoint: str, name: str) -> StreamingQuery:
    """Start writing each key's first version in arrival order (see module docs)."""
    return FirstVersions(source, key, columns, path, checkpoint, name).start()
