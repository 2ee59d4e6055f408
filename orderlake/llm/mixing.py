"""Mix document sources to target weights with a low-discrepancy schedule.

Each source's documents, in a seeded random order, form one stream of words that is cut
into blocks of equal length.  Every source gets as many slots of the schedule as its target
needs blocks.  Van der Corput points (bit-reversed counters) fall into the sources'
cumulative slot counts, so every stretch of the schedule holds the sources nearly in
proportion.  The k-th slot of a source takes its k-th block, starting over after the last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
SLOTS_BITS = 16  # log2 of the slots that are generated or ranked together


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1..cycle, repeating over the sources by code point, null last."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    return sources.withColumn("weight", ((F.row_number().over(order) - 1) % cycle + 1).cast("double"))


def targets(sources: DataFrame, total: float | None = None, max_passes: int = 3) -> DataFrame:
    """Add ``target``: the share by ``weight`` of ``total`` words (default: all there are).

    No target exceeds ``max_passes`` times its source's size; the excess goes to the others
    by weight.  Only sums come to the driver.
    """
    cap = F.col("source_size") * float(max_passes)
    row = sources.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weight")).first()
    total = float(row["size"] or 0) if total is None else float(total)
    rate, capped = total / row["weight"] if row["weight"] else 0.0, -1
    while True:
        over = F.col("weight") * rate >= cap
        s = sources.agg(F.count_if(over).alias("n"), F.sum(F.when(over, cap)).alias("full"),
                        F.sum(F.when(~over, F.col("weight"))).alias("weight")).first()
        if s["n"] == capped or not s["weight"]:
            break
        capped, rate = s["n"], (total - (s["full"] or 0.0)) / s["weight"]
    return sources.withColumn("target", F.least(cap, F.col("weight") * rate))


def _running(df: DataFrame, bucket: Column, order: list[str], value: Column, name: str) -> DataFrame:
    """Sum of ``value`` over the earlier rows of a source, without one task for a source.

    ``bucket`` must rise with the order; sums within buckets are joined to sums of buckets.
    """
    df = df.withColumn("_bucket", bucket).withColumn("_value", value)
    per_bucket = df.groupBy("key", "_bucket").agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy("key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select("key", "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("key", "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .join(before, ["key", "_bucket"])
            .withColumn(name, F.col("_before") + F.col("_inside"))
            .drop("_bucket", "_value", "_before", "_inside"))


def streams(docs: DataFrame, size: Column, seed: int = 0) -> DataFrame:
    """doc_id, source, size, key and ``start``: each document's place in its source's shuffled stream.

    A null source is a source of its own and a null size counts as 0.  Every row is a
    document of its own, also if it repeats another.
    """
    rows = stored(docs.select("doc_id", F.col("source").cast("string").alias("source"),
                              F.coalesce(size, F.lit(0)).cast("long").alias("size")), "mix-sizes")
    rows = rows.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))) \
        .withColumn("_draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 1))
    placed = _running(rows, F.shiftright("_draw", 51), ["_draw", "doc_id", "size"], F.col("size"), "start")
    return stored(placed.drop("_draw"), "mix-streams")


def slots(plan: DataFrame, block_words: int) -> DataFrame:
    """The schedule: slot, key, turn (0, 1, ... within the source), block and the words to take up to.

    ``plan`` has key, source_size and target per source.  A source whose target is p whole
    passes and a rest gets all its blocks p times, then the first blocks up to the rest.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    plan = (plan.where("source_size > 0")
            .withColumn("words", F.round("target").cast("long"))
            .withColumn("passes", F.expr("words div source_size"))
            .withColumn("rest", F.col("words") % F.col("source_size"))
            .withColumn("blocks", blocks)
            .withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / block_words)))
    before = Window.orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    plan = plan.withColumn("first", F.coalesce(F.sum("slots").over(before), F.lit(0)))
    total = plan.agg(F.sum("slots")).first()[0] or 0
    bits = max(1, (int(total) - 1).bit_length()) if total else 1
    length = 1 << SLOTS_BITS
    points = (plan.where("slots > 0")
              .withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(slots - 1) div {length}"))))
              .repartition("key", "_part")
              .withColumn("_point", F.explode(F.sequence(
                  F.col("first") + F.col("_part") * length,
                  F.col("first") + F.least((F.col("_part") + 1) * length, F.col("slots")) - 1))))
    # Point j / 2**bits of the cumulative weights belongs to the slot whose reversed bits are j.
    turned = F.conv(F.reverse(F.lpad(F.bin("_point"), bits, "0")), 2, 10).cast("long")
    ranked = _running(points.select("key", "source_size", "passes", "rest", "blocks", turned.alias("slot")),
                      F.shiftright("slot", SLOTS_BITS), ["slot"], F.lit(1), "turn")
    last = F.expr("turn div blocks") == F.col("passes")
    return ranked.select("slot", "key", "turn", (F.col("turn") % F.col("blocks")).alias("block"),
                         F.when(last, F.col("rest")).otherwise(F.col("source_size")).alias("until"))


def mix(placed: DataFrame, plan: DataFrame, block_words: int = 256) -> DataFrame:
    """The mix, one row per slot and document piece in it.

    ``placed`` comes from ``streams``; ``plan`` has key, source_size and target.  Returns
    slot (reading order), turn, key, start, doc_id, size, first_word and words: take that
    many words of the document from that word on.  Each source gives exactly its target,
    rounded to whole words; documents without words take no part.
    """
    first, end = F.col("start"), F.col("start") + F.col("size")
    pieces = (placed.where("size > 0")
              .withColumn("block", F.explode(F.sequence(F.expr(f"start div {block_words}"),
                                                        F.expr(f"(start + size - 1) div {block_words}"))))
              .withColumn("_from", F.greatest(first, F.col("block") * block_words))
              .withColumn("_to", F.least(end, (F.col("block") + 1) * block_words)))
    words = F.least("_to", "until") - F.col("_from")
    return (slots(plan, block_words).join(pieces, ["key", "block"]).where(words > 0)
            .select("slot", "turn", "key", "start", "doc_id", "size",
                    (F.col("_from") - F.col("start")).alias("first_word"), words.alias("words")))


def source_sizes(placed: DataFrame) -> DataFrame:
    """One row per source: key, source, source_size."""
    return stored(placed.groupBy("key", "source").agg(F.sum("size").alias("source_size")), "mix-sources")


def words_taken(placed: DataFrame, plan: DataFrame, block_words: int = 256) -> DataFrame:
    """doc_id, source, size, source_size, target and taken: the words of each document in the mix."""
    taken = (mix(placed, plan, block_words).groupBy("key", "start", "size")
             .agg(F.sum("words").alias("taken")))
    return (placed.join(taken, ["key", "start", "size"], "left")
            .join(plan.select("key", "source_size", "target"), "key")
            .select("doc_id", "source", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))
