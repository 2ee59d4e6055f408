"""Parse raw landed CSV lines into typed feed rows, and flag malformed lines.

Landed files arrive as line records (source_file, line_no, feed, line,
landed_at).  Parsing is written with built-in expressions only, so it runs
inside whole-stage code generation on batch and streaming input alike:

* line 1 of a file is its header and empty lines are skipped; a trailing
  carriage return is not data;
* Spark's CSV parser splits the fields: commas inside double quotes are data, and
  doubled quotes in a quoted field stand for one;
* fields bind to columns by position: missing ones are null, extra ones ignored,
  an empty field (quoted or not) is null, and a value that does not parse (or overflows) is null
  while the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.schemas import FEED_COLUMNS, ORIGIN_COLUMNS

CSV_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_other_count", "quote": '"', "escape": '"'}

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$"


def line_text(line: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(line, r"\r$", "")


def split_fields(text: Column, feed: str) -> Column:
    """The line's fields as ``values``, and ``fits``: whether there are as many as the feed has columns."""
    names = [n for n, _ in FEED_COLUMNS[feed]]
    fields = F.from_csv(text, ", ".join(f"`{n}` string" for n in [*names, "_other_count"]), CSV_OPTIONS)
    return F.struct(F.array(*[fields[n] for n in names]).alias("values"), fields["_other_count"].isNull().alias("fits"))


def parse_value(text: Column, type_name: str) -> Column:
    """Typed value of a field's text; null when empty, unparsable or out of range."""
    if type_name == "string":
        return text
    if type_name in ("bigint", "int"):
        return F.when(text.rlike(_INTEGER), text.try_cast(type_name))
    if type_name == "double":
        value = text.try_cast("double")
        return F.when(text.rlike(_DECIMAL) & (F.abs(value) < float("inf")), value)
    if type_name == "boolean":
        low = F.lower(text)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    if type_name == "date":
        return F.when(text.rlike(_DATE), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))
    if type_name == "timestamp":
        spaced = F.regexp_replace(text, "T", " ")
        full = F.when(F.length(spaced) == 10, F.concat(spaced, F.lit(" 00:00:00"))).otherwise(spaced)
        # The explicit zone makes the reading independent of the session time zone.
        return F.when(text.rlike(_TIMESTAMP), F.concat(full, F.lit("Z")).try_cast("timestamp"))
    raise ValueError(f"unsupported column type {type_name}")


def value_ok(text: Column, type_name: str) -> Column:
    """True when a field is empty or parses as its column type."""
    return text.isNull() | parse_value(text, type_name).isNotNull()


def data_lines(lines: DataFrame, feed: str | None = None) -> DataFrame:
    """Line records that carry data: not a header, not empty once the CR is gone."""
    out = lines.where(F.col("line_no") > 1)
    if feed is not None:
        out = out.where(F.col("feed") == feed)
    return out.where(line_text(F.col("line")) != "")


def field_values(lines: DataFrame, feeds: list[str]) -> DataFrame:
    """Adds ``_v``: the fields of each line, split by its feed's columns.

    The one-element explode keeps later expressions from splitting the line again.
    """
    text = line_text(F.col("line"))
    fields = None
    for feed in feeds:
        split = split_fields(text, feed)
        fields = F.when(F.col("feed") == feed, split) if fields is None else fields.when(F.col("feed") == feed, split)
    return lines.withColumn("_v", F.explode(F.array(fields)))


def parse_feed_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Typed rows of one feed from its line records, origin columns copied."""
    values = field_values(data_lines(lines, feed), [feed])
    typed = [parse_value(F.try_element_at(F.col("_v.values"), F.lit(i + 1)), t).alias(n)
             for i, (n, t) in enumerate(FEED_COLUMNS[feed])]
    return values.select(*typed, *[F.col(c) for c, _ in ORIGIN_COLUMNS])


def quarantine(lines: DataFrame) -> DataFrame:
    """Malformed data lines with a reason: 'field_count' or 'bad_value'.

    One pass over the line records: the columns and the type checks are chosen by the line's feed.  Bronze still receives these lines (with
    nulls); this report lists them.
    """
    values = field_values(data_lines(lines).where(F.col("feed").isin(*FEED_COLUMNS)), list(FEED_COLUMNS))
    all_ok = None
    for feed, cols in FEED_COLUMNS.items():
        ok = None
        for i, (_, t) in enumerate(cols):
            check = value_ok(F.try_element_at(F.col("_v.values"), F.lit(i + 1)), t)
            ok = check if ok is None else ok & check
        is_feed = F.col("feed") == feed
        all_ok = F.when(is_feed, ok) if all_ok is None else all_ok.when(is_feed, ok)
    reason = (F.when(~F.col("_v.fits"), F.lit("field_count"))
              .when(~all_ok, F.lit("bad_value")))
    return (values.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("source_file", "line_no", "feed", "line", "reason"))
