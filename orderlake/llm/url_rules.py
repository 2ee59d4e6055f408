"""Judge URLs by pattern rules that are looked up by a token instead of all being tried.

Each rule names literal tokens that every URL it matches must hold.  The index keeps a rule
under the one that is rarest among the URLs at hand.  A URL's own tokens fetch its candidate
rules, and only those run their regular expression.  Everything is built-in functions.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_RULES = 100_000  # up to so many rules are sent to every executor
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``pattern`` is searched in host + path; ``literals`` are whole tokens of every match."""

    name: str | None
    verdict: str
    pattern: str
    literals: list[str]
    rank: int  # the matching rule of the highest rank decides


def site_rule(verdict: str, host: str, path: str) -> Rule:
    """A rule for a host with all its subdomains and every path that starts with ``path``."""
    name = host + path
    return Rule(name, verdict, rf"^(?:[^/]*\.)?{re.escape(name)}", re.findall("[a-z0-9]+", host), 1000 + len(name))


def host_word_rule(verdict: str, word: str) -> Rule:
    """An unnamed rule for hosts that hold ``word`` between dots or hyphens; any site rule outranks it."""
    return Rule(None, verdict, rf"^(?:[^/]*[.-])?{re.escape(word)}[.-]", [word], len(word))


def host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule (its name) and verdict; existing columns of these names go.

    Each distinct URL is judged once.  A null URL and one without ``://`` have an empty host
    and path.  Where no rule matches, the verdict is ``default``.
    """
    spark = pages.sparkSession
    table = spark.createDataFrame(rules or [Rule(None, default, "^$", [""], 0)],
                                  "name string, verdict string, pattern string, literals array<string>, rank long")
    if len(rules) <= BROADCAST_RULES:
        table = F.broadcast(table)
    urls = (pages.select(F.col("url").alias("_url")).distinct()
            .select("_url", F.concat(host(F.col("_url")), path(F.col("_url"))).alias("_address")))
    tokens = urls.select("_url", "_address", F.explode(F.array_distinct(F.split(
        F.translate("_address", UPPER, LOWER), "[^a-z0-9]+"))).alias("_token"))
    literals = table.select("pattern", F.explode("literals").alias("_token"))
    counts = tokens.join(literals.select("_token").distinct(), "_token", "left_semi").groupBy("_token").count()
    index = (literals.join(counts, "_token", "left")
             .groupBy("pattern").agg(F.min_by("_token", F.struct(F.coalesce("count", F.lit(0)), "_token")).alias("_token"))
             .join(table, "pattern"))
    if len(rules) <= BROADCAST_RULES:
        index = F.broadcast(index)
    found = (tokens.join(index, "_token").where(F.expr("_address rlike pattern"))
             .groupBy("_url").agg(F.max_by(F.struct("name", "verdict"), F.struct("rank", "pattern")).alias("_found")))
    kept = pages.drop("host", "path", "rule", "verdict")
    return (kept.join(found, kept["url"].eqNullSafe(found["_url"]), "left")
            .select(kept["*"], host(kept["url"]).alias("host"), path(kept["url"]).alias("path"),
                    F.col("_found.name").alias("rule"),
                    F.coalesce("_found.verdict", F.lit(default)).alias("verdict")))
