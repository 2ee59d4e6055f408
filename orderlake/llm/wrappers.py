"""Main text of web pages by wrappers: union-free regular expressions inferred from the pages of a host.

A page becomes a tree of block elements with runs of text.  The trees of a host's pages are aligned one
after another into one expression: an element that some pages lack becomes optional, elements that recur
become a repeated group, and texts that differ become a slot, while a text that is the same on all its
pages is part of the template.  In the written form ``?`` marks optional elements, ``( )+`` repeated
groups, ``#`` slots and ``=`` template texts, as in ``div.page(p.tip(=)? h1(#) (p(#) ul(li(#))?)+)``.

Wrappers of parts of a host are wrappers again and align the same way, so a host of any size is inferred
in many tasks.
"""

from __future__ import annotations

import html as references
import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.storage import stored

FAN_IN = 64  # wrappers aligned by one task
HOSTS_AT_ONCE = 4096  # hosts a task keeps wrappers for before it hands them on
SPREAD = 32  # parts that a host's pages are dealt to
MOST_DEPTH = 60  # deeper elements count as part of the one at this depth
TEMPLATE_PAGES = 3  # a text counts as template text if so many pages have it and none another

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|math|textarea|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|<[a-z/!?][^>]*>", re.S | re.I)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

# Elements that start a block of text, and which open elements the start of another one ends.
BLOCKS = set("address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure "
             "footer form h1 h2 h3 h4 h5 h6 head header hgroup html label legend li main menu nav ol optgroup option p pre search "
             "section select summary table tbody td tfoot th thead title tr ul".split())
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"},
        "tbody": {"td", "th", "tr", "thead", "tbody"}, "option": {"option"}, "body": {"head", "title"}}

# Elements, and words of their class, id or role, that hold no part of an article.
ASIDE_TAGS = set("aside button dialog footer form head header menu nav search select title".split())
ASIDE_WORDS = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
                  "form gdpr header login masthead menu nav navbar navigation newsletter notice pagination popup promo related replies "
                  "respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
INSIDE_ARTICLE = {"header"}  # an article's own header is part of it


class Text(NamedTuple):
    path: tuple[str, ...]  # labels of the elements around it, outermost first
    text: str
    linked: int  # characters inside links
    kept: int  # how many of the elements around it were open at the text before, too


def _label(tag: str, attributes: str) -> str:
    names = {w for found in NAMES.findall(attributes) for w in re.findall(r"[a-z]{2,}", found.lower())} if attributes else ()
    return ".".join([tag, *sorted(names)])


def parse(html: str) -> list[Text]:
    """The page's runs of text in order, each with the block elements around it."""
    texts, stack = [], []
    run, linked, in_link, kept = [], 0, False, 0

    def flush() -> None:
        nonlocal linked, kept
        text = " ".join("".join(run).split())
        if text:
            texts.append(Text(tuple(stack[:MOST_DEPTH]), text, min(linked, len(text)), kept))
            kept = len(stack)
        run.clear()
        linked = 0

    at = 0
    for found in MARKUP.finditer(html):
        if found.start() > at:
            run.append(references.unescape(html[at: found.start()]))
            linked += len(run[-1]) * in_link
        at = found.end()
        closing, tag, attributes = found.group(2, 3, 4)
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not closing
        elif tag in ("br", "hr"):
            run.append(" ")
        label = tag if closing else _label(tag, attributes)
        if closing:
            place = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].split(".", 1)[0] == tag), None)
            if place is not None or tag in BLOCKS:
                flush()
            if place is not None:
                del stack[place:]
        elif tag in BLOCKS:
            flush()
            while stack and (stack[-1].split(".", 1)[0] in ENDS.get(tag, ()) or stack[-1].split(".", 1)[0] == "p"):
                stack.pop()
            kept = min(kept, len(stack))
            stack.append(label)
        elif tag in ("span", "a", "ins") and not ASIDE_WORDS.isdisjoint(label.split(".")[1:]):
            flush()
            stack.append(label)
        kept = min(kept, len(stack))
    run.append(references.unescape(html[at:]))
    flush()
    return texts


# A wrapper is [label, optional, groups, items]: the items are wrappers with distinct labels, in order, and
# groups lists the first and last place of every repeated group.  A text's wrapper has the label "#" and,
# for items, [pages, characters, linked characters, smallest hash, largest hash].

def _add_text(a: list, b: list) -> list:
    return [a[0] + b[0], a[1] + b[1], a[2] + b[2], min(a[3], b[3]), max(a[4], b[4])]


def _combine(items: list[list], groups: list[list[int]]) -> tuple[list[list], list[list[int]]]:
    """Make labels distinct: everything between the first and last item of a label becomes a repeated group."""
    last = {item[0]: i for i, item in enumerate(items)}
    first = {item[0]: i for i, item in reversed(list(enumerate(items)))}
    spans = sorted([list(g) for g in groups] + [[first[label], last[label]] for label in last if first[label] < last[label]])
    merged = []
    for span in spans:
        if merged and span[0] <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], span[1])
        else:
            merged.append(span)
    for a, b in merged:  # what not every round of a group has is optional
        times = Counter(item[0] for item in items[a: b + 1])
        for item in items[a: b + 1]:
            item[1] = item[1] or times[item[0]] < max(times.values())
    out, place, at = [], {}, []
    for item in items:
        if item[0] in place:
            known = place[item[0]]
            out[known] = align(out[known], item)
        else:
            place[item[0]] = len(out)
            out.append(item)
        at.append(place[item[0]])
    return out, [[min(at[a: b + 1]), max(at[a: b + 1])] for a, b in merged]


def align(a: list, b: list) -> list:
    """The wrapper of everything that two wrappers of the same label stand for."""
    optional = a[1] or b[1]
    if a[0] == "#":
        return ["#", optional, [], _add_text(a[3], b[3])]
    labels_a, labels_b = [i[0] for i in a[3]], [i[0] for i in b[3]]
    if labels_a == labels_b and a[2] == b[2]:
        return [a[0], optional, a[2], [align(x, y) for x, y in zip(a[3], b[3])]]
    items, place_a, place_b = [], {}, {}
    for step, i, j, k, m in SequenceMatcher(None, labels_a, labels_b, autojunk=False).get_opcodes():
        if step == "equal":
            for x, y in zip(range(i, j), range(k, m)):
                place_a[x] = place_b[y] = len(items)
                items.append(align(a[3][x], b[3][y]))
        else:
            for side, place, part in ((a, place_a, range(i, j)), (b, place_b, range(k, m))):
                for x in part:
                    place[x] = len(items)
                    items.append([side[3][x][0], True, *side[3][x][2:]])
    groups = [[place[x], place[y]] for side, place in ((a, place_a), (b, place_b)) for x, y in side[2]]
    items, groups = _combine(items, groups)
    return [a[0], optional, groups, items]


def wrapper(texts: Iterable[Text]) -> list:
    """The wrapper of one page."""
    root = ["", False, [], []]
    open_items = [root]
    for path, text, linked, kept in texts:
        del open_items[kept + 1:]
        for label in path[len(open_items) - 1:]:
            open_items[-1][3].append([label, False, [], []])
            open_items.append(open_items[-1][3][-1])
        digest = crc32(text.encode("utf-8", "replace"))
        open_items[-1][3].append(["#", False, [], [1, len(text), linked, digest, digest]])
    return _distinct(root)


def _distinct(item: list) -> list:
    if item[0] == "#":
        return item
    return [item[0], item[1], *reversed(_combine([_distinct(i) for i in item[3]], item[2]))]


def written(item: list) -> str:
    """The wrapper as text (see above)."""
    if item[0] == "#":
        return ("=" if _template(item[3]) else "#") + "?" * item[1]
    parts = [written(i) for i in item[3]]
    for first, last in item[2]:
        parts[first] = "(" + parts[first]
        parts[last] += ")+"
    inside = " ".join(parts)
    return (f"{item[0]}({inside})" if item[0] else inside) + "?" * item[1]


def _template(figures: list) -> bool:
    return figures[0] >= TEMPLATE_PAGES and figures[3] == figures[4]


@lru_cache(maxsize=256)
def _slots(text: str) -> dict[tuple[str, ...], list]:
    """Figures of all texts of a stored wrapper by the labels around them."""
    out, todo = {}, [((), json.loads(text))]
    while todo:
        path, item = todo.pop()
        for inner in item[3]:
            if inner[0] == "#":
                out[path] = inner[3]
            else:
                todo.append(((*path, inner[0]), inner))
    return out


def _is_aside(path: tuple[str, ...], allowed: set[str]) -> bool:
    for label in path:
        tag, *names = label.split(".")
        if tag in ASIDE_TAGS - allowed or (tag not in ("html", "body") and not (ASIDE_WORDS - allowed).isdisjoint(names)):
            return True
    return False


def main_text(html: str | None, host_wrapper: str | None) -> str:
    """The article's blocks of text, joined by two line feeds.

    If the page marks an article or main part, everything in it counts but menus, notices, forms, adverts
    and comments.  Otherwise texts count that the host's wrapper has as slots and that are not mostly links.
    """
    texts = parse(html or "")
    for mark in ("article", "main"):
        inside = []
        for text in texts:
            place = next((i for i, label in enumerate(text.path) if label.split(".", 1)[0] == mark
                          and not _is_aside((label,), INSIDE_ARTICLE)), None)
            if place is not None and not _is_aside(text.path[place + 1:], INSIDE_ARTICLE):
                inside.append(text.text)
        if inside:
            return "\n\n".join(inside)
    texts = [t for t in texts if not _is_aside(t.path, set())]
    slots = _slots(host_wrapper) if host_wrapper else {}
    kept = []
    for text in texts:
        figures = slots.get(text.path, [1, len(text.text), text.linked, 0, 0])
        if not _template(figures) and figures[2] * 2 <= figures[1]:
            kept.append(text.text)
    # Where nothing differs between pages, they are copies of one article.
    return "\n\n".join(kept or [t.text for t in texts if t.linked * 2 <= len(t.text)])


def _partial_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """host and wrapper for the pages of a task."""
    known: dict[str, list] = {}

    def out() -> pa.RecordBatch:
        rows = [json.dumps(w, separators=(",", ":")) for w in known.values()]
        return pa.RecordBatch.from_arrays([pa.array(list(known), pa.string()), pa.array(rows, pa.string())], ["host", "wrapper"])

    for batch in batches:
        for host, html in zip(batch.column("host"), batch.column("html")):
            host, found = host.as_py(), wrapper(parse(html.as_py() or ""))
            known[host] = align(known[host], found) if host in known else found
            if len(known) >= HOSTS_AT_ONCE:
                yield out()
                known.clear()
    yield out()


def _align_all(key: tuple, table: pa.Table) -> pa.Table:
    whole = None
    for text in sorted(table.column("wrapper").to_pylist()):
        found = json.loads(text)
        whole = found if whole is None else align(whole, found)
    return pa.table({"host": table.column("host").slice(0, 1), "wrapper": [json.dumps(whole, separators=(",", ":"))]})


def host_of(url) -> F.Column:
    """The part of a URL between :// and the next /, ? or #, in lower case; null without one."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^.*?://([^/?#]*)", 1)), F.lit(""))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """host and wrapper (JSON) of every host in ``pages`` (host, html)."""
    rows = stored(pages.where("host is not null").select("host", "html").mapInArrow(_partial_wrappers, "host string, wrapper string"), "wrappers")
    while True:
        most = rows.groupBy("host").count().agg(F.max("count")).first()[0] or 0
        if most <= 1:
            return rows
        parts = F.pmod(F.xxhash64("wrapper"), F.lit(-(-most // FAN_IN)))
        rows = stored(rows.groupBy("host", parts.alias("part")).applyInArrow(_align_all, "host string, wrapper string"), "wrappers")


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text (the article, '' if there is none) and n_chars of every row of ``pages`` (page_id, url, html).

    Null pages count as empty.  Pages without a host are judged by themselves.  Rows with equal ids stay
    apart, and other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    known = infer_wrappers(pages).select("host", "wrapper", parts.alias("part"))
    pages = pages.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(SPREAD)).cast("int"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), w.as_py()) for html, w in zip(batch.column("html"), batch.column("wrapper"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    page_id = pages.schema["page_id"].dataType.simpleString()
    return (pages.join(known.hint("shuffle_hash"), ["host", "part"], "left").select("page_id", "url", "html", "wrapper")
            .mapInArrow(run, f"page_id {page_id}, url string, text string, n_chars long"))
