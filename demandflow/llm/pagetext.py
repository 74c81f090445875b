"""Main text of web pages by wrapper inference.

Pages of one host come from a template.  Its *wrapper* is a regular expression
without unions over tags, fixed texts and text slots that all of the host's
pages match.  A text that most of the host's pages share is fixed; any other
fills a slot.  The wrapper is inferred by alignment: start from one page's
token stream, align the next, and resolve each mismatch into an optional or a
repeated group.  The stretch of the wrapper that holds the slots, apart from
links and page furniture, then marks the article on every page.  Tag and class
names only narrow it down.

Pages are first reduced to their token streams with repetitions folded; a host
has few different ones however many pages it has, so Spark counts them down to
distinct streams before any are aligned.  These are aligned in groups of
bounded size, and the groups' wrappers are aligned with each other in turn.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from html import unescape
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from demandflow.llm.common import read_corpus, stage

# Elements whose content is no text of the page.
RAW = "script|style|noscript|template|svg|iframe|textarea|title"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>",
    re.S | re.I,
)
# Elements that stand in a line of text.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
BREAK = "br"
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
ASIDE = set("nav footer aside form menu dialog button select".split())
# Whole class names, ids and roles.
ASIDE_NAMES = re.compile(
    r"(?<!\S)(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|form|menu|modal|nav\w*|newsletter"
    r"|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?!\S)", re.I)
MAIN = {"article", "main"}
ARTICLE_NAMES = re.compile(r"(?<!\S)(?:article|entry|post|story|(?:article|entry|main|post|story)[_-](?:body|content|text))(?!\S)", re.I)
MAIN_NAMES = re.compile(r"(?<!\S)(?:content|main)(?!\S)", re.I)  # may hold more than the article
NEVER_ASIDE = MAIN | {"body", "html"}
HEADING = re.compile("h[1-6]$")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
TEXT = "#"
# Elements that end an open paragraph, and those that end an open element of their kind; neither looks beyond the third set.
ENDS_P = set("address article aside blockquote center details dialog div dl dd dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
             "header hr li main menu nav ol p pre section table ul".split())
CELLS, ROWS = {"td", "th"}, {"td", "th", "tr"}
ENDS_LIKE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "td": CELLS, "th": CELLS, "tr": ROWS} | dict.fromkeys(
    ("thead", "tbody", "tfoot"), ROWS | {"thead", "tbody", "tfoot"})
BOUNDS = {"p": CELLS | {"button", "caption", "table"}} | dict.fromkeys(("li", "dt", "dd"), set("ul ol menu dl table".split()))
# Streams or wrappers that one task aligns.
ALIGNED_AT_ONCE = 200


def text_key(text: str) -> int:
    """Signed 64-bit hash of a text, whatever its white space; never 0."""
    return xxhash.xxh3_64_intdigest(" ".join(text.split()).encode("utf-8", "surrogatepass")) - (1 << 63) or 1


def tokens_of(html: str | None, fixed: frozenset[int] = frozenset()) -> list[tuple[str, str]]:
    """Tags and texts of a page as (token, text).

    A tag's token is its name; ``:aside``, ``:article`` or ``:main`` is added when
    its class, id or role says that it holds page furniture, the article, or the
    article among other things.
    Comments, scripts and the like leave no token.  Texts whose key is among
    ``fixed`` have it in their token; all others have the same one.
    """
    def token(text: str) -> str:
        return f"={key};" if fixed and (key := text_key(text)) in fixed else TEXT

    found, at, html = [], 0, html or ""
    for m in MARKUP.finditer(html):
        text = html[at : m.start()]
        if text and not text.isspace():
            found.append((token(text), text))
        elif text:
            found.append(("", text))
        at = m.end()
        if m[3]:
            name, role = m[3].lower(), ""
            if m[4] and not m[2]:
                names = " ".join(a or b or c for a, b, c in NAMES.findall(m[4]))
                if name not in ASIDE and (by_name := ARTICLE_NAMES.search(names) or MAIN_NAMES.search(names)):
                    role = ":article" if by_name.re is ARTICLE_NAMES else ":main"
                elif name not in NEVER_ASIDE and ASIDE_NAMES.search(names):
                    role = ":aside"
            found.append((f"<{m[2]}{name}{role}>", ""))
    if html[at:].strip():
        found.append((token(html[at:]), html[at:]))
    return found


class OpenElements(list):
    """The elements around a place in a page, as (name, token number, whether it is furniture).

    Elements without an end tag end as in HTML: at the next of their kind, or with the element around them.
    """

    def read(self, token: str, number: int) -> None:
        name, _, role = token.strip("</>").partition(":")
        if token.startswith("</"):
            self._end({name}, BOUNDS.get(name, set() if name in {"table", *ENDS_LIKE} else CELLS), alone=name in INLINE)
            return
        if name in ENDS_P:
            self._end({"p"}, BOUNDS["p"])
        if name in ENDS_LIKE:
            self._end(ENDS_LIKE[name], BOUNDS.get(name, {"table", "select"}))
        if name not in EMPTY:
            self.append((name, number, name in ASIDE or role == "aside"))

    def _end(self, names: set[str], bounds: set[str], alone: bool = False) -> None:
        found = None
        for k in range(len(self) - 1, -1, -1):
            if self[k][0] in names:
                found = k
                if len(names) == 1:
                    break
            elif self[k][0] in bounds:
                break
        if found is not None:
            del self[found : found + 1 if alone else None]

    def aside(self) -> bool:
        return any(x[2] for x in self)


class Symbols(dict):
    """One character per token or repeated group, so that streams are strings."""

    def __init__(self):
        super().__init__()
        self.meaning: list = []

    def __missing__(self, item) -> str:
        self.meaning.append(item)
        symbol = self[item] = chr(0x100 + len(self.meaning) - 1)
        return symbol

    def spell(self, stream: str) -> list:
        """The stream as nested lists: a list within is a repeated group."""
        items = [self.meaning[ord(c) - 0x100] for c in stream]
        return [["+", *self.spell(x[1])] if isinstance(x, tuple) else x for x in items]


REPEATED = re.compile(r"(.{1,16}?)\1+", re.S)


def folded_stream(html: str | None, fixed: frozenset[int] = frozenset()) -> str:
    """The page's token stream with every repetition as one group, as JSON."""
    symbols = Symbols()
    stream, before = "".join(symbols[t] for t, _ in tokens_of(html, fixed) if t), ""
    while stream != before:
        before, stream = stream, REPEATED.sub(lambda m: symbols[("+", m[1])], stream)
    return json.dumps(symbols.spell(stream), separators=(",", ":"))


def _frozen(items: list) -> tuple:
    return tuple(_frozen(x) if isinstance(x, list) else x for x in items)


def _grouped_like(stream: list, other: list) -> list:
    """``stream`` with what ``other`` has as a repeated or optional group put into such a group."""
    for group in {x: None for x in other if isinstance(x, tuple)}:
        unit, out, at = list(group[1:]), [], 0
        while at < len(stream):
            if stream[at : at + len(unit)] == unit:
                if not out or out[-1] != group:
                    out.append(group)
                at += len(unit)
            else:
                out.append(stream[at])
                at += 1
        stream = out
    return stream


def _optional(items: list) -> list:
    if not items:
        return []
    if len(items) == 1 and isinstance(items[0], tuple) and items[0][0] == "?":
        return items
    return [("?", *items)]


def align(wrapper: list, stream: list) -> list:
    """The wrapper generalised so that it matches ``stream`` too."""
    stream = _grouped_like(stream, wrapper)
    wrapper = _grouped_like(wrapper, stream)
    merged: list = []
    for kind, a, b, c, d in SequenceMatcher(None, wrapper, stream, autojunk=False).get_opcodes():
        parts = wrapper[a:b] if kind == "equal" else _optional(wrapper[a:b]) + _optional(stream[c:d])
        for part in parts:
            unit = part[1:] if isinstance(part, tuple) else (part,)
            last = merged[-1][1:] if merged and isinstance(merged[-1], tuple) else None
            if last == unit and isinstance(part, tuple):  # an optional group beside its like is a repetition
                merged[-1] = ("?", ("+", *unit)) if merged[-1][0] == part[0] == "?" else ("+", *unit)
            else:
                merged.append(part)
    return merged


def infer_wrapper(streams: list[str]) -> str:
    """The wrapper of several folded streams or wrappers, in JSON."""
    parsed = [list(_frozen(json.loads(x))) for x in streams]
    wrapper = parsed[0]
    for stream in parsed[1:]:
        if stream != wrapper:
            wrapper = align(wrapper, stream)
    return json.dumps(wrapper, separators=(",", ":"))


def _flat(item: str | list) -> Iterator[str]:
    if isinstance(item, str):
        yield item
    else:
        for part in item[1:]:
            yield from _flat(part)


def article_span(items: list) -> tuple[int, int, bool] | None:
    """First item of the article, the one after its last, and whether one element is the article; None without slots.

    The article reaches from the first to the last slot outside links and
    furniture.  Elements named as the article narrow it down if they hold such
    slots.
    """
    around, slots, inside = OpenElements(), [], {True: [], False: []}
    ends: dict[int, int] = {}
    named: dict[int, tuple[int, bool]] = {}
    number = 0
    for k, item in enumerate(items):
        for token in _flat(item):
            number += 1
            if token == TEXT:
                names = {x[0] for x in around}
                if not around.aside() and not names & {"a", "head"}:
                    slots.append(k)
                    for _, opened, _ in around:
                        if opened in named:
                            inside[named[opened][1]].append(opened)
            elif token.startswith("<"):
                around.read(token, number)
                name, _, role = token[1:-1].partition(":")
                if name in MAIN or role in ("article", "main"):
                    named[number] = k, name in MAIN or role == "article"
            for _, opened, _ in around:
                if opened in named:
                    ends[opened] = k
    for by_element in (True, False):
        if found := set(inside[by_element]):
            last = max(ends[x] for x in found)
            return min(named[x][0] for x in found), min(last + 2, len(items)), by_element
    return (slots[0], slots[-1] + 1, False) if slots else None


@lru_cache(maxsize=4096)
def wrapper_pattern(wrapper: str) -> re.Pattern:
    """The wrapper as a pattern over joined tokens; group ``article`` or ``slots`` is the article.

    Groups are possessive: a match takes time in proportion to the page.
    """
    def spell(items: list) -> str:
        return "".join(re.escape(x) if isinstance(x, str) else f"(?:{spell(x[1:])}){x[0]}+" for x in items)

    items = json.loads(wrapper)
    span = article_span(items)
    if span is None:
        return re.compile(spell(items))
    first, end, by_element = span
    return re.compile(f"{spell(items[:first])}(?P<{'article' if by_element else 'slots'}>{spell(items[first:end])}){spell(items[end:])}")


@lru_cache(maxsize=4096)
def fixed_texts(wrapper: str | None) -> frozenset[int]:
    """Keys of the texts that the wrapper holds as fixed."""
    return frozenset(int(x) for x in re.findall(r'"=(-?\d+);"', wrapper or ""))


def _main_span(tokens: list[tuple[str, str]], wrapper: str | None) -> tuple[int, int, bool]:
    """First token of the article, the one after its last, and whether fixed texts belong to it."""
    match = wrapper_pattern(wrapper).fullmatch("".join(t for t, _ in tokens)) if wrapper else None
    if match and match.re.groupindex:
        (group,) = match.re.groupindex
        ends = list(accumulate(len(t) for t, _ in tokens))
        if TEXT in match[group] or group == "article" and match[group]:
            return bisect_left(ends, match.start(group) + 1), bisect_left(ends, match.end(group)) + 1, group == "article"
    return article_span([t for t, _ in tokens]) or (0, len(tokens), False)


def extract_text(html: str | None, wrapper: str | None) -> str:
    """The article's blocks, one per line, without page furniture inside it.

    Outside an element that is the article, blocks of only fixed text are
    furniture too, but for headings right before a block that stays.  White
    space in a block becomes one space.  Empty if there is no text.
    """
    tokens = tokens_of(html, fixed_texts(wrapper))
    if not any(t == TEXT for t, _ in tokens):  # nothing tells this page's own text from the template
        tokens, wrapper = tokens_of(html), None
    first, end, whole = _main_span(tokens, wrapper)
    around, blocks, own, heads = OpenElements(), [[]], [whole], [False]
    for number, (token, text) in enumerate(tokens[first:end]):
        if not token.startswith("<"):
            if not around.aside() and not any(x[0] == "head" or x[0] == "header" and first == 0 for x in around):
                blocks[-1].append(text)
                own[-1] |= token == TEXT
                heads[-1] |= any(HEADING.match(x[0]) for x in around)
            continue
        around.read(token, number)
        name = token.strip("</>").partition(":")[0]
        if name not in INLINE:
            blocks.append([])
            own.append(whole)
            heads.append(False)
        elif name == BREAK:
            blocks[-1].append(" ")
    lines, stays = [], False
    for block, keep, heading in zip(reversed(blocks), reversed(own), reversed(heads)):
        if line := " ".join(unescape("".join(block)).split()):
            stays = keep or heading and stays
            lines += [line] * stays
    return "\n".join(reversed(lines))


def host_of(url: Column) -> Column:
    """Lower-case host of a URL; empty for null or none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def shared_texts(pages: DataFrame) -> DataFrame:
    """``host`` and ``fixed``: keys of the texts on more than half of a host's pages, copies of one page aside."""
    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[tuple[str, int], list[int]] = {}
            for host, html in zip(batch["host"], batch["html"]):
                page = text_key(html)
                for key in {text_key(text) for token, text in tokens_of(html) if token == TEXT} | {0}:  # 0 counts the pages
                    seen = found.setdefault((host, key), [0, page, page])
                    seen[:] = seen[0] + 1, min(seen[1], page), max(seen[2], page)
            yield pd.DataFrame([(*k, *v) for k, v in found.items()], columns=["host", "text", "pages", "least", "most"])

    counts = pages.mapInPandas(tally, "host string, text long, pages long, least long, most long").groupBy("host", "text").agg(
        F.sum("pages").alias("pages"), F.min("least").alias("least"), F.max("most").alias("most"))
    counts = stage(counts.where("text = 0 or least < most"), "shared_texts")
    totals = counts.where("text = 0").select("host", F.col("pages").alias("total"))
    return stage(counts.where("text != 0").join(totals, "host").where("pages * 2 > total").groupBy("host").agg(F.collect_set("text").alias("fixed")), "fixed_texts")


def host_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``host`` and ``wrapper``: one inferred from all pages of each host."""
    @pandas_udf("string")
    def folded(html: pd.Series, fixed: pd.Series) -> pd.Series:
        return pd.Series([folded_stream(h, frozenset() if f is None else frozenset(f.tolist())) for h, f in zip(html, fixed)], dtype=object)

    known = pages.where(F.col(html_col).isNotNull()).select(host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))
    streams = known.join(shared_texts(known), "host", "left").select("host", folded("html", "fixed").alias("wrapper"))
    left = stage(streams.groupBy("host", "wrapper").agg(F.count("*").alias("pages")), "token_streams")

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["pages", "wrapper"], ascending=[False, True])
        return pd.DataFrame({"host": group["host"].iloc[:1], "wrapper": [infer_wrapper(list(group["wrapper"]))], "pages": [group["pages"].sum()]})

    while True:
        most = left.groupBy("host").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 0
        if most <= 1:
            return left.select("host", "wrapper")
        turns = -(-most // ALIGNED_AT_ONCE)
        part = F.pmod(F.xxhash64("wrapper"), F.lit(turns)).alias("part")
        left = stage(left.groupBy("host", part).applyInPandas(merge, "host string, wrapper string, pages long"), "wrappers")


def page_texts(pages: DataFrame, url_col: str = "url", html_col: str = "html", text_col: str = "main_text") -> DataFrame:
    """``pages`` with the main text of each page; null pages have an empty one."""
    wrappers = host_wrappers(pages, url_col, html_col).toDF("_host", "_wrapper")

    @pandas_udf("string")
    def extracted(html: pd.Series, wrapper: pd.Series) -> pd.Series:
        return pd.Series([extract_text(h, w) for h, w in zip(html, wrapper)], dtype=object)

    with_wrapper = pages.join(wrappers, host_of(F.col(url_col)) == F.col("_host"), "left")
    return with_wrapper.withColumn(text_col, extracted(html_col, "_wrapper")).drop("_host", "_wrapper")


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = page_texts(read_corpus(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
