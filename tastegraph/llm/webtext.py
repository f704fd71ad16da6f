"""Main text of web pages, by container paths that the pages of a host agree on.

Every page scores its containers: how much text each holds, how much of that
is links, and what share of the page it makes up.  Paths to containers, tags
and classes with numbers taken out, are put to the vote of the host's pages.
A path loses where most pages repeat the same small text in it, as banners and
notices do, or little but links.  The text is then extracted again from all
paths that won, so nothing else is left out.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StringType

from tastegraph.llm.stages import written

#: Elements whose content is never running text.
SKIPPED = frozenset(
    "head script style noscript template svg math iframe object embed canvas audio video map "
    "nav header footer aside form button select textarea input menu dialog".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements that an opening tag of the same kind closes.
SELF_CLOSING = {"p": ("p",), "li": ("li",), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",)}
#: Words in a class, id or role that mark what surrounds an article.
AROUND = re.compile(
    r"(?:^|[^a-z])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo(?:tion)?|banner|sidebar|side|aside|widget|menu|nav|"
    r"navbar|navigation|breadcrumbs?|pagination|pager|header|masthead|topbar|footer|foot|copyright|legal|comments?|"
    r"commentlist|disqus|replies|respond|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|subscribe|"
    r"signup|login|search|share|sharing|social|related|recommend(?:ed|ations)?|toolbar|tags|skip)(?:$|[^a-z])"
)
#: Words in a class that only say what the element has or lacks, as in "with-sidebar".
LAYOUT = re.compile(r"(?:^|[^a-z])(?:with|without|has|no|not)[^a-z]")
#: Names of parts that may hold more text than the article, and articles of their own.
BESIDE = re.compile(r"(?:^|[^a-z])(?:comments?|commentlist|disqus|replies|respond|related|recommend(?:ed|ations)?|sidebar|widget)(?:$|[^a-z])")
ARTICLE = re.compile(r">(?:article|main)(?:[.>]|$)")
HEADING = re.compile(r">h[1-6](?:\.[^>]*)?$")
#: Elements that hold text inside a container.
HOLDER = re.compile(r"(?:>(?:p|h[1-6]|ul|ol|li|dl|dt|dd|table|thead|tbody|tfoot|tr|td|th|pre|blockquote|figure|figcaption)(?:\.[^>]*)?)+$")
TOKEN = re.compile(r"<!--|<[!?]|<(/?)([a-zA-Z][^\s/>]*)")
ATTRIBUTES = re.compile(r"((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>")
RAW = re.compile(r"(?i)script|style|textarea|title|noscript|template")
NAMED = re.compile(r"(?i)(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
ROOT = ""
#: How an element is treated: read, skipped unless it turns out to wrap the article, or always skipped.
READ, DOUBTFUL, NEVER = range(3)
#: Pages that have to repeat a text before it counts as a surrounding, and the share of a page that no surrounding reaches.
REPEATED_PAGES, MAIN_SHARE = 3, 0.5
#: Hosts whose lost paths are sent to every task; with more of them, the pages are joined by host and salt.
BROADCAST_HOSTS, SALTS = 20_000, 64


def _element(tag: str, attributes: str) -> tuple[str, int]:
    """The generalised step for an element, and how its content is treated."""
    named = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in NAMED.finditer(attributes)} if attributes else {}
    classes = sorted({re.sub(r"\d+", "#", name) for name in named.get("class", "").split()})
    step = ".".join([tag, *classes])
    if tag in SKIPPED:
        return step, DOUBTFUL if tag == "form" else NEVER
    if tag in ("html", "body", "article", "main"):
        return step, READ
    marks = [name for value in named.values() for name in value.split() if AROUND.search(name) and not LAYOUT.search(name)]
    return step, NEVER if any(map(BESIDE.search, marks)) else DOUBTFUL if marks else READ


def _without_surroundings(found: list[tuple[str, str, bool, int]], doubtful: list[tuple[int, bool]]) -> list[tuple[str, str, bool]]:
    """The pieces outside the ``doubtful`` elements and in those of them that wrap the article.

    ``doubtful`` has the number of the doubtful element around each one, and
    whether it is in an article; number 0 is the page.  An element is a
    wrapper if it holds the page's only article, or more text than all that
    is read without it.
    """
    own, whole, articles = ([0] * len(doubtful) for _ in range(3))
    for path, text, linked, number in found:
        size = 0 if linked else len(text.strip())
        if not size:
            continue
        own[number] += size
        in_article = size if ARTICLE.search(path) else 0
        while number:
            whole[number] += size
            articles[number] += in_article
            number = doubtful[number][0]
        articles[0] += in_article
    opened = {0}
    while True:
        shown = sum(own[i] for i in opened)
        closed = [i for i in range(1, len(doubtful)) if i not in opened and doubtful[i][0] in opened]
        has_article = articles[0] > sum(articles[i] for i in closed)
        wrappers = [
            i for i in closed if (articles[i] and not has_article) or (whole[i] > shown and (doubtful[i][1] or not has_article))
        ]
        if not wrappers:
            return [(path, text, linked) for path, text, linked, number in found if number in opened]
        opened.add(max(wrappers, key=lambda i: whole[i]))


def _pieces(html: str) -> list[tuple[str, str, bool]]:
    """``path, text, linked`` for the running text of a page in order; a break between blocks is a space.

    A linked heading counts as text, not as a link.
    """
    steps: dict[tuple[str, str], tuple[str, int]] = {}
    stack: list[tuple[str, str, bool, int]] = [("", ROOT, False, 0)]
    found: list[tuple[str, str, bool, int]] = []
    doubtful = [(0, False)]
    at, links, quoted = 0, 0, True
    while True:
        token, end, attributes = TOKEN.search(html, at), 0, ""
        if token and token[2]:
            inside = ATTRIBUTES.match(html, token.end()) if quoted else None
            quoted = inside is not None  # after a quote that never ends, quotes mean nothing for the rest of the page
            end = inside.end() if inside else html.find(">", token.end()) + 1
            attributes = html[token.end() : end - 1]
            token = token if end else None
        elif token:
            closing = "-->" if token[0] == "<!--" else ">"
            end = html.find(closing, token.end()) + len(closing)
            end = end if end >= len(closing) else len(html)
        _, path, skipped, number = stack[-1]
        text = html[at : token.start() if token else len(html)]
        if text and not skipped:
            found.append((path, unescape(text), links > 0 and not HEADING.search(path), number))
        if not token:
            return _without_surroundings(found, doubtful)
        at = end
        if not token[2]:
            continue
        tag = token[2].lower()
        if tag not in INLINE and not skipped:
            found.append((path, " ", False, number))
        if tag == "a":
            links = 0 if token[1] else 1
        if tag in INLINE:
            continue
        if token[1]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
            continue
        if RAW.fullmatch(tag):
            end = re.compile(rf"(?i)</{tag}\s*>").search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in VOID:
            continue
        if tag in SELF_CLOSING and stack[-1][0] in SELF_CLOSING[tag]:
            stack.pop()
        key = (tag, attributes)
        if key not in steps:
            steps[key] = _element(*key)
        step, treated = steps[key]
        _, path, skipped, number = stack[-1]
        if treated == DOUBTFUL and not skipped:
            doubtful.append((number, bool(ARTICLE.search(path))))
            number = len(doubtful) - 1
        stack.append((tag, f"{path}>{step}", skipped or treated == NEVER, number))


def _container(path: str) -> str:
    return HOLDER.sub("", path)


def scores(html: str) -> list[dict]:
    """The page's containers: ``path``, size and ``linked`` size of the text, its ``share`` of the page, and digests of it and of the page's longest text."""
    texts: dict[str, list[str]] = {}
    linked: dict[str, int] = {}
    for path, text, in_link in _pieces(html):
        path = _container(path)
        texts.setdefault(path, []).append(text)
        linked[path] = linked.get(path, 0) + (len("".join(text.split())) if in_link else 0)
    joined = {path: " ".join("".join(some).split()) for path, some in texts.items()}
    total = sum(map(len, joined.values()))
    digest = lambda text: xxhash.xxh64_intdigest(text) >> 1
    page = digest(max(joined.values(), key=len, default=""))
    return [
        {"path": path, "size": len(text), "linked": linked[path], "share": len(text) / total, "text": digest(text), "page": page}
        for path, text in joined.items()
        if text
    ]


def extract(html: str, lost: Collection[str] | None = None) -> str:
    """The page's running text outside the containers whose paths ``lost`` the vote of its host."""
    kept = (text for path, text, _ in _pieces(html) if not lost or _container(path) not in lost)
    return " ".join("".join(kept).split())


SCORES = pa.list_(
    pa.struct({"path": pa.string(), "size": pa.int64(), "linked": pa.int64(), "share": pa.float64(), "text": pa.int64(), "page": pa.int64()})
)


@F.arrow_udf(from_arrow_type(SCORES))
def _scores(pages: pa.Array) -> pa.Array:
    return pa.array((scores(page.as_py() or "") for page in pages), SCORES)


@F.arrow_udf(StringType())
def _texts(pages: pa.Array, lost: pa.Array) -> pa.Array:
    return pa.array((extract(page.as_py() or "", paths.as_py()) for page, paths in zip(pages, lost, strict=True)), pa.string())


def host(url: Column) -> Column:
    """Lower-cased host of a URL without port; a null or odd URL belongs to the empty host."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def host_paths(pages: DataFrame) -> DataFrame:
    """``host, path, won``: every container path with text, but for the page itself, and whether the host's pages take it for main text.

    Pages with the same longest text are copies and have one vote.  Votes are counted per text first, so a
    large host is never gathered in one task.
    """
    votes = pages.select(host(F.col("url")).alias("host"), F.inline(_scores("html"))).where(F.col("path") != ROOT)
    sums = [F.sum(c).alias(c) for c in ("size", "linked", "share", "n")]
    once = votes.groupBy("host", "path", "text", "page").agg(*[F.max(c).alias(c) for c in ("size", "linked", "share")])
    texts = once.withColumn("n", F.lit(1)).groupBy("host", "path", "text").agg(*sums)
    paths = texts.groupBy("host", "path").agg(F.max("n").alias("same"), *sums)
    repeated = (F.col("same") >= REPEATED_PAGES) & (2 * F.col("same") > F.col("n"))
    beside = F.col("share") < MAIN_SHARE * F.col("n")
    lost = beside & (repeated | (5 * F.col("linked") > 4 * F.col("size"))) & ~F.col("path").rlike(ARTICLE.pattern)
    return paths.select("host", "path", (~lost).alias("won"))


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every page: the article without what surrounds it.

    Character references are decoded, white space becomes single spaces, and
    blocks follow in page order.  Null and empty pages, and pages without
    running text, give an empty text; repeated rows are extracted one by one.
    """
    lost = host_paths(pages).where("not won").groupBy("host").agg(F.collect_list("path").alias("lost"))
    lost = written(lost, "web-paths")
    placed = pages.select("page_id", "url", "html", host(F.col("url")).alias("host"))
    if lost.count() <= BROADCAST_HOSTS:
        placed = placed.join(F.broadcast(lost), "host", "left")
    else:
        lost = lost.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        placed = placed.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int")).join(lost, ["host", "salt"], "left")
    return placed.select("page_id", "url", _texts("html", "lost").alias("text"))
