"""Main text of web pages through wrappers inferred per host.

Pages of one host come from few templates.  A page is read as a stream of texts,
each with the path of its enclosing elements.  The streams of a host are aligned
on these paths, one after another, into a wrapper: a regular expression without
alternatives.  A path that some page lacks becomes an optional group, one that
occurs again in a page a repeated group, and one whose wording differs between
pages a text slot; what at least two different pages have in the same words
is fixed text.  A text that only one page has may be either and counts as a slot.

The wrapper then says which groups hold the article: those inside the host's main
element, or, for pages without one, the text slots outside of menus, footers,
adverts and other parts around an article.  Wrappers are combined within each task
before they are shuffled, so a host with very many pages is no burden.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.llm.staging import staged

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
MAIN, AROUND, DROPPED, MUTED = "main", "around", "dropped", "muted"

# Elements without an end tag, and elements that stand on lines of their own.  All others run on within a line.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = HEADINGS | frozenset("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption "
                              "figure footer form head header hgroup html legend li main menu nav ol p pre search section summary table "
                              "tbody td tfoot th thead tr ul".split())
# Elements whose start ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
RAW = frozenset("script style textarea title".split())
# Elements that aren't the article: whole parts of a page, and things within a line, whose surroundings stay one text.
DROPPED_ELEMENTS = frozenset("nav footer aside form dialog menu search".split())
MUTED_ELEMENTS = RAW | frozenset("noscript template iframe svg select button object canvas audio video".split())
# A class, id or role tells that a part isn't the article if it consists of such words, alone or with names of boxes.
DROPPED_WORDS = frozenset("ad ads advert advertisement adverts sponsor sponsored promo banner cookie cookies consent notice popup modal "
                          "newsletter subscribe sidebar nav navbar navigation menu breadcrumb breadcrumbs footer contentinfo "
                          "complementary search comment comments disqus respond replies related share sharing social widget".split())
HEAD_WORDS = frozenset("header masthead".split())  # of a page; an article's own header belongs to it
BOX_WORDS = frozenset("area articles bar block body bottom box button buttons column container content desktop form frame global group "
                      "holder icons inner item items left links list main mobile outer overlay page panel posts primary reader region "
                      "right row secondary section signup site slot thread top unit user wrap wrapper".split())
ROOTS = frozenset("html body main article".split())
WORD_ENDS = re.compile(r"[^a-z0-9]+")
DOUBTED = re.compile(r"[^#]*#[^/]*")  # path of a section that is named like a part around an article


@lru_cache(maxsize=10_000)
def _telling(name: str, telling: frozenset[str]) -> bool:
    """Whether a class, id or role consists of telling words and names of boxes: ``cookie-notice``, but not ``social-history``."""
    words = {w for w in WORD_ENDS.split(name) if w and not w.isdigit()}
    return bool(words & telling) and words <= telling | BOX_WORDS


def _part(name: str, attributes: str, inherited: str) -> tuple[str, str]:
    """Which part of the page a block opens, and the block's name in paths.

    Ids of headings and of an article's sections are often made from a heading's
    words, so they don't tell what the element is.  A section whose id has a telling
    word gets the id into its path, for the wrapper to judge.
    """
    if inherited == DROPPED or name in DROPPED_ELEMENTS:
        return DROPPED, name
    values = [(key.lower(), (a or b or c).lower()) for key, a, b, c in ATTRIBUTE.findall(attributes)] if attributes else []
    section = inherited == MAIN and (name == "section" or any(key == "class" and "section" in v.split() for key, v in values))
    names = [n for key, v in values if key != "id" or not section and name not in HEADINGS for n in v.split()]
    if name not in ROOTS and (any(_telling(n, DROPPED_WORDS) for n in names)
                              or inherited != MAIN and (name == "header" or any(_telling(n, HEAD_WORDS) for n in names))):
        return DROPPED, name
    ids = {w for key, v in values if key == "id" for w in WORD_ENDS.split(v)}
    if section and ids & DROPPED_WORDS:
        name = f"{name}#{'-'.join(sorted(ids))}"
    return MAIN if inherited == MAIN or name in ("article", "main") or any(v == "main" for _, v in values) else inherited, name


def page_stream(html: str) -> list[tuple[str, str]]:
    """Path and text of every block, in page order; the path starts with the part it is in.

    Elements within a line don't end a block, whether their own text is kept, as of
    links and unknown elements, or left out, as of scripts and buttons.
    """
    blocks: list[tuple[str, str]] = []
    stack: list[tuple[str, str, str]] = [("", AROUND, "")]  # element, part, path
    texts: list[str] = []

    def flush() -> None:
        if texts:
            if text := " ".join(unescape("".join(texts)).split()):
                part, path = next((part, path) for _, part, path in reversed(stack) if part != MUTED)
                blocks.append((f"{part}:{path}", text))
            texts.clear()

    at = 0
    while markup := MARKUP.search(html, at):
        muted = stack[-1][1] == MUTED
        if not muted:
            texts.append(html[at:markup.start()])
        at = markup.end()
        closing, name, attributes = markup.groups()
        if name is None:
            continue
        name = name.lower()
        if name in VOID:
            if name == "hr" and not muted:
                flush()
            elif name == "br" and not muted:
                texts.append(" ")
        elif closing:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name), 0) if muted or name in BLOCKS else 0
            if name in BLOCKS and not (depth and stack[depth][1] == MUTED or muted and not depth):
                flush()
            if depth:
                del stack[depth:]
        elif muted or name in MUTED_ELEMENTS:
            if name in RAW:
                end = re.compile(f"</{name}[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            elif not attributes.endswith("/"):
                stack.append((name, MUTED, ""))
        elif name in BLOCKS:
            flush()
            ended = ENDS.get(name, set())
            while stack[-1][0] == "p" or stack[-1][0] in ended:
                stack.pop()
            part, label = _part(name, attributes, stack[-1][1])
            stack.append((name, part, f"{stack[-1][2]}/{label}"))
    if stack[-1][1] != MUTED:
        texts.append(html[at:])
    flush()
    return blocks


class Wrapper:
    """Groups of a host's pages: per path the pages that have it, whether it repeats, its text if always the same, and its page if only one has it."""

    def __init__(self, pages: int = 0, groups: dict[str, list] | None = None):
        self.pages, self.groups = pages, groups or {}

    @classmethod
    def of_page(cls, stream: list[tuple[str, str]]) -> Wrapper:
        groups: dict[str, list] = {}
        page = crc32("\n".join(text for path, text in stream if not path.startswith(DROPPED)).encode("utf-8", "replace"))
        for path, text in stream:
            if path in groups:
                both = crc32(text.encode("utf-8", "replace"), groups[path][2]) if DOUBTED.match(path) else None
                groups[path][1:3] = [True, both]
            else:
                groups[path] = [1, False, crc32(text.encode("utf-8", "replace")), page]
        return cls(1, groups)

    def align(self, other: Wrapper) -> None:
        """Take another wrapper in; what only one of them has becomes optional."""
        self.pages += other.pages
        for path, (pages, repeated, text, page) in other.groups.items():
            if mine := self.groups.get(path):
                mine[:] = [mine[0] + pages, mine[1] or repeated, mine[2] if mine[2] == text else None, mine[3] if mine[3] == page else None]
            else:
                self.groups[path] = [pages, repeated, text, page]

    def fixed(self, path: str) -> bool:
        """Whether different pages have the same text there; copies of one page don't tell."""
        _, _, text, page = self.groups[path]
        return text is not None and page is None

    def expression(self) -> str:
        """The wrapper as a regular expression over element paths; ``#`` is a text slot."""
        marks = {(False, False): "", (False, True): "+", (True, False): "?", (True, True): "*"}
        return " ".join(f"({path}{' #' if text is None else ''}){marks[pages < self.pages, repeated]}"
                        for path, (pages, repeated, text, _) in self.groups.items())

    def article(self, stream: list[tuple[str, str]]) -> str:
        """The page's texts in the groups that hold the article, one line each."""
        main = {path for path in self.groups if path.startswith(MAIN)}
        doubted = {path: part[0] for path in main if (part := DOUBTED.match(path))}
        if doubted:  # a section is template text if all of it is
            own = {part for path, part in doubted.items() if not self.fixed(path)}
            main -= {path for path, part in doubted.items() if part not in own}
        if not any(path in main for path, _ in stream):
            around = {path for path in self.groups if path.startswith(AROUND)}
            slots = {path for path in around if not self.fixed(path)}
            main = slots or around
        return "\n".join(text for path, text in stream if path in main)

    def dump(self) -> str:
        return json.dumps([self.pages, self.groups], ensure_ascii=False)

    @classmethod
    def load(cls, text: str) -> Wrapper:
        return cls(*json.loads(text))


def _host(url: str = "url"):
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][^:/]*://([^/?#]*)", 1))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``wrapper`` (as text) for every host of ``pages`` (``url``, ``html``)."""
    schema = "host string, wrapper string"

    def rows(found: dict[str, Wrapper]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.string()), pa.array([w.dump() for w in found.values()], pa.string())], ["host", "wrapper"])

    def of_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Wrapper] = {}
        for batch in batches:
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html")):
                found.setdefault(host, Wrapper()).align(Wrapper.of_page(page_stream(html.as_py() or "")))
        yield rows(found)

    def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Wrapper] = {}
        for batch in batches:
            for host, wrapper in zip(*(c.to_pylist() for c in batch.columns)):
                found.setdefault(host, Wrapper()).align(Wrapper.load(wrapper))
        yield rows(found)

    return pages.select(_host().alias("host"), "html").mapInArrow(of_pages, schema).repartition("host").mapInArrow(combined, schema)


def extract_articles(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``pages`` has ``page_id``, ``url`` and ``html``.  White space inside a block is
    one blank, blocks stand on lines of their own.  Null or empty pages and pages
    without an article have an empty text; pages without a URL count as one host.
    Repeated rows give repeated results.
    """
    wrappers = staged(infer_wrappers(pages), "wrappers")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: tuple[str | None, Wrapper] = (None, Wrapper())
        for batch in batches:
            found = []
            for wrapper, html in zip(batch.column("wrapper"), batch.column("html")):
                if known[0] != (text := wrapper.as_py()):
                    known = text, Wrapper.load(text)
                found.append(known[1].article(page_stream(html.as_py() or "")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    rows = pages.select("page_id", "url", "html", _host().alias("host")).join(wrappers, "host")
    return rows.select("page_id", "url", "html", "wrapper").mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")
