"""Main text of web pages by tree scoring.

A page becomes a tree of elements.  Every block of text gives points for its
length and its commas to the element around it and, fading, to the ancestors;
points shrink with the share of text that sits in links.  The element with most
points is the main container; siblings that carry text of their own are kept
with it.  Scripts, controls and media hold no page text.  Elements whose tag, role,
class or id names something else (navigation, forms, adverts, comments, ...) are
left out, unless they turn out to be wrappers: those around the article, and those with
most of the page's text outside links where no article element beside them has any.  Names that only contain such a word
(``overflow-hidden``) lower the points of the text inside.  A header inside the main container
is its headline if it has a heading and no links.

Defined cases: NULL or empty HTML, or a page whose only text is links, gives an empty
text; unclosed tags and a page cut off in the middle are read as browsers do;
extra columns are ignored; every row gives one row.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.llm.text_columns import for_each
from yardline.sources.tables import read_table

# elements whose content is not text of the page
SKIPPED = frozenset("""head script style noscript template iframe object svg canvas button select
    option textarea input audio video map""".split())
IN_HEAD = frozenset("head meta link title style script noscript base template".split())
# elements beside the article
ASIDE = frozenset("nav footer aside form dialog menu".split())
# elements whose content is not markup
RAW_TEXT = frozenset("script style textarea title iframe noscript".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# elements that hold a paragraph, and elements that hold other blocks
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption tr".split())
CONTAINERS = frozenset("""html body main article section div header footer nav aside form ul ol dl
    table tbody thead tfoot figure fieldset details summary address hgroup center hr""".split())
BLOCKS = PARAGRAPHS | CONTAINERS
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# words in a class, id or role that name something other than the article
NOT_ARTICLE = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo
    promotion banner cookie cookies consent gdpr notice notices alert popup modal overlay sidebar
    navbar nav navigation menu breadcrumb breadcrumbs pagination pager footer header masthead
    toolbar comment comments disqus respond replies reactions share sharing social related
    recommended newsletter subscribe subscription signup login search widget widgets contentinfo
    complementary dialog hidden""".split())
# whole names made of several words that do the same
COMPOUND = frozenset("""ad-container ad-slot ad-banner cookie-notice cookie-banner cookie-consent
    site-header site-footer page-footer site-navigation main-navigation nav-menu nav-links
    widget-area comments-area comment-list comment-respond disqus_thread related-posts
    related-articles share-buttons social-share social-links newsletter-signup""".split())
# names that inside an article are those of its headline and its remarks
OF_ARTICLES = frozenset("header banner notice notices alert".split())
# ids of a section that may just repeat its heading
TOPICS = OF_ARTICLES | frozenset("""advertising sponsor promotion cookie cookies consent gdpr navigation
    menu pagination toolbar sharing social related subscription login search widget widgets
    dialog""".split())
LOWERED = 1 / 3  # points of text in elements that may not be the article

MARKUP = re.compile(
    r"""<!--.*?(?:--!?>|\Z)|<!\[CDATA\[|\]\]>|<[!?][^>]*+(?:>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)""", re.S)
NAMES = re.compile(r"""(?<![\w:.-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.I)
COMMAS = re.compile("[,،、，]")


def _doubt(tag: str, attributes: str, in_article: bool) -> int:
    """2 for an element named as something beside the article, 1 if its name only hints at that."""
    if tag in ASIDE or tag == "header" and not in_article:
        return 2
    if not attributes or tag in HEADINGS or tag in ("html", "body"):
        return 0
    most = 1 if tag in ("article", "main") else 2
    if HIDDEN.search(re.sub(r"""(?<!style=)"[^"]*"|(?<!style=)'[^']*'""", " ", attributes)):
        return most
    doubt = 0
    for found in NAMES.finditer(attributes):
        of_section = tag == "section" and found[1].lower() == "id"
        for name in "".join(filter(None, found.group(2, 3, 4))).lower().split():
            if name in COMPOUND or name in NOT_ARTICLE:
                if not (in_article and name in OF_ARTICLES or of_section and name in TOPICS):
                    return most
            elif found[1].lower() != "id":
                words = set(re.split(r"[-_:]+", name))
                if not {"with", "has", "no", "without"} & words and NOT_ARTICLE & words:
                    doubt = 1
    return doubt


class _Page:
    """Elements in page order (parents before children) and the blocks of text in them."""

    def __init__(self, source: str) -> None:
        self.tags, self.parents, self.skipped, self.in_article = ["html"], [0], [False], [False]
        self.doubts, self.weights = [0], [1.0]
        self.blocks: list[tuple[list[tuple[str, int, bool]], int]] = []  # (text, element, linked), element
        self.headers: list[int] = []  # elements that may hold the headline of an article without an element of its own
        self._open, self._text, self._links = [0], [], 0
        # places in _open of the open elements of each tag, and of all blocks and containers
        self._places: dict[str | frozenset[str], list[int]] = defaultdict(list)
        self._read(source)

    def _read(self, source: str) -> None:
        at = 0
        while found := MARKUP.search(source, at):
            self._add(source[at:found.start()])
            at = found.end()
            closing, tag, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
            if not tag:
                continue
            tag = tag.lower()
            if closing:
                self._end(tag)
                continue
            self._start(tag, attributes)
            if tag in RAW_TEXT:
                end = re.compile(f"</{tag}", re.I).search(source, at)
                at = end.start() if end else len(source)
        self._add(source[at:])
        self._finish_block()

    def _add(self, text: str) -> None:
        if text and not self.skipped[self._open[-1]] and (self._text or not text.isspace()):
            text = html.unescape(text) if "&" in text else text
            self._text.append((text, self._open[-1], self._links > 0))

    def _finish_block(self) -> None:
        if self._text:
            self.blocks.append((self._text, self._open[self._innermost(BLOCKS)]))
            self._text = []

    def _start(self, tag: str, attributes: str) -> None:
        if self.tags[self._open[-1]] == "head" and tag not in IN_HEAD:
            self._close(len(self._open) - 1)  # the end tag of a head may be missing
        if tag in BLOCKS:
            self._finish_block()
            if tag in PARAGRAPHS:  # a paragraph, list item or row ends the one before it
                self._close_until(("p", tag) if tag in ("li", "dt", "dd", "tr") else ("p",), (CONTAINERS,))
        elif tag in ("br", "td", "th", "img"):
            self._add(" ")
        if tag in VOID:
            return
        above = self._open[-1]
        self.parents.append(above)
        self.tags.append(tag)
        inside = self.in_article[above]
        self.skipped.append(self.skipped[above] or tag in SKIPPED)
        self.doubts.append(_doubt(tag, attributes, inside))
        starts = tag in ("article", "main")
        self.weights.append(LOWERED if self.doubts[-1] else 1.0 if starts else self.weights[above])
        self.in_article.append(inside or starts)
        if tag == "header" and not inside and _doubt(tag, attributes, True) < 2:
            self.headers.append(len(self.tags) - 1)
        for kind in self._kinds(tag):
            self._places[kind].append(len(self._open))
        self._open.append(len(self.tags) - 1)
        self._links += tag == "a"

    @staticmethod
    def _kinds(tag: str) -> list[str | frozenset[str]]:
        return [tag, *(kind for kind in (BLOCKS, CONTAINERS) if tag in kind)]

    def _innermost(self, *kinds: str | frozenset[str]) -> int:
        """Place of the innermost open element of a tag or kind, 0 if there is none."""
        return max([self._places[kind][-1] for kind in kinds if self._places[kind]], default=0)

    def _close_until(self, tags: tuple[str, ...], stops: tuple[str | frozenset[str], ...]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``stops`` is inside it."""
        place = self._innermost(*tags)
        if place and place >= self._innermost(*stops):
            self._close(place)

    def _close(self, place: int) -> None:
        for element in self._open[place:]:
            self._links -= self.tags[element] == "a"
            for kind in self._kinds(self.tags[element]):
                self._places[kind].pop()
        del self._open[place:]

    def _end(self, tag: str) -> None:
        if tag in BLOCKS:
            self._finish_block()
            self._close_until((tag,), ("article", "body"))
        else:
            self._close_until((tag,), (BLOCKS,))

    def _left_out(self, *wrappers: list[bool]) -> list[bool]:
        """Elements named as something beside the article, unless they are wrappers, and all in them."""
        out = [False] * len(self.tags)
        for i in range(1, len(out)):
            out[i] = out[self.parents[i]] or self.doubts[i] == 2 and not any(w[i] for w in wrappers)
        return out

    def _texts(self, out: list[bool]) -> list[tuple[str, int, int]]:
        """Text, element and characters within links of the blocks that are not left out."""
        found = []
        for pieces, holder in self.blocks:
            pieces = [p for p in pieces if not out[p[1]]]
            text = " ".join("".join([p[0] for p in pieces]).split())
            if text:
                found.append((text, holder, min(sum(len(p[0]) for p in pieces if p[2]), len(text))))
        return found

    def _headlines(self, best: int, plain: list[int], links: list[int]) -> list[bool]:
        """Headers in the best container that hold a heading and no links; those of a whole page are no headlines."""
        found = [False] * len(self.tags)
        if self.headers and self.tags[best] not in ("html", "body"):
            inside, titled = found.copy(), found.copy()
            for i in range(1, len(found)):
                inside[i] = self.parents[i] == best or inside[self.parents[i]]
            for i in range(len(found) - 1, 0, -1):
                titled[self.parents[i]] |= titled[i] or self.tags[i] in HEADINGS and plain[i] > 0
            for i in self.headers:
                found[i] = inside[i] and titled[i] and not links[i]
        return found

    def main_blocks(self) -> list[str]:
        """The texts of the best container and of the siblings kept with it."""
        n = len(self.tags)
        plain, links, inner = [0] * n, [0] * n, [False] * n
        for pieces, _ in self.blocks:
            for text, element, in_link in pieces:
                (links if in_link else plain)[element] += len(text.strip())
        for i in range(1, n):  # articles within an article are comments on it or teasers of others
            inner[i] = inner[self.parents[i]] or self.tags[self.parents[i]] == "article"
        wrapper = [tag in ("article", "main") and not i for tag, i in zip(self.tags, inner)]
        for i in range(n - 1, 0, -1):
            above = self.parents[i]
            plain[above] += plain[i]
            links[above] += links[i]
            wrapper[above] |= wrapper[i] and plain[i] > 0
        # where an article element has text, a longer footer beside it is no wrapper
        most = [2 * p > plain[0] and (inside or not wrapper[0]) for p, inside in zip(plain, self.in_article)]
        blocks = self._texts(self._left_out(wrapper, most))
        scattered = not blocks  # the text is spread over elements that all seem to be something else
        if scattered:
            blocks = self._texts(self._left_out([p > k for p, k in zip(plain, links)]))
        if not blocks:
            return []
        points, chars, linked = [0.0] * n, [0] * n, [0] * n
        for text, holder, in_links in blocks:
            chars[holder] += len(text)
            linked[holder] += in_links
            share = (1 + len(COMMAS.findall(text)) + min(len(text) // 100, 3)) * self.weights[holder]
            above = self.parents[holder] if self.tags[holder] in PARAGRAPHS else holder
            for part in (1, 1 / 2, 1 / 6, 1 / 9):
                points[above] += share * part
                if above == 0:
                    break
                above = self.parents[above]
        for i in range(n - 1, 0, -1):
            chars[self.parents[i]] += chars[i]
            linked[self.parents[i]] += linked[i]
        value = [p * (1 - k / c) if c else 0.0 for p, k, c in zip(points, linked, chars)]
        best = max(range(n), key=value.__getitem__)
        path = [False] * n
        around = best
        while around:
            path[around], around = True, self.parents[around]
        out = [False] * n if scattered else self._left_out(path, most)  # comments may hold articles too
        headlines = self._headlines(best, plain, links)
        if any(headlines) and not scattered:
            blocks = self._texts(self._left_out(wrapper, most, headlines))
            out = self._left_out(path, most, headlines)
        around = best  # an article element holds the whole article
        while around and self.tags[around] not in ("article", "main"):
            around = self.parents[around]
        best = around or best
        kept = [False] * n
        kept[best] = True
        for i in range(1, n):
            if self.parents[i] == self.parents[best] and i != best and chars[i]:
                kept[i] = linked[i] < 0.25 * chars[i] and (value[i] >= 0.2 * value[best] or self.tags[i] in PARAGRAPHS)
            kept[i] = kept[i] or kept[self.parents[i]]
        return [text for text, holder, _ in blocks if kept[holder] and not out[holder]]


def extract_text(source: str | None) -> str:
    """Main text of one page: its blocks in page order with an empty line between."""
    return "\n\n".join(_Page(source).main_blocks()) if source else ""


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` (code points) for pages (page_id, url, html)."""
    read = pages.select("page_id", "url", for_each(extract_text, "html", "string").alias("text"))
    return read.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return extract_pages(read_table(spark, folder, "pages"))
