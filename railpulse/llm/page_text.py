"""Main text of web pages by tree scoring.

The page becomes a tree of elements without the parts around an article
(menus, forms, scripts, adverts and so on).  An element that is marked as such
a part stays if it holds the article itself, as a wrapper named after its
sidebar does.  Headings, paragraphs and sections within an article may be named
after its subject, so there such words count only in names without others, or
where most of the text is links.  Every block of running text passes points for its length and
its commas to its ancestors, half as many with each step up; an ancestor's
points are discounted by the share of its text that stands in links.  The
element with most points lies in the article, and all text of the article
element around it is kept.  A page without one keeps the text of the highest
element with few links, except for lists of links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from railpulse.llm.texts import map_texts

#: Elements that hold no article text.
DROPPED = frozenset("""head title script style noscript template button select textarea input iframe object svg
    canvas audio video""".split())
#: Elements around an article, unless they hold it.
OUTER = frozenset("nav aside form dialog menu footer".split())
#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand within a block of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter
    output progress q ruby rp rt s samp small span strike strong sub sup time tt u var wbr""".split())
#: Blocks that end an open paragraph.
ENDS_PARAGRAPH = frozenset("""address article aside blockquote details div dl fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul""".split())
#: An element that ends an open one of the same kind, up to the element that encloses such a list.
ITEMS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"),
         "th": ("tr", "table"), "option": ("select",)}
#: Words in a class, id or role that mark parts around an article.
AROUND = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter
    notice notices notification popup promo promoted related replies reply search share sharing sidebar social sponsor
    sponsored subscribe subscription toolbar widget""".split())
#: Those of them, and elements, that often hold articles or long texts besides the page's own.
OTHERS = frozenset("aside comment comments disqus footer nav related replies reply".split())
PARAGRAPHS = frozenset("p pre blockquote".split())
#: Words that name the shape of a part rather than its subject.  Within an article a name such as ``comment-list``
#: marks a part around it, while ``search-methods`` names one of its own sections.
SHAPES = frozenset("""area bar block box button buttons container content count feed group icons inner items link links list
    outer panel post posts section signup slot thread wrap wrapper""".split())
#: Elements within an article whose names come from its own words.
OWN_WORDS = frozenset("h1 h2 h3 h4 h5 h6 p pre blockquote li dt dd td th tr table ul ol dl figure figcaption".split())
#: Elements whose text speaks for the element around them.
HELD_TEXT = frozenset("p pre li td th dd dt h1 h2 h3 h4 h5 h6".split())
#: Text outside of paragraph elements counts as a paragraph from so many characters on.
LONG_TEXT = 80
WORDS = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")
SPACES = re.compile(r"\s+")
#: The most of an element's text that may stand in links if it is to hold an article.
FEW_LINKS = 0.25


class Node:
    __slots__ = ("tag", "parent", "children", "dropped", "doubtful", "others", "articles", "paragraphs",
                 "block", "holder", "in_article", "in_paragraph", "score", "characters", "linked", "kept")

    def __init__(self, tag: str, parent: Node | None, dropped: bool = False) -> None:
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.children: list[Node | str] = []
        # whether it is of a kind in OTHERS; the article elements and the characters in paragraphs that it holds
        self.others, self.articles, self.paragraphs = False, int(tag in ("article", "main")), 0
        # whether its name may mark a part around the article
        self.doubtful = False
        # the nearest element, itself included, that is no inline one, and the same with links
        self.block = parent.block if parent and tag in INLINE else self
        self.holder = parent.holder if parent and tag in INLINE and tag != "a" else self
        self.in_article = self.articles > 0 or bool(parent and parent.in_article)
        self.in_paragraph = tag == "p" or bool(parent and parent.in_paragraph)
        # points, and the characters of its text, in all and in links
        self.score, self.characters, self.linked, self.kept = 0.0, 0, 0, False


#: What stands for a name that may mark a part around an article, or its subject.
DOUBTFUL = "?"


class TreeBuilder(HTMLParser):
    """Builds the element tree; closes what an author left open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("root", None)
        self.nodes: list[Node] = []
        #: How many elements of each kind are open.
        self.open: Counter[str] = Counter()

    def leave(self, node: Node) -> None:
        """Close ``node`` and all within it."""
        while self.at is not node.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def close_to(self, tags: tuple[str, ...], stops: tuple[str, ...]) -> None:
        node = self.at
        while node.parent and node.tag not in stops:
            if node.tag in tags:
                self.leave(node)
                return
            node = node.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ENDS_PARAGRAPH and self.at.in_paragraph:
            self.close_to(("p",), ("td", "th", "li", "blockquote", "div", "section", "article", "table"))
        if tag in ITEMS:
            self.close_to(("dt", "dd") if tag in ("dt", "dd") else ("td", "th") if tag in ("td", "th") else (tag,),
                          ITEMS[tag])
        node = Node(tag, self.at, tag in DROPPED)
        if not node.dropped and (marks := self.marks(tag, attrs)):
            if marks == {DOUBTFUL}:
                node.doubtful = True
            else:
                node.dropped, node.others = True, not OTHERS.isdisjoint(marks)
        self.nodes.append(node)
        self.at.children.append(node)
        if tag not in EMPTY:
            self.at = node
            self.open[tag] += 1

    def marks(self, tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
        """What marks an element as a part around an article."""
        if tag in ("html", "body", "article", "main"):
            return set()
        if tag == "header":
            return set() if self.at.in_article else {tag}
        found = {tag} & OUTER
        for name, value in attrs:
            if name in ("hidden", "aria-hidden") and value != "false":
                found.add("hidden")
            elif name == "style" and value and re.search(r"display\s*:\s*none", value, re.I):
                found.add("hidden")
            elif name in ("class", "id", "role") and value and not (self.at.in_article and tag in OWN_WORDS):
                for part in value.split():
                    words = {word.lower() for word in WORDS.findall(part)}
                    if words & AROUND:
                        found |= words & AROUND if not self.at.in_article or words <= AROUND | SHAPES else {DOUBTFUL}
        return found if found <= {DOUBTFUL} else found - {DOUBTFUL}

    def keep_wrappers(self) -> None:
        """Keep marked elements that hold the page's article or most of its paragraphs.

        Comments and the like can hold articles and long texts of their own, so
        they stay only if there is next to nothing else.
        """
        # children come after their parents
        for node in reversed(self.nodes):
            if not node.others and node.tag not in DROPPED:
                node.parent.articles += node.articles
                node.parent.paragraphs += node.paragraphs
        page = self.root
        for node in self.nodes:
            if node.dropped and node.tag not in DROPPED:
                if node.others:
                    node.dropped = page.articles > 0 or node.paragraphs <= 10 * page.paragraphs
                else:
                    node.dropped = not node.articles and 2 * node.paragraphs <= page.paragraphs

    def handle_endtag(self, tag: str) -> None:
        if self.open[tag] > 0:
            node = self.at
            while node.tag != tag:
                node = node.parent
            self.leave(node)

    def handle_data(self, data: str) -> None:
        self.at.children.append(data)
        node = self.at.holder
        if node.tag in PARAGRAPHS or len(data) >= LONG_TEXT and node.tag != "a":
            node.paragraphs += len(data)


def blocks(node: Node) -> Iterator[tuple[Node, str, int]]:
    """``(element, text, characters in links)`` of each block of text below ``node``, in page order.

    A block is a run of text and inline elements between block elements.
    """
    pieces: list[str] = []
    linked = 0
    owner = node
    # an explicit stack, since pages can nest deeper than Python calls may
    stack: list[tuple[Node, Iterator, bool]] = [(node, iter(node.children), False)]
    while stack:
        parent, rest, in_link = stack[-1]
        child = next(rest, None)
        is_block = child is None and parent.tag not in INLINE or (
            isinstance(child, Node) and child.tag not in INLINE and not child.dropped)
        if is_block:
            text = SPACES.sub(" ", "".join(pieces)).strip()
            if text:
                yield owner, text, linked
            pieces, linked = [], 0
        if child is None:
            stack.pop()
            owner = stack[-1][0].block if stack else node
        elif isinstance(child, str):
            pieces.append(child)
            linked += len(child.strip()) if in_link else 0
        elif child.tag == "br":
            pieces.append(" ")
        elif not child.dropped:
            if child.tag not in INLINE:
                owner = child
            stack.append((child, iter(child.children), in_link or child.tag == "a"))


def main_text(html: str) -> str:
    """The article's blocks in page order, joined by single spaces."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    builder.keep_wrappers()
    found = list(blocks(builder.root))
    if not found:
        return ""
    for owner, text, linked in found:
        inner = owner.tag in HELD_TEXT and owner.parent
        (owner.parent if inner else owner).score += 1 + text.count(",") + min(len(text) / 100, 3)
        owner.characters += len(text)
        owner.linked += linked
    # children come after their parents, so each element is complete when its turn comes
    for node in reversed(builder.nodes):
        node.parent.score += node.score / 2
        node.parent.characters += node.characters
        node.parent.linked += node.linked

    top = max((node for node in [builder.root, *builder.nodes] if node.characters),
              key=lambda node: node.score * (1 - min(1, node.linked / node.characters)))
    above = [top]
    while above[-1].parent:
        above.append(above[-1].parent)
    articles = [node for node in above if node.tag == "article"] or [node for node in above if node.tag == "main"]
    whole = articles[-1] if articles else [
        node for node in above if node is top or node.linked <= FEW_LINKS * node.characters][-1]
    holding = set(above)
    for node in [builder.root, *builder.nodes]:
        links = node.linked > node.characters / 2 and node not in holding and (node.doubtful or not articles)
        node.kept = node in (top, whole) or bool(node.parent and node.parent.kept and not links)
    return " ".join(text for owner, text, _ in found if owner.kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of each page; ``text`` is empty where a page has none or is NULL.

    Repeated rows stay, and an empty table gives an empty one.
    """

    def start():
        def of_html(html: str) -> tuple:
            text = main_text(html)
            return text, len(text)
        return of_html

    return map_texts(pages, ["page_id", "url"], "text string, n_chars long", start, text_col="html")
