"""Split web pages into flat text blocks with the features that tell content from boilerplate."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Elements whose content is never shown as text of the page.
UNSHOWN = frozenset("script style title noscript template iframe textarea svg".split())
# Elements that end the text before them.
BLOCKS = frozenset(
    """address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section select
    summary table tbody td tfoot th thead tr ul""".split()
)
# Elements that end an earlier one of their kind when that was left open.
SELF_CLOSING = frozenset("li dt dd tr td th option".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that hold something other than the article.
ASIDES = frozenset("nav footer aside form menu dialog button select fieldset".split())
# Words in a class, id or role that say the same of any element.
ASIDE_WORDS = frozenset(
    """ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies
    consent copyright disclaimer discussion disqus footer gdpr login masthead menu modal nav navbar navigation newsletter
    notice notification paywall popup promo promoted promotion recommended related replies reply responses search share
    sharing sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget alert complementary contentinfo
    feedback reviews dialog""".split()
)
CONTENT_WORDS = frozenset("article content entry post story main body text".split())

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?/][^>]*>""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_ROLE = re.compile(r"""\brole\s*=\s*["']?([^"'>]*)""", re.I)
# Names such as "has-sidebar" and "no-comments" describe the layout around them.
_LAYOUT = re.compile(r"(?<![\w-])(?:has|no|with|without)[-_][\w-]+", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
_WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*")


@dataclass
class Block:
    """Text between two block-level tags. ``start`` is its position in the page."""

    start: int
    aside: bool
    content: bool
    heading: bool
    parts: list[str] = field(default_factory=list)
    linked: list[str] = field(default_factory=list)
    text: str = ""
    words: int = 0
    link_density: float = 0.0


@dataclass
class _Open:
    """An element not yet closed, with what it and the elements around it say.

    ``named_aside`` rests on a class or id only, which may name the layout of a
    wrapper around the article.
    """

    name: str
    sure_aside: bool = False
    named_aside: bool = False
    content: bool = False
    article: bool = False

    @property
    def aside(self) -> bool:
        return self.sure_aside or self.named_aside


def _named_words(attributes: str) -> set[str]:
    """Lower-case words of an element's class, id and role, also where they are joined as in ``adBox`` or ``ad-box``."""
    names = _LAYOUT.sub("", " ".join("".join(found) for found in _NAMED.findall(attributes)))
    return {word.lower() for word in _WORDS.findall(names)}


def _opened(name: str, attributes: str, around: _Open) -> _Open:
    words = _named_words(attributes) if attributes else set()
    named = bool(words & ASIDE_WORDS)
    sure = name in ASIDES or bool(attributes and _HIDDEN.search(attributes))
    sure = sure or named and any(_named_words(f"class='{role}'") & ASIDE_WORDS for role in _ROLE.findall(attributes))
    # A header belongs to the article it stands in, and to the site outside of one.
    sure = sure or name == "header" and not around.content
    named = named or "header" in words and not around.content
    # The whole page is no aside, whatever its name says.
    if name in ("html", "body", "main"):
        sure = named = False
    # What a wrapper is called does not hold for the article in it. An article inside another is a comment or a teaser.
    inherited = around.named_aside and name != "main" and (name != "article" or around.article)
    content = around.content or name in ("article", "main") or bool(words & CONTENT_WORDS) and name != "body"
    return _Open(name, around.sure_aside or sure, inherited or named, content, around.article or name == "article")


def blocks(page: str | None) -> list[Block]:
    """The blocks of a page that have text, in page order.

    White space inside a block becomes one space, character references are
    decoded, and inline markup is dropped. Unclosed elements are closed by the
    elements around them.
    """
    page = page or ""
    last_tag = page.rfind(">") + 1  # what follows is text, however many tags it seems to open
    found: list[Block] = []
    stack = [_Open("")]
    depth: Counter[str] = Counter()
    around = stack[-1]
    linked = heading = False
    current = None
    at = 0

    def close(name: str) -> None:
        while depth[name]:
            depth[stack[-1].name] -= 1
            if stack.pop().name == name:
                break

    while True:
        tag = _TAG.search(page, at, last_tag) if at < last_tag else None
        text = page[at : tag.start() if tag else len(page)]
        if current is None and text and not text.isspace():
            current = Block(at, around.aside, around.content, heading)
            found.append(current)
        if current is not None and text:
            current.parts.append(unescape(text))
            if linked:
                current.linked.append(current.parts[-1])
        if tag is None:
            break
        at, name, closing = tag.end(), (tag[2] or "").lower(), bool(tag[1])
        if name in UNSHOWN and not closing:
            end = re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name == "br" and current is not None:
            current.parts.append(" ")
        elif name == "a":
            linked = not closing
        elif name in BLOCKS:
            current, linked = None, False
            heading = not closing and name in HEADINGS
            if closing or name in SELF_CLOSING and stack[-1].name == name:
                close(name)
            around = stack[-1]
            if not closing:
                around = _opened(name, tag[3], stack[-1])
                if name not in ("p", "hr"):
                    stack.append(around)
                    depth[name] += 1
    for block in found:
        block.text = " ".join("".join(block.parts).split())
        block.words = block.text.count(" ") + 1
        block.link_density = min(1.0, len(" ".join(block.linked).split()) / block.words)
    return [block for block in found if block.text]


def features(found: list[Block]) -> list[tuple[float, ...]]:
    """One row per block: words and link density of it and its neighbours, then what surrounds it."""
    edge = Block(0, False, False, False)
    rows = []
    for before, block, after in zip([edge, *found], found, [*found[1:], edge]):
        near = [x for b in (block, before, after) for x in (float(b.words), b.link_density)]
        rows.append((*near, float(block.aside), float(block.content), float(block.heading)))
    return rows
