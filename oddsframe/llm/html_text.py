"""Splitting web pages into blocks of visible text.

Each block is marked by where it stands: in an article, in the page's main part,
in furniture such as menus and adverts, or in none of these.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

ARTICLE, MAIN, OPEN, FURNITURE = "amof"

# A comment, declaration or tag; one without an end goes on to the end of the page.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']+|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*)(?:>|\Z)""", re.DOTALL)
NAMES = re.compile(r"""(?:^|[\s"'])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Elements whose content is not shown as text.
HIDDEN = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "object", "select"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "legend",
    "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
# An element that ends when another of its kind begins, and the elements that shield it.
SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"})}

FURNITURE_ELEMENTS = {"nav", "menu", "footer", "aside", "form", "dialog"}
FURNITURE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu", "menubar"}
# Words that name furniture in classes and ids.
FURNITURE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disclaimer", "footer", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "notices", "pagination", "popup", "promo", "related", "share", "sharing", "sidebar", "signup", "social", "sponsor",
    "sponsored", "subscribe", "toolbar"}
# A class such as with-sidebar describes what surrounds the furniture.
SURROUNDS = {"has", "with", "no", "without"}


def _is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name in FURNITURE_ELEMENTS or (name == "header" and not in_article):
        return True
    if name in ("html", "body", "article", "main") and "comment" not in attributes.lower():
        return False
    for kind, *values in NAMES.findall(attributes):
        for value in "".join(values).split():
            if kind.lower() == "role":
                if value.lower() in FURNITURE_ROLES:
                    return True
                continue
            words = re.sub(r"([a-z0-9])([A-Z])", r"\1-\2", value).lower().replace("_", "-").split("-")
            if words[0] not in SURROUNDS and (FURNITURE_WORDS.intersection(words) or ("header" in words and not in_article)):
                return True
    return False


def page_blocks(html: str) -> list[tuple[str, str]]:
    """(place, text) of every block with visible text, in page order.

    Character references are decoded and white space is turned into single
    spaces.  Unclosed elements end where browsers end them.
    """
    found: list[tuple[str, str]] = []
    # Text of the open block, and that of furniture inside its lines.
    parts: list[str] = []
    aside: list[str] = []
    # Open elements that end or mark blocks: name, place inside it, place of its block.
    stack, opened = [("", OPEN, OPEN)], Counter()

    def add(text: str) -> None:
        (aside if stack[-1][1] != stack[-1][2] else parts).append(text)

    def close_block() -> None:
        for place, texts in ((stack[-1][2], parts), (FURNITURE, aside)):
            text = " ".join(unescape("".join(texts)).split())
            if text:
                found.append((place, text))
            texts.clear()

    def close(names: set[str], shields: set[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in names:
                for name, *_ in stack[i:]:
                    opened[name] -= 1
                del stack[i:]
                return
            if stack[i][0] in shields:
                return

    at = 0
    while markup := MARKUP.search(html, at):
        add(html[at : markup.start()])
        at = markup.end()
        if not markup[2]:
            continue
        name, attributes = markup[2].lower(), markup[3]
        if name == "br":
            add(" ")
        elif markup[1]:
            if name in BLOCKS:
                close_block()
            if opened[name]:
                close({name}, set())
        elif name in HIDDEN and not attributes.endswith("/"):
            end = re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE).search(html, at)
            at = end.start() if end else len(html)
        else:
            in_article = stack[-1][1] == ARTICLE
            furniture = bool(attributes or name in BLOCKS) and _is_furniture(name, attributes, in_article)
            if name in BLOCKS:
                close_block()
                if opened["p"]:
                    close({"p"}, BLOCKS - {"p"})
                if name in SIBLINGS and opened[name]:
                    close(*SIBLINGS[name])
            if name in VOID or not (name in BLOCKS or furniture or opened[name]):
                continue
            place = stack[-1][1]
            if furniture:
                place = FURNITURE
            elif place != FURNITURE and name == "article":
                place = ARTICLE
            elif place == OPEN and (name == "main" or re.search(r"role\s*=\s*[\"']?main\b", attributes, re.IGNORECASE)):
                place = MAIN
            stack.append((name, place, place if name in BLOCKS else stack[-1][2]))
            opened[name] += 1
    add(html[at:])
    close_block()
    return found
