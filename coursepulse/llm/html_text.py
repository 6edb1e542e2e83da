"""The visible text of web pages, laid out as a reader sees it.

Tags are read in order into a stack of open elements, with the end tags that HTML
lets authors leave out. An element that closes hands its laid-out content to its
parent: blocks stand on lines of their own, list items get a mark and an indent, and
the cells of a table line up in columns. Hidden elements hand over nothing.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>""")
COLUMNS = re.compile(r"""\bcolspan\s*=\s*["']?\s*(\d{1,9})""", re.I)
TAG_START = re.compile(r"</?[a-zA-Z]")
ATTRIBUTE = re.compile(r"""([^\s=/"']+)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
STYLE_COMMENT = re.compile(r"/\*.*?\*/", re.S)
STYLE_TOKEN = re.compile(r""""[^"\n]*"|'[^'\n]*'|[{};]""")
MEDIA_FEATURE = re.compile(r"\(\s*(min-|max-)?(width|height)\s*:\s*(\d+(?:\.\d+)?|\.\d+)(px|r?em)\s*\)")
UNSEEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
DISPLAYED = re.compile(r"(display|visibility)\s*:\s*([a-z-]+)\s*(!\s*important)?", re.I)
SPACE = re.compile(r"[ \t\n\r\f]+")

#: The screen that style sheets are read for, in pixels, and what else is true of it.
SCREEN = {"width": 1280, "height": 800}
SCREEN_FEATURES = {
    "orientation": "landscape", "prefers-color-scheme": "light", "prefers-reduced-motion": "no-preference",
    "hover": "hover", "any-hover": "hover", "pointer": "fine", "any-pointer": "fine", "scripting": "enabled",
}

# Element groups of the HTML standard.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title".split())
UNSEEN = frozenset("head script style template noscript iframe audio video canvas datalist title".split())
IN_HEAD = frozenset("title meta link script style base noscript template".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCKS = SPACED | frozenset("html body div section article header footer nav main aside address form fieldset li dt dd tr caption figcaption details summary option".split())
#: What a start tag closes, and the element at which the search for it stops.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}), "thead": ({"thead", "tbody", "tfoot"}, {"table"}), "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
}


def feature_holds(feature: str) -> bool | None:
    """Whether the screen has a media feature, such as ``(max-width: 600px)``; None if it isn't known."""
    if size := MEDIA_FEATURE.fullmatch(feature):
        wanted, own = float(size[3]) * (1 if size[4] == "px" else 16), SCREEN[size[2]]
        return own >= wanted if size[1] == "min-" else own <= wanted if size[1] == "max-" else own == wanted
    name, _, value = feature.strip("() ").partition(":")
    own = SCREEN_FEATURES.get(name.strip())
    return None if own is None else value.strip() in ("", own)


def on_screen(media: str) -> bool:
    """Whether one of the media queries in a list is met by a normal screen. One with an unknown feature isn't."""
    for query in media.lower().split(","):
        kind = re.match(r"\s*(not\b|only\b)?\s*([a-z-]*)", query)
        features = re.findall(r"\([^()]*\)", query)
        if re.search(r"\(\s*\(|\bor\b|\(\s*not\b", query):
            held = [any(map(feature_holds, features))] if "not" not in query and "and" not in query else [None]
        else:
            held = [kind[2] in ("", "all", "screen"), *map(feature_holds, features)]
        met = False if False in held else None if None in held else True
        if met is not None and met != (kind[1] == "not"):
            return True
    return False


def read_style(sheet: str, known: dict[tuple[str, str], tuple[bool, bool]]) -> None:
    """Note in ``known`` what a style sheet hides or shows on a normal screen.

    For a selector and a property it holds whether the last rule hides and whether it is
    important, so that only another important one can replace it.
    """
    blocks: list[tuple[bool, list[str]]] = [(True, [])]  # open blocks: do they apply, and to which selectors
    sheet, start = STYLE_COMMENT.sub(" ", sheet), 0
    for token in STYLE_TOKEN.finditer(sheet):
        if token[0] not in "{};":
            continue
        before, start = sheet[start : token.start()].strip(), token.end()
        applies, selectors = blocks[-1]
        if token[0] == "{":
            if before[:6].lower() == "@media":
                blocks.append((applies and on_screen(before[6:]), selectors))
            elif before.startswith("@"):
                blocks.append((applies and (before.startswith("@layer") or before.startswith("@supports") and " not" not in before), selectors))
            else:  # a rule inside another is no simple selector
                blocks.append((applies, [] if selectors else [s.strip() for s in before.split(",")]))
            continue
        if applies and (rule := DISPLAYED.match(before)):
            hides, important = rule[2].lower() in ("none", "hidden", "collapse"), bool(rule[3])
            for key in ((selector, rule[1].lower()) for selector in selectors):
                if important or not known.get(key, (False, False))[1]:
                    known[key] = hides, important
        if token[0] == "}" and len(blocks) > 1:
            blocks.pop()


class Element:
    __slots__ = ("tag", "seen", "parts", "rows", "count", "span")

    def __init__(self, tag: str, seen: bool, span: int = 1):
        self.tag, self.seen, self.span = tag, seen, span  # span: columns of a table cell
        self.parts: list[str | int | list[str]] = []  # text, a number of line ends, or finished lines
        self.rows: list[list[tuple[str, int]]] = []  # of a table: its cells' text and columns
        self.count = 0  # of a list's items


def lay_out(parts: list[str | int | list[str]]) -> list[str]:
    """Lines from parts. Neighbouring line ends merge into the larger number; none lead or trail."""
    lines: list[str] = []
    line: list[str] = []
    gap = 0

    def end() -> None:
        nonlocal gap
        text = SPACE.sub(" ", "".join(line)).strip(" ")
        line.clear()
        if text:
            lines.extend([""] * (gap - 1 if lines else 0))
            lines.append(text)
            gap = 1

    for part in parts:
        if isinstance(part, str):
            line.append(part)
        else:
            end()
            if isinstance(part, int):
                gap = max(gap, part)
            elif part:
                lines.extend([""] * (gap - 1 if lines else 0))
                lines.extend(part)
                gap = 1
    end()
    return lines


def aligned(rows: list[list[tuple[str, int]]]) -> list[str]:
    """Table rows with each column as wide as its widest cell. A cell over several columns may fill them all."""
    places = [list(accumulate((span for _, span in row), initial=0)) for row in rows]
    starts = sorted({start for row in places for start in row[:-1]})  # columns in which no cell begins take no room
    widths = [0] * len(starts)
    cells = []
    for row, place in zip(rows, places):
        for (text, _), start, end in zip(row, place, place[1:]):
            cells.append((bisect_left(starts, start), bisect_left(starts, end), text))
    for first, end, text in sorted(cells, key=lambda cell: cell[1] - cell[0]):
        room = sum(widths[first:end]) + 2 * (end - first - 1)
        widths[end - 1] += max(0, len(text) - room)
    left = iter(cells)
    fit = lambda first, end, text: text.ljust(sum(widths[first:end]) + 2 * (end - first - 1))
    return ["  ".join(fit(*next(left)) for _ in row).rstrip() for row in rows]


class Page:
    def __init__(self) -> None:
        self.open = [Element("", True)]
        self.styles: dict[tuple[str, str], tuple[bool, bool]] = {}  # see read_style

    def start(self, tag: str, attributes: str) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.close(len(self.open) - 1)
        closed, border = CLOSES.get(tag, (None, None))
        if tag in BLOCKS and tag not in ("option", "tr"):
            self.close_nearest({"p"}, {"td", "th", "table", "li", "div", "button"})
        if closed:
            self.close_nearest(closed, border)
        if tag == "br":
            self.open[-1].parts.append(1)
        elif tag == "hr":
            self.open[-1].parts.append(2)
        elif tag not in VOID:
            seen = self.open[-1].seen and tag not in UNSEEN and not (attributes and self.is_hidden(tag, attributes))
            if tag in BLOCKS:
                self.open[-1].parts.append(self.gap(tag))
            spanned = COLUMNS.search(attributes) if attributes and tag in ("td", "th") else None
            self.open.append(Element(tag, seen, min(1000, max(1, int(spanned[1]))) if spanned else 1))

    def is_hidden(self, tag: str, attributes: str) -> bool:
        found = {k.lower(): html.unescape((v or "").strip("\"'")) for k, v in ATTRIBUTE.findall(attributes)}
        names = [f".{c}" for c in found.get("class", "").split()] + ([f"#{found['id']}"] if found.get("id") else [])
        return "hidden" in found or bool(UNSEEN_STYLE.search(found.get("style", ""))) or self.hides(tag, names)

    def hides(self, tag: str, names: list[str]) -> bool:
        """Whether style sheets hide an element by its class or id, with or without its tag."""
        selectors = [*names, *(tag + name for name in names)] if self.styles else []
        return any(self.styles.get((s, p), (False,))[0] for s in selectors for p in ("display", "visibility"))

    def close_nearest(self, tags: set[str], border: set[str]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                return self.close(at)
            if self.open[at].tag in border:
                return None

    def close(self, at: int) -> None:
        """Close the element at ``at`` of the stack and all that are open inside it."""
        while len(self.open) > at:
            done, parent = self.open.pop(), self.open[-1]
            if done.seen:
                self.hand_over(done, parent)
            if done.tag in BLOCKS:
                parent.parts.append(self.gap(done.tag))

    def gap(self, tag: str) -> int:
        """Line ends around a block: two leave a blank line, but none around a list in a list."""
        return 1 if tag not in SPACED or tag in ("ul", "ol") and any(e.tag == "li" for e in self.open) else 2

    def hand_over(self, done: Element, parent: Element) -> None:
        if done.tag == "li":
            listed = next((e for e in reversed(self.open) if e.tag in ("ul", "ol")), parent)
            listed.count += 1
            mark = f"{listed.count}. " if listed.tag == "ol" else "- "
            lines = lay_out(done.parts)
            parent.parts.append([(mark if i == 0 else " " * len(mark)) + line if line else "" for i, line in enumerate(lines)])
        elif done.tag in ("td", "th", "tr"):
            table = next((e for e in reversed(self.open) if e.tag == "table"), None)
            if table is None:
                parent.parts.extend(done.parts)
            elif done.tag == "tr":
                table.rows.append(done.rows[0] if done.rows else [])
                if outside := lay_out(done.parts):  # of any cell: shown before the table
                    table.parts.append(outside)
            else:
                row = parent if parent.tag == "tr" else table
                row.rows = row.rows or [[]]
                row.rows[-1].append((" ".join(filter(None, lay_out(done.parts))), done.span))
        elif done.tag == "table":
            parent.parts.append(lay_out(done.parts) + aligned([r for r in done.rows if r]))
        elif done.tag == "pre":
            kept = (p if isinstance(p, str) else "\n" if isinstance(p, int) else "\n".join(p) for p in done.parts)
            parent.parts.append("".join(kept).strip("\n").split("\n"))
        elif done.tag in ("thead", "tbody", "tfoot"):
            parent.parts.extend(p for p in done.parts if not isinstance(p, int))
        else:
            parent.parts.extend(done.parts)


def visible_text(source: str | None) -> str | None:
    """The visible text of one page; null stays null, and text without tags is text."""
    if source is None:
        return None
    page, at, end = Page(), 0, len(source)
    while at < end:
        tag_at = source.find("<", at)
        if tag_at != at:
            text = source[at : tag_at if tag_at >= 0 else end]
            if page.open[-1].tag == "head" and text.strip():
                page.close(len(page.open) - 1)
            page.open[-1].parts.append(html.unescape(text))
            at = tag_at if tag_at >= 0 else end
            continue
        if source.startswith("<!--", at):
            close = source.find("-->", at + 4)
            at = close + 3 if close >= 0 else end
            continue
        if source.startswith(("<!", "<?"), at):
            close = source.find(">", at)
            at = close + 1 if close >= 0 else end
            continue
        found = TAG.match(source, at)
        if not found and TAG_START.match(source, at):  # no tag ends from here on
            page.open[-1].parts.append(html.unescape(source[at:]))
            break
        if not found:
            page.open[-1].parts.append("<")
            at += 1
            continue
        at, tag = found.end(), found[2].lower()
        if found[1]:
            opened = next((i for i in range(len(page.open) - 1, 0, -1) if page.open[i].tag == tag), 0)
            if opened:
                page.close(opened)
            continue
        page.start(tag, found[3])
        if tag in RAW:
            close = re.compile(f"</{tag}", re.I).search(source, at)
            stop = close.start() if close else end
            if tag == "style":
                media = next((v.strip("\"'") for k, v in ATTRIBUTE.findall(found[3]) if k.lower() == "media"), "")
                if on_screen(html.unescape(media)):
                    read_style(source[at:stop], page.styles)
            page.open[-1].parts.append(html.unescape(source[at:stop]))
            at = stop
    page.close(1)
    return "\n".join(lay_out(page.open[0].parts))


def extract_text(pages: DataFrame, html_col: str) -> DataFrame:
    """``pages`` with ``text``, the visible text of ``html_col``; an input column ``text`` is replaced.

    A null page has a null text and an empty one an empty text.
    """

    @F.pandas_udf("string")
    def rendered(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(visible_text, na_action="ignore")

    return pages.withColumn("text", rendered(F.col(html_col)))
