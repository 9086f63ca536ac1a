"""Visible text of web pages, laid out the way a browser shows it.

A tree is built from the tags, with the end tags that HTML lets authors leave out; hidden
parts are skipped; the rest is written with blank lines between paragraphs, marked list
items and table cells in aligned columns.
"""

from __future__ import annotations

import html
import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(r"<(?=[a-zA-Z/!?])")
# Quotes hold a value only behind an equals sign; elsewhere they are signs like any other.
TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>"
                 r"|<!--(?:>|.*?(?:-->|\Z))|<[!?/][^>]*>", re.S)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
CSS_MARK = re.compile(r"\"(?:[^\"\\\n]|\\.)*+\"|'(?:[^'\\\n]|\\.)*+'|[{};]", re.S)
SHOWING = re.compile(r"(?:\A|;)\s*(display|visibility)\s*:\s*([\w-]+)[^;!]*(!\s*important)?", re.I)
MEDIA_FEATURE = re.compile(r"\(\s*(?:(min-|max-)?(width|height)\s*(:|[<>]=?)\s*([\d.]+)(px|r?em)|([a-z-]+)\s*(?::\s*([a-z-]+)\s*)?)\s*\)")
SCREEN = {"width": 1280, "height": 800}
SCREEN_TRAITS = {"orientation": "landscape", "hover": "hover", "any-hover": "hover", "pointer": "fine", "any-pointer": "fine",
                 "prefers-color-scheme": "light", "prefers-reduced-motion": "no-preference", "prefers-contrast": "no-preference",
                 "scripting": "enabled", "update": "fast"}
COMPOUND_SELECTOR = re.compile(r"(\*|[a-z][a-z0-9-]*)?((?:[.#][\w-]+)*)", re.I)
SPACE = re.compile(r"[ \t\n\f\r]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
UNSEEN = frozenset("head script style template noscript title iframe noembed noframes datalist audio video canvas".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr".split())
BLOCKS = PARAGRAPHS | frozenset("address article aside body caption dd details dialog div dt fieldset figcaption footer "
                                "form header hgroup html legend li main menu nav option section summary tr".split())
CELLS = frozenset(("td", "th"))
MAX_TABLE_DEPTH = 8

# A start tag ends these open elements, looking no further up than the listed borders.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
}
ENDED_BY |= dict.fromkeys(("thead", "tfoot"), ENDED_BY["tbody"])
ENDS_PARAGRAPH = BLOCKS - {"body", "html", "caption", "option", "tr", "legend"}
SCOPES = frozenset(("table", "td", "th", "caption", "template"))


class Element:
    """A tag with its children, which are elements or texts."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.children = tag, attributes, []

    def values(self) -> dict[str, str]:
        return {name.lower(): html.unescape(one or two or three)
                for name, one, two, three in reversed(ATTRIBUTE.findall(self.attributes))}


def build_tree(page: str) -> tuple[Element, list[str]]:
    """The element tree of a page, and its style sheets for screens."""
    root, styles, at = Element("html"), [], 0
    stack = [root]
    open_count: dict[str, int] = {"html": 1}

    def close_to(place: int) -> None:
        while len(stack) > place:
            open_count[stack.pop().tag] -= 1

    def end(tags: set[str], borders: set[str] | frozenset[str]) -> None:
        if any(open_count.get(tag) for tag in tags):
            for place in range(len(stack) - 1, 0, -1):
                if stack[place].tag in tags:
                    return close_to(place)
                if stack[place].tag in borders:
                    return

    while at < len(page):
        start = MARKUP.search(page, at)
        text = page[at:start.start() if start else len(page)]
        if text:
            stack[-1].children.append(html.unescape(text) if "&" in text else text)
        found = TAG.match(page, start.start()) if start else None
        if not found:
            break  # a tag that never closes takes the rest of the page with it
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            if open_count.get(tag) and tag != "html":
                end({tag}, SCOPES - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot") else frozenset(("table",)) - {tag})
            elif tag == "br":
                stack[-1].children.append(Element("br"))
            continue
        if tag == "html":
            continue
        if tag in ENDED_BY:
            end(*ENDED_BY[tag])
        if tag in ENDS_PARAGRAPH:
            end({"p"}, SCOPES)
        if tag == "body" or tag in BLOCKS:
            end({"head"}, frozenset())
        element = Element(tag, found[3])
        stack[-1].children.append(element)
        if tag in RAW:
            close = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(page, at)
            inside = page[at:close.start() if close else len(page)]
            at = close.end() if close else len(page)
            if tag == "style":
                if fits_screen(element.values().get("media", "")):
                    styles.append(inside)
            elif tag == "textarea":
                element.children.append(html.unescape(inside))
        elif tag not in VOID:
            stack.append(element)
            open_count[tag] = open_count.get(tag, 0) + 1
    return root, styles


def fits_screen(media: str) -> bool:
    """Whether a media query list holds on a desktop screen; what isn't understood doesn't."""
    def holds(feature: re.Match) -> bool | None:
        bound, side, sign, size, unit, trait, value = feature.groups()
        if side:
            own, size = SCREEN[side], float(size) * (1 if unit == "px" else 16)
            if sign == ":":
                sign = {"min-": ">=", "max-": "<="}.get(bound, "=")
            return {">=": own >= size, "<=": own <= size, ">": own > size, "<": own < size, "=": own == size}[sign]
        if trait not in SCREEN_TRAITS:
            return True if trait in ("width", "height", "color") and not value else None
        return value == SCREEN_TRAITS[trait] if value else SCREEN_TRAITS[trait] != "no-preference"

    def fits(query: str) -> bool:
        words = re.fullmatch(r"(?:(not|only)\s+)?([a-z]+)?((?:\s*(?:\band\b)?\s*\([^()]*\))*)", query)
        if not words or not (words[2] or words[3]):
            return False
        parts = [MEDIA_FEATURE.fullmatch(part) for part in re.findall(r"\([^()]*\)", words[3])]
        found = [words[2] in (None, "all", "screen"), *(part and holds(part) for part in parts)]
        return None not in found and all(found) != (words[1] == "not")

    return not media.strip() or any(fits(query.strip()) for query in media.lower().split(","))


def screen_rules(styles: str) -> Iterator[tuple[str, str]]:
    """Selectors and declarations of the rules that hold on a screen, in order."""
    styles = re.sub(r"/\*.*?(?:\*/|\Z)|<!--|-->", " ", styles, flags=re.S)
    opened: list[tuple[str, bool, list[str]]] = []  # prelude, whether rules in it hold, own declarations
    at = 0
    for mark in CSS_MARK.finditer(styles):
        if mark[0] not in "{};":
            continue
        text, at = styles[at:mark.start()].strip(), mark.end()
        if mark[0] == "{":
            name, _, condition = text.partition("(") if text.startswith("@media(") else text.partition(" ")
            holds = (name.lower() == "@media" and fits_screen(text[6:])) or name.lower() == "@layer" or (
                name.lower() == "@supports" and not condition.strip().lower().startswith("not")) or not text.startswith("@")
            # Rules inside a rule are for elements inside other ones.
            inside = not opened or (opened[-1][1] and opened[-1][0].startswith("@"))
            opened.append((text, holds and inside, []))
        elif opened:
            opened[-1][2].append(text)
            if mark[0] == "}":
                prelude, holds, own = opened.pop()
                if holds and not prelude.startswith("@"):
                    yield prelude, ";".join(own)


class VisibilityRules:
    """The style rules that show or hide elements, by tags, classes, ids and the elements around.

    Each part of a selector like ``.menu > p.a`` is a step that follows on the step before it,
    so an element is compared with the steps that name it, never with all of its ancestors.
    Selectors with anything else in them (states, attributes, siblings) are ignored.
    """

    def __init__(self, sheets: list[str]):
        self.steps: dict[str, list[tuple[frozenset[str], int, bool, int]]] = {}
        self.numbers: dict[tuple[int, bool, frozenset[str]], int] = {}
        self.effects: dict[int, dict[str, tuple[tuple, bool]]] = {}
        for order, (selectors, declarations) in enumerate(rule for styles in sheets for rule in screen_rules(styles)):
            if found := SHOWING.findall(declarations):
                for selector in selectors.split(","):
                    self.add(selector, found, order)

    def add(self, selector: str, declarations: list[tuple[str, str, str]], order: int) -> None:
        steps, weight = [], [0, 0, 0]  # ids, classes and tags
        for part in re.sub(r">\s*", " >", selector).split():
            compound = COMPOUND_SELECTOR.fullmatch(part.removeprefix(">"))
            if not compound or not compound[0]:
                return
            names = re.findall(r"[.#][\w-]+", compound[2])
            weight = [weight[0] + sum(name[0] == "#" for name in names), weight[1] + sum(name[0] == "." for name in names),
                      weight[2] + (compound[1] not in (None, "*"))]
            steps.append((part[0] == ">", frozenset([*names, (compound[1] or "*").lower()])))
        number = 0
        for child, names in steps:
            key = number, child, names
            if key not in self.numbers:
                self.numbers[key] = len(self.numbers) + 1
                rarest = max(names, key=lambda name: (name[0] in ".#", name))
                self.steps.setdefault(rarest, []).append((names, number, child, self.numbers[key]))
            number = self.numbers[key]
        if steps:
            prevail(self.effects.setdefault(number, {}), declarations, tuple(weight), order)

    def matching(self, names: set[str], around: dict[int, int], parent: frozenset[int]) -> frozenset[int]:
        """Steps that an element fits, given how many elements around it, and whether its parent, fit each."""
        return frozenset(number for name in names for needed, before, child, number in self.steps.get(name, ())
                         if needed <= names and (not before or (before in parent if child else around.get(before))))


def prevail(effects: dict[str, tuple[tuple, bool]], declarations: list[tuple[str, str, str]], weight: tuple, order: int) -> None:
    """Let declarations replace those of less weight: important ones first, then by selector, then the last."""
    for name, value, important in declarations:
        effect = (bool(important), weight, order), value.lower() in ("none", "hidden", "collapse")
        if name.lower() not in effects or effect[0] >= effects[name.lower()][0]:
            effects[name.lower()] = effect


def remove_hidden(root: Element, rules: VisibilityRules) -> None:
    """Take all elements out of the tree that a browser wouldn't show."""
    around: dict[int, int] = {}

    def judge(element: Element, parent: frozenset[int]) -> tuple[bool, frozenset[int]]:
        if element.tag in UNSEEN or element.tag == "input":
            return True, frozenset()
        values = element.values() if element.attributes.strip() else {}
        fits: frozenset[int] = frozenset()
        effects: dict[str, tuple[tuple, bool]] = {}
        if "hidden" in values:
            prevail(effects, [("display", "none", "")], (-1,), 0)
        if rules.steps:
            names = {"*", element.tag, f"#{values.get('id', '')}", *(f".{name}" for name in values.get("class", "").split())}
            fits = rules.matching(names, around, parent)
            for number in fits:
                for name, effect in rules.effects.get(number, {}).items():
                    effects[name] = max(effect, effects.get(name, effect))
        if "style" in values:
            prevail(effects, SHOWING.findall(values["style"]), (float("inf"),), 0)
        return any(hides for _, hides in effects.values()), fits

    waiting: list[tuple[Element | None, frozenset[int]]] = [(root, judge(root, frozenset())[1])]
    while waiting:
        element, fits = waiting.pop()
        for number in fits:
            around[number] = around.get(number, 0) + (1 if element else -1)
        if element is None:
            continue
        if fits:
            waiting.append((None, fits))
        seen: dict[tuple[str, str], tuple[bool, frozenset[int]]] = {}  # equal tags side by side are judged once
        shown = []
        for child in element.children:
            if not isinstance(child, str):
                key = child.tag, child.attributes
                if key not in seen:
                    seen[key] = judge(child, fits)
                if seen[key][0]:
                    continue
                waiting.append((child, seen[key][1]))
            shown.append(child)
        element.children = shown


class Page:
    """Lines of text with collapsed spaces and pending breaks."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.space, self.prefix = 0, False, ""

    def write(self, text: str, keep_spaces: bool = False) -> None:
        if not keep_spaces:
            lead = text[:1] in (" ", "\n", "\t", "\r", "\f")
            words = SPACE.sub(" ", text).strip(" ")
            self.space = self.space or lead
            if not words:
                return
            tail = text[-1:] in (" ", "\n", "\t", "\r", "\f")
        else:
            words, tail = text, False
        if not words:
            return
        if self.breaks and self.parts:
            self.parts.append("\n" * self.breaks)
        elif self.space and self.parts and not keep_spaces:
            self.parts.append(" ")
        self.parts.append(self.prefix + words)
        self.breaks, self.space, self.prefix = 0, tail, ""

    def line_break(self, lines: int = 1, more: bool = False) -> None:
        self.breaks = self.breaks + lines if more else max(self.breaks, lines)
        self.space = False

    def text(self) -> str:
        return "".join(self.parts)


def width(text: str) -> int:
    """Columns a text takes: wide characters take two, combining marks none."""
    if text.isascii():
        return len(text)
    return sum(0 if unicodedata.combining(sign) else 2 if unicodedata.east_asian_width(sign) in "WF" else 1
               for sign in text)


def table_rows(table: Element, depth: int) -> tuple[list[str], list[list[str]]]:
    """The captions, and each row's cell texts."""
    captions, rows = [], []
    waiting = [child for child in reversed(table.children)]
    while waiting:
        child = waiting.pop()
        if isinstance(child, str):
            if child.strip():
                captions.append(SPACE.sub(" ", child).strip())
        elif child.tag == "tr" or child.tag in CELLS:
            cells = []
            for cell in [child] if child.tag in CELLS else child.children:
                if isinstance(cell, str):
                    if cell.strip():
                        cells.append(SPACE.sub(" ", cell).strip())
                else:
                    cells.append(SPACE.sub(" ", render(cell, depth + 1)))
                    span = cell.values().get("colspan", "1") if cell.attributes else "1"
                    cells.extend([""] * (min(int(span), 100) - 1 if span.isdecimal() else 0))
            rows.append(cells)
        elif child.tag in ("tbody", "thead", "tfoot"):
            waiting.extend(reversed(child.children))
        else:
            captions.append(render(child, depth + 1))
    return [text for text in captions if text], [cells for cells in rows if any(cells)]


def aligned(rows: list[list[str]]) -> list[str]:
    """Rows as lines, with columns padded to their widest cell."""
    widths: list[int] = []
    for cells in rows:
        widths.extend([0] * (len(cells) - len(widths)))
        for place, cell in enumerate(cells):
            widths[place] = max(widths[place], width(cell))
    # A column of long texts isn't padded: its lines would be mostly spaces.
    return ["  ".join(cell + " " * (min(widths[place], 60) - width(cell)) for place, cell in enumerate(cells)).rstrip()
            for cells in rows]


def render(root: Element, depth: int = 0) -> str:
    """The visible text of an element; nesting of any depth needs no recursion but for tables."""
    page = Page()
    lists: list[list] = []  # tag and number of the last item
    pre = 0
    waiting: list = [root]
    while waiting:
        node = waiting.pop()
        if isinstance(node, str):
            page.write(node.strip("\n") if pre and page.breaks else node, keep_spaces=pre > 0)
        elif isinstance(node, tuple):  # the end of an element
            tag = node[0]
            page.line_break(2 if tag in PARAGRAPHS and not (lists[1:] and tag in ("ul", "ol")) else 1)
            if tag in ("ul", "ol", "menu"):
                lists.pop()
            pre -= tag == "pre"
            if tag == "li":
                page.prefix = ""
        elif node.tag == "br":
            page.line_break(1, more=True)
        elif node.tag == "table" and depth < MAX_TABLE_DEPTH:
            captions, rows = table_rows(node, depth)
            page.line_break(2)
            for line in [*captions, *aligned(rows)]:
                page.write(line, keep_spaces=True)
                page.line_break()
            page.line_break(2)
        else:
            tag = node.tag
            if tag == "img" and node.attributes:
                page.write(node.values().get("alt", ""))
            if tag in BLOCKS:
                page.line_break(2 if tag in PARAGRAPHS and not (lists and tag in ("ul", "ol")) else 1)
                waiting.append((tag,))
                if tag in ("ul", "ol", "menu"):
                    lists.append([tag, 0])
                elif tag == "li":
                    own = lists[-1] if lists else ["ul", 0]
                    own[1] += 1
                    page.prefix = "  " * min(len(lists) - 1, 20) + (f"{own[1]}. " if own[0] == "ol" else "- ")
                pre += tag == "pre"
            elif tag in CELLS:
                page.space = True
            waiting.extend(reversed(node.children))
    return page.text()


def visible_text(page: str) -> str:
    root, styles = build_tree(page)
    remove_hidden(root, VisibilityRules(styles))
    return render(root)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id`` and the visible ``text`` of each row's ``html``.

    One row per row of ``pages``. A null page gives null, a page with nothing visible an
    empty text. Broken markup is read as browsers do, as far as text order goes. Other
    columns are ignored.
    """
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([None if page is None else visible_text(page) for page in batch], dtype=object)

    extract.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return pages.select("page_id", F.pandas_udf(extract, "string")("html").alias("text"))
