"""Find the main text of web pages by scoring the tree of their elements.

A page is read into a tree whose leaves are blocks of text. Each block passes
points for its length and its commas to the elements around it: all to the one
that contains it, half to the next, a third to the one after. An element's sum
is discounted by the share of its text that stands in links. The best element
is kept together with those of its siblings that score well too.

Elements named as what surrounds an article, such as a sidebar, are left out. A
name that only contains such a word may as well belong to a wrapper of the whole
page, so an element with an article or most of the text in it stays.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_TAG = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+(?:>|\Z)|(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+(?:>|\Z)))""",
    re.S,
)
#: any attribute with its value, so that no part of a value passes for a name
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s"'>]++)))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template".split())
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: elements that only hold text; their points go to what contains them
LEAF = frozenset("p h1 h2 h3 h4 h5 h6 pre li dt dd td th blockquote figcaption caption".split())
#: an opening tag ends an open element of the same group
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPE = frozenset("ul ol dl table html body article section div main aside".split())
NEVER = frozenset("head nav footer aside form button select object svg canvas audio video menu dialog".split())
NEVER_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu form".split())
#: words in a class or id that mark what surrounds an article
AROUND = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo promotion recommended related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
HEADERS = frozenset({"header", "masthead", "topbar"})
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: how sure a name is to mark what surrounds an article
NOT, PERHAPS, SURELY = range(3)


class Element:
    __slots__ = ("name", "parent", "dropped", "inside", "around", "score", "chars", "linked", "depth")

    def __init__(self, name: str, parent: Element | None, dropped: bool, inside: bool, around: int = NOT):
        self.name, self.parent, self.dropped, self.inside = name, parent, dropped, inside
        self.around = around
        self.score, self.chars, self.linked = 0.0, 0, 0
        self.depth = parent.depth + 1 if parent else 0


def _is_dropped(name: str, rest: str, inside: bool) -> bool:
    if name in NEVER or (name == "header" and not inside):
        return True
    if name in ("body", "html", "article", "main") or len(rest) < 4:
        return False
    for key, *values in _ATTRIBUTE.findall(rest):
        key, value = key.lower(), next(filter(None, values), "")
        if key == "hidden" or key == "aria-hidden" and value == "true" or key == "style" and re.search(r"display\s*:\s*none", value):
            return True
        words = {w.lower() for w in _WORD.findall(value)}
        if key == "role" and words & NEVER_ROLES:
            return True
    return False


def _is_around(name: str, rest: str, inside: bool) -> int:
    """Whether a class or id marks what surrounds an article. Within an article,
    and for headings, whose ids tell their topic, only whole names count."""
    found = NOT
    if name in ("body", "html", "article", "main") or len(rest) < 4:
        return found
    marks = AROUND if inside else AROUND | HEADERS
    for key, *values in _ATTRIBUTE.findall(rest):
        if key.lower() in ("class", "id"):
            value = next(filter(None, values), "")
            if not marks.isdisjoint(value.lower().split()):
                return SURELY
            if not inside and name not in HEADINGS and not marks.isdisjoint(w.lower() for w in _WORD.findall(value)):
                found = PERHAPS
    return found


def read_blocks(page: str) -> list[tuple[Element, str, int]]:
    """Blocks of text in page order, each with the element that holds it and the
    number of its characters in links. What can't be main text is left out."""
    root = Element("", None, False, False)
    stack, blocks, pieces = [root], [], []
    linked = links = at = 0
    opened: Counter[str] = Counter()

    def close() -> None:
        nonlocal links
        name = stack.pop().name
        opened[name] -= 1
        links -= name == "a"

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            holder = stack[-1]
            while holder.name not in BLOCK and holder.parent:
                holder = holder.parent
            if not holder.dropped:
                blocks.append((holder, text, min(linked, len(text))))
        pieces.clear()
        linked = 0

    def say(text: str) -> None:
        nonlocal linked
        if text and not stack[-1].dropped:
            text = html.unescape(text)
            pieces.append(text)
            if links:
                linked += len(text)

    while tag := _TAG.search(page, at):
        say(page[at : tag.start()])
        at, name = tag.end(), (tag["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            pieces.append(" ")
        elif tag["close"]:
            if name in BLOCK:
                flush()
            if opened[name]:
                while stack[-1].name != name:
                    close()
                close()
        elif name in RAW:
            end = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        else:
            if name in BLOCK:
                flush()
                ends = CLOSES.get(name, ()) if name in CLOSES else {"p"}
                if any(opened[end] for end in ends):
                    depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].name in ends or stack[k].name in SCOPE), 0)
                    if depth and stack[depth].name in ends:
                        while len(stack) > depth:
                            close()
            if name not in VOID:
                top = stack[-1]
                dropped = top.dropped or _is_dropped(name, tag["rest"], top.inside)
                if name in ("article", "main") and not dropped:
                    for element in stack:
                        if name == "main" or element.around == PERHAPS:
                            element.around = NOT
                stack.append(Element(name, top, dropped, top.inside or name in ("article", "main"), NOT if dropped else _is_around(name, tag["rest"], top.inside)))
                opened[name] += 1
                links += name == "a"
    say(page[at:])
    flush()
    elements = _measure(blocks)
    most = sum(len(text) for _, text, _ in blocks) / 2
    out = _within(elements, {e for e in elements if e.around == SURELY or e.around and e.chars <= most})
    return [block for block in blocks if block[0] not in out] if out else blocks


def _up(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _measure(blocks: list[tuple[Element, str, int]]) -> list[Element]:
    """The elements around blocks, from each block outwards; tells each how many
    characters it holds. Every element adds to its parent once."""
    found: dict[Element, None] = {}
    for holder, _, _ in blocks:
        for element in _up(holder):
            if element in found:
                break
            found[element] = None
            element.chars = element.linked = 0
    for holder, text, linked in blocks:
        holder.chars += len(text)
        holder.linked += linked
    for element in sorted(found, key=lambda e: -e.depth):
        if element.parent:
            element.parent.chars += element.chars
            element.parent.linked += element.linked
    return list(found)


def _within(elements: list[Element], chosen: set[Element]) -> set[Element]:
    """The chosen elements and those inside them."""
    inner = set(chosen)
    for element in sorted(elements, key=lambda e: e.depth) if chosen else ():
        if element.parent in inner:
            inner.add(element)
    return inner


def main_text(page: str | None) -> str:
    """The main text of a page: its blocks joined by a blank, character
    references decoded, white space within a block as one blank."""
    blocks = read_blocks(page or "")
    if not blocks:
        return ""
    seen = _measure(blocks)
    for holder, text, _ in blocks:
        points = min(len(text) / 25, 1) + text.count(",") + min(len(text) / 100, 3)
        above = holder.parent if holder.name in LEAF else holder
        for k, element in zip((1, 2, 3), _up(above)):
            element.score += points / k
    value = lambda e: e.score * (1 - e.linked / e.chars)
    best = max(seen, key=value)
    # parts of a marked article belong together
    best = next((e for e in _up(best) if e.name == "article"), best)
    least = max(3.0, value(best) / 5)
    kept = {e for e in seen if e is best or e.parent is best.parent and best.parent and (value(e) >= least or e.name == "p" and e.chars > 80 and e.linked < e.chars / 4)}
    kept = _within(seen, kept)
    return " ".join(text for holder, text, _ in blocks if holder in kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py()) for page in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; returns ``page_id``,
    ``url``, ``text`` and ``n_chars`` (code points), one row for each row. A null
    or empty page, or one without main text, gives an empty text. Unclosed and
    misnested elements are read as far as they make sense; text without any
    element is a block. Other columns are ignored.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all ``pages``."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
