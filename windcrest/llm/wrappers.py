"""Extract the main text of web pages by wrapper induction.

Pages of one host share a template. Simple tree matching aligns every page with
one page of its host: nodes that say the same on most pages are template, nodes
that vary are slots with content. Elements whose tag or class says what they are
(menus, adverts, forms, comments ...) are template from the start.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windcrest.llm.common import written
from windcrest.llm.urls import host

SAME_PAGES, SAME_SHARE = 3, 0.5  # a template node is the same on so many pages at least, and on this share of those that have it
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|iframe|textarea|title)\b[^>]*+>.*?(?:</\1\s*>|\Z)|"
    r"<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?][^>]*+>|[^<]++|<", re.S | re.I)
LABELS = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
WHOLE = 0.9  # of a page's text: a form with so much is around the page
DEEPEST = 200  # elements nested deeper stand beside each other
CONTENT = {"article", "main"}
TEMPLATE = set("nav footer aside form button select dialog menu svg object head".split())
TELLING = (r"ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|nav\w*|menu|breadcrumbs?|footer|cookies?|consent|notices?|alert|popup|modal|comments?|feedback|"
           r"replies|disqus|respond|share|sharing|social|related|newsletter|subscribe|login|complementary|contentinfo|search")
ROLES = re.compile(rf"(?:^|[\s_-])(?:{TELLING})(?:$|[\s_-])", re.I)
# Inside content a name has to tell as a whole: "social-links" does, "social-history" may be a chapter.
WHOLE_NAMES = re.compile(rf"(?:^|\s)(?:(?:reader|user|visitor)s?[_-])?(?:{TELLING})(?:[_-]+(?:{TELLING}|area|bar|block|box|buttons?|links|list|posts|section|wrapper|\d+))*(?:$|\s)", re.I)
PROSE = {"p", "blockquote", "pre"}
HEADERS = re.compile(r"(?:^|[\s_-])(?:header|masthead)(?:$|[\s_-])", re.I)  # of the site, unless inside content


class Node:
    __slots__ = ("tag", "roles", "names", "children", "shown", "holds_content")

    def __init__(self, tag: str, roles: str = "", names: str = ""):
        self.tag, self.roles, self.names, self.children, self.shown = tag, roles, names, [], None  # roles: names and id
        self.holds_content = tag in CONTENT or tag in ("html", "body")

    def text(self) -> str:
        """All text below, to compare nodes by."""
        if self.shown is None:
            self.shown = " ".join(c if isinstance(c, str) else c.text() for c in self.children)
        return self.shown


def parse(source: str) -> Node:
    """A tree of elements and texts. Unclosed elements end with their parent, a paragraph or item also where the next begins."""
    root = Node("html")
    open_nodes, forms = [root], []
    for m in TOKEN.finditer(source):
        end, tag = m[2], m[3]
        if tag is None:
            if m[0][0] != "<" or m[0] == "<":
                open_nodes[-1].children.append(m[0])
            continue
        tag = tag.lower()
        if end:
            for i in range(len(open_nodes) - 1, 0, -1):
                if open_nodes[i].tag == tag:
                    del open_nodes[i:]
                    break
            continue
        if tag not in INLINE or tag == "li":
            # A new block ends an open paragraph, with the inline elements that were left open in it.
            for i in range(len(open_nodes) - 1, 0, -1):
                if open_nodes[i].tag == "p" or open_nodes[i].tag == tag == "li":
                    del open_nodes[i:]
                if i < len(open_nodes) and open_nodes[i].tag not in INLINE:
                    break
        labels = [(of.lower(), a or b or c) for of, a, b, c in LABELS.findall(m[4])] if m[4] else []
        node = Node(tag, " ".join(n for _, n in labels), " ".join(n for of, n in labels if of != "id"))
        open_nodes[-1].children.append(node)
        if node.holds_content:
            for above in open_nodes:
                above.holds_content = True
        if tag == "form":
            forms.append(node)
        if tag not in VOID and not m[4].endswith("/") and len(open_nodes) < DEEPEST:
            open_nodes.append(node)
    # Some sites put the whole page into a form.
    letters = len("".join(root.text().split())) if forms else 0
    for form in forms:
        form.holds_content = form.holds_content or len("".join(form.text().split())) >= WHOLE * letters
    return root


def is_template(node: Node, in_content: bool) -> bool:
    """Whether tag or names tell. Names never tell it of an element that is or holds the page's content, nor of a header inside content."""
    if node.tag == "form":
        return not node.holds_content
    if node.tag in TEMPLATE or node.tag == "header" and not in_content and not node.holds_content:
        return True
    if not node.roles or node.holds_content or node.tag == "header" and in_content:
        return False
    if in_content:
        return bool(WHOLE_NAMES.search(node.names))
    return bool(ROLES.search(node.roles) or HEADERS.search(node.roles))


def elements(node: Node) -> list[Node]:
    return [c for c in node.children if isinstance(c, Node) and c.tag not in INLINE and not is_template(c, False)]


def digest(*parts: object) -> int:
    return int.from_bytes(hashlib.blake2b("\0".join(map(str, parts)).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


class Slot:
    """A node that may be template: outside content elements, with text. ``of`` is the page's node or its number in the host's outline."""

    __slots__ = ("tag", "key", "children", "shape", "of")

    def __init__(self, tag: str, key: int, children: list[Slot], of: Node | int):
        self.tag, self.key, self.children, self.of = tag, key, children, of
        self.shape = hash((tag, *[c.shape for c in children]))


def slots(node: Node) -> Slot:
    below = [] if node.tag in CONTENT else [slots(c) for c in elements(node) if c.text().strip()]
    return Slot(node.tag, digest(" ".join(node.text().split())), below, node)


def outline(source: str) -> str:
    """The slots of a page as JSON, which is much shorter than the page."""
    def plain(slot: Slot) -> list:
        return [slot.tag, slot.key, [plain(c) for c in slot.children]]

    return json.dumps(plain(slots(parse(source))))


def read_outline(text: str) -> Slot:
    number = iter(range(len(text)))

    def slot(tag: str, key: int, below: list) -> Slot:
        of = next(number)
        return Slot(tag, key, [slot(*b) for b in below], of)

    return slot(*json.loads(text))


class Matching:
    """Simple tree matching: the most nodes that two trees have in common, in order and under common parents."""

    def __init__(self) -> None:
        self.sizes: dict[tuple[int, int], int] = {}  # by shape: pages hold many parts of the same shape

    def size(self, a: Slot, b: Slot) -> int:
        if a.tag != b.tag:
            return 0
        if (a.shape, b.shape) not in self.sizes:
            self.sizes[a.shape, b.shape] = 1 + int(self.best(*self.children(a, b), texts=False)[-1])
        return self.sizes[a.shape, b.shape]

    def children(self, a: Slot, b: Slot) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sizes by kind of child, and for the children of both their kind and text."""
        kinds = [{c.shape: c for c in s.children} for s in (a, b)]
        sizes = np.array([[self.size(x, y) for y in kinds[1].values()] for x in kinds[0].values()]).reshape(len(kinds[0]), len(kinds[1]))
        left, right = (np.array([(list(k).index(c.shape), c.key) for c in s.children], np.int64).reshape(-1, 2) for k, s in zip(kinds, (a, b)))
        return sizes, left, right

    @staticmethod
    def gain(sizes: np.ndarray, one: np.ndarray, right: np.ndarray, texts: bool) -> np.ndarray:
        """What pairing one child with each of ``right`` adds; the same text counts as one more node."""
        own = sizes[one[0], right[:, 0]]
        return own + ((own > 0) & (right[:, 1] == one[1])) if texts else own

    def best(self, sizes: np.ndarray, left: np.ndarray, right: np.ndarray, texts: bool = True) -> np.ndarray:
        """The best sum of pairs in order between all of ``left`` and each beginning of ``right``."""
        total = np.zeros(len(right) + 1, np.int64)
        for one in left if len(right) else []:
            total[1:] = np.maximum.accumulate(np.maximum(total[1:], total[:-1] + self.gain(sizes, one, right, texts)))
        return total

    def pairs(self, sizes: np.ndarray, left: np.ndarray, right: np.ndarray, i: int = 0, j: int = 0) -> list[tuple[int, int]]:
        """The pairs of that sum, found by halving ``left``, so that long lists take little memory."""
        if not len(left) or not len(right):
            return []
        if len(left) == 1:
            gain = self.gain(sizes, left[0], right, True)
            return [(i, j + int(gain.argmax()))] if gain.max() else []
        half = len(left) // 2
        cut = int((self.best(sizes, left[:half], right) + self.best(sizes, left[half:][::-1], right[::-1])[::-1]).argmax())
        return self.pairs(sizes, left[:half], right[:cut], i, j) + self.pairs(sizes, left[half:], right[cut:], i + half, j + cut)

    def align(self, page: Slot, host_page: Slot) -> Iterator[tuple[Slot, int]]:
        """The page's slots that the host's outline has too, with their numbers there."""
        rest = [(page, host_page)]
        while rest:
            a, b = rest.pop()
            yield a, b.of
            if a.children and b.children:
                rest.extend((a.children[i], b.children[j]) for i, j in self.pairs(*self.children(a, b)))


def constant_nodes(page: Node, host_page: Slot, template: set[tuple[int, int]], matching: Matching) -> set[int]:
    """Ids of the page's nodes that are template. A paragraph beside others that vary is text which pages share, and stays."""
    aligned = list(matching.align(slots(page), host_page))
    constant = {id(slot.of) for slot, number in aligned if (number, slot.key) in template and not slot.of.holds_content}
    for slot, _ in aligned:
        prose = [c for c in slot.children if c.tag in PROSE]
        if any(id(c.of) not in constant for c in prose):
            constant -= {id(c.of) for c in prose}
    return constant


def slot_text(page: Node, constant: set[int]) -> str:
    """The blocks of the page's slots, one a line, with references decoded and white space made single spaces."""
    blocks: list[str] = []
    words: list[str] = []

    def flush() -> None:
        if block := " ".join(html.unescape("".join(words)).split()):
            blocks.append(block)
        words.clear()

    # (node, whether inside a content element); None ends a block. No recursion: trees may be deep.
    rest: list[tuple[Node | str | None, bool]] = [(page, False)]
    while rest:
        node, inside = rest.pop()
        if node is None:
            flush()
        elif isinstance(node, str):
            words.append(node)
        elif not is_template(node, inside) and id(node) not in constant:
            inside = inside or node.tag in CONTENT
            if node.tag == "br":
                words.append(" ")
            elif node.tag not in INLINE:
                flush()
                rest.append((None, inside))
            rest.extend((c, inside) for c in reversed(node.children))
    flush()
    return "\n".join(blocks)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every page; null and empty pages give an empty text.

    The page with the smallest hash gives a host's outline. Every page is then
    aligned with it and counts, but pages with the same text only once. Outlines
    and templates are written first, which lets Spark split the rows of a large
    host.
    """
    @F.pandas_udf("string")
    def outline_of(sources: pd.Series) -> pd.Series:
        return sources.map(outline)

    def votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, matching, read = set(), Matching(), {}
            for name, source, shape in zip(batch["host"], batch["html"], batch["outline"]):
                if name not in read:
                    read[name] = read_outline(shape)
                page = slots(parse(source))
                rows.update((name, number, slot.key, page.key) for slot, number in matching.align(page, read[name]) if not slot.of.holds_content)
            yield pd.DataFrame(list(rows), columns=["host", "number", "key", "page"])

    named = pages.where("html IS NOT NULL").select(host(F.col("url")).alias("host"), "html")
    first = written(named.groupBy("host").agg(F.min(F.xxhash64("html")).alias("first")), "first-pages").withColumnRenamed("host", "of_host")
    chosen = named.join(first, (F.col("host") == F.col("of_host")) & (F.xxhash64("html") == F.col("first"))).groupBy("of_host").agg(F.min("html").alias("html"))
    outlines = written(chosen.select("of_host", outline_of("html").alias("outline")), "outlines")
    nodes = written(named.join(outlines, F.col("host") == F.col("of_host")).select("host", "html", "outline")
                    .mapInPandas(votes, "host string, number int, key long, page long"), "nodes")
    same = nodes.groupBy("host", "number", "key").agg(F.count_distinct("page").alias("same")).where(F.col("same") >= SAME_PAGES)
    having = nodes.groupBy("host", "number").agg(F.count_distinct("page").alias("pages"))
    constant = same.join(having, ["host", "number"]).where(F.col("same") >= SAME_SHARE * F.col("pages"))
    found = constant.groupBy("host").agg(F.collect_list("number").alias("numbers"), F.collect_list("key").alias("keys"))
    templates = written(found.join(outlines, F.col("host") == F.col("of_host")).select("of_host", "outline", "numbers", "keys"), "templates")

    @F.pandas_udf("string")
    def text_of(sources: pd.Series, outlines: pd.Series, numbers: pd.Series, keys: pd.Series) -> pd.Series:
        matching, read, texts = Matching(), {}, []
        for source, shape, places, said in zip(sources, outlines, numbers, keys):
            page, constant = parse(source or ""), set()
            if source and shape is not None:
                if shape not in read:
                    read[shape] = read_outline(shape), set(zip(places.tolist(), said.tolist()))
                constant = constant_nodes(page, *read[shape], matching)
            texts.append(slot_text(page, constant))
        return pd.Series(texts, dtype=object)

    joined = pages.select("page_id", "url", "html").join(templates, host(F.col("url")) == F.col("of_host"), "left")
    return joined.select("page_id", "url", text_of("html", "outline", "numbers", "keys").alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
