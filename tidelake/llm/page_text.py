"""The main text of web pages from shallow features of their text blocks.

A page becomes a flat row of text blocks, parted by the tags that start a new line. The number of
words and the share of linked words of a block and its two neighbours, whether it stands in an
article, and whether an element around it is named like a menu, an advert or the like go
to a decision tree. A heading that says comments sets apart what follows it. The tree is fitted to the small labelled table below.
"""

from __future__ import annotations

import functools
import html
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|iframe|svg|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']++|"[^"<]*"|'[^'<]*'|["'])*+)>|<[!?/][^>]*>""",
    re.DOTALL | re.IGNORECASE,
)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("article aside body button div fieldset footer form header main menu nav ol section table ul".split())
#: Elements around a block, or words in their class, id or role, that set it apart from an article.
APART_TAGS = frozenset("aside button fieldset footer form header menu nav".split())
#: The words of the second line also name things that articles are about, so they must be a whole name or stand before a part of a page.
_APART = re.compile(
    r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|"""
    r"""menu|navbar|navigation|newsletter|popup|promo\w*|replies|sidebar|sponsor\w*|subscribe|toolbar|widget)(?![a-z])|"""
    r"""(?<![\w-])(?:header|login|nav|notices?|related|search|share|social)(?:[-_]?(?:area|articles?|bar|block|box|buttons?|container|form|icons?|links?|list|media|posts?|"""
    r"""section|stories|tools?|wrapper))?(?![\w-]))""",
    re.IGNORECASE,
)
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: A heading that is nothing but one of these, with a number or not, starts the comments of readers.
_COMMENTS = re.compile(r"[\W\d]*(?:reader |leave a )?(?:comments?|repl(?:y|ies)|responses|kommentare?|commentaires?|comentarios?)[\W\d]*", re.IGNORECASE)

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "article", "apart")
#: Blocks labelled by hand: the features in order, then 1 for main text and 0 for the rest.
LABELLED = """
1 1.0 0 0.0 1 1.0 0 1 0
1 1.0 1 1.0 1 1.0 0 1 0
2 1.0 1 1.0 18 0.0 0 1 0
3 1.0 2 1.0 2 1.0 0 0 0
1 1.0 1 1.0 40 0.0 0 0 0
2 1.0 60 0.0 2 1.0 0 0 0
18 0.0 1 1.0 12 0.0 0 1 0
25 0.0 2 1.0 14 0.0 0 1 0
60 0.0 1 1.0 9 0.0 0 1 0
9 0.0 80 0.0 0 0.0 0 1 0
14 0.1 45 0.0 0 0.0 0 1 0
35 0.0 120 0.0 20 0.0 0 1 0
20 0.0 35 0.0 15 0.0 1 1 0
6 0.3 90 0.0 0 0.0 0 0 0
4 0.0 1 1.0 3 1.0 0 0 0
3 0.0 70 0.0 0 0.0 0 0 0
5 0.8 30 0.0 40 0.0 1 1 0
4 1.0 50 0.0 3 1.0 1 1 0
8 1.0 7 1.0 9 1.0 0 0 0
18 1.0 20 1.0 17 1.0 0 0 0
7 1.0 70 0.0 8 1.0 0 0 0
9 1.0 8 1.0 45 0.0 0 0 0
30 0.9 60 0.0 25 0.9 0 0 0
16 0.0 5 1.0 6 1.0 0 0 0
22 0.0 8 1.0 7 1.0 0 0 0
18 0.0 6 1.0 9 1.0 0 0 0
5 0.0 3 1.0 2 1.0 0 0 0
3 0.0 50 0.0 4 1.0 0 0 0
4 0.0 65 0.0 2 0.0 0 0 0
12 0.0 18 0.0 90 0.0 1 0 1
9 0.0 1 1.0 60 0.0 1 0 1
80 0.0 12 0.0 45 0.0 1 0 1
45 0.0 80 0.0 3 0.0 1 0 1
3 0.0 45 0.0 70 0.0 1 0 1
1 0.0 60 0.0 30 0.0 1 0 1
1 0.0 2 0.0 1 0.0 1 0 1
70 0.1 3 0.0 9 0.0 1 0 1
5 0.0 30 0.0 14 0.0 1 0 1
30 0.2 5 0.0 2 1.0 1 0 1
2 1.0 40 0.0 40 0.0 1 0 1
6 0.9 55 0.0 35 0.0 1 0 1
60 0.0 4 0.0 75 0.0 0 0 1
75 0.1 60 0.0 40 0.0 0 0 1
40 0.0 75 0.1 6 0.3 0 0 1
25 0.0 1 1.0 50 0.0 0 0 1
20 0.1 40 0.0 30 0.0 0 0 1
4 0.0 1 1.0 60 0.0 0 0 1
7 0.0 2 1.0 35 0.0 0 0 1
3 0.0 60 0.0 70 0.0 0 0 1
5 0.0 40 0.0 25 0.0 0 0 1
8 0.0 0 0.0 50 0.1 0 0 1
10 0.0 55 0.0 22 0.0 0 0 1
45 0.3 50 0.0 40 0.0 0 0 1
22 0.0 45 0.0 1 1.0 0 0 1
35 0.0 30 0.0 8 1.0 0 0 1
23 0.0 1 0.0 3 0.0 0 0 1
60 0.0 2 0.0 1 0.0 0 0 1
30 0.0 4 0.0 5 0.0 0 0 1
45 0.0 1 0.0 4 1.0 0 0 1
24 0.0 3 0.0 2 0.0 0 0 1
90 0.1 5 0.0 2 0.0 0 0 1
26 0.0 9 0.0 1 1.0 0 0 1
"""


#: Weight of labelled blocks in an article or apart, against those whose words and links alone must tell.
MARKED = 5


def fit_tree(rows: np.ndarray, labels: np.ndarray) -> tuple | int:
    """A decision tree as nested ``(feature, limit, tree up to the limit, tree above it)``; a leaf is a label."""
    if labels.min() == labels.max():
        return int(labels[0])
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[:-1] + values[1:]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(part.size * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, limit, low
    if best is None:
        return int(labels.mean() >= 0.5)
    _, feature, limit, low = best
    return feature, float(limit), fit_tree(rows[low], labels[low]), fit_tree(rows[~low], labels[~low])


@functools.cache
def default_tree() -> tuple | int:
    """The tree of the labelled table."""
    table = np.array([line.split() for line in LABELLED.split("\n") if line], float)
    # Most blocks of the web stand in an article or apart from it, and count as often.
    table = np.repeat(table, np.where(table[:, 6:8].any(axis=1), MARKED, 1), axis=0)
    return fit_tree(table[:, :-1], table[:, -1])


def decide(tree: tuple | int, block: list[float]) -> int:
    while isinstance(tree, tuple):
        feature, limit, low, high = tree
        tree = low if block[feature] <= limit else high
    return tree


def text_blocks(page: str) -> list[tuple[str, int, int, int, int]]:
    """``(text, words, linked words, in an article, set apart)`` of every block with text, in page order."""
    blocks, parts, linked, in_link = [], [], 0, 0
    open_elements: list[tuple[str, int, int]] = []
    article = apart = at = heading = 0

    def end_block() -> None:
        nonlocal linked, apart
        text = " ".join("".join(parts).split())
        if text:
            # Comments go on to the end of the element that holds their heading.
            apart += bool(heading and _COMMENTS.fullmatch(text))
            blocks.append((text, text.count(" ") + 1, linked, int(article > 0), int(apart > 0)))
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        text = html.unescape(raw)
        parts.append(text)
        if in_link:
            linked += len(text.split())

    for m in _MARKUP.finditer(page):
        if m.start() > at:
            add(page[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name == "a":
            in_link = 0 if m[2] else 1
        elif name == "br":
            parts.append(" ")
        if name in INLINE:
            continue
        end_block()
        if name in HEADINGS:
            heading = not m[2]
        if name not in CONTAINERS:
            continue
        if m[2]:
            k = next((k for k in range(len(open_elements) - 1, -1, -1) if open_elements[k][0] == name), None)
            if k is not None:
                _, article, apart = open_elements[k]
                del open_elements[k:]
        else:
            open_elements.append((name, article, apart))
            # The head of an article is part of it.
            other = name in APART_TAGS and not (name == "header" and article)
            article += name in ("article", "main")
            apart += other or bool(_APART.search(m[4])) and name != "body"
    add(page[at:])
    end_block()
    return blocks


def main_text(page: str, tree: tuple | int | None = None) -> str:
    """The blocks of ``page`` that the tree takes for main text, parted by empty lines."""
    blocks = text_blocks(page)
    tree = default_tree() if tree is None else tree
    around = [(0, 0.0), *((words, linked / words) for _, words, linked, _, _ in blocks), (0, 0.0)]
    kept = [b[0] for k, b in enumerate(blocks) if decide(tree, [*around[k + 1], *around[k], *around[k + 2], b[3], b[4]])]
    return "\n\n".join(kept)


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page or "") for page in batch.column("html").to_pylist()]
        kept = batch.drop_columns(["html"])
        yield pa.record_batch([*kept.columns, pa.array(texts, pa.string())], [*kept.schema.names, "text"])


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the column ``text`` in place of ``html``.

    A null or empty page, and one without main text, has an empty text. A column named ``text``
    is replaced; every other column stays. Repeated rows get the same text, and an empty table gives an empty one.
    """
    pages = pages.drop("text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema.fields if f.name != "html")
    return pages.mapInArrow(_extract, f"{schema}, text string")
