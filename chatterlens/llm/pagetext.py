"""Main text of web pages, by a graphical model over the page's tree.

Every block element is main text or not.  What an element looks like speaks for one
of the two, and so does the state of its parent and of its children.  Messages
passed from the leaves up and from the root down (the sum-product algorithm, exact
on trees) give each element's probability.  Both kinds of potentials are counted
in labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.llm.arrow import row_slices
from chatterlens.llm.labelled_pages import PAGES

#: Elements that don't break a line of text; all others are blocks.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as such.
UNSHOWN = frozenset("head title script style template noscript textarea select option button iframe svg object".split())
#: A start tag of the second kind ends an open element of the first kind.
BLOCKS_IN_TEXT = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 "
                           "h5 h6 header hr main menu nav ol p pre section table ul".split())
ENDED_BY = {"p": BLOCKS_IN_TEXT, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
            "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}, "head": {"body", *BLOCKS_IN_TEXT}}
#: Elements that look the same in an article and around it; only short links in them speak for a menu.
LINES = frozenset("p h1 h2 h3 h4 h5 h6 blockquote ul ol li".split())
#: Up to so many characters, a link looks like an entry of a menu.
SHORT_LINK = 24
#: Elements that say nothing of their own about what they hold.
HOLDERS = frozenset("body main section div td".split())
#: An open element of this kind keeps the elements around it from being ended.
WALLS = frozenset("ul ol dl table select".split())


class PageTree(HTMLParser):
    """Block elements in page order, and the texts that lie directly in them."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.features, self.labels = [-1], [""], [[]], [False]
        self.texts: list[tuple[int, list[str]]] = []
        #: For each element, whether it lies in one that isn't shown or is one.
        self.unshown = [False]
        #: For each element, the length of its text and of what short links hold of it.
        self.lengths, self.linked = [0], [0]
        #: The element in which a link began that is still open.
        self.link: int | None = None
        self.open, self.broken = [0], True
        # A page without the tag has a body all the same.
        self.feed(page if re.search("<body", page, re.IGNORECASE) else f"<body>{page}")
        self.close()
        self._look_around()

    def _look_around(self) -> None:
        """Add what an element's looks owe to the texts and elements in it."""
        told, around = self.lengths[:], [False] * len(self.tags)
        for node in range(len(self.tags) - 1, 0, -1):
            parent, tag = self.parents[node], self.tags[node]
            around[parent] |= around[node] or tag == "article"
            if tag in LINES:
                told[parent] += told[node]
                told[node] = 0
            length, linked = self.lengths[node], self.linked[node]
            self.lengths[parent] += length
            self.linked[parent] += linked
            if tag in LINES and 2 * linked <= length:
                del self.features[node][0]
            elif around[node]:
                self.features[node][0] += " around an article"
        for node in range(1, len(self.tags)):
            if self.tags[node] in HOLDERS and 2 * told[node] > self.lengths[0]:
                self.features[node].append("tells most")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag == "a":
                self.link = self.open[-1] if any(name == "href" for name, _ in attrs) else None
            if tag == "br":
                self.handle_data(" ")
            return
        self.broken = True
        for at in range(len(self.open) - 1, 0, -1):
            ended = self.tags[self.open[at]]
            if tag in ENDED_BY.get(ended, ()):
                del self.open[at:]
                break
            if ended in WALLS:
                break
        if tag in EMPTY:
            return
        attrs = dict(attrs)
        named = " ".join(attrs.get(name) or "" for name in ("class", "id", "role")).lower()
        parent = self.open[-1]
        self.open.append(len(self.tags))
        self.parents.append(parent)
        self.tags.append(tag)
        self.lengths.append(0)
        self.linked.append(0)
        self.unshown.append(tag in UNSHOWN or self.unshown[parent])
        self.features.append([f"<{tag}>", *set(re.findall("[a-z]+", named))])
        self.labels.append("data-main" in attrs or self.labels[parent] and "data-rest" not in attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = None
        if tag in INLINE:
            return
        self.broken = True
        for at in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[at]] == tag:
                del self.open[at:]
                break

    def handle_data(self, data: str) -> None:
        if self.unshown[self.open[-1]]:
            return
        if self.broken:
            self.texts.append((self.open[-1], []))
            self.broken = False
        self.texts[-1][1].append(data)
        length = len(data.strip())
        self.lengths[self.open[-1]] += length
        if self.link is not None and self.link in self.open and length <= SHORT_LINK:
            self.linked[self.open[-1]] += length


class ContentModel:
    """Potentials counted in labelled pages."""

    def __init__(self, pages: tuple[str, ...]):
        nodes, seen, moves = Counter(), (Counter(), Counter()), Counter()
        for tree in map(PageTree, pages):
            for node in range(1, len(tree.tags)):
                if not tree.features[node]:
                    continue
                label = tree.labels[node]
                nodes[label] += 1
                above = tree.labels[tree.parents[node]]
                # These samples have fewer asides in their articles than real pages.
                moves[above, label] += 2 if above and not label else 1
                # An element that differs from its parent shows best what its looks mean.
                weight = 6 if label != above else 1
                for feature in tree.features[node]:
                    seen[label][feature] += weight
        #: By how much each feature favours main text.
        self.looks = {f: (seen[1][f] + 0.5) / (nodes[True] + 1) * (nodes[False] + 1) / (seen[0][f] + 0.5)
                      for f in seen[0] | seen[1]}
        #: Chance of main text below other text, and below main text.
        self.below = [(moves[p, True] + 0.5) / (moves[p, True] + moves[p, False] + 1) for p in (False, True)]

    def marginals(self, tree: PageTree) -> list[float]:
        """Each element's probability of being main text."""
        n = len(tree.tags)
        looks = [[self.looks[f] for f in features if f in self.looks] for features in tree.features]
        own = [math.prod(found) for found in looks]
        # A line that looks like nothing of its own is what its parent is.
        below = [self.below if found or tag not in LINES else (0.0, 1.0) for found, tag in zip(looks, tree.tags)]
        own[0] = 0.0  # the page around all elements is no main text
        # Upwards: odds of all that lies in an element, and its message to its parent.
        inside, message = own[:], [1.0] * n
        for node in range(n - 1, 0, -1):
            odds, (enter, stay) = inside[node], below[node]
            message[node] = (1 - stay + stay * odds) / (1 - enter + enter * odds)
            inside[tree.parents[node]] = min(max(inside[tree.parents[node]] * message[node], 1e-200), 1e200)
        inside[0] = 0.0
        # Downwards: odds of the rest of the page as seen from each element.
        odds = [0.0] * n
        for node in range(1, n):
            parent, (enter, stay) = odds[tree.parents[node]] / message[node], below[node]
            odds[node] = min(max(inside[node] * (enter + stay * parent) / (1 - enter + (1 - stay) * parent), 1e-200), 1e200)
        return [x / (1 + x) for x in odds]


@lru_cache(maxsize=1)
def _model() -> ContentModel:
    return ContentModel(PAGES)


def main_text(page: str) -> str:
    """The blocks of main text, white space made single, joined by empty lines."""
    tree = PageTree(page)
    chance = _model().marginals(tree)
    blocks = (" ".join("".join(parts).split()) for node, parts in tree.texts if chance[node] >= 0.5)
    return "\n\n".join(filter(None, blocks))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row: the main text of its whole ``html`` (empty if null or without any).

    Rows are kept one for one; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "html"):
            texts = pa.array([main_text(html or "") for html in batch["html"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        extract, "page_id long, url string, text string")
