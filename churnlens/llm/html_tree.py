"""Reading web pages into block trees, with the features a classifier needs."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import numpy as np

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|iframe)(?=[\s/>])[^<>]*+>(?:(?<=/>)|.*?(?:</\1\s*>|\Z))"
    # A tag that is never closed ends where the next one starts, so no tag is searched to the end of the page.
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)(?:>|(?=<)|\Z)"
    r"|<[!?/][^<>]*+(?:>|(?=<)|\Z)"
    r"|([^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
# Left out with all they hold; without an end tag only the start tag is.
HIDDEN = frozenset("noscript template svg select button object".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr del input".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A start tag of the key ends an open element of the values, as browsers do.
_ITEMS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_SCOPES = frozenset("ul ol dl table article section div body nav aside footer header main form".split())

TAG_GROUPS = {
    t: i
    for i, group in enumerate(
        ("p", "h1 h2 h3 h4 h5 h6", "li ul ol dl dd dt", "div section", "article main", "nav menu", "header",
         "footer address", "aside", "form fieldset", "table tbody tr td th", "blockquote pre figure figcaption")
    )
    for t in group.split()
}
GROUPS = max(TAG_GROUPS.values()) + 2

# Words in class, id and role that tell what an element is for.
ATTRIBUTE_WORDS = (
    "article body content entry main post story text",
    "nav navigation menu breadcrumb breadcrumbs pagination pager toc tabs links",
    "header masthead topbar branding logo",
    "footer foot copyright legal colophon contentinfo",
    "sidebar side aside widget related recommended rail complementary trending popular",
    "ad ads advert advertisement banner sponsor sponsored promo dfp",
    "cookie consent notice alert popup modal gdpr overlay warning message",
    "comment comments reply replies disqus respond discussion reactions",
    "form search login signup subscribe newsletter share social contact",
)
_WORD_KIND = {w: i for i, words in enumerate(ATTRIBUTE_WORDS) for w in words.split()}
_ATTRIBUTES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_MAIN = re.compile(r'data-main="(\d)"')

N_FEATURES = 2 * GROUPS + 2 * len(ATTRIBUTE_WORDS) + 14


def _hidden_parts(tokens: list[re.Match]) -> dict[int, int]:
    """Where each hidden element starts and ends, as places in the page; the innermost open one takes an end tag."""
    open_: dict[str, list[int]] = {tag: [] for tag in HIDDEN}
    ends = {}
    for m in tokens:
        if m[3] and (tag := m[3].lower()) in HIDDEN:
            if not m[2]:
                if tag != "svg" or not m[4].endswith("/"):
                    open_[tag].append(m.start())
            elif open_[tag]:
                ends[open_[tag].pop()] = m.end()
    return ends


class Page:
    """Block elements in page order (element 0 is the page) and their text blocks."""

    def __init__(self, html: str):
        self.parent, self.tag, self.words, self.main = [0], ["html"], [0], [None]
        self.blocks: list[tuple[int, str]] = []
        self.links: list[int] = [0]
        self.inline: list[int] = [0]
        self._read(html)

    def _read(self, html: str) -> None:
        stack, text, anchors = [0], [], 0
        open_: Counter[str] = Counter()  # tags on the stack, to search it only for what it holds

        def close(i: int) -> None:
            open_.subtract(self.tag[node] for node in stack[i:])
            del stack[i:]

        def flush() -> None:
            if text:
                joined = " ".join("".join(text).split())
                if joined:
                    self.blocks.append((stack[-1], joined))
                text.clear()

        tokens = list(_TOKEN.finditer(html))
        hidden, shown_from = _hidden_parts(tokens), 0
        for m in tokens:
            if m.start() < shown_from:
                continue
            raw = m[5]
            if raw is not None:
                text.append(unescape(raw) if "&" in raw else raw)
                if anchors:
                    self.links[stack[-1]] += len(raw)
                continue
            if m[3] is None:
                continue
            tag, closing = m[3].lower(), bool(m[2])
            if tag in HIDDEN:
                shown_from = hidden.get(m.start(), 0)
                continue
            if tag in INLINE:
                self.inline[stack[-1]] += 1
                if tag == "a":
                    anchors = 0 if closing else 1
                elif tag == "br":
                    text.append(" ")
                continue
            flush()
            anchors = 0
            if closing:
                for i in range(len(stack) - 1, 0, -1) if open_[tag] else ():
                    if self.tag[stack[i]] == tag:
                        close(i)
                        break
                continue
            ends = _ITEMS.get(tag, ())
            for i in range(len(stack) - 1, 0, -1) if open_["p"] or any(open_[t] for t in ends) else ():
                open_tag = self.tag[stack[i]]
                if open_tag == "p" or open_tag in ends:
                    close(i)
                elif open_tag in _SCOPES:
                    break
            if tag in ("html", "body", "head"):
                continue
            kinds = 0
            for _, value in _ATTRIBUTES.findall(m[4]) if "=" in m[4] else ():
                for word in re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower()):
                    if word in _WORD_KIND:
                        kinds |= 1 << _WORD_KIND[word]
            label = _MAIN.search(m[4]) if "data-main" in m[4] else None
            if tag in EMPTY:
                continue
            self.parent.append(stack[-1])
            self.tag.append(tag)
            self.words.append(kinds)
            self.main.append(int(label[1]) if label else None)
            self.links.append(0)
            self.inline.append(0)
            stack.append(len(self.tag) - 1)
            open_[tag] += 1
        flush()

    def features(self) -> np.ndarray:
        """One row per element: own and inherited tag and attribute kinds, density, depth, siblings."""
        n, parent = len(self.tag), self.parent
        own, count, stops = [0] * n, [0] * n, [0] * n
        for node, text in self.blocks:
            own[node] += len(text)
            count[node] += 1
            stops[node] += text.count(".") + text.count(",")
        chars, links, blocks, marks, size = own[:], self.links[:], count[:], stops[:], [1] * n
        for i in range(n - 1, 0, -1):
            for totals in (chars, links, blocks, marks, size):
                totals[parent[i]] += totals[i]
        depth, place, alike, above_tags, above_words = [0] * n, [0] * n, {}, [0] * n, [0] * n
        groups, children = [TAG_GROUPS.get(t, GROUPS - 1) for t in self.tag], [0] * n
        for i in range(1, n):
            p = parent[i]
            depth[i], place[i] = depth[p] + 1, children[p]
            children[p] += 1
            alike[p, groups[i]] = alike.get((p, groups[i]), 0) + 1
            above_tags[i] = above_tags[p] | (1 << groups[p] if p else 0)
            above_words[i] = above_words[p] | self.words[p]
        out = np.zeros((n, N_FEATURES), np.float32)
        out[np.arange(n), groups] = 1
        bits = np.arange(max(GROUPS, len(ATTRIBUTE_WORDS)))
        kinds, at = len(ATTRIBUTE_WORDS), GROUPS
        for values, width in ((above_tags, GROUPS), (self.words, kinds), (above_words, kinds)):
            out[:, at : at + width] = np.array(values)[:, None] >> bits[:width] & 1
            at += width
        parents = np.array(parent)
        chars_, size_, blocks_ = np.array(chars, float), np.array(size, float), np.array(blocks, float)
        siblings = np.array([children[p] for p in parent], float)
        out[:, at:] = np.stack(
            [
                np.log1p(chars_),
                np.array(links) / (chars_ + 1),
                np.log1p(chars_ / size_),
                np.log1p(chars_ / (blocks_ + 1)),
                np.array(marks) / (chars_ + 1),
                chars_ / (chars_[0] + 1),
                chars_ / (chars_[parents] + 1),
                np.array(depth),
                np.log1p(siblings),
                np.array(place) / (siblings + 1),
                np.array([alike.get((p, g), 1) for p, g in zip(parent, groups)]) / (siblings + 1),
                np.array(self.inline) / (np.array(own) + 1),
                np.log1p(np.array(children)),
                np.arange(n) / n,
            ],
            axis=1,
        )
        return out


def decode(page: Page, probability: np.ndarray) -> np.ndarray:
    """Which elements belong to the main text, never one inside an element that does not.

    Chooses the labelling with the greatest likelihood among those in which all
    that lies inside an excluded element is excluded too.
    """
    n, parent = len(page.tag), page.parent
    p = np.clip(probability, 1e-4, 1 - 1e-4)
    keep, drop = np.log(p).tolist(), np.log1p(-p).tolist()
    for i in range(n - 1, 0, -1):
        keep[parent[i]] += max(keep[i], drop[i])
        drop[parent[i]] += drop[i]
    kept = np.zeros(n, bool)
    kept[0] = True
    for i in range(1, n):
        kept[i] = kept[parent[i]] and keep[i] > drop[i]
    return kept


def main_text(page: Page, kept: np.ndarray) -> str:
    return "\n".join(text for node, text in page.blocks if kept[node])
