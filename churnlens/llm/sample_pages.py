"""Made-up web pages with known main text, to fit the page classifier.

Every page draws its own layout: which parts it has, their order, the elements
and attribute names they use, and how long their texts are.  Elements carry
data-main="1" or "0", which the classifier's features leave out.
"""

from __future__ import annotations

import random

_PARTS = {
    "nav": (["nav", "div", "ul"], ["menu", "main-nav", "navigation", "breadcrumbs", ""]),
    "header": (["header", "div"], ["site-header", "masthead", "topbar", ""]),
    "footer": (["footer", "div"], ["footer", "site-footer", "copyright", ""]),
    "sidebar": (["aside", "div", "section"], ["sidebar", "widget", "related-posts", "right-rail"]),
    "ad": (["div", "aside", "section"], ["ad", "advert top", "ads-box", "sponsored", "banner", "promo"]),
    "notice": (["div", "section", "p"], ["cookie-notice", "consent", "alert", "gdpr-popup", "notice"]),
    "comments": (["section", "div", "ol"], ["comments", "comment-list", "replies", "discussion"]),
    "form": (["form", "div"], ["newsletter", "search-form", "login", "subscribe", ""]),
}
_MAIN = (["article", "main", "div", "section"], ["content", "post", "article-body", "entry-content", "story", "c1", "", ""])


def _sentence(rng: random.Random, words: int) -> str:
    letters = "abcdefghilmnoprstuvé"
    out = ["".join(rng.choices(letters, k=rng.randint(1, 11))) for _ in range(words)]
    style = rng.random()
    if style < 0.06:
        out = [w + "!!" for w in out]
    elif style < 0.12:
        out = [w + rng.choice(["%%%", "$$$", "***", "###"]) for w in out]
    elif style < 0.8:
        out = [w + rng.choice(["", "", "", "", "", ",", "."]) for w in out]
    text = " ".join(out)
    return text.upper() if 0.04 < style < 0.08 else text.capitalize()


def _element(tag: str, name: str, main: int, inner: str, rng: random.Random) -> str:
    attribute = f' {rng.choice(["class", "class", "id"])}="{name}"' if name else ""
    return f'<{tag} data-main="{main}"{attribute}>{inner}</{tag}>'


def _part(kind: str, rng: random.Random) -> str:
    tags, names = _PARTS[kind]
    tag, name = rng.choice(tags), rng.choice(names)
    if tag in ("div", "ul", "p", "section") and not name:
        name = next(n for n in names if n)

    def links(n: int) -> str:
        return "".join(f'<li data-main="0"><a href="/x">{_sentence(rng, rng.randint(1, 3))}</a></li>' for _ in range(n))

    if kind == "nav":
        inner = links(rng.randint(2, 9))
        inner = inner if tag == "ul" else f'<ul data-main="0">{inner}</ul>'
    elif kind == "comments":
        item = rng.choice(["div", "li", "p"])
        inner = "".join(_element(item, rng.choice(["comment", "reply", ""]), 0, _sentence(rng, rng.randint(1, 60)), rng) for _ in range(rng.randint(1, 8)))
    elif kind == "form":
        inner = f"<label>{_sentence(rng, 2)}</label><input name=q><p data-main=\"0\">{_sentence(rng, rng.randint(2, 15))}</p>"
    elif kind == "sidebar" and rng.random() < 0.6:
        inner = f'<h3 data-main="0">{_sentence(rng, 2)}</h3><ul data-main="0">{links(rng.randint(2, 7))}</ul>'
    elif tag != "p" and rng.random() < 0.5:
        inner = f'<p data-main="0">{_sentence(rng, rng.randint(2, 40))}</p>'
    else:
        inner = _sentence(rng, rng.randint(2, 30))
    return _element(tag, name, 0, inner, rng)


def _article(rng: random.Random) -> str:
    blocks = [f'<h1 data-main="1">{_sentence(rng, rng.randint(1, 12))}</h1>'] if rng.random() < 0.85 else []
    for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 15, 30])):
        text, kind = _sentence(rng, rng.choice([1, 2, 4, 10, 25, 60, 150])), rng.random()
        if kind < 0.8:
            text = f"<b>{text}</b>" if rng.random() < 0.15 else text
            blocks.append(f'<p data-main="1">{text}</p>')
        elif kind < 0.87:
            blocks.append(f'<h2 data-main="1">{_sentence(rng, rng.randint(1, 7))}</h2>')
        elif kind < 0.93:
            items = "".join(f'<li data-main="1">{_sentence(rng, rng.randint(2, 20))}</li>' for _ in range(rng.randint(2, 6)))
            blocks.append(f'<ul data-main="1">{items}</ul>')
        elif kind < 0.97:
            blocks.append(f'<blockquote data-main="1">{text}</blockquote>')
        else:
            blocks.append(_part(rng.choice(["ad", "sidebar", "form", "notice"]), rng))
    tag, name = rng.choice(_MAIN[0]), rng.choice(_MAIN[1])
    article = _element(tag, name, 1, "".join(blocks), rng)
    return f'<div data-main="1" class="wrapper">{article}</div>' if rng.random() < 0.25 else article


def sample_page(seed: int) -> str:
    rng = random.Random(seed)
    before = [k for k in ("header", "nav", "notice", "ad", "sidebar", "form") if rng.random() < 0.45]
    after = [k for k in ("sidebar", "ad", "comments", "form", "nav", "notice", "footer") if rng.random() < 0.45]
    rng.shuffle(before)
    return "<body>" + "".join(_part(k, rng) for k in before) + _article(rng) + "".join(_part(k, rng) for k in after)
