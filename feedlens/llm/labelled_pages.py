"""Small web pages whose main text is marked, to train the page model with.

The pages are made up: each puts one kind of article beside several kinds of page
furniture. ``data-main`` marks elements as main text (``1``) or not (``0``), for
all that they hold.
"""

from __future__ import annotations

_SENTENCE = "The river rose in spring, and the lower fields stayed under water for weeks."
_SHORT = "So it was."
_LINKS = "<ul>" + "".join(f'<li><a href="/{w}">{w}</a></li>' for w in ("Home", "News", "About us", "Contact")) + "</ul>"
_PROSE = f"<h1>High water</h1><p>{_SENTENCE} {_SENTENCE}</p><p>{_SHORT}</p><h2>Later</h2><p>{_SENTENCE}</p>"
_RICH = (f"<header><h1>High water</h1></header><section><p>{_SENTENCE}<p>{_SHORT}</section><ul><li>{_SENTENCE}</li>"
         f"<li>{_SHORT}</li></ul><blockquote><p>{_SENTENCE}</p></blockquote><table><tr><td>May</td><td>3 m</td></tr>"
         f"</table><pre>level = 3</pre><figure><figcaption>{_SHORT}</figcaption></figure><dl><dt>Ford</dt><dd>{_SHORT}</dd></dl>")

# Elements that hold an article.
ARTICLES = [
    "<article>", "<main>", '<div class="article">', '<div id="content">', '<div class="post-content">',
    '<div class="entry-content">', '<section class="story-body">', '<div id="main-text">', '<div role="main">',
    '<div class="article-body">', '<article class="post">', '<div itemprop="articleBody">',
]

# Elements that hold something else, with the kind of text that they have.
FURNITURE = [
    ("<nav>", _LINKS), ("<header>", _LINKS), ("<footer>", f"<p>{_SENTENCE}</p>{_LINKS}"), ("<aside>", f"<p>{_SENTENCE}</p>"),
    ("<form>", "<p>Your address</p><fieldset>Name</fieldset>"), ("<dialog>", f"<p>{_SENTENCE}</p>"),
    *((f'<div class="{name}">', _LINKS) for name in (
        "menu", "navbar", "navigation", "breadcrumb", "breadcrumbs", "toolbar", "pagination", "pager", "tags", "social",
        "share", "sharing", "related", "recommended", "more", "links", "site-header", "header", "top-bar")),
    *((f'<div class="{name}">', f"{_SENTENCE}") for name in (
        "ad", "ads", "advert", "advertisement", "banner", "promo", "promotion", "sponsor", "sponsored", "cookie",
        "cookies", "consent", "notice", "alert", "popup", "modal", "overlay", "newsletter", "subscribe", "signup", "login",
        "search", "masthead", "outbrain", "taboola", "footer", "copyright", "legal", "disclaimer", "widget")),
    *((f'<div id="{name}">', f"<h3>Latest</h3><p>{_SENTENCE}</p><p>{_SHORT}</p>") for name in (
        "sidebar", "side", "rail", "comments", "comment", "comment-list", "replies", "reply", "responses", "discussion",
        "reviews", "disqus", "ugc")),
    *((f'<section class="{name}">', f"<p>{_SENTENCE}</p><div class='comment'><p>{_SENTENCE}</p></div>") for name in (
        "comments", "reader-comments", "notice", "sidebar")),
]


# Names that say nothing about what an element holds.
_PLAIN = ["box", "cell", "inner", "wide", "block", "panel", "region", "frame"]

# Names of parts of an article that is about something furniture is named for.
_ABOUT = ["how-{}-works", "{}-in-depth", "about-the-{}", "{}-question", "why-{}"]


def _closed(opening: str, inside: str, main: int) -> str:
    name = opening[1:-1].split()[0]
    return f'{opening[:-1]} data-main="{main}">{inside}</{name}>'


def pages() -> list[str]:
    """The labelled pages: every piece of furniture appears beside articles and
    inside them, and articles are long, rich, brief or bare."""
    made = []
    for i in range(2 * len(FURNITURE)):
        before, after, within, last = (_closed(*FURNITURE[(i + j) % len(FURNITURE)], 0) for j in (0, 9, 20, 33))
        body = (_PROSE, _RICH, f"<p>{_SHORT}</p>", _SENTENCE)[(i + i // len(ARTICLES)) % 4]
        if i // 5 % 4:
            body = within * (i % 2) + body + last
        middle = before + _closed(ARTICLES[i % len(ARTICLES)], body, 1) + after
        made.append(f'<body><div class="wrapper">{middle}</div></body>' if i % 5 == 0 else f"<body>{middle}</body>")
        made.append(_unnamed(i, before, after))
    return made


def _unnamed(i: int, before: str, after: str) -> str:
    """A page whose article no name gives away: it lies in the body, in a table's cell or in
    an element of any name, and may have parts named like furniture."""
    body = (_PROSE, _RICH, f"<h1>High water</h1><p>{_SENTENCE}</p>")[i % 3]
    if i % 4 == 0:
        return f'<body data-main="1">{before}{body}{after}</body>'
    if i % 4 == 1:
        return f'<body><table><tr><td data-main="0">{_LINKS}</td><td data-main="1">{body}</td></tr></table>{after}</body>'
    name = _PLAIN[i % len(_PLAIN)]
    if i % 4 == 2:
        other = f'<div class="{name}">{_LINKS}</div><div class="{name}"><p>{_SHORT}</p></div>'
        return f'<body>{before}{other}<div class="{name}" data-main="1">{body}</div>{after}</body>'
    topic = FURNITURE[i % len(FURNITURE)][0].strip("<>").split('"')[-2:][0]
    part = _ABOUT[i % len(_ABOUT)].format(topic)
    return f'<body>{before}<main data-main="1"><section id="{part}">{body}</section></main>{after}</body>'
