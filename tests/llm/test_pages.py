"""Marginals equal an enumeration of all states; unseen pages give their article."""

from __future__ import annotations

import re
from html import unescape
from itertools import product
from math import exp

import pytest

from feedlens.llm import labelled_pages
from feedlens.llm.pages import extract_main_text, marginals, train
from tests.conftest import tables


@pytest.fixture(scope="module")
def model():
    return train(labelled_pages.pages())


def test_marginals_equal_enumeration():
    parents, scores, pair = [-1, 0, 1, 1, 0, 4], [0.3, -1.0, 2.0, 0.1, -0.4, 1.5], [[2.0, 0.3], [0.5, 3.0]]
    total, on = 0.0, [0.0] * 6
    for states in product((0, 1), repeat=6):
        weight = exp(sum(s * x for s, x in zip(states, scores)))
        for child, parent in enumerate(parents[1:], 1):
            weight *= pair[states[parent]][states[child]]
        total += weight
        on = [a + weight * s for a, s in zip(on, states)]
    belief, joint = marginals(parents, scores, pair)
    assert belief == pytest.approx([x / total for x in on])
    assert all(sum(j) == pytest.approx(1) for j in joint[1:])


PROSE = "The bridge was closed for two days, as the water had reached its arches. Nobody was hurt."


@pytest.mark.parametrize("html,text", [
    (f"<body><h1>T</h1><p>{PROSE}</p></body>", f"T\n{PROSE}"),
    (f"<table><tr><td><a href=a>Start</a> <a href=b>Maps</a></td><td><h1>T</h1><p>{PROSE}</p></td></tr></table>", f"T\n{PROSE}"),
    (f'<main><section id="search-results-explained"><h1>T</h1><p>{PROSE}</p></section></main>', f"T\n{PROSE}"),
    (f'<div class="masthead">The Daily</div><div class="zq"><h1>T</h1><p>{PROSE}</p></div>', f"T\n{PROSE}"),
    (f'<article><p>{PROSE}</p><button>Send</button><label>Name</label><select><option>One</select><p hidden>no</p></article>', PROSE),
    (f'<article><p>{PROSE}</p></article><div class="outbrain"><p>{PROSE}</p></div><div class="ugc"><p>{PROSE}</p></div>', PROSE),
])
def test_pages_without_telling_names(model, html, text):
    assert model.main_text(html) == text


@pytest.mark.parametrize("html,text", [
    ("", ""), ("no markup", ""), ("<p>unclosed <b>", ""), ("<article>a &lt; b &amp c<br>d\n\t e", "a < b & c d e"),
    ("<div class=menu><a href=x>Home</a></div><div class=content><p>One.<p>Two.</div><div id=comments><p>First!</div>", "One.\nTwo."),
    ("<main><h1>T</h1><script>if (a < b) '</p>'</script><!-- <p>no --><p>Yes.</main><aside>z</aside><footer>f", "T\nYes."),
    ("<article><h1>T</h1><p>x</p><section class='comments'><h2>Comments</h2><p>no</p></section></article>", "T\nx"),
    ('<article><p>One <svg class="i"/> two</p><p>Three <svg><text>no</text></svg></p></article>', "One two\nThree"),
    ("<article><p>One</p><template-card><p>Two</p></template-card><p>Three</p></article>", "One\nTwo\nThree"),
])
def test_small_pages(model, html, text):
    assert model.main_text(html) == text


def test_stored_pages_give_their_articles(spark, model):
    pages = spark.read.parquet(f"{tables('sf0.01')}/pages.parquet")
    html = {r.page_id: r.html for r in pages.collect()}
    for r in extract_main_text(pages, model).collect():
        article = re.search("<article>(.*)</article>", html[r.page_id], re.S)[1].replace("<br>", " ")
        blocks = (" ".join(unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?(?:p|h1)>", article))
        assert r.text == "\n".join(b for b in blocks if b)


def test_odd_rows_and_no_rows(spark, model):
    rows = [(1, None, "a"), (2, "", None), (None, "<article>" + "<div>" * 3000 + "deep", "b"), (1, None, "a")]
    pages = spark.createDataFrame(rows, "page_id bigint, html string, url string")
    assert sorted(r.text for r in extract_main_text(pages, model).collect()) == ["", "", "", "deep"]
    assert extract_main_text(pages.filter("false"), model).count() == 0
