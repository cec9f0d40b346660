"""Tree matching against the textbook recursion, and pages that are hard to
read: very deep or wide, with quoted angle brackets, telling and other names.
All pages are made up for the tests."""

from __future__ import annotations

import json
import random
from functools import cache

import pytest

from adpulse.llm.wrapper_extraction import Matcher, extract, main_text, \
    parse, shape


@cache
def _matched(one, other):
    if one[0] != other[0]:
        return 0
    best = [[0] * (len(other[1]) + 1) for _ in range(len(one[1]) + 1)]
    for i, a in enumerate(one[1]):
        for j, b in enumerate(other[1]):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j],
                                     best[i][j] + _matched(a, b))
    return 1 + best[-1][-1]


def _tree(pick, depth=4):
    return (pick.choice("ab"), tuple(_tree(pick, depth - 1) for _ in range(
        pick.randrange(5) if depth else 0)))


def _listed(tree):
    return [tree[0], [_listed(c) for c in tree[1]]]


def _by_number(tree):
    """(name, number of the node above) in page order."""
    found = []

    def visit(node, above):
        number = len(found)
        found.append((node[0], above))
        for child in node[1]:
            visit(child, number)

    visit(tree, None)
    return found


def test_matching_equals_the_recursion():
    pick = random.Random(2)
    matcher = Matcher()
    for _ in range(1500):
        one, other = _tree(pick), _tree(pick)
        pairs = matcher.pairs(matcher.form(_listed(one)),
                              matcher.form(_listed(other)))
        assert len(pairs) == len(set(pairs)) == _matched(one, other)
        partner, left, right = dict(pairs), _by_number(one), _by_number(other)
        for a, b in pairs:  # names agree, and so do the nodes above
            assert left[a][0] == right[b][0]
            if a:
                assert partner[left[a][1]] == right[b][1]
        order = sorted(pairs)
        assert [b for _, b in order] == sorted(b for _, b in order)


def test_wide_pages_are_matched_in_pieces(monkeypatch):
    monkeypatch.setattr(Matcher, "MOST_CELLS", 100)
    page = "".join(f"<p class={'ab'[i % 2]}>{i}</p>" for i in range(95))
    reference = json.dumps(shape(parse("<p class=b>first</p>" + page)))
    assert main_text(page, reference, [(1, 1)]) \
        == " ".join(map(str, range(95)))


@pytest.mark.parametrize("page, text", [
    ("<div>" * 5000 + "deep<p>below" + "</div>" * 5000 + "<p>after",
     "deep below after"),
    ('<p title="a > b">Hi there</p><p title=\'<b>\'>you', "Hi there you"),
    ("<p data=it's>one</p><p>it's", "one it's"),
    ("<article><div class='article-header'><h1>Title</h1></div>"
     "<div class=header>By A</div><p class=share-price>12</p></article>",
     "Title By A 12"),
    ("<div class='site-header'>x</div><div class='comment-list'>y</div>"
     "<div class='ad-banner top'>z</div><p>Text", "Text"),
    ("<!-- <p>no --><script>'<p>no'</script><p>yes", "yes"), (None, "")])
def test_hard_pages(page, text):
    assert main_text(page) == text
    # A reference of any form must not break it.
    assert main_text(page, json.dumps(shape(parse("<div>" * 300 + "x"))),
                     [(5, 5)]) == text


def test_boilerplate_without_telling_names_is_learnt(spark):
    deep = "<div>" * 2000
    rows = [(i, "http://a/", f"<div class=x1><p>Follow our channel</p></div>"
             f"<div class=x2><h1>Story {i}</h1><p>Body {i}</p></div>"
             f"<div class=x3><p>All rights with us</p></div>")
            for i in range(12)]
    rows += [(20, "http://a/", deep + "far down"), (21, "http://a/", None)]
    frame = spark.createDataFrame(rows, "page_id int, url string, html string")
    assert {r.page_id: r.text for r in extract(frame).collect()} == {
        i: f"Story {i} Body {i}" for i in range(12)} | {20: "far down", 21: ""}
    assert extract(frame.where("false")).count() == 0
