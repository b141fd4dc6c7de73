"""Which text of a page is seen.  The pages are made up for the tests."""

from __future__ import annotations

import pytest

from orderflow.llm.html_text import Tree, nodes_of


def seen(html):
    return " ".join("".join(p for n in nodes_of(Tree(html).root) for p in n.parts if isinstance(p, str)).split())


@pytest.mark.parametrize("html", [
    "<html><head><title>t</title><meta charset=utf-8><body><p>One two</p></body></html>",
    "<head><title>t</title><style>p {}</style><div><p>One two</p></div>",
    "<head><title>t</title><noscript><img></head><body><p>One two</p></body>",
    "<head><title/><script src=a /></head><body><p>One two</p></body>",
    "<body><p>One <svg class=icon />two</p></body>",
    "<body><p>One <svg><svg/><text>no</text></svg>two</p></body>",
])
def test_text_after_open_heads_and_closed_icons_is_seen(html):
    assert seen(html) == "One two"
