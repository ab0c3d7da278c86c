"""Main text of invented pages, and minimum cuts against all labellings."""

from __future__ import annotations

import itertools
import random

import pytest

from growthwatch.llm import page_text

MENU = '<ul><li><a href="/a">Home</a></li><li><a href="/b">About us</a></li></ul>'
BODY = "<p>The river rose by two metres overnight, and the lower fields were under water by noon.</p>"
TEXT = "The river rose by two metres overnight, and the lower fields were under water by noon."


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (f"<nav>{MENU}</nav><article><h1>Flood</h1>{BODY}</article><footer>&copy; Example</footer>", f"Flood {TEXT}"),
        # No semantic elements at all.
        (f'<div class="menu">{MENU}</div><div class="post-content"><h2>Flood</h2>{BODY}</div><div id="comments"><p>I saw it too, it was a terrible sight to see.</p></div>', f"Flood {TEXT}"),
        (f'<div id="top">{MENU}</div><div><h1>Flood</h1>{BODY}{BODY}</div><div>Copyright 2024 Example Ltd</div>', f"Flood {TEXT} {TEXT}"),
        # Boilerplate inside the article, and its own heading.
        (f'<article><header><h1>Flood</h1></header>{BODY}<div class="ad-slot">Buy boots now, they are cheap and good.</div><aside>See also</aside><p>Rain.</p></article>', f"Flood {TEXT} Rain."),
        (f'<body class="has-sidebar"><main><form><label>Mail</label><button>Go</button></form>{BODY}</main><div class="sidebar"><p>Most read stories of this long week.</p></div>', TEXT),
        (f'<div class="cookie-notice">We use cookies to make this site better for you.</div><main>{BODY}</main>', TEXT),
        # Comments by readers that are articles themselves.
        (f'<article>{BODY}</article><section class="comments"><article class="comment"><p>What a year this has been for us all.</p></article></section>', TEXT),
        # Broken markup, references, inline elements and white space.
        ("<article><p>A&amp;B &lt;b&gt;<br>x<b>y</b>z\n\t q<p title='a>b'>Next&nbsp;one", "A&B <b> xyz q Next one"),
        ("<script>var a = '<p>no</p>';</script><style>p{}</style><!-- <p>no</p> --><p>1 < 2 here</p>", "1 < 2 here"),
        ("Just text", "Just text"),
        (f"<nav>{MENU}</nav>", ""),
        ("", ""),
        (None, ""),
        ("<", "<"),
    ],
)
def test_main_text_of_a_page(html, expected):
    assert page_text.main_text(html) == expected


def test_cuts_are_minimal():
    pick = random.Random(1)
    for _ in range(1500):
        count = pick.randrange(1, 9)
        balance = [pick.randrange(-6, 7) for _ in range(count)]
        edges = [(pick.randrange(count), pick.randrange(count), pick.randrange(5)) for _ in range(pick.randrange(14))]

        def cost(sides, balance=balance, edges=edges):
            return sum(max(-value if side else value, 0) for value, side in zip(balance, sides, strict=True)) + sum(c for a, b, c in edges if sides[a] != sides[b])

        assert cost(page_text.minimum_cut(balance, edges)) == min(map(cost, itertools.product([False, True], repeat=count)))


def test_long_page_is_kept_whole():
    page = "<article>" + "".join(f"<p>Line {n}" for n in range(20_000)) + "</article>"
    assert page_text.main_text(page) == " ".join(f"Line {n}" for n in range(20_000))
    undecided = [1 if n % 3 else -2 for n in range(20_000)]
    assert len(page_text.minimum_cut(undecided, [(n, n + 1, 8) for n in range(19_999)])) == 20_000


def test_table_keeps_its_columns_and_rows(spark):
    pages = spark.createDataFrame([(1, "<p>One</p>", "old"), (1, "<p>One</p>", "old"), (None, None, None)], "page_id long, html string, text string")
    assert sorted(map(tuple, page_text.extract_text(pages).collect()), key=str) == [(1, "<p>One</p>", "One"), (1, "<p>One</p>", "One"), (None, None, "")]
    assert page_text.extract_text(pages.limit(0)).count() == 0
