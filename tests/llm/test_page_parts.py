"""Pages with odd names, form controls and broken markup, and the entropies of a site. All pages are made up for the tests."""

from __future__ import annotations

import math
import time
from collections import Counter

import pytest

from cellfeed.llm.style_tree import low_importance, main_text, page_blocks


@pytest.mark.parametrize("page, text", [
    ('<article><div class="ad-astra content"><p>Stars</p></div><section class="post-notice">Read</section><div class="ad">Buy</div></article>', "Stars\nRead"),
    ('<article>Text</article><div class="site-footer">end</div><div class="ad-slot">Buy</div>', "Text"),
    ("<article>Text <button>Send</button><label for=a>Name</label> more</article>", "Text more"),
    ("<article>one <label>two <button>three", "one two three"),
    ('<p title="a > b">1 < 2</p><!-- > --><p>&lt;b&gt;</p><!', "1 < 2\n<b>"),
    ('<p>a<a href="x>b</a> c', "ab c"),
    ("<p>a<script>var b = '</p>'", "a"),
])
def test_text_of_odd_pages(page, text):
    assert main_text(page, set()) == text


@pytest.mark.parametrize("piece", ["<a ", "<a \"", "<div>", "<div></p>", "<button>", "<!--", "<p class='x", "<", "</div>", "<a>'\"", "<article><p>x", "<<a"])
def test_broken_pages_take_seconds(piece):
    start = time.perf_counter()
    page_blocks(piece * (1_000_000 // len(piece)))
    assert time.perf_counter() - start < 20


def test_low_places_match_entropies(spark):
    notices = ["Same"] * 9 + ["Other"]
    pages = [(i, "http://h.example/", f"<div>{notice}</div><section>Own {i % 5}</section><ul><li>Menu</ul>") for i, notice in enumerate(notices)]
    importance = lambda texts: 0.9 * sum(-n / 10 * math.log(n / 10) for n in Counter(texts).values()) / math.log(10)
    places = {b.text: b.place for b in page_blocks(pages[0][2])}
    wanted = {"Same": importance(notices), "Own 0": importance([i % 5 for i in range(10)]), "Menu": 0.0}
    for least in (0.1, 0.2, 0.5, 0.9):
        low = low_importance(spark.createDataFrame(pages, "page_id long, url string, html string"), "url", "html", least).collect()
        assert set(low[0]["places"]) == {places[text] for text, value in wanted.items() if value < least}
