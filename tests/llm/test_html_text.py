"""Main text of pages with known parts."""

from __future__ import annotations

import random
import time

import numpy as np

from tablescope.llm import html_text
from tablescope.llm.html_blocks import blocks, invented_page
from tablescope.llm.html_text import ELEMENTS, WORDS, extract_main_text, main_texts, trained_labeller, vectors

PAGE = """<!DOCTYPE html><html><head><title>No title</title><style>p{margin:0}</style><script>var t="<p>no</p>";</script></head><body>
<div class="cookie-notice">We use cookies.</div><header><a href="/">Home page</a></header><nav><ul><li><a href="/a">One</a></li><li><a href="/b">Two</a></li></ul></nav>
<!-- <p>not this</p> --><div class="ad">Buy now!</div>
<article><h1>Caf&eacute; &amp; &lt;bar&gt;</h1><p><b>First
  line<br>second&nbsp;line.<p>Short.</p><p>A third paragraph with <a href="/x">a link</a> in its midst, and a "quote".</p></article>
<section class="comments"><p>A reader writes something long enough to look like text.</p></section>
<aside>Read also</aside><form><label>Name</label></form><footer>&copy; Someone</footer></body></html>"""
TEXT = 'Café & <bar>\n\nFirst line second line.\n\nShort.\n\nA third paragraph with a link in its midst, and a "quote".'


def test_main_text_of_pages(spark):
    long = PAGE.replace("Short.", "word " * 100_000)
    given = [PAGE, None, "", "<p", "<div class='ad'>only this</div>", long, PAGE]
    pages = spark.createDataFrame([(i, "u", page, "x") for i, page in enumerate(given)], "page_id long, url string, html string, text string")
    rows = {r.page_id: r for r in extract_main_text(pages).collect()}
    assert len(rows) == len(given) and all(r.n_chars == len(r.text) for r in rows.values())
    assert rows[0].text == rows[6].text == TEXT and rows[1].text == rows[2].text == rows[4].text == ""
    assert rows[5].text == TEXT.replace("Short.", ("word " * 100_000).strip())
    assert extract_main_text(pages.limit(0)).count() == 0


def test_hidden_elements_without_end_tag_hide_no_later_text():
    texts = lambda page: [block.text for block in blocks(page)]
    for hidden in ('<svg class="icon"/>', "<button>Share", "<select><option>One<option>Two", "<object data='x'>", "<svg><path d='M0'/>", "<button><div>Share</div></button>", "<svg><title/></svg>"):
        for after in ("", "<form><button>Go</button><select></select><object></object><svg></svg></form>"):
            assert texts(f"<article><p>First.</p>{hidden}<p>Second.</p><p>Third.</p></article>{after}<p>Last.") == ["First.", "Second.", "Third.", "Last."], hidden
    assert texts("<p>One <span><button>Share</span> two.</p>") == ["One two."]
    assert texts("<p>One.</p><script>var a = '<p>no</p>'") == ["One."]


def test_tags_that_never_end_are_text_and_cost_no_more_than_others():
    texts = lambda page: [block.text for block in blocks(page)]
    assert texts('<p>One <a href="x>two</a></p><p>three') == ['One <a href="x>two', "three"]
    assert texts("<p>a <b and c") == ["a <b and c"] and texts("<p>a<!b") == ["a<!b"]
    assert texts('<p title="1 > 0">One</p><div data-x=\'<p "\'>two</div>') == ["One", "two"]
    for unit in ('<a href="x', "<!x ", "<a ", '<svg><a "', "<p a='\"", '<script a="', "</section><div>"):
        started = time.process_time()
        blocks(unit * (500_000 // len(unit)))
        assert time.process_time() - started < 10, unit


def test_long_pages_are_labelled_as_in_one_piece(monkeypatch):
    page = "<article><h1>A title</h1>" + "<p>Some text of this story, which goes on.</p>" * 300 + "</article><footer>The end</footer>"
    whole = main_texts([page], trained_labeller())
    monkeypatch.setattr(html_text, "VECTORS", 7)
    assert main_texts([page], trained_labeller()) == whole and whole[0].count("story") == 300


def test_all_words_of_a_block_count():
    page = "".join(f"<p>{'word ' * 100}{end}</p>" for end in ("one", "two", "six", "ten"))
    words = vectors(blocks(page))[:, 2 * ELEMENTS : 2 * ELEMENTS + WORDS]
    assert len(np.unique(words, axis=0)) > 1 and np.allclose(words.sum(axis=1), 1)


def test_other_parts_within_the_main_text():
    aside = '<aside><h3>More</h3><ul><li><a href="/x">Another story</a></li></ul></aside><div class="advertisement"><p>Buy this thing today.</p></div>'
    after = '<div id="comments"><ol><li><p>I do not agree with what is said above, not at all.</p></li></ol></div><footer><p>&copy; A paper</p></footer>'
    for start, end in [("<article>", "</article>"), ('<div class="post">', "</div>"), ("<main>", "</main>"), ("", "")]:
        page = f"<html><body><nav><a href='/'>Home</a></nav>{start}<h1>A title</h1><p>The first paragraph of a story.</p>{aside}<p>And its second one, which ends it.</p>{after}{end}</body></html>"
        assert main_texts([page], trained_labeller()) == ["A title\n\nThe first paragraph of a story.\n\nAnd its second one, which ends it."], start


def test_unseen_layouts_are_labelled_well():
    rng, right = random.Random(123), []
    for _ in range(300):
        page, wanted = invented_page(rng)
        right.append(np.mean(trained_labeller().label([blocks(page)])[0] == np.array(wanted)))
    assert np.mean(right) > 0.98
