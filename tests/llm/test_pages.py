"""Main text of made-up web pages of several layouts."""

import time

import pytest

from tickframe.llm.pages import extract_main_text, main_text

SENTENCE = "The river rose in the night, and by morning, as the mayor had feared, the bridge was gone."
MENU = "".join(f"<li><a href='/{i}'>Topic {i}</a></li>" for i in range(9))


def test_article_without_the_rest():
    html = (f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><ul>{MENU}</ul></nav><div class='ad'>{SENTENCE}</div>"
            f"<article><h1>Flood &amp; bridge</h1><p><b>{SENTENCE}<br><p>One\n  two &lt;3</p></article><footer>&copy; {SENTENCE}</footer>")
    assert main_text(html) == f"Flood & bridge\n{SENTENCE}\nOne two <3"


def test_layout_without_article_element():
    html = (f"<body><div><ul>{MENU}</ul></div><div><h2>Flood</h2><p>{SENTENCE}</p><p>{SENTENCE} {SENTENCE}</p><p>Short.</p></div>"
            f"<div id=comments><p>{SENTENCE}</p></div><div><a>About</a> <a>Help</a></div><script>var p='</p>';</script></body>")
    assert main_text(html) == f"Flood\n{SENTENCE}\n{SENTENCE} {SENTENCE}\nShort."


@pytest.mark.parametrize("wrapper", [
    "div class='content has-sidebar'", "article class='post category-social'", "div class=widget", "div id=comments", "form id=main", "div data-id=ads"])
def test_names_do_not_drop_the_article(wrapper):
    html = (f"<body><div class='sidebar'>{SENTENCE}</div><{wrapper}><h1>Flood</h1><p>{SENTENCE} {SENTENCE}</p><h2 id='related-work'>Related work</h2>"
            f"<p>{SENTENCE}</p><h2 id=share>Share</h2><p>{SENTENCE} {SENTENCE} {SENTENCE} {SENTENCE} {SENTENCE} {SENTENCE} {SENTENCE}</p>"
            f"<div class='ad'>{SENTENCE}</div></{wrapper.split()[0]}></body>")
    assert main_text(html).split("\n") == [
        "Flood", f"{SENTENCE} {SENTENCE}", "Related work", SENTENCE, "Share", " ".join([SENTENCE] * 7)]


def test_long_texts_beside_a_short_article():
    html = f"<body><div class='ad'>{SENTENCE}</div><article><p>Short.</p></article><div class='comments'>{SENTENCE * 9}</div></body>"
    assert main_text(html) == "Short."
    assert main_text(f"<body><div class='ad'>{SENTENCE}</div><article></article></body>") == ""


@pytest.mark.parametrize("before", [
    "<h1>Flood</h1>", "<div class=title><h2>Flood</h2></div>", "<header><h1>Flood</h1></header>", f"<h1>Flood</h1><div class=lead>{SENTENCE}</div>"])
def test_parts_beside_the_longest_one(before):
    body = f"<p>{SENTENCE}</p>" * 9
    html = (f"<body><header><h1>The Daily</h1></header><div><ul>{MENU}</ul></div><div class=post>{before}<div class=entry-content>{body}</div></div>"
            f"<div><a>About</a> <a>Help</a></div></body>")
    assert main_text(html).split("\n") == ["Flood"] + [SENTENCE] * (9 + ("lead" in before))


def test_menus_between_parts_of_the_article():
    html = f"<body><h1>Flood</h1><div>{SENTENCE}</div><div><ul>{MENU}</ul></div><div>{f'<p>{SENTENCE}</p>' * 9}</div></body>"
    assert main_text(html).split("\n") == ["Flood"] + [SENTENCE] * 10


@pytest.mark.parametrize("name", [
    "comment-list", "comments-area", "post_comments", "cookie-consent", "ad-slot", "site-footer", "main-menu", "related-posts"])
def test_parts_named_by_several_words(name):
    html = f"<body><div><h1>Flood</h1><p>{SENTENCE}</p><p>{SENTENCE} {SENTENCE}</p></div><div class='{name}'><p>{SENTENCE}</p></div></body>"
    assert main_text(html) == f"Flood\n{SENTENCE}\n{SENTENCE} {SENTENCE}"


def test_long_replies_never_replace_a_short_article():
    html = f"<body><div><h1>Flood</h1><p>{SENTENCE}</p></div><div id=comments>{f'<div><b>Ann</b><p>{SENTENCE} {SENTENCE}</p></div>' * 12}</div></body>"
    assert main_text(html) == f"Flood\n{SENTENCE}"


@pytest.mark.parametrize("end", [
    "<a " + "x='1' " * 1000, "<a " + 'x="1" ' * 1000 + 'y="', "<a <b " * 50_000, "<div>" * 100_000, "<div>a. " * 20_000 + "</p>" * 20_000,
    "<b>" * 50_000 + "<p>" * 50_000, "<a title=\"" * 50_000, "<!" * 50_000, "</" * 50_000, "<script " * 20_000])
def test_pages_cut_off_anywhere_end_soon(end):
    start = time.process_time()
    assert main_text(f"<p>{SENTENCE}</p>{end}").startswith(SENTENCE)
    assert time.process_time() - start < 5


def test_quotes_count_in_attributes_only():
    assert main_text(f"<p title='a > b' data-x=\">\">{SENTENCE}</p><p \">It's five o'clock.</p>") == f"{SENTENCE}\nIt's five o'clock."


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "plain, text."), (4, "u", "<p>cut off, <a hre"), (5, "u", "</b></p>"), (None, "u", "<p>a &am")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in found] == ["", "", "plain, text.", "cut off,", "", "a &am"]
    assert [r.n_chars for r in found] == [len(r.text) for r in found]
