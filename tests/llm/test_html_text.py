"""Main text of made-up pages."""

import pytest

from hustings.llm import html_text

STORY = "A long enough sentence, with commas, that tells the story of the day &amp; more. " * 3


def test_article_without_furniture(spark):
    page = (f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href='/'>Home</a></nav>"
            f"<div class='ad'>Buy now</div><article><h1>Head\n line</h1><p>{STORY}</p><p>Short.</p></article>"
            f"<div class='comments'><p>{STORY}</p></div><footer>Imprint</footer><script>x('</p>')</script></body></html>")
    rows = [(page, "x"), (None, "x"), ("", "x"), ("<p>", "x"), (page, "x")]
    pages = spark.createDataFrame(rows, "html string, text string")
    story = " ".join(STORY.replace("&amp;", "&").split())
    found = [r[0] for r in pages.select(html_text.extracted("html")).collect()]
    assert found == [f"Head line\n\n{story}\n\nShort.", "", "", "", f"Head line\n\n{story}\n\nShort."]


def test_divisions_without_an_article():
    page = f"<body><div id=menu><a href=/>Home</a></div><div><div><p>{STORY}</p><p>{STORY}</p></div></div><div class=footer>x</div>"
    assert html_text.main_text(page).count("story of the day & more") == 6


def test_all_parts_of_a_nested_page():
    parts = "".join(f"<div class=part><h2>Part {n}</h2><div class=text><p>{n}: {STORY}</p></div></div>" for n in range(4))
    page = f"<body><div><ul><li><a href=/>Home</a><li><a href=/a>All</a></ul></div><div class=content><h1>Title</h1>{parts}</div></body>"
    story = " ".join(STORY.replace("&amp;", "&").split())
    assert html_text.main_text(page).split("\n\n") == ["Title"] + [t for n in range(4) for t in (f"Part {n}", f"{n}: {story}")]


def test_all_articles_of_a_page():
    page = f"<body><main><div><article><p>One. {STORY}</p></article><article><p>Two. {STORY}</p></article></div></main></body>"
    found = html_text.main_text(page)
    assert "One." in found and "Two." in found


@pytest.mark.parametrize("container", ["article", "main", "div"])
def test_sources_of_a_text_stay(container):
    sources = "<h2>Sources</h2><ul><li><a href=/1>First report</a></li><li><a href=/2>Second report</a></li></ul>"
    page = (f"<body><div><ul><li><a href=/>Home</a></li></ul></div>"
            f"<{container}><p>{STORY}</p><p>{STORY}</p>{sources}<ul class=share><li><a href=/s>Send</a></li></ul></{container}></body>")
    assert html_text.main_text(page).split("\n\n")[2:] == ["Sources", "First report", "Second report"]


@pytest.mark.parametrize("name", ['id="related-work"', 'class="social-policy"', "class=share-price", 'class="wide ad-hoc_group"'])
def test_parts_of_a_text_stay_whatever_their_name(name):
    page = f"<body><article><p>{STORY}</p><section {name}><h2>Part</h2><p>Inside. {STORY}</p></section></article></body>"
    assert [t.split()[0] for t in html_text.main_text(page).split("\n\n")] == ["A", "Part", "Inside."]


@pytest.mark.parametrize("name", ["related-posts", "socialLinks", "share_buttons", "site-footer", "comments-area", "cookie-banner",
                                  "widget widget-2", "related-reading", "share-now"])
def test_named_furniture_goes(name):
    furniture = "<a href=/1>One report</a> <a href=/2>Another, longer report</a>"
    if name in ("comments-area", "cookie-banner"):
        furniture = f"<p>{STORY}</p>"
    page = f"<body><article><p>{STORY}</p><div class='{name}'>{furniture}</div><p>End.</p></article></body>"
    assert [t.split()[0] for t in html_text.main_text(page).split("\n\n")] == ["A", "End."]
