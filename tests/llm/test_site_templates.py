"""Test main text extraction and site template removal. All pages are synthetic."""

from collections import Counter

import pytest

from tests.llm.support import pages, prose, count_row_tuples
from winledger.llm.site_templates import extract_main_text

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "no markup, 1 < 2 &amp; 3 > 2": "no markup, 1 < 2 & 3 > 2",
    "<p>a&nbsp;&#66;&#x43; \n\t&eacute; &amp &am &lt;p&gt;": "a BC é & &am <p>",
    "<P>one<b>two</P><p>th</b>ree<br>four<ul><li>five<li>six</ul></div>seven": "onetwo\nthree\nfour\nfive\nsix\nseven",
    '<head><title>t</title><script>"</p>"</script><body><!-- <p>x --><p title="a>b">kept<style>p{}</style>': "kept",
    f"&#{'0' * 5000}65;&#{'9' * 5000};&#xD800;": "A\ufffd\ufffd",
    "<p>cut off <a href='x": "cut off",
    "<p>open comment<!-- to the end": "open comment",
    "<header>Site</header><nav>Menu</nav><p>Text<span class=adLabel>Ad</span> on<aside>Side</aside>": "Text on",
    "<div class=cookie-notice>Accept</div><div role=navigation>Go</div><p hidden>No<p class=lead>Yes": "Yes",
    "<div><a href=/1>One</a> <a href=/2>Two</a></div><p>See <a href=/3>this</a> page": "See this page",
    "<p>Outside<article><header><h1>Title</h1></header><p>Body<form>Sign up</form><footer>Tags</footer>"
    "<section id=comments><article><p>First!</article></section></article><article>Teaser</article>": "Title\nBody",
    "<body class=has-sidebar><form><div class=with-sidebar><main><p>Text</main><div>Box</div></div></form>": "Text",
    "<h1>Title</h1><div>Box</div><article><p>The article proper</article>": "Title\nThe article proper",
    "<section><h1>Title</h1>A rather long opening part</section><section>More</section><div>Box</div>": (
        "Title\nA rather long opening part\nMore"
    ),
    "<div><h1>Title</h1><div><p>First part<p>Second part</div></div><div>"
    + "<div><p>A reader's view</div>" * 9: ("Title\nFirst part\nSecond part"),
    "<div class='x has-comments'><div class=post-header><h2>Title</h2></div>Bare text</div><div>Box</div>": (
        "Title\nBare text"
    ),
    "<table><tr><td>a<td>b<tr><td>c</table><svg/><p>after": "a\nb\nc\nafter",
    "<div>" * 30_000 + "deep" + "</span>" * 30_000: "deep",
    "<p>" + "word " * 400_000 + "<p>end": "word " * 399_999 + "word\nend",
}


def article(article_id) -> list[str]:
    return [
        " ".join(prose(f"{article_id}-{block_index}", 25).split())
        for block_index in range(3)
    ]


def make_generic_page(page_id, blocks) -> str:
    """Build a page whose markup does not distinguish boilerplate from content."""
    first, *rest = (f"<p>{block}</p>" for block in blocks)
    return (
        f"<div class=c{page_id}><div>Tin Goose Gazette</div><div>Home News Weather</div></div>"
        f"<div>Buy feed, offer {page_id % 3}</div>"
        f"<div>{first}<p>Tell a friend about us</p>{''.join(rest)}</div>"
        "<div>All rights reserved</div>"
    )


def extract_texts_by_page_id(spark, rows) -> dict:
    return {
        row.page_id: row.text for row in extract_main_text(pages(spark, rows)).collect()
    }


def test_pages_without_host_are_cleaned_using_markup_only(spark):
    rows = [
        (i % 5 or None, None, html) for i, html in enumerate([*SINGLE_PAGE_CASES] * 2)
    ]
    actual = count_row_tuples(
        extract_main_text(pages(spark, rows)),
        "page_id",
        "url",
        "text",
        "template_chars",
    )
    assert actual == Counter(
        (page_id, None, SINGLE_PAGE_CASES[html], 0) for page_id, _, html in rows
    )


def test_detects_template_per_host_from_block_frequency(spark, any_size):
    rows = [
        (n, f"https://Gazette.example/{n}", make_generic_page(n, article(n)))
        for n in range(30)
    ]
    texts = extract_texts_by_page_id(
        spark,
        [*rows, (99, "https://other.example/", make_generic_page(0, article(99)))],
    )
    assert texts.pop(99).startswith("Tin Goose Gazette\nHome News Weather\nBuy feed")
    assert texts == {n: "\n".join(article(n)) for n in range(30)}


def test_duplicate_articles_and_quotes_are_not_treated_as_template(spark):
    quote = " ".join(prose("quote", 60).split())
    articles = {
        n: article(0) if n < 200 else [*article(n), quote][: 3 + n % 2]
        for n in range(220)
    }
    rows = [
        (n, f"https://gazette.example/{n}", make_generic_page(n, blocks))
        for n, blocks in articles.items()
    ]
    assert extract_texts_by_page_id(spark, rows) == {
        n: "\n".join(blocks) for n, blocks in articles.items()
    }


def test_removes_article_blocks_only_if_on_nearly_every_page(spark):
    def make_blocks(n):
        return [f"Title {n}", "A box on every other page"][: 1 + n % 2]

    def make_page(n):
        title, *body_blocks = make_blocks(n)
        return f"<article><h1>{title}</h1>{''.join(f'<div>{block}</div>' for block in body_blocks)}<div>Follow us</div></article>"

    texts = extract_texts_by_page_id(
        spark, [(n, f"https://gazette.example/{n}", make_page(n)) for n in range(20)]
    )
    assert texts == {n: "\n".join(make_blocks(n)) for n in range(20)}


def test_removes_block_with_high_page_count_despite_low_page_fraction(spark):
    def make_page(n):
        return f"<p>The story of day {n}</p>" + "<div>Chess club</div>" * (n < 100)

    texts = extract_texts_by_page_id(
        spark, [(n, f"https://gazette.example/{n}", make_page(n)) for n in range(5100)]
    )
    assert texts == {n: f"The story of day {n}" for n in range(5100)}


@pytest.mark.parametrize("path, opening", [("news/{}/", ""), ("", "<html lang='{}'>")])
def test_removes_section_boilerplate_only_within_its_section(spark, path, opening):
    def make_row(n, language, notice):
        html = f"{opening.format(language)}<p>The story of day {n}</p><p>Notice {notice}</p>"
        return n, f"https://gazette.example/{path.format(language)}{n}", html

    rows = [
        make_row(n, language, language)
        for n, language in enumerate(["en", "fr", "de", "es"] * 20)
    ]
    texts = extract_texts_by_page_id(spark, [*rows, make_row(99, "fr", "en")])
    assert texts.pop(99) == "The story of day 99\nNotice en"
    assert texts == {n: f"The story of day {n}" for n in range(80)}


def test_keeps_repeated_title_of_paginated_article(spark):
    blocks = {
        n: ["One long read"] * (n < 6) + [f"The story of day {n}"] for n in range(30)
    }
    rows = [
        (
            n,
            f"https://gazette.example/{'long/' * (n < 6)}{n}",
            "<p>" + "<p>".join(blocks[n]),
        )
        for n in blocks
    ]
    assert extract_texts_by_page_id(spark, rows) == {
        n: "\n".join(blocks[n]) for n in blocks
    }
