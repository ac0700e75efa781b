"""Tests for main text extraction on synthetic sites."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm import queries
from meterhouse.llm.main_text import Page
from meterhouse.llm.site_templates import extract_main_text
from tests.llm.support import collect_by_id, prose, with_conflicting_columns
from tests.support.compare import to_sorted_rows
from tests.support.trips import make_df

MENU = "<ul>" + "".join(f"<li><a href='/{name}'>{name}</a>" for name in "ABC") + "</ul>"


def make_pages(spark, rows):
    return make_df(spark, "page_id bigint, url string, html string", rows).repartition(
        3
    )


def make_non_semantic_page(*paragraphs: str) -> str:
    """Build a page whose boilerplate can only be detected by its repetition across pages."""
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return f"<div><div>The <b>Daily</b> Example</div><div>{body}</div><p>Printed in Heath</div>"


def test_removes_templates_by_per_host_frequency_alone(spark, either_join):
    quote = "A sentence that half of the articles quote."
    articles = [[prose(n), quote][: 1 + n % 2] for n in range(10)]
    urls = ["https://news.example/a", "http://me@NEWS.example:80?x", "news.example/b"]
    rows = [
        (n, urls[n % 3], make_non_semantic_page(*article))
        for n, article in enumerate(articles)
    ]
    rows.append((10, "https://other.example/", make_non_semantic_page("alone")))

    results = collect_by_id(extract_main_text(make_pages(spark, rows)), "page_id")
    assert [results[n][2:] for n in range(10)] == [
        ("\n\n".join(article), 2) for article in articles
    ]
    assert results[10].text == "The Daily Example\n\nalone\n\nPrinted in Heath"


def test_removes_templates_from_small_sections_of_large_host(spark, either_join):
    quote = "A sentence that some of the articles quote."
    related_box = "<div>More on gardens</div>"
    articles = [[prose(n), quote][: 1 + n % 2] for n in range(300)]
    bodies = [
        "".join(f"<p>{paragraph}" for paragraph in article) for article in articles
    ]
    pages = [make_non_semantic_page(*article) for article in articles[:10]]
    pages += [f"<article>{body}{related_box}</article>" for body in bodies[10:20]]
    pages += [f"<div>{body}</div><p>Translated by machine" for body in bodies[20:23]]
    pages += [
        f"<div><p>{article[0]}</div><div><p>{''.join(article[1:])}</div>"
        for article in articles[23:30]
    ]
    pages += [f"<div>{body}</div>" for body in bodies[30:]]
    rows = [(n, "https://news.example/", page) for n, page in enumerate(pages)]

    results = collect_by_id(extract_main_text(make_pages(spark, rows)), "page_id")
    assert [results[n].text for n in range(300)] == [
        "\n\n".join(article) for article in articles
    ]
    assert [results[n].n_templates for n in range(300)] == [2] * 10 + [1] * 13 + [
        0
    ] * 277


def test_keeps_teaser_paragraph_only_in_source_article(spark):
    pages = [f"<div><p>{prose(n)}</div><p>The lead" for n in range(4)]
    pages += [f"<div><p>The lead<p>{prose(4)}</div>", *map(prose, range(5, 10))]
    rows = [(n, "https://news.example/", page) for n, page in enumerate(pages)]
    results = collect_by_id(extract_main_text(make_pages(spark, rows)), "page_id")
    assert (results[0].text, results[4].text) == (prose(0), f"The lead\n\n{prose(4)}")


def test_duplicate_articles_are_not_treated_as_templates(spark):
    rows = [
        (n, "http://a.example/", f"<div class=ad>{n}</div><div><p>Same<p>x")
        for n in range(9)
    ]
    assert {
        row.text for row in extract_main_text(make_pages(spark, rows)).collect()
    } == {"Same\n\nx"}


def test_handles_nulls_duplicates_large_pages_and_empty_input(spark):
    nested_html = "<div><b>" * 20_000 + "deep"
    rows = [
        (1, None, None),
        (1, None, None),
        (None, "", "bare"),
        (2, "http://a.example", nested_html),
    ]
    rows += [(3, "::", ""), (4, "http://a.example", "<p>word" * 50_000)]
    result_df = extract_main_text(with_conflicting_columns(make_pages(spark, rows)))
    assert to_sorted_rows(result_df.select("page_id", "text")) == [
        *((1, ""), (1, ""), (2, "deep"), (3, ""), (4, "\n\n".join(["word"] * 50_000))),
        (None, "bare"),
    ]
    assert extract_main_text(make_pages(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<p> a &amp;lt;\n b&nbsp;&#x1F600;<i>c</i><br>d<P>e", "a &lt; b 😀c d\n\ne"),
        (
            "<title>t</title><script>'</p>x'</script><style>p{}</style><!-- <p>c -->kept",
            "kept",
        ),
        (
            "<header>h</header><nav>n</nav><p>kept<aside>a</aside><form>f</form><footer>f",
            "kept",
        ),
        (
            "<p id=cookieNotice>c<p class='top ad'>a<p class=road>kept<p hidden>h",
            "kept",
        ),
        (
            "<article><p>kept<div id=comments><article>rude</article></div></article>",
            "kept",
        ),
        (
            "<article><header><h1>Title</h1>by me</header>kept</article>more",
            "Title\n\nkept",
        ),
        (
            "<h1>Title</h1><div>x</div><article>a longer text</article>",
            "Title\n\na longer text",
        ),
        ("<header><h1>Site</h1></header><div>a longer text</div>", "a longer text"),
        (
            "<div class=has-sidebar><h1>Title</h1>kept<div class=sidebar>s</div>",
            "Title\n\nkept",
        ),
        (
            "<div class='post tag-social'>kept</div><div class=with-sidebar>too</div>",
            "kept\n\ntoo",
        ),
        (
            "<div class=content-sidebar><article>kept</article><aside>a</aside></div>",
            "kept",
        ),
        ("<article><h1 class=post-header>Title</h1>kept</article>", "Title\n\nkept"),
        (
            "<div id=p1><h1>T</h1>first</div><div id=x>ad</div><div id=p2>2</div>",
            "T\n\nfirst\n\n2",
        ),
        (
            "<div id=a><h1>A long title</h1></div><div id=b>short</div>",
            "A long title\n\nshort",
        ),
        ("<form><main>kept</main><button>Send</button></form>", "kept"),
        (
            "<h2 id=related-work>Related work</h2>a<h2 id=comments>2</h2>",
            "Related work\n\na",
        ),
        (
            "<pre>x <span class=comment># why</span></pre><span class=comment>rude",
            "x # why",
        ),
        (
            "<p>kept<video><source>No video</video><audio>No sound</audio><object>o</object>",
            "kept",
        ),
        (
            "kept<ins class=adsbygoogle>a</ins><ol class=commentlist>b</ol><p id=respond>c",
            "kept",
        ),
        (f"<div>{MENU}<p>x</div>", "x"),
        ("<p>See <a>one</a>, <a>two</a> or else <a>3</a>.", "See one, two or else 3."),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>d</ul>",
            "a\n\nb\n\nc\n\nd\n\nd",
        ),
        ("<b><p>one</b> block</p></div></html><![odd[x]]>end", "one block\n\nend"),
    ],
)
def test_extracts_main_text_from_markup(markup, expected):
    assert Page(markup).main_text() == expected


TAGS = "p div a b article main h1 li td tr script title svg form header html body br".split()
HTML_FRAGMENTS = [
    *"<>&/! x-['=",
    "&#",
    "&#xD800;",
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
]


@settings(max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join))
def test_malformed_html_yields_trimmed_non_empty_blocks(markup):
    text = Page(markup).main_text()
    assert all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n") if text
    )


def test_page_texts_query_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article(markup: str) -> str:
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<.*?>", " ", block))
            for block in inner_html.split("<p>")
        )
        return "\n\n".join(" ".join(block.split()) for block in blocks if block.strip())

    pages = pq.read_table(f"{sample_dir}/pages.parquet").sort_by("page_id").to_pylist()
    assert to_sorted_rows(
        queries.page_texts(spark, sample_dir).drop("n_templates")
    ) == [
        (page["page_id"], page["url"], text := extract_article(page["html"]), len(text))
        for page in pages
    ]
