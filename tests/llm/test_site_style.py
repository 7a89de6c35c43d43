"""All pages and reader comments in these tests are synthetic."""

import html
import re

from playmart.llm import queries, site_style
from playmart.llm.site_style import extract_main_text
from tests.llm.support import (
    assert_clashing_columns_preserved,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_executed_plan

SCHEMA = "page_id long, url string, html string"

MARKUP_CASES = {
    None: "",
    "": "",
    "just 1 < 2 text": "just 1 < 2 text",
    "<p>a &amp;lt; b&#233;&#x1F600; &copy": "a &lt; bé😀 ©",
    "<p>first<P>one<b>word</B>\n\t two<br>next": "first\noneword two\nnext",
    "<title>t</title><script>x='</p><p>no'</script><style>p{}</style><!-- <p>no -->yes": "yes",
    "<p title='a>b'>kept<svg><text>no</text></svg><svg/> too": "kept too",
    "<p>first<p hidden>no<p>last<script>cut": "first\nlast",
    "<header>Site</header><nav>Menu</nav><div class='cookie-notice'>Cookies</div><main><article>"
    "<header><h1>Title</h1></header><p>Body <a href=x>link</a><div class=ad>Buy</div>"
    "<ul><li>one<li>two</ul><table><tr><td>a<td>b</table></article>"
    "<section id=comments><article>Nice post</article></section></main><aside>More</aside>"
    "<form>Search</form><footer>Imprint</footer>": "Title\nBody link\none\ntwo\na\nb",
    "<div><a href=/>Home</a> | <a href=/a>About us</a></div><div class=has-sidebar>Story": "Story",
    "<form><nav>Menu</nav><div id=content><h1>Title</h1>Text<p class=ad>Buy": "Title\nText",
    "<div>" * 20_000 + "deep" + "</span>" * 20_000 + "<a b='" * 20_000: "deep",
    "&#" + "9" * 5000 + ";": "�",
}


def article(page_id):
    return generate_text(page_id, 60 + page_id, line_words=20).split("\n")


def make_non_semantic_page(page_id):
    """Build a page with no semantic markup to distinguish the template from the article."""
    paragraphs = "".join(f"<p>{line}</p>" for line in article(page_id))
    return (
        f"<div><div>The Daily Example</div><div>{generate_text(900, 30)}</div></div>"
        f"<div><div>{paragraphs}<div>Tell your friends about us</div></div>"
        f"<div><div>{generate_text(901 + page_id % 2, 25)}</div><div>Visit {page_id}</div></div></div>"
    )


def extract_texts(spark, rows):
    pages_df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    return extract_main_text(pages_df)


def test_extracts_articles_from_stored_pages(spark, medium_dir):
    expected = []
    for page in queries.read_table(spark, medium_dir, "pages").collect():
        article_html = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(b).split())
            for b in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    extracted_df = queries.page_texts(spark, medium_dir)
    assert_rows_equal(extracted_df.drop("n_template_blocks"), expected)
    assert "ShuffleQueryStage" not in get_executed_plan(extracted_df)


def test_style_tree_removes_template_without_semantic_markup(spark, as_at_scale):
    hosts = ["https://www.example.com", "http://EXAMPLE.com:8080"]
    rows = [(n, f"{hosts[n % 2]}/{n}", make_non_semantic_page(n)) for n in range(1, 13)]
    rows += [
        (n, url, make_non_semantic_page(n))
        for n, url in ((20, "https://example.org/"), (21, None))
    ]
    extracted_df = extract_texts(spark, rows)
    pages = {row.page_id: row for row in extracted_df.collect()}
    for page_id in range(1, 13):
        assert pages[page_id].text.split("\n") == article(page_id)
        assert pages[page_id].n_template_blocks == 5
    assert (
        "The Daily Example" in pages[20].text and "The Daily Example" in pages[21].text
    )
    assert_clashing_columns_preserved(extracted_df)


def test_removes_template_from_small_section_of_large_host(spark):
    rows = [
        (n, "https://example.com/", make_non_semantic_page(n)) for n in range(1, 13)
    ]
    rows += [
        (n, "https://example.com/", f"<section>{generate_text(n, 30)}")
        for n in range(100, 1400)
    ]
    expected = [(n, "\n".join(article(n)), 5) for n in range(1, 13)]
    expected += [(n, generate_text(n, 30, line_words=30), 0) for n in range(100, 1400)]
    assert_rows_equal(
        extract_texts(spark, rows).select("page_id", "text", "n_template_blocks"),
        expected,
    )


def test_chunked_style_tree_produces_same_texts(spark, as_at_scale, monkeypatch):
    monkeypatch.setattr(site_style, "_NODES_PER_ROW", 4)
    monkeypatch.setattr(site_style, "_BRANCHES_PER_LIST", 1)
    rows = [
        (n, "https://example.com/", make_non_semantic_page(n)) for n in range(1, 13)
    ]
    rows += [
        (n, "https://example.org/", f"<div>Hello</div><p>{generate_text(n, 9)}")
        for n in (20, 21)
    ]
    expected = [(n, "\n".join(article(n)), 5) for n in range(1, 13)]
    expected += [(n, generate_text(n, 9), 1) for n in (20, 21)]
    assert_rows_equal(
        extract_texts(spark, rows).select("page_id", "text", "n_template_blocks"),
        expected,
    )


def test_duplicate_articles_are_not_treated_as_template(spark):
    page_ids = [2] * 40 + [4, 6, 8]
    rows = [(n, "https://example.com/", make_non_semantic_page(n)) for n in page_ids]
    expected = [(n, "\n".join(article(n))) for n in page_ids]
    assert_rows_equal(extract_texts(spark, rows).select("page_id", "text"), expected)


def test_handles_markup_edge_cases(spark):
    rows = [
        (n, f"https://site{n}.example/", markup)
        for n, markup in enumerate(MARKUP_CASES)
    ]
    assert_rows_equal(
        extract_texts(spark, rows).select("page_id", "text"),
        enumerate(MARKUP_CASES.values()),
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_texts(spark, []).collect() == []
