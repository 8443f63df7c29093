"""Tests for main-text extraction, using synthetic pages. Some are intentionally malformed."""

import html
import re
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfledger.llm.alignment import longest_common_subsequence
from shelfledger.llm.corpus_jobs import page_texts
from shelfledger.llm.extraction import extract_main_text
from shelfledger.llm.html_lines import LineRole, extract_text_lines
from tests.comparison import assert_same_rows, query_rows, collect_rows
from tests.llm.corpus import prose, with_conflicting_columns


def extract(spark, rows) -> list[tuple]:
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return collect_rows(
        extract_main_text(with_conflicting_columns(pages)).select("page_id", "text")
    )


def make_non_semantic_page(*lines: str) -> str:
    """Build a page with one ``div`` per line and no semantic markup."""
    return "".join(f"<div>{line}</div>" for line in lines)


@given(*[st.lists(st.integers(0, 4), max_size=14)] * 2)
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        diagonal = lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(diagonal, lcs_length(i + 1, j), lcs_length(i, j + 1))

    indices = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(0, 0)
    assert all(left[index] in right_iter for index in indices)


def test_alignment_of_long_pages_keeps_longer_swapped_block():
    short = list(range(700))
    long = list(range(700, 2000))
    assert longest_common_subsequence(short + long, long + short) == long


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<P>a &amp;\n <B>b</B>c&#233;<br>d&nbsp;&lt;i&gt;<p>1 < 2",
            ["a & bcé d <i>", "1 < 2"],
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>x --><p>a',
            ["a"],
        ),
        ('<p title="a > b">a</p><p>b<a href="cut', ["a", "b"]),
        (
            "<header>h</header><nav><li>n</nav>a<aside>s</aside><form>f</form><footer>f",
            ["a"],
        ),
        (
            '<p class="ad">x<p>a<div id="cookie-notice"><div>x</div>x</div><p hidden>x',
            ["a"],
        ),
        (
            '<body class="sidebar"><div class="has-sidebar">a <span class=ad>x</span>b',
            ["a b"],
        ),
        (
            "x<article><header><h1>t</h1>by</header><p>a<div class=comments><article>c",
            ["t", "a"],
        ),
        (
            "<form><input><label>x</label><main><p>a<button>x</button></main></form>",
            ["a"],
        ),
        (
            "<table><tr><td class=menu>x<td>a<tr><td>b</table><b><p>c</b>d</p>",
            ["a", "b", "cd"],
        ),
        (
            "<div class=layout-sidebar><h1>t</h1><p>a<div class=sidebar>x</div></div>",
            ["t", "a"],
        ),
        ("<h1>t</h1>x<article><p>the story</article>", ["t", "the story"]),
        (
            "<h1>t</h1><p>the story</p><article><a href=/>teaser</a></article>",
            ["t", "the story"],
        ),
        (f"a&#{'9' * 5000};", ["a\ufffd"]),
    ],
)
def test_strips_markup_and_tagged_boilerplate(page, expected):
    assert [
        text
        for text, role in extract_text_lines(page)
        if role is not LineRole.FURNITURE
    ] == expected


def test_links_and_text_outside_untagged_article_are_boilerplate():
    first, second = prose(1, 60), prose(2, 20)
    page = f"""<div class=q1><a href=/>Start</a> | <a href=/x>Other</a></div>
        <div class=q2><p>Buy this today</p></div>
        <div class=q3><h1>Title</h1><p>{first} <a href=/y>link</a></p><p><a href=/z>Next</a></div>
        <div class=q3><p>{second}</p></div>
        <div class=q4><div><p>{prose(3, 40)}</p></div><div><p>{prose(4, 40)}</p></div></div>"""
    content_lines = [
        text
        for text, role in extract_text_lines(page)
        if role is not LineRole.FURNITURE
    ]
    assert content_lines == ["Title", f"{first} link", second]


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<a b="', "<!--", "<script>", "<b>", "<div>", "</i>"]
)
def test_parses_long_malformed_markup_in_linear_time(piece):
    assert extract_text_lines("<i>a<p>" + piece * 100_000)[0].text == "a"


def test_removes_per_section_templates_on_large_host(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = []
    for page_id in range(90):
        section = ("news", "shop", "wiki")[page_id % 3]
        page = make_non_semantic_page(
            "Home", f"All {section}", prose(page_id, 30), "Imprint", f"More {section}"
        )
        origin = ("https://big.example", "HTTP://user@Big.example:80")[page_id % 2]
        rows.append((page_id, f"{origin}/{section}/{page_id}#top", page))
    rows.append(
        (90, "https://other.example/news/1", make_non_semantic_page("Home", "Own"))
    )
    expected = [(page_id, prose(page_id, 30)) for page_id in range(90)]
    assert_same_rows(extract(spark, rows), [*expected, (90, "Home\n\nOwn")])


def test_preserves_article_text_across_duplicates_and_revisions(spark):
    article = prose(1, 80)
    other_article = prose(2, 80)
    pages = {
        "/a/1": make_non_semantic_page("Home", other_article),
        "/a/2": make_non_semantic_page("Home", article, "Monday"),
        "/a/2?ref=1": make_non_semantic_page("Home", article, "Monday"),
        "/a/2?ref=2": make_non_semantic_page("Home", article, "Monday"),
        "/a/2?v=2": make_non_semantic_page("Home", article, "Friday"),
        "/a/3": make_non_semantic_page("Home", other_article[::-1]),
    }
    rows = [
        (n, f"http://a.example{path}", page)
        for n, (path, page) in enumerate(pages.items())
    ]
    texts = [
        other_article,
        *[f"{article}\n\nMonday"] * 3,
        f"{article}\n\nFriday",
        other_article[::-1],
    ]
    assert_same_rows(extract(spark, rows), enumerate(texts))


def test_preserves_paragraph_shared_by_two_tagged_articles(spark):
    page = "<article><p>{}</p><p>A famous saying.</p><div>Print this</div></article>"
    rows = [(n, f"http://a.example/{n}", page.format(prose(n, 9))) for n in (1, 2)]
    expected = [(n, f"{prose(n, 9)}\n\nA famous saying.") for n in (1, 2)]
    assert_same_rows(extract(spark, rows), expected)


def test_returns_one_row_per_edge_case_page(spark):
    lines = [f"line {number}" for number in range(30_000)]
    rows = [
        (1, "http://a.example/1", None),
        (2, "http://a.example/2", ""),
        *[(3, "http://a.example/3", make_non_semantic_page("Home", *lines))] * 2,
        (None, "http://a.example/4", make_non_semantic_page("Home", "No id")),
        (5, None, make_non_semantic_page("Home", "No URL")),
        (6, "", make_non_semantic_page("Home", "Empty URL")),
    ]
    texts = [
        "",
        "",
        *["\n\n".join(lines)] * 2,
        "No id",
        "Home\n\nNo URL",
        "Home\n\nEmpty URL",
    ]
    assert_same_rows(
        extract(spark, rows), [(row[0], text) for row, text in zip(rows, texts)]
    )
    assert extract(spark, []) == []


def test_extracts_exact_article_text_from_sample_pages(spark, sample):
    expected = []
    for page_id, url, page in query_rows(
        sample, "SELECT page_id, url, html FROM pages"
    ):
        article = page.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_texts(spark, sample).drop("n_shared_lines"), expected)
