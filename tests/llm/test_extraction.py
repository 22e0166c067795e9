"""Tests for main text extraction on synthetic sites, with and without semantic markup."""

import html
import re

import pytest

from ordermart.llm import markup, queries, runs
from ordermart.llm.extraction import extract_main_text
from ordermart.llm.markup import text_blocks
from tests.llm.support import LONG_TEXT, prose, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, collect_rows, fetch_sql_rows

MALFORMED_HTML = [
    "<a ",
    "<!--",
    '<a b="',
    "<![x",
    "<script>",
    "<div>",
    "</div>",
    "<",
    "&#" + "9" * 5000,
]


def make_pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )


def extract_texts(spark, pages, **options):
    rows = [
        (page_id, f"https://site.example/{page_id}", page)
        for page_id, page in enumerate(pages)
    ]
    return [
        text
        for _, _, text, _ in sorted(
            collect_rows(extract_main_text(make_pages(spark, rows), **options))
        )
    ]


def flat(*texts):
    return " ".join(" ".join(texts).split())


@pytest.mark.parametrize(
    "options", [{}, {"group_bytes": 100_000}], ids=["one group", "a split host"]
)
def test_removes_template_and_rotating_ads_by_repetition_alone(spark, options):
    menu = "".join(
        f"<li><a href='/{word}'>{word}</a>" for word in prose("menu", 6).split()
    )
    # Some articles quote the same passage, which must not be treated as boilerplate.
    articles = [
        [
            prose(n, 5),
            prose(-n - 1, 90),
            prose("quote" if n % 10 == 0 else n + 1000, 30),
        ]
        for n in range(200)
    ]
    pages = [
        f"<div class=k1><ul>{menu}</ul></div><div class=k2>{prose(f'advert {n % 5}', 14)}</div>"
        f"<div class=k3><h1>{title}</h1><p>{body}<p>{quote}</div><div class=k4>{prose('imprint', 20)} {n}</div>"
        for n, (title, body, quote) in enumerate(articles)
    ]
    assert extract_texts(spark, pages, **options) == [
        flat(*article) for article in articles
    ]


def test_removes_rare_notice_regardless_of_host_partitioning(spark):
    notice = f"<div class=k1>{prose('notice', 15)}</div>"
    pages = [
        f"{notice * (n % 20 == 0)}<div class=k2>{prose(n)}</div>" for n in range(60)
    ]
    assert (
        extract_texts(spark, pages, group_bytes=2000)
        == extract_texts(spark, pages)
        == [flat(prose(n)) for n in range(60)]
    )


def test_split_host_aggregates_in_article_repeats_and_counts_duplicate_pages_once(
    spark,
):
    pages = [
        f"<article><p>{prose(n)}<p>{prose('notice', 15)}</article>" for n in range(24)
    ]
    expected = [flat(prose(n)) for n in range(24)] + [flat(prose("copy"))] * 30 + [""]
    assert (
        extract_texts(
            spark, [*pages, *[f"<p>{prose('copy')}"] * 30, ""], group_bytes=500
        )
        == expected
    )


def test_removes_in_article_boilerplate_but_keeps_near_duplicate_articles(spark):
    pages_with_notice = [
        f"<article><p>{prose(n)}<p>{prose('notice', 15)}</article>" for n in range(12)
    ]
    assert extract_texts(spark, pages_with_notice) == [
        flat(prose(n)) for n in range(12)
    ]
    versions = [f"{prose('story')} {n}" for n in range(12)]
    assert extract_texts(
        spark, [f"<article><p>{text}</article>" for text in versions]
    ) == list(map(flat, versions))


def test_detects_boilerplate_per_host(spark):
    shared_text = prose("shared", 20)
    urls = [
        "http://one.example/a",
        "https://user@ONE.example:8080?b",
        "http://other.example/one.example",
    ]
    pages_df = make_pages(
        spark,
        [(n, url, f"<div>{shared_text}</div><p>own{n}") for n, url in enumerate(urls)],
    )
    expected = [("own0", 20), ("own1", 20), (flat(shared_text, "own2"), 0)]
    assert_rows_equal(
        extract_main_text(pages_df).select("text", "repeated_words"), expected
    )


def test_extracts_single_page_using_markup_alone(spark):
    page = """<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style><script>x = "</p><p>";</script></head>
        <body class="sidebar"><header>Site</header><nav><ul><li>Home<li>About</ul></nav><!-- <p>hidden</p> -->
        <div id="cookie-notice">We bake.</div><div class="x9ad3 has-sidebar"><ARTICLE><header><h1>Fish &amp; chips</h1>
        </header><p title="a > b">Un<b>break</b>able,<br>1 < 2 &lt;i&gt;\t&#x1F600;<span hidden>Nor</span><p hidden>this
        <div class="ad">Buy</div><form><p>Sign up</form><table><tr><td>left<td>right</table>
        <section class="comments"><article>First!</article></section></article><aside>More</aside><p>Stray</div>
        <footer>&copy; Nobody"""
    assert extract_texts(spark, [page]) == [
        "Fish & chips Unbreakable, 1 < 2 <i> \U0001f600 left right"
    ]


def test_code_comment_is_not_treated_as_user_comment(spark):
    assert extract_texts(
        spark, ['<pre>x = 1\n  <span class="code-comment"># why</span></pre>']
    ) == ["x = 1 # why"]


def test_removes_link_dense_block_unless_inside_article(spark):
    links = "<p><a href=/a>Front page</a> | <a href=/b>Archive</a></p><p>See <a href=/c>this</a> for more."
    assert extract_texts(spark, [links]) == ["See this for more."]
    assert extract_texts(spark, [f"<article>{links}"]) == [
        "Front page | Archive See this for more."
    ]


def test_groups_without_shared_runs_are_suffix_sorted_once(spark, monkeypatch):
    token_count = spark.sparkContext.accumulator(0)
    original_sort = runs.sort_suffixes
    monkeypatch.setattr(
        runs,
        "sort_suffixes",
        lambda symbols, depth: token_count.add(len(symbols))
        or original_sort(symbols, depth),
    )
    articles = [flat(prose(n, 50)) for n in range(20)]
    assert (
        extract_texts(
            spark, [f"<p>{article}" for article in articles], group_bytes=2000
        )
        == articles
    )
    assert token_count.value == 20 * 51


def test_caches_template_elements_across_pages(monkeypatch):
    pages = [
        f"<div class=menu><p>Home</div><article><p>Story {n}</article>"
        for n in range(5)
    ]
    expected = list(map(text_blocks, pages))
    calls = []
    original_resolver = markup._place
    monkeypatch.setattr(
        markup,
        "_place",
        lambda *element: calls.append(element) or original_resolver(*element),
    )
    cached_resolver = markup.make_cached_element_resolver()
    assert [text_blocks(page, cached_resolver) for page in pages] == expected and len(
        calls
    ) == 4


@pytest.mark.parametrize("piece", MALFORMED_HTML, ids=lambda piece: piece[:9])
def test_parses_malformed_html_in_linear_time(piece):
    assert (
        text_blocks("<p>start</p>" + piece * (300_000 // len(piece)))[0][2] == "start"
    )


def test_preserves_all_input_rows(spark):
    duplicate_row = 4, "http://a.example/", f"<p>{prose(4)}"
    rows = [
        (1, "http://a.example/", None),
        (2, None, ""),
        (None, "no url", "bare text"),
        duplicate_row,
        duplicate_row,
    ]
    rows += [(None, None, None), (5, "http://b.example/", f"<p>{LONG_TEXT}")]
    expected = [
        (page_id, url, flat((page or "").removeprefix("<p>")), 0)
        for page_id, url, page in rows
    ]
    assert_rows_equal(extract_main_text(make_pages(spark, rows)), expected)
    assert_rows_equal(extract_main_text(make_pages(spark, [])), [])


def test_main_text_query_extracts_articles_from_sample_pages(spark, data_root):
    def build_expected_row(page_id, url, page):
        text = flat(
            html.unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
            )
        )
        return page_id, url, text, len(text)

    extracted_df = queries.main_text(spark, str(data_root / "sf0.1")).drop(
        "repeated_words"
    )
    assert_rows_equal(
        extracted_df,
        [
            build_expected_row(*page)
            for page in fetch_sql_rows(data_root / "sf0.1", "FROM pages")
        ],
    )
