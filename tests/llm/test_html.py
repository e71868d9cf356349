"""Tests for main text extraction using markup and learned page templates. All pages are synthetic."""

import html
import re
from collections import Counter

import numpy as np
import pytest

from barflow.llm import html_extraction, queries
from barflow.llm.html_blocks import extract_content_blocks
from barflow.llm.tasks import hash_windows
from tests.helpers import rows, settings, table, values
from tests.llm.helpers import generate_random_text, sample, add_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
NOTICE = generate_random_text(1001, 15)
SLOGAN = generate_random_text(1002, 12)
QUOTE = generate_random_text(1003, 30)


def make_non_semantic_page(page_number: int, *paragraphs: str) -> str:
    """Build a page with no semantic markup to identify the article."""
    article = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<div class=x>{NOTICE} {page_number}</div><div class=y>{article}</div><div class=z>{SLOGAN}<p>Top</div>"


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a\n <b>b</b>c &amp;amp; &#233;&nbsp;d<p>e<br>f",
            ["a bc &amp; é d", "e", "f"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c -->1 < 2",
            ["1 < 2"],
        ),
        (
            "<header><h1>site</h1></header>x<article><header><h1>a</h1>by me</header><p>b</article>y",
            ["a", "b"],
        ),
        (
            "<main>a<aside>s</aside><form>f</form><div class='adBox'>buy</div><ul><li>b<li>c</ul></main>x",
            list("abc"),
        ),
        (
            "<p>a<div id=comments><article>first!</article></div><p hidden>h<p style='display: none'>n",
            ["a"],
        ),
        (
            "<form><div class='has-sidebar shadow'><article>a</article></div></form>",
            ["a"],
        ),
        (
            "<div><a href=/>Home</a> | <a href=/x>News</a></div>see <a href=/y>this</a> too",
            ["see this too"],
        ),
        ("</div></p>a<![x]><?pi?><div", ["a"]),
        ("<div>" * 20_000 + "a", ["a"]),
        (
            "<P TITLE='>' b=\"'\"><svg/>a&#" + "9" * 5000 + ";" + "<a <!--" * 100_000,
            ["a\ufffd"],
        ),
    ],
    ids=[
        "text",
        "code",
        "article",
        "main",
        "comments",
        "wrappers",
        "links",
        "broken",
        "deep",
        "hostile",
    ],
)
def test_extracts_content_blocks_from_markup(markup, blocks):
    assert [block.text for block in extract_content_blocks(markup)] == blocks


def test_suffix_array_counts_pages_per_shared_run():
    pages = list(np.random.default_rng(0).integers(0, 3, (10, 50), dtype=np.uint64))
    counts = Counter(
        run
        for page in pages
        for run in set(hash_windows(page, 5).view(np.int64).tolist())
    )
    assert (
        html_extraction.count_shared_runs(pages, 5)
        == {run: count for run, count in counts.items() if count > 1}
        != counts
    )


def test_extracts_article_text_from_sample_pages(spark, data_dir):
    expected = []
    for page_id, url, page in sample(data_dir, "pages", "page_id", "url", "html"):
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert rows(queries.page_texts(spark, data_dir)) == expected


@pytest.mark.parametrize("shard_pages", [1000, 20], ids=["whole host", "in shards"])
def test_removes_template_but_keeps_quotes_and_duplicated_articles(spark, shard_pages):
    articles = [
        [
            generate_random_text(n // 2, 60),
            QUOTE if n % 3 == 0 else generate_random_text(500 + n, 9),
        ]
        for n in range(200)
    ]
    pages = [
        (
            n,
            f"https://me@A.example:80/{n}",
            make_non_semantic_page(n, *articles[n], SLOGAN),
        )
        for n in range(200)
    ]
    with settings(spark, {html_extraction.SHARD_PAGES.key: shard_pages}):
        extracted_df = html_extraction.extract_main_text(
            table(spark, PAGES_SCHEMA, pages)
        )
    assert values(extracted_df, "text", "page_id") == [
        "\n".join(article) for article in articles
    ]


def test_falls_back_to_markup_when_host_has_no_other_distinct_pages(spark):
    page = make_non_semantic_page(0, "a")
    full_text = f"{NOTICE} 0\na\n{SLOGAN}\nTop"
    long_text = generate_random_text(1, 100_000)
    duplicate_pages = [(1, "http://one.example/", page)] * 6
    other_pages = [
        (2, "http://two.example/", page),
        (3, None, page),
        (4, None, None),
        (5, "?", ""),
        (None, "x", long_text),
    ]
    pages_df = add_conflicting_columns(
        table(spark, PAGES_SCHEMA, duplicate_pages + other_pages), "host", "text"
    )
    assert values(html_extraction.extract_main_text(pages_df), "text", "page_id") == [
        long_text,
        *[full_text] * 8,
        "",
        "",
    ]
    assert html_extraction.extract_main_text(pages_df.limit(0)).isEmpty()


def learn_sharded_templates(spark, pages, shard_pages):
    with settings(spark, {html_extraction.SHARD_PAGES.key: shard_pages}):
        return rows(html_extraction.learn_templates(table(spark, PAGES_SCHEMA, pages)))


def test_sharding_does_not_change_template_at_support_threshold(spark):
    def make_page(n: int) -> str:
        # With 60 distinct pages, 12 and 48 exactly meet the two support thresholds; 11 and 47 fall just below.
        shared_paragraphs = [
            generate_random_text(2000 + support, 10)
            for support in (11, 12, 47, 48)
            if n < support
        ]
        return make_non_semantic_page(
            n, generate_random_text(n, 40), *shared_paragraphs
        )

    pages = [(n, f"https://a.example/{n}", make_page(n % 60)) for n in range(70)]
    unsharded, *sharded = (
        learn_sharded_templates(spark, pages, shard_pages)
        for shard_pages in (1000, 9, 1)
    )
    assert unsharded and sharded == [unsharded, unsharded]


def test_detects_template_in_few_heavily_duplicated_pages(spark):
    articles = [generate_random_text(n, 40) for n in range(5)]
    pages = [
        (n, "https://a.example/", make_non_semantic_page(n % 5, articles[n % 5]))
        for n in range(2000)
    ]
    with settings(spark, {html_extraction.SHARD_PAGES.key: 10}):
        extracted_df = html_extraction.extract_main_text(
            table(spark, PAGES_SCHEMA, pages)
        )
    assert set(values(extracted_df, "text")) == set(articles)


@pytest.mark.parametrize("shard_pages", [1000, 8], ids=["whole host", "in shards"])
def test_removes_per_section_boilerplate_but_keeps_widely_duplicated_article(
    spark, shard_pages
):
    # Eight sections of 50 pages each, so no section reaches 20% of the host's pages. Sixty pages share one article.
    texts = [(generate_random_text(max(n, 59), 60), f"Page {n}") for n in range(400)]
    markup = "<div class=x>{}</div><div class=y>{}</div><div class=z>{}</div>"
    pages = [
        (
            n,
            f"https://a.example/{n}",
            markup.format(generate_random_text(3000 + n % 8, 15), *texts[n]),
        )
        for n in range(400)
    ]
    with settings(spark, {html_extraction.SHARD_PAGES.key: shard_pages}):
        extracted_df = html_extraction.extract_main_text(
            table(spark, PAGES_SCHEMA, pages)
        )
    assert values(extracted_df, "text", "page_id") == [
        "\n".join(text) for text in texts
    ]


def test_rejects_single_page_support_threshold():
    with pytest.raises(ValueError, match="two pages"):
        html_extraction.SupportThreshold(pages=1, share=0.5)
