"""Tests for site template detection and main text extraction. All pages here are synthetic."""

from __future__ import annotations

import html
import re
from collections import Counter

import pytest

from hearthline.llm.page_outline import outline
from hearthline.llm.queries import main_text_report
from hearthline.llm.site_templates import extract_main_text, find_site_templates
from hearthline.sources.datasets import load
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    row_multiset,
    generate_text,
    with_conflicting_columns,
)
from tests.support import configured

PAGES_SCHEMA = "page_id long, url string, html string"


def make_site_pages(host: str, bodies: list[str], first_id: int = 0) -> list[tuple]:
    return [(n, f"https://{host}/{n}", body) for n, body in enumerate(bodies, first_id)]


def texts(spark, rows, **options) -> list[str]:
    extracted_df = extract_main_text(
        spark.createDataFrame(rows, PAGES_SCHEMA), **options
    )
    return [row.text for row in sorted(extracted_df.collect())]


def make_non_semantic_html(n: int) -> str:
    return (
        f'<div class="x{n}"><div>Home</div><div>Shop</div></div><div>Offer number {n % 2}</div>'
        f"<div><p>{generate_text(n, 9)}<p>{generate_text(-n - 1, 7)}</div><div>{generate_text(999, 80)}</div>"
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_removes_repeated_template_blocks_without_semantic_markup(spark, threshold):
    rows = make_site_pages("big.example", [make_non_semantic_html(n) for n in range(8)])
    rows += make_site_pages("lone.example", [make_non_semantic_html(0)], first_id=8)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        *cleaned_texts, single_page_text = texts(spark, rows, use_markup=False)
    assert cleaned_texts == [
        f"{generate_text(n, 9)}\n{generate_text(-n - 1, 7)}" for n in range(8)
    ]
    assert single_page_text.startswith("Home\nShop\nOffer number 0\n")


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_removes_sidebar_of_small_section_on_large_host(spark, threshold):
    sidebars = ["Garden hours"] * 3 + ["Only twice"] * 2 + [""] * 395
    bodies = [
        f"<div>Welcome</div><div>{sidebar}</div><div><p>{generate_text(n, 20)}</div>"
        for n, sidebar in enumerate(sidebars)
    ]
    rows = make_site_pages("big.example", bodies) + make_site_pages(
        "lone.example", bodies[:1], first_id=400
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        *cleaned_texts, single_page_text = texts(spark, rows)
    assert cleaned_texts == [
        "Only twice\n" * (n in (3, 4)) + generate_text(n, 20) for n in range(400)
    ]
    assert single_page_text == f"Welcome\nGarden hours\n{generate_text(0, 20)}"


def test_templates_from_earlier_crawl_apply_to_new_pages(spark):
    crawl_df = spark.createDataFrame(
        make_site_pages("a.example", [make_non_semantic_html(n) for n in range(8)]),
        PAGES_SCHEMA,
    )
    new_pages = [
        (1, "http://user@A.EXAMPLE:8080/new?x=//y", make_non_semantic_html(70))
    ]
    actual = texts(spark, new_pages, templates=find_site_templates(crawl_df))
    assert actual == [f"{generate_text(70, 9)}\n{generate_text(-71, 7)}"]


def test_copied_quoted_and_revised_articles_are_not_treated_as_templates(spark):
    story = generate_text(100, 30)
    quote = generate_text(101, 10)
    boilerplate = "Please support us."
    articles_by_host = {
        "copies": [[story]] * 9,
        "quotes": [
            [generate_text(n, 30), quote if n < 6 else "x" * n] for n in range(9)
        ],
        "versions": [[story, quote, f"Revision {n}"] for n in range(9)],
        "pleas": [[generate_text(n, 30), boilerplate] for n in range(9)],
    }
    rows = []
    for host, pages in articles_by_host.items():
        bodies = [
            f"<p>{n}</p><article><p>{'<p>'.join(page)}" for n, page in enumerate(pages)
        ]
        rows += make_site_pages(host, bodies, first_id=len(rows))
    expected = [
        "\n".join(page) for pages in articles_by_host.values() for page in pages
    ]
    assert texts(spark, rows) == [
        text.removesuffix(f"\n{boilerplate}") for text in expected
    ]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- <p>c --><p>x",
            ["x"],
        ),
        (
            "<p> a \n\t b&nbsp;&amp;&#233;&#x41;&lt;p&gt; <b>c</b>d &a </p>",
            ["a b &éA<p> cd &a"],
        ),
        ("<P TITLE='>'>a<BR>b<p><b>c<p>d</i></div> 1 < 2", ["a", "b", "c", "d 1 < 2"]),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", list("abcde")),
        (
            "<p>a<span hidden>b</span><button>c</button><i style='display: none'>d</i>e",
            ["ae"],
        ),
        ("<nav>a</nav><article></article><footer>b</footer>", []),
        (
            "<header><h1>Site</h1></header><form><div class='with-sidebar'><article><header><h1>T"
            "</h1></header><p>a <a href=x>link</a></p><div class='ad-slot'>Buy</div><aside>More"
            "</aside><form>Mail</form><section id=comments><article>A long remark by a reader"
            "</article></section></article><div>Elsewhere</div></div></form>",
            ["T", "a link"],
        ),
        (
            "<div><a href=1>Home</a> | <a href=2>Shop</a></div><div class='cookie-notice'>OK?</div>"
            "<div><p>Story</p><p><a href=3>Source</a></p></div><div role=contentinfo>Legal</div>",
            ["Story", "Source"],
        ),
        ("<div>" * 20_000 + f"deep &#{'9' * 5000};" + "<a b='" * 20_000, ["deep �"]),
    ],
    ids=range(9),
)
def test_markup_rules_keep_only_content_blocks(page, expected):
    blocks, _, boilerplate_indices, *_ = outline(page)
    assert [
        text for i, text in enumerate(blocks) if i not in boilerplate_indices
    ] == expected


def test_handles_edge_case_rows(spark):
    rows = [
        (n, [None, "no url"][n % 2], text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(50, "http://a.example/", "<p>again")] * 6 + [(None, None, "<p>again")]
    pages = with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    assert row_multiset(extract_main_text(pages)) == Counter(
        (page_id, url, " ".join((page or "").removeprefix("<p>").split()), 0)
        for page_id, url, page in rows
    )
    assert extract_main_text(pages.limit(0)).count() == 0


def test_report_contains_full_text_of_every_article(spark, small_dir):
    expected = Counter()
    for page_id, url, page in load(spark, small_dir, "pages").collect():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected[page_id, url, text, len(text)] += 1
    report = main_text_report(spark, small_dir)
    assert row_multiset(report.drop("template_blocks")) == expected
