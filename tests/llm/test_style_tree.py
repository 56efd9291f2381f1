"""Tests for HTML parsing and boilerplate removal by style tree and markup. All pages and their comments are synthetic."""

import html
import re

import pytest

from heatledger.llm.outline import Outline
from heatledger.llm.queries import page_texts
from heatledger.llm.style_tree import PruningConfig, extract_main_text
from tests.llm.corpora import (
    read_generated_rows,
    random_text,
    collect_tuples,
    with_clashing_columns,
)
from tests.support import assert_same_rows, create_df


def run_extraction(
    spark, rows: list[tuple], config: PruningConfig = PruningConfig()
) -> list[tuple]:
    pages_df = with_clashing_columns(
        create_df(spark, rows, "page_id bigint, url string, html string").repartition(3)
    )
    return collect_tuples(extract_main_text(pages_df, config), "page_id", "text")


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<P>a<B>b</b>\n c<br>d<p>e", ["ab c d", "e"]),
        ("<p>&lt;p&gt; &amp;amp; &#x1F600;&nbsp;&copy 1 < 2", ["<p> &amp; 😀 © 1 < 2"]),
        ('<script>"</p><p>no"</SCRIPT><!-- <p>no --><p title="a>b">yes', ["yes"]),
        ("<ul><li>a<li>b</ul>c</div></p>d", ["a", "b", "c", "d"]),
        ("text<!-- never closed", ["text"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
)
def test_parses_blocks_from_edge_case_markup(page, blocks):
    assert [block.text for block in Outline(page).blocks] == blocks


def test_entropy_alone_removes_unlabelled_boilerplate(spread):
    def make_page(page_id: int) -> str:
        article = f"<p>{random_text(page_id, 30)}</p><p>A stock sentence.</p><div>Tell your friends</div>"
        table = f"<table><tr><td>Price</td><td>{random_text(-page_id - 1, 9)}</td></tr></table>"
        return f"<div>{random_text('welcome', 60)}</div><div>{article}{table}</div><div>Served in {page_id} ms</div>"

    def build_expected_text(page_id: int, aside: str = "") -> str:
        return f"{random_text(page_id, 30)} A stock sentence. {aside}Price {random_text(-page_id - 1, 9)}"

    rows = [
        (page_id, f"https://Site.example:80/{page_id}", make_page(page_id))
        for page_id in range(12)
    ]
    expected = [(page_id, build_expected_text(page_id)) for page_id in range(12)]
    # Templates are learned per host, so the same boilerplate is kept on another host.
    rows.append((99, "http://other.example/", make_page(99)))
    expected.append(
        (
            99,
            f"{random_text('welcome', 60)} {build_expected_text(99, 'Tell your friends ')} Served in 99 ms",
        )
    )
    assert_same_rows(
        run_extraction(spread, rows, PruningConfig(furniture_weight=1)), expected
    )


def test_entropy_alone_removes_rotating_ads_on_large_host(spark):
    ads = [random_text(("advert", ad_index), 20) for ad_index in range(12)]
    rows = [
        (
            n,
            "http://a.example/",
            f"<div>{ads[n % 12]}</div><div>{random_text(n, 15)}</div>",
        )
        for n in range(60)
    ]
    assert_same_rows(
        run_extraction(spark, rows),
        [(page_id, random_text(page_id, 15)) for page_id in range(60)],
    )


def test_falls_back_to_markup_and_handles_edge_case_rows(spread):
    body = random_text("body", 60)
    long_text = random_text("long", 60_000)
    page_html = f"""<title>T</title><body class="has-sidebar"><form><header>Site</header><nav>Menu</nav>
        <div id="cookie-notice">Accept</div><article><header><h1>Head</h1></header><p>{body}</p>
        <div class="ad">Buy</div><p hidden>Secret</p></article><div><a href="/a">One</a></div>
        <section class="comments"><article>First!</article></section></form><form>Search</form><footer>End</footer>"""
    cases = [
        (1, "http://a.example/", page_html, f"Head {body}"),
        (2, None, page_html, f"Head {body}"),
        (3, "http://b.example/", None, ""),
        (4, "", "", ""),
        (
            5,
            "http://c.example/",
            "<nav>Menu</nav><article></article><div class=ad>Buy</div>",
            "",
        ),
        *[(6, "http://d.example/", f"<p>{body}", body)] * 2,
        (
            7,
            None,
            f"<article class=tag-social><h1 class=entry-header>A</h1></article><aside>{body}",
            "A",
        ),
        (None, "not a url", "<div>" * 20_000 + long_text, long_text),
    ]
    assert_same_rows(
        run_extraction(spread, [case[:3] for case in cases]),
        [(case[0], case[3]) for case in cases],
    )


def test_extracts_article_text_from_generated_pages(spark, medium):
    def build_expected_row(page: dict) -> tuple:
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return page["page_id"], page["url"], text, len(text)

    assert_same_rows(
        collect_tuples(page_texts(spark, medium)),
        map(build_expected_row, read_generated_rows(medium, "pages")),
    )


def test_empty_input_returns_no_rows(spark):
    assert run_extraction(spark, []) == []
