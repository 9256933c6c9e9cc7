"""Tests for main-text extraction, using synthetic sites with known article text."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import queries
from shoptrail.llm.dom import parse_page
from shoptrail.llm.extraction import extract_main_text
from shoptrail.llm.tree_matching import match_trees, slot_names
from tests.helpers import rows
from tests.llm.samples import prose, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"

# Page count and template for each site. Only some templates identify their sections in the markup.
SITE_TEMPLATES = {
    "semantic": (
        1,
        """<header><h1>Site</h1></header><nav>{links}</nav><div class="cookie-notice">{other}</div>
        <main><article><header><h1>{title}</h1></header>{body}<aside>{other}</aside><form>Mail <input></form></article>
        <section id="comments"><article><p>{comment}</p></article></section></main><footer>{other}</footer>""",
    ),
    "named": (
        1,
        """<div class="page has-sidebar"><div id="topMenu">{links}</div><div class="post">
        <div class="post-header"><h1>{title}</h1>Posted on Monday</div>
        <div class="text">{body}<div class="ad-slot">{other}</div></div></div><div class="comment">{comment}</div>""",
    ),
    "opaque": (
        6,
        """<div class="a">Welcome to our site, which has a long greeting on every page</div>{optional}
        <div class="b">{links}</div><div class="c"><h1>{title}</h1><div class="d">Please support us</div>{body}
        <p>Thanks for reading</p><div class="e"><h3>What readers say</h3><p>{comment}</p></div></div>
        <div class="f">{rotating}</div>""",
    ),
    "bare": (
        4,
        "<div>{links}</div>{optional}<div><h1>{title}</h1>{body}</div><div><p>All rights reserved</p></div>",
    ),
    "table": (
        3,
        "<table><tr><td>{links}<td><h1>{title}</h1>{body}<td>{rotating}<tr><td>Imprint</table>",
    ),
    "flat": (
        3,
        "<div>Our site</div><h1>{title}</h1>{body}<ul><li>{links}</ul><div>Imprint</div>",
    ),
}


def generate_page(template: str, seed: int) -> tuple[str, str]:
    title, *paragraphs = (
        prose(seed * 10 + part, 4 + 25 * part) for part in range(3 + seed % 3)
    )
    page = template.format(
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        links=" | ".join(
            f'<a href="/{word}">{word}</a>' for word in prose(-seed - 5000, 5).split()
        ),
        other=prose(seed + 6000, 30),
        comment=prose(seed + 7000, 200),
        rotating=prose(8000 + seed % 2, 20),
        optional="<div>Closed on Sunday</div>" * (seed % 2),
    )
    return f"<html><head><title>{title}</title><body>{page}", "\n".join(
        [title, *paragraphs]
    )


def extract_block_texts(page: str) -> list[str]:
    return [block.text for block in parse_page(page)[1]]


@pytest.fixture(scope="module")
def extracted_sites(spark) -> dict[str, str]:
    records = [
        (seed, f"https://{site}.example/{seed}", generate_page(template, seed)[0])
        for site, (num_pages, template) in SITE_TEMPLATES.items()
        for seed in range(num_pages)
    ]
    return dict(
        rows(
            extract_main_text(spark.createDataFrame(records, PAGE_SCHEMA)),
            "url",
            "text",
        )
    )


@pytest.mark.parametrize("site", SITE_TEMPLATES)
def test_extracts_only_article_text(extracted_sites, site):
    num_pages, template = SITE_TEMPLATES[site]
    for seed in range(num_pages):
        assert (
            extracted_sites[f"https://{site}.example/{seed}"]
            == generate_page(template, seed)[1]
        )


def test_removes_repeated_article_text_only_if_on_nearly_all_pages(spark):
    records = []

    def add_page(host: str, seed: int, template: str, *lines: str) -> None:
        lines = (prose(seed, 4), *lines)
        page = f"<article><h1>{{}}</h1>{template}</article>".format(*lines)
        records.append(
            (len(records), f"https://{host}.example/{seed}", page, "\n".join(lines))
        )

    for seed in range(2):
        for tag in ("section", "div"):
            sections = f"<{tag}><h2>{{}}</h2><p>{{}}</p></{tag}>" * 2
            add_page(
                tag,
                seed,
                sections,
                "Background",
                prose(seed + 100, 60),
                "Results",
                prose(seed + 200, 60),
            )
    for seed in range(10):
        item = prose(300 + (seed if seed < 2 else 2), 6)
        comments = (
            f"<div><h3>{seed % 2 + 2} comments</h3><p>{prose(seed + 400, 20)}</p></div>"
        )
        list_template = (
            "<p>{}<p>Thanks for reading<p>Come again</p><ul><li>{}<li>Prices may change</ul>"
            + comments
        )
        add_page("list", seed, list_template, prose(seed + 500, 80), item)
    pages_df = spark.createDataFrame(records, f"{PAGE_SCHEMA}, text string")
    assert rows(extract_main_text(pages_df)) == rows(pages_df, "page_id", "url", "text")


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a &amp;amp; <b>b</b>c&#233;&nbsp;\n d &lt;p&gt;", ["a &amp; bcé d <p>"]),
        ("<p><b>one<br><p>two</b> three</div></p>four", ["one", "two three", "four"]),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>no --><p hidden>no<p>yes',
            ["yes"],
        ),
        (
            '<p>a<span style="display: none"><span>no</span>no</span>b<button>no</button>',
            ["ab"],
        ),
        ("<ul><li>a<ul><li>b</ul><li>c</ul><![odd]>1 < 2", ["a", "b", "c", "1 < 2"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=["entities", "misnested", "unread", "hidden", "lists", "deep"],
)
def test_parsed_text_matches_browser_rendering(page, blocks):
    assert extract_block_texts(page) == blocks


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.from_regex(
            r"</?(p|li|ul|td|tr|a|b|div|h1|svg|nav|form)( hidden)?/?>|[x<&!\[]",
            fullmatch=True,
        )
    )
)
def test_malformed_html_yields_blocks_with_valid_layout_nodes(fragments):
    layout, blocks = parse_page("".join(fragments))
    assert all(0 <= block.node < layout.size() for block in blocks)
    assert (
        match_trees(layout, layout)[0]
        == len(set(slot_names(layout, layout)))
        == layout.size()
    )


def test_tree_matching_skips_inserted_element_to_maximize_matches():
    template, _ = parse_page(
        "<div>menu</div><div><h1>a</h1><p>b<p>c</div><div>foot</div>"
    )
    layout, _ = parse_page(
        "<div><p>extra</div><div><h1>d</h1><p>e<ul><li>f</ul></div><div>foot</div>"
    )
    assert match_trees(layout, template)[0] == 6
    expected_names = [
        "",
        "/0",
        "/0/p.#1",
        "/1",
        "/1/0",
        "/1/1",
        "/1/ul.#1",
        "/1/ul.#1/li.#1",
        "/2",
    ]
    assert slot_names(layout, template) == expected_names


def test_main_texts_query_returns_article_text_for_every_page(spark, large_dir):
    expected = []
    for page_id, page in rows(
        spark.read.parquet(f"{large_dir}/pages.parquet"), "page_id", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        lines = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        expected.append((page_id, text := "\n".join(filter(None, lines)), len(text)))
    assert (
        rows(queries.main_texts(spark, large_dir), "page_id", "text", "n_chars")
        == expected
    )


def test_handles_edge_case_pages(spark):
    (page, article), long_lines = generate_page(SITE_TEMPLATES["semantic"][1], 0), [
        prose(seed, 20) for seed in range(20_000)
    ]
    cases = [
        *[(1, "http://copies.example/", page, article)] * 6,
        (2, None, page, article),
        (None, "not a url", "plain text", "plain text"),
        (3, "http://odd.example/", None, ""),
        (4, "http://odd.example/", "", ""),
        (5, "http://odd.example/", "<nav>only a menu</nav>", ""),
        (
            6,
            "http://odd.example/",
            "<article><p>" + "<p>".join(long_lines),
            "\n".join(long_lines),
        ),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(cases, f"{PAGE_SCHEMA}, text string")
    )
    assert rows(extract_main_text(pages_df)) == rows(pages_df, "page_id", "url", "text")
    assert extract_main_text(pages_df.limit(0)).isEmpty()
