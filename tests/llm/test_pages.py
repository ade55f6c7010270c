"""Tests for main-text extraction from HTML. All pages are synthetic."""

from __future__ import annotations

import html
import re
import sys
from random import Random

import pyarrow.parquet as pq
import pytest

from spendloom.llm import queries
from spendloom.llm.pages.extraction import extract_main_text
from spendloom.llm.pages.matching import Matcher
from spendloom.llm.pages.trees import Block, parse_page
from spendloom.llm.pages.wrappers import Wrapper
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import generate_text

PAGE_SCHEMA = "page_id bigint, url string, html string"


def extract_texts(*pages: str) -> list[str]:
    parsed = [parse_page(page) for page in pages]
    return list(map(Wrapper(parsed).extract, parsed))


def make_article_lines(page_no: int) -> list[str]:
    return [
        f"Story {page_no}",
        *(
            " ".join(generate_text(30, 10 * page_no + i).split())
            for i in range(1 + page_no % 3)
        ),
    ]


def make_unmarked_page(lines: list[str], teaser: str = "") -> str:
    """Build a page whose markup does not distinguish boilerplate from content."""
    paragraphs = "".join(f"<p>{line}" for line in lines[1:])
    return (
        f"<title>{lines[0]}</title><div><div>The Daily Example</div><div><a href=a>{teaser} home</a></div></div>"
        + (f"<div><ul><li>Also read {teaser}</ul></div>" if teaser else "")
        + f"<div><h1>{lines[0]}</h1><div class=b>{paragraphs}<p>All rights reserved.</div></div><div>Imprint</div>"
    )


# Layouts with no boilerplate hints in the markup, where every section varies between pages.
LAYOUTS = {
    "numbered classes": "<div class=c1><p>{advert}</div><h1>{title}</h1><div class=c2>{body}</div>"
    "<div class=c3><p>{imprint}</div>",
    "numbered pages": "<div>{advert}</div><div class=post-{number}><h1>{title}</h1>{body}<div>The end</div></div>",
    "long comments": "<div>{advert}</div><div><h1>{title}</h1>{body}</div><div><h3>Replies</h3>{signed}</div>",
    "comments without names": "<div><h1>{title}</h1>{body}</div><div>{unsigned}</div><div>{imprint}</div>",
    "comments after a separate headline": "<h1>{title}</h1><div class=a>{body}</div><div class=b>{signed}</div>",
    "comments in the article": "<article><h1>{title}</h1>{body}<div>{signed}</div></article>",
    "teasers": "<div>{teasers}</div><div><h2>{title}</h2>{body}</div>",
    "a stray notice": "<p>{advert}<div><h1>{title}</h1>{body}</div><p>{imprint}",
    "a table": "<table><tr><td>{advert}<tr><td>{teasers}<td><h1>{title}</h1>{body}<tr><td>{signed}</table>",
    "a lead": "<div class=a><h1>{title}</h1>{first}</div><div class=b>{rest}</div><div>{imprint}</div>",
    "sections": "<h1>{title}</h1><section id=one>{first}</section><section id=two>{rest}</section><div>{advert}</div>",
    "an advert between parts": "<div class=a><h1>{title}</h1>{first}</div><div>{advert}</div><div class=a>{rest}</div>",
}
# Layouts where part of the article has a class or id that could be mistaken for boilerplate.
LAYOUTS |= {
    "a wrap": "<div class=content-sidebar-wrap><article><h2>{title}</h2>{body}</article><div class=sidebar><p>{advert}",
    "a state": "<h1>{title}</h1><article class='post comments-open'>{body}</article><div id=comments>{unsigned}</div>",
    "a title bar": "<div>{advert}</div><div class=title><h1>{title}</h1></div><div><article>{body}</article></div>",
    "widgets": "<article><h1>{title}</h1><div class=widget-container>{first}</div><div class=widget-container>{rest}",
    "a widget beside prose": "<article><h1>{title}</h1><div class=widget-container>{first}</div>{rest}</article>",
    "named sections": "<article><h1>{title}</h1><section id=related-work>{first}</section>"
    "<section id=binary-search>{rest}</section><section id=related-reading>{teasers}</section></article>",
    "a named heading": "<article><h2 id=social-impact>{title}</h2>{body}<div class=social-share><p>{advert}</article>",
    "an anchor": "<article><h2><span id=Ad_hoc_networks>{title}</span></h2>{body}<span class=ad>{advert}</span>",
    "a misnamed column": "<div class=notice>{advert}</div><h1>{title}</h1><div class=sidebar-right>{body}</div>",
    "named furniture with more text": "<article><h1>{title}</h1>{body}<div class=ad-leaderboard><p>{advert}</div>"
    "<div class=comments>{unsigned}</div></article><div class=sidebar>{unsigned}</div>",
}


def render_page(layout: str, page_no: int) -> tuple[str, str]:
    """Render one of the ``LAYOUTS`` and return the HTML and its expected article text."""
    lines = [
        " ".join(generate_text(40, 100 * page_no + i).split())
        for i in range(4 + page_no % 3)
    ]
    replies = [
        generate_text(30, 100 * page_no + i) for i in range(10, 10 + 5 * page_no)
    ]
    paragraphs = [f"<p>{line}</p>" for line in lines]
    page = layout.format(
        number=page_no,
        title=f"Story {page_no}",
        body="".join(paragraphs),
        first=paragraphs[0],
        rest="".join(paragraphs[1:]),
        advert=generate_text(12, 100 * page_no + 98),
        imprint=generate_text(12, 100 * page_no + 99),
        signed="".join(
            f"<div><b>{reply[-9:]} wrote</b><p>{reply}</p></div>" for reply in replies
        ),
        unsigned="".join(f"<div><p>{reply}</p></div>" for reply in replies),
        teasers="".join(
            f"<div><h3><a href=x>{reply[-30:]}</a></h3><p>{reply}</p></div>"
            for reply in replies
        ),
    )
    return f"<title>Story {page_no}</title>{page}", "\n".join(
        [f"Story {page_no}", *lines]
    )


def test_page_texts_query_extracts_article_from_each_sample_page(spark, small_data):
    expected = []
    for page_id, url, page in collect_rows(
        pq.read_table(f"{small_data}/pages.parquet"), "page_id", "url", "html"
    ):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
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
    assert_rows_equal(queries.page_texts(spark, small_data), expected)


def test_alignment_separates_template_from_content_without_markup_hints():
    pages = [
        make_unmarked_page(
            make_article_lines(page_no), f"item {page_no}" * (page_no % 2)
        )
        for page_no in range(8)
    ]
    assert extract_texts(*pages) == [
        "\n".join(make_article_lines(page_no)) for page_no in range(8)
    ]
    assert extract_texts(pages[0])[0].endswith("All rights reserved.")


@pytest.mark.parametrize(
    "numbers", [range(8), range(3, 5)], ids=["eight pages", "two pages"]
)
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_when_boilerplate_varies(layout, numbers):
    pages, articles = zip(
        *(render_page(LAYOUTS[layout], page_no) for page_no in numbers)
    )
    assert extract_texts(*pages) == list(articles)


def test_tree_matching_matches_reference():
    rng = Random(0)

    def generate_tree(depth: int) -> Block:
        children = [
            generate_tree(depth - 1) for _ in range(rng.randrange(6 * bool(depth) or 1))
        ]
        return Block("div", rng.choice("aab" if depth < 3 else "a"), children=children)

    def reference_match_size(left: Block, right: Block) -> int:
        dp = [[0] * (len(right.children) + 1) for _ in range(len(left.children) + 1)]
        for i, left_child in enumerate(left.children):
            for j, right_child in enumerate(right.children):
                dp[i + 1][j + 1] = max(
                    dp[i][j + 1],
                    dp[i + 1][j],
                    dp[i][j] + reference_match_size(left_child, right_child),
                )
        return 1 + dp[-1][-1] if left.label == right.label else 0

    for left, right in ((generate_tree(3), generate_tree(3)) for _ in range(200)):
        index_pairs = sorted(Matcher().partners(left, right).items())
        assert [i for _, i in index_pairs] == sorted({i for _, i in index_pairs})
        n_matched = sum(
            reference_match_size(left.children[i], right.children[j])
            for j, i in index_pairs
        )
        assert (
            Matcher().size(left, right)
            == reference_match_size(left, right)
            == 1 + n_matched
        )


def count_extraction_steps(pages: list[str]) -> int:
    steps = []
    sys.setprofile(lambda *event: steps.append(None))
    try:
        extract_texts(*pages)
    finally:
        sys.setprofile(None)
    return len(steps)


@pytest.mark.parametrize(
    "part", ["<div class={name}><p>{name}{page}</div>", "<div class={name}>"]
)
def test_extraction_scales_linearly_with_element_count(part):
    def make_site(size: int) -> list[str]:
        names = [
            ["".join(Random(n + page).choices("bcfghjk", k=8)) for n in range(size)]
            for page in range(3)
        ]
        return [
            "".join(part.format(name=name, page=page) for name in names[page])
            + f"<p>{page}"
            for page in range(3)
        ]

    assert count_extraction_steps(make_site(1_000)) < 2.2 * count_extraction_steps(
        make_site(500)
    )


@pytest.mark.parametrize(
    "frame", ["<form><article>{}</article></form>", "<div class=sidebar-left>{}", "{}"]
)
def test_deeply_nested_article_is_fully_extracted(frame):
    pages = [
        "<div>" * 5_000 + frame.format(f"<h1>T{n}</h1><p>a{n}</p><nav>menu</nav>")
        for n in range(2)
    ]
    assert extract_texts(*pages) == ["T0\na0", "T1\na1"]


@pytest.mark.parametrize(
    "ending",
    ["", "<p>A postscript in version {}, which is long enough to tell it from a copy."],
)
def test_same_body_with_different_titles_is_not_treated_as_template(ending):
    body = "".join(f"<p>{line}" for line in make_article_lines(2)[1:])
    pages = [
        f"<title>T{n}</title><article><h1>T{n}</h1>{body}{ending.format(n)}</article>"
        for n in range(3)
    ]
    assert extract_texts(*pages) == [
        f"T{n}{body}{ending.format(n)}".replace("<p>", "\n") for n in range(3)
    ]


def test_unique_id_is_treated_as_anchor_and_site_wide_id_as_boilerplate():
    def make_page(page_no: int, section_id: str) -> str:
        section = f"<section id={section_id}><h2>Part {page_no}</h2><p>On {section_id} {page_no}</section>"
        return f"<title>{page_no}</title><article><p>{make_article_lines(page_no)[1]}{section}</article>"

    assert extract_texts(
        make_page(0, "cookies"), *(make_page(n, "other") for n in range(1, 8))
    )[0].endswith("Part 0\nOn cookies 0")
    assert (
        extract_texts(*(make_page(page_no, "cookies") for page_no in range(8)))[0]
        == make_article_lines(0)[1]
    )


def test_keeps_posts_when_page_has_no_other_content():
    page = "<h1>Thread</h1><div><b>one</b><p>a question</p></div><div><b>two</b><p>an answer</p></div>"
    assert extract_texts(page) == ["Thread\none\na question\ntwo\nan answer"]


def test_duplicate_page_content_is_not_treated_as_template():
    pages = [
        make_unmarked_page(make_article_lines(page_no))
        for page_no in [0] * 30 + [1, 2, 3]
    ]
    assert extract_texts(*pages)[0] == "\n".join(make_article_lines(0))


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a &amp;\n\t<b>b</b>c&#33; <p> d<br>e", "a & bc!\nd\ne"),
        ("<p>a<script>var end = '</p>';</script>b<!-- c --><style>p {}</style>", "ab"),
        (
            "<nav>m</nav><article><header><h1>T</h1>by X</header><p>a<div class='ad-1'>buy</div>b</article>",
            "T\na\nb",
        ),
        (
            "<article><p>a</article><div id=readerComments><article><p>a much longer comment</article></div>",
            "a",
        ),
        (
            "<main><p>a<form><label>Mail</label><input></form><aside>s</aside><p hidden>h<p>b<button>go",
            "a\nb",
        ),
        (
            "<form><div class=has-sidebar><h1>T</h1><p>a</p><div class=sidebar>s</div></div></form>",
            "T\na",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table></article>",
            "a\nb\nc\nd\ne",
        ),
        (
            "<article><p><a href=x>a linked paragraph</a><p>same<p>same</article>",
            "a linked paragraph\nsame\nsame",
        ),
        ("<div class=cookie-notice>c</div><article></article><footer>f</footer>", ""),
        ("<div class='post tag-social no-ads'><h2>T</h2><p>a</div>", "T\na"),
        (
            "<div><h1>T</h1><p>a rather long opening</div><div><h2>S</h2><p>b</div>",
            "T\na rather long opening\nS\nb",
        ),
        (
            "<article><h1>T</h1><p>a<ul><li>b<ul><li>c</ul><li>d<ul><li>e</ul></ul></article>",
            "T\na\nb\nc\nd\ne",
        ),
        (
            "<article><h1>T</h1><p>a<div>b<br>c</div><div>d<br>e</div></article>",
            "T\na\nb\nc\nd\ne",
        ),
        (
            "<div><p>a story without a headline</div><div><h1>Box</h1><p>b</div>",
            "a story without a headline",
        ),
        ("</div><![odd]>plain text", "plain text"),
        ("<div>" * 5_000 + "deep<nav>menu</nav>", "deep"),
    ],
    ids=range(16),
)
def test_single_page_extraction_uses_markup_heuristics(page, text):
    assert extract_texts(page) == [text]


def test_splits_large_host_and_extracts_text_for_edge_case_rows(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    cases = [
        (
            n,
            f"https://Big.example:80/{n}",
            make_unmarked_page(make_article_lines(n)),
            "\n".join(make_article_lines(n)),
        )
        for n in range(200)
    ]
    cases += [
        (200, None, "<p>a", "a"),
        (None, "no host", "<p>a", "a"),
        (201, "http://x/", None, ""),
    ]
    cases += [
        (202, "http://x/", "", ""),
        *[(203, "http://y/", "<p>again", "again")] * 120,
    ]
    cases += [
        (
            204,
            "http://z/",
            "<h2>h</h2><ul><li>i</ul>" * 10_000,
            "\n".join("hi" * 10_000),
        )
    ]
    pages = spark.createDataFrame([case[:3] for case in cases], PAGE_SCHEMA).selectExpr(
        "*", "1 AS host", "2 AS text"
    )
    assert_rows_equal(
        extract_main_text(pages),
        [(page_id, url, text) for page_id, url, _, text in cases],
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(spark.createDataFrame([], PAGE_SCHEMA)).count() == 0
