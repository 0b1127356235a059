"""Tests for main-text extraction. All inline pages, including malformed ones, are synthetic."""

import html
import re

import pytest

from tests.llm.corpus import (
    generate_text,
    read_sample_rows,
    table,
    with_clashing_columns,
)
from tillbook.llm import queries
from tillbook.llm.html_blocks import text_blocks
from tillbook.llm.html_text import (
    is_content,
    build_labelled_blocks,
    extract_main_text,
    train_tree,
)

BLOCKS = [
    "A title",
    generate_text(1, 60),
    "Yes.",
    f"{generate_text(2, 20)} a link & more",
    generate_text(3, 35),
]
ARTICLE_HTML = "<h1>{}</h1><p>{}<p>{}</p><p>{}</p>\n<p>{}</p>".format(*BLOCKS).replace(
    "a link &", "<a href='/x'>a <b>link</b></a>\n&amp;"
)
LINKS_HTML = "<ul><li><a href=/a>First</a><li><a href=/b>Second page</a></ul>"
BOILERPLATE_HTML = f"<p>{generate_text(9, 70)}</p>"


def extract_texts(spark, *pages: str | None) -> list[str]:
    pages_df = with_clashing_columns(
        table(spark, enumerate(pages), "page_id bigint, html string")
    )
    texts_df = pages_df.select(
        "page_id", extract_main_text(train_tree(build_labelled_blocks()))
    )
    return [text for _, text in sorted(texts_df.collect())]


def test_extracts_article_from_unseen_layouts(spark):
    layouts = [
        f"<header>{BOILERPLATE_HTML}</header><main><article>{ARTICLE_HTML}</article><aside>{BOILERPLATE_HTML}</aside>",
        f"<div class='x1'>{BOILERPLATE_HTML}</div><article>{ARTICLE_HTML}<form>{BOILERPLATE_HTML}</form></article>{BOILERPLATE_HTML}",
        f"<article>{ARTICLE_HTML}<section class='readerComments'><article>{BOILERPLATE_HTML}</article></section>",
        f"<div id=nav>{LINKS_HTML}</div><div id=content>{ARTICLE_HTML}</div><div id=sidebar>{BOILERPLATE_HTML}</div>",
        f"<div class='cookie-bar'>{BOILERPLATE_HTML}</div>{LINKS_HTML}<div>{ARTICLE_HTML}</div>{LINKS_HTML}<div>© Us</div>",
        f"<body class='menu-open'><form><div class='has-ads'><main>{ARTICLE_HTML}</main></div></form>",
        f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>{LINKS_HTML}</table>",
        f"<div role='main'>{ARTICLE_HTML}<div class='ad-slot'>{BOILERPLATE_HTML}</div>{LINKS_HTML}</div>{BOILERPLATE_HTML}",
        f"<form>{LINKS_HTML}<div id='content'>{ARTICLE_HTML}</div><div class='footer'>{BOILERPLATE_HTML}</div></form>",
        "<article>{}</article>".format(
            ARTICLE_HTML.replace("<h1>", "<h1 id='legal'><a href='/'>")
        ),
        ARTICLE_HTML,
    ]

    assert extract_texts(spark, *layouts) == ["\n".join(BLOCKS)] * len(layouts)


def test_cross_validation_accuracy_meets_threshold():
    labelled, num_correct = build_labelled_blocks(), 0
    for fold in range(5):
        tree = train_tree([row for i, row in enumerate(labelled) if i % 5 != fold])
        num_correct += sum(
            is_content(tree, features) == label for features, label in labelled[fold::5]
        )

    assert num_correct / len(labelled) >= 0.9


def test_keeps_article_despite_misleading_class_names_and_teasers(spark):
    class_names = ("post comments-open", "story legal", "post topic-social-media")
    pages = [
        f"<article class='{name}'>{ARTICLE_HTML}</article>" for name in class_names
    ]
    pages += [
        f"<div class='{name}'>{ARTICLE_HTML}</div>"
        for name in ("page ad-free", "modal-open")
    ]
    pages += [
        f"<div id=content>{ARTICLE_HTML}</div><div><article>Read our other story too</article>"
    ]
    pages_with_boilerplate = [
        f"<nav>{LINKS_HTML}</nav>{page}<footer>{BOILERPLATE_HTML}</footer>"
        for page in pages
    ]

    assert (
        extract_texts(spark, *pages, *pages_with_boilerplate)
        == ["\n".join(BLOCKS)] * 12
    )


def test_classifies_plain_divs_by_word_count_and_link_density(spark):
    link = "<a href=/a>Another page</a>"
    articles = [
        [
            generate_text(n, 25 + n),
            generate_text(n + 50, 2 + n % 9),
            generate_text(n + 99, 40),
        ]
        for n in range(20)
    ]
    page_blocks = (
        ["Sign in", f"{link} {link}", *article, link, "© Us", f"See {link}"]
        for article in articles
    )
    pages = (
        "".join(f"<div>{block}</div>" for block in blocks) for blocks in page_blocks
    )

    assert extract_texts(spark, *pages) == list(map("\n".join, articles))


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<P>a<B>b</B> \t c<BR/>d<p>&lt;e&gt;&nbsp;&#233;&#xE9;&amp;amp;",
            ["ab c d", "<e> éé&amp;"],
        ),
        (
            "<script>if (a<b) x='</p>'</SCRIPT >a<style>p{}</style><!-- <p>no -->b",
            ["ab"],
        ),
        ("<p title='a > b'>1 < 2 and 3 > 2</i></div>", ["1 < 2 and 3 > 2"]),
        (
            "<div hidden><div>no</div>no</div><p style='display: none'>no<p>yes<svg/>!",
            ["yes!"],
        ),
        ("<p>cut <a href='", ["cut"]),
        ("text<!-- never closed <p>no", ["text"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=[
        "inline",
        "unseen",
        "brackets",
        "hidden",
        "open tag",
        "open comment",
        "huge reference",
    ],
)
def test_parses_markup_into_flat_text_blocks(markup, blocks):
    assert [block.text for block in text_blocks(markup)] == blocks


def test_handles_edge_case_and_very_long_pages(spark):
    lines = [generate_text(seed, 9) for seed in range(20_000)]
    long_page = "<article>" + "".join(f"<div>{line}" for line in lines)

    texts = extract_texts(
        spark,
        None,
        "",
        f"<nav>{LINKS_HTML}</nav>",
        ARTICLE_HTML,
        ARTICLE_HTML,
        long_page,
    )

    assert texts == ["", "", "", *["\n".join(BLOCKS)] * 2, "\n".join(lines)]
    assert extract_texts(spark) == []
    assert train_tree([]) is True


def test_query_extracts_article_from_each_sample_page(spark, sample_data):
    def extract_article(page: str) -> str:
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<br?>", "", part)).split()) for part in parts
        )
        return "\n".join(filter(None, blocks))

    pages = read_sample_rows(sample_data / "sf0.1", "pages", "page_id", "url", "html")

    result = queries.page_texts(spark, str(sample_data / "sf0.1")).collect()

    expected = (
        (page_id, url, extract_article(page)) for page_id, url, page in sorted(pages)
    )
    assert sorted(result) == [(*row, len(row[-1])) for row in expected]
