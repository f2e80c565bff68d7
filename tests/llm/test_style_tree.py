"""Test main text extraction on synthetic sites with known article content."""

import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from buyerlens.llm import queries
from buyerlens.llm.dom import Page
from buyerlens.llm.style_tree import StyleTrees, extract_main_text
from buyerlens.operators.joins import BROADCAST_BYTES_CONF, SAMPLE_FRACTION_CONF
from tests.llm.corpora import (
    PAGES_SCHEMA,
    random_text,
    read_rows,
    create_df_with_conflicting_columns,
)
from tests.support import assert_same_rows, settings

SLOGAN = "The finest made-up news since last week"


def make_site_pages(host, first_id, n_pages, make_slogan=lambda page_id: SLOGAN):
    """Yield (page, expected article text) pairs with no boilerplate hints in the markup."""
    for page_id in range(first_id, first_id + n_pages):
        lines = [random_text(5, page_id), "Summary"]
        lines += [random_text(40, (page_id, n)) for n in range(1 + page_id % 3)]
        article = "<h1>{}</h1><h2>{}</h2><p>".format(*lines) + "<p>".join(lines[2:])
        links = "".join(
            f'<li><a href="/{n}">{random_text(3, (n, page_id))}</a>' for n in range(4)
        )
        html = (
            f'<div><div class="x{page_id}">{make_slogan(page_id)}</div><div>{article}<div>Print me</div>'
            f"</div>All rights kept<ul>{links}</ul></div>"
        )
        yield (page_id, f"https://{host}/{page_id}", html), "\n".join(lines)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<P>a <b>b</b>c\n\t d<br>e<p>f", ["a bc d e", "f"]),
        (
            "a&amp;b &lt;p&gt; &#233;&#x41;&nbsp;&amp;lt; 1 < 2",
            ["a&b <p> éA &lt; 1 < 2"],
        ),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", ["A \ufffd"]),
        (
            '<title>t</title><script>"</p>"</script>a<!-- <p>b --><style>p{}</style>',
            ["a"],
        ),
        ('<p title="a>b">c</p></div></p><p', ["c"]),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f",
            list("abcdef"),
        ),
        (
            "<header>site</header><article><header>title</header>a</article>",
            ["title", "a"],
        ),
        (
            '<nav>a<div>b</nav>c<div id="user-comments"><article>d</article></div>',
            ["c"],
        ),
        (
            '<p hidden>a<p style="display: none">b<p>c <span class="ad">d</span><svg/>e',
            ["c e"],
        ),
        (
            '<form>a<main>b<button>c</button></main></form><div class="a-with-menu">d',
            ["b", "d"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(11),
)
def test_extracts_non_boilerplate_blocks(html, blocks):
    page = Page(html)
    assert [
        text for node, text in page.blocks if not page.nodes[node].furniture
    ] == blocks


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <b> </b> <li> <td> <tr> </ul> x y".split()
        )
    )
)
def test_arbitrary_tag_nesting_preserves_text(parts):
    actual = "".join(text for _, text in Page("".join(parts)).blocks)
    assert actual == "".join(part for part in parts if "<" not in part)


def test_extracts_articles_from_sample_pages(spark, corpus_dir):
    expected = []
    for page_id, url, html in read_rows(corpus_dir, "pages", "page_id", "url", "html"):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.main_texts(spark, corpus_dir).collect(), expected)


def test_entropy_detects_host_templates_without_markup_hints(spark):
    fixed_slogan_pages = list(make_site_pages("steady.example", 0, 30))
    varied_slogan_pages = list(
        make_site_pages(
            "varied.example", 100, 8, lambda page_id: random_text(9, -page_id)
        )
    )
    pages = [
        *fixed_slogan_pages,
        *fixed_slogan_pages[:1] * 30,
        *((p, f"{random_text(9, -p[0])}\n{text}") for p, text in varied_slogan_pages),
    ]
    with settings(spark, {BROADCAST_BYTES_CONF: 0, SAMPLE_FRACTION_CONF: 1}):
        pages_df = create_df_with_conflicting_columns(
            spark, [page for page, _ in pages], PAGES_SCHEMA
        )
        actual = extract_main_text(pages_df, trust_markup=False).collect()
    assert_same_rows(actual, [(*page[:2], text) for page, text in pages])


def test_removes_template_slots_with_varying_text(spark):
    pages = []
    for page_id in range(24):
        title, closing_text, aside = (
            random_text(6, (part, page_id)) for part in ("title", "last", "aside")
        )
        body = [random_text(90, (page_id, n)) for n in range(2 + page_id % 4)]
        optional_blocks = [aside] if page_id % 6 == 0 else []
        html = (
            f'<div class="a"><div class="b">{random_text(7, -page_id)}</div></div>'
            f'<div class="c"><h1>{title}</h1></div><div class="d"><p>{"<p>".join(body)}</div>'
            f'<div class="d">{closing_text}</div>'
            + "".join(f'<div class="e">{text}</div>' for text in optional_blocks)
            + f'<div class="f">Served in {page_id} ms</div>'
        )
        pages.append(
            (
                (page_id, "http://a.example", html),
                "\n".join([title, *body, closing_text, *optional_blocks]),
            )
        )
    pages_df = create_df_with_conflicting_columns(
        spark, [page for page, _ in pages], PAGES_SCHEMA
    )
    actual = extract_main_text(pages_df, trust_markup=False).collect()
    assert_same_rows(actual, [(*page[:2], text) for page, text in pages])


def test_short_block_in_article_tag_is_not_a_template_slot(spark):
    pages = []
    for page_id in range(12):
        lines = [
            random_text(6, page_id),
            *(random_text(90, (page_id, n)) for n in range(2 + page_id % 3)),
        ]
        html = (
            f'<div class="a">{random_text(6, -1 - page_id)}</div><article><p class="lead">{lines[0]}</p>'
            f"<div><p>{'<p>'.join(lines[1:])}</div></article>"
        )
        pages.append(((page_id, "http://a.example", html), "\n".join(lines)))
    result_df = extract_main_text(
        create_df_with_conflicting_columns(
            spark, [page for page, _ in pages], PAGES_SCHEMA
        )
    )
    assert_same_rows(result_df.collect(), [(*page[:2], text) for page, text in pages])


def test_merged_tree_entropies(spark):
    pages_df = create_df_with_conflicting_columns(
        spark,
        [page for page, _ in make_site_pages("User@A.example:80", 0, 9)],
        PAGES_SCHEMA,
    )
    nodes = StyleTrees.build(pages_df).nodes.collect()
    assert {(node.host, node.n_pages) for node in nodes} == {("a.example", 9)} and len(
        nodes
    ) == 6
    slogan = next(node for node in nodes if node.label == "div.x[1]")
    article = max(nodes, key=lambda node: node.importance)
    assert (slogan.presentation, slogan.content) == pytest.approx((0, 0.2))
    assert (article.presentation, article.content) == pytest.approx(
        (0.8 / 2, 1 - 0.8 / 28)
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(100_000)
    pages = [
        ((1, None, None), ""),
        ((2, "", ""), ""),
        ((None, "not a url", "plain"), "plain"),
        ((3, "http://a.example", "<nav>menu</nav><footer>end</footer>"), ""),
        ((4, "http://b.example", f"<p>{long_text}<p>end"), f"{long_text}\nend"),
        *[
            (
                (5, "http://c.example", "<h1>same</h1><p>twice<p>twice"),
                "same\ntwice\ntwice",
            )
        ]
        * 9,
    ]
    result_df = extract_main_text(
        create_df_with_conflicting_columns(
            spark, [page for page, _ in pages], PAGES_SCHEMA
        )
    )
    assert_same_rows(result_df.collect(), [(*page[:2], text) for page, text in pages])


def test_empty_input_returns_no_rows(spark):
    assert (
        extract_main_text(
            create_df_with_conflicting_columns(spark, [], PAGES_SCHEMA)
        ).collect()
        == []
    )
