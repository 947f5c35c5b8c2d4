"""Test main-text extraction: parsing, decoding and accuracy on held-out pages. All pages are synthetic."""

import html as entities
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import to_multiset, generate_text
from tests.llm.unseen_pages import UNSEEN_PAGES
from tracelake.llm import html, jobs
from tracelake.llm.html.dom import parse
from tracelake.llm.html.layouts import labelled_page

ARTICLE = [
    "A headline & more",
    generate_text(1, 60),
    "Short one.",
    generate_text(2, 90),
    generate_text(3, 25),
]
BODY = "<h1>A headline &amp; more</h1>" + "".join(
    f"<p>{block}</p>" for block in ARTICLE[1:]
)
LINKS = "".join(f'<li><a href="/{i}">{generate_text(i, 2)}</a></li>' for i in range(6))
COMMENTS_HTML = "".join(
    f"<div><b>{generate_text(i, 1)}</b><p>{generate_text(10 + i, 70)}</p></div>"
    for i in range(4)
)

HANDWRITTEN_PAGES = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article>{BODY}</article>
        <section id="comments"><h2>Comments</h2>{COMMENTS_HTML}</section></main><aside><p>{generate_text(4, 50)}</p></aside>
        <footer>&copy; {generate_text(5, 12)}</footer>""",
    "named": f"""<div id="cookieBar">{generate_text(6, 30)}<button>OK</button></div><div class="top-menu"><ul>{LINKS}</ul></div>
        <div class="wrap"><div class="post">{BODY}<div class="share"><a href="/">Share</a></div></div>
        <div class="comments">{COMMENTS_HTML}</div><div class="sidebar"><p>{generate_text(4, 50)}</p></div></div>""",
    "meaningless": f"""<div class="x1"><ul>{LINKS}</ul></div><div class="x2">{generate_text(6, 14)}</div>
        <div class="x3"><div class="x4">{BODY}</div><div class="x5"><h3>4 answers</h3>{COMMENTS_HTML}</div></div>
        <div class="x6">&copy; {generate_text(5, 12)}</div>""",
    "table": f"""<table><tr><td colspan=2><a href="/">Site</a><tr><td><ul>{LINKS}</ul><td>{BODY}
        <tr><td colspan=2>&copy; {generate_text(5, 12)}</table>""",
    "bare": f"<nav><ul>{LINKS}</ul></nav>{BODY}<footer>{generate_text(5, 12)}</footer>",
    "linked block": "<article>"
    + BODY.replace("Short one.", '<a href="/more">Short one.</a>'),
    "chapter named like furniture": "<article>"
    + BODY.replace(
        "<p>Short one.</p>",
        '<section id="discussion"><h2 id="related-work">Short one.</h2>',
    )
    + f'</section></article><section id="discussion"><h2>Discussion</h2>{COMMENTS_HTML}</section>',
    "chapter without a heading": "<article>"
    + BODY.replace("<p>Short", '<section id="discussion"><p>Short'),
    "highlighted code": "<article>"
    + BODY.replace(
        "<p>Short one.</p>", '<pre><span class="comment">Short one.</span></pre>'
    ),
    "inline custom element": "<article>"
    + BODY.replace("Short one.", "Short <relative-time>one</relative-time>."),
    "inserts": "<article>"
    + BODY.replace(
        "<p>Short",
        f'<div class="ad"><p>{generate_text(7, 30)}</p></div><aside>{generate_text(8, 30)}</aside><p>Short',
    )
    + f'<form><p>{generate_text(9, 15)}</p><input></form><div class="comments">{COMMENTS_HTML}</div></article>',
}


@pytest.fixture(scope="module")
def model(spark):
    return html.stock_model(spark)


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p> a\n <b>b</b>c&nbsp;&#x41;&lt;&amp;amp; </p>d<br>e",
            ["a bc A<&amp;", "d", "e"],
        ),
        (
            '<title>t</title><script>x="</p><p>"</script><style>p{}</style><!-- <p>no -->yes',
            ["yes"],
        ),
        (
            "<p><b>open<p>next<ul><li>one<li>two</ul>after",
            ["open", "next", "one", "two", "after"],
        ),
        (
            '<p>a<span hidden>b</span>c</p><div style="DISPLAY: none"><p>d</div>e<p hidden>f<p>g',
            ["ac", "e", "g"],
        ),
        (
            '</div></b><p title="a > b">1 < 2<button><div>no</div></button>!<a href="',
            ["1 < 2!"],
        ),
        (
            "<p><x-a>a</x-a> b <x-b>c</x-b></p><x-c>d</x-c> e<br><x-d>f</x-d><x-d>g</x-d><x-e><p>h</x-e>i",
            ["a b c", "d e", *"fghi"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("<p>a<![foo]>b<![ x>c<![if !IE]>d<![endif]><![", ["abcd"]),
        (
            f'<p class="&#{"9" * 5_000};">&#{"0" * 5_000}65;&#{"9" * 5_000};',
            ["A\ufffd"],
        ),
    ],
    ids="inline, unrendered, implied ends, hidden, broken, custom, deep, marked sections, long references".split(
        ", "
    ),
)
def test_parse_splits_page_into_visible_blocks(markup, blocks):
    assert [node.text for node in parse(markup).nodes if node.text] == blocks


TAGS = "a b body br button dd div h1 li p script select svg table td template textarea title tr ul x-y".split()
HTML_FRAGMENTS = [
    *(
        template.format(tag)
        for tag in TAGS
        for template in ("<{}>", "</{}>", "<{}/>", "<{} hidden>", "<{} class=")
    ),
    *"< > </ <! <![ <![CDATA[ ]]> <!-- --> <? <!DOCTYPE & &# &#x ; 0 word \" ' = \x00 é".split(),
    " ",
]


@settings(max_examples=200, deadline=None, database=None)
@given(
    pages=st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_extraction_of_fuzzed_markup_is_batch_independent(model, pages):
    pages = list(map(str.encode, pages))
    assert html.extract_page_texts(pages, model)[-1:] == html.extract_page_texts(
        pages[-1:], model
    )


def test_decode_selects_highest_scoring_rooted_subtree():
    rng = np.random.default_rng(0)
    for _ in range(100):
        parents, margins = [
            0,
            *(int(rng.integers(node)) for node in range(1, 8)),
        ], rng.normal(size=8)
        masks = itertools.product([False, True], repeat=8)
        valid_masks = [
            mask
            for mask in masks
            if all(mask[parent] >= selected for selected, parent in zip(mask, parents))
        ]
        assert tuple(html.decode(parents, margins)) == max(valid_masks, key=margins.dot)


@pytest.mark.parametrize("layout", HANDWRITTEN_PAGES)
def test_extracts_exact_article_from_handwritten_layouts(model, layout):
    assert (
        html.extract_page_texts([HANDWRITTEN_PAGES[layout].encode()], model)[0].split(
            "\n"
        )
        == ARTICLE
    )


def test_held_out_layouts_are_extracted_accurately(model):
    pages = [labelled_page(seed) for seed in range(10**6, 10**6 + 500)]
    actual = html.extract_page_texts([page["html"].encode() for page in pages], model)
    assert np.mean([text == page["text"] for text, page in zip(actual, pages)]) >= 0.9


def test_precision_and_recall_on_unseen_page_styles(model, record_property):
    markup, expected = zip(*UNSEEN_PAGES.values())
    actual = html.extract_page_texts(list(map(str.encode, markup)), model)
    matched_blocks = [
        set(text.split("\n")) & set(article.split("\n"))
        for text, article in zip(actual, expected)
    ]
    n_correct_words = sum(
        len(block.split()) for blocks in matched_blocks for block in blocks
    )
    precision, recall = (
        n_correct_words / len(" ".join(texts).split()) for texts in (actual, expected)
    )
    record_property(
        "accuracy",
        (precision, recall, sum(map(str.__eq__, actual, expected)), len(expected)),
    )
    assert precision >= 0.9 and recall >= 0.9


def test_extracts_full_text_from_edge_case_rows(spark, model):
    paragraphs = [generate_text(seed, 40) for seed in range(3_000)]
    rows = [
        (1, None, ""),
        (2, "", ""),
        (2, "no markup at all", "no markup at all"),
        (3, f"<nav><ul>{LINKS}</ul></nav>", ""),
        (4, "<article><p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
        *[(None, HANDWRITTEN_PAGES["semantic"], "\n".join(ARTICLE))] * 2,
    ]
    pages_df = spark.createDataFrame(
        [(*row[:2], 0) for row in rows], "page_id bigint, html string, text int"
    )
    assert to_multiset(html.extract_main_text(pages_df, model)) == to_multiset(rows)
    assert html.extract_main_text(pages_df.filter("false"), model).collect() == []


def test_job_extracts_articles_from_sample_data(spark, sample_dir):
    def extract_article(markup):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None, (" ".join(entities.unescape(block).split()) for block in blocks)
            )
        )

    pages = jobs.read_table(spark, sample_dir, "pages").collect()
    expected = (
        (
            page.page_id,
            page.url,
            extract_article(page.html),
            len(extract_article(page.html)),
        )
        for page in pages
    )
    assert to_multiset(jobs.html_extraction(spark, sample_dir)) == to_multiset(expected)
