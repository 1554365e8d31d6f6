"""Tests for main text extraction. All pages are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import html
import re
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quayside.llm.documents import read_table
from quayside.llm.html_blocks import main_blocks
from quayside.llm.main_text import extract_main_text, build_suffix_array
from quayside.llm.queries import page_texts
from quayside.llm.text import tokenize_words
from tests.llm.corpus import generate_text
from tests.support import assert_rows, create_df, get_executed_plan

PAGES = {
    "": [],
    "just  text &amp; 1 < 2": ["just text & 1 < 2"],
    "<p>a<b>b</b>\n c&nbsp;&#233;&lt;i&gt;<p>d<br>e<br> <br>f": [
        "ab c é<i>",
        "d e",
        "f",
    ],
    "<title>t</title><script>s='</p>'</script><style>p{}</style><!-- <p>c --><P>x": [
        "x"
    ],
    "<p title='a > b'>x<script>never closed": ["x"],
    "<header>h</header><nav><b>n</nav><p>x</p><aside>a</aside><footer>f</footer>": [
        "x"
    ],
    "<div>o</div><article><header><h1>t</h1></header>x<footer>f</footer></article>": [
        "t",
        "x",
    ],
    "<article>x<div class='ad-slot'>a</div><form>f<input></form>y</article>": [
        "x",
        "y",
    ],
    "<article>x</article><section id=comments><article>c</article></section>": ["x"],
    "<body class=sidebar><div class=has-sidebar><p class=cookieNotice>c<p>x": ["x"],
    "<form><div class=menu>m</div><main>x</main>f</form>": ["x"],
    "<p hidden>h<p style='display: none'>h<div role=navigation>n</div>x": ["x"],
    "<ul><li><a href=/a/>Home</a><li><a href=b>Shop</a></ul><p>see <a>it</a> here": [
        "see it here"
    ],
    "<div>other</div><div class=post-content><p>the story</div>": ["the story"],
    f"<p>&#{'9' * 5000};": ["\N{REPLACEMENT CHARACTER}"],
    "<div>" * 50_000 + "deep": ["deep"],
}


@pytest.mark.parametrize(("page", "blocks"), PAGES.items(), ids=range(len(PAGES)))
def test_extracts_main_blocks_from_markup(page, blocks):
    assert main_blocks(page)[0] == blocks


@given(
    st.lists(
        st.sampled_from("< > / p br a nav ' = <!-- &# x <script> </p> <br> <p>".split())
    )
)
def test_arbitrary_markup_yields_normalized_non_empty_blocks(fragments):
    assert all(
        block == " ".join(block.split()) != ""
        for block in main_blocks("".join(fragments))[0]
    )


@given(st.lists(st.text("ab ", max_size=20), min_size=1, max_size=4), st.integers(1, 6))
def test_suffix_array_is_sorted_up_to_depth(texts, depth):
    words = tokenize_words(pa.array(texts))
    suffixes, ranks = build_suffix_array(words, depth)
    ends = words.bounds[words.bounds.searchsorted(suffixes, "right")]
    prefixes = [
        tuple(words.hashes[start:end][:depth])
        for start, end in zip(suffixes, ends, strict=True)
    ]
    assert prefixes == sorted(prefixes) and sorted(suffixes) == list(
        range(len(words.hashes))
    )
    assert ranks.tolist() == [sorted({*prefixes}).index(prefix) for prefix in prefixes]


def _extract_page_text(spark, rows, **options):
    pages = create_df(spark, "page_id bigint, url string, html string", rows)
    pages = pages.selectExpr("*", "'mine' AS text", "'mine' AS host", "'mine' AS shard")
    return extract_main_text(pages, **options).select("page_id", "text")


@pytest.mark.parametrize("shard_bytes", [2**20, 2000])
def test_removes_boilerplate_per_host_without_semantic_markup(
    spark, like_a_cluster, shard_bytes
):
    rng, rows, expected = Random(1), [], []
    banner, legal_notice, quote, duplicate_text = (
        generate_text(rng, 12) for _ in range(4)
    )
    for page_id in range(120):
        content = [generate_text(rng, 30), "Steps", generate_text(rng, 9)] + [quote] * (
            page_id % 10 == 0
        )
        content = [duplicate_text] if page_id % 3 == 1 else content
        blocks = [banner, *content, f"{legal_notice} page {page_id}"]
        page = "".join(f"<div>{block}</div>" for block in blocks)
        rows.append((page_id, f"https://A.example:{page_id}/{page_id}", page))
        expected.append((page_id, "\n".join(content)))
    rows.append((500, "https://b.example/", f"<p>{banner}<p>{legal_notice}"))
    expected.append((500, f"{banner}\n{legal_notice}"))
    assert_rows(_extract_page_text(spark, rows, shard_bytes=shard_bytes), expected)


def test_removes_article_blocks_only_when_on_nearly_all_pages(spark):
    rng, rows, expected = Random(2), [], []
    boilerplate = generate_text(rng, 10)
    licence = generate_text(rng, 10)
    for page_id in range(20):
        content = [generate_text(rng, 60)] + [licence] * (page_id < 12)
        page = "".join(f"<p>{block}" for block in [*content, boilerplate])
        rows.append((page_id, f"//a.example/{page_id}", f"<article>{page}</article>"))
        expected.append((page_id, "\n".join(content)))
    assert_rows(_extract_page_text(spark, rows), expected)


@pytest.mark.parametrize("shard_bytes", [2**20, 2000])
def test_removes_section_boilerplate_and_preserves_duplicate_content(
    spark, shard_bytes
):
    rng = Random(5)
    footers = [generate_text(rng, 40) for _ in range(3)]
    duplicate_text = generate_text(rng, 80)
    page_contents = [[generate_text(rng, 30)] for _ in range(180)] + [
        [duplicate_text, f"Seen {n}"] for n in range(60)
    ]
    rows = [
        (
            n,
            f"//a.example/{n}",
            "".join(f"<div>{block}</div>" for block in [*content, footers[n % 3]]),
        )
        for n, content in enumerate(page_contents)
    ]
    expected = [(n, "\n".join(content)) for n, content in enumerate(page_contents)]
    assert_rows(_extract_page_text(spark, rows, shard_bytes=shard_bytes), expected)


def test_handles_edge_case_rows(spark):
    short_text = generate_text(Random(3), 20)
    long_text = generate_text(Random(4), 200_000)
    rows = [
        (1, None, None),
        (2, "http://a.example", ""),
        (None, "no url", f"<p>{short_text}<p>a"),
    ]
    rows += [(3, None, f"<p>{short_text}<p>b"), (4, "http://c.example", long_text)]
    rows += [(5, "http://b.example", f"<p>{short_text}<p>***")] * 2
    expected = [
        (1, ""),
        (2, ""),
        (None, f"{short_text}\na"),
        (3, f"{short_text}\nb"),
        (4, long_text),
    ]
    assert_rows(
        _extract_page_text(spark, rows), expected + [(5, f"{short_text}\n***")] * 2
    )
    assert _extract_page_text(spark, []).collect() == []


def test_page_texts_extracts_articles_and_parses_each_page_once(spark, sample_dir):
    expected = []
    for page_id, url, page in read_table(spark, sample_dir, "pages").collect():
        fragments = re.split(
            "</?p>|</?h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", fragment)).split())
            for fragment in fragments
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text), 0))
    result = page_texts(spark, sample_dir)
    assert get_executed_plan(result).count("MapInArrow parse_pages") == 1
    assert_rows(result, expected)
