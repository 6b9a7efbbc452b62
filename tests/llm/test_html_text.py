import html
import math
import random
import re
from collections import Counter
from functools import cache

import pytest

from beatbook.llm import tree_matching
from beatbook.llm.dom import parse
from beatbook.llm.html_text import extract_main_text, induce_wrappers
from beatbook.llm.queries import load, page_texts
from beatbook.llm.tree_matching import match
from beatbook.llm.wrappers import (
    CONSTANT_SHARE,
    Slot,
    Wrapper,
    align_trees,
    build_wrapper,
    build_outline,
    skeleton_of,
)
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.made_up import make_df
from tests.plans import assert_scalable, recorded_writes

_PAGES_SCHEMA = "page_id bigint, url string, html string"

# Synthetic site layouts. In the first three, no tag, class or ID identifies the boilerplate.
_LAYOUTS = {
    "nested": """<div><div>Welcome to our site</div><div><div>{article}
        <div>Tell a friend</div></div><div><div>Popular</div><div>{noise}</div></div></div>
        <div>All rights reserved</div></div>""",
    "flat": "<div>Welcome to our site</div>{article}<p class=z>All rights reserved</p>",
    "table": """<table><tr><td>Welcome to our site<tr><td class=a>{noise}<td class=b>{article}
        <tr><td>All rights reserved</table>""",
    "named": """<body class="has-sidebar"><form><div class="page with-sidebar">
        <div id=mainNav>{noise}</div><div class=post>{article}
        <div class="ad-slot">{noise}</div></div>
        <div id="comments"><p>{noise}<p>{noise}</div></div></form>""",
    "semantic": """<header><h1>{noise}</h1></header><main><article>{article}<aside>{noise}</aside>
        <footer>{noise}</footer></article><section><p>{noise}</p></section></main>""",
}


def _generate_site_pages(layout, num_pages, seed=1):
    """Return (HTML, expected main text) pairs for the given layout."""
    rng, pages = random.Random(seed), []
    for _ in range(num_pages):
        title, *blocks = [generate_text(rng, 12) for _ in range(rng.randint(4, 9))]
        article = f"<h1>{title}</h1>" + "".join(f"<p>{block}</p>" for block in blocks)
        page = _LAYOUTS[layout].format(article=article, noise=generate_text(rng, 6))
        pages.append((page, " ".join([title, *blocks])))
    return pages


def _reference_extract_texts(sample, pages):
    """Extract the main text of `pages` with a wrapper induced from all of `sample` in one pass."""
    distinct = {
        tuple(page.digests()): page for page in map(skeleton_of, map(parse, sample))
    }
    counts = Counter(digest for digests in distinct for digest in digests)
    constants = {
        digest for digest in counts if counts[digest] >= CONSTANT_SHARE * len(distinct)
    }
    outlines = [build_outline(page, constants) for page in distinct.values()]
    wrapper = Wrapper(
        build_wrapper(align_trees(outlines)) if len(outlines) > 1 else None
    )
    return [wrapper.main_text(parse(page)) for page in pages]


@pytest.mark.parametrize("seed", range(10))
def test_tree_match_score_matches_recursive_definition(seed):
    rng = random.Random(seed)

    def make_tree(depth, tags="a"):
        children = [
            make_tree(depth - 1, "abc")
            for _ in range(rng.randint(1, 5) if depth else 0)
        ]
        return Slot(rng.choice(tags), "", children=children)

    @cache
    def best_score(left_nodes, right_nodes):
        if not left_nodes or not right_nodes:
            return 0
        left, right = left_nodes[0], right_nodes[0]
        paired = (left.key == right.key) * (
            1 + best_score((*left.children,), (*right.children,))
        )
        skipped = max(
            best_score(left_nodes[1:], right_nodes),
            best_score(left_nodes, right_nodes[1:]),
        )
        return max(paired + best_score(left_nodes[1:], right_nodes[1:]), skipped)

    left, right = make_tree(3), make_tree(3)
    assert match(left, right).worth == best_score((left,), (right,))


@pytest.mark.parametrize("sizes", [(110, 200), (300, 150), (35, 700), (700, 35)])
@pytest.mark.parametrize("depth, shared", [(0, 0), (1, 20), (3, 0)])
def test_long_sibling_list_alignment_matches_full_dp_table(
    monkeypatch, sizes, depth, shared
):
    rng = random.Random(depth)

    def make_tree(depth):
        children = [
            make_tree(depth - 1) for _ in range(rng.randint(0, 3) if depth else 0)
        ]
        return Slot(rng.choice("abc"), "", rng.choice([0, 0, 1]), children=children)

    prefix = [make_tree(depth) for _ in range(shared)]
    left, right = (
        Slot("a", "", children=prefix + [make_tree(depth) for _ in range(n)])
        for n in sizes
    )
    actual = match(left, right)
    monkeypatch.setattr(tree_matching, "_MAX_CELLS", math.inf)
    assert actual == match(left, right)


@pytest.mark.parametrize("sample_size", [2, 16])
@pytest.mark.parametrize("layout", _LAYOUTS)
def test_wrapper_generalizes_to_unseen_pages(layout, sample_size):
    pages, texts = zip(*_generate_site_pages(layout, 30))
    assert _reference_extract_texts(pages[:sample_size], pages) == list(texts)


def test_extracts_content_slot_when_sidebar_is_longer():
    short_page = _LAYOUTS["nested"].format(
        article="<h1>Brief</h1><p>news</p>", noise="chatter " * 99
    )
    assert _reference_extract_texts(
        [page for page, _ in _generate_site_pages("nested", 5)], [short_page]
    ) == ["Brief news"]


def test_duplicate_articles_and_shared_sentences_are_not_boilerplate():
    body = "".join(f"<p>Sentence {i} of a story posted again.</p>" for i in range(5))
    for pages in (
        [f"<article>{body}</article><footer>{i}</footer>" for i in range(9)],
        [f"<article>{body}<p>Edit {i}</p></article>" for i in range(9)],
        [
            f"<article><p>Hello.</p><p>{'A story ' * 9}{i}</p></article>"
            for i in range(2)
        ],
    ):
        assert _reference_extract_texts(pages, pages) == _reference_extract_texts(
            [], pages
        )


def test_notice_repeated_in_every_article_is_boilerplate():
    stories = [f"Story number {i} is the longer part." for i in range(5)]
    pages = [
        f"<article><p>{story}</p><p>Sign up today!</p></article>" for story in stories
    ]
    assert _reference_extract_texts(pages, pages) == stories


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        ("<P>un<B>broken</b>\n\t words<br>next<p>block", "unbroken words next block"),
        ("<p>&lt;p&gt; &amp;amp; &#233;&#x1F600; &nosuch;", "<p> &amp; é😀 &nosuch;"),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>c --><p>a',
            "a",
        ),
        (
            '<p title="a > b">a<span hidden>b <span>c</span> d</span> e<script>unclosed',
            "a e",
        ),
        (
            "<article><header><h1>a</h1></header><ul><li>b<li>c</ul><form>d</form>",
            "a b c",
        ),
        (
            "<p>a <a href=x>link</a></p><p><a>one</a> | <a>two</a> | <a>three more</a>",
            "a link",
        ),
        (
            "<nav>menu</nav><article class='has-comments'>the story</article>",
            "the story",
        ),
        ("</div></p><nav>menu</nav><p>a<div class='cut", "a"),
        ("<div>" * 5000 + "deep" + "</div>" * 5000, "deep"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
    ],
    ids=lambda value: value[:12],
)
def test_html_parsing_matches_browser_behavior(page, text):
    assert _reference_extract_texts([], [page]) == [text]


def test_preserves_all_text_in_very_long_pages():
    blocks = [[f"{page} {i}" for i in range(4000)] for page in range(2)]
    pages = [
        "".join(f"<h2>{text}</h2><p>{text}</p>" for text in texts) for texts in blocks
    ]
    expected = [" ".join(f"{text} {text}" for text in texts) for texts in blocks]
    assert _reference_extract_texts(pages, pages) == expected


@pytest.mark.parametrize("sizes", [(40, 130), (130, 40), (5, 400)])
@pytest.mark.parametrize("block", ["<div>{}</div>", "<tr><td>{}</td></tr>"])
def test_removes_all_boilerplate_from_long_pages_of_unequal_length(block, sizes):
    template = [f"Notice {i}" for i in range(70)]
    articles = [[f"Line {i} of {size}" for i in range(size)] for size in sizes]
    pages = ["".join(map(block.format, article + template)) for article in articles]
    assert _reference_extract_texts(pages, pages) == [
        " ".join(article) for article in articles
    ]


def test_handles_skewed_hosts_and_edge_case_rows(spark, strained):
    cases = [
        (
            page_id,
            f"https://{'Ann@' * (page_id % 2)}{layout}.test:80/{page_id}",
            page,
            text,
        )
        for layout in _LAYOUTS
        for page_id, (page, text) in enumerate(
            _generate_site_pages(layout, 120 if layout == "flat" else 3)
        )
    ]
    cases += [cases[0]] * 60 + [(None, None, "<p>a", "a"), (1, "no host", "<p>b", "b")]
    cases += [(2, "http://flat.test/", None, ""), (3, "http://FLAT.test/", "", "")]
    pages_df = add_conflicting_columns(make_df(spark, _PAGES_SCHEMA, cases), "text")
    with recorded_writes() as writes:
        extracted_df = extract_main_text(pages_df, induce_wrappers(pages_df))
    assert_rows_equal(extracted_df.select("page_id", "url", "html", "text"), cases)
    assert_scalable(extracted_df, *writes)


@pytest.mark.parametrize("with_notice, kept", [(119, 119), (120, 0)])
def test_boilerplate_threshold_is_exact_for_large_host(spark, with_notice, kept):
    cases = [
        (
            page_id,
            "http://large.test/",
            "<div>On sale</div>" * (page_id < with_notice) + page,
        )
        for page_id, (page, _) in enumerate(_generate_site_pages("flat", 200))
    ]
    pages_df = make_df(spark, _PAGES_SCHEMA, cases)
    wrappers_df = induce_wrappers(pages_df, fan_in=6)
    assert [
        Slot.from_json(wrapper).pages for _, wrapper in to_sorted_rows(wrappers_df)
    ] == [200]
    assert (
        extract_main_text(pages_df, wrappers_df).filter("text LIKE 'On sale%'").count()
        == kept
    )


def test_aligned_tree_excludes_page_specific_nodes():
    rng = random.Random(1)
    names = ["".join(rng.choices("bcdfghjklm", k=9)) for _ in range(100)]
    pages = [
        f"<div class=a><div class={name}>On {name}</div></div><div>x</div>"
        for name in names
    ]
    aligned = align_trees(build_outline(skeleton_of(parse(page)), ()) for page in pages)
    assert [slot.tag for slot in aligned.walk()] == ["body", "div", "div", ""]
    assert _reference_extract_texts(pages, pages) == [f"On {name}" for name in names]


def test_empty_input_returns_no_texts(spark):
    pages_df = make_df(spark, _PAGES_SCHEMA, [])
    assert extract_main_text(pages_df, induce_wrappers(pages_df)).isEmpty()


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in to_sorted_rows(load(spark, sample_dir, "pages")):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(page_texts(spark, sample_dir), expected)
