"""Tests for wrapper inference and main-text extraction on synthetic pages."""

from functools import reduce
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shelfledger.llm.extraction.article import article_text
from shelfledger.llm.extraction.markup import parse
from shelfledger.llm.extraction.pages import (
    extract_main_text,
    infer_wrappers,
    deserialize_wrapper,
)
from shelfledger.llm.extraction.wrappers import (
    build_expression,
    generalise,
    build_position_index,
    match_slots,
    build_page_wrapper,
)
from tests.llm.sites import LAYOUTS, make_site_page
from tests.llm.support import collect_sorted_by_id, prose

_PAGES_SCHEMA = "page_id long, url string, html string"
_HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <li> <h2> </h2> <a> </a> <article> x y < &".split()
)
_TAG_SOUP = st.lists(st.sampled_from(_HTML_FRAGMENTS)).map("".join)


def induce_wrapper(*pages):
    def merge_wrappers(wrapper, other):
        generalise(wrapper, other)
        return wrapper

    return reduce(merge_wrappers, (build_page_wrapper(parse(page)) for page in pages))


def make_non_semantic_page(seed):
    """Return the HTML and article text of a page with no semantic markup identifying the article."""
    title, teaser, *paragraphs = (
        " ".join(prose(n, 10 * seed + n)) for n in (4, 9, *range(30, 31 + seed % 4))
    )
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    # For seed 4, the sidebar is longer than the article.
    sidebar = f"<div class=c><p>{teaser * (30 if seed == 4 else 1)}</div>" * (
        seed % 2 == 0
    )
    menu = "".join(f"<li><a href=/{word}>{word}</a>" for word in prose(5, seed))
    html = f"<ul>{menu}</ul><div class=a><h1>{title}</h1><div class=b>{body}<div>Tell a friend!</div></div></div>{sidebar}"
    return html + "<div class=d>All rights reserved</div>", " ".join(
        [title, *paragraphs]
    )


def make_class_name(number):
    """Generate a letters-only CSS class name, since labels ignore digits."""
    return "".join(
        chr(ord("a") + byte % 26) for byte in sha256(str(number).encode()).digest()
    )


def boxes(numbers):
    return "".join(
        f"<div class={make_class_name(number)}>Standing notice {number}</div>"
        for number in numbers
    )


def test_mismatches_generalise_to_slots_optionals_and_repetitions():
    wrapper = induce_wrapper(
        "<h1>a</h1><dl><dt>k<dd>v</dl><p>x",
        "<h1>b</h1><div id=n7>new</div><dl><dt>k<dd>v<dt>l<dd>w</dl><p>x<p>y<p>z",
    )
    assert (
        str(wrapper)
        == "html(h1(#text) div.n(#text)? dl((dt(#text) dd(#text))+) p(#text)+)"
    )


@settings(deadline=None)
@given(st.lists(_TAG_SOUP, min_size=1, max_size=4), _TAG_SOUP)
def test_alignment_assigns_one_slot_per_text(training_pages, page):
    wrapper = induce_wrapper(*training_pages)
    page_expr = build_expression(parse(page))
    texts = sorted(text for text, _ in match_slots(page_expr, wrapper))
    assert texts == sorted(text for term in page_expr.walk() for text in term.texts)
    assert [text.place for text in texts] == list(range(len(texts)))


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 5)), min_size=1, max_size=4),
    st.lists(st.integers(0, 3)),
)
def test_position_index_does_not_change_slot_matches(training_pages, page):
    wrapper = induce_wrapper(boxes(range(10, 50)), *map(boxes, training_pages))
    page_expr = build_expression(parse(boxes(page)))
    position_index = build_position_index(wrapper)
    assert id(wrapper) in position_index
    assert [
        id(slot) for _, slot in match_slots(page_expr, wrapper, position_index)
    ] == [id(slot) for _, slot in match_slots(page_expr, wrapper)]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- <p>c --><p>a<b>b</b>c<br>d",
            "abc d",
        ),
        (
            "<p title='a>b'> 1 &lt; 2 &amp;amp; &#233;\n\t&#x1F600; 1 < 2",
            "1 < 2 &amp; é 😀 1 < 2",
        ),
        (
            "<nav>n</nav><div class=ad>a long advert</div><article><h1>T</h1><p>x</article><footer>f</footer>",
            "T x",
        ),
        (
            "<article><p>x<aside>s</aside><form>f</form><p>y<div id=userComments><p>c</div></article>",
            "x y",
        ),
        (
            "<form><div class=has-sidebar><main><p>x</main><div>beside it</div></div></form>",
            "x",
        ),
        (
            "<article><p>x<p hidden>h<table><tr><td>a<td>b</table><ul><li>c<li>d</ul></article>",
            "x a b c d",
        ),
        (
            "<header><h1>Site</h1></header><article class=tag-ads><header><h1>T</h1>by me</header><p><a>x</a>",
            "T x",
        ),
        (
            "<div><h1>T</h1><p>the story</div><div><div><p>one opinion</div><div><p>another</div></div>",
            "T the story",
        ),
        (
            "<div><h1>T</h1><p>the whole long story</div><section><article><p>teaser</article>",
            "T the whole long story",
        ),
        ("<nav>only a menu</nav><script>never closed", ""),
        ("<div>" * 5000 + "deep &#" + "0" * 5000 + "65;", "deep A"),
    ],
    ids=range(11),
)
def test_extraction_without_wrapper_uses_markup(html, text):
    assert article_text(parse(html), None) == text


def test_article_is_extracted_when_all_host_pages_are_duplicates():
    html = "<nav>menu</nav><article><p>the only story</article>"
    assert article_text(parse(html), induce_wrapper(*[html] * 9)) == "the only story"


@pytest.mark.parametrize(
    "layout", ["<nav>menu {}</nav><article>{}</article>", "<!-- {} --><div>{}</div>"]
)
def test_block_shared_only_by_duplicates_is_not_boilerplate(layout):
    articles = ["<h1>T</h1><p>story<blockquote>quoted</blockquote>"] * 10 + [
        f"<h1>{n}</h1><p>{n}" for n in range(20)
    ]
    pages = [
        layout.format(i, f"{article}<div>Tell a friend!</div>")
        for i, article in enumerate(articles)
    ]
    assert article_text(parse(pages[0]), induce_wrapper(*pages)) == "T story quoted"


@pytest.mark.parametrize("size", [5, 60])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_all_site_articles_are_extracted_exactly(layout, size):
    pages, articles = zip(*(make_site_page(layout, seed) for seed in range(size)))
    wrapper = induce_wrapper(*pages[::2])
    generalise(wrapper, induce_wrapper(*pages[1::2]))
    assert tuple(article_text(parse(page), wrapper) for page in pages) == articles


@pytest.mark.parametrize(
    "layout",
    ["<article><p>Intro{}</article>", "<div><p>Intro{}<p>End</div>", "<div>{}</div>"],
)
def test_interview_turns_are_not_classified_as_comments(layout):
    turns = [(f"Speaker {seed}", " ".join(prose(30, seed))) for seed in range(3)]
    html = layout.format(
        "".join(
            f"<div><div>{speaker}</div><p>{utterance}</div>"
            for speaker, utterance in turns
        )
    )
    assert " ".join(map(" ".join, turns)) in article_text(parse(html), None)


def test_comments_are_removed_when_wrapper_has_no_matching_slot():
    # The commenter names and comments are synthetic.
    comments = "".join(
        f"<div><div>Reader {seed}</div><p>{' '.join(prose(40, seed))}</div>"
        for seed in range(3)
    )
    html = f"<div class=x><h1>T</h1><p>the story<div class=y>{comments}</div></div>"
    assert (
        article_text(
            parse(html), induce_wrapper("<div class=other><p>another layout</div>")
        )
        == "T the story"
    )


@pytest.mark.parametrize("length", [10, 300, 3000])
def test_moved_block_does_not_misalign_other_blocks(length):
    shared_blocks = boxes(number % 5 for number in range(length))
    wrapper = induce_wrapper(
        f"<pre>moved</pre>{shared_blocks}", f"{shared_blocks}<pre>moved</pre>"
    )
    assert [term.pages for term in wrapper.terms] == [1, *[2] * length, 1]


def test_merging_reordered_layouts_keeps_one_branch_per_layout():
    pages = [boxes([layout]) for layout in range(5)]
    wrapper = induce_wrapper(*pages)
    generalise(wrapper, induce_wrapper(*reversed(pages)))
    assert [term.pages for term in wrapper.terms] == [2] * 5


@pytest.mark.parametrize("layout", LAYOUTS)
def test_rare_layout_extraction_is_independent_of_other_layouts(layout):
    bodies = [make_site_page(layout, seed)[0] for seed in range(200)]
    pages = [
        f"<nav>menu</nav><div class={make_class_name(seed % 20)}>{body}</div>"
        for seed, body in enumerate(bodies)
    ]
    host_wrapper = induce_wrapper(*pages)
    for layout_pages in (pages[offset::20] for offset in range(20)):
        layout_wrapper = induce_wrapper(*layout_pages)
        assert all(
            article_text(page, host_wrapper) == article_text(page, layout_wrapper)
            for page in map(parse, layout_pages)
        )


def test_wrappers_with_thousands_of_terms_keep_all_branches(spark):
    def make_large_template_page(seed):
        body = " ".join(prose(30, seed))
        return (
            f"<div><h1>Title {seed}</h1><p>{body}</p>{boxes(range(1100))}</div>",
            f"Title {seed} {body}",
        )

    def make_varied_layout_page(seed):
        layout, (html, article) = min(seed // 5, 5), make_site_page(
            "comments_inside", seed
        )
        notices = boxes(range(200 * layout, 200 * layout + 200))
        return (
            html.replace(
                "<div class=y>", f"{notices}<div class={make_class_name(-1 - layout)}>"
            ),
            article,
        )

    pages_by_host = {
        "large": [make_large_template_page(seed) for seed in range(8)],
        "varied": [make_varied_layout_page(seed) for seed in range(40)],
        "small": [make_site_page("bare", seed) for seed in range(8)],
    }
    pages = [
        (f"//{host}/", *page)
        for host, host_pages in pages_by_host.items()
        for page in host_pages
    ] + [(None, "<p>x", "x")]
    pages_df = spark.createDataFrame(
        [(page_id, url, html) for page_id, (url, html, _) in enumerate(pages)],
        _PAGES_SCHEMA,
    )
    assert collect_sorted_by_id(extract_main_text(pages_df)) == [
        (page_id, url, text) for page_id, (url, _, text) in enumerate(pages)
    ]
    wrappers_by_host = {
        host: deserialize_wrapper(serialized)
        for host, serialized in infer_wrappers(pages_df).collect()
    }
    for host in ("large", "varied"):
        html_pages, articles = zip(*pages_by_host[host])
        reference_wrapper = induce_wrapper(*html_pages)
        assert (
            tuple(article_text(parse(html), reference_wrapper) for html in html_pages)
            == articles
        )
        assert len(list(wrappers_by_host[host].walk())) > 2000
        actual_count, expected_count = (
            sum(term.usage.count for term in root.walk() if term.usage)
            for root in (wrappers_by_host[host], reference_wrapper)
        )
        assert actual_count == expected_count


def test_partial_wrappers_are_flushed_intact_at_task_limit(spark):
    rows = [
        (page_id, "//a", boxes(range(1000 * page_id, 1000 * page_id + 1000)))
        for page_id in range(30)
    ]
    ((_, serialized),) = infer_wrappers(
        spark.createDataFrame(rows, _PAGES_SCHEMA).coalesce(1)
    ).collect()
    wrapper = deserialize_wrapper(serialized)
    assert (wrapper.pages, len(wrapper.terms)) == (30, 30_000)


def test_host_wrapper_extracts_articles_without_semantic_markup(spark):
    pages = [
        (f"https://Site.example:80/{seed}", *make_non_semantic_page(seed))
        for seed in range(40)
    ]
    pages += [(None, "<p>no host", "no host"), ("http://site.example/", None, "")]
    pages += [("//b", "<p>word" * 20_000, " ".join(["word"] * 20_000))]
    rows = [(page_id, url, html) for page_id, (url, html, _) in enumerate(pages)]
    pages_df = spark.createDataFrame(rows, _PAGES_SCHEMA).withColumns(
        {"host": lit(1), "wrapper": lit(2), "text": lit(3)}
    )
    assert collect_sorted_by_id(extract_main_text(pages_df)) == [
        (page_id, url, text) for page_id, (url, _, text) in enumerate(pages)
    ]
    page_counts = {
        host: deserialize_wrapper(serialized).pages
        for host, serialized in infer_wrappers(pages_df).collect()
    }
    assert page_counts == {"site.example": 41, "b": 1}


@pytest.mark.parametrize("rows", [[], [(None, "//a", "x"), (None, "//a", "x")]])
def test_handles_empty_input_null_ids_and_duplicate_rows(spark, rows):
    assert (
        extract_main_text(spark.createDataFrame(rows, _PAGES_SCHEMA)).collect() == rows
    )
