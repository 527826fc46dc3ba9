"""Test main text extraction on synthetic pages and the sample crawl."""

import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows, query_duckdb
from tests.llm.made_up import (
    preserves_clashing_columns,
    random_text,
    with_clashing_columns,
)
from tillworth.functions.literals import literal_table
from tillworth.llm import jobs
from tillworth.llm.html_outline import Outline
from tillworth.llm.site_templates import (
    extract_host,
    learn_templates,
    extract_main_text,
    filter_blocks,
    with_main_text,
)
from tillworth.llm.tables import PAGES


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("", ""),
        ("just  text &amp; a < b &#x1F375; &am", "just text & a < b \U0001f375 &am"),
        (
            "<P>one<b>two<br>three<p>fo<i>ur</i>&nbsp;\n five</div></p></p>",
            "onetwo\nthree\nfour five",
        ),
        (
            "<title>t</title><script>a='</p><p>x'</script><style>p{}</style><!-- <p>c --><p title='a>b'>text",
            "text",
        ),
        ("<p>kept</p><script>never closed <p>lost", "kept"),
        ("<p>&lt;p&gt; &amp;amp;</p>", "<p> &amp;"),
        (
            "<header>h</header><nav>n</nav><p>text</p><aside>a</aside><form>f</form><footer>f</footer>",
            "text",
        ),
        (
            "<p>out<article><header><h1>Title</h1></header>a<div class='ad top'>x</div>b</article>",
            "Title\na\nb",
        ),
        (
            "<article>post</article><section id=comments><article>reply</article></section>",
            "post",
        ),
        (
            "<body class=nav><div class='page has-sidebar'><p>a <span class=ad><span>x</span>y</span> b",
            "a b",
        ),
        ("<form><main><p>text</p></main><p>rest</p></form>", "text"),
        (
            "<ul><li><a href=/>Home</a><li><a href=/x>News</a></ul><p>See <a href=/y>it</a> here.",
            "See it here.",
        ),
        (
            "<div hidden>x</div><div style='display: none'>y</div><table><tr><td>a<td>b<tr><td>c</table>",
            "a\nb\nc",
        ),
        (
            "<form><p>in<article><h1>Title</h1>text<div class=ad>x</div></article></form>",
            "Title\ntext",
        ),
        (
            "<div class=content-sidebar-wrap><article><h1>Title</h1>text</article><div id=sidebar>x",
            "Title\ntext",
        ),
        (
            "<article class='post comments-open'><h1>Title</h1>text<div id=comments><article>x",
            "Title\ntext",
        ),
        (
            "<p>The story itself</p><div class=sidebar><article><h1>Teaser</h1></article></div>",
            "The story itself",
        ),
        (
            "<article>post</article><div id=comments><article><h1>Re: post</h1>a longer reply",
            "post",
        ),
        ("<aside><article><h1>Teaser</h1></article></aside>", ""),
        pytest.param("<div>" * 50_000 + "deep", "deep", id="deeply nested"),
        pytest.param("<p>line" * 50_000, "\n".join(["line"] * 50_000), id="very long"),
    ],
)
def test_extracts_main_text_without_site_template(page, expected):
    assert extract_main_text(Outline(page)) == expected


HTML_FRAGMENTS = "<p </p> <a href <form> <main> <article </article> <h1> <div class= id= ad related-work <!-- <input> &#xD800;"
ARTICLE_TEXT = "The kettle boiled over at noon, and nobody in the shop could say who had filled it."


@pytest.mark.parametrize(
    "inner",
    [
        "<section id=related-work><h2>One</h2><p>Two</p></section>",
        "<section id=ad-hoc-joins><h2>One</h2><p>Two</p></section>",
        "<div id=binary-search><p>One</p><p>Two</p></div>",
        "<h2 id=social-history>One</h2><h3 id=comments>Two</h3>",
        "<pre><code><span class=comment>One</span></code></pre><p><code><i class='token comment'>Two</i></code>",
        "<p>One<div id=commentList><p>reply</div><div class=adSlot>buy</div><p>Two",
        "<p>One<section id=reader-comments><h2>3 replies</h2></section><div class=share-this-story>x</div>Two",
        "<p>One<section id=related-reading><h2>More</h2><a href=/a>Another story of ours</a></section>Two",
        "<p>One<div class=related-posts><p>other</div><form><p>Write to us<input><button>Go</button></form>Two",
    ],
)
def test_article_content_can_override_class_and_id_hints(inner):
    assert (
        extract_main_text(
            Outline(f"<article><h1>Title</h1><p>{ARTICLE_TEXT}</p>{inner}</article>")
        )
        == f"Title\n{ARTICLE_TEXT}\nOne\nTwo"
    )


@pytest.mark.parametrize(
    "page",
    [
        "<div class=content-sidebar-wrap><div><div>Title</div><div>{}</div></div><div class=sidebar>About us</div>",
        "<form><input type=hidden><nav>Home</nav><div>Title</div><div>{}</div><input><button>Go</button></form>",
        "<article class='post comments-open'><h2>Title</h2><p>{0}</p><div id=comments><p>{0}<p>{0}</div></article>",
        "<main><h2>Title</h2><p>{}</p></main><div><article><h1>Teaser</h1></article></div>",
        "<article><h2>Teaser</h2></article><div><h2>Title</h2><p>{}</p></div>",
        "<main><h1>Title</h1><article><p>{}</p></article><article><h2>Teaser</h2></article></main>",
        "<main><header><h1>Title</h1></header><p>{}</p></main>",
        "<div class=header><h1>Site</h1></div><div class=post-header><h1>Title</h1></div><p>{}</p>",
        "<div class=right-sidebar><h1>Title</h1><p>{}</p></div>",
        "<h1>Title</h1><p>{0}</p><div class=post-comments><p>{0}<p>{0}<p>{0}<p>{0}</div>",
    ],
)
def test_locates_article_by_text_content(page):
    assert (
        extract_main_text(Outline(page.format(ARTICLE_TEXT)))
        == f"Title\n{ARTICLE_TEXT}"
    )


def test_keeps_long_introduction_and_posts_of_similar_length():
    page_with_intro = f"<main><h1>Title</h1><p>{ARTICLE_TEXT}</p><article><p>{ARTICLE_TEXT} It still does.</p></article></main>"
    assert (
        extract_main_text(Outline(page_with_intro))
        == f"Title\n{ARTICLE_TEXT}\n{ARTICLE_TEXT} It still does."
    )
    listing_page = "<p>Blog<article>First post</article><article>Next one</article>"
    assert extract_main_text(Outline(listing_page)) == "First post\nNext one"


@pytest.mark.parametrize(
    "page",
    [
        "<form><p>Sign in to go on<input><input></form>",
        f"<div class=ad>{ARTICLE_TEXT}</div><article></article>",
    ],
)
def test_boilerplate_only_page_returns_empty_text(page):
    assert extract_main_text(Outline(page)) == ""


def test_decodes_numeric_character_references_of_any_length():
    page = f"<p>&#{'9' * 5000}; &#{'0' * 5000}65; &#x{'f' * 5000}; &#{'0' * 20};"
    assert extract_main_text(Outline(page)) == "\ufffd A \ufffd \ufffd"


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from([*"<>/='\" &#;x9\0", *HTML_FRAGMENTS.split()])))
def test_handles_malformed_html(fragments):
    text = extract_main_text(Outline("".join(fragments)))
    assert text == text.strip() and "\n\n" not in text


def test_template_removal_matches_brute_force_subtree_counts(spark):
    rng = random.Random(3)

    def build_tree(depth):
        return (
            ("div", *(build_tree(depth - 1) for _ in range(rng.randint(1, 3))))
            if depth
            else ("p", random_text(rng, 3))
        )

    def get_subtrees(tree):
        return (
            {tree}.union(*map(get_subtrees, tree[1:]))
            if isinstance(tree, tuple)
            else set()
        )

    def render_html(tree):
        return (
            f"<{tree[0]}>{''.join(map(render_html, tree[1:]))}</{tree[0]}>"
            if isinstance(tree, tuple)
            else tree
        )

    def extract_lines(tree, excluded):
        children = [] if tree in excluded else tree[1:]
        return (
            [line for child in children for line in extract_lines(child, excluded)]
            if isinstance(tree, tuple)
            else [tree]
        )

    widgets, rows, expected = [build_tree(rng.randrange(3)) for _ in range(12)], [], []
    for host in range(6):
        probabilities = [rng.random() for _ in widgets]
        widgets_by_page = [
            [widget for widget, p in zip(widgets, probabilities) if rng.random() < p]
            for _ in range(20 + host)
        ]
        trees = [
            ("div", *selected[:3], ("div", build_tree(2), *selected[3:]))
            for selected in widgets_by_page
        ]
        counts = Counter(subtree for tree in trees for subtree in get_subtrees(tree))
        template = {subtree for subtree, n in counts.items() if 2 * n >= len(trees)}
        rows += [
            (len(rows) + n, f"http://site{host}.example/{n}", render_html(tree))
            for n, tree in enumerate(trees)
        ]
        expected += ["\n".join(extract_lines(tree, template)) for tree in trees]
    assert (
        sum(
            text != extract_main_text(Outline(row[2]))
            for row, text in zip(rows, expected, strict=True)
        )
        > 100
    )
    assert_rows(
        with_main_text(literal_table(spark, rows, PAGES.schema)).select(
            "page_id", "text"
        ),
        enumerate(expected),
    )


def test_detects_boilerplate_with_varying_text_by_dom_structure(spark):
    rng = random.Random(4)
    articles = [random_text(rng, 2 if n < 5 else 80) for n in range(20)]
    layout = "<div class=k7><p>{}</p></div><article><p>{}</p></article>"
    rows = [
        (n, f"http://news.example/{n}", layout.format(random_text(rng, 60), article))
        for n, article in enumerate(articles)
    ]
    assert extract_main_text(Outline(rows[0][2])) != articles[0]
    assert_rows(
        with_main_text(literal_table(spark, rows, PAGES.schema)).select(
            "page_id", "text"
        ),
        enumerate(articles),
    )


def test_article_revisions_are_not_treated_as_boilerplate(spark):
    layouts = {
        "http://few.example/{}": (
            3,
            "<article><div><p>{}</p></div><p>Edition {}</p></article>",
        ),
        "http://many.example/{}": (
            12,
            "<article><div><p>{}</p></div><p>Edition {}</p></article>",
        ),
        "http://plain.example/{}": (3, "<div><p>{}</p></div><p>Edition {}</p>"),
        "http://refetched.example/story?at={}": (
            40,
            "<div><p>{}</p></div><p>Edition {}</p>",
        ),
    }
    rows = [
        (n, url.format(n), page.format(ARTICLE_TEXT, n))
        for url, (n_pages, page) in layouts.items()
        for n in range(n_pages)
    ]
    actual_df = with_main_text(literal_table(spark, rows, PAGES.schema))
    assert_rows(
        actual_df.select("url", "text"),
        [(url, f"{ARTICLE_TEXT}\nEdition {n}") for n, url, _ in rows],
    )


def _page_without_hints(article):
    return f"<div><p>Welcome to the shop</p><p>Open daily</p></div><div><p>{article}</p></div><p>Made by hand</p>"


def test_boilerplate_removal_is_scoped_to_each_host(spark):
    rng = random.Random(2)
    articles = [random_text(rng, 8) for _ in range(600)]
    full_text = f"Welcome to the shop\nOpen daily\n{articles[0]}\nMade by hand"
    cases = [
        (f"https://Shop.example:8080/{n}", _page_without_hints(article), article)
        for n, article in enumerate(articles)
    ]
    cases += [
        (url, _page_without_hints(articles[0]), full_text)
        for url in (None, "", "http://lone.example/")
    ]
    cases += [
        (f"http://mirror.example/{n}", _page_without_hints(articles[0]), full_text)
        for n in range(9)
    ]
    cases += [("http://shop.example/gone", None, ""), (None, None, "")]
    rows = [(page_id, url, page) for page_id, (url, page, _) in enumerate(cases)]
    pages = with_clashing_columns(
        literal_table(spark, rows + rows[:2], PAGES.schema)
    ).selectExpr("*", "1 AS text")
    actual = with_main_text(pages).collect()
    assert len(actual) == len(rows) + 2 and preserves_clashing_columns(actual)
    assert [row.text for row in actual] == [cases[row.page_id][2] for row in actual]


def test_removes_article_paragraph_only_if_on_nearly_every_page(spark):
    def make_page(number):
        return f"<article><p>story {number}</p>{'<p>A pet phrase.</p>' * (number % 3 > 0)}<p>Subscribe!</p></article>"

    pages = literal_table(
        spark,
        [(n, f"http://blog.example/{n}", make_page(n)) for n in range(30)],
        PAGES.schema,
    )
    new_pages = literal_table(
        spark, [(None, "http://blog.example/new", make_page(31))], PAGES.schema
    )
    assert (
        with_main_text(new_pages, learn_templates(pages)).first().text
        == "story 31\nA pet phrase."
    )


def test_extracts_articles_from_sample_crawl(spark, corpus):
    def extract_article(page):
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search(r"<article>(.*)</article>", page, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (" ".join(html.unescape(b.replace("<b>", "")).split()) for b in blocks),
            )
        )

    expected = [
        (page_id, url, extract_article(page))
        for page_id, url, page in query_duckdb(corpus, "FROM pages").fetchall()
    ]
    assert_rows(
        jobs.page_texts(spark, corpus), [(*row, len(row[-1])) for row in expected]
    )

    # For hosts with a learned template, removing the template blocks is enough to isolate the article.
    pages = spark.read.parquet(f"{corpus}/pages.parquet")
    articles = {page_id: text for page_id, _, text in expected}
    templated_pages = (
        pages.withColumn("host", extract_host())
        .join(learn_templates(pages), "host")
        .dropna()
        .collect()
    )
    assert len(templated_pages) > len(expected) / 2
    for page in templated_pages:
        remaining_blocks = filter_blocks(
            Outline(page.html), {entry[:2] for entry in page.template}
        )
        assert (
            "\n".join(block.text for block in remaining_blocks)
            == articles[page.page_id]
        )
