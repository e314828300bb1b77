"""Tests for HTML main text extraction. All sites and pages are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallymart.llm.html_extraction import extract_main_text
from tallymart.llm.html_tree import parse
from tallymart.llm.html_wrappers import TreeAligner, Wrapper, build_exemplar, main_text
from tests.llm.texts import prose
from tests.support import make_df, rows_of, sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def alone(markup: str) -> str:
    return main_text(TreeAligner(None).align(parse(markup)), Wrapper({}, set(), set()))


def extract_page_texts(spark, pages: list[str]) -> list[str]:
    rows = [(n, f"https://site.example/{n}", page) for n, page in enumerate(pages)]
    result = extract_main_text(make_df(spark, rows, PAGES_SCHEMA))
    return [text for _, text in sorted_rows(result.select("page_id", "text"))]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a&amp;b &#233;&lt;p&gt;\n\t x<b>y</b>z<p>next<br>line",
            "a&b é<p> xyz\nnext\nline",
        ),
        ('<script>"</p><p>no"</SCRIPT><!-- <p>no --><p title="a>b">1 < 2', "1 < 2"),
        (
            "<nav>no</nav><div class='top-ad'>no</div><p>yes<form>no</form><footer>no",
            "yes",
        ),
        (
            "<article><header><h1>Title</h1>by me</header><ul><li>a<li>b</ul>",
            "Title\na\nb",
        ),
        (
            "<article><p>yes</p><div id=comments><article>longer remark</article></div>",
            "yes",
        ),
        (
            "<form><div class=has-sidebar><h1>Title</h1><p>Body</p></div></form>",
            "Title\nBody",
        ),
        ("<p>seen <span hidden>no <span>no</span> no</span>too", "seen too"),
        (
            "<h1>Title</h1><div><p>Body</div><div><a href=/>Home</a></div>",
            "Title\nBody",
        ),
        ("<div><a href=/>Home</a> <a href=/b>More</a></div>", ""),
        (
            "<article><h1>T</h1>a<article>no no</article></article><p>much longer text",
            "T\na",
        ),
        ("<div><p>a much longer text</div><main><p>yes</main>", "yes"),
        (
            "<div><h1>T</h1><p>one<p>two</div><div><p>a longer remark</div>",
            "T\none\ntwo",
        ),
        ("plain text", "plain text"),
    ],
)
def test_extracts_main_text_without_site_template(markup, text):
    assert alone(markup) == text


@given(
    st.lists(
        st.sampled_from('<div> </div> <p> </p> <a <!-- > " = &#x <h1> <td> x'.split())
    )
)
def test_handles_malformed_markup(fragments):
    page = "".join(fragments)
    TreeAligner(build_exemplar(parse(page[::2]))).align(parse(page))
    assert all(line == line.strip() for line in alone(page).split("\n"))


def test_tree_matching_preserves_order_and_prefers_larger_subtree():
    leaf = ("div", ())
    branch = ("div", (("h1", ()), ("p", ())))
    match = TreeAligner(None).match
    assert match(("body", (branch,)), ("body", (leaf, branch, leaf))) == (4, {0: 1})
    assert match(("body", (("p", ()), branch)), ("body", (branch, ("p", ())))) == (
        4,
        {1: 0},
    )


def test_aligns_nodes_after_large_table():
    table = f"<table>{'<tr><td>cell' * 3_000}</table>"
    article = "<div><h1>Title</h1><p>Body</div>"
    banner = "<div>Sale now on</div>"
    plain, shifted = (
        parse(f"{table}<div>{prefix}{article}</div>") for prefix in ("", banner)
    )
    aligner = TreeAligner(build_exemplar(plain))
    assert (
        aligner.align(plain).blocks[-1].node.slot
        == aligner.align(shifted).blocks[-1].node.slot
    )


def test_removes_static_and_rotating_boilerplate_regardless_of_markup(spark, rng):
    about = prose(rng, 300)
    promo = prose(rng, 20)
    ads = [prose(rng, 15) for _ in range(3)]
    articles = [[prose(rng, 25) for _ in range(rng.randint(2, 7))] for _ in range(30)]
    pages = []
    for n, (title, first, *rest) in enumerate(articles):
        body = f"<p>{first}</p><div class=k9>{ads[n % 3]}</div><p>{'<p>'.join(rest)}"
        pages.append(
            f"<div><h1>The Site</h1></div>{'<div class=q>Sale now on</div>' * (n % 2)}"
            f"<div><h1>{title}</h1>{body}<p>{promo}</div><div><p>{about}</div>"
            f"<div class=z1><div class=z2><p>{prose(rng, 200 if n == 7 else 9)}</div></div>"
        )
    assert extract_page_texts(spark, pages) == [
        "\n".join(article) for article in articles
    ]


def test_removes_long_boilerplate_adjacent_to_article(spark, rng):
    boilerplate = "".join(f"<p>{prose(rng, 12)}" for _ in range(100))
    texts = [prose(rng, 40) for _ in range(10)]
    assert (
        extract_page_texts(
            spark, [f"<div><p>{text}{boilerplate}</div>" for text in texts]
        )
        == texts
    )


def test_removes_boilerplate_for_each_layout_of_a_host(spark, rng):
    rows, texts = [], []
    for layout, host in enumerate(["large"] * 12 + ["small"]):
        boilerplate = "".join(
            f"<div class=k{n}>{prose(rng, 5)}</div>" for n in range(100)
        )
        for _ in range(3):
            texts.append(prose(rng, 40))
            page = f"<article class=l{layout}><p>{texts[-1]}</p>{boilerplate}</article>"
            rows.append((len(rows), f"https://{host}.example/", page))
    result = extract_main_text(
        make_df(spark, [*rows, rows[0], (-1, None, "<p>a")], PAGES_SCHEMA)
    )
    expected = [*enumerate(texts), (0, texts[0]), (-1, "a")]
    assert sorted_rows(result.select("page_id", "text")) == sorted_rows(expected)


def test_keeps_article_text_of_duplicate_pages(spark, rng):
    texts = [prose(rng, 40)] * 30 + [prose(rng, 40)]
    pages = [
        f"<div class=m><h1>News</h1><p>{t}</div><div>{n}</div>"
        for n, t in enumerate(texts)
    ]
    assert extract_page_texts(spark, pages) == [f"News\n{text}" for text in texts]


def test_keeps_articles_when_all_are_crawled_twice(spark, rng):
    texts = [prose(rng, 60) for _ in range(10)] * 2
    pages = [
        f"<div class=m>{text}</div><div class=r>{prose(rng, 12)}</div>"
        for text in texts
    ]
    assert extract_page_texts(spark, pages) == texts


def test_handles_edge_case_rows(spark):
    url = "http://site.example/"
    many_lines = [f"line {n}" for n in range(20_000)]
    rows = [
        (1, url, None, ""),
        (2, url, "", ""),
        (None, None, "<p>a", "a"),
        (3, "no url", "<p>😀", "😀"),
        (3, "no url", "<p>😀", "😀"),
        (4, url, "<div>" * 5_000 + "deep &#" + "9" * 5_000, "deep �"),
        (5, url, "<p>".join(many_lines), "\n".join(many_lines)),
    ]
    pages = make_df(spark, rows, PAGES_SCHEMA).withColumns(
        {"host": lit(7), "text": lit(7)}
    )
    expected = [(*row[:2], 7, row[3], len(row[3])) for row in rows]
    assert sorted_rows(extract_main_text(pages)) == sorted_rows(expected)
    assert rows_of(extract_main_text(pages.limit(0))) == []
