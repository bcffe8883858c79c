"""Tests for main text extraction. All pages and URLs here are synthetic."""

import html
import re

import pytest

from riskloom.llm import jobs
from riskloom.llm.main_text import _TemplateMatchedPage, extract_main_text
from riskloom.llm.page_templates import infer_templates, match_nested_classes
from riskloom.runtime import create_local_df
from tests.llm.samples import prose
from tests.support import as_pandas, assert_same_rows, read_arrow_table

PAGE_SCHEMA = "page_id long, url string, html string"


def article_of(page: str | None) -> str:
    article_html = "".join(re.findall("<article>(.*)</article>", page or "", re.DOTALL))
    blocks = (
        html.unescape(re.sub("<[^>]*>", "", block)).split()
        for block in re.split("</?(?:p|h1|br)>", article_html)
    )
    return "\n".join(" ".join(words) for words in blocks if words)


def test_extracted_text_matches_article_for_every_page(spark, odd_data):
    pages = read_arrow_table(odd_data, "pages").to_pylist()
    expected = [
        (page["page_id"], page["url"], text := article_of(page["html"]), len(text))
        for page in pages
    ]
    schema = "page_id long, url string, text string, n_chars long"
    assert_same_rows(
        jobs.page_texts(spark, odd_data), create_local_df(spark, expected, schema)
    )


def test_templates_extract_articles_without_hints(spark, data_root):
    pages = spark.read.parquet(str(data_root / "sf0.1" / "pages.parquet"))
    extracted = as_pandas(extract_main_text(pages, hints=False).join(pages, "page_id"))
    assert (extracted.text == extracted.html.map(article_of)).mean() >= 0.99


def make_non_semantic_site(n_pages: int) -> tuple[list[tuple], list[str]]:
    """Build pages with non-semantic markup and a static sidebar that is longer than some articles."""
    pages, articles = [], []
    for page_id in range(n_pages):
        title, *body = (
            prose(100 * page_id + i, 3 if page_id == 0 or i == 0 else 60)
            for i in range(3 + page_id % 3)
        )
        paragraphs = [f"<p>{text}</p>" for text in body]
        cookie_notice = "<span><h6>We use biscuits on this site.</h6></span>" * (
            page_id % 2
        )
        comments = "".join(
            f"<div><b>reader</b><p>{prose(-page_id * 9 - i, 15)}</p></div>"
            for i in range(1 + page_id % 4)
        )
        page = f"""<html><body>{cookie_notice}<div><a href=/>Home</a> | <a href=/a>About</a></div>
            <div><div><p>{prose(-1000, 200)}</p><p>Hot today: {prose(page_id - 500, 6)}</p></div>
            <div><h1>{title}</h1>{paragraphs[0]}<div>Sign up to our letter!</div>{"".join(paragraphs[1:])}</div>
            <div><h3>What others think</h3>{comments}</div></div><div>Made by nobody, 2020</div></body></html>"""
        pages.append((page_id, f"https://user@Plain.example:8080/{page_id}", page))
        articles.append("\n".join([title, *body]))
    return pages, articles


def render_site(layout: str, seeds: range) -> list[tuple[str, str]]:
    """Render ``layout`` with a generated title and body for each seed, returning (html, article) pairs."""
    texts = [(prose(10**6 + seed, 4), prose(2 * 10**6 + seed, 50)) for seed in seeds]
    return [(layout.format(*text), "\n".join(text)) for text in texts]


def make_single_host_df(spark, site: list[tuple[str, str]]):
    return create_local_df(
        spark,
        [(n, f"https://plain.example/{n}", page) for n, (page, _) in enumerate(site)],
        PAGE_SCHEMA,
    )


def find_mismatched_pages(
    spark, site: list[tuple[str, str]], templates=None
) -> list[int]:
    rows = extract_main_text(make_single_host_df(spark, site), templates).collect()
    assert sorted(row.page_id for row in rows) == list(range(len(site)))
    return sorted(row.page_id for row in rows if row.text != site[row.page_id][1])


def make_non_semantic_pages(n_pages: int) -> list[tuple[str, str]]:
    return [
        (page, article)
        for (_, _, page), article in zip(*make_non_semantic_site(n_pages))
    ]


def test_infers_templates_for_many_and_deeply_nested_layouts(spark):
    layout = "<div class={0}><h1>{{}}</h1><div>Follow {0} today!</div><p>{{}}</p></div>"
    site = [
        page
        for n in range(30)
        for page in render_site(
            layout.format(f"desk{n}"), range(100 * n, 100 * n + 100)
        )
    ]
    wrapper = "<section>" * 4 + "{}" + "</section>" * 4
    site += render_site(wrapper.format(layout.format("wide")), range(3000, 3120))
    site += render_site(wrapper.format(layout.format("narrow")), range(3120, 3125))
    templates = infer_templates(make_single_host_df(spark, site))
    assert find_mismatched_pages(spark, site, templates) == []
    assert {row.depth for row in templates.collect()} == {0, 1, 2}


def test_rare_elements_do_not_break_article_extraction(spark):
    layout = "<div><h1>{}</h1><div>Sign up!</div><p>{}</p>EXTRA</div><div><h3>Views</h3>REMARKS</div>"
    base_layout = layout.replace("EXTRA", "")
    pages = (
        render_site(base_layout, range(303))
        + render_site(layout.replace("EXTRA", "<figure></figure>"), range(303, 304)) * 6
    )
    site = []
    for page_id, (page, article) in enumerate(pages):
        comments = (
            f"<div><p>{prose(-99 * page_id - i, 15)}</p></div>"
            for i in range(40 if page_id < 3 else 1)
        )
        site.append((page.replace("REMARKS", "".join(comments)), article))
    gallery = "<section></section>" * 40
    site += [
        (page + gallery * (i > 0), article)
        for i, (page, article) in enumerate(make_non_semantic_pages(12))
    ]
    assert find_mismatched_pages(spark, site) == []


def test_near_duplicate_articles_keep_their_text(spark):
    page = "<div>{}</div><article><h1>Same title</h1><p>Same body.</p><p>Seen {} times.</p></article>"
    pages = [
        (page_id, "http://mirror.example/", page.format(prose(page_id, 30), page_id))
        for page_id in range(8)
    ]
    rows = extract_main_text(create_local_df(spark, pages, PAGE_SCHEMA)).collect()
    assert all(
        row.text == f"Same title\nSame body.\nSeen {row.page_id} times." for row in rows
    )


def test_only_ordered_and_nested_classes_are_valid():
    outer, inner = [0, 1, 2], [5, 6]
    assert match_nested_classes([0, 1, 5, 9, 6, 5, 6, 2], [outer, inner]) == {
        0: None,
        1: (0, 1),
    }
    assert match_nested_classes([0, 5, 1, 6, 2], [outer, inner]) == {0: None}
    assert match_nested_classes([0, 6, 5, 1, 2], [outer, inner]) == {0: None}


LONG_TEXT = prose(7, 80)
BOILERPLATE_HTML = f"""
    <header><h1>Site</h1><p>{LONG_TEXT}</p></header><nav><a href=/>Home</a></nav><div id="cookie-notice">{LONG_TEXT}</div>
    {{}}<aside><p>{LONG_TEXT}</p></aside><section class="userComments"><article><p>{LONG_TEXT}</p></article></section>
    <form><label>Mail</label><input><button>Go</button></form><footer>{LONG_TEXT}</footer>"""


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("just  text &amp; 1 < 2", "just text & 1 < 2"),
        (BOILERPLATE_HTML.format(""), ""),
        (
            BOILERPLATE_HTML.format(
                "<article><header><h1>T</h1></header><p>a</p><footer>tags</footer></article>"
            ),
            "T\na",
        ),
        (
            BOILERPLATE_HTML.format(
                "<div><h2>T</h2><p>a<div class='ad-slot'>buy</div><p>b</div>"
            ),
            "T\na\nb",
        ),
        (
            BOILERPLATE_HTML.format(
                f"<main><h1>T</h1><p>lead</p><div class=body><p>{LONG_TEXT}</div></main>"
            ),
            f"T\nlead\n{LONG_TEXT}",
        ),
        (
            f"<div class=has-sidebar><form><h1>T</h1><p>{LONG_TEXT}</p></form><div class=sidebar>x</div></div>",
            f"T\n{LONG_TEXT}",
        ),
        (
            f"<div><p>{LONG_TEXT}</p><p>x</p></div><div><article><h1>T</h1><p>a</p></article></div>",
            "T\na",
        ),
        (
            f"<table><tr><td><a href=a>A</a><br><a href=b>B</a><td>{LONG_TEXT}<br>end<td>side<br>bar</table>",
            f"{LONG_TEXT}\nend",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table><pre> e\n f</pre></article>",
            "a\nb\nc\nd\ne f",
        ),
        (
            "<p>un<b>bro</b>ken <a href='x>y'>link</a>&#233;&#x41;&lt;p&gt;&amp;lt;</p>",
            "unbroken linkéA<p>&lt;",
        ),
        (
            "<p>a<script>'</p>'</script><!-- <p>x --><style>p{}</style>b<span hidden>c</span></p>",
            "ab",
        ),
        (
            "<article><p>a</p><p><a href=x>whole link</a></p><p>a</p></article>",
            "a\nwhole link\na",
        ),
        (
            "<ul><li><a href=a>A</a></ul><h1>T</h1><p>body</p><ul><li><a href=b>More</a></ul>",
            "T\nbody",
        ),
        (
            f"<div><h1><a href=/>Site</a></h1><a href=a>A</a></div><div><h1>T</h1><p>{LONG_TEXT}</p></div>",
            f"T\n{LONG_TEXT}",
        ),
        (
            "<div class='story comments-enabled'><p>a</p><p>b</p></div><div class=comment-body>c</div>",
            "a\nb",
        ),
        ("<h1>T</h1><p>body</p><h2>3 Comments</h2><p>first!</p>", "T\nbody"),
        ("<P>a<button>never closed</P><p>b<!-- never closed", "a\nb"),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
        pytest.param("<p>word</p>" * 50_000, "\n".join(["word"] * 50_000), id="long"),
        pytest.param("&#" + "9" * 5000 + ";", "�", id="overlong-reference"),
    ],
    ids=lambda value: str(len(value)),
)
def test_extracts_main_text_without_template(page, text):
    assert _TemplateMatchedPage(page, [], hints=True).main_text() == text


@pytest.mark.parametrize(
    ("rest", "kept"),
    [
        ("<h2>Comments</h2><p>b</p><h2>Loops</h2><p>c</p>", ["Loops", "c"]),
        (
            "<h3>Comments</h3><h4>Newest</h4><p>b</p><h2>Loops</h2><p>c</p>",
            ["Loops", "c"],
        ),
        ("<section><h2>Related stories</h2><p>b</p></section><p>c</p>", ["c"]),
        ("<div><h2>Comments</h2><div class=comment>b</div></div><p>c</p>", ["c"]),
        ("<section><h2>Comments</h2></section><p>c</p>", ["c"]),
        ("<div><h2>Comments</h2></div><p>b</p><h2>Loops</h2><p>c</p>", ["Loops", "c"]),
        (
            "<section><header><h2>Comments</h2><p>one so far</p></header><p>b</p></section><p>c</p>",
            ["c"],
        ),
        (
            "<h2>Related posts</h2><p>b</p><h2>Loops</h2><p>c</p><h2>Comments</h2><p>d</p>",
            ["Loops", "c"],
        ),
        ("<h2>Comments</h2><aside><h2>Offers</h2></aside><p>b</p>", []),
    ],
)
def test_drops_only_comment_and_related_content_sections(rest, kept):
    page = f"<article><h1>T</h1><p>a</p>{rest}</article>"
    assert _TemplateMatchedPage(page, [], hints=True).main_text().split("\n") == [
        "T",
        "a",
        *kept,
    ]
