"""Tests for main-text extraction on synthetic sites with known article text."""

import re
from collections import Counter
from html import unescape
from math import log
from random import Random
from time import perf_counter

import pytest

from newsloom.llm import plans, style_tree
from newsloom.llm.page_outline import Outline
from tests import brute_force
from tests.compare import assert_rows
from tests.llm.corpus import generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
NOTICE = "We send a letter every week, and you may leave our list at any time you like."
# Each {text} is different on every page.
TEMPLATES = {
    "semantic": """<header><h1>Site</h1><nav><a href=/>{text}</a></nav></header><main><article>
        <header><h1>{title}</h1></header>{body}<div class="ad-slot">{text}</div>
        <footer>{text}</footer></article><section id=comments><article><p>{long}</article></section>
        </main><aside>{text}</aside><form><label>{text}</label></form>""",
    "classes": """<div class="page has-sidebar"><div class=topMenu>{text}</div><div class=post>
        <div class=post-header><h1>{title}</h1></div><div class=entry>{body}</div></div>
        <div class=comment-list><p>{long}</div><div id=sidebar>{text}</div></div>
        <p class=cookie>{text}""",
    "nameless": """<div><a href=/>{text}</a></div><div><div>{text}</div><div><h1>{title}</h1>{body}
        <div>{notice}</div><ul><li><a href=/>{text}</a></ul></div><div><div>{text}</div>
        <div>{text}</div></div></div><div>{notice} {notice} {notice} {notice} {notice}</div>""",
    "tables": """<form><table><tr><td><a href=/>{text}</a><td><h2>{title}</h2>{body}<td>{notice}
        <tr><td>{notice}</table></form>""",
}


def make_site_rows(template, host, num_pages=6):
    """Yield a (URL, HTML, expected text) row for each page of a synthetic site."""
    rng = Random(host)
    for page_index in range(num_pages):
        title, *lines = [
            generate_text(rng, 6),
            *(generate_text(rng, 40) for _ in range(1 + page_index % 4)),
        ]
        body = "".join(f"<p>{line}</p>" for line in lines)
        page_template = re.sub("{text}", lambda _: generate_text(rng, 8), template)
        html = page_template.format(
            title=title, body=body, notice=NOTICE, long=generate_text(rng, 400)
        )
        yield f"https://{host}/{page_index}", html, "\n".join([title, *lines])


def assert_extracted(spark, rows):
    pages_df = spark.createDataFrame(
        [(n, *row[:2]) for n, row in enumerate(rows)], PAGES_SCHEMA
    )
    actual_df = style_tree.extract_main_text(pages_df.coalesce(2)).select(
        "page_id", "text"
    )
    assert_rows(actual_df, [(n, row[2]) for n, row in enumerate(rows)])


def test_extracts_exact_article_text_from_sample(spark, sample):
    expected = []
    for page in brute_force.read_rows(sample, "pages"):
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>.*</article>", page.html)[0]
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(part).split()) for part in parts))
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows(plans.main_texts(spark, sample), expected)


def test_removes_boilerplate_from_all_site_templates(spark):
    sites = [
        make_site_rows(t, f"{name}{n}.example", n)
        for name, t in TEMPLATES.items()
        for n in (2, 9)
    ]
    assert_extracted(spark, [row for pages in sites for row in pages])


def test_removes_unmarked_notice_only_when_repeated_on_same_host(spark):
    template = "<article><h1>{title}</h1>{body}<div>{notice}</div></article>"
    single_page_rows = [
        row
        for n in range(3)
        for row in make_site_rows(template, f"alone{n}.example", 1)
    ]
    rows = [(url, html, f"{text}\n{NOTICE}") for url, html, text in single_page_rows]
    assert_extracted(
        spark, rows + list(make_site_rows(template, "user@Together.example:80"))
    )


def test_duplicate_articles_keep_text_and_boilerplate_only_page_is_empty(spark):
    template = "<div>{notice}</div><div><p>{title}</p>{body}</div>"
    ((url, html, text),) = make_site_rows(
        "<div><p>{title}</p>{body}</div>", "copies.example", 1
    )
    duplicates = [
        (f"{url}?ref={n}", f"{html}<div class=ad>offer {n}</div>", text)
        for n in range(20)
    ]
    boilerplate_row = ("https://full.example/bare", f"<div>{NOTICE}</div>", "")
    assert_extracted(
        spark,
        [*duplicates, *make_site_rows(template, "full.example", 9), boilerplate_row],
    )


def test_preserves_article_sections_lists_and_tables(spark):
    rng, rows = Random(0), []
    for page_index in range(6):
        title, body, summary, list_item = (
            generate_text(rng, size) for size in (5, 200, 10, 4)
        )
        html = f"""<div><section><h1>{title}</h1><p>{body}</section><section><h2 class=x>Summary</h2>
            <p>{summary}<ul><li>{list_item}</ul><table><tr><th>Name<tr><td>{summary}</table></section></div>"""
        lines = [title, body, "Summary", summary, list_item, "Name", summary]
        rows.append((f"https://parts.example/{page_index}", html, "\n".join(lines)))
    assert_extracted(spark, rows)


def test_importance_scores_match_style_and_text_entropy(spark):
    bodies = [
        ("p", "same", "one"),
        ("p", "same", "two"),
        ("h2", "same", "three"),
        ("p", "x", "y"),
    ]
    rows = [(0, "//a", f"<{tag}>{a}</{tag}><p>{b}") for tag, a, b in bodies]
    page_counts = Counter(text for _, *texts in bodies for text in texts)
    weighted_entropy = sum(n * len(text) * log(n, 5) for text, n in page_counts.items())
    content_score = 1 - weighted_entropy / sum(
        n * len(text) for text, n in page_counts.items()
    )
    presentation_score = -sum(
        probability * log(probability, 5) for probability in (3 / 4, 1 / 4)
    )
    (node,) = style_tree.build_style_tree(
        spark.createDataFrame(rows * 2, PAGES_SCHEMA)
    ).nodes.collect()
    assert node[1:] == pytest.approx((4, content_score, presentation_score, 2))


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        (
            "<p>a<b>b</b> \n c&amp;amp;&#x41;&nbsp;&euro;</P>d<br>e",
            ["ab c&amp;A €", "d", "e"],
        ),
        ('<script>x="</p>"</script><STYLE>p{}</STYLE><!-- <p>no -->1 < 2', ["1 < 2"]),
        ('<p title="a > b" data-x="<i>">x<span hidden>y</span>z<svg/>!', ["xz!"]),
        ('<div style="display: none"><p>no</div><p class="not hidden ">yes', ["yes"]),
        ("</div></p>a<button><div>no</div></button>b<a href", ["a", "b"]),
        ("&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", ["\ufffdA"]),
    ],
    ids=range(6),
)
def test_outline_matches_browser_visible_text(html, lines):
    assert [text for _, text in Outline(html).blocks] == lines


@pytest.mark.parametrize(
    "tag", ["<div>", "</div>", "<a ", '<a b="', "<!--", "<script ", "<p><a>"]
)
def test_parses_pathological_markup_in_linear_time(tag):
    start = perf_counter()
    Outline(tag * 100_000)
    assert perf_counter() - start < 10


def test_handles_edge_case_pages_and_empty_input(spark):
    long_text = generate_text(Random(1), 150_000)
    rows = [
        (None, None, None, ""),
        (1, "https://a.example/", "", ""),
        (2, None, "<p>no host", "no host"),
        (3, "", "plain 😀\0 text", "plain 😀\0 text"),
        *[(4, "https://a.example/4", f"<article>{long_text}", long_text)] * 2,
        (5, "https://b.example/", "<div>" * 5000 + "deep", "deep"),
        (6, "https://c.example/", "<nav>menu</nav><footer>end</footer>", ""),
        (
            7,
            "https://d.example/",
            "<article>one</article><article>two</article>",
            "one",
        ),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([row[:3] for row in rows], PAGES_SCHEMA)
    )
    pages_df = pages_df.selectExpr(
        "*", "1 AS text", "2 AS layout", "3 AS kept", "4 AS page"
    )
    actual_df = style_tree.extract_main_text(pages_df)
    assert actual_df.columns == [
        *(c for c in pages_df.columns if c not in ("html", "text")),
        "text",
    ]
    assert_rows(
        actual_df.select("page_id", "url", "text", "kept"),
        [(*r[:2], r[3], 3) for r in rows],
    )
    assert style_tree.extract_main_text(
        spark.createDataFrame([], PAGES_SCHEMA)
    ).isEmpty()
