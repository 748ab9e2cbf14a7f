"""Tests for main-text extraction across HTML layouts and with per-host consensus paths."""

from __future__ import annotations

import html
import random
import re

import pytest

from civiclake.llm import jobs
from civiclake.llm.html_extraction import find_consensus_paths, with_main_text
from civiclake.llm.page_outline import PageOutline
from tests.builders import make_dataframe
from tests.comparison import assert_rows_equal
from tests.llm import corpus

# All pages in this module are synthetic.
PAGES_SCHEMA = "page_id bigint, url string, html string"
ARTICLE_HTML = "<h1>Big  news</h1><p>It <b>rained</b> &amp;\n poured <a href=x>here</a>.<p>Then sun&#33;"
ARTICLE_TEXT = "Big news\nIt rained & poured here.\nThen sun!"
NAV_LINKS_HTML = (
    "<ul><li><a href=a>Home</a><li><a href=b>Sport</a><li><a href=c>Weather</a></ul>"
)
BOILERPLATE_HTML = (
    "<p>" + "A remark that is far longer than the story itself. " * 9 + "</p>"
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<aside>{BOILERPLATE_HTML}</aside></main><footer>{BOILERPLATE_HTML}</footer>",
    "named": f'<div id="cookieNotice">{BOILERPLATE_HTML}</div><div class="post">{ARTICLE_HTML}</div>'
    f'<div class="comments"><article>{BOILERPLATE_HTML}</article></div>',
    "unnamed": f"<div><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>Imprint</div></div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Imprint</table>",
    "clutter inside": f'<article><div class="ad">Buy</div>{ARTICLE_HTML}<form>Join <input></form>'
    f"<script>x = '</p>'</script><div>{NAV_LINKS_HTML}</div><p hidden>No</p><!-- <p>no --></article>",
    "misnamed wrapper": f'<form><div class="sidebar-layout"><div>{ARTICLE_HTML}</div></div></form>',
    "sections": "<div><section><h2>Big news</h2><p>It rained &amp; poured here.</p></section>"
    "<section><p>Then sun!</section></div>",
    "article header": "<article><header><h1>Big news</h1></header><div><p>It rained &amp; poured"
    " here.<br>Then sun!</div></article>",
    "styled": '<div><h2 class="section-header">Big news</h2><p>It rained &amp; poured here.'
    '<pre>Then <span class="comment">sun!</span></pre></div>',
    "site name in a wrapper": f"<div><h1>Site</h1><div>{ARTICLE_HTML}</div><div>Imprint</div></div>",
    "site name alone": '<div><h1>The Daily Made-Up</h1></div><div class="text has-comments">'
    + ARTICLE_HTML.replace("h1>", "h2>"),
    "bare": f"<title>Tab</title><style>p{{}}</style>{ARTICLE_HTML}",
    "quoted brackets": f"""<div data-x="a>b" class='post'>{ARTICLE_HTML}</div><svg/><![x]>""",
    "cut off": ARTICLE_HTML + "<a b='" * 100_000,
    "deep": "<div><span>" * 20_000 + "</i>" * 20_000 + f"<div>{ARTICLE_HTML}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_single_page(layout):
    assert (
        PageOutline(f"<html><body class=has-nav>{LAYOUTS[layout]}").main_text()
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extraction_by_path_excludes_boilerplate(layout):
    outline = PageOutline(LAYOUTS[layout])
    assert outline.main_text([outline.best_path()]) == ARTICLE_TEXT


def test_excludes_bare_text_sibling_of_unnamed_sections():
    page = "<div><div><p>The much longer first part</div><div><p>End</div><div>Imprint</div></div>"
    assert PageOutline(page).main_text(["div>div"]) == "The much longer first part\nEnd"


def test_invalid_character_reference_becomes_replacement_character():
    assert PageOutline(f"a&#{'9' * 5000};&#00000000066;").main_text() == "a\ufffdB"


def test_main_text_includes_lists_tables_and_standalone_links():
    page = "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table><p><a>e</a></p>f</article>"
    assert PageOutline(page).main_text() == "a\nb\nc\nd\ne\nf"


@pytest.mark.parametrize("large_scale", [False, True])
def test_host_consensus_corrects_extraction_of_short_articles(
    spark, request, large_scale
):
    if large_scale:
        request.getfixturevalue("tiny_tasks")
    rng, rows, expected = random.Random(7), [], []
    for page_id in range(150):
        host = max(page_id // 5 - 10, 0)
        main_class, other_class = ("x", "y") if host % 2 else ("y", "x")
        text = corpus.prose(rng, 200 if page_id % 5 else 5)
        page = f'<div class="{main_class}-{page_id}"><p>{text}</div><div class="{other_class}-1">{BOILERPLATE_HTML}</div>'
        assert (PageOutline(page).main_text() == text) == bool(page_id % 5)
        rows.append((page_id, f"https://Host{host}.example:8080/{page_id}", page))
        expected.append((page_id, text))
    pages_df = make_dataframe(spark, PAGES_SCHEMA, rows)

    assert dict(find_consensus_paths(pages_df).collect())["host0.example"] == [
        "div.y-",
        "div.x-",
    ]
    assert_rows_equal(with_main_text(pages_df).select("page_id", "text"), expected)


@pytest.mark.parametrize("large_scale", [False, True])
def test_finds_consensus_for_each_template_on_a_host(spark, request, large_scale):
    if large_scale:
        request.getfixturevalue("tiny_tasks")
    rng, rows, expected = random.Random(8), [], []
    for page_id in range(100):
        template_id = page_id // 5
        is_short = page_id % 5 < 2
        text = corpus.prose(rng, 5 if is_short else 200)
        page = f"<div class=text{template_id}><p>{text}</div><div class=box{template_id}>{BOILERPLATE_HTML}</div>"
        assert (PageOutline(page).main_text() != text) == is_short
        rows.append((page_id, f"https://blogs.example/{page_id}", page))
        expected.append((page_id, text))
    # Consensus also corrects a duplicate row, but not the same HTML on a host with no consensus.
    rows += [rows[0], (100, "https://other.example/", rows[0][2])]
    expected += [expected[0], (100, PageOutline(BOILERPLATE_HTML).main_text())]
    pages_df = make_dataframe(spark, PAGES_SCHEMA, rows)

    assert_rows_equal(with_main_text(pages_df).select("page_id", "text"), expected)
    paths_df = find_consensus_paths(pages_df)
    assert [(host, len(paths)) for host, paths in paths_df.collect()] == [
        ("blogs.example", 40)
    ]
    assert_rows_equal(
        with_main_text(pages_df, paths_df).select("page_id", "text"), expected
    )


def test_keeps_all_sections_when_most_host_articles_have_one(spark):
    rng, rows, expected = random.Random(9), [], []
    for host, (tag, attrs) in enumerate(
        [("section", ""), ("div", " class=part"), ("div", "")]
    ):
        for lengths in [[200]] * 4 + [[150, 200, 100], [5, 200]]:
            texts = [corpus.prose(rng, num_words) for num_words in lengths]
            sections = "<div class=ad>Buy</div>".join(
                f"<{tag}{attrs}><p>{t}</{tag}>" for t in texts
            )
            other_post = f"<div class=post-2><{tag}{attrs}><p>Next</{tag}></div>"
            page = f"<div class=post-1>{sections}</div>{other_post}"
            expected.append((len(rows), "\n".join(texts)))
            rows.append((len(rows), f"https://host{host}.example/", page))
    # This page votes for the consensus path, but single-page extraction keeps only its first section.
    page = f"<div class=post-1><section>{ARTICLE_HTML}</section><section><p>End</section></div>"
    expected.append((len(rows), f"{ARTICLE_TEXT}\nEnd"))
    rows.append((len(rows), "https://host0.example/", page))
    assert_rows_equal(
        with_main_text(make_dataframe(spark, PAGES_SCHEMA, rows)).select(
            "page_id", "text"
        ),
        expected,
    )


def test_preserves_edge_case_pages_without_shuffle(spark):
    long_text = "word " * 300_000 + "end"
    cases = [
        (None, None, None, ""),
        (1, "http://a.example", "", ""),
        (
            2,
            "http://a.example",
            f"<nav>{NAV_LINKS_HTML}</nav><footer>Imprint</footer>",
            "",
        ),
        (3, "no url", "just\ttext", "just text"),
        (4, None, ARTICLE_HTML, ARTICLE_TEXT),
        *[(5, "http://a.example", f"<article>{ARTICLE_HTML}", ARTICLE_TEXT)] * 2,
        (6, "http://a.example", f"<div><p>{long_text}<![x]><", f"{long_text}<"),
    ]
    pages_df = corpus.with_conflicting_columns(
        make_dataframe(spark, PAGES_SCHEMA, [case[:3] for case in cases])
    )
    extracted_df = with_main_text(pages_df)
    assert "hashpartitioning" not in corpus.get_physical_plan(extracted_df)
    assert_rows_equal(corpus.check_and_drop_conflicting_columns(extracted_df), cases)
    assert with_main_text(make_dataframe(spark, PAGES_SCHEMA, [])).collect() == []


def test_main_texts_job_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page in jobs.read_corpus_table(spark, sample_dir, "pages").collect():
        article = re.search("(?s)<article>(.*)</article>", page.html)[1]
        blocks = (
            " ".join(html.unescape(b).split()) for b in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows_equal(jobs.main_texts(spark, sample_dir), expected)
