"""Tests for extracting article text from synthetic HTML page layouts."""

from __future__ import annotations

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfscan.llm.articles import ArticleExtractor
from shelfscan.llm.html_text import extract_main_text
from shelfscan.llm.markup import TEXT, tokenize_html
from shelfscan.llm.queries import extract_page_texts
from shelfscan.llm.templates import Template
from tests.llm import corpus
from tests.llm.corpus import random_text, collect_rows

PAGES_SCHEMA = "page_id long, url string, html string"
NOTICE = random_text(-1, 120)
HTML_FRAGMENTS = "<div> </div> <p> </p> <ul> <li> <td> <nav> <h1> a b < &".split()

LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1>{links}</header><main><article><header>{title}</header>{body}<aside>{blurb}</aside>"
        "<section class=comments>{comments}</section></article></main><form><p>{notice}</form><footer>{blurb}</footer>"
    ),
    "named": (
        "<div class='page has-sidebar'><div id=menu>{links}</div><div class=post-7>{title}<div class=entry>{body}"
        "<div class=ad-slot>{blurb}</div></div></div><div id=comments>{comments}</div>"
        "<div class=cookieBar>{notice}</div></div>"
    ),
    "obscure": (
        "<div class=q>{links}</div><div class=w><div class=e>{title}<div class=r>{advert}</div>{body}<p>{notice}</p>"
        "<div class=t>{links}</div></div><div class=z>{comments}</div></div><div class=u>{blurb}</div>"
    ),
    "bare": "<div>{links}</div><div>{notice}</div><div>{title}{body}</div><div>{comments}</div><div>{blurb}</div>",
    "headed": "<div class=c1>{links}</div><div class=c2>{title}{body}<div><h3>Comments (3)</h3><p>{blurb}</div></div>",
    "table": "<table><tr><td>{links}<p>{notice}<td>{title}{body}<td>{blurb}</table>",
}


def page(layout: str, seed: int) -> tuple[str, str]:
    """Generate a page's HTML and expected article text. Some articles are shorter than the comments and the notice."""
    rng = random.Random(seed)

    def generate_text(max_words: int) -> str:
        return random_text(rng.getrandbits(32), rng.randint(3, max_words))

    title = generate_text(8)
    paragraphs = [generate_text(120) for _ in range(rng.randint(1, 7))]
    parts = {
        "title": f"<h1>{title}</h1>",
        "body": "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        "links": "<ul>"
        + "".join(
            f"<li><a href=/x>{generate_text(4)}</a>" for _ in range(rng.randint(2, 6))
        )
        + "</ul>",
        "comments": "".join(
            f"<div class=c><h4>{generate_text(3)}</h4><p>{generate_text(150)}</div>"
            for _ in range(rng.randint(0, 9))
        ),
        "advert": random_text(seed % 3, 12),
        "blurb": generate_text(15),
        "notice": NOTICE,
    }
    source = f"<html><head><title>{title}</title></head><body>{LAYOUTS[layout].format(**parts)}"
    return source, "\n".join([title, *paragraphs])


def extract_texts(pages: list[str]) -> list[str]:
    extractor = ArticleExtractor(Template([tokenize_html(source) for source in pages]))
    return [extractor.text(page_idx) for page_idx in range(len(pages))]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_from_every_layout(layout):
    pages, articles = zip(*(page(layout, seed) for seed in range(30)))
    assert extract_texts(pages) == list(articles)


def test_extracts_articles_from_host_with_multiple_layouts():
    pages, articles = zip(
        *(
            page(layout, seed)
            for seed in range(45)
            for layout in [("semantic", "named", "obscure")[seed // 15]]
        )
    )
    assert extract_texts(pages) == list(articles)


@pytest.mark.parametrize("layout", ["semantic", "named"])
@pytest.mark.parametrize("seeds", [[1], [2, 3], [4] * 5, [5] * 20 + [6, 7, 8]])
def test_extracts_articles_from_few_or_duplicate_pages(layout, seeds):
    pages, articles = zip(*(page(layout, seed) for seed in seeds))
    assert extract_texts(pages) == list(articles)


def test_template_captures_boilerplate_and_nests_repeated_classes():
    template = Template([tokenize_html(page("obscure", seed)[0]) for seed in range(30)])
    layout_class = max(template.classes, key=lambda token_class: len(token_class.roles))
    assert [role.value for role in layout_class.roles if role.kind == TEXT] == [NOTICE]
    (comment_class,) = [
        token_class for token_class in template.classes if token_class.is_record()
    ]
    assert [role.value for role in comment_class.roles if role.value] == [
        "div c",
        "h4",
        "p",
    ]
    assert (
        comment_class.nested_in[0] is layout_class
        and layout_class.roles[comment_class.nested_in[1]].value == "div z"
    )


def test_extracted_text_matches_browser_rendering():
    source = (
        "<!DOCTYPE html><article><H1 title='a>b'>Fish &amp; chips</h1><script>var a = '</p><p>no';</script>"
        "<p>one<b>two\n\t three<!-- <p>no --><br>1 < 2&nbsp;&#233;&lt;b&gt;<p hidden>no"
        "<p>fo<span style='display: none'>no</span>ur <a href=x>link</a> and more"
        "<ul><li>a<li>b</ul><svg><text>no</text></svg></i>tail</article><script>open"
    )
    assert extract_texts([source]) == [
        "Fish & chips\nonetwo three\n1 < 2 é<b>\nfour link and more\na\nb\ntail"
    ]


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<div class=ad>Buy now</div><article></article>", ""),
        ("<nav>Home</nav><footer>Imprint</footer>", ""),
        ("<form><p>All in a form</form>", "All in a form"),
        (
            "<div>Hello</div><article class='post tag-social'><p>On social media</article>",
            "On social media",
        ),
        (
            "<h1>Title</h1><div><section><h2>a</h2><p>b</section><section><h2>c</h2><p>defghijklmnop</section>",
            "Title\na\nb\nc\ndefghijklmnop",
        ),
    ],
)
def test_single_page_uses_markup_heuristics(source, text):
    assert extract_texts([source]) == [text]


def test_handles_long_and_deeply_nested_pages():
    long_text = random_text(1, 200_000)
    for source, text in [
        (long_text, long_text),
        ("<div>" * 20_000 + "deep", "deep"),
        ("x" + "<a b='" * 50_000, "x"),
    ]:
        assert extract_texts([source]) == [text]
    assert extract_texts(["&#" + "9" * 5000 + ";"]) == ["\ufffd"]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS)), min_size=1, max_size=6))
def test_template_inference_handles_malformed_html(pages):
    assert len(extract_texts(["".join(parts) for parts in pages] * 2)) == 2 * len(pages)


def test_extracts_article_element_from_shared_pages(spark):
    expected = []
    for row in corpus.read_shared_table("sf0.1", "pages"):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.sub(
                "</?b>", "", re.search("(?s)<article>(.*)</article>", row["html"])[1]
            ),
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append(
            {
                "page_id": row["page_id"],
                "url": row["url"],
                "text": text,
                "n_chars": len(text),
            }
        )
    assert (
        collect_rows(
            extract_page_texts(spark, corpus.shared_folder("sf0.1")).orderBy("page_id")
        )
        == expected
    )


def test_handles_large_host_split_into_cohorts_and_edge_case_rows(spark):
    rows = [
        (seed, f"https://hot.example/{seed}", *page("obscure", seed))
        for seed in range(150)
    ]
    rows += [
        (None, None, None, ""),
        (200, "", "", ""),
        *[(201, "no url", "<p>twice", "twice")] * 2,
    ]
    pages_df = corpus.with_conflicting_columns(
        spark.createDataFrame([row[:3] for row in rows], PAGES_SCHEMA)
    )
    actual = extract_main_text(pages_df, cohort_pages=40).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(
        ((page_id, url, text) for page_id, url, _, text in rows), key=repr
    )
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).count() == 0
