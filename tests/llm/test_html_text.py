import os
import re
from html import unescape

import pytest

from vitrine.llm import jobs
from vitrine.llm.html_text import extract_text, main_text

# Made up for the tests.
PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<div id="content"><h1>Heading</h1><p>First,   with &amp; &lt;b&gt;<br>and <a href=x title="a>b">a link</a>, long enough to count.
<p>Second paragraph, also long enough, with commas, and more.</p><ul><li>One item<li>Another item</ul>
<table><tr><td>Cell<td>Next cell</table></div>
<div class="comments"><p>Great post, I like it, really, very much so, thanks a lot.</p></div>
<aside><p>Read this too, it is good, and long, and new.</p></aside><form><label>Mail</label></form>
<script>var x = "<p>no</p>";</script><footer>&copy; Site</footer></body></html>"""


def test_article_without_boilerplate():
    assert main_text(PAGE).split("\n") == [
        "Heading",
        "First, with & <b> and a link, long enough to count.",
        "Second paragraph, also long enough, with commas, and more.",
        "One item",
        "Another item",
        "Cell",
        "Next cell",
    ]


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("<", "<"),
        ("plain text", "plain text"),
        ("<nav>menu</nav>", ""),
        ("<p>cut off in a ta", "cut off in a ta"),
        ("<article><p>cut off in a <foot", "cut off in a"),
        ("<article><p>open quote <a href=\"x>link</a></article>", "open quote link"),
        ("<article><section><p>a, b, c</p></section><section><p>d</p></section></article>", "a, b, c\nd"),
        ("<div>" * 50_000 + "deep" + "</div>" * 50_000, "deep"),
        ("<p>" + "word, " * 50_000, ("word, " * 50_000).strip()),
    ],
)
def test_odd_pages(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("name", ["content has-sidebar", "post no-comments", "layout-sidebar", "nav-offset", "share"])
def test_article_in_an_element_named_after_boilerplate(name):
    article = "A long enough sentence, with a comma, of the article. " * 5
    rest = "<div class='sidebar'><p>Other news, of the day, to read.</p></div><div class='comments'><p>Thanks, I like it a lot.</p></div>"
    assert main_text(f"<div class='{name}'><div><p>{article}</p></div>{rest}</div><p>Imprint</p>") == article.strip()


def test_long_discussion_is_not_the_article():
    thread = "<p>I do not agree, not at all, with what was said here.</p>" * 8
    page = f"<div><p>The article is short, but it is one, with commas, and sense.</p></div><div class='comments'>{thread}</div>"
    assert main_text(page) == "The article is short, but it is one, with commas, and sense."


@pytest.mark.parametrize("name", ["sidebar", "cookie-notice", "comments", "newsletter"])
@pytest.mark.parametrize("times", [1, 100])
def test_boilerplate_of_any_length(name, times):
    other = f"<div class='{name}'>" + "<p>Other words, of any kind, that nobody wrote for the article.</p>" * times + "</div>"
    article = "The article itself is a single sentence, with a comma."
    assert main_text(f"{other}<div><p>{article}</p></div>") == article
    assert main_text(f"<div><p>{article}</p></div>{other}") == article
    assert main_text(f"<div class='layout-sidebar'><div><p>{article}</p></div>{other}</div><p>© A company, all rights reserved") == article
    assert main_text(other) == ""


def test_comments_in_articles_of_their_own():
    comments = "<article class='comment'><p>I do not agree, not at all, with what was said.</p></article>" * 9
    article = "<article><p>Short text.</p></article>"
    assert main_text(f"{article}{comments}") == "Short text."
    assert main_text(f"{article}<div id='comments'>{comments}</div>") == "Short text."


def test_all_parts_of_an_article():
    long = "A long enough sentence, with a comma, of the article. " * 5
    one, end = f"<p>{long}</p>", "<p>The end.</p>"
    want = f"{long.strip()}\n{long.strip()}\nThe end."
    assert main_text(f"<section>{one}</section><section>{one}</section><section>{end}</section>") == want
    assert main_text(f"<div><div>{one}</div><div>{one}</div><div>{end}</div></div>") == want
    assert main_text(f"<article>{one}</article><article>{one}</article><article>{end}</article>") == want
    assert main_text(f"<main><article>{one}{one}</article><section>{end}</section></main>") == want
    assert main_text("<p>So <math><mi>a</mi><mo>=</mo><mn>1</mn></math> holds.") == "So a=1 holds."


def test_columns_of_any_name(corpus_spark):
    pages = corpus_spark.createDataFrame([(1, "<p>a", "b"), (1, None, "b")], "page_id long, html string, text string")
    assert [r.t for r in pages.withColumn("t", extract_text(pages.html)).collect()] == ["a", ""]


def test_job_finds_the_articles(corpus_spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    pages = {r.page_id: r.html for r in corpus_spark.read.parquet(f"{folder}/pages.parquet").collect()}
    for row in jobs.page_texts(corpus_spark, folder).collect():
        article = re.search(r"<article>(.*?)(</article>|$)", pages.pop(row.page_id), re.DOTALL)[1]
        blocks = [" ".join(unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert row.text == "\n".join(filter(None, blocks))
        assert row.n_chars == len(row.text)
    assert not pages
