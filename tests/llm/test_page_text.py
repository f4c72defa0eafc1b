import html
import re

import pytest
from corpus import rows_of

from promolens.llm import jobs
from promolens.llm.page_text import Page, main_text

# Made-up pages of one host; the third has more comments than article.
PAGE = """<!doctype html><html><head><title>T</title><style>p {{}}</style></head><body>
<header><a href="/">Home</a></header><nav><ul><li>News</li></ul></nav><div class="cookie-notice">We use cookies</div>
<div class="post" id="post-{n}"><h1>Title &amp; {n}</h1><p>First   <b>bold</b>
words of {n}.<p>Second&nbsp;one &lt;here&gt;.</p><script>if (a < b) {{ "</p>" }}</script><div class="ad-slot">Buy!</div></div>
<div class="discussion">{comments}</div><aside>Links</aside><form><p>Mail</p></form><footer>(c)</footer></body></html>"""


def test_articles_without_their_surroundings(spark):
    sources = [PAGE.format(n=n, comments="<p>" + "I disagree. " * 40 + "</p>" if n == 3 else "") for n in (1, 2, 3, 4)]
    sources += [None, "", "<p>unclosed <b>text", "<div>" * 3000 + "deep", "plain &amp; simple"]
    rows = [(i, "http://a.org/x" if i < 4 else None, s, "mine") for i, s in enumerate(sources)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in main_text(pages).collect()}
    for i in range(4):
        assert got[i] == f"Title & {i + 1}\nFirst bold words of {i + 1}.\nSecond one <here>."
    assert [got[i] for i in range(4, 9)] == ["", "", "unclosed text", "deep", "plain & simple"]
    assert main_text(pages.limit(0)).count() == 0


def own_text(source):
    page = Page.read(source)
    return page.text(page.vote())


@pytest.mark.parametrize("opened, closed", [
    ('<html class="header-fixed"><body>', "</body></html>"),
    ('<body><div class="content has-sidebar">', "</div></body>"),
    ('<body><main class="with-nav"><article class="no-comments">', "</article></main></body>"),
    ('<body><div class="comments-open"><div id="search-page">', "</div></div></body>"),
])
def test_classes_that_describe_the_layout_hide_no_article(opened, closed):
    source = f'{opened}<nav>Home</nav><h1>Title</h1><p>{"Long text. " * 20}</p><div class="sidebar">Links</div>{closed}'
    assert own_text(source) == "Title\n" + ("Long text. " * 20).strip()


def test_comments_longer_than_the_article_stay_out():
    # Made-up comments.
    comments = "<article class='comment'><p>" + "I disagree. " * 90 + "</p></article>"
    assert own_text(f"<body><article><h1>Title</h1><p>Short text.</p></article><div class='comments'>{comments}</div></body>") == "Title\nShort text."
    assert own_text(f"<body><article><h1>Title</h1><p>Short text.</p>{comments}</article></body>") == "Title\nShort text."


def test_an_advert_longer_than_the_article_stays_out():
    assert own_text(f"<body><div class='ad'>{'Buy! ' * 50}</div><article><h1>Title</h1></article></body>") == "Title"


def test_a_page_with_little_text_follows_its_host():
    # Made-up comments.
    page = '<body><div class="content has-sidebar"><p>{}</p></div><div class="comments"><p>{}</p></div></body>'
    path = Page.read(page.format("Long text. " * 20, "Yes.")).vote()
    assert Page.read(page.format("Short text.", "I disagree. " * 20)).text(path) == "Short text."


@pytest.mark.parametrize("opened, closed", [
    ("<article>", "<div class='share'>Share</div></article>"), ("<main>", "<div class='share'>Share</div></main>"), ("<div class='post'>", "</div>"),
])
def test_headings_and_sections_beside_the_largest_container_stay(opened, closed):
    body = "Long text. " * 30
    source = f"<body><nav>Home</nav>{opened}<h1>Title</h1><div class='lead'>Lead</div><div class='content'><p>{body}</p></div><section>End</section>{closed}</body>"
    assert own_text(source) == f"Title\nLead\n{body.strip()}\nEnd"


def test_another_article_is_not_added():
    source = f"<body><main><article><h1>Title</h1><div>{'Long text. ' * 30}</div></article><article>Next story</article></main></body>"
    assert own_text(source) == "Title\n" + ("Long text. " * 30).strip()


@pytest.mark.parametrize("part", [
    '<section id="social-history"><p>{0}</p></section>', '<h2 id="search">{0}</h2>', '<header><h1>{0}</h1></header>', '<p class="notice">{0}</p>',
])
@pytest.mark.parametrize("around", ["article", "main"])
def test_no_word_hides_a_part_of_an_article(part, around):
    body = ("Long text. " * 30).strip()
    source = f"<body><header>Site</header><{around}>{part.format('One part.')}<div><p>{body}</p></div></{around}></body>"
    assert own_text(source) == f"One part.\n{body}"


def test_given_pages_against_their_article_element(spark, small_root, odd_root):
    for root in (small_root, odd_root):
        source = {r["page_id"]: r["html"] or "" for r in rows_of(spark, root, "pages")}
        compared = 0
        for r in jobs.article_texts(spark, root).collect():
            articles = re.findall(r"(?s)<article\b[^>]*>(.*?)</article>", source[r.page_id])
            if len(articles) == 1:
                inner = re.sub(r"(?s)<(script|style|aside|nav|form|footer)\b.*?</\1>", "", articles[0])
                blocks = [" ".join(html.unescape(re.sub(r"<[^>]+>", "", b)).split()) for b in re.split(r"</?(?:p|h\d|div|li|ul|ol|blockquote|pre|section)\b[^>]*>", inner)]
                assert r.text == "\n".join(b for b in blocks if b), source[r.page_id]
                compared += 1
        assert compared > 0
