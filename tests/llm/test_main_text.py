"""Test main text extraction on synthetic pages with known article content."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from evenstep.llm.main_text import BlockThresholds, extract_text
from evenstep.llm.queries import page_texts
from tests.llm.corpus import collect_sorted_by_id, table

PAGES_SCHEMA = "page_id bigint, url string, html string"
PROSE = (
    "The river rose in the night, and by dawn it was over the lower road. " * 4
).strip()
OTHER_PROSE = PROSE.replace("river", "flood")
KEYWORDS = "cheap flights hotels cars deals offers tickets bargains cruises tours insurance visas"
LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/n>All the news of the day</a></ul>"
ARTICLE_HTML = f"<h1>Title</h1><p>{PROSE}</p><p>{PROSE}</p>"
ARTICLE_BLOCKS = ["Title", PROSE, PROSE]
FRAGMENTS = "<p> </p> <![x <!-- <a </div> <article> &#x & < > a <br> </".split()

CASES = {
    "references and white space": (
        "<article><h1> A &amp;amp; B&nbsp;&#233; </h1><p>x<b>y</b>\n\tz<br>w<br> <br>v &lt;p&gt;",
        ["A &amp; B é", "xy z w", "v <p>"],
    ),
    "furniture around and inside an article": (
        f"""<title>T</title><script>var p = "</p>{OTHER_PROSE}"</script><header><h1>Site</h1></header>
        <div>{OTHER_PROSE}</div><main><article class="post tag-social"><header><h1>Title</h1><p>By me
        </header><p>{PROSE}<span class=ad>Buy</span><div class="ad-slot">{OTHER_PROSE}</div><p>Short.
        <aside>{OTHER_PROSE}</aside><p>{KEYWORDS}<form><p>{OTHER_PROSE}</form><p hidden>{OTHER_PROSE}<!-- {OTHER_PROSE} -->
        {LINKS_HTML}<section id=userComments><article><p>{OTHER_PROSE}</article></section></article></main>
        <footer>{OTHER_PROSE}</footer>""",
        ["Title", PROSE, "Short.", KEYWORDS],
    ),
    "short blocks follow their neighbours where nothing is marked": (
        f"""<div>Welcome</div>{LINKS_HTML}<div>Today</div>{LINKS_HTML}<h2>Title</h2><div><p>{PROSE}<p>Between.
        <p>{OTHER_PROSE}<p>The end.</div><div>Imprint</div><div>{KEYWORDS}</div>""",
        ["Title", PROSE, "Between.", OTHER_PROSE, "The end."],
    ),
    "a short block between link lists goes even in an article": (
        f"<article><p>{PROSE}</p>{LINKS_HTML}<p>More:</p>{LINKS_HTML}</article>",
        [PROSE],
    ),
    "an unclosed link ends with its block": (
        f"<div><a href=/>Home</div><p>{PROSE} <a href=/r>See here</a>.",
        [f"{PROSE} See here."],
    ),
    "a form around the whole page": (f"<form><main><p>{PROSE}</main></form>", [PROSE]),
    "a wrapper that is named like furniture": (
        f"<div class=content-sidebar><h1>Title</h1><p>{PROSE}<div class=sidebar>{OTHER_PROSE}",
        ["Title", PROSE],
    ),
    "a listing stays among unmarked paragraphs, and notices around them go": (
        f"""<div>We use cookies. {OTHER_PROSE}</div><div>{OTHER_PROSE[:90]}</div><div><h1>Title</h1><p>{PROSE}
        <p>{KEYWORDS}</div><div>© {OTHER_PROSE}</div>""",
        ["Title", PROSE, KEYWORDS],
    ),
    "a heading starts the unmarked comments, but not inside the article": (
        f"<div><p>{PROSE}<h2>Comments</h2><p>{PROSE}</div><h2>2 Comments</h2><div><p>{OTHER_PROSE}",
        [PROSE, "Comments", PROSE],
    ),
    "a language without known stop words": (
        f"{LINKS_HTML}<div><h1>川</h1><p>{'夜に川の水が増えた。' * 9}<p>終わり。</div><div>{KEYWORDS}",
        ["川", "夜に川の水が増えた。" * 9, "終わり。"],
    ),
    "comments and teasers that are article elements": (
        f"<article>{ARTICLE_HTML}<article><p>{OTHER_PROSE}</article></article><article><h3>Next</h3><p>{OTHER_PROSE}",
        ARTICLE_BLOCKS,
    ),
    "a teaser is the only article element": (
        f"<div>{ARTICLE_HTML}</div><article><h3><a href=/n>Next</a></h3><p>{OTHER_PROSE}</article>",
        ARTICLE_BLOCKS,
    ),
    "the body in an article element of its own": (
        f"<article><h1>Title</h1><p>Lead.</p><article><p>{PROSE}<p>{OTHER_PROSE}</article></article>",
        ["Title", "Lead.", PROSE, OTHER_PROSE],
    ),
    "articles of equal standing": (
        f"<article><h2>One</h2><p>{PROSE}</article><article><h2>Two</h2><p>{OTHER_PROSE}</article>",
        ["One", PROSE, "Two", OTHER_PROSE],
    ),
    "comments in the main element that outweigh the article": (
        f"<main>{ARTICLE_HTML}<div><h2>3 Comments</h2><p>{OTHER_PROSE}<p>{OTHER_PROSE}<p>{OTHER_PROSE}</div></main>",
        ARTICLE_BLOCKS,
    ),
    "headings of comments before the title or in furniture": (
        f"""<div><p>{OTHER_PROSE[:90]}</p><h3>Comments</h3>{LINKS_HTML}</div><article><h1>Title</h1><p>Lead.
        <aside><h3>Comments</h3></aside><div><p>{PROSE}</div></article>""",
        ["Title", "Lead.", PROSE],
    ),
    "a section about responses": (
        f"<article>{ARTICLE_HTML}<section><h2 id=social-responses>Responses</h2><p>{OTHER_PROSE}</article>",
        [*ARTICLE_BLOCKS, "Responses", OTHER_PROSE],
    ),
    "highlighted code": (
        f"<article>{ARTICLE_HTML}<pre><code>x = 1 <span class=comment># one</span></code></pre></article>",
        [*ARTICLE_BLOCKS, "x = 1 # one"],
    ),
    "a listing of another tag among unmarked paragraphs": (
        f"<div>{ARTICLE_HTML}<pre>{KEYWORDS}</pre><div>{KEYWORDS}!</div><p>{OTHER_PROSE}</div>",
        [*ARTICLE_BLOCKS, KEYWORDS, OTHER_PROSE],
    ),
    "links that are the article's own words": (
        f"""<article><h1><a href=/p>Title</a></h1><p>{PROSE}<h2><a href=#s>Part</a></h2>
        <p>See <a href=/r>the annual report</a>.<p>More: <a href=/m>other stories</a><p>{OTHER_PROSE}""",
        ["Title", PROSE, "Part", "See the annual report.", OTHER_PROSE],
    ),
    "a class that states a condition": (
        f"<article class='commentary comments-open'>{ARTICLE_HTML}</article><div><p>{OTHER_PROSE}</div>",
        ARTICLE_BLOCKS,
    ),
    "furniture names within longer words": (
        f"<div>{ARTICLE_HTML}</div><ol class=commentlist><li>{OTHER_PROSE}</ol><div id=leftsidebar>{OTHER_PROSE}",
        ARTICLE_BLOCKS,
    ),
    "a notice, an advert label and hidden text in the main element": (
        f"""<main><div>We use cookies.</div><div>{ARTICLE_HTML}<div>Advertisement</div>
        <p style="DISPLAY: none">{OTHER_PROSE}<p style="visibility: hidden">{OTHER_PROSE}</div></main>""",
        ARTICLE_BLOCKS,
    ),
    "unmarked scraps": (f"<div>Welcome</div>{LINKS_HTML}<p>{KEYWORDS}<p>© Us", []),
    "nothing but furniture": (
        f"<nav>{LINKS_HTML}</nav><article></article><footer>{PROSE}",
        [],
    ),
}


@pytest.mark.parametrize("page, blocks", CASES.values(), ids=CASES)
def test_extracts_only_article_text(page, blocks):
    assert BlockThresholds().main_text(page) == "\n\n".join(blocks)


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_never_raises(fragments):
    text = BlockThresholds().main_text("".join(fragments))
    assert text == text.strip()


def test_handles_null_large_and_duplicate_pages(spark):
    large_html = "<div>" * 20_000 + f"<p>{PROSE}" * 10_000
    rows = [(1, None, None), (2, "u", ""), (2, "u", ""), (None, "u", large_html)]
    actual = collect_sorted_by_id(extract_text(table(spark, PAGES_SCHEMA, rows)))
    assert [row.text for row in actual] == ["", "", "", "\n\n".join([PROSE] * 10_000)]
    assert extract_text(table(spark, PAGES_SCHEMA, [])).collect() == []


def test_extracts_generated_articles_without_article_tags(sample):
    pages = [page["html"] for page in sample("pages")]
    extract = BlockThresholds().main_text
    num_matches = sum(
        extract(page.replace("article>", "div>")) == extract(page) for page in pages
    )
    assert num_matches >= 0.98 * len(pages)


def test_page_texts_returns_full_article_for_each_generated_page(
    spark, sample_dir, sample
):
    for row, page in zip(
        collect_sorted_by_id(page_texts(spark, sample_dir)),
        sample("pages"),
        strict=True,
    ):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(block).split() for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(" ".join(words) for words in blocks if words)
        assert tuple(row) == (page["page_id"], page["url"], text, len(text))
