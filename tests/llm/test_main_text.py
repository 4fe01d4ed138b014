import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import in_order, generate_text, read_sample_rows
from tickloom.llm import jobs
from tickloom.llm.main_text import main_text

A = generate_text(1, 40)
B = generate_text(2, 50)
C = generate_text(3, 30)
NOISE = generate_text(4, 25, "south")
MENU = "<ul>" + '<li><a href="/x">Some section</a>' * 5 + "</ul>"
PARAGRAPHS = f"<p>{A}</p><p>So.</p><p>{B}</p>"
BODY = f"<h1>Title</h1>{PARAGRAPHS}"
ARTICLE = f"Title\n{A}\nSo.\n{B}"
HTML_FRAGMENTS = "<p> </p> <div> </div> <a> </a> <li> <h1> <tr> <td> <article> <nav> <br> </b> < x & <h2>Comments</h2>".split()

PAGES = {
    "semantic tags": f"""<header><h1>Site</h1>{NOISE}</header><nav>{MENU}</nav><main><article>{BODY}
        <footer>{NOISE}</footer></article><aside><p>{NOISE * 9}</aside></main><footer>{NOISE}</footer>""",
    "class names": f"""<div id=topMenu>{NOISE}</div><div class="page has-sidebar"><div class=post>{BODY}</div>
        <div class=comment-list><p>{NOISE * 30}<p>{NOISE}</div></div><p class=cookie_notice>{NOISE}""",
    "no hints": f"""<div>{MENU}</div><div>{NOISE}</div><div>{BODY}</div><div><p>{NOISE}</p></div>
        <div><div><b>Name</b><p>{NOISE * 6}</p></div><div><b>Name</b><p>{NOISE}</p></div></div>""",
    "table layout": f"<table><tr><td>{MENU}<td><h1>Title</h1>{A}<br><br>So.<br>{B}<td>{NOISE}<tr><td>{NOISE}</table>",
    "divs as paragraphs": f"<div><h1>Title</h1><div>{A}</div><div>So.</div><div>{B}</div></div><div>{NOISE}</div>",
    "divs of many classes": f"""<div>{NOISE}</div><div><div class=a><h1>Title</h1></div><div class=b>{A}</div>
        <div class=c>So.</div><div class=d><p>{B}</p></div></div><div>{NOISE}</div>""",
    "a div among paragraphs": f"<div><h1>Title</h1><div>{A}</div><p>So.<div>Buy now</div><p>{B}</div><p>{NOISE}",
    "title apart": f"<div><h1>Title</h1></div><div><p>{A}<p>So.<p>{B}</div><div>{NOISE}</div>",
    "split by an advert": f"""<div><div class=t><h1>Title</h1><p>{A}</div><div class=x>{NOISE}</div>
        <div class=t><p>So.<p>{B}</div></div>""",
    "interruptions": f"""<article><header><h1><a href=#>Title</a></h1></header><div><p>{A}</p></div>{MENU}
        <div class=ad>{NOISE}</div><p>So.<form><label>{NOISE}</label></form><p hidden>{NOISE}<p>{B}</p>
        <section><article><p>{NOISE * 5}</p></article></section></article>""",
    "wrapped in a form": f"<form><div>{MENU}</div><div>{BODY}</div></form>",
    "a lesser title in a form": f"<form><div>{MENU}</div><div><h2>Title</h2>{PARAGRAPHS}</div></form>",
    "a wrapper named after the sidebar": f"""<div class=content-sidebar-wrap><article><h2>Title</h2>{PARAGRAPHS}
        </article><aside><p>{NOISE}</aside></div>""",
    "a body named after its buttons": f"<article><h1>Title</h1><div class='entry share-on'>{PARAGRAPHS}</div>",
    "a blog as a widget": f"""<div class="widget Blog"><h3>Title</h3><div class=post-body>{PARAGRAPHS}</div></div>
        <div class=widget><p>{NOISE}<p>{NOISE}</div>""",
    "a lesser title apart": f"<div>{MENU}</div><div><h2>Title</h2><div>{PARAGRAPHS}</div></div><div>{NOISE}</div>",
    "the site's name as headline": f"<div><h1>Site</h1></div><div>{MENU}</div><div><h2>Title</h2>{PARAGRAPHS}</div>",
    "comments under a heading": f"<div>{BODY}</div><div><h3>3 Comments</h3><p>{NOISE * 40}<h4>Name</h4>{NOISE}</div>",
    "comments within the article": f"<article>{BODY}<div><h2>Reader comments (1)</h2></div><p>{NOISE}</article>",
    "pointers within the article": f"""<article><h1>Title</h1>{A}<div><h3>Related posts</h3><p>{NOISE}</div>So.
        <p>{B}<h3>Related</h3>{MENU}</article>""",
    "names written as one word": f"<div>{BODY}<p class=cookiebar>{NOISE}<ol class=commentlist><li>{NOISE}</ol></div>",
    "a commentary": f"<article><h1>Title</h1><div class=commentary>{PARAGRAPHS}</div></article>",
    "labels and properties": f"""<article><h1>Title</h1><p aria-label="On how to share">{A}<p>So.<p>{B}
        <div aria-label=Advertisement>{NOISE}</div><p aria-hidden=true>{NOISE}<p itemprop=comment>{NOISE}</article>""",
    "an unnamed column": f"<div><div class=a>{BODY}</div><div class=b><h3>About</h3><p>{NOISE}<p>{NOISE}</div></div>",
    "no boxes": f"<body><p>{NOISE}</p>{MENU}{BODY}{MENU}<p>{NOISE}</p></body>",
    "tricky markup": f"""<title>{NOISE}</title><SCRIPT>if (a<b) x="</p><p>{NOISE}"</SCRIPT ><!-- <p>{NOISE} -->
        <H1 title="a > b">Ti<i>tle</H1><P><b>{A}<br><p> \n So.\t</span><p>{B}
        <svg><text>{NOISE}</text></svg><a href="c""",
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_text(layout):
    assert main_text(PAGES[layout]) == ARTICLE


def test_decodes_html_entities_once_and_keeps_inline_link_text():
    page = f"<p>1 &lt;b&gt; &amp;amp; &#233;&#x4e2d;&nbsp; 2 < 3, <a href=x>see this</a> &#{'9' * 5000};</p>"
    assert main_text(page) == "1 <b> &amp; é中 2 < 3, see this \ufffd"


def test_handles_short_pages_ties_and_boilerplate_only_pages():
    assert (
        main_text(f"<div>{NOISE}</div><article><h1>Hi</h1><p>Hi</p></article>")
        == "Hi\nHi"
    )
    assert main_text("<div><p>one<p>two</div><div><p>six<p>ten</div>") == "one\ntwo"
    assert main_text("just text") == "just text"
    assert main_text(f"{MENU}<footer>{NOISE}</footer>") == ""
    assert (
        main_text(
            f"<div class=sidebar>{PARAGRAPHS}</div><div class=post-comments>{PARAGRAPHS}</div>"
        )
        == ""
    )
    assert main_text("<form><p>Your name<p>Your address</form>") == ""
    assert main_text(f"<form>{PARAGRAPHS}</form><footer>{NOISE}</footer>") == ""


def test_extraction_resumes_at_next_heading_after_ad():
    page = (
        f"<article>{BODY}<h2>Advertisement</h2><p>{NOISE}<h2>More</h2><p>{C}</article>"
    )
    assert main_text(page) == f"{ARTICLE}\nMore\n{C}"


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    for window in (1, 3):
        assert all(
            line and line == line.strip()
            for line in main_text(" ".join(fragments), window).splitlines()
        )


@pytest.mark.parametrize(
    "part",
    ["<", "<a b='", "<div>x", "<b>x</i>", "<!--", "<script>", "<b><div></b>", "<p a "],
)
def test_pathological_markup_parses_in_linear_time(part):
    start_time = time.process_time()
    main_text(part * 40_000)
    assert time.process_time() - start_time < 10


def test_sample_page_text_matches_article_element(spark, sample_dir):
    rows = in_order(jobs.page_texts(spark, sample_dir), "page_id")
    for page, row in zip(read_sample_rows(sample_dir, "pages"), rows, strict=True):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert row == {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }
