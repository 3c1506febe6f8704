from __future__ import annotations

import pytest

from storelens.llm.html_text import align, extract_pages, fold, read_page

# A made-up site: each page has its own menu, an advert, comments and one notice that never changes.
PAGE = """<html><head><title>t</title><style>p{{}}</style></head><body><nav><ul>{menu}</ul></nav><header>Site</header>
<div class="ad">Buy {n}</div><article><h1>Title {n}</h1><p>First &amp; <b>bold</b>\n text {n}<p>Second&nbsp;part<br>after {n}</p>
<p>All rights noted.</p><form>mail <input></form></article><div id="comments"><p>Nice {n}</p></div>
<script>var a="</p>";</script><footer>f {n}</footer></body></html>"""


def test_main_text(spark):
    rows = [(i, "http://news.example.org/%d" % i, PAGE.format(n=i, menu="<li><a>m</a></li>" * (i + 1))) for i in range(6)]
    rows += [(10, None, None), (11, "no url", ""), (12, "http://other.example.org/", "<p>Plain <i>words</i>"), (13, "x://", "a < b")]
    got = {r.page_id: r for r in extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    for i in range(6):
        assert got[i].text == f"Title {i}\nFirst & bold text {i}\nSecond part\nafter {i}"
        assert got[i].n_chars == len(got[i].text)
    assert [got[i].text for i in (10, 11, 12, 13)] == ["", "", "Plain words", "a < b"]
    assert extract_pages(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_repetition_option_and_slot():
    pages = [fold(read_page(h)[1]) for h in ("<ul><li>a<li>b</ul><p>same</p>", "<ul><li>a</ul><p>same</p><hr><div>x</div>")]
    wrapper = align(*pages)
    assert "(li # /li)+" in [shape for shape, _, _ in wrapper]
    assert [optional for shape, _, optional in wrapper if shape == "div"] == [True]


def test_title_and_lead_beside_the_body_stay(spark):
    inner = "<header><h1>Title {n}</h1></header><p>Lead {n}</p><div class='entry-content'><p>{body}</p></div>"
    rows = []
    for i in range(6):
        text = inner.format(n=i, body=f"long body {i} " * 40)
        rows += [(i, "http://a.example.org/", f"<body><article>{text}</article></body>"),
                 (10 + i, "http://b.example.org/", f"<body><div>{text.replace('header', 'div')}</div></body>")]
    got = extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert len(got) == 12
    for r in got:
        n = r.page_id % 10
        assert r.text == f"Title {n}\nLead {n}\n" + " ".join([f"long body {n}"] * 40)


def test_every_layout_of_a_large_host_is_read_by_its_own_template(spark):
    common = "<article><h1>{head}</h1><p>Story {n} goes <b>on</b></p></article>"
    rare = ("<main><section><h2>Dish {n}</h2><table><tr><td>Flour {n}</td></tr></table><blockquote>Cook {n}</blockquote>"
            "<h6>May contain nuts.</h6></section></main>")
    rows = [(i, common.format(n=i, head="Weather" if i % 4 else f"Title {i}")) for i in range(60)]
    rows += [(100 + i, rare.format(n=i)) for i in range(5)]
    pages = spark.createDataFrame([(i, "http://big.example.org/", html) for i, html in rows], "page_id bigint, url string, html string")
    got = {r.page_id: r.text for r in extract_pages(pages).collect()}
    for i in range(60):   # a heading that many pages share is still a heading
        assert got[i] == f"{'Weather' if i % 4 else f'Title {i}'}\nStory {i} goes on"
    for i in range(5):
        assert got[100 + i] == f"Dish {i}\nFlour {i}\nCook {i}"


def test_notice_among_plain_paragraphs_is_template(spark):
    html = "<article><h1>Title {n}</h1>{story}<p>Read our rules.</p><p>End {n}</p></article>"
    rows = [(i, "http://plain.example.org/", html.format(n=i, story="".join(f"<p>Part {i} {k}</p>" for k in range(1 + i % 3))))
            for i in range(8)]
    got = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {i: "\n".join([f"Title {i}", *(f"Part {i} {k}" for k in range(1 + i % 3)), f"End {i}"]) for i in range(8)}


@pytest.mark.parametrize("page", [
    "<body class='no-sidebar'>{}</body>",
    "<body><article class='post comments-open'>{}</article></body>",
    "<body><form action='/'><nav>Menu</nav>{}</form></body>",
    "<body><div class='page-wrapper has-sidebar ad'><main>{}</main></div><div class='comment-list'>Nice</div></body>",
    "<body><header><h1>Site</h1></header>{}<div id='site-footer'>Imprint</div></body>"])
def test_names_do_not_empty_a_page(spark, page):
    body = "<h1>Title</h1><div class='social-history'><p>The guilds met here.</p></div><p>They left in spring.</p>"
    df = spark.createDataFrame([(1, "http://a.example.org/", page.format(body))], "page_id bigint, url string, html string")
    assert extract_pages(df).first().text == "Title\nThe guilds met here.\nThey left in spring."


def test_long_pages_repeated_rows_and_other_columns(spark):
    story = "".join(f"<p>Part {i}</p>" for i in range(20_000))
    rows = [(1, "u", f"<article>{story}</article>", "x", 3)] * 2
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string, host int")
    assert [r.text for r in extract_pages(df).collect()] == ["\n".join(f"Part {i}" for i in range(20_000))] * 2
