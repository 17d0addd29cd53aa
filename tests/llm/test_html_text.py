"""Main texts of small pages."""

import pytest

from ludex.llm.html_text import extract_main_text, main_text

LONG = "A sentence that is long enough to count as text of an article, said twice. " * 2
BESIDE = [
    "<nav><ul><li><a href='/a'>Menu</a></li></ul></nav>", "<header>Site</header>", "<aside>Aside</aside>", "<div class='ad'>Buy <div>now</div></div>",
    "<form><input name=q>Find</form>", "<div id=\"cookie-notice\">We use cookies</div>", "<!-- note -->", "<script>var t='<p>no</p>';</script>",
    "<section class='comments'><article><p>First!</p></article></section>", "<footer>&copy; 2024</footer>", "<style>p{}</style>",
]


@pytest.mark.parametrize("beside", BESIDE)
def test_leaves_out_what_is_beside_the_article(beside):
    page = f"<html><head><title>T</title></head><body>{beside}<article><h1>Head</h1><p>One  <b>t</b>wo &amp;\n&eacute;<br>three<p>x</p>{beside}<p>y</article>{beside}</body></html>"
    assert main_text(page) == "Head One two & é three x y"


@pytest.mark.parametrize("name", ["search", "comments", "navigation", "related", "share"])
def test_ids_of_headings_and_sections_are_link_targets(name):
    assert main_text(f"<article><p>x</p><h2 id='{name}'>Head</h2><p>y</p></article>") == "x Head y"
    section = main_text(f"<article><p>x</p><section id='{name}'><p>z</p></section></article>")
    assert section == ("x" if name == "comments" else "x z")


def test_runs_of_links_at_the_ends_of_an_article():
    link = "<p><a href='/x'>Link</a></p>"
    assert main_text(f"<article>{link * 4}<p>x</p>{link * 4}<p>y</p>{link * 4}</article>") == "x Link Link Link Link y"
    assert main_text(f"<article>{link * 2}<p>x</p>{link * 2}</article>") == "Link Link x Link Link"
    assert main_text(f"<article>{link}</article>") == "Link"


def test_pages_without_an_article_element():
    menu = "".join(f"<div><a href='/{i}'>Link {i}</a></div>" for i in range(9))
    assert main_text(f"<body>{menu}<div>{LONG}</div><div>{LONG}</div>{menu}</body>") == " ".join((LONG * 2).split())


def test_tables_and_lists_inside_a_page_without_an_article_element():
    menu = "".join(f"<div><a href='/{i}'>Link {i}</a></div>" for i in range(9))
    table = "<table>" + "".join(f"<tr><td>{i}</td><td>{i * i}</td></tr>" for i in range(9)) + "</table>"
    links = "<ul>" + "<li><a href='/x'>Source</a></li>" * 5 + "</ul>"
    numbers = " ".join(f"{i} {i * i}" for i in range(9))
    expected = " ".join(f"{LONG} {numbers} {LONG} {'Source ' * 5} {LONG}".split())
    assert main_text(f"<body>{menu}<p>{LONG}</p>{table}<p>{LONG}</p>{links}<p>{LONG}</p>{menu}</body>") == expected


@pytest.mark.parametrize("page", [
    "<div class='content has-sidebar'><article><p>x y</p></article></div>", "<form id='aspnetForm'><nav>Menu</nav><article>x y</article></form>",
    "<form id='aspnetForm'><div>x y</div></form>", "<div class='widget'><main>x y</main></div>", "<p class='notice'>No<div>x y</div>",
    "<head><title>T</title><meta name=a><body>x y", "<ul><li class='ad'>Ad<li>x y</ul>", "<article><p class='notice'>Note <b>this</b><p>x y</article>",
    "<div class='site-footer'>Foot</div><article>x y</article>", "<article>x y<p class='ad'>Buy</article>",
])
def test_keeps_the_article_whatever_is_around_it(page):
    assert main_text(page) == "x y"


def test_rows(spark):
    rows = [(1, None), (2, ""), (3, "<article><p>cut sh"), (4, "plain words"), (5, "<article><p>a</p><p cla"), (6, "<" * 5000), (7, "<article>" + "<p>w</p>" * 30_000)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame([(i, h, 0) for i, h in rows], "page_id int, html string, text int")).collect()}
    assert [found[i] for i in (1, 2, 3, 4, 5)] == ["", "", "cut sh", "plain words", "a"] and len(found[7]) == 59_999
