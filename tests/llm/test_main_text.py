"""Main-text extraction on small made-up pages."""

import time

from tallystream.llm.main_text import main_text, with_main_text

LONG = "The story of the town is one that was told by all of them, and it is the one we know from this book."

PAGE = f"""<!DOCTYPE html><html><head><title>Title</title><style>p{{}}</style><script>var t="</p><p>no";</script></head>
<body><header><h1>Site name</h1></header><nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav><!-- ad <p>x</p> -->
<div class="cookie-notice">We use cookies and the like on this site, as it is the law in all of these places, and so on.</div>
<div class="ad">Buy it now.</div>
<article><h1>Head&shy;line &amp; more</h1><p><b>{LONG}<br><p>Short  one.
<p>Tea &lt;hot&gt; &copy 5 &euro;</p><form><p>{LONG}</p><input></form><p>End.</article>
<div id="comments"><p>{LONG}</p></div><aside><p>{LONG}</p></aside><footer><p>&copy; site</p></footer></body></html>"""


def test_only_the_article_is_left():
    assert main_text(PAGE) == f"Head\xadline & more\n{LONG}\nShort one.\nTea <hot> © 5 €\nEnd."


def test_pages_without_semantic_tags():
    page = f"<div><a href=1>One</a> <a href=2>Two</a></div><p>{LONG}</p><p>Brief.</p><p>{LONG}</p><p><a href=3>More of it</a></p>"
    assert main_text(page) == f"{LONG}\nBrief.\n{LONG}"


def test_short_articles_and_broken_pages():
    assert main_text("<article><p>Hi.</article><footer>Bye") == "Hi."
    assert main_text(f"<article><p>{LONG}<p>cut of") == f"{LONG}\ncut of"
    assert main_text(None) == main_text("") == main_text("<p") == main_text("<script>x") == ""
    assert main_text(f"<main><p>{LONG * 3000}</main>") == LONG * 3000


def test_languages_without_listed_stop_words():
    foreign = "Kaupungin vanhin silta avattiin viime viikolla uudelleen liikenteelle pitkän korjauksen jälkeen."
    link = "<p><a href=/b>Lue lisää</a></p>"
    body = f"<h2>Silta</h2>{link}<p>{foreign}</p>{link}<p>{foreign}</p><p>Loppu.</p>"
    assert main_text(f"<article>{body}</article>") == f"Silta\n{foreign}\n{foreign}\nLoppu."
    assert main_text(f"<p>{foreign}</p>{link}<p>{foreign}</p>") == f"{foreign}\n{foreign}"
    assert main_text(f"<p>{foreign}</p>") == foreign


def test_links_around_short_lines():
    link = "<p><a href=/b>Read more</a></p>"
    verse = [f"Line {i} of a short poem" for i in range(8)]
    assert main_text(f"<article>{link}{''.join(f'<p>{v}</p>' for v in verse)}{link}</article>") == "\n".join(verse)
    assert main_text(f"<article><p>{LONG}</p>{link}<p>or</p>{link}</article>") == LONG


def test_layout_names_on_wrappers():
    for name in ("content has-sidebar", "no-sidebar", "layout-sidebar-left", "social-enabled", "with-related-posts", "content-sidebar-wrap", "menu-open"):
        assert main_text(f'<div class="{name}"><p>{LONG}</p></div>') == LONG, name
        assert main_text(f'<div id="{name}"><article><p>{LONG}</p></article></div>') == LONG, name
    for name in ("sidebar", "sidebar-left", "post-comments", "comment-12", "share-buttons", "cookie-law-info-bar", "layout__sidebar", "ad-300x250"):
        assert main_text(f'<p>{LONG}</p><div class="box {name}"><p>Not this. {LONG}</p></div>') == LONG, name


def test_articles_in_regions_set_aside_by_name():
    post = f"<article><p>{LONG}</p></article>"
    other = f"<p>Another one. {LONG}</p>"
    assert main_text(f'<div class="sidebar">{post}</div>') == LONG
    assert main_text(f'<div class="related"><div class="ad">{other}</div><main><p>{LONG}</p></main></div>') == LONG
    assert main_text(f'{post}<div class="related-posts"><article>{other}</article></div>') == LONG
    assert main_text(f'<p>{LONG}</p><div id="comments"><article class="comment">{other}</article></div>') == LONG
    assert main_text(f'<aside class="sidebar">{post}</aside>') == ""


def test_end_tags_left_out():
    ad = "<{0} class=ad>Buy it now."
    for tag, around in (("p", "article"), ("li", "ul"), ("dd", "dl"), ("td", "table"), ("tr", "table"), ("tbody", "table")):
        assert main_text(f"<{around}>{ad.format(tag)}<{tag}>{LONG}<{tag}>{LONG}</{around}>") == f"{LONG}\n{LONG}", tag
    assert main_text(f"<dl>{ad.format('dt')}<dd>{LONG}</dl>") == LONG
    assert main_text(f"{ad.format('p')}<div>{LONG}</div>") == LONG
    assert main_text(f"<title>Title</title><head><meta charset=utf-8><title>Title</title><p>{LONG}") == LONG


def test_elements_inside_an_open_one_do_not_end_it():
    assert main_text(f"<ul><li class=ad><ul><li>{LONG}</ul>{LONG}<li>{LONG}</ul>") == LONG
    assert main_text(f"<table><tr class=ad><td><table><tr><td>{LONG}</table>{LONG}<tr><td>{LONG}</table>") == LONG
    assert main_text(f"<p>{LONG}<noscript><p>Turn scripts on.</p></noscript>") == LONG
    assert main_text(f"{'<div>' * 50000}<p>{LONG}") == LONG


def test_links_that_are_part_of_an_article():
    head = "<p><a href=/n>News</a></p><h1><a href=/1>Bridge opens</a></h1><p><a href=/ann>By Ann</a></p>"
    linked = f"<p><a href=/2>{LONG}</a></p><p>See <a href=/3>the whole report</a>.</p>"
    links = f"<ul><li><a href=/4>{LONG}</a></li><li><a href=/5>Other news</a></li></ul>"
    assert main_text(f"<article>{head}{linked}{links}</article>") == f"Bridge opens\n{LONG}\nSee the whole report."
    assert main_text(f"<article><p>{LONG}</p><nav>{linked}</nav></article>") == LONG


def test_names_of_subjects_inside_an_article():
    for name in ("share-price", "notice-of-appeal", "social-history", "menu-of-the-day"):
        assert main_text(f'<article><p>{LONG}</p><p class="{name}">Up by 3%.</p></article>') == f"{LONG}\nUp by 3%.", name
    for name in ("related-posts", "share-buttons", "newsletter-signup", "post-comments", "ad"):
        assert main_text(f'<article><p>{LONG}</p><div class="{name}"><p>{LONG}</p></div></article>') == LONG, name


def test_formulas_stay():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x=2</annotation></semantics></math>"
    assert main_text(f"<article><p>So {formula} holds.</p></article>") == "So x=2 holds."


def test_broken_pages_take_linear_time():
    for page in ("<b>" * 150_000 + "</i>" * 150_000, "<p " * 300_000, "<i><article>" + "<b>" * 150_000 + "</i>" * 150_000):
        began = time.process_time()
        assert main_text(f"<p>{LONG}</p>{page}") == LONG
        assert time.process_time() - began < 15, page[:12]


def test_rows_keep_their_columns(spark):
    pages = spark.createDataFrame([(1, PAGE), (1, PAGE), (2, None)], "page_id long, html string")
    rows = with_main_text(pages).collect()
    assert [r.page_id for r in rows] == [1, 1, 2] and rows[0].text == rows[1].text and rows[2].text == ""
    assert with_main_text(pages.limit(0)).count() == 0
