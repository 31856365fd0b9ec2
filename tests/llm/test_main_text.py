"""Article text of made-up pages."""

import time

from tablewright.llm.main_text import main_text, with_main_text

AROUND = """<html><head><title>T</title><style>p{}</style></head><body><header><a href="/">Home</a></header>
<nav><ul><li>News<li>Sport</ul></nav><div class="cookie-notice"><p>We use cookies, as everyone does, to count visits.</p></div>
%s<div class="ad">Buy this, buy that, and buy it now!</div><section id="comments"><p>First! What a long and winding comment, really.</p></section>
<form><label>Name</label></form><script>var a = "</p><p>no</p>";</script><footer>&copy; 2024</footer></body></html>"""


def test_article_only():
    article = "<article><h1>A &amp; B</h1><p>One, two,\n <b>three</b>.<br>Four.<p>Short<ul><li>x<li>y</ul></article>"
    assert main_text(AROUND % article) == "A & B\nOne, two, three. Four.\nShort\nx\ny"
    plain = "<div><h2>Title</h2><p>Some text, long enough to be the article of this page.</p><p>End.</p></div>"
    assert main_text(AROUND % plain) == "Title\nSome text, long enough to be the article of this page.\nEnd."


def test_names_do_not_cost_article_text():
    prose = "<p>A sentence, and one more clause, to make this a paragraph of the article.</p>"
    text = prose[3:-4]
    titled = f'<article><header class="entry-header"><h1>Title</h1></header>{prose}</article>'
    assert main_text(AROUND % titled) == f"Title\n{text}"
    assert main_text(AROUND % f'<div class="content has-sidebar">{prose * 4}</div>') == "\n".join([text] * 4)
    section = '<h2 id="related-work">Related work</h2><p>Brief.</p><section id="search-algorithms"><h2>Search</h2><p>Short.</p></section>'
    inner = '<div class="ad">Buy this, now!</div><div class="share-this"><a href="/">Share</a></div>'
    assert main_text(AROUND % f"<article>{prose}{section}{inner}</article>") == f"{text}\nRelated work\nBrief.\nSearch\nShort."
    assert main_text(f"<body><nav>Menu</nav><form><div>{prose * 2}</div></form></body>") == f"{text}\n{text}"
    talk = f'<section id="comments">{prose * 9}</section>'
    assert main_text(f"<body><div><h1>Title</h1>{prose}</div>{talk}</body>") == f"Title\n{text}"
    assert main_text(f"<body><article>{prose}</article>{talk}</body>") == text


def test_text_beside_the_paragraphs():
    prose = "<p>A sentence, and one more clause, to make this a paragraph of the article.</p>" * 3
    text = "\n".join([prose[3 : prose.index("</p>")]] * 3)
    head, tail = "<h1>Title</h1><p>A short lead.</p>", "<ul><li>x<li>y</ul>"
    split = f'<div>{head}<div class="text">{prose}</div>{tail}</div>'
    assert main_text(AROUND % split) == f"Title\nA short lead.\n{text}\nx\ny"
    menu = '<ul><li><a href="/1">News of the day</a><li><a href="/2">Sport and games</a></ul>'
    assert main_text(f"<body>{menu}{head}<div><div>{prose}</div></div>{menu}</body>") == f"Title\nA short lead.\n{text}"
    assert main_text(AROUND % f"<main>{head}<article>{prose}</article></main>") == f"Title\nA short lead.\n{text}"


def test_surroundings_inside_and_beside_the_article():
    prose = "<h1>Title</h1>" + "<p>A sentence, and one more clause, to make this a paragraph of the article.</p>" * 3
    text = "Title\n" + "\n".join(["A sentence, and one more clause, to make this a paragraph of the article."] * 3)
    menu = '<a href="/1">News of the day</a><br><a href="/2">Sport and games</a>'
    teaser = '<article><h2><a href="/b">Other story</a></h2><p>A teaser of it, short.</p></article>'
    pages = [
        f'<article>{prose}<div id="respond"><p>Leave a reply, if you like, below.</p></div></article>',
        f'<article>{prose}<section class="discussion"><p>First! A winding reply.</p></section></article>',
        f'<article>{prose}<div class="adsbygoogle">Buy this, now!</div></article>',
        f"<div><div>{prose}</div><div><h3>Popular</h3><ul><li>{menu}</ul></div></div>",
        f"<table><tr><td>{menu}</td><td>{prose}</td></tr></table>",
        f"<main><article>{prose}</article>{teaser}</main>",
        f"<main>{prose}{teaser}</main>",
    ]
    assert [main_text(f"<body>{page}</body>") for page in pages] == [text] * len(pages)
    paper = f'<article>{prose}<section id="discussion"><h2>Discussion</h2><p>Brief.</p></section></article>'
    assert main_text(paper) == f"{text}\nDiscussion\nBrief."
    assert main_text(f"<body>{teaser * 3}</body>") == "\n".join(["Other story\nA teaser of it, short."] * 3)


def test_malformed_pages_take_little_time():
    """Tags, comments and quotes that never end, thousands of them, nested or in a row."""
    start = time.process_time()
    assert main_text("<div>x" * 100_000) == "\n".join("x" * 100_000)
    assert len(main_text("<b>x" * 50_000 + "<hr>" * 50_000)) == 50_000
    for odd in ("<!-- ", '<a b="', "<", "&", "<script>", "<span class=ad>x", "</x></b><i>", "<li><p>x"):
        main_text("<p>text</p>" + odd * 50_000)
    assert main_text("<p>text</p><!-- " * 50_000) == "text"
    assert time.process_time() - start < 30


def test_odd_pages(spark):
    pages = [(1, "u", None, 1), (2, None, "", 1), (3, "u", "just text", 1), (4, "u", "<p>unclosed <i>markup", 1), (5, "u", "<nav>menu</nav>", 1)]
    pages += [(6, "u", "<p>" + "word " * 100_000, 1), (6, "u", "<br><", 1)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, text int")
    found = [r.text for r in with_main_text(frame).collect()]
    assert found[:5] == ["", "", "just text", "unclosed markup", ""]
    assert len(found[5]) == 499_999 and found[6] in ("", "<")
    assert with_main_text(frame.limit(0)).count() == 0
