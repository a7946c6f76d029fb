import pytest

from trendlens.llm.html_text import extract, main_text

ARTICLE = "<article><header><h1>A &amp; B</h1></header><p>First  <b>para</b>graph\n of text.<br><p>Short.<div class='ad'>Buy now</div><p>Last one, &eacute;&#x21;</article>"
TEXT = "A & B\nFirst paragraph of text.\nShort.\nLast one, é!"


def test_article_among_everything_else():
    page = (
        "<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a='<p>no</p>';</script></head><body class='has-sidebar'>"
        "<header>Site</header><nav><ul><li><a href=/>Home</a></ul></nav><!-- <p>x</p> --><div id=cookie-notice><p>We use cookies</p></div>"
        + ARTICLE
        + "<aside>More words here</aside><form><p>Name</p></form><div class=comments><p>" + "I disagree. " * 200 + "</p></div><footer>&copy; x</footer></body></html>"
    )
    assert main_text(page) == TEXT
    assert main_text(page[: page.index("<aside>") - len("</article>")]) == TEXT  # a cut page


def test_pages_without_an_article_element():
    links = "".join(f"<div><a href='/{i}'>A link with many words {i}</a></div>" for i in range(5))
    paragraphs = "".join(f"<p>Sentence number {i} of the text.</p>" for i in range(4))
    assert main_text(f"<body>{links}<div class=content>{paragraphs}</div>{links}<p>Small print</p>") == "\n".join(f"Sentence number {i} of the text." for i in range(4))


def test_boxes_between_paragraphs_without_an_article_element():
    box, link = "<div class=ad>Buy now</div>", "<p><a href=/>Read this too</a></p>"
    first, second, text = "<p>The first half.</p>", "<p>And the second half.</p>", "The first half.\nAnd the second half."
    for page in (
        f"{first}{box}{box}{second}",
        f"<div>{first}{box}<div class=newsletter>Your address</div>{second}</div>",
        f"<div>{first}{box * 5}{second}</div>",
        f"<div class=entry-content>{first}{box * 5}<div>{second}</div></div>",
        f"<table><td>{first}{box * 5}{second}</table>",
        f"<p>The first half.</p><p>{'<span class=ad>no</span>' * 5}And the second half.</p>",
    ):
        assert main_text(f"<body>{page}{link * 5}<p>Small print</p></body>") == text
    assert main_text(f"<body>{first}{link * 2}{second}</body>") == text.replace("\n", "\nRead this too\nRead this too\n")
    assert main_text(f"<body>{first}{link * 3}{second}</body>") == "And the second half."
    assert main_text(f"<div>{first}</div>{box * 3}<div>{second}</div>") == text


@pytest.mark.parametrize("names", ['class="share price"', 'class="social history"', 'class="related-work"', 'id="banner-years"', 'class="menu-prices"', 'class="ad-hoc notes"'])
@pytest.mark.parametrize("page", ["<article><p>One.</p>{}<p>Three.</p></article>", "<div><p>One.</p>{}<p>Three.</p></div>"])
def test_text_under_a_telling_word_stays(page, names):
    assert main_text(page.format(f"<div {names}>Two of it.</div>")) == "One.\nTwo of it.\nThree."


@pytest.mark.parametrize("names", ["class=article-comments", "class=post-comments", 'class="comments with-avatars"', "id=page-footer", 'class="cookie-notice content"', "class=share", 'class="social share-bar"', "role=navigation"])
@pytest.mark.parametrize("page", ["<article><p>One.</p><p>Two.</p>{}</article>", "<div><p>One.</p><p>Two.</p>{}</div>"])
def test_furniture_goes_whatever_else_it_is_called(page, names):
    assert main_text(page.format(f"<div {names}><p>This is none of it.</p></div>")) == "One.\nTwo."


def test_menus_without_markup_of_their_own():
    menu = "<div>Home</div><div>News</div>"
    assert main_text(menu) == ""
    assert main_text(f"{menu}<div><p>A sentence of the text.</p></div>{menu}") == "A sentence of the text."


def test_links_in_the_header_of_an_article():
    assert main_text("<article><header><h1><a href=/1>The title</a></h1><a href=/s>Share this</a></header><p>Text.</article>") == "The title\nText."


def test_two_articles_and_odd_pages():
    assert main_text("<article><p>short</article><article><p>the longer one</article>") == "the longer one"
    for page in (None, "", "<p", "<nav>only a menu</nav>", "<script>x", "<article></article>"):
        assert main_text(page) in ("", "<p")
    assert main_text("plain text, a < b &amp; c") == "plain text, a < b & c"
    assert main_text("<p>" + "long " * 200_000) == ("long " * 200_000).strip()


@pytest.mark.parametrize(
    "html",
    [
        "<p>One<p class=notice>no<p>Two<p>Three",
        "<div><p>One<p class=notice>no</div><p>Two<h2>Three</h2>",
        "<p>One<p class=notice>no <button>no</button> no<p class=ad>no<p>Two<p>Three",
        "<ul><li>One<li class=share>no<ul><li>no<li>no</ul>no<li>Two</ul><p>Three",
        "<ul><li>One<li class=share><p>no</ul><p>Two<p>Three",
        "<dl><dt>One<dd class=ad>no<dt>Two<dt class=ad>no<dd>Three</dl>",
        "<dl><dt>One<dd class=ad>no</dl><p>Two<p>Three",
        "<table><tr><td>One<td class=ad>no<table><tr><td>no<td>no</table>no<td>Two<tr><th class=ad>no<tr><td>Three</table>",
        "<table><tr><td>One<tr class=ad><td>no<td>no<tr><td>Two<th class=ad>no</table>Three",
        "<table><caption class=ad>no<tbody><tr><td>One<tbody class=ad><tr><td>no<tbody><tr><td>Two</table><p>Three",
        "<datalist><option>One<option class=ad>no<option>Two<option class=ad>no</datalist><p>Three",
        "<p>One <span class=ad>no</p><p>Two<p>Three",
        "<p>One<div class=ad>no<p>no</section>no<div>no</div>no</div>Two<p>Three",
    ],
)
def test_left_out_elements_end_without_an_end_tag(html):
    assert main_text(f"<article>{html}</article><p>After") == "One\nTwo\nThree"


def test_head_ends_without_an_end_tag():
    assert main_text("<!DOCTYPE html><head><meta charset=utf-8><title>T</title><body><p>One<p>Two") == "One\nTwo"
    assert main_text("<head><title>T</title>One<p>Two") == "One\nTwo"


def test_many_open_elements():
    assert main_text("<div>" * 50_000 + "<li class=ad>no</li></ul><li>yes, it is." * 50_000).count("yes") == 50_000


def test_rows(spark):
    pages = spark.createDataFrame([(1, "u", ARTICLE, 5), (1, "u", ARTICLE, 5), (2, None, None, 6)], "page_id long, url string, html string, text int")
    got = sorted(map(tuple, extract(pages).collect()), key=str)
    assert got == [(1, "u", TEXT, len(TEXT))] * 2 + [(2, None, "", 0)]
    assert extract(pages.limit(0)).count() == 0
