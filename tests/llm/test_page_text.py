from itertools import product

import pytest
from pyspark.sql import functions as F

from churnlens.llm.page_text import is_text, main_text, train_block_tree

LONG = "A made up sentence that goes on for long enough to look like the body of a page and not like a menu at all."

#: Made-up pages with the text that a reader would call theirs.
PAGES = [
    (None, ""), ("", ""), ("plain words only", ""), (f"<p>{LONG}", LONG), ("<<<>>> & < 3", ""),
    (f"<html><head><title>T</title><style>p{{}}</style><script>var t='</p>';</script></head><body><nav><ul><li><a href='/a'>a</a>"
     f"</ul></nav><!-- ad --><div class=\"ad\">{LONG}</div><article><h1>Top &amp; more</h1><p><b>One<br>two&nbsp;\n three</b>"
     f"<p>x</p><aside>{LONG}</aside><p>{LONG}</article><footer>&copy; {LONG}</footer></body></html>",
     f"Top & more\nOne two three\nx\n{LONG}"),
    (f"<body><div id='cookie-notice'><div>{LONG}</div></div><div><h2>Heading</h2><p>{LONG}</p><p>{LONG}</p></div>"
     f"<section class='comments'><article>{LONG}</article></section><form>{LONG}<input></form>", f"Heading\n{LONG}\n{LONG}"),
    (f"<main><p title='a > b'>&lt;b&gt; 1 &lt; 2</p><ul><li>one<li>two</ul><a href=x>{LONG}</a></main><div class=sidebar>{LONG}</div>",
     f"<b> 1 < 2\none\ntwo\n{LONG}"),
    *((f"<body><div class='{name}'><article><p>{LONG}</p><p>{LONG}</p></article></div></body>", f"{LONG}\n{LONG}")
      for name in ("content has-sidebar", "no-sidebar", "elementor-widget", "widget")),
    (f"<body><div class='has-sidebar'><h2>Heading</h2><p>{LONG}</p><p>{LONG}</p></div><div class='site-footer'><p>{LONG}</p></div>"
     f"<div class='comment-list'><article><p>{LONG}</p></article></div></body>", f"Heading\n{LONG}\n{LONG}"),
    *((f"{start}<p>Yes, it works.</p>{end}", "Yes, it works.") for start, end in (
        ("", ""), ("<body><nav><a href=x>Home</a></nav><div>", "</div></body>"), ("<ul><li><a href=x>One</a><li><a href=y>Two</a></ul>", ""))),
    *((f"<body><{box}><h2>Talk</h2><p>{LONG}</p><p>“No.”</p><p>“Why not?”</p><ul><li>salt</li><li>two eggs</li></ul>"
       f"<table><tr><td>1</td><td>one cup</td></tr></table><p>{LONG}</p></{box}></body>",
       f"Talk\n{LONG}\n“No.”\n“Why not?”\nsalt\ntwo eggs\n1\none cup\n{LONG}") for box in ("div", "article")),
    *((f"<body><div><p>{LONG}</p></div><div class='{name}'><p>{LONG}</p><p>{LONG}</p></div></body>", LONG)
      for name in ("adsbygoogle", "advertisement-wrapper", "related-articles", "user-comments", "comment-body", "ad-container",
                   "primary-menu", "sidebar-left")),
    ("<article>" + f"<p>{LONG}</p>" * 3_000 + "</article>", "\n".join([LONG] * 3_000)),
]


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(spark)


def test_articles_are_text_and_menus_are_not(tree):
    sizes = [(0, 0.0), *product((1, 3, 6, 12, 40, 200), (0.0, 0.3, 0.6, 1.0))]
    for own, before, after, paragraph, longest in product(sizes[1:], sizes, sizes, (0, 1), (0, 5, 60)):
        assert is_text(tree, (2, *own, *before, *after, paragraph, longest))
        assert not is_text(tree, (0, *own, *before, *after, paragraph, longest))


def test_main_text_of_made_pages(spark, tree):
    table = spark.createDataFrame([(i, h, "own") for i, (h, _) in enumerate(PAGES)], "page_id long, html string, text string")
    found = table.select("page_id", main_text(F.col("html"), tree).alias("main")).orderBy("page_id").collect()
    for (_, expected), row in zip(PAGES, found, strict=True):
        assert row["main"] == expected
    assert table.limit(0).select(main_text(F.col("html"), tree)).collect() == []
