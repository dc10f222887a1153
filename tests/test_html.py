"""Link and class-text extraction on made-up pages."""

from __future__ import annotations

from carelens.sources import html

# A made-up page: links in markup, in a script, in a comment; quoting styles,
# entities, relative references and a nested element inside a classed block.
PAGE = """<html><head><script>var s = '<a href="/in-script">x</a>';</script>
<style>.ad{color:red}</style></head><body>
<!-- <a href="/in-comment">hidden</a> -->
<a href="/first">First  <b>one</b></a>
<a href='second?x=1&amp;y=2'>Second</a>
<a href=third.html>Third</a>
<a href="">empty</a><a name="no-href">none</a>
<a href="https://other.example.org/abs">Abs</a>
<div class="box ad">Ad <span>text &amp; more</span><p>unclosed</div>
<div class="adx">not it</div><p class="ad">second ad</p>
</body></html>"""


def test_links_in_document_order():
    got = html.page_links("https://site.example.com/dir/page.html", PAGE)
    assert got == [
        (1, "https://site.example.com/first", "First one"),
        (2, "https://site.example.com/dir/second?x=1&y=2", "Second"),
        (3, "https://site.example.com/dir/third.html", "Third"),
        (4, "https://other.example.org/abs", "Abs"),
    ]


def test_class_text_whole_word_match():
    # Text content joins adjacent elements without adding white space.
    assert html.page_class_text(PAGE, "ad") == [(1, "Ad text & moreunclosed"), (2, "second ad")]


def test_first_ten_per_page(spark):
    many = "".join(f'<a href="/p{i}">link {i}</a>' for i in range(15))
    pages = spark.createDataFrame([(1, "http://h.example.com/", many), (2, "http://h.example.com/", None)],
                                  "page_id long, url string, html string")
    got = html.html_links(pages).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 11))
    assert got[-1].link == "http://h.example.com/p9"


def test_void_elements_implied_ends_and_bad_references():
    assert html.page_class_text('<img class="ad"><li class="ad">one<li>two', "ad") == [(1, ""), (2, "one")]
    assert html.page_class_text('<table><tr class="ad"><td>a<td>b<tr><td>c</table>', "ad") == [(1, "ab")]
    assert html.page_links("https://site.example.com/", '<a href="http://[x/y">bad</a>') == [(1, "http://[x/y", "bad")]
