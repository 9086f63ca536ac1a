"""URL rules and the visible text of pages."""

import time

from lakeloom.llm import html_text, jobs, url_filter


def test_longest_rule_decides(spark):
    urls = {"https://Blog.Example.ORG/es/1?x": ("example.org/es/", "block"), "http://example.org/es": ("org/", "allow"),
            "http://example.org/en/17#a": ("example.org/en/1", "block"), "http://example.org/en/2": ("org/", "allow"),
            "http://a.com/de/": ("com/de/", "block"), "http://a.com/de": (None, "allow"), "http://badexample.org/es/": ("org/", "allow"),
            "http://a.org": (None, "allow"), "no address": (None, "allow"), "": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(number, url, "x") for number, url in enumerate(urls)], "page_id long, url string, host string")
    found = url_filter.judge_urls(pages, jobs.URL_RULES).orderBy("page_id").collect()
    assert [(row.rule, row.verdict) for row in found] == list(urls.values())
    assert (found[0].host, found[0].path) == ("blog.example.org", "/es/1") and (found[-1].host, found[-1].path) == ("", "")
    assert url_filter.judge_urls(pages.limit(0), jobs.URL_RULES).count() == 0
    assert url_filter.judge_urls(pages, [], "block").where("verdict = 'block'").count() == len(urls)


def test_layout_and_visibility():
    page = """<head><title>no</title><style>.x, #y{display:none}</style></head><body>Hi <b>there</b>,you<p>one<p>two
      <span class="a x">no</span><i id=y>no</i><br>three<ul><li>a<li>b<ol><li>x</li><li>y</ol><li>c</ul>
      <table><tr><th>Name<th>N<tr><td>Bob &amp; co<td>12</table><pre>  a\n   b</pre><div hidden>no</div>
      <div style="display: none">no</div>end<script>x="</p>no"</script><!-- no --> 3 < 4"""
    assert html_text.visible_text(page) == ("Hi there,you\n\none\n\ntwo\nthree\n\n- a\n- b\n  1. x\n  2. y\n- c\n\n"
                                            "Name      N\nBob & co  12\n\n  a\n   b\n\nend 3 < 4")


def test_odd_pages(spark):
    pages = [None, "", "<p>", "plain", "<div>" * 20_000 + "deep", "<a " * 1000, "<table><td>" * 300 + "x", "</p></div>x"]
    rows = spark.createDataFrame([(number, page, "x") for number, page in enumerate(pages)], "page_id long, html string, text string")
    found = [row.text for row in html_text.extract_text(rows).orderBy("page_id").collect()]
    assert found[:5] == [None, "", "", "plain", "deep"] and found[-2:] == ["x", "x"]
    assert html_text.extract_text(rows.limit(0)).count() == 0


def test_style_rules_for_other_media_hide_nothing():
    page = "<style{}>{}</style><body><p class=a>one</p><p class=b>two</p>"
    both = "one\n\ntwo"
    for rules in ("@media print{body{display:none}}", "@media (max-width:600px){.a{display:none}}", "@media print{.a{display:none}",
                  "@media not screen{.a{display:none}}", "@media screen and (max-width: 40em){.a{display:none}}",
                  ".a{display:none} @media (min-width:600px){.a{display:block}}", "@media(width<600px){.a{display:none}}",
                  ".c{color:red;.a{display:none}}", "@media (unheard-of:1){.a{display:none}}"):
        assert html_text.visible_text(page.format("", rules)) == both, rules
    assert html_text.visible_text(page.format(" media=print", ".a{display:none}")) == both
    for rules in (".a{display:none}", "@media screen{.a{display:none}}", "@media print, (min-width:600px){.a{display:none}}",
                  "@import 'x.css';.a{color:red;display:none}", "@media print{.b{display:none}} .a{display:none}",
                  ".a{display:none!important} .a{display:block}", "@media only screen and (min-width:1px){@media all{.a{visibility:hidden}}}",
                  ".b::before{content:'}{'} .a{display:none}"):
        assert html_text.visible_text(page.format("", rules)) == "two", rules


def test_the_weightiest_style_decides():
    page = "<style>{}</style><body><div class=m><p class='a b' id=i{}>one</p></div><p class=a>two</p>"
    for rules, attributes, expected in (
            ("p.a{display:none}", "", ""), (".a.b{display:none}", "", "two"), ("div.a{display:none}", "", "one\n\ntwo"),
            (".m .a{display:none}", "", "two"), (".m>p{display:none}", "", "two"), ("body > p{display:none}", "", "one"),
            ("body .m > .b{display:none}", "", "two"), (".a .m p{display:none}", "", "one\n\ntwo"),
            (".a{display:none}", " style='display:block'", "one"), (".a{display:none!important}", " style='display:block'", ""),
            ("", " style='display:none;display:block'", "one\n\ntwo"), ("", " style='display:block;display:none'", "two"),
            ("#i{display:block}.a{display:none}", "", "one"), (".b{display:block}", " hidden", "one\n\ntwo"), ("", " hidden", "two"),
            (".a:hover{display:none}", "", "one\n\ntwo"), ("*{display:none}#i{display:block}", "", "")):
        assert html_text.visible_text(page.format(rules, attributes)) == expected, (rules, attributes)


def test_hostile_pages_take_time_in_proportion():
    for piece in ("<a '>' ", "<a ", "<a b='", "<a b=\"'", "<!-- ", "</", "< ", "<a b=\"", "<script>", "a='>' <",
                  "<div class=b>", "<i class=b></i>"):
        started = time.process_time()
        html_text.visible_text("<style>.a .b .b,.a > .b{display:none}</style>" + piece * ((1 << 20) // len(piece)))
        assert time.process_time() - started < 15, piece
