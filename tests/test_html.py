"""The listing parser on small hand-written pages, including broken markup."""

import gc
import random
from html.parser import HTMLParser

import pyarrow as pa

from regloom.sources import html

ROW = """<tr>
  <td class="views-field views-field-title"><a href="/files/1430.pdf">Decreto “1430” de 2022</a></td>
  <td class="views-field views-field-body">«POR la cual» se adopta</td>
  <td class="views-field views-field-field-fecha--1">
    <span class="date-display-single" content="2022-07-29T00:00:00-05:00">29/07/2022</span></td>
</tr>"""


def test_basic_row():
    rows = html.listing_rows(f"<table><tbody>{ROW}</tbody></table>")
    assert rows == [(1, "Decreto “1430” de 2022", "/files/1430.pdf", "«POR la cual» se adopta",
                     "2022-07-29T00:00:00-05:00", "29/07/2022", None)]


def test_no_tbody_and_null_html():
    assert html.listing_rows("<table><tr><td>x</td></tr></table>") == []
    assert html.listing_rows(None) == []
    assert html.listing_rows("<script>var t='<tbody><tr></tr></tbody>';</script><p>mantenimiento</p>") == []


def test_second_tbody_ignored_and_nested_text():
    page = (f"<table><tbody>{ROW}</tbody></table>"
            "<table><tbody><tr><td class='views-field views-field-title'><a href='/x'>Side</a></td></tr></tbody></table>")
    rows = html.listing_rows(page)
    assert len(rows) == 1
    bold = "<table><tbody><tr><td class='views-field views-field-title'><a href='/l'>Ley <b>80</b><!-- c --> &amp; más</a></td></tr></tbody></table>"
    assert html.listing_rows(bold)[0][1] == "Ley80& más"


def test_extra_class_and_missing_anchor():
    extra = "<tbody><tr><td class='views-field views-field-title extra'><a href='/a'>T</a></td></tr></tbody>"
    assert html.listing_rows(extra)[0][1:3] == (None, None)
    no_anchor = "<tbody><tr><td class='views-field views-field-title'>T</td></tr></tbody>"
    assert html.listing_rows(no_anchor)[0][1:3] == (None, None)
    no_href = "<tbody><tr><td class='views-field views-field-title'><a>T</a></td></tr></tbody>"
    assert html.listing_rows(no_href)[0][1:3] == ("T", None)


def test_date_cell_variants():
    cell_only = ("<tbody><tr><td class='views-field views-field-field-fecha--1'> 9/7/2022 </td></tr></tbody>")
    assert html.listing_rows(cell_only)[0][4:] == (None, None, "9/7/2022")
    empty_content = ("<tbody><tr><td class='views-field views-field-field-fecha--1'>"
                     "<span class='date-display-single' content=''>9/7/2022</span></td></tr></tbody>")
    assert html.listing_rows(empty_content)[0][4:] == ("", "9/7/2022", None)
    no_cell = "<tbody><tr><td class='other'>x</td></tr></tbody>"
    assert html.listing_rows(no_cell)[0][3:] == (None, None, None, None)
    nbsp = "<tbody><tr><td class='views-field views-field-body'>&nbsp;Hola&nbsp;</td></tr></tbody>"
    assert html.listing_rows(nbsp)[0][3] == "Hola"


def test_unclosed_rows_are_tolerated():
    page = ("<table><tbody>"
            "<tr><td class='views-field views-field-title'><a href='/1'>Uno</a></td>"
            "<tr><td class='views-field views-field-title'><a href='/2'>Dos</a></td></tr>"
            "</tbody></table>")
    rows = html.listing_rows(page)
    assert [r[0] for r in rows] == [1, 2]
    assert [r[1] for r in rows] == ["Uno", "Dos"]


def test_script_text_is_not_text():
    page = ("<tbody><tr><td class='views-field views-field-body'>A<script>var x = 1;</script>B"
            "<br>C<img src='x'>D</td></tr></tbody>")
    assert html.listing_rows(page)[0][3] == "ABCD"


def test_pages_to_raw_rows_on_spark(spark):
    pages = spark.createDataFrame(
        [(1, 10, 2, 0, f"<table><tbody>{ROW}{ROW}</tbody></table>"), (2, 10, 2, 1, None),
         (3, 10, 2, 2, "<p>sin tabla</p>")],
        "page_id bigint, run_id bigint, entity_id bigint, page_num bigint, html string")
    rows = html.pages_to_raw_rows(pages).orderBy("page_id", "row_num").collect()
    assert [(r.page_id, r.row_num, r.href) for r in rows] == [(1, 1, "/files/1430.pdf"), (1, 2, "/files/1430.pdf")]


def test_many_pages_are_handed_on_a_few_at_a_time():
    class Pages:  # stands in for a table and keeps the function that its tasks would run
        isStreaming = True

        def where(self, condition):
            return self

        def select(self, *columns):
            return self

        def mapInArrow(self, parse, schema):
            return parse

    n = 1000
    batch = pa.RecordBatch.from_pydict({
        "page_id": range(n), "run_id": [1] * n, "entity_id": [2] * n, "page_num": [0] * n,
        "html": [f"<table><tbody>{ROW}{ROW}</tbody></table>"] * n})
    sizes, ids = [], []
    for part in html.pages_to_raw_rows(Pages())(iter([batch])):
        sizes.append(part.num_rows)
        ids += part.column("page_id").to_pylist()
    assert max(sizes) <= 2 * html.PAGES_AT_ONCE and ids == [i for i in range(n) for _ in range(2)]


def test_plain_markup_is_read_without_the_general_parser(monkeypatch):
    page = f"""<!DOCTYPE html>
<head><title>A &amp; B</title><script>var t = "<tbody><tr></tr></tbody>";</script></head>
<!-- list --><table class='a b' hidden><tbody>{ROW}<tr><td>1 &lt; 2<br/></td></tr></tbody></table>
"""
    left = []
    feed = HTMLParser.feed
    monkeypatch.setattr(HTMLParser, "feed", lambda self, data: (left.append(data), feed(self, data)))
    assert len(html.listing_rows(page)) == 2 and left == ["\n"]


def test_a_row_is_walked_once_for_all_its_cells(monkeypatch):
    walks = []
    walk = html.Element.iter
    monkeypatch.setattr(html.Element, "iter", lambda self: (walks.append(self.tag), walk(self))[1])
    assert len(html.listing_rows(f"<table><tbody>{ROW * 3}</tbody></table>")) == 3
    assert walks.count("tr") == 3


def test_both_ways_of_reading_markup_give_the_same_tree():
    pieces = ["<td class='a b'>", "<td class=a>", "</td>", "<a href='?x=1&copy=2'>", "<A HREF=\"/x\" b>", "</a >", "<br/>", "<a/b>",
              "<script>", "</script>", "</SCRIPT>", "<title>", "</title>", "<textarea>", "<!-- a - b -->", "<!--->", "<!DOCTYPE html>",
              "<", ">", "&amp;", "&nbsp", "\x00", "\x0b", " ", "text", "--", "<!", "<?", "</"]
    pick = random.Random(7)
    for _ in range(5000):
        page = "".join(pick.choices(pieces, k=pick.randint(1, 9)))
        whole = html._TreeBuilder()
        whole.feed(page)
        whole.close()
        whole._flush()
        assert html.parse_html(page) == whole.root, page


def test_a_parsed_page_is_freed_without_the_garbage_collector():
    gc.collect()
    gc.disable()
    try:
        before = len(gc.get_objects())
        for _ in range(50):
            html.listing_rows(f"<table><tbody>{ROW * 20}</tbody></table>")
        assert len(gc.get_objects()) - before < 500
    finally:
        gc.enable()
