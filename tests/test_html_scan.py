"""Broken markup, made up for the tests, must not cost rows or text."""

import gc
import tracemalloc

import pyarrow as pa
import pytest

from tandemhouse.operators import html_scan
from tandemhouse.operators.html_scan import parse_html

PAGE = "<div><table>{}</table></div><a class=PageArrow href=n>next</a>"


@pytest.mark.parametrize("junk", ["</div>", "</span></p></div>", "<![x[", "<![x[ y ]]>", "<!-- a -->", "<![CDATA[x]]>", "</a></li>"])
def test_junk_in_a_cell_keeps_rows_and_links(junk):
    rows = "".join(f"<tr><td><div>a{i} {junk if i == 1 else ''} b</div></td></tr>" for i in range(4))
    root = parse_html(PAGE.format(rows))
    table = next(n for n in root.descendants() if n.tag == "table")
    assert sum(n.tag == "tr" for n in table.descendants()) == 4
    link = [n for n in root.descendants() if n.tag == "a"][-1]
    assert link.has("class", "PageArrow") and link not in list(table.descendants())


def test_comment_parts_text_nodes():
    root = parse_html("<p>one<!-- x -->two &amp; three</p>")
    assert next(root.elements()).texts() == ["one", "two & three"]


@pytest.mark.parametrize("scan", ["scan_rows", "scan_options", "scan_page_ends", "scan_links"])
def test_memory_does_not_grow_with_the_pages_of_a_batch(scan):
    html = PAGE.format("<tr><td>a<td>b" * 20).replace("<table>", "<table class=TblSrchResults>")

    def peak(pages):
        batch = pa.RecordBatch.from_pydict({"page_id": list(range(pages)), "url": ["http://x/"] * pages, "html": [html] * pages})
        gc.collect()
        gc.disable()
        tracemalloc.start()
        try:
            assert sum(out.num_rows for out in getattr(html_scan, scan)([batch])) == pages
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
            gc.enable()

    peak(1)
    assert peak(400) < 2 * peak(40)
