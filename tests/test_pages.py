"""Saved price pages: extraction rules on hand-made pages, and a brute-force check on the tables."""

from __future__ import annotations

import html
import re

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from mandiflow.operators import ingest as IG
from mandiflow.sources import pages as PG
from mandiflow.sources.tables import SCHEMAS

# Made-up pages for the test: a header row, split bodies, a footer body that is not data,
# an empty row, padded cells, entities and a short row.
GOOD = (
    "<html><body><table><thead><tr><th>State</th></tr></thead>"
    "<tbody class='tbodya striped'><tr><td>State</td><td>APMC</td></tr>"
    "<tr><td>\n  Goa&nbsp;</td><td>Rasa &amp; Tibar</td><td>ONION</td><td>1</td><td>2,150</td><td>3</td></tr></tbody>"
    "<tbody class='tbodya'><tr></tr><tr><td>Kerala</td><td>Kochi</td><td>RICE</td><td>4</td></tr></tbody>"
    "<tbody class='tbodyb'><tr><td>Total</td><td>2</td></tr></tbody>"
    "<tbody class='tbodyab'><tr><td>not</td><td>data</td></tr></tbody></table></body></html>"
)
WIDE = (
    "<table><tbody class='tbodya'><tr><td>h</td></tr><tr><td>a</td><td>b</td><td>c</td><td>d</td><td>e</td>"
    "<td>f</td><td>g</td></tr><tr><td>ok</td></tr></tbody></table>"
)
ERROR = "<html><body>Service unavailable</body></html>"
HEADER_ONLY = "<table><tbody class='tbodya'><tr><td>State</td></tr></tbody></table>"


def pages(spark):
    return spark.createDataFrame(
        [(1, None, GOOD), (2, None, WIDE), (3, None, ERROR), (4, None, HEADER_ONLY)], SCHEMAS["quote_pages"]
    )


def test_page_rows_follow_the_rules():
    rows = PG.page_rows(GOOD)
    assert rows == [
        ["State", "APMC"],
        ["Goa", "Rasa & Tibar", "ONION", "1", "2,150", "3"],
        ["Kerala", "Kochi", "RICE", "4"],
    ]


def test_ingest_drops_header_pads_and_refuses_wide_pages(spark):
    records = PG.extract_pages(pages(spark))
    quotes = IG.shape_quote_rows(records).orderBy("snapshot_id", "row_ord").collect()
    assert [(q.snapshot_id, q.row_ord, q.state, q.market, q.modal_price, q.max_price, q.price) for q in quotes] == [
        (1, 1, "Goa", "Rasa & Tibar", "2,150", "3", 2150.0),
        (1, 2, "Kerala", "Kochi", "", "", 0.0),
    ]
    rejects = {r.snapshot_id: (r.reason, r.rows_seen, r.max_cells) for r in IG.quote_page_rejects(records).collect()}
    assert rejects == {2: ("over_wide", 2, 7), 3: ("empty", 0, None), 4: ("empty", 0, None)}


_BODY = re.compile(r"<tbody([^>]*)>(.*?)</tbody>", re.S | re.I)
_ROW = re.compile(r"<tr[^>]*>(.*?)</tr>", re.S | re.I)
_CELL = re.compile(r"<td[^>]*>(.*?)</td>", re.S | re.I)


def brute_force_rows(page: str) -> list[list[str]]:
    out = []
    for attrs, body in _BODY.findall(page):
        m = re.search(r"class=['\"]([^'\"]*)['\"]", attrs)
        if not m or "tbodya" not in m.group(1).split():
            continue
        for row in _ROW.findall(body):
            cells = [html.unescape(re.sub(r"<[^>]+>", "", c)).strip() for c in _CELL.findall(row)]
            if cells:
                out.append(cells)
    return out


def test_extraction_equals_brute_force_on_tables(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        table = pd.read_parquet(f"{folder}/quote_pages.parquet")
        expected = {
            (int(s), i, tuple(cells))
            for s, page in zip(table["snapshot_id"], table["html"])
            for i, cells in enumerate(brute_force_rows(page))
        }
        got = {
            (r.snapshot_id, r.row_ord, tuple(r.cells))
            for r in PG.extract_table_rows(spark.read.parquet(f"{folder}/quote_pages.parquet")).collect()
        }
        assert got == expected


def test_ingest_equals_brute_force_on_tables(spark, sf001, odd_dir):
    from mandiflow.plans import pages as plans

    for folder in (sf001, odd_dir):
        table = pd.read_parquet(f"{folder}/quote_pages.parquet")
        expected = set()
        for s, page in zip(table["snapshot_id"], table["html"]):
            body = brute_force_rows(page)[1:]
            if not body or max(len(r) for r in body) > 6:
                continue
            for i, cells in enumerate(body, start=1):
                padded = (cells + [""] * 6)[:6]
                expected.add((int(s), i, *padded))
        got = {
            (r.snapshot_id, r.row_ord, r.state, r.market, r.commodity, r.min_price, r.modal_price, r.max_price)
            for r in plans.ingest_quote_pages(spark, folder).collect()
        }
        assert got == expected


_cell_text = st.text(alphabet=st.sampled_from(list("ab ,-0123456789&<>\"é")), max_size=8)


def _render_cell(text: str, pad: bool) -> str:
    body = html.escape(text, quote=False)
    return f"<td>{'&nbsp;' if pad else ''}\n {body} </td>"


_rows = st.lists(st.lists(st.tuples(_cell_text, st.booleans()), max_size=7), max_size=5)
_bodies = st.lists(st.tuples(st.sampled_from(["tbodya", "tbodya striped", "tbodyb", "x tbodya", "tbodyab"]), _rows),
                   max_size=4)


@settings(max_examples=200, deadline=None)
@given(bodies=_bodies)
def test_generated_pages_parse_like_brute_force(bodies):
    # Made-up pages built from random bodies, rows and cells.
    parts = ["<html><body><table><thead><tr><th>h</th></tr></thead>"]
    for cls, rows in bodies:
        parts.append(f'<tbody class="{cls}">')
        for cells in rows:
            parts.append("<tr>" + "".join(_render_cell(t, p) for t, p in cells) + "</tr>")
        parts.append("</tbody>")
    parts.append("</table></body></html>")
    page = "".join(parts)
    assert PG.page_rows(page) == brute_force_rows(page)
