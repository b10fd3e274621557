"""Saved live price pages: table rows extracted from HTML.

Spark's ``xpath`` rejects ``&nbsp;`` and drops empty cells, which shifts
columns, so pages are parsed with the standard library's ``html.parser``
inside ``mapInPandas``. A page is parsed whole in one task (pages are at most
a few hundred kilobytes, and Arrow batches are capped in bytes by
``spark.sql.execution.arrow.maxBytesPerBatch``); all of its rows come back as one array, so the
page-level rules (drop the first row, refuse an over-wide page) are array
expressions on that record and need no shuffle.
"""

from __future__ import annotations

from html.parser import HTMLParser
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandiflow.session import ship_package

DATA_BODY_CLASS = "tbodya"
PAGE_ROWS_SCHEMA = "snapshot_id bigint, rows array<array<string>>"


class _BoardRows(HTMLParser):
    """Collects the ``td`` texts of every ``tr`` inside a ``tbody`` whose class holds the data token."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.rows: list[list[str]] = []
        self._bodies: list[bool] = []
        self._row: list[str] | None = None
        self._cell: list[str] | None = None

    def _in_data_body(self) -> bool:
        return bool(self._bodies) and self._bodies[-1]

    def _close_cell(self) -> None:
        if self._cell is not None and self._row is not None:
            self._row.append("".join(self._cell).strip())
        self._cell = None

    def _close_row(self) -> None:
        self._close_cell()
        if self._row:
            self.rows.append(self._row)
        self._row = None

    def handle_starttag(self, tag, attrs):
        if tag == "tbody":
            self._close_row()
            classes = (dict(attrs).get("class") or "").split()
            self._bodies.append(DATA_BODY_CLASS in classes)
        elif tag == "tr":
            self._close_row()
            if self._in_data_body():
                self._row = []
        elif tag == "td":
            self._close_cell()
            if self._row is not None:
                self._cell = []

    def handle_endtag(self, tag):
        if tag == "td":
            self._close_cell()
        elif tag == "tr":
            self._close_row()
        elif tag == "tbody":
            self._close_row()
            if self._bodies:
                self._bodies.pop()
        elif tag == "table":
            self._close_row()

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.append(data)


def page_rows(html: str | None) -> list[list[str]]:
    """Cell texts of every data row of one page, in document order; rows without cells are skipped."""
    if not html:
        return []
    parser = _BoardRows()
    parser.feed(html)
    parser.close()
    parser._close_row()
    return parser.rows


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        yield pdf.drop(columns="html").assign(rows=[page_rows(h) for h in pdf["html"]])


def extract_pages(pages: DataFrame, dated: bool = False) -> DataFrame:
    """One record per page: ``snapshot_id`` and ``rows``, the cell texts of its data rows; ``fetched_at`` too if ``dated``."""
    ship_package(pages.sparkSession)
    if dated:
        return pages.select("snapshot_id", "fetched_at", "html").mapInPandas(
            _extract, PAGE_ROWS_SCHEMA.replace(", rows", ", fetched_at timestamp_ntz, rows"))
    return pages.select("snapshot_id", "html").mapInPandas(_extract, PAGE_ROWS_SCHEMA)


def extract_table_rows(pages: DataFrame) -> DataFrame:
    """One row per data row of every page: snapshot_id, row_ord (from 0), cells. Nothing dropped."""
    return extract_pages(pages).select("snapshot_id", F.posexplode("rows").alias("row_ord", "cells")).select(
        "snapshot_id", F.col("row_ord").cast("long"), "cells"
    )
