"""Web page extraction jobs over the ``pages`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carelens.sources import html
from carelens.sources.tables import Tables


def html_links(t: Tables, limit: int = 10) -> DataFrame:
    return html.html_links(t.pages, limit)


def html_class_text(t: Tables, class_name: str = "ad", limit: int = 10) -> DataFrame:
    return html.html_class_text(t.pages, class_name, limit)
