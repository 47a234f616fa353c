"""Column functions: browser labels, seeded draws and search URLs."""

from clickwire.functions.browser import BROWSER_FAMILIES, browser_family, has_line_break
from clickwire.functions.draws import (
    latitude_for_browser,
    price_for_browser,
    skewed_price,
    uniform,
    uniform_int,
    uuid_v4,
)
from clickwire.functions.urls import percent_decode, percent_encode, search_term, search_url

__all__ = [
    "BROWSER_FAMILIES",
    "browser_family",
    "has_line_break",
    "latitude_for_browser",
    "price_for_browser",
    "skewed_price",
    "uniform",
    "uniform_int",
    "uuid_v4",
    "percent_decode",
    "percent_encode",
    "search_term",
    "search_url",
]
