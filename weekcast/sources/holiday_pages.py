"""Holiday rows from stored yearly holiday web pages.

A page lists its year's holidays in the first ``table`` element whose class
list holds ``table``. Each holiday is a ``tr`` with a ``data-date`` attribute
(UTC midnight in epoch milliseconds) and four ``td`` cells: weekday, name,
type and details. The extraction runs as Spark regular expressions over the
stored HTML, one page per row, so it scales with the number of pages.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.functions.dates import epoch_millis_to_utc_date

# The first <table> whose class attribute, split on white space, holds the
# token "table"; group 1 is the table's content.
HOLIDAY_TABLE_PATTERN = (
    r"(?is)<table\b[^>]*?\sclass\s*=\s*(?:\"(?:[^\"]*\s)?table(?:\s[^\"]*)?\""
    r"|'(?:[^']*\s)?table(?:\s[^']*)?'|table(?=[\s>]))[^>]*>(.*?)</table\s*>"
)
ROW_PATTERN = r"(?is)<tr\b[^>]*>.*?</tr\s*>"
ROW_TAG_PATTERN = r"(?is)^<tr\b([^>]*)>"
DATA_DATE_PATTERN = r"(?is)(?:^|\s)data-date\s*=\s*[\"']?(-?[0-9]+)"
CELL_PATTERN = r"(?is)<td\b[^>]*>(.*?)</td\s*>"
URL_TAIL_PATTERN = r"/([^/?#]+)/([0-9]{4})/?(?:[?#].*)?$"

# Every named character reference of HTML, as a JSON object.
NAMED_REFERENCES = json.dumps({name[:-1]: char for name, char in html5.items() if name.endswith(";")})


def latest_successful_fetch(pages: DataFrame) -> DataFrame:
    """Per url, its latest fetch with status 200 (urls without one give nothing)."""
    ok = pages.where(F.col("status") == 200)
    latest = F.max(F.struct("fetched_at", "html"))
    return ok.groupBy("url").agg(latest.alias("_f")).select("url", "_f.fetched_at", "_f.html")


def _decoded(text: Column) -> Column:
    """Text with its character references decoded; unknown ones stay."""
    named = F.from_json(F.lit(NAMED_REFERENCES), "map<string,string>")

    def after_ampersand(part: Column) -> Column:
        name = F.regexp_extract(part, r"^(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[0-9A-Za-z]+);", 1)
        code = F.when(name.rlike("^#[xX]"), F.substr(name, F.lit(3))).when(
            name.startswith("#"), F.hex(F.substr(name, F.lit(2)).try_cast("int")))
        char = F.when(code.isNotNull(), F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32")).otherwise(F.try_element_at(named, name))
        return F.when(char.isNull(), F.concat(F.lit("&"), part)).otherwise(
            F.concat(char, F.substr(part, F.length(name) + 2)))

    parts = F.split(text, "&")
    rest = F.transform(F.slice(parts, 2, F.size(parts)), after_ampersand)
    return F.when(F.contains(text, F.lit("&")), F.array_join(F.concat(F.slice(parts, 1, 1), rest), "")).otherwise(text)


def cell_text(cell: Column) -> Column:
    """Text of an HTML cell: tags removed, entities decoded, line breaks deleted."""
    return F.regexp_replace(_decoded(F.regexp_replace(cell, r"<[^>]*>", "")), r"[\r\n]", "")


def extract_holidays(pages: DataFrame) -> DataFrame:
    """One row per holiday row of each url's latest successful page.

    Rows without ``data-date`` (adverts, headers) or without exactly four
    cells are skipped. Country and year are the url's last two segments.
    """
    fetched = latest_successful_fetch(pages)
    table = F.regexp_extract("html", HOLIDAY_TABLE_PATTERN, 1)
    rows = fetched.select(
        F.regexp_extract("url", URL_TAIL_PATTERN, 1).alias("country"),
        F.regexp_extract("url", URL_TAIL_PATTERN, 2).alias("_year"),
        F.explode(F.regexp_extract_all(table, F.lit(ROW_PATTERN), F.lit(0))).alias("_tr"),
    )
    attrs = F.regexp_extract("_tr", ROW_TAG_PATTERN, 1)
    parsed = rows.select(
        "country", "_year",
        F.regexp_extract(attrs, DATA_DATE_PATTERN, 1).alias("_ms"),
        F.regexp_extract_all("_tr", F.lit(CELL_PATTERN), F.lit(1)).alias("_td"),
    ).where((F.col("_ms") != "") & (F.size("_td") == 4))
    return parsed.select(
        "country",
        F.nullif(F.col("_year"), F.lit("")).try_cast("int").alias("year"),
        cell_text(F.get("_td", F.lit(1))).alias("name"),
        cell_text(F.get("_td", F.lit(2))).alias("type"),
        cell_text(F.get("_td", F.lit(3))).alias("details"),
        epoch_millis_to_utc_date(F.col("_ms").try_cast("bigint")).alias("holiday_date"),
    )

