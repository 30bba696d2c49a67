"""Listing fields of ad detail pages, read from what the page shows.

Attributes come from the page's label/value list by rules that map whole labels to
columns; a new label needs a new rule, not new code. Price, address and posting date
are recognised by the form of a whole visible text node, so numbers in running text,
scripts and comments can't be taken for them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.functions.text import MONTH_NAMES, currency_of, nonempty, rooms_from_title, strip_ws
from urbanlens.sources.html import parse_detail_pages
from urbanlens.sources.tables import AD_PAGES, read_table

# Lower-case labels of the attribute list, in the languages ads are written in, and their columns.
LABEL_RULES = {
    "количество комнат": "rooms", "xonalar soni": "rooms", "rooms": "rooms",
    "общая площадь": "area_m2", "umumiy maydon": "area_m2", "total area": "area_m2",
    "этаж": "floor", "qavat": "floor", "floor": "floor",
    "этажность дома": "total_floors",
    "меблирована": "furnished", "mebel": "furnished", "furnished": "furnished",
    "тип жилья": "property_type", "uy turi": "property_type", "property type": "property_type",
    "район": "district", "district": "district",
}
NUMBER_COLUMNS = ("rooms", "area_m2", "floor", "total_floors")
TEXT_COLUMNS = ("furnished", "property_type", "district")

NUMBER = r"([0-9]+(?:[.,][0-9]+)?)"
STOREYS = rf"^\s*{NUMBER}\s*/\s*{NUMBER}\s*$"
# A line that is nothing but an amount and its currency, in either order.
PRICE_LINE = r"^\s*(?:\$\s*)?([0-9][0-9\s ]*)(?:[.,][0-9]+)?\s*(?:у\.\s*е\.|сум|сўм|\$)?\s*$"
# City, district and, where given, the part of the district.
ADDRESS_LINE = r"^\s*[^,]+,\s*([^,]*район)\s*(?:,\s*([^,]+?)\s*)?$"
DAY = rf"(?:[0-9]{{1,2}} (?:{'|'.join(MONTH_NAMES)})(?: [0-9]{{4}})?|Сегодня|Вчера)"
# The date line: the date alone or behind one word.
DATE_LINE = rf"^\s*(?:\p{{L}}+\s+)?({DAY})\s*$"
# Area and floor as descriptions repeat them, for pages whose list lacks them.
AREA_IN_TEXT = rf"{NUMBER}\s*(?:m²|м²|кв\.?\s*м)"
STOREYS_IN_TEXT = r"(?i)(?:этаж|qavat|floor)\D{0,3}([0-9]+)\s*/\s*([0-9]+)"


def _group(text: Column, pattern: str, group: int = 1) -> Column:
    """A group of the pattern's first match, null without one."""
    return nonempty(F.regexp_extract(text, pattern, group))


def _first(values: Column) -> Column:
    return F.get(F.filter(values, lambda v: v.isNotNull()), 0)


def attributes(pairs: Column, rules: Mapping[str, str]) -> dict[str, Column]:
    """Per column of ``rules`` the first readable value under its labels, as text.

    A floor written ``3/9`` also gives the storeys, unless a label of their own does.
    """
    def under(column: str, read) -> Column:
        labels = [label for label, target in rules.items() if target == column]
        own = F.filter(pairs, lambda p: F.lower(p["label"]).isin(*labels))
        return _first(F.transform(own, lambda p: read(p["value"])))

    found = {c: under(c, lambda v: F.regexp_replace(_group(v, NUMBER), ",", ".")) for c in NUMBER_COLUMNS}
    found |= {c: under(c, lambda v: nonempty(strip_ws(v))) for c in TEXT_COLUMNS}
    floor_text = under("floor", lambda v: F.when(v.rlike("[0-9]"), v))
    found["total_floors"] = F.coalesce(found["total_floors"], F.regexp_replace(_group(floor_text, STOREYS, 2), ",", "."))
    return found


def listing_fields(facts: DataFrame, keep: tuple[str, ...] = (), rules: Mapping[str, str] = LABEL_RULES,
                   navigation: tuple[str, ...] = ()) -> DataFrame:
    """One row of listing fields per parsed page; what a page doesn't show is null."""
    heading = F.coalesce("h1", "h4")
    title = F.when(~F.lower(heading).isin(*navigation), heading) if navigation else heading
    lines = F.col("nodes")
    line = lambda pattern: _first(F.transform(lines, lambda t: F.when(t.rlike(pattern), t)))
    priced = _first(F.transform(lines, lambda t: F.when(t.rlike(PRICE_LINE) & currency_of(t).isNotNull(), t)))
    staged = facts.select("page_id", *keep, "pairs", "full_text", title.alias("title"), priced.alias("_price"),
                          line(ADDRESS_LINE).alias("_address"), line(DATE_LINE).alias("_date"))
    found = attributes(F.col("pairs"), rules)
    text = F.col("full_text")
    return staged.select(
        "page_id", *keep,
        F.coalesce(strip_ws(_group(F.col("_address"), ADDRESS_LINE)), found["district"]).alias("district"),
        _group(F.col("_address"), ADDRESS_LINE, 2).alias("subdistrict"),
        F.coalesce(found["rooms"], rooms_from_title(F.col("title")).cast("string")).alias("rooms"),
        F.coalesce(found["area_m2"], F.regexp_replace(_group(text, AREA_IN_TEXT), ",", ".")).alias("area_m2"),
        F.coalesce(found["floor"], _group(text, STOREYS_IN_TEXT)).alias("floor"),
        F.coalesce(found["total_floors"], _group(text, STOREYS_IN_TEXT, 2)).alias("total_floors"),
        found["furnished"].alias("furnished"), found["property_type"].alias("property_type"),
        _group(F.col("_date"), DATE_LINE).alias("posted_date"), "title",
        nonempty(F.regexp_replace(_group(F.col("_price"), PRICE_LINE), r"[^0-9]", "")).alias("price"),
        currency_of(F.col("_price")).alias("currency"),
    )


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_table(spark, data_dir, AD_PAGES).where("kind = 'detail' and html <> ''")
    return parse_detail_pages(pages, ("url",), facts=("pairs",))


def ad_attributes_by_rules(spark: SparkSession, data_dir: str, rules: Mapping[str, str] = LABEL_RULES) -> DataFrame:
    """Attributes of each stored detail page, read by the label rules that the caller passes."""
    found = attributes(F.col("pairs"), rules)
    return _parsed(spark, data_dir).select(
        "page_id", "url", *(found[c].cast("double").alias(c) for c in NUMBER_COLUMNS), *(found[c].alias(c) for c in TEXT_COLUMNS))


def ad_label_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attribute label of the detail pages: pages with it, different values, and the most frequent one."""
    pairs = _parsed(spark, data_dir).select("page_id", F.explode("pairs").alias("p")).select(
        "page_id", F.lower("p.label").alias("label"), nonempty(F.col("p.value")).alias("value")).where("label <> ''")
    values = pairs.groupBy("label", "value").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("value").isNotNull()
    tops = values.groupBy("label").agg(F.count_if(known).alias("distinct_values"),
                                       F.min(F.when(known, F.struct(-F.col("n"), "value"))).getField("value").alias("top_value"))
    pages = pairs.select("label", "page_id").distinct().groupBy("label").agg(F.count(F.lit(1)).alias("pages"))
    return pages.join(tops, "label").select("label", "pages", "distinct_values", "top_value")
