"""Catalog listings, lookups, shop categories, search and badges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.ranking import with_position
from ledgerspark.functions.text import ci_ai, literal_contains
from ledgerspark.operators.cash import requested_ids

AVAILABLE = "Tersedia"
# Badges of the shop listing: out of stock, and new for the first titles by name.
OUT_OF_STOCK_BADGE = "Stok Habis"
NEW_BADGE = "Baru"
# The shop's two categories: books whose name holds the keyword, and the rest.
CATEGORY_KEYWORD = "pelajaran"
CATEGORY_HIT = "pelajaran"
CATEGORY_MISS = "pesantren"
FACETS = ("all", "available", CATEGORY_HIT, CATEGORY_MISS)

BOOK_COLUMNS = ["id", "name", "price", "availability", "link_ig", "link_wa", "link_shopee", "link_tiktok", "image_filename"]


def is_available_ci(c: Column) -> Column:
    """Availability equal to 'Tersedia' ignoring case and accents."""
    return F.coalesce(ci_ai(c) == F.lit(AVAILABLE), F.lit(False))


def is_available_exact(c: Column) -> Column:
    """Availability exactly 'Tersedia', as the shop page tests it."""
    return F.coalesce(c == F.lit(AVAILABLE), F.lit(False))


def list_books(books: DataFrame) -> DataFrame:
    """Whole catalog with its 1-based position by name, case and accents ignored."""
    return with_position(books, [ci_ai("name"), F.col("id")]).select("pos", *BOOK_COLUMNS)


def list_buyers(buyers: DataFrame) -> DataFrame:
    """All in-store buyers with their position by name, case and accents ignored."""
    return with_position(buyers, [ci_ai("name"), F.col("id")]).select("pos", "id", "name", "address", "dormitory")


def available_books(books: DataFrame) -> DataFrame:
    """Books marked available, with their position by name."""
    return list_books(books.where(is_available_ci(F.col("availability"))))


def lookup_books_by_id(books: DataFrame, changes: DataFrame) -> DataFrame:
    """Every book id named by change requests, whether it exists, and its name and price."""
    ids = requested_ids(changes, "books")
    found = books.select("id", "name", "price", F.lit(True).alias("_hit"))
    return ids.join(found, "id", "left").select("id", F.coalesce("_hit", F.lit(False)).alias("found"), "name", "price")


def category_of(name: Column, keyword: str = CATEGORY_KEYWORD, hit: str = CATEGORY_HIT, miss: str = CATEGORY_MISS) -> Column:
    """``hit`` when the lower-cased name holds ``keyword`` literally, else ``miss``."""
    return F.when(F.lower(name).contains(F.lit(keyword)), F.lit(hit)).otherwise(F.lit(miss))


def categorize_books(books: DataFrame, keyword: str = CATEGORY_KEYWORD, hit: str = CATEGORY_HIT, miss: str = CATEGORY_MISS) -> DataFrame:
    return books.select("id", category_of(F.col("name"), keyword, hit, miss).alias("category"))


def facet_holds(facet: str | Column, availability: Column, name: Column) -> Column:
    f = facet if isinstance(facet, Column) else F.lit(facet)
    return (
        F.when(f == "all", F.lit(True))
        .when(f == "available", is_available_exact(availability))
        .when(f.isin(CATEGORY_HIT, CATEGORY_MISS), category_of(name) == f)
        .otherwise(F.lit(False))
    )


def search_catalog(books: DataFrame, term: str, facet: str = "all") -> DataFrame:
    """Books whose name holds ``term`` (case-insensitive, literal, untrimmed) within ``facet``."""
    hit = literal_contains(F.col("name"), term) & facet_holds(facet, F.col("availability"), F.col("name"))
    return books.where(hit).select("id", "name")


def search_hit_counts(books: DataFrame, terms: list[str], facets: list[str] = list(FACETS)) -> DataFrame:
    """Matches per (term, facet), 0 flagging an empty result.

    Each book is tested against the fixed list of combinations in one
    projection; the matching pairs are exploded and counted with a partial
    aggregate, so the catalog is scanned once and never joined to itself.
    """
    spark = books.sparkSession
    grid = [(t, f) for t in terms for f in facets]
    combos = F.array(*[F.struct(F.lit(t).alias("term"), F.lit(f).alias("facet")) for t, f in grid])
    name, avail = F.col("name"), F.col("availability")
    matched = F.filter(
        combos,
        lambda c: literal_contains(name, c["term"]) & facet_holds(c["facet"], avail, name),
    )
    counts = books.select(F.explode(matched).alias("c")).groupBy(
        F.col("c.term").alias("term"), F.col("c.facet").alias("facet")
    ).agg(F.count(F.lit(1)).alias("hits"))
    all_pairs = spark.createDataFrame(grid, "term string, facet string")
    return F.broadcast(all_pairs).join(counts, ["term", "facet"], "left").select(
        "term", "facet", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits")
    )


def catalog_badges(books: DataFrame, n: int = 3) -> DataFrame:
    """'Stok Habis' unless exactly available; else 'Baru' for the first ``n`` by name.

    The first ``n`` come from a distributed top-k (``orderBy().limit(n)``),
    which is joined back as a broadcast of at most ``n`` ids.
    """
    first = books.select("id", "name").orderBy(ci_ai("name"), F.col("id")).limit(n).select(
        "id", F.lit(True).alias("_first")
    )
    return books.join(F.broadcast(first), "id", "left").select(
        "id",
        F.when(~is_available_exact(F.col("availability")), F.lit(OUT_OF_STOCK_BADGE))
        .when(F.col("_first"), F.lit(NEW_BADGE))
        .alias("badge"),
    )
