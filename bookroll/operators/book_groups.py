"""Insurance books that belong to one person and should be merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookroll.functions.identifiers import trim_spaces
from bookroll.operators.cleanse import required_fields
from bookroll.operators.components import connected_components
from bookroll.schemas import KEY, WORKER

PLACEHOLDER = "0000000000"


def is_real_book(key: str = KEY) -> Column:
    """False for book numbers that are blank or the placeholder, apart from white space at the ends."""
    space = r"\p{IsWhite_Space}*+"
    return ~F.col(key).rlike(rf"\A{space}(?:{PLACEHOLDER})?{space}\z")


def book_merge_groups(feed: DataFrame) -> DataFrame:
    """Books connected by common worker ids, directly or through other books.

    One row per book of a group of two or more, with the group's first book and its
    numbers of books and workers. Each book is linked to the first book of each of
    its workers only, so a worker id on very many books gives no more links than
    there are books.
    """
    held = required_fields(feed).where(is_real_book()).select(WORKER, trim_spaces(KEY).alias(KEY)).distinct()
    first = held.groupBy(WORKER).agg(F.min(KEY).alias("first"))
    found = connected_components(held.join(first, WORKER).select(KEY, "first")).withColumnsRenamed({"node": KEY, "component": "group_book"})
    # A worker's books are all in one group: its first book tells which.
    workers = first.join(found, F.col("first") == F.col(KEY)).groupBy("group_book").agg(F.count("*").alias("workers"))
    sizes = found.groupBy("group_book").agg(F.count("*").alias("books"))
    return found.join(sizes, "group_book").join(workers, "group_book").select(KEY, "group_book", "books", "workers")
