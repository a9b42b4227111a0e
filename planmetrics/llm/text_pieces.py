"""Matches of a pattern with their places, and texts put together again, in SQL functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_words(text: Column) -> Column:
    """The words of ``text`` in lower case, a space between them: its longest runs of letters, combining marks and digits."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " "))


def placed_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches from left to right: start and exclusive end in code points, and the text of ``group``."""
    regex, none = F.lit(pattern), F.expr("cast(array() as array<struct<start: int, end: int, value: string>>)")
    pieces = F.arrays_zip(
        F.split(text, regex, -1).alias("before"),
        F.regexp_extract_all(text, regex, F.lit(0)).alias("found"),
        F.regexp_extract_all(text, regex, F.lit(group)).alias("value"),
    )

    def add(seen: Column, piece: Column) -> Column:
        start = seen["at"] + F.length(piece["before"])
        end = start + F.coalesce(F.length(piece["found"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        spans = F.when(piece["found"].isNull(), seen["spans"]).otherwise(F.concat(seen["spans"], F.array(span)))
        return F.struct(end.alias("at"), spans.alias("spans"))

    empty = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.regexp_like(text, regex), F.aggregate(pieces, empty, add, lambda seen: seen["spans"])).otherwise(none)


def replaced(text: Column, pattern: str, new: Callable[[Column], Column]) -> Column:
    """``text`` with every match of ``pattern`` replaced by ``new`` of it, and the number of matches ``n``."""
    regex = F.lit(pattern)

    def put(matches: Column) -> Column:
        pairs = F.zip_with(F.split(text, regex, -1), F.transform(matches, new), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
        whole = F.when(F.coalesce(F.size(matches), F.lit(0)) > 0, F.array_join(pairs, "")).otherwise(text)
        return F.struct(whole.alias("text"), F.greatest(F.size(matches), F.lit(0)).alias("n"))

    # An array of one element binds the matches, so that most texts are searched once.
    return F.transform(F.array(F.regexp_extract_all(text, regex, F.lit(0))), put)[0]
