"""Column expressions and small helpers shared by the corpus operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space in the sense of all word and normalisation rules here: space and the controls tab to carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty(text: Column | str) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def replace_each(text: Column, characters: str, by: str) -> Column:
    """``text`` with every one of ``characters`` replaced."""
    return reduce(lambda c, ch: F.replace(c, F.lit(ch), F.lit(by)), characters, text)


def without_white_space(text: Column) -> Column:
    return replace_each(text, WHITE_SPACE, "")


def words_of(text: Column) -> Column:
    """The words of a text: its maximal runs of characters other than white space."""
    return F.array_remove(F.split(replace_each(text, WHITE_SPACE[1:], " "), " ", -1), "")


def once(df: DataFrame, **columns: Column) -> DataFrame:
    """Adds columns whose value is computed once, however often later expressions use it.

    The optimiser merges neighbouring projections by copying expressions into
    every place that uses them; a one-element ``inline`` keeps them apart.
    """
    named = [c.alias(name) for name, c in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*named))))
