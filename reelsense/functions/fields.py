"""Column functions for the fields the crawler scrapes and the corpus labels.

Each mirrors one rule of the crawler: money cells lose every '$' and ',',
page titles lose their last seven characters, years lose their brackets,
names are trimmed of Unicode white space, and so on.  Defaults for missing
or unparsable values are applied by the callers that need them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelsense.functions.html import trim_unicode


def parse_dollars(text: Column) -> Column:
    """``$425,000,000`` -> 425000000 as BIGINT; null when the rest is not a whole number."""
    return F.translate(text, "$,", "").try_cast("bigint")


def clean_title(text: Column) -> Column:
    """A page title without its last seven characters (the site suffix); '' when missing or shorter."""
    return F.coalesce(F.substring(text, F.lit(1), F.greatest(F.char_length(text) - 7, F.lit(0))), F.lit(""))


def parse_year(text: Column) -> Column:
    """``(2001)`` -> 2001: the text without its first and last character as INT; 0 when that fails."""
    inner = F.when(F.char_length(text) >= 2, F.substring(text, F.lit(2), F.char_length(text) - 2))
    return F.coalesce(inner.try_cast("int"), F.lit(0))


def parse_movie_rating(text: Column) -> Column:
    """The site rating as DOUBLE; 0.0 when missing or not a number (``N/A``)."""
    return F.coalesce(text.try_cast("double"), F.lit(0.0))


def parse_review_rating(alt: Column) -> Column:
    """``8/10`` -> 8.0, unscaled: the part before the first '/' as DOUBLE; null when not a number."""
    return F.substring_index(alt, "/", 1).try_cast("double")


def clean_name(text: Column) -> Column:
    """A person or film name trimmed of leading and trailing Unicode white space."""
    return trim_unicode(text)


def clean_actor(text: Column) -> Column:
    """An actor name trimmed, then with every comma removed (``Jr.`` keeps its dot)."""
    return F.replace(trim_unicode(text), F.lit(","), F.lit(""))


def title_id(href: Column) -> Column:
    """``/title/tt1/?x`` -> ``tt1``: the third '/'-separated field of a title link."""
    return F.get(F.split(href, "/"), 2)


def encode_label(label: Column) -> Column:
    """Corpus label to class: 'neg' is 0, any other label 1."""
    return F.when(label == "neg", F.lit(0)).otherwise(F.lit(1)).cast("int")
