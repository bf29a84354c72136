"""Freshness of pages and suspect lookups."""

from __future__ import annotations

import re

import pytest

from reelsense.plans import crawl as C
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_freshness_matches_reference(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same(C.page_freshness(spark, d), d, C.PAGE_FRESHNESS_SQL)
    ages = [r.age_us for r in C.page_freshness(spark, d).collect()]
    assert ages == sorted(ages, key=lambda a: (a is not None, -(a or 0))) and min(a for a in ages if a is not None) >= 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_suspects_are_the_films_whose_names_differ(spark, data_root, folder):
    d = f"{data_root}/{folder}"

    def plain(text):
        return re.sub(r"\s+", " ", text.lower()).strip(" ")

    names = {r.row_pos: r.name for r in C.budget_rows(spark, d).where("valid").select("row_pos", "name").collect()}
    want = {(r.row_pos, names[r.row_pos], r.title, "other" if r.title else "untitled")
            for r in C.fetch_movies(spark, d).where("found").collect()
            if plain(names[r.row_pos]) != plain(re.sub(r"\s*\([0-9]{4}\)\Z", "", r.title))}
    assert {tuple(r) for r in C.suspect_lookups(spark, d).collect()} == want and want
