"""End-to-end batch jobs from crawled pages."""

from __future__ import annotations

import json

from reelsense.plans import crawl as C
from reelsense.plans import pipeline as PL


def test_scored_budget_movies_rows(spark, sf001):
    scored = {r.row_pos: r for r in PL.scored_budget_movies(spark, sf001).collect()}
    fetched = [r for r in C.fetch_movies(spark, sf001).collect() if r.found and r.reviews]
    assert set(scored) == {r.row_pos for r in fetched}
    for r in fetched:
        s = scored[r.row_pos]
        assert s.reviews == len(r.reviews) and 0 <= s.positives <= s.reviews
        assert s.sentiment_score == 10 * s.positives // s.reviews


def test_pages_to_leaderboards_genre_keys(spark, sf001):
    snaps = {r.topic: json.loads(r.snapshot) for r in PL.pages_to_leaderboards(spark, sf001).collect()}
    fetched = [r for r in C.fetch_movies(spark, sf001).collect() if r.found and r.reviews]
    genres = {g for r in fetched for g in r.genres}
    assert set(snaps["genre"]) == genres
    assert set(snaps) <= {"genre", "director", "actors", "years", "score"}
    assert len(snaps["director"]) <= 10 and set(snaps["score"]) == {"score", "sentiment"}
    assert all(0 <= v <= 10 for v in snaps["genre"].values())
