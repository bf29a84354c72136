"""Save-topic leaderboard jobs against their reference SQL, on sf0.01 and the odd tables."""

from __future__ import annotations

import pytest

from reelsense.plans import leaderboards as L
from tests.oracle import assert_same

CASES = [
    (L.movie_sentiment_score, L.MOVIE_SENTIMENT_SCORE_SQL, ()),
    (L.genre_sentiment, L.GENRE_SENTIMENT_SQL, ()),
    (L.director_sentiment, L.DIRECTOR_SENTIMENT_SQL, ()),
    (L.actor_sentiment, L.ACTOR_SENTIMENT_SQL, ()),
    (L.year_sentiment, L.YEAR_SENTIMENT_SQL, ()),
    (L.score_vs_sentiment, L.SCORE_VS_SENTIMENT_SQL, ()),
    (L.top_directors, L.TOP_DIRECTORS_SQL, ()),
    (L.top_actors, L.TOP_ACTORS_SQL, ()),
    (L.top_years, L.TOP_YEARS_SQL, ()),
    (L.sentiment_by_dimension, L.SENTIMENT_BY_DIMENSION_SQL, ()),
    (L.save_topic_leaderboards, L.SAVE_TOPIC_LEADERBOARDS_SQL, ("snapshot",)),
    (L.snapshot_decode, L.SNAPSHOT_DECODE_SQL, ()),
    (L.genre_year_sentiment, L.GENRE_YEAR_SENTIMENT_SQL, ()),
    (L.genre_box_office, L.GENRE_BOX_OFFICE_SQL, ()),
    (L.director_year_sentiment, L.DIRECTOR_YEAR_SENTIMENT_SQL, ()),
    (L.repeated_titles, L.REPEATED_TITLES_SQL, ()),
    (L.movie_decode, L.MOVIE_DECODE_SQL, ()),
    (L.review_rating_sentiment, L.REVIEW_RATING_SENTIMENT_SQL, ()),
]


@pytest.mark.parametrize("job,sql,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql, json_cols):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql, json_cols)


def test_approximations_within_bounds(spark, data_root):
    """Sketch results against exact values computed by brute force on the driver."""
    import math
    from collections import Counter

    d = f"{data_root}/sf0.01"
    from reelsense.plans.common import scored_save_movies
    movies = scored_save_movies(spark, d).select("genres", "actors", "sentiment_score").collect()
    actors = Counter(a for m in movies for a in m.actors)
    exact = len(actors)
    est = L.approx_distinct_actors(spark, d).first().distinct_actors
    assert abs(est - exact) <= 0.03 * exact
    total = sum(actors.values())
    hitters = {r["actor"]: r["count"] for r in L.actor_heavy_hitters(spark, d).collect()}
    for a, c in actors.items():
        if c >= 0.01 * total:
            assert a in hitters and abs(hitters[a] - c) <= 0.001 * total
        if c < 0.005 * total:
            assert a not in hitters
    by_genre = {}
    for m in movies:
        for g in m.genres:
            by_genre.setdefault(g, []).append(m.sentiment_score)
    for r in L.genre_score_quantiles(spark, d).collect():
        scores = sorted(by_genre[r.genre])
        n = len(scores)
        assert r.movies == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            exact_v = next(v for v in scores if sum(1 for x in scores if x <= v) >= q * n)
            rank_exact = sum(1 for x in scores if x <= exact_v)
            lo = sum(1 for x in scores if x < got) + 1
            hi = sum(1 for x in scores if x <= got)
            tol = max(1, math.ceil(0.01 * n))
            assert lo - tol <= rank_exact <= hi + tol


def test_rank_within_dimension_brute_force(spark):
    """Ranks over many range partitions equal a sort done in Python."""
    import random

    from reelsense.operators.ranking import rank_within_dimension

    rnd = random.Random(7)
    rows = [(d, (str(rnd.randint(1900, 2030)) if d == "year" else f"k{rnd.randint(0, 10**6)}"), rnd.randint(0, 10))
            for d in ("genre", "actor", "year") for _ in range(3000)]
    rows = list({(d, k): (d, k, a) for d, k, a in rows}.values())
    df = spark.createDataFrame(rows, "dimension string, key string, avg_score int").repartition(7)
    got = {(r.dimension, r.key): r.rank for r in rank_within_dimension(df).collect()}
    want = {}
    for d in ("genre", "actor", "year"):
        ordered = sorted((r for r in rows if r[0] == d),
                         key=lambda r: (-r[2], int(r[1]) if d == "year" else 0, r[1]))
        for i, r in enumerate(ordered):
            want[(d, r[1])] = i + 1
    assert got == want
