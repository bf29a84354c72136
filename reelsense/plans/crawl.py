"""Jobs over the crawl tables: listing rows, page lookups, crawl coverage and raw movie records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.operators import pages as P
from reelsense.session import new_run_dir
from reelsense.sinks import publish_messages, write_table
from reelsense.sources import read_table

REVIEW_STRUCT = "array<struct<title:string,score:double,content:string>>"
MOVIE_COLUMNS = ["title", "genres", "score", "year", "director", "actors", "reviews"]


def _latest_film_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.latest_fetches(read_table(spark, data_dir, "film_pages"))


def _budget_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.budget_rows(P.latest_fetches(read_table(spark, data_dir, "budget_pages")))


def _valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _budget_rows(spark, data_dir).where(F.col("valid")).drop("valid")


def _with_page_urls(hits: DataFrame, site: str = P.FILM_SITE) -> DataFrame:
    """Adds the urls of the title and reviews pages that a search hit leads to; null without a hit."""
    reviews_url = F.concat(F.lit(site + "/title/"), F.col("title_id"), F.lit("/reviews?ref_=tt_urv"))
    return (hits.withColumn("title_url", F.when(F.col("hit").isNotNull(), F.concat(F.lit(site), F.col("hit"))))
            .withColumn("reviews_url", F.when(F.col("hit").isNotNull(), reviews_url)))


def _crawl_urls(spark: SparkSession, data_dir: str, site: str = P.FILM_SITE) -> DataFrame:
    names = _valid_rows(spark, data_dir).select("name").distinct()
    hits = P.search_hits(_latest_film_pages(spark, data_dir), site).select(
        F.col("url").alias("search_url"), "hit", "title_id")
    urls = names.withColumn("search_url", P.search_url(F.col("name"), site)).join(hits, "search_url", "left")
    return _with_page_urls(urls, site).select("name", "search_url", "title_url", "reviews_url", "hit")


def _statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.latest_status(read_table(spark, data_dir, "film_pages").select("url", "fetched_at", "status"))


def _assembled(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed name with ``found`` and the movie fields (null unless found)."""
    # Names without a hit get urls of their own that match nothing; null urls would all be joined in one task.
    nowhere = F.concat(F.lit("none "), "name")
    urls = _crawl_urls(spark, data_dir).withColumns({c: F.coalesce(c, nowhere) for c in ("title_url", "reviews_url")})
    status = _statuses(spark, data_dir)
    latest = _latest_film_pages(spark, data_dir)
    titles = P.title_pages(latest).withColumnRenamed("url", "title_url")
    reviews = (P.review_pages(latest)
               .groupBy(F.col("url").alias("reviews_url"))
               .agg(F.array_sort(F.collect_list(F.struct("review_pos", "title", "score", "content"))).alias("__r")))
    joined = (urls
              .join(status.select(F.col("url").alias("title_url"), F.col("status").alias("__ts")), "title_url", "left")
              .join(status.select(F.col("url").alias("reviews_url"), F.col("status").alias("__rs")), "reviews_url",
                    "left")
              .join(titles, "title_url", "left")
              .join(reviews, "reviews_url", "left"))
    found = F.col("hit").isNotNull() & F.coalesce(F.col("__ts") == 200, F.lit(False)) & \
        F.coalesce(F.col("__rs") == 200, F.lit(False))
    review_list = F.coalesce(
        F.transform("__r", lambda r: F.struct(r["title"].alias("title"), r["score"].alias("score"),
                                              r["content"].alias("content"))),
        F.array().cast(REVIEW_STRUCT))
    return joined.select(
        "name", found.alias("found"),
        *[F.when(found, F.col(c)).alias(c) for c in ["title", "genres", "score", "year", "director", "actors"]],
        F.when(found, review_list).alias("reviews"))


def _fetched_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _valid_rows(spark, data_dir)
    return rows.join(_assembled(spark, data_dir), "name", "left").select(
        "row_pos", "budget", "gross", F.coalesce("found", F.lit(False)).alias("found"), *MOVIE_COLUMNS)


def encode_raw_movie(df: DataFrame) -> F.Column:
    """JSON message of a fetched movie: a stub holds only budget and gross."""
    full = F.to_json(F.struct("budget", "gross", *MOVIE_COLUMNS), {"ignoreNullFields": "false"})
    stub = F.to_json(F.struct("budget", "gross"), {"ignoreNullFields": "false"})
    return F.when(F.col("found"), full).otherwise(stub)


# --- jobs -------------------------------------------------------------------


def latest_page_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current page per film-site url, with how often it was fetched."""
    return _latest_film_pages(spark, data_dir)


def budget_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed film of the latest good listing pages; rows whose money does not parse are quarantined."""
    rows = _budget_rows(spark, data_dir)
    run = new_run_dir(spark, "budget_rows")
    write_table(rows, run + "/rows")
    result = spark.read.parquet(run + "/rows")
    write_table(result.where(~F.col("valid")), run + "/quarantine")
    return result


def budget_head(spark: SparkSession, data_dir: str, max_rows: int = 5000) -> DataFrame:
    """The first ``max_rows`` listing positions that hold valid rows, as the crawler takes them."""
    return _budget_rows(spark, data_dir).where((F.col("row_pos") < max_rows) & F.col("valid")).drop("valid")


def search_first_hit(spark: SparkSession, data_dir: str) -> DataFrame:
    """First search result link of every good search page."""
    return P.search_hits(_latest_film_pages(spark, data_dir))


def crawl_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search, title and reviews URLs that each distinct listed name needs."""
    return _crawl_urls(spark, data_dir).drop("hit")


def movie_page_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title, genres, rating, year, director and cast of every good title page."""
    return P.title_pages(_latest_film_pages(spark, data_dir))


def review_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated user reviews of every good reviews page, in page order."""
    return P.review_pages(_latest_film_pages(spark, data_dir))


def assemble_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed name's movie record from its three pages, all or nothing."""
    return _assembled(spark, data_dir)


def crawl_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows counted by how far their page lookup got."""
    return _outcomes(spark, data_dir).groupBy("outcome").agg(F.count(F.lit(1)).alias("listings"))


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _valid_rows(spark, data_dir).select("row_pos", "name")
    urls = _crawl_urls(spark, data_dir)
    status = _statuses(spark, data_dir)

    def st(url_col: str, alias: str) -> DataFrame:
        return status.select(F.col("url").alias(url_col), F.col("status").alias(alias))

    joined = (rows.join(urls, "name", "left")
              .join(st("search_url", "__ss"), "search_url", "left")
              .join(st("title_url", "__ts"), "title_url", "left")
              .join(st("reviews_url", "__rs"), "reviews_url", "left"))
    outcome = (F.when(F.col("__ss").isNull(), "search_unfetched")
               .when(F.col("__ss") != 200, "search_error")
               .when(F.col("hit").isNull(), "no_hit")
               .when(F.col("__ts").isNull(), "title_unfetched")
               .when(F.col("__ts") != 200, "title_error")
               .when(F.col("__rs").isNull(), "reviews_unfetched")
               .when(F.col("__rs") != 200, "reviews_error")
               .otherwise("ok"))
    step_url = (F.when(F.col("__ss").isNull() | (F.col("__ss") != 200), F.col("search_url"))
                .when(F.col("__ts").isNull() | (F.col("__ts") != 200), F.col("title_url"))
                .otherwise(F.col("reviews_url")))
    step_status = (F.when(F.col("__ss").isNull() | (F.col("__ss") != 200), F.col("__ss"))
                   .when(F.col("__ts").isNull() | (F.col("__ts") != 200), F.col("__ts"))
                   .otherwise(F.col("__rs")))
    return joined.select("row_pos", "name", outcome.alias("outcome"), step_url.alias("step_url"),
                         step_status.alias("step_status"))


def recrawl_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page URLs the next crawl must fetch: never fetched, or last answered 429 or 5xx."""
    waiting = _outcomes(spark, data_dir).where(F.col("outcome").endswith("_unfetched") |
                                               F.col("outcome").endswith("_error"))
    reason = (F.when(F.col("step_status").isNull(), "never")
              .when((F.col("step_status") == 429) | ((F.col("step_status") >= 500) & (F.col("step_status") < 600)),
                    "retry"))
    queued = waiting.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return (queued.groupBy(F.col("step_url").alias("url"))
            .agg(F.first("reason").alias("reason"), F.first("step_status").alias("last_status"),
                 F.count(F.lit(1)).alias("listings")))


def fetch_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw movie record per valid listing row, full or stub, published to the raw topic folder."""
    movies = _fetched_movies(spark, data_dir)
    run = new_run_dir(spark, "fetch_movies")
    write_table(movies, run + "/movies")
    result = spark.read.parquet(run + "/movies")
    publish_messages(result.select(encode_raw_movie(result).alias("value")), run + "/topics/raw")
    write_table(_budget_rows(spark, data_dir).where(~F.col("valid")), run + "/quarantine")
    return result


def movie_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON message the crawler publishes for each fetched movie row."""
    movies = _fetched_movies(spark, data_dir)
    return movies.select("row_pos", encode_raw_movie(movies).alias("value"))


def page_fetch_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry behaviour of the crawler per fetched url of both sites.

    ``fetches`` counts distinct fetches, ``failed`` those answered with a
    status other than 200; ``recovered`` is true when the url failed before
    and its latest fetch is good.  Copies of a fetch count once.
    """
    def one(name: str, site: str) -> DataFrame:
        return read_table(spark, data_dir, name).select(F.lit(site).alias("site"), "url", "fetched_at", "status")

    fetches = one("budget_pages", "budgets").unionByName(one("film_pages", "films")) \
        .dropDuplicates(["site", "url", "fetched_at"])
    per_url = fetches.groupBy("site", "url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.sum((F.col("status") != 200).cast("long")).alias("failed"),
        F.max(F.struct("fetched_at", "status")).alias("__l"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"))
    return per_url.select(
        "site", "url", "fetches", "failed",
        ((F.col("failed") > 0) & (F.col("__l.status") == 200)).alias("recovered"),
        F.col("__l.status").alias("last_status"), "first_fetch", "last_fetch")


def page_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of each film page's latest good fetch against the newest fetch of all, stalest first.

    Pages that were never fetched well have no age and come before all others.
    """
    pages = read_table(spark, data_dir, "film_pages").select("url", "status", "fetched_at")
    newest = pages.agg(F.max(F.unix_micros("fetched_at"))).scalar()
    last_good = F.max(F.when(F.col("status") == 200, F.col("fetched_at")))
    return (pages.groupBy("url").agg(last_good.alias("last_good"))
            .withColumn("age_us", newest - F.unix_micros("last_good"))
            .orderBy(F.col("age_us").desc_nulls_first(), "url"))


def _plain_name(text: str) -> F.Column:
    """A name without differences in letter case and white space."""
    return F.btrim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def suspect_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed films whose looked-up page names another film or none: ``row_pos, name, title, reason``.

    The lookup takes the first search hit unseen, so these films' budgets would be joined to
    the wrong reviews.
    """
    looked_up = (_valid_rows(spark, data_dir).select("row_pos", "name")
                 .join(_assembled(spark, data_dir).where("found").select("name", "title"), "name"))
    bare = looked_up.withColumn("bare", F.regexp_replace("title", r"(?U)\s*\([0-9]{4}\)\z", ""))
    return (bare.where(_plain_name("name") != _plain_name("bare"))
            .select("row_pos", "name", "title", F.when(F.col("title") == "", "untitled").otherwise("other").alias("reason")))


# --- reference SQL (DuckDB) ---------------------------------------------------

# HTML text of a fragment column: tags removed, the entities the crawl uses decoded.
_TEXT_SQL = ("replace(replace(replace(replace(replace(replace(regexp_replace({x}, '<[^>]*>', '', 'g'), "
             "'&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '\"'), '&#39;', ''''), '&amp;', '&')")


def _text_sql(x: str) -> str:
    return _TEXT_SQL.format(x=x)


LATEST_PAGE_FETCH_SQL = """
SELECT url, arg_max(status, fetched_at) AS status, max(fetched_at) AS fetched_at,
       arg_max(html, fetched_at) AS html, count(DISTINCT fetched_at) AS fetches,
       arg_max(status, fetched_at) = 200 AS ok
FROM film_pages GROUP BY url
"""

BUDGET_ROWS_SQL = r"""
WITH latest AS (
    SELECT url, arg_max(status, fetched_at) AS status, arg_max(html, fetched_at) AS html
    FROM budget_pages GROUP BY url
),
pages AS (
    SELECT url, CAST(regexp_extract(url, '(\d+)$', 1) AS BIGINT) AS page_no,
           regexp_extract_all(html, '(?is)<td\b[^>]*>(.*?)</td>', 1) AS cells
    FROM latest WHERE status = 200
),
rows_ AS (
    SELECT url, page_no, i, cells FROM pages, range(0, len(cells) // 6) t(i)
),
parsed AS (
    SELECT url, page_no, i,
        regexp_replace(""" + _text_sql("cells[6 * i + 3]") + r""", '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')
            AS name,
        TRY_CAST(replace(replace(""" + _text_sql("cells[6 * i + 4]") + r""", '$', ''), ',', '') AS BIGINT) AS b,
        TRY_CAST(replace(replace(""" + _text_sql("cells[6 * i + 6]") + r""", '$', ''), ',', '') AS BIGINT) AS g
    FROM rows_
),
budget_rows AS (
    SELECT CAST(row_number() OVER (ORDER BY page_no, i) - 1 AS INTEGER) AS row_pos, url AS page_url, name,
           CASE WHEN b IS NOT NULL AND g IS NOT NULL THEN b END AS budget,
           CASE WHEN b IS NOT NULL AND g IS NOT NULL THEN g END AS gross,
           b IS NOT NULL AND g IS NOT NULL AS valid
    FROM parsed
)
"""

BUDGET_ROWS_RESULT_SQL = BUDGET_ROWS_SQL + "SELECT * FROM budget_rows"

BUDGET_HEAD_SQL = BUDGET_ROWS_SQL + """
SELECT row_pos, page_url, name, budget, gross FROM budget_rows WHERE row_pos < 5000 AND valid
"""

# Latest film pages and the first hit of every good search page.
SEARCH_HITS_SQL = r"""
film_latest AS (
    SELECT url, arg_max(status, fetched_at) AS status, arg_max(html, fetched_at) AS html
    FROM film_pages GROUP BY url
),
firsts AS (
    SELECT url, list_filter(regexp_extract_all(html, '(?is)<td\b[^>]*>.*?</td>', 0),
        lambda c: regexp_matches(regexp_extract(c, '(?is)^<td\b[^>]*?\bclass\s*=\s*["'']([^"'']*)["'']', 1),
                                 '(^|\s)result_text(\s|$)'))[1] AS cell
    FROM film_latest WHERE starts_with(url, 'http://films.example/find?') AND status = 200
),
tags AS (
    SELECT url, cell, regexp_extract(cell, '(?is)<a\b[^>]*>', 0) AS a_tag FROM firsts
),
hit_texts AS (
    SELECT url, CASE WHEN cell IS NOT NULL AND a_tag <> '' AND regexp_matches(a_tag, '(?is)\bhref\s*=')
        THEN """ + _text_sql("regexp_extract(a_tag, '(?is)\\bhref\\s*=\\s*\"([^\"]*)\"', 1)") + r""" END AS hit
    FROM tags
),
hits AS (
    SELECT url, hit, CASE WHEN hit IS NOT NULL THEN split_part(hit, '/', 3) END AS title_id FROM hit_texts
)
"""

SEARCH_FIRST_HIT_SQL = "WITH " + SEARCH_HITS_SQL + "SELECT url, hit, title_id FROM hits"

CRAWL_URLS_SQL = BUDGET_ROWS_SQL + "," + SEARCH_HITS_SQL + r""",
names AS (
    SELECT DISTINCT name FROM budget_rows WHERE valid
),
searches AS (
    SELECT name, 'http://films.example/find?ref_=nv_sr_fn&q='
        || replace(replace(replace(url_encode(name), '%20', '+'), '%2A', '*'), '~', '%7E') || '&s=tt' AS search_url
    FROM names
)
SELECT s.name, s.search_url,
    CASE WHEN h.hit IS NOT NULL THEN 'http://films.example' || h.hit END AS title_url,
    CASE WHEN h.hit IS NOT NULL THEN 'http://films.example/title/' || h.title_id || '/reviews?ref_=tt_urv' END
        AS reviews_url
FROM searches s LEFT JOIN hits h ON s.search_url = h.url
"""

PAGE_FETCH_RETRIES_SQL = """
WITH f AS (
    SELECT DISTINCT 'budgets' AS site, url, fetched_at, status FROM budget_pages
    UNION ALL
    SELECT DISTINCT 'films' AS site, url, fetched_at, status FROM film_pages
)
SELECT site, url, count(*) AS fetches, CAST(sum(CASE WHEN status <> 200 THEN 1 ELSE 0 END) AS BIGINT) AS failed,
       sum(CASE WHEN status <> 200 THEN 1 ELSE 0 END) > 0 AND arg_max(status, fetched_at) = 200 AS recovered,
       arg_max(status, fetched_at) AS last_status, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM f GROUP BY site, url
"""

PAGE_FRESHNESS_SQL = """
SELECT url, max(fetched_at) FILTER (status = 200) AS last_good,
    epoch_us((SELECT max(fetched_at) FROM film_pages)) - epoch_us(max(fetched_at) FILTER (status = 200)) AS age_us
FROM film_pages GROUP BY url
"""
