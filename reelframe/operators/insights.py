"""Catalog and rating analytics: rankings, per-genre statistics, label
mixes, histograms, co-occurrence and release years.

Per-movie statistics are computed once per plan and joined on movieId
after aggregation.  Genre and term columns of the feature table are
unpivoted with a generator over the row's own flags, so each row expands
to at most the vocabulary size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelframe.functions.columns import release_year, split_literal, utc_month_start, utc_year
from reelframe.functions.vocab import GENRE_COLUMNS, TAG_COLUMNS
from reelframe.operators.explore import top_k_lookup
from reelframe.operators.labeling import rating_stats, thresholds
from reelframe.operators.merge import record_history


def most_rated(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Titles of the k movieIds with the most non-null ratings; the cut comes before the lookup."""
    return top_k_lookup(rating_stats(ratings), movies, "ratingCount", k)


def top_rated(ratings: DataFrame, movies: DataFrame, k: int = 10, stats: DataFrame | None = None) -> DataFrame:
    """The k catalog movies with the best mean among those rated at least avgCount times.

    ``stats`` may pass the per-movie rating stats computed once.
    """
    stats = rating_stats(ratings) if stats is None else stats
    avg_count = thresholds(stats).select("avgCount").scalar()
    candidates = (stats.where(F.col("ratingCount") >= avg_count)
                  .join(movies.select("movieId", "title"), "movieId", "inner"))
    return (candidates.orderBy(F.col("ratingAvg").desc(), F.col("ratingCount").desc(),
                               F.col("movieId").asc())
            .limit(k).select("movieId", "title", "ratingAvg", "ratingCount"))


def distinct_movie_tokens(movies: DataFrame) -> DataFrame:
    """(movieId, genre): each distinct genre token of each movie once."""
    return movies.select("movieId", F.explode(F.array_distinct(split_literal("genres"))).alias("genre"))


def genre_rating_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre token: movies carrying it, how many are rated, and the mean of their means."""
    stats = rating_stats(ratings).select("movieId", "ratingAvg")
    return (distinct_movie_tokens(movies).join(stats, "movieId", "left")
            .groupBy("genre").agg(F.count(F.lit(1)).alias("movies"),
                                  F.count("ratingAvg").alias("rated_movies"),
                                  F.avg("ratingAvg").alias("mean_rating")))


def flagged_terms(features: DataFrame, columns, out: str) -> DataFrame:
    """One row per (row, flag column set to 1.0): the column name under ``out`` plus label."""
    names = F.array(*[F.when(F.col(f"`{c}`") == 1.0, F.lit(c)) for c in columns])
    return features.select("label", F.explode(F.array_compact(names)).alias(out))


def genre_label_distribution(features: DataFrame) -> DataFrame:
    """Feature-table rows per (genre column set, label)."""
    return (flagged_terms(features, list(GENRE_COLUMNS.values()), "genre")
            .groupBy("genre", "label").agg(F.count(F.lit(1)).alias("movies")))


def tag_label_lift(features: DataFrame) -> DataFrame:
    """Per (tag column, label): rows, share among the term's rows, and lift over the label's share.

    One pass over the feature table counts both the (term, label) pairs
    and the rows per label (under an empty term, which no column has).
    The per-term and overall totals come from windows over that small
    result, which holds at most (terms + 1) x labels rows.
    """
    names = F.array(F.lit(""), *[F.when(F.col(f"`{c}`") == 1.0, F.lit(c)) for c in TAG_COLUMNS.values()])
    counts = (features.select("label", F.explode(F.array_compact(names)).alias("term"))
              .groupBy("term", "label").agg(F.count(F.lit(1)).alias("movies")))
    is_total = F.col("term") == ""
    by_label = Window.partitionBy("label")
    by_term = Window.partitionBy("term")
    everything = Window.partitionBy()
    with_totals = counts.select(
        "term", "label", "movies",
        F.max(F.when(is_total, F.col("movies"))).over(by_label).alias("label_rows"),
        F.sum(F.when(is_total, F.col("movies"))).over(everything).alias("n"),
        F.sum("movies").over(by_term).alias("term_rows"))
    share = F.col("movies") / F.col("term_rows")
    return with_totals.where(~is_total).select(
        "term", "label", "movies", share.alias("share"),
        (share / (F.col("label_rows") / F.col("n"))).alias("lift"))


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per distinct rating value, null and off-scale values included."""
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("rows"))


def genre_cooccurrence(movies: DataFrame) -> DataFrame:
    """Movies per unordered pair of different genre tokens carried together.

    Each row expands to the pairs of its own distinct tokens (sorted by
    code point, so genre_a < genre_b), which is quadratic only in the
    handful of genres one movie lists; pair counts combine map-side.
    """
    toks = F.array_sort(F.array_distinct(split_literal("genres")))
    pairs = F.flatten(F.transform(
        toks, lambda x, i: F.transform(
            F.slice(toks, i + 2, F.greatest(F.array_size(toks) - i - 1, F.lit(0))),
            lambda y: F.struct(x.alias("genre_a"), y.alias("genre_b")))))
    return (movies.select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b"))
            .agg(F.count(F.lit(1)).alias("movies")))


def genre_pair_lift(movies: DataFrame) -> DataFrame:
    """Genre pairs with the movies carrying both, the number expected by chance and their ratio.

    Chance means that the two tokens are spread over all movies
    independently of each other.  Movies without genres count among all.
    """
    pairs = genre_cooccurrence(movies)
    carriers = (movies.select(F.explode(F.array_distinct(split_literal("genres"))).alias("genre"))
                .groupBy("genre").agg(F.count("*").alias("carriers")))
    total = movies.agg(F.count("*").alias("total"))
    # One row for each genre name, and the one-row total: both meet the pairs as broadcasts Spark measures itself.
    out = (pairs.join(carriers.select(F.col("genre").alias("genre_a"), F.col("carriers").alias("a")), "genre_a")
           .join(carriers.select(F.col("genre").alias("genre_b"), F.col("carriers").alias("b")), "genre_b")
           .withColumn("expected", F.col("a") * F.col("b") / total.scalar()))
    return out.select("genre_a", "genre_b", "movies", "expected", (F.col("movies") / F.col("expected")).alias("lift"))


def rating_gaps(ratings: DataFrame, session_gap_minutes: int = 30) -> DataFrame:
    """Per user: rating events, sessions and the exact median gap between consecutive events in seconds.

    An event is a distinct (userId, movieId, timestamp); a session ends
    where more than ``session_gap_minutes`` pass before the next event.
    The next event comes from windows over blocks of about 13 days, then over
    one row per (user, block), so a user with a large share of all ratings
    is never one window.  The median reads each user's distinct gaps with
    their frequencies; gaps of whole seconds within decades have at most
    some ten thousand different values.
    """
    moments = (ratings.select("userId", "movieId", F.unix_micros("timestamp").alias("at")).distinct()
               .groupBy("userId", "at").agg(F.count("*").alias("events")))
    following = record_history(moments, "userId", "at", block_size=1 << 40)
    seconds = (F.col("replaced_by") - F.col("at")) / 1_000_000
    # Events at the same moment have gaps of zero between them.
    gaps = F.array(F.struct(F.lit(0.0).alias("gap"), (F.col("events") - 1).alias("times"), F.lit(0).alias("events")),
                   F.struct(seconds.alias("gap"), F.lit(1).cast("long").alias("times"), F.col("events").alias("events")))
    rows = following.select("userId", F.explode(gaps).alias("g")).select("userId", "g.*").where("times > 0")
    return rows.groupBy("userId").agg(
        F.sum("events").alias("events"),
        (F.count_if(F.col("gap") > 60 * session_gap_minutes) + 1).alias("sessions"),
        F.percentile("gap", F.lit(0.5), F.col("times")).alias("median_gap_seconds"))


def movies_per_release_year(movies: DataFrame) -> DataFrame:
    """Catalog rows per release year; titles without a year count under null."""
    return movies.groupBy(release_year("title").alias("year")).agg(F.count(F.lit(1)).alias("movies"))


def user_rating_profiles(ratings: DataFrame) -> DataFrame:
    """Per user: rows delivered, non-null ratings, their mean, and the first and last rating time.

    One hash aggregate on userId with partial results map-side; a user who
    delivers a large share of all rows adds one partial row per partition.
    """
    return ratings.groupBy("userId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("rating").alias("ratings"),
        F.avg("rating").alias("mean_rating"),
        F.min("timestamp").alias("first_rated"),
        F.max("timestamp").alias("last_rated"))


def user_tag_concentration(tags: DataFrame, k: int = 20) -> DataFrame:
    """The k users with the most tag rows (ties to the smaller userId), with their share of all rows.

    Per-user counts combine map-side; the top k are cut without a global
    sort, and the running share is a window over those k rows only.
    """
    per_user = tags.groupBy("userId").agg(F.count(F.lit(1)).alias("tag_rows"))
    total = tags.agg(F.count(F.lit(1))).scalar()
    top = per_user.orderBy(F.col("tag_rows").desc(), F.col("userId").asc()).limit(k)
    order = Window.orderBy(F.col("tag_rows").desc(), F.col("userId").asc())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return top.select(
        F.row_number().over(order).alias("rank"), "userId", "tag_rows",
        (F.col("tag_rows") / total).alias("share"),
        (F.sum("tag_rows").over(running) / total).alias("cumulative_share"))


def ratings_per_movie_year(ratings: DataFrame) -> DataFrame:
    """Sum and count of non-null stars per (movieId, UTC rating year), combined map-side."""
    return ratings.groupBy("movieId", utc_year("timestamp").alias("rating_year")).agg(
        F.sum("rating").alias("stars"), F.count("rating").alias("ratings"))


def rating_time_drift(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Non-null ratings and their mean per (release year, UTC rating year) of catalog movies.

    Ratings are first reduced to (movieId, rating year) sums and counts,
    which combine map-side, so the most rated movie reaches the join as one
    row per year rather than as all of its ratings.  Only that small
    aggregate meets the catalog, and the cells are regrouped by the release
    year parsed from the title (null when the title has none).  Ratings of
    movieIds missing from the catalog have no release year and are left out.
    Means are sums over counts, exact for half-step stars.
    """
    per_movie_year = ratings_per_movie_year(ratings)
    years = movies.select("movieId", release_year("title").alias("release_year"))
    cells = (per_movie_year.join(years, "movieId", "inner")
             .groupBy("release_year", "rating_year")
             .agg(F.sum("stars").alias("stars"), F.sum("ratings").alias("ratings")))
    return cells.select("release_year", "rating_year", "ratings",
                        (F.col("stars") / F.when(F.col("ratings") > 0, F.col("ratings"))).alias("mean_rating"))


def movie_rating_quartiles(ratings: DataFrame) -> DataFrame:
    """Exact first quartile, median and third quartile of each movie's non-null stars.

    Each is the lower quantile: the smallest value whose 1-based rank in
    ascending order reaches ceil(q * n), repeats included.  Stars take few
    distinct values, so ratings are first counted per (movieId, stars),
    which combines map-side; the running counts are a window over those
    few rows per movie, never over a movie's ratings.
    """
    hist = (ratings.where(F.col("rating").isNotNull())
            .groupBy("movieId", "rating").agg(F.count(F.lit(1)).alias("k")))
    ordered = Window.partitionBy("movieId").orderBy("rating").rowsBetween(Window.unboundedPreceding,
                                                                          Window.currentRow)
    running = hist.select("movieId", "rating", F.sum("k").over(ordered).alias("upto"),
                          F.sum("k").over(Window.partitionBy("movieId")).alias("n"))

    def lower_quantile(numerator: int, denominator: int) -> F.Column:
        rank = F.expr(f"(n * {numerator} + {denominator - 1}) div {denominator}")
        return F.min(F.when(F.col("upto") >= rank, F.col("rating")))

    return running.groupBy("movieId").agg(
        F.first("n").alias("ratings"), lower_quantile(1, 4).alias("q1"),
        lower_quantile(1, 2).alias("median"), lower_quantile(3, 4).alias("q3"))


def genre_rating_drift(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Non-null ratings and their mean per (genre token, UTC rating year) of catalog movies.

    A movie counts once under each of its distinct genre tokens.  Ratings
    are reduced to one row per (movieId, rating year) before they meet the
    movie's tokens, so the join and the regrouping never see single
    ratings, and the most rated movie adds one row per year and token.
    """
    cells = (ratings_per_movie_year(ratings).join(distinct_movie_tokens(movies), "movieId", "inner")
             .groupBy("genre", "rating_year")
             .agg(F.sum("stars").alias("stars"), F.sum("ratings").alias("ratings")))
    return cells.select("genre", "rating_year", "ratings",
                        (F.col("stars") / F.when(F.col("ratings") > 0, F.col("ratings"))).alias("mean_rating"))


def tag_adoption_by_month(tags: DataFrame) -> DataFrame:
    """Tag rows, distinct tagging users and distinct tagged movies per UTC calendar month.

    The two exact distinct counts are planned as one expanded aggregate:
    rows are first grouped by (month, user) and (month, movie), which
    spreads a busy month over many tasks, and only those partial groups
    are combined per month.
    """
    return tags.groupBy(utc_month_start("timestamp").alias("month_start")).agg(
        F.count(F.lit(1)).alias("tag_rows"),
        F.count_distinct("userId").alias("users"),
        F.count_distinct("movieId").alias("movies"))


def user_genre_affinity(ratings: DataFrame, movies: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per (user, genre token): catalog movies the user rated, those liked, and the liked share.

    A user likes a movie when their mean stars for it exceed their mean
    over all their non-null ratings.  The ratings take their movie's genres
    along and are then laid out by user, in ``partitions`` parts; all that
    follows happens inside a part.  Raise ``partitions`` with the table, so
    that a task's memory stays the same.
    """
    present = F.col("rating").isNotNull() & F.col("userId").isNotNull() & F.col("movieId").isNotNull()
    tokens = distinct_movie_tokens(movies).groupBy("movieId").agg(F.collect_list("genre").alias("genres"))
    rows = ratings.where(present).select("userId", "movieId", "rating").join(tokens, "movieId", "left")
    rows = rows.repartition(partitions, "userId") if partitions else rows.repartition("userId")
    pairs = rows.groupBy("userId", "movieId").agg(
        F.sum("rating").alias("stars"), F.count(F.lit(1)).alias("n"), F.first("genres").alias("genres"))
    user = Window.partitionBy("userId")
    liked = (F.col("stars") / F.col("n")) > (F.sum("stars").over(user) / F.sum("n").over(user))
    cells = (pairs.select("userId", "genres", liked.alias("liked"))
             .select("userId", "liked", F.explode("genres").alias("genre"))
             .groupBy("userId", "genre")
             .agg(F.count(F.lit(1)).alias("rated_movies"), F.count_if("liked").alias("liked_movies")))
    return cells.select("userId", "genre", "rated_movies", "liked_movies",
                        (F.col("liked_movies") / F.col("rated_movies")).alias("liked_share"))
