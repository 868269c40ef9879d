"""Which movies share their raters.

Two movies are compared by the users who rated both, so the work follows the
pairs that exist, never all pairs of the catalog.  Each movie is sent the lists
of what its raters rated, and one task counts them and keeps the movie's best.
So no pair is shuffled by itself.

Some movies have too many raters for one task.  How often such a movie meets a
smaller one is known where the smaller one is counted; pairs of two such movies
are few, and their counts combine before they are shuffled.

A very active user's movies are dealt into lists of about ``LIST_SIZE``, and
each pair of lists is a row of its own, which Spark spreads over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelframe.session import saved

LIST_SIZE = 512
TASK_ENTRIES = 1 << 22  # list entries that a task counts; a movie with more is counted with the others


def raters(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """The distinct (userId, movieId) of ratings whose movie is in the catalog."""
    pairs = ratings.select("userId", "movieId").join(movies.select("movieId"), "movieId", "left_semi")
    return pairs.repartition("userId").select("userId", "movieId").distinct()


def shared_raters(pairs: DataFrame, list_size: int = LIST_SIZE) -> DataFrame:
    """(movie_a, movie_b, shared_users) for all pairs movie_a < movie_b with a common rater."""
    lists_of = pairs.groupBy("userId").agg(F.ceil(F.count("*") / list_size).cast("int").alias("lists"))
    dealt = pairs.join(lists_of, "userId").withColumn("part", F.pmod(F.xxhash64("movieId"), "lists").cast("int"))
    lists = dealt.groupBy("userId", "part").agg(F.collect_list("movieId").alias("movies"), F.first("lists").alias("lists"))
    first = lists.select("userId", F.col("part").alias("own_part"), F.col("movies").alias("own"),
                         F.explode(F.sequence("part", F.col("lists") - 1)).alias("part"))
    met = first.join(lists.select("userId", "part", "movies"), ["userId", "part"])
    # Two different lists hold no movie twice; a list against itself gives each pair once by a < b.
    couples = (met.select("own_part", "part", "movies", F.explode("own").alias("a"))
               .select("own_part", "part", "a", F.explode("movies").alias("b"))
               .where((F.col("own_part") != F.col("part")) | (F.col("a") < F.col("b"))))
    return (couples.groupBy(F.least("a", "b").alias("movie_a"), F.greatest("a", "b").alias("movie_b"))
            .agg(F.count("*").alias("shared_users")))


def _numbered(sizes: DataFrame) -> DataFrame:
    """``sizes`` (movieId, users, ...) with ``number``: from 0, by ascending users and then movieId."""
    placed = saved(sizes.orderBy("users", "movieId").withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33).cast("int")
    first, starts = 0, {}
    for row in placed.groupBy(part.alias("part")).count().orderBy("part").collect():
        starts[row["part"]], first = first, first + row["count"]
    start = F.array(*[F.lit(starts.get(i, 0)) for i in range(max(starts, default=0) + 1)])
    row = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)).cast("int")
    return placed.withColumn("number", start[part] + row).drop("_at")


def _rater_lists(pairs: DataFrame, list_size: int) -> DataFrame:
    """(own, movies): for every user each list of numbers beside each, ``own`` without the large movies."""
    lists = F.ceil(F.col("rated") / list_size).cast("int")
    dealt = pairs.withColumn("lists", lists).withColumn("part", F.pmod(F.xxhash64("number"), "lists").cast("int"))
    lists = saved(dealt.groupBy("userId", "part", "lists").agg(
        F.collect_list(F.when(~F.col("large"), F.col("number"))).alias("own"), F.collect_list("number").alias("movies")))
    several = lists.where("lists > 1")
    met = (several.select("userId", "own", F.explode(F.sequence(F.lit(0), F.col("lists") - 1)).alias("part"))
           .join(several.select("userId", "part", "movies"), ["userId", "part"]))
    return lists.where("lists = 1").select("own", "movies").unionByName(met.select("own", "movies"))


def _nearest(movie: np.ndarray, other: np.ndarray, shared: np.ndarray, similarity: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best others of each movie; of equal ones, those of the smaller number."""
    if not len(movie):
        return np.empty(0, np.int64)
    # One integer holds movie and rounded distance.  What lies behind the k-th of them can't be among the best.
    keys = (movie.astype(np.int64) << 32) | ((1 - similarity) * ((1 << 32) - 1)).astype(np.int64)
    ranked = np.sort(keys)
    starts = np.flatnonzero(np.diff(ranked >> 32, prepend=-1))
    last = ranked[np.minimum(starts + k, np.append(starts[1:], len(ranked))) - 1]
    near = np.flatnonzero(keys <= last[np.searchsorted(ranked[starts] >> 32, movie)])
    near = near[np.lexsort((other[near], -shared[near], -similarity[near], movie[near]))]
    rank = np.arange(len(near)) - np.searchsorted(movie[near], movie[near])
    return near[rank < k]


def _best_of_lists(lists: DataFrame, sizes: tuple[np.ndarray, np.ndarray], large: np.ndarray, k: int) -> DataFrame:
    """The ``k`` best others of each movie in ``lists`` (number, movies), and of each large movie among those of a task.

    All lists of a movie are in one partition.  ``sizes`` are the distinct
    numbers of raters, ascending, and the first movie that has each.
    """
    shared_values = lists.sparkSession.sparkContext.broadcast((*sizes, large))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        users, first, large = shared_values.value
        keys = [np.empty(0, np.int64)]
        for batch in batches:
            movies = batch.column("movies")
            movie = np.repeat(batch.column("number").to_numpy().astype(np.int64), movies.value_lengths().to_numpy())
            other = movies.flatten().to_numpy()
            keys.append(((movie << 32) | other)[movie != other])
        keys = np.concatenate(keys)
        keys.sort()
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        shared = np.diff(starts, append=len(keys))
        movie, other = keys[starts] >> 32, keys[starts] & 0xFFFFFFFF
        raters_of = [users[np.searchsorted(first, m, "right") - 1] for m in (movie, other)]
        similarity = shared / (raters_of[0] + raters_of[1] - shared)
        back = np.flatnonzero(np.isin(other, large))
        for a, b, at in ((movie, other, np.arange(len(movie))), (other, movie, back)):
            at = at[_nearest(a[at], b[at], shared[at], similarity[at], k)]
            yield pa.RecordBatch.from_pydict({"movie": a[at].astype(np.int32), "other": b[at].astype(np.int32),
                                              "shared_users": shared[at], "similarity": similarity[at]})

    return lists.mapInArrow(best, "movie int, other int, shared_users long, similarity double")


def _large_pairs(pairs: DataFrame, numbers: DataFrame, list_size: int) -> DataFrame:
    """(movie, other, shared_users, similarity) for every two large movies with a common rater, both ways."""
    shared = shared_raters(pairs.where("large").select("userId", F.col("number").alias("movieId")), list_size)
    users = numbers.where("large").select("number", "users")
    both = (shared.join(users.toDF("movie_a", "users_a"), "movie_a").join(users.toDF("movie_b", "users_b"), "movie_b")
            .withColumn("similarity", F.col("shared_users") / (F.col("users_a") + F.col("users_b") - F.col("shared_users"))))
    ways = [both.select(F.col(a).alias("movie"), F.col(b).alias("other"), "shared_users", "similarity")
            for a, b in (("movie_a", "movie_b"), ("movie_b", "movie_a"))]
    return ways[0].unionByName(ways[1])


def similar_movies(pairs: DataFrame, movies: DataFrame, k: int = 10, list_size: int = LIST_SIZE,
                   task_entries: int = TASK_ENTRIES) -> DataFrame:
    """For each movie, the ``k`` others with the largest share of common raters among all raters of the two.

    ``pairs`` holds distinct (userId, movieId).  Ties go to more shared
    users, then to the smaller movieId.
    """
    pairs = saved(pairs.withColumn("rated", F.count("*").over(Window.partitionBy("userId"))))
    sizes = pairs.groupBy("movieId").agg(F.count("*").alias("users"), F.sum("rated").alias("entries"))
    numbers = _numbered(sizes.withColumn("large", F.col("entries") > task_entries))
    # One row per distinct number of raters, and the few large movies.
    firsts = numbers.groupBy("users").agg(F.min("number").alias("first")).orderBy("users").toPandas()
    large = numbers.where("large").select("number").toPandas().number.to_numpy(np.int64)
    entries = numbers.where("not large").agg(F.sum("entries")).first()[0] or 0

    pairs = pairs.join(numbers.select("movieId", "number", "large"), "movieId").drop("movieId")
    lists = (_rater_lists(pairs, list_size).select(F.explode("own").alias("number"), "movies")
             .repartition(entries // task_entries + 1, "number"))
    top = _best_of_lists(lists, (firsts.users.to_numpy(np.int64), firsts["first"].to_numpy(np.int64)), large, k)
    if len(large):
        top = top.unionByName(_large_pairs(pairs, numbers, list_size))
    ids = numbers.select("movieId", "number")
    top = top.join(ids.toDF("movieId", "movie"), "movie").join(ids.toDF("similar_movieId", "other"), "other")
    best = Window.partitionBy("movieId").orderBy(F.desc("similarity"), F.desc("shared_users"), "similar_movieId")
    top = top.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    titles = movies.select(F.col("movieId").alias("similar_movieId"), F.col("title").alias("similar_title"))
    return top.join(titles, "similar_movieId", "left").select(
        "movieId", "rank", "similar_movieId", "similar_title", "shared_users", "similarity")
