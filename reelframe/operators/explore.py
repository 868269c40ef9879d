"""Exploration operators: counts, previews, lengths, pattern filters,
token frequencies and top-k lookups.

Every function takes and returns DataFrames and stays lazy.  Top-k
operators sort with a limit, which Spark plans as a per-partition top-k
followed by a merge (``TakeOrderedAndProject``), never a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelframe.functions.columns import split_literal
from reelframe.sources.csv import schema_of


def row_count(df: DataFrame, name: str = "n_movies") -> DataFrame:
    """One row holding the number of rows of ``df``, nulls included."""
    return df.agg(F.count(F.lit(1)).alias(name))


def preview(df: DataFrame, n: int = 20, key: str = "movieId") -> DataFrame:
    """The ``n`` rows with the smallest ``key``, unchanged: a repeatable preview."""
    return df.orderBy(F.col(key).asc()).limit(n)


def title_lengths(movies: DataFrame, title: str = "title") -> DataFrame:
    """movieId, title and its length in Unicode code points (null for null)."""
    return movies.select("movieId", title, F.length(title).alias("title_length"))


def longest_title(movies: DataFrame) -> DataFrame:
    """The row with the longest non-null title; ties go to the smallest movieId."""
    return (title_lengths(movies)
            .where(F.col("title").isNotNull())
            .orderBy(F.col("title_length").desc(), F.col("movieId").asc())
            .limit(1))


def matching_rows(df: DataFrame, column: str, pattern: str, keep=("movieId", "title")) -> DataFrame:
    """Rows whose ``column`` matches the regular expression anywhere."""
    return df.where(F.col(column).rlike(pattern)).select(*keep)


# Four consecutive ASCII digits anywhere in the text.
FOUR_DIGITS = "[0-9]{4}"


def four_digit_titles(movies: DataFrame) -> DataFrame:
    """Movies whose title holds four consecutive digits anywhere, not only a year."""
    return matching_rows(movies, "title", FOUR_DIGITS)


def tokens(df: DataFrame, column: str = "genres", key: str = "movieId",
           sep: str = "|", out: str = "genre") -> DataFrame:
    """One row per token of a delimited column: key, 1-based position, token.

    Repeated, empty and unknown tokens all give rows; a null value gives none.
    """
    return (df.select(key, F.posexplode(split_literal(column, sep)).alias("pos", out))
            .select(key, (F.col("pos") + 1).cast("int").alias("position"), out))


def frequency(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Rows per distinct value, most frequent first, then by value.

    Values compare exactly.  Partial counts are combined map-side, so a
    value held by a third of all rows costs no more than any other.
    """
    return (df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.col(count_name).desc(), F.col(column).asc()))


def genre_frequency(movies: DataFrame) -> DataFrame:
    """How often each genre token occurs, repeats within a movie counted."""
    return frequency(tokens(movies), "genre", "count")


def key_counts(df: DataFrame, key: str = "movieId", name: str = "tag_rows") -> DataFrame:
    """Rows per key, every row counted (repeats and null values included)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def top_k_lookup(counts: DataFrame, dim: DataFrame, value: str, k: int = 3,
                 key: str = "movieId", attrs=("title",)) -> DataFrame:
    """The k keys with the largest ``value`` (ties by smaller key), looked up in ``dim``.

    The limit comes before the lookup: a top-k key missing from ``dim`` is
    dropped, not replaced.  The k-row side is tiny, so the join is a
    broadcast of it.
    """
    top = counts.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    return (top.join(dim.select(key, *attrs), key, "inner")
            .select(key, *attrs, value)
            .orderBy(F.col(value).desc(), F.col(key).asc()))


def most_tagged(tags: DataFrame, movies: DataFrame, k: int = 3) -> DataFrame:
    """Titles of the k movies with the most tag rows."""
    return top_k_lookup(key_counts(tags), movies, "tag_rows", k)


def tag_frequency(tags: DataFrame) -> DataFrame:
    """Rows per distinct non-null tag text, compared exactly."""
    return frequency(tags.where(F.col("tag").isNotNull()).select("tag"), "tag", "rows")


def exploration_report(movies: DataFrame, tags: DataFrame, preview_rows: int = 5) -> DataFrame:
    """The exploration job as one table of (section, position, name, value).

    Sections: the movie count, the catalog schema, a preview of movies, a
    preview of title lengths, the four-digit title count, all genre
    frequencies and the three most tagged titles.  Each section is its
    own small aggregate or top-k; the union only stacks them.  Positions
    number the rows of the bounded sections (previews, top-k).
    """
    def section(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("section"),
                         F.col("position").cast("int"),
                         F.col("name").cast("string"),
                         F.col("value").cast("string"))

    count = row_count(movies).select(F.lit(1).alias("position"), F.lit("n_movies").alias("name"),
                                     F.col("n_movies").alias("value"))
    schema = schema_of(movies).select("position", "name", F.col("data_type").alias("value"))
    rows = preview(movies, preview_rows).select(
        F.row_number().over(_by_key()).alias("position"),
        F.col("movieId").alias("name"), F.col("title").alias("value"))
    lengths = preview(title_lengths(movies), preview_rows).select(
        F.row_number().over(_by_key()).alias("position"),
        F.col("title").alias("name"), F.col("title_length").alias("value"))
    digits = four_digit_titles(movies).agg(F.count(F.lit(1)).alias("value")).select(
        F.lit(1).alias("position"), F.lit("titles_with_four_digits").alias("name"), "value")
    # Every genre token is reported; the section carries no position, so no
    # task has to number the whole list.
    genres = genre_frequency(movies).select(
        F.lit(None).cast("int").alias("position"),
        F.col("genre").alias("name"), F.col("count").alias("value"))
    tagged = most_tagged(tags, movies).select(
        F.row_number().over(_by_count("tag_rows", "movieId")).alias("position"),
        F.col("title").alias("name"), F.col("tag_rows").alias("value"))
    parts = [section(count, "movie_count"), section(schema, "schema"), section(rows, "preview"),
             section(lengths, "title_lengths"), section(digits, "four_digit_titles"),
             section(genres, "genre_frequency"), section(tagged, "most_tagged")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Row numbers for the bounded sections (at most a preview's rows each).
def _by_key():
    return Window.orderBy(F.col("movieId").asc())


def _by_count(count: str, tie: str):
    return Window.orderBy(F.col(count).desc(), F.col(tie).asc())
