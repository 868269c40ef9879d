"""Fixed vocabularies of the feature table.

The feature table has one 0/1 column per listed genre and per listed tag
term.  The lists and their order are part of the table's layout, so they
are stated here once and every operator reads them from here.
"""

from __future__ import annotations

from collections import OrderedDict

# The 19 genre names that get a flag column, in column order.
GENRES = (
    "Drama", "Comedy", "Romance", "Thriller", "Action", "Adventure", "Crime",
    "Sci-Fi", "Mystery", "Fantasy", "Children", "Horror", "Animation",
    "Musical", "War", "Documentary", "Film-Noir", "IMAX", "Western",
)

# The 20 tag terms that get a flag column, in column order.
TAG_TERMS = (
    "In Netflix queue", "atmospheric", "superhero", "Disney", "religion",
    "funny", "quirky", "surreal", "psychology", "thought-provoking", "crime",
    "suspense", "politics", "visually appealing", "sci-fi", "dark comedy",
    "twist ending", "dark", "mental illness", "comedy",
)

# Tag terms whose plain column name would clash (ignoring case) with a genre
# column, and the names they get instead.
TAG_RENAMES = {"crime": "tCrime", "sci-fi": "tSci_fi", "comedy": "tComedy"}

# The seven columns the classifiers choose their features from, in order.
MODEL_FEATURES = ("gCount", "tCount", "Drama", "Comedy", "Romance", "Thriller", "Action")

# The genres value that means "this movie has no genres".
NO_GENRES = "(no genres listed)"


def column_name(term: str) -> str:
    """Column name for a vocabulary term: spaces and hyphens become '_'."""
    return term.replace(" ", "_").replace("-", "_")


def vocabulary(terms, renames=None) -> "OrderedDict[str, str]":
    """Ordered mapping from term to column name.

    Raises ValueError when two columns would share a name ignoring case,
    since Spark resolves column names case-insensitively by default.
    """
    renames = renames or {}
    mapping = OrderedDict((t, renames.get(t, column_name(t))) for t in terms)
    seen = {}
    for term, name in mapping.items():
        low = name.lower()
        if low in seen:
            raise ValueError(f"columns for {seen[low]!r} and {term!r} collide as {name!r}")
        seen[low] = term
    return mapping


GENRE_COLUMNS = vocabulary(GENRES)
TAG_COLUMNS = vocabulary(TAG_TERMS, TAG_RENAMES)


def feature_columns() -> list[str]:
    """The 44 feature-table column names in order."""
    return (["movieId", "title", "label", "gCount", "tCount"]
            + list(GENRE_COLUMNS.values()) + list(TAG_COLUMNS.values()))


# Clash check across both vocabularies, done once at import.
vocabulary(list(GENRE_COLUMNS.values()) + list(TAG_COLUMNS.values()))
