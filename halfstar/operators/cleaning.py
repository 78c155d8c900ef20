"""Transform raw ratings into the analysis table, which has one row per rating and genre."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer, posexplode_outer

from halfstar.functions.dates import utc_year
from halfstar.functions.genres import genre_pieces
from halfstar.functions.ratings import is_valid_rating, nan_to_null
from halfstar.functions.titles import release_year, trim_title
from halfstar.operators.joins import lookup

CLEAN_COLUMNS = (
    "user_id",
    "movie_id",
    "rating",
    "rating_year",
    "title",
    "release_year",
    "genre",
)


def with_movies(
    ratings: DataFrame, catalog: DataFrame, salt_by: DataFrame | None = None
) -> DataFrame:
    """Left join ratings to the catalog; a null or unmatched movie ID gets null catalog columns.

    Hot keys are detected in ``salt_by``, which defaults to ``ratings``.
    """
    movies = catalog.filter(col("movie_id").isNotNull())
    return lookup(
        ratings, movies, "movie_id", salt_by=ratings if salt_by is None else salt_by
    )


def with_movies_unsalted(totals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join to the catalog without salting, for inputs with few rows per movie (no skew)."""
    return totals.join(catalog, "movie_id", "left")


def with_genres(
    ratings: DataFrame, catalog: DataFrame, salt_by: DataFrame | None = None
) -> DataFrame:
    """Add the movie's ``genres`` to each rating."""
    return with_movies(ratings, catalog.select("movie_id", "genres"), salt_by)


def with_rating_year(ratings: DataFrame) -> DataFrame:
    """Add ``rating_year``, the UTC year of ``ts``."""
    return ratings.withColumn("rating_year", utc_year("ts"))


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """Trim titles and add ``release_year``, once per movie rather than once per rating."""
    return catalog.withColumns({"title": trim_title(), "release_year": release_year()})


def explode_genres(df: DataFrame, number: str | None = None) -> DataFrame:
    """Explode ``genres`` into one row per ``genre``; a null list yields one row with a null genre.

    ``number`` names an optional column for the genre's position in the list, which distinguishes
    a rating's exploded rows even when a genre is repeated.
    """
    if number:
        explode_expr = posexplode_outer(genre_pieces()).alias(number, "genre")
    else:
        explode_expr = explode_outer(genre_pieces()).alias("genre")
    return df.select("*", explode_expr).drop("genres")


def genre_rows(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Explode each rating into one row per genre of its movie."""
    return explode_genres(with_genres(ratings, catalog))


def explode_totals_by_genre(totals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Explode each row of per-movie totals into one row per genre of that movie."""
    return explode_genres(
        with_movies_unsalted(totals, catalog.select("movie_id", "genres"))
    )


def clean(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the analysis table, retaining all ratings, including those with missing values."""
    normalized = with_rating_year(ratings).withColumn("rating", nan_to_null("rating"))
    return explode_genres(with_movies(normalized, clean_catalog(catalog))).select(
        *CLEAN_COLUMNS
    )


def valid_events(feed: DataFrame) -> DataFrame:
    """Filter a batch or streaming feed to valid ratings and deduplicate by ``event_id``.

    No watermark is set: events can be redelivered after weeks and ratings can arrive years late,
    and none may be dropped or double-counted.
    """
    return feed.filter(is_valid_rating()).dropDuplicates(["event_id"])
