"""The rating scale and rating validation rules."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, isnan, least, lit, rint, when

from halfstar.functions.columns import ColumnOrName, as_column

USER_MOVIE_KEY = ("user_id", "movie_id")
RATING_COLUMNS = ("user_id", "movie_id", "rating", "ts")

# The ten valid rating values.
RATING_SCALE = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)


def is_on_scale(rating: ColumnOrName = "rating") -> Column:
    """Check whether a rating is in ``RATING_SCALE``. Returns null for a null rating."""
    return as_column(rating).isin(*RATING_SCALE)


def is_valid_rating() -> Column:
    """Check that all four fields are non-null and the rating is on the scale. Never null."""
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in RATING_COLUMNS))
    return is_complete & is_on_scale()


def is_whole_star(rating: ColumnOrName = "rating") -> Column:
    """Check whether a rating is a whole number of stars."""
    return as_column(rating) == rint(rating)


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null so that it is treated as a missing value."""
    return when(~isnan(value), as_column(value))


def clip_to_scale(prediction: ColumnOrName) -> Column:
    """Clip a prediction to the bounds of the rating scale."""
    return least(greatest(prediction, lit(RATING_SCALE[0])), lit(RATING_SCALE[-1]))
