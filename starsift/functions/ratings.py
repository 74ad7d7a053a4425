"""Rating classes."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from starsift.functions.parsing import extract_integer_part

POSITIVE = "positive"
NEGATIVE = "negative"
NEUTRAL = "neutral"
UNRATED = "unrated"
POLARITIES = (POSITIVE, NEGATIVE)
RATING_CLASSES = (POSITIVE, NEGATIVE, NEUTRAL, UNRATED)


def rating_class(
    rating: Column | str, positive_min: int = 4, negative_max: int = 2
) -> Column:
    """Classify a rating by its integer part, so ``"2.5"`` is negative and ``"3.9"`` neutral.

    Null and non-numeric values are unrated.
    """
    stars = extract_integer_part(rating)
    return (
        when(stars >= positive_min, POSITIVE)
        .when(stars <= negative_max, NEGATIVE)
        .when(stars.isNotNull(), NEUTRAL)
        .otherwise(UNRATED)
    )
