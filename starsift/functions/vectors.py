"""Vector arithmetic on array columns, always in double precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, sqrt, try_divide, zip_with

# Scores are reported and ranked at this precision so that floating-point summation order cannot
# affect tie-breaking.
SCORE_DECIMALS = 9


def rounded(score: Column | str) -> Column:
    """Round a score to the precision used for reporting and ranking."""
    return F.round(score, SCORE_DECIMALS)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product; null if either vector is null or their lengths differ."""
    products = zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def cosine_similarity(left: Column | str, right: Column | str) -> Column:
    """Compute the cosine similarity of two vectors; null if either is a zero vector."""
    return try_divide(dot(left, right), sqrt(dot(left, left) * dot(right, right)))


def cosine_distance(left: Column | str, right: Column | str) -> Column:
    """Compute one minus the cosine similarity, ranging from 0 to 2."""
    return 1 - cosine_similarity(left, right)
