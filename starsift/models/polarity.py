"""Binary sentiment classifier for positive and negative text."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, floor, lit, try_divide

from starsift.functions.ratings import POSITIVE
from starsift.operators.histograms import cumulative_histogram

_SCORE_BINS = 100_000
_UNLIMITED = 2**31 - 1


@dataclass(frozen=True)
class PolarityModel:
    """Logistic regression on hashed words. Model size is independent of the training data."""

    stages: PipelineModel

    @classmethod
    def train(
        cls,
        train_df: DataFrame,
        n_features: int = 1 << 16,
        regularization: float = 0.01,
        tolerance: float = 1e-6,
    ) -> "PolarityModel":
        """Fit the model to rows with a ``text`` and a ``label`` of 'positive' or 'negative'.

        Training runs until the loss converges within ``tolerance``.
        """
        labeled_df = train_df.select(
            "text", (col("label") == POSITIVE).cast("double").alias("y")
        )
        # Laplace smoothing of the intercept, which also keeps the fit defined if a class is absent.
        prior_df = train_df.sparkSession.range(2, numPartitions=1).select(
            lit("").alias("text"), col("id").cast("double").alias("y")
        )
        stages = [
            RegexTokenizer(
                inputCol="text", outputCol="_words", pattern=r"\p{L}+", gaps=False
            ),
            # Use binary features rather than counts so one very long text cannot dominate the fit.
            HashingTF(
                inputCol="_words",
                outputCol="_present",
                numFeatures=n_features,
                binary=True,
            ),
            LogisticRegression(
                featuresCol="_present",
                labelCol="y",
                rawPredictionCol="",
                predictionCol="",
                probabilityCol="_probability",
                regParam=regularization,
                standardization=False,
                maxIter=_UNLIMITED,
                tol=tolerance,
            ),
        ]
        return cls(Pipeline(stages=stages).fit(labeled_df.unionByName(prior_df)))

    @classmethod
    def load(cls, path: str) -> "PolarityModel":
        """Load a model written by :meth:`save`."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.stages.save(path)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``p_positive`` to rows with a non-null ``text``."""
        probability = vector_to_array("_probability")[1].alias("p_positive")
        return self.stages.transform(df).select(*df.columns, probability)


def area_under_roc(scored_df: DataFrame) -> DataFrame:
    """Return a single row with the count of each ``label`` and the ROC AUC of ``p_positive``.

    The AUC is the probability that a positive row scores higher than a negative one, computed from
    a histogram of the scores. It is null unless both labels are present.
    """
    binned_df = scored_df.filter(col("label").isNotNull()).withColumn(
        "bin", floor(col("p_positive") * _SCORE_BINS)
    )
    positives = count_if(col("label") == POSITIVE).alias("positives")
    mid_rank = col("cumulative") - (col("frequency") - 1) / 2
    n_positive = col("n_positive").cast("double")
    u_statistic = col("rank_sum") - n_positive * (n_positive + 1) / 2
    return (
        cumulative_histogram(binned_df, [], "bin", positives)
        .agg(
            coalesce(F.sum("positives"), lit(0)).alias("n_positive"),
            coalesce(F.sum("frequency") - F.sum("positives"), lit(0)).alias(
                "n_negative"
            ),
            F.sum(col("positives") * mid_rank).alias("rank_sum"),
        )
        .select(
            "n_positive",
            "n_negative",
            try_divide(u_statistic, n_positive * col("n_negative")).alias(
                "area_under_roc"
            ),
        )
    )
