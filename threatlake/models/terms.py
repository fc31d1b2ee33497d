"""Classification on hashed term features with Spark ML."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote, unquote

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake import files
from threatlake.scratch import checkpoint
from threatlake.session import run_concurrently

# Number of buckets for feature hashing. More buckets mean fewer collisions; no term is ever dropped.
NUM_HASH_BUCKETS = 1 << 17

# Fallback score for every row when there was no training data.
DEFAULT_SCORE = 0.5

# Features are not standardized, so regularization shrinks the weights of rare terms the most.
_REGRESSION_PARAMS = {
    "regParam": 0.01,
    "standardization": False,
    "maxIter": 20,
    "tol": 1e-3,
}


def words(text: Column) -> Column:
    """Extract the distinct lowercase words of a text. Purely numeric tokens carry no topic signal and are dropped."""
    word_pattern = r"(?<![\p{L}\p{N}])\p{N}*+\p{L}[\p{L}\p{N}]*+"
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(word_pattern), 0))


def hashed(
    df: DataFrame,
    num_buckets: int,
    input_col: str = "terms",
    output_col: str = "features",
) -> DataFrame:
    """Add a binary feature vector with a 1 in each term's hash bucket."""
    return HashingTF(
        numFeatures=num_buckets, binary=True, inputCol=input_col, outputCol=output_col
    ).transform(df)


@dataclass(frozen=True)
class TermClassifier:
    """One logistic regression per target, using the hashed elements of the `terms` array column as features."""

    heads: dict[str, LogisticRegressionModel]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        targets: Mapping[str, Column],
        model_dir: str,
        num_buckets: int = NUM_HASH_BUCKETS,
    ) -> "TermClassifier | None":
        """Fit each target (a boolean or a zero-based class index) and save the model to a new directory.

        Return None if the input is empty. The returned model is reloaded from `model_dir`, because a freshly
        fitted model references the session, which cannot always be serialized to executors.
        """
        spark = df.sparkSession
        label_cols = {name: f"label_{index}" for index, name in enumerate(targets)}
        labelled_df = df.select(
            "terms",
            *[targets[name].cast("double").alias(label_cols[name]) for name in targets],
        )
        train_df = checkpoint(
            hashed(labelled_df, num_buckets).drop("terms").hint("rebalance")
        )
        if train_df.isEmpty():
            return None

        def fit_head(name: str) -> None:
            estimator = LogisticRegression(
                labelCol=label_cols[name], **_REGRESSION_PARAMS
            )
            estimator.fit(train_df).save(f"{model_dir}/heads/{quote(name, safe='')}")

        run_concurrently(spark, *[partial(fit_head, name) for name in targets])
        return cls.load(spark, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "TermClassifier":
        names = files.children(spark, f"{model_dir}/heads")
        loaders = [
            partial(LogisticRegressionModel.load, f"{model_dir}/heads/{name}")
            for name in names
        ]
        return cls(dict(zip(map(unquote, names), run_concurrently(spark, *loaders))))

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Replace `terms` with `probabilities`, a map from each target to its class probabilities."""
        scored_df = hashed(df, next(iter(self.heads.values())).numFeatures)
        map_entries = []
        for index, (name, head) in enumerate(self.heads.items()):
            probability_col = f"_head_{index}"
            output_params = {
                head.probabilityCol: probability_col,
                head.predictionCol: "",
                head.rawPredictionCol: "",
            }
            scored_df = head.transform(scored_df, output_params)
            map_entries += [F.lit(name), vector_to_array(F.col(probability_col))]
        return scored_df.select(
            *df.drop("terms").columns, F.create_map(*map_entries).alias("probabilities")
        )
