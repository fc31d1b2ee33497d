"""Train/test splitting and model evaluation metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def split(is_labelled: Column) -> Column:
    """Assign `train`, `test` or `unlabelled`. 25% is held out by content hash, so the split is stable across runs."""
    is_held_out = F.substring("content_hash", 1, 1).isin("0", "1", "2", "3")
    return (
        F.when(~is_labelled, "unlabelled").when(is_held_out, "test").otherwise("train")
    )


def area_under_roc(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the ROC AUC of `score` and the counts of positive and negative `label`s per group, on the test split.

    Rows are pre-aggregated by score rounded to four decimals, so a window partition has at most 10,001 rows.
    """
    score_counts_df = (
        scored_df.where("split = 'test'")
        .groupBy(*group_cols, F.round("score", 4).alias("score"))
        .agg(
            F.count_if("label").alias("positives"),
            F.count_if(~F.col("label")).alias("negatives"),
        )
    )
    negatives_below = (
        F.sum("negatives").over(Window.partitionBy(*group_cols).orderBy("score"))
        - F.col("negatives") / 2
    )
    return (
        score_counts_df.withColumn("wins", F.col("positives") * negatives_below)
        .groupBy(*group_cols)
        .agg(*[F.sum(name).alias(name) for name in ("positives", "negatives", "wins")])
        .selectExpr(
            *group_cols,
            "positives",
            "negatives",
            "try_divide(wins, double(positives) * negatives) AS area_under_roc"
        )
    )


def accuracy(predictions_df: DataFrame) -> DataFrame:
    """Compute the test accuracy of `predicted` against `label`, along with the majority-class baseline."""
    label_counts_df = predictions_df.groupBy("label").agg(
        F.expr("count_if(split = 'train') AS trained"),
        F.expr("count_if(split = 'test') AS tested"),
        F.expr("count_if(split = 'test' AND predicted = label) AS hits"),
    )
    return label_counts_df.selectExpr(
        "sum(trained) AS train_rows",
        "sum(tested) AS test_rows",
        "try_divide(sum(hits), sum(tested)) AS accuracy",
        "try_divide(max_by(tested, struct(trained, label)), sum(tested)) AS baseline_accuracy",
    )
