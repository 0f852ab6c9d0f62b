"""A classifier in which each feature votes for the classes it co-occurred with in training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.learning.features import explode_hashed_features
from termloom.operators.joins import LookupTable

# Votes are scaled to integers so that their sums do not depend on the order of addition.
_VOTE_SCALE = 10_000

# Pseudo-count added to every feature's total to down-weight rare features.
_SMOOTHING = 2


class VotingClassifier:
    """Classifier trained on `examples` with `features` and `classes`, both arrays of strings.

    A feature's vote for a class is the cube of its smoothed precision, so one highly predictive
    feature outweighs many weak ones. The model is a sparse table for any number of classes.
    """

    def __init__(self, examples: DataFrame):
        class_examples = examples.select(
            "features", F.explode("classes").alias("class")
        )
        feature_total = F.sum("count").over(Window.partitionBy("feature"))
        vote = F.round(
            F.pow(F.col("count") / (feature_total + _SMOOTHING), 3) * _VOTE_SCALE
        ).cast("long")
        counts = (
            explode_hashed_features(class_examples, "class")
            .groupBy("feature", "class")
            .count()
        )
        self._votes = LookupTable.of(
            counts.select("feature", "class", vote.alias("vote")).where("vote > 0")
        )
        self._classed = class_examples

    def scores(self, df: DataFrame) -> DataFrame:
        """Return `id`, `class` and total `votes` for each class that a row's features vote for."""
        votes = self._votes.join(explode_hashed_features(df, "id"), ["feature"])
        return votes.groupBy("id", "class").agg(F.sum("vote").alias("votes"))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted` and its `vote_share`. Rows with no votes get the most frequent class."""
        most_frequent = (
            self._classed.groupBy("class")
            .count()
            .orderBy(F.desc("count"), "class")
            .first()
        )
        top_classes = (
            self.scores(df)
            .groupBy("id")
            .agg(
                F.min(F.struct(-F.col("votes"), "class"))["class"].alias("predicted"),
                (F.max("votes") / F.sum("votes")).alias("vote_share"),
            )
        )
        predictions = df.join(top_classes, "id", "left")
        if most_frequent is None:
            return predictions
        return predictions.fillna(
            {"predicted": most_frequent["class"], "vote_share": 0.0}
        )
