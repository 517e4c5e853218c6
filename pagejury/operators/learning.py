"""Lightweight text classifiers that train on labelled rows and score all rows.

A fixed 25% of the labelled subjects is held out, so every model can be evaluated on unseen data.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagejury.functions.hashing import data_split
from pagejury.functions.text import display_title, tokenize_words
from pagejury.scratch import pin

_FEATURES = 1 << 16
_MAX_ITERATIONS = 30
_TOLERANCE = 1e-4
# L2 regularization strength, expressed in training rows so that it weakens as the data grows.
_PRIOR_ROWS = 0.5


def flag_scores(bodies: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Predict the probability that each text's subject is flagged, training on stored verdicts."""
    flags = verdicts.selectExpr("title", "canceled AS known_flag")
    labelled = bodies.withColumn("title", display_title()).join(flags, "title", "left")
    examples = labelled.select(
        "page_title",
        data_split("page_title", F.col("known_flag")).alias("data_split"),
        "known_flag",
        tokenize_words("page_body").alias("terms"),
    )
    return classify(examples, "known_flag", "flag_score")


def member_scores(texts: DataFrame, linked_pages: DataFrame) -> DataFrame:
    """Predict each article's probability of category membership, training on ``linked_pages``.

    An unlinked article with a high score is probably missing its category link.
    """
    members = linked_pages.distinct().withColumn("is_member", F.lit(True))
    examples = (
        texts.join(members, "page_id", "left")
        .fillna({"is_member": False})
        .select(
            "page_id",
            data_split("page_title", F.col("is_member")).alias("data_split"),
            "is_member",
            tokenize_words("body").alias("terms"),
        )
    )
    return classify(examples, "is_member", "member_score")


def classify(examples: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Replace ``terms`` with a logistic regression's probability that ``label_col`` is true.

    The model is fitted only on rows whose ``data_split`` is ``train``. If those rows do not
    contain both classes, training is skipped and every score is 0.5.
    """
    passthrough_cols = [name for name in examples.columns if name != "terms"]
    hashing_tf = HashingTF(
        numFeatures=_FEATURES, binary=True, inputCol="terms", outputCol="seen"
    )
    hashed = pin(hashing_tf.transform(examples).drop("terms"))
    features = Normalizer(inputCol="seen", outputCol="features").transform(hashed)
    training = features.filter("data_split = 'train'").selectExpr(
        "*", f"double({label_col}) AS label"
    )
    train_count, positive_count = training.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if positive_count in (0, train_count):
        return hashed.select(*passthrough_cols, F.lit(0.5).alias(score_col))

    estimator = LogisticRegression(
        regParam=_PRIOR_ROWS / train_count,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    predictions = estimator.fit(training).transform(features)
    return predictions.select(
        *passthrough_cols, vector_to_array(F.col("probability"))[1].alias(score_col)
    )
