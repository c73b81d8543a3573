"""Classifier for the four document kinds, trained on operator labels."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.routing import MIN_CONFIDENCE, apply_confidence_threshold
from orderloom.sources.storage import checkpointed
from orderloom.vocabulary import HUMAN, KINDS

FEATURE_COUNT = 2**14
REGULARISATION = 0.002
MAX_ITERATIONS = 15


def _with_features(documents: DataFrame) -> DataFrame:
    """Replace `body_text` with binary bag-of-words features. Hashing needs no vocabulary, so model size is fixed."""
    words = F.regexp_extract_all(
        F.lower(F.ifnull("body_text", F.lit(""))), F.lit(r"\p{L}+|[|?]"), 0
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=FEATURE_COUNT, binary=True
    )
    return hashing_tf.transform(documents.withColumn("words", words)).drop(
        "words", "body_text"
    )


def train(documents: DataFrame) -> LogisticRegressionModel | None:
    """Fit a multinomial logistic regression on rows with an `operator_label` in `KINDS`. Return None if there are none."""
    label = (F.array_position(F.lit(list(KINDS)), F.col("operator_label")) - 1).cast(
        "double"
    )
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(KINDS)}}
    labelled_df = documents.filter(F.col("operator_label").isin(*KINDS))
    training_df = checkpointed(
        _with_features(labelled_df).select(
            "features", label.alias("label", metadata=label_metadata)
        )
    )
    if training_df.isEmpty():
        return None
    estimator = LogisticRegression(
        family="multinomial",
        regParam=REGULARISATION,
        maxIter=MAX_ITERATIONS,
        standardization=False,
    )
    return estimator.fit(training_df)


def classify(
    documents: DataFrame,
    model: LogisticRegressionModel | None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Replace `body_text` with `predicted_kind`, its probability (`confidence`) and the resulting `route`."""
    if model is None:
        predictions_df = documents.drop("body_text").withColumns(
            {"predicted_kind": F.lit(HUMAN), "confidence": F.lit(0.0)}
        )
    else:
        predictions_df = model.transform(_with_features(documents)).select(
            *documents.drop("body_text").columns,
            F.get(F.lit(list(KINDS)), F.col("prediction").cast("int")).alias(
                "predicted_kind"
            ),
            F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
        )
    return predictions_df.withColumn(
        "route",
        apply_confidence_threshold(
            F.col("predicted_kind"), F.col("confidence"), min_confidence
        ),
    )
