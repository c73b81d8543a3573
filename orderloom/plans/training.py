"""Trains and saves a model on data before a cutoff, then evaluates the saved model on the remaining holdout set."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.learning import document_classifier
from orderloom.learning.evaluation import report_accuracy
from orderloom.learning.product_matcher import ProductMatcher, get_accepted_descriptions
from orderloom.operators import bronze, silver
from orderloom.operators.document_text import deduplicate_documents
from orderloom.plans.inputs import load_silver, read_input
from orderloom.sources.schemas import INBOX, PRODUCTS
from orderloom.sources.storage import checkpointed, join_path


def train_document_classifier(
    spark: SparkSession, inbox_location: str, model_folder: str, held_out_from: datetime
) -> DataFrame:
    """Train the document classifier on operator labels, and report its accuracy on the holdout set.

    Returns the holdout documents with their predictions. If there are no labels, no model is trained and all
    documents are routed to manual review.
    """
    inbox = read_input(spark, inbox_location, INBOX)
    is_holdout = F.col("received_at") >= held_out_from
    columns = ("document_id", "operator_label", "body_text")
    training_set, holdout_set = (
        deduplicate_documents(inbox.filter(condition).select(*columns))
        for condition in (~is_holdout, is_holdout)
    )

    model = document_classifier.train(training_set)
    if model is not None:
        path = join_path(model_folder, "document_classifier")
        model.write().overwrite().save(path)
        model = LogisticRegressionModel.load(path)

    predictions = checkpointed(document_classifier.classify(holdout_set, model))
    report_accuracy(predictions, "predicted_kind", "operator_label")
    return predictions


def train_product_matcher(
    spark: SparkSession,
    silver_location: str,
    masters_location: str,
    model_folder: str,
    held_out_from: datetime,
) -> DataFrame:
    """Train the product matcher on line descriptions from accepted orders, and report its holdout accuracy.

    Returns the holdout lines with their predictions.
    """
    products = bronze.dim_products(read_input(spark, masters_location, PRODUCTS))
    examples = checkpointed(
        get_accepted_descriptions(
            silver.final_orders(*load_silver(spark, silver_location)), products
        )
    )
    is_holdout = F.col("landed_at") >= held_out_from

    path = join_path(model_folder, "product_matcher")
    ProductMatcher.train(examples.filter(~is_holdout), products).save(path)

    holdout_set = examples.filter(is_holdout).selectExpr(
        "line_id", "line_description", "product_code AS recorded_code"
    )
    predictions = checkpointed(ProductMatcher.load(spark, path).predict(holdout_set))
    report_accuracy(predictions, "predicted_code", "recorded_code")
    return predictions
