"""Queries over raw inbox documents that have not yet been processed by a model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.learning.product_matcher import build_lexicon
from orderloom.operators import contents, document_requests, document_text, prose
from orderloom.operators.costs import STANDARD_RATES
from orderloom.operators.product_matching import with_product_match
from orderloom.plans.inference import Agent, ReplyLog, dry_run_client
from orderloom.plans.inputs import load_inbox
from orderloom.queries.inputs import Inputs
from orderloom.sources.documents import read_stored_documents, store_documents
from orderloom.sources.schemas import INBOX
from orderloom.sources.storage import checkpointed, create_scratch_folder
from orderloom.vocabulary import EXTRACTION_STAGE, INFO, ORDER, QUOTE

DRY_RUN_READER = Agent("dry-run-reader", "1", lambda: dry_run_client)


def _extract_item_lines(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    return document_text.item_lines(
        document_text.deduplicate_documents(document_text.with_item_texts(documents)),
        *passthrough_cols
    )


def document_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inbox to a folder, then read the PDF files back and identify them by content."""
    folder = create_scratch_folder(spark, "documents")
    store_documents(Inputs(spark, data_dir).table(INBOX), folder)
    return contents.content_inventory(read_stored_documents(spark, folder))


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document by keyword matches, with a confidence score."""
    classified = document_text.with_kind(Inputs(spark, data_dir).table(INBOX))
    return classified.select(
        "document_id", "kind", "confidence", "order_hits", "quote_hits", "info_hits"
    ).distinct()


def extract_document_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the customer, VAT number, reference, date and notes from each document."""
    headers = document_text.with_header(Inputs(spark, data_dir).table(INBOX))
    return headers.select("document_id", *document_text.LABELS).distinct()


def extract_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract line items from the documents' tables and bullet lists."""
    return _extract_item_lines(Inputs(spark, data_dir).table(INBOX))


def extract_prose_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract customers, products and quantities from the free text of letters and faxes.

    Slang is resolved with a lexicon built from accepted Silver orders.
    """
    inputs = Inputs(spark, data_dir)
    lexicon = build_lexicon(inputs.final_orders, inputs.products)
    return prose.build_prose_requests(
        load_inbox(spark, data_dir), *inputs.masters, lexicon
    )


def match_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best-matching catalog code for each description that has no valid code."""
    inputs = Inputs(spark, data_dir)
    descriptions = checkpointed(
        document_requests.get_uncoded_descriptions(
            _extract_item_lines(inputs.table(INBOX)), inputs.products
        )
    )
    return with_product_match(descriptions, inputs.products).withColumnRenamed(
        "matched_code", "product_code"
    )


def price_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price order and quote lines from the catalog and add each document's total."""
    inputs = Inputs(spark, data_dir)
    documents = document_text.with_kind(inputs.table(INBOX)).filter(
        F.col("kind").isin(ORDER, QUOTE)
    )
    priced_lines = document_requests.price_lines(
        _extract_item_lines(documents, "kind"), inputs.products
    )
    return document_requests.with_document_total(priced_lines).select(
        "document_id",
        "line_number",
        "kind",
        "description_raw",
        "product_code",
        "description",
        "quantity",
        "unit",
        "unit_price",
        "amount",
        "document_total",
    )


def answer_info_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft an answer to each information request using only master data."""
    inputs = Inputs(spark, data_dir)
    info_documents = checkpointed(
        document_requests.parse_documents(inputs.table(INBOX)).filter(
            F.col("kind") == INFO
        )
    )
    requests = checkpointed(
        document_requests.to_requests(info_documents, inputs.products)
    )
    return document_requests.info_answers(requests, inputs.customers)


def model_batch_inference(
    spark: SparkSession, data_dir: str, agent: Agent = DRY_RUN_READER
) -> DataFrame:
    """Run batch inference on all documents and return each stored reply with its token usage and cost."""
    log = ReplyLog(spark, create_scratch_folder(spark, "bronze-replies"))
    log.read_files(agent, Inputs(spark, data_dir).table(INBOX))
    return log.results(agent, EXTRACTION_STAGE).select(
        "document_id",
        "status",
        "reply",
        "input_tokens",
        "output_tokens",
        F.expr("input_tokens + output_tokens AS total_tokens"),
        STANDARD_RATES.cost().alias("cost_usd"),
    )
