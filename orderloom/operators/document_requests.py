"""Converts inbox documents to priced requests with the same schema as an extraction agent's parsed replies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.messages import LINE_COLUMNS, build_request
from orderloom.functions.numbers import AMOUNT, line_amount, sum_or_zero
from orderloom.operators import document_text, prose
from orderloom.operators.customer_matching import with_customer
from orderloom.operators.master_data import (
    format_catalog,
    distinct_products,
    with_product,
)
from orderloom.operators.product_matching import with_product_match
from orderloom.operators.relational import lookup
from orderloom.operators.replies import explode_request_lines
from orderloom.sources.storage import checkpointed
from orderloom.vocabulary import HUMAN, INFO, NOT_FOUND, ORDER, QUOTE

UNCLEAR_KIND = "Il testo non indica con chiarezza che cosa si richiede"
UNCLEAR_QUANTITIES = "Quantità non chiara alla riga "
ANSWER_OPENING = "Gentile cliente, ecco i dati di catalogo (codice | descrizione | categoria | unità | listino):"
ANSWER_WITHOUT_PRODUCTS = "Gentile cliente, non abbiamo individuato a catalogo gli articoli di vostro interesse."
ANSWER_ON_UNMATCHED = (
    "Per le voci che non abbiamo riconosciuto vi chiediamo di indicarci il codice."
)


def _read(documents: DataFrame) -> DataFrame:
    texts = documents.select("document_id", "file_name", "received_at", "body_text")
    return document_text.with_item_texts(
        document_text.with_header(document_text.with_kind(texts))
    )


def parse_documents(documents: DataFrame) -> DataFrame:
    """Return one row per document with its kind, header fields and `item_texts`, dropping the large columns."""
    return document_text.deduplicate_documents(_read(documents).drop("body_text"))


def parse_documents_with_prose(
    documents: DataFrame, kinds: Sequence[str] = (ORDER, QUOTE)
) -> DataFrame:
    """Like `parse_documents`, but documents of `kinds` with no items also get `mentions` and a fallback sender."""
    parsed = prose.with_prose_mentions(
        _read(documents), F.col("kind").isin(*kinds) & (F.size("item_texts") == 0)
    )
    with_sender = parsed.withColumn(
        "customer_raw", F.coalesce("customer_raw", "sender")
    )
    return document_text.deduplicate_documents(with_sender.drop("body_text", "sender"))


def get_uncoded_descriptions(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the distinct descriptions of item lines that have no catalog code."""
    codes = products.selectExpr("product_code AS code_raw")
    return (
        lookup(lines, codes, "code_raw", "left_anti")
        .select("description_raw")
        .dropna()
        .distinct()
    )


def _with_codes(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add `product_code`, using `code_raw` if it is in the catalog and falling back to a description match."""
    codes = products.selectExpr(
        "product_code AS code_raw", "product_code AS listed_code"
    )
    joined = checkpointed(lookup(lines, codes, "code_raw"))
    matched = with_product_match(
        joined, products, F.when(F.isnull("listed_code"), F.col("description_raw"))
    )
    return matched.select(
        *lines.columns, F.coalesce("listed_code", "matched_code").alias("product_code")
    )


def _with_prices(lines: DataFrame, products: DataFrame) -> DataFrame:
    return with_product(lines, products).select(
        *lines.columns,
        "product",
        "product.description",
        "product.unit",
        F.col("product.list_price").alias("unit_price"),
        line_amount(F.col("quantity"), F.col("product.list_price")).alias("amount"),
    )


def price_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Match item lines to products by code, falling back to description, and price them.

    Description, unit and price come from the catalog because the customer's values may be out of date.
    """
    return _with_prices(_with_codes(lines, products), products)


def with_document_total(priced_lines: DataFrame) -> DataFrame:
    """Add `document_total`. A document's lines come from one input row, which bounds the window partition size."""
    total = F.sum("amount").over(Window.partitionBy("document_id"))
    return priced_lines.withColumn("document_total", F.zeroifnull(total))


def _draft_answer(catalog: Column) -> Column:
    products = distinct_products(catalog)
    unmatched_notice = F.when(
        F.exists(catalog, lambda product: product.isNull()), ANSWER_ON_UNMATCHED
    )
    answer = F.concat_ws(
        "\n", F.lit(ANSWER_OPENING), format_catalog(products), unmatched_notice
    )
    return F.when(F.size(products) > 0, answer).otherwise(ANSWER_WITHOUT_PRODUCTS)


def _aggregate_document_lines(lines: DataFrame, flag_col: str) -> DataFrame:
    """Collect each document's `line`, `product` and `flag_col` values into `items`, and sum the amounts as `total`.

    A document's lines all come from one input row, which bounds the group size.
    """
    items = F.sort_array(
        F.collect_list(F.struct("line_number", "line", "product", flag_col))
    ).alias("items")
    return lines.groupBy("document_id").agg(
        items, sum_or_zero("line.amount").try_cast(AMOUNT).alias("total")
    )


def resolve_lines(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Resolve lines left incomplete by an extraction agent, which sees only part of the catalog.

    Lines missing a catalog code or price are matched and priced; other lines are unchanged. Information requests
    about known products get an answer drafted from the catalog records. `requests` is read twice.
    """
    lines = explode_request_lines(requests).withColumn(
        "as_read", F.struct(*LINE_COLUMNS)
    )
    lines = lines.selectExpr(
        "document_id",
        "line_number",
        "product_code AS code_raw",
        "description_raw",
        "quantity",
        "as_read",
    )
    repaired = F.expr(
        "product IS NOT NULL AND (NOT code_raw <=> product_code OR as_read.unit_price IS NULL)"
    )
    line = F.when(repaired, F.struct(*LINE_COLUMNS)).otherwise(F.col("as_read"))
    items = _aggregate_document_lines(
        price_lines(lines, products).withColumns({"repaired": repaired, "line": line}),
        "repaired",
    )

    request = F.col("request")
    catalog = F.col("items.product")
    total = F.when(F.array_contains("items.repaired", True), F.col("total")).otherwise(
        request["declared_total"]
    )
    answer = F.when(
        (request["kind"] == INFO) & (F.size(F.array_compact(catalog)) > 0),
        _draft_answer(catalog),
    )
    resolved = (
        request.withField("lines", F.coalesce("items.line", request["lines"]))
        .withField("declared_total", total)
        .withField("answer", F.coalesce(answer, request["answer"]))
    )
    return (
        requests.join(items, "document_id", "left")
        .withColumn("request", resolved)
        .drop("items", "total")
    )


def _build_notes() -> Column:
    """Return the document's notes, appending the numbers of any lines with an unparseable quantity."""
    unclear_lines = F.filter("items", lambda item: item["quantity_unclear"])[
        "line_number"
    ].cast("array<string>")
    warning = F.concat(F.lit(UNCLEAR_QUANTITIES), F.array_join(unclear_lines, ", "))
    return F.when(
        F.size(unclear_lines) > 0, F.concat_ws("; ", "notes", warning)
    ).otherwise(F.col("notes"))


def to_requests(
    parsed_docs: DataFrame, products: DataFrame, lexicon: DataFrame | None = None
) -> DataFrame:
    """Build routed requests, with their `catalog`, from persisted `parse_documents` output.

    Also accepts `parse_documents_with_prose` output, whose prose lines are extracted using `lexicon`.
    """
    kind = F.col("kind")
    lines = _with_codes(
        document_text.item_lines(parsed_docs.filter(kind != HUMAN)), products
    ).drop("code_raw")
    if "mentions" in parsed_docs.columns:
        prose_lines = prose.extract_prose_lines(
            parsed_docs.select("document_id", "mentions"), products, lexicon
        )
        lines = lines.unionByName(prose_lines.select(*lines.columns))
    items = _aggregate_document_lines(
        _with_prices(lines, products).withColumn("line", F.struct(*LINE_COLUMNS)),
        "quantity_unclear",
    )
    catalog = F.coalesce("items.product", F.array())
    request = build_request(
        F.coalesce("items.line", F.array()),
        **{
            name: F.col(name)
            for name in (
                "kind",
                "confidence",
                "customer_raw",
                "vat_number",
                "customer_ref",
            )
        },
        notes=_build_notes(),
        order_date_raw=F.col("order_date"),
        declared_total=F.when(F.isnull("items"), 0).otherwise(F.col("total")),
        answer=F.when(kind == INFO, _draft_answer(catalog)),
        reason=F.when(kind == HUMAN, UNCLEAR_KIND),
        source=F.col("file_name"),
    )
    return (
        parsed_docs.join(items, "document_id", "left")
        .withColumns({"request": request, "catalog": catalog})
        .selectExpr(
            "document_id",
            "bigint(NULL) AS reply_id",
            "file_name",
            "received_at",
            "true AS parsed",
            "string(NULL) AS raw_excerpt",
            "request",
            "kind AS route",
            "catalog",
            "ifnull(size(item_texts) <= 0, true) AS is_prose",
        )
    )


def info_answers(info_requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the customer, product counts, catalog details and draft answer for rows from `to_requests`."""
    catalog_text = format_catalog(distinct_products("catalog"))
    return (
        with_customer(info_requests, customers)
        .withColumn("facts", catalog_text)
        .selectExpr(
            "document_id",
            "customer.customer_id",
            "size(catalog) AS asked_count",
            f"size(filter(request.lines, line -> line.product_code = '{NOT_FOUND}')) AS unmatched_count",
            "facts",
            "request.answer",
        )
    )
