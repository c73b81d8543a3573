"""Builds operator-facing drafts for information and quote requests. Customers are never emailed directly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numbers import AMOUNT
from orderloom.functions.text import escape_html, or_not_available
from orderloom.operators.routing import filter_by_route
from orderloom.vocabulary import INFO, QUOTE

OUTBOX_SCHEMA = (
    "document_id string, kind string, subject string, body_html string, customer string, source string, "
    f"total {AMOUNT}"
)

# printf-style templates for subjects and HTML bodies.
INFO_SUBJECT = "Bozza risposta info — %s"
INFO_BODY = (
    "<h2>Richiesta informazioni — %s</h2><p><b>Cliente:</b> %s</p>"
    "<p><b>Bozza risposta generata dall'agente:</b></p><p>%s</p><p><i>Verificare e inviare al cliente.</i></p>"
)
QUOTE_SUBJECT = "Quotazione — %s"
QUOTE_BODY = (
    '<h2>Quotazione preparata — %s</h2><p><b>Cliente:</b> %s</p><table border="1" cellpadding="6">'
    "<tr><th>Codice</th><th>Descrizione</th><th>Qta</th><th>Prezzo</th><th>Importo</th></tr>%s</table>"
    "<p><b>Totale: €%s</b></p>"
)
QUOTE_ROW = "<tr><td>%s</td><td>%s</td><td>%s</td><td>€%s</td><td>€%s</td></tr>"


def _format_html_value(text: Column) -> Column:
    return escape_html(or_not_available(text))


def _render_quote_row(line: Column) -> Column:
    return F.format_string(
        QUOTE_ROW,
        _format_html_value(line["product_code"]),
        _format_html_value(line["description"]),
        or_not_available(
            F.regexp_replace(line["quantity"].cast("string"), r"\.?0+$", "")
        ),
        or_not_available(F.round(line["unit_price"], 2)),
        or_not_available(line["amount"]),
    )


def notices(requests: DataFrame) -> DataFrame:
    """Build one outbox message per information or quote request. Input text in the body is HTML-escaped."""
    is_quote = F.col("route") == QUOTE
    source = F.col("file_name")
    customer = or_not_available(F.col("request.customer_raw"))
    total = F.zeroifnull("request.declared_total")
    answer = escape_html(F.ifnull("request.answer", F.lit("")))
    rows_html = F.array_join(F.transform("request.lines", _render_quote_row), "")
    quote_body = F.format_string(
        QUOTE_BODY,
        _format_html_value(source),
        escape_html(customer),
        rows_html,
        total.cast("string"),
    )
    info_body = F.format_string(
        INFO_BODY, _format_html_value(source), escape_html(customer), answer
    )
    quote_subject = F.format_string(QUOTE_SUBJECT, customer)
    info_subject = F.format_string(INFO_SUBJECT, source)
    return filter_by_route(requests, INFO, QUOTE).select(
        "document_id",
        F.col("route").alias("kind"),
        F.when(is_quote, quote_subject).otherwise(info_subject).alias("subject"),
        F.when(is_quote, quote_body).otherwise(info_body).alias("body_html"),
        customer.alias("customer"),
        source.alias("source"),
        F.when(is_quote, total).alias("total"),
    )
