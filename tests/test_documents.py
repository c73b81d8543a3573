"""Tests for document and reply parsing, and for the notices generated from them."""

import re
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from orderloom.operators import document_requests, document_text, notices
from orderloom.operators.prose import build_prose_requests
from orderloom.queries import inbox
from orderloom.sources.schemas import INBOX, LETTERS
from orderloom.sources.tables import FolderTables
from tests import awkward
from tests.samples import (
    BELLANI,
    START,
    create_dataframe,
    collect_by_key,
    line,
    order,
    requests,
    collect_sorted_tuples,
)


def documents(spark, **texts):
    return create_dataframe(
        spark,
        INBOX,
        [(name, f"{name}.pdf", START, None, text) for name, text in texts.items()],
    )


def test_unparseable_reply_is_routed_to_manual_review_with_excerpt(spark):
    results = collect_by_key(requests(spark, awkward.REPLIES))
    unparsed_ids = {doc_id for doc_id, row in results.items() if not row.parsed}
    malformed_ids = {
        "upper tag",
        "trailing",
        "two objects",
        "closes list",
        "list",
        "cut",
    }
    assert unparsed_ids == malformed_ids | {"long prose", "empty", "null"}
    for doc_id in unparsed_ids:
        assert (
            results[doc_id].route,
            results[doc_id].request.confidence,
            results[doc_id].gated,
        ) == ("umano", 0, False)
    assert (results["long prose"].raw_excerpt, results["null"].raw_excerpt) == (
        "🙂" * 300,
        "",
    )


def test_confidence_threshold_is_inclusive(spark):
    results = collect_by_key(requests(spark, awkward.REPLIES))
    assert [
        (results[doc_id].route, results[doc_id].gated)
        for doc_id in ("threshold", "below", "wordy", "odd kind")
    ] == [
        ("ordine", False),
        ("umano", True),
        ("umano", True),
        ("unknown", False),
    ]


def test_notices_use_placeholders_for_missing_values_and_escape_html(spark):
    html_line = line(descrizione="<i>", quantita=2.5, prezzo_unitario=0.125)
    quote = order(html_line, {}, tipo="quotazione", cliente_raw="A & B")
    info_request = order(tipo="info", cliente_raw=None)
    results = collect_by_key(
        notices.notices(requests(spark, {"q": quote, "i": info_request, "o": order()}))
    )
    assert (results["q"].subject, results["i"].subject) == (
        "Quotazione — A & B",
        "Bozza risposta info — i.pdf",
    )
    assert re.findall("<td>(.*?)</td>", results["q"].body_html) == [
        *("DAD-10", "&lt;i&gt;", "2.5", "€0.13", "€34.00"),
        *("N/D", "N/D", "N/D", "€N/D", "€N/D"),
    ]
    assert (
        "A &amp; B" in results["q"].body_html
        and "Totale: €0.00" in results["q"].body_html
    )
    assert "<b>Cliente:</b> N/D" in results["i"].body_html and "o" not in results


def test_keywords_match_whole_words_and_ambiguous_documents_need_manual_review(spark):
    documents_df = documents(
        spark,
        sure="L'ORDINE, ordine1 ordine ordine; offerta",
        torn="ordine offerta",
        none="preordine",
    )
    assert collect_sorted_tuples(
        document_text.with_kind(documents_df), "document_id", "kind", "confidence"
    ) == [
        ("none", "umano", 0),
        ("sure", "ordine", 0.8),
        ("torn", "umano", 0.5),
    ]
    custom_keywords = {
        "ordine": ["Preordine"],
        "quotazione": ["prezzo"],
        "info": ["domanda"],
    }
    assert (
        collect_by_key(document_text.with_kind(documents_df, custom_keywords))[
            "none"
        ].kind
        == "ordine"
    )


def test_order_is_parsed_from_text_and_priced_from_catalog(spark, masters):
    parsed_df = document_requests.parse_documents(
        documents(spark, order=awkward.ORDER_TEXT)
    )
    request = document_requests.to_requests(parsed_df, masters.products).first().request
    assert (request.customer_raw, request.vat_number, request.customer_ref) == (
        BELLANI,
        None,
        "A  1",
    )
    assert (request.order_date_raw, request.declared_total) == (
        str(date(2025, 3, 5)),
        Decimal("52.10"),
    )
    assert [
        (item.product_code, item.quantity, item.unit, item.amount)
        for item in request.lines
    ] == [
        ("DAD-10", Decimal("2.5"), "nr", Decimal("8.50")),
        ("DAD-10", 4, "nr", Decimal("13.60")),
        ("FAS-200", 3, "conf", 30),
    ]


def test_flags_unclear_quantity_but_not_missing_quantity(spark):
    documents_df = document_text.with_item_texts(
        documents(spark, a="- ?? x dadi\n- dadi\n- 1.2345 x dadi\n- 1,5 x dadi")
    )
    assert collect_sorted_tuples(
        document_text.item_lines(documents_df),
        "line_number",
        "quantity",
        "quantity_unclear",
    ) == [
        (1, None, True),
        (2, None, False),
        (3, None, True),
        (4, Decimal("1.5"), False),
    ]


def test_info_answer_contains_only_catalog_facts(spark, masters):
    documents_df = documents(
        spark,
        known="scheda\n- dadi M10\n- martello da 99 euro\n- Dado m10",
        vague="informazioni",
    )
    requests_df = document_requests.to_requests(
        document_requests.parse_documents(documents_df), masters.products
    )
    results = collect_by_key(
        document_requests.info_answers(requests_df, masters.customers)
    )
    known = results["known"]
    assert (known.asked_count, known.unmatched_count) == (3, 1)
    assert known.facts == "DAD-10 | Dado M10 inox | Fissaggi | nr | 3.4000"
    assert known.facts in known.answer and not re.search(
        r"\d", known.answer.replace(known.facts, "")
    )
    assert results["vague"].facts == "" and results["vague"].answer


def test_extracts_items_with_spelled_out_quantities_from_prose(spark, masters):
    letter = (
        "Rif: 12 del mese\nBuongiorno, l'offerta deve valere sessanta giorni.\n"
        "Si tratta di una dozzina di dadi M10 inox, poi ventotto fasc. Nylon 200mm "
        "e anche due scaffali zavorrati. Grazie\n"
        f"Cordiali saluti\n{BELLANI}\n> Si tratta di tre dadi M10."
    )
    fax = "Cliente: Fonderia Marzo e Figli\nServirebbero 2,5 fascetta nylon 300mm entro domani."
    result_df = build_prose_requests(
        documents(spark, letter=letter, fax=fax, none="Un saluto a tutti."), *masters
    )
    assert collect_sorted_tuples(
        result_df,
        "document_id",
        "line_number",
        "customer_id",
        "quantity",
        "product_code",
    ) == [
        ("fax", 1, "C2", Decimal("2.5"), "FAS-300"),
        ("letter", 1, "C1", 12, "DAD-10"),
        ("letter", 2, "C1", 28, "FAS-200"),
        ("letter", 3, "C1", 2, "NON_TROVATO"),
    ]


def test_sample_inbox_prose_is_split_into_items_and_matched_to_master_data(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    sentence = F.regexp_extract("body_text", r"(?m)^Si tratta di (.*)", 1).alias(
        "sentence"
    )
    sentences_df = (
        FolderTables(spark, data_dir)
        .read(INBOX)
        .select("document_id", sentence)
        .filter("sentence != ''")
        .distinct()
    )
    quantity_by_prefix = {
        "due": 2,
        "tre": 3,
        "sei": 6,
        "dieci": 10,
        "una dozzina": 12,
        "venti": 20,
        "una trentina": 30,
    }
    quantity_by_prefix["cento"] = 100
    expected = {
        (doc_id, line_number): next(
            (
                value
                for prefix, value in quantity_by_prefix.items()
                if item.startswith(f"{prefix} ")
            ),
            None,
        )
        for doc_id, row in collect_by_key(sentences_df).items()
        for line_number, item in enumerate(
            re.split(r", poi |, | e anche ", row.sentence), start=1
        )
    }
    results = inbox.extract_prose_requests(spark, data_dir).collect()
    letter_ids = {
        str(row.letter_id)
        for row in FolderTables(spark, data_dir).read(LETTERS).collect()
    }
    inbox_items = [item for item in results if item.document_id not in letter_ids]
    assert len({item.document_id for item in results} & letter_ids) > 0.9 * len(
        letter_ids
    )
    assert {
        (item.document_id, item.line_number): item.quantity for item in inbox_items
    } == expected
    assert len(inbox_items) == len(expected)
    assert sum(item.product_code != "NON_TROVATO" for item in results) > 0.85 * len(
        results
    )
    assert sum(item.customer_id is not None for item in results) > 0.85 * len(results)
