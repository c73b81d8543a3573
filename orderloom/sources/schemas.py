"""Names and explicit schemas of the input tables. Schema inference is avoided because it drops leading zeros."""

CUSTOMERS = "clienti"
PRODUCTS = "articoli"
HISTORY_ORDERS = "ordini_storici"
HISTORY_LINES = "righe_ordini_storici"
INBOX = "inbox_documents"
LETTERS = "inbox_letters"
EXTRACTION_REPLIES = "extraction_replies"
REVIEW_REPLIES = "review_replies"
SILVER_VALIDATION = "silver_validation"
SILVER_CORRECTION = "silver_correction"
TOKEN_USAGE = "token_usage"
OPERATOR_REVIEWS = "operator_reviews"

MASTER_TABLES = (CUSTOMERS, PRODUCTS)
HISTORY_TABLES = (HISTORY_ORDERS, HISTORY_LINES)
BRONZE_TABLES = MASTER_TABLES + HISTORY_TABLES
SILVER_TABLES = (SILVER_VALIDATION, SILVER_CORRECTION)

SCHEMAS = {
    CUSTOMERS: (
        "id string, ragione_sociale string, partita_iva string, indirizzo string, cap string, citta string, "
        "provincia string, email string, telefono string"
    ),
    PRODUCTS: "codice string, descrizione string, categoria string, unita_misura string, prezzo_listino string",
    HISTORY_ORDERS: "id_ordine bigint, riferimento_cliente string, id_cliente string, data_ordine string",
    HISTORY_LINES: (
        "id_riga bigint, id_ordine bigint, codice_articolo string, descrizione_articolo string, "
        "quantita string, prezzo_unitario string, importo_riga string"
    ),
    INBOX: (
        "document_id string, file_name string, received_at timestamp, content binary, body_text string, "
        "operator_label string"
    ),
    LETTERS: "letter_id bigint, file_name string, received_at timestamp, body_text string",
    EXTRACTION_REPLIES: (
        "reply_id bigint, document_id string, file_name string, received_at timestamp, reply string"
    ),
    REVIEW_REPLIES: (
        "reply_id bigint, document_id string, stage string, attempt int, received_at timestamp, reply string"
    ),
    SILVER_VALIDATION: (
        "document_id string, file_name string, validation_status string, order_json string, "
        "validation_json string, landed_at timestamp"
    ),
    SILVER_CORRECTION: (
        "document_id string, file_name string, correction_status string, corrected_order_json string, "
        "validation_json string, landed_at timestamp"
    ),
    TOKEN_USAGE: (
        "call_id bigint, document_id string, agente string, called_at timestamp, input_tokens bigint, "
        "output_tokens bigint, total_tokens bigint"
    ),
    OPERATOR_REVIEWS: "review_id bigint, document_id string, decision string, decided_at timestamp",
}
