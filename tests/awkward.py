"""A small edge-case dataset covering all input tables. Malformed and unusual text is synthetic and intentional."""

import json
from datetime import timedelta

from orderloom.sources import schemas
from tests.samples import (
    BELLANI,
    CUSTOMER_ROWS,
    PRODUCT_ROWS,
    at,
    line,
    order,
    make_reply_rows,
    report,
)

JULY_OFFSET_HOURS = 24 * 130
CHRISTMAS_OFFSET_HOURS = 24 * 299
CABLE_TIE_LINE = line(codice="FAS-200", unita="conf", prezzo_unitario=10, importo=100)

CUSTOMERS = [
    *CUSTOMER_ROWS,
    CUSTOMER_ROWS[0],
    ("C1", BELLANI, "IT001", None),
    (
        "c1 ",
        '#Uno; detto "il primo"',
        "it 001",
        "",
        "",
        "",
        "ALL",
        " ORDINI@bellani.example",
    ),
    ("#C5", "S.r.l.", " ", None, None, None, None, "due@gemelli.example"),
    ('C"6;', None, "IT003", None, None, None, None, "Due@Gemelli.example"),
    (None, "Senza Codice Srl"),
    ("", "Codice Vuoto Srl"),
    (),
]
PRODUCTS = [
    *PRODUCT_ROWS,
    ("DAD-10", "Dado M10 inox", "Fissaggi", "nr", "12.00"),
    ("VIT-1", "Vite a brugola", "FISSAGGI", "nr", " +1.23455e1 "),
    ("VIT-2", "VITE a brugola!", "Fissaggi_2", "nr", "12,5"),
    ("VIT-3", "Brugola a vite", "order month", "nr", "0"),
    ("BIG-1", None, "Più.`grandi` 🙂", "nr", "99999999999999.9999"),
    ("BIG-2", "", "UNKNOWN", "", "1e14"),
    (None, "Senza codice", "Orfani", "nr", "1"),
]
HISTORY_ORDERS = [
    (1, "PO-1", "C1", "2025-03-05"),
    (1, "PO-1", "C1", "2025-03-05"),
    (2, " po-1 ", "C1", "2025-03-05"),
    (3, "", "C2", "2024-03-31"),
    (3, None, "C1", "2024-03-31"),
    (4, "R4", "C9", "2023-02-30"),
    (5, " ", None, "05/03/2023"),
    (6, "R6", "C3", "2023-03-01"),
    (7, "R7", "C4", "2023-07-01"),
    (8, "no lines", "C4", "2020-01-01"),
]
HISTORY_LINES = [
    (1, 1, "FAS-300", "al limite", "1", "105.04", "105.04"),
    (1, 1, "FAS-300", "al limite", "1", "105.04", "105.04"),
    (2, 1, "FAS-300", 'a capo\r\ne "virgolette", \\', " 2 ", "105.05", "210.105"),
    (3, 2, "FAS-300", "", "-1", "94.95", "-94.95"),
    (3, None, "FAS-300", "superata", "1", "1", "1"),
    (4, 2, "FAS-300", None, "n.d.", "110", "1,5"),
    (5, 3, "VIT-3", "listino zero", "1e2", ".5", "50."),
    (6, 4, "dad-10", "minuscolo", "1", "3.4", "3.4"),
    (7, 5, "", "senza codice", "1", None, "1e30"),
    (8, 6, "SCO-1", "listino negativo", "1", "-4", "7"),
    (9, 7, "TUB-1", "senza listino", "1", "2", "7"),
    (10, 99, "DAD-10", "senza testata", "1", "3.57", "3.57"),
    (11, None, "DAD-10", "senza ordine", "1", "99999999999999.9999", "2"),
    (-1, 6, "DAD-10", "id conteso", "1", "3.4", "0"),
    (-2, 6, "DAD-10", "id restituito", "1", "3.4", "0"),
]

ORDER_TEXT = (
    f"  CLIENTE:  {BELLANI}  \r\nCliente: secondo\r\nP.IVA:\r\nRif: A  1\r\nData: 05.03.2025\r\nOrdine: da SPEDIRE\r\n"
    "codice | Descrizione | Qta | UM | Prezzo\r\nDAD-10 | dadi | 2,5 | kg | 99\r\n XX | dadi M10 | 4 | | \r\n"
    "- 3 x fascetta nylon 200mm\r\n"
)
MALFORMED_LINES = (
    "- | a | b | c | d\n||||\n|||||\n- \n-x\n- ?? x dadi M10\n- 2 x\n- 2  x dado\n-   7 x   Vite a brugola\n"
    "- 1234567890123 x brugola a vite\n- 1.2345 x fascetta nylon\n- 0 x !!\nBIG-1 | | 999999999999 | | \n- a | b"
)
INBOX = [
    ("D1", "ordine.pdf", at(1), b"%PDF same", ORDER_TEXT, "ordine"),
    ("D1", "ordine.pdf", at(1), b"%PDF same", ORDER_TEXT, "ordine"),
    (
        "D0",
        "_novità; a+b 100%:[1]*~.PDF",
        at(1),
        b"%PDF same",
        "preventivo\n" + MALFORMED_LINES,
        "quotazione",
    ),
    (
        "../D/2",
        ".pdf",
        at(0),
        b"\x00\xff" * 100,
        f"Cliente: {BELLANI}\nDISPONIBILITÀ\n{MALFORMED_LINES}",
        "info",
    ),
    (
        "",
        "è" * 120 + ".pdf",
        at(3),
        b"%PDF same",
        "ordine ordine ordine ordine offerta\nData: 2025-02-30",
        "Ordine",
    ),
    (
        "D4",
        "vuoto.pdf",
        at(4),
        b"",
        "ordine offerta disponibilita preordine\nData: 5/3/2025",
        "umano",
    ),
    ("D5", "nullo.pdf", at(CHRISTMAS_OFFSET_HOURS), None, None, None),
    (
        "D6",
        "x.pdf.tmp",
        at(CHRISTMAS_OFFSET_HOURS),
        b"x",
        "scheda\nCliente: gemelli impianti\nP.IVA: it 004\nNote: a: b",
        "info",
    ),
    (
        "D7",
        "prosa.pdf",
        at(CHRISTMAS_OFFSET_HOURS),
        b"y",
        f"Ordine.\nSi tratta di tre dadi M10 inox.\nSaluti\n{BELLANI}",
        "ordine",
    ),
]

REPLIES = {
    "quote": order(
        line(),
        CABLE_TIE_LINE,
        line(codice="NON_TROVATO", quantita=-1),
        tipo="quotazione",
        totale="134.005",
    ),
    "clean": order(line(), CABLE_TIE_LINE, totale=134),
    "fenced": f" \n```json\n{order(riferimento_cliente='')}\n``` e poi altro ```",
    "open fence": f"```{order(riferimento_cliente=12345, partita_iva='it 001')}",
    "upper tag": f"```JSON\n{order()}```",
    "trailing": order() + " grazie",
    "two objects": f"{order()},{order()}",
    "closes list": order() + "]",
    "list": f"[{order()}]",
    "cut": order()[:-20],
    "long prose": "🙂" * 400,
    "empty": "",
    "null": None,
    "bare": "{}",
    "threshold": order(confidenza="0.80"),
    "below": order(confidenza=0.7999),
    "wordy": order(confidenza="alta"),
    "odd kind": order(tipo="Ordine"),
    "human": order(tipo="umano", confidenza=0.1),
    "info": order(tipo="info", cliente_raw=None, risposta="<b>a & b</b>\n"),
    "bad subject": order(
        {},
        line(prezzo_unitario=-0.005, quantita="2.50"),
        tipo="quotazione",
        cliente_raw="a\n<i>",
    ),
    "lines as text": order(righe=json.dumps([line()])),
    "odd elements": order(
        None,
        7,
        [line()],
        json.dumps(line()),
        {"codice": " \t"},
        line(prezzo_unitario=9),
    ),
    "near": order(line(prezzo_unitario=3.56, importo=35.6), line(unita="kg")),
    "far": order(
        line(prezzo_unitario=3.57),
        data_ordine=" 05/03/2025",
        riferimento_cliente=" a \t b ",
    ),
    "becomes duplicate": order(
        line(), line(prezzo_unitario="3,40"), data_ordine="fine mese"
    ),
    "hinted": order(
        line(quantita=None),
        CABLE_TIE_LINE | {"quantita": "n.d."},
        note="Riga 1: quantità 12,5; fas-200: QUANTITA 3",
    ),
    "two hints": order(
        line(quantita=None),
        note="riga 1: quantita 2, DAD-10: quantita 3, riga 01: quantita 4",
    ),
    "zero": order(line(quantita=0, importo=0), note="riga 1: quantita 2"),
    "no list price": order(line(codice="TUB-1", unita="m", importo=1)),
    "negative list": order(line(codice="SCO-1", prezzo_unitario=-5.01)),
    "overflow": order(line(codice="BIG-1", quantita=1000000)),
    "typo": order(cliente_raw="officina belani toretta"),
    "twins": order(cliente_raw="Gemelli Impianti"),
    "twin by vat": order(cliente_raw="Gemeli Impianti", partita_iva="it004"),
    "wrong vat": order(partita_iva="IT002"),
    "suffix only": order(cliente_raw="S.r.l."),
    "blank name": order(
        line(codice="NON_TROVATO", descrizione_raw=None), cliente_raw=" \n"
    ),
    "redone": order(),
}
EXTRACTION_REPLIES = [
    *make_reply_rows(REPLIES),
    *make_reply_rows(REPLIES)[:2],
    (100, "reread", "old.pdf", at(0), order()),
    (101, "reread", "new.pdf", at(0), "non leggo"),
    (102, "same instant as quote", "a.pdf", at(0), order()),
    (103, "early quote", "a.pdf", at(-720), order(tipo="quotazione")),
    (
        104,
        "expired quote",
        "a.pdf",
        at(-720) - timedelta(microseconds=1),
        order(tipo="quotazione"),
    ),
]

ACCEPTED_CORRECTION_REPLY = json.dumps(
    {
        "correggibile": True,
        "ordine_corretto": json.loads(order()),
        "correzioni_applicate": ["a", {}],
    }
)
CORRECTION_LOOP_REPLIES = {
    "settled": [
        report("WARNING", warnings=["a"], errors="none"),
        ACCEPTED_CORRECTION_REPLY,
    ],
    "fixed": [report("INVALID"), f"```json\n{ACCEPTED_CORRECTION_REPLY}```", report()],
    "exhausted": [
        "non so",
        ACCEPTED_CORRECTION_REPLY,
        report("INVALID"),
        '{"correggibile": true, "ordine_corretto": []}',
        None,
    ],
    "refused": [
        report("INVALID"),
        '{"correggibile": "true", "correzioni_applicate": ["a"]}',
    ],
    "garbled": [report("INVALID"), ACCEPTED_CORRECTION_REPLY[:-1]],
    "no status": [report("INVALID"), ACCEPTED_CORRECTION_REPLY, "{}"],
    "owes correction": [report("INVALID")],
    "owes validation": [
        report("INVALID"),
        ACCEPTED_CORRECTION_REPLY,
        report("INVALID"),
        ACCEPTED_CORRECTION_REPLY,
    ],
}
REVIEW_REPLIES = [
    *(
        (
            10 * n + step,
            document,
            "correction" if step % 2 else "validation",
            (step + 1) // 2,
            at(step),
            text,
        )
        for n, (document, texts) in enumerate(CORRECTION_LOOP_REPLIES.items())
        for step, text in enumerate(texts)
    ),
    (200, "never started", "correction", 1, at(0), ACCEPTED_CORRECTION_REPLY),
    (201, "odd stage", "Validation", 0, at(0), report()),
    (203, "reopened", "validation", 0, at(0), report("INVALID")),
    (202, "reopened", "validation", 0, at(0), report()),
    (202, "reopened", "validation", 0, at(0), report()),
    (204, "reopened", "validation", 7, at(9), report()),
]

FIRST_LINE_VALID = report(
    "INVALID",
    line_validations=[{"line_number": 1, "status": "VALID"}, {"line_number": 2}],
)
SILVER_VALIDATION = [
    (
        "S1",
        "s1.pdf",
        "VALID",
        order(line(), CABLE_TIE_LINE, confidenza="0.955"),
        report(),
        at(0),
    ),
    (
        "S1",
        "s1.pdf",
        "VALID",
        order(line(), CABLE_TIE_LINE, confidenza="0.955"),
        report(),
        at(0),
    ),
    (
        "S1",
        None,
        "VALID",
        order(line(importo=1), fonte="altro.pdf"),
        report(),
        at(JULY_OFFSET_HOURS),
    ),
    (
        "S1",
        "s1.pdf",
        "INVALID",
        order(confidenza=1),
        report("INVALID"),
        at(JULY_OFFSET_HOURS + 1),
    ),
    (
        "S2",
        "s2.pdf",
        "WARNING",
        order(None, line(descrizione_raw=""), confidenza=0),
        report("WARNING", ""),
        at(23.9),
    ),
    (
        "S3",
        "s3.pdf",
        "WARNING",
        order(data_ordine="2025-3-5", confidenza=1.001),
        report("WARNING", "C9"),
        at(30),
    ),
    ("S4", "s4.pdf", "INVALID", order(line(), CABLE_TIE_LINE), FIRST_LINE_VALID, at(0)),
    (
        "S5",
        "s5.pdf",
        "INVALID",
        order(line(), CABLE_TIE_LINE, confidenza=0.5),
        FIRST_LINE_VALID,
        at(0),
    ),
    ("S6", "s6.pdf", "valid", order(), report(), at(0)),
    ("S7", "s7.pdf", "VALID", order()[:50], report("WARNING") + "}", at(-0.1)),
    (
        "S8",
        None,
        "VALID",
        order(riferimento_cliente=None, confidenza=0.5),
        None,
        at(JULY_OFFSET_HOURS),
    ),
    ("S8", None, "VALID", None, report(), at(JULY_OFFSET_HOURS)),
    ("", "senza id.pdf", "VALID", order(line(), line(), line()), report(), at(0)),
    (
        "",
        "senza id.pdf",
        "VALID",
        order(line(), line()),
        report(),
        at(JULY_OFFSET_HOURS),
    ),
    ("redone", "old.pdf", "INVALID", order(), report("INVALID"), at(0)),
]
SILVER_CORRECTION = [
    ("S4", "s4.pdf", None, None, None, at(1)),
    ("S4", "s4.pdf", "MANUAL", None, None, at(1)),
    (
        "S4",
        "s4.pdf",
        "CORRECTED",
        order(line(quantita="10.0"), CABLE_TIE_LINE | {"importo": 1}),
        report(),
        at(JULY_OFFSET_HOURS),
    ),
    (
        "S5",
        "s5.pdf",
        "CORRECTED",
        order(line(codice=None)),
        report("WARNING"),
        at(1) + timedelta(microseconds=1),
    ),
    ("S9", "s9.pdf", "CORRECTED", "[]", "{}", at(5)),
    (
        "redone",
        "old.pdf",
        "CORRECTED",
        order(CABLE_TIE_LINE, CABLE_TIE_LINE),
        report(),
        at(0),
    ),
]
TOKEN_USAGE = [
    (1, "S1", "reader", at(0), 1000, 100, 1),
    (1, "S1", "reader", at(0), 1000, 100, 1),
    (2, "S2", "reader", at(0.9999), 3000, 250, None),
    (3, "S7", "reader", at(1), 500, 20, 520),
    (4, "S1", "checker", at(1), None, 7, 7),
    (5, "S2", "checker", at(1), 10, 10, 20),
    (6, "S1", "flat", at(-5), 10, 10, 20),
    (7, "S2", "flat", at(-5), 10, 10, 20),
    (8, None, "reader", at(0.5), 5, None, None),
    (9, "S6", "reader", at(2), 4_000_000_000_000, 0, 0),
    (1, "S1", "reader", at(0), 1000, 100, 1),
]
OPERATOR_REVIEWS = [
    (1, "S2", "APPROVED", at(1)),
    (2, "S2", "ON_HOLD", at(50)),
    (3, "S2", "REJECTED", at(120)),
    (4, "S2", "APPROVED", at(120)),
    (5, "S3", "APPROVED", at(30)),
    (6, "S3", None, at(31)),
    (7, "unknown", "APPROVED", at(999)),
]

TABLES = {
    schemas.CUSTOMERS: CUSTOMERS,
    schemas.PRODUCTS: PRODUCTS,
    schemas.HISTORY_ORDERS: HISTORY_ORDERS,
    schemas.HISTORY_LINES: HISTORY_LINES,
    schemas.INBOX: INBOX,
    schemas.EXTRACTION_REPLIES: EXTRACTION_REPLIES,
    schemas.REVIEW_REPLIES: REVIEW_REPLIES,
    schemas.SILVER_VALIDATION: SILVER_VALIDATION,
    schemas.SILVER_CORRECTION: SILVER_CORRECTION,
    schemas.TOKEN_USAGE: TOKEN_USAGE,
    schemas.OPERATOR_REVIEWS: OPERATOR_REVIEWS,
}
