"""Tests for parsing free-text orders, using hand-written letters and their expected line items."""

from collections import defaultdict
from decimal import Decimal

import pytest

from orderloom.operators.prose import build_prose_requests
from orderloom.sources.schemas import INBOX
from tests.samples import BELLANI, START, create_dataframe

NUT = "DAD-10"
SHORT_TIE = "FAS-200"
LONG_TIE = "FAS-300"
HOSE = "TUB-1"
OTHER = "NON_TROVATO"
UNCLEAR = "unclear"
ITEMS = {
    "Ordiniamo 1.000 dadi M10 inox": [(NUT, 1000)],
    "Ordiniamo dadi M10 inox, 50 pezzi": [(NUT, 50)],
    "Ordiniamo n. 50 dadi M10 inox": [(NUT, 50)],
    "Ordiniamo centottanta dadi M10 inox": [(NUT, 180)],
    "Ordiniamo mezza dozzina di dadi M10 inox": [(NUT, 6)],
    "Ordiniamo 50 dadi M10 inox | urgente": [(NUT, 50)],
    "Ci servono venti fascette\r\nnylon 300mm.": [(LONG_TIE, 20)],
    "Vi preghiamo di\nspedire nr.\n12 scatole di dadi M10 inox per il reparto 3.": [
        (NUT, 12)
    ],
    'Mandateci 1.250,5 metri di tubo flessibile 1/2" entro il 20 gennaio.': [
        (HOSE, Decimal("1250.5"))
    ],
    "MANDATECI N° 3 FASC. NYLON 200MM E DUEMILA DADI M10. GRAZIE.": [
        (SHORT_TIE, 3),
        (NUT, 2000),
    ],
    "Occorrono dadi M10 (nr. 1.500 pz); infine fascette nylon 200mm, quantità tre.": [
        (NUT, 1500),
        (SHORT_TIE, 3),
    ],
    "Ordiniamo dadi M10 inox, due dozzine; fascette nylon 300mm: 4 confezioni.": [
        (NUT, 24),
        (LONG_TIE, 4),
    ],
    "Ordiniamo dadi M10 inox, 5 fascette nylon 200mm e tubo flessibile.": [
        (NUT, None),
        (SHORT_TIE, 5),
        (HOSE, None),
    ],
    "Aggiungete anche 7 tubi fless. e anche 8 dadi M10, come d'accordo.": [
        (HOSE, 7),
        (NUT, 8),
    ],
    "Ci servono 7 tubi fless. Pagamento a 60 giorni, come sempre.": [(HOSE, 7)],
    "Non dimenticate centootto dadi M10 inox.": [(NUT, 108)],
    "Vorremmo un preventivo per un paio di fascette nylon 300mm.": [(LONG_TIE, 2)],
    "Fateci un'offerta per 400 scaffali zavorrati mod. 2, grazie.": [(OTHER, 400)],
    "Abbiamo due macchine ferme da tre giorni e ci servono 10 dadi M10.": [(NUT, 10)],
    "Per il cantiere andrebbero bene ventitré dadi M10 inox.": [(NUT, 23)],
    "Ordiniamo i dadi M10 inox.": [(NUT, None)],
    "Ordiniamo 2 dadi M10 e dieci di quelli della volta scorsa.": [
        (NUT, 2),
        (OTHER, 10),
    ],
    "Ordiniamo 5 fascette nylon.": [(OTHER, 5)],
    "Ci servono trenta stringicavi 300mm.": [(LONG_TIE, 30)],
    "Ordiniamo 10 o 12 dadi M10 inox e 5-6 pezzi di fascette nylon 200mm.": [
        (NUT, UNCLEAR),
        (SHORT_TIE, UNCLEAR),
    ],
    "Mandateci un po' di dadi M10. E poi ?? fascette nylon 300mm.": [
        (NUT, UNCLEAR),
        (LONG_TIE, UNCLEAR),
    ],
    "Ordiniamo dadi M10 (due o tre pezzi) e due metri e mezzo di tubo flessibile.": [
        (NUT, UNCLEAR),
        (HOSE, UNCLEAR),
    ],
    "Ordiniamo dadi M10, 1O pz; 4 pz. di fascette nylon 200mm.": [
        (NUT, UNCLEAR),
        (SHORT_TIE, 4),
    ],
    "Ordiniamo dadi M10, 2 pz. Scusate il ritardo.": [(NUT, 2)],
    "Ordiniamo 3 dadi M10, possibilmente entro 10 giorni.": [(NUT, 3)],
    "Attendiamo un cenno. Ieri sono arrivati 40 dadi M10 inox.": [],
    "Non ci servono 10 dadi M10 inox": [],
    "Non ci servono più 10 dadi M10 e 4 fascette nylon 200mm. E poi 2 tubi flessibili.": [
        (HOSE, 2)
    ],
    "Ordiniamo 5 dadi M10, non mandate 9 fascette nylon 200mm.": [(NUT, 5)],
    "Ordiniamo 6 fascette nylon 300mm invece di 6 fascette nylon 200mm.": [
        (LONG_TIE, 6)
    ],
    "Ieri sono arrivati 40 dadi M10 inox, grazie. Ci serve 1 tubo flessibile.": [
        (HOSE, 1)
    ],
    "Quanto a 20 dadi M10 inox, per ora non se ne fa nulla.": [],
    "Lasciate perdere 20 dadi M10 inox, abbiamo risolto.": [],
    "Con la presente ordiniamo il materiale elencato, da spedire appena pronto. Chiusi dal 24 al 31.": [],
    "Ordiniamo 2 dadi M10\n> Mandateci 40 fascette nylon 200mm.\nFAS-300 | 3 fascette | 3 | conf | 1": [
        (NUT, 2)
    ],
    "Ordiniamo " + ", ".join(["3 dadi M10"] * 3000): [(NUT, 3)] * 3000,
}
SENDERS = (
    f"FAX 0000 | pag. 1/1\n{BELLANI}\nVia Uno, 1 - Torretta\n\nOrdiniamo 2 dadi M10.\n\nSaluti\nUfficio acquisti",
    "Vi scrivo per conto di Officina Bellani\nTorretta S.r.l., con sede a Torretta. Ordiniamo 2 dadi M10.",
    f"Ordiniamo 2 dadi M10\nDistinti saluti,\nAda Esempio\nper {BELLANI}",
    f"Ordiniamo 2 dadi M10.\n\nGrazie e a presto\n{BELLANI}\n\n> Saluti\n> Gemelli Impianti",
)


@pytest.fixture(scope="module")
def read(spark, masters):
    letters = [*ITEMS, *SENDERS]
    documents_df = create_dataframe(
        spark,
        INBOX,
        [(str(i), "a.pdf", START, None, text) for i, text in enumerate(letters)],
    )
    lexicon_df = create_dataframe(
        spark, "word string, catalog_word string", [("stringicavi", "fascetta")]
    )
    items_by_letter = defaultdict(list)
    for item in sorted(
        build_prose_requests(documents_df, *masters, lexicon_df).collect(),
        key=lambda item: item.line_number,
    ):
        items_by_letter[letters[int(item.document_id)]].append(item)
    return items_by_letter


@pytest.mark.parametrize("letter", ITEMS, ids=lambda letter: letter[:50])
def test_extracts_products_and_quantities(read, letter):
    actual = [
        (item.product_code, UNCLEAR if item.quantity_unclear else item.quantity)
        for item in read[letter]
    ]
    assert actual == ITEMS[letter]


@pytest.mark.parametrize(
    "letter", SENDERS, ids=["letterhead", "introduction", "signed for", "signature"]
)
def test_matches_sender_to_customer(read, letter):
    assert [(item.customer_id, item.description_raw) for item in read[letter]] == [
        ("C1", "dadi M10")
    ]
