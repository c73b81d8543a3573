import random
from fractions import Fraction

import pytest

from orderloom.operators.customer_matching import with_customer
from orderloom.operators.edit_distance_join import TextIndex
from orderloom.operators.product_matching import with_product_match
from orderloom.operators.trigram_join import find_top_candidates
from tests.samples import (
    create_dataframe,
    collect_by_key,
    order,
    requests,
    collect_sorted_tuples,
)


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def texts(spark, values):
    return create_dataframe(spark, "text string", [[value] for value in values])


def add_typos(rng, text, num_edits):
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", "a", "b", "z"])
            + text[position + rng.randrange(2) :]
        )
    return text or "q"


def test_customer_matching_tolerates_typos_and_rejects_weak_or_ambiguous_matches(
    spark, masters
):
    cases = {
        "exact": ("OFFICINA  bellani torretta spa", None, "C1"),
        "typo": ("Oficina Belani Toretta", None, "C1"),
        "accent": ("fonderia marzo figli", None, "C2"),
        "vat does not decide": ("Officina Bellani Torretta", "IT002", "C1"),
        "too far": ("Officina Bellani", "IT001", None),
        "tie": ("Gemelli Impianti", None, None),
        "tie broken": ("Gemeli Impianti", "it 004", "C4"),
        "tie not broken": ("Gemelli Impianti", "IT001", None),
        "nameless": (None, "IT001", None),
    }
    orders_df = requests(
        spark,
        {
            case: order(cliente_raw=name, partita_iva=vat)
            for case, (name, vat, _) in cases.items()
        },
    )
    matches = collect_by_key(
        with_customer(orders_df, masters.customers).select("document_id", "customer.*")
    )
    assert {case: row.customer_id for case, row in matches.items()} == {
        case: row[2] for case, row in cases.items()
    }
    assert (matches["exact"].confidence, matches["typo"].confidence) == (1, 1 - 3 / 25)


@pytest.mark.parametrize("threshold", ["0.85", "0.6"])
@pytest.mark.parametrize("tile_size", [4, 1000])
def test_closest_texts_match_brute_force_search(spark, threshold, tile_size):
    rng = random.Random(4)
    # Skew the text lengths so that both segmented and unsegmented length groups are covered.
    lengths = [rng.choice([11, 20, 20, rng.randint(1, 28)]) for _ in range(40)]
    base_texts = [
        rng.choice(["", "officina "]) + "".join(rng.choices("abcde ", k=length))
        for length in lengths
    ]
    indexed_texts = {
        add_typos(rng, rng.choice(base_texts), rng.randrange(4)) for _ in range(260)
    }
    queries = {
        add_typos(rng, rng.choice(base_texts), rng.randrange(8)) for _ in range(150)
    } - indexed_texts

    expected = []
    for query in queries:
        scores = {
            text: 1 - Fraction(levenshtein(query, text), max(len(query), len(text)))
            for text in indexed_texts
        }
        best_score = max(*scores.values(), Fraction(threshold))
        expected += [
            (query, text) for text, score in scores.items() if score == best_score
        ]

    matches_df = TextIndex(
        texts(spark, indexed_texts), float(threshold), tile_size
    ).closest(texts(spark, queries))
    assert len(expected) > 40
    assert collect_sorted_tuples(matches_df, "wanted_text", "known_text") == sorted(
        expected
    )


def test_long_texts_are_compared_without_truncation(spark):
    prefix = " ".join(
        "".join(random.Random(n).choices("abcdefghij", k=7)) for n in range(700)
    )
    indexed_texts = [f"{prefix} nord", f"{prefix} sud"]
    query = f"x{prefix} sudd"
    matches_df = TextIndex(texts(spark, indexed_texts), 0.85).closest(
        texts(spark, [query])
    )
    assert collect_sorted_tuples(matches_df, "known_text", "similarity") == [
        (indexed_texts[1], 1 - 2 / len(query))
    ]
    products_df = create_dataframe(
        spark, "product_code string, description string", zip("NS", indexed_texts)
    )
    assert (
        with_product_match(
            create_dataframe(spark, "description_raw string", [[query]]), products_df
        )
        .first()
        .matched_code
        == "S"
    )


def test_products_match_by_trigrams_and_ties_are_unmatched(spark, masters):
    queries_df = create_dataframe(
        spark,
        "description_raw string",
        [["DADI m10"], ["fascetta nylon"], ["martello"], ["!"], [None]],
    )
    assert collect_sorted_tuples(with_product_match(queries_df, masters.products)) == [
        (None, "NON_TROVATO", None),
        ("!", "NON_TROVATO", None),
        ("DADI m10", "DAD-10", 4 / 5),
        ("fascetta nylon", "NON_TROVATO", 1),
        ("martello", "NON_TROVATO", None),
    ]


def test_product_matching_agrees_with_brute_force_search(spark):
    rng = random.Random(5)
    vocabulary = [
        "".join(rng.choices("abcdef", k=rng.randint(1, 7))) for _ in range(25)
    ]
    catalog = {
        f"P{n}": " ".join(rng.choices(vocabulary, k=rng.randint(1, 4)))
        for n in range(150)
    }
    queries = {
        add_typos(rng, rng.choice(list(catalog.values())), rng.randrange(4))
        for _ in range(400)
    }

    def extract_trigrams(text):
        return {
            (" " + word)[i : i + 3]
            for word in text.split()
            for i in range(len(word) - 1)
        }

    def find_best_match(query):
        query_trigrams = extract_trigrams(query)
        words = query.split()
        scores = {
            code: (len(query_trigrams & extract_trigrams(text)), words == text.split())
            for code, text in catalog.items()
        }
        best_score = max(scores.values())
        if not best_score[0] or 5 * best_score[0] < 3 * len(extract_trigrams(query)):
            return query, "NON_TROVATO", None
        best_codes = [code for code in catalog if scores[code] == best_score]
        return (
            query,
            best_codes[0] if len(best_codes) == 1 else "NON_TROVATO",
            best_score[0] / len(extract_trigrams(query)),
        )

    products_df = create_dataframe(
        spark, "product_code string, description string", catalog.items()
    )
    matches_df = with_product_match(
        create_dataframe(
            spark, "description_raw string", [[query] for query in queries]
        ),
        products_df,
    )
    assert collect_sorted_tuples(matches_df) == sorted(map(find_best_match, queries))


def test_tiling_does_not_drop_or_duplicate_entries(spark):
    entries_df = create_dataframe(
        spark,
        "entry_id string, entry_phrase string",
        [(f"P{n:02}", f"dado inox {n}") for n in range(40)],
    )
    candidates_df = find_top_candidates(
        create_dataframe(spark, "wording string", [["dado inox"]]),
        entries_df,
        0.6,
        tile_size=3,
    )
    assert collect_sorted_tuples(candidates_df, "entry_id", "shared") == [
        (f"P{n:02}", 6) for n in range(40)
    ]
