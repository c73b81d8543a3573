import itertools
import string
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderloom.functions import dates, json_text, numbers, numerals, text
from orderloom.functions.binding import let, expr_with_bindings
from orderloom.operators.trigram_join import hash_trigrams
from tests.samples import at, create_dataframe, settings


def results(spark, column_func, cases):
    df = create_dataframe(spark, "value string", [[value] for value in cases])
    return dict(df.select("value", column_func(F.col("value"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_rounds_half_away_from_zero_and_never_raises(spark, ansi):
    cases = {
        "1.005": Decimal("1.01"),
        " -1.005 ": Decimal("-1.01"),
        "+.5": Decimal("0.5"),
        "2E2": Decimal(200),
        "9999999999999999.994": Decimal("9999999999999999.99"),
        **dict.fromkeys(
            [
                "9999999999999999.995",
                "12,5",
                "n.d.",
                "",
                "1\n",
                "١",
                "NaN",
                "1e999999999",
                None,
            ]
        ),
        **dict.fromkeys(["1e-10000", "-1.5e-999999999", "0.0e999999999"], 0),
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            results(
                spark, lambda value: numbers.parse_number(value, numbers.AMOUNT), cases
            )
            == cases
        )


def test_date_parsers_accept_only_supported_formats(spark):
    valid = dict.fromkeys(
        ["2024-02-29", "2024/02/29", "29/02/2024", "29-02-2024", "29.02.2024"],
        date(2024, 2, 29),
    )
    invalid = dict.fromkeys(
        [
            "2025-02-29",
            "2024.02.29",
            "29/02-2024",
            "9/2/2024",
            "2024-02-29 ",
            "0000-01-01",
            None,
        ]
    )
    assert results(spark, dates.written_date, valid | invalid) == valid | invalid
    assert results(spark, dates.iso_date, ["29/02/2024", "2024-02-29T0"]) == {
        "29/02/2024": None,
        "2024-02-29T0": None,
    }


def test_date_and_hour_truncation_use_utc(spark):
    df = create_dataframe(spark, "instant timestamp", [[at(0.75)]])
    day, hour = df.select(
        dates.utc_date("instant"), F.unix_seconds(dates.utc_hour("instant"))
    ).first()
    assert (day, hour) == (date(2025, 3, 1), at(0).timestamp())


def test_code_fences_are_stripped_only_when_text_starts_with_one(spark):
    cases = {
        " ```json\n{}\n``` more```": "{}",
        "```{}": "{}",
        "```JSON {}```": "JSON {}",
        "a ```{}```": "a ```{}```",
    }
    assert results(spark, json_text.unfence, [*cases, None]) == {**cases, None: ""}


def test_parse_json_object_requires_exactly_one_object(spark):
    valid = ["{}", ' {"a": [1, {"b": "]"}]}\n', '{"a": 1, "a": 2}']
    invalid = [
        "",
        "[{}]",
        "{} x",
        "{},{}",
        "{}]",
        "{},0]",
        "{'a': 1}",
        '{"a": 1,}',
        '{"a": "line\nbreak"}',
        "null",
        None,
    ]
    invalid += ["{},0", '{"a": [1', '{"a": "']
    df = create_dataframe(spark, "value string", [[value] for value in valid + invalid])
    actual = dict(
        df.select(
            "value", json_text.parse_json_object(df, "value").isNotNull()
        ).collect()
    )
    assert actual == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_trigrams_do_not_cross_word_boundaries(spark):
    actual = results(
        spark,
        lambda value: text.trigrams(text.normalize_phrase(value)),
        ["Più M10, a più!", "?"],
    )
    assert actual == {"Più M10, a più!": [" pi", "piu", " m1", "m10"], "?": []}


def test_trigram_hashes_do_not_collide(spark):
    alphabet = string.ascii_lowercase + string.digits + "_"
    words_df = create_dataframe(
        spark,
        "word string",
        [["".join(word)] for word in itertools.product(alphabet, repeat=3)],
    )
    assert (
        words_df.select(F.explode(hash_trigrams("word"))).distinct().count()
        == len(alphabet) ** 3 + len(alphabet) ** 2
    )


def test_parses_italian_quantity_words(spark):
    cases = {
        "Tre": 3,
        "ventotto": 28,
        "centoventitré": 123,
        "duemilacinquecento": 2500,
        "trentacinquemilacento": 35100,
        "un paio": 2,
        "una trentina": 30,
        "2 dozzine": 24,
        "2,5": Decimal("2.5"),
    }
    assert results(spark, numerals.read_quantity_words, cases) == cases
    assert all(
        results(
            spark,
            lambda value: value.rlike(f"(?i)^{numerals.QUANTITY_PATTERN}$"),
            cases,
        ).values()
    )


def test_bound_expression_is_evaluated_once(spark):
    differences = let(F.rand(), lambda x: x - x), expr_with_bindings(
        "a - a + b", a=F.rand(), b=F.lit(1)
    )
    assert {tuple(row) for row in spark.range(20).select(*differences).collect()} == {
        (0, 1)
    }
