"""Helpers for building small test corpora. All texts and languages are synthetic."""

import random
import re
import string

from tests.samples import create_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "ka": "ka ki ku ta ti tu na ni mo".split(),
    "sz": "szcz rz ów cz ły wie prz ść dź".split(),
    "el": "το και να που με της ου ει ος".split(),
}
# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = "block count document epoch given key lines node part pool position rank row runs score size version".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def generate_prose(rng: random.Random, num_words: int, language: str = "ka") -> str:
    """Generate `num_words` random words, grouped into sentences of up to ten words."""
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )


def documents(spark, rows, partitions: int = 3):
    """Create a documents DataFrame with extra columns that collide with the operators' intermediate column names."""
    return with_conflicting_columns(
        create_dataframe(spark, DOCUMENT_SCHEMA, rows).repartition(partitions)
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))
