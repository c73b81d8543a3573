import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm.hamming_index import HammingIndex
from orderloom.llm.minhash import MinHash
from orderloom.llm.near_dedup import near_duplicate_groups
from tests.llm.corpus import documents, generate_prose, split_words
from tests.samples import collect_sorted_tuples


def get_shingles(text):
    words = split_words(text, lower=True)
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_near_duplicates_brute_force(texts):
    shingles, groups = {doc_id: get_shingles(text) for doc_id, text in texts.items()}, {
        doc_id: {doc_id} for doc_id in texts
    }
    for a, b in combinations(shingles, 2):
        if shingles[a] and 4 * len(shingles[a] & shingles[b]) >= 3 * len(
            shingles[a] | shingles[b]
        ):
            groups |= dict.fromkeys(merged_group := groups[a] | groups[b], merged_group)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in sorted(texts)
    ]


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_signatures_within_hamming_radius_always_share_a_bucket(chunk_errors):
    index = HammingIndex(12, 5, chunk_errors)
    signature = np.arange(12, dtype=np.uint16)
    perturbed = np.array(
        [
            signature + 100 * np.isin(signature, positions)
            for positions in combinations(range(12), 5)
        ]
    )
    assert (index.keys(perturbed) == index.keys(signature[None])).any(axis=1).all()
    assert not (index.keys(signature[None] + 100) == index.keys(signature[None])).any()


def test_signature_distances_at_threshold_follow_binomial_distribution():
    minhash = MinHash()
    texts = [
        make_numbered_words(f"p{pair}-", start, start + 74)
        for pair in range(1000)
        for start in (0, 10)
    ]
    signatures = minhash.signatures(minhash.shingle_sets(pa.array(texts)))
    distances = (signatures[0::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(
        32, abs=0.6
    ) and distances.std() == pytest.approx(24**0.5, abs=0.4)
    assert distances.max() <= minhash.radius == 51


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(1)

    def replace_random_words(text, num_edits):
        words = text.split()
        for position in rng.sample(range(len(words)), num_edits):
            words[position] = f"edit{rng.random()}"
        return " ".join(words)

    duplicated_text = generate_prose(rng, 150)
    omitted_original = generate_prose(rng, 100)
    passage = generate_prose(rng, 60)
    long_text = generate_prose(rng, 30_000)
    texts = [
        *[duplicated_text] * 20,
        *(replace_random_words(duplicated_text, rng.randint(1, 6)) for _ in range(80)),
        *(replace_random_words(omitted_original, rng.randint(1, 3)) for _ in range(40)),
        *(
            make_numbered_words("chain", start, start + 100)
            for start in range(0, 200, 10)
        ),
        *(f"{passage} {generate_prose(rng, rng.randint(5, 30))}" for _ in range(30)),
        *(
            make_numbered_words("at", 0, 44),
            make_numbered_words("at", 0, 34),
            make_numbered_words("below", 0, 45),
            make_numbered_words("below", 0, 34),
        ),
        *(
            None,
            None,
            "",
            " \n",
            "One  two",
            "one\ttwo",
            "one two three",
            "É",
            "é",
            "a a a a a a a",
            "a a a a a",
        ),
    ]
    texts = dict(zip(rng.sample(range(-50, 500), len(texts)), texts))
    long_texts = {
        600: long_text,
        601: replace_random_words(long_text, 300),
        602: long_text[:100_000] + generate_prose(rng, 15_000),
    }
    rows = [
        *texts.items(),
        *long_texts.items(),
        *list(texts.items())[15:25],
        (None, duplicated_text),
        (602, duplicated_text),
    ]
    actual = collect_sorted_tuples(
        near_duplicate_groups(documents(spark, rows), block_weight=30_000)
    )
    assert actual == find_near_duplicates_brute_force(
        texts
    ) + find_near_duplicates_brute_force(long_texts)
    assert 30 < sum(is_representative for *_, is_representative in actual) < 100
