import os
import random

from orderloom.llm import line_dedup
from orderloom.llm.line_dedup import remove_repeated_lines
from orderloom.llm.suffix_array import lcp_array, longest_earlier_matches, sort_suffixes
from orderloom.sources.storage import materialize_to_parquet
from tests.llm.corpus import documents, generate_prose
from tests.samples import create_dataframe, collect_sorted_tuples


def shared(left, right):
    return len(os.path.commonprefix([left, right]))


def deduplicate_lines_brute_force(texts, min_lines, min_chars):
    """Remove repeated runs of lines by comparing the suffix starting at each line with every earlier suffix."""
    occurrences_by_line, deduplicated = {}, {}
    for doc_id, text in sorted(texts.items()):
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        stripped_lines = [lines[index].strip() for index in nonblank_indices]
        for start, stripped_line in enumerate(stripped_lines):
            occurrences = occurrences_by_line.setdefault(stripped_line, [])
            match_length = max(
                (
                    shared(stripped_lines[start:], other_lines[offset:])
                    for other_lines, offset in occurrences
                ),
                default=0,
            )
            if (
                match_length >= min_lines
                and sum(map(len, stripped_lines[start : start + match_length]))
                >= min_chars
            ):
                removed_indices.update(
                    range(
                        nonblank_indices[start],
                        nonblank_indices[start + match_length - 1] + 1,
                    )
                )
            occurrences.append((stripped_lines, start))
        deduplicated[doc_id] = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
    return deduplicated


def test_suffix_ranks_lcp_array_and_longest_matches_equal_brute_force(spark):
    rng = random.Random(1)
    alphabet = [-(2**63), -5, 2**62]
    sequences = [
        rng.choices(alphabet, [6, 3, 1], k=rng.randint(1, 14)) for _ in range(40)
    ]
    sequences += [[-5] * 15, sequences[0], sequences[1][2:], alphabet * 4]
    suffixes = {
        (n, start): symbols[start:]
        for n, symbols in enumerate(sequences)
        for start in range(len(symbols))
    }
    rows = [
        (*location, suffix[0], len(suffix)) for location, suffix in suffixes.items()
    ]
    symbols_df = create_dataframe(
        spark, "sequence int, position int, symbol long, remaining int", rows
    )

    ranked_df = sort_suffixes(symbols_df)
    sorted_suffixes = sorted(suffixes.values())
    ranks = {
        location: sorted_suffixes.index(suffix) for location, suffix in suffixes.items()
    }
    assert collect_sorted_tuples(ranked_df, "sequence", "position", "rank") == [
        (*location, rank) for location, rank in ranks.items()
    ]

    lcp_df = materialize_to_parquet(lcp_array(ranked_df, symbols_df), "lcp")
    expected_lcps = [
        (rank, rank and shared(sorted_suffixes[rank - 1], sorted_suffixes[rank]))
        for rank in sorted(set(ranks.values()))
    ]
    assert collect_sorted_tuples(lcp_df, "rank", "lcp") == expected_lcps

    expected_matches = [
        (
            *location,
            max(
                (
                    shared(suffix, suffixes[other])
                    for other in suffixes
                    if other < location
                ),
                default=0,
            ),
        )
        for location, suffix in suffixes.items()
    ]
    assert collect_sorted_tuples(
        longest_earlier_matches(ranked_df, lcp_df, block_size=16)
    ) == [row for row in expected_matches if row[2]]


def test_removes_later_duplicates_and_preserves_other_lines(spark):
    rng = random.Random(2)
    line_pool = [
        "Yes.",
        "No.",
        "Perhaps not today.",
        "",
        "  ",
        " Yes.\r",
        *(generate_prose(rng, 4) for _ in range(4)),
    ]
    texts = {
        n: "\n".join(rng.choices([*line_pool, f"own {n}"], k=rng.randint(1, 7)))
        for n in range(100, 220)
    }
    passage = generate_prose(rng, 60)
    unique_text = "\n".join(f"line {n} of a very long text" for n in range(20_000))
    texts |= {
        1: f"A\n{passage}\nEnd",
        2: f"B\n\n{passage}\n\nEnd\nC",
        3: f"{unique_text}\n{passage}\nEnd",
        4: "",
        5: passage,
    }
    texts |= {
        6: "\n".join(["again and again"] * 7),
        **{n: texts[1] for n in range(10, 70)},
    }
    rows_with_nulls = [(None, texts[1]), (7, None)]

    input_df = documents(
        spark, [*texts.items(), (1, texts[1]), (2, texts[2]), *rows_with_nulls]
    )
    result_df = remove_repeated_lines(input_df, min_lines=2, min_chars=30)
    actual = collect_sorted_tuples(result_df, "doc_id", "text", "removed_runs", "runs")
    expected = deduplicate_lines_brute_force(texts, 2, 30)
    assert {row[:2] for row in actual} == {*expected.items(), *rows_with_nulls} and len(
        actual
    ) == len(texts) + 4
    assert [expected[n] for n in (1, 2, 3, 5, 6, 10)] == [
        texts[1],
        "B\n\nC",
        unique_text,
        passage,
        "again and again",
        "",
    ]
    assert actual[3][2:] == ([(2, 4)], "extra") and result_df.columns == [
        *input_df.columns,
        "removed_runs",
    ]


def test_heavily_duplicated_runs_are_indexed_once_in_suffix_array(spark, monkeypatch):
    sort_input_counts = []

    def spy_sort_suffixes(symbols_df):
        sort_input_counts.append(symbols_df.count())
        return sort_suffixes(symbols_df)

    monkeypatch.setattr(line_dedup, "sort_suffixes", spy_sort_suffixes)
    footer = [
        f"line {n} of a footer that is long enough to be deleted alone"
        for n in range(40)
    ]
    texts = {n: "\n".join([f"own {n}", *footer]) for n in range(1, 300)} | {
        0: footer[7],
        300: f"{footer[9]}\nown",
    }
    result_df = remove_repeated_lines(
        documents(spark, [*texts.items(), *[(5, texts[5])] * 100])
    )
    assert dict(
        collect_sorted_tuples(result_df, "doc_id", "text")
    ) == deduplicate_lines_brute_force(texts, 1, 50)
    # The footer (40), the duplicated row including its first line (41), and the footer lines that also occur alone (2).
    assert sort_input_counts == [40 + 41 + 2]
