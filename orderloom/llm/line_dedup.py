"""Deduplicates runs of lines, such as boilerplate, quoted passages and whole documents, keeping the first occurrence.

Lines are hashed, and those that occur only once split each text into *sequences* of repeated lines. Each distinct
sequence is added to the suffix array once, so a footer or a heavily duplicated document takes no more space there than
its first occurrence. The LCP intervals of that array give the maximal runs that have an earlier occurrence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import strip
from orderloom.llm.suffix_array import lcp_array, longest_earlier_matches, sort_suffixes
from orderloom.operators.relational import lookup, posexplode_once
from orderloom.sources.storage import materialize_to_parquet


def _document_key() -> Column:
    """Return a key that orders documents by id and distinguishes different texts with the same id."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"), F.hash("text").alias("version")
    ).alias("document")


def _hash_lines(documents: DataFrame) -> DataFrame:
    """Return each non-blank line's `position` among non-blank lines, `line` number, hash and length in `chars`."""

    def to_line_struct(content: Column, index: Column) -> Column:
        return F.struct(
            index.alias("line"),
            F.xxhash64(content).alias("symbol"),
            F.length(content).alias("chars"),
        )

    lines = F.filter(
        F.transform(F.transform(F.split("text", "\n"), strip), to_line_struct),
        lambda line: line.chars > 0,
    )
    document_lines = documents.filter("doc_id IS NOT NULL").select(
        _document_key(), lines.alias("lines")
    )
    return posexplode_once(document_lines, "lines", "described").select(
        "document", "position", "described.*"
    )


def _find_repeated_sequences(lines: DataFrame) -> DataFrame:
    """Return each `sequence` of consecutive non-unique `lines`. A duplicate run never crosses a sequence boundary."""
    repeated = lookup(
        lines,
        lines.groupBy("symbol").count().filter("count > 1").select("symbol"),
        "symbol",
        "inner",
    )
    # collect_set deduplicates identical rows before the shuffle, and its size is bounded by one text's line count.
    sorted_lines = F.sort_array(
        F.collect_set(F.struct("position", "line", "symbol", "chars"))
    ).alias("lines")
    bounds = "filter(sequence(0, size(lines)), i -> NOT get(lines, i).position <=> get(lines, i - 1).position + 1)"
    slices = "transform(slice(bounds, 2, size(bounds)), (stop, i) -> slice(lines, bounds[i] + 1, stop - bounds[i]))"
    with_bounds = (
        repeated.groupBy("document")
        .agg(sorted_lines)
        .selectExpr("*", f"{bounds} AS bounds")
    )
    sequences = posexplode_once(
        with_bounds.selectExpr("document", f"{slices} AS pieces"), "pieces", "lines"
    )
    return sequences.selectExpr(
        "struct(document, position AS stretch) AS sequence", "lines"
    )


def _deduplicate_sequences(sequences: DataFrame) -> DataFrame:
    """Return the symbols of each distinct sequence's first occurrence. Later duplicates add no new suffixes."""
    earliest = F.min(
        F.struct("sequence", F.col("lines.symbol").alias("symbols"))
    ).alias("first")
    dedup_keys = F.col("lines")[0]["symbol"], F.xxhash64("lines.symbol")
    deduplicated = sequences.groupBy(*dedup_keys).agg(earliest).select("first.*")
    symbols = deduplicated.selectExpr(
        "sequence", "size(symbols) AS size", "posexplode(symbols) AS (position, symbol)"
    )
    return symbols.selectExpr(
        "sequence", "position", "symbol", "size - position AS remaining"
    )


def _find_maximal_matches(symbols: DataFrame) -> DataFrame:
    """Return, for each `sequence`, the maximal `spans` [`start`, `stop`) that have an earlier occurrence."""
    suffixes = sort_suffixes(symbols)
    matches = longest_earlier_matches(suffixes, lcp_array(suffixes, symbols))
    match_spans = matches.selectExpr(
        "sequence", "position", "position + matched AS stop"
    )
    empty_spans = symbols.filter("position = 0").selectExpr(
        "sequence", "position", "position AS stop"
    )
    # Keep the longest match ending at each position, since the others are its suffixes.
    spans = (
        match_spans.union(empty_spans)
        .repartition("sequence")
        .groupBy("sequence", "stop")
        .agg(F.expr("min(position) start"))
    )
    return spans.groupBy("sequence").agg(
        F.expr("collect_list(if(start < stop, struct(start, stop), NULL)) AS spans")
    )


def _find_duplicate_runs(
    documents: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return the sorted duplicate `runs` of each affected `document`, as `first` and `last` line numbers."""

    def span_to_run(span: Column) -> Column:
        lines = F.col("lines")
        length = span.stop - span.start
        # Every line has at least one character, so the first `min_chars` lines are enough to check the threshold.
        prefix = F.slice(
            lines, span.start + 1, F.least(length, F.lit(max(min_chars, 0)))
        )
        char_count = F.aggregate(
            prefix, F.lit(0), lambda total, line: total + line.chars
        )
        run = F.struct(
            lines[span.start].line.alias("first"),
            lines[span.stop - 1].line.alias("last"),
        )
        return F.when((length >= min_lines) & (char_count >= min_chars), run)

    sequences = materialize_to_parquet(
        _find_repeated_sequences(
            materialize_to_parquet(_hash_lines(documents), "lines")
        ),
        "stretches",
    )
    matches = _find_maximal_matches(
        materialize_to_parquet(_deduplicate_sequences(sequences), "distinct-stretches")
    )
    # A sequence missing from the suffix array is an exact duplicate of an indexed one, so it matches in full.
    spans = F.expr("ifnull(spans, array(struct(0 AS start, size(lines) AS stop)))")
    with_matches = sequences.join(matches.hint("merge"), "sequence", "left")
    runs = with_matches.select(
        "sequence.document",
        F.array_compact(F.transform(spans, span_to_run)).alias("runs"),
    )
    sorted_runs = F.sort_array(F.flatten(F.collect_list("runs"))).alias("runs")
    return runs.groupBy("document").agg(sorted_runs).filter("size(runs) > 0")


def _remove_runs(lines: Column) -> Column:
    """Rebuild the text from the lines not covered by `runs`."""

    def slice_gap(index: Column) -> Column:
        start = F.coalesce(F.get("runs", index - 1)["last"] + 1, F.lit(0))
        stop = F.coalesce(F.get("runs", index)["first"], F.size(lines))
        return F.slice(lines, start + 1, F.greatest(stop - start, F.lit(0)))

    return F.array_join(
        F.flatten(F.transform(F.sequence(F.lit(0), F.size("runs")), slice_gap)), "\n"
    )


def remove_repeated_lines(
    documents: DataFrame, min_lines: int = 1, min_chars: int = 50
) -> DataFrame:
    """Remove duplicate runs from each `text` and add `removed_runs`, their zero-based `first` and `last` line numbers.

    A run of consecutive lines is removed if the same run starts earlier, in the same document or in one with a smaller
    `doc_id`, and has at least `min_lines` lines and `min_chars` characters. Runs are maximal, so short lines are
    removed as part of a duplicated passage but kept in isolation. Runs may overlap. Lines are split on line feeds,
    trimmed and compared by a 64-bit hash; blank lines neither count towards a run nor interrupt it.

    Null and empty texts, and rows with a null id, are unchanged. A fully duplicated text becomes empty. Rows with the
    same id and text are treated as one document and get the same result; different texts with the same id are ordered
    by hash. Other columns pass through, but an existing `removed_runs` is overwritten. The texts are shuffled once,
    for the join with their runs.
    """
    # Runs grow with the corpus and compress so well that their on-disk size is not a safe estimate for a broadcast.
    # A shuffle hash join avoids sorting the texts.
    runs = materialize_to_parquet(
        _find_duplicate_runs(documents, min_lines, min_chars), "line-runs"
    ).hint("shuffle_hash")
    with_runs = lookup(
        documents.select(F.struct("*").alias("row"), _document_key()), runs, "document"
    )
    # Wrap the lines in a one-element array so the text is split once rather than once per gap.
    deduplicated_text = F.transform(F.array(F.split("row.text", "\n")), _remove_runs)[0]
    text = F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(
        deduplicated_text
    )
    row = (
        F.col("row")
        .withField("text", text)
        .withField("removed_runs", F.coalesce("runs", F.array()))
    )
    return with_runs.select(row.alias("row")).select("row.*")
