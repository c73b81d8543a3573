"""Rule-based order correction, limited to values derivable from master data or the order itself.

Correction is all or nothing: a single blocker makes the whole order uncorrectable. Lines are never added, removed
or reordered, product codes never change, and lines that passed validation are left unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.binding import sql_let, expr_with_bindings
from orderloom.functions.dates import written_date
from orderloom.functions.numbers import AMOUNT, QUANTITY, TOTAL, sum_amounts
from orderloom.functions.text import normalize_whitespace
from orderloom.operators.relational import with_column_computed_once
from orderloom.vocabulary import INVALID

# "riga 2: quantità 12,5" or "FSS-10001: quantita 40". The number is not consumed, as it may be the next key.
_QUANTITY_HINT = (
    r"(?i)(riga )?(?<![a-z0-9-])([a-z0-9-]++): quantit[aàÀ] (?=(\d+(?:[.,]\d+)?))"
)

REPAIRED_FIELDS = ("quantity", "unit", "unit_price", "amount")


def _violates_rules_sql(issues_field: str, *rules: str) -> str:
    return " OR ".join(
        f"array_contains(given.report.summary.{issues_field}, '{rule}')"
        for rule in rules
    )


# (name, SQL condition, explanation) for each issue that blocks automatic correction.
_BLOCKERS = (
    (
        "customer",
        _violates_rules_sql("blocking_issues", "customer_missing", "customer_unknown"),
        "the customer is not known",
    ),
    (
        "vat",
        _violates_rules_sql("blocking_issues", "vat_mismatch"),
        "the VAT number contradicts the customer",
    ),
    (
        "product",
        _violates_rules_sql("blocking_issues", "product_missing", "product_unknown"),
        "a product is not known",
    ),
    (
        "quantity",
        "array_contains(drafts.lacks_quantity, true)",
        "a quantity cannot be deduced",
    ),
    (
        "empty",
        _violates_rules_sql("review_required", "empty_line", "no_lines"),
        "a line is empty or there is none",
    ),
    (
        "list_price",
        "array_contains(drafts.lacks_list_price, true)",
        "a faulty line has no list price to go by",
    ),
)


def _extract_quantity_hints(notes: Column) -> Column:
    """Extract positive quantities from the notes, each keyed by line number or product code."""
    marker, key, number = (
        f"regexp_extract_all(notes, r'{_QUANTITY_HINT}', {group})"
        for group in (1, 2, 3)
    )
    hints = f"""transform(arrays_zip({marker}, {key}, {number}), parts -> struct(
        parts.`0` != '' AS numbered,
        lower(parts.`1`) AS key,
        try_cast(replace(parts.`2`, ',', '.') AS {QUANTITY}) AS quantity))"""
    return expr_with_bindings(
        f"filter({hints}, hint -> hint.quantity > 0)", notes=F.ifnull(notes, F.lit(""))
    )


def _hinted_quantities_sql(hints: str) -> str:
    """Build SQL for the distinct quantities in `hints` that match `line` at zero-based index `i`."""
    matches_line = "hint.key = lower(line.product_code) OR hint.numbered AND hint.key = string(i + 1)"
    return f"array_distinct(filter({hints}, hint -> {matches_line}).quantity)"


def _single_value_sql(values: str) -> str:
    return f"CASE WHEN size({values}) = 1 THEN get({values}, 0) END"


def recovered_quantities(orders: DataFrame) -> DataFrame:
    """For each line missing a quantity, count the candidates in the notes and return the quantity if unambiguous."""
    candidates_sql = f"""transform(request.lines, (line, i) ->
        CASE WHEN line.quantity IS NULL THEN {_hinted_quantities_sql("hints")} END)"""
    candidates = expr_with_bindings(
        candidates_sql, hints=_extract_quantity_hints(F.col("request.notes"))
    )
    return (
        orders.select(
            "document_id", F.posexplode(candidates).alias("position", "hinted")
        )
        .filter("hinted IS NOT NULL")
        .selectExpr(
            "document_id",
            "position + 1 AS line_number",
            "size(hinted) AS candidate_count",
            f"{_single_value_sql('hinted')} AS recovered_quantity",
        )
    )


def _normalized_header(request: Column) -> list[Column]:
    return [
        F.ifnull("customer.customer_name", request["customer_raw"]).alias(
            "customer_name"
        ),
        normalize_whitespace(request["customer_ref"]).alias("customer_ref"),
        written_date(F.trim(request["order_date_raw"])).alias("order_date"),
    ]


def normalized_headers(orders: DataFrame) -> DataFrame:
    """Normalize customer name, reference and order date without guessing values. Requires the `customer` column."""
    headers = orders.select(
        "document_id", *_normalized_header(F.col("request")), "request.order_date_raw"
    )
    date_repaired = F.expr("(string(order_date) != order_date_raw) IS TRUE")
    return headers.withColumn("date_repaired", date_repaired).drop("order_date_raw")


def _line_diff_sql(old: str, new: str) -> str:
    """Build SQL for the array of (field, old, new) differences between two lines, sorted by field name."""
    entries = (
        f"""CASE WHEN {old}.{field} IS DISTINCT FROM {new}.{field}
            THEN struct('{field}' AS field, string({old}.{field}) AS old, string({new}.{field}) AS new) END"""
        for field in sorted(REPAIRED_FIELDS)
    )
    return f"array_compact(array({', '.join(entries)}))"


_ITEMS = f"""transform(request.lines, (line, i) -> struct(
    line AS line,
    get(given.report.line_validations, i).status AS status,
    get(catalog, i) AS product,
    coalesce(line.quantity, {_single_value_sql(_hinted_quantities_sql("given.hints"))}) AS quantity,
    coalesce(get(catalog, i).list_price, line.unit_price) AS price))"""

# The proposed correction for each line, with flags for a missing quantity or list price.
_DRAFTS = f"""transform({_ITEMS}, item -> struct(
    if(item.status = 'VALID', item.line, struct(
        item.line.description_raw AS description_raw,
        item.line.product_code AS product_code,
        item.line.description AS description,
        item.quantity AS quantity,
        coalesce(item.product.unit, item.line.unit) AS unit,
        item.price AS unit_price,
        try_cast(item.quantity * item.price AS {AMOUNT}) AS amount)) AS line,
    item.status = 'ERROR' AND (item.quantity > 0) IS NOT TRUE AS lacks_quantity,
    item.status = 'ERROR' AND item.product IS NOT NULL AND item.product.list_price IS NULL AS lacks_list_price))"""

_BLOCKERS_FOUND = "sort_array(array_compact(array({})))".format(
    ", ".join(
        f"CASE WHEN {condition} THEN struct('{name}' AS name, '{reason}' AS why) END"
        for name, condition, reason in _BLOCKERS
    )
)

_CHANGES = f"zip_with(request.lines, drafts.line, (before, after) -> {_line_diff_sql('before', 'after')})"

_REPAIRED_REQUEST = f"""struct(
    request.kind AS kind,
    request.confidence AS confidence,
    given.customer_name AS customer_raw,
    request.vat_number AS vat_number,
    given.customer_ref AS customer_ref,
    string(given.order_date) AS order_date_raw,
    try_cast(aggregate(drafts.line.amount, CAST(0 AS {TOTAL}), (total, amount) ->
        coalesce(CAST(total + amount AS {TOTAL}), total)) AS {AMOUNT}) AS declared_total,
    request.notes AS notes,
    request.answer AS answer,
    request.reason AS reason,
    request.source AS source,
    drafts.line AS lines)"""

_CORRECTION_RESULT = f"""struct(
    size(blockers) = 0 AS correctable,
    if(size(blockers) = 0, {_REPAIRED_REQUEST}, request) AS request,
    if(size(blockers) = 0, flatten(transform(changes, (of_line, i) -> transform(of_line, change ->
        format_string('Line %d: %s changed from %s to %s', i + 1, change.field, change.old, change.new)
    ))), CAST(array() AS array<string>)) AS changes,
    if(size(blockers) = 0, size(filter(changes, of_line -> size(of_line) > 0)), 0) AS lines_changed,
    CASE WHEN size(blockers) > 0 THEN array_join(blockers.name, ',') END AS blockers,
    CASE WHEN size(blockers) > 0 THEN 'Needs a person: ' || array_join(blockers.why, '; ') END AS reason)"""


def correct_by_rules(
    request: Column, report: Column, attempt: Column | None = None
) -> Column:
    """Build the correction for an order joined to its master data. This is the correction loop's built-in corrector.

    The struct holds the `correctable` flag, the full `request` and the changes applied. For an uncorrectable order,
    `request` is unchanged and `blockers` and `reason` are set.
    """
    context = F.struct(
        report.alias("report"),
        _extract_quantity_hints(request["notes"]).alias("hints"),
        *_normalized_header(request),
    )
    correction_sql = sql_let(
        _CORRECTION_RESULT, drafts=_DRAFTS, blockers=_BLOCKERS_FOUND, changes=_CHANGES
    )
    return expr_with_bindings(correction_sql, request=request, given=context)


def correct_invalid(validated: DataFrame) -> DataFrame:
    """Filter to invalid orders and add a `correction` column."""
    invalid = validated.filter(F.col("report.validation_status") == INVALID)
    return with_column_computed_once(
        invalid, "correction", correct_by_rules(F.col("request"), F.col("report"))
    )


def line_changes(corrected: DataFrame) -> DataFrame:
    """Return one row per order line with its values before and after the `correction`."""
    pairs = "zip_with(request.lines, correction.request.lines, (old, new) -> struct(old AS old, new AS new))"
    lines = corrected.selectExpr(
        "document_id",
        "correction.correctable",
        f"posexplode({pairs}) AS (position, line)",
    )
    column_pairs = [
        (f"line.old.{field} AS old_{field}", f"line.new.{field}")
        for field in REPAIRED_FIELDS
    ]
    return lines.selectExpr(
        "document_id",
        "position + 1 AS line_number",
        "correctable",
        "line.new.product_code",
        *(column for column_pair in column_pairs for column in column_pair),
        f"array_join({_line_diff_sql('line.old', 'line.new')}.field, ',') AS changed_fields",
    )


def applied_changes(outcomes: DataFrame) -> DataFrame:
    """Return one row per field changed between a corrected order's received and final state. The header is line 0."""
    header_fields = {
        "customer_name": ("received.customer_raw", "request.customer_raw"),
        "customer_ref": ("received.customer_ref", "request.customer_ref"),
        "order_date": ("received.order_date_raw", "request.order_date_raw"),
        "total": ("string(received.declared_total)", "string(final_total)"),
    }
    entries = (
        f"struct('{field}' AS field, {old} AS old, {new} AS new)"
        for field, (old, new) in header_fields.items()
    )
    header_changes = f"filter(array({', '.join(entries)}), value -> value.old IS DISTINCT FROM value.new)"
    changes_per_line = f"zip_with(received.lines, request.lines, (before, after) -> {_line_diff_sql('before', 'after')})"
    corrected = outcomes.filter("get(history, 1).correction.correctable")
    return (
        corrected.withColumn("final_total", sum_amounts("request.lines.amount"))
        .selectExpr(
            "document_id",
            "history[0].report.customer_validation.matched_customer_id AS customer_id",
            "final_status",
            f"posexplode_outer(concat(array({header_changes}), {changes_per_line})) AS (line_number, changes)",
        )
        .selectExpr("*", "inline(changes)")
        .selectExpr(
            "document_id",
            "line_number",
            "field",
            "old AS old_value",
            "new AS new_value",
            "customer_id",
            "final_status",
            """format_string('%s: %s changed from %s to %s', if(line_number = 0, 'Header', 'Line ' || line_number),
                replace(field, '_', ' '), ifnull(old, 'nothing'), ifnull(new, 'nothing')) AS message""",
        )
    )
