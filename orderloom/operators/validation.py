"""Order validation rules and the validation report that summarizes their violations.

Rules are SQL predicates evaluated on each order row after `master_data.with_masters`. A predicate that evaluates
to null is not a violation, so each rule must handle missing values explicitly. Validation never modifies an order.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.binding import sql_let, expr_with_bindings, sql_string_literal
from orderloom.functions.dates import iso_date
from orderloom.functions.json_text import to_json_string
from orderloom.functions.text import normalize_identifier
from orderloom.operators.relational import with_column_computed_once
from orderloom.vocabulary import ERROR, WARNING

PRICE_TOLERANCE_PCT = 5


@dataclass(frozen=True)
class Rule:
    """A validation rule. `message` is a printf template formatted with the SQL expressions in `arguments`."""

    name: str
    severity: str
    broken_when: str
    message: str
    arguments: Sequence[str] = ()


def _is_blank_sql(text_expr: str) -> str:
    return rf"NOT ifnull({text_expr} RLIKE r'\S', false)"


# Header rules can reference `request`, the matched `customer`, and `header` (order date and VAT mismatch flag).
HEADER_RULES = (
    Rule(
        "customer_missing",
        ERROR,
        _is_blank_sql("request.customer_raw"),
        "The order names no customer",
    ),
    Rule(
        "customer_unknown",
        ERROR,
        f"customer IS NULL AND NOT {_is_blank_sql('request.customer_raw')}",
        "Customer %s cannot be identified with certainty",
        ("request.customer_raw",),
    ),
    Rule(
        "vat_mismatch",
        ERROR,
        f"header.vat_differs AND NOT {_is_blank_sql('request.vat_number')} AND NOT {_is_blank_sql('customer.vat_number')}",
        "VAT number %s differs from %s on file",
        ("request.vat_number", "customer.vat_number"),
    ),
    Rule(
        "bad_date",
        WARNING,
        "header.order_date IS NULL",
        "The order date is missing or not a yyyy-MM-dd date",
    ),
    Rule("no_lines", WARNING, "size(request.lines) = 0", "The order has no lines"),
)

# Empty lines trigger only this rule; all other line rules are skipped.
EMPTY_LINE = Rule("empty_line", WARNING, "known.empty", "the line is empty")


def line_rules(
    price_tolerance_pct: float | Decimal = PRICE_TOLERANCE_PCT,
) -> tuple[Rule, ...]:
    """Build the line rules, which can reference `line` and its context `known` (`number`, `product`, `repeated`)."""
    price_args = ("line.unit_price", "known.product.list_price")
    price_differs = "line.unit_price != known.product.list_price"
    outside_tolerance = f"""abs(line.unit_price - known.product.list_price) * 100
        >= {Decimal(str(price_tolerance_pct)):f} * abs(known.product.list_price)"""
    return (
        Rule(
            "product_missing",
            ERROR,
            _is_blank_sql("line.product_code"),
            "the product code is missing",
        ),
        Rule(
            "product_unknown",
            ERROR,
            f"known.product IS NULL AND NOT {_is_blank_sql('line.product_code')}",
            "product %s is not in the catalog",
            ("line.product_code",),
        ),
        Rule(
            "bad_quantity",
            ERROR,
            "(line.quantity > 0) IS NOT TRUE",
            "the quantity is not a number above zero",
        ),
        Rule(
            "bad_numbers",
            ERROR,
            """(line.unit_price >= 0 AND line.amount >= 0) IS NOT TRUE
               OR line.amount != round(line.quantity * line.unit_price, 2)""",
            "price %s and amount %s are missing, negative or do not fit the quantity",
            ("line.unit_price", "line.amount"),
        ),
        Rule(
            "price_far",
            ERROR,
            f"{price_differs} AND {outside_tolerance}",
            "price %s is far from the list price %s",
            price_args,
        ),
        Rule(
            "price_near",
            WARNING,
            f"{price_differs} AND NOT {outside_tolerance}",
            "price %s is off the list price %s",
            price_args,
        ),
        Rule(
            "unit_mismatch",
            WARNING,
            "known.product IS NOT NULL AND line.unit IS DISTINCT FROM known.product.unit",
            "unit %s differs from the catalog unit %s",
            ("line.unit", "known.product.unit"),
        ),
        Rule(
            "duplicate_line",
            WARNING,
            "known.repeated",
            "the line repeats an earlier one",
        ),
    )


# Detect duplicates by sorting an order's lines and comparing adjacent entries, which scales to large orders.
_LINE_CONTEXT_SQL = sql_let(
    """sort_array(transform(by_content, (this, i) -> struct(
        this.number AS number,
        this.content.empty AS empty,
        this.content <=> get(by_content, i - 1).content AS repeated,
        get(catalog, this.number - 1) AS product)))""",
    by_content=f"""sort_array(transform(request.lines, (line, i) -> struct(
        struct(
            line.quantity IS NULL AND line.unit_price IS NULL AND line.amount IS NULL
                AND {_is_blank_sql("concat_ws('', line.description_raw, line.product_code, line.description, line.unit)")}
                AS empty,
            line.product_code, line.quantity, line.unit, line.unit_price
        ) AS content,
        i + 1 AS number)))""",
)

_LINE_REPORTS = """transform(line_findings, (findings, i) -> struct(
    i + 1 AS line_number,
    CASE WHEN size(findings) = 0 THEN 'VALID'
         WHEN array_contains(findings.severity, 'ERROR') THEN 'ERROR'
         ELSE 'WARNING' END AS status,
    request.lines[i].product_code AS product_code,
    get(catalog, i).product_code AS matched_product_code,
    get(catalog, i).description AS matched_product_description,
    get(catalog, i).list_price AS price_expected,
    request.lines[i].unit_price AS price_received,
    if(get(catalog, i) IS NULL, 0D, 1D) AS confidence,
    findings.message AS issues))"""

_FINDINGS_SQL = f"""struct(
    {_LINE_REPORTS} AS lines,
    filter(header_findings, finding -> finding.severity = 'ERROR') AS customer_errors,
    filter(concat(header_findings, flatten(line_findings)), finding -> finding.severity = 'ERROR') AS errors,
    filter(concat(header_findings, flatten(line_findings)), finding -> finding.severity = 'WARNING') AS warnings)"""

_REPORT = """struct(
    CASE WHEN size(found.errors) > 0 THEN 'INVALID'
         WHEN size(found.warnings) > 0 THEN 'WARNING'
         ELSE 'VALID' END AS validation_status,
    struct(
        if(size(found.customer_errors) > 0, 'ERROR', 'VALID') AS status,
        customer.customer_id AS matched_customer_id,
        customer.customer_name AS matched_customer_name,
        coalesce(customer.confidence, 0D) AS confidence,
        found.customer_errors.message AS issues
    ) AS customer_validation,
    found.lines AS line_validations,
    found.warnings.message AS warnings,
    found.errors.message AS errors,
    struct(
        size(found.lines) AS total_lines,
        size(filter(found.lines.status, status -> status = 'VALID')) AS valid_lines,
        size(filter(found.lines.status, status -> status = 'WARNING')) AS warning_lines,
        size(filter(found.lines.status, status -> status = 'ERROR')) AS error_lines,
        size(found.warnings) AS total_warnings,
        size(found.errors) AS total_errors,
        sort_array(array_distinct(found.errors.rule)) AS blocking_issues,
        sort_array(array_distinct(found.warnings.rule)) AS review_required,
        CASE WHEN size(found.errors) > 0 THEN 'REJECT'
             WHEN size(found.warnings) > 0 THEN 'HUMAN_REVIEW'
             ELSE 'AUTO_PROCESS' END AS recommended_action,
        '' AS notes
    ) AS summary)"""


def _rule_violations_sql(
    rules: Sequence[Rule], prefix: str = "", prefix_arguments: Sequence[str] = ()
) -> str:
    """Build a SQL expression for an array of (rule, severity, message) structs, one per violated rule."""

    def build_violation_sql(rule: Rule) -> str:
        format_args = ", ".join(
            [
                sql_string_literal(prefix + rule.message),
                *prefix_arguments,
                *rule.arguments,
            ]
        )
        fields = f"{sql_string_literal(rule.name)} AS rule, '{rule.severity}' AS severity, format_string({format_args}) AS message"
        return f"CASE WHEN {rule.broken_when} THEN struct({fields}) END"

    return f"array_compact(array({', '.join(map(build_violation_sql, rules))}))"


@dataclass(frozen=True)
class RuleSet:
    """Header and line rules. Calling an instance returns an order's report, so it can be the loop's validator."""

    header_rules: Sequence[Rule] = HEADER_RULES
    line_rules: Sequence[Rule] = line_rules()

    def __call__(self, request: Column, attempt: Column | None = None) -> Column:
        bindings = {
            "header_findings": _rule_violations_sql(self.header_rules),
            "line_findings": self._line_findings(),
        }
        return _evaluate_on_order(
            sql_let(_REPORT, **bindings, found=_FINDINGS_SQL), request
        )

    def findings(self, request: Column) -> Column:
        """Return an array of all rule violations for an order, with header violations first."""
        return _evaluate_on_order(
            f"concat({_rule_violations_sql(self.header_rules)}, flatten({self._line_findings()}))",
            request,
        )

    def header_findings(self, orders: DataFrame) -> DataFrame:
        """Return one row per order and violated header rule. Only the `customer` lookup is required."""
        return orders.select(
            "document_id",
            F.inline(
                _evaluate_on_order(
                    _rule_violations_sql(self.header_rules), F.col("request")
                )
            ),
        )

    def line_findings(self, orders: DataFrame) -> DataFrame:
        """Return one row per order line and violated rule. Only the `catalog` lookup is required."""
        lines = orders.selectExpr(
            "document_id",
            f"posexplode({self._line_findings()}) AS (position, findings)",
        )
        return lines.selectExpr(
            "document_id", "position + 1 AS line_number", "inline(findings)"
        )

    def validate(self, orders: DataFrame) -> DataFrame:
        """Add the validation report as the `report` struct column."""
        return with_column_computed_once(orders, "report", self(F.col("request")))

    def _line_findings(self) -> str:
        line_prefix = ("Line %d: ", ["known.number"])
        return f"""zip_with(request.lines, {_LINE_CONTEXT_SQL}, (line, known) ->
            if(known.empty, {_rule_violations_sql([EMPTY_LINE], *line_prefix)}, {_rule_violations_sql(self.line_rules, *line_prefix)}))"""


STANDARD_RULES = RuleSet()


def _evaluate_on_order(sql_expr: str, request: Column) -> Column:
    header = F.struct(
        iso_date(request["order_date_raw"]).alias("order_date"),
        (
            normalize_identifier(request["vat_number"])
            != normalize_identifier("customer.vat_number")
        ).alias("vat_differs"),
    )
    return expr_with_bindings(sql_expr, request=request, header=header)


def summarize_reports(validated_orders: DataFrame) -> DataFrame:
    """Return one flattened summary row per validated order, including the full report as JSON."""
    return validated_orders.withColumn(
        "report_json", to_json_string("report")
    ).selectExpr(
        "document_id",
        "report.validation_status",
        "report.summary.recommended_action",
        "report.customer_validation.matched_customer_id AS customer_id",
        "report.customer_validation.status AS customer_status",
        "report.summary.total_lines",
        "report.summary.valid_lines",
        "report.summary.warning_lines",
        "report.summary.error_lines",
        "report.summary.total_errors",
        "report.summary.total_warnings",
        "array_join(report.summary.blocking_issues, ',') AS blocking_issues",
        "array_join(report.summary.review_required, ',') AS review_required",
        "report_json",
    )
