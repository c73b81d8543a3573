"""Resolves the customer name on a document to one master record. Ambiguous names are left unmatched."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import normalize_identifier, normalize_phrase
from orderloom.operators.edit_distance_join import TextIndex
from orderloom.operators.relational import lookup
from orderloom.sources.storage import checkpointed

MIN_SIMILARITY = 0.85
LEGAL_SUFFIXES = ("srl", "spa", "snc", "sas")
CUSTOMER_FIELDS = ("customer_id", "customer_name", "vat_number", "city", "email")

# Each name is looked up under two keys: the empty VAT number (a wildcard) and its own VAT number.
_VAT_SCOPES = "explode(array_distinct(array('', _vat)))"


def normalize_company_name(name: Column | str) -> Column:
    """Normalize a company name's case and strip accents, punctuation and any trailing legal suffix."""
    return F.regexp_replace(
        normalize_phrase(F.replace(name, F.lit("."))),
        rf"(^| )({'|'.join(LEGAL_SUFFIXES)})\z",
        "",
    )


def _join_keys(name_col: str, vat_col: str) -> dict[str, Column]:
    return {
        "_name": normalize_company_name(name_col),
        "_vat": F.ifnull(normalize_identifier(vat_col), F.lit("")),
    }


class CustomerIndex:
    """An index of the customer master, built once and reused across request batches.

    Customers that share a name are counted rather than collected into a list.
    """

    def __init__(
        self, customers: DataFrame, min_similarity: float = MIN_SIMILARITY
    ) -> None:
        self._held = checkpointed(
            customers.withColumns(
                {
                    **_join_keys("customer_name", "vat_number"),
                    "holder": F.struct(*CUSTOMER_FIELDS),
                }
            )
            .selectExpr("_name AS known_text", f"{_VAT_SCOPES} AS scope", "holder")
            .groupBy("known_text", "scope")
            .agg(F.count("*").alias("holders"), F.max("holder").alias("holder"))
        ).filter("known_text != ''")
        self._known = self._held.filter("scope = ''").selectExpr("known_text AS text")
        self._names = TextIndex(self._known, min_similarity)

    def match(self, requests: DataFrame) -> DataFrame:
        """Add `customer`: the master record most similar to `request.customer_raw`, with a `confidence`, or null.

        The VAT number only breaks ties, so that validation can still notice a wrong one. The result equals that of
        comparing every request with every customer, but each distinct spelling is resolved once. `requests` is read
        twice.
        """
        keyed = requests.drop("customer").withColumns(
            _join_keys("request.customer_raw", "request.vat_number")
        )
        return lookup(keyed, self._verdicts(keyed), ["_name", "_vat"]).drop(
            "_name", "_vat"
        )

    def _closest_names(self, names: DataFrame) -> DataFrame:
        """Return the most similar master names per query name, including ties. Exact matches skip the fuzzy search."""
        exact_matches = names.filter("exact").selectExpr(
            "_name", "_name AS known_text", "1D AS similarity"
        )
        fuzzy_matches = self._names.closest(
            names.filter("exact IS NULL").selectExpr("_name AS text")
        )
        return exact_matches.unionByName(
            fuzzy_matches.withColumnRenamed("wanted_text", "_name")
        )

    def _verdicts(self, keyed: DataFrame) -> DataFrame:
        """Resolve each distinct name and VAT number pair to a customer, if the match is unique."""
        distinct_keys = keyed.selectExpr("_name", f"{_VAT_SCOPES} AS _vat").distinct()
        master_names = self._known.selectExpr("text AS _name", "true AS exact")
        queries = checkpointed(lookup(distinct_keys, master_names, "_name")).filter(
            "_name != ''"
        )
        scoped_queries = queries.selectExpr("_name", "_vat", f"{_VAT_SCOPES} AS scope")
        name_matches = lookup(
            scoped_queries,
            self._closest_names(queries.filter("_vat = ''")),
            "_name",
            "inner",
        )
        candidates = lookup(name_matches, self._held, ["known_text", "scope"], "inner")
        customer = F.col("holder").withField("confidence", F.col("similarity"))

        def unique_match(in_scope: Column) -> Column:
            return F.when(
                F.sum(F.when(in_scope, F.col("holders"))) == 1,
                F.max(F.when(in_scope, customer)),
            )

        any_vat = F.col("scope") == ""
        return candidates.groupBy("_name", "_vat").agg(
            F.coalesce(unique_match(any_vat), unique_match(~any_vat)).alias("customer")
        )


def with_customer(
    requests: DataFrame, customers: DataFrame | CustomerIndex
) -> DataFrame:
    """Add `customer` using `CustomerIndex.match`. Accepts a prebuilt index or the customer dimension."""
    return (
        customers if isinstance(customers, CustomerIndex) else CustomerIndex(customers)
    ).match(requests)
