"""Clusters duplicate customer records, which would otherwise understate revenue concentration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numbers import TOTAL
from orderloom.functions.text import normalize_identifier
from orderloom.operators.measures import aggregate_customer_revenue
from orderloom.operators.relational import lookup
from orderloom.sources.storage import checkpointed

LINKING_COLUMNS = ("vat_number", "email")


def _build_identifier_edges(customers: DataFrame) -> DataFrame:
    """Link each customer to the minimum id sharing an identifier, forming a star graph to avoid all-pairs edges."""
    identifiers = F.array(*(normalize_identifier(name) for name in LINKING_COLUMNS))
    exploded = customers.select(
        F.col("customer_id").alias("node"),
        F.posexplode(identifiers).alias("kind", "value"),
    )
    exploded = exploded.dropna(subset="value")
    min_ids = exploded.groupBy("kind", "value").agg(F.min("node").alias("root"))
    return (
        lookup(exploded, min_ids, ["kind", "value"], "inner")
        .filter("node != root")
        .select("node", "root")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect the larger endpoint of each edge to the minimum neighbour of its smaller endpoint."""
    min_neighbours = links.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    return lookup(links, min_neighbours, "root").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("smallest"))
    joined = lookup(links, min_neighbours, "node", "inner")
    return joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node points to exactly one root and no root points to another node."""
    endpoints = links.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    return (
        endpoints.groupBy("id")
        .agg(F.expr("any(has_root) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node to the minimum id in its component, given edges (`node`, `root`) with `root` < `node`.

    The minimum node of each component has no output row. The algorithm alternates large-star and small-star steps
    (Kiveris et al., Connected Components in MapReduce and Beyond, SoCC 2014), so a chain of length n converges
    in about log(n) iterations and the edge count never grows.
    """
    links = checkpointed(links.distinct())
    while not _is_star_forest(links):
        links = checkpointed(_small_star(checkpointed(_large_star(links))))
    return links


def duplicate_clusters(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Cluster customers by shared VAT number or email address, and add customer and cluster revenue."""
    customers = checkpointed(customers.select("customer_id", *LINKING_COLUMNS))
    roots = connected_components(_build_identifier_edges(customers)).withColumnRenamed(
        "node", "customer_id"
    )
    members = checkpointed(
        customers.join(roots, "customer_id", "left")
        .join(aggregate_customer_revenue(lines), "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(root, customer_id) AS cluster_id",
            "zeroifnull(revenue) AS revenue",
        )
    )
    clusters = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"),
        F.sum("revenue").cast(TOTAL).alias("cluster_revenue"),
    )
    enriched = lookup(members, clusters, "cluster_id")
    return enriched.select(
        "customer_id", "cluster_id", "cluster_size", "revenue", "cluster_revenue"
    )
