"""Connected components using the large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.operators.joins import with_group_totals
from fleetmart.operators.rows import inline_rows
from fleetmart.sources.scratch import RollingCheckpoint, materialize


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each node to its component's minimum, given edges from `node` to a smaller `parent`.

    The result has the same two columns. The minimum node of each component has no row of its own.
    """
    checkpoint = RollingCheckpoint(links.sparkSession)
    links = checkpoint.store(links.distinct())
    while not _is_star_forest(links):
        links = checkpoint.store_result(_run_star_contraction, links)
    return links


def _run_star_contraction(links: DataFrame) -> DataFrame:
    return _small_star(materialize(_large_star(links)))


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    node, parent = F.col("node"), F.col("parent")
    return links.select(
        inline_rows([{"hub": node, "other": parent}, {"hub": parent, "other": node}])
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        with_group_totals(_symmetrize_edges(links), ["hub"], least=F.min("other"))
        .filter(F.col("other") > F.col("hub"))
        .select(F.col("other").alias("node"), F.least("hub", "least").alias("parent"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        with_group_totals(links, ["node"], least=F.min("parent"))
        .select(child.alias("node"), F.col("least").alias("parent"))
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edge."""
    degrees = (
        _symmetrize_edges(links)
        .groupBy("hub")
        .agg(F.count("*").alias("links"), F.min("other").alias("least"))
    )
    return degrees.filter(
        (F.col("least") < F.col("hub")) & (F.col("links") > 1)
    ).isEmpty()
