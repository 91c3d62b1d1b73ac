"""Resolve the ids different networks assign to one earthquake, using the links in `ids`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, isnotnull, lit

from tremorlake.functions.text import list_entries
from tremorlake.operators.components import connected_components
from tremorlake.operators.grouping import with_group_totals
from tremorlake.registry import job
from tremorlake.sources.inputs import read_input


def resolve_linked_aliases(raw_df: DataFrame) -> DataFrame:
    """Return each `alias` that is linked to another, with its `event_key` and `group_size`.

    The event key is the smallest alias in the connected component.
    """
    edges = raw_df.select("id", explode(list_entries(col("ids"))).alias("entry"))
    components = connected_components(
        edges.filter(col("id") != col("entry")).distinct()
    )
    return with_group_totals(
        components.withColumnRenamed("node", "alias"),
        "component",
        spread_by="alias",
        totals={"event_key": (F.min, col("alias")), "group_size": (F.sum, lit(1))},
    ).drop("component")


def build_alias_groups(raw_df: DataFrame) -> DataFrame:
    """Return linked aliases and unlinked ids. `has_row` flags those that occur as a row's id."""
    # Most ids have no links. They bypass the graph and become singleton groups here.
    ids = (
        raw_df.select(col("id").alias("alias"))
        .distinct()
        .withColumn("has_row", lit(True))
    )
    return ids.join(resolve_linked_aliases(raw_df), "alias", "full").select(
        "alias",
        coalesce("event_key", "alias").alias("event_key"),
        coalesce("group_size", lit(1)).alias("group_size"),
        isnotnull("has_row").alias("has_row"),
    )


@job
def link_event_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all ids that refer to the same earthquake, following links transitively."""
    return build_alias_groups(read_input(spark, data_dir, "raw_quakes"))
