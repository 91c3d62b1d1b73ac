"""Build a declustered catalogue of natural earthquakes from raw reports, for hazard analysis.

Five stages run in sequence: select the latest version of each id, validate, deduplicate reports of
the same earthquake, remove blasts, and remove aftershocks. Every id is assigned an outcome.
"""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, when

from tremorlake.analysis.preferred import find_superseded_reports
from tremorlake.cleaning.validation import catalogue_rules, validate
from tremorlake.functions.labels import is_blast
from tremorlake.operators.grouping import greatest_per_key
from tremorlake.operators.joins import broadcast_if_small
from tremorlake.registry import job
from tremorlake.scratch import measured
from tremorlake.seismicity.decluster import decluster
from tremorlake.seismicity.events import located_events
from tremorlake.sources.inputs import read_raw_quakes
from tremorlake.sources.store import Store

log = logging.getLogger(__name__)

HAZARD_TABLE = "hazard_catalogue"
VALIDATED_VERSIONS = "validated_latest_versions"

# Outcomes that exclude a row from the catalogue, in stage order.
_REMOVAL_REASONS = ("invalid", "duplicate", "blast", "aftershock")


def hazard_catalogue(store: Store, raw: DataFrame) -> DataFrame:
    """Overwrite the mainshock table and return each id's `time`, `mag` and `outcome`.

    `related_id` is the preferred report of a duplicate, or the mainshock of an aftershock.
    """
    latest = greatest_per_key(raw, ["id"], ["updated"])
    valid, invalid = validate(store, latest, catalogue_rules(), VALIDATED_VERSIONS)
    labelled = valid.join(
        broadcast_if_small(find_superseded_reports(valid)), "id", "left"
    ).withColumn(
        "outcome",
        when(isnotnull("preferred_id"), "duplicate").when(is_blast(), "blast"),
    )
    natural_events = labelled.filter(isnull("outcome"))
    clustered_events = natural_events.join(
        decluster(located_events(natural_events)), "id"
    )
    is_aftershock = ~col("is_mainshock")
    stage_outcomes = [
        _label_outcomes(invalid, lit("invalid"), lit(None)),
        _label_outcomes(
            labelled.filter(isnotnull("outcome")), col("outcome"), col("preferred_id")
        ),
        _label_outcomes(
            clustered_events,
            when(is_aftershock, "aftershock").otherwise("mainshock"),
            when(is_aftershock, col("mainshock_id")),
        ),
    ]
    count_exprs = (count_if(col("outcome") == outcome) for outcome in _REMOVAL_REASONS)
    outcomes, id_count, *removed_counts = measured(
        reduce(DataFrame.union, stage_outcomes), F.count("*"), *count_exprs
    )
    mainshocks = valid.join(outcomes.filter("outcome = 'mainshock'"), "id", "semi")
    store.replace_table(HAZARD_TABLE, mainshocks)

    row_count = raw.count()
    for stage, count in zip(
        ("superseded", *_REMOVAL_REASONS), (row_count - id_count, *removed_counts)
    ):
        log.info("Of %d rows, %d were removed as %s", row_count, count, stage)
        row_count -= count
    log.info("Stored %d main shocks in table '%s'", row_count, HAZARD_TABLE)
    return outcomes


def _label_outcomes(df: DataFrame, outcome: Column, related_id: Column) -> DataFrame:
    return df.select(
        "id", "time", "mag", outcome.alias("outcome"), related_id.alias("related_id")
    )


@job
def build_hazard_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the declustered natural earthquakes and report why each other id was excluded."""
    return hazard_catalogue(
        Store.open(spark, output_dir), read_raw_quakes(spark, data_dir)
    )
