"""Earthquake triggering: an epidemic-type aftershock (ETAS) model (Ogata, 1998) on a lattice.

The event rate at a given location and time is the region's constant background rate, plus a
contribution from every earlier event in range. The number and spatial spread of an event's
offspring depend on its magnitude class, and their delays follow Omori's law. The model is fitted
by expectation maximisation (Veen and Schoenberg, 2008), with one aggregation per iteration.

Between iterations, event histories are stored in compressed blocks of neighbouring events.
Neighbours have similar histories, so a block is much smaller than the equivalent rows.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_set, count_if, lit, size

from tremorlake.functions.numbers import floor_div
from tremorlake.functions.times import DAY, from_epoch_micros
from tremorlake.registry import job
from tremorlake.scratch import Workspace, checkpointed
from tremorlake.seismicity import lattice
from tremorlake.seismicity.aftershocks import DECAY_EXPONENT_RANGE, OMORI_OFFSET_DAYS
from tremorlake.seismicity.events import read_events
from tremorlake.seismicity.lattice import (
    DELAY_EDGES,
    KIND_SHAPE,
    NUM_KINDS,
    LAYER_CLASSES,
    NUM_REGIONS,
)

log = logging.getLogger(__name__)

_CANDIDATE_EXPONENTS = np.linspace(*DECAY_EXPONENT_RANGE, 281)
_DAYS_PER_MONTH = 30
_NUM_DELAY_BINS = KIND_SHAPE[2]
_BLOCK_SCHEMA = "counts binary, events binary"


@dataclass(frozen=True)
class TriggeringModel:
    """Fitted parameters of the triggering model."""

    background: np.ndarray
    """Background (untriggered) rate of each region, in events per square kilometre per day."""
    offspring: np.ndarray
    """Mean number of direct offspring in an event's own cell and its neighbours, per layer."""
    decay_exponent: float
    """The exponent p in Omori's law."""
    converged: bool = False
    """Whether the fit converged within the iteration limit."""

    @property
    def productivity(self) -> np.ndarray:
        """Mean number of direct offspring for each magnitude class."""
        return np.bincount(LAYER_CLASSES, self.offspring.sum(axis=1))

    @property
    def rates(self) -> np.ndarray:
        """Rate added by one earlier event of each kind, in events per square kilometre per day."""
        spatial_density = self.offspring / np.outer(np.square(lattice.LAYER_KM), [1, 8])
        temporal_density = (
            _delay_bin_probabilities(self.decay_exponent) / np.diff(DELAY_EDGES) * DAY
        )
        return np.outer(spatial_density, temporal_density).ravel()


def fit_triggering(
    events_df: DataFrame, max_iterations: int = 50, tolerance: float = 1e-3
) -> tuple[TriggeringModel, DataFrame]:
    """Fit the model to events with `latitude` and `longitude`, and attribute each to its cause.

    Returns the model and, for each event, its `background_probability`, the id of its most likely
    parent and the probability that this parent triggered it through a single layer. Both parent
    columns are null if there is no candidate. Fitting stops when the log-likelihood per event
    improves by no more than `tolerance`; `converged` records whether that happened.
    """
    with Workspace(events_df.sparkSession) as workspace:
        # Count only months with events, so an outlier date does not inflate the observation period.
        lattice_df, num_months, *class_counts = workspace.measured(
            lattice.assign_to_lattice(events_df),
            size(collect_set(floor_div(col("t"), _DAYS_PER_MONTH * DAY))),
            *(
                count_if(col("mag_class") == mag_class)
                for mag_class in range(lattice.NUM_MAG_CLASSES)
            ),
        )
        (region_counts,) = _sum_by_key(lattice_df, "region", NUM_REGIONS, lit(1))
        blocks_df = checkpointed(
            lattice.with_histories(lattice_df, (_pack_block, _BLOCK_SCHEMA))
        )
    exposure = max(num_months, 1) * _DAYS_PER_MONTH * lattice.REGION_KM**2

    # Initialise with half of the events as background and the rest split evenly across layers.
    parent_counts = np.maximum(class_counts, 1)[LAYER_CLASSES, None]
    model = TriggeringModel(
        background=region_counts / exposure / 2,
        offspring=np.full(KIND_SHAPE[:2], sum(class_counts) / 4 / len(parent_counts))
        / parent_counts,
        decay_exponent=1.1,
    )
    best_log_likelihood = -np.inf
    for iteration in range(max_iterations):
        log_likelihood, offspring, background = _run_expectation_step(blocks_df, model)
        log_likelihood -= (
            model.background.sum() * exposure + model.productivity @ class_counts
        )
        log.info("Iteration %d: log-likelihood %.1f", iteration, log_likelihood)
        model = TriggeringModel(
            background=background / exposure,
            offspring=offspring.sum(axis=2) / parent_counts,
            decay_exponent=_max_likelihood_exponent(offspring.sum(axis=(0, 1))),
        )
        if log_likelihood - best_log_likelihood <= tolerance * sum(class_counts):
            model = replace(model, converged=True)
            break
        best_log_likelihood = log_likelihood
    else:
        log.warning("The fit has not converged after %d iterations", max_iterations)
    return model, _attribute_events(blocks_df, model, dict(lattice_df.dtypes))


def _delay_bin_probabilities(exponent: float) -> np.ndarray:
    """Return the fraction of offspring in each delay bin under Omori's law."""
    log_edges = np.log(np.array(DELAY_EDGES) / DAY + OMORI_OFFSET_DAYS)
    integral = (
        log_edges if np.isclose(exponent, 1) else np.exp((1 - exponent) * log_edges)
    )
    return np.diff(integral) / (integral[-1] - integral[0])


def _max_likelihood_exponent(offspring_by_delay: np.ndarray) -> float:
    log_probs = np.log(
        [_delay_bin_probabilities(exponent) for exponent in _CANDIDATE_EXPONENTS]
    )
    return float(_CANDIDATE_EXPONENTS[np.argmax(log_probs @ offspring_by_delay)])


def _pack_block(histories: pa.RecordBatch) -> pa.RecordBatch:
    """Serialize a batch into one row, with `counts` for fitting and `events` for attribution."""
    num_events = len(histories)
    history = histories["history"]
    event_index = history.value_parent_indices().to_numpy()
    kind, count = (field.to_numpy() for field in history.flatten().flatten())
    counts = np.zeros(NUM_KINDS * num_events, np.min_scalar_type(count.max(initial=0)))
    counts[kind * num_events + event_index] = count

    # The rate decays over time, so the latest event is the most likely parent per layer and side.
    flat_index = kind // _NUM_DELAY_BINS * num_events + event_index
    is_latest = np.diff(flat_index, prepend=-1) != 0
    latest_ids = (
        histories["latest"].flatten().filter(is_latest).dictionary_encode("encode")
    )
    candidates = np.zeros(
        NUM_KINDS // _NUM_DELAY_BINS * num_events,
        np.min_scalar_type(len(latest_ids.dictionary)),
    )
    candidates[flat_index[is_latest]] = latest_ids.indices.to_numpy()

    event_columns = {name: histories[name] for name in ("id", "t", "mag")}
    return pa.record_batch(
        {
            "counts": [_serialize_arrays(region=histories["region"], counts=counts)],
            "events": [
                _serialize_arrays(
                    **event_columns, candidates=candidates, ids=latest_ids.dictionary
                )
            ],
        }
    )


def _serialize_arrays(**arrays: pa.Array | np.ndarray) -> bytes:
    columns = {
        name: pa.ListArray.from_arrays([0, len(arr)], arr)
        for name, arr in arrays.items()
    }
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_arrays(payload: pa.BinaryScalar) -> dict[str, pa.Array]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    batch = pa.ipc.open_stream(payload.as_buffer(), options=options).read_next_batch()
    return {name: batch[name].flatten() for name in batch.schema.names}


def _compute_event_rates(
    packed_counts: pa.BinaryScalar, background: np.ndarray, rates: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's kind-by-event count matrix, and each event's region and total rate."""
    block = _deserialize_arrays(packed_counts)
    region = block["region"].to_numpy()
    counts = block["counts"].to_numpy().reshape(NUM_KINDS, -1).astype(float)
    return counts, region, background[region] + rates @ counts


def _run_expectation_step(
    blocks_df: DataFrame, model: TriggeringModel
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the sum of log rates, expected offspring by kind and expected background by region."""
    background, rates = model.background, model.rates

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Treat each region's background as an additional cause, indexed after the kinds.
        weights, log_rates = np.zeros((2, NUM_KINDS + NUM_REGIONS))
        for batch in batches:
            for packed_counts in batch["counts"]:
                counts, region, total_rate = _compute_event_rates(
                    packed_counts, background, rates
                )
                weights[:NUM_KINDS] += counts @ (1 / total_rate)
                np.add.at(weights, NUM_KINDS + region, 1 / total_rate)
                np.add.at(log_rates, NUM_KINDS + region, np.log(total_rate))
        causes = np.flatnonzero(weights)
        yield pa.record_batch(
            {"cause": causes, "weight": weights[causes], "log": log_rates[causes]}
        )

    partial_sums_df = blocks_df.select("counts").mapInArrow(
        aggregate_partition, "cause long, weight double, log double"
    )
    weights, log_rates = _sum_by_key(
        partial_sums_df, "cause", NUM_KINDS + NUM_REGIONS, col("weight"), col("log")
    )
    offspring = (weights[:NUM_KINDS] * rates).reshape(KIND_SHAPE)
    return log_rates[NUM_KINDS:].sum(), offspring, weights[NUM_KINDS:] * background


def _sum_by_key(
    df: DataFrame, key: str, num_keys: int, *values: Column
) -> list[np.ndarray]:
    """Sum each of `values` into an array indexed by `key`, an integer in [0, `num_keys`)."""
    index, *sums = df.groupBy(key).agg(*map(F.sum, values)).toArrow().columns
    return [np.bincount(index, total, num_keys) for total in sums]


def _attribute_events(
    blocks_df: DataFrame, model: TriggeringModel, dtypes: dict[str, str]
) -> DataFrame:
    background, rates = model.background, model.rates

    def attribute_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for counts, events in zip(batch["counts"], batch["events"]):
                yield _attribute_block(
                    counts, _deserialize_arrays(events), background, rates
                )

    schema = (
        f"id {dtypes['id']}, t long, mag {dtypes['mag']}, background double, rate double,"
        f" parents array<{dtypes['id']}>, parent_rate double"
    )
    return blocks_df.mapInArrow(attribute_partition, schema).select(
        "id",
        from_epoch_micros(col("t")).alias("time"),
        "mag",
        (col("background") / col("rate")).alias("background_probability"),
        array_max("parents").alias("parent_id"),
        (col("parent_rate") / col("rate")).alias("parent_probability"),
        lit(model.converged).alias("converged"),
    )


def _attribute_block(
    packed_counts: pa.BinaryScalar,
    events: dict[str, pa.Array],
    background: np.ndarray,
    rates: np.ndarray,
) -> pa.RecordBatch:
    """Return each event's rates and its highest-contributing `parents` (several only on a tie)."""
    counts, region, total_rate = _compute_event_rates(packed_counts, background, rates)
    candidate_rates = (
        np.where(counts > 0, rates[:, None], -1)
        .reshape(-1, _NUM_DELAY_BINS, len(total_rate))
        .max(axis=1)
    )
    max_rate = candidate_rates.max(axis=0)
    is_parent = (candidate_rates == max_rate) & (max_rate >= 0)
    parent_indices = (
        events["candidates"].to_numpy().reshape(candidate_rates.shape).T[is_parent.T]
    )
    offsets = np.append(0, is_parent.sum(axis=0).cumsum())
    return pa.record_batch(
        {
            **{name: events[name] for name in ("id", "t", "mag")},
            "background": background[region],
            "rate": total_rate,
            "parents": pa.ListArray.from_arrays(
                offsets, events["ids"].take(parent_indices)
            ),
            "parent_rate": pa.array(max_rate, mask=max_rate < 0),
        }
    )


@job
def triggering_model_fit(
    spark: SparkSession, data_dir: str, max_iterations: int = 50
) -> DataFrame:
    """Estimate each event's background probability and the event most likely to have triggered it."""
    events_df = read_events(spark, data_dir, ["latitude", "longitude"])
    model, attributed_df = fit_triggering(events_df, max_iterations)
    log.info(
        "Offspring by magnitude class %s, decay exponent %.2f",
        model.productivity.round(2),
        model.decay_exponent,
    )
    return attributed_df
