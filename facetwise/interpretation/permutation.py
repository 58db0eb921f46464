"""Permutation importance: the increase in model error when one field is permuted across stones.

Rows are ranked once as receivers (the rows to score), and once per repeat, in a new random order,
as donors (the rows that supply replacement values). Joining the two on rank gives a uniform
permutation of all rows in every repeat. Donors carry all fields, so a single join covers them all.

The donor side is large, so it is packed, compressed and shuffled only once. The leading bits of a
donor's random sort key determine its *block*. Per-block counts give each block's rank range in
each repeat, and the matching receivers, nearly the same in all repeats, are routed to that block.
Receivers are also shuffled only once, and their ranks are assigned within the block.
"""

import functools
import itertools
import math
import statistics
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, shiftright, try_divide

from facetwise.domain import FIELDS, GRADES, INPUTS, DIMENSION_COLUMNS, SEED
from facetwise.functions.stones import as_double, grade_rank
from facetwise.functions.vectorized import batch_by_size
from facetwise.models.stored import StoredModel
from facetwise.models.trees import BitmaskScorer
from facetwise.operators.frames import (
    alias_columns,
    create_local_df,
    melt_numeric,
    repartition_small_input,
)
from facetwise.operators.moments import compute_moments
from facetwise.operators.splitting import ShuffledOrder, random_sort_key
from facetwise.session import run_concurrently, get_parallelism

REPEATS = 30
# Receivers scored per batch. Does not affect the result.
BLOCK_ROWS = 4096
# Approximate maximum number of donors per block and repeat.
MAX_BLOCK_DONORS = 65_536
# Receivers are routed in whole slabs (key-prefix buckets). This many bits beyond the block prefix
# keeps the shuffle overhead to 3% of receivers.
RECEIVER_SLAB_BITS = 5
# Maximum donors packed per task: about 150 MB, which the shuffle can buffer without spilling.
MAX_DONORS_PER_TASK = 8_000_000
# Packing batch size, with headroom so an above-average task fits in one batch. Smaller rows compress worse.
MAX_PACKED_DONORS = MAX_DONORS_PER_TASK * 9 // 8
# Up to this many distinct dimension values are dictionary-encoded as two-byte indices.
MAX_DISTINCT_DIMENSIONS = 65_536

# A field is flagged as unused if it has low importance and high variation, both relative to the mean over all fields.
LOW_IMPORTANCE_THRESHOLD = 0.2
HIGH_VARIATION_THRESHOLD = 0.4

_BASELINE_KEY = ""
_ERROR_SUM_COLUMNS = ("absolute", "relative", "squared")
_ERROR_SCHEMA = pa.schema(
    {"field_name": pa.string(), "repeat": pa.int64()}
    | dict.fromkeys(_ERROR_SUM_COLUMNS, pa.float64())
)
_IMPORTANCE_SCHEMA = "field_name string, metric string, base_score double, mean_loss double, std_loss double, place int"


def _encode_fields(stones: DataFrame) -> DataFrame:
    fields = {
        name: grade_rank(name).cast("double") if name in GRADES else as_double(name)
        for name in FIELDS
    }
    return stones.select("stone_id", "price", *alias_columns(fields))


def _collect_distinct_dimensions(rows: DataFrame) -> np.ndarray | None:
    """Return the sorted distinct dimension values, or None if there are more than ``MAX_DISTINCT_DIMENSIONS``."""
    distinct = (
        melt_numeric(rows, DIMENSION_COLUMNS)
        .select("value")
        .distinct()
        .limit(MAX_DISTINCT_DIMENSIONS + 1)
        .toArrow()
    )
    return (
        np.sort(distinct["value"].to_numpy())
        if len(distinct) <= MAX_DISTINCT_DIMENSIONS
        else None
    )


def _repartition_for_packing(rows: DataFrame, n_stones: int, repeats: int) -> DataFrame:
    """Repartition to limit the number of donors per task.

    An input split can hold millions of rows, whose donors are far larger than the split itself.
    """
    n_cores = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_stones / BLOCK_ROWS),
    )
    return rows.repartition(
        n_cores * math.ceil(n_stones * repeats / (n_cores * MAX_DONORS_PER_TASK)),
        "stone_id",
    )


def _block_id(sort_key: Column, block_bits: int) -> Column:
    return (shiftright(sort_key, 64 - block_bits) + (1 << block_bits - 1)).cast("int")


def _sort_draws(keys_by_row: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the random keys in ascending order and their source row indices, with one row per repeat."""
    keys = np.empty((len(keys_by_row[0]), len(keys_by_row)), np.int64)
    np.concatenate(
        [
            chunk.flatten().to_numpy().reshape(-1, len(keys))
            for chunk in keys_by_row.chunks
        ],
        out=keys.T,
    )
    sort_indices = np.empty(keys.shape, np.int32)
    for repeat, repeat_keys in enumerate(keys):
        sort_indices[repeat] = repeat_keys.argsort()
        keys[repeat] = repeat_keys.take(sort_indices[repeat])
    return keys, sort_indices


def _pack_donors(
    batches: Iterator[pa.RecordBatch],
    scorer: BitmaskScorer,
    fields: Sequence[str],
    block_bits: int,
    dimension_values: np.ndarray | None = None,
) -> Iterator[pa.RecordBatch]:
    """Serialize the donors for all repeats into one compressed row per block and packing batch.

    Model inputs are encoded as bin indices, since predictions depend only on the bin.
    """

    def encode_values(field: str, values: np.ndarray) -> np.ndarray:
        if field in DIMENSION_COLUMNS and dimension_values is None:
            return (
                values.astype(np.float32)
                if np.array_equal(values.astype(np.float32), values)
                else values
            )
        codes = (
            dimension_values.searchsorted(values)
            if field in DIMENSION_COLUMNS
            else scorer.bins(INPUTS.index(field), values)
        )
        return codes.astype(np.min_scalar_type(codes.max()))

    def count_donors(batch: pa.RecordBatch) -> int:
        return len(batch["draws"].flatten())

    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    block_min_keys = (
        np.arange(1 << block_bits) - (1 << block_bits - 1)
    ) << 64 - block_bits
    for stones in map(
        pa.Table.from_batches, batch_by_size(batches, MAX_PACKED_DONORS, count_donors)
    ):
        encoded = {
            field: encode_values(field, stones[field].to_numpy()) for field in fields
        }
        sorted_keys, sort_indices = _sort_draws(stones["draws"])
        offsets = np.array(
            [
                np.append(keys.searchsorted(block_min_keys), len(stones))
                for keys in sorted_keys
            ]
        ).T
        offsets += len(stones) * np.arange(len(sorted_keys))
        for block, (starts, stops) in enumerate(itertools.pairwise(offsets)):
            flat_indices = np.concatenate(list(map(np.arange, starts, stops)))
            # Delta-encode the sorted keys, as the leading zeros compress well.
            # Overflow is safe: the cumulative sum that decodes them wraps around in the same way.
            donors = {
                "repeat": (flat_indices // len(stones)).astype(np.int32),
                "step": np.diff(sorted_keys.take(flat_indices), prepend=0),
            }
            row_indices = sort_indices.take(flat_indices)
            donors = pa.record_batch(
                donors
                | {field: values.take(row_indices) for field, values in encoded.items()}
            )
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, donors.schema, options=options) as writer:
                writer.write(donors)
            yield pa.record_batch(
                {
                    "block": pa.array([block], pa.int32()),
                    "donors": [sink.getvalue().to_pybytes()],
                }
            )


def _compute_block_errors(
    receivers: pa.Table,
    packed_donors: pa.Table,
    offsets: np.ndarray,
    scorer: BitmaskScorer,
    fields: Sequence[str],
    dimension_values: np.ndarray | None,
) -> pa.Table:
    """Match a block's donors to its receivers by rank and return the error sums.

    ``offsets`` holds the number of receivers to skip in each repeat, in sort key order.
    """
    batches = [
        pa.ipc.open_stream(payload.as_buffer()).read_next_batch()
        for payload in packed_donors["donors"]
    ]
    rows = []
    if len(receivers) and sum(map(len, batches)):
        donors = {
            name: np.concatenate([batch[name].to_numpy() for batch in batches])
            for name in ("repeat", *fields)
        }
        donors["draw"] = np.concatenate(
            [batch["step"].to_numpy().cumsum() for batch in batches]
        )
        batches.clear()
        end_offsets = offsets + np.bincount(donors["repeat"], minlength=len(offsets))
        # Duplicate IDs share a sort key. Break ties so these rows have the same order in every block they are sent to.
        receivers = receivers.sort_by(
            [(name, "ascending") for name in ("draw", *FIELDS, "price")]
        )
        receivers = receivers[offsets.min() : end_offsets.max()]
        donor_indices = np.full((len(offsets), len(receivers)), -1)
        for repeat, start in enumerate(offsets - offsets.min()):
            indices = np.flatnonzero(donors["repeat"] == repeat)
            donor_indices[repeat, start : start + len(indices)] = indices[
                np.argsort(donors["draw"][indices])
            ]
        for start in range(0, len(receivers), BLOCK_ROWS):
            batch_indices = donor_indices[:, start : start + BLOCK_ROWS]
            donor_values = {
                field: donors[field].take(batch_indices) for field in fields
            }
            if dimension_values is not None:
                donor_values |= {
                    field: dimension_values.take(donor_values[field])
                    for field in fields
                    if field in DIMENSION_COLUMNS
                }
            rows += _sum_permutation_errors(
                receivers.slice(start, BLOCK_ROWS),
                donor_values,
                batch_indices >= 0,
                scorer,
            )
    return pa.Table.from_pylist(
        [dict(zip(_ERROR_SCHEMA.names, row, strict=True)) for row in rows],
        _ERROR_SCHEMA,
    )


def _sum_permutation_errors(
    receivers: pa.Table,
    donor_values: dict[str, np.ndarray],
    has_donor: np.ndarray,
    scorer: BitmaskScorer,
) -> Iterator[tuple]:
    """Yield the baseline error sums, then their increase per field and repeat, for receivers where ``has_donor`` is true."""
    columns = {name: receivers[name].to_numpy() for name in (*FIELDS, "price")}

    def compute_volume(dimensions: dict) -> np.ndarray:
        return math.prod(dimensions[name] for name in DIMENSION_COLUMNS)

    def absolute_error(predicted: np.ndarray) -> np.ndarray:
        return np.abs(predicted - columns["price"])

    def sum_error_deltas(
        errors: np.ndarray, baseline: np.ndarray | float, repeat: int
    ) -> tuple:
        deltas = np.where(has_donor[repeat], errors - baseline, 0)
        return (
            deltas.sum(),
            (deltas / columns["price"]).sum(),
            (deltas * (errors + baseline)).sum(),
        )

    inputs = columns | {"volume": compute_volume(columns)}
    feature_matrix = np.column_stack([inputs[name] for name in INPUTS])
    get_predictor = functools.cache(
        lambda name: scorer.varying(feature_matrix, INPUTS.index(name))
    )
    yield _BASELINE_KEY, 0, *sum_error_deltas(
        absolute_error(scorer.prices(feature_matrix)), 0.0, 0
    )
    for field, values_by_repeat in donor_values.items():
        input_name = "volume" if field in DIMENSION_COLUMNS else field
        predict = get_predictor(input_name)
        input_index = INPUTS.index(input_name)
        baseline_errors = absolute_error(predict(inputs[input_name]))
        for repeat, permuted in enumerate(values_by_repeat):
            values = (
                compute_volume(columns | {field: permuted})
                if field in DIMENSION_COLUMNS
                else scorer.in_bins(input_index, permuted)
            )
            yield field, repeat, *sum_error_deltas(
                absolute_error(predict(values)), baseline_errors, repeat
            )


def _compute_permutation_losses(
    stones: DataFrame,
    model: StoredModel,
    fields: Sequence[str],
    repeats: int,
    seed: int,
) -> dict[str, list[Row]]:
    """Return each field's loss increase per repeat, with the unpermuted loss under ``_BASELINE_KEY``."""
    spark = stones.sparkSession
    scorer = BitmaskScorer(model.ensemble)
    encoded_df = _encode_fields(stones)
    moments, dimension_values = run_concurrently(
        spark,
        lambda: compute_moments(stones, ["price"]),
        lambda: _collect_distinct_dimensions(encoded_df),
    )
    if not moments:
        return {}
    price_stats = moments[()]
    target_blocks = max(
        price_stats.n / MAX_BLOCK_DONORS,
        min(price_stats.n / BLOCK_ROWS, get_parallelism(spark)),
        2,
    )
    block_bits = math.ceil(math.log2(target_blocks))

    sort_keys = array(
        *(
            random_sort_key(seed, "donors", lit(repeat), "stone_id")
            for repeat in range(1, repeats + 1)
        )
    )
    sort_keys_df = repartition_small_input(encoded_df).select(
        posexplode(sort_keys).alias("repeat", "draw")
    )
    (block_ids, repeat_ids, donor_counts), receiver_order = run_concurrently(
        spark,
        lambda: sort_keys_df.groupBy(_block_id(col("draw"), block_bits), "repeat")
        .count()
        .toArrow()
        .columns,
        lambda: ShuffledOrder(
            encoded_df,
            "stone_id",
            "receivers",
            seed,
            slab_bits=block_bits + RECEIVER_SLAB_BITS,
        ),
    )
    counts = np.zeros((2**block_bits + 1, repeats), dtype=np.int64)
    counts[block_ids.to_numpy() + 1, repeat_ids.to_numpy()] = donor_counts.to_numpy()
    start_ranks = counts.cumsum(axis=0)

    receivers_df, receiver_start_ranks = receiver_order.covering(
        start_ranks[:-1].min(axis=1), start_ranks[1:].max(axis=1)
    )
    receivers_df = receivers_df.select(
        col("range_no").alias("block"), "draw", *FIELDS, "price"
    )
    offsets = start_ranks[:-1] - receiver_start_ranks[:, None]
    donors_df = _repartition_for_packing(encoded_df, price_stats.n, repeats).select(
        *fields, sort_keys.alias("draws")
    )
    packed_df = donors_df.mapInArrow(
        lambda batches: _pack_donors(
            batches, scorer, fields, block_bits, dimension_values
        ),
        "block int, donors binary",
    )
    losses = (
        receivers_df.repartitionById(2**block_bits, "block")
        .groupBy("block")
        .cogroup(packed_df.repartitionById(2**block_bits, "block").groupBy("block"))
        .applyInArrow(
            lambda key, receivers, donors: _compute_block_errors(
                receivers,
                donors,
                offsets[key[0].as_py()],
                scorer,
                fields,
                dimension_values,
            ),
            "field_name string, repeat bigint, "
            + ", ".join(f"{name} double" for name in _ERROR_SUM_COLUMNS),
        )
        .groupBy("field_name", "repeat")
        .agg(
            (100 * F.sum("relative") / price_stats.n).alias("mape_pct"),
            (F.sum("absolute") / price_stats.n).alias("mae"),
            try_divide(
                F.sum("squared") / price_stats.n,
                lit(float(price_stats.covariance[0, 0])),
            ).alias("r2"),
        )
        .collect()
    )
    return {
        field: [row for row in losses if row.field_name == field]
        for field in (_BASELINE_KEY, *fields)
    }


def permutation_importance(
    stones: DataFrame,
    model: StoredModel,
    fields: Sequence[str] = FIELDS,
    repeats: int = REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Compute the degradation in MAPE, MAE and R2 from permuting each field.

    Volume is recomputed when a dimension is permuted. Tied fields get their average rank, rounded
    down. With fewer than two distinct prices, R2 is undefined and the result is empty.
    """
    losses_by_field = _compute_permutation_losses(stones, model, fields, repeats, seed)
    [baseline] = losses_by_field.pop(_BASELINE_KEY, [None])
    if baseline is None or baseline.r2 is None:
        return create_local_df(stones.sparkSession, [], _IMPORTANCE_SCHEMA)

    def rank_fields(metric: str, base_score: float) -> list[tuple]:
        losses = {
            field: [row[metric] for row in losses_by_field[field]] for field in fields
        }
        means = [statistics.fmean(losses[field]) for field in fields]
        ranks = [
            sum(other > mean for other in means) + (means.count(mean) + 1) // 2
            for mean in means
        ]
        return [
            (field, metric, base_score, mean, statistics.pstdev(losses[field]), rank)
            for field, mean, rank in zip(fields, means, ranks)
        ]

    rows = (
        rank_fields("mape_pct", baseline.mape_pct)
        + rank_fields("mae", baseline.mae)
        + rank_fields("r2", 1 - baseline.r2)
    )
    return create_local_df(stones.sparkSession, rows, _IMPORTANCE_SCHEMA)


def mape_importances(
    stones: DataFrame, model: StoredModel, fields: Sequence[str] = FIELDS
) -> dict[str, float]:
    """Return each field's mean MAPE increase in percentage points, or an empty dict for empty input."""
    losses = _compute_permutation_losses(stones, model, fields, REPEATS, SEED)
    return {
        field: statistics.fmean(row.mape_pct for row in losses[field])
        for field in fields
        if losses
    }


def flag_low_importance_fields(stones: DataFrame, model: StoredModel) -> DataFrame:
    """Flag fields with high variation but low importance, which are not worth collecting.

    ``spread`` is the coefficient of variation (standard deviation / mean), using 1-based grade ranks.
    """
    one_based_df = _encode_fields(stones).withColumns(
        {grade: col(grade) + 1 for grade in GRADES}
    )
    losses, moments = run_concurrently(
        stones.sparkSession,
        lambda: mape_importances(stones, model),
        lambda: compute_moments(one_based_df, FIELDS),
    )

    def normalize_by_mean(values: np.ndarray) -> list[float]:
        return (values / (values.mean() or 1)).tolist()

    rows = []
    if losses:
        spreads = moments[()].std / moments[()].mean
        importances = normalize_by_mean(
            np.maximum([losses[field] for field in FIELDS], 0)
        )
        rows = [
            (
                field,
                spread,
                relative_spread,
                losses[field],
                importance,
                relative_spread >= HIGH_VARIATION_THRESHOLD
                and importance < LOW_IMPORTANCE_THRESHOLD,
            )
            for field, spread, relative_spread, importance in zip(
                FIELDS, spreads.tolist(), normalize_by_mean(spreads), importances
            )
        ]
    return create_local_df(
        stones.sparkSession,
        rows,
        "field_name string, spread double, relative_spread double, mape_loss double, "
        "relative_importance double, unused boolean",
    )
