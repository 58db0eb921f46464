"""Cross-validation and learning curves.

An experiment is represented as a single DataFrame, a *design*: each input row appears once for every
fit that uses it, labeled with the ``fit_id`` and with ``side`` set to 'train' if the fit is trained
on it or 'test' if the fit is evaluated on it. Any regressor can then run all the fits together.
"""

import math
import statistics
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, explode, expr, lit, sequence, when

from facetwise.domain import SEED, TEST, TRAIN
from facetwise.functions.metrics import METRICS, regression_metrics
from facetwise.models.base import (
    FIT_ID_COLUMN,
    FULL_FIT_ID,
    PriceModel,
    PriceRegressor,
    with_fit_id,
)
from facetwise.operators.frames import create_local_df
from facetwise.operators.splitting import (
    TEST_FRACTION,
    Run,
    ShuffledOrder,
    fold_ranges,
    replicate_rows,
)

FOLDS = 5

# Fractions of the available training rows at which learning curves are evaluated.
FOLD_CURVE_FRACTIONS = tuple(Fraction(step, 5) for step in range(1, 6))
SHUFFLE_CURVE_FRACTIONS = tuple(
    Fraction(1, 10) + Fraction(9, 40) * step for step in range(5)
)

_DESIGN_LABEL_SCHEMA = f"{FIT_ID_COLUMN} int, side string"


def side(rows: DataFrame, name: str) -> DataFrame:
    return rows.filter(col("side") == name)


def mean_or_none(scores: Sequence[float]) -> float | None:
    return statistics.fmean(scores) if scores else None


def std_or_none(scores: Sequence[float], *, sample: bool = False) -> float | None:
    """Return the standard deviation with divisor n (n - 1 if ``sample``), or None if there are too few scores."""
    if len(scores) <= sample:
        return None
    mean = statistics.fmean(scores)
    return math.hypot(*(score - mean for score in scores)) / math.sqrt(
        len(scores) - sample
    )


class Scores:
    """Train and test metrics for each fit in a design."""

    def __init__(self, rows: Iterable[Row]):
        self._rows = {(row[FIT_ID_COLUMN], row.side): row for row in rows}

    @classmethod
    def of(cls, model: PriceModel, design_df: DataFrame) -> "Scores":
        return cls(
            model.transform(with_fit_id(design_df))
            .groupBy(FIT_ID_COLUMN, "side")
            .agg(*regression_metrics())
            .collect()
        )

    def get(self, side_name: str, fit_id: int = FULL_FIT_ID) -> dict:
        """Return ``n_rows`` and the four metrics. The metrics are None if the split is empty."""
        row = self._rows.get((fit_id, side_name))
        return {"n_rows": row.n_rows if row else 0} | {
            name: row[name] if row else None for name in METRICS
        }

    def across(
        self, metric: str, side_name: str = TEST, fit_ids: Iterable[int] | None = None
    ) -> list[float]:
        """Return a metric's non-null scores in ``fit_ids`` order, defaulting to all fits except the full fit."""
        if fit_ids is None:
            fit_ids = sorted({fit_id for fit_id, _ in self._rows} - {FULL_FIT_ID})
        scores = (self.get(side_name, fit_id)[metric] for fit_id in fit_ids)
        return [score for score in scores if score is not None]

    def by_side(self) -> dict[str, dict]:
        return {name: self.get(name) for name in (TRAIN, TEST)}


def evaluate(regressor: PriceRegressor, design_df: DataFrame) -> Scores:
    """Train every fit in a design and score it on its training and held-out rows."""
    return Scores.of(regressor.fit(side(design_df, TRAIN)), design_df)


def _train_test_ranges(
    test_range: range, train_size: int, n_rows: int, fit_id: int
) -> Iterator[Run]:
    """Yield one fit's test range, then the next ``train_size`` positions for training, wrapping at ``n_rows``."""
    yield test_range, (fit_id, TEST)
    yield range(test_range.stop, min(test_range.stop + train_size, n_rows)), (
        fit_id,
        TRAIN,
    )
    yield range(max(test_range.stop + train_size - n_rows, 0)), (fit_id, TRAIN)


def build_fold_design(
    rows: DataFrame, n_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Build a k-fold design with fits 1 to ``n_folds``, each holding out one shuffled fold of the training split."""

    def generate_ranges(_: tuple, n_rows: int) -> Iterator[Run]:
        for fit_id, fold in enumerate(fold_ranges(n_rows, n_folds), 1):
            yield from _train_test_ranges(fold, n_rows - len(fold), n_rows, fit_id)

    return ShuffledOrder(
        side(rows, TRAIN).drop("side"), "stone_id", "folds", seed
    ).deal(generate_ranges, _DESIGN_LABEL_SCHEMA)


def build_id_fold_design(rows: DataFrame, n_folds: int) -> DataFrame:
    """Like ``build_fold_design``, but with stable fold assignments derived from ``stone_id``."""
    assigned_fold = expr(f"pmod((stone_id - pmod(stone_id, 5)) div 5, {n_folds}) + 1")
    return (
        side(rows, TRAIN)
        .withColumn(FIT_ID_COLUMN, explode(sequence(lit(1), lit(n_folds))))
        .withColumn(
            "side", when(col(FIT_ID_COLUMN) == assigned_fold, TEST).otherwise(TRAIN)
        )
    )


def with_full_fit(design_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Add the fit that is trained on the whole training split and evaluated on the test split."""
    return design_df.unionByName(with_fit_id(rows))


def _compute_learning_curve(
    regressor: PriceRegressor,
    design_df: DataFrame,
    train_sizes: Sequence[int],
    n_splits: int,
    metric: str,
) -> DataFrame:
    """Evaluate a design and aggregate scores by training size. Fit ids must be ``split * len(train_sizes) + step``."""
    scores = evaluate(regressor, design_df)

    def summarize_step(step: int) -> Iterator[float | None]:
        for side_name in (TRAIN, TEST):
            step_scores = scores.across(
                metric,
                side_name,
                range(step, n_splits * len(train_sizes), len(train_sizes)),
            )
            yield from (mean_or_none(step_scores), std_or_none(step_scores))

    return create_local_df(
        design_df.sparkSession,
        [
            (step + 1, train_size, *summarize_step(step))
            for step, train_size in enumerate(train_sizes)
        ],
        "step_no int, n_fit bigint, train_mean double, train_std double, "
        "validation_mean double, validation_std double",
    )


def fold_learning_curve(
    regressor: PriceRegressor,
    rows: DataFrame,
    train_fractions: Sequence[Fraction] = FOLD_CURVE_FRACTIONS,
    metric: str = "r2",
    n_folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Compute train and validation scores for increasingly large, nested subsets of each fold's training rows."""
    order = ShuffledOrder(side(rows, TRAIN).drop("side"), "stone_id", "folds", seed)
    n_train = sum(order.sizes.values())
    train_sizes = [
        math.floor((n_train - math.ceil(Fraction(n_train, n_folds))) * fraction)
        for fraction in train_fractions
    ]

    def generate_ranges(_: tuple, n_rows: int) -> Iterator[Run]:
        for split, fold in enumerate(fold_ranges(n_rows, n_folds)):
            for step, train_size in enumerate(train_sizes):
                yield from _train_test_ranges(
                    fold, train_size, n_rows, split * len(train_sizes) + step
                )

    return _compute_learning_curve(
        regressor,
        order.deal(generate_ranges, _DESIGN_LABEL_SCHEMA),
        train_sizes,
        n_folds,
        metric,
    )


def shuffle_learning_curve(
    regressor: PriceRegressor,
    rows: DataFrame,
    train_fractions: Sequence[Fraction] = SHUFFLE_CURVE_FRACTIONS,
    metric: str = "mape_pct",
    n_repeats: int = 20,
    seed: int = SEED,
) -> DataFrame:
    """Like ``fold_learning_curve``, but over independent random splits that each hold out 20% of the rows."""
    replicated_df = replicate_rows(side(rows, TRAIN).drop("side"), n_repeats)
    order = ShuffledOrder(replicated_df, "stone_id", "split", seed, ["repeat_no"])
    n_train = max(order.sizes.values(), default=0)
    test_range = range(math.ceil(n_train * TEST_FRACTION))
    train_sizes = [
        math.floor((n_train - len(test_range)) * fraction)
        for fraction in train_fractions
    ]

    def generate_ranges(group_key: tuple, n_rows: int) -> Iterator[Run]:
        for step, train_size in enumerate(train_sizes):
            yield from _train_test_ranges(
                test_range,
                train_size,
                n_rows,
                (group_key[0] - 1) * len(train_sizes) + step,
            )

    return _compute_learning_curve(
        regressor,
        order.deal(generate_ranges, _DESIGN_LABEL_SCHEMA),
        train_sizes,
        n_repeats,
        metric,
    )
