"""Interpretation report that summarizes the stored model's behaviour and checks it against domain knowledge."""

import functools
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from facetwise.domain import GRADES, DIMENSION_COLUMNS
from facetwise.interpretation import contributions, dependence, errors, permutation
from facetwise.models.stored import StoredModel
from facetwise.operators.frames import create_local_df
from facetwise.session import run_concurrently

# An effect below this fraction of its reference value is negligible.
NEGLIGIBLE_SHARE = 0.1
REPORTED_INTERACTIONS = 5

# Each analysis returns a fixed number of rows, so its result is safe to collect.
_ANALYSES = {
    "importance": contributions.importance,
    "interactions": contributions.interaction_strengths,
    "cases": contributions.explain_example_stones,
    "shuffles": permutation.permutation_importance,
    "curves": dependence.partial_dependence,
    "grades": dependence.grade_dependence,
    "premium": dependence.clarity_premium,
    "segments": errors.segment_errors,
}

AnalysisResults = Mapping[str, list[Row]]


class Finding(NamedTuple):
    """A row of the report. ``as_expected`` is set only for domain knowledge checks."""

    section: str
    subject: str
    value: float
    finding: str
    as_expected: bool | None = None


def size_redundancy(stones: DataFrame, model: StoredModel) -> DataFrame:
    """Compare the permutation importance of raw size columns with the contributions of size features.

    The columns are highly correlated, so each one alone understates the importance of size.
    """
    losses, importance_rows = run_concurrently(
        stones.sparkSession,
        lambda: permutation.mape_importances(
            stones, model, [*DIMENSION_COLUMNS, "carat"]
        ),
        lambda: contributions.importance(stones, model).collect(),
    )
    mean_abs = {row.input_name: row.mean_abs for row in importance_rows}
    rows = [
        (name, losses.get(name), mean_abs.get(name))
        for name in (*DIMENSION_COLUMNS, "carat", "volume")
        if importance_rows
    ]
    return create_local_df(
        stones.sparkSession,
        rows,
        "column_name string, mape_loss double, mean_abs double",
    )


def _curve_changes(results: AnalysisResults) -> dict[str, float]:
    """Return each partial dependence curve's percent change from its first grid point to its last."""
    last_points = {
        row.input_name: row
        for row in sorted(results["curves"], key=lambda row: row.point_no)
    }
    return {
        name: 100 * row.centred_price / (row.mean_price - row.centred_price)
        for name, row in last_points.items()
    }


def _extract_findings(results: AnalysisResults) -> Iterator[Finding]:
    for row in results["importance"]:
        yield Finding(
            "importance",
            row.input_name,
            row.mean_abs,
            f"place {row.place} by mean effect on log price",
        )
    for row in results["shuffles"]:
        if row.metric == "mape_pct":
            yield Finding(
                "shuffling",
                row.field_name,
                row.mean_loss,
                f"place {row.place} by points of MAPE lost",
            )
    for row in results["interactions"]:
        if row.place and row.place <= REPORTED_INTERACTIONS:
            pair = f"{row.input_a}:{row.input_b}"
            yield Finding(
                "interaction", pair, row.mean_abs, f"place {row.place} of all pairs"
            )
    for name, change_pct in _curve_changes(results).items():
        yield Finding(
            "dependence",
            name,
            change_pct,
            "percent change in price from the 5% to the 95% quantile",
        )
    for row in results["grades"]:
        if row.step_pct is not None:
            yield Finding(
                "dependence",
                f"{row.grade}={row.label}",
                row.step_pct,
                "percent over the next worse label",
            )
    for row in results["premium"]:
        note = f"percent for the best clarity over the worst at {row.carat:.2f} carat"
        yield Finding("what_if", f"size band {row.bin_no}", row.gap_pct, note)
    for row in results["cases"]:
        if row.place == 1:
            error_pct = 100 * (row.predicted_price / row.price - 1)
            note = f"percent error on stone {row.stone_id}, led by {row.input_name} (x{row.multiplier:.2f})"
            yield Finding("case_study", row.case_name, error_pct, note)
    for row in results["segments"]:
        if row.place == 1 or (row.ratio or 0) > errors.WEAK_SEGMENT_RATIO:
            note = f"percent error over {row.n_rows} stones, place {row.place} of all segments"
            yield Finding(
                "weak_segment", f"{row.dimension}={row.segment}", row.mape_pct, note
            )


def _domain_finding(
    expectation: str, as_expected: bool, value: float, note: str
) -> Finding:
    return Finding("domain_knowledge", expectation, value, note, as_expected)


def _check_importance_expectations(results: AnalysisResults) -> Iterator[Finding]:
    importances = {row.input_name: row.mean_abs for row in results["importance"]}
    shares = {
        name: importances[name] / (sum(importances.values()) or 1)
        for name in importances
    }
    top_grade = max(GRADES, key=shares.get)

    size_share = shares["carat"] + shares["volume"]
    yield _domain_finding(
        "size matters most",
        size_share > shares[top_grade],
        size_share,
        "share of all effects due to carat and volume",
    )

    note = f"its share of all effects; {top_grade} leads"
    yield _domain_finding(
        "clarity is the leading grade", top_grade == "clarity", shares["clarity"], note
    )

    shape_share = shares["depth_pct"] + shares["table_pct"]
    note = "share of all effects due to depth and table"
    yield _domain_finding(
        "proportions matter little", shape_share < NEGLIGIBLE_SHARE, shape_share, note
    )

    grade_interactions = (
        row for row in results["interactions"] if row.place and row.input_b in GRADES
    )
    top_pair = min(grade_interactions, key=lambda row: row.place)
    interaction_ratio = top_pair.mean_abs / (importances[top_pair.input_b] or 1)
    note = f"interaction of {top_pair.input_a} and {top_pair.input_b} over the effect of {top_pair.input_b}"
    yield _domain_finding(
        "grades act as independent factors",
        interaction_ratio < NEGLIGIBLE_SHARE,
        interaction_ratio,
        note,
    )


def _check_price_expectations(results: AnalysisResults) -> Iterator[Finding]:
    change_pct = _curve_changes(results)["carat"]
    yield _domain_finding(
        "heavier stones cost more",
        change_pct > 0,
        change_pct,
        "percent change in price along carat",
    )

    for grade in GRADES:
        steps = [
            (row.step_pct, row.label)
            for row in results["grades"]
            if row.grade == grade and row.grade_rank
        ]
        min_step, label = min(steps)
        yield _domain_finding(
            f"better {grade} never costs less",
            min_step >= 0,
            min_step,
            f"smallest step in percent, up to {label}",
        )

    premiums = [
        row.gap_pct for row in sorted(results["premium"], key=lambda row: row.bin_no)
    ]
    premium_change = premiums[-1] - premiums[0]
    note = "points of premium gained from the lightest to the heaviest band"
    yield _domain_finding(
        "clarity counts for more in big stones",
        premium_change > 0,
        premium_change,
        note,
    )

    worst_segment = min(results["segments"], key=lambda row: row.place)
    error_ratio = worst_segment.ratio or 1.0
    note = f"error of {worst_segment.dimension}={worst_segment.segment} over the overall error"
    yield _domain_finding(
        "all kinds of stone are priced equally well",
        error_ratio <= errors.WEAK_SEGMENT_RATIO,
        error_ratio,
        note,
    )


def interpretation_report(stones: DataFrame, model: StoredModel) -> DataFrame:
    """Run all analyses concurrently and return their findings along with the domain knowledge checks."""

    def run_analysis(analysis) -> list[Row]:
        return analysis(stones, model).collect()

    tasks = (
        functools.partial(run_analysis, analysis) for analysis in _ANALYSES.values()
    )
    results = dict(zip(_ANALYSES, run_concurrently(stones.sparkSession, *tasks)))
    extractors = (
        (_extract_findings, _check_importance_expectations, _check_price_expectations)
        if results["importance"]
        else ()
    )
    return create_local_df(
        stones.sparkSession,
        [finding for extract in extractors for finding in extract(results)],
        "section string, subject string, value double, finding string, as_expected boolean",
    )
