"""Test tree scoring and explanations against naive traversal and enumeration of all feature subsets."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from facetwise.domain import FIELDS, GRADE_SCALES, INPUTS, DIMENSION_COLUMNS
from facetwise.errors import MissingInputError
from facetwise.interpretation import contributions, permutation
from facetwise.models import stored
from facetwise.models.stored import StoredModel
from facetwise.models.trees import BitmaskScorer
from facetwise.operators.splitting import ShuffledOrder, replicate_rows
from facetwise.plans import interpretation
from tests import rows
from tests.comparison import to_pandas

# No split uses depth_pct, so its contribution must be exactly zero.
THRESHOLDS = {
    0: (0.5, 1, 1.5, 2),
    2: (56, 58),
    3: (100, 200, 300),
    4: (1, 2.5),
    5: (2, 4),
    6: (1, 3, 5),
}


def random_nodes(seed: int) -> list[dict]:
    """Generate random trees with shuffled node IDs and 1 to 64 leaves, some of them unreachable."""
    rng = np.random.default_rng(seed)
    ids = iter((rng.permutation(1000) * 3).tolist())
    nodes = []

    def build_subtree(node_id: int, root_id: int, depth: int) -> int:
        node = {
            "node_id": node_id,
            "root_id": root_id,
            "is_leaf": depth == 0,
            "input_no": 0,
            "threshold": 0.0,
        }
        node |= {"left_id": node_id, "right_id": node_id}
        node |= {"leaf_value": rng.normal(2, 0.1), "n_rows": int(rng.integers(1, 50))}
        if depth:
            input_no = int(rng.choice(list(THRESHOLDS)))
            node |= {
                "input_no": input_no,
                "threshold": float(rng.choice(THRESHOLDS[input_no])),
            }
            node |= {"left_id": next(ids), "right_id": next(ids)}
            node["n_rows"] = sum(
                build_subtree(node[child], root_id, depth - 1)
                for child in ("left_id", "right_id")
            )
        nodes.append(node)
        return node["n_rows"]

    for depth in (0, 1, 3, 6):
        root_id = next(ids)
        build_subtree(root_id, root_id, depth)
    return nodes


NODES = {node["node_id"]: node for node in random_nodes(7)}


def coalition_value(features: np.ndarray, coalition: frozenset) -> float:
    def expected_value(node: dict) -> float:
        if node["is_leaf"]:
            return node["leaf_value"]
        left = NODES[node["left_id"]]
        right = NODES[node["right_id"]]
        if node["input_no"] in coalition:
            return expected_value(
                left if features[node["input_no"]] <= node["threshold"] else right
            )
        return (
            sum(child["n_rows"] * expected_value(child) for child in (left, right))
            / node["n_rows"]
        )

    return sum(
        expected_value(node)
        for node in NODES.values()
        if node["node_id"] == node["root_id"]
    )


def shapley_matrix(features: np.ndarray) -> np.ndarray:
    """Compute the SHAP interaction matrix. Main effects are on the diagonal, and rows sum to the SHAP values."""
    subsets = [
        frozenset(subset)
        for size in range(8)
        for subset in itertools.combinations(range(7), size)
    ]
    values = {subset: coalition_value(features, subset) for subset in subsets}
    matrix = np.zeros((7, 7))
    shap_values = np.zeros(7)
    for subset in subsets:
        remaining = set(range(7)) - subset
        for a in remaining:
            shap_values[a] += (values[subset | {a}] - values[subset]) / (
                7 * math.comb(6, len(subset))
            )
        for a, b in itertools.permutations(remaining, 2):
            interaction = (
                values[subset | {a, b}]
                - values[subset | {a}]
                - values[subset | {b}]
                + values[subset]
            )
            matrix[a, b] += interaction / (2 * 6 * math.comb(5, len(subset)))
    return matrix + np.diag(shap_values - matrix.sum(axis=1))


def write_model(directory, nodes) -> str:
    rows.write(directory, "model_nodes", nodes)
    inputs = [
        {"input_no": i, "input_name": name, "fill_value": 1.0}
        for i, name in enumerate(INPUTS)
    ]
    rows.write(directory, "model_inputs", inputs)
    return str(directory)


@pytest.fixture(scope="module")
def toy_model(spark, tmp_path_factory):
    return StoredModel.load(
        spark, write_model(tmp_path_factory.mktemp("toy"), NODES.values())
    )


@pytest.fixture(scope="module")
def stones(spark):
    boundary_stone = rows.stone(99, carat=1.0, table_pct=58.0, volume=200.0)
    return rows.make_df(
        spark, "stone_features", [*rows.generate_stones(24), boundary_stone]
    )


@pytest.fixture(scope="module")
def inputs(stones, toy_model):
    return to_pandas(stones.select(*toy_model.inputs())).to_numpy()


def test_predictions_and_shap_values_match_brute_force(stones, inputs, toy_model):
    for row, features in zip(
        contributions.contributions(stones, toy_model).collect(), inputs, strict=True
    ):
        assert math.log(row.predicted_price) == pytest.approx(
            coalition_value(features, frozenset(range(7)))
        )
        assert row.base_value == pytest.approx(coalition_value(features, frozenset()))
        assert [row[f"from_{col}"] for col in INPUTS] == pytest.approx(
            shapley_matrix(features).sum(axis=1), abs=1e-12
        )
        assert row.from_depth_pct == 0


def test_interaction_strengths(stones, inputs, toy_model):
    expected = np.mean(
        [np.abs(shapley_matrix(features)) for features in inputs], axis=0
    )
    actual = contributions.interaction_strengths(stones, toy_model).collect()
    assert len(actual) == 28
    for row in actual:
        assert row.mean_abs == pytest.approx(
            expected[INPUTS.index(row.input_a), INPUTS.index(row.input_b)], abs=1e-12
        )
        assert (row.place is None) == (row.input_a == row.input_b)
    ranked = sorted((row for row in actual if row.place), key=lambda row: row.place)
    assert [row.place for row in ranked] == list(range(1, 22))
    sort_keys = [
        (-row.mean_abs, INPUTS.index(row.input_a), INPUTS.index(row.input_b))
        for row in ranked
    ]
    assert sort_keys == sorted(sort_keys)


def test_model_save_load_round_trip(spark, stones, toy_model, tmp_path):
    toy_model.save(spark, str(tmp_path))
    reloaded = StoredModel.load(spark, str(tmp_path))
    assert reloaded.fill_values == toy_model.fill_values
    assert stones.where(reloaded.contributions() != toy_model.contributions()).isEmpty()


def test_load_rejects_missing_malformed_and_oversized_models(
    spark, tmp_path, monkeypatch
):
    with pytest.raises(MissingInputError, match="model_inputs"):
        StoredModel.load(spark, str(tmp_path))
    with pytest.raises(ValueError, match="do not form trees"):
        StoredModel.load(
            spark,
            write_model(
                tmp_path,
                [node | {"left_id": node["root_id"]} for node in NODES.values()],
            ),
        )
    monkeypatch.setattr(stored, "MAX_NODES", 10)
    with pytest.raises(ValueError, match="10 nodes"):
        StoredModel.load(spark, write_model(tmp_path / "whole", NODES.values()))


@pytest.mark.parametrize("block_rows", [20, 4096])
def test_permutation_importance_matches_expected_loss(
    spark, model, monkeypatch, block_rows
):
    monkeypatch.setattr(permutation, "BLOCK_ROWS", block_rows)
    stones = rows.make_df(spark, "stone_features", rows.generate_stones(400))
    actual = to_pandas(permutation.permutation_importance(stones, model)).set_index(
        ["field_name", "metric"]
    )
    pdf = to_pandas(stones)
    scorer = BitmaskScorer(model.ensemble)
    columns = {
        name: (
            pdf[name].map(GRADE_SCALES[name].index)
            if name in GRADE_SCALES
            else pdf[name]
        ).to_numpy(float)
        for name in (*FIELDS, "price")
    }

    def compute_losses(data: dict) -> np.ndarray:
        data = data | {"volume": math.prod(data[name] for name in DIMENSION_COLUMNS)}
        errors = np.abs(
            scorer.prices(np.column_stack([data[name] for name in INPUTS]))
            - data["price"]
        )
        return np.array(
            [
                100 * (errors / data["price"]).mean(),
                errors.mean(),
                (errors**2).mean() / data["price"].var(),
            ]
        )

    baseline = compute_losses(columns)
    rng = np.random.default_rng(0)
    for field in FIELDS:
        # Over all rotations, every stone receives every value exactly once.
        rotations = (
            columns | {field: np.roll(columns[field], shift)} for shift in range(400)
        )
        expected = np.mean(list(map(compute_losses, rotations)), axis=0) - baseline
        stddev = np.std(
            [
                compute_losses(columns | {field: rng.permutation(columns[field])})
                for _ in range(200)
            ],
            axis=0,
        )
        for i, metric in enumerate(("mape_pct", "mae", "r2")):
            row = actual.loc[field, metric]
            assert row.base_score == pytest.approx(
                1 - baseline[i] if metric == "r2" else baseline[i]
            )
            assert abs(row.mean_loss - expected[i]) <= 5 * row.std_loss / math.sqrt(30)
            assert (
                stddev[i] / 2 <= row.std_loss + 1e-12 and row.std_loss <= 2 * stddev[i]
            )


def test_each_repeat_is_a_permutation_of_all_stones(spark):
    replicated = replicate_rows(spark.range(9000).toDF("stone_id"), 2)
    numbered = to_pandas(
        ShuffledOrder(replicated, "stone_id", "donors", by=["repeat_no"]).numbered()
    )
    first, second = (
        numbered.pivot(index="stone_id", columns="repeat_no", values="position")
        .to_numpy()
        .T
    )
    assert sorted(first) == sorted(second) == list(range(9000))
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.05


def test_permutation_importance_is_deterministic_and_ties_share_rank(
    spark, stones, tmp_path
):
    tree_sizes = Counter(node["root_id"] for node in NODES.values())
    stump = [
        node | {"input_no": 0, "threshold": 1.0}
        for node in NODES.values()
        if tree_sizes[node["root_id"]] == 3
    ]
    model = StoredModel.load(spark, write_model(tmp_path, stump))
    actual = permutation.permutation_importance(stones, model).collect()
    assert (
        actual
        == permutation.permutation_importance(stones.repartition(3), model).collect()
    )
    for metric in ("mape_pct", "mae", "r2"):
        carat, *others = (row for row in actual if row.metric == metric)
        assert {(row.mean_loss, row.place) for row in others} == {
            (0, 5 if carat.mean_loss > 0 else 4)
        }


def test_size_redundancy_reports_permutation_and_shap_importance(spark, small_dir):
    actual = {
        row.column_name: row
        for row in interpretation.size_redundancy(spark, small_dir).collect()
    }
    assert [name for name, row in actual.items() if row.mape_loss is not None] == [
        "x",
        "y",
        "z",
        "carat",
    ]
    assert [name for name, row in actual.items() if row.mean_abs is not None] == [
        "carat",
        "volume",
    ]


def test_size_redundancy_when_carat_is_the_only_size_feature_used(spark, tmp_path):
    rows.write_step_model(tmp_path)
    stones = [
        rows.stone(i, carat=0.5, price=1000) if i % 2 else rows.stone(i, price=4000)
        for i in range(400)
    ]
    rows.write(tmp_path, "stone_features", stones)
    actual = {
        row.column_name: row
        for row in interpretation.size_redundancy(spark, str(tmp_path)).collect()
    }
    # Permuting carat overprices about a quarter of the stones by 300% and underprices another quarter by 75%.
    assert actual["carat"].mape_loss == pytest.approx(93.75, abs=4.3)
    assert actual["carat"].mean_abs == pytest.approx(math.log(2))
    assert [actual[name].mape_loss for name in DIMENSION_COLUMNS] == [
        0,
        0,
        0,
    ] and actual["volume"].mean_abs == 0


def test_varying_feature_with_low_importance_is_flagged_unused(spark, small_dir):
    is_unused = {
        row.field_name: row.unused
        for row in interpretation.unused_features(spark, small_dir).collect()
    }
    assert is_unused.keys() == set(FIELDS)
    assert is_unused["cut"]
    assert not any(is_unused[name] for name in ("carat", "clarity", "depth_pct"))


def test_report_distinguishes_trained_model_from_random_model(
    spark, small_dir, tmp_path
):
    def run_domain_checks(data_dir: str) -> dict[str, bool]:
        findings = interpretation.interpretation_report(spark, data_dir).collect()
        assert len({row.section for row in findings}) == 8
        return {
            row.subject: row.as_expected
            for row in findings
            if row.section == "domain_knowledge"
        }

    trained_results = run_domain_checks(small_dir)
    rows.write(tmp_path, "stone_features", rows.generate_stones(200))
    random_results = run_domain_checks(write_model(tmp_path, NODES.values()))
    sanity_checks = [
        "size matters most",
        "heavier stones cost more",
        "better clarity never costs less",
    ]
    assert all(trained_results[subject] for subject in sanity_checks)
    assert not all(random_results[subject] for subject in sanity_checks)
