"""Builders for small test tables. All stones, files and requests are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from facetwise.domain import FIELDS, GRADE_SCALES, GRADES, INPUTS
from facetwise.sources.schemas import TABLE_SCHEMAS, to_ddl

FORM = {
    "carat": "1.25",
    "cut": "Premium",
    "color": "F",
    "clarity": "VS1",
    "depth_pct": "61.2",
    "table_pct": "58.0",
    "x": "6.91",
    "y": "6.95",
    "z": "4.24",
}
HEADER = ",".join(FIELDS)
LINE = ",".join(FORM.values())
START = datetime(2025, 3, 31, 23, 30, tzinfo=UTC)


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def make_listing(row_id: int, **overrides) -> dict:
    return {
        "row_id": row_id,
        "source_id": 1,
        "listed_at": START,
        **FORM,
        "price": "9100",
    } | overrides


def stone(stone_id: int, **overrides) -> dict:
    typed_fields = {
        name: text if name in GRADES else float(text) for name, text in FORM.items()
    }
    return {
        "stone_id": stone_id,
        **typed_fields,
        "volume": 6.91 * 6.95 * 4.24,
        "price": 9100,
    } | overrides


def make_request(
    request_id: int, session_id: int = 1, minute: float = 0, **overrides
) -> dict:
    return {
        "request_id": request_id,
        "session_id": session_id,
        "submitted_at": at(minute),
        **FORM,
    } | overrides


def shown(**overrides) -> list[dict]:
    return [
        {"field_name": name, "field_text": text}
        for name, text in reversed((FORM | overrides).items())
    ]


def decision(
    decision_id: int,
    session_id: int,
    minute: float,
    choice: str | None,
    form_entries: list | None,
) -> dict:
    return {
        "decision_id": decision_id,
        "session_id": session_id,
        "decided_at": at(minute),
        "choice": choice,
        "shown": form_entries,
    }


def generate_stones(count: int, seed: int = 0, noise: float = 0.05) -> list[dict]:
    """Generate valid stones priced by carat and grades, with IDs starting at 1."""
    rng = np.random.default_rng(seed)
    stones = []
    for stone_id in range(1, count + 1):
        carat = round(rng.uniform(0.25, 2.5), 2)
        ranks = {
            grade: int(rng.integers(len(scale)))
            for grade, scale in GRADE_SCALES.items()
        }
        x, y = (
            round(6.45 * carat ** (1 / 3) + rng.normal(0, 0.04), 2) for _ in range(2)
        )
        z = round((x + y) / 2 * rng.uniform(0.59, 0.64), 2)
        log_price = (
            7.7
            + 1.7 * np.log(carat)
            + 0.02 * ranks["cut"]
            + 0.06 * ranks["color"]
            + 0.09 * ranks["clarity"]
        )
        stones.append(
            stone(
                stone_id,
                carat=carat,
                **{grade: GRADE_SCALES[grade][rank] for grade, rank in ranks.items()},
                depth_pct=round(200 * z / (x + y), 1),
                table_pct=float(rng.integers(54, 62)),
                x=x,
                y=y,
                z=z,
                volume=x * y * z,
                price=int(np.exp(log_price + rng.normal(0, noise))) + 1,
            )
        )
    return stones


def as_listing(stone_row: Mapping) -> dict:
    return make_listing(
        stone_row["stone_id"],
        **{name: str(stone_row[name]) for name in (*FIELDS, "price")},
    )


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        to_arrow_schema(StructType.fromDDL(to_ddl(TABLE_SCHEMAS[table_name]))),
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), to_ddl(TABLE_SCHEMAS[table_name])
    )


def write(
    directory: Path,
    table_name: str,
    rows: Iterable[Mapping],
    file_name: str | None = None,
) -> str:
    """Write rows to a single Parquet file using the table's declared schema, and return its path."""
    directory.mkdir(parents=True, exist_ok=True)
    path = directory / f"{file_name or table_name}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), path)
    return str(path)


def read(directory, table_name: str) -> list[dict]:
    return pq.read_table(Path(directory) / f"{table_name}.parquet").to_pylist()


def write_step_model(directory: Path) -> None:
    """Write a model that predicts $1,000 up to one carat and $4,000 above, doubled for clarity VVS2 or better."""
    nodes = []
    for root_id, input_no, threshold, factors in (
        (0, 0, 1.0, (1000, 4000)),
        (3, 6, 4.5, (1, 2)),
    ):
        tree_fields = {"root_id": root_id, "input_no": input_no, "threshold": threshold}
        id_fields = {
            "node_id": root_id,
            "left_id": root_id + 1,
            "right_id": root_id + 2,
        }
        nodes.append(
            tree_fields | id_fields | {"is_leaf": False, "leaf_value": 0.0, "n_rows": 2}
        )
        for leaf_id, factor in enumerate(factors, root_id + 1):
            leaf_fields = {"is_leaf": True, "leaf_value": np.log(factor), "n_rows": 1}
            nodes.append(tree_fields | dict.fromkeys(id_fields, leaf_id) | leaf_fields)
    inputs = [
        {"input_no": i, "input_name": name, "fill_value": 1.0}
        for i, name in enumerate(INPUTS)
    ]
    write(directory, "model_nodes", nodes)
    write(directory, "model_inputs", inputs)
