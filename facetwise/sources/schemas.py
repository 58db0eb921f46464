"""Schemas for every table that the library reads or publishes."""

from collections.abc import Mapping

from facetwise.domain import CATALOG_COLUMNS, FEATURE_COLUMNS, FIELDS, GRADES, INPUTS


def _stored_type(column: str) -> str:
    if column in GRADES:
        return "string"
    return "bigint" if column == "price" else "float"


FEATURE_TYPES = {name: _stored_type(name) for name in FEATURE_COLUMNS}
TYPED_CATALOG_TYPES = {name: _stored_type(name) for name in CATALOG_COLUMNS}

TABLE_SCHEMAS = {
    "stones_raw": {
        "row_id": "bigint",
        "source_id": "bigint",
        "listed_at": "timestamp",
        **dict.fromkeys(CATALOG_COLUMNS, "string"),
    },
    "stone_features": {"stone_id": "bigint"} | FEATURE_TYPES,
    "split_rows": {
        "split_id": "bigint",
        "side": "string",
        "row_key": "bigint",
        **{name: _stored_type(name) for name in (*INPUTS, "price")},
    },
    "uploads": {
        "upload_id": "bigint",
        "uploaded_at": "timestamp",
        "file_name": "string",
        "header_line": "string",
    },
    "upload_lines": {"upload_id": "bigint", "line_no": "bigint", "line_text": "string"},
    "quote_requests": {
        "request_id": "bigint",
        "session_id": "bigint",
        "submitted_at": "timestamp",
        **dict.fromkeys(FIELDS, "string"),
    },
    "quote_decisions": {
        "decision_id": "bigint",
        "session_id": "bigint",
        "decided_at": "timestamp",
        "choice": "string",
        "shown": "array<struct<field_name: string, field_text: string>>",
    },
    "training_runs": {
        "run_id": "bigint",
        "model_name": "string",
        "finished_at": "timestamp",
        "n_train_rows": "bigint",
        "n_test_rows": "bigint",
        "params": "array<struct<param_name: string, param_text: string>>",
        "metrics_json": "string",
    },
    "trial_estimates": {
        "study_id": "bigint",
        "model_name": "string",
        "phase": "string",
        "fold": "int",
        "stone_id": "bigint",
        "estimate": "double",
    },
    "model_inputs": {
        "input_no": "bigint",
        "input_name": "string",
        "fill_value": "double",
    },
    "model_nodes": {
        "node_id": "bigint",
        "root_id": "bigint",
        "is_leaf": "boolean",
        "input_no": "bigint",
        "threshold": "double",
        "left_id": "bigint",
        "right_id": "bigint",
        "leaf_value": "double",
        "n_rows": "bigint",
    },
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )
