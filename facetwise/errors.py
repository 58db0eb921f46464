"""Job exceptions and raise-or-warn handling for quality gate failures."""

import warnings
from collections.abc import Sequence
from typing import Literal

OnFailure = Literal["raise", "warn"]


class MissingInputError(FileNotFoundError):
    """A required input table, file or model does not exist."""


class MissingColumnsError(ValueError):
    """An input is missing required columns."""

    def __init__(self, source: str, columns: Sequence[str]):
        super().__init__(f"{source} lacks the columns: {', '.join(columns)}")
        self.columns = list(columns)


class MalformedInputError(ValueError):
    """An input cannot be parsed without data loss or corruption."""


class CheckFailedError(RuntimeError):
    """A quality gate failed. ``failures`` lists every failed check."""

    def __init__(self, gate: str, failures: Sequence[str]):
        super().__init__("\n- ".join([f"{gate} failed:", *failures]))
        self.gate = gate
        self.failures = list(failures)


class QualityWarning(UserWarning):
    """A data quality issue that the caller chose to treat as non-fatal."""


def handle_check_failures(
    gate: str, failures: Sequence[str], on_failure: OnFailure
) -> None:
    """Report a quality gate's failures, if any, in a single exception or warning."""
    if on_failure not in ("raise", "warn"):
        raise ValueError(f"on_failure must be 'raise' or 'warn', not {on_failure!r}")
    if not failures:
        return
    error = CheckFailedError(gate, failures)
    if on_failure == "raise":
        raise error
    warnings.warn(str(error), QualityWarning, stacklevel=3)
