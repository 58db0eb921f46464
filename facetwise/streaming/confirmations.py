"""Withhold the price of a flagged request until the user confirms the exact form submitted.

A decision applies to the latest request in its session. Either can arrive late, so a new request
can cause a decision to be reassigned from an older one. Keeping session history in operator state
would send a hot session to a single task, so events are persisted to a log instead, and each
micro-batch recomputes only the affected time range of each session. The log is sorted by session
and event time, so data skipping avoids reading the rest.
"""

import functools
import operator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    size,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from facetwise.domain import DEFAULT_ERROR_PCT, MODEL_NAME
from facetwise.functions.forms import form_signature, entries_signature
from facetwise.functions.metrics import price_band
from facetwise.models.base import PREDICTION_COLUMN
from facetwise.models.pricing import quote
from facetwise.models.stored import StoredModel
from facetwise.operators.joins import as_of_join, lookup_join, materialize_lookup
from facetwise.operators.run_log import with_error_as_of
from facetwise.sources.readers import read_parquet
from facetwise.sources.storage import exists, materialize
from facetwise.sources.writers import OutputFolder
from facetwise.streaming.sinks import StreamTable, for_each_batch, start

EVENT_LOG = "events"
# A decision nearly always follows its request within this interval, so older events are read only
# for the sessions that need them.
EXPECTED_MAX_DELAY = "INTERVAL 1 DAY"
# Number of session id ranges used to scan the log, with one predicate per range.
SESSION_RANGES = 64

EVENT_TYPES = {
    "session_id": "bigint",
    "moment": "timestamp",
    "state": "string",
    "signature": "string",
    "request_id": "bigint",
    "decision_id": "bigint",
    PREDICTION_COLUMN: "double",
    "notes": "array<string>",
}
# Parquet has no statistics for Spark's default timestamp encoding, so the log stores epoch microseconds.
_LOG_TYPES = EVENT_TYPES | {"moment": "bigint"}

RELEASE_TYPES = {
    "released_at": "timestamp",
    "notes": "array<string>",
    "run_id": "bigint",
    "mape_pct": "double",
    PREDICTION_COLUMN: "double",
    "low_price": "double",
    "high_price": "double",
}
STATE_TYPES = {
    "request_id": "bigint",
    "session_id": "bigint",
    "state": "string",
    "decision_id": "bigint",
}


@dataclass(frozen=True)
class ErrorBandSource:
    """Source of the test error used to compute a released price's band.

    Uses the model's latest run as of the release time, from the run log at ``runs_path``.
    Falls back to ``error_pct`` if there is no log, no matching run or no valid error.
    """

    error_pct: float = DEFAULT_ERROR_PCT
    runs_path: str | None = None
    model_name: str = MODEL_NAME

    def add_bands(self, states_df: DataFrame) -> DataFrame:
        spark = states_df.sparkSession
        if self.runs_path and exists(spark, self.runs_path):
            runs_df = read_parquet(spark, self.runs_path)
            states_df = with_error_as_of(
                materialize(states_df, "states"),
                "released_at",
                runs_df,
                self.model_name,
            )
        else:
            states_df = states_df.withColumns(
                {"run_id": lit(None).cast("bigint"), "mape_pct": lit(None)}
            )
        mape_pct = when(
            col("state") == "ready", coalesce("mape_pct", lit(self.error_pct))
        )
        low, high = price_band(col(PREDICTION_COLUMN), mape_pct)
        return states_df.withColumns(
            {"mape_pct": mape_pct, "low_price": low, "high_price": high}
        )


def request_table(spark: SparkSession, output_dir: str) -> StreamTable:
    """Return the table of request states: 'rejected', 'awaiting', 'declined', or 'ready' with a price and band."""
    return StreamTable(
        OutputFolder(spark, output_dir), STATE_TYPES | RELEASE_TYPES, "request_id"
    )


def read_released_prices(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the released prices with their notes and bands, excluding any retracted by later input."""
    return (
        request_table(spark, output_dir)
        .read()
        .filter("state = 'ready'")
        .select("request_id", *RELEASE_TYPES)
    )


def build_session_events(
    requests_df: DataFrame, decisions_df: DataFrame, model: StoredModel
) -> DataFrame:
    """Union requests, with their initial ``state``, and decisions, with their target ``state``.

    Forms are represented by their signature. Declines have none, as they apply regardless of the form shown.
    """
    initial_state = (
        when(col("rejected"), "rejected")
        .when(size("notes") > 0, "awaiting")
        .otherwise("ready")
    )
    request_events_df = quote(
        requests_df.withColumn("signature", form_signature()), model
    ).select(
        "session_id",
        col("submitted_at").alias("moment"),
        initial_state.alias("state"),
        "signature",
        "request_id",
        PREDICTION_COLUMN,
        "notes",
    )
    is_confirmation = (col("choice") == "confirm") & col("shown").isNotNull()
    decision_events_df = decisions_df.filter(
        is_confirmation | (col("choice") == "decline")
    ).select(
        "session_id",
        col("decided_at").alias("moment"),
        when(is_confirmation, "ready").otherwise("declined").alias("state"),
        when(is_confirmation, entries_signature(col("shown"))).alias("signature"),
        "decision_id",
    )
    return request_events_df.unionByName(decision_events_df, allowMissingColumns=True)


def resolve_request_states(events_df: DataFrame) -> DataFrame:
    """Compute each request's current state from ``build_session_events`` output, which may contain duplicates."""
    requests_df = events_df.filter("request_id IS NOT NULL").drop("decision_id")
    decisions_df = events_df.filter("decision_id IS NOT NULL").drop(
        "request_id", PREDICTION_COLUMN, "notes"
    )
    matches_df = materialize_lookup(
        as_of_join(decisions_df, requests_df, "session_id", "moment", "request_id")
    )
    pending_df = (
        requests_df.filter("state = 'awaiting'")
        .select("request_id", col("signature").alias("form"))
        .distinct()
    )
    latest_decisions_df = (
        lookup_join(
            lookup_join(decisions_df, matches_df, ["session_id", "moment"]),
            materialize_lookup(pending_df),
            ["request_id"],
        )
        .filter("signature IS NULL OR signature = form")
        .groupBy("request_id")
        .agg(F.max(struct("moment", "decision_id", "state")).alias("decision"))
    )
    state = coalesce("decision.state", "state")
    return (
        requests_df.distinct()
        .join(latest_decisions_df, "request_id", "left")
        .select(
            "request_id",
            "session_id",
            state.alias("state"),
            "decision.decision_id",
            when(state == "ready", col(PREDICTION_COLUMN)).alias(PREDICTION_COLUMN),
            when(state == "ready", coalesce("decision.moment", "moment")).alias(
                "released_at"
            ),
            "notes",
        )
    )


def _read_events_since(log_df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    """Read logged events at or after each (session_id, since) cutoff, pushing range predicates down to the scan."""
    cutoffs_df = materialize(
        cutoffs_df.withColumn("since", unix_micros("since")), "wanted"
    )
    min_id, max_id = cutoffs_df.agg(F.min("session_id"), F.max("session_id")).first()
    range_width = ((max_id or 0) - (min_id or 0)) // SESSION_RANGES + 1
    bounds = F.min("session_id"), F.max("session_id"), F.min("since")
    ranges = (
        cutoffs_df.groupBy(expr(f"session_id div {range_width}")).agg(*bounds).collect()
    )
    predicates = (
        col("session_id").between(low, high) & (col("moment") >= since)
        for _, low, high, since in ranges
    )
    candidates_df = log_df.filter(
        functools.reduce(operator.or_, predicates, lit(False))
    )
    events_df = (
        lookup_join(candidates_df, cutoffs_df, ["session_id"])
        .filter("moment >= since")
        .drop("since")
    )
    return materialize(
        events_df.withColumn("moment", timestamp_micros("moment")), "history"
    )


def get_relevant_history(log_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the logged events needed to resolve the sessions in ``new_df``."""
    sessions_df = materialize(
        new_df.groupBy("session_id").agg(F.min("moment").alias("earliest")), "touched"
    )
    recent_df = _read_events_since(
        log_df,
        sessions_df.selectExpr(
            "session_id", f"earliest - {EXPECTED_MAX_DELAY} AS since"
        ),
    )

    # An older request matters if it gets a new decision, or if a logged decision may be reassigned to a new request.
    combined_df = recent_df.withColumn("logged", lit(True)).unionByName(
        new_df.withColumn("logged", lit(False))
    )
    unresolved_df = (
        lookup_join(combined_df, sessions_df, ["session_id"])
        .groupBy("session_id", "earliest")
        .agg(
            expr("min(if(request_id IS NOT NULL, moment, null)) AS first_request"),
            expr(
                "any(logged AND decision_id IS NOT NULL AND moment >= earliest) AS may_lose"
            ),
        )
        .filter(
            "first_request IS NULL OR first_request > earliest OR first_request = earliest AND may_lose"
        )
    )
    full_history_cutoffs_df = unresolved_df.selectExpr(
        "session_id", "timestamp '0001-01-01' AS since"
    )
    return recent_df.unionByName(_read_events_since(log_df, full_history_cutoffs_df))


def get_affected_events(log_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the logged events for requests whose state the events in ``new_df`` can change.

    For each affected session, the range starts at the last request before its earliest new event.
    """
    sessions_df = new_df.groupBy("session_id").agg(F.min("moment").alias("earliest"))
    previous_request_time = expr(
        "max(if(request_id IS NOT NULL AND moment < earliest, moment, null))"
    )
    cutoffs_df = (
        lookup_join(
            log_df.select("session_id", "moment", "request_id"),
            sessions_df,
            ["session_id"],
        )
        .groupBy("session_id")
        .agg(coalesce(previous_request_time, F.min("earliest")).alias("since"))
    )
    return (
        lookup_join(log_df, cutoffs_df, ["session_id"])
        .filter("moment >= since")
        .drop("since")
    )


def start_confirmations(
    requests_df: DataFrame,
    decisions_df: DataFrame,
    model: StoredModel,
    output_dir: str,
    interval: str | None = None,
    bands: ErrorBandSource = ErrorBandSource(),
) -> StreamingQuery:
    """Start a query that updates ``request_table`` from the request and decision streams."""
    table = request_table(requests_df.sparkSession, output_dir)
    event_log = StreamTable(
        table.output, _LOG_TYPES, sort_by=["session_id", "moment"], name=EVENT_LOG
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_df = new_df = materialize(batch_df, "events")
        event_log.merge(new_df.withColumn("moment", unix_micros("moment")), batch_id)
        if batch_id > 0:
            combined_df = get_relevant_history(
                event_log.read(batch_id), new_df
            ).unionByName(new_df)
            events_df = materialize(
                get_affected_events(combined_df, new_df), "affected"
            )
        table.merge(bands.add_bands(resolve_request_states(events_df)), batch_id)

    writer = build_session_events(requests_df, decisions_df, model).writeStream
    return start(for_each_batch(writer, process_batch), table.output, interval)
