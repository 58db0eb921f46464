"""Helpers to start streaming queries and merge micro-batches into plain Parquet tables exactly once."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from facetwise.operators.frames import alias_columns, create_local_df, union_all
from facetwise.session import ROCKSDB_PROVIDER, STATE_STORE_PROVIDER_KEY, temporary_conf
from facetwise.sources.schemas import to_ddl
from facetwise.sources.storage import Workspace
from facetwise.sources.writers import OutputFolder

TABLE = "table"
CHECKPOINT = "checkpoint"
# Number of deltas at one level that are compacted into a single delta at the next level.
FAN_IN = 8


def start(
    writer: DataStreamWriter, output: OutputFolder, interval: str | None
) -> StreamingQuery:
    """Start a query with a trigger interval such as '30 seconds'. Without one, process available data and stop.

    State is stored off-heap in RocksDB unless the session configures its own state store provider.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with temporary_conf(
        output.spark,
        STATE_STORE_PROVIDER_KEY,
        output.spark.conf.get(STATE_STORE_PROVIDER_KEY, None) or ROCKSDB_PROVIDER,
    ):
        return (
            writer.option("checkpointLocation", output.path(CHECKPOINT))
            .trigger(**trigger)
            .start()
        )


def for_each_batch(
    writer: DataStreamWriter, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Wrap ``foreachBatch`` so that scratch tables are deleted after each micro-batch."""

    def process_in_workspace(batch_df: DataFrame, batch_id: int) -> None:
        with Workspace(batch_df.sparkSession, "batch"):
            process_batch(batch_df, batch_id)

    return writer.foreachBatch(process_in_workspace)


@dataclass(frozen=True)
class StreamTable:
    """A merge-on-read table where each micro-batch appends a delta, so write cost scales with batch size.

    With a ``key``, reads return one row per key. Values come from the latest batch, except for
    columns that have an aggregate function in ``combine``. Files are sorted by ``sort_by`` to
    enable data skipping on those columns.

    Compaction is tiered: every 8th batch is compacted with the previous 7, and every 64th with the
    previous 63. Each row is therefore rewritten about log8(batches) times, and the batch count
    alone determines which directories are active. A batch never writes to a directory that it
    reads, so replaying it after a failure is idempotent.
    """

    output: OutputFolder
    types: Mapping[str, str]
    key: str | None = None
    combine: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    sort_by: Sequence[str] = ()
    name: str = TABLE

    def read(self, n_batches: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot before the in-progress batch whose id is ``n_batches``."""
        if n_batches is None:
            n_batches = (
                self.output.read_report(self._mark)["n_batches"]
                if self.output.has(self._mark)
                else 0
            )
        deltas = [self._delta(delta_dir) for delta_dir in self._folders(n_batches)]
        return self._combined(
            deltas or [create_local_df(self.output.spark, [], to_ddl(self.types))]
        )

    def merge(self, updates_df: DataFrame, batch_id: int) -> None:
        """Merge a batch with at most one row per key into the table. Batch ids must be consecutive from 0."""
        *retained_dirs, target_dir = self._folders(batch_id + 1)
        to_compact = [
            self._delta(delta_dir)
            for delta_dir in self._folders(batch_id)
            if delta_dir not in retained_dirs
        ]
        delta_df = self._combined([*to_compact, updates_df.select(*self.types)])
        self.output.write_table(
            target_dir, delta_df.sort(*self.sort_by) if self.sort_by else delta_df
        )
        self.output.write_report(self._mark, {"n_batches": batch_id + 1})

    @property
    def _mark(self) -> str:
        return f"{self.name}/batches.json"

    def _folders(self, n_batches: int) -> list[str]:
        """Return the active delta directories, oldest first.

        Each digit of ``n_batches`` in base ``FAN_IN`` is the number of deltas at that level.
        """
        delta_dirs, level = [], 0
        while n_batches:
            n_batches, n_deltas = divmod(n_batches, FAN_IN)
            delta_dirs[:0] = [
                f"{self.name}/level-{level}/delta-{i}" for i in range(n_deltas)
            ]
            level += 1
        return delta_dirs

    def _delta(self, delta_dir: str) -> DataFrame:
        return self.output.spark.read.schema(to_ddl(self.types)).parquet(
            self.output.path(delta_dir)
        )

    def _combined(self, deltas: Sequence[DataFrame]) -> DataFrame:
        if self.key is None or len(deltas) == 1:
            return union_all(deltas)
        combined_df = union_all(
            delta_df.withColumn("_delta_no", lit(i))
            for i, delta_df in enumerate(deltas)
        )
        agg_exprs = {
            name: max_by(name, "_delta_no") for name in self.types if name != self.key
        }
        agg_exprs |= {name: agg_func(name) for name, agg_func in self.combine.items()}
        return (
            combined_df.groupBy(self.key)
            .agg(*alias_columns(agg_exprs))
            .select(*self.types)
        )
