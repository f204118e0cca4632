"""Per-customer state persisted in a table between micro-batches.

Spark's built-in keyed state sends all of a key's rows in a micro-batch to one task. With the state
in a table, each micro-batch is a regular batch query that can split a hot key across tasks.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from fraudlens.operators.joins import Keys
from fraudlens.operators.sequences import first_per_key
from fraudlens.schemas import Columns
from fraudlens.storage.kinds import BATCH_ID, StateTable
from fraudlens.storage.warehouse import Warehouse

_KEY_COLUMN = "customer_id"


@dataclass(frozen=True)
class CustomerState:
    """Table-backed state for the stream named ``stream``, with one row per customer.

    Each micro-batch writes a delta of changed customers. A full snapshot is written every
    ``snapshot_every`` batches, which bounds how much must be read and retained. A micro-batch only
    reads state written by earlier batches, so replays are idempotent.
    """

    warehouse: Warehouse
    stream: str
    columns: Columns
    snapshot_every: int = 16

    def __post_init__(self) -> None:
        if not 0 < self.snapshot_every < StateTable.KEPT:
            raise ValueError(
                f"snapshots must be fewer than {StateTable.KEPT} micro-batches apart"
            )

    @property
    def table(self) -> StateTable:
        comment = f"What stream {self.stream} remembers of each customer"
        return StateTable(
            self.stream,
            comment,
            {_KEY_COLUMN: "string", **self.columns},
            cluster_by=_KEY_COLUMN,
        )

    def before(self, batch_id: int, customers: DataFrame | None = None) -> DataFrame:
        """Return the state at the start of a micro-batch, optionally filtered to ``customers``."""
        state_df = self.warehouse.read_batches(
            self.table, range(self._last_snapshot(batch_id), batch_id)
        )
        if customers is not None and batch_id > 0:
            state_df = Keys.of(customers, _KEY_COLUMN).select(state_df)
        return first_per_key(state_df, [_KEY_COLUMN], desc(BATCH_ID)).drop(BATCH_ID)

    def save(self, batch_id: int, changed_df: DataFrame) -> None:
        """Write the customer rows changed by a micro-batch, or a full snapshot when one is due."""
        table = self.table
        changed_df = changed_df.select(*table.columns)
        if batch_id == 0 or batch_id % self.snapshot_every:
            self.warehouse.append(table, changed_df, batch_id)
            return
        unchanged_df = self.before(batch_id).join(changed_df, _KEY_COLUMN, "left_anti")
        self.warehouse.append(table, changed_df.unionByName(unchanged_df), batch_id)

    def _last_snapshot(self, batch_id: int) -> int:
        return max(batch_id - 1, 0) // self.snapshot_every * self.snapshot_every
