"""Referential integrity checks between two streams that distinguish late-arriving parents from true orphans."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from siftwell.functions.sql import literal, aliased_columns, quote
from siftwell.operators.frames import union_all
from siftwell.operators.joins import lookup, prefilter_by_keys
from siftwell.rules import ForeignKey
from siftwell.session import materialize
from siftwell.sources.warehouse import Warehouse
from siftwell.streaming.batches import batch_label, for_each_batch

_ARRIVAL_SCHEMA = "key string, parent_loaded_at timestamp_ntz"
_CASE_SCHEMA = "_seq bigint, key string, _loaded_at timestamp_ntz, outcome string, parent_loaded_at timestamp_ntz"


class LateParentProcessor:
    """Classifies every child row whose parent had not arrived by the child's load time.

    The outcome is ``late_parent`` if the parent arrives within the grace period, and ``orphan`` once the parent feed
    has advanced past that period. Until then the row is stored as pending. Both feeds must be in load order, but
    either may be ahead. This avoids a stream-stream join, which would hold all rows of a hot key in one task's state.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        foreign_key: ForeignKey,
        grace_period: timedelta = timedelta(hours=72),
    ):
        self._warehouse = warehouse
        self._link = foreign_key
        self._deadline = f"_loaded_at + INTERVAL {grace_period.total_seconds()} SECONDS"
        self._name = (
            f"late_{foreign_key.parent}_of_{foreign_key.table}_{foreign_key.column}"
        )
        self._arrivals, self._cases, self._verdicts = (
            f"{self._name}_{t}" for t in ("arrivals", "cases", "verdicts")
        )

    def job(self, children: DataFrame, parents: DataFrame) -> DataStreamWriter:
        """Build the streaming job over the raw child and parent feeds."""
        feeds = [
            children.selectExpr(
                "_seq",
                f"{quote(self._link.column)} AS key",
                "_loaded_at",
                "false AS is_parent",
            ),
            parents.selectExpr(
                "_seq",
                f"{quote(self._link.parent_column)} AS key",
                "_loaded_at",
                "true AS is_parent",
            ),
        ]
        return for_each_batch(
            union_all(feeds).filter("key IS NOT NULL"),
            self._warehouse,
            self._name,
            self._judge,
        )

    def finish(self) -> None:
        """Call once both feeds have ended for good: the rows still waiting become orphans."""
        if labels := list(self._warehouse.parts(self._cases)):
            self._warehouse.append(
                self._verdicts,
                self._waiting(labels[-1]).fillna("orphan", ["outcome"]),
                "end",
            )

    def verdicts(self) -> DataFrame:
        """Return the classified rows: ``_seq``, the key, ``outcome`` and, for a late parent, ``parent_loaded_at``."""
        verdicts_df = self._warehouse.read(self._verdicts, _CASE_SCHEMA)
        return verdicts_df.selectExpr(
            "_seq", f"key AS {quote(self._link.column)}", "outcome", "parent_loaded_at"
        )

    def _waiting(self, label: str) -> DataFrame:
        return self._warehouse.read(self._cases, _CASE_SCHEMA, [label]).filter(
            "outcome IS NULL"
        )

    def _judge(self, batch_df: DataFrame, batch_id: int) -> None:
        warehouse = self._warehouse
        label = batch_label(batch_id)
        append = partial(warehouse.append, label=label)
        warehouse.merge_small_parts(self._arrivals, _ARRIVAL_SCHEMA, keep=label)
        warehouse.merge_small_parts(self._verdicts, _CASE_SCHEMA, keep=label)
        new_arrivals_df = materialize(
            batch_df.filter("is_parent")
            .groupBy("key")
            .agg(*aliased_columns(parent_loaded_at="min(_loaded_at)"))
        )
        # Store the parent feed's high-water mark in the table metadata to avoid rescanning the arrivals.
        previous_mark_expr = f"CAST({literal(warehouse.notes(self._arrivals).get('until'))} AS TIMESTAMP_NTZ)"
        (high_water_mark,) = new_arrivals_df.selectExpr(
            f"CAST(greatest(max(parent_loaded_at), {previous_mark_expr}) AS STRING)"
        ).first()
        append(self._arrivals, new_arrivals_df, notes={"until": high_water_mark})

        arrivals_df = warehouse.read(self._arrivals, _ARRIVAL_SCHEMA)
        children_df = union_all(
            [self._waiting(batch_label(batch_id - 1)), batch_df.filter("NOT is_parent")]
        )
        first_arrivals_df = (
            prefilter_by_keys(arrivals_df, children_df, "key")
            .groupBy("key")
            .agg(*aliased_columns(parent_loaded_at="min(parent_loaded_at)"))
        )
        joined_df = lookup(
            children_df.select("_seq", "key", "_loaded_at"),
            first_arrivals_df,
            ["key"],
            "left",
        )

        early_children_df = joined_df.filter(
            "parent_loaded_at IS NULL OR parent_loaded_at > _loaded_at"
        )
        is_within_grace = f"parent_loaded_at <= {self._deadline}"
        is_overdue = (
            f"CAST({literal(high_water_mark)} AS TIMESTAMP_NTZ) > {self._deadline}"
        )
        cases_df = early_children_df.selectExpr(
            "_seq",
            "key",
            "_loaded_at",
            f"CASE WHEN {is_within_grace} THEN 'late_parent' WHEN {is_overdue} THEN 'orphan' END AS outcome",
            f"if({is_within_grace}, parent_loaded_at, NULL) AS parent_loaded_at",
        )
        stale_labels = warehouse.parts(self._cases).keys() - {batch_label(batch_id - 1)}
        append(
            self._verdicts,
            append(self._cases, cases_df, instead_of=stale_labels).filter(
                "outcome IS NOT NULL"
            ),
        )
        warehouse.free_replaced(self._arrivals, self._cases)
