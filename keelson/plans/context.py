"""Shared derived inputs of the jobs: records, staged rows and the gate.

Each job builds only what it needs; the helpers here make sure that two
jobs asking for "the staged game rows" mean exactly the same rows.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import SparkSession

from keelson.operators import adapters, quality, reconcile
from keelson.session import Tables, checkpoint_root
from keelson.sources.raw_store import RawStore


class Context(Tables):
    """Tables of one folder plus the derived DataFrames most jobs share."""

    def __init__(self, spark: SparkSession, root: str, routes: DataFrame | None = None, raw_dir: str | None = None):
        super().__init__(spark, root)
        self._routes = routes
        self._raw_dir = raw_dir

    @property
    def routes(self) -> DataFrame:
        return self._routes if self._routes is not None else self.adapter_routes

    @cached_property
    def raw_store(self) -> RawStore:
        """The store of landed records, with every listed file loaded.

        Without a ``raw_dir``, the jobs of one application share a store under
        the checkpoint folder for each table folder, so that landed lines are
        parsed once and not by every job.
        """
        name = hashlib.sha256(self.root.encode()).hexdigest()[:16]
        application = self.spark.sparkContext.applicationId
        store = RawStore(self.spark, self._raw_dir or f"{checkpoint_root(self.spark)}/raw-store-{application}-{name}")
        store.load(self.landed_lines, self.landed_objects)
        return store

    @cached_property
    def records(self) -> DataFrame:
        """Records with lineage and the parsed payload (``doc``)."""
        return self.raw_store.events().drop("payload_hash")

    @cached_property
    def checked(self) -> DataFrame:
        """Routed records with their quarantine reason (NULL when valid)."""
        return quality.validated(self.records, self.routes)

    def adapted(self, layout: str) -> DataFrame:
        return adapters.adapt(adapters.route(self.records, self.routes), layout)

    @cached_property
    def game_rows(self) -> DataFrame:
        """All game-layout rows, valid or not (the three game adapters)."""
        return adapters.adapt_game_tx(adapters.route(self.records, self.routes), extra=["last_modified"])

    @cached_property
    def staged_game_rows(self) -> DataFrame:
        """Game rows whose record passes every quarantine rule."""
        valid = quality.valid_rows(self.checked)
        return adapters.adapt_game_tx(valid, extra=["last_modified", "payload"])

    @cached_property
    def batch_counts(self) -> DataFrame:
        return reconcile.batch_record_counts(self.records, self.routes)

    @cached_property
    def gate(self) -> DataFrame:
        return reconcile.delete_gate(self.batch_runs, self.batch_rules, self.batch_counts)

    @cached_property
    def snapshots(self) -> DataFrame:
        return reconcile.snapshot_batches(self.batch_runs)

    @cached_property
    def scope(self) -> DataFrame:
        return reconcile.active_in_scope(self.snapshots, self.final_game_tx)

    @cached_property
    def present_keys(self) -> DataFrame:
        return reconcile.present_keys(self.records, self.routes)

    @cached_property
    def missing(self) -> DataFrame:
        return reconcile.missing_keys(self.scope, self.present_keys)

    @cached_property
    def archived(self) -> DataFrame:
        """(id, batch_id) of final rows a permitted snapshot lacks."""
        return reconcile.first_permitted(self.missing, self.gate)

    def history(self, processed_at=None) -> DataFrame:
        return reconcile.delete_history(self.archived, self.final_game_tx, processed_at)
