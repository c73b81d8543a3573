"""Exports valid orders to the ERP exactly once and records subsequent amendments and withdrawals."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.concurrency import run_concurrently
from orderloom.operators import erp
from orderloom.sources import semicolon_files, storage
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.named_files import write_named_files
from orderloom.sources.storage import join_path

_COMPLETE = "_COMPLETE"


class ErpExport:
    """Sequentially numbered export batches, stored in a folder.

    `ledger/<n>` records the orders changed by a batch. `files/<n>` contains its new orders for the ERP to import,
    and `amendments/<n>` contains updates to previously exported orders, for manual entry by an operator. The
    `current` table holds the latest version of every exported order.

    The ledger is a write-ahead log for all other outputs, so an interrupted export never loses or duplicates orders.
    """

    def __init__(
        self, spark: SparkSession, folder: str, file_per_order: bool = False
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.file_per_order = file_per_order
        self._current = KeyedTable(
            spark, join_path(folder, "current"), erp.ERP_SCHEMA, ["document_id"]
        )

    def exported_lines(self) -> DataFrame:
        """Return the lines of the current version of every exported order."""
        return self._current.read()

    def changes(self) -> DataFrame:
        """Return the `erp.detect_export_changes` records of all batches, without the `lines` column."""
        return self._read_ledger(*self._deliveries()).drop("lines")

    def files_folder(self) -> str:
        """Return the ERP import folder, which contains one subfolder per batch."""
        return join_path(self.folder, "files")

    def deliver(self, lines: DataFrame, documents: DataFrame | None = None) -> None:
        """Export `lines` from `erp.build_erp_lines`, and withdraw the exports of `documents` that have no lines."""
        batch_ids = self._deliveries()
        exported_lines = storage.create_empty_df(self.spark, erp.ERP_SCHEMA)
        if batch_ids:
            self._finish(batch_ids[-1])
            lines = storage.checkpointed(lines)
            exported_lines = self._current.rows_of(
                lines if documents is None else documents
            )
        changes = erp.detect_export_changes(exported_lines, lines, documents)
        if batch_ids and (changes := storage.checkpointed(changes)).isEmpty():
            return
        batch_id = f"{len(batch_ids) + 1:06d}"
        changes.write.mode("overwrite").parquet(
            join_path(self.folder, "ledger", batch_id)
        )
        storage.write_marker(self.spark, self._marker("ledger", batch_id))
        self._finish(batch_id)

    def _deliveries(self) -> list[str]:
        """List the IDs of batches with a committed ledger. Only the last batch can be incomplete."""
        batch_ids = storage.list_names(self.spark, join_path(self.folder, "ledger"))
        return (
            batch_ids
            if batch_ids
            and storage.exists(self.spark, self._marker("ledger", batch_ids[-1]))
            else batch_ids[:-1]
        )

    def _finish(self, batch_id: str) -> None:
        if storage.exists(self.spark, self._marker("files", batch_id)):
            return
        changes = self._read_ledger(batch_id)
        new_orders, amended_orders = (
            changes.filter(changes["change"] == change_type)
            for change_type in (erp.EXPORTED, erp.AMENDED)
        )
        run_concurrently(
            self.spark,
            lambda: self._current.upsert(erp.changed_lines(changes), keys=changes),
            lambda: self._write_files(
                new_orders, join_path(self.files_folder(), batch_id)
            ),
            lambda: amended_orders.isEmpty()
            or self._write_files(
                amended_orders, join_path(self.folder, "amendments", batch_id)
            ),
        )
        storage.write_marker(self.spark, self._marker("files", batch_id))

    def _write_files(self, changes: DataFrame, output_path: str) -> None:
        if self.file_per_order:
            write_named_files(
                erp.build_order_files(erp.changed_lines(changes)), output_path
            )
        else:
            semicolon_files.write_files(
                erp.to_import_records(changes), output_path, records_per_file=0
            )

    def _marker(self, subfolder: str, batch_id: str) -> str:
        return join_path(self.folder, subfolder, batch_id, _COMPLETE)

    def _read_ledger(self, *batch_ids: str) -> DataFrame:
        if not batch_ids:
            return storage.create_empty_df(self.spark, erp.CHANGE_SCHEMA)
        paths = (join_path(self.folder, "ledger", batch_id) for batch_id in batch_ids)
        return self.spark.read.schema(erp.CHANGE_SCHEMA).parquet(*paths)
