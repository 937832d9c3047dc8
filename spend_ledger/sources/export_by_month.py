"""The nested cost export partitioned by invoice month, used by alert rules and their scan budget checks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_micros

from spend_ledger.session import CONCURRENT_WRITERS_CONF, session_defaults
from spend_ledger.sources.published import PublishedTable
from spend_ledger.sources.tables import Tables, with_month_from_partition


def export_by_month(tables: Tables, folder: str) -> DataFrame:
    """The cost export, such that a filter on `invoice.month` opens only the files of those months.

    An export that is not stored that way is copied under `folder`. Later calls copy only the files that
    have arrived since, unless one that was copied before has changed or gone.
    """
    if tables.is_stored_by_month("cost_export"):
        return tables.read("cost_export")
    target_table = PublishedTable(
        tables.spark, f"{folder}/export_by_month", partition_by="invoice_month"
    )
    previous_metadata = target_table.current().notes
    high_water_mark = previous_metadata.get("newest", -1)
    file_stats = (
        tables.data_files("cost_export")
        .selectExpr(
            "unix_micros(modificationTime) AS landed",
            "xxhash64(path, length, modificationTime) AS mark",
        )
        .selectExpr(
            "coalesce(max(landed), -1) AS newest",
            "coalesce(bit_xor(mark), 0) AS files",
            f"coalesce(bit_xor(mark) FILTER (WHERE landed <= {high_water_mark:d}), 0) AS copied_files",
        )
        .first()
    )
    if file_stats.files != previous_metadata.get("files"):
        modified_at = unix_micros("_metadata.file_modification_time")
        export_df = tables.read("cost_export").filter(modified_at <= file_stats.newest)
        partition_cols = {"invoice_month": col("invoice.month")}
        metadata = {"newest": file_stats.newest, "files": file_stats.files}
        with session_defaults(tables.spark, CONCURRENT_WRITERS_CONF):
            if file_stats.copied_files == previous_metadata.get("files"):
                target_table.append(
                    export_df.filter(modified_at > high_water_mark).withColumns(
                        partition_cols
                    ),
                    metadata,
                )
            else:
                target_table.replace(export_df.withColumns(partition_cols), metadata)
    return with_month_from_partition(target_table.read())
