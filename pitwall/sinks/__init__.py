"""Writers: path, partitioned path, catalog table, headed CSV export."""

from pitwall.sinks.writers import (
    SINK_KINDS,
    export_csv,
    register_table,
    replace_partitions,
    replace_table_if_rows,
    write,
    write_partitioned,
    write_path,
    write_table,
)

__all__ = ["SINK_KINDS", "export_csv", "register_table", "replace_partitions", "replace_table_if_rows", "write",
           "write_partitioned", "write_path", "write_table"]
