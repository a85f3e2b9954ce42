"""Table writers with the file layouts the lake promises."""

from complake.sinks.tables import (
    append_days,
    append_partitions,
    replace_days,
    replace_partitions,
    write_by_date_id,
    write_by_month,
    write_by_state,
    write_partitions,
    write_single_file,
    write_table,
)

__all__ = [
    "append_days",
    "append_partitions",
    "replace_days",
    "replace_partitions",
    "write_by_date_id",
    "write_by_month",
    "write_by_state",
    "write_partitions",
    "write_single_file",
    "write_table",
]
