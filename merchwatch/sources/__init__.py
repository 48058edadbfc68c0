"""Input readers, declared schemas and report sinks."""

from merchwatch.sources.readers import (
    Inputs,
    MissingColumnError,
    conform,
    read_csv_table,
    read_inputs,
    read_table,
)

__all__ = [
    "Inputs",
    "MissingColumnError",
    "conform",
    "read_csv_table",
    "read_inputs",
    "read_table",
]
