"""Declared schemas, data-set loaders, CSV reading and versioned table writes."""
from coursepulse.sources.dataset import (
    MissingColumnError,
    bind_schema,
    dataset_inventory,
    load_course_dataset,
    load_csv_outcomes,
    load_table,
    read_csv_inferred,
    read_csv_table,
    write_csv_table,
)
from coursepulse.sources.schemas import CONCEPT_FLAGS, SCHEMAS, TABLE_NAMES
from coursepulse.sources.tables import latest_version_path, read_table, write_table_version

__all__ = [
    "CONCEPT_FLAGS",
    "MissingColumnError",
    "SCHEMAS",
    "TABLE_NAMES",
    "bind_schema",
    "dataset_inventory",
    "latest_version_path",
    "load_course_dataset",
    "load_csv_outcomes",
    "load_table",
    "read_csv_inferred",
    "read_csv_table",
    "read_table",
    "write_csv_table",
    "write_table_version",
]
