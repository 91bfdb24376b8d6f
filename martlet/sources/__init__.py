"""Sources and sinks: export tables, landing folders, CSV, raw tables."""

from martlet.sources.exports import EXPORT_SCHEMAS, EXPORT_TABLES, read_export, read_exports
from martlet.sources.landing import (ingestion_summary, land_snapshot, load_raw, raw_sources,
                                     read_csv, read_text_csv, source_manifest, write_table)

__all__ = ["EXPORT_SCHEMAS", "EXPORT_TABLES", "read_export", "read_exports", "source_manifest",
           "land_snapshot", "read_csv", "read_text_csv", "load_raw", "raw_sources",
           "write_table", "ingestion_summary"]
