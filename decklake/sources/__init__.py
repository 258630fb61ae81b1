"""Readers and writers at the edges of the pipeline."""
from decklake.sources.tables import (
    latest_pages,
    read_card_array_json,
    read_card_export_json,
    read_catalog,
    read_documents,
    read_documents_json,
    read_pages,
    read_pages_files,
    read_table,
)

__all__ = [
    "latest_pages", "read_card_array_json", "read_card_export_json", "read_catalog", "read_documents",
    "read_documents_json", "read_pages", "read_pages_files", "read_table",
    
]
