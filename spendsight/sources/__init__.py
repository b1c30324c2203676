"""Table schemas, readers, validation, workbook ingestion and star storage."""
