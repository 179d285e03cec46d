"""Sources: reading landed shop tables and typed shop sources, CSV and workbook ingest,
catalog refresh and date extracts."""
