"""Raw CSV ingestion: permissive loading, strict loading and schema inference."""
