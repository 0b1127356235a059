"""Server-side ingestion: validate sync requests and merge their records into the store tables."""
