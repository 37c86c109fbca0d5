"""Medallion layers: Bronze ingestion, Silver publishing, Gold publishing, audit."""
