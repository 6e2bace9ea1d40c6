"""End-to-end jobs built from the operators: ingestion, training, scoring and table maintenance."""
