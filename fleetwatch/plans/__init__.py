"""End-to-end jobs built from the operators: the monitoring run, history
backfill and the export run."""
