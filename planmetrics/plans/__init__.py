"""Composed jobs: the operator report and its variants, ingestion with quarantine, operator rosters."""
