"""Orchestration of sources, operators and tables into end-to-end pipeline runs."""
