"""Ingest a folder of files with an unknown schema into Bronze, Silver and Gold tables on Spark."""

from lakesmelt.config import RunConfig
from lakesmelt.errors import ConfigError, LakesmeltError, SchemaError, SourceError
from lakesmelt.operators.gold import numeric_summary
from lakesmelt.operators.silver import to_silver
from lakesmelt.plans.launch import Launch, LaunchRefused, launch, launch_from_record
from lakesmelt.plans.many import run_many
from lakesmelt.plans.run import RunSummary, ingest, run_layers, tables_of
from lakesmelt.plans.trial import TrialReport, trial_run
from lakesmelt.sources.folder import DiscoveryRecord, discover
from lakesmelt.tables.bronze import read_bronze

__all__ = [
    "ConfigError",
    "DiscoveryRecord",
    "LakesmeltError",
    "Launch",
    "LaunchRefused",
    "RunConfig",
    "RunSummary",
    "SchemaError",
    "SourceError",
    "TrialReport",
    "discover",
    "ingest",
    "launch",
    "launch_from_record",
    "numeric_summary",
    "read_bronze",
    "run_layers",
    "run_many",
    "tables_of",
    "to_silver",
    "trial_run",
]
