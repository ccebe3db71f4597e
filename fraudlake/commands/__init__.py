"""Job entry points. Each command reads from the given paths, runs one job and writes the result."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

# Help text is shared: each option has the same meaning in every command that accepts it.
LOCATION_HELP = {
    "bronze": "location of bronze",
    "checkpoint": "location at which the job saves its progress",
    "gold": "location of the gold table",
    "history": "location of silver's reconstructed history",
    "labelled": "labelled rows: a path ending .parquet, or else CSV with a header",
    "messages": "location of the topic's messages",
    "metrics": "location to which counters and histograms are appended after every batch",
    "model": "location of the forest",
    "models": "location of the logistic model versions",
    "offsets": "location of offset_snapshots rows",
    "output": "location to write to",
    "rejects": "location for the rows that are set aside",
    "requests": "location of score_requests rows",
    "samples": "location of metric_samples rows",
    "silver": "location of the silver table",
    "transactions": "location of card_events rows",
}
OPTION_HELP = {
    **LOCATION_HELP,
    "alert_threshold": "fraud score from which an event is also an alert",
    "allowed_delay_minutes": "how far an event may lie behind its user's newest before it is late",
    "at": "a UTC time, as YYYY-MM-DDTHH:MM",
    "bootstrap_servers": "the brokers, as host:port separated by commas",
    "data_dir": "folder that holds the input tables as <name>.parquet",
    "devices": "the device types to accept",
    "duration_minutes": "how long lag must stay above the threshold",
    "exclude": "columns that are not features, such as ids",
    "input_format": "format of the labelled rows; without it, the ending of their path decides",
    "interval": "keep running, with a batch this often (such as '30 seconds'); without it, stop when caught up",
    "key": "column that identifies a row",
    "label": "boolean column to predict",
    "lag_threshold": "lag, in messages, above which the alert is pending",
    "layout": "bronze as JSON lines from ingest, one object per file, a Parquet log (also compacted), or upgraded",
    "loads_have_ended": "no more silver will come, so close the last period and answer all requests",
    "max_country_length": "most characters that a country may have",
    "max_depth": "most levels that a tree may have",
    "max_messages": "most messages that one batch takes",
    "max_training_rows": "most rows that the trees are fitted on; all rows are still split and scored",
    "memory_minutes": "how long an event id is remembered",
    "message_format": "whether the files are topic_messages tables or have one JSON payload per line",
    "min_country_length": "fewest characters that a country may have",
    "quarantine": "set aside the rows that would fail the quality gate, and go on without them",
    "query": "the query to run; without it, all are listed",
    "retrain_hours": "length of the periods of load time after which a version is trained",
    "root": "folder under which each layer has a folder of its name",
    "run_date": "date to file the snapshot under, as YYYY-MM-DD; today if not given",
    "seed": "seed of every random choice",
    "since": "read only the bronze written on or after this date, as YYYY-MM-DD",
    "skip_known_events": "leave out the events that earlier loads have brought",
    "table_format": "format of silver and gold; 'delta' needs that package",
    "target": "column to predict",
    "test_size": "share of the rows to hold out",
    "topic": "the event topic",
    "trees": "number of trees",
    "velocity_threshold": "most payments within the window that are not yet a burst",
    "version": "model version",
    "window_minutes": "how long a payment counts towards its user's velocity",
}


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by name. Imported functions are excluded."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
