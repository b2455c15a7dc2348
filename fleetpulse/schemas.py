"""Schema definitions for the input tables and the stored tables shared across jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

CHANNELS = (0, 1, 2, 3)
TRACES = tuple(f"trace_{channel}" for channel in CHANNELS)
POWERS = tuple(f"powers_{channel}" for channel in CHANNELS)
METRICS = ("temperature", "voltage")
FACT_KEY = ("datetime", "du_id")

# Durations are exact to the microsecond.
SECONDS_TYPE = "decimal(20,6)"


@dataclass(frozen=True)
class Schema:
    """A table's columns, constraints and storage layout.

    `dated_by` names the timestamp column whose UTC date partitions the stored table, and `split_by`
    a partition column that precedes the date. To limit how much of a date a change rewrites, the table
    can be `bucketed` by device and sub-partitioned `hourly` on rewrite. Key columns are always required.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    dated_by: str | None = None
    split_by: str | None = None
    bucketed: bool = False
    hourly: bool = False

    @property
    def keyed_by_name(self) -> bool:
        """Whether rows are looked up by a string in the first key column, for which a Bloom filter is stored."""
        return (
            bool(self.key)
            and not self.dated_by
            and self.columns[self.key[0]] == "string"
        )

    @property
    def ddl(self) -> str:
        return ddl(self.columns)

    def named(self, name: str, **overrides) -> "Schema":
        """Return a copy of this schema with a new table name and optional field overrides."""
        return replace(self, name=name, **overrides)


def ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


SAMPLE_FIELDS = {
    "du_id": "bigint",
    "ts": "timestamp",
    "temperature": "double",
    "voltage": "double",
    **dict.fromkeys(TRACES, "array<double>"),
}

DEVICES = Schema(
    "devices",
    {
        "du_id": "bigint",
        "longitude": "double",
        "latitude": "double",
        "altitude": "double",
    },
    key=("du_id",),
    required=("longitude", "latitude"),
)

FREQUENCY_AXES = Schema(
    "frequency_axes",
    {"len": "bigint", "freq": "array<double>"},
    key=("len",),
    required=("freq",),
)

MEASUREMENTS = Schema(
    "measurements",
    {
        "datetime": "timestamp",
        "du_id": "bigint",
        "temperature": "double",
        "voltage": "double",
        "weight": "int",
        "uptime": SECONDS_TYPE,
        "ts_list": "array<bigint>",
    },
    key=FACT_KEY,
    dated_by="datetime",
    bucketed=True,
    hourly=True,
)

SPECTRA = Schema(
    "spectra",
    {
        "datetime": "timestamp",
        "du_id": "bigint",
        "len": "bigint",
        **dict.fromkeys(POWERS, "array<double>"),
        "weight": "int",
        "ts_list": "array<bigint>",
    },
    key=FACT_KEY,
    required=("len",),
    dated_by="datetime",
    bucketed=True,
    hourly=True,
)

LEDGER = Schema(
    "ledger",
    {"filename": "string", "date_record": "timestamp"},
    key=("filename",),
    required=("date_record",),
)

CORE_TABLES = (DEVICES, FREQUENCY_AXES, LEDGER, MEASUREMENTS, SPECTRA)

REJECTS = Schema(
    "rejects",
    {
        "path": "string",
        "logged_at": "timestamp",
        "status": "string",
        "message": "string",
    },
    key=("path",),
    split_by="status",
)

RAW_SAMPLES = Schema(
    "raw_samples",
    {
        "filename": "string",
        "entry_no": "bigint",
        **SAMPLE_FIELDS,
        "received_at": "timestamp",
    },
)

RAW_FILES = Schema(
    "raw_files", {"path": "string", "modified_at": "timestamp", "content": "binary"}
)

FILE_EVENTS = Schema(
    "file_events",
    {
        "seen_at": "timestamp",
        "event_type": "string",
        "src_path": "string",
        "dest_path": "string",
        "is_directory": "boolean",
    },
)

LISTINGS = Schema(
    "listings", {"path": "string", "observed_at": "timestamp", "size": "bigint"}
)

WATCHER_LOGS = Schema("watcher_logs", {"log_name": "string", "line": "string"})

REGISTRY_LINES = Schema("registry_lines", {"batch_id": "bigint", "line": "string"})
