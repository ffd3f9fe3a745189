"""Report job settings, fully validated before the job reads or writes any data."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import Any

from barlake.errors import SettingsError
from barlake.functions.csv_text import MISSING_VALUES
from barlake.functions.dates import LOOKBACK_MONTHS, TIME_DIRECTIVES
from barlake.operators.ohlcv import PriceColumns
from barlake.schemas import (
    BAR_COLUMNS,
    DAY_DIRECTIVES,
    FORMATS,
    PRICE_COLUMNS,
    REPORT_COLUMNS,
)

# Maps config keys to ReportSettings fields.
_REQUIRED_SETTINGS = {
    "src_file_extract_date": "first_date",
    "trg_key": "snapshot_prefix",
    "trg_key_date_format": "time_pattern",
    "trg_format": "file_format",
}
_OPTIONAL_SETTINGS = {
    "src_columns": "required_columns",
    "src_missing_values": "missing_values",
    "meta_key": "ledger_key",
    "opening_role": "opening_role",
    "closing_role": "closing_role",
    "months_behind": "months_behind",
    "write_snapshots": "write_snapshots",
    "keep_report_table": "keep_report_table",
}
# Config keys that set the source column name for each bar column.
_SOURCE_NAME_SETTINGS = {
    "src_col_isin": "isin",
    "src_col_date": "trade_date",
    "src_col_time": "trade_time",
    "src_col_start_price": "start_price",
    "src_col_max_price": "max_price",
    "src_col_min_price": "min_price",
    "src_col_end_price": "end_price",
    "src_col_traded_vol": "traded_volume",
}
# Config keys that set the output name for each report column.
_OUTPUT_NAME_SETTINGS = {
    "trg_col_isin": "isin",
    "trg_col_date": "trade_date",
    "trg_col_op_price": "opening_price",
    "trg_col_clos_price": "closing_price",
    "trg_col_min_price": "minimum_price",
    "trg_col_max_price": "maximum_price",
    "trg_col_dail_trad_vol": "traded_volume",
    "trg_col_ch_prev_clos": "change_prev_close_pct",
}
_SECTIONS = ("source", "target", "meta")


@dataclass(frozen=True)
class ReportSettings:
    """Input, output and storage settings for a report job.

    Attributes:
        first_date: The first date to report. The preceding day is read only for previous closes.
        snapshot_prefix: The snapshot key prefix, followed by the run timestamp and file extension.
        time_pattern: The format of the run timestamp in the snapshot key.
        file_format: ``csv`` or ``parquet``, with or without a leading dot.
        ledger_key: The ledger path, relative to the target folder.
        required_columns: Source columns that fail the run if missing. Other missing columns are read as null
            from files, whose headers vary, and raise an error for a table.
        source_names: Maps bar columns to source column names, overriding the defaults.
        output_names: Maps report columns to published column names, overriding the defaults.
        opening_role: The bar price column used for the opening price.
        closing_role: The bar price column used for the closing price.
        months_behind: The number of months by which the cutoff date lags the run time.
        write_snapshots: Whether each run publishes its dates as a new snapshot.
        keep_report_table: Whether runs also maintain a cumulative report table covering all dates.
        missing_values: Strings treated as missing values in source files, in addition to empty fields.
    """

    first_date: date
    snapshot_prefix: str = "daily_report_"
    time_pattern: str = "%Y%m%d_%H%M%S"
    file_format: str = "parquet"
    ledger_key: str = "ledger.csv"
    required_columns: tuple[str, ...] = ()
    source_names: Mapping[str, str] = field(default_factory=dict)
    output_names: Mapping[str, str] = field(default_factory=dict)
    opening_role: str = "start_price"
    closing_role: str = "start_price"
    months_behind: int = LOOKBACK_MONTHS
    write_snapshots: bool = True
    keep_report_table: bool = False
    missing_values: tuple[str, ...] = MISSING_VALUES

    def __post_init__(self) -> None:
        errors = [
            message for message, is_valid in self._rules().items() if not is_valid
        ]
        if errors:
            raise SettingsError("; ".join(errors))

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> "ReportSettings":
        """Build settings from a parsed config, either flat or nested under ``source``, ``target`` and ``meta``.

        ``None`` and empty strings are treated as unset.
        """
        flat_config = {
            name: value for name, value in config.items() if name not in _SECTIONS
        }
        for section in _SECTIONS:
            flat_config.update(config.get(section) or {})
        field_mapping = _REQUIRED_SETTINGS | _OPTIONAL_SETTINGS
        if (
            unknown := flat_config.keys()
            - (field_mapping | _SOURCE_NAME_SETTINGS | _OUTPUT_NAME_SETTINGS).keys()
        ):
            raise SettingsError(f"unknown settings: {', '.join(sorted(unknown))}")
        provided = {
            name: value
            for name, value in flat_config.items()
            if value not in (None, "")
        }
        if missing := _REQUIRED_SETTINGS.keys() - provided.keys():
            raise SettingsError(f"missing settings: {', '.join(sorted(missing))}")

        def map_keys(key_mapping: Mapping[str, str]) -> dict[str, Any]:
            return {
                target: provided[name]
                for name, target in key_mapping.items()
                if name in provided
            }

        fields = map_keys(field_mapping)
        fields["first_date"] = _as_date(fields["first_date"])
        fields.update(
            {
                name: tuple(value)
                for name, value in fields.items()
                if isinstance(value, list)
            }
        )
        return cls(
            **fields,
            source_names=map_keys(_SOURCE_NAME_SETTINGS),
            output_names=map_keys(_OUTPUT_NAME_SETTINGS),
        )

    @property
    def roles(self) -> PriceColumns:
        """The bar price columns used for the opening and closing prices."""
        return PriceColumns(self.opening_role, self.closing_role)

    @property
    def extension(self) -> str:
        """The snapshot file extension, including the leading dot."""
        return f".{self.file_format.removeprefix('.')}"

    @property
    def published_names(self) -> list[str]:
        """The report's output column names, in order."""
        return [self.output_names.get(name, name) for name in REPORT_COLUMNS]

    def snapshot_key(self, run_at: datetime) -> str:
        """Build the snapshot key for a run at ``run_at``."""
        timestamp = self.time_pattern
        for directive, (name, width) in TIME_DIRECTIVES.items():
            timestamp = timestamp.replace(
                directive, f"{getattr(run_at, name):0{width}}"
            )
        return f"{self.snapshot_prefix}{timestamp}{self.extension}"

    def _rules(self) -> dict[str, bool]:
        names = self.published_names
        strings = [
            self.snapshot_prefix,
            self.ledger_key,
            *self.source_names.values(),
            *names,
        ]
        return {
            "the first date must be a date": type(self.first_date) is date,
            "keys and column names must be text that is not empty": all(
                isinstance(s, str) and s for s in strings
            ),
            f"the time pattern must hold {', '.join(DAY_DIRECTIVES)}": all(
                directive in str(self.time_pattern) for directive in DAY_DIRECTIVES
            ),
            f"unknown format {self.file_format!r}": str(self.file_format).removeprefix(
                "."
            )
            in FORMATS,
            "the required columns must be a list of names": isinstance(
                self.required_columns, tuple
            ),
            "the missing values must be a list of texts": isinstance(
                self.missing_values, tuple
            )
            and all(isinstance(token, str) for token in self.missing_values),
            f"a role must be one of {', '.join(PRICE_COLUMNS)}": all(
                role in PRICE_COLUMNS for role in (self.opening_role, self.closing_role)
            ),
            "a source name is given for an unknown bar column": set(self.source_names)
            <= set(BAR_COLUMNS),
            "an output name is given for an unknown report column": set(
                self.output_names
            )
            <= set(REPORT_COLUMNS),
            "output names must differ": len({str(name).lower() for name in names})
            == len(names),
            "months_behind must be a whole number from 0": type(self.months_behind)
            is int
            and self.months_behind >= 0,
            "write_snapshots and keep_report_table must be true or false, and not both false": (
                (self.write_snapshots, self.keep_report_table)
                in [(True, True), (True, False), (False, True)]
            ),
        }


def _as_date(value: Any) -> date:
    try:
        return datetime.strptime(str(value), "%Y-%m-%d").date()
    except ValueError:
        raise SettingsError(
            f"the first date {value!r} is no real yyyy-MM-dd date"
        ) from None
