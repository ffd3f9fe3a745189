"""Test parsing and validation of job settings."""

from datetime import date, datetime

import pytest

from barlake.errors import SettingsError
from barlake.jobs.settings import ReportSettings

MINIMAL_CONFIG = {
    "src_file_extract_date": "2022-03-22",
    "trg_key": "reports/daily_",
    "trg_key_date_format": "%Y%m%d_%H%M%S",
    "trg_format": "parquet",
}


def test_nested_config_matches_flat_config_and_blank_values_are_ignored():
    nested_config = {
        "source": {"src_file_extract_date": date(2022, 3, 22), "src_col_isin": ""},
        "target": {
            name: value
            for name, value in MINIMAL_CONFIG.items()
            if name.startswith("trg_")
        },
        "meta": {"meta_key": "ledger.csv"},
    }
    assert ReportSettings.from_mapping(nested_config) == ReportSettings.from_mapping(
        MINIMAL_CONFIG
    )


@pytest.mark.parametrize("file_format", ["csv", ".csv"])
def test_snapshot_key_has_run_timestamp_and_normalized_extension(file_format):
    settings = ReportSettings.from_mapping(
        {**MINIMAL_CONFIG, "trg_format": file_format}
    )
    assert (
        settings.snapshot_key(datetime(2023, 6, 3, 6, 30, 9))
        == "reports/daily_20230603_063009.csv"
    )


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"trg_key": None}, "missing settings: trg_key"),
        ({"trg_fromat": "csv"}, "unknown settings: trg_fromat"),
        ({"trg_format": "PARQUET"}, "unknown format"),
        ({"src_file_extract_date": "2022-02-30"}, "no real"),
        ({"trg_key_date_format": "yyyyMMdd"}, "time pattern"),
        ({"src_columns": "ISIN"}, "list of names"),
        ({"closing_role": "last_price"}, "role"),
        ({"trg_col_op_price": "price", "trg_col_clos_price": "Price"}, "must differ"),
        ({"trg_col_isin": 7}, "must be text"),
        ({"months_behind": -1}, "months_behind"),
        ({"write_snapshots": False}, "not both false"),
        ({"keep_report_table": "no"}, "true or false"),
    ],
)
def test_rejects_invalid_settings(change, complaint):
    with pytest.raises(SettingsError, match=complaint):
        ReportSettings.from_mapping({**MINIMAL_CONFIG, **change})
