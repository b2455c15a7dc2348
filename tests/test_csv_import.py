from decimal import Decimal

import pytest
from fleetpulse.schemas import MEASUREMENTS
from fleetpulse.sources.tables import read_table
from tests.support import at, collect_sorted_rows

HEADER = "du_id,datetime,temperature,voltage,weight,uptime,ts_list\n"


def test_csv_import_parses_timezone_offsets_nulls_and_arrays(spark, tmp_path):
    lines = [
        '1,2024-01-01 01:00:00+01,-2.5,,2,60.000001,"{7,NULL}"',
        "2,2024-01-01 00:01:00.5,,12,,,{}",
    ]
    (tmp_path / "measurements.csv").write_text(
        HEADER + "\n".join([*lines, "3,2024-01-01 05:45:00+05:45,,,,,"])
    )
    assert collect_sorted_rows(read_table(spark, str(tmp_path), MEASUREMENTS)) == [
        (at(0), 1, -2.5, None, 2, Decimal("60.000001"), [7, None]),
        (at(0), 3, None, None, None, None, None),
        (at(1, seconds=0.5), 2, None, 12, None, None, []),
    ]
