"""Small tables built by the tests: seven sensor readings and their CSV lines."""

from __future__ import annotations

import os

import pandas as pd

# Seven made-up readings in arrival order (seq), as in a small sensor CSV file.
READINGS = [
    (1, "sensor_1", 1547718199, 35.8),
    (2, "sensor_6", 1547718201, 15.4),
    (3, "sensor_7", 1547718202, 6.7),
    (4, "sensor_10", 1547718205, 38.1),
    (5, "sensor_1", 1547718207, 36.3),
    (6, "sensor_1", 1547718209, 32.8),
    (7, "sensor_1", 1547718212, 37.1),
]


def lines():
    return [(seq, "in/sensor.csv", f"{i},{t},{v}") for seq, i, t, v in READINGS]


def write_tables(folder: str, readings=None, sensor_lines=None, text=None, sensor_temp=None) -> str:
    """Write the given rows as ``<name>.parquet`` files in ``folder``."""
    os.makedirs(folder, exist_ok=True)
    rs = readings if readings is not None else READINGS
    pd.DataFrame(rs, columns=["seq", "id", "timestamp", "temperature"]).astype(
        {"seq": "int64", "timestamp": "Int64", "temperature": "float64"}
    ).to_parquet(f"{folder}/sensor_readings.parquet", index=False)
    ls = sensor_lines if sensor_lines is not None else lines()
    pd.DataFrame(ls, columns=["line_id", "source", "value"]).to_parquet(
        f"{folder}/sensor_lines.parquet", index=False)
    tx = text if text is not None else [(0, "doc", "hello word")]
    pd.DataFrame(tx, columns=["line_no", "doc", "value"]).to_parquet(
        f"{folder}/text_lines.parquet", index=False)
    st = sensor_temp if sensor_temp is not None else [("sensor_1", 1.0), ("retired", None)]
    pd.DataFrame(st, columns=["id", "temp"]).to_parquet(f"{folder}/sensor_temp.parquet", index=False)
    return folder
