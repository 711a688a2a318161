"""Small hand-made tables for the tests.  All rows are invented."""

import datetime as dt

from plantpulse import schemas


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def readings(spark, rows, type_="Emission", batch_id=1, landed_at="2024-01-16 00:00:00"):
    """Rows of (ts, plant, tag, value, status), or with a type as a sixth field."""
    full = []
    for r in rows:
        t = r[5] if len(r) > 5 else type_
        full.append((ts(r[0]) if r[0] else None, r[1], t, r[2], r[3], r[4], batch_id,
                     ts(landed_at)))
    return spark.createDataFrame(full, schemas.READINGS)


def master(spark, rows, type_="Emission"):
    """Rows of (tag, sub_type, alert_limit), or with a type as a fourth field."""
    return spark.createDataFrame(
        [(r[3] if len(r) > 3 else type_, r[0], r[1], r[2], None, None) for r in rows],
        schemas.TAG_MASTER)


# The worked example of the health and alarm reports for 2024-01-15.
GOLDEN_MASTER = [("SO2", "Stack", 50.0), ("PH", "Water", None), ("PM", "Ambient", 30.0),
                 ("CO", "Stack", 5.0), ("ASH", "Waste", 10.0), ("NOX", None, 10.0)]

GOLDEN_READINGS = [
    ("2024-01-14 23:50:00", "P0", "SO2", 10.0, "Good"),
    ("2024-01-15 00:00:00", "P0", "SO2", 40.0, "Good"),
    ("2024-01-15 00:10:00", "P0", "SO2", 50.0, "Good"),
    ("2024-01-15 00:20:30", "P0", "SO2", 60.0, "Good"),
    ("2024-01-15 00:30:00", "P0", "SO2", None, "Bad"),
    ("2024-01-15 03:30:00", "P0", "SO2", 70.0, "Bad"),
    ("2024-01-15 08:00:00.900", "P0", "PH", 7.0, "Good"),
    ("2024-01-15 08:01:00.100", "P0", "PH", 99.0, "Good"),
    ("2024-01-15 09:00:00", "P0", "PM", 10.0, "Good"),
    ("2024-01-15 09:04:00", "P1", "PM", 35.0, "Good"),
    ("2024-01-15 09:10:00", "P0", "PM", 20.0, "Good"),
    ("2024-01-15 12:00:00", "P1", "CO", 9.0, "Bad"),
    ("2024-01-15 10:00:00", "P0", "ASH", 20.0, "Good"),
    ("2024-01-15 10:00:00", "P0", "NOX", 20.0, "Good"),
    ("2024-01-15 10:00:00", "P0", "ORPHAN", 20.0, "Good"),
]

DAY = dt.date(2024, 1, 15)
