"""Builders for small test tables. All rows, including the corrupted ones, are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wearcast.columns import SENSORS

NAN = float("nan")
START_TIME = datetime(2024, 1, 1)

_ID = pa.int64()
_TEXT = pa.string()
_REAL = pa.float64()
_INT = pa.int32()
_TIMESTAMP = pa.timestamp("us")
_READING_FIELDS = {
    "reading_id": _ID,
    "ts": _TIMESTAMP,
    "machine_id": _ID,
    "machine_type": _TEXT,
    "operating_mode": _TEXT,
    **dict.fromkeys(SENSORS, _REAL),
    "failure_within_24h": _INT,
    "failure_type": _TEXT,
    "estimated_repair_cost": _REAL,
}
_SCORE_FIELDS = {"failure_within_24h": _INT, "probability": _REAL}
_NODE_FIELDS = {
    "feature": _TEXT,
    "cut": _REAL,
    "low_child": _INT,
    "high_child": _INT,
    "probability": _REAL,
}
SCHEMAS = {
    "readings": _READING_FIELDS,
    "holdout_readings": _READING_FIELDS,
    "export_lines": {"file_name": _TEXT, "line_no": _ID, "raw_line": _TEXT},
    "predict_requests": {
        "request_id": _ID,
        "sent_at": _TIMESTAMP,
        "machine_id": _ID,
        "payload": _TEXT,
    },
    "batch_requests": {"batch_id": _ID, "sent_at": _TIMESTAMP, "payload": _TEXT},
    "model_scores": {"sample_id": _ID, "model_name": _TEXT, **_SCORE_FIELDS},
    "cv_scores": {"sample_id": _ID, "model_name": _TEXT, "fold": _INT, **_SCORE_FIELDS},
    "served_features": {
        "feature": _TEXT,
        "slot": _ID,
        **dict.fromkeys(("fill_value", "center", "spread", "importance"), _REAL),
    },
    "served_trees": {"tree_id": _ID, "nodes": pa.list_(pa.struct(_NODE_FIELDS))},
}


def table(name: str, rows: list) -> pa.Table:
    """Build an Arrow table with the named schema from dicts, or from tuples in column order."""
    records = [
        row if isinstance(row, dict) else dict(zip(SCHEMAS[name], row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(SCHEMAS[name]))


def write_tables(folder: Path, **tables: list) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def append_table_file(folder: Path, name: str, rows: list) -> str:
    """Append a Parquet part file to a table stored as a directory."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table(name, rows), table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )
    return str(folder)


def record(**overrides) -> dict:
    """Return a machine record with valid defaults and the given overrides."""
    sensor_values = dict(
        zip(SENSORS, (1.5, 50.0, 6.0, 25.0, 1000.0, 100.0, 20.0, 80.0))
    )
    return {
        **sensor_values,
        "machine_type": "Pump",
        "operating_mode": "normal",
        **overrides,
    }


def payload(*omitted_fields: str, **overrides) -> str:
    return json.dumps(
        {
            key: value
            for key, value in record(**overrides).items()
            if key not in omitted_fields
        }
    )


def batch(*elements: str) -> str:
    return '{"machines": [' + ", ".join(elements) + "]}"


def make_reading(reading_id: int, label: int = 0, **overrides) -> dict:
    return {
        "reading_id": reading_id,
        "ts": START_TIME + timedelta(hours=reading_id % 8000),
        "machine_id": 1,
        **record(),
        "failure_within_24h": label,
        "failure_type": "thermal" if label else "none",
        "estimated_repair_cost": 500.0 * label,
        **overrides,
    }


def make_csv_line(**overrides: str) -> str:
    fields = {"ts": "2024-03-01 10:00:00", "machine_id": 7}
    fields |= dict.fromkeys(["machine_type", "operating_mode"])
    fields |= {**record(), "label": 0, "failure_type": "none", "cost": 0.0, **overrides}
    return ",".join(map(str, fields.values()))


# Synthetic export lines with their expected status or rejection reason.
CSV_CASES = [
    ("timestamp,machine_id,machine_type", "skipped"),
    ('"timestamp","machine_id"', "skipped"),
    ("timestamp", "skipped"),
    ("", "skipped"),
    (None, "skipped"),
    (make_csv_line(), "loaded"),
    (make_csv_line(), "loaded"),
    (
        make_csv_line(machine_type='"Press, 40"" bed"', operating_mode=" idle\\"),
        "loaded",
    ),
    (
        make_csv_line(machine_type='"NA"', rpm="NaN", rul_hours='""', cost="null"),
        "loaded",
    ),
    (
        make_csv_line(ts="2024-09-08 00:30:00", machine_id="-3", rpm="+1e3", cost=".5"),
        "loaded",
    ),
    (
        make_csv_line(
            ts='"2024-02-29 23:59:59"', machine_type="Étuve", rpm="-5.", label="1"
        ),
        "loaded",
    ),
    (" ", "malformed_line"),
    ("timestamps,machine_id", "malformed_line"),
    (make_csv_line()[:40], "malformed_line"),
    (make_csv_line() + ",", "malformed_line"),
    (",".join([make_csv_line()] * 2000), "malformed_line"),
    (make_csv_line().replace(",", ";"), "malformed_line"),
    (make_csv_line(rpm="1000,5"), "malformed_line"),
    (make_csv_line(ts="2023-02-29 10:00:00"), "bad_ts"),
    (make_csv_line(ts="2024-03-01 24:00:00"), "bad_ts"),
    (make_csv_line(ts="2024-03-01 10:00:60"), "bad_ts"),
    (make_csv_line(ts="2024-3-1 10:00:00"), "bad_ts"),
    (make_csv_line(ts="2024-03-01T10:00:00"), "bad_ts"),
    (make_csv_line(ts="NA"), "bad_ts"),
    (make_csv_line(machine_id=""), "bad_machine_id"),
    (make_csv_line(machine_id="7.0"), "bad_machine_id"),
    (make_csv_line(machine_id=str(2**63)), "bad_machine_id"),
    (make_csv_line(label="2"), "bad_failure_within_24h"),
    (make_csv_line(label=""), "bad_failure_within_24h"),
    (make_csv_line(rpm=" 1000"), "bad_rpm"),
    (make_csv_line(rpm="1d"), "bad_rpm"),
    (make_csv_line(rpm="nan"), "bad_rpm"),
    (make_csv_line(rpm="Infinity"), "bad_rpm"),
    (make_csv_line(rpm="1e999"), "bad_rpm"),
    (make_csv_line(rpm="١٢"), "bad_rpm"),
    (make_csv_line() + "\r", "bad_estimated_repair_cost"),
]

# Synthetic payloads with their expected validation errors.
MALFORMED_ERRORS = ["payload:malformed"]
PAYLOAD_CASES = [
    (payload(), []),
    (f"\n {payload()}\t", []),
    (payload("rpm", "pressure_level", current_phase_avg=None), []),
    (payload("rpm", vibration_rms=0.0, rul_hours=5), []),
    (payload(vibration_rms=15, ambient_temp=-20, rpm=0, rul_hours=0), []),
    (payload(vibration_rms="2.5", rpm="+1.2e3", rul_hours=".5"), []),
    (
        payload(
            note='a "quoted" \\ {text} ' * 600, extra={"rpm": -1, "list": [{}, "x"]}
        ),
        [],
    ),
    ('{"rpm": -1, "machine_type": {"a": 1, "a": 2}, ' + payload()[1:], []),
    (payload().replace("Pump", "\\u0050ump").replace("rpm", "\\u0072pm"), []),
    (payload()[:-1] + ', "rul_hours": null}', ["rul_hours:missing"]),
    (payload("machine_type", MACHINE_TYPE="CNC"), ["machine_type:missing"]),
    (payload(vibration_rms=15.000001), ["vibration_rms:out_of_range"]),
    (payload(rpm=10**30), ["rpm:out_of_range"]),
    (payload(rpm=True), ["rpm:not_number"]),
    (payload(rpm=[5]), ["rpm:not_number"]),
    (payload(rpm=""), ["rpm:not_number"]),
    (payload(rpm=" 5"), ["rpm:not_number"]),
    (payload(rpm="5\n"), ["rpm:not_number"]),
    (payload(rpm="~5"), ["rpm:not_number"]),
    (payload(rpm="NaN"), ["rpm:not_number"]),
    (payload(rpm="Infinity"), ["rpm:not_number"]),
    (payload(machine_type=5), ["machine_type:unknown_value"]),
    (payload(machine_type=["CNC"]), ["machine_type:unknown_value"]),
    (
        payload("vibration_rms", operating_mode="PEAK", ambient_temp="warm"),
        [
            "ambient_temp:not_number",
            "operating_mode:unknown_value",
            "vibration_rms:missing",
        ],
    ),
    (None, MALFORMED_ERRORS),
    ("", MALFORMED_ERRORS),
    ("null", MALFORMED_ERRORS),
    ("7", MALFORMED_ERRORS),
    ('""', MALFORMED_ERRORS),
    (json.dumps(payload()), MALFORMED_ERRORS),
    (f"[{payload()}]", MALFORMED_ERRORS),
    (payload()[:-1], MALFORMED_ERRORS),
    (payload()[:-1] + ",}", MALFORMED_ERRORS),
    (payload() + " trailing", MALFORMED_ERRORS),
    (payload() + "]}", MALFORMED_ERRORS),
    (payload() + ',{"end":true}]}', MALFORMED_ERRORS),
    (payload() + "," + payload(), MALFORMED_ERRORS),
    (payload().replace('"', "'"), MALFORMED_ERRORS),
    (payload(rpm=NAN), MALFORMED_ERRORS),
    (payload().replace("1000.0", "01000"), MALFORMED_ERRORS),
    (payload().replace("Pump", "\\xPump"), MALFORMED_ERRORS),
    (payload(note="TAB").replace("TAB", "\t"), MALFORMED_ERRORS),
]

# Synthetic batches with their expected status, total element count and invalid element count.
BATCH_CASES = [
    (batch(payload(), payload(), payload("rpm")), "scored", 3, 0),
    (batch(*(payload(rul_hours=n % 100) for n in range(1500))), "scored", 1500, 0),
    (batch(), "scored", 0, 0),
    ('{"machines": 3, ' + batch(payload())[1:], "scored", 1, 0),
    (batch(payload(), payload(rpm=-1, machine_type="5")), "invalid", 2, 1),
    (batch(payload(machine_type=5)), "invalid", 1, 1),
    (batch("null", "3", '"x"', "{}", f"[{payload()}]", payload()), "invalid", 6, 5),
    (batch(json.dumps(payload())), "invalid", 1, 1),
    (None, "malformed", None, None),
    ("{}", "malformed", None, None),
    ('{"machines": null}', "malformed", None, None),
    ('{"Machines": []}', "malformed", None, None),
    ('{"machines": "[]"}', "malformed", None, None),
    ('{"machines": ' + payload() + "}", "malformed", None, None),
    (batch(payload())[:-1], "malformed", None, None),
    (f"[{batch()}]", "malformed", None, None),
]


def make_stump(
    feature: str, threshold: float, low_leaf_prob: float, high_leaf_prob: float
) -> list[dict]:
    """Build a single-split decision tree with its leaves stored in reverse order."""
    root = {"feature": feature, "cut": threshold, "low_child": 2, "high_child": 1}
    return [root, {"probability": high_leaf_prob}, {"probability": low_leaf_prob}]


SERVED_MODEL = {
    "served_features": [
        ("machine_type_Robotic Arm", 5, 1.0, 0.0, 1.0, 0.01),
        ("rul_hours", 0, 70.0, 50.0, 20.0, 0.41236),
        ("vibration_per_rpm", 1, 0.0015, 0.001, 0.0013, 0.2),
        ("rpm", 2, 900.0, 1000.0, 300.0, 0.01),
        ("maintenance_stress", 3, 5.0, 5.0, 1.1, -0.5),
        ("operating_mode_peak", 4, 0.0, 0.25, 0.5, 0.01),
    ],
    "served_trees": [
        (9, make_stump("rul_hours", -1.5, 0.99131, 0.01713)),
        (2, make_stump("vibration_per_rpm", 2.0, 0.00317, 0.97113)),
        (4, make_stump("machine_type_Robotic Arm", 0.5, 0.01219, 0.93171)),
        (5, [{"probability": 0.13112}]),
    ],
}


def edge_case_readings(ids: range, machine_types: list) -> list[dict]:
    """Generate readings with missing values, ties, outliers, and constant and all-missing sensors.

    A third of the rows are duplicates that differ only in ``reading_id``.
    """
    rng = random.Random(ids.start)

    def maybe_corrupt(value: float, *edge_values) -> float | None:
        return rng.choice([None, NAN, *edge_values]) if rng.random() < 0.15 else value

    def make_random_reading(reading_id: int) -> dict:
        label = int(rng.random() < 0.2)
        return make_reading(
            reading_id,
            label,
            ts=START_TIME
            + timedelta(days=rng.randrange(366), microseconds=rng.choice([0, -1])),
            machine_id=rng.choice([-5, 2, 10, 100, 2**40]),
            machine_type=rng.choice(machine_types),
            operating_mode=rng.choice(["idle", "normal", "peak", "PEAK", None]),
            vibration_rms=maybe_corrupt(rng.lognormvariate(label, 0.5), 0.0, 1e4),
            temperature_motor=maybe_corrupt(
                float(rng.randrange(60, 75) + 5 * label), -0.0
            ),
            current_phase_avg=maybe_corrupt(0.1),
            pressure_level=rng.choice([None, NAN]),
            rpm=maybe_corrupt(rng.uniform(300, 2000), 0.0, 0.5, -3.0),
            hours_since_maintenance=maybe_corrupt(
                rng.uniform(0, 800), -1.0, -0.5, -9.0, 400.0
            ),
            ambient_temp=None if label else rng.gauss(0, 10),
            rul_hours=maybe_corrupt(rng.expovariate(0.1 if label else 0.01), 20.0),
            failure_type=rng.choice(["none", "None", None]) if not label else "thermal",
            estimated_repair_cost=maybe_corrupt(700.0 * label, -0.0),
        )

    duplicate = make_reading(
        0, 1, current_phase_avg=0.1, pressure_level=None, ambient_temp=None
    )
    return [
        make_random_reading(i) if n % 3 else {**duplicate, "reading_id": i}
        for n, i in enumerate(ids)
    ]


def edge_case_scores() -> list[tuple]:
    """Generate (model, label, probability) rows with ties, grid values, near-ties and missing classes."""
    rng = random.Random(3)
    labels = [int(rng.random() < 0.3) for _ in range(400)]
    models = {
        "smooth": lambda y: rng.betavariate(1 + 2 * y, 2),
        "Smooth ": lambda y: rng.choice([None, rng.random()]),
        "on the grid": lambda y: rng.randrange(10 * y, 101) / 100,
        "crowded": lambda y: 0.5 + 1e-12 * rng.gauss(y, 1),
        "extreme": lambda y: rng.choice([0.0, 1e-300 * rng.random(), float(y)]),
        "constant": lambda y: 0.01,
        "never scored": lambda y: None,
        "only healthy": lambda y: None if y else rng.random(),
        "only failing": lambda y: rng.random() if y else None,
    }
    return [
        (name, label, score(label))
        for name, score in models.items()
        for label in labels
    ]


def edge_case_tables() -> dict[str, list]:
    machine_types = [
        "CNC",
        "cnc",
        "Pump ",
        "Robotic Arm",
        "",
        "Étuve",
        "Ａ",
        "\U0001f527",
        "a'b`",
        None,
    ]
    requests = [
        (n, START_TIME + timedelta(hours=n % 3), [1, 2, None][n % 4 % 3], text)
        for n, (text, _) in enumerate(PAYLOAD_CASES)
    ]
    batches = [(n, START_TIME, text) for n, (text, *_) in enumerate(BATCH_CASES)]
    file_names = ("выгрузка_" * 22 + ".csv", "_dépôt 1/a+b=100%*.csv", "")
    scores = list(enumerate(edge_case_scores()))
    return {
        "readings": edge_case_readings(range(-300, 3900, 7), machine_types),
        "holdout_readings": edge_case_readings(
            range(2**40, 2**40 + 200), [*machine_types, "Conveyor"]
        ),
        "export_lines": [
            *(
                (name, n, line)
                for name in file_names
                for n, (line, _) in enumerate(CSV_CASES, start=1)
            ),
            ("blank.csv", 1, None),
        ],
        "predict_requests": requests + requests[::3],
        "batch_requests": batches + batches[::2],
        "model_scores": [(n, *score) for n, score in scores],
        "cv_scores": [
            (n, name, n % 5 + 1, *rest) for n, (name, *rest) in scores if n > 400
        ],
        **SERVED_MODEL,
    }


def minimal_tables() -> dict[str, list]:
    """Return one row per data table, with a single class and nulls in the nullable columns."""
    reading = {
        "reading_id": 1,
        "ts": START_TIME,
        "machine_id": 1,
        "failure_within_24h": 1,
    }
    return {
        "readings": [reading],
        "holdout_readings": [{**reading, "failure_within_24h": 0}],
        "export_lines": [("only.csv", 1, None)],
        "predict_requests": [(1, START_TIME, None, None)],
        "batch_requests": [(1, START_TIME, None)],
        "model_scores": [(1, "only", 0, 1.0)],
        "cv_scores": [(1, "other", 1, 1, 0.0)],
        **SERVED_MODEL,
    }


def empty_tables() -> dict[str, list]:
    return {**{name: [] for name in SCHEMAS}, **SERVED_MODEL}


def learnable_readings(ids: range) -> list[dict]:
    """Generate readings with predictive features, a 1-in-6 failure rate and a few trailing edge cases."""
    rng = random.Random(ids.start)

    def make_random_reading(reading_id: int) -> dict:
        label = int(rng.random() < 1 / 6)
        return make_reading(
            reading_id,
            label,
            machine_id=reading_id % 4,
            machine_type=rng.choice(["CNC", "Pump", "Robotic Arm"]),
            operating_mode=rng.choice(["idle", "peak"]),
            vibration_rms=rng.lognormvariate(0.5 * label, 0.4),
            temperature_motor=rng.gauss(55 + 10 * label, 8),
            pressure_level=rng.gauss(25, 3),
            rpm=rng.uniform(300, 2000),
            hours_since_maintenance=rng.uniform(0, 800),
            rul_hours=rng.uniform(0, 30) if label else rng.uniform(25, 200),
        )

    n_edge_cases = len(ids) // 40
    edge_cases = edge_case_readings(ids[-n_edge_cases:], ["CNC", "cnc", "Étuve", None])
    return [*map(make_random_reading, ids[:-n_edge_cases]), *edge_cases]


def to_export_lines(file_name: str, readings: list[dict]) -> list[tuple]:
    """Serialize ``readings`` as numbered CSV export lines, including a header."""

    def format_value(value) -> str:
        if isinstance(value, datetime):
            return f"{value:%Y-%m-%d %H:%M:%S}"
        return "NA" if value is None or value is NAN else str(value)

    fields = list(_READING_FIELDS)[1:]
    lines = [",".join(format_value(row[field]) for field in fields) for row in readings]
    header = ",".join(["timestamp", *fields[1:]])
    return [
        (file_name, line_no, line)
        for line_no, line in enumerate([header, *lines], start=1)
    ]


def learnable_tables() -> dict[str, list]:
    history = learnable_readings(range(1200))
    return {
        **edge_case_tables(),
        "readings": history,
        "holdout_readings": learnable_readings(range(5000, 5600)),
        "export_lines": [
            *to_export_lines("history.csv", history),
            ("cut.csv", 1, "2024-03-01 10:"),
        ],
    }
