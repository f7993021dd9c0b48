"""The scoring service's request rules on captured calls built here (made up for the test)."""

from __future__ import annotations

import json

import pytest
from windcrest.operators.drift import parse_log_lines

VALID = {"wind_speed": 12.5, "wind_direction": 180.0, "turbulence_intensity": 0.08, "num_turbines": 50}
CALL_DDL = "request_id string, endpoint string, received_at timestamp, body string"


def calls(spark, bodies):
    rows = [(f"r{i}", ep, None, b if isinstance(b, str) else json.dumps(b)) for i, (ep, b) in enumerate(bodies)]
    return spark.createDataFrame(rows, CALL_DDL)


def test_log_line_parsing(spark):
    # Made-up log lines: one good, one truncated, one blank, one with text where a number belongs.
    good = {**VALID, "prediction_kw": 1.5, "model_version": "4", "timestamp": "2026-04-10T01:02:03.123456",
            "request_id": "a", "position": 0}
    lines = spark.createDataFrame(
        [("f", 1, json.dumps(good)), ("f", 2, json.dumps(good)[:40]), ("f", 3, "   "),
         ("f", 4, json.dumps({**good, "wind_speed": "7.0"}))], "log_file string, line_no long, line string")
    rows = {r.line_no: r for r in parse_log_lines(lines).collect()}
    assert set(rows) == {1, 2, 4}
    assert rows[1].well_formed and rows[1].timestamp.microsecond == 123456 and rows[1].position == 0
    assert not rows[2].well_formed and rows[2].prediction_kw is None
    assert rows[4].well_formed and rows[4].wind_speed is None
