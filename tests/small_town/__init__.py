"""Four synthetic snapshots and hand-computed expected output for every silver and gold table."""

from __future__ import annotations

import json
from pathlib import Path

from tests.builders import response

_FIXTURE_DIR = Path(__file__).parent

RESPONSES = [
    response(index, path.read_text(), dataset=path.stem.split("_")[0])
    for index, path in enumerate(sorted(_FIXTURE_DIR.glob("*_?.json")))
] + [
    response(10, '{"error": {"code": 400}}'),
    response(11, '{"features": [{"attributes": {"City": "Alder"}}]}', status_code=503),
    response(
        12, '{"features": [{"attributes": {"City": "Alder"}}]}', dataset="standards"
    ),
]

# Timestamps are stored as strings, in the format produced by Spark's cast to string.
EXPECTED = json.loads((_FIXTURE_DIR / "expected.json").read_text())
