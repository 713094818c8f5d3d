"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file reads the input tables as views named after them.
``{{decoded_events}}`` and ``{{player_events}}`` mark where the shared
fragments (topic decoding, player-event derivation) are spliced in. Run
stamps cannot be reproduced, so stamp columns are NULL in these queries.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_FRAGMENTS = {"decoded_events": "decoded_events.sql", "player_events": "player_events_fragment.sql"}


def _fragment(file: str) -> str:
    lines = (_HERE / file).read_text().splitlines()
    return "\n".join(line for line in lines if not line.startswith("--"))


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    skip = set(_FRAGMENTS.values())
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.name not in skip)


def reference_sql(name: str) -> str:
    """The complete reference SQL of ``name``, fragments spliced in."""
    text = (_HERE / f"{name}.sql").read_text()
    for marker, file in _FRAGMENTS.items():
        text = text.replace("{{" + marker + "}}", _fragment(file))
    return text
