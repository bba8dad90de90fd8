"""Independent SQL restatements of jobs, used to cross-check them in tests.

Each file ``<job>.sql`` beside this module states what the job of that name returns at
its default parameters, over views named after the snapshot tables.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def job_sql(job: str) -> str:
    return (_HERE / f"{job}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
