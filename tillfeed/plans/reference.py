"""DuckDB reference SQL for jobs whose result SQL can state, read from the ``.sql`` files here.

Each file is named for the job it checks and runs over the feed folder's
tables registered as views under their own names.  DuckDB's regular
expressions let ``.`` match a carriage return, so the files spell out the
JVM's notion of "any character but a line break" as a class.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent / "sql"

#: Jobs that must return the same rows as another one, by the name of that one.
SAME_ROWS = {
    "catalog_compaction": "stream_ingest_upsert",
    "stream_replay_from_earliest": "stream_ingest_upsert",
    "decode_by_layout": "decode_lenient",
}

#: Files that read another job's result, as a view under its name.
BUILT_ON = {"sales_above_suggestion": "price_timeline"}


def by_job() -> dict[str, str]:
    own = {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
    own |= {job: f"WITH {other} AS ({own[other]}) {own[job]}" for job, other in BUILT_ON.items()}
    return own | {job: own[other] for job, other in SAME_ROWS.items()}
