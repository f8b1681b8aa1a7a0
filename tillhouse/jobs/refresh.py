"""Resumable full refresh that rebuilds the bronze, silver and gold layers in order.

Each run stores its arguments and the outcome of every stage in `<root>/_runs/<number>`.
"""

import logging
from datetime import UTC, date, datetime

from tillhouse.errors import TillhouseError
from tillhouse.functions.dates import today_utc
from tillhouse.jobs.bronze import ingest_workbooks
from tillhouse.jobs.gold import Progress, build_gold
from tillhouse.jobs.silver import build_silver
from tillhouse.sources.files import Folder
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RUNS_DIR = "_runs"
ARGUMENTS_FILE = "arguments.json"

Report = dict[str, dict[str, int]]


def refresh(
    warehouse: Warehouse,
    source: str,
    run_date: date | None = None,
    on_stored: Progress | None = None,
) -> Report:
    """Rebuild all seven tables from the workbooks in `source`, stopping at the first failure.

    Returns each stage's row counts. `on_stored` is passed to `build_gold`.
    """
    runs_root = warehouse.root / RUNS_DIR
    run_dir = runs_root / f"{_latest_run(runs_root) + 1:06d}"
    arguments = {
        "source": Folder(warehouse.spark, source).absolute(),
        "run_date": (run_date or today_utc()).isoformat(),
    }
    run_dir.write_note(ARGUMENTS_FILE, arguments)
    return _run_stages(warehouse, run_dir, on_stored)


def resume(warehouse: Warehouse) -> Report:
    """Resume the latest refresh from its first unfinished stage, using its saved arguments."""
    runs_root = warehouse.root / RUNS_DIR
    run_dir = runs_root / f"{_latest_run(runs_root):06d}"
    if not run_dir.has(ARGUMENTS_FILE):
        raise TillhouseError(f"there is no refresh to resume in {warehouse.root.path}")
    return _run_stages(warehouse, run_dir)


def _latest_run(runs_root: Folder) -> int:
    return max((int(name) for name in runs_root.names() if name.isdigit()), default=0)


def _run_stages(
    warehouse: Warehouse, run_dir: Folder, on_stored: Progress | None = None
) -> Report:
    arguments = run_dir.read_note(ARGUMENTS_FILE)
    stages = {
        "bronze": lambda: ingest_workbooks(warehouse, arguments["source"]),
        "silver": lambda: build_silver(warehouse),
        "gold": lambda: build_gold(
            warehouse, date.fromisoformat(arguments["run_date"]), on_stored
        ),
    }
    report = {}
    for name, run_stage in stages.items():
        success_marker = f"{name}.finished.json"
        if run_dir.has(success_marker):
            log.info("stage %s is already finished", name)
        else:
            try:
                run_dir.write_note(success_marker, run_stage())
            except Exception as error:
                timestamp = datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f")
                run_dir.write_note(
                    f"{name}.failed-{timestamp}.json", {"error": repr(error)}
                )
                raise
        report[name] = run_dir.read_note(success_marker)
    return report
