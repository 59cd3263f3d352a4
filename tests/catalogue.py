"""Map each job to the reference SQL that defines its expected result."""

import importlib
import importlib.util
import inspect

from tailback.cli import discover_jobs

JOBS = discover_jobs()


def _find_reference_sql(name, job):
    module_name = f"{job.__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


REFERENCE_SQL = {
    name: sql for name, job in JOBS.items() if (sql := _find_reference_sql(name, job))
}
STREAMING_JOBS = [
    name
    for name in REFERENCE_SQL
    if "schedule" in inspect.signature(JOBS[name]).parameters
]
