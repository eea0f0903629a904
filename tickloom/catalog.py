"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickloom.plans import (
    application,
    audits,
    bars,
    charts,
    feed,
    models,
    news,
    pairs,
    ratios,
    streams,
    studies,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        application,
        feed,
        bars,
        ratios,
        charts,
        streams,
        studies,
        pairs,
        audits,
        news,
        models,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_job_description(name: str) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(JOBS[name]).splitlines()[0]


def accepts_out_dir(name: str) -> bool:
    """Return whether the job accepts an `out_dir` parameter for persisting its tables."""
    return "out_dir" in inspect.signature(JOBS[name]).parameters
