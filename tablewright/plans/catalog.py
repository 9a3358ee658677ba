"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from importlib import import_module

from tablewright.plans.common import Job

GROUPS = (
    "checking",
    "loading",
    "changing",
    "history",
    "repairing",
    "profiling",
    "querying",
    "reporting",
    "exporting",
    "streams",
)


def get_group_jobs(group: str) -> dict[str, Job]:
    """Return a group's jobs: the public functions defined in its ``jobs`` module."""
    module = import_module(f"tablewright.plans.{group}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs from all groups, keyed by name."""
    return {
        name: job for group in GROUPS for name, job in get_group_jobs(group).items()
    }


def writes_tables(job: Job) -> bool:
    """Return whether ``job`` accepts an ``out_dir`` parameter."""
    return "out_dir" in inspect.signature(job).parameters
