"""Finding jobs by name, and the SQL that states what a job returns."""

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

# Every public function of these modules is a job: it takes a session and a data folder.
JOB_MODULES = (
    "flowlens.plans.refresh.jobs",
    "flowlens.plans.flows.jobs",
    "flowlens.plans.economy.jobs",
    "flowlens.plans.charts.jobs",
    "flowlens.plans.ingest.jobs",
    "flowlens.plans.quality.jobs",
    "flowlens.plans.traffic.jobs",
    "flowlens.plans.revisions.jobs",
    "flowlens.plans.estimates.jobs",
    "flowlens.streaming.jobs",
    "flowlens.plans.explore.extracts",
    "flowlens.plans.explore.totals",
    "flowlens.plans.explore.series",
    "flowlens.plans.explore.rankings",
    "flowlens.plans.explore.readings",
    "flowlens.plans.explore.labels",
)


def all_jobs(modules: Sequence[str] = JOB_MODULES) -> dict[str, Job]:
    """Every job of ``modules`` by its name, subject by subject."""
    return {
        name: member
        for module in modules
        for name, member in vars(import_module(module)).items()
        if inspect.isfunction(member)
        and member.__module__ == module
        and not name.startswith("_")
    }


def get_equivalent_sql(job: Job) -> str | None:
    """A DuckDB query over the input tables that returns what ``job`` does with its default arguments.

    ``None`` for jobs whose result is not fixed, such as fitted models.
    """
    package = job.__module__.rpartition(".")[0]
    if package and (query := files(package) / "sql" / f"{job.__name__}.sql").is_file():
        return with_shared_views(query.read_text("utf-8"))
    return None


def with_shared_views(query: str) -> str:
    """``query`` made self-contained, by putting in front of it the cleaned views that such queries build on."""
    views = (files("flowlens.plans") / "shared_views.sql").read_text("utf-8")
    return f"{views}\nSELECT * FROM (\n{query}\n)"
