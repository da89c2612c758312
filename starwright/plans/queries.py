"""The warehouse jobs by name: every public function of the job modules that takes ``(spark, sources_dir)``."""

from __future__ import annotations

import inspect

from starwright.plans import (
    analysis,
    baskets,
    catalog,
    checks,
    customers,
    demand,
    hygiene,
)
from starwright.streaming import loads as streams

_MODULES = (analysis, baskets, customers, demand, hygiene, checks, catalog, streams,)

ALL = {name: job for module in _MODULES for name, job in vars(module).items()
       if inspect.isfunction(job) and job.__module__ == module.__name__ and not name.startswith("_")
       and list(inspect.signature(job).parameters)[:2] == ["spark", "sources_dir"]}
