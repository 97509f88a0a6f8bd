"""Catalogue of runnable jobs: every function taking (spark, source_dir)."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

JOB_MODULES = ["sparkdim.plans.actors", "sparkdim.plans.players", "sparkdim.plans.web",
               "sparkdim.plans.deliveries", "sparkdim.plans.games", "sparkdim.plans.models", "sparkdim.plans.graph",
               "sparkdim.plans.quality", "sparkdim.plans.warehouse", "sparkdim.streaming.web_streams"]


def catalogue() -> dict[str, Callable]:
    """Job name to function: public functions taking (spark, source_dir), the rest optional."""
    jobs = {}
    for mod_name in JOB_MODULES:
        mod = importlib.import_module(mod_name)
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] != ["spark", "source_dir"]:
                continue
            if all(p.default is not inspect.Parameter.empty for p in params[2:]):
                jobs[name] = fn
    return jobs
