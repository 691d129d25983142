"""Registry of all jobs that return a single DataFrame, keyed by name."""

from collections.abc import Callable
from inspect import isfunction, signature

from pyspark.sql import DataFrame

from funnelbook import streaming
from funnelbook.plans import (
    deals,
    estimates,
    firms,
    history,
    ledger,
    loads,
    matrix,
    models,
    profiling,
    sharing,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        matrix,
        profiling,
        ledger,
        deals,
        history,
        loads,
        sharing,
        firms,
        estimates,
        models,
        streaming,
    )
    for name in module.__all__
    if isfunction(job := getattr(module, name))
    and signature(job).return_annotation is DataFrame
}
