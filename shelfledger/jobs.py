"""Registry of jobs that can be run by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction, signature
from types import ModuleType

from pyspark.sql import DataFrame

from shelfledger.models import cancellations, ratings, recommendations, segments
from shelfledger.plans import (
    ad_hoc,
    associations,
    data_quality,
    database,
    layouts,
    listing_files,
    listing_reports,
    order_placement,
    report_suite,
    sales_analysis,
    sales_reports,
    table_changes,
)
from shelfledger.streaming import listings, orders, stock

_MODULES = (
    listing_files,
    listing_reports,
    sales_reports,
    report_suite,
    sales_analysis,
    associations,
    ad_hoc,
    data_quality,
    database,
    layouts,
    table_changes,
    order_placement,
    listings,
    orders,
    stock,
    ratings,
    cancellations,
    segments,
    recommendations,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return public functions whose parameters start with ``spark, source``, keyed by name."""
    return {
        name: func
        for module in modules
        for name, func in getmembers(module, isfunction)
        if func.__module__ == module.__name__
        and not name.startswith("_")
        and list(signature(func).parameters)[:2] == ["spark", "source"]
    }


JOBS = discover_jobs(*_MODULES)
