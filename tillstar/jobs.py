"""Registry of jobs by name. Each takes a SparkSession and a source, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillstar import (
    analysis,
    estimates,
    kpis,
    loading,
    models,
    products,
    quality,
    streaming,
)

Job = Callable[..., DataFrame]

PACKAGES = (loading, kpis, quality, analysis, products, estimates, models, streaming)

JOBS: dict[str, Job] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}
