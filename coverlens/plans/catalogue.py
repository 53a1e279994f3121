"""Registry of all jobs, keyed by name."""

from coverlens.plans import (
    forecasting,
    loading,
    marts,
    modelling,
    preparation,
    profiling,
    sales,
    similarity,
    streams,
)

_JOB_MODULES = (
    marts,
    loading,
    preparation,
    profiling,
    sales,
    forecasting,
    modelling,
    similarity,
    streams,
)

JOBS = {
    name: getattr(module, name) for module in _JOB_MODULES for name in module.__all__
}
