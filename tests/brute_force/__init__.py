"""Slow, simple pure-Python reference implementations that share no code with the library."""

from tests.brute_force import builds, files, published, stages


def get_reference_impl(job):
    """Return the function that computes a job's expected rows from `ReferenceData`.

    Returns None for approximate or machine learning jobs.
    """
    modules = (builds, files, published, stages)
    return next(
        (getattr(module, job) for module in modules if hasattr(module, job)), None
    )
