"""Look up a job of the library by its name."""

from ledgerspark.plans import analytics, intake, maintenance, operations, orders, refresh, reports, streams

MODULES = (reports, orders, intake, operations, maintenance, analytics, streams, refresh)


def job(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)
