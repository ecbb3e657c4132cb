"""The shop's jobs and reports, with one package per domain.

In each package, DataFrame transformations implement the logic, and the ``run_*`` functions apply it to a
:class:`~tablekeeper.sources.store.TableStore`. ``queries`` exposes every result as a read-only function of
``(spark, folder)``. ``sql`` defines the equivalent queries in DuckDB SQL.
"""

from datetime import datetime

# Default run timestamp for the predefined queries.
RUN_TIME = datetime(2021, 3, 20, 6)
