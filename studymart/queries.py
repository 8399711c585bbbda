"""Query registry: the public (spark, data_dir) functions of the `queries` modules, by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from studymart.analysis import queries as analysis
from studymart.audits import queries as audits
from studymart.functions import queries as functions
from studymart.learning import queries as learning
from studymart.operators import queries as operators
from studymart.plans import queries as plans
from studymart.reports import queries as reports
from studymart.sources import queries as sources
from studymart.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    plans,
    reports,
    audits,
    analysis,
    learning,
    streaming,
    sources,
    operators,
    functions,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
