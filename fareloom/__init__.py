"""A ride-hailing data warehouse and its analytics, as PySpark jobs.

Every job is a function ``job(spark, source, ...)`` that returns a DataFrame. ``source`` is a
directory of raw extracts, ``"catalog:<namespace>"``, or a :class:`Relations` object.
"""

from fareloom.plans.relations import Relations
from fareloom.session import get_session

__all__ = ["Relations", "get_session"]
