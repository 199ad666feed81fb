"""Issue-tracker workflow analytics on Spark.

The package turns raw issue-tracker dumps (issues, change history, comments,
accounts) into normalised tables, rebuilds every issue's (status, assignee)
timeline from its change log, and reports on transitions, time in status,
workload and resolution times.  On top of those tables it describes duration
distributions, builds training features and fits, evaluates and explains
models that estimate development time or suggest a developer.

Every operator takes and returns DataFrames; nothing is collected to the
driver except bounded vocabularies and fitted models.
"""

__all__ = ["Interval"]

from tracklens.functions.times import Interval
