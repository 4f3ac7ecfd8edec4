"""tablescrub: profile and clean raw tabular exports with Spark.

Operators are plain ``DataFrame -> DataFrame`` functions built from Spark's
own expressions (see :mod:`tablescrub.operators`, :mod:`tablescrub.functions`),
sources read delimited exports (:mod:`tablescrub.sources`), pipelines combine
them for a marketplace's exports (:mod:`tablescrub.plans`), and
:mod:`tablescrub.streaming` runs the cleanings on files as they arrive.
"""

__version__ = "0.1.0"
