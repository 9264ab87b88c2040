"""The analytics jobs, one module per area.

Each module offers pure ``DataFrame -> DataFrame`` functions taking the inputs
and parameters explicitly, plus ``*_job(spark, base, ...)`` wrappers that read
the raw tables under folder ``base`` and run the function with the default
parameters of :mod:`cohortlake.plans.defaults`.
"""
