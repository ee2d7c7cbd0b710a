"""voclens: customer-feedback labelling and reporting on Spark.

The package turns landed feedback exports into one labelled table and
answers reporting questions over it, all as Spark DataFrame plans:

* ``functions``  column expressions (text cleaning, id/date parsing,
  model-reply validation, exact rounding)
* ``operators``  reusable DataFrame -> DataFrame steps
* ``plans``      the reports and jobs built from them
* ``sources``    CSV landing files, the stored table, JSON export
* ``streaming``  Structured Streaming versions of ingest and reports
"""

__all__ = ["schema"]
