"""tessera: retail, text, streaming and model-fitting jobs expressed as Spark DataFrame plans.

Subpackages:

* ``sources``   -- table loading, CSV / text / JDBC input and output, message-record codecs.
* ``functions`` -- column expressions (decimal-comma and day-first parsing, word capitalisation,
  keyed hashing) that stay inside Spark's generated code.
* ``operators`` -- DataFrame-to-DataFrame building blocks: lookups, cogroups, top-k, profiles,
  cleaning rules, token counts.
* ``models``    -- Spark ML pipelines: feature preparation, least squares with inference,
  backward elimination, logistic regression, k-means, cross-validated tuning.
* ``streaming`` -- Structured Streaming sources, event-time window aggregates and runners that
  drain a source into a table folder.
* ``plans``     -- the named reports: each takes ``(spark, data_folder)`` and returns a DataFrame.
"""

__version__ = "0.1.0"

__all__ = ["sources", "functions", "operators", "models", "streaming", "plans"]
