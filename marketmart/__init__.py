"""marketmart: a Spark-native market and labour warehouse.

Builders are pure ``DataFrame -> DataFrame`` functions (``marketmart.plans``); job functions of
``(spark, source_dir)`` read the raw tables, run a builder and, where the job produces a stored
table, write it through :class:`marketmart.store.TableStore`.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
