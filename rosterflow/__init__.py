"""rosterflow: clean, validate and load subscriber tables with Spark.

The package is a set of DataFrame-to-DataFrame operators (``operators``),
column expressions (``functions``), readers and writers (``sources``), the
subscriber load job built from them (``plans``) and its streaming form
(``streaming``). Every operator uses the caller's SparkSession, changes none
of its settings, and gives the same answer with ANSI mode on or off.
"""

__version__ = "0.1.0"
