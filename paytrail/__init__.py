"""paytrail: per-physician payment analytics and ownership-interest modelling on PySpark.

The library turns a large table of reported payments (one row per transfer of value from a
company to a physician) into one wide feature row per physician, fits preprocessing on
training physicians, cross-validates, tunes and trains a boosted-tree classifier, and scores
which physicians hold an ownership interest in a paying company.

Layout:
    sources    reading and typing raw tables, CSV in and out, ingestion with de-duplication
    functions  column expressions: text cleaning, yes/no and date parsing, level lists
    operators  DataFrame -> DataFrame building blocks (roll-ups, quantiles, profiles, folds...)
    plans      the named jobs, each a function of (spark, data_dir) returning a DataFrame
    streaming  Structured Streaming versions of ingestion and the running roll-ups
"""

__version__ = "0.1.0"
