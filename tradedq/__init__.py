"""tradedq: data-quality checks and a star-schema warehouse for treasury trade exports, on Spark.

The package is organised by the kind of work:

* ``tradedq.sources``    reading the raw exports with their declared all-text schema, and
                          writing tables, CSV and JSON outputs;
* ``tradedq.functions``  Column expressions: Unicode trimming, strict date/time/number parsing;
* ``tradedq.operators``  DataFrame -> DataFrame steps: cleaning, validation rules, SQL checks,
                          profiling, reporting, reconciliation and the star schema;
* ``tradedq.plans``      end-to-end batch jobs composed from the operators;
* ``tradedq.streaming``  Structured Streaming versions of validation, deduplication and monitoring.
"""

__version__ = "0.1.0"
