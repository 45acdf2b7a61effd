"""cardsentry: card-payment fraud analytics on Apache Spark.

The package turns raw payment exports into model features, profiles them,
rebalances and splits training data, fits MLlib classifiers, scores batches
and streams with stored tree ensembles, and evaluates and explains the
scores. Every step is a DataFrame transformation, so the work is planned by
Catalyst and spread over the cluster's executors.

Sub-packages:

* ``sources``   - declared schemas, readers, validation, quarantine, sinks
* ``functions`` - column expressions (time parsing, local time, risk flags)
* ``operators`` - DataFrame operators (history windows, encoders, metrics, ...)
* ``plans``     - end-to-end jobs composed from the operators
* ``streaming`` - Structured Streaming scoring of posted records
"""

__version__ = "0.1.0"
