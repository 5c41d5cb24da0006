"""ratescope: rating and review analytics as Spark DataFrame jobs.

The package turns raw review logs, venue records, weekly hospital capacity
reports and a term dictionary into:

* a cleaned rating matrix and user-based / item-based collaborative
  filtering recommendations (``operators.ratings``, ``operators.similarity``,
  ``operators.predict``);
* mean hospital bed usage per postal code (``operators.outcomes``);
* per-postal-code dictionary term usage in long reviews
  (``operators.lexicon``);
* term/outcome correlation tests with p-values and Bonferroni correction
  (``operators.association``).

Every operator is a function from DataFrames to a DataFrame built from
built-in Spark SQL expressions, so Catalyst plans and optimises it.
``plans`` wires operators into end-to-end jobs that read tables from a
folder; ``streaming`` runs the incremental variants with Structured
Streaming.
"""

__version__ = "0.1.0"
