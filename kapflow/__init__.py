"""kapflow: brokerage activity statements to EUR reports and capital-income form lines, on Spark.

The package turns many accounts' yearly activity statements at once into
realized profit-and-loss, dividend, withholding and interest reports in EUR,
derivative round trips, a currency-gain estimate and the five lines of the
German capital-income tax form (Anlage KAP, rules for 2020 and earlier).
The figures reproduce a simple rule set and are not tax advice.

Layout:

* ``functions`` - column expressions (CSV field splitting, number parsing,
  security descriptions, close codes, rounding).
* ``sources`` - reading the statement, ledger, catalog and rate tables.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks, every group and
  window keyed by ``statement_id``.
* ``plans`` - whole jobs of the form ``job(spark, folder) -> DataFrame`` over a
  folder holding the input tables.
* ``streaming`` - incremental, restartable versions of ingestion and the
  per-asset P/L report.
"""

from kapflow.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
