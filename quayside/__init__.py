"""quayside: a PySpark warehouse for container-shipping operations data.

Raw landing extracts (CRM objects, bookings, cargo events and reference data)
are turned into a Bronze -> Silver -> Gold star schema with type-2 history,
point-in-time fact keys, data-quality checks and reports. Every step is a
DataFrame job; nothing is pulled through the Spark driver.

Packages:

* ``quayside.functions`` - Column -> Column helpers (cleaning rules, keys, bands).
* ``quayside.sources``   - declared schemas, landing readers, table sinks.
* ``quayside.operators`` - generic DataFrame operators (SCD2, point-in-time
  joins, keyed merges, profiling, quality rules, sessions, graph reach).
* ``quayside.plans``     - the shipping model built from those operators.
* ``quayside.streaming`` - Structured Streaming jobs over cargo events.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
