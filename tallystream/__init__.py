"""Account ledger and change-capture jobs on Spark.

Posting requests become sequenced ledger lines with running balances;
ledger changes become JSON change records; consumers flatten them into an
append-only fact table and keep a latest-balance projection that stays
correct under duplicate, late and replayed deliveries.  Everything is a
DataFrame job: ``operators`` hold DataFrame-to-DataFrame steps,
``functions`` column expressions, ``sources`` tables, versioned state and
connectors, ``plans`` the batch jobs over a tables directory and
``streaming`` the Structured Streaming jobs.
"""

__version__ = "0.1.0"
