"""Bill-of-materials costing and price reconciliation on Spark DataFrames.

The package recomputes BOM line costs, rolls them up to assembly prices with
exact decimal arithmetic, publishes those prices to the two price tables,
refuses ambiguous prices, verifies that the tables agree, diffs snapshots,
measures downstream join fan-out and triages collected workload samples.

Layout:

* ``sources``   fixed table schemas, readers and the versioned output store
* ``functions`` column expressions: rounding, price text, date parsing,
  line classes and skew-safe keyed joins
* ``operators`` DataFrame-to-DataFrame building blocks, one module per area
* ``plans``     multi-step runs that gate, re-cost, publish and verify
* ``streaming`` Structured Streaming jobs for arriving files
* ``queries``   one entry point per named query, taking ``(spark, data_dir)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
