"""shipwise: Spark-native analytics for deciding which factory should supply each product.

The library reads order lines and three small lookup tables (products, factories,
destinations), enriches every line with shipping distance, a proxy lead time and margin,
scores every line against every candidate factory, and recommends a factory per product
by a tunable balance of delivery speed and freight-adjusted profit. Around that core it
profiles the raw data, ingests raw CSV uploads, trains lead-time models with Spark MLlib,
clusters shipping routes and keeps the main tables current from a stream of loads.

Sub-packages:

* ``functions``  - Column expressions (great-circle distance, half-even rounding,
  per-row seeded noise, the ship-mode lead-time formula).
* ``sources``    - readers with declared schemas and the raw CSV upload parser.
* ``operators``  - DataFrame -> DataFrame building blocks.
* ``plans``      - end-to-end jobs taking ``(spark, tables_dir)``.
* ``streaming``  - Structured Streaming jobs that keep tables current.
"""

__version__ = "0.1.0"
