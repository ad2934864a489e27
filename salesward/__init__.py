"""Sales-rep warehouse on Spark.

Loads roster and transaction records (or raw XML feed files) into a star
schema with reproducible load-order surrogate keys, builds quarterly product
and rep fact tables, and produces the standard sales reports -- all as
DataFrame plans that Catalyst optimises and Spark runs in parallel.

Packages:
    functions  -- column expressions: lenient number and date parsing, labels
    sources    -- readers for record tables, feed folders and JDBC
    operators  -- reusable DataFrame operators: load-order numbering,
                  keep-first/keep-last deduplication, key and quality checks
    plans      -- the warehouse jobs: star schema, facts, reports, audits, feed
    sinks      -- all-or-nothing publishing of tables, JDBC export
    streaming  -- continuous feed ingestion and incrementally maintained facts
"""

__version__ = "0.1.0"
