"""cellfeed: versioned wide-column tables, follower feeds, text and keyed streams on Spark.

Every operator is a plain function from DataFrames to DataFrames, built from Spark's own
DataFrame and SQL operators so Catalyst plans, prunes and partitions the work.

Subpackages:
    sources    -- readers for the raw logs, text folders, JSON lines and JDBC tables
    functions  -- column expressions: tokenizers, key codecs, post keys, exact quantiles
    operators  -- the relational operators: cell store, feed, text, graph, messages
    plans      -- end-to-end jobs ``(spark, data_dir) -> DataFrame`` that read the logs,
                  quarantine bad rows, write their tables and return the result
    streaming  -- Structured Streaming versions of the text, cell, feed and message jobs
"""

__version__ = "0.1.0"
