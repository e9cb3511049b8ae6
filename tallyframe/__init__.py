"""tallyframe: text, file-listing, wide-column and coordination-log analytics on Spark.

Every job is a plain function that builds a lazy DataFrame plan, so Catalyst
plans it and Spark runs it; nothing passes through the Spark driver whole.

Layout:
    functions/  column expressions (tokenizer, UTF-16 length, path parts, hashes)
    sources/    declared table schemas, text sources and sinks
    operators/  reusable DataFrame operators (positions, sampling, keyed merges,
                versioned cells, node lifetimes)
    plans/      one function per query, taking (spark, data_dir)
    streaming/  Structured Streaming jobs that converge to the batch results
"""

__version__ = "0.1.0"
