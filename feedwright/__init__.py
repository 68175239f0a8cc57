"""feedwright: curation of messy delimited plan feeds and analysis of support chats on Spark.

The package is a set of composable DataFrame functions:

* ``functions``  column expressions (parsers, scrubbers, URL protocol, tokenizer)
* ``operators``  DataFrame -> DataFrame steps (cleansing, merging, joins, reports, chat analysis)
* ``sources``    readers for raw lines, CSV feeds, word lists and streams
* ``sinks``      writers for text, CSV, JSON, Parquet, catalog tables and JDBC
* ``plans``      end-to-end batch jobs that tie the steps to their inputs and outputs
* ``streaming``  Structured Streaming jobs for the chat keyword analysis
* ``jobs``       named queries over a folder of Parquet tables
"""

__version__ = "0.1.0"
