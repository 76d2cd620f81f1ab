"""docflow: flat CSV item exports to keyed JSON documents on Apache Spark.

The library moves a product catalogue through three stages, in batch or with
Structured Streaming:

1. landed CSV exports are read against a fixed 51-column item schema
   (``docflow.sources.landing``) and typed (``docflow.functions.typing``);
2. each record is reshaped into a nested item document and published as a
   keyed JSON message (``docflow.operators.reshape``, ``docflow.streaming.producer``);
3. messages are consumed into a document table that holds the latest document
   per id (``docflow.streaming.consumer``, ``docflow.tables.document_table``).

Every step is a DataFrame transformation; records stay on the executors.
"""

__version__ = "0.1.0"
