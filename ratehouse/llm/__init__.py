"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise:

* null text is treated as an empty string, and empty input produces empty output;
* rows are keyed by both id and text, so null or duplicate ids do not cause results to collide;
* extra columns, regardless of name, are ignored by reports and passed through unchanged by filters.

Intermediate tables are written to ``spark.checkpoint.dir``. No other package imports this one.
"""
