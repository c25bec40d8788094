"""Spark jobs that transform raw hospital encounter extracts into validated, analysis-ready tables.

The pipeline has three data layers:

* **raw** is the text as delivered by the source;
* **bronze** is that text parsed into columns, with missing-value markers converted to nulls;
* **silver** is bronze with typed counts, cleaned codes, drug features and lookup descriptions.
"""
