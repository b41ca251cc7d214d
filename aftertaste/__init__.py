"""Restaurant review analytics on Apache Spark.

``functions``    column expressions for text, ratings, listings and JSON fields
``sources``      readers for stored tables, JSON Lines, word lists and incoming batches
``operators``    DataFrame transformations
``models``       the sentiment classifier and other ML models
``incremental``  batch upserts and incremental refresh of derived results
``streaming``    streaming jobs that keep published results up to date
``sinks``        keyed tables, JSON documents and search indexes
``plans``        predefined jobs over a directory of tables
``llm``          optional: text corpus preprocessing for language model training
"""
