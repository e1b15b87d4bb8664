"""Spark-native pipeline that predicts whether a Q&A question gets answered.

The package reads landed API pages and snapshot exports of questions, cleans
their HTML into model text, builds seeded train/validation/test splits, turns
text into TF-IDF or hashed-embedding features, fits logistic-regression and
neural classifiers with MLlib, and scores new text in batch or as a stream.

Layout:

* ``functions``  - ``Column -> Column`` building blocks (cleaning, tokens, hashing).
* ``sources``    - readers and writers: tables, landed pages, requests, splits, models.
* ``operators``  - ``DataFrame -> DataFrame`` steps (snapshots, examples, splits,
  features, scoring, sketches).
* ``plans``      - whole jobs over a folder of tables, one function per report.
* ``streaming``  - Structured Streaming versions of ingest, merge and scoring.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
