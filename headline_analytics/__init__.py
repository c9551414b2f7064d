"""Spark-native news-headline sentiment analytics.

Subpackages:

* ``sources``   - readers and writers: feed responses, the labelled CSV corpus,
  headline messages (topic or landed files), scored tables, JDBC.
* ``functions`` - column-level building blocks (tokenising, label codes,
  softmax decisions, JSON-string decoding).
* ``operators`` - DataFrame-to-DataFrame operators: feed flattening, corpus
  profiling, features, models and evaluation.
* ``plans``     - whole batch jobs composed from the operators.
* ``streaming`` - Structured Streaming jobs built from the same operators.
"""

from headline_analytics.session import get_session, load_table

__all__ = ["get_session", "load_table"]
