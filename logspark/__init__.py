"""logspark: log template mining on Spark DataFrames.

Three jobs make up the library:

* train  - clean raw log messages into token arrays, find LCS-similar message
  pairs, join them into connected components and fold one token signature per
  component (the feature library);
* label  - give every log row the label of the signature it matches best, in
  batch or as a Structured Streaming job that routes rows to three tables;
* mine   - per host, merge labelled logs with alarms into one timeline, cut it
  into sliding windows and mine prefix trees, frequent itemsets and
  association rules.

Every step is a DataFrame transformation; nothing large is collected on the
driver.
"""

__version__ = "0.1.0"
