"""quarry: analytics over catalogs, link graphs, text and labelled records on Apache Spark.

Every operator takes DataFrames and column names and returns a DataFrame whose plan Spark
optimises and runs in parallel. Packages:

- ``quarry.sources``   readers, writers and table layout (CSV/TSV, JSON pages, packed graphs)
- ``quarry.functions`` column expressions: tokens, scales, bins, password rules, formatting
- ``quarry.operators`` relational reports, graph analytics, text search, cleaning, reshaping
- ``quarry.ml``        hand-written entropy trees and bagging, MLlib models and tuning
- ``quarry.plans``     end-to-end jobs that read a folder of tables and write their reports
- ``quarry.streaming`` incremental versions of the jobs that must survive restarts
"""

__version__ = "0.1.0"
