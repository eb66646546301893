"""vendalytics: sales-transaction ETL and analytics as Spark DataFrame plans.

The library reads raw sales exports whose headers and values are not trusted,
profiles and validates them, maps their columns onto a canonical vocabulary of
nineteen sales fields, cleans and enriches the lines, stores them, and answers
KPI, product, customer, regional, segmentation and insight queries.

Sub-packages:

* ``functions`` - Column expressions (text clean-up, number and date parsing,
  line measures) shared by every plan.
* ``sources``   - table, CSV and stored-table readers and writers.
* ``operators`` - reusable building blocks: cleaning, derivation, features,
  exact prefix ranks and quantiles, profiling, schema matching, validation.
* ``plans``     - the queries and jobs, each a function of DataFrames.
* ``streaming`` - Structured Streaming ingestion of arriving export files.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
