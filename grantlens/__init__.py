"""grantlens: identity and access analytics on Apache Spark.

From exported histories of people, accounts, entitlements and grants, grantlens answers review and
audit questions as plain DataFrame jobs: who could reach what at any instant, what changed between
two instants, which access the policy does not approve and how that trends, which accounts are
stale or unowned, and how the entitlement and organisation hierarchies roll up.

Layout:

* ``sources``   - declared schemas, table loading, export-file ingestion, database reads
* ``functions`` - reusable column expressions (validity, JSON attributes, text matching) and
  iterative graph walks
* ``operators`` - the analytical operators, each a function of DataFrames returning a DataFrame
* ``plans``     - runnable jobs over a table folder, and the batch refresh that materializes
  snapshots and publishes serving views
* ``streaming`` - Structured Streaming versions of the ingestion and grant-feed jobs
"""

__version__ = "0.1.0"
