"""txnrisk: Spark-native detection of suspicious accounts in a ledger of money transfers.

The package turns a ledger of transfers, a list of alerted accounts and a list of accounts to
score into a 0/1 flag per scored account.  Every step is a DataFrame operator:

* ``functions``  column expressions (currency conversion, hour parsing, risk lookups)
* ``sources``    readers for the ledger tables and the raw CSV deliveries, and the submission writer
* ``operators``  cutoff, per-account profiles, counterparty pairs, subgraph, graph network,
                 classifier and threshold selection
* ``plans``      composed jobs with the signature ``job(spark, data_dir) -> DataFrame``
* ``streaming``  Structured Streaming versions of ingestion, screening and running profiles
"""

from txnrisk.config import RiskConfig, DEFAULT_CONFIG

__all__ = ["RiskConfig", "DEFAULT_CONFIG"]
