"""Spark analytics for member hierarchies (direct-selling and referral networks).

Members sit in a placement tree stored as nested-set intervals and have a
recruiter.  From the member master, the sales history and the payout ledger the
library computes per-member performance metrics, descendant closures labelled
by payout generation, families that stop at members of equal or higher level,
sponsor and group membership, versioned snapshots of each table with
idempotent incremental refreshes, and a set of audits and reports over them.

Every operator is a function from DataFrames to a DataFrame built from
Spark's own functions, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
