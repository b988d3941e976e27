"""stockflow: bonded-warehouse stock ledger jobs on Apache Spark.

Posts receipts, transfers and shipments to bin balances in bulk or as a
stream, rejecting any movement that would overdraw stock; keeps customer,
employee, item and location tables with upserts and soft deletes; checks keys,
references and value rules across whole tables; and reports where stock is,
who owns it, who moved it and whether the totals reconcile.
"""

__all__ = ["model", "session"]
