"""vaultforge: history-keeping warehouses on Spark.

From repeated full snapshots of operational tables the library derives a
hash-keyed raw vault (hubs, links, versioned detail satellites, deletion
satellites and daily point-in-time tables), validates every extract batch
before it is loaded, and publishes dimensions, facts and reports on top.
Everything is expressed with DataFrame operations so that Catalyst plans the
joins, windows and aggregations and the work spreads over the cluster.
"""

from vaultforge.model import CUSTOMER, LINK, ORDER, PRODUCT, RETAIL, EntitySpec, LinkSpec

__all__ = ["CUSTOMER", "PRODUCT", "ORDER", "LINK", "RETAIL", "EntitySpec", "LinkSpec"]
