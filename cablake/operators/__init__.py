"""Relational building blocks that the query jobs compose: zone enrichment,
exact de-duplication, graph iterations and sampling."""

from cablake.operators.enrich import ENRICH_COLUMNS, attach_borough, attach_zones
from cablake.operators.graph import connected_components, label_propagation, pagerank

__all__ = ["ENRICH_COLUMNS", "attach_borough", "attach_zones", "connected_components", "label_propagation", "pagerank"]
