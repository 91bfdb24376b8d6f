"""DataFrame operators shared by the models, loads and reports."""
from martlet.operators.joins import enrich, lookup, new_rows, sized_broadcast
from martlet.operators.versions import current_orders, distinct_rows, latest_version

__all__ = [
    "lookup", "enrich", "new_rows", "sized_broadcast",
    "distinct_rows", "latest_version", "current_orders",
    
]
