"""A tiny shop extract used by the golden tests.

All rows are made up for the tests.
"""

import datetime as dt
import os
from decimal import Decimal

from vaultforge.sources.extracts import EXTRACT_SCHEMAS, LOAD_BATCHES_SCHEMA

T = dt.datetime
D = Decimal

CUSTOMERS = [
    (11, "Mira Tolvanen", "mira@shop.example", "+358-555-11", "Finland", "platinum", T(2022, 5, 2, 6)),
    (12, "Jon Aske", "jon@shop.example", "+47-555-12", "Norway", "bronze", T(2022, 5, 10, 18)),
    (13, "Rosa Pinto", "rosa@shop.example", "+351-555-13", "Portugal", "silver", T(2022, 5, 20, 12)),
]
PRODUCTS = [
    (21, "TEA-GREEN", "Green tea", "Tea", D("8.50"), T(2022, 5, 1)),
    (22, "TEA-BLACK", "Black tea", "Tea", D("7.00"), T(2022, 5, 1)),
    (23, "CUP-LARGE", "Large cup", "Dishes", D("12.00"), T(2022, 5, 4, 9)),
]
ORDERS = [
    (501, 11, 21, 2, D("8.50"), D("17.00"), dt.date(2022, 6, 1), "delivered", T(2022, 6, 1, 9), T(2022, 6, 3, 12)),
    (502, 12, 21, 1, D("8.50"), D("8.50"), dt.date(2022, 6, 2), "returned", T(2022, 6, 2, 9), T(2022, 6, 6)),
    (503, 11, 23, 4, D("12.00"), D("48.00"), dt.date(2022, 6, 4), "pending", T(2022, 6, 4, 8), T(2022, 6, 4, 8)),
    (504, 13, 22, 3, D("7.00"), D("21.00"), dt.date(2022, 6, 5), "cancelled", T(2022, 6, 5, 10), T(2022, 6, 5, 22)),
]


def write_seed(spark, folder: str, batches: list[dict] | None = None) -> str:
    """Write the seed as batch 1, then any further batches given as edits.

    Each edit maps a table to a function from the previous batch's rows to
    the new rows, plus ``loaded_at``.
    """
    customers = [(c[0], *c[1:6], c[6], c[6]) for c in CUSTOMERS]
    products = [(p[0], p[1], p[2], p[3], p[4], "USD", True, p[5], p[5]) for p in PRODUCTS]
    orders = list(ORDERS)
    rows = {"customer_snapshots": [], "product_snapshots": [], "order_snapshots": []}
    calendar = []
    state = {"customer_snapshots": customers, "product_snapshots": products, "order_snapshots": orders}
    plan = [{"loaded_at": T(2022, 6, 10)}] + (batches or [])
    for b, edit in enumerate(plan, start=1):
        for table in rows:
            if table in edit:
                state[table] = edit[table](state[table])
            rows[table] += [(b, *r) for r in state[table]]
        calendar.append((b, edit["loaded_at"], edit["loaded_at"]))
    for table, data in rows.items():
        spark.createDataFrame(data, EXTRACT_SCHEMAS[table]).write.parquet(os.path.join(folder, f"{table}.parquet"))
    spark.createDataFrame(calendar, LOAD_BATCHES_SCHEMA).write.parquet(os.path.join(folder, "load_batches.parquet"))
    return folder
