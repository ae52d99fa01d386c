"""Types and varieties of receipts and orders, resolved against the catalog."""

from __future__ import annotations

from seedbed.operators import sales


def test_missing_types_and_varieties(spark):
    varieties = spark.createDataFrame([(10, 1, "UNKNOWN-VARIETY-1"), (20, 2, "PEAR"), (21, 2, "PLUM")], "id long, seedling_type_id long, code string")
    rows = spark.createDataFrame([(1, 2, 21), (2, None, 21), (3, 2, 10), (4, 3, None), (5, None, None), (6, None, 99)],
                                 "row_id long, seedling_type_id long, variety_id long")

    def resolved(**options):
        return {r.row_id: (r.seedling_type_id, r.variety_id, r.resolution) for r in sales.resolve_catalog(rows, varieties, **options).collect()}

    receipts = {1: (2, 21, "as_given"), 2: (1, 10, "defaulted"), 3: (2, 20, "defaulted"), 4: (3, None, "create_unknown"),
                5: (1, 10, "defaulted"), 6: (1, 10, "defaulted")}
    assert resolved() == receipts
    assert resolved(type_from_variety=True) == receipts | {2: (2, 21, "as_given")}
