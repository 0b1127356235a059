"""Synthetic data for one store over a two-day period, small enough to verify reports by hand."""

from datetime import date, datetime

from tests.support.building import rows
from tillbook import Period

PERIOD = Period(date(2026, 1, 10), date(2026, 1, 11))

_FIRST, _SECOND, _LATER = (datetime(2026, 1, day) for day in (10, 11, 12))

TABLES = {
    "sale_headers": rows(
        "id sale_ts sale_time total party_id terminal operator_id deleted normal",
        ("1", _FIRST, "09:15:00", "100", "c1", "T1", "u1", "N", "S"),
        ("2", _FIRST, "10:30:00", "50", None, None, "u9", None, None),
        ("3", _SECOND, "09:45:00", "30", "c1", "T1", "u1", "N", ""),
        ("4", _SECOND, "11:00:00", "999", "c1", "T1", "u1", "S", "S"),
        ("5", _SECOND, "12:00:00", "70", "c1", "T2", "u1", "N", "N"),
        ("9", _LATER, "08:00:00", "20", "c1", "T1", "u1", "N", "S"),
        ("10", _SECOND, "09:59:59", "", "c1", "T1", "u1", "N", "S"),
    ),
    "sale_items": rows(
        "id sale_id product_id seller_id quantity total",
        ("i1", "1", "p1", "v1", "2", "60"),
        ("i2", "1", "p2", "v1", "1", "40"),
        ("i3", "2", "p9", "v7", "5", "50"),
        ("i4", "3", "p1", None, "1", "30"),
        ("i5", "4", "p1", "v1", "9", "999"),
        ("i6", "77", "p1", "v1", "1", "10"),
    ),
    "sale_payments": rows(
        "id sale_id method_id amount",
        ("a1", "1", "f1", "80"),
        ("a2", "1", "f1", "30"),
        ("a3", "1", "f2", "10"),
        ("a4", "2", "f9", "50"),
        ("a5", "3", "f1", "30"),
    ),
    "products": rows(
        "id name price cost group_id manufacturer_id supplier_id",
        ("p1", "Coffee", "30", "10", "g1", "m1", "c2"),
        ("p2", "Coffee", "12,5", "", None, None, None),
    ),
    "product_groups": rows("id name section_id", ("g1", "Drinks", "s1")),
    "sections": rows("id name", ("s1", "Grocery")),
    "manufacturers": rows("id name", ("m1", "Roaster")),
    "parties": rows("id name", ("c1", "Bakery"), ("c2", "Wholesaler")),
    "sellers": rows("id name", ("v1", "Bia")),
    "operators": rows("id name", ("u1", "Ana")),
    "payment_methods": rows("id name", ("f1", "CASH"), ("f2", "TROCO")),
}
