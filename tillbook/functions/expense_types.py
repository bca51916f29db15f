"""Mapping from item expense labels to warehouse expense types."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from tillbook.functions.text import lookup_value

UNTYPED = "none"

# Maps the application's Thai expense labels to expense types.
EXPENSE_LABELS = MappingProxyType(
    {
        "วัตถุดิบ": "inventory",
        "วัตถุดิบทางตรง": "inventory",
        "วัตถุดิบทางอ้อม": "inventory",
        "ทางตรง": "inventory",
        "ทางอ้อม": "inventory",
        "อุปกรณ์": "equipment",
        "อุปกรณ์ใช้งาน": "equipment",
        "วัสดุ": "material",
        "วัสดุใช้งาน": "material",
        "สาธารณูปโภค": "utilities",
        "บริหาร": "operation",
        "ส่วนตัว": "personal",
        "ค่าเช่า": "rent",
        "ค่าตอบแทนพนักงาน": "employee",
    }
)


def expense_type(label: Column, labels: Mapping[str, str] = EXPENSE_LABELS) -> Column:
    """Look up the expense type by exact label match, defaulting to ``none``.

    A null label is treated as an empty string.
    """
    return coalesce(lookup_value(coalesce(label, lit("")), labels), lit(UNTYPED))
