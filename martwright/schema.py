"""Schema definitions for the data mart and its input datasets.

region <- country <- customer <- order_detail -> product -> product_category
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
PRICE = DecimalType(18, 4)


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Table:
    """A mart table definition. Columns hold no nulls, and the first is the primary key.

    A foreign key column has the same name as the primary key of the parent table it references.
    """

    name: str
    schema: StructType
    parents: tuple[Table, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def values(self) -> list[str]:
        """All columns except the primary key."""
        return self.columns[1:]

    @property
    def ancestors(self) -> tuple[Table, ...]:
        """All directly or transitively referenced tables, with parents before their children."""
        return tuple(
            table for parent in self.parents for table in (*parent.ancestors, parent)
        )


REGION = Table("region", _struct(region_id=LONG, region=TEXT))
COUNTRY = Table(
    "country", _struct(country_id=LONG, country=TEXT, region_id=LONG), (REGION,)
)
CUSTOMER = Table(
    "customer",
    _struct(
        customer_id=LONG,
        first_name=TEXT,
        last_name=TEXT,
        address=TEXT,
        city=TEXT,
        country_id=LONG,
    ),
    (COUNTRY,),
)
CATEGORY = Table(
    "product_category",
    _struct(
        product_category_id=LONG,
        product_category=TEXT,
        product_category_description=TEXT,
    ),
)
PRODUCT = Table(
    "product",
    _struct(
        product_id=LONG,
        product_name=TEXT,
        product_unit_price=PRICE,
        product_category_id=LONG,
    ),
    (CATEGORY,),
)
_LINE_COLUMNS = {
    "order_id": LONG,
    "customer_id": LONG,
    "product_id": LONG,
    "order_date": DATE,
    "quantity_ordered": LONG,
}
ORDER_DETAIL = Table("order_detail", _struct(**_LINE_COLUMNS), (CUSTOMER, PRODUCT))

# Listed in dependency order: parents before their children.
DIMENSIONS = (REGION, COUNTRY, CUSTOMER, CATEGORY, PRODUCT)
MART_TABLES = (*DIMENSIONS, ORDER_DETAIL)

# An export line holds one customer, followed by six parallel lists describing their purchases.
CUSTOMER_FIELDS = ("name", "address", "city", "country", "region")
LIST_FIELDS = (
    "product_name",
    "product_category",
    "product_category_description",
    "product_unit_price",
    "quantity_ordered",
    "order_date",
)
EXPORT_FIELDS = (*CUSTOMER_FIELDS, *LIST_FIELDS)
FIELD_SEPARATOR = "\t"
ITEM_SEPARATOR = ";"

EXPORT_LINES = _struct(file_name=TEXT, line_no=LONG, line_text=TEXT)
ORDER_FEED = _struct(**_LINE_COLUMNS, sent_at=TIMESTAMP_NTZ)
ORDER_CORRECTIONS = _struct(
    correction_id=LONG, corrected_at=TIMESTAMP_NTZ, change_kind=TEXT, **_LINE_COLUMNS
)
