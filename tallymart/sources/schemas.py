"""Schemas for the twelve physical tables, their seventeen logical sources and three change logs."""

from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

ID = LongType()
TEXT = StringType()
MONEY = DecimalType(19, 4)
TIMESTAMP = TimestampNTZType()


def _table_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


TABLES = {
    "sales_order_header": _table_schema(
        sales_order_id=ID,
        order_date=TIMESTAMP,
        due_date=TIMESTAMP,
        ship_date=TIMESTAMP,
        customer_id=ID,
        territory_id=ID,
        online_order_flag=BooleanType(),
        credit_card_id=ID,
        modified_date=TIMESTAMP,
    ),
    "sales_order_detail": _table_schema(
        sales_order_detail_id=ID,
        sales_order_id=ID,
        product_id=ID,
        order_qty=IntegerType(),
        unit_price=MONEY,
        unit_price_discount=MONEY,
        line_total=DecimalType(19, 6),
        modified_date=TIMESTAMP,
    ),
    "sales_customer": _table_schema(customer_id=ID, person_id=ID, store_id=ID),
    "sales_territory": _table_schema(
        territory_id=ID, name=TEXT, country_region_code=TEXT, territory_group=TEXT
    ),
    "credit_card": _table_schema(credit_card_id=ID, card_type=TEXT),
    "business_entity": _table_schema(
        business_entity_id=ID,
        kind=TEXT,
        name=TEXT,
        first_name=TEXT,
        middle_name=TEXT,
        last_name=TEXT,
    ),
    "business_entity_address": _table_schema(business_entity_id=ID, address_id=ID),
    "address": _table_schema(
        address_id=ID, city=TEXT, state_province_id=ID, postal_code=TEXT
    ),
    "product": _table_schema(
        product_id=ID,
        product_number=TEXT,
        name=TEXT,
        color=TEXT,
        standard_cost=MONEY,
        list_price=MONEY,
        product_model_id=ID,
        product_subcategory_id=ID,
    ),
    "product_cost_history": _table_schema(
        product_id=ID, start_date=TIMESTAMP, end_date=TIMESTAMP, standard_cost=MONEY
    ),
    "product_list_price_history": _table_schema(
        product_id=ID, start_date=TIMESTAMP, list_price=MONEY
    ),
    "code_list": _table_schema(
        code_id=ID, kind=TEXT, name=TEXT, parent_id=ID, country_region_code=TEXT
    ),
}


def _change_log_schema(**columns: DataType) -> StructType:
    return _table_schema(
        change_id=ID, **columns, change_date=TIMESTAMP, modified_date=TIMESTAMP
    )


# Required only by the customer history jobs.
CHANGE_LOG_SCHEMAS = {
    "business_entity_change": _change_log_schema(
        business_entity_id=ID,
        name=TEXT,
        first_name=TEXT,
        middle_name=TEXT,
        last_name=TEXT,
    ),
    "business_entity_address_change": _change_log_schema(
        business_entity_id=ID, address_id=ID, linked=BooleanType()
    ),
    "address_change": _change_log_schema(
        address_id=ID, city=TEXT, state_province_id=ID, postal_code=TEXT
    ),
}
SCHEMAS = TABLES | CHANGE_LOG_SCHEMAS


class SubtypeSource(NamedTuple):
    """A logical source stored in a shared table and selected by the `kind` discriminator column."""

    table: str
    columns: tuple[str, ...]


SUBTYPE_SOURCES = {
    "person": SubtypeSource(
        "business_entity",
        ("business_entity_id", "first_name", "middle_name", "last_name"),
    ),
    "store": SubtypeSource("business_entity", ("business_entity_id", "name")),
    "country_region": SubtypeSource("code_list", ("country_region_code", "name")),
    "state_province": SubtypeSource(
        "code_list", ("code_id AS state_province_id", "name", "country_region_code")
    ),
    "product_category": SubtypeSource(
        "code_list", ("code_id AS product_category_id", "name")
    ),
    "product_subcategory": SubtypeSource(
        "code_list",
        (
            "code_id AS product_subcategory_id",
            "name",
            "parent_id AS product_category_id",
        ),
    ),
    "product_model": SubtypeSource(
        "code_list", ("code_id AS product_model_id", "name")
    ),
}

ORDER_TABLES = ("sales_order_header", "sales_order_detail")
SUPERTYPE_TABLES = frozenset(source.table for source in SUBTYPE_SOURCES.values())
SOURCE_NAMES = (
    *(table for table in TABLES if table not in SUPERTYPE_TABLES),
    *SUBTYPE_SOURCES,
)


class SchemaError(ValueError):
    """Raised when a source table or column is missing, or a column has an incompatible type."""


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise SchemaError unless every declared column exists and can be read without data loss."""
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"{table}.{field.name} is missing")
        elif not _is_compatible_type(actual_type, field.dataType):
            errors.append(
                f"{table}.{field.name} is {actual_type.simpleString()}, "
                f"which cannot be read as {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError("; ".join(errors))


_INTEGER_TYPES = [ByteType(), ShortType(), IntegerType(), LongType()]


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if expected in _INTEGER_TYPES:
        return actual in _INTEGER_TYPES[: _INTEGER_TYPES.index(expected) + 1]
    if isinstance(expected, DecimalType):
        return (
            isinstance(actual, DecimalType)
            and actual.scale <= expected.scale
            and actual.precision - actual.scale <= expected.precision - expected.scale
        )
    if expected == TIMESTAMP:
        return actual in (TIMESTAMP, TimestampType(), DateType())
    return actual == expected
