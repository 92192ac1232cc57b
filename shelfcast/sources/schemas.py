"""Explicit schemas for the input tables, used in place of schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a table's columns, types or values do not match its declared schema."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema from ``name=type`` pairs, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "daily_sales": build_schema(
        id=BIGINT,
        date=DATE,
        store_nbr=BIGINT,
        family=STRING,
        sales=DOUBLE,
        onpromotion=INT,
    ),
    "future_days": build_schema(
        id=BIGINT, date=DATE, store_nbr=BIGINT, family=STRING, onpromotion=INT
    ),
    "stores": build_schema(
        store_nbr=BIGINT, city=STRING, state=STRING, type=STRING, cluster=INT
    ),
    "store_traffic": build_schema(date=DATE, store_nbr=BIGINT, transactions=BIGINT),
    "oil_prices": build_schema(date=DATE, dcoilwtico=DOUBLE),
    "holidays_events": build_schema(
        date=DATE,
        type=STRING,
        locale=STRING,
        locale_name=STRING,
        description=STRING,
        transferred=BOOLEAN,
    ),
    "csv_lines": build_schema(
        line_id=BIGINT, dataset=STRING, file_name=STRING, line_no=INT, line=STRING
    ),
    "sales_reports": build_schema(
        report_id=BIGINT,
        received_at=TIMESTAMP,
        date=DATE,
        store_nbr=BIGINT,
        family=STRING,
        sales=DOUBLE,
        onpromotion=INT,
        note=STRING,
    ),
    "family_margins": build_schema(
        family=STRING,
        unit_price=DOUBLE,
        promo_price=DOUBLE,
        unit_cost=DOUBLE,
        salvage_value=DOUBLE,
    ),
    "promo_candidates": build_schema(
        candidate_id=BIGINT,
        store_nbr=BIGINT,
        week_start=DATE,
        family=STRING,
        volume=DOUBLE,
    ),
}

# Maps the dataset names in a raw CSV delivery to the six core input tables.
DELIVERY_TABLES = {
    "train": "daily_sales",
    "test": "future_days",
    "stores": "stores",
    "oil": "oil_prices",
    "holidays_events": "holidays_events",
    "transactions": "store_traffic",
}
CORE_TABLES = list(DELIVERY_TABLES.values())


def check_schema(table: str, actual: StructType, expected: StructType) -> None:
    """Raise ``SchemaError`` listing every expected column that is missing or has the wrong type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = []
    for field in expected:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column '{field.name}' is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column '{field.name}' is {actual_types[field.name]}, expected {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")


def get_table_ddl(table: str) -> str:
    """Return an input table's schema as a DDL string: ``name type, ...``."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in SCHEMAS[table]
    )
