"""Input table schemas and the allowed column values shared across jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Valid transaction category codes and producer event types.
CATEGORIES = ("A", "B", "C", "D")
EVENT_TYPES = ("purchase", "refund", "view")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRANSACTIONS_SCHEMA = build_schema(
    user_id=LongType(),
    transaction_amount=DoubleType(),
    event_timestamp=TimestampNTZType(),
    category_code=StringType(),
)
DELIVERIES_SCHEMA = StructType(
    [*TRANSACTIONS_SCHEMA, StructField("batch_no", IntegerType())]
)
REVIEWS_SCHEMA = StructType(
    [
        StructField("review_id", LongType()),
        *TRANSACTIONS_SCHEMA,
        StructField("disputed", BooleanType()),
    ]
)
CONNECTIONS_SCHEMA = build_schema(
    connection_id=LongType(),
    previous_connection_id=LongType(),
    load_level=StringType(),
    connected_at=TimestampNTZType(),
    close_reason=StringType(),
)
LOAD_LEVELS_SCHEMA = build_schema(
    load_level=StringType(), target_rate=LongType(), p99_budget_ms=DoubleType()
)
EVENT_LINES_SCHEMA = build_schema(
    line_id=LongType(),
    connection_id=LongType(),
    arrival_time=TimestampNTZType(),
    raw_line=StringType(),
)
SENT_EVENTS_SCHEMA = build_schema(
    send_id=LongType(),
    connection_id=LongType(),
    event_id=LongType(),
    event_time=TimestampNTZType(),
    amount=DoubleType(),
    event_type=StringType(),
    in_burst=BooleanType(),
)
RECEIVED_EVENTS_SCHEMA = build_schema(
    receipt_id=LongType(),
    connection_id=LongType(),
    arrival_time=TimestampNTZType(),
    event_id=LongType(),
    event_time=TimestampNTZType(),
    amount=DoubleType(),
    event_type=StringType(),
)


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def require_columns(
    actual: StructType, expected: StructType, source: str, *, any_type: bool = False
) -> None:
    """Raise a single ``SchemaError`` listing any missing columns and type mismatches. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual}
    errors = []
    for field in expected:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} ({expected_type}) is missing")
        elif not any_type and actual_types[field.name] != field.dataType:
            errors.append(
                f"column {field.name} is {actual_types[field.name].simpleString()}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
