"""Input table schemas, keyed by logical name, and schema validation.

The first column is a unique, non-null key in ``deals``, ``contacts``, ``companies``, ``label_rules``,
``ledger_customers`` and ``products``. Jobs make no other uniqueness assumptions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_ID = LongType()
_DATE = DateType()
_TIME = TimestampNTZType()
_MONEY = DecimalType(19, 2)


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "deals": _table(
        deal_id=_ID,
        deal_name=_TEXT,
        stage_id=_TEXT,
        pipeline_id=_TEXT,
        amount=_MONEY,
        close_date=_TIME,
        expected_close_date=_TIME,
        created_at_utc=_TIME,
        created_at_local=_TIME,
        owner_id=_ID,
        owner_name=_TEXT,
        secondary_owner_name=_TEXT,
        tertiary_owner_name=_TEXT,
        is_closed_won=_INT,
        is_closed_lost=_INT,
        product_type=_TEXT,
        deal_type=_TEXT,
        company_id=_ID,
        contact_id=_ID,
        deal_source=_TEXT,
        vertical=_TEXT,
        sub_vertical=_TEXT,
        deal_size=_TEXT,
        contract_value=_MONEY,
        estimated_value=_MONEY,
        deal_probability=DecimalType(5, 4),
        success_fee=_MONEY,
        stage_entered_at=_TIME,
        member_status=_TEXT,
        membership_tier=_TEXT,
        membership_start_date=_DATE,
        renewal_date=_DATE,
    ),
    "raw_deals": _table(
        deal_id=_ID,
        deal_name=_TEXT,
        stage_id=_TEXT,
        pipeline_id=_TEXT,
        deal_type=_TEXT,
        is_closed_won=_TEXT,
        amount=_TEXT,
        is_archived=_TEXT,
        modified_at=_TIME,
        extracted_at=_TIME,
        extract_kind=_TEXT,
    ),
    "contacts": _table(contact_id=_ID, first_name=_TEXT, last_name=_TEXT),
    "companies": _table(company_id=_ID, company_name=_TEXT),
    "stages": _table(
        stage_id=_TEXT,
        pipeline_id=_TEXT,
        pipeline_label=_TEXT,
        stage_label=_TEXT,
        display_order=_INT,
        probability=FloatType(),
        is_closed=_TEXT,
    ),
    "funnels": _table(pipeline_id=_TEXT, display_order=_INT),
    "label_rules": _table(
        label=_TEXT,
        kind=_TEXT,
        display_name=_TEXT,
        stage_group=_TEXT,
        stage_group_order=_INT,
    ),
    "property_catalog": _table(
        property_name=_TEXT,
        listed_in=_TEXT,
        object_type=_TEXT,
        label=_TEXT,
        field_type=_TEXT,
        option_value=_TEXT,
        display_order=_INT,
    ),
    "ledger": _table(
        line_id=_ID,
        gl_date=_DATE,
        description=_TEXT,
        line_description=_TEXT,
        amount=_MONEY,
        customer_code=_TEXT,
        customer_key=_ID,
        product_code=_TEXT,
        product_key=_ID,
        subsidiary_id=_ID,
        transaction_type_id=_ID,
        source_type=_TEXT,
        status=_TEXT,
        is_posting=_INT,
        loaded_at=_TIME,
    ),
    "ledger_customers": _table(
        customer_key=_ID, customer_code=_TEXT, customer_name=_TEXT, external_id=_TEXT
    ),
    "products": _table(
        product_key=_ID,
        product_code=_TEXT,
        product_name=_TEXT,
        short_name=_TEXT,
        department_name=_TEXT,
        subcategory_name=_TEXT,
        class_name=_TEXT,
        subsidiary_name=_TEXT,
        journey_type_name=_TEXT,
        is_active=_INT,
    ),
    "subsidiaries": _table(subsidiary_id=_ID, subsidiary_name=_TEXT),
}

# Values of ``extract_kind`` in ``raw_deals``: a full snapshot or an incremental change feed.
FULL = "full"
INCREMENTAL = "incr"

# Types in the same family can be cast to one another on read.
_TYPE_FAMILIES = (
    (NumericType, BooleanType),
    (DateType, TimestampType, TimestampNTZType),
)


class SchemaError(ValueError):
    """A required input column is missing or cannot be cast to its declared type."""


def quoted(name: str) -> str:
    """Return ``name`` as a backtick-quoted SQL identifier, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def _is_castable(actual: DataType, declared: DataType) -> bool:
    if isinstance(actual, NullType):
        return True
    if declared == _TEXT:
        return isinstance(actual, AtomicType)
    return any(
        isinstance(actual, family) and isinstance(declared, family)
        for family in _TYPE_FAMILIES
    )


def conform_to_schema(
    df: DataFrame, table: str, columns: Sequence[str], parse_text: bool = False
) -> DataFrame:
    """Check that ``df`` has the given columns of ``table`` and cast them to their declared types.

    Other columns are unchanged. Strings in columns declared as numbers or dates are rejected unless ``parse_text``
    is set.
    """
    actual_types = {column.name.lower(): column.dataType for column in df.schema}
    missing = [name for name in columns if name not in actual_types]
    if missing:
        raise SchemaError(f"{table} lacks the required columns: {', '.join(missing)}")

    casts = {}
    for name in columns:
        actual = actual_types[name]
        declared = SCHEMAS[table][name].dataType
        if actual == declared:
            continue
        if not (_is_castable(actual, declared) or (parse_text and actual == _TEXT)):
            raise SchemaError(
                f"{table}.{name} is {actual.simpleString()}, but {declared.simpleString()} is declared"
            )
        casts[name] = F.col(name).cast(declared)
    return df.withColumns(casts) if casts else df
