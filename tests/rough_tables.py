"""Fuzz the sample tables with nulls, duplicates, ties, extreme values and hot keys, preserving key constraints."""

import random
from decimal import Decimal
from pathlib import Path

from funnelbook.sources.schemas import SCHEMAS
from tests.support import read_rows, write_tables

UNIQUE_KEYS = {
    "deals": "deal_id",
    "contacts": "contact_id",
    "companies": "company_id",
    "ledger_customers": "customer_key",
    "products": "product_key",
}
NON_NULL_COLUMNS = {
    "raw_deals": {"extract_kind", "extracted_at"},
    "stages": {"pipeline_id", "stage_id"},
    "funnels": {"pipeline_id"},
    "property_catalog": {"listed_in", "property_name"},
    "ledger": {"line_id", "loaded_at"},
    "subsidiaries": {"subsidiary_id"},
}
# Columns in which a single hot value is assigned to about a third of the rows.
SKEWED_COLUMNS = {
    "deals": ("company_id", "contact_id", "owner_id"),
    "raw_deals": ("deal_id",),
    "companies": ("company_name",),
    "ledger": ("customer_key", "customer_code", "line_id"),
    "ledger_customers": ("customer_code", "customer_name"),
}
# Synthetic, deliberately malformed strings.
EDGE_CASE_STRINGS = (
    "",
    " ",
    "\t",
    "12\n",
    " TRUE ",
    "None",
    "LLC",
    "a\\b%_'\"",
    "\U0001f642",
    "\uffee",
    "-0.5",
    "1" * 17,
)
EDGE_CASE_AMOUNTS = (Decimal("0.00"), Decimal("-0.01"), Decimal("99999999999999999.99"))


def _fuzz_rows(name: str, rows: list[dict], rng: random.Random) -> list[dict]:
    fuzzable_columns = [
        column for column in SCHEMAS[name].names if column != UNIQUE_KEYS.get(name)
    ]
    if name not in UNIQUE_KEYS:
        rows += [dict(rng.choice(rows)) for _ in range(len(rows) // 5)]
    hot_values = {
        column: next(row[column] for row in rows if row[column])
        for column in SKEWED_COLUMNS.get(name, ())
    }
    for row in rows:
        for column in fuzzable_columns:
            data_type = SCHEMAS[name][column].dataType.simpleString()
            random_value = rng.random()
            if column in hot_values and random_value > 2 / 3:
                row[column] = hot_values[column]
            elif random_value < 0.03 and column not in NON_NULL_COLUMNS.get(name, ()):
                row[column] = None
            elif random_value < 0.06:
                row[column] = rng.choice(rows)[column]
            elif random_value < 0.08 and data_type == "string":
                row[column] = rng.choice(EDGE_CASE_STRINGS)
            elif random_value < 0.07 and data_type == "decimal(19,2)":
                row[column] = rng.choice(EDGE_CASE_AMOUNTS)
    return rows


def write_fuzzed_tables(sample_dir: Path, folder: Path, seed: int = 1) -> str:
    """Write a fuzzed copy of the tables in ``sample_dir``. Only ``label_rules`` is left unchanged."""
    rng = random.Random(seed)
    tables = {name: read_rows(sample_dir, name) for name in SCHEMAS}
    fuzzed_tables = {
        name: _fuzz_rows(name, rows, rng)
        for name, rows in tables.items()
        if name != "label_rules"
    }
    return write_tables(folder, **(tables | fuzzed_tables))
