"""Tests for firm record linkage and entity resolution. All firm names are fictional."""

import random
from collections import defaultdict
from itertools import combinations
from string import ascii_lowercase

import pytest

from funnelbook.plans import firms
from funnelbook.sources.tables import StoredTable
from tests.support import make_deal, make_ledger_line, collect_sorted_rows, write_tables


def write_firm_tables(folder, companies: dict, customers: dict, **tables) -> str:
    return write_tables(
        folder,
        companies=[
            {"company_id": key, "company_name": name} for key, name in companies.items()
        ],
        ledger_customers=[
            {"customer_key": key, "customer_name": name}
            for key, name in customers.items()
        ],
        **tables,
    )


def test_only_unambiguous_links_are_stored(spark, tmp_path):
    companies = {1: "Alder LLC", 2: "Birch", 3: "BIRCH, Inc.", 4: "---"}
    tables = write_firm_tables(
        tmp_path / "in", companies, {1: " alder ", 2: "Birch Co.", 3: "Cedar", 4: "---"}
    )
    links_df = firms.customer_company_links(spark, tables, output=tmp_path / "out")
    assert collect_sorted_rows(links_df) == [
        (1, "alder", 1, 1),
        (2, "birch", 2, None),
        (3, "cedar", 0, None),
        (4, None, 0, None),
    ]
    assert collect_sorted_rows(
        StoredTable(spark, str(tmp_path / "out" / "customer_companies")).read()
    ) == [(1, 1)]


def test_near_matches_skip_short_names_transpositions_and_exact_matches(
    spark, tmp_path
):
    companies = {1: "Alder Foods", 2: "Alder Foods Ltd", 3: "Alder Goods", 4: "Birches"}
    customers = {1: "lder Foods", 2: "Aldre Foods", 3: "Alder Goods", 4: "Birchen"}
    matches_df = firms.customer_company_near_matches(
        spark, write_firm_tables(tmp_path, companies, customers)
    )
    assert collect_sorted_rows(matches_df, "customer_key", "company_id") == [
        (1, 1),
        (1, 2),
    ]


def test_near_matches_skip_null_ids_and_empty_names_and_keep_duplicates(
    spark, tmp_path, either_size
):
    empty_name_rows = [(2, None), (3, ""), (4, "--- Ltd")]
    companies = [
        (1, "Alder Foods"),
        (1, "Alder Foods"),
        (None, "Birch Marine"),
        *empty_name_rows,
    ]
    customers = [
        (1, "Alder Food"),
        (1, "Elder Foods"),
        (None, "Alder Foodz"),
        (5, "Birch Marina"),
        *empty_name_rows,
    ]
    tables = write_tables(
        tmp_path,
        companies=[
            {"company_id": key, "company_name": name} for key, name in companies
        ],
        ledger_customers=[
            {"customer_key": key, "customer_name": name} for key, name in customers
        ],
    )
    expected = [
        (1, 1, typo, "alder foods")
        for typo in ("alder food", "elder foods")
        for _ in range(2)
    ]
    assert (
        collect_sorted_rows(firms.customer_company_near_matches(spark, tables))
        == expected
    )


def test_account_clusters_are_transitive_and_ignore_null_contacts(spark, tmp_path):
    chain_edges = [
        (company, contact)
        for company in range(100, 140)
        for contact in (company, company + 1)
    ]
    edges = [*chain_edges, (1, None), (2, None), (None, 100)]
    deals = [
        make_deal(n, company_id=company, contact_id=contact)
        for n, (company, contact) in enumerate(edges)
    ]
    clusters = collect_sorted_rows(
        firms.account_clusters(spark, write_tables(tmp_path, deals=deals))
    )
    assert clusters == [(1, 1, 1, 1), (2, 2, 1, 1)] + [
        (company, 100, 40, 80) for company in range(100, 140)
    ]


def test_resolution_scores_matches_on_names_and_bookings(spark, tmp_path, either_size):
    companies = {
        1: "Émile Alder Foods",
        2: "Emile Alder Foods & Partners",
        3: "Birch Marine",
        4: "Birch Marina",
        5: "Unknown",
        6: "Unknown",
        7: "Cedar Labs",
        8: "Cedar Labs East",
        9: "Cedar Labs West",
    }
    customers = {
        1: "E\u0301MILE ALDER FOODS, INC.",
        2: "Emile Alder Foods & Partnrs",
        3: "Birch Marino",
        4: "Birch Marinx",
        5: "UNKNOWN",
        6: "Dogwood",
        7: "Dogwood LLC",
        8: None,
    }
    tables = write_firm_tables(
        tmp_path,
        companies,
        customers,
        deals=[
            make_deal(
                1, company_id=3, is_closed_won=1, amount=1234, close_date="2025-01-01"
            )
        ],
        ledger=[
            make_ledger_line(1, customer_key=3, amount=1234, gl_date="2025-01-09"),
            make_ledger_line(2, customer_key=4, amount=1234, gl_date="2024-12-31"),
        ],
    )
    resolved_rows = firms.customer_company_resolution(spark, tables).collect()
    firm_by_record = {
        f"{row.record_type}-{row.record_id}": row.firm_id for row in resolved_rows
    }
    assert len(firm_by_record) == len(resolved_rows) == len(companies) + len(customers)
    assert {
        record: firm for record, firm in firm_by_record.items() if record != firm
    } == {
        "company-2": "company-1",
        "customer-1": "company-1",
        "customer-2": "company-1",
        "customer-3": "company-3",
        "customer-7": "customer-6",
    }
    (booked_row,) = [row for row in resolved_rows if row.booked_deals]
    assert (booked_row.record_name, booked_row.firm_name, booked_row.matched_by) == (
        "Birch Marino",
        "Birch Marine",
        "typo",
    )
    assert booked_row.score == pytest.approx(0.76)
    match_by_name = {
        row.record_name: (row.matched_by, round(row.score, 2)) for row in resolved_rows
    }
    assert match_by_name["Birch Marinx"] == ("ambiguous", 0.2)
    assert match_by_name[None] == match_by_name["UNKNOWN"] == ("no_name", 0)
    assert match_by_name["Dogwood"] == ("same_name", 0.95)


def test_resolution_recovers_ground_truth_clusters(spark, tmp_path):
    rng = random.Random(3)

    def make_name_variant(name: str) -> str:
        pos = rng.randrange(len(name))
        typos = [
            name[:pos] + name[pos + 1 :],
            name[:pos] + "x" + name[pos:],
            name[:pos] + "x" + name[pos + 1 :],
        ]
        return rng.choice(
            [name.upper(), f" {name}, Inc.", f"{name} & Partners", *typos]
        )

    def make_random_word() -> str:
        return "".join(rng.choices(ascii_lowercase, k=5))

    names = [
        f"{make_random_word()} {make_random_word()} {rng.choice(['Foods', 'Labs'])}"
        for _ in range(400)
    ]
    companies = dict(enumerate(names[:300])) | {
        1_000 + n: f"{names[n]} Ltd" for n in range(0, 300, 10)
    }
    customers = {n: make_name_variant(names[n]) for n in range(100, 400)}
    sales = [make_ledger_line(n, customer_key=n, amount=n) for n in customers]
    tables = write_firm_tables(tmp_path, companies, customers, ledger=sales)

    resolved_df = firms.customer_company_resolution(spark, tables)
    actual_clusters = defaultdict(list)
    expected_clusters = defaultdict(list)
    for *record, firm in collect_sorted_rows(
        resolved_df, "record_type", "record_id", "firm_id"
    ):
        actual_clusters[firm].append(tuple(record))
        expected_clusters[record[1] % 1_000].append(tuple(record))
    actual_pairs, expected_pairs = (
        {pair for cluster in clusters.values() for pair in combinations(cluster, 2)}
        for clusters in (actual_clusters, expected_clusters)
    )
    assert actual_pairs == expected_pairs

    directory_rows = collect_sorted_rows(
        firms.firm_directory(spark, tables), "companies", "customers", "sale_amount"
    )
    assert len(directory_rows) == len(names)
    assert list(map(sum, zip(*directory_rows))) == [
        len(companies),
        len(customers),
        sum(customers),
    ]
